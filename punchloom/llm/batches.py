"""Helpers for processing Arrow text batches in bounded memory. Runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tokenizing a text takes about 30x its size in memory, so batches are processed in slices.
SLICE_BYTES = 1 << 20


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices that exceed ``limit`` bytes by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def group_into_lists(
    values: pa.Array, parent_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``parent_indices``, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)

"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_local_df

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "origin",
    "row",
    "id",
    "size",
    "label",
    "score",
    "node",
    "line",
    "hash",
    "a.b",
)

# Null and blank text, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "a row that is delivered twice over"),
    (9004, "a row that is delivered twice over"),
    (9005, "one of two texts under a single id"),
    (9005, "quite another matter, É İ ß 😀"),
    (None, "a text without any id at all"),
    (None, "a row that is delivered twice over"),
]

_TABLE_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zé".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    docs_df = make_local_df(spark, rows, "doc_id long, text string, source string")
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    ).coalesce(2)


def write_corpus(output_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are written empty."""
    for table, columns in _TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(table, ())]
        arrow_table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(arrow_table, output_dir / f"{table}.parquet")
    return str(output_dir)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))

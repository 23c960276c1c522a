"""Result tables with atomic updates, built on Spark's plain file writers.

Overwriting files in place is not atomic, breaks a job that reads the table it updates, and cannot
detect whether a replayed batch was already applied. Each write therefore goes to a new folder and
is committed by publishing a small manifest that lists the table's current folders::

    timesheet/write=w5f0c.../month_start=2025-05-01/part-....parquet
    timesheet/write=w9b21.../month_start=2025-06-01/part-....parquet
    timesheet/_manifests/0000000002.json

Partial writes are never committed. No files are deleted: a retention job can use
:meth:`StoredTable.folders` to find those still in use. Concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from punchloom.functions.columns import expr_columns, named
from punchloom.operators.sieve import BloomFilter, sparse_join
from punchloom.sources.folders import Folder
from punchloom.sources.formats import PARQUET, FileFormat
from punchloom.sources.workspace import materialize

Partition = date | None
Combine = Callable[[DataFrame], DataFrame]

# Minimum number of folders in a partition for compaction to be worthwhile.
FOLD_FOLDERS = 8

# A Bloom filter is not worthwhile for a partition with at most this many stored rows per probe row.
_DENSE_ROWS = 2

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    last_batch: int | None = None


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition(folder: str) -> Partition:
    """Parse a folder's partition value. Unpartitioned tables use the null partition."""
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)


class StoredTable:
    """A table stored under ``path``, optionally partitioned by one date column.

    Write methods accept an optional ``batch_id``. Batches that are already committed are skipped,
    which makes replays after a restart idempotent.

    By default, a write first rebalances rows by partition, which requires a shuffle. With
    ``gather=False``, each task writes its own file per partition and only compaction rebalances.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: FileFormat = PARQUET,
        gather: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.file_format = file_format
        self.gather = gather
        self._manifests = Folder(spark, f"{path}/_manifests")
        self._last_seen = _Manifest()

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the table version, which is the number of committed writes."""
        return self._manifest().version

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch."""
        return self._manifest().last_batch

    def has_batch(self, batch_id: int | None) -> bool:
        last_batch = None if batch_id is None else self.last_batch()
        return last_batch is not None and batch_id <= last_batch

    def folders(self) -> list[str]:
        """Return the paths of the current data folders, for external readers."""
        return [f"{self.path}/{folder}" for folder in self._manifest().folders]

    def partitions(self) -> set[Partition]:
        """Return the partitions that contain data."""
        return {_parse_partition(folder) for folder in self._manifest().folders}

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partition values of ``rows``: at most one per calendar date."""
        if self.partition_by is None:
            return {None}
        return {
            value for (value,) in rows.select(self.partition_by).distinct().collect()
        }

    def belongs_to(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that matches rows in ``partitions`` and never evaluates to null."""
        if self.partition_by is None:
            return F.lit(None in partitions)
        column = F.col(self.partition_by)
        dates = [day for day in partitions if day is not None]
        return F.when(column.isNull(), None in partitions).otherwise(column.isin(dates))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or of ``partitions``, unaffected by later writes."""
        return self.read_parts(partitions)

    def read_parts(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the raw stored rows, for callers that filter them before merging."""
        return self._scan(self._folders_of(partitions))

    def lookup(self, probes: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the stored rows that match ``probes`` on ``key``, using a null-safe semi join.

        Only the partitions of ``probes`` are scanned, and only candidate matches are shuffled.
        """
        key_expr = f"struct({', '.join(key)}) AS lookup_key"
        rows = self.read_parts(self.partitions_of(probes)).selectExpr("*", key_expr)
        probe_keys = probes.selectExpr(key_expr).distinct()
        return sparse_join(rows, probe_keys, "lookup_key", "semi").drop("lookup_key")

    def _candidates(self, probes: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return an unshuffled superset of the rows matching ``probes`` on partition and ``key``.

        Densely probed partitions are read in full, so that their keys do not saturate the Bloom
        filter applied to the other partitions.
        """
        probe_counts = self._row_counts(probes)
        stored_counts = self._row_counts(self.read_parts(probe_counts))
        sparse = {
            part
            for part, count in stored_counts.items()
            if count > _DENSE_ROWS * probe_counts[part]
        }
        dense_rows = self.read_parts(stored_counts.keys() - sparse)
        if not sparse:
            return dense_rows
        key_expr = f"struct({', '.join(key)}) AS lookup_key"
        bloom_filter = BloomFilter(
            probes.filter(self.belongs_to(sparse)).selectExpr(key_expr), "lookup_key"
        )
        candidates = bloom_filter.passing(
            self.read_parts(sparse).selectExpr("*", key_expr)
        )
        return dense_rows.unionByName(candidates.drop("lookup_key"))

    def _row_counts(self, rows: DataFrame) -> dict[Partition, int]:
        if self.partition_by is None:
            return {None: rows.count()}
        return dict(map(tuple, rows.groupBy(self.partition_by).count().collect()))

    def overwrite(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, batch_id, lambda old, new: [])

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        replacing: Collection[Partition] = (),
    ) -> None:
        """Append ``rows``, overwriting the partitions in ``replacing`` in the same commit."""

        def get_retained_folders(old: list[str], new: list[str]) -> list[str]:
            return [
                name
                for name in old
                if not (replacing and _parse_partition(name) in replacing)
            ]

        self._write(rows, batch_id, get_retained_folders)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``. A partition with no new rows becomes empty."""

        def get_retained_folders(old: list[str], new: list[str]) -> list[str]:
            unexpected = {_parse_partition(folder) for folder in new} - set(partitions)
            if unexpected:
                raise ValueError(
                    f"Rows fall outside the partitions being replaced: {unexpected}"
                )
            return [
                folder for folder in old if _parse_partition(folder) not in partitions
            ]

        self._write(rows, batch_id, get_retained_folders)

    def merge(
        self, updates: DataFrame, combine: Combine, batch_id: int | None = None
    ) -> set[Partition]:
        """Merge ``updates`` into the table and return the affected partitions.

        ``combine`` computes their new content from the union of their stored rows and ``updates``.
        No other partition is read or written.
        """
        affected = self.partitions_of(updates)
        if not self.exists():
            self.overwrite(combine(updates), batch_id)
        elif affected:
            all_rows = self.read(affected).unionByName(
                updates, allowMissingColumns=True
            )
            self.replace_partitions(combine(all_rows), affected, batch_id)
        return affected

    def compact(self, combine: Combine = lambda rows: rows) -> None:
        """Compact the smaller folders of each fragmented partition into one, applying ``combine``.

        A folder is included only if the others together are at least as large, so write
        amplification is logarithmic in the partition size.
        """
        if to_compact := self._due_folders():
            self._fold(to_compact, combine(self._scan(to_compact)))

    def _due_folders(self) -> set[str]:
        by_partition = defaultdict(list)
        for folder in self._manifest().folders:
            by_partition[_parse_partition(folder)].append(folder)
        return {
            folder
            for folders in by_partition.values()
            for folder in self._foldable(folders)
        }

    def _fold(self, folders: Collection[str], rows: DataFrame) -> None:
        if self.partition_by and not self.gather:
            rows = rows.hint("rebalance", self.partition_by)
        self._write(
            rows, None, lambda old, new: [name for name in old if name not in folders]
        )

    def _read_combined(
        self, partitions: Collection[Partition] | None, combine: Combine
    ) -> DataFrame:
        """Read ``partitions``, applying ``combine`` only to those with multiple folders."""
        folders = self._folders_of(partitions)
        folder_counts = Counter(map(_parse_partition, folders))
        compacted = {
            folder for folder in folders if folder_counts[_parse_partition(folder)] == 1
        }
        if len(compacted) == len(folders):
            return self._scan(folders)
        return self._scan(compacted).unionByName(
            combine(self._scan(set(folders) - compacted))
        )

    def _foldable(self, folders: list[str]) -> list[str]:
        if len(folders) < FOLD_FOLDERS:
            return []
        sizes = {
            name: Folder(self.spark, f"{self.path}/{name}").size() for name in folders
        }
        folders = sorted(folders, key=sizes.get)
        totals = enumerate(accumulate(map(sizes.get, folders)), 1)
        count = max(
            (n for n, total in totals if 2 * sizes[folders[n - 1]] <= total), default=0
        )
        return folders[:count] if count >= FOLD_FOLDERS else []

    def _folders_of(self, partitions: Collection[Partition] | None) -> list[str]:
        folders = self._manifest().folders
        return [
            name
            for name in folders
            if partitions is None or _parse_partition(name) in partitions
        ]

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"No table is stored under {self.path}")
        schema = StructType.fromJson(self._last_seen.schema)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.format(self.file_format.name).schema(schema)
        reader = reader.options(basePath=self.path, **self.file_format.read_options)
        rows = reader.load([f"{self.path}/{folder}" for folder in folders])
        return rows.selectExpr(*(f"`{name}`" for name in schema.names))

    def _manifest(self) -> _Manifest:
        """Return the latest manifest, listing files only if the cached one is missing or stale."""
        cached_version = self._last_seen.version
        if cached_version == 0 or self._manifests.holds(
            _manifest_name(cached_version + 1)
        ):
            if names := [
                name for name in self._manifests.names() if name.endswith(".json")
            ]:
                self._last_seen = _Manifest(
                    **json.loads(self._manifests.read_text(names[-1]))
                )
        return self._last_seen

    def _write(
        self,
        rows: DataFrame,
        batch_id: int | None,
        kept: Callable[[list[str], list[str]], list[str]],
    ) -> None:
        if self.has_batch(batch_id):
            return
        previous = self._manifest()
        new_folders = self._write_files(rows)
        manifest = _Manifest(
            version=previous.version + 1,
            schema=rows.schema.jsonValue(),
            folders=kept(previous.folders, new_folders) + new_folders,
            last_batch=previous.last_batch if batch_id is None else batch_id,
        )
        self._manifests.publish_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )
        self._last_seen = manifest

    def _write_files(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` to a new folder and return the relative paths of the data folders."""
        folder = f"write=w{uuid.uuid4().hex}"
        target = f"{self.path}/{folder}"
        if self.partition_by is None:
            rows.write.save(
                target, self.file_format.name, **self.file_format.write_options
            )
            return [folder]
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rows = rows.hint("rebalance", self.partition_by) if self.gather else rows
        writer = rows.write.partitionBy(self.partition_by)
        writer.save(target, self.file_format.name, **self.file_format.write_options)
        names = Folder(self.spark, target).names()
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]


class CumulativeTable(StoredTable):
    """A partitioned table of partial aggregates that are appended on write and merged on read.

    ``combine`` aggregates rows to one per key and must be associative and commutative. Reads apply
    it to the partitions that have multiple folders.

    Write cost is proportional to the size of the update, apart from an occasional :meth:`compact`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        combine: Combine,
        gather: bool = True,
    ):
        super().__init__(spark, path, partition_by, gather=gather)
        self.combine = combine

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows``, which must have one row per key, and compact if needed."""
        self.append(rows, batch_id)
        self.compact(self.combine)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Return one row per key. Partitions with a single folder are not shuffled."""
        return self._read_combined(partitions, self.combine)


class KeyedTable(StoredTable):
    """A merge-on-read table supporting upserts and deletes by ``key`` without partition rewrites.

    An update appends a key's new rows with a higher ``revision``, and a delete appends a tombstone
    flagged ``removed``. Reads return each key's latest revision without these two columns. The key
    includes the partition column, need not be unique, and is compared with null-safe equality.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: str | None = None,
        gather: bool = True,
    ):
        super().__init__(spark, path, partition_by, gather=gather)
        self.key = [*key, partition_by] if partition_by else list(key)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert ``rows``, replacing all stored rows with a matching key."""
        self.revise(rows.withColumns(expr_columns(removed="false")), batch_id)

    def rewrite(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Perform a copy-on-write :meth:`upsert`, so the affected partitions need no merge on read.

        Suited to large updates. Evaluates ``rows`` several times.
        """
        if affected := self.partitions_of(rows):
            unchanged = self._without(self.read(affected), rows.select(self.key))
            base_rows = unchanged.unionByName(rows).withColumns(
                expr_columns(removed="false", revision="1L")
            )
            self.replace_partitions(base_rows, affected, batch_id)

    def change(
        self,
        before: DataFrame,
        after: DataFrame,
        batch_id: int | None = None,
        added: DataFrame | None = None,
    ) -> None:
        """Update the stored rows ``before`` to ``after``, writing only the diff.

        Both must have one row per key and are evaluated twice. ``added`` holds rows whose keys are
        in neither; they are inserted in the same commit without being compared.
        """
        upserts = after.subtract(before.select(after.columns))
        upserts = upserts if added is None else upserts.unionByName(added)
        upserts = upserts.withColumns(expr_columns(removed="false"))
        deleted_keys = before.select(self.key).subtract(after.select(self.key))
        tombstones = deleted_keys.withColumns(expr_columns(removed="true"))
        self.revise(upserts.unionByName(tombstones, allowMissingColumns=True), batch_id)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Return the current rows. Partitions with a single folder are not shuffled."""
        return _drop_tombstones(self._read_combined(partitions, self._latest))

    def lookup(self, probes: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the current rows matching ``probes`` on ``key`` (all or part of the table key)."""
        return _drop_tombstones(self._latest(materialize(super().lookup(probes, key))))

    def with_stored(self, probes: DataFrame) -> DataFrame:
        """Return the probes that match a row, with its non-key columns in the struct ``stored``.

        Both ``probes`` and the table must have one row per key. Matching takes a single shuffle.
        """
        candidates = self._candidates(probes, self.key)
        value_columns = ", ".join(
            name
            for name in _drop_tombstones(candidates).columns
            if name not in self.key
        )
        latest_expr = f"""lag(if(removed, NULL, struct({value_columns}))) OVER (
            PARTITION BY {", ".join(self.key)} ORDER BY revision NULLS LAST)"""
        return (
            candidates.unionByName(probes, allowMissingColumns=True)
            .withColumns(expr_columns(stored=latest_expr))
            .filter("revision IS NULL AND stored IS NOT NULL")
            .select(*probes.columns, "stored")
        )

    def revise(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Perform an :meth:`upsert`, treating rows flagged ``removed`` as deletes of their keys."""
        self.append(
            rows.withColumns(expr_columns(revision=f"{self.version() + 1}L")), batch_id
        )
        if to_compact := self._due_folders():
            # Keep a tombstone as long as another folder may hold older revisions of its key.
            unfinished = {
                _parse_partition(name)
                for name in self._folders_of(None)
                if name not in to_compact
            }
            partial_folders = {
                name for name in to_compact if _parse_partition(name) in unfinished
            }
            fully_compacted = self._latest(
                self._scan(to_compact - partial_folders)
            ).filter("NOT removed")
            self._fold(
                to_compact,
                fully_compacted.unionByName(self._latest(self._scan(partial_folders))),
            )

    def _latest(self, rows: DataFrame) -> DataFrame:
        # Skip revision 1 when aggregating: it is usually most of the table and supersedes nothing.
        latest = (
            rows.filter("revision > 1")
            .groupBy(self.key)
            .agg(*named(revision="max(revision)"))
        )
        return self._without(rows, latest, "revision < other_revision")

    def _without(
        self, rows: DataFrame, other: DataFrame, condition: str = "true"
    ) -> DataFrame:
        """Anti join ``rows`` with ``other`` on the table key (null-safe) and ``condition``."""
        other = other.toDF(*(f"other_{name}" for name in other.columns))
        keys_match = " AND ".join(f"{name} <=> other_{name}" for name in self.key)
        return rows.join(other, F.expr(f"{keys_match} AND {condition}"), "anti")


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter("NOT removed").drop("removed", "revision")

"""Tables published at a fixed path for external readers, overwritten one month at a time.

::

    <store>/<name>/month_start=2025-06-01/part-....parquet   published data
    <store>/<name>/month_start=2025-06-01/_SUCCESS           partition success marker
    <store>/_drafts/...                                      staged, unpublished writes
    <store>/_replaced/...                                    archived versions

New data is staged and then moved into place, so readers never see duplicates or a partial write.
Replaced data is archived, never deleted, and can be restored. A crash between the two moves leaves
that month's partition missing until the job is rerun. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from punchloom.sources.folders import Folder
from punchloom.sources.formats import PARQUET, FileFormat

MONTH_COLUMN = "month_start"

_SUCCESS_MARKER = "_SUCCESS"


class PublishedTable:
    """A table published at ``path``, which is ``<store>/<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        name: str,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.store = store
        self.file_format = file_format
        self.path = f"{store}/{name}"

    def is_complete(self, month: date | None = None) -> bool:
        """Return whether ``month``, or the whole table if omitted, has a success marker."""
        path = self.path if month is None else f"{self.path}/{MONTH_COLUMN}={month}"
        return Folder(self.spark, path).holds(_SUCCESS_MARKER)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, partitioning by ``month_start`` if present."""
        self._publish(self._draft(rows), self.path)

    def replace_months(self, rows: DataFrame, months: Collection[date]) -> None:
        """Overwrite ``months`` with ``rows``. A month with no rows is published as empty."""
        staging_path = self._draft(rows)
        folders = [f"{MONTH_COLUMN}={month}" for month in months]
        written = {
            name
            for name in Folder(self.spark, staging_path).names()
            if name.startswith(MONTH_COLUMN)
        }
        if unexpected := written.difference(folders):
            raise ValueError(
                f"Rows fall outside the months being replaced: {sorted(unexpected)}"
            )
        for folder in folders:
            self._publish(f"{staging_path}/{folder}", f"{self.path}/{folder}")

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the published data as an external reader would, with columns in ``schema`` order."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        reader = self.spark.read.schema(schema).options(**self.file_format.read_options)
        rows = reader.load(self.path, self.file_format.name)
        return rows.selectExpr(*(f"`{name}`" for name in schema.names))

    def _draft(self, rows: DataFrame) -> str:
        staging_path = f"{self.store}/_drafts/{uuid.uuid4().hex}"
        if MONTH_COLUMN in rows.columns:
            writer = rows.hint("rebalance", MONTH_COLUMN).write.partitionBy(
                MONTH_COLUMN
            )
        else:
            writer = rows.write
        writer.save(
            staging_path, self.file_format.name, **self.file_format.write_options
        )
        return staging_path

    def _publish(self, staging_path: str, target_path: str) -> None:
        staged = Folder(self.spark, staging_path)
        target = Folder(self.spark, target_path)
        if target.exists():
            archive_path = f"{self.store}/_replaced/{uuid.uuid4().hex}"
            target.move_to(archive_path + target_path.removeprefix(self.store))
        if staged.exists():
            staged.move_to(target_path)
        if not target.holds(_SUCCESS_MARKER):
            target.publish_text(_SUCCESS_MARKER, "")

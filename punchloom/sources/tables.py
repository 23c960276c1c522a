"""The collection of source tables read by reports and analyses."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from punchloom.sources.schemas import (
    COLUMN_ALIASES,
    OPTIONAL_COLUMNS,
    PUNCH_DATE,
    SCHEMAS,
    SchemaError,
)


def parquet_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def conform_to_schema(raw_df: DataFrame, table: str) -> DataFrame:
    """Rename and cast the columns of ``raw_df`` to the declared schema of ``table``.

    Column matching is case-insensitive. A missing required column raises :class:`SchemaError`.
    """
    source_names = {name.lower(): name for name in raw_df.columns}
    aliases = COLUMN_ALIASES.get(table, {})
    source_types = dict(raw_df.dtypes)
    select_exprs = []
    for field in SCHEMAS[table]:
        if source_name := source_names.get(field.name) or source_names.get(
            aliases.get(field.name, "").lower()
        ):
            source = f"`{source_name}`"
        elif field.name in OPTIONAL_COLUMNS.get(table, ()):
            source = "NULL"
        else:
            raise SchemaError(f"{table}: {field.name} is missing")
        data_type = field.dataType.simpleString()
        # A redundant cast leaves an alias, which prevents shuffle reuse across uses of a table.
        conforms = source_name == field.name and source_types[source_name] == data_type
        select_exprs.append(
            source if conforms else f"CAST({source} AS {data_type}) AS {field.name}"
        )
    if table == "punches" and PUNCH_DATE in source_names:
        select_exprs.append(PUNCH_DATE)
    return raw_df.selectExpr(*select_exprs)


class Tables:
    """The source tables, conformed to their declared schemas and loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Tables:
        """Load tables from ``<data_dir>/<table>.parquet``, each a file or a directory."""
        return cls(
            lambda table: conform_to_schema(
                spark.read.parquet(parquet_path(data_dir, table)), table
            )
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, names: Mapping[str, str] | None = None
    ) -> Tables:
        """Load tables or views from the session catalog. ``names`` overrides the default names."""
        names = names or {}
        return cls(
            lambda table: conform_to_schema(spark.table(names.get(table, table)), table)
        )

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Tables:
        """Wrap DataFrames from any source, e.g. JDBC. Only the tables a job reads are required."""

        def load_table(table: str) -> DataFrame:
            if table not in frames:
                raise SchemaError(f"{table}: the table was not given")
            return conform_to_schema(frames[table], table)

        return cls(load_table)

    def replace(self, **frames: DataFrame) -> Tables:
        """Return a copy with some tables replaced, for example by filtered versions."""
        return Tables(lambda table: frames[table] if table in frames else self[table])

    def open_together(self, *tables: str) -> None:
        """Load ``tables`` concurrently, since each blocks on file listing and schema inference."""
        with ThreadPoolExecutor() as pool:
            for future in [pool.submit(self._open, table) for table in tables]:
                future.result()

    def __getitem__(self, table: str) -> DataFrame:
        return self._open(table)

    @property
    def roster(self) -> DataFrame:
        """Scheduled shifts by badge and date."""
        return self["roster"]

    @property
    def employees(self) -> DataFrame:
        """Employees and their badge IDs."""
        return self["employees"]

    @property
    def punches(self) -> DataFrame:
        """Time-clock events, without an in or out direction."""
        return self["punches"]

    @property
    def shift_policies(self) -> DataFrame:
        """Break and overtime settings by shift code."""
        return self["shift_policies"]

    @property
    def leave_periods(self) -> DataFrame:
        """Leave periods by person, with inclusive start and end dates."""
        return self["leave_periods"]

    @property
    def leave_types(self) -> DataFrame:
        """Lookup table of leave type names."""
        return self["leave_types"]

    @property
    def roster_changes(self) -> DataFrame:
        """Change records not yet applied to the roster."""
        return self["roster_changes"]

    @property
    def clock_uploads(self) -> DataFrame:
        """Raw terminal log files not yet ingested into the punches table."""
        return self["clock_uploads"]

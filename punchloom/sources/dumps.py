"""Lossless export and import of the source tables as CSV dumps."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from punchloom.operators.sizing import compute_num_partitions
from punchloom.sources.formats import CSV
from punchloom.sources.schemas import REPORT_TABLES, SCHEMAS, SchemaError
from punchloom.sources.stored import StoredTable
from punchloom.sources.tables import conform_to_schema

# Databases that do not use the excess-hours overtime rule lack its break flag.
_OPTIONAL_DUMP_COLUMNS = {"break_time_applied"}

# A column is high-cardinality if it has more than _FEW_VALUES distinct values and they occur fewer
# than _MANY_REPEATS times each on average.
_FEW_VALUES, _MANY_REPEATS = 100_000, 20


def write_dump(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header."""
    df.write.save(path, CSV.name, **CSV.write_options)


def read_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a dump with the declared schema of ``table``. Columns may appear in any order.

    A missing required column raises :class:`SchemaError` immediately. A malformed value fails the
    job that reads it instead of being parsed as null.
    """
    header = spark.read.load(path, CSV.name, **CSV.read_options).columns
    expected_schema = SCHEMAS[table]
    missing_columns = sorted(
        set(expected_schema.names) - set(header) - _OPTIONAL_DUMP_COLUMNS
    )
    if missing_columns:
        raise SchemaError(f"{table}: the dump lacks {', '.join(missing_columns)}")
    read_schema = StructType(
        [
            (
                expected_schema[name]
                if name in expected_schema.names
                else StructField(name, StringType())
            )
            for name in header
        ]
    )
    return conform_to_schema(
        spark.read.load(path, CSV.name, read_schema, **CSV.read_options), table
    )


def load_dumps(
    spark: SparkSession, dump_dir: str, store_dir: str
) -> dict[str, DataFrame]:
    """Load each ``<dump_dir>/<table>`` into the stored table ``<store_dir>/<table>``."""
    loaded_tables = {}
    for table in REPORT_TABLES:
        stored_table = StoredTable(spark, f"{store_dir}/{table}")
        stored_table.overwrite(read_dump(spark, f"{dump_dir}/{table}", table))
        loaded_tables[table] = stored_table.read()
    return loaded_tables


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, for validating a load."""
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    """Profile a table, choosing each column's exact counting strategy by estimated cardinality."""
    estimate_exprs = (f"approx_count_distinct({name})" for name in df.columns)
    row_count, *cardinalities = df.selectExpr("count(*)", *estimate_exprs).first()
    threshold = max(_FEW_VALUES, row_count // _MANY_REPEATS)
    high_cardinality_columns = [
        name
        for name, estimate in zip(df.columns, cardinalities)
        if estimate > threshold
    ]
    profiles = [
        _profile_high_cardinality(table, df, name, row_count)
        for name in high_cardinality_columns
    ]
    if len(high_cardinality_columns) < len(df.columns):
        profiles.insert(
            0, _profile_low_cardinality(table, df.drop(*high_cardinality_columns))
        )
    return reduce(DataFrame.union, profiles)


def _profile_low_cardinality(table: str, df: DataFrame) -> DataFrame:
    """Profile all columns in one aggregation. Each task holds its distinct values in memory."""
    metric_structs = ", ".join(
        f"""named_struct(
            'table_name', '{table}', 'column_name', '{name}', 'row_count', count(*),
            'null_count', count(*) - count({name}), 'distinct_count', count(DISTINCT {name}))"""
        for name in df.columns
    )
    return df.selectExpr(f"inline(array({metric_structs}))")


def _profile_high_cardinality(
    table: str, df: DataFrame, column: str, row_count: int
) -> DataFrame:
    """Profile one column, repartitioning by it first to bound the distinct values per task."""
    values = (
        df.select(column)
        .filter(f"{column} IS NOT NULL")
        .repartition(compute_num_partitions(df), column)
    )
    value_counts = values.groupBy(column).count().toDF("value", "copies")
    return value_counts.selectExpr(
        f"'{table}' AS table_name",
        f"'{column}' AS column_name",
        f"{row_count}L AS row_count",
        f"{row_count}L - nvl(sum(copies), 0) AS null_count",
        "count(*) AS distinct_count",
    )

"""Helpers for building small test tables and comparing results with their SQL definitions."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from punchloom.definitions import build_definition_sql
from punchloom.sources.folders import Folder
from punchloom.sources.schemas import SCHEMAS
from punchloom.sources.stored import StoredTable
from punchloom.sources.tables import Tables, parquet_path

Rows = Sequence[tuple]


def day(text: str) -> date:
    """Parse ``MM-DD`` as a date in 2025."""
    return date.fromisoformat(f"2025-{text}")


def at(text: str) -> datetime:
    """Parse ``MM-DD HH:MM``, with optional seconds, as a timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def _to_arrow(rows: Rows, schema: StructType) -> pa.Table:
    arrow_schema = to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_arrow_table(table: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Omitted trailing columns are null."""
    return _to_arrow(rows, SCHEMAS[table])


def make_table_df(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def make_local_df(spark: SparkSession, rows: Rows, schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def make_tables(spark: SparkSession, **rows: Rows) -> Tables:
    """Build in-memory source tables. Unspecified tables are empty."""
    return Tables(lambda table: make_table_df(spark, table, rows.get(table, ())))


def write_tables(data_dir: Path, rows: Mapping[str, Rows]) -> str:
    """Write all source tables as Parquet. Unspecified tables are empty."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, rows.get(table, ())),
            parquet_path(str(data_dir), table),
        )
    return str(data_dir)


def inject_commit_failure(
    tables: Iterable[StoredTable], number: int, takes_effect: bool
) -> None:
    """Fail the ``number``-th commit across ``tables``, publishing it first if ``takes_effect``."""
    commit_counter = count(1)

    def publish_with_failure(folder: Folder, name: str, text: str) -> None:
        should_fail = next(commit_counter) == number
        if takes_effect or not should_fail:
            Folder.publish_text(folder, name, text)
        if should_fail:
            raise OSError("failure made up for the test")

    for table in tables:
        table._manifests.publish_text = partial(publish_with_failure, table._manifests)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples. Arrow avoids applying the local time zone to naive timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles whose schema includes ``column``."""
    df.collect()
    total = 0
    plan_nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while plan_nodes:
        node = plan_nodes.pop()
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        plan_nodes += map(children.apply, range(children.size()))
        if node.nodeName().endswith("QueryStage"):
            plan_nodes.append(node.plan())
    return total


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.10g}"
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(tuple(map(_to_comparable, r)) for r in rows)
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} extra rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(expected), (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` matches the columns, types and rows of the SQL definition ``name``."""
    assert_same_table(df.toArrow(), run_sql(data_dir, build_definition_sql(name)))

"""Tests that jobs accept source column aliases and alternate types, and reject missing columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from punchloom.plans.jobs import shift_facts
from punchloom.sources.schemas import COLUMN_ALIASES, SchemaError
from punchloom.sources.tables import parquet_path
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_tuples,
    write_tables,
)
from tests.worked_example import ROWS


def test_column_aliases_and_numeric_employee_id_produce_same_facts(
    spark, tmp_path, example_dir
):
    data_dir = write_tables(tmp_path, ROWS)
    for table, aliases in COLUMN_ALIASES.items():
        arrow_table = make_arrow_table(table, ROWS[table])
        if table == "roster":
            arrow_table = arrow_table.set_column(
                0, "employee_id", arrow_table["employee_id"].cast(pa.int32())
            )
        pq.write_table(
            arrow_table.rename_columns(aliases), parquet_path(data_dir, table)
        )
    assert_same_rows(
        collect_tuples(shift_facts(spark, data_dir)),
        collect_tuples(shift_facts(spark, example_dir)),
    )


def test_missing_column_raises_instead_of_reporting_absence(spark, tmp_path):
    data_dir = write_tables(tmp_path, ROWS)
    punches_without_timestamp = make_arrow_table(
        "punches", ROWS["punches"]
    ).drop_columns("punched_at")
    pq.write_table(punches_without_timestamp, parquet_path(data_dir, "punches"))
    with pytest.raises(SchemaError, match="punched_at is missing"):
        shift_facts(spark, data_dir)

"""Stratified sampling of attendance days for manual audits."""

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.sources.workspace import materialize

_STRATUM_KEYS = ["department", "state"]


def audit_sample(days: DataFrame, size: int = 25, seed: int = 7) -> DataFrame:
    """Randomly sample up to ``size`` days per department and state.

    Rows are ranked by a seeded hash of their key, so the sample does not depend on row order,
    partitioning or task retries. Each task emits only its top ``size`` rows per stratum.
    """
    days = materialize(
        days.select("employee_id", "shift_date", *_STRATUM_KEYS, "worked_minutes")
    )
    rank_expr = f"""row_number() OVER (
        PARTITION BY department, state
        ORDER BY xxhash64({seed:d}, employee_id, shift_date), employee_id, shift_date)"""
    sampled = days.withColumns(expr_columns(lot=rank_expr)).filter(f"lot <= {size:d}")
    stratum_sizes = days.groupBy(_STRATUM_KEYS).agg(*named(stratum_rows="count(*)"))
    return sampled.join(stratum_sizes, _STRATUM_KEYS).select(
        *days.columns, "stratum_rows"
    )

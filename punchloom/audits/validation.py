"""Data quality checks for source rows that would silently distort the reports."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import IS_WORKING_SHIFT
from punchloom.operators.lookups import (
    deduplicate_policies_with_counts,
    flag_badges,
    join_shift_policy,
)
from punchloom.operators.skew import join_summary
from punchloom.sources.schemas import SCHEMAS
from punchloom.sources.tables import Tables
from punchloom.sources.workspace import materialize

_IS_VALID_SCHEDULE = (
    "expected_out > expected_in AND expected_out <= expected_in + INTERVAL 24 HOURS"
)

# Table name -> rule name -> SQL predicate that is true for violating rows. Predicates may reference
# the columns added by _with_lookups.
RULES = {
    "punches": {
        "null_field": "employee_id IS NULL OR punched_at IS NULL",
        "unknown_badge": "unregistered",
        "future_time": "punched_at > received_at",
    },
    "roster": {
        "null_field": "employee_id IS NULL OR shift_date IS NULL",
        "unknown_badge": "unregistered",
        "bad_plan": f"{IS_WORKING_SHIFT} AND ({_IS_VALID_SCHEDULE}) IS NOT TRUE",
        "no_policy": f"{IS_WORKING_SHIFT} AND policy_rows IS NULL",
    },
    "employees": {
        "null_field": "person_id IS NULL OR employee_id IS NULL",
        "shared_badge": "badge_rows > 1",
    },
    "leave_periods": {
        "bad_range": "(leave_start <= leave_end) IS NOT TRUE",
        "unknown_person": "person_rows IS NULL",
        "unknown_type": "type_rows IS NULL",
    },
    "shift_policies": {"repeated_code": "policy_rows > 1"},
}


def find_violations(tables: Tables) -> DataFrame:
    """Return one row per source row and violated rule, with the source row as JSON."""
    enriched_tables = _with_lookups(tables)
    return reduce(
        DataFrame.union,
        (_table_violations(table, enriched_tables[table]) for table in RULES),
    )


def _with_lookups(tables: Tables) -> dict[str, DataFrame]:
    """Add the lookup columns that each table's rules need. Counts are null for unmatched rows."""

    def count_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
        return df.groupBy(key).agg(*named(**{count_col: "count(*)"}))

    # There are normally few unregistered badges. Computing them first avoids shuffling the two
    # large tables for a join with all employees.
    used_badges = tables.punches.select("employee_id").union(
        tables.roster.select("employee_id")
    )
    badge_counts = count_by_key(tables.employees, "employee_id", "badge_rows")
    unregistered_badges = materialize(
        used_badges.distinct().join(badge_counts, "employee_id", "left_anti")
    )
    policy_counts = deduplicate_policies_with_counts(tables.shift_policies, settings=())
    person_counts = count_by_key(tables.employees, "person_id", "person_rows")
    leave_type_counts = count_by_key(tables.leave_types, "leave_type_id", "type_rows")
    roster = flag_badges(
        tables.roster, unregistered_badges, "unregistered", salt_by="shift_date"
    )
    leave_periods = join_summary(
        tables.leave_periods, person_counts, ["person_id"], "left"
    )
    return {
        "punches": flag_badges(
            tables.punches, unregistered_badges, "unregistered", salt_by="punched_at"
        ),
        "roster": join_shift_policy(roster, policy_counts),
        "employees": join_summary(
            tables.employees, badge_counts, ["employee_id"], "left"
        ),
        "leave_periods": leave_periods.join(leave_type_counts, "leave_type_id", "left"),
        "shift_policies": join_shift_policy(
            tables.shift_policies, policy_counts, "shift_code"
        ),
    }


def _table_violations(table: str, df: DataFrame) -> DataFrame:
    violation_exprs = ", ".join(
        f"if({predicate}, '{rule}', NULL)" for rule, predicate in RULES[table].items()
    )
    fields = ", ".join(SCHEMAS[table].names)
    json_options = "'ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'"
    return (
        df.filter(" OR ".join(f"({predicate})" for predicate in RULES[table].values()))
        .withColumns(expr_columns(rule=f"explode(array({violation_exprs}))"))
        .filter("rule IS NOT NULL")
        .selectExpr(
            f"'{table}' AS table_name",
            "rule",
            f"to_json(struct({fields}), map({json_options})) AS source_row",
        )
    )


def validation_summary(tables: Tables, violations: DataFrame) -> DataFrame:
    """Count violating and total rows per rule, including rules with no violations."""
    rule_totals = (
        tables[table]
        .selectExpr("count(*) AS total_rows")
        .select(
            F.lit(table).alias("table_name"),
            F.explode(F.lit(list(rules))).alias("rule"),
            "*",
        )
        for table, rules in RULES.items()
    )
    violation_counts = violations.groupBy("table_name", "rule").count()
    return (
        reduce(DataFrame.union, rule_totals)
        .join(violation_counts, ["table_name", "rule"], "left")
        .selectExpr(
            "table_name", "rule", "coalesce(count, 0) AS bad_rows", "total_rows"
        )
    )

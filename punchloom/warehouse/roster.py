"""Apply a change feed to the roster, using last-write-wins for each badge and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import SHIFT_KEY
from punchloom.functions.time import week_start
from punchloom.operators.ordering import with_running_total
from punchloom.operators.skew import join_summary
from punchloom.plans.days import DAY_KEY
from punchloom.sources.stored import KeyedTable, StoredTable
from punchloom.sources.workspace import materialize

_REJECTION_REASON = """
    CASE WHEN (change_kind IN ('upsert', 'delete')) IS NOT TRUE THEN 'unknown_kind'
         WHEN employee_id IS NULL THEN 'no_badge'
         WHEN shift_date IS NULL THEN 'no_date' END"""

# Changes to the same key are ordered by change time, with arrival order as the tiebreaker.
_EDIT_STRUCT = (
    "struct(changed_at, change_id, change_kind, shift, expected_in, expected_out)"
)


def get_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(f"{_REJECTION_REASON} IS NULL")


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes with their rejection ``reason``."""
    return changes.withColumns(expr_columns(reason=_REJECTION_REASON)).filter(
        "reason IS NOT NULL"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each badge and date."""
    latest_df = (
        get_valid_changes(changes)
        .groupBy(*DAY_KEY)
        .agg(*named(edit=f"max({_EDIT_STRUCT})"))
    )
    return latest_df.select(*DAY_KEY, "edit.*")


def apply_roster_changes(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``roster`` with the latest change per key applied, without persisting the result."""
    latest_df = get_latest_changes(changes)
    upserts_df = latest_df.filter("change_kind = 'upsert'").select(*SHIFT_KEY)
    return join_summary(roster, latest_df, DAY_KEY, "left_anti").unionByName(upserts_df)


def roster_version_history(changes: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of changed roster days, with each version's validity period."""
    versions_df = (
        get_valid_changes(changes)
        .groupBy(*named(day="struct(employee_id, shift_date)", valid_from="changed_at"))
        .agg(*named(edit=f"max({_EDIT_STRUCT})"))
    )
    return (
        with_running_total(
            versions_df, "day", "valid_from", "int(edit.change_kind = 'upsert')"
        )
        .select("day.*", "edit.*", "*")
        .filter("change_kind = 'upsert'")
        .selectExpr(
            "change_id",
            *SHIFT_KEY,
            "int(total_before + 1) AS version_no",
            "valid_from",
            "next_at AS valid_to",
        )
    )


class StoredRoster:
    """The roster under ``store``, partitioned by week, with a quarantine for invalid changes.

    Each changed row records the last change applied, and deletes are kept as tombstones. This
    allows stale late-arriving changes and duplicate deliveries to be detected and ignored.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.table = KeyedTable(spark, f"{store}/roster", DAY_KEY, "week")
        self.quarantine = StoredTable(spark, f"{store}/quarantine")

    def start_from(self, roster: DataFrame) -> None:
        """Initialise the table from ``roster`` if it does not exist yet."""
        if not self.table.exists():
            metadata_columns = expr_columns(
                changed_at="CAST(NULL AS TIMESTAMP_NTZ)",
                change_id="CAST(NULL AS BIGINT)",
                change_kind="CAST(NULL AS STRING)",
                week=week_start("shift_date"),
            )
            self.table.upsert(roster.withColumns(metadata_columns))

    def apply(self, changes: DataFrame, rewrite: bool = False) -> None:
        """Upsert changes, which may arrive out of order. Appends one row per updated key.

        With ``rewrite``, the affected week partitions are rewritten for faster reads.
        """
        self._set_aside(get_rejected_changes(changes))
        latest_df = get_latest_changes(changes).withColumns(
            expr_columns(week=week_start("shift_date"))
        )
        # Superseded rows hold only older changes, so there is no need to deduplicate here.
        existing_df = self.table.read_parts(self.table.partitions_of(latest_df))
        applied_df = existing_df.filter("change_id IS NOT NULL").selectExpr(
            "employee_id AS badge",
            "shift_date AS day",
            "changed_at AS made",
            "change_id AS edit",
        )
        stale_condition = """employee_id = badge AND shift_date = day
            AND changed_at <= made AND (changed_at < made OR change_id <= edit)"""
        updates_df = materialize(
            latest_df.join(applied_df, F.expr(stale_condition), "left_anti")
        )
        if rewrite:
            self.table.rewrite(updates_df)
        elif not updates_df.isEmpty():
            self.table.upsert(updates_df)

    def read(self) -> DataFrame:
        """Return the current roster. ``change_id`` identifies a row's last change, if any."""
        active_df = self.table.read().filter("change_kind IS DISTINCT FROM 'delete'")
        return active_df.select(*SHIFT_KEY, "change_id")

    def _set_aside(self, rejected: DataFrame) -> None:
        if self.quarantine.exists():
            quarantined_df = self.quarantine.read().select("change_id")
            rejected = rejected.join(quarantined_df, "change_id", "left_anti")
            if rejected.isEmpty():
                return
        self.quarantine.append(rejected.distinct())

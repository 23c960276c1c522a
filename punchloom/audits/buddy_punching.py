"""Detect badges that repeatedly punch seconds apart, a sign that one person punches for several.

Two punches *co-occur* when different badges make them at the same terminal within a few seconds.
Punches are bucketed by terminal and by time slots of that length, so each punch is compared only
with its own bucket and the next.

A bucket normally holds a few punches, but a clock reset or bulk entry can put the whole workforce
into one. These *hot buckets* are handled separately to avoid a quadratic self-join. Candidate pairs
are limited to those that can still reach the minimum number of dates, and distinct badges are
paired before their punches are joined, so a burst from one badge is never joined with itself. No
qualifying pair is missed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import date_of, time_slot
from punchloom.operators.graphs import connected_components
from punchloom.operators.skew import join_summary
from punchloom.sources.workspace import materialize

_BUCKET_KEYS = ["slot", "terminal_id"]
_PAIR_KEYS = ["badge_a", "badge_b"]
_SALT_BUCKETS = 16


@dataclass(frozen=True)
class BuddyRule:
    """Thresholds for flagging a badge pair. ``crowd_size`` affects performance, not results."""

    seconds_apart: int = 5
    minimum_dates: int = 15
    crowd_size: int = 100


def buddy_punch_pairs(punches: DataFrame, rule: BuddyRule = BuddyRule()) -> DataFrame:
    """Return badge pairs whose punches co-occur on at least ``rule.minimum_dates`` dates."""
    bucketed = materialize(
        punches.select("employee_id", "punched_at", "terminal_id").dropna().distinct()
    ).withColumns(expr_columns(slot=time_slot("punched_at", rule.seconds_apart)))
    replicated = bucketed.withColumns(
        expr_columns(slot="explode(array(slot, slot + 1))")
    )
    bucket_counts = bucketed.groupBy(_BUCKET_KEYS).count()
    hot_buckets = materialize(
        bucket_counts.filter(f"count > {rule.crowd_size:d}").select(_BUCKET_KEYS)
    )

    co_occurrences = _count_co_occurrences(
        replicated,
        bucketed.join(hot_buckets, _BUCKET_KEYS, "left_anti"),
        _BUCKET_KEYS,
        rule,
    )
    if not hot_buckets.isEmpty():
        co_occurrences = materialize(co_occurrences)
        replicated, bucketed = (
            df.join(hot_buckets, _BUCKET_KEYS, "left_semi")
            for df in (replicated, bucketed)
        )
        pairing_groups = materialize(
            _assign_pairing_groups(replicated, co_occurrences, rule)
        )
        replicated = replicated.join(
            _hot_bucket_pairs(replicated, bucketed, pairing_groups),
            [*_BUCKET_KEYS, "employee_id"],
        )
        bucketed = bucketed.withColumns(expr_columns(partner="employee_id"))
        co_occurrences = co_occurrences.union(
            _count_co_occurrences(
                replicated, bucketed, [*_BUCKET_KEYS, "partner"], rule
            )
        )

    pairs = co_occurrences.groupBy(_PAIR_KEYS).agg(
        *named(
            meetings="sum(meetings)",
            meeting_dates="count(DISTINCT met_on)",
            first_date="min(met_on)",
            last_date="max(met_on)",
        )
    )
    return pairs.filter(f"meeting_dates >= {rule.minimum_dates:d}")


def _count_co_occurrences(
    left_punches: DataFrame,
    right_punches: DataFrame,
    join_keys: list[str],
    rule: BuddyRule,
) -> DataFrame:
    """Count co-occurrences per pair and date. Each is counted once, in the later punch's bucket."""
    earlier_punches = left_punches.selectExpr(
        *join_keys, "employee_id AS opener", "punched_at AS opened_at"
    )
    return (
        earlier_punches.hint("merge")
        .join(right_punches, join_keys)
        .filter("opener != employee_id")
        .filter(
            "opened_at < punched_at OR (opened_at = punched_at AND opener < employee_id)"
        )
        .filter(f"punched_at <= opened_at + INTERVAL {rule.seconds_apart:d} SECONDS")
        .groupBy(
            *named(
                badge_a="least(opener, employee_id)",
                badge_b="greatest(opener, employee_id)",
                met_on=date_of("opened_at"),
            )
        )
        .agg(*named(meetings="count(*)"))
    )


def _assign_pairing_groups(
    hot_punches: DataFrame, co_occurrences: DataFrame, rule: BuddyRule
) -> DataFrame:
    """Assign badges to pairing groups (``lane``) for hot buckets. A pair shares at most one group.

    Badges that appear in hot buckets on enough dates to qualify from those alone share a common
    group. Any other pair gets its own group if its ``co_occurrences`` outside hot buckets plus its
    candidate dates inside them can reach ``rule.minimum_dates``.
    """
    lookback_date = date_of(f"punched_at - INTERVAL {rule.seconds_apart:d} SECONDS")
    candidate_date_counts = (
        hot_punches.selectExpr(
            "employee_id",
            f"explode(array({date_of('punched_at')}, {lookback_date})) AS day",
        )
        .groupBy("employee_id")
        .agg(*named(chances="count(DISTINCT day)"))
    )
    min_dates = f"{rule.minimum_dates:d}"
    per_pair_groups = (
        co_occurrences.groupBy(_PAIR_KEYS)
        .count()
        .join(candidate_date_counts.toDF("badge_a", "chances_a"), "badge_a")
        .join(candidate_date_counts.toDF("badge_b", "chances_b"), "badge_b")
        .filter(
            f"least(chances_a, chances_b) BETWEEN {min_dates} - count AND {min_dates} - 1"
        )
        .selectExpr("array(badge_a, badge_b) AS lane")
        .selectExpr("explode(lane) AS employee_id", "lane")
    )
    common_group = candidate_date_counts.filter(f"chances >= {min_dates}").selectExpr(
        "employee_id", "array() AS lane"
    )
    return per_pair_groups.union(common_group)


def _hot_bucket_pairs(
    left_punches: DataFrame, right_punches: DataFrame, pairing_groups: DataFrame
) -> DataFrame:
    """Pair each badge with every ``partner`` in its bucket and group, salting the common group."""

    def get_bucket_badges(punches: DataFrame) -> DataFrame:
        return (
            punches.select(*_BUCKET_KEYS, "employee_id")
            .distinct()
            .join(pairing_groups, "employee_id")
        )

    num_salts = f"if(size(lane) = 0, {_SALT_BUCKETS}, 1)"
    left_badges = get_bucket_badges(left_punches).withColumns(
        expr_columns(salt=f"explode(sequence(0, {num_salts} - 1))")
    )
    right_badges = get_bucket_badges(right_punches).select(
        *_BUCKET_KEYS,
        "lane",
        *named(partner="employee_id", salt=f"pmod(hash(employee_id), {num_salts})"),
    )
    pairs = left_badges.hint("merge").join(
        right_badges, [*_BUCKET_KEYS, "lane", "salt"]
    )
    return pairs.filter("employee_id != partner").drop("lane", "salt")


def buddy_punch_groups(pairs: DataFrame) -> DataFrame:
    """Group badges into the connected components formed by suspicious pairs."""
    edges = materialize(pairs.select(_PAIR_KEYS))
    components = connected_components(edges).toDF("employee_id", "root")
    members = (
        edges.selectExpr("explode(array(badge_a, badge_b)) AS employee_id")
        .groupBy("employee_id")
        .agg(*named(partners="count(*)"))
        .join(components, "employee_id", "left")
        .withColumns(expr_columns(group_badge="coalesce(root, employee_id)"))
    )
    group_sizes = components.groupBy(*named(group_badge="root")).agg(
        *named(group_size="count(*) + 1")
    )
    return join_summary(members, group_sizes, ["group_badge"]).select(
        "employee_id", "group_badge", "group_size", "partners"
    )

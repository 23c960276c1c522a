"""Infer each badge's shift rotation and suggest shifts for dates missing from its roster.

A rotation is a cycle of days with the most frequent day plan at each position. The cycle length is
the one whose multiples give the best agreement between the roster and a lagged copy of itself.
Every lag between two rostered dates is a candidate, so only the history limits the cycle length.
"""

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import HOLIDAY, WEEKLY_OFF, normalize_shift_code
from punchloom.functions.time import date_of, elapsed, midnight
from punchloom.operators.matching import prune_punches_by_keys, compute_punch_stats
from punchloom.operators.sessions import filter_complete_punches
from punchloom.operators.skew import join_summary
from punchloom.plans.days import BADGE_DATE_WINDOW
from punchloom.sources.workspace import materialize

# With one bit per day, a period's bitmask fits in a positive long.
_PERIOD_DAYS = 63


def _build_day_plans(roster: DataFrame) -> DataFrame:
    """Serialize each rostered date's shifts to a JSON string, with times in minutes from midnight.

    Public holidays are excluded because they do not follow the rotation.
    """

    def minute_offset_sql(timestamp_col: str) -> str:
        offset = elapsed(midnight("shift_date"), timestamp_col, "MINUTE")
        return f"if(code = '{WEEKLY_OFF}', NULL, {offset})"

    shift_sql = f"struct(code, {minute_offset_sql('expected_in')} AS starts, {minute_offset_sql('expected_out')} AS ends)"
    return (
        roster.dropna(subset=["employee_id", "shift_date"])
        .withColumns(expr_columns(code=normalize_shift_code("shift")))
        .filter(
            f"code = '{WEEKLY_OFF}' OR (code != '{HOLIDAY}' AND expected_out > expected_in)"
        )
        .groupBy("employee_id", *named(day="unix_date(shift_date)"))
        .agg(*named(plan=f"to_json(sort_array(collect_set({shift_sql})))"))
    )


def _compute_lag_agreement(plans: DataFrame) -> DataFrame:
    """Count date ``pairs`` and those with the same plan (``agreeing``) per badge and ``distance``.

    Dates are packed into bitmasks per plan, and the masks for a null plan cover all dates. A bit
    shift and AND then count the pairs at each lag without a self-join on dates.
    """
    masks = (
        plans.selectExpr("employee_id", "day", "explode(array(plan, NULL)) AS plan")
        .groupBy("employee_id", "plan", *named(period=f"floor(day / {_PERIOD_DAYS})"))
        .agg(*named(dates=f"bit_or(shiftleft(1L, pmod(day, {_PERIOD_DAYS})))"))
        .groupBy("employee_id", "plan")
        .agg(*named(masks="collect_list(struct(period, dates))"))
    )
    shifted_mask = (
        "if(step < 0, shiftleft(later.dates, -step), shiftright(later.dates, step))"
    )
    return (
        masks.withColumns(expr_columns(earlier="explode(masks)"))
        .withColumns(expr_columns(later="explode(masks)"))
        .filter("earlier.period <= later.period")
        .withColumns(
            expr_columns(
                step=f"explode(sequence({1 - _PERIOD_DAYS}, {_PERIOD_DAYS - 1}))"
            )
        )
        .withColumns(
            expr_columns(
                distance=f"(later.period - earlier.period) * {_PERIOD_DAYS} + step",
                found=f"bit_count(earlier.dates & {shifted_mask})",
            )
        )
        .filter("distance > 0 AND found > 0")
        .groupBy("employee_id", "distance")
        .agg(
            *named(
                pairs="sum(nvl2(plan, 0, found))", agreeing="sum(nvl2(plan, found, 0))"
            )
        )
    )


def _detect_cycle_lengths(plans: DataFrame) -> DataFrame:
    """Estimate ``cycle_days`` for each badge with at least two dates.

    Multiples of a cycle have the same agreement rate as the cycle, but fewer date pairs.
    Subtracting an uncertainty penalty from each rate therefore favours the shortest.
    """
    factors = "filter(sequence(1, floor(sqrt(distance))), n -> distance % n = 0)"
    divisors = (
        f"array_distinct(flatten(transform({factors}, n -> array(n, distance div n))))"
    )
    return (
        _compute_lag_agreement(plans)
        .withColumns(expr_columns(cycle_days=f"explode({divisors})"))
        .groupBy("employee_id", "cycle_days")
        .agg(*named(fit="sum(agreeing) / sum(pairs) - 1.5 / sqrt(sum(pairs))"))
        .groupBy("employee_id")
        .agg(*named(cycle_days="int(min(struct(-fit, cycle_days)).cycle_days)"))
    )


def learn_rotations(roster: DataFrame) -> DataFrame:
    """Return the most frequent ``plan`` and its ``confidence`` per badge and cycle ``position``."""
    plans = materialize(_build_day_plans(roster))
    position_keys = ["employee_id", "cycle_days", "position"]
    return (
        plans.join(_detect_cycle_lengths(plans), "employee_id", "left")
        .fillna({"cycle_days": 1})
        .withColumns(expr_columns(position="pmod(day, cycle_days)"))
        .groupBy(*position_keys, "plan")
        .count()
        .groupBy(position_keys)
        .agg(
            *named(
                plan="min(struct(-count, plan)).plan",
                confidence="max(count) / (sum(count) + 1)",
            )
        )
    )


def find_unrostered_dates(roster: DataFrame, punches: DataFrame) -> DataFrame:
    """Return the gaps in each badge's roster, plus any other unrostered dates with punches.

    ``reason`` is set when no shift should be suggested: ``no_roster`` if the badge has no roster,
    or ``wrong_clock`` if every punch that day was received before its timestamp or over a year
    after it.
    """
    rostered_dates = roster.select("employee_id", "shift_date").dropna().distinct()
    gap_dates = (
        rostered_dates.withColumns(
            expr_columns(next_date=f"lead(shift_date) OVER ({BADGE_DATE_WINDOW})")
        )
        .filter("next_date > shift_date + 1")
        .selectExpr(
            "employee_id",
            "explode(sequence(shift_date + 1, next_date - 1)) AS shift_date",
        )
    )
    roster_bounds = rostered_dates.groupBy("employee_id").agg(
        *named(first="min(shift_date)", last="max(shift_date)")
    )
    has_clock_error = (
        "punched_at > received_at OR punched_at < received_at - INTERVAL 1 YEAR"
    )
    reason_sql = "CASE WHEN first IS NULL THEN 'no_roster' WHEN wrong_clock THEN 'wrong_clock' END"
    out_of_range_dates = (
        filter_complete_punches(punches)
        .groupBy("employee_id", *named(shift_date=date_of("punched_at")))
        .agg(*named(wrong_clock=f"bool_and(({has_clock_error}) IS TRUE)"))
        .join(roster_bounds, "employee_id", "left")
        .filter("(shift_date BETWEEN first AND last) IS NOT TRUE")
        .select("employee_id", "shift_date", *named(reason=reason_sql))
    )
    return out_of_range_dates.unionByName(gap_dates, allowMissingColumns=True)


def suggest_shifts(
    rotations: DataFrame, dates: DataFrame, punches: DataFrame
) -> DataFrame:
    """Suggest roster rows for all ``dates``, each with the ``punch_count`` it would match.

    A date without a suggestion has a null shift and a ``reason``, which is ``no_pattern`` if the
    roster has no history for that position in the rotation.
    """
    cycles = rotations.groupBy("employee_id").agg(*named(cycle_days="min(cycle_days)"))
    shifts_sql = (
        "from_json(plan, 'ARRAY<STRUCT<code: STRING, starts: BIGINT, ends: BIGINT>>')"
    )
    position_sql = "if(reason IS NULL, pmod(unix_date(shift_date), cycle_days), NULL)"
    suggestions = materialize(
        join_summary(dates, cycles, ["employee_id"], "left")
        .withColumns(expr_columns(position=position_sql))
        .join(rotations, ["employee_id", "cycle_days", "position"], "left")
        .selectExpr("*", f"inline_outer({shifts_sql})")
        .select(
            "employee_id",
            "shift_date",
            *named(
                shift="code",
                expected_in=f"{midnight('shift_date')} + INTERVAL 1 MINUTE * starts",
                expected_out=f"{midnight('shift_date')} + INTERVAL 1 MINUTE * ends",
            ),
            "cycle_days",
            "confidence",
            *named(reason="coalesce(reason, if(plan IS NULL, 'no_pattern', NULL))"),
        )
    )
    punch_stats = compute_punch_stats(
        suggestions, prune_punches_by_keys(punches, suggestions)
    )
    return punch_stats.drop("first_punch", "last_punch")

"""Predict the shift code actually worked from punch times.

Shifts are binned by arrival time and duration into grids of several resolutions. Each cell is
labelled with its most frequently rostered code, and a shift gets the label of its finest cell with
enough votes. Fitting is a single aggregation, and model size is independent of data size.
"""

from datetime import date

from pyspark.sql import DataFrame

from punchloom.functions.columns import named
from punchloom.functions.shifts import REST_LABELS, normalize_shift_code
from punchloom.functions.time import elapsed, midnight
from punchloom.operators.filters import filter_closed_days
from punchloom.operators.lookups import filter_by_badges
from punchloom.operators.matching import compute_punch_stats
from punchloom.sources.tables import Tables

# Bin widths in minutes for (arrival time, duration) at each level; None means a single bin.
# The last level has one cell containing every shift, so there is always a fallback prediction.
_GRID_RESOLUTIONS = ((15, 15), (30, 30), (60, 60), (180, 180), (60, None), (None, None))
_MINUTES_PER_DAY = 24 * 60
_MINIMUM_VOTES = 4


def select_worked_shifts(tables: Tables, as_of: date | None = None) -> DataFrame:
    """Return distinct closed shifts with at least two punch times, and their ``rostered_code``."""
    code = normalize_shift_code("shift")
    roster = filter_closed_days(tables.roster, as_of).filter(
        f"{code} NOT IN {REST_LABELS}"
    )
    punch_stats = compute_punch_stats(roster, tables.punches, keep_idle=False)
    return (
        filter_by_badges(
            punch_stats.filter("last_punch > first_punch"), tables.employees
        )
        .selectExpr(
            "employee_id",
            "shift_date",
            f"{code} AS rostered_code",
            "first_punch",
            "last_punch",
        )
        .distinct()
    )


def _grid_cell_sql(level: int) -> str:
    """Return SQL for a shift's numeric grid cell ID. Cells are centred on shift start times."""
    arrival = elapsed(midnight("first_punch"), "first_punch", "MINUTE")
    duration = elapsed("first_punch", "last_punch", "MINUTE")
    arrival_bin, duration_bin = (
        f"(({value} + {width // 2}) div {width})" if width else "0L"
        for value, width in zip((arrival, duration), _GRID_RESOLUTIONS[level])
    )
    return f"{arrival_bin} + {_MINUTES_PER_DAY} * {duration_bin}"


def fit_shift_codes(shifts: DataFrame) -> DataFrame:
    """Return the most frequent ``code`` for each ``level`` and ``cell`` with enough votes."""
    cells_sql = ", ".join(
        f"{level}, {_grid_cell_sql(level)}" for level in range(len(_GRID_RESOLUTIONS))
    )
    return (
        shifts.selectExpr(
            "rostered_code",
            f"stack({len(_GRID_RESOLUTIONS)}, {cells_sql}) AS (level, cell)",
        )
        .groupBy("level", "cell", "rostered_code")
        .count()
        .groupBy("level", "cell")
        .agg(
            *named(
                code="min(struct(-count, rostered_code)).rostered_code",
                votes="max(count)",
            )
        )
        .filter(f"votes >= {_MINIMUM_VOTES} OR level = {len(_GRID_RESOLUTIONS) - 1}")
    )


def predict_shift_codes(model: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add ``predicted_code``. A mismatch with the roster indicates a likely shift swap."""
    predictions = shifts
    levels = range(len(_GRID_RESOLUTIONS))
    for level in levels:
        cell_codes = model.filter(f"level = {level}").selectExpr(
            "cell", f"code AS code_{level}"
        )
        binned_shifts = predictions.selectExpr("*", f"{_grid_cell_sql(level)} AS cell")
        predictions = binned_shifts.join(cell_codes, "cell", "left").drop("cell")
    finest_code_sql = f"coalesce({', '.join(f'code_{level}' for level in levels)})"
    return predictions.select(*shifts.columns, *named(predicted_code=finest_code_sql))

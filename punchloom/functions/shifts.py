"""Constants and SQL expressions for roster shifts."""

# Roster labels for the two rest-day types. Matching is exact: 'holiday' is treated as a shift code.
HOLIDAY = "HOLIDAY"
WEEKLY_OFF = "WEEKLY OFF"

REST_LABELS = f"('{HOLIDAY}', '{WEEKLY_OFF}')"

IS_HOLIDAY = f"(shift <=> '{HOLIDAY}')"
IS_WEEKLY_OFF = f"(shift <=> '{WEEKLY_OFF}')"
IS_REST_DAY = f"({IS_HOLIDAY} OR {IS_WEEKLY_OFF})"
IS_WORKING_SHIFT = f"(NOT {IS_REST_DAY})"

# A shift with a null code counts as a working shift, but earns no regular overtime.
EARNS_REGULAR_OVERTIME = f"(shift IS NOT NULL AND {IS_WORKING_SHIFT})"

# Rostered shifts have no ID, so these columns form the natural key.
SHIFT_KEY = ("employee_id", "shift_date", "shift", "expected_in", "expected_out")


def normalize_shift_code(code: str) -> str:
    """Return SQL that uppercases and trims a shift code for policy lookups."""
    return f"trim(upper({code}))"

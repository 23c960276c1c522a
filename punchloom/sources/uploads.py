"""Parsing of time-clock log files, which hold one punch per line in tab-separated fields."""

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named

# Validates the timestamp format. The subsequent cast rejects invalid calendar dates.
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

_VALIDATION_SQL = """
    CASE WHEN time_text IS NULL THEN 'too_few_fields'
         WHEN badge = '' THEN 'no_badge'
         WHEN time_read IS NULL THEN 'bad_time'
         ELSE 'ok' END"""


def badge_field_sql(line_expr: str) -> str:
    """Return SQL that extracts the badge as :func:`parse_uploads` does, ignoring line endings."""
    return (
        rf"trim(substring_index(regexp_replace({line_expr}, r'\r?\n?\z', ''), '\t', 1))"
    )


def parse_uploads(clock_uploads: DataFrame) -> DataFrame:
    """Parse each non-empty ``line`` into a row with its ``verdict`` and, if ``ok``, its punch."""
    return (
        clock_uploads.selectExpr(
            "*", r"posexplode(split(file_text, '\n')) AS (position, line)"
        )
        .withColumns(expr_columns(line=r"regexp_replace(line, r'\r\z', '')"))
        .filter("line != ''")
        .withColumns(expr_columns(fields=r"split(line, '\t', 3)"))
        .withColumns(
            expr_columns(badge="trim(fields[0])", time_text="trim(get(fields, 1))")
        )
        .withColumns(expr_columns(time_read=f"""
                    if(time_text RLIKE r'{_TIME_PATTERN}',
                       try_cast(time_text AS TIMESTAMP_NTZ), NULL)"""))
        .withColumns(expr_columns(verdict=_VALIDATION_SQL))
        .select(
            "upload_id",
            *named(line_no="position + 1"),
            "terminal_id",
            "verdict",
            *named(
                employee_id="if(verdict = 'ok', badge, NULL)",
                punched_at="if(verdict = 'ok', time_read, NULL)",
            ),
            "received_at",
            "line",
        )
    )

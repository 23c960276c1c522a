"""The four reports as SQL table functions.

After :func:`register_reports`, a report can be used in any ``FROM`` clause::

    SELECT * FROM daily_report(filter_by => 'shift', search_term => 'night');
    SELECT * FROM monthly_grid(DATE '2025-06-01', DATE '2025-06-30');

Each function first finds the badges or days on the requested page, without reading punches (see
``sql_pages``). It filters the roster to those, and the punches to the badges and days of the
remaining shift windows. Only then are the two joined, under the same rules as in the Python
reports. Spark inlines the arguments, so filters are pushed down to the scans, and the required days
drive partition pruning when the punch table is partitioned by ``punch_date``.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from punchloom.functions.columns import select_list_sql
from punchloom.functions.shifts import SHIFT_KEY, normalize_shift_code
from punchloom.functions.text import contains_term_sql
from punchloom.operators import paging, summaries
from punchloom.operators.filters import SEARCH_FIELDS
from punchloom.operators.intervals import DAY_BUCKETS, MONTH_BUCKETS
from punchloom.operators.leave import join_leave_type, count_leave_overlaps
from punchloom.operators.lookups import (
    deduplicate_employees_with_counts,
    deduplicate_policies_with_counts,
)
from punchloom.operators.matching import PUNCH_AGGREGATES, WINDOW_COLUMNS, punch_window
from punchloom.operators.rules import net_duration
from punchloom.operators.sieve import SIEVE_WORDS, bloom_position_sql
from punchloom.plans.daily import DAILY_COLUMNS, PUNCH_COUNT_AS_INT, DailyPlan
from punchloom.plans.facts import (
    BREAK_SETTINGS,
    DAILY_SETTINGS,
    FACT_TABLES,
    WEIGHTED_PUNCH_COUNT,
)
from punchloom.plans.monthly import CALENDAR, GRID, PAGED_GRID, MonthlyReportSpec
from punchloom.plans.sql_pages import (
    PAGINATION_COLUMNS,
    Page,
    optional_filter_sql,
    sort_keys_sql,
)
from punchloom.sources.schemas import PUNCH_DATE
from punchloom.sources.tables import Tables

_PREFIX_LENGTHS = (*range(1, 17), 20, 24, 32, 48, 64, 128)

_DAILY_PARAMETERS = """
    employee_id STRING DEFAULT NULL, start_date DATE DEFAULT NULL, end_date DATE DEFAULT NULL,
    `limit` INT DEFAULT NULL, `offset` INT DEFAULT NULL,
    search_term STRING DEFAULT NULL, filter_by STRING DEFAULT NULL"""
_GRID_PARAMETERS = """
    start_date DATE DEFAULT NULL, end_date DATE DEFAULT NULL,
    employee_id STRING DEFAULT NULL, search_term STRING DEFAULT NULL"""
_PAGED_PARAMETERS = f"""{_GRID_PARAMETERS},
    `limit` INT DEFAULT {paging.MONTHLY_PAGE_ROWS}, `offset` INT DEFAULT 0"""


def register_reports(
    spark: SparkSession, tables: Tables, as_of: date | None = None
) -> None:
    """Register the four reports as temporary table functions over views named ``report_*``.

    They take the positional parameters of the Python reports, in the same order and with the same
    names and defaults. ``as_of`` is treated as today; if omitted, each call uses the current date.
    """
    tables.open_together(*FACT_TABLES, "leave_periods", "leave_types")
    for name, df in _build_views(tables).items():
        df.createOrReplaceTempView(f"report_{name}")
    badge_prefix = f"left(employee_id, {_choose_prefix_length(tables.employees)})"
    today = "current_date()" if as_of is None else f"DATE '{as_of.isoformat()}'"

    def register_function(function_name: str, parameters: str, body: str) -> None:
        header = f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}({parameters})"
        spark.sql(f"{header} RETURNS TABLE RETURN {body}")

    register_function(
        "daily_report", _DAILY_PARAMETERS, _daily_report_sql(today, badge_prefix)
    )
    register_function(
        "monthly_grid",
        _GRID_PARAMETERS,
        _full_monthly_report_sql("monthly_grid", GRID, today),
    )
    for function_name, spec in (
        ("monthly_grid_paged", PAGED_GRID),
        ("attendance_calendar", CALENDAR),
    ):
        register_function(
            function_name,
            _PAGED_PARAMETERS,
            _paged_monthly_report_sql(function_name, spec, today, badge_prefix),
        )


def _build_views(tables: Tables) -> dict[str, DataFrame]:
    """Build the views that the SQL functions join, with duplicate counts and time buckets."""
    date_column = PUNCH_DATE if PUNCH_DATE in tables.punches.columns else "punched_at"
    leave_with_type = join_leave_type(tables.leave_periods, tables.leave_types)
    return {
        "roster": tables.roster,
        "punches": DAY_BUCKETS.place(tables.punches, date_column).select(
            "employee_id", "punched_at", "block"
        ),
        "employees": deduplicate_employees_with_counts(tables.employees),
        "outline": DailyPlan().outline(tables),
        "daily_policies": deduplicate_policies_with_counts(
            tables.shift_policies, DAILY_SETTINGS
        ),
        "sheet_policies": deduplicate_policies_with_counts(
            tables.shift_policies, BREAK_SETTINGS
        ),
        "daily_leave": MONTH_BUCKETS.spread(
            leave_with_type, "leave_start", "leave_end"
        ),
        "sheet_leave": MONTH_BUCKETS.spread(
            count_leave_overlaps(tables.leave_periods), "leave_start", "leave_end"
        ),
    }


def _choose_prefix_length(employees: DataFrame) -> int:
    """Choose the prefix length that splits N badges into roughly sqrt(N) range buckets.

    Any length gives the same pages; this one balances the work of numbering their rows.
    """
    count_exprs = (
        f"approx_count_distinct(left(employee_id, {n}), 0.3)" for n in _PREFIX_LENGTHS
    )
    prefix_counts = employees.selectExpr(*count_exprs).first()
    return next(
        n
        for n, count in zip(_PREFIX_LENGTHS, prefix_counts)
        if count**2 >= prefix_counts[-1]
    )


def _group_by_sql(
    query: str, keys: Sequence[str], aggregates: Mapping[str, str]
) -> str:
    columns = ", ".join(keys)
    return f"SELECT {columns}, {select_list_sql(**aggregates)} FROM ({query}) GROUP BY {columns}"


def _punch_stats_sql(
    roster: str, carried: Sequence[str], can_match_punches: str, badge: str
) -> str:
    """Build SQL that aggregates punches per distinct ``roster`` row, keeping ``carried`` columns.

    Before the shuffle, punches pass through a Bloom filter of the badges needed on their day.
    Combined, the per-day filters are no larger than a single filter of ``SIEVE_WORDS`` words.
    """
    keys = (*SHIFT_KEY, *carried)
    # The three references to `shifts` share one scan only if they need the same rows and columns.
    # Hence the check on `copies`, and IS TRUE, which stops Spark from inferring a filter.
    roster = f"SELECT * FROM ({roster}) WHERE employee_id IS NOT NULL"
    shifts = _group_by_sql(roster, keys, {"copies": "count(*)"})
    day_buckets = f"if(copies > 0 AND {can_match_punches}, {DAY_BUCKETS.numbers(*WINDOW_COLUMNS)}, NULL)"
    word, mask = bloom_position_sql("employee_id", SIEVE_WORDS // DAY_BUCKETS.cycle)
    shift_punches = f"""
        SELECT /*+ MERGE(near) */ {", ".join(keys)}, copies, punched_at
        FROM near JOIN windows USING (badge_day, employee_id)
        WHERE (punched_at >= window_start AND punched_at <= window_end) IS TRUE
        UNION ALL
        SELECT {", ".join(keys)}, 0 * copies, NULL FROM shifts"""
    return f"""
        WITH shifts AS ({shifts}),
        windows AS (
            SELECT *, pmod(day, {DAY_BUCKETS.cycle}) AS block, xxhash64(employee_id, block) AS badge_day
            FROM ({punch_window("SELECT * FROM shifts")})
            LATERAL VIEW explode({day_buckets}) AS day
        ), wanted AS (
            SELECT block, {word} AS word, bit_or({mask}) AS bits FROM windows GROUP BY 1, 2
        ), near AS (
            SELECT /*+ BROADCAST(wanted) */ *, xxhash64(employee_id, block) AS badge_day
            FROM report_punches AS punches LEFT SEMI JOIN wanted
                ON punches.block = wanted.block AND {word} = word AND ({mask} & ~bits) = 0
            WHERE {optional_filter_sql(badge, f"punches.employee_id = {badge}")}
        )
        {_group_by_sql(shift_punches, keys, PUNCH_AGGREGATES)}"""


def _facts(punch_stats: str, employees: str, report_type: str) -> str:
    """Build SQL adding employees, net time and a report's policies and leave to punch stats."""
    return net_duration(f"""
        SELECT * EXCEPT (punch_count, away.person_id), {WEIGHTED_PUNCH_COUNT} AS punch_count,
            leave_start IS NOT NULL AS on_leave
        FROM ({punch_stats})
        LEFT JOIN report_{report_type}_policies ON {normalize_shift_code("shift")} = policy_code
        JOIN ({employees}) AS holders USING (employee_id)
        LEFT JOIN report_{report_type}_leave AS away
            ON away.person_id = holders.person_id AND away.block = {MONTH_BUCKETS.block("shift_date")}
            AND shift_date >= leave_start AND shift_date <= leave_end""")


def _daily_report_sql(today: str, badge_prefix: str) -> str:
    badge = "daily_report.employee_id"
    term = "daily_report.search_term"
    search_cases = " ".join(
        f"WHEN '{field}' THEN {contains_term_sql(f'shown.{field}', term)}"
        for field in SEARCH_FIELDS
    )
    search_filter = optional_filter_sql(
        term, f"CASE coalesce(filter_by, 'all') WHEN 'all' THEN true {search_cases} END"
    )
    roster_filter = " AND ".join(
        (
            optional_filter_sql(badge, f"shown.employee_id = {badge}"),
            optional_filter_sql("start_date", "shift_date >= start_date"),
            optional_filter_sql("end_date", "shift_date <= end_date"),
        )
    )
    limit = f"coalesce(`limit`, {paging.DAILY_PAGE_ROWS})"
    offset = "`offset`"
    # A single badge's row count depends on its punches, so match all its days before paginating.
    roster_page = Page(
        f"if({badge} IS NULL, {limit}, NULL)", f"if({badge} IS NULL, {offset}, 0)"
    )
    roster = roster_page.narrowed(
        f"SELECT * FROM report_roster AS shown WHERE {roster_filter}",
        outline=f"SELECT * FROM report_outline AS shown WHERE {roster_filter} AND {search_filter}",
        keys=paging.SHIFT_ORDER,
        stretch=f"struct(shift_date IS NULL, shift_date, {badge_prefix})",
    )
    punch_stats = _punch_stats_sql(
        roster, PAGINATION_COLUMNS, f"shift_date < {today}", badge
    )
    report_rows = DailyPlan().judged(
        _facts(punch_stats, "SELECT * FROM report_employees", "daily")
    )

    sort_keys = sort_keys_sql(paging.shift_sort_columns(DAILY_COLUMNS))
    columns = select_list_sql(
        **{name: name for name in DAILY_COLUMNS} | {"punch_count": PUNCH_COUNT_AS_INT}
    )
    return f"""
        SELECT {columns}, total_records
        FROM (
            SELECT *, if({badge} IS NULL, start, 0) + row_number() OVER (
                    PARTITION BY employee_id, if({badge} IS NULL, shift_date, NULL) ORDER BY {sort_keys}
                ) AS place,
                if({badge} IS NULL, all_rows, count(*) OVER (PARTITION BY employee_id))
                    AS total_records
            FROM ({report_rows}) AS shown
            WHERE {search_filter} AND {optional_filter_sql(badge, "punch_count > 0")}
        )
        WHERE {Page(limit, offset).touches("place", "place")}
        ORDER BY {sort_keys}"""


def _monthly_inputs_sql(function_name: str, today: str) -> tuple[str, str]:
    """Build the roster and employee queries, filtered by a monthly function's arguments."""
    badge = f"{function_name}.employee_id"
    term = f"{function_name}.search_term"
    search_filter = " OR ".join(
        contains_term_sql(f"shown.{key}", term) for key in paging.EMPLOYEE_ORDER
    )
    badge_filter = optional_filter_sql(badge, f"shown.employee_id = {badge}")
    roster = f"""
        SELECT * FROM report_roster AS shown
        WHERE shift_date >= coalesce(start_date, trunc({today}, 'month'))
            AND shift_date <= coalesce(end_date, last_day({today})) AND {badge_filter}"""
    employees = f"""
        SELECT * FROM report_employees AS shown WHERE {badge_filter} AND {optional_filter_sql(term, search_filter)}"""
    return roster, employees


def _full_monthly_report_sql(
    function_name: str, spec: MonthlyReportSpec, today: str
) -> str:
    roster, employees = _monthly_inputs_sql(function_name, today)
    summary = _employee_summary_sql(
        function_name,
        spec,
        _filter_by_badges_sql(roster, employees),
        employees,
        carried=(),
    )
    return f"{summary} ORDER BY {sort_keys_sql(paging.EMPLOYEE_ORDER)}"


def _paged_monthly_report_sql(
    function_name: str, spec: MonthlyReportSpec, today: str, badge_prefix: str
) -> str:
    roster, employees = _monthly_inputs_sql(function_name, today)
    page = Page("`limit`", "`offset`")
    sort_keys = sort_keys_sql(paging.EMPLOYEE_ORDER)
    rostered_employees = _filter_by_badges_sql(
        _distinct_employees_sql(employees), roster
    )
    roster = page.narrowed(
        roster, outline=rostered_employees, keys=["employee_id"], stretch=badge_prefix
    )
    return f"""
        SELECT * EXCEPT (start, all_rows, place), int(all_rows) AS total_count
        FROM (
            SELECT *, start + row_number() OVER (PARTITION BY employee_id ORDER BY {sort_keys}) AS place
            FROM ({_employee_summary_sql(function_name, spec, roster, employees, PAGINATION_COLUMNS)})
        )
        WHERE {page.touches("place", "place")}
        ORDER BY {sort_keys}"""


def _employee_summary_sql(
    function_name: str,
    spec: MonthlyReportSpec,
    roster: str,
    employees: str,
    carried: Sequence[str],
) -> str:
    """Build SQL that returns each (badge, name) pair with its daily cells and totals."""
    can_match_punches = "true" if spec.match_null_shift else "shift IS NOT NULL"
    punch_stats = _punch_stats_sql(
        roster, carried, can_match_punches, f"{function_name}.employee_id"
    )
    days = spec.judged(_facts(punch_stats, employees, "sheet"))
    keys = ("employee_id", *carried)
    if spec is CALENDAR:
        date_summary = _group_by_sql(
            days, (*keys, "shift_date"), summaries.DATE_AGGREGATES
        )
        badge_summary = _group_by_sql(date_summary, keys, summaries.CALENDAR_AGGREGATES)
    else:
        badge_summary = _group_by_sql(days, keys, summaries.GRID_AGGREGATES)
    return f"SELECT * FROM ({_distinct_employees_sql(employees)}) JOIN ({badge_summary}) USING (employee_id)"


def _distinct_employees_sql(employees: str) -> str:
    return f"SELECT DISTINCT employee_id, name FROM ({employees})"


def _filter_by_badges_sql(query: str, badge_source: str) -> str:
    badges = f"SELECT DISTINCT employee_id FROM ({badge_source})"
    return f"SELECT * FROM ({query}) JOIN ({badges}) USING (employee_id)"

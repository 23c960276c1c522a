"""Calendar helpers for job parameters."""

from datetime import date, timedelta

# Jobs are pinned to a reporting date so that reruns are reproducible. This default applies when
# a job is called from Python without ``as_of``; the CLI passes the current date instead.
DEFAULT_AS_OF = date(2025, 6, 25)


def first_of_month(day: date) -> date:
    return day.replace(day=1)


def next_month(day: date) -> date:
    """Return the first day of the following month."""
    return first_of_month(first_of_month(day) + timedelta(days=31))


def last_of_month(day: date) -> date:
    return next_month(day) - timedelta(days=1)


def months_between(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month from ``start_date``'s month through ``end_date``'s."""
    months, month = [], first_of_month(start_date)
    while month <= end_date:
        months.append(month)
        month = next_month(month)
    return months

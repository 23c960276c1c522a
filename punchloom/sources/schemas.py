"""Declared schemas of the source tables. All columns are nullable and rows may be duplicated."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "roster": _build_schema(
        employee_id=StringType(),
        shift_date=DateType(),
        shift=StringType(),
        expected_in=TimestampNTZType(),
        expected_out=TimestampNTZType(),
    ),
    "employees": _build_schema(
        person_id=LongType(),
        employee_id=StringType(),
        name=StringType(),
        department=StringType(),
        manager_id=LongType(),
    ),
    "punches": _build_schema(
        employee_id=StringType(),
        punched_at=TimestampNTZType(),
        terminal_id=LongType(),
        received_at=TimestampNTZType(),
    ),
    "shift_policies": _build_schema(
        shift_code=StringType(),
        deduct_break=BooleanType(),
        break_minutes=IntegerType(),
        ot_grace_minutes=IntegerType(),
        break_time_applied=BooleanType(),
    ),
    "leave_periods": _build_schema(
        person_id=LongType(),
        leave_start=DateType(),
        leave_end=DateType(),
        leave_type_id=LongType(),
    ),
    "leave_types": _build_schema(leave_type_id=LongType(), leave_name=StringType()),
    "roster_changes": _build_schema(
        change_id=LongType(),
        changed_at=TimestampNTZType(),
        change_kind=StringType(),
        employee_id=StringType(),
        shift_date=DateType(),
        shift=StringType(),
        expected_in=TimestampNTZType(),
        expected_out=TimestampNTZType(),
    ),
    "clock_uploads": _build_schema(
        upload_id=LongType(),
        terminal_id=LongType(),
        received_at=TimestampNTZType(),
        file_text=StringType(),
    ),
}

# Tables read by the reports. The other two are change feeds for these tables.
REPORT_TABLES = (
    "roster",
    "employees",
    "punches",
    "shift_policies",
    "leave_periods",
    "leave_types",
)

# Columns not required by the four reports. If missing, they are filled with nulls on load.
OPTIONAL_COLUMNS = {
    "employees": {"department", "manager_id"},
    "punches": {"terminal_id", "received_at"},
    "shift_policies": {"break_time_applied"},
}

# Optional partition column for punches: the date of punched_at. It is preserved when present so
# that reports over a date range can use partition pruning.
PUNCH_DATE = "punch_date"

# Column names used by the time-clock database, accepted as aliases on load.
COLUMN_ALIASES = {
    "roster": {
        "employee_id": "EMPID",
        "shift_date": "PDATE",
        "shift": "SHIFT",
        "expected_in": "INPUNCH",
        "expected_out": "OUTPUNCH",
    },
    "employees": {"person_id": "id"},
    "punches": {"punched_at": "datetime"},
    "shift_policies": {
        "break_minutes": "break_time",
        "ot_grace_minutes": "ot_starts_after",
    },
    "leave_periods": {
        "person_id": "employee_id",
        "leave_start": "leave_start_date",
        "leave_end": "leave_end_date",
    },
    "leave_types": {"leave_type_id": "id"},
}


def check_schema(table: str, actual: StructType) -> None:
    """Raise :class:`SchemaError` if a declared column is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: " + "; ".join(errors))

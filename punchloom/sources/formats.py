"""File formats, with the read and write options needed for a lossless round trip."""

import uuid
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet", {"compression": "zstd"})

JSON_LINES = FileFormat("json", {"ignoreNullFields": "false"}, {"mode": "FAILFAST"})

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# RFC 4180 quoting. A null is an empty field and an empty string is a pair of quotes.
CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "lineSep": "\n",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        # Validate each file's header against the schema instead of relying on column order.
        "enforceSchema": "false",
        # Spark reads any string equal to nullValue as null, quoted or not. A random sentinel that
        # appears in no file ensures that only empty fields are read as null.
        "nullValue": uuid.uuid4().hex,
    },
)

"""Reference SQL definitions of the job results.

Each package's ``sql`` directory holds a DuckDB statement for every job whose result can be
specified exactly. The statements use naive joins and no tuning, so they serve as both a readable
specification and an independent test oracle. A ``-- uses: a, b`` line declares the other
statements that a statement reads as tables. A ``{{a}}`` placeholder inlines a statement so that it
can be re-evaluated against modified tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in _resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )


def has_definition(name: str) -> bool:
    return name in _load_statements()


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over views named after the source tables."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_statements()[dep]})" for dep in _resolve_dependencies(name)
    )
    ctes = _PLACEHOLDER_PATTERN.sub(lambda match: build_definition_sql(match[1]), ctes)
    return f"WITH {ctes}\nSELECT * FROM {name}"

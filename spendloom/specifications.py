"""Reference SQL queries that specify each job's expected output.

A ``.sql`` file next to a job defines its result in DuckDB SQL, written for clarity rather than scale. The tests
compare each job's output with its reference query. ``${name}`` includes the contents of ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_specification(name: str) -> bool:
    return name in _find_sql_files()


def load_specification(name: str) -> str:
    """Return the query for ``name`` with includes expanded. It reads from views named after the source tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{load_specification(match[1])}", sql)

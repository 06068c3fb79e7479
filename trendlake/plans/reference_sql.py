"""Reference SQL for DuckDB, one ``.sql`` file per job, kept beside the jobs.

Each statement states a job's result over the tables registered as DuckDB
views under their table names. ``{name}`` inside a statement stands for the
statement of another file, as ``{unified_silver}`` does for the union of the
three Silver sources. Tests run these statements and compare them with the
Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _filled(name: str) -> str:
    return re.sub(r"\{([a-z_]+)\}", lambda m: f"({_filled(m[1]).strip().rstrip(';')})", _read(name))


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB statement, with the statements that it builds on filled in."""
    return {path.stem: _filled(path.stem) for path in sorted(SQL_DIR.glob("*.sql"))}

"""Reference SQL for the jobs whose result SQL can state.

Each ``sql/NAME.sql`` file computes what job ``NAME`` returns, over the input
tables registered as views under their own names (DuckDB dialect). The tests
run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

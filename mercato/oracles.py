"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``plans/sql/<job>.sql`` file is a DuckDB query over the raw tables
registered as views under their own names; the test suite runs it next to the
Spark job and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def load_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_sql()

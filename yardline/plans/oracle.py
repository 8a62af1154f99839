"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, in DuckDB over the feeds registered as
views under their own names, what the job of the same name returns. Tests
compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""Reference SQL (DuckDB dialect) for the jobs whose result is fully determined by their inputs.

Each ``sql/<job>.sql`` file states what the job of the same name returns, over the
raw tables registered as views under their own names. Tests run the SQL in DuckDB
and compare it with the Spark job row for row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""Reference SQL for the jobs, one ``<job>.sql`` file each, written for DuckDB.

Each file states in plain SQL what the job of the same name returns, over the
tables registered as views under their own names. The tests run both and
compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Every job's reference SQL by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

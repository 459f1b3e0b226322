"""DuckDB SQL stating the result of jobs that have a fixed answer.

Each job's SQL lives beside the jobs as ``sql/<job name>.sql`` and reads the
landed tables as views named after them. The test suite runs it on DuckDB
and compares it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""Independent SQL definitions of the named jobs.

Each ``<job>.sql`` file beside the job's operator code states, in plain SQL
over the raw tables (registered as views under their table names), what the
job returns. The tests run them in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def sql_text(name: str) -> str:
    path = sql_files().get(name)
    if path is None:
        raise KeyError(f"no SQL definition for {name!r}")
    return path.read_text()


def all_sql() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}

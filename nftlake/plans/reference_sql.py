"""SQL statements of what several queries return, for checking them on DuckDB.

Each ``sql/<query>.sql`` file states one query's full result over the
stored tables registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Query name to its SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""SQL statements of what some jobs return, over the tables registered as views.

Each ``sql/<job>.sql`` file states the result of the job of that name
independently of the Spark code, for testing it against another engine
(DuckDB). The statements read the views ``recordings``, ``model_scores``,
``model_catalog`` and ``requests``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Job name to SQL text, for every statement shipped with the library."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

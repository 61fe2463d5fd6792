"""DuckDB statements that state what a report returns, one ``.sql`` file per report.

Each statement reads the input tables registered as views under their own
names (``census_sections``, ``boundaries``, ``provinces``,
``indicator_codes``) and returns the same rows as the report of that name.
They are the independent check of the Spark reports in the test suite.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def statement(name: str) -> str:
    """The statement of report ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """Every statement, keyed by report name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""Reports, checks and loaders as DataFrame plans.

Each report also has a reference SQL statement (``sql/<name>.sql``), written
for DuckDB over the extract tables registered under their own names.  The SQL
states what the report returns in a second, independent form and is used to
test the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Text of the reference SQL statement for report ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))

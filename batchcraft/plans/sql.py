"""Reference SQL statements kept beside the jobs they describe.

Each .sql file in this folder states what one job returns, in SQL over views named
after the raw tables; the tests run them in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The text of `<name>.sql` from this folder."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

"""Reference SQL for the operators, one file per query, written for DuckDB.

Each file states what its query returns over the same tables registered as
views under their own names; the test suite compares the Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

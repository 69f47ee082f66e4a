"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``<report>.sql`` file computes the same rows as the report of that
name over views named like the tables (``flats``, ``advertisement``,
``city``, ``settlement_type``). Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

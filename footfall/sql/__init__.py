"""Independent SQL for the jobs, for DuckDB over the same tables.

Each ``<job>.sql`` states what the job of that name returns, written
independently of the Spark plan (zeros are materialized, medians and
deviations come from DuckDB's own aggregates).  Tests run both and compare.
Tables are expected as views named after them (``places``,
``weekly_patterns``, ``image_boxes``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()

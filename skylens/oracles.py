"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``plans/sql/<report>.sql`` file is written over the stored tables,
registered as views under their names (logs, spans, metric_points, ...).
Tests run the file in DuckDB and the report in Spark and compare results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load()

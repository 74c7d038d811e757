"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``{query}.sql`` reads views named after the tables (``market_panel``,
``public_holidays``, ``feed_extracts``, ...). The tests run these statements in
DuckDB over the same Parquet files and compare them with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text for every reference statement in this folder."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}

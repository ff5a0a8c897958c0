"""Reference SQL for DuckDB, one ``.sql`` file per query in ``plans/sql``, used to test the jobs."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Results that are means of many non-exact doubles: another engine sums in another order, so
# they agree only to rounding, not bit for bit.
ORDER_SENSITIVE = ("kmeans_round_history", "kmeans_single_round", "kmeans_two_clusters")


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every query that has a reference statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def bit_exact_reference_sql() -> dict[str, str]:
    """The reference statements whose results another engine reproduces exactly."""
    return {k: v for k, v in reference_sql().items() if k not in ORDER_SENSITIVE}

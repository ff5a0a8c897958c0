"""Sinks: result tables as text part files in each job's line layout, or as Parquet.

Text output refuses to replace an existing folder unless ``mode="overwrite"`` is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAB = "\t"


def _plain(c: Column) -> Column:
    """Render a value as plain text (integers and doubles as Java would print them)."""
    return c.cast("string")


def write_text(df: DataFrame, path: str, line: Column, mode: str = "errorifexists", order: list | None = None,
               single_file: bool = False) -> None:
    """Write one text line per row, built by the column expression ``line``.

    ``mode`` is ``"errorifexists"`` (the default: never overwrite silently) or ``"overwrite"``.
    ``order`` sorts rows first; ``single_file`` writes one part file, for the few small
    reports (such as a top-k) whose line order matters.
    """
    out = df
    if order:
        out = out.orderBy(*order)
    out = out.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a result as Parquet."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def key_tab_value(key: Column, value: Column) -> Column:
    """``key<TAB>value``."""
    return F.concat(_plain(key), F.lit(TAB), _plain(value))


def tuple_text(*parts: Column) -> Column:
    """``(a,b)`` as printed for a pair."""
    return F.concat(F.lit("("), F.concat_ws(",", *[_plain(p) for p in parts]), F.lit(")"))

"""Selection, token explosion, joins and bag union.

Joins aggregate the lookup side before joining, so a hot key on the big side never meets a
multiplied right side. A side is broadcast only after its row count has been checked against a
bound; otherwise the join stays a shuffle join and adaptive execution may still convert it at run
time from measured sizes, or split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.text import java_split
from tessera.session import checkpoint_dir

# Lookup tables are broadcast only under both bounds, measured before the join.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 1024 * 1024


def select_where(df: DataFrame, columns: Sequence[str | Column], predicate: Column) -> DataFrame:
    """Keep rows matching ``predicate`` and project ``columns``; duplicates stay. A narrow stage."""
    return df.where(predicate).select(*columns)


def filter_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Keep rows whose ``column`` contains ``needle`` (case-sensitive substring)."""
    return df.where(F.col(column).contains(needle))


def explode_tokens(df: DataFrame, column: str, sep: str, out: str = "token", keep: Sequence[str] = ()) -> DataFrame:
    """One row per field of ``column`` split like ``String.split`` on ``sep``."""
    return df.select(*keep, F.explode(java_split(F.col(column), sep)).alias(out))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES,
                       stored: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast when one aggregate proves it small in rows and in bytes.

    The byte measure is the UTF-8 length of every string value plus 8 bytes for every other
    value, a lower bound of the in-memory size; otherwise the join stays a shuffle join. ``df`` is
    stored first, so that measuring and joining it do not compute it twice; ``stored`` says that it
    already is.
    """
    if not stored:
        checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
    sizes = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            sizes.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    row_bytes = sizes[0] if sizes else F.lit(0)
    for extra in sizes[1:]:
        row_bytes = row_bytes + extra
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes.cast("long")).alias("bytes")).first()
    rows, size = stats["rows"], stats["bytes"] or 0
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def inner_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner equi-join; duplicate keys multiply and unmatched rows vanish."""
    return left.join(right, on, "inner")


def lookup_join(left: DataFrame, right: DataFrame, on: str, value: str, default: object = "",
                max_broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Left outer, many-to-one lookup: exactly one output row per left row.

    Among right rows with the same key the greatest ``value`` wins; a left row without a match
    gets ``default``. The right side is reduced to one row per key first, so it is at most as
    large as its key set, and broadcast when that is proven small.
    """
    one = right.groupBy(on).agg(F.max(value).alias(value))
    one = broadcast_if_small(one, max_broadcast_rows)
    joined = left.join(one, on, "left")
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def join_mean(items: DataFrame, facts: DataFrame, on: str, value: str, default: float = 0.0,
              count_name: str = "ratings", mean_name: str = "mean_rating") -> DataFrame:
    """Attach to every item the count and mean of its facts; items without facts get 0 and ``default``.

    Facts are aggregated per key before the join (partial aggregation happens map-side), so a key
    holding a large share of the facts costs one row in the join.
    """
    stats = facts.groupBy(on).agg(F.count(F.lit(1)).alias(count_name), F.avg(value).alias(mean_name))
    joined = items.join(stats, on, "left")
    return joined.withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint")).withColumn(
        mean_name, F.coalesce(F.col(mean_name), F.lit(float(default)))
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    if not dfs:
        raise ValueError("union_all needs at least one frame")
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out

"""Top-k, per-group top-k, and full ranking within groups.

* ``top_k`` plans as ``TakeOrderedAndProject``: each task keeps its k best rows and one task
  merges them.
* ``top_k_per_group`` filters ``row_number() <= k``; Spark inserts a partial ``WindowGroupLimit``
  before the shuffle, so a hot group sends at most k rows per task.
* ``rank_within_groups`` numbers every row of every group. When no group exceeds a row bound it
  is a plain window. Otherwise the rows are sorted globally (range partitioning splits a hot group
  over many tasks), frozen with a reliable checkpoint, and each row's position is its offset in
  its task plus the sizes of the group's slices in earlier tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

# Groups up to this many rows are ranked by one task; larger ones are split.
HOT_GROUP_ROWS = 5_000_000


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def top_k(df: DataFrame, order: Sequence[str | Column], k: int, rank: str = "rank") -> DataFrame:
    """The k first rows by ``order`` with their 1-based ``rank``. Fewer only if fewer rows exist."""
    if k < 1:
        raise ValueError("k must be at least 1")
    order = _cols(order)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The k first rows of every group by ``order``, with their 1-based ``rank``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def rank_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str = "position",
                       hot_group_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Every row with its 1-based position within its group by ``order`` (equal rows take consecutive positions)."""
    order = _cols(order)
    # Stored once, so that measuring the groups and ranking them do not compute the rows twice.
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    biggest = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if biggest <= hot_group_rows:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w))
    return _split_rank(df, list(keys), order, name)


def _split_rank(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    columns = df.columns
    ordered = df.orderBy(*[F.col(k) for k in keys], *order)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq")
    ).checkpoint(eager=True)
    slices = tagged.groupBy(*keys, "_part").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col("_part").alias("_p"),
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
    )
    cond = [tagged[k].eqNullSafe(slices[f"_k{i}"]) for i, k in enumerate(keys)] + [tagged["_part"] == slices["_p"]]
    joined = tagged.join(slices, cond, "inner")
    position = (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int")
    return joined.select(*[tagged[c] for c in columns], position.alias(name))

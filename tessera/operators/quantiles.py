"""Exact quantiles by repeated range counting, without a sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import broadcast_if_small
from tessera.session import checkpoint_dir

SLOTS = 1024


def exact_quantiles(df: DataFrame, percents: Sequence[int], slots: int = SLOTS) -> DataFrame:
    """``key, rows, percent, value``: the value at position ``rows * percent / 100``, rounded up, of each key in ascending order.

    ``df`` has ``key`` (null is a key of its own) and ``value``, a double; null and non-finite values are left out. Each round
    cuts the range that still holds a quantile into ``slots`` equal parts, counts them, and goes on with the least and
    greatest value of the part that holds it, until both are the same. Tasks count before the shuffle, so a
    key with most of the rows costs each task no more than ``slots`` rows for each quantile.
    """
    checkpoint_dir(df.sparkSession)
    # Read once a round: stored, so that the rows are not computed again.
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf"))
    values = df.where(finite).select("key", "value").checkpoint()
    sizes = values.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.min("value").alias("low"), F.max("value").alias("high"))
    asked = sizes.select("key", "rows", F.explode(F.array(*[F.lit(p) for p in percents])).alias("percent"), "low", "high")
    ranges = asked.withColumn("position", F.expr("(rows * percent + 99) div 100")).checkpoint()
    found = ranges.where("low = high")
    ranges = ranges.where("low < high")
    while not ranges.isEmpty():
        wanted = broadcast_if_small(ranges.withColumnRenamed("key", "of"), stored=True)
        within = values.join(wanted, F.col("key").eqNullSafe(F.col("of")) & F.col("value").between(F.col("low"), F.col("high")))
        # Halves, because the whole range may exceed the largest double.
        share = (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        group = ["key", "rows", "percent", "position"]
        counted = within.groupBy(*group, F.floor(share * slots).alias("slot")).agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        up_to = F.sum("n").over(Window.partitionBy("key", "percent").orderBy("slot"))
        holding = counted.withColumn("before", up_to - F.col("n")).where("before < position and position <= before + n")
        narrowed = holding.select("key", "rows", "percent", "low", "high", (F.col("position") - F.col("before")).alias("position")).checkpoint()
        found = found.unionByName(narrowed.where("low = high"))
        ranges = narrowed.where("low < high")
    return found.select("key", "rows", "percent", F.col("low").alias("value"))

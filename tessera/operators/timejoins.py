"""Joins on time: the latest earlier row, and all intervals that hold a moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.relational import broadcast_if_small
from tessera.session import checkpoint_dir


def latest_before(moments: DataFrame, facts: DataFrame) -> DataFrame:
    """``row, fact_at, value``: for each row of ``moments``, the latest fact of its key strictly before it.

    ``moments`` has ``key, at, row``; ``facts`` has ``key, at, value``, of which the greatest value counts where several
    have the same time. Both are merged in one global order, cut into ranges: a key with most of the rows spans
    many tasks, and a range's first rows fall back on the last fact that the ranges before it saw of their key.
    Rows with a null key or time get no fact; facts with a null in any column are ignored.
    """
    checkpoint_dir(moments.sparkSession)
    known = facts.where("key is not null and at is not null and value is not null").groupBy("key", "at").agg(F.max("value").alias("value"))
    timed = F.col("key").isNotNull() & F.col("at").isNotNull()
    # At the same time, moments come before facts.
    merged = moments.where(timed).select("key", "at", F.lit(False).alias("is_fact"), "row", F.lit(None).alias("fact")).union(
        known.select("key", "at", F.lit(True), F.lit(None), F.struct("at", "value")))
    ordered = merged.repartitionByRange("key", "at").sortWithinPartitions("key", "at", "is_fact")
    stored = ordered.withColumn("range", F.spark_partition_id()).checkpoint()
    ends = stored.groupBy("range", "key").agg(F.max("fact").alias("last"))
    spanning = ends.groupBy("key").agg(F.count(F.lit(1)).alias("ranges")).where("ranges > 1").select("key")
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # At most two keys of a range reach beyond it.
    carried = ends.join(broadcast_if_small(spanning), "key").select("range", "key", F.max("last").over(earlier).alias("carried"))
    within = Window.partitionBy("range", "key").orderBy("at", "is_fact").rowsBetween(Window.unboundedPreceding, 0)
    found = stored.withColumn("latest", F.last("fact", True).over(within)).where("not is_fact")
    latest = F.coalesce("latest", "carried")
    joined = found.join(broadcast_if_small(carried), ["range", "key"], "left").select(
        "row", latest.getField("at").alias("fact_at"), latest.getField("value").alias("value"))
    return joined.union(moments.where(~timed).select("row", F.lit(None), F.lit(None)))


def _shifted(value: Column, level: Column, up: bool) -> Column:
    """``value`` divided by 2**level, rounded up or down."""
    return -F.call_function("shiftright", -value, level) if up else F.call_function("shiftright", value, level)


def intervals_around(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """``point, interval``: every point with every interval of its key that holds it.

    ``points`` has ``key, at, point``; ``intervals`` has ``key, first, end, interval``, the end not included; times are
    whole numbers. An interval is cut into the fewest aligned blocks of 1, 2, 4, ... units, at most two of each size,
    and a point lies in one block of each size. So both meet by equality of key, size and block, exactly once, however
    long the interval. Rows with a null key or time, and empty intervals, are in no pair.

    The sides are many times larger than Spark estimates them, which leaves out the rows that a list gives. So the
    join is told to sort both; otherwise it may send one of them whole to the driver and to every task.
    """
    proper = intervals.where("key is not null and first < end")
    longest = proper.agg(F.max(F.col("end") - F.col("first"))).first()[0] or 0
    levels = F.explode(F.sequence(F.lit(0), F.lit(int(longest).bit_length())))
    sized = proper.select("key", "first", "end", "interval", levels.alias("size"))
    bounds = sized.select("key", "interval", "size", _shifted(F.col("first"), F.col("size"), True).alias("low"),
                          _shifted(F.col("end"), F.col("size"), False).alias("high")).where("low < high")
    blocks = F.array(F.when(F.expr("low & 1") == 1, F.col("low")), F.when(F.expr("high & 1") == 1, F.col("high") - 1))
    dealt = bounds.select("key", "interval", "size", F.explode(F.array_compact(blocks)).alias("block"))
    lying = points.where("key is not null and at is not null").select("key", "at", "point", levels.alias("size")).select(
        "key", "point", "size", _shifted(F.col("at"), F.col("size"), False).alias("block"))
    return lying.hint("merge").join(dealt, ["key", "size", "block"]).select("point", "interval")

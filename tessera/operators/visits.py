"""Visits: runs of one user's events without a long pause, as summaries that merge in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE = "6 hours"


def _joined(visits: DataFrame, keys: list[str], pause: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("started", "ended")
    reached = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.col("started") > reached + F.expr(f"interval {pause}"))
    numbered = visits.withColumn("opens", opens.cast("int")).withColumn("visit", F.sum("opens").over(order))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("events").alias("events")).drop("visit")


def join_visits(visits: DataFrame, pause: str = PAUSE) -> DataFrame:
    """``user_id, started, ended, events``: visits of a user that overlap, or are at most ``pause`` apart, become one.

    A single event is a visit that ends when it starts, so this both forms visits from events and corrects earlier ones when
    late events fill a pause. Visits are joined within the day on which they start first, where at most a few are left of
    any user, however many events they had; then over all days.
    """
    by_day = _joined(visits.withColumn("day", F.to_date("started")), ["user_id", "day"], pause)
    return _joined(by_day.drop("day"), ["user_id"], pause)

"""Streaming jobs over user events: visits that late events may still change, and the clicks that led to purchases.

Both take arriving rows ``event_id, ts, user_id, event_type``. Rows equal in all four are one event, delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.visits import join_visits
from tessera.plans.tables import table_path
from tessera.session import scratch_path
from tessera.streaming.jobs import AVAILABLE_NOW
from tessera.streaming.tables import TotalsTable

EVENT = ["event_id", "ts", "user_id", "event_type"]
EVENTS = "event_id bigint, ts timestamp, user_id bigint, event_type string"


def event_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving Parquet files of events; times without a zone are read as UTC."""
    reader = spark.readStream.schema(EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ``events`` as a stream. File streams take a folder or a pattern; the table may be a single file."""
    return event_stream(spark, table_path(tables_dir, "events") + "*")


class VisitTable(TotalsTable):
    """Visits kept as a snapshot and the visits of each batch since; reading joins those that belong together."""

    def __init__(self, path: str):
        super().__init__(path, ["user_id", "started"], ["ended", "events"])

    def _aggregate(self, df: DataFrame) -> DataFrame:
        return join_visits(df)


def start_user_visits(events: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each user's visits current. A late event always counts, and may join two visits into one.

    Spark's state store remembers every event, so one delivered again changes nothing, however late.
    """
    table = VisitTable(output)
    known = events.where("ts is not null and user_id is not null").dropDuplicates(EVENT)
    single = known.select("user_id", F.col("ts").alias("started"), F.col("ts").alias("ended"), F.lit(1).cast("bigint").alias("events"))
    writer = single.writeStream.queryName("user_visits").option("checkpointLocation", checkpoint).foreachBatch(table.merge)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def read_user_visits(spark: SparkSession, output: str) -> DataFrame:
    """``user_id, started, ended, events`` of all visits so far, open ones included."""
    return VisitTable(output).read(spark).select("user_id", "started", "ended", "events")


def streaming_user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits after the whole ``events`` table has arrived as a stream."""
    root = scratch_path(spark, "user-visits")
    start_user_visits(_table_stream(spark, tables_dir), f"{root}/visits", f"{root}/checkpoint").awaitTermination()
    return read_user_visits(spark, f"{root}/visits")


def start_purchase_clicks(events: DataFrame, output: str, checkpoint: str, lateness: str = "1 minute",
                          trigger: dict | None = None) -> StreamingQuery:
    """Append each purchase with every click of its user in the 24 hours up to it, or once without a click.

    A purchase without clicks is written when the watermark, ``lateness`` behind the latest purchase and click, has passed it, and
    no click from before it can arrive. State older than a day is dropped. A click is dealt to its own
    day and the next, so that one user's events are spread over the tasks by day.
    """
    known = events.where("ts is not null and user_id is not null")

    def of_type(name: str) -> DataFrame:
        return known.where(F.col("event_type") == name).withWatermark("ts", lateness).dropDuplicates(EVENT)

    day = F.unix_date(F.to_date("ts"))
    purchases = of_type("purchase").select(F.col("event_id").alias("purchase_id"), "user_id", F.col("ts").alias("purchased"), day.alias("day"))
    clicks = of_type("click").select(F.col("event_id").alias("click_id"), F.col("user_id").alias("clicker"), F.col("ts").alias("clicked"),
                                     F.explode(F.array(day, day + 1)).alias("click_day"))
    led = F.expr("user_id = clicker and day = click_day and clicked <= purchased and clicked >= purchased - interval 24 hours")
    pairs = purchases.join(clicks, led, "left").select("purchase_id", "user_id", "purchased", "click_id", "clicked")
    writer = pairs.writeStream.queryName("purchase_clicks").outputMode("append").format("parquet").option("path", output)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def write_end_of_events(spark: SparkSession, folder: str, last: str) -> None:
    """Add a purchase and a click without ids, two days after ``last``, to a folder of events that has ended.

    They move the watermark past all events, so that a job started once more writes the purchases still waiting for clicks.
    """
    end = F.lit(last).cast("timestamp") + F.expr("interval 2 days")
    marks = spark.range(2).select(F.lit(None).cast("bigint").alias("event_id"), end.alias("ts"), F.lit(0).cast("bigint").alias("user_id"),
                                  F.when(F.col("id") == 0, "purchase").otherwise("click").alias("event_type"))
    marks.write.mode("append").parquet(folder)


def read_purchase_clicks(spark: SparkSession, output: str) -> DataFrame:
    """``purchase_id, user_id, purchased, click_id, clicked`` written so far."""
    schema = "purchase_id bigint, user_id bigint, purchased timestamp, click_id bigint, clicked timestamp"
    return spark.read.schema(schema).parquet(output).where("purchase_id is not null")


def streaming_purchase_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and the clicks that led to them, after the whole ``events`` table has arrived as a stream and ended."""
    root = scratch_path(spark, "purchase-clicks")
    last = spark.read.schema(EVENTS).parquet(table_path(tables_dir, "events")).agg(F.max("ts").cast("string")).first()[0] or "1970-01-01"
    ended = f"{root}/ended"
    spark.createDataFrame([], EVENTS).write.parquet(ended)

    def run() -> None:
        events = _table_stream(spark, tables_dir).union(event_stream(spark, ended))
        start_purchase_clicks(events, f"{root}/pairs", f"{root}/checkpoint").awaitTermination()

    run()
    write_end_of_events(spark, ended, last)
    run()
    return read_purchase_clicks(spark, f"{root}/pairs")

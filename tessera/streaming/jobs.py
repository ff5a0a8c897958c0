"""The streaming jobs. Each ``start_*`` function starts a query and returns its handle; each
``read_*`` function reads the job's current result table.

All jobs take the arriving stream as a DataFrame (see :mod:`tessera.streaming.sources`), an output
folder and a checkpoint folder, and use ``trigger``: ``{"availableNow": True}`` processes what has
arrived and stops, ``{"processingTime": "1 minute"}`` keeps running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.dates import month_start
from tessera.operators.aggregates import words
from tessera.operators.neighbors import knn_join, knn_votes
from tessera.operators.ranking import top_k
from tessera.operators.relational import select_where
from tessera.plans.payroll import SALARY_THRESHOLD
from tessera.plans.trips import weekday_trip_totals
from tessera.sources.bitmaps import parse_digit_files
from tessera.sources.records import (
    Parsed,
    classify_film_lines,
    parse_employees,
    parse_matrix_cells,
    parse_ratings,
    parse_trips,
    parse_videos,
)
from tessera.streaming.tables import BatchLog, TotalsTable

AVAILABLE_NOW = {"availableNow": True}


def _start(stream: DataFrame, name: str, checkpoint: str, handler: Callable[[DataFrame, int], None],
           trigger: dict | None) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    w = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(run)
    return w.trigger(**(trigger or AVAILABLE_NOW)).start()


def _parsed_once(parsed: Parsed, fields: list[str]) -> DataFrame:
    """Every line's ``fields``, to be kept in memory batch by batch; only rejected lines keep their text."""
    return parsed.staged.select("path", F.when(F.col("_reason").isNotNull(), F.col("line")).alias("line"), "_reason", *fields)


def _accepted(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("_reason").isNull())


def _rejected(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("_reason").isNotNull()).select("path", "line", F.col("_reason").alias("reason"))


def _folder(output: str, name: str) -> str:
    return f"{output.rstrip('/')}/{name}"


# --- trips -------------------------------------------------------------------------------------

def start_region_weekday_trips(stream: DataFrame, output: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Keep ``region, day, trips, vehicles`` totals current; late rows still count."""
    totals = TotalsTable(_folder(output, "totals"), ["region", "day"], ["trips", "vehicles"])
    quarantine = BatchLog(_folder(output, "quarantine"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(_rejected(batch), batch_id)
        totals.merge(weekday_trip_totals(_accepted(batch)), batch_id)

    lines = _parsed_once(parse_trips(stream), ["region", "trip_date", "trips", "vehicles"])
    return _start(lines, "region_weekday_trips", checkpoint, handle, trigger)


def read_region_weekday_trips(spark: SparkSession, output: str) -> DataFrame:
    t = TotalsTable(_folder(output, "totals"), ["region", "day"], ["trips", "vehicles"]).read(spark)
    return t.select("region", "day", F.col("trips").cast("bigint"), F.col("vehicles").cast("bigint"))


def start_monthly_trips_with_watermark(stream: DataFrame, output: str, checkpoint: str, lateness: str = "10 days",
                                       trigger: dict | None = None) -> StreamingQuery:
    """Emit each region's monthly totals once the month has closed.

    A month's end stands for its trips, up to 31 days after them, so the watermark trails the
    latest month end seen by ``lateness`` and 31 days more: no trip is dropped that is at most
    ``lateness`` older than the latest one. When the watermark passes a month's end, its totals are
    appended once, and rows that arrive for it afterwards are dropped. Uses Spark's own state store and file sink,
    both exactly-once through the checkpoint.
    """
    acc = parse_trips(stream).accepted
    month = month_start("trip_date")
    month_end = F.add_months(month, 1).cast("timestamp")
    keyed = acc.select("region", month_end.alias("month_end"), "trips", "vehicles").withWatermark("month_end", f"{lateness} 31 days")
    agg = keyed.groupBy("region", "month_end").agg(F.sum("trips").alias("trips"), F.sum("vehicles").alias("vehicles"))
    out = agg.select("region", F.add_months(F.col("month_end").cast("date"), -1).alias("month"), "trips", "vehicles")
    w = (out.writeStream.queryName("monthly_trips").outputMode("append").format("parquet")
         .option("checkpointLocation", checkpoint).option("path", _folder(output, "closed_months")))
    return w.trigger(**(trigger or AVAILABLE_NOW)).start()


def read_monthly_trips(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema("region string, month date, trips bigint, vehicles bigint").parquet(
        _folder(output, "closed_months"))


# --- words -------------------------------------------------------------------------------------

def start_word_count(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``word, count`` current over arriving text lines."""
    totals = TotalsTable(_folder(output, "totals"), ["word"], ["count"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals.merge(words(batch).groupBy("word").agg(F.count(F.lit(1)).alias("count")), batch_id)

    return _start(stream, "word_count", checkpoint, handle, trigger)


def read_word_count(spark: SparkSession, output: str) -> DataFrame:
    t = TotalsTable(_folder(output, "totals"), ["word"], ["count"]).read(spark)
    return t.select("word", F.col("count").cast("bigint"))


# --- films -------------------------------------------------------------------------------------

def start_movie_mean_ratings(stream: DataFrame, output: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep per-movie rating counts and sums current, ratings older than their file included."""
    totals = TotalsTable(_folder(output, "totals"), ["movie_id"], ["ratings", "rating_sum"])
    quarantine = BatchLog(_folder(output, "quarantine"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(_rejected(batch), batch_id)
        part = _accepted(batch).groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"),
                                                        F.sum("rating").alias("rating_sum"))
        totals.merge(part, batch_id)

    return _start(_parsed_once(parse_ratings(stream), ["movie_id", "rating"]), "movie_mean_ratings", checkpoint, handle, trigger)


def read_movie_mean_ratings(spark: SparkSession, output: str) -> DataFrame:
    t = TotalsTable(_folder(output, "totals"), ["movie_id"], ["ratings", "rating_sum"]).read(spark)
    return t.select("movie_id", F.col("ratings").cast("bigint"), (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"))


def start_line_validation(stream: DataFrame, output: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep per-file counts of movie, rating and rejected lines current; quarantine rejects.

    Lines are told apart before a batch is kept in memory, so each is split once, and only rejected ones are kept.
    """
    totals = TotalsTable(_folder(output, "totals"), ["path"], ["movies", "ratings", "rejected"])
    quarantine = BatchLog(_folder(output, "quarantine"))
    is_rejected = F.col("kind") == "rejected"
    kinds = classify_film_lines(stream).select("path", F.when(is_rejected, F.col("line")).alias("line"), "kind")

    def handle(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(batch.where(is_rejected).select(
            "path", "line", F.lit("neither a movie nor a rating").alias("reason")), batch_id)
        part = batch.groupBy("path").agg(*[F.count_if(F.col("kind") == k).alias(n) for k, n in
                                           (("movie", "movies"), ("rating", "ratings"), ("rejected", "rejected"))])
        totals.merge(part, batch_id)

    return _start(kinds, "line_validation", checkpoint, handle, trigger)


def read_line_validation(spark: SparkSession, output: str) -> DataFrame:
    t = TotalsTable(_folder(output, "totals"), ["path"], ["movies", "ratings", "rejected"]).read(spark)
    return t.select("path", *[F.col(c).cast("bigint") for c in ("movies", "ratings", "rejected")])


# --- videos ------------------------------------------------------------------------------------

def _category_totals(output: str) -> TotalsTable:
    return TotalsTable(_folder(output, "totals"), ["category"], ["videos", "rating_sum"])


def _category_ratings(stream: DataFrame) -> DataFrame:
    return _parsed_once(parse_videos(stream), ["category", "rating"])


def _category_handler(output: str, after=None):
    totals = _category_totals(output)
    quarantine = BatchLog(_folder(output, "quarantine"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(_rejected(batch), batch_id)
        part = _accepted(batch).groupBy("category").agg(F.count(F.lit(1)).alias("videos"),
                                                        F.sum("rating").alias("rating_sum"))
        totals.merge(part, batch_id)
        if after is not None:
            after(batch.sparkSession, batch_id)

    return handle


def start_category_means(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-category line counts and rating sums current; quarantine rejected lines."""
    return _start(_category_ratings(stream), "category_means", checkpoint, _category_handler(output), trigger)


def start_top_video_categories(stream: DataFrame, output: str, checkpoint: str, k: int = 3,
                               trigger: dict | None = None) -> StreamingQuery:
    """Keep category totals current and, after every batch, record the k best categories so far.

    The ranking is recomputed from the kept sums (one row per category), never from the lines.
    """
    snapshots = BatchLog(_folder(output, "top"))

    def record_top(spark: SparkSession, batch_id: int) -> None:
        snapshots.write(_top_of(read_category_means(spark, output), k), batch_id)

    return _start(_category_ratings(stream), "top_video_categories", checkpoint, _category_handler(output, record_top), trigger)


def _top_of(means: DataFrame, k: int) -> DataFrame:
    best = top_k(means, [F.col("mean_rating").desc(), F.col("category").asc()], k)
    return best.select("rank", "category", "mean_rating")


def read_category_means(spark: SparkSession, output: str) -> DataFrame:
    t = _category_totals(output).read(spark)
    return t.select("category", F.col("videos").cast("bigint"), (F.col("rating_sum") / F.col("videos")).alias("mean_rating"))


def read_top_video_categories(spark: SparkSession, output: str) -> DataFrame:
    """The k best categories recorded after the latest batch."""
    top = BatchLog(_folder(output, "top")).read_latest(spark, "rank int, category string, mean_rating double")
    return top.select("rank", "category", "mean_rating")


# --- matrices ----------------------------------------------------------------------------------

def start_incremental_matrix_sum(stream: DataFrame, output: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch of arriving cell files into the cell-wise sum table keyed by ``(i, j)``.

    Every file counts, whatever its name; zero sums stay. A batch already merged is not merged
    again after a restart. 64-bit overflow raises instead of wrapping.
    """
    totals = TotalsTable(_folder(output, "sum"), ["i", "j"], ["v"])
    quarantine = BatchLog(_folder(output, "quarantine"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(_rejected(batch), batch_id)
        totals.merge(_accepted(batch).groupBy("i", "j").agg(F.sum("v").alias("v")), batch_id)

    return _start(_parsed_once(parse_matrix_cells(stream), ["i", "j", "v"]), "incremental_matrix_sum", checkpoint, handle, trigger)


def read_incremental_matrix_sum(spark: SparkSession, output: str) -> DataFrame:
    t = TotalsTable(_folder(output, "sum"), ["i", "j"], ["v"]).read(spark)
    return t.select("i", "j", F.col("v").cast("bigint"))


# --- payroll -----------------------------------------------------------------------------------

def start_salary_selection(stream: DataFrame, output: str, checkpoint: str, threshold: int = SALARY_THRESHOLD,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append ``emp_id, salary`` of lines at or above ``threshold``, once per batch; quarantine rejects."""
    selected = BatchLog(_folder(output, "selected"))
    quarantine = BatchLog(_folder(output, "quarantine"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(_rejected(batch), batch_id)
        selected.write(select_where(_accepted(batch), ["emp_id", "salary"], F.col("salary") >= F.lit(threshold)),
                       batch_id)

    return _start(_parsed_once(parse_employees(stream), ["emp_id", "salary"]), "salary_selection", checkpoint, handle, trigger)


def read_salary_selection(spark: SparkSession, output: str) -> DataFrame:
    return BatchLog(_folder(output, "selected")).read(spark, "emp_id bigint, salary bigint").select("emp_id", "salary")


# --- digits ------------------------------------------------------------------------------------

def start_knn_predictions(stream: DataFrame, train: DataFrame, output: str, checkpoint: str, k: int = 3,
                          trigger: dict | None = None) -> StreamingQuery:
    """Classify arriving test bitmaps by k-neighbour vote against a fixed, already loaded training set.

    ``train`` is ``(id, label, features)``, typically a stored table of parsed training vectors,
    so it is read once and never re-parsed. Each batch's predictions are appended once.
    """
    predictions = BatchLog(_folder(output, "predictions"))
    quarantine = BatchLog(_folder(output, "quarantine"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_digit_files(batch)
        quarantine.write(parsed.rejected, batch_id)
        test = parsed.accepted.where(F.col("role") == "test").select("id", "label", "features").persist()
        try:
            if test.isEmpty():
                predictions.write(test.select(F.col("id").alias("query_id"), "label",
                                              F.col("label").alias("predicted")), batch_id)
                return
            votes = knn_votes(knn_join(test, train, k), [k]).select("query_id", "predicted")
            out = test.select(F.col("id").alias("query_id"), "label").join(votes, "query_id")
            predictions.write(out, batch_id)
        finally:
            test.unpersist()

    return _start(stream, "knn_predictions", checkpoint, handle, trigger)


def read_knn_predictions(spark: SparkSession, output: str) -> DataFrame:
    log = BatchLog(_folder(output, "predictions"))
    return log.read(spark, "query_id string, label int, predicted int").select("query_id", "label", "predicted")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Rejected input rows a streaming job set aside, over all committed batches."""
    return BatchLog(_folder(output, "quarantine")).read(spark, "path string, line string, reason string")

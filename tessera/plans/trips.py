"""Fleet jobs over ``trip_lines``: totals per region and weekday or month, vehicle use, unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import month_start
from tessera.operators.aggregates import weekday_totals
from tessera.operators.quantiles import exact_quantiles
from tessera.plans.tables import lines
from tessera.sources.records import Parsed, parse_trips
from tessera.sources.sinks import TAB, write_text


def trips(spark: SparkSession, tables_dir: str, on_error: str = "quarantine") -> Parsed:
    return parse_trips(lines(spark, tables_dir, "trip_lines"), on_error)


def load_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted trip lines with a real date: ``path, region, trip_date, vehicles, trips``."""
    return trips(spark, tables_dir).accepted


def weekday_trip_totals(accepted: DataFrame) -> DataFrame:
    """``region, day, trips, vehicles`` summed per region and ISO weekday code."""
    out = weekday_totals(accepted, "region", "trip_date", ["trips", "vehicles"])
    return out.select("region", "day", "trips", "vehicles")


def region_weekday_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total trips and vehicles per region and weekday (``MON`` .. ``SUN``, Thursday ``THR``)."""
    return weekday_trip_totals(trips(spark, tables_dir).accepted)


def weekday_line() -> F.Column:
    """``region,DAY<TAB>trips,vehicles``."""
    return F.concat(F.col("region"), F.lit(","), F.col("day"), F.lit(TAB), F.col("trips").cast("string"), F.lit(","),
                    F.col("vehicles").cast("string"))


def region_weekday_trips_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday totals as ``region,DAY<TAB>trips,vehicles`` text lines."""
    return region_weekday_trips(spark, tables_dir).select(weekday_line().alias("line"))


def write_region_weekday_trips(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``region,DAY<TAB>trips,vehicles`` lines to a new folder (never silently overwritten)."""
    write_text(result, path, weekday_line(), mode)


def run_region_weekday_trips(spark: SparkSession, tables_dir: str, output: str, quarantine: str,
                             mode: str = "errorifexists") -> None:
    """The whole job: parse, set rejected lines (headers included) aside, total and write text."""
    parsed = trips(spark, tables_dir)
    parsed.write_quarantine(quarantine, mode)
    write_region_weekday_trips(weekday_trip_totals(parsed.accepted), output, mode)


def region_month_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and calendar month: trips, vehicles and distinct days with a line."""
    acc = trips(spark, tables_dir).accepted
    return acc.groupBy("region", month_start("trip_date").alias("month")).agg(
        F.sum("trips").alias("trips"), F.sum("vehicles").alias("vehicles"),
        F.count_distinct("trip_date").alias("days"),
    )


def region_weekday_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weekday's share of its region's trips: ``region, day, trips, share``.

    The weekday totals have at most seven rows per region, so the region total is a window over
    a handful of rows per region after the grouped sum.
    """
    totals = region_weekday_trips(spark, tables_dir)
    region_total = F.sum("trips").over(Window.partitionBy("region"))
    share = F.when(region_total != 0, F.col("trips") / region_total)
    return totals.select("region", "day", "trips", share.alias("share"))


def fleet_use_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``region, lines, median, p90, p99`` of daily trips per vehicle; the whole fleet has a null region.

    All three are values that occur, not interpolated. Lines without vehicles have no such value.
    """
    used = trips(spark, tables_dir).accepted.where("vehicles > 0")
    groups = F.explode(F.array("region", F.lit(None).cast("string")))
    values = used.select(groups.alias("key"), (F.col("trips") / F.col("vehicles")).alias("value"))
    found = exact_quantiles(values, [50, 90, 99])
    columns = [F.max(F.when(F.col("percent") == p, F.col("value"))).alias(name) for p, name in ((50, "median"), (90, "p90"), (99, "p99"))]
    return found.groupBy(F.col("key").alias("region"), F.col("rows").alias("lines")).agg(*columns)


def unusual_trip_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``region, day, trips, mean_before, sd_before``: days whose trips stand out from the region's 28 days before.

    A day stands out if it is more than three standard deviations off the mean of at least seven earlier days with lines.
    """
    daily = trips(spark, tables_dir).accepted.groupBy("region", F.col("trip_date").alias("day")).agg(F.sum("trips").alias("trips"))
    before = Window.partitionBy("region").orderBy(F.unix_date("day")).rangeBetween(-28, -1)
    measured = daily.select("region", "day", "trips", F.count(F.lit(1)).over(before).alias("days"), F.mean("trips").over(before).alias("mean_before"),
                            F.stddev_pop("trips").over(before).alias("sd_before"))
    unusual = (F.col("days") >= 7) & (F.abs(F.col("trips") - F.col("mean_before")) > 3 * F.col("sd_before"))
    return measured.where(unusual).drop("days")

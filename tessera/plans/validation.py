"""Acceptance summary of every loader over its raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import union_all
from tessera.plans import digits, matrices, payroll, points, trips, videos
from tessera.plans.tables import files, lines
from tessera.sources.records import parse_catalog_lines, parse_film_lines


def _flags(source: str, df: DataFrame, accepted: F.Column) -> DataFrame:
    return df.select(F.lit(source).alias("source"), accepted.cast("long").alias("_ok"))


def line_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source, total, accepted, rejected`` for each raw table, repeats counted each time.

    Each line table is scanned once: every loader yields one row per line with a flag, and one
    grouped count over the union gives every table's totals (each task sends one partial row per
    table). Bitmap files outside the two role folders are not bitmaps and count as rejected.
    """
    ok = F.col("_reason").isNull()
    kind = F.col("kind").isNotNull()
    digit_all = files(spark, tables_dir, "digit_files")
    parts = [
        _flags("payroll_lines", payroll.employees(spark, tables_dir).staged, ok),
        _flags("catalog_lines", parse_catalog_lines(lines(spark, tables_dir, "catalog_lines"), True), kind),
        _flags("film_lines", parse_film_lines(lines(spark, tables_dir, "film_lines"), True), kind),
        _flags("trip_lines", trips.trips(spark, tables_dir).staged, ok),
        _flags("video_lines", videos.videos(spark, tables_dir).staged, ok),
        _flags("matrix_lines", matrices.cells(spark, tables_dir).staged, ok),
        _flags("point_lines", points.points(spark, tables_dir).staged, ok),
        _flags("digit_files", digit_all, F.lit(False)),
        _flags("digit_files", digits.bitmaps(spark, tables_dir).accepted, F.lit(True)),
    ]
    out = union_all(*parts).groupBy("source").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_ok").alias("accepted"))
    # digit files are listed once as all files and once more per accepted file
    is_digit = F.col("source") == "digit_files"
    total = F.when(is_digit, F.col("_rows") - F.col("accepted")).otherwise(F.col("_rows"))
    return out.select("source", total.cast("bigint").alias("total"), F.col("accepted").cast("bigint"),
                      (total - F.col("accepted")).cast("bigint").alias("rejected"))

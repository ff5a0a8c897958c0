"""Published text reports: each job's result as text lines, as a reader of the files gets them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import catalog, films, videos
from tessera.session import scratch_path


def publish_text_reports(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write genre counts, top categories, the product join and the ranked products below ``folder``."""
    films.write_genre_movie_counts(films.genre_movie_counts(spark, tables_dir), f"{folder}/genre_counts")
    videos.write_top_video_categories(videos.top_video_categories(spark, tables_dir), f"{folder}/top_categories")
    catalog.write_product_description_join(catalog.product_description_join(spark, tables_dir), f"{folder}/product_join")
    catalog.write_products_ranked_within_code(catalog.products_ranked_within_code(spark, tables_dir), f"{folder}/ranked_products")


def read_text_reports(spark: SparkSession, folder: str) -> DataFrame:
    """``report, line, mean`` of every published line but those of the ranked products.

    The mean of a top category is returned as a number beside its name; other reports have none.
    """
    def report(name: str) -> DataFrame:
        # Only a line feed ends a line: a carriage return may belong to the text.
        return spark.read.option("lineSep", "\n").text(f"{folder}/{name}").select(F.lit(name).alias("report"), F.col("value").alias("line"))

    mean = F.substring_index("line", "\t", -1)
    top = report("top_categories").select("report", F.left("line", F.length("line") - F.length(mean) - 1).alias("line"),
                                          mean.cast("double").alias("mean"))
    others = [report(name).withColumn("mean", F.lit(None).cast("double")) for name in ("genre_counts", "product_join")]
    return reduce(DataFrame.unionByName, others, top)


def text_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the text reports to a fresh folder and return their lines."""
    folder = scratch_path(spark, "text-reports")
    publish_text_reports(spark, tables_dir, folder)
    return read_text_reports(spark, folder)

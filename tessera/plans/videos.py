"""Video jobs over ``video_lines``: mean rating per category, best categories, counts, quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import java_split
from tessera.operators.aggregates import approx_quantiles, group_mean
from tessera.operators.ranking import top_k
from tessera.plans.tables import lines
from tessera.session import checkpoint_dir
from tessera.sources.records import Parsed, parse_videos
from tessera.sources.sinks import TAB, write_text


def videos(spark: SparkSession, tables_dir: str) -> Parsed:
    return parse_videos(lines(spark, tables_dir, "video_lines"))


def load_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted video lines: ``path, video_id, category, rating``."""
    return videos(spark, tables_dir).accepted


def category_means(accepted: DataFrame) -> DataFrame:
    return group_mean(accepted, ["category"], "rating", "videos", "mean_rating")


def video_category_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines and unrounded mean rating per category string."""
    return category_means(videos(spark, tables_dir).accepted)


def top_categories(means: DataFrame, k: int = 3) -> DataFrame:
    best = top_k(means, [F.col("mean_rating").desc(), F.col("category").asc()], k)
    return best.select("rank", "category", "mean_rating")


def top_video_categories(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k categories with the highest mean rating, ties by category."""
    return top_categories(video_category_means(spark, tables_dir), k)


def write_top_video_categories(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``category<TAB>mean`` lines, lowest of the k first."""
    write_text(result, path, F.concat(F.col("category"), F.lit(TAB), F.col("mean_rating").cast("string")), mode,
               order=[F.col("rank").desc()], single_file=True)


def category_video_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category over lines with seven or more fields: lines and distinct video ids."""
    f = lines(spark, tables_dir, "video_lines").select(java_split(F.col("line"), "|").alias("_f"))
    seven = f.where(F.size("_f") >= 7).select(F.get("_f", 3).alias("category"), F.get("_f", 0).alias("video_id"))
    return seven.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("video_id").alias("videos"))


def approx_rating_quartiles_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact line count and approximate quartiles of the rating per category."""
    acc = videos(spark, tables_dir).accepted
    return approx_quantiles(acc, ["category"], "rating", {"q1": 0.25, "median": 0.5, "q3": 0.75},
                            count_name="lines")


def video_pagerank(spark: SparkSession, tables_dir: str, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """``video_id, links_in, pagerank`` of every video seen as a record or as a related video.

    Links are the distinct pairs of a video and a related one, itself excepted. Videos without links
    of their own spread their rank over all. Rank sent to a popular video is summed in every task
    before it is shuffled; the ranks are stored after each round.
    """
    checkpoint_dir(spark)
    fields = F.split("line", r"\|")
    crawled = lines(spark, tables_dir, "video_lines").select(fields[0].alias("video_id"), F.slice(fields, F.lit(10), F.size(fields)).alias("related"))
    pairs = crawled.select("video_id", F.explode_outer("related").alias("to")).distinct().checkpoint()
    links = pairs.where("video_id != '' and `to` != '' and video_id != `to`").select(F.col("video_id").alias("from"), "to")
    ids = pairs.select("video_id").union(pairs.select("to")).where("video_id != ''").distinct()
    degrees = links.groupBy("from").agg(F.count(F.lit(1)).alias("links_out"))
    incoming = links.groupBy("to").agg(F.count(F.lit(1)).alias("links_in"))
    nodes = ids.join(degrees, F.col("video_id") == F.col("from"), "left").join(incoming, F.col("video_id") == F.col("to"), "left").select(
        "video_id", "links_out", F.coalesce("links_in", F.lit(0)).cast("bigint").alias("links_in")).checkpoint()
    total = nodes.count()
    ranks = nodes.withColumn("pagerank", F.lit(1.0 / total if total else 0.0))
    for _ in range(rounds):
        idle = ranks.where("links_out is null").agg(F.sum("pagerank")).first()[0] or 0.0
        sent = links.join(ranks.select(F.col("video_id").alias("from"), (F.col("pagerank") / F.col("links_out")).alias("part")), "from")
        received = sent.groupBy(F.col("to").alias("video_id")).agg(F.sum("part").alias("part"))
        rank = (1 - damping) / max(total, 1) + damping * (F.coalesce("part", F.lit(0.0)) + idle / max(total, 1))
        ranks = nodes.join(received, "video_id", "left").select("video_id", "links_out", "links_in", rank.alias("pagerank")).checkpoint()
    return ranks.select("video_id", "links_in", "pagerank")

"""k-means jobs over ``point_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.clustering import assign_clusters, kmeans, rounds_frame
from tessera.plans.tables import lines
from tessera.sources.records import Parsed, parse_points
from tessera.sources.sinks import TAB

SEVEN_START = [(25.0 * c, 25.0 * c) for c in range(7)]
THREE_GIVEN = [(0.0, 0.0), (50.0, 50.0), (100.0, 100.0)]


def points(spark: SparkSession, tables_dir: str) -> Parsed:
    return parse_points(lines(spark, tables_dir, "point_lines"))


def load_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted points: ``path, x, y``."""
    return points(spark, tables_dir).accepted


def _default_run(spark: SparkSession, tables_dir: str):
    return kmeans(points(spark, tables_dir).accepted, k=2, iterations=3)


def kmeans_round_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids and sizes of the non-empty clusters after each round of the default run."""
    return rounds_frame(spark, _default_run(spark, tables_dir))


def kmeans_two_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default run's last round: ``cluster, x, y, size`` for each non-empty cluster."""
    hist = kmeans_round_history(spark, tables_dir)
    last = hist.agg(F.max("round")).first()[0]
    return hist.where(F.col("round") == last).select("cluster", "x", "y", "size")


def write_kmeans_rounds(history: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Each round's centroids as ``cluster<TAB>x y`` text, one output folder per round."""
    for (n,) in history.select("round").distinct().orderBy("round").collect():
        one = history.where(F.col("round") == n).orderBy("cluster")
        line = F.concat(F.col("cluster").cast("string"), F.lit(TAB), F.col("x").cast("string"), F.lit(" "),
                        F.col("y").cast("string"))
        one.select(line.alias("value")).coalesce(1).write.mode(mode).text(f"{folder.rstrip('/')}/round-{n}")


def point_cluster_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with the index of its nearest final centroid of the default run."""
    final = _default_run(spark, tables_dir)[-1]
    centroids = [final.means.get(c, final.centroids[c]) for c in range(len(final.centroids))]
    pts = points(spark, tables_dir).accepted.select("x", "y")
    return assign_clusters(pts, centroids)


def _fixed_table(spark: SparkSession, centroids, sizes) -> DataFrame:
    rows = [(c, float(x), float(y), int(sizes.get(c, 0))) for c, (x, y) in enumerate(centroids)]
    return spark.createDataFrame(rows, "cluster int, x double, y double, size bigint")


def kmeans_single_round(spark: SparkSession, tables_dir: str, centroids=None) -> DataFrame:
    """One assignment and update from given centroids; every cluster reported, empty ones unmoved."""
    start = centroids or THREE_GIVEN
    r = kmeans(points(spark, tables_dir).accepted, k=len(start), iterations=1, init=start,
               float32_centroids=False)[-1]
    return _fixed_table(spark, [r.means.get(c, start[c]) for c in range(len(start))], r.sizes)


def kmeans_seven_clusters(spark: SparkSession, tables_dir: str, max_rounds: int = 100) -> DataFrame:
    """Seven clusters from ``(25c, 25c)`` until no point changes cluster (at most ``max_rounds``)."""
    hist = kmeans(points(spark, tables_dir).accepted, k=7, iterations=max_rounds, init=SEVEN_START,
                  float32_centroids=False, until_stable=True)
    last = hist[-1]
    return _fixed_table(spark, last.centroids, last.sizes)

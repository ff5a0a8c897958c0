"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``node, root`` for every linked node; ``root`` is the smallest node it can reach.

    Every round points each node's neighbours at the smallest one among them, first the larger
    neighbours, then the smaller ones, until every component is a star. Minima are combined before
    they are shuffled and the joins that follow can be split by adaptive execution, so a node that
    holds a large share of the links is no bottleneck. Each round is cut off by a reliable
    checkpoint. Self links and repeated links change nothing; links with a null end are ignored.
    """
    checkpoint_dir(links.sparkSession)
    ends = links.where(F.col(left) != F.col(right))
    # Stars keep node > root.
    stars = ends.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")).distinct().checkpoint()
    before = None
    while (now := _state(stars)) != before:
        before = now
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("near"))
        least = least.select("node", F.least("node", "near").alias("near"))
        stars = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("near").alias("root")).distinct())
        least = stars.groupBy("node").agg(F.min("root").alias("near"))
        joined = stars.join(least, "node")
        stars = (joined.where("root != near").select(F.col("root").alias("node"), F.col("near").alias("root"))
                 .union(least.select("node", F.col("near").alias("root"))).distinct().checkpoint())
    return stars

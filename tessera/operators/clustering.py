"""k-means: nearest-centroid assignment, mean update, and the round loop.

Centroids are k small rows; they enter each round's plan as literals, so assignment is a narrow
projection and the update is one partial-then-final aggregation. Only the k new centroids come
back to the driver per round. The points are cached across rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[tuple[float, ...]]


def _nearest(features: Sequence[str], centroids: Centroids) -> Column:
    """Index of the nearest centroid by Euclidean distance; ties go to the highest index."""
    cands = []
    for idx, c in enumerate(centroids):
        sq = None
        for f, cv in zip(features, c, strict=True):
            d = F.col(f) - F.lit(float(cv))
            sq = d * d if sq is None else sq + d * d
        cands.append(F.struct(F.sqrt(sq).alias("d"), F.lit(-idx).alias("neg")))
    return (-F.array_min(F.array(*cands))["neg"]).cast("int")


def assign_clusters(points: DataFrame, centroids: Centroids, features: Sequence[str] = ("x", "y"),
                    out: str = "cluster") -> DataFrame:
    """Label each point with its nearest centroid (ties to the highest index). No shuffle."""
    if not centroids:
        raise ValueError("at least one centroid is needed")
    return points.withColumn(out, _nearest(features, centroids))


def update_centroids(assigned: DataFrame, features: Sequence[str] = ("x", "y"), cluster: str = "cluster") -> DataFrame:
    """Mean of each feature and the point count per non-empty cluster."""
    return assigned.groupBy(cluster).agg(*[F.avg(f).alias(f) for f in features], F.count(F.lit(1)).alias("size"))


@dataclass(frozen=True)
class Round:
    """One round's outcome: the non-empty clusters' means and sizes, and the centroids carried on."""

    number: int
    means: dict[int, tuple[float, ...]]
    sizes: dict[int, int]
    centroids: Centroids
    changed: int | None = None


def _round(points: DataFrame, features: Sequence[str], current: Centroids, previous: Centroids | None):
    assigned = points.select(*features, _nearest(features, current).alias("cluster"))
    aggs = [F.avg(f).alias(f) for f in features] + [F.count(F.lit(1)).alias("size")]
    if previous is not None:
        moved = (_nearest(features, previous) != F.col("cluster")).cast("long")
        assigned = assigned.withColumn("_moved", moved)
        aggs.append(F.sum("_moved").alias("_moved"))
    rows = assigned.groupBy("cluster").agg(*aggs).collect()
    means = {r["cluster"]: tuple(float(r[f]) for f in features) for r in rows}
    sizes = {r["cluster"]: int(r["size"]) for r in rows}
    changed = sum(int(r["_moved"]) for r in rows) if previous is not None else None
    return means, sizes, changed


def kmeans(points: DataFrame, k: int = 2, iterations: int = 3, init: Centroids | None = None,
           float32_centroids: bool = True, features: Sequence[str] = ("x", "y"),
           until_stable: bool = False) -> list[Round]:
    """Lloyd rounds from a fixed start; returns every round.

    The default start puts every centroid at ``(1/k, ..., 1/k)``. An empty cluster keeps its
    centroid and is absent from that round's means. With ``float32_centroids`` the centroids are
    rounded to 32-bit floats before the next round (the reported means stay double). With
    ``until_stable`` the loop stops after the first round in which no point changed cluster,
    or after ``iterations`` rounds.
    """
    if k < 1 or iterations < 1:
        raise ValueError("k and iterations must be at least 1")
    start = init if init is not None else [tuple([1.0 / k] * len(features))] * k
    if len(start) != k:
        raise ValueError("init must hold k centroids")
    current: Centroids = [tuple(float(v) for v in c) for c in start]
    previous: Centroids | None = None
    cached = points.select(*features).cache()
    history: list[Round] = []
    try:
        for n in range(1, iterations + 1):
            means, sizes, changed = _round(cached, features, current, previous if until_stable else None)
            nxt = [means.get(c, current[c]) for c in range(k)]
            if float32_centroids:
                nxt = [tuple(float(np.float32(v)) for v in c) for c in nxt]
            history.append(Round(n, means, sizes, nxt, changed))
            if until_stable and changed == 0:
                break
            previous, current = current, nxt
    finally:
        cached.unpersist()
    return history


def rounds_frame(spark, history: list[Round], features: Sequence[str] = ("x", "y")) -> DataFrame:
    """``(round, cluster, *features, size)`` for every non-empty cluster of every round."""
    rows = [
        (r.number, c, *r.means[c], r.sizes[c]) for r in history for c in sorted(r.means)
    ]
    schema = "round int, cluster int, " + ", ".join(f"{f} double" for f in features) + ", size bigint"
    return spark.createDataFrame(rows, schema)

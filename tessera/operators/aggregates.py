"""Grouped counts, sums and means, and their approximate versions.

Every aggregate here is decomposable, so Spark computes partial results before the shuffle and a
hot key costs one partial row per task. The approximate ones use mergeable sketches
(DataSketches HLL for distinct counts, quantile summaries for percentiles) with the same property.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import iso_weekday_name
from tessera.functions.text import java_split


def words(lines: DataFrame, column: str = "line", out: str = "word") -> DataFrame:
    """Words of each line split on U+0020 like ``String.split``: the empty word counts."""
    return lines.select(F.explode(java_split(F.col(column), " ")).alias(out))


def word_count(lines: DataFrame, column: str = "line", keep_empty: bool = True) -> DataFrame:
    """``(word, count)`` over all lines, repeated lines included."""
    w = words(lines, column)
    if not keep_empty:
        w = w.where(F.col("word") != "")
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tag_count(df: DataFrame, column: str, sep: str, out: str = "tag", count_name: str = "count") -> DataFrame:
    """Count every listed tag of a delimited field; a tag listed twice counts twice."""
    tags = df.select(F.explode(java_split(F.col(column), sep)).alias(out))
    return tags.groupBy(out).agg(F.count(F.lit(1)).alias(count_name))


def weekday_totals(df: DataFrame, key: str, date: str, measures: Sequence[str], day: str = "day") -> DataFrame:
    """Sums of ``measures`` per ``key`` and ISO weekday code of ``date``."""
    return df.groupBy(F.col(key), iso_weekday_name(date).alias(day)).agg(
        *[F.sum(m).alias(m) for m in measures]
    )


def group_mean(df: DataFrame, keys: Sequence[str], value: str, count_name: str = "n",
               mean_name: str = "mean") -> DataFrame:
    """Row count and unrounded mean of ``value`` per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.avg(value).alias(mean_name))


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, out: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct values of ``column`` per group, as a double (DataSketches HLL).

    ``lg_k`` sets the sketch size (2**lg_k buckets; relative error about 1.04 / 2**(lg_k/2)).
    Sketches start as short lists of hashes and grow only with the group's cardinality, so
    many small groups stay small, and they merge across tasks, so a hot group costs one
    partial sketch per task.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))
    return df.groupBy(*keys).agg(est.cast("double").alias(out))


def approx_distinct_total(df: DataFrame, column: str, lg_k: int = 16, buckets: int = 64,
                          out: str = "distinct", count_name: str | None = None) -> DataFrame:
    """Estimated distinct values of ``column`` over the whole frame, merged as a two-level tree.

    Values are hashed into ``buckets`` groups, each task sketches its part of every group, the
    groups' sketches are merged after one shuffle, and a single task unions only ``buckets``
    sketches, however many input partitions there are. Returns one row: the estimate as a
    double, and the exact row count as ``count_name`` when given.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(buckets))
    parts = df.groupBy(bucket.alias("_bucket")).agg(F.hll_sketch_agg(column, lg_k).alias("_sketch"),
                                                    F.count(F.lit(1)).alias("_rows"))
    aggs = [F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias(out)]
    if count_name:
        aggs.append(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias(count_name))
    return parts.agg(*aggs)


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str, probabilities: dict[str, float],
                     accuracy: int = 10_000, count_name: str | None = None) -> DataFrame:
    """Approximate quantiles per group; each is a value of the group within ``1/accuracy`` in rank."""
    names = list(probabilities)
    q = F.percentile_approx(column, [probabilities[n] for n in names], accuracy)
    aggs: list[Column] = [q.alias("_q")]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *([count_name] if count_name else []),
                      *[F.element_at("_q", i + 1).alias(n) for i, n in enumerate(names)])

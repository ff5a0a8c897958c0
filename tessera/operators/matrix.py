"""Sparse integer matrices as ``(i, j, v)`` cells: cell-wise sums and the matrix product.

Arithmetic is 64-bit and, with ANSI mode on, an overflow raises instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import BROADCAST_ROWS, broadcast_if_small, union_all


def combine_cells(m: DataFrame) -> DataFrame:
    """One cell per ``(i, j)``: repeated cells add up and zero sums stay."""
    return m.groupBy("i", "j").agg(F.sum("v").alias("v"))


def matrix_add(*matrices: DataFrame) -> DataFrame:
    """Cell-wise sum of any number of matrices; a missing cell counts as 0. Shapes are not checked."""
    return combine_cells(union_all(*[m.select("i", "j", "v") for m in matrices]))


def matrix_multiply(a: DataFrame, b: DataFrame, max_broadcast_cells: int = BROADCAST_ROWS) -> DataFrame:
    """``C[i, j] = sum_x A[i, x] * B[x, j]`` over the cells present.

    Repeated cells are combined first. The product is a join on the shared index followed by a
    grouped sum, which Spark pre-aggregates per task. When B (after combining) is proven small it
    is broadcast, so A is never shuffled for the join and a heavy shared index cannot skew it.
    """
    a1 = combine_cells(a).select(F.col("i"), F.col("j").alias("x"), F.col("v").alias("av"))
    b1 = combine_cells(b).select(F.col("i").alias("x"), F.col("j"), F.col("v").alias("bv"))
    b1 = broadcast_if_small(b1, max_broadcast_cells)
    prod = a1.join(b1, "x").select("i", "j", (F.col("av") * F.col("bv")).alias("p"))
    return prod.groupBy("i", "j").agg(F.sum("p").alias("v"))

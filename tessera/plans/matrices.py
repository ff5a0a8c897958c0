"""Matrix jobs over ``matrix_lines``: cell-wise sum, product, and the union of both matrices' cells.

Cells of files named exactly ``matrix_a`` belong to A and ``matrix_b`` to B; other files hold
notes, which still count towards the sum of all cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.matrix import combine_cells, matrix_multiply
from tessera.operators.relational import union_all
from tessera.plans.tables import lines
from tessera.sources.records import Parsed, parse_matrix_cells
from tessera.sources.sinks import TAB, write_text


def cells(spark: SparkSession, tables_dir: str) -> Parsed:
    return parse_matrix_cells(lines(spark, tables_dir, "matrix_lines"))


def load_matrix_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted cells: ``path, matrix, i, j, v`` with matrix ``A``, ``B`` or null."""
    return cells(spark, tables_dir).accepted


def matrix_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ``(i, j)`` with the sum of all its cells in every file."""
    return combine_cells(cells(spark, tables_dir).accepted)


def matrix_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``C = A x B`` over the cells present, repeated cells added first."""
    acc = cells(spark, tables_dir).accepted
    a = acc.where(F.col("matrix") == "A")
    b = acc.where(F.col("matrix") == "B")
    return matrix_multiply(a, b)


def matrix_cells_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of A's cells and B's cells: ``matrix, i, j, v``."""
    acc = cells(spark, tables_dir).accepted.select("matrix", "i", "j", "v")
    return union_all(acc.where(F.col("matrix") == "A"), acc.where(F.col("matrix") == "B"))


def write_matrix(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Text lines ``i,j<TAB>v``."""
    line = F.concat(F.col("i").cast("string"), F.lit(","), F.col("j").cast("string"), F.lit(TAB),
                    F.col("v").cast("string"))
    write_text(result, path, line, mode)

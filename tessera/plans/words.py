"""Word jobs over ``text_lines``: exact counts, the most frequent words, and sketch estimates.

Words are the pieces of a line split on U+0020 like ``String.split``: the empty word counts,
case and punctuation are kept, and tabs or no-break spaces are part of words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import approx_distinct_total
from tessera.operators.aggregates import word_count as count_words
from tessera.operators.aggregates import words
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.plans.tables import lines
from tessera.sources.sinks import tuple_text, write_text


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, count)`` over all text lines."""
    return count_words(lines(spark, tables_dir, "text_lines"), "line")


def write_word_count(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Text lines ``(word,count)``."""
    write_text(result, path, tuple_text(F.col("word"), F.col("count")), mode)


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words, ties by word in code-point order."""
    best = top_k(word_count(spark, tables_dir), [F.col("count").desc(), F.col("word").asc()], k)
    return best.select("rank", "word", "count")


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Words holding at least ``share`` of all word occurrences, with their counts.

    The counts are exact: a grouped count is pre-aggregated in every task, so its shuffle carries
    one row per distinct word and task, and exact counts meet any error bound a sketch would.
    The total is one scalar aggregate, applied as a literal threshold.
    """
    counts = word_count(spark, tables_dir)
    total = words(lines(spark, tables_dir, "text_lines")).agg(F.count(F.lit(1))).first()[0]
    return counts.where(F.col("count") >= F.lit(share * total)).select("word", "count")


def approx_distinct_words(spark: SparkSession, tables_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct words (DataSketches HLL, about 0.4% error) and the exact number of occurrences."""
    w = words(lines(spark, tables_dir, "text_lines"))
    return approx_distinct_total(w, "word", lg_k, out="distinct_words", count_name="total_words")


def book_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k words that best set each book apart: ``path, rank, word, count, books, score``.

    A book is all lines of one path. The score is a word's count in the book times the logarithm of
    all books over the books that hold the word, rounded to six decimals. Words of every book are
    left out; empty pieces are no words.
    """
    text = lines(spark, tables_dir, "text_lines")
    total = text.agg(F.count_distinct("path")).first()[0]
    counts = text.select("path", F.explode(F.split("line", " ")).alias("word")).where("word != ''").groupBy("path", "word").count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books")).where(F.col("books") < total)
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("count") * F.log(total / F.col("books")), 6))
    best = top_k_per_group(scored, ["path"], [F.col("score").desc(), F.col("word").asc()], k)
    return best.select("path", "rank", "word", "count", "books", "score")

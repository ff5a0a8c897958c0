"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    alignment,
    collocations,
    exact_dedup,
    html_text,
    line_dedup,
    mixing,
    packing,
    quality,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
    warc,
)

# Host, path prefix and verdict of each URL rule.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut and placed into training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the one that stays."""
    return exact_dedup.group_equal_texts(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, distances from its language and verdict."""
    return quality.score_quality(_table(spark, tables_dir, "documents"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path and the URL rule that allows or blocks it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(_table(spark, tables_dir, "pages"), rules)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials found in every document."""
    return secret_scan.scan_secrets(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(_table(spark, tables_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint (three-word shingles) and its component within two bits."""
    return simhash.group_near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, distance=2)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels")))


# How often the smallest source may be repeated while the largest is used once.
MOST_REPEATS = 2.0


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every use of a document in a mixture of all sources that repeats none more than twice."""
    return mixing.mixture_schedule(_table(spark, tables_dir, "documents"), most_repeats=MOST_REPEATS)


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that every document loses because they repeat, exactly or nearly, elsewhere."""
    return line_dedup.line_dedup_report(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record in a web archive: stored in full, or as a revisit of an equal page."""
    records = warc.archive_pages(_table(spark, tables_dir, "pages"))
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two and three words that stand out most in each language."""
    return collocations.mine_phrases(_table(spark, tables_dir, "documents"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in two vocabularies, side by side, with how usual their pairs are."""
    return alignment.align_tokenizers(_table(spark, tables_dir, "documents"))

"""Turn raw documents into packed training sequences, one stored stage after the other.

Poor documents go first, so that later stages compare only text worth keeping; repeated lines go
before near duplicates, which then differ by more than boilerplate; sources are weighed on what is
left; packing comes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.line_dedup import drop_repeated_lines
from tessera.llm.mixing import mix_documents
from tessera.llm.packing import pack_documents
from tessera.llm.quality import LEAST_WORDS, keep_good_documents
from tessera.llm.queries import MOST_REPEATS
from tessera.llm.simhash import keep_one_per_group
from tessera.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat elsewhere; ``n_chars`` still tells the original length.

    What is left of a copy can be a scrap, such as its license line. It goes if it is shorter than the quality rules allow.
    """
    return drop_repeated_lines(docs, least_words=LEAST_WORDS)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: three-word shingles, at most two differing bits."""
    return keep_one_per_group(docs, shingle_words=3, distance=2)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents, small sources repeated, in the mixture's proportions."""
    return mix_documents(docs, most_repeats=MOST_REPEATS)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, placed into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each is stored in the shared scratch folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

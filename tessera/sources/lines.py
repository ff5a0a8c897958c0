"""Reading raw inputs as ``(path, line)`` rows and separating relations that share a folder."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import base_name, java_split

LINE_SCHEMA = "path string, line string"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of ``(path, line)`` rows: one row per text line, ``path`` relative to its folder."""
    return spark.read.parquet(path).select("path", "line")


def read_text_dir(spark: SparkSession, folder: str) -> DataFrame:
    """Every text file below ``folder`` as ``(path, line)`` rows, with ``path`` relative to ``folder``.

    Lines lose their terminator (``\n``, ``\r\n`` or ``\r``).
    """
    df = spark.read.option("recursiveFileLookup", "true").text(folder)
    return df.select(relative_path(folder).alias("path"), F.col("value").alias("line"))


def relative_path(folder: str) -> Column:
    """The scanned file's path relative to ``folder``, from the ``_metadata`` column.

    Works for local folders and for URIs of any file system (``hdfs://``, ``s3a://``): the scheme
    and authority are skipped and the folder's path is cut from the front. Names come back as they
    are on disk, with spaces, percent and plus signs and accents.
    """
    located = re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*:(?://[^/]*)?(.*)", folder, re.S)
    root = (located[1] if located else os.path.abspath(folder)).strip("/")
    prefix = r"^([a-zA-Z][a-zA-Z0-9+.-]*:)?(//[^/]*)?/*" + (re.escape(root) + "/" if root else "")
    # The scanned path is percent-encoded; a plus sign in it stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, prefix, "")


def split_by_file(lines: DataFrame, rules: dict[str, Column]) -> dict[str, DataFrame]:
    """Separate the relations of one folder by file name.

    ``rules`` maps a relation name to a predicate over the row (typically over ``base_name(path)``).
    """
    return {name: lines.where(pred) for name, pred in rules.items()}


def name_contains(fragment: str) -> Column:
    """Predicate: the path's base name contains ``fragment``."""
    return base_name(F.col("path")).contains(fragment)


def name_equals(name: str) -> Column:
    """Predicate: the path's base name is exactly ``name``."""
    return base_name(F.col("path")) == F.lit(name)


def split_by_arity(lines: DataFrame, sep: str, arities: dict[str, int]) -> dict[str, DataFrame]:
    """Separate mixed lines into relations by field count; other counts are left out.

    Each returned frame carries the split fields in ``_f``.
    """
    withf = lines.select("*", java_split(F.col("line"), sep).alias("_f"))
    return {name: withf.where(F.size("_f") == n) for name, n in arities.items()}

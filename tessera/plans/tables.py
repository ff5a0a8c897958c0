"""Locating the raw tables of a job inside a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.lines import read_line_table


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``(path, line)`` rows of one raw line table."""
    return read_line_table(spark, table_path(tables_dir, name))


def files(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``(path, content)`` rows of a whole-file table."""
    return spark.read.parquet(table_path(tables_dir, name)).select("path", "content")


def import_text_folder(spark: SparkSession, folder: str, tables_dir: str, name: str,
                       mode: str = "errorifexists") -> str:
    """Store every text file below ``folder`` as the ``(path, line)`` table ``name`` in ``tables_dir``."""
    from tessera.sources.lines import read_text_dir

    target = table_path(tables_dir, name)
    read_text_dir(spark, folder).write.mode(mode).parquet(target)
    return target

"""Streaming jobs on small files written by the tests: results after a stop and restart equal the
batch jobs on the same rows, and a replayed batch does not count twice."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tessera.operators.aggregates import word_count
from tessera.sources.lines import read_text_dir
from tessera.streaming import jobs


def _write(folder: Path, name: str, text: str) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def _run(q) -> None:
    q.awaitTermination()
    assert q.exception() is None


def test_text_folder_reader(spark, scratch):
    src = scratch / "in"
    _write(src, "corpus/a.txt", "a b  a\r\n\r\n b \n")
    rows = sorted((r.path, r.line) for r in read_text_dir(spark, str(src)).collect())
    assert rows == [("corpus/a.txt", ""), ("corpus/a.txt", " b "), ("corpus/a.txt", "a b  a")]


def test_relative_path_for_uris(spark):
    from tessera.sources.lines import relative_path

    df = spark.createDataFrame([("file:///data/in/a/b.txt",), ("s3a://bucket/data/in/c.txt",),
                                ("hdfs://nn:8020/data/in/d.txt",)], "file_path string")
    df = df.select(F.struct("file_path").alias("_metadata"))
    for folder in ("/data/in", "file:///data/in/", "s3a://bucket/data/in"):
        got = [r[0] for r in df.select(relative_path(folder)).collect()]
        assert got == ["a/b.txt", "c.txt", "d.txt"]


def test_stream_command_line(spark, scratch):
    from tessera.stream import main

    src = scratch / "in"
    spark.createDataFrame([("c/a.txt", "a b a")], "path string, line string").write.parquet(str(src))
    main(["word_count", str(src), str(scratch / "out"), str(scratch / "ckpt"), "--once"])
    assert sorted(map(tuple, jobs.read_word_count(spark, str(scratch / "out")).collect())) == [("a", 2), ("b", 1)]

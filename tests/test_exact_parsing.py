"""Line terminators inside lines, file names as they are on disk, and plans that reduce early."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import mdy_date
from tessera.functions.text import java_split, java_trim, strict_long
from tessera.sources.lines import read_text_dir


@pytest.mark.parametrize("end", ["\r", "\u0085", "\u2028", "\u2029"])
def test_a_final_line_terminator_is_an_ordinary_character(spark, end):
    df = spark.createDataFrame([(f"a b {end}", f"12{end}", f"1/5/2015{end}", f"x {end}")], "s string, n string, d string, t string")
    row = df.select(java_split("s", " "), strict_long("n"), mdy_date("d"), java_trim("t")).first()
    assert row[0] == ["a", "b", end]
    assert row[1] is None and row[2] is None
    assert row[3] == ("x" if end == "\r" else f"x {end}")


def test_paths_come_back_as_they_are_on_disk(spark, scratch):
    folder = scratch / "raw 5%20+ é"
    names = ["a b/c d%.txt", "plus+one.txt", "é%20ü.txt"]
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("x\n")
    assert sorted(r.path for r in read_text_dir(spark, str(folder)).collect()) == sorted(names)


def test_ratings_and_products_are_reduced_by_hash_first(spark, data):
    from tessera.plans import catalog, films

    for frame in (films.movie_mean_ratings(spark, str(data / "sf0.001")), catalog.code_price_summary(spark, str(data / "sf0.001"))):
        frame.select(F.count(F.lit(1))).collect()
        plan = frame._jdf.queryExecution().sparkPlan().toString()
        scan_side = [line for line in plan.splitlines() if "Aggregate" in line]
        assert "HashAggregate" in scan_side[-1] and "SortAggregate" not in scan_side[-2]


def test_ordinary_lines_are_not_searched_for_trailing_separators(spark):
    written = str(java_split("line", "::"))
    assert "endswith" in written and written.index("split(") < written.index("regexp_replace(")

"""Physical-plan properties that matter on large inputs, checked on small tables."""

from __future__ import annotations

import pytest

from tessera.operators.clustering import assign_clusters
from tessera.plans import catalog, films, payroll, trips, words


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [payroll.salary_selection, payroll.load_employees, trips.load_trips,
                                 films.load_ratings, catalog.load_products])
def test_loaders_are_one_narrow_stage_without_python(spark, data, job):
    plan = planned(job(spark, str(data / "sf0.001")))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark, data):
    plan = planned(words.word_count(spark, str(data / "sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan


def test_cluster_assignment_is_narrow(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (5.0, 5.0)], "x double, y double")
    plan = planned(assign_clusters(pts, [(0.0, 0.0), (4.0, 4.0)]))
    assert "Exchange" not in plan


def test_film_means_join_nothing(spark, data):
    plan = planned(films.movie_mean_ratings(spark, str(data / "sf0.001")))
    assert "Join" not in plan
    assert plan.count("FileScan") == 1


def test_code_lookup_broadcasts_the_code_side(spark, data):
    plan = executed(catalog.product_description_lookup(spark, str(data / "sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_validation_summary_scans_each_line_table_once(spark, data):
    from tessera.plans.validation import line_validation_summary

    plan = planned(line_validation_summary(spark, str(data / "sf0.001")))
    # seven line tables once each, the bitmap table twice (all files, and the parsed ones)
    assert plan.count("FileScan parquet") == 9

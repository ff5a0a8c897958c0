"""Operators on small hand-made tables, with the expected results worked out by hand, plus checks
of the physical plans that matter at scale."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.aggregates import tag_count, weekday_totals, word_count
from tessera.operators.clustering import assign_clusters, kmeans
from tessera.operators.matrix import matrix_add, matrix_multiply
from tessera.operators.ranking import rank_within_groups, top_k, top_k_per_group
from tessera.operators.relational import inner_join, join_mean, lookup_join, union_all
from tessera.functions.numeric import round_half_up

# Invented employee records for the tests.
EMP = [(1, "HR", 3500000, "kim"), (2, "HR", 3499999, "lee"), (3, "IT", 5000000, "park"),
       (4, "IT", 4200000, "choi"), (5, "OPS", 4200000, "jung")]
EMP_SCHEMA = "emp_id long, dept_id string, salary long, emp_info string"
def _order():
    return [F.col("salary").desc(), F.col("emp_id").asc()]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_ties_and_size(spark):
    emp = spark.createDataFrame(EMP, EMP_SCHEMA)
    assert [r.emp_id for r in top_k(emp, _order(), 3).orderBy("rank").collect()] == [3, 4, 5]
    assert [r.emp_id for r in top_k(emp, _order(), 2).orderBy("rank").collect()] == [3, 4]
    assert top_k(emp, _order(), 9).count() == 5
    with pytest.raises(ValueError):
        top_k(emp, _order(), 0)
    assert "TakeOrderedAndProject" in plan(top_k(emp, _order(), 3))


def test_top_k_distinct(spark):
    emp = spark.createDataFrame(EMP + [EMP[2]], EMP_SCHEMA)
    assert [r.emp_id for r in top_k(emp, _order(), 3).orderBy("rank").collect()] == [3, 3, 4]
    assert [r.emp_id for r in top_k(emp.distinct(), _order(), 3).orderBy("rank").collect()] == [3, 4, 5]


def test_per_group_top_k_limits_before_shuffle(spark):
    emp = spark.createDataFrame(EMP, EMP_SCHEMA)
    out = top_k_per_group(emp, ["dept_id"], _order(), 1)
    assert sorted((r.dept_id, r.emp_id) for r in out.collect()) == [("HR", 1), ("IT", 3), ("OPS", 5)]
    assert "WindowGroupLimit" in plan(out)


PRODUCTS = [(1, 100, "K1"), (2, 250, "K2"), (3, 300, "K1"), (4, 50, "K9")]
CODES = [("K1", "pen"), ("K2", "ink, blue"), ("K3", "paper")]


def test_joins(spark):
    p = spark.createDataFrame(PRODUCTS, "id long, price long, code string")
    c = spark.createDataFrame(CODES, "code string, description string")
    j = sorted((r.id, r.description) for r in inner_join(p, c, "code").collect())
    assert j == [(1, "pen"), (2, "ink, blue"), (3, "pen")]
    lk = sorted((r.id, r.description) for r in lookup_join(p, c, "code", "description").collect())
    assert lk == [(1, "pen"), (2, "ink, blue"), (3, "pen"), (4, "")]
    c2 = c.union(spark.createDataFrame([("K1", "quill")], c.schema))
    assert inner_join(p, c2, "code").count() == 5
    lk2 = sorted((r.id, r.description) for r in lookup_join(p, c2, "code", "description").collect())
    assert lk2 == [(1, "quill"), (2, "ink, blue"), (3, "quill"), (4, "")]


@pytest.mark.parametrize("hot", [5_000_000, 1])
def test_rank_within_groups_both_paths(spark, hot):
    p = spark.createDataFrame(PRODUCTS + [(3, 300, "K1"), (7, 300, "K1")], "id long, price long, code string")
    out = rank_within_groups(p.repartition(3), ["code"], [F.col("price").desc(), F.col("id").asc()], "position",
                             hot_group_rows=hot)
    got = sorted((r.code, r.position, r.id) for r in out.collect())
    assert got == [("K1", 1, 3), ("K1", 2, 3), ("K1", 3, 7), ("K1", 4, 1), ("K2", 1, 2), ("K9", 1, 4)]


def test_rank_split_path_on_a_hot_group(spark):
    rows = [(i % 3 if i % 4 else 0, i, (i * 7919) % 1000) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, id long, v long")
    order = [F.col("v").desc(), F.col("id").asc()]
    split = rank_within_groups(df, ["g"], order, "pos", hot_group_rows=100)
    plain = rank_within_groups(df, ["g"], order, "pos")
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))


def test_join_mean_and_rounding(spark):
    items = spark.createDataFrame([(1, "Alpha (1995)"), (3, "Gamma (1997)"), (4, "Delta (1998)")],
                                  "movie_id long, title string")
    facts = spark.createDataFrame([(1, 5.0), (1, 4.0), (1, 4.0), (1, 4.0), (2, 5.0), (3, 3.0), (3, 4.0), (9, 5.0)],
                                  "movie_id long, rating double")
    out = join_mean(items, facts, "movie_id", "rating")
    assert sorted((r.movie_id, r.ratings, r.mean_rating) for r in out.collect()) == [(1, 4, 4.25), (3, 2, 3.5), (4, 0, 0.0)]
    best = top_k(out, [F.col("mean_rating").desc(), F.col("movie_id").asc()], 3)
    rounded = [(r.title, r.m) for r in best.orderBy(F.col("rank").desc()).select(
        "title", round_half_up("mean_rating").alias("m")).collect()]
    assert rounded == [("Delta (1998)", 0.0), ("Gamma (1997)", 3.5), ("Alpha (1995)", 4.3)]


def test_word_and_tag_counts(spark):
    lines = spark.createDataFrame([("a b  a",), ("",), (" b ",), ("   ",)], "line string")
    assert sorted(map(tuple, word_count(lines).collect())) == [("", 3), ("a", 2), ("b", 2)]
    assert sorted(map(tuple, word_count(lines, keep_empty=False).collect())) == [("a", 2), ("b", 2)]
    g = spark.createDataFrame([("Animation|Fantasy",), ("Comedy",), ("Fantasy|Comedy",), ("Fantasy",)], "genres string")
    assert sorted(map(tuple, tag_count(g, "genres", "|").collect())) == [("Animation", 1), ("Comedy", 2), ("Fantasy", 3)]


def test_weekday_totals(spark):
    import datetime as dt

    t = spark.createDataFrame([("B1", dt.date(2015, 1, 1), 190, 1132), ("B1", dt.date(2015, 1, 8), 10, 68),
                               ("B1", dt.date(2015, 1, 4), 5, 20), ("B2", dt.date(2015, 1, 5), 7, 30)],
                              "region string, d date, vehicles long, trips long")
    out = sorted(map(tuple, weekday_totals(t, "region", "d", ["trips", "vehicles"]).collect()))
    assert out == [("B1", "SUN", 20, 5), ("B1", "THR", 1200, 200), ("B2", "MON", 30, 7)]


def cells(spark, m):
    return spark.createDataFrame([(i, j, int(v)) for i, row in enumerate(m) for j, v in enumerate(row)],
                                 "i long, j long, v long")


def dense(df, shape):
    out = np.zeros(shape, dtype=np.int64)
    for r in df.collect():
        out[r.i, r.j] = r.v
    return out.tolist()


def test_matrices(spark):
    a, b = cells(spark, [[1, 2], [3, 4]]), cells(spark, [[5, 6], [7, 8]])
    assert union_all(a, a).count() == 8
    assert dense(matrix_add(a, b), (2, 2)) == [[6, 8], [10, 12]]
    cancel = spark.createDataFrame([(0, 0, 1), (0, 0, -1)], "i long, j long, v long")
    assert [tuple(r) for r in matrix_add(cancel).collect()] == [(0, 0, 0)]
    assert dense(matrix_multiply(a, b), (2, 2)) == [[19, 22], [43, 50]]
    assert dense(matrix_multiply(cells(spark, [[1, 2, 3]]), cells(spark, [[4], [5], [6]])), (1, 1)) == [[32]]
    sparse = spark.createDataFrame([(0, 0, 2), (1, 1, 3)], "i long, j long, v long")
    assert dense(matrix_multiply(sparse, b), (2, 2)) == [[10, 12], [21, 24]]
    wide = cells(spark, [[100000]])
    assert matrix_multiply(wide, wide).first().v == 10_000_000_000
    big = spark.createDataFrame([(0, 0, 2**62), (0, 0, 2**62)], "i long, j long, v long")
    with pytest.raises(Exception):
        matrix_add(big).collect()
    assert "BroadcastHashJoin" in plan(matrix_multiply(a, b))


def test_matrix_product_matches_numpy(spark):
    rng = np.random.default_rng(7)
    ma = rng.integers(-5, 6, size=(6, 5)) * (rng.random((6, 5)) < 0.6)
    mb = rng.integers(-5, 6, size=(5, 4)) * (rng.random((5, 4)) < 0.6)
    a = cells(spark, ma).where("v != 0")
    b = cells(spark, mb).where("v != 0")
    got = {(r.i, r.j): r.v for r in matrix_multiply(a, b).collect()}
    want = ma @ mb
    for (i, j), v in got.items():
        assert want[i, j] == v
    linked = {(i, j) for i in range(6) for j in range(4) if any(ma[i, x] and mb[x, j] for x in range(5))}
    assert set(got) == linked


def test_kmeans_rounds(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (1.0, 2.0), (9.0, 9.0), (10.0, 13.0)], "x double, y double")
    hist = kmeans(pts, k=2, iterations=3)
    assert hist[0].means == {1: (5.0, 6.0)} and hist[0].sizes == {1: 4}
    for r in hist[1:]:
        assert r.means == {0: (0.5, 1.0), 1: (9.5, 11.0)} and r.sizes == {0: 2, 1: 2}
    tie = assign_clusters(spark.createDataFrame([(0.0, 0.0)], "x double, y double"), [(1.0, 0.0), (-1.0, 0.0)])
    assert tie.first().cluster == 1


def test_kmeans_until_stable(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (10.0, 0.0), (11.0, 0.0)], "x double, y double")
    hist = kmeans(pts, k=2, iterations=100, init=[(0.0, 0.0), (1.0, 0.0)], float32_centroids=False,
                  until_stable=True)
    assert hist[-1].changed == 0 and len(hist) < 100
    assert hist[-1].centroids == [(0.5, 0.0), (10.5, 0.0)]


def test_broadcast_only_under_both_bounds(spark):
    from tessera.operators.relational import broadcast_if_small

    def hinted(df) -> bool:
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    small = spark.createDataFrame([("K1", "x" * 10), ("K2", "y" * 10)], "code string, description string")
    big = spark.range(10).selectExpr("id", "cast(id as string) as code")
    assert hinted(broadcast_if_small(small, max_rows=5))
    assert not hinted(broadcast_if_small(big, max_rows=5))
    assert not hinted(broadcast_if_small(small, max_bytes=10))


def test_cluster_conf_scales_partitions():
    from tessera.session import cluster_conf

    conf = cluster_conf(100 * 2**40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert int(cluster_conf(2**20, 8)["spark.sql.shuffle.partitions"]) == 16

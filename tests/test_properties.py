"""Property tests on random small inputs: operators against direct Python versions."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.matrix import matrix_add, matrix_multiply
from tessera.operators.ranking import rank_within_groups, top_k

cells = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(-50, 50)), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(cells, cells)
def test_matrix_ops_match_python(spark, a_cells, b_cells):
    a = spark.createDataFrame(a_cells, "i long, j long, v long")
    b = spark.createDataFrame(b_cells, "i long, j long, v long")
    total = defaultdict(int)
    for i, j, v in a_cells + b_cells:
        total[(i, j)] += v
    assert {(r.i, r.j): r.v for r in matrix_add(a, b).collect()} == dict(total)
    ad, bd = defaultdict(int), defaultdict(int)
    for i, j, v in a_cells:
        ad[(i, j)] += v
    for i, j, v in b_cells:
        bd[(i, j)] += v
    prod = defaultdict(int)
    for (i, x), av in ad.items():
        for (x2, j), bv in bd.items():
            if x == x2:
                prod[(i, j)] += av * bv
    assert {(r.i, r.j): r.v for r in matrix_multiply(a, b).collect()} == dict(prod)


rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30), st.integers(0, 5)),
                min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows, st.integers(1, 6))
def test_top_k_matches_sorted(spark, data_rows, k):
    df = spark.createDataFrame(data_rows, "g string, id long, v long")
    got = [tuple(r) for r in top_k(df, [F.col("v").desc(), F.col("id").asc(), F.col("g").asc()], k)
           .orderBy("rank").select("g", "id", "v").collect()]
    assert got == sorted(data_rows, key=lambda r: (-r[2], r[1], r[0]))[:k]


@settings(max_examples=10, deadline=None)
@given(rows, st.sampled_from([1_000_000, 2]))
def test_rank_within_groups_matches_python(spark, data_rows, hot):
    df = spark.createDataFrame(data_rows, "g string, id long, v long")
    out = rank_within_groups(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "pos", hot_group_rows=hot)
    got = sorted(tuple(r) for r in out.select("g", "pos", "id", "v").collect())
    want = []
    for g in sorted({r[0] for r in data_rows}):
        members = sorted((r for r in data_rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want.extend((g, n + 1, r[1], r[2]) for n, r in enumerate(members))
    assert got == sorted(want)


neighbours = st.lists(st.integers(0, 3), min_size=1, max_size=8)

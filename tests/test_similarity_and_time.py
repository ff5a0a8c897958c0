"""Similar movies, recommendations, stored ratings, the digit model and the time joins against direct versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators.classification import centre_bitmaps, filled_cells, fit_cells
from tessera.operators.timejoins import intervals_around, latest_before
from tessera.plans import films, orders


def _rated(spark, folder):
    """The last rating of each user and listed movie, from the loaded lines."""
    listed = {r.movie_id for r in films.load_movies(spark, folder).collect()}
    last = {}
    for r in films.load_ratings(spark, folder).collect():
        if r.movie_id in listed:
            key = (r.user_id, r.movie_id)
            last[key] = max(last.get(key, (r.rated_at, r.rating)), (r.rated_at, r.rating))
    return {key: rating for key, (_, rating) in last.items()}


def _similar(rated, k):
    by_user, norms = defaultdict(list), Counter()
    for (user, item), rating in rated.items():
        by_user[user].append((item, rating))
        norms[item] += rating * rating
    products, users = Counter(), Counter()
    for items in by_user.values():
        for a, x in items:
            for b, y in items:
                if a != b:
                    products[a, b] += x * y
                    users[a, b] += 1
    found = defaultdict(list)
    for (a, b), n in users.items():
        if norms[a] and norms[b]:
            found[a].append((-round(products[a, b] / math.sqrt(norms[a] * norms[b]), 6), b, n))
    return {(a, rank, b, -s, n) for a, rows in found.items() for rank, (s, b, n) in enumerate(sorted(rows)[:k], 1)}


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_similar_movies_and_recommendations(spark, data, tables):
    folder = str(data / tables)
    rated = _rated(spark, folder)
    expected = _similar(rated, 5)
    assert {tuple(r) for r in films.similar_movies(spark, folder).collect()} == expected
    alike, scores = defaultdict(list), Counter()
    for movie, _, other, similarity, _ in expected:
        alike[movie].append((other, similarity))
    for (user, movie), rating in rated.items():
        for other, similarity in alike[movie]:
            if (user, other) not in rated:
                scores[user, other] += rating * similarity
    best = defaultdict(list)
    for (user, movie), score in scores.items():
        best[user].append((-round(score, 7), movie))
    top = {(user, rank, movie, -score) for user, rows in best.items() for rank, (score, movie) in enumerate(sorted(rows)[:10], 1)}
    assert {(r.user_id, r.rank, r.movie_id, r.score) for r in films.movie_recommendations(spark, folder).collect()} == top


def test_candidates_are_ranked_where_the_users_ratings_are(spark, data):
    plan = films.movie_recommendations(spark, str(data / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(user_id") == 1


def test_ratings_are_stored_by_month(spark, scratch):
    folder = scratch / "raw films 5%20+" / "ratings"
    folder.mkdir(parents=True)
    # Made up for the test: a rating of December in a file of January, one that does not parse, and a movie.
    (folder / "lot 5%20+ é.dat").write_text("1::2::3.5::1451606399\n1::2::3.5::1451606400\n1::2::3.5::1451606400\n1::2::x::1451606400\n7::A (1999)::Drama\n")
    films.store_ratings_by_month(spark, str(folder.parent), str(scratch / "store"), str(scratch / "bad"))
    stored = films.stored_ratings_per_file(spark, str(scratch / "store"))
    path = "ratings/lot 5%20+ é.dat"
    assert {tuple(r) for r in stored.collect()} == {(path, dt.date(2015, 12, 1), 1), (path, dt.date(2016, 1, 1), 2)}
    assert [(r.path, r.line) for r in spark.read.parquet(str(scratch / "bad")).collect()] == [(path, "1::2::x::1451606400")]
    january = spark.read.parquet(str(scratch / "store")).where("month = date'2016-01-01'")
    assert "PartitionFilters: [isnotnull(month" in january._jdf.queryExecution().toString() and january.count() == 2


def test_the_digit_model_sends_bits_instead_of_numbers(spark):
    rows = filled_cells(spark.createDataFrame([(1, [0.0, 2.5, -1.0, 0.0])], "label int, features array<double>"))
    centred = centre_bitmaps(rows, 2)
    assert centred.schema["features"].dataType.simpleString() == "array<boolean>"
    assert sum(centred.first().features) == 1 and sum(fit_cells(centred).first().filled) == 1


def test_latest_fact_before_each_moment(spark):
    facts = [(k, t, v) for k in (1, 2, 3) for t in range(0, 400, k * 3) for v in (t * 7 % 5, t % 3)] + [(None, 1, 1), (1, None, 1), (1, 2, None)]
    moments = [(k, t, i) for i, (k, t) in enumerate([(k, t) for k in (1, 1, 2, 4, None) for t in range(-2, 900)] + [(1, None)] * 3)]
    found = {r.row: (r.fact_at, r.value) for r in latest_before(
        spark.createDataFrame(moments, "key int, at int, row int"), spark.createDataFrame(facts, "key int, at int, value int")).collect()}
    assert len(found) == len(moments)
    for key, at, row in moments:
        earlier = [(t, v) for k, t, v in facts if None not in (k, t, v, at) and k == key and t < at]
        assert found[row] == max(earlier, default=(None, None))


def test_intervals_around_points(spark):
    intervals = [(k, s, s + n, i) for i, (k, s, n) in enumerate([(k, s, n) for k in (1, 2) for s in range(-40, 40, 7) for n in (-1, 0, 1, 2, 5, 31, 64, 100_000)])]
    points = [(k, t, i) for i, (k, t) in enumerate([(k, t) for k in (1, 3) for t in (*range(-50, 120), 99_990)])] + [(None, 5, -1), (1, None, -2)]
    pairs = intervals_around(spark.createDataFrame(points, "key int, at int, point int"), spark.createDataFrame(intervals, "key int, first int, end int, interval int"))
    expected = Counter((p, i) for k, t, p in points for key, first, end, i in intervals if None not in (k, t) and k == key and first <= t < end)
    assert Counter(map(tuple, pairs.collect())) == expected


def test_points_and_intervals_are_never_broadcast(spark):
    points = spark.range(50).selectExpr("id % 5 as key", "cast(id as int) as at", "id as point")
    intervals = spark.range(50).selectExpr("id % 5 as key", "cast(id as int) as first", "cast(id + 9 as int) as end", "id as interval")
    plan = intervals_around(points, intervals)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _day(value):
    return value and value.date()


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_order_jobs_match_direct_versions(spark, data, tables):
    folder = str(data / tables)
    placed = spark.read.parquet(f"{folder}/orders.parquet").collect()
    lines = spark.read.parquet(f"{folder}/lineitem.parquet").collect()

    def price(r):
        ok = r.l_quantity and r.l_extendedprice is not None and math.isfinite(r.l_quantity) and math.isfinite(r.l_extendedprice)
        return r.l_extendedprice / r.l_quantity if ok else None

    shipped, last_day = defaultdict(list), {}
    for r in lines:
        if r.l_shipdate:
            last_day[r.l_orderkey] = max(last_day.get(r.l_orderkey, _day(r.l_shipdate)), _day(r.l_shipdate))
            if price(r) is not None:
                shipped[r.l_partkey].append((_day(r.l_shipdate), price(r)))
    ordered = {r.o_orderkey: _day(r.o_orderdate) for r in placed}
    expected = Counter()
    for r in lines:
        day = ordered.get(r.l_orderkey)
        earlier = [x for x in shipped[r.l_partkey] if day and r.l_partkey is not None and x[0] < day]
        expected[r.l_orderkey, r.l_partkey, price(r), *max(earlier, default=(None, None))] += 1
    assert Counter(map(tuple, orders.last_price_before_order(spark, folder).collect())) == expected

    by_customer = defaultdict(list)
    for r in placed:
        if r.o_custkey is not None and r.o_orderdate:
            by_customer[r.o_custkey].append((_day(r.o_orderdate), r.o_orderkey))
    pairs = {(new, old, customer, (last_day[old] - day).days) for customer, rows in by_customer.items() for day, new in rows for before, old in rows
             if (before, old) < (day, new) and old in last_day and day < last_day[old] and before < last_day[old]}
    found = orders.orders_to_ship_together(spark, folder).collect()
    assert len(found) == len(pairs) and set(map(tuple, found)) == pairs

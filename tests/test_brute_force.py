"""Queries without reference SQL, checked against brute-force NumPy versions on the same rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from tessera.plans import points
from tessera.plans.reference_sql import reference_sql
from tests.helpers import duck_views

FOLDERS = ["sf0.01", "odd"]


def _points(data, folder) -> np.ndarray:
    con = duck_views(data / folder)
    return np.array([r[1:] for r in con.sql(reference_sql()["load_points"]).fetchall()], dtype=float)


def _assign(pts: np.ndarray, cents: np.ndarray) -> np.ndarray:
    d = np.sqrt(((pts[:, None, :] - cents[None, :, :]) ** 2).sum(2))
    best = d.min(1, keepdims=True)
    # ties go to the highest index
    return (d.shape[1] - 1) - np.argmax((d == best)[:, ::-1], axis=1)


def _lloyd(pts, start, rounds, f32, until_stable=False):
    cents = np.array(start, dtype=float)
    history, prev = [], None
    for n in range(1, rounds + 1):
        a = _assign(pts, cents)
        means = {c: pts[a == c].mean(0) for c in range(len(cents)) if (a == c).any()}
        sizes = {c: int((a == c).sum()) for c in means}
        nxt = np.array([means.get(c, cents[c]) for c in range(len(cents))])
        if f32:
            nxt = nxt.astype(np.float32).astype(float)
        history.append((means, sizes, nxt))
        if until_stable and prev is not None and (prev == a).all():
            break
        prev, cents = a, nxt
    return history


@pytest.mark.parametrize("folder", FOLDERS)
def test_kmeans_history_and_assignment(spark, data, folder):
    pts = _points(data, folder)
    hist = _lloyd(pts, [(0.5, 0.5)] * 2, 3, True)
    got = {(r["round"], r.cluster): (r.x, r.y, r.size) for r in points.kmeans_round_history(spark, str(data / folder)).collect()}
    want = {(n + 1, c): (*m[c], s[c]) for n, (m, s, _) in enumerate(hist) for c in m}
    assert set(got) == set(want)
    for key, (x, y, size) in want.items():
        assert got[key][2] == size and got[key][0] == pytest.approx(x, rel=1e-9) and got[key][1] == pytest.approx(y, rel=1e-9)
    last = {r.cluster: r for r in points.kmeans_two_clusters(spark, str(data / folder)).collect()}
    assert set(last) == set(hist[-1][0])
    means, _, cents = hist[-1]
    final = np.array([means.get(c, cents[c]) for c in range(2)])
    a = _assign(pts, final)
    got_a = points.point_cluster_assignment(spark, str(data / folder)).groupBy("cluster").count().collect()
    assert {r.cluster: r["count"] for r in got_a} == {int(c): int((a == c).sum()) for c in np.unique(a)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_kmeans_seven_clusters(spark, data, folder):
    pts = _points(data, folder)
    hist = _lloyd(pts, [(25.0 * c, 25.0 * c) for c in range(7)], 100, False, until_stable=True)
    _, sizes, cents = hist[-1]
    got = {r.cluster: r for r in points.kmeans_seven_clusters(spark, str(data / folder)).collect()}
    assert sorted(got) == list(range(7))
    for c in range(7):
        assert got[c].size == sizes.get(c, 0)
        assert got[c].x == pytest.approx(cents[c][0], rel=1e-9, abs=1e-9)
        assert got[c].y == pytest.approx(cents[c][1], rel=1e-9, abs=1e-9)

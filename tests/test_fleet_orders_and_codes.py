"""Exact quantiles, unusual days, subtotals and code corrections against direct versions."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from tessera.operators.quantiles import exact_quantiles
from tessera.plans import catalog, orders, trips


def _at(values, percent):
    return sorted(values)[-(-len(values) * percent // 100) - 1]


def test_exact_quantiles(spark):
    rng = random.Random(5)
    groups = {
        "hot": [rng.lognormvariate(0, 3) for _ in range(5000)], "ties": [1.0] * 500 + [2.0, 3.0], "one": [-4.5], None: [float(i) for i in range(-50, 50)],
        "far apart": [-1.7e308, 1.7e308, 5e-324, 0.0, 1e-300, 2e-300, 1.0], "odd": [1.0, float("nan"), float("inf"), None, 3.0],
    }
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "key string, value double")
    groups["odd"] = [1.0, 3.0]
    percents = [1, 50, 90, 99, 100]
    expected = {(k, len(v), p, _at(v, p)) for k, v in groups.items() for p in percents}
    for slots in (2, 1024):
        found = exact_quantiles(rows, percents, slots).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert exact_quantiles(rows.limit(0), percents).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_fleet_jobs(spark, data, tables):
    folder = str(data / tables)
    used, daily = defaultdict(list), defaultdict(Counter)
    for r in trips.load_trips(spark, folder).collect():
        daily[r.region][r.trip_date] += r.trips
        if r.vehicles > 0:
            used[r.region].append(r.trips / r.vehicles)
            used[None].append(r.trips / r.vehicles)
    expected = {(region, len(v), _at(v, 50), _at(v, 90), _at(v, 99)) for region, v in used.items()}
    assert {tuple(r) for r in trips.fleet_use_percentiles(spark, folder).collect()} == expected

    unusual = {}
    for region, days in daily.items():
        for day, n in days.items():
            before = [days[d] for d in (day - dt.timedelta(i) for i in range(1, 29)) if d in days]
            if len(before) >= 7 and abs(n - statistics.fmean(before)) > 3 * statistics.pstdev(before):
                unusual[region, day] = (n, statistics.fmean(before), statistics.pstdev(before))
    found = {(r.region, r.day): (r.trips, r.mean_before, r.sd_before) for r in trips.unusual_trip_days(spark, folder).collect()}
    assert found.keys() == unusual.keys()
    assert all(found[k] == pytest.approx(unusual[k]) for k in found)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_revenue_subtotals(spark, data, tables):
    folder = str(data / tables)
    read = {t: spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("lineitem", "orders", "customer", "nation", "region")}
    region = {r.r_regionkey: r.r_name for r in read["region"]}
    nation = {r.n_nationkey: region.get(r.n_regionkey) for r in read["nation"]}
    customer = {r.c_custkey: (nation.get(r.c_nationkey), r.c_mktsegment) for r in read["customer"]}
    placed = {r.o_orderkey: (r.o_orderdate and r.o_orderdate.year, r.o_custkey) for r in read["orders"]}
    rows, revenue, customers = Counter(), Counter(), defaultdict(set)
    for r in read["lineitem"]:
        year, who = placed.get(r.l_orderkey, (None, None))
        place, segment = customer.get(who, (None, None))
        amount = math.nan if None in (r.l_extendedprice, r.l_discount) else r.l_extendedprice * (1 - r.l_discount)
        for level in range(8):
            key = (level, None if level & 4 else year, None if level & 2 else place, None if level & 1 else segment)
            rows[key] += 1
            revenue[key] += amount if math.isfinite(amount) else 0
            customers[key] |= {who} - {None}
    found = orders.revenue_subtotals(spark, folder).collect()
    assert len(found) == len(rows)
    for r in found:
        key = tuple(r)[:4]
        assert r.lines == rows[key] and r.revenue == pytest.approx(revenue[key], rel=1e-9)
        assert abs(r.customers - len(customers[key])) <= max(1, 0.05 * len(customers[key]))


def _changes(a, b):
    """0, 1, or 2 for more."""
    if a == b:
        return 0
    if len(a) == len(b):
        return min(2, sum(x != y for x, y in zip(a, b)))
    short, long = sorted((a, b), key=len)
    return 1 if any(long[:i] + long[i + 1:] == short for i in range(len(long))) else 2


@pytest.mark.parametrize("tables", ["made up", "odd", "sf0.01"])
def test_product_code_corrections(spark, data, scratch, tables):
    folder = str(data / tables)
    if tables == "made up":
        folder = str(scratch)
        # Made-up lines: codes that are short, changed by one character, longer, shorter, accented or empty.
        products = ["", "A", "b", " ab ", "AB", "AC", "ABCD", "ACB", "é1", "ÉA", "AAA", "XYZ", "ABCE", "ABD"]
        rows = [("relation_a.txt", f"{i}|5|{c}|x") for i, c in enumerate(products * 2)] + [("codes.txt", f"{c}|text") for c in ("AB", "ABC", "B", "é", "AA", "ab ", "Z")]
        spark.createDataFrame(rows, "path string, line string").write.parquet(f"{folder}/catalog_lines.parquet")
    described = {r.code for r in catalog.load_codes(spark, folder).collect()}
    unmatched = Counter(r.code for r in catalog.load_products(spark, folder).collect() if r.code not in described)

    def plain(code):
        return "".join(c.upper() if "a" <= c <= "z" else c for c in code.strip(" "))

    expected = set()
    for code, n in unmatched.items():
        near = {other: _changes(plain(code), plain(other)) for other in described}
        fewest = min(near.values(), default=2)
        expected |= {(code, other, d, n) for other, d in near.items() if d == fewest < 2}
    found = catalog.product_code_corrections(spark, folder).collect()
    assert expected and len(found) == len(expected) and {tuple(r) for r in found} == expected

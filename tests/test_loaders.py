"""Loader rules on small hand-made lines, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.text import java_split
from tessera.sources.records import (
    parse_codes,
    parse_delimited,
    parse_employees,
    parse_matrix_cells,
    parse_movies,
    parse_points,
    parse_products,
    parse_ratings,
    parse_trips,
    parse_videos,
)


def lines(spark, rows, path="f.txt"):
    return spark.createDataFrame([(path, r) if isinstance(r, str) else r for r in rows], "path string, line string")


def java_split_model(s: str, sep: str) -> list[str]:
    """String.split with a literal separator, written out by hand."""
    if s == "":
        return [""]
    parts, i = [], 0
    while True:
        j = s.find(sep, i)
        if j < 0:
            parts.append(s[i:])
            break
        parts.append(s[i:j])
        i = j + len(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab:| ", max_size=8), min_size=1, max_size=20))
def test_java_split_matches_model(spark, strings):
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    for sep in ("::", "|", " "):
        got = [r[0] for r in df.select(java_split("s", sep)).collect()]
        assert got == [java_split_model(s, sep) for s in strings]


def test_employees(spark):
    # Invented employee records, some deliberately malformed.
    df = lines(spark, ["1|HR|3500000|kim", " 2 | HR |3499999|lee|extra", "6|OPS|9000000", "7||9000000|x",
                       "8|HR|abc|x", "9|HR|3,500,000|y", "\t10\t|IT|5|z"])
    p = parse_employees(df)
    acc = [tuple(r) for r in p.accepted.select("emp_id", "dept_id", "salary", "emp_info").collect()]
    assert sorted(acc) == [(1, "HR", 3500000, "kim"), (2, "HR", 3499999, "lee"), (10, "IT", 5, "z")]
    assert p.rejected.count() == 4
    with pytest.raises(Exception):
        parse_employees(df, on_error="fail").accepted.collect()


def test_products_and_codes(spark):
    cat = spark.createDataFrame(
        [("relation_a", "1|100|K1"), ("relation_a", "2|250|K2"), ("relation_a", "5|300|"), ("relation_a", "6|12.5x|K1"),
         ("relation_b", "K1|pen"), ("relation_b", "K2|ink, blue"), ("relation_b", "K3"), ("codes_extra.txt", "K3|paper|x")],
        "path string, line string")
    prods = sorted(tuple(r) for r in parse_products(cat).accepted.select("id", "price", "code").collect())
    assert prods == [(1, 100, "K1"), (2, 250, "K2")]
    codes = sorted(tuple(r) for r in parse_codes(cat).accepted.select("code", "description").collect())
    assert codes == [("K1", "pen"), ("K2", "ink, blue"), ("K3", "paper")]


def test_movies_and_ratings(spark):
    df = lines(spark, ["1::Alpha (1995)::Animation|Fantasy", "2::Beta: Return (1996)::Comedy", "x::Bad::Drama",
                       "3::Gamma::", "10::1::5::0", "11::1::4.5::60", "12::1::NA::0", "7::A::B (1990)::Drama",
                       "4::Delta (1998)::Fantasy|Fantasy|"])
    m = parse_movies(df)
    got = sorted((r.movie_id, r.genre_list) for r in m.accepted.collect())
    assert got == [(1, ["Animation", "Fantasy"]), (2, ["Comedy"]), (4, ["Fantasy", "Fantasy"])]
    assert m.rejected.count() == 1
    r = parse_ratings(df)
    rows = sorted((x.user_id, x.rating, x.rated_at) for x in r.accepted.collect())
    assert [(u, v) for u, v, _ in rows] == [(10, 5.0), (11, 4.5)]
    assert r.rejected.count() == 2
    stamp = r.accepted.where("user_id = 11").select(F.unix_seconds("rated_at")).first()[0]
    assert stamp == 60


def test_trips(spark):
    df = lines(spark, ["region,date,vehicles,trips", "B1,1/1/2015,190,1132", "B1,01/04/2015,5,20",
                       "B1,2/30/2015,1,1", "B1,13/1/2015,1,1", "B2,1/5/15,7,30", "B2,1/5/2015,n/a,3",
                       "B3,1/5/2015,1", "B3,1/5/2015,1,2,3", "B4 ,1/6/2015,1,2,,"])
    p = parse_trips(df)
    got = sorted((r.region, r.trip_date, r.vehicles, r.trips) for r in p.accepted.collect())
    assert got == [("B1", dt.date(2015, 1, 1), 190, 1132), ("B1", dt.date(2015, 1, 4), 5, 20),
                   ("B2", dt.date(15, 1, 5), 7, 30), ("B4 ", dt.date(2015, 1, 6), 1, 2)]
    assert p.rejected.count() == 6


def test_videos(spark):
    df = lines(spark, ["v1|u1|10|Music|200|1000|4.5", "v2|u2|11|Music |100|500|3.5|9|9|r1|r2",
                       "v3|u3|12|Comedy|90|70||5", "v4|u4|13|Comedy|60|10|N/A", "v5|u5|14|Comedy|60"])
    p = parse_videos(df)
    got = sorted((r.video_id, r.category, r.rating) for r in p.accepted.collect())
    assert got == [("v1", "Music", 4.5), ("v2", "Music ", 3.5)]
    assert p.rejected.count() == 3


def test_matrix_cells_and_points(spark):
    m = spark.createDataFrame([("d/matrix_a", "0 0 1"), ("d/matrix_b", "0\t1  2 extra"), ("d/_notes", "1 1 1"),
                               ("d/matrix_a", "0 1"), ("d/matrix_a", "0 1 12.5")], "path string, line string")
    p = parse_matrix_cells(m)
    got = sorted((r.matrix or "", r.i, r.j, r.v) for r in p.accepted.collect())
    assert got == [("", 1, 1, 1), ("A", 0, 0, 1), ("B", 0, 1, 2)]
    assert p.rejected.count() == 2
    pts = lines(spark, ["0 0", "1\t2", "3 4 5", "7", "", "nan 1", "inf 2", "1e400 1", "1000000000.5 -2"])
    pp = parse_points(pts)
    got = sorted((r.x, r.y) for r in pp.accepted.collect())
    assert got == [(0.0, 0.0), (1.0, 2.0), (3.0, 4.0), (1000000000.5, -2.0)]
    assert pp.rejected.count() == 5


def _bitmap(first_col: str, crlf: bool = False, rows: int = 32, extra: str = "") -> str:
    line = first_col + "0" * 31 + extra
    end = "\r\n" if crlf else "\n"
    return end.join([line] * rows) + end


def test_parse_delimited_general(spark):
    df = lines(spark, ["a|1|2.5", "b||3", "c|x|1", "d|4", "e|5|6|extra", "|6|7"])
    p = parse_delimited(
        df, [("name", "string"), ("n", "bigint"), ("v", "double")], "|")
    got = sorted((r.name, r.n, r.v) for r in p.accepted.collect())
    assert got == [("", 6, 7.0), ("a", 1, 2.5), ("e", 5, 6.0)]
    assert p.rejected.count() == 3
    t = parse_delimited(
        lines(spark, [" x  1\t2 ", "y 2"]), [("name", "string"), ("n", "bigint")], " \t", tokenizer="tokens",
        exact_fields=3)
    assert [(r.name, r.n) for r in t.accepted.collect()] == [("x", 1)]


@pytest.mark.parametrize("bad", ["region,date,vehicles,trips", "B1,2/30/2015,1,1"])
def test_trips_fail_mode(spark, bad):
    good = lines(spark, ["B1,1/1/2015,190,1132"])
    assert parse_trips(good, on_error="fail").accepted.count() == 1
    with pytest.raises(Exception, match="malformed trip line"):
        parse_trips(lines(spark, ["B1,1/1/2015,190,1132", bad]), on_error="fail").accepted.collect()
    assert parse_trips(lines(spark, ["B1,1/1/2015,190,1132", bad])).accepted.count() == 1

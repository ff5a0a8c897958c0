"""Book keywords and video ranks against direct versions on the odd and small tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tessera.plans import videos, words


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_book_keywords(spark, data, tables):
    books = defaultdict(Counter)
    for r in spark.read.parquet(str(data / tables / "text_lines.parquet")).collect():
        books[r.path].update(w for w in r.line.split(" ") if w)
    holders = Counter(w for b in books.values() for w in b)
    want = []
    for path, counts in books.items():
        scored = [(-round(n * math.log(len(books) / holders[w]), 6), w, n) for w, n in counts.items() if holders[w] < len(books)]
        want += [(path, i, w, n, holders[w], -s) for i, (s, w, n) in enumerate(sorted(scored)[:10], 1)]
    got = sorted(map(tuple, words.book_keywords(spark, str(data / tables)).collect()))
    assert [r[:5] for r in got] == [r[:5] for r in sorted(want)]
    assert all(abs(a[5] - b[5]) < 2e-6 for a, b in zip(got, sorted(want), strict=True))


def test_video_pagerank(spark, data):
    links, ids = set(), set()
    for r in spark.read.parquet(str(data / "odd" / "video_lines.parquet")).collect():
        own, *rest = r.line.split("|")
        ids |= {own, *rest[8:]}
        links |= {(own, to) for to in rest[8:] if own and to and own != to}
    ids.discard("")
    out, rank = Counter(a for a, _ in links), dict.fromkeys(ids, 1 / len(ids))
    for _ in range(20):
        idle = sum(r for v, r in rank.items() if not out[v])
        new = dict.fromkeys(ids, 0.15 / len(ids) + 0.85 * idle / len(ids))
        for a, b in links:
            new[b] += 0.85 * rank[a] / out[a]
        rank = new
    got = {r.video_id: r for r in videos.video_pagerank(spark, str(data / "odd")).collect()}
    links_in = Counter(b for _, b in links)
    assert set(got) == ids and all(got[v].links_in == links_in[v] and abs(got[v].pagerank - rank[v]) < 1e-9 for v in ids)
    assert abs(sum(r.pagerank for r in got.values()) - 1) < 1e-6

"""Each corpus operator against a direct version on small rows, odd ones included."""

from __future__ import annotations

import os
import re
import struct
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.llm import components, exact_dedup, html_text, line_dedup, mixing, packing, quality, secret_scan, simhash, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, `key` int"
PROSE = "the cat of the house and the dog that was by the river with all of it on a day for which "


def documents(spark, texts, langs=None, sources=None):
    """Documents with two further columns whose names the operators use themselves."""
    rows = [(i, t, (langs or ["en"] * len(texts))[i], (sources or ["s"] * len(texts))[i], len(t or ""), "own", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " ", "\n\n", "word", "word", "WORD", "é ü", "a b c d e " * 3000, "x" * 70_000, "tab\tand\x0bmore", "😀 emoji 😀"]


# --- packing

def test_packing_covers_every_token_once_without_gaps(spark):
    from tokenizers import Tokenizer

    texts = [*ODD, *[PROSE * n for n in range(1, 40)]]
    got = packing.pack_documents(documents(spark, texts), capacity=256, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == crc32(struct.pack(f"<{r.length}I", *r.ids))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [t for r in own for t in r.ids] == ids
        assert [r.start for r in own] == list(range(0, len(ids), 256))
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256
    assert len(places) <= 1.02 * sum(r.length for r in got) / 256 + 1


@given(st.lists(st.integers(1, 50), max_size=200), st.integers(1, 5))
def test_open_bins_never_overfill_and_close_the_fullest(lengths, max_open):
    bins, filled = packing.OpenBins(50, max_open), Counter()
    for n in lengths:
        chosen, offset = bins.place(n)
        assert offset == filled[chosen]
        filled[chosen] += n
        assert filled[chosen] <= 50 and bins.in_use <= max_open


# --- equal texts

@pytest.mark.parametrize("bits", [62, 2])
def test_equal_texts_are_grouped_even_when_fingerprints_collide(spark, bits):
    texts = [*ODD, "Éa", "éa", "ÉA", "same text", "Same Text", "x" * 300_000, "X" * 300_000, "x" * 299_999 + "y"]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").encode().lower()].append(i)
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.group_equal_texts(documents(spark, texts), bits=bits).collect()}
    assert got == {i: (max(ids), len(ids), i == max(ids), sha256(text).hexdigest()) for text, ids in groups.items() for i in ids}


@given(st.binary(max_size=4000), st.binary(max_size=3000))
@settings(deadline=None)
def test_fingerprints_of_parts_combine(left, right):
    for base in exact_dedup.BASES:
        parts = exact_dedup.combine(exact_dedup.hash_chunk(left, base), exact_dedup.hash_chunk(right, base), len(right), base)
        assert parts == exact_dedup.hash_chunk(left + right, base)


# --- quality

def test_quality_counts_match_a_direct_version(spark):
    texts = [*ODD, PROSE * 3, PROSE, "one two three four five\none two three four five\nsix", "a # b & c | <d>", "a a a a a a a", "\n x \n x \n"]
    word = re.compile(r"[^\x20\x09-\x0D]+")
    got = {r.doc_id: r for r in quality.score_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = word.findall(text)
        lines = [line for line in text.split("\n") if word.search(line)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        assert tuple(got[i])[1:7] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                      len(lines) - len(set(lines)), len(covered), failed)
        assert not (failed and got[i].kept)


def _invented_prose(rng, n):
    common = quality.COMMON_WORDS["en"]
    return " ".join(common[int(rng.exponential(6)) % len(common)] if rng.random() < 0.4 else "".join(rng.choice(list("aeinorst"), 6)) for _ in range(n))


def test_quality_rejects_texts_unlike_their_language(spark):
    rng = np.random.default_rng(1)
    good = [_invented_prose(rng, 200) for _ in range(30)]
    bad = [" ".join(w + "###" for w in good[0].split()), good[1].upper()]
    docs = documents(spark, [*good, *bad], langs=["en"] * 32)
    kept = quality.keep_good_documents(docs)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    assert kept.columns == docs.columns
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


# --- URL rules

def test_url_rules_match_a_direct_version(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/xy", "allow"), ("b.a.org", "/", "block"), ("org", "/x", "block")]
    urls = [None, "", "a.org/x", "http://a.org", "http://A.org/xyz?q", "s://b.a.org/xy#f", "s://ba.org/x", "s://a.org/x?/xy", "s://org/", "s://é.org/é",
            "s://a.org/x/s://b/", "s://net/x"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [r for r in rules if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "block"), default=None)
        assert got[i] == (host, path, best and best[0] + best[1], best[2] if best else "allow")


# --- secrets (all credentials below are invented)

PARTS = ["token", "password", "passwd", "api_key", "ApiKey", "AKIA", "SECRET", "é", "ſecret", "=", ": ", '"', "'", " ", "abcdef0123", "0123456789abcdef",
         "XYZ1234", "token=", "\n", "a", "9", "ABCDEFGHIJKLMN", "😀"]


@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_base_secrets_are_the_leftmost_matches(text):
    # Upper and lower case are spelled out: ignoring case would let other letters match.
    keyword = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    assign = rf"""(?:{keyword})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    want = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 12]
    want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    got = [(s.start, secret_scan.KINDS.index(s.kind), s.end) for s in secret_scan.find_secrets(text) if s.kind in secret_scan.BASE_KINDS]
    assert got == sorted(want)


def test_checksummed_secrets_need_their_checksum(spark):
    body = b"Abc0" * 7 + b"xy"
    value, check = crc32(body), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = chr(secret_scan.BASE62[digit]) + check
    good = f"see ghp_{body.decode()}{check} now"
    bad = good.replace("Abc0", "Abd0", 1)
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(documents(spark, [good, bad, None, "4111111111111111", "4111111111111112"])).collect()}
    assert found == {0: "repository:4:44", 1: "", 2: "", 3: "hex:0:16,card:0:16", 4: "hex:0:16"}


# --- page text

def test_page_text_is_the_article_alone(spark):
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body class="home"><nav><ul><li><a href="/">menu</a></li></ul></nav>
    <div class="cookie-notice">We use cookies</div><article id="a1"><h1>Head &amp; more</h1><p><b>One\n two<br>three<p>Four <a href="x">link</a>.</p>
    <form>Sign up</form><section class="comments"><p>Nice post!</p></section></article><aside>Other</aside><footer>&copy; x</footer>"""
    pages = spark.createDataFrame([(1, "http://h.org/1", page), (2, "http://h.org/2", None), (3, None, "plain &lt;text&gt;"), (4, "http://h.org/4", "<p>a<p>b")],
                                  "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_main_text(pages).collect()}
    want = "Head & more\n\nOne two three\n\nFour link."
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("plain <text>", 12), 4: ("a\n\nb", 4)}


def test_pages_follow_their_host(spark):
    usual = "<body><div class='main'><p>{}</p></div><div class='extra'><p>{}</p></div></body>"
    rows = [(i, "s://h/", usual.format("story " * 50, "x")) for i in range(5)] + [(9, "s://h/", usual.format("short", "a long list of other things " * 9))]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[9] == "short"


# --- SimHash groups

@given(st.lists(st.integers(0, 2**64 - 1), min_size=1, max_size=30), st.integers(0, 2**64 - 1), st.integers(0, 9))
def test_bit_planes_find_all_columns_within_a_distance(prints, probe, distance):
    prints = [*prints, probe, probe ^ 5, probe ^ 0xFF]
    found = simhash.BitPlanes(np.array(prints, np.uint64)).within(probe, distance)
    assert [found >> i & 1 for i in range(len(prints))] == [int((p ^ probe).bit_count() <= distance) for p in prints]


def test_near_duplicates_match_all_pairs(spark):
    from xxhash import xxh64_intdigest

    rng = np.random.default_rng(2)
    base = ["".join(rng.choice(list("abcdefgh"), 4)) for _ in range(400)]
    texts = [*ODD[:8], "two words", "Two\tWORDS"]
    for _ in range(80):
        changed = list(base)
        for at in rng.integers(0, 400, rng.integers(0, 9)):
            changed[at] = "new"
        texts.append(" ".join(changed))

    def bits(text):
        words = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = [w for w in re.split("[\x20\x09-\x0d]+", words) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(t) for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                parent[a] = parent[b] = min(parent[a], parent[b])
    docs = documents(spark, texts)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.group_near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", parent[i]) for i, p in enumerate(prints)}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(parent)


def test_fully_repeated_rows_leave_one_document(spark):
    docs = documents(spark, ["a text that was loaded twice", "another one with words of its own", None])
    kept = simhash.keep_one_per_group(docs.union(docs).union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, None)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "left long, right long")).collect()))
    got = {n: r for n, r in got.items() if n != r}
    assert got == {**dict.fromkeys(range(1, 31), 0), **dict.fromkeys(range(101, 130), 100), 201: 200, 202: 200}


# --- repeated lines

def _five_characters(line):
    return {line[i:i + 5] for i in range(max(1, len(line) - 4))}


def test_shingles_cover_every_position_of_a_line():
    lines = ["a", "é", "abcd", "abcde", "abcdef", "größer 😀 als 漢字かな", "x" * 9, "abcd", "0123456789" * 20_000]
    hashes, starts = line_dedup.shingle_hashes(pa.array(["skipped", *lines]).slice(1))
    sets = [set(part.tolist()) for part in np.split(hashes, starts[1:])]
    for a, b in combinations(range(len(lines)), 2):
        assert len(sets[a] & sets[b]) == len(_five_characters(lines[a]) & _five_characters(lines[b]))
    assert [len(s) for s in sets] == [len(_five_characters(line)) for line in lines]


def test_lines_that_only_begin_alike_stay(spark):
    lines = ["https://www.example.org/a/1", "https://www.other.net/b", "同じ十二文字で始まる行です。最初の話は海のこと", "同じ十二文字で始まる行です。次に山を歩いた人がいる",
             "data:image/png;base64," + "Ab3" * 30, "data:image/png;base64," + "xY9z" * 25]
    assert [r.n_dropped for r in line_dedup.line_dedup_report(documents(spark, lines)).collect()] == [0] * len(lines)


def test_short_similar_lines_are_found_with_high_recall(spark):
    rng = np.random.default_rng(6)
    lines, alike = [], 0
    while alike < 600:
        line = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz "), rng.integers(30, 120)))
        at = int(rng.integers(0, len(line)))
        other = line[:at] + "#" + line[at + 1:]
        a, b = _five_characters(line), _five_characters(other)
        if 0.8 * len(a | b) <= len(a & b) <= 0.88 * len(a | b):
            lines += [line, other]
            alike += 1
    report = line_dedup.line_dedup_report(documents(spark, lines))
    assert 0.98 * alike <= sum(r.n_dropped for r in report.collect()) <= alike


@pytest.mark.parametrize(("similarity", "least", "most"), [(0.2, 0, 0.002), (0.8, 0.97, 1)])
def test_bands_part_unlike_lines_and_join_similar_ones(similarity, least, most):
    equal = np.random.default_rng(8).random((100_000, line_dedup.SLOTS)) < similarity
    columns = line_dedup.SLOTS // len(line_dedup.BANDS[0])
    met = np.any([equal[:, [row * columns + at for row, at in enumerate(band)]].all(axis=1) for band in line_dedup.BANDS], axis=0)
    assert least <= met.mean() <= most


def test_repeated_lines_keep_one_occurrence(spark):
    line = "this long line about the weather of the coast stays the same in every single copy of it for now " * 2
    near = line.replace("single", "other", 1)
    texts = [f"first\n{line}\n", f"{near}\nsecond", "first\nfirst", None, "", "\n\n", "third"]
    docs = documents(spark, texts)
    left = [r.text for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()]
    said = "\n".join(t or "" for t in left).split("\n")
    assert said.count("first") == 1 and said.count(line) + said.count(near) == 1
    assert left[3:] == [None, "", "\n\n", "third"] and "second" in left[1]
    report = line_dedup.line_dedup_report(docs).orderBy("doc_id").collect()
    assert sum(r.n_dropped for r in report) == 3 and [r.n_lines for r in report] == [3, 2, 2, 0, 1, 3, 1]


def test_texts_are_shortened_without_python(spark):
    rows = spark.createDataFrame([("a\n\nb\nc\n", [0, 3]), ("a", [0]), ("a\nb", [1]), ("\n" * 50_000, list(range(49_999)))], "text string, dropped array<int>")
    shorter = rows.select(line_dedup._without_lines(F.col("text"), F.col("dropped")).alias("rest"))
    assert [r.rest for r in shorter.collect()] == ["\nb\n", "", "a", "\n"]
    assert "Python" not in shorter._jdf.queryExecution().executedPlan().toString()


def test_similar_lines_within_large_bands_lose_no_link(spark):
    rng = np.random.default_rng(4)
    base = rng.choice([f"word{i}" for i in range(500)], 40)
    lines = []
    for _ in range(400):
        changed = base.copy()
        changed[rng.choice(40, rng.integers(1, 8), replace=False)] = rng.choice([f"other{i}" for i in range(900)])
        lines.append(" ".join(changed))
    lines = line_dedup._lines(documents(spark, lines), "doc_id", "text")
    signatures = line_dedup.line_signatures(lines)
    bands = {r.line_key: set(r.bands) for r in line_dedup.line_bands(signatures).groupBy("line_key").agg(F.collect_set("band").alias("bands")).collect()}
    shingles = {r.line_key: _five_characters(r.line) for r in lines.collect()}
    root = {k: k for k in bands}
    for a, b in combinations(bands, 2):
        if bands[a] & bands[b] and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    got = {r.node: r.root for r in line_dedup.similar_line_groups(signatures, lines, 0.8).collect()}
    assert {k: got.get(k, k) for k in bands} == root
    assert 1 < len(set(root.values())) < len(root)


def test_similar_lines_are_found_with_high_recall(spark):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(3000)]
    lines = []
    for _ in range(150):
        line = list(rng.choice(words, 60))
        lines.append(" ".join(line))
        line[rng.integers(0, 60)] = "changed"
        lines.append(" ".join(line))
    shingles = [_five_characters(line) for line in lines]
    alike = sum(len(a & b) >= 0.8 * len(a | b) for a, b in zip(shingles[::2], shingles[1::2], strict=True))
    report = line_dedup.line_dedup_report(documents(spark, lines))
    assert 0.9 * alike <= sum(r.n_dropped for r in report.collect()) <= alike


# --- mixing

def test_mixture_uses_every_document_and_meets_its_limit(spark):
    rng = np.random.default_rng(4)
    sources = ["big"] * 600 + ["mid"] * 150 + ["small"] * 49 + [None]
    texts = ["w " * int(n) for n in rng.integers(1, 60, 799)] + [None]
    docs = documents(spark, texts, sources=sources)
    rows = mixing.mixture_schedule(docs, most_repeats=3.0).collect()
    assert {r.doc_id for r in rows} == set(range(800)) and all(0 <= r.place < 1.001 for r in rows)
    own, used = Counter(), Counter()
    for s, t in zip(sources, texts, strict=True):
        own[s or ""] += len((t or "").split()) + 1
    for r in rows:
        used[r.source] += r.tokens
    assert used["big"] == own["big"] and max(used[s] / own[s] for s in own) <= 3.01
    exponent = 1 - np.log(3) / np.log(own["big"] / own[""])
    for s in own:
        assert abs(used[s] - own[s] * (own["big"] / own[s]) ** (1 - exponent)) <= 60
    assert mixing.mix_documents(docs, least_entropy=1.2).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0), most_repeats=2).count() == 0


# --- toxicity

@given(st.lists(st.sampled_from([-3.0, -1.0, -0.5, 0.5, 1.0, 2.0]), max_size=14))
def test_passages_are_the_maximal_segments(scores):
    def split(lo, hi):
        """The best segment, then the same on both sides of it."""
        spans = [(round(sum(scores[a:b]), 6), -(b - a), -a) for a in range(lo, hi) for b in range(a + 1, hi + 1)]
        best = max(spans, default=(0, 0, 0))
        if best[0] <= 0:
            return []
        a, b = -best[2], -best[2] - best[1]
        return [*split(lo, a), best[0], *split(b, hi)]

    got = [round(p.score, 6) for p in toxicity.maximal_passages(list(enumerate(scores)))]
    assert sorted(got) == sorted(split(0, len(scores)))


def test_toxic_documents_are_told_apart_out_of_sample(spark):
    rng = np.random.default_rng(5)
    toxic = [int(i % 5 == 0) for i in range(600)]
    # Invented insults.
    texts = [_invented_prose(rng, 80) + (" you zorgface" * 3 if y else "") for y in toxic] + ["", None]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(toxic)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(rows) == 602 and all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 600]
    assert np.mean([r.predicted == toxic[r.doc_id] for r in unseen]) > 0.97
    assert all(r.predicted == 0 for r in rows if r.doc_id >= 600)
    none = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).collect()
    assert all(r.predicted == 0 for r in none)

"""Archives, phrases and tokenizer alignment against direct versions on small rows, odd ones included."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict
from hashlib import sha1, sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import alignment, collocations, warc

PAGES = "page_id long, url string, html string, record_type string"


# --- archives

def _expected_records(rows):
    first = {}
    for i, html in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    for i, html in rows:
        data = (html or "").encode()
        other = first.get(html or "")
        revisit = other is not None and other != i
        yield (i, len(data), base64.b32encode(sha1(data).digest()).decode(), "revisit" if revisit else "response", other if revisit else None)


def _read(records):
    return Counter((r.record_id and int(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and int(r.refers_to)) for r in records.collect())


# Made up for the test: payloads that look like the start of another record.
TRAPS = ["WARC/1.1\r\n", "a WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n b", "\r\n\r\nWARC/1.1\r\n\r\n\r\n"]


@pytest.mark.parametrize("split", ["128m", "1000b"])
def test_archives_give_back_every_page(spark, scratch, split):
    htmls = [None, "", "<p>é 😀</p>", "same", "same", "same", *TRAPS, TRAPS[1], "x" * 9000, *[f"<p>{i}</p>" * (i % 40) for i in range(300)]]
    rows = [(i, h) for i, h in enumerate(htmls)] + [(None, "same"), (None, "alone"), (7, "twice")]
    pages = spark.createDataFrame([(i, f"http://e.org/{i}\r\nX: y" if i != 3 else None, h, "own") for i, h in rows], PAGES)
    path = str(scratch / "archives")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    warc.write_archives(pages.coalesce(2), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        records = warc.read_archives(spark, path)
        assert _read(records) == Counter(_expected_records(rows))
        stored = Counter(r.payload for r in records.where("payload is not null").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert set(stored) == {h or "" for _, h in rows}


def test_empty_archives(spark):
    assert warc.archive_pages(spark.createDataFrame([], PAGES)).count() == 0


def test_chains_skip_false_records():
    offsets, successors = np.array([0, 5, 10, 14, 30]), np.array([10, 7, 30, 20, 44])
    assert warc.chain_exits(offsets, successors).tolist() == [44, 7, 44, 20, 44]
    assert warc.on_chain(offsets, successors, np.array([True, False, False, False, False])).tolist() == [True, False, True, False, True]


# --- phrases

def _expected_phrases(rows, longest, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        for words, a in f.items():
            if len(words) < 2 or a < least:
                continue
            if any(len(w) > len(words) and n >= least and 100 * n >= 50 * a and any(w[i:i + len(words)] == words for i in range(len(w))) for w, n in f.items()):
                continue
            cuts = [(10**6 * a * a // (f[words[:k]] * f[words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(words).encode(), f[words[:k]], f[words[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.mark.parametrize("longest", [3, 4])
def test_phrases_match_a_direct_version(spark, monkeypatch, longest):
    rng = np.random.default_rng(5)
    words = ["New", "york", "city", "of", "the", "Éa", "éa", "a b", "x\x1cy", "river", "bank"]
    marks = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b", "?"]
    texts = ["".join(rng.choice(words, p=np.array([5, 5, 3, 2, 2, 1, 1, 1, 1, 1, 1]) / 23) + rng.choice(marks) for _ in range(n)) for n in rng.integers(0, 90, 60)]
    rows = [(t, [None, "en", "und", ""][i % 4]) for i, t in enumerate([*texts, None, "", " ", "New york " * 300])]
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, rank int").repartition(3)
    expected = _expected_phrases(rows, longest, 3, 20)
    assert {tuple(r) for r in collocations.mine_phrases(docs, longest, 3, 20).collect()} == expected
    # Too many frequent words to broadcast.
    monkeypatch.setattr(collocations, "BROADCAST_ROWS", 0)
    assert {tuple(r) for r in collocations.mine_phrases(docs, longest, 3, 20).collect()} == expected


def test_only_runs_of_frequent_words_are_counted(spark):
    words = np.array([7 << 40, 8 << 40, 9 << 40, 7 << 40, 8 << 40, 0, 7 << 40])
    frequent = spark.createDataFrame([(7 << 17,), (8 << 17,)], "key long")
    filters = [collocations.frequent_filter(frequent, "key").value]
    assert collocations.likely_runs(words, 2, [])[0].tolist() == [0, 1, 2, 3]
    at, keys = collocations.likely_runs(words, 2, filters)
    assert at.tolist() == [0, 3] and keys[0] == keys[1]


def test_phrases_of_an_empty_table(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


# --- alignment

def _direct_alignment(texts):
    """Every text aligned as a whole, links by comparing all byte ranges of overlapping tokens."""
    aligner = alignment.Aligner.load(os.environ["TOKENIZER_DIR"])
    rows, counts = [], Counter()
    for text in texts:
        links, groups = [], []
        if text:
            a, b = aligner._a.encode(f" {text}", add_special_tokens=False).ids, aligner._b.encode(text)
            ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for table, ids in ((aligner._a_bytes, a), (aligner._b_bytes, b))]
            joined = [b"".join(table[i] for i in ids) for table, ids in ((aligner._a_bytes, a), (aligner._b_bytes, b))]
            if joined[0] == joined[1] == f" {text}".encode():
                at = 0
                for i, x in enumerate(a):
                    start = ends[0][i - 1] if i else 0
                    while at and ends[1][at - 1] > start:
                        at -= 1
                    for j in range(at, len(b)):
                        if (ends[1][j - 1] if j else 0) >= ends[0][i]:
                            break
                        if ends[1][j] > start:
                            links.append((x, b[j]))
                        at = j
                cuts = sorted(set(ends[0]) & set(ends[1]))
                for start, end in zip([0, *cuts], cuts, strict=False):
                    groups.append("|".join(",".join(str(i) for i, e in zip(ids, es, strict=True) if start < e <= end) for ids, es in zip((a, b), ends, strict=True)))
            else:
                a, b = [], []
        else:
            a, b = [], []
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in rows]


@pytest.mark.parametrize("slice_pairs", [1 << 20, 50])
def test_alignment_matches_a_direct_version(spark, monkeypatch, slice_pairs):
    monkeypatch.setattr(alignment, "SLICE_PAIRS", slice_pairs)
    rng = np.random.default_rng(2)
    alphabet = [*"abcdefghij ABC  \n\t.,'s12é漢😀 ▁\x1c\r", " the", " and", "ing "]
    texts = [None, "", " ", "\n", "a  b", " \n b", "<|endoftext|> </s>", "café", "x" * 3000, "ab" * 300, "the the the",
             *["".join(rng.choice(alphabet, n)) for n in rng.integers(1, 120, 200)]]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs).collect()}
    assert [got[i] for i in range(len(texts))] == _direct_alignment(texts)


def test_alignment_reads_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(text):
        read.add(1)
        return text

    docs = spark.createDataFrame([(i, f"text {i} of a few") for i in range(5)], "doc_id long, text string")
    rows = alignment.align_tokenizers(docs.withColumn("text", noted("text"))).collect()
    assert len(rows) == 5 and all(r.n_best > 0 for r in rows)
    assert read.value == 5


def test_alignment_of_an_empty_table(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_perfect_hash_numbers_all_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**62, 50_000))
    hashed = alignment.PerfectHash(keys)
    assert sorted(hashed(keys).tolist()) == list(range(len(keys)))
    assert len(alignment.PerfectHash(np.array([], np.int64))(keys[:3])) == 3

"""Odd corpora: clashing columns, null and repeated ids, huge inputs, unusual markup, and the whole pipeline."""

from __future__ import annotations

import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from tessera.llm import exact_dedup, html_text, line_dedup, mixing, packing, toxicity
from tests.llm.test_corpus_operators import PROSE

CLASHES = "doc_id long, text string, lang string, source string, n_chars long, _mark int, dropped_key int, _document int, mark int, `row` int, lost int"


def _documents(spark, texts, ids=None):
    rows = [(i, t, "en", "web" if n % 3 else "books", len(t or ""), *[n] * 6) for n, (i, t) in enumerate(zip(ids or range(len(texts)), texts, strict=True))]
    return spark.createDataFrame(rows, CLASHES)


def _prose(rng, sentences):
    words = PROSE.split()
    return "\n".join(" ".join([*rng.choice(words, 14), *("".join(rng.choice(list("abcdefghijklm"), 6)) for _ in range(6))]) for _ in range(sentences))


def test_pipeline_keeps_one_of_each_group_and_no_scraps(spark, scratch):
    rng = np.random.default_rng(8)
    texts = [_prose(rng, 6) for _ in range(30)]
    copies = [texts[0], texts[1].replace("river", "brook", 1), texts[2] + "\nLicensed to all."]
    rows = _documents(spark, [*texts, *copies, None, "", "short"])
    rows.union(rows.where("doc_id = 5")).write.parquet(str(scratch / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(scratch)).collect()
    assert {r.doc_id for r in packed} <= set(range(33)) and len({r.doc_id for r in packed}) == 30
    docs = spark.read.parquet(str(scratch / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(scratch))
        assert docs.columns == rows.columns


def test_pipeline_of_an_empty_table(spark, scratch):
    _documents(spark, []).write.parquet(str(scratch / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(scratch)).count() == 0


def test_many_equal_ids_meet_only_their_own_texts(spark):
    texts = [f"text {i // 2}" for i in range(4000)]
    groups = exact_dedup.group_equal_texts(_documents(spark, texts, [None] * 2000 + [7] * 2000)).collect()
    assert len(groups) == 4000 and {r.group_size for r in groups} == {2}


def test_a_document_of_very_many_lines(spark):
    lines = [np.random.default_rng(i).bytes(12).hex() for i in range(50_000)]
    text = "\n".join(lines + lines)
    start = time.monotonic()
    left, = line_dedup.drop_repeated_lines(_documents(spark, [text])).collect()
    assert len(left.text.split("\n")) == 50_000 and time.monotonic() - start < 120


def test_scattered_hits_take_linear_time():
    scored = [(i * 40, 1.0 if i % 2 else 1.5) for i in range(100_000)]
    start = time.monotonic()
    assert len(toxicity.maximal_passages(scored)) == 100_000 and time.monotonic() - start < 5


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("abİIiıßΣσς.,;:!?é漢 \n'1ÅŉA\u0301"), max_size=8), max_size=8))
def test_remembered_words_equal_the_tokenizer(words):
    text, remembered = " ".join(words), packing.WordTokenizer.load(packing.default_tokenizer())
    expected = remembered._tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(remembered.encode(text), "<u4").tolist() == expected


def test_texts_without_spaces_have_their_share(spark):
    rows = _documents(spark, ["漢字仮名交じり文" * 50] * 3 + ["the cat " * 50] * 3)
    tokens = {r.doc_id: r.tokens for r in mixing.mixture_schedule(rows, most_repeats=2.0).collect()}
    assert tokens[0] > 400 and tokens[3] == 101


ARTICLE = "The first paragraph tells at some length what happened on the river that day. " * 3


@pytest.mark.parametrize("html, expected", [
    ("<body><article><p>One.</p><svg class=i /><p>Two.</p></article></body>", "One.\n\nTwo."),
    ("<body><p>It's <a title=it's href=x>here</a> and</p><p>B isn't</p></body>", "It's here and\n\nB isn't"),
    ('<body><article><p class="a"">Plain.</p></article></body>', "Plain."),
    (f"<body><article class=a><p>{ARTICLE}</p></article><article class=b><p>{ARTICLE}!</p></article></body>", f"{ARTICLE.strip()}\n\n{ARTICLE}!"),
    ('<body><article><p>One.</p><p class="share-price">Shares fell.</p><p class="share-buttons">Like</p></article></body>', "One.\n\nShares fell."),
    ("<body><header><h1>Site</h1></header><article><header><h1>Headline</h1></header><p>One.</p></article></body>", "Headline\n\nOne."),
])
def test_unusual_markup_loses_no_text(html, expected):
    blocks = html_text.read_blocks(html)
    assert html_text.main_text(blocks, html_text.best_path(blocks)) == expected


def test_unclosed_quotes_take_linear_time():
    start = time.monotonic()
    html_text.read_blocks('<a title="x ' * 50_000 + "<p class='y " * 50_000)
    assert time.monotonic() - start < 10

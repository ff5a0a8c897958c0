"""Find toxic passages and score documents by them.

Every word carries its log-odds of occurring in toxic rather than clean documents, learned from
labelled ones with a Dirichlet prior that pulls rare words to neutral. A linear-time scan finds all
maximal-scoring segments of a text. As the scores are log-odds, the chance of such a segment in clean
text falls as exp(-score), so extreme-value statistics turn each segment and the text's length into a
significance; a document's score is the calibrated sum over its passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, expm1, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Labelled documents that the model is fitted on, at most: the first by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
FOLDS = 5
HELD_OUT_FOLD = 0
CALIBRATION_FOLD = 4
# Documents' worth of prior belief that a feature is as frequent in both classes.
PRIOR_DOCUMENTS = 5.0
LEAST_CERTAINTY = 4.0
# Score of a word that the model does not know, so that passages end where toxic words do.
NEUTRAL = -0.05
# Lengths of word beginnings that are features beside whole words, for inflected and compound words.
STEMS = range(3, 8)
CACHED_WORDS = 500_000


class Passage(NamedTuple):
    """A maximal-scoring run of words: positions, the end not included, and its total score."""

    start: int
    end: int
    score: float


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of words and word beginnings, and the calibration of a document's evidence."""

    log_odds: dict[str, float]
    intercept: float = -2.0
    slope: float = 1.0


def fold_of(document_id: Column) -> Column:
    """The fold, 0 to 4, of a document by its id; null ids are in fold 0."""
    return F.coalesce(F.crc32(document_id.cast("string")) % FOLDS, F.lit(0))


def maximal_passages(scored: list[tuple[int, float]], neutral: float = NEUTRAL) -> list[Passage]:
    """All maximal-scoring segments of a text, in order, by one pass over its scored words.

    ``scored`` lists the positions and scores of known words; all others score ``neutral``.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, total before, total after
    lower: list[int] = []  # per segment, the last earlier one with a lower total before it, or -1
    total, last = 0.0, 0
    for at, score in scored:
        total += neutral * (at - last)
        last = at + 1
        before, total = total, total + score
        if score <= 0:
            continue
        start, previous = at, len(found) - 1
        while True:
            while previous >= 0 and found[previous][2] >= before:
                previous = lower[previous]
            if previous < 0 or found[previous][3] >= total:
                break
            # The segment reaches back over the earlier one and all between them.
            start, _, before, _ = found[previous]
            up = lower[previous]
            del found[previous:], lower[previous:]
            previous = up
        found.append((start, at + 1, before, total))
        lower.append(previous)
    return [Passage(start, end, after - before) for start, end, before, after in found]


def significance(score: float, n_words: int) -> float:
    """Minus the logarithm of the chance that a clean text of this length has such a passage."""
    expected = n_words * exp(-score)
    return -log(max(-expm1(-expected), 1e-300)) if expected > 0 else 0.0


class WordScores(dict):
    """The score of each word as it stands in a text, punctuation and case aside."""

    def __init__(self, log_odds: dict[str, float]):
        super().__init__()
        self._log_odds = log_odds

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        plain = "".join(filter(str.isalpha, word)).lower()
        known = (self._log_odds.get(f, 0.0) for f in (plain, *(f"{plain[:n]}*" for n in STEMS if n <= len(plain))))
        score = self[word] = max(known)
        return score

    def passages(self, text: str) -> tuple[list[Passage], int]:
        """The passages of a text and its number of words."""
        words = text.split()
        scores = list(map(self.__getitem__, words))
        return maximal_passages([(i, s) for i, s in enumerate(scores) if s]), len(words)


def evidence(passages: list[Passage], n_words: int) -> float:
    """The total significance of a text's passages; 0 without any."""
    return sum(significance(p.score, n_words) for p in passages)


def _features(text: Column) -> Column:
    """Distinct lower-case words and their beginnings, the latter marked by an asterisk."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))
    stems = [F.transform(F.filter(words, lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*")))
             for n in STEMS]
    return F.array_distinct(F.concat(words, *stems))


def learn_log_odds(labelled: DataFrame, text_col: str, label_col: str) -> dict[str, float]:
    """Log-odds of the features that labelled documents tell apart with certainty.

    They are words of the bounded number of labelled documents, so their number is bounded too.
    """
    sizes = labelled.groupBy(label_col).count().collect()
    toxic, clean = (sum(r["count"] for r in sizes if r[label_col] == y) for y in (1, 0))
    if not toxic or not clean:
        return {}
    counted = labelled.select(F.explode(_features(F.col(text_col))).alias("feature"), F.col(label_col).alias("label"))
    seen = counted.groupBy("feature").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    in_toxic, in_clean = F.col("toxic") + PRIOR_DOCUMENTS * share, F.col("clean") + PRIOR_DOCUMENTS * share
    odds = (F.log(in_toxic / (toxic + PRIOR_DOCUMENTS - in_toxic + 1)) - F.log(in_clean / (clean + PRIOR_DOCUMENTS - in_clean + 1)))
    # The root of the likelihood-ratio statistic against equal frequency in both classes.
    total = F.col("toxic") + F.col("clean")
    surprise = [F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) * (toxic + clean) / (total * n))).otherwise(0.0)
                for c, n in (("toxic", toxic), ("clean", clean))]
    certainty = F.sqrt(F.greatest(2 * (surprise[0] + surprise[1]), F.lit(0.0)))
    best = seen.where("toxic > 1 and length(feature) > 1").select("feature", odds.alias("odds"), certainty.alias("certainty"))
    rows = best.where((F.col("certainty") > LEAST_CERTAINTY) & (F.col("odds") > 1)).collect()
    return {r["feature"]: r["odds"] for r in rows}


def calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a ridge-regularised logistic regression, by Newton's method."""
    a = np.column_stack([np.ones_like(x), x])
    w, ridge = np.array([-2.0, 1.0]), np.diag([1e-3, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + ridge, a.T @ (p - y) + ridge @ (w - [-2.0, 1.0]))
        w = w - np.clip(step, -2, 2)
    return float(w[0]), max(float(w[1]), 1e-6)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn from labelled documents outside the held-out fold.

    Three folds teach the word scores, a fourth the calibration. At most ``TRAINING_DOCUMENTS``
    labelled documents take part. Without both kinds of label every text scores low.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & (fold_of(F.col(id_col)) != HELD_OUT_FOLD))
    chosen = known.select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label")).dropDuplicates(["labelled_id"])
    chosen = chosen.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(TRAINING_DOCUMENTS)
    training = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("content")).join(
        F.broadcast(chosen), F.col(id_col) == F.col("labelled_id")).select("labelled_id", "content", "label")
    teaches_words = fold_of(F.col("labelled_id")) != CALIBRATION_FOLD
    log_odds = learn_log_odds(training.where(teaches_words), "content", "label")
    measured = _measure(training.where(~teaches_words).select("label", "content"), "label", ToxicityModel(log_odds), "content")
    seen = measured.select("label", "evidence").toPandas()
    if not log_odds or seen["label"].nunique() < 2:
        return ToxicityModel(log_odds)
    return ToxicityModel(log_odds, *calibrate(seen["evidence"].to_numpy(float), seen["label"].to_numpy(float)))


def _measure(docs: DataFrame, id_col: str, model: ToxicityModel, text_col: str) -> DataFrame:
    """``id_col, evidence, passages`` of every document; passages are ``start:end`` word positions."""
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("evidence", DoubleType()),
                         StructField("passages", StringType())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(model.log_odds)
        for batch in batches:
            totals, spans = [], []
            for value in batch.column(1):
                passages, n = words.passages(value.as_py() or "")
                totals.append(evidence(passages, n))
                spans.append(",".join(f"{p.start}:{p.end}" for p in passages if significance(p.score, n) > 3))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.float64()), pa.array(spans, pa.string())], schema.names)

    return docs.select(id_col, text_col).mapInArrow(measure, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, held_out, score, predicted, passages`` of every document.

    ``score`` runs from 0 to 1, ``predicted`` is 1 from 0.5 on, and ``passages`` lists the significant
    ones. Null and empty texts have no passage and score lowest. Every row gives one row, repeated
    and null ids included; other columns are ignored.
    """
    score = 1 / (1 + F.exp(-(F.lit(model.intercept) + F.lit(model.slope) * F.col("evidence"))))
    return _measure(docs, id_col, model, text_col).select(
        id_col, (fold_of(F.col(id_col)) == HELD_OUT_FOLD).alias("held_out"), score.alias("score"),
        F.when(score >= 0.5, 1).otherwise(0).cast("int").alias("predicted"), "passages")

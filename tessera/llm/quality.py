"""Reject documents whose make-up is unlike their language's.

Two histograms describe a document: its characters by class and its words by the commonest words of
its language. Both are compared with the language's average over the whole corpus by Jensen-Shannon
distance. Short texts are too noisy to compare and are judged by the base rules alone. Texts are read
once, by column expressions; only their small descriptions are kept, and only the language averages,
a few rows, go through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tessera.operators.relational import broadcast_if_small
from tessera.session import checkpoint_dir

SPACE = r"[\x20\x09-\x0D]+"
# The commonest words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as with was on are by be this from at or an which not have".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il avec".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero".split(),
}
# Character classes are counted in what is left once the plain letters and spaces are taken out.
PLAIN = r"[a-z\x20\n]+"
CHARACTER_CLASSES = {
    "upper": r"\p{Lu}+",
    "digit": r"\p{Nd}+",
    "symbol": r"[#*$%&|<>]+",
    "mark": r"[\p{P}\p{S}&&[^#*$%&|<>]]+",
}
WINDOW_WORDS = 5
# Base rules: fewest words, and the largest percentage of words in repeated windows.
LEAST_WORDS = 10
MOST_REPEATED = 20
# Fewest words for the character histogram and for both histograms to be compared, and the distances
# allowed: of the characters alone, and of both together.
CHARACTER_GUARD = 20
WORD_GUARD = 50
MOST_CHARACTER_DISTANCE = 0.37
MOST_DISTANCE = 0.46


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions read instead of computing them anew for each use."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _by_language(values: dict[str, Column], otherwise: Column) -> Column:
    return reduce(lambda rest, item: F.when(F.col("language") == item[0], item[1]).otherwise(rest), values.items(), otherwise)


def _shares(counts: Column, total: Column) -> Column:
    """Each count and the rest as shares of ``total``."""
    rest = total - F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return F.transform(F.concat(counts, F.array(rest)), lambda n: n / F.greatest(total, F.lit(1)))


def _document_key(id_col: str, text_col: str, lang_col: str) -> Column:
    """One value for all that a verdict depends on, so that it finds its rows again."""
    return F.xxhash64(F.col(id_col), F.col(text_col), F.col(lang_col))


def describe_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and histograms of every document, read once and without a shuffle."""
    df = docs.select(F.col(id_col).alias("id"), _document_key(id_col, text_col, lang_col).alias("key"),
                     F.coalesce(text_col, F.lit("")).alias("content"),
                     F.when(F.col(lang_col).isin(*COMMON_WORDS), F.col(lang_col)).otherwise("").alias("language"))
    df = _once(df, words=F.array_remove(F.split("content", SPACE), ""))
    every = {w for words in COMMON_WORDS.values() for w in words}
    df = df.select(
        "id", "key", "language", F.size("words").alias("n_words"), F.length("content").alias("length"),
        F.length(F.regexp_replace("content", SPACE, "")).alias("word_chars"),
        F.inline(F.array(F.struct(
            F.regexp_replace("content", PLAIN, "").alias("rest"),
            F.filter(F.split("content", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
            F.transform(F.filter("words", lambda w: w.isin(sorted(every | {w.capitalize() for w in every}))), F.lower).alias("common"),
            F.when(F.size("words") >= WINDOW_WORDS, F.transform(
                F.sequence(F.lit(0), F.size("words") - WINDOW_WORDS),
                lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW_WORDS)]))
            ).otherwise(F.lit([]).cast("array<bigint>")).alias("windows")))))
    # Equal windows are neighbours once sorted; texts without any are spared the sorting.
    df = _once(df, ranked=F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    starts = F.sort_array(F.transform(F.filter("ranked", lambda w, i: (
        F.when(i > 0, w["h"] == F.get("ranked", i - 1)["h"]).otherwise(False)
        | F.coalesce(w["h"] == F.get("ranked", i + 1)["h"], F.lit(False)))), lambda w: w["i"]))
    # Overlapping windows share words: count each window from the end of the one before it.
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, at: F.struct(
        (done["n"] + at + WINDOW_WORDS - F.greatest(at, done["end"])).alias("n"), (at + WINDOW_WORDS).alias("end")), lambda done: done["n"])
    classes = {n: F.length("rest") - F.length(F.regexp_replace("rest", p, "")) for n, p in CHARACTER_CLASSES.items()}
    listed = _by_language({k: F.lit(v) for k, v in COMMON_WORDS.items()}, F.lit([]).cast("array<string>"))
    counts = F.transform(listed, lambda w: F.size("common") - F.size(F.array_remove("common", w)))
    return df.select(
        "id", "key", "language", F.col("n_words").cast("long"), F.col("word_chars").cast("long"),
        classes["symbol"].cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        _shares(F.array(F.col("length") - F.col("word_chars"), *classes.values()), F.col("length")).alias("characters"),
        _shares(counts, F.col("n_words")).alias("common_words"))


def divergence(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, from 0 for equal distributions to 1 for disjoint ones."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, reference, lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def language_references(described: DataFrame) -> list[Row]:
    """The average histograms per listed language, and of all other documents under ''.

    Documents below the word guard are left out. At most one row per listed language and one more.
    """
    sizes = {"characters": len(CHARACTER_CLASSES) + 2, "common_words": max(map(len, COMMON_WORDS.values())) + 1}
    known = described.where(F.col("n_words") >= WORD_GUARD)
    return known.groupBy("language").agg(
        *[F.array(*[F.avg(F.get(column, F.lit(i))) for i in range(n)]).alias(column) for column, n in sizes.items()]).collect()


def judge(described: DataFrame, references: list[Row]) -> DataFrame:
    """Add ``base_failed, character_distance, word_distance, kept`` to described documents."""
    def distance(column: str, guard: int, languages: list[Row]) -> Column:
        known = {r["language"]: F.lit([x or 0.0 for x in r[column]]) for r in languages}
        reference = _by_language(known, F.lit(None).cast("array<double>"))
        return F.when(F.col("n_words") >= guard, divergence(F.col(column), F.slice(reference, F.lit(1), F.size(column))))

    df = described.select(
        "*", ((F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))).alias("base_failed"),
        distance("characters", CHARACTER_GUARD, references).alias("character_distance"),
        distance("common_words", WORD_GUARD, [r for r in references if r["language"]]).alias("word_distance"))
    unlike = (F.col("character_distance") > MOST_CHARACTER_DISTANCE) | (F.col("character_distance") + F.col("word_distance") > MOST_DISTANCE)
    return df.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unlike, F.lit(False)))


def _judged(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    checkpoint_dir(docs.sparkSession)
    described = describe_documents(docs, id_col, text_col, lang_col).checkpoint()
    return judge(described, language_references(described))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``id_col``, the counts, ``base_failed``, both distances and ``kept`` of every document.

    A null text has no words and fails. A distance is null where its guard or a missing language
    leaves nothing to compare, and then rejects nothing. Every row gives one row, repeated and null
    ids included; other columns are ignored.
    """
    return _judged(docs, id_col, text_col, lang_col).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "character_distance", "word_distance", "kept")


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs``, with all their columns, that pass the base rules and both comparisons.

    Null and empty texts go, rows equal in id, text and language share their fate, null ids included, and an
    empty table stays empty.
    """
    dropped = _judged(docs, id_col, text_col, lang_col).where("not kept").select(F.col("key").alias("dropped_key")).distinct()
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _document_key(id_col, text_col, lang_col).alias("row_key"))
    return whole.join(broadcast_if_small(dropped), F.col("row_key") == F.col("dropped_key"), "left_anti").select("row.*")

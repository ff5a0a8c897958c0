"""Mine phrases whose words occur together more often than their parts explain.

Each document's words are stored in order, as numbers. Runs of words are counted by group, length after
length. A run can only be frequent if the shorter runs inside are; bitmaps of the frequent ones of each length
tell every task which runs to count, so that rare runs, by far the most, are hardly ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.line_dedup import small_parts
from tessera.operators.ranking import top_k_per_group
from tessera.operators.relational import BROADCAST_ROWS, broadcast_if_small
from tessera.session import checkpoint_dir, scratch_path

# Punctuation and line ends cut a text into pieces; tabs separate words like spaces.
CUTS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
LONGEST = 3
LEAST_OCCURRENCES = 10
# A phrase goes when a longer one around it has at least this percentage of its occurrences.
COVERED_PERCENT = 50
MOST_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"
# Words that a worker remembers, and the text that it numbers at once.
CACHED_WORDS = 1_000_000
BYTES_AT_ONCE = 1 << 20
DOCUMENTS_AT_ONCE = 1000
# Bits of a run's key, by which runs are counted first, and those of them that a filter distinguishes.
KEY_BITS = 40
FILTER_BITS = 27
RUN_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordNumbers(dict):
    """A 63-bit hash of each word of one language, so that equal words of two languages differ.

    ``new`` lists the words hashed since it was last emptied.
    """

    def __init__(self, lang: str, new: list[dict]):
        super().__init__()
        self._lang, self._new, self._start = lang, new, lang.encode("utf-8", "surrogatepass") + b"\0"

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        number = self[word] = (xxh64_intdigest(self._start + word) >> 1) or 1
        self._new.append({"number": number, "lang": self._lang, "word": word.decode("utf-8", "surrogatepass")})
        return number


def word_occurrences(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``words, new``: each document's words in order as numbers, 0 between pieces.

    ``new`` tells language and word of the numbers that a task uses for the first time.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, WordNumbers] = {}
        for batch in small_parts(batches, BYTES_AT_ONCE):
            rows, new = [], []
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                row, found = [], []
                if sum(map(len, numbers.values())) > CACHED_WORDS:
                    numbers.clear()
                known = numbers.setdefault(lang, WordNumbers(lang, found))
                known._new = found
                for piece in (text or "").encode("utf-8", "surrogatepass").lower().translate(CUTS).split(b"\n"):
                    words = piece.split()
                    if words:
                        row.extend(map(known.__getitem__, words))
                        row.append(0)
                rows.append(np.array(row, np.int64))
                new.append(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.int64())),
                 pa.array(new, pa.list_(pa.struct([("number", pa.int64()), ("lang", pa.string()), ("word", pa.string())])))], ["words", "new"])

    return docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text")).mapInArrow(
        number, "words array<long>, new array<struct<number: long, lang: string, word: string>>")


def _words(length: int) -> list[str]:
    return [f"w{i}" for i in range(length)]


def frequent_filter(keys: DataFrame, column: str) -> Broadcast:
    """A bitmap of the first bits of the given run keys, for all tasks: it holds each of them, and by chance some others."""
    place = f"shiftright({column}, {KEY_BITS - FILTER_BITS}) + 1"
    parts = keys.groupBy(F.expr(f"bitmap_bucket_number({place})").alias("part")).agg(
        F.expr(f"bitmap_construct_agg(bitmap_bit_position({place}))").alias("bits")).collect()
    bitmap = np.zeros(2**FILTER_BITS // 8, np.uint8)
    for part, bits in parts:
        bitmap[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def likely_runs(words: np.ndarray, length: int, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``length`` words begin, and their keys, if the filters hold them and all shorter runs inside.

    ``filters`` has one bitmap for each length, from 1 on; it may end before ``length``.
    """
    spread = words.view(np.uint64) << np.uint64(1)
    hashes, begins = spread, words != 0
    for n in range(1, length + 1):
        if n > 1:
            hashes = hashes[:-1] * RUN_FACTOR + spread[n - 1:]
            begins = begins[:-1] & begins[1:]
        if n <= len(filters):
            at = np.flatnonzero(begins)
            places = hashes[at] >> np.uint64(64 - FILTER_BITS)
            begins[at] = filters[n - 1][places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1
    at = np.flatnonzero(begins)
    return at, (hashes[at] >> np.uint64(64 - KEY_BITS)).astype(np.int64)


def count_runs(occurrences: DataFrame, length: int, least: int, filters: list[Broadcast]) -> DataFrame:
    """``w0, w1, ..., f`` of all runs of ``length`` words that occur ``least`` times; adds their filter to ``filters``.

    Most different runs are rare. So short keys are counted first, and only runs whose key is frequent are
    shuffled and counted by their words.
    """
    def select(keys_only: bool, known: list[Broadcast]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bitmaps = [f.value for f in known]
            for batch in batches:
                for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                    words = batch.column(0).slice(start, DOCUMENTS_AT_ONCE).flatten().to_numpy(zero_copy_only=False)
                    if len(words) < length:
                        continue
                    at, keys = likely_runs(words, length, bitmaps)
                    columns = [keys] if keys_only else [words[at + i] for i in range(length)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key"] if keys_only else _words(length))

        return run

    count = F.count(F.lit(1)).alias("f")
    keys = occurrences.select("words").mapInArrow(select(True, list(filters)), "key long").groupBy("key").agg(count)
    filters.append(frequent_filter(keys.where(F.col("f") >= least), "key"))
    runs = occurrences.select("words").mapInArrow(select(False, list(filters)), ", ".join(f"{w} long" for w in _words(length)))
    return runs.groupBy(*_words(length)).agg(count).where(F.col("f") >= least).checkpoint()


def count_phrases(occurrences: DataFrame, longest: int = LONGEST, least: int = LEAST_OCCURRENCES) -> tuple[DataFrame, DataFrame]:
    """``words, f`` of all runs of up to ``longest`` words that occur ``least`` times, and ``w0, f`` of all single words."""
    singles = occurrences.select(F.explode("words").alias("w0")).where("w0 != 0").groupBy("w0").agg(F.count(F.lit(1)).alias("f")).checkpoint()
    frequent = singles.where(F.col("f") >= least)
    found = [frequent.select(F.array("w0").alias("words"), "f")]
    filters = [frequent_filter(frequent.select(F.shiftright("w0", 63 - KEY_BITS).alias("key")), "key")]
    for length in range(2, longest + 1):
        found.append(count_runs(occurrences, length, least, filters).select(F.array(*_words(length)).alias("words"), "f"))
    return reduce(DataFrame.union, found), singles


def score_phrases(counts: DataFrame) -> DataFrame:
    """``words, a, score, k, l, r`` of every run of several words, by the cut that scores lowest.

    The score of a cut into parts with l and r occurrences is a million times a * a / (l * r), rounded down,
    in exact arithmetic; ties go to the earliest cut.
    """
    part = counts.select(F.col("words").alias("part"), F.col("f").alias("part_f"))
    cuts = counts.where("size(words) > 1").select("words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("part", F.expr("slice(words, 1, k)")).join(part, "part").withColumnRenamed("part_f", "l").drop("part")
    cuts = cuts.withColumn("part", F.expr("slice(words, k + 1, size(words))")).join(part, "part").withColumnRenamed("part_f", "r").drop("part")
    # Quotient and remainder are both taken of whole numbers of up to 38 digits.
    exact = F.expr("(cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) * 1000000BD) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    lowest = F.min(F.struct(exact.alias("score"), "k", "l", "r"))
    return cuts.groupBy("words", "a").agg(lowest.alias("cut")).select("words", "a", "cut.*")


def without_covered(phrases: DataFrame, percent: int = COVERED_PERCENT) -> DataFrame:
    """Leave out phrases that lie in a longer one with at least ``percent`` of their occurrences."""
    size = F.size("words")
    places = F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))"))
    inside = phrases.where(size > 2).select(places.alias("words"), "a").groupBy("words").agg(F.max("a").alias("around"))
    return phrases.join(inside, "words", "left").where(F.col("around").isNull() | (100 * F.col("around") < percent * F.col("a"))).drop("around")


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_OCCURRENCES, most: int = MOST_PHRASES,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``most`` highest-scoring phrases.

    Only A-Z are lower-cased; punctuation and line ends separate pieces, spaces and tabs words. ``a`` counts
    the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language. Null
    texts have no words, a null language is ``und``; repeated rows count each time, other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    path = scratch_path(spark, "word-occurrences")
    word_occurrences(docs, text_col, lang_col).write.parquet(path)
    occurrences = spark.read.parquet(path)
    counts, singles = count_phrases(occurrences, longest, least)
    name = F.struct("new.lang", "new.word")
    spelled = occurrences.select(F.explode("new").alias("new")).groupBy("new.number").agg(F.min(name).alias("name"), F.max(name).alias("other"))
    clash = F.raise_error(F.lit("two words share one hash")).cast("string")
    spelled = spelled.select("number", "name.lang", F.when(F.col("name") == F.col("other"), F.col("name.word")).otherwise(clash).alias("word")).checkpoint()
    totals = singles.join(spelled, F.col("w0") == F.col("number")).groupBy("lang").agg(F.sum("f").alias("n"))
    # Only frequent words stand in phrases.
    used = broadcast_if_small(spelled.join(singles.where(F.col("f") >= least), F.col("w0") == F.col("number"), "left_semi"), BROADCAST_ROWS)
    phrases = without_covered(score_phrases(counts))
    for i in range(longest):
        names = [F.col("number").alias(f"n{i}"), F.col("word").alias(f"t{i}"), *([F.col("lang")] if i == 0 else [])]
        phrases = phrases.join(used.select(*names), F.get("words", F.lit(i)) == F.col(f"n{i}"), "left")
    phrases = phrases.withColumn("phrase", F.concat_ws(" ", *[f"t{i}" for i in range(longest)]))
    best = top_k_per_group(phrases, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    return best.join(broadcast_if_small(totals), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))

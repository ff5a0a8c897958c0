"""Align two tokenizers over a corpus and count which of their tokens meet.

Both tokenizers cut the same bytes. Where both end a token, the text falls into groups; tokens whose bytes
overlap are linked. Documents are aligned once and stored with their links. How often each pair of ids is
linked in the whole corpus is kept in dense count vectors, indexed by a minimal perfect hash of the distinct
pairs: tasks fill their own vectors, which are then summed as a tree. A second pass looks the stored links up;
stored keys verify each lookup.

No token of either vocabulary runs from a letter or sign into a following space, so texts are cut there into
units. A unit is aligned once and remembered, not once per occurrence.
"""

from __future__ import annotations

import json
import os
import pickle
import re
from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tessera.llm.line_dedup import small_parts
from tessera.session import scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
UNIT = re.compile(r"(?<=\S)(?= )")
# Characters of remembered units per worker, and of the longest one remembered.
CACHED_CHARACTERS = 1 << 23
LONGEST_CACHED = 256
# Distinct pairs that a task counts before it hands its counts on.
PAIRS_AT_ONCE = 1 << 20
# Pairs per slice of the hashed table, and slices that are sent to the workers at once.
SLICE_PAIRS = 1 << 20
SLICES_AT_ONCE = 8
FAN_IN = 16
# Text that a worker aligns at once, and links that it looks up at once.
BYTES_AT_ONCE = 1 << 20
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


# A unit's numbers of A and B tokens and of groups, its links as 64-bit ``a << 32 | b``, and its groups as text, each with a ``;``.
Aligned = tuple[int, int, int, bytes, bytes]


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes of every token of a vocabulary."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.sizes = np.array([len(piece) for piece in pieces], np.int64)

    def gives(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.pieces.__getitem__, ids)) == text

    def flat(self, tokens: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the bytes up to each token's end."""
        ids = np.fromiter(chain.from_iterable(tokens), np.int64)
        return ids, np.cumsum(self.sizes[ids])


def written(ids: np.ndarray, marks: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The decimal ids, each followed by its mark, and the characters up to each mark."""
    width = len(str(ids.max()))
    digits = np.arange(ids.max() + 1).astype(f"S{width}")
    sizes = np.char.str_len(digits)[ids]
    characters = np.zeros((len(ids), width + 1), np.uint8)
    characters[:, :width] = digits.view(np.uint8).reshape(-1, width)[ids]
    characters[np.arange(len(ids)), sizes] = marks
    return characters[characters != 0].tobytes(), np.cumsum(sizes + 1)


def align(texts: list[bytes], a: list[list[int]], b: list[list[int]], a_vocabulary: Vocabulary, b_vocabulary: Vocabulary) -> list[Aligned | None]:
    """Both tokenisations of each text side by side, or None where either does not give back its bytes.

    All texts are aligned at once, as if they were one: both tokenisers end a token where a text ends.
    """
    whole = [a_vocabulary.gives(x, text) and b_vocabulary.gives(y, text) for text, x, y in zip(texts, a, b, strict=True)]
    if not any(whole):
        return [None] * len(texts)
    (a_ids, a_ends), (b_ids, b_ends) = a_vocabulary.flat(compress(a, whole)), b_vocabulary.flat(compress(b, whole))
    link_ends, group_ends = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends, assume_unique=True)
    links = a_ids[np.searchsorted(a_ends, link_ends)] << 32 | b_ids[np.searchsorted(b_ends, link_ends)]
    # A group's A tokens are written before its B tokens.
    a_done, b_done = (np.searchsorted(ends, group_ends, "right") for ends in (a_ends, b_ends))
    a_at = np.arange(len(a_ids)) + np.concatenate([[0], b_done])[np.searchsorted(group_ends, a_ends)]
    b_at = np.arange(len(b_ids)) + a_done[np.searchsorted(group_ends, b_ends)]
    ids, marks = np.empty(len(a_ids) + len(b_ids), np.int64), np.full(len(a_ids) + len(b_ids), ord(","), np.uint8)
    ids[a_at], ids[b_at] = a_ids, b_ids
    marks[a_at[a_done - 1]], marks[b_at[b_done - 1]] = ord("|"), ord(";")
    groups, characters = written(ids, marks)
    text_ends = np.cumsum([len(text) for text in compress(texts, whole)])
    a_upto, b_upto, groups_upto, links_upto = (np.searchsorted(ends, text_ends, "right") for ends in (a_ends, b_ends, group_ends, link_ends))
    numbers = [np.diff(upto, prepend=0).tolist() for upto in (a_upto, b_upto, groups_upto)]
    parts = [[data[i:j] for i, j in zip([0, *ends], ends, strict=False)]
             for data, ends in ((links.tobytes(), (links_upto * 8).tolist()), (groups, characters[a_upto + b_upto - 1].tolist()))]
    found = zip(*numbers, *parts, strict=True)
    return [next(found) if good else None for good in whole]


class Aligner:
    """Aligns texts unit by unit with a byte-level (A) and a piece (B) vocabulary."""

    _loaded: dict[str, Aligner] = {}

    def __init__(self, folder: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        path = os.path.join(folder, BYTE_VOCABULARY)
        self._a = Tokenizer.from_file(path)
        self._a.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte_of = byte_characters()
        self._a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            self._a_bytes[i] = bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
        self._b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
        self._space = self._b.piece_to_id("▁")
        self._b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode("utf-8", "surrogatepass")
            for i, piece in ((i, self._b.id_to_piece(i)) for i in range(len(self._b)))]
        self._vocabularies = Vocabulary(self._a_bytes), Vocabulary(self._b_bytes)

    @classmethod
    def load(cls, folder: str) -> Aligner:
        """The aligner of ``folder``, loaded once per worker process."""
        if folder not in cls._loaded:
            cls._loaded[folder] = cls(folder)
        return cls._loaded[folder]

    def align_units(self, units: list[str]) -> list[Aligned | None]:
        """Each unit begins with a space, which the piece vocabulary adds by itself."""
        a = self._a.encode_batch_fast(units, add_special_tokens=False)
        b = self._b.encode([unit[1:] for unit in units], num_threads=1)
        return align([unit.encode("utf-8", "surrogatepass") for unit in units], [x.ids for x in a],
                     [y if len(unit) > 1 else [self._space] for unit, y in zip(units, b, strict=True)], *self._vocabularies)


class Remembered:
    """How units are aligned: found out for many at once, and remembered for short ones."""

    def __init__(self, compute: Callable[[list[str]], list[Aligned | None]]):
        self._compute, self._known, self._long, self._characters = compute, {}, [], 0

    def __call__(self, texts: list[list[str]]) -> dict[str, Aligned | None]:
        """The values of all units of ``texts``, and of others; valid until the next call."""
        for unit in self._long:
            del self._known[unit]
        if self._characters > CACHED_CHARACTERS:
            self._known, self._characters = {}, 0
        new = list(set().union(*texts).difference(self._known))
        self._known.update(zip(new, self._compute(new) if new else [], strict=True))
        self._long = [unit for unit in new if len(unit) > LONGEST_CACHED]
        self._characters += sum(map(len, new)) - sum(map(len, self._long))
        return self._known


def units(text: str | None) -> list[str]:
    """A space and the text, cut before every space that follows something else; none for an empty text."""
    return UNIT.split(f" {text}") if text else []


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A different order-free scrambling of non-negative 64-bit keys for every level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PerfectHash:
    """Numbers distinct keys from 0 without gaps, in a few bits per key.

    Each level is a row of bits in which a key that no other key meets sets its own; the keys that meet go on
    to the next level. A key's number is the count of bits before its own. Foreign keys get some number or -1.
    """

    def __init__(self, keys: np.ndarray):
        self.sizes, rows = [], []
        while len(keys):
            size = 64 * (len(keys) // 32 + 1)
            at = (_mixed(keys, len(self.sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            self.sizes.append(size)
            rows.append(alone)
            keys = keys[~alone[at]]
        self.words = np.packbits(np.concatenate(rows) if rows else np.zeros(0, bool), bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        numbers, start = np.full(len(keys), -1, np.int64), 0
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = start + (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            found = (word & bit) != 0
            numbers[left[found]] = (self.before[at >> 6] + np.bitwise_count(word & (bit - np.uint64(1))))[found]
            left, start = left[~found], start + size
        return numbers


class PairTable(NamedTuple):
    """Counts of the pairs of some slices, by perfect hash, with the keys that verify a lookup."""

    slices: int
    parts: dict[int, tuple[PerfectHash, np.ndarray, np.ndarray]]

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's count, or 0 where the table does not hold it."""
        out = np.zeros(len(pairs), np.int64)
        for number in np.unique(pairs % self.slices).tolist():
            if number in self.parts:
                hashed, keys, counted = self.parts[number]
                mine = np.flatnonzero(pairs % self.slices == number)
                at = hashed(pairs[mine])
                known = (at >= 0) & (keys[at] == pairs[mine])
                out[mine[known]] = counted[at[known]]
        return out


def align_documents(docs: DataFrame, folder: str, id_col: str, text_col: str) -> DataFrame:
    """``row, id, n_a, n_b, n_groups, groups_sha256, links`` of every document; ``row`` is a number of its own."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([StructField("row", LongType()), StructField("id", docs.schema[id_col].dataType),
                         *[StructField(c, LongType()) for c in COLUMNS[:3]], StructField("groups_sha256", StringType()), StructField("links", BinaryType())])
    types = [pa.int64()] * 3 + [pa.string(), pa.binary()]

    def align_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = Remembered(Aligner.load(folder).align_units)
        for batch in small_parts(batches, BYTES_AT_ONCE):
            texts, out = [units(text) for text in batch.column(2).to_pylist()], []
            known = remembered(texts)
            for parts in texts:
                found = [known[unit] for unit in parts]
                if found and all(found):
                    *numbers, links, groups = zip(*found, strict=True)
                    out.append((*map(sum, numbers), sha256(b"".join(groups)[:-1]).hexdigest(), b"".join(links)))
                else:
                    out.append((0, 0, 0, "", b""))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, zip(*out, strict=True), types)], schema.names)

    return rows.mapInArrow(align_all, schema)


def flat_links(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The links of all documents, one after the other, and how many each has."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64), pc.binary_length(column).to_numpy() // 8


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, n``: how often each pair of ids is linked, a pair once per task or a few times."""
    def added(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        distinct, at = np.unique(np.concatenate(pairs), return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, at, np.concatenate(counts))
        return [distinct], [total]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in (*small_parts(batches, BYTES_AT_ONCE), None):
            if batch is not None:
                distinct, n = np.unique(flat_links(batch.column(0))[0], return_counts=True)
                pairs.append(distinct)
                counts.append(n)
            if batch is None or sum(map(len, pairs)) > 2 * PAIRS_AT_ONCE:
                pairs, counts = added(pairs, counts)
                if batch is None or len(pairs[0]) > PAIRS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(counts[0])], ["pair", "n"])
                    pairs, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    return aligned.select("links").mapInArrow(count, "pair long, n long")


def hash_pairs(counted: DataFrame) -> tuple[int, DataFrame]:
    """The number of slices and ``slice, hashed, keys, counts`` of each: its perfect hash and dense vectors.

    Every task adds its counts into vectors of its own, and those are summed in groups of ``FAN_IN``. Only
    the hashes, a few bits per pair, are sent to all workers.
    """
    spark = counted.sparkSession
    keys = counted.select("pair").distinct().checkpoint()
    slices = keys.count() // SLICE_PAIRS | 1
    number = F.pmod("pair", F.lit(slices)).cast("int")

    def build(group: pa.Table) -> pa.Table:
        pairs = group.column("pair").to_numpy()
        hashed = PerfectHash(pairs)
        ordered = np.empty_like(pairs)
        ordered[hashed(pairs)] = pairs
        return pa.table({"slice": group.column("slice")[:1], "hashed": pa.array([pickle.dumps(hashed)], pa.binary()),
                         "keys": pa.array([ordered.tobytes()], pa.binary())})

    built = keys.withColumn("slice", number).groupBy("slice").applyInArrow(build, "slice int, hashed binary, keys binary").checkpoint()
    hashes = spark.sparkContext.broadcast({r["slice"]: bytes(r["hashed"]) for r in built.select("slice", "hashed").collect()})

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, loaded = {}, {}
        for batch in batches:
            pairs, n = (c.to_numpy() for c in batch.columns)
            for s in np.unique(pairs % slices).tolist():
                if s not in loaded:
                    loaded[s] = pickle.loads(hashes.value[s])
                    vectors[s] = np.zeros(loaded[s].before[-1], np.int64)
                mine = pairs % slices == s
                np.add.at(vectors[s], loaded[s](pairs[mine]), n[mine])
        for s, vector in vectors.items():
            yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([vector.tobytes()], pa.binary())], ["slice", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), np.int64) for v in group.column("counts"))
        return pa.table({"slice": group.column("slice")[:1], "branch": group.column("branch")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    tasks = counted.rdd.getNumPartitions()
    vectors = counted.select("pair", "n").mapInArrow(fill, "slice int, counts binary").withColumn("branch", F.spark_partition_id())
    while True:
        tasks = -(-tasks // FAN_IN)
        vectors = vectors.withColumn("branch", F.floor(F.col("branch") / FAN_IN).cast("int")).groupBy("slice", "branch").applyInArrow(
            add, "slice int, branch int, counts binary")
        if tasks <= 1:
            return slices, built.join(vectors.drop("branch"), "slice").checkpoint()


def best_counts(table: DataFrame) -> dict[int, int]:
    """The highest count of any pair of each B id; at most one entry per id of the vocabulary."""
    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(*batch.columns, strict=True):
                b, inverse = np.unique(np.frombuffer(keys.as_py(), np.int64) & 0xFFFFFFFF, return_inverse=True)
                most = np.zeros(len(b), np.int64)
                np.maximum.at(most, inverse, np.frombuffer(counts.as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(b), pa.array(most)], ["b", "n"])

    return {r["b"]: r["n"] for r in table.select("keys", "counts").mapInArrow(highest, "b long, n long").groupBy("b").agg(F.max("n").alias("n")).collect()}


def align_tokenizers(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of every document.

    ``n_best`` counts the links whose pair is linked as often in the corpus as any pair of its B id, and
    ``count_sum`` adds up the pairs' counts. ``groups_sha256`` is the digest of the groups' ids, such as
    ``a1,a2|b1;a3|b2``. ``folder`` holds both vocabularies and defaults to ``TOKENIZER_DIR``. Null and empty
    texts, and those that a tokenizer does not give back byte for byte, have no tokens: zeros and an empty
    digest. Every row gives one row, repeated and null ids included; other columns are ignored, and an empty
    table gives an empty result.
    """
    folder, spark = folder or os.environ["TOKENIZER_DIR"], docs.sparkSession
    path = scratch_path(spark, "alignment")
    align_documents(docs, folder, id_col, text_col).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    slices, table = hash_pairs(count_pairs(aligned).checkpoint())
    best = best_counts(table)
    highest = np.zeros(max(best, default=0) + 1, np.int64)
    highest[list(best)] = list(best.values())
    schema = StructType([*aligned.schema.fields[:-1], *[StructField(c, LongType()) for c in COLUMNS[3:]]])

    def look_up(part: DataFrame) -> DataFrame:
        parts = {r["slice"]: (bytes(r["hashed"]), bytes(r["keys"]), bytes(r["counts"])) for r in part.collect()}
        sent = spark.sparkContext.broadcast(parts)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = PairTable(slices, {s: (pickle.loads(h), np.frombuffer(k, np.int64), np.frombuffer(c, np.int64)) for s, (h, k, c) in sent.value.items()})
            for batch in small_parts(batches, BYTES_AT_ONCE):
                links, sizes = flat_links(batch.column(batch.num_columns - 1))
                linked = counts.counts(links)
                top = (linked > 0) & (linked == highest[links & 0xFFFFFFFF])
                ends = np.cumsum([0, *sizes])
                sums = [np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[ends]) for x in (top, linked)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array(x, pa.int64()) for x in (sizes, *sums)]], schema.names)

        return aligned.mapInArrow(score, schema)

    # A table too large for the workers' memory is looked up in several passes, whose counts add up.
    found = [look_up(table.where(F.col("slice").between(s, s + SLICES_AT_ONCE - 1))) for s in range(0, slices, SLICES_AT_ONCE)]
    if len(found) > 1:
        sums = [F.sum(c).alias(c) if c in ("n_best", "count_sum") else F.max(c).alias(c) for c in schema.names[2:]]
        found = [reduce(DataFrame.union, found).groupBy("row", "id").agg(*sums)]
    return found[0].select(F.col("id").alias(id_col), *COLUMNS, "groups_sha256")

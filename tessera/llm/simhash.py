"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

Fingerprints within a small Hamming distance agree on most of a few fixed bit blocks, so each
distinct fingerprint is dealt once per choice of blocks and meets all its partners there. A bucket's
fingerprints are stored as vertical bit planes: one integer per bit position, one column per
fingerprint. A new fingerprint is compared with a whole block of columns at once; carry-save
counters add up the differing bits, and the comparison stops when every column exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.components import connected_components
from tessera.operators.relational import broadcast_if_small
from tessera.session import checkpoint_dir

BITS = 64
SEED = 42
ALL = (1 << BITS) - 1
# Fingerprints per block of bit planes; a bucket may hold any number of blocks.
BLOCK_COLUMNS = 4096
HASHED_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The majority bits of the hashes of all word shingles; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space separates words. A text with fewer words
    than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends])[:len(words) - size + 1].tolist()
    stops = (ends[size - 1:] - 1).tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), HASHED_AT_ONCE):
        part = slice(at, at + HASHED_AT_ONCE)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[part], stops[part], strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def fingerprint_documents(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` of every row; fingerprints are signed 64-bit integers."""
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("fingerprint", LongType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], schema.names)

    return docs.select(id_col, text_col).mapInArrow(sign, schema)


class BitPlanes:
    """A block of fingerprints stored by bit position."""

    def __init__(self, prints: np.ndarray):
        bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        packed = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little")
        self.planes = [int.from_bytes(row.tobytes(), "little") for row in packed]
        self.columns = (1 << len(prints)) - 1

    def within(self, fingerprint: int, distance: int) -> int:
        """The columns, as set bits, that differ from ``fingerprint`` in at most ``distance`` bits."""
        # The counters start so far up that the first difference too many carries out of the top.
        width = (distance + 1).bit_length()
        preset = (1 << width) - distance - 1
        counters = [self.columns if preset >> j & 1 else 0 for j in range(width)]
        beyond = 0
        for b, plane in enumerate(self.planes):
            carry = plane ^ self.columns if fingerprint >> b & 1 else plane
            for j in range(width):
                counters[j], carry = counters[j] ^ carry, counters[j] & carry
            beyond |= carry
            if beyond == self.columns:
                return 0
        return self.columns & ~beyond


def bucket_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect the distinct ``prints`` of a bucket as all pairs within ``distance`` would.

    A fingerprint is linked only to one member of each group it touches, so there are fewer links
    than fingerprints.
    """
    parent = list(range(len(prints)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for first in range(0, len(prints), BLOCK_COLUMNS):
        block = BitPlanes(prints[first:first + BLOCK_COLUMNS])
        for i in range(first + 1, len(prints)):
            near = block.within(int(prints[i]), distance) & ((1 << max(0, i - first)) - 1)
            while near:
                j = first + (near & -near).bit_length() - 1
                near &= near - 1
                a, b = root(i), root(j)
                if a != b:
                    parent[a] = b
                    links.append((i, j))
    return links


def near_links(prints: DataFrame, distance: int, column: str = "fingerprint") -> DataFrame:
    """Links ``left, right`` that connect distinct fingerprints as all pairs within ``distance`` would.

    The 64 bits are cut into ``distance + 2`` blocks: any such pair agrees on two of them.
    """
    cuts = [BITS * i // (distance + 2) for i in range(distance + 3)]
    blocks = [((1 << hi) - (1 << lo)) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    keys = F.array(*[F.struct(F.lit(t).alias("choice"), F.col(column).bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("key"))
                     for t, m in enumerate(masks)])
    dealt = prints.select(F.col(column).alias("print"), F.explode(keys).alias("at")).select("at.choice", "at.key", "print")
    schema = StructType([StructField("left", LongType()), StructField("right", LongType())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
                rest = np.concatenate([rest, rows])
            if not len(rest):
                continue
            edges = np.flatnonzero((rest[1:, :2] != rest[:-1, :2]).any(axis=1)) + 1
            bounds = [0, *edges.tolist(), *([len(rest)] if batch is None else [])]
            left, right = [], []
            starts = np.array(bounds[:-1])
            for k in np.flatnonzero(np.diff(bounds) > 1).tolist():
                members = rest[starts[k]:bounds[k + 1], 2]
                for i, j in bucket_links(members.view(np.uint64), distance):
                    left.append(members[i])
                    right.append(members[j])
            rest = rest[bounds[-1]:]
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], schema.names)

    return dealt.repartition("choice", "key").sortWithinPartitions("choice", "key").mapInArrow(compare, schema)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; a component's id is
    the smallest document id in it. ``fingerprint`` is 16 hexadecimal digits. Null and empty texts
    have fingerprint 0 and are linked like any other. Every row gives one row, repeated ids
    included; a null id never names a component unless all its ids are null; other columns are
    ignored.
    """
    checkpoint_dir(docs.sparkSession)
    signed = fingerprint_documents(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = signed.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(near_links(distinct, distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return signed.join(groups, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row of ``docs``, with all its columns, of each group of near duplicates: one with the smallest id.

    Of rows equal in id and text any one stays. Null and empty texts are near duplicates of each other, a null id
    stays only if its group has no other, and an empty table stays empty.
    """
    mark = F.xxhash64(F.col(id_col), F.col(text_col))
    marked = docs.select(F.struct(F.col(id_col).alias("id"), mark.alias("mark")).alias("document"), F.col(text_col).alias("content"))
    groups = group_near_duplicates(marked, shingle_words, distance, "document", "content")
    dropped = groups.where("document != component_id").select(F.col("document.mark").alias("dropped_mark")).distinct()
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), mark.alias("mark"))
    kept = whole.join(broadcast_if_small(dropped), F.col("mark") == F.col("dropped_mark"), "left_anti")
    # Only rows that occur more than once are shuffled with their texts.
    repeated = broadcast_if_small(groups.where("document = component_id").groupBy(F.col("document.mark").alias("repeated_mark")).count().where(
        "count > 1").select("repeated_mark"))
    same = F.col("mark") == F.col("repeated_mark")
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["mark"])).select("row.*")

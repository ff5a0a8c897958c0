"""Group documents whose texts are equal, by composable polynomial fingerprints.

A text's fingerprint is a polynomial in its bytes. Chunks are hashed independently and combined by
shifting a prefix's hash by the length of what follows, so a huge text never needs one long pass
over one buffer. Texts with equal fingerprints are then compared chunk by chunk: per chunk, the least
and the greatest content of the group must be the same. That comparison is an aggregate that every
task pre-combines, so a group holding a third of all documents costs one row per task and chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from tessera.operators.relational import broadcast_if_small
from tessera.session import checkpoint_dir

PRIME = 2**31 - 1
BASES = (1_000_003, 998_244_353)
BLOCK = 1024
CHUNK = 1 << 18


@lru_cache
def _powers(base: int, count: int) -> np.ndarray:
    """base**(count-1), ..., base, 1 modulo the prime."""
    out = [1]
    for _ in range(count - 1):
        out.append(out[-1] * base % PRIME)
    return np.array(out[::-1], np.uint64)


def hash_chunk(data: bytes, base: int) -> int:
    """The polynomial hash of up to ``CHUNK`` bytes: all blocks at once, then combined by position."""
    blocks = -(-len(data) // BLOCK)
    if not blocks:
        return 0
    padded = np.zeros(blocks * BLOCK, np.uint64)  # leading zeros leave the polynomial unchanged
    padded[-len(data):] = np.frombuffer(data, np.uint8)
    hashes = padded.reshape(blocks, BLOCK) @ _powers(base, BLOCK) % PRIME
    shifts = _powers(pow(base, BLOCK, PRIME), CHUNK // BLOCK)[-blocks:]
    return int((hashes * shifts % PRIME).sum() % PRIME)


def combine(left: int, right: int, right_bytes: int, base: int) -> int:
    """The hash of two adjacent parts from their hashes and the length of the second."""
    return (left * pow(base, right_bytes, PRIME) + right) % PRIME


def fingerprint(data: bytes, bits: int = 62) -> int:
    """A ``bits``-bit fingerprint of ``data`` from one hash per base."""
    out = 0
    for base in BASES:
        total = 0
        for at in range(0, len(data), CHUNK):
            part = data[at:at + CHUNK]
            total = combine(total, hash_chunk(part, base), len(part), base)
        out = out << 31 | total
    return out & ((1 << bits) - 1)


def _normalised(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased; other letters keep their case."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _mark(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = 62) -> DataFrame:
    """``id_col, mark, n_bytes, fingerprint, text_sha256`` of every document; ``mark`` is a hash of id and text as given."""
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("mark", LongType()), StructField("n_bytes", LongType()),
                         StructField("fingerprint", LongType()), StructField("text_sha256", StringType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, digests = [], [], []
            for value in batch.column(2):
                data = _normalised(value.as_py())
                sizes.append(len(data))
                prints.append(fingerprint(data, bits))
                digests.append(sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(digests, pa.string())],
                schema.names)

    return docs.select(id_col, _mark(id_col, text_col), text_col).mapInArrow(sign, schema)


def _chunks(texts: DataFrame, text_col: str) -> DataFrame:
    """``n_bytes, fingerprint, chunk, content`` for texts that carry their group's key."""
    schema = StructType([StructField("n_bytes", LongType()), StructField("fingerprint", LongType()),
                         StructField("chunk", IntegerType()), StructField("content", BinaryType())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, mark, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = _normalised(text)
                parts = [data[at:at + CHUNK] for at in range(0, len(data), CHUNK)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size] * len(parts), pa.int64()), pa.array([mark] * len(parts), pa.int64()),
                     pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], schema.names)

    return texts.select("n_bytes", "fingerprint", text_col).mapInArrow(split, schema)


def group_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = 62) -> DataFrame:
    """One row per document with its group of equal texts and whether it is the one to keep.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Returns
    ``id_col, keep_id, group_size, kept, text_sha256``: the row with the largest id stays. Rows that
    repeat an id are counted one by one and share their verdict; a null id loses to any other.
    Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    signed = fingerprint_texts(docs, id_col, text_col, bits).checkpoint()
    key = ["n_bytes", "fingerprint"]
    repeated = signed.where("n_bytes > 0").groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(key)
    members = signed.join(broadcast_if_small(repeated), key).select("mark", *key).distinct()
    # Repeated and null ids meet only their own texts; where few texts are repeated, the others are never shuffled.
    texts = docs.select(_mark(id_col, text_col).alias("mark"), text_col).join(broadcast_if_small(members), "mark")
    compared = _chunks(texts, text_col).groupBy(*key, "chunk").agg(F.min("content").alias("least"), F.max("content").alias("most"))
    collided = compared.where("least != most").select(key).distinct().withColumn("collided", F.lit(True))
    # Different texts under one fingerprint are told apart by their digests.
    marked = signed.drop("mark").join(broadcast_if_small(collided), key, "left").withColumn("part", F.when(F.col("collided"), F.col("text_sha256")).otherwise(""))
    marked = marked.drop("collided").checkpoint()
    groups = marked.groupBy(*key, "part").agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Most texts are alone; only real groups take part in the join.
    joined = marked.join(broadcast_if_small(groups.where("group_size > 1")), [*key, "part"], "left")
    keep_id = F.coalesce("keep_id", id_col)
    return joined.select(id_col, keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col(id_col).eqNullSafe(keep_id).alias("kept"), "text_sha256")

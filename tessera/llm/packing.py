"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised where they are read; only small piece descriptions are shuffled. Each task
then packs its share by online best-fit: a fixed number of open bins sits in a bitset keyed by free
space, a piece goes to the open bin it fills best, and when no bin fits and all are in use, the
fullest one closes. Pieces arrive longest first, so large gaps are closed by the short pieces that
follow.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

SEQUENCE_TOKENS = 2048
OPEN_BINS = 65_536
# Distinct words whose ids a worker remembers before it starts afresh, and the longest one remembered.
CACHED_WORDS = 1_000_000
LONGEST_CACHED = 64
END_OF_DOCUMENT = b"\0\0\0\0"
# A single one of these after letters is a unit of its own.
PUNCTUATION = tuple(".,;:!?")


class WordTokenizer(dict):
    """Token ids of texts for a word-level BPE vocabulary: lower case, nothing joined across a space.

    Maps each space-separated word to its ids, as little-endian unsigned 32-bit integers, so a word
    is tokenised once and not once per occurrence.
    """

    _loaded: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """The tokenizer of ``path``, loaded once per worker process."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        body, mark = (word[:-1], word[-1:]) if word[-1:] in PUNCTUATION and word[:-1].isalpha() and word[:-1].lower().isalpha() else (word, "")
        ids = self._encode_word(body) + (self[mark] if mark else b"")
        if len(word) <= LONGEST_CACHED:
            self[word] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        """A run of letters is one unit of the vocabulary and goes straight to its merges."""
        lower = word.lower()
        if word.isalpha() and lower.isalpha() and "\u03a3" not in word and is_normalized("NFC", word):
            unit = lower if lower.isascii() else self._byte_level.pre_tokenize_str(lower)[0][0]
            return array("I", [t.id for t in self._model.tokenize(unit)]).tobytes()
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class OpenBins:
    """Best-fit placement into at most ``max_open`` open bins of ``capacity``."""

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.opened = self.in_use = 0
        self._free = 0  # bit f is set while some open bin has f free places
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        bins = self._bins[free]
        chosen = bins.pop()
        if not bins:
            self._free &= ~(1 << free)
        self.in_use -= 1
        return chosen

    def place(self, length: int) -> tuple[int, int]:
        """The bin for a piece of ``length`` and the piece's offset in it."""
        fitting = self._free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(free)
        else:
            if self.in_use == self.max_open:
                self._take((self._free & -self._free).bit_length() - 1)
            free, chosen = self.capacity, self.opened
            self.opened += 1
        left = free - length
        if left:
            self._bins[left].append(chosen)
            self._free |= 1 << left
            self.in_use += 1
        return chosen, self.capacity - free


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                    text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens of every document.

    A document is its text's ids followed by id 0; only documents longer than ``capacity`` are cut.
    A null text counts as empty. Returns ``id_col, piece, start, length, ids_crc32`` and, with
    ``with_ids``, the piece's token ``ids``.
    """
    key = StructField(id_col, docs.schema[id_col].dataType)
    fields = [key, StructField("piece", IntegerType()), StructField("start", LongType()),
              StructField("length", LongType()), StructField("ids_crc32", LongType())]
    if with_ids:
        fields.append(StructField("ids", ArrayType(IntegerType())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer.load(tokenizer)
        step = 4 * capacity
        for batch in batches:
            keys, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = words.encode(text.as_py() or "") + END_OF_DOCUMENT
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    keys.append(i)
                    rows.append((piece, at // 4, len(part) // 4, crc32(part), part))
            piece, start, length, crc, parts = zip(*rows, strict=True) if rows else ((),) * 5
            columns = [batch.column(0).take(pa.array(keys, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            if with_ids:
                import numpy as np

                columns.append(pa.array([np.frombuffer(p, "<i4") for p in parts], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(id_col, text_col).mapInArrow(cut, StructType(fields))


def best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, max_open: int = OPEN_BINS,
             id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and the gapless ``offset`` within the sequence to pieces with a ``length``.

    Pieces are dealt by a hash of document and piece, so no document or source is a hot key, and
    adaptive execution sizes the shares; each share leaves at most a few sequences part-filled.
    """
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, share = OpenBins(capacity, max_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([share + b for b, _ in placed], pa.int64()),
                 pa.array([at for _, at in placed], pa.int64())], schema.names)

    dealt = pieces.repartition(F.xxhash64(id_col, "piece"))
    return dealt.sortWithinPartitions(F.desc("length"), id_col, "piece").mapInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   max_open: int = OPEN_BINS, id_col: str = "doc_id", text_col: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    One row per piece: ``id_col, piece, start, length, ids_crc32, sequence_id, offset`` (and
    ``ids`` on request). Null and empty texts are one-token documents; repeated rows are packed
    once per row, null ids like any other; other columns are ignored; an empty table gives an
    empty result.
    """
    pieces = tokenize_pieces(docs, tokenizer or default_tokenizer(), capacity, id_col, text_col, with_ids)
    return best_fit(pieces, capacity, max_open, id_col)

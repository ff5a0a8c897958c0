"""Find credentials in texts: keyword prefilter, anchored patterns, embedded checksums.

An Aho-Corasick automaton walks each text once and reports where a keyword starts; regular
expressions are tried only there. Runs of hexadecimal digits have no keyword, so every fourth
character is probed instead: a run of sixteen covers four probes in a row. Tokens that carry a checksum
are reported only if it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

HEX_RUN = 16
CARD_DIGITS = (13, 19)
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "repository", "package", "card")
# Keywords that can start a secret, in lower case, with the kind each one announces.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign", "api_key": "assign",
    "akia": "access",
    "ghp_": "repository", "gho_": "repository", "ghu_": "repository", "ghs_": "repository", "ghr_": "repository",
    "npm_": "package",
}
PATTERNS = {
    "assign": re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "repository": re.compile(rb"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
    "package": re.compile(rb"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
}
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_DIGITS = b"0123456789abcdef"
DIGITS = b"0123456789"


class Span(NamedTuple):
    """A finding: character positions, the end not included."""

    start: int
    kind: str
    end: int


@lru_cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


@lru_cache
def _member_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def checksum_holds(body: bytes, check: bytes) -> bool:
    """Whether six base-62 digits are the CRC-32 of the characters before them."""
    value = 0
    for digit in check:
        value = value * 62 + BASE62.index(digit)
    return value == crc32(body)


def luhn_holds(digits: bytes) -> bool:
    """Whether a card number's last digit fits the others."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        d -= 48
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _accepted(kind: str, found: re.Match) -> bool:
    if kind == "assign":
        return len(found[1]) >= 12
    if kind == "access":
        return len(found[0]) >= 18
    return checksum_holds(found[1], found[2])


def _runs(data: bytes, codes: np.ndarray, members: bytes, least: int) -> Iterator[tuple[int, int]]:
    """Maximal runs of at least ``least`` characters of ``members``.

    Every fourth character is looked at: a long enough run covers ``least // 4`` probes in a row.
    """
    probes = _member_table(members)[codes[3::4]]
    row = probes
    for shift in range(1, least // 4):
        row = row[:-1] & probes[shift:]
    end = 0
    for at in (np.flatnonzero(row) * 4 + 3).tolist():
        if at < end:
            continue
        start, end = at, at + 1
        while start and data[start - 1] in members:
            start -= 1
        while end < len(data) and data[end] in members:
            end += 1
        if end - start >= least:
            yield start, end


def find_secrets(text: str) -> list[Span]:
    """All findings of a text in order of start, then kind.

    Per kind they are the leftmost non-overlapping matches; those that are too short or whose
    checksum fails are dropped afterwards.
    """
    # One byte per character keeps positions right: no pattern holds a character beyond ASCII.
    data = text.encode("latin-1", "replace")
    codes = np.frombuffer(data, np.uint8)
    spans, taken = [], dict.fromkeys(KINDS, 0)
    hits = sorted((end + 1 - length, kind) for end, (length, kind) in _automaton().iter(data.lower().decode("latin-1")))
    for start, kind in hits:
        if start >= taken[kind] and (found := PATTERNS[kind].match(data, start)):
            taken[kind] = found.end()
            if _accepted(kind, found):
                spans.append(Span(start, kind, found.end()))
    spans += [Span(start, "hex", end) for start, end in _runs(data, codes, HEX_DIGITS, HEX_RUN)]
    spans += [Span(start, "card", end) for start, end in _runs(data, codes, DIGITS, CARD_DIGITS[0])
              if end - start <= CARD_DIGITS[1] and luhn_holds(data[start:end])]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Findings of every document as ``id_col, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` joins ``kind:start:end`` of all findings by commas, ``base_sha256`` digests those of
    the three base kinds. A null text counts as empty; every row gives one row, repeated and null
    ids included; other columns are ignored.
    """
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("n_assign", LongType()),
                         StructField("n_access", LongType()), StructField("n_hex", LongType()),
                         StructField("base_sha256", StringType()), StructField("spans", StringType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                spans = find_secrets(value.as_py() or "")
                base = [s for s in spans if s.kind in BASE_KINDS]
                said = [",".join(f"{s.kind}:{s.start}:{s.end}" for s in some) for some in (base, spans)]
                rows.append((*(sum(s.kind == k for s in base) for k in BASE_KINDS), sha256(said[0].encode()).hexdigest(), said[1]))
            columns = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()] * 2, strict=True))],
                schema.names)

    return docs.select(id_col, text_col).mapInArrow(scan, schema)

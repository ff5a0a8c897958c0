"""Drop lines that repeat, word for word or nearly, anywhere in a corpus.

A line's shingles are the five characters from each of its positions on, so the whole line counts.
NumPy hashes them for many lines at once. Their hashes give a MinHash signature, whose slots form a
grid; its columns and diagonals are the bands, so that few slots give many bands. Lines that share a
band are compared by exact Jaccard similarity: all of them in a small band; in parts, and each with a few
hubs of the band, in a large one, whose parts are then compared where they are still in different
components. Connected components of the similar ones keep one line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.operators.relational import broadcast_if_small
from tessera.session import checkpoint_dir

SHINGLE_CHARACTERS = 5
SIMILARITY = 0.8
# Six slots in a band: with fewer, lines of one language share bands by chance, ever more of them in a larger corpus.
GRID_ROWS, GRID_COLUMNS = 6, 8
SLOTS = GRID_ROWS * GRID_COLUMNS
# The grid's columns and its diagonals, as a column for each row: no two bands share more than one slot.
BANDS = [[(slope * i + j) % GRID_COLUMNS for i in range(GRID_ROWS)] for slope in range(2) for j in range(GRID_COLUMNS)]
# A slot keeps a byte, so that a row of the grid, and a band, is one number.
SLOT_BITS = 8
ROW_COLUMNS = [f"row{i}" for i in range(GRID_ROWS)]
# Lines of one band that are compared with each other at once.
LINES_AT_ONCE = 1024
# One in this many lines tells which bands are huge; those are dealt to many tasks before they are counted.
SAMPLED = 64
HUGE_BAND = 1_000_000
SHARES = 997
# One order of a band's lines per hub: exclusive-or with a fixed random number.
REORDERINGS = [hash_ * 0x9E3779B97F4A7C15 % 2**63 for hash_ in range(1, 10)]
# Odd random multipliers: one per character of a shingle, one to mix its hash and one per slot.
WEIGHTS, MIXER, SLOT_FACTORS = np.split(
    np.random.RandomState(1).randint(0, 2**64, SHINGLE_CHARACTERS + 1 + SLOTS, np.uint64) | np.uint64(1),
    np.cumsum([SHINGLE_CHARACTERS, 1]))
# The bytes of a four-byte window that belong to a character of 0 to 4 bytes.
CHARACTER_BYTES = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
BYTES_AT_ONCE = 1 << 17
HAS_WORD = r"line rlike '\\S'"


def shingle_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the shingles of all lines, one line after the other, and where each line's begin.

    A line shorter than a shingle is one shingle. No line may be null or empty.
    """
    raw = lines.cast(pa.large_binary())
    ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    text = np.concatenate([np.frombuffer(raw.buffers()[2], np.uint8)[ends[0]:ends[-1]], np.zeros(4, np.uint8)])
    ends = ends - ends[0]
    begins = (text[:-3] & 0xC0) != 0x80
    begins[ends] = True
    at = np.flatnonzero(begins)
    windows = np.ndarray(len(text) - 3, "<u4", text.data, strides=(1,))
    characters = np.zeros(len(at) - 1 + SHINGLE_CHARACTERS, np.uint64)
    characters[:len(at) - 1] = windows[at[:-1]] & CHARACTER_BYTES[np.minimum(np.diff(at), 4)]
    first = np.searchsorted(at, ends)
    sizes, first, last = np.diff(first), first[:-1], first[1:]
    hashes = characters[:len(at) - 1] * WEIGHTS[0]
    short = sizes < SHINGLE_CHARACTERS
    cut = hashes[first[short]]
    whole = np.ones(len(hashes), bool)
    for j in range(1, SHINGLE_CHARACTERS):
        hashes += characters[j:j + len(hashes)] * WEIGHTS[j]
        cut += np.where(j < sizes[short], characters[first[short] + j], np.uint64(0)) * WEIGHTS[j]
        whole[last[j < sizes] - j] = False
    hashes[first[short]] = cut
    hashes = hashes[whole]
    hashes ^= hashes >> np.uint64(32)
    hashes *= MIXER
    hashes ^= hashes >> np.uint64(29)
    counts = np.maximum(sizes - SHINGLE_CHARACTERS + 1, 1)
    return hashes, np.cumsum(counts) - counts


def small_parts(batches: Iterator[pa.RecordBatch], most_bytes: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in parts whose last column has at most about ``most_bytes``, by default what a processor's cache holds, or one row."""
    for batch in batches:
        sizes = np.cumsum([0, *pc.binary_length(batch.column(batch.num_columns - 1)).fill_null(0).to_pylist()])
        edges = [0, *(np.flatnonzero(np.diff(sizes[1:] // most_bytes)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:], strict=False):
            if a < b:
                yield batch.slice(a, b - a)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``document, at, line_key, line`` of every line; a document is known by a hash of id and text."""
    split = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("document"), F.posexplode(F.split(F.col(text_col), "\n")).alias("at", "line"))
    return split.select("document", "at", F.xxhash64("line").alias("line_key"), "line")


def line_signatures(lines: DataFrame) -> DataFrame:
    """``line_key``, the rows of its signature's grid, the document that keeps it and how often it occurs.

    Lines without a word have no row.
    """
    names = ["document", "line_key", *ROW_COLUMNS]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            hashes, starts = shingle_hashes(part.column(2))
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            slots = np.stack([np.minimum.reduceat(short * f, starts) for f in SLOT_FACTORS.astype(np.uint32)])
            # Low bits: the first ones of a minimum are mostly zero.
            kept = (slots >> np.uint32(4)).astype(np.uint8).reshape(GRID_ROWS, GRID_COLUMNS, -1)
            grid = np.ascontiguousarray(kept.transpose(0, 2, 1)).view("<i8")[:, :, 0]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *map(pa.array, grid)], names)

    signed = lines.where(HAS_WORD).select("document", "line_key", "line").mapInArrow(
        sign, ", ".join(f"{name} long" for name in names))
    return signed.groupBy("line_key").agg(*[F.min(r).alias(r) for r in ROW_COLUMNS], F.min("document").alias("keeper"), F.count(F.lit(1)).alias("times"))


def _band(columns: list[int]) -> Column:
    """The slots in these columns, one of each row of the grid, as one number."""
    slots = [F.shiftright(F.col(row), SLOT_BITS * at).bitwiseAND(F.lit(2**SLOT_BITS - 1)) for row, at in zip(ROW_COLUMNS, columns, strict=True)]
    return reduce(Column.bitwiseOR, [F.shiftleft(slot, SLOT_BITS * i) for i, slot in enumerate(slots)])


def line_bands(signatures: DataFrame) -> DataFrame:
    """``line_key, band``: every band of every signature."""
    return signatures.select("line_key", F.explode(F.array(*[_band(b) for b in BANDS])).alias("band"))


def shared_bands(signatures: DataFrame) -> DataFrame:
    """``band, line_key``: the lines of every band that several share.

    All lines meet in one shuffle by band, which is counted and filtered where it arrives. A band that
    every 64th line shows to be huge is dealt to many tasks; such a band is shared in each of them.
    """
    sampled = line_bands(signatures.where(F.pmod("line_key", F.lit(SAMPLED)) == 0)).groupBy("band").count()
    huge = sampled.where(F.col("count") * SAMPLED > HUGE_BAND).select(F.col("band").alias("huge")).checkpoint()
    dealt, group = line_bands(signatures), Window.partitionBy("band")
    if not huge.isEmpty():
        share = F.when(F.col("huge").isNotNull(), F.pmod("line_key", F.lit(SHARES))).otherwise(0)
        dealt = dealt.join(broadcast_if_small(huge, stored=True), F.col("band") == F.col("huge"), "left").select("band", "line_key", share.alias("share"))
        group = Window.partitionBy("band", "share")
    several = F.min("line_key").over(group) != F.max("line_key").over(group)
    return dealt.withColumn("several", several).where("several").select("band", "line_key")


def band_groups(shared: DataFrame) -> DataFrame:
    """``band, part, parts, line_key``: which lines to compare with each other.

    Bands of the same lines count once. A large band is cut into parts, each with a few lines of the whole
    band, its hubs: the first lines in several random orders. They connect most of what is alike.
    """
    hubs = [F.min(F.col("line_key").bitwiseXOR(F.lit(r))).bitwiseXOR(F.lit(r)).alias(f"hub{i}") for i, r in enumerate(REORDERINGS)]
    sets = shared.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("line_key")).alias("members"), *hubs)
    once = sets.groupBy("members", "size").agg(F.min_by(F.struct("band", *[f"hub{i}" for i in range(len(hubs))]), "band").alias("one")).select(
        "one.*", F.ceil(F.col("size") / LINES_AT_ONCE).cast("int").alias("parts")).checkpoint()
    members = shared.join(broadcast_if_small(once.select("band", "parts"), stored=True), "band").select(
        "band", F.pmod("line_key", "parts").cast("int").alias("part"), "parts", "line_key")
    spread = once.where("parts > 1").select("band", "parts", F.explode(F.array_distinct(F.array(*[f"hub{i}" for i in range(len(hubs))]))).alias("line_key"))
    return members.union(spread.select("band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "parts", "line_key"))


def line_texts(groups: DataFrame, signatures: DataFrame, lines: DataFrame) -> DataFrame:
    """``line_key, line`` of all lines in ``groups``, read from the one document that keeps each."""
    wanted = signatures.select("line_key", "keeper").join(broadcast_if_small(groups.select("line_key").distinct()), "line_key", "left_semi")
    found = lines.withColumnRenamed("document", "keeper").join(broadcast_if_small(wanted), ["line_key", "keeper"])
    return found.groupBy("line_key").agg(F.first("line").alias("line"))


def distinct_sorted(hashes: np.ndarray) -> np.ndarray:
    """The different hashes in order, as ``np.unique`` gives them, in a fifth of its time; sorts ``hashes`` in place."""
    hashes.sort()
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def connecting_links(sets: list[np.ndarray], labels: list[int], similarity: float) -> list[tuple[int, int]]:
    """Links, as positions, that connect the sorted shingle sets as all similar pairs would.

    Sets with equal labels count as connected, so they are never compared.
    """
    root: dict[int, int] = {}

    def find(label: int) -> int:
        while (up := root.get(label, label)) != label:
            root[label] = root.get(up, up)
            label = up
        return label

    links = []
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    for n, i in enumerate(order):
        one = sets[i]
        for j in reversed(order[:n]):
            other = sets[j]
            if len(other) < similarity * len(one):
                break
            if find(labels[i]) == find(labels[j]):
                continue
            common = np.count_nonzero(one.take(one.searchsorted(other), mode="clip") == other)
            if common >= similarity * (len(one) + len(other) - common):
                root[find(labels[i])] = find(labels[j])
                links.append((i, j))
    return links


def similar_links(groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``left, right``: links that connect each group's lines as all its similar pairs would.

    ``groups`` has a group's two keys, then ``line_key, label``; lines with equal labels are already connected.
    """
    first, second = groups.columns[:2]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, keys, labels, sets = None, [], [], []
        for part in (*small_parts(batches), None):
            left, right = [], []
            rows = [(None, None, None)]
            if part is not None:
                hashes, starts = shingle_hashes(part.column(4))
                rows = zip(zip(*(part.column(i).to_pylist() for i in (0, 1)), strict=True),
                           zip(*(part.column(i).to_pylist() for i in (2, 3)), strict=True), np.split(hashes, starts[1:]), strict=True)
            for at, line, shingles in rows:
                if at != group:
                    for i, j in connecting_links(sets, labels, similarity):
                        left.append(keys[i])
                        right.append(keys[j])
                    group, keys, labels, sets = at, [], [], []
                if line is not None:
                    keys.append(line[0])
                    labels.append(line[1])
                    sets.append(distinct_sorted(shingles))
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["left", "right"])

    return groups.join(texts, "line_key").select(first, second, "line_key", "label", "line").repartition(first, second).sortWithinPartitions(
        first, second).mapInArrow(compare, "left long, right long")


def similar_line_groups(signatures: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``node, root`` of all lines that are similar to another one they share a band with, directly or in steps.

    Parts of a large band that its hubs leave in different components are then compared with each other.
    """
    groups = band_groups(shared_bands(signatures).checkpoint()).checkpoint()
    first = groups.select("band", "part", "line_key", F.col("line_key").alias("label"))
    roots = connected_components(similar_links(first, line_texts(groups, signatures, lines), similarity))
    large = groups.where("parts > 1").distinct().join(roots.withColumnRenamed("node", "line_key"), "line_key", "left").select(
        "band", "part", "parts", "line_key", F.coalesce("root", "line_key").alias("label"))
    split = large.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most").select("band")
    open_parts = large.join(broadcast_if_small(split), "band").checkpoint()
    if open_parts.isEmpty():
        return roots
    other = open_parts.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).where("part != other")
    pairs = F.least("part", "other") * F.col("parts").cast("long") + F.greatest("part", "other")
    links = similar_links(other.select("band", pairs.alias("pair"), "line_key", "label"), line_texts(open_parts, signatures, lines), similarity)
    return connected_components(links.union(roots.select("node", "root")))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``document, dropped``: the positions, from 0, of the lines that each document loses.

    Of each component of equal and similar lines one occurrence stays, in the document with the
    smallest hash. Documents that lose nothing have no row.
    """
    checkpoint_dir(docs.sparkSession)
    lines = _lines(docs, id_col, text_col)
    signatures = line_signatures(lines).checkpoint()
    roots = similar_line_groups(signatures, lines, similarity)
    # Most lines are unlike any other; they take no further part.
    known = signatures.select("line_key", "keeper", "times").join(
        broadcast_if_small(roots.withColumnRenamed("node", "line_key").union(roots.select("root", "root")).distinct()), "line_key", "left").where(
        "times > 1 or root is not null").select("line_key", "keeper", F.coalesce("root", "line_key").alias("root")).checkpoint()
    groups = known.select("line_key", "root").join(known.groupBy("root").agg(F.min("keeper").alias("keeper")), "root")
    repeats = lines.select("document", "at", "line_key").join(broadcast_if_small(groups), "line_key")
    first = F.when(F.col("document") == F.col("keeper"), F.col("at"))
    by_group = repeats.groupBy("document", "root").agg(F.min(first).alias("stays"), F.collect_list("at").alias("places"))
    dropped = F.filter("places", lambda p: ~p.eqNullSafe(F.col("stays")))
    return by_group.select("document", dropped.alias("places")).groupBy("document").agg(
        F.sort_array(F.flatten(F.collect_list("places"))).alias("dropped")).where("size(dropped) > 0")


def line_dedup_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``id_col, n_lines, n_dropped, dropped`` of every document.

    A null text has no lines. Lines without a word always stay. Every row gives one row; rows equal
    in id and text share their fate, null ids included; other columns are ignored.
    """
    own = docs.select(F.col(id_col), F.xxhash64(F.col(id_col), F.col(text_col)).alias("own"),
                      F.coalesce(F.size(F.split(F.col(text_col), "\n")), F.lit(0)).alias("n_lines"))
    lost = repeated_lines(docs, id_col, text_col, similarity)
    dropped = F.coalesce("dropped", F.lit([]).cast("array<int>"))
    return own.join(lost, F.col("own") == F.col("document"), "left").select(
        id_col, F.when(F.col("n_lines") > 0, F.col("n_lines")).otherwise(0).alias("n_lines"), F.size(dropped).alias("n_dropped"), dropped.alias("dropped"))


def _without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines at these positions, in time that grows with their sum."""
    def rest(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(places, lambda at: F.get(lines, at)), "\n")

    # As a lambda's argument, the split text is made once, not once per line.
    return F.get(F.transform(F.array(F.split(text, "\n")), rest), 0)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                        least_words: int = 0) -> DataFrame:
    """The rows of ``docs``, with all their columns, without the lines they lose.

    A document that loses lines and is left with fewer than ``least_words`` words goes altogether; with 0,
    one whose lines all go keeps its row and an empty text. Null and empty texts, whose documents lose
    nothing, stay as they are, null ids are treated like any other, and an empty table stays empty.
    """
    lost = repeated_lines(docs, id_col, text_col, similarity).select(F.struct("document", "dropped").alias("lost"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col("row").getField(text_col)
    joined = whole.join(lost, F.xxhash64(F.col("row").getField(id_col), text) == F.col("lost.document"), "left")
    shorter = F.when(F.col("lost").isNotNull(), _without_lines(text, F.col("lost.dropped")))
    left = joined.select("row", F.col("lost").isNotNull().alias("shortened"), shorter.alias("rest"))
    enough = F.size(F.array_remove(F.split("rest", r"\s+"), "")) >= least_words
    kept = left.where(~F.col("shortened") | enough)
    return kept.select(*[(F.when(F.col("shortened"), F.col("rest")).otherwise(F.col("row").getField(c)) if c == text_col
                          else F.col("row").getField(c)).alias(c) for c in docs.columns])

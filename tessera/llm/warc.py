"""Write pages as WARC archives and read archives back.

A WARC record begins with a version line, but so may a line inside a payload. Archives are read in splits by
many tasks, and none can tell the two apart by itself. So tasks emit every candidate with the offset at which
its successor must begin. Only candidates on the chain that starts at the beginning of a file are records.
Within a split the chain is followed in one pass; across splits it is found by pointer jumping, which doubles
the distance it covers with each round. Equal payloads are stored once: later ones are ``revisit`` records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.relational import broadcast_if_small
from tessera.session import checkpoint_dir, scratch_path

VERSION = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_URI = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base 32; five hexadecimal digits give four of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null; line ends inside a value are percent-encoded."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _uri(identifier: Column) -> Column:
    return F.concat(F.lit(f"<{RECORD_URI}"), F.url_encode(identifier.cast("string")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0) -> None:
    """Write one record per row to a new folder of archives, each task its own file.

    Of rows with equal payloads of at least ``least_bytes`` bytes, those with the smallest id are
    ``response`` records and the others refer to it. A null payload counts as empty. A null id refers to
    the smallest known one, and is a response if there is none. Other columns are left out.
    """
    checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(html_col, F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), payload_digest(payload).alias("digest"))
    equal = rows.where(F.octet_length("payload") >= least_bytes).groupBy(F.col("digest").alias("same")).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("times")).where("times > 1")
    joined = rows.join(broadcast_if_small(equal.select("same", "first_id")), F.col("digest") == F.col("same"), "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit(BLANK))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(VERSION), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")), _header("WARC-Record-ID", _uri(F.col("id"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), _header("WARC-Refers-To", F.when(revisit, _uri(F.col("first_id")))),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)), F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block"), F.lit(BLANK), F.col("block"))
    joined.withColumn("block", block).select(record).write.option("lineSep", BLANK).text(path)


def read_candidates(spark: SparkSession, path: str, with_text: bool = False) -> DataFrame:
    """``file, split, at, bytes, length`` of every stretch that begins with a version line, and its ``text`` on request.

    ``at`` counts bytes from where the split's first such stretch begins, ``bytes`` those up to the next one. ``length``
    is the record's own length by its header, or null. The bytes before a file's first version line have no row.
    """
    text = spark.read.option("lineSep", VERSION).option("recursiveFileLookup", "true").text(path)
    head = F.substring_index("value", BLANK, 1)
    size = F.regexp_extract(head, r"(?i)(?:^|\n)Content-Length:[ \t]*(\d{1,18})[ \t]*(?:\r|$)", 1)
    length = F.when(size != "", F.octet_length(head) + size.try_cast("long") + len(VERSION) + 2 * len(BLANK))
    rows = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                       (F.octet_length("value") + len(VERSION)).cast("long").alias("bytes"), length.alias("length"), *(["value"] if with_text else []))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, 0
        for batch in batches:
            places = []
            for file, split, size in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if (file, split) != key:
                    # The first stretch of a file lacks a version line before it.
                    key, total = (file, split), 0 if split else -len(VERSION)
                places.append(total)
                total += size
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], [*batch.schema.names, "at"])

    return rows.mapInArrow(place, f"file string, split long, bytes long, length long, {'value string, ' if with_text else ''}at long")


def chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Where the chain from each candidate leaves its split, or is lost between two candidates."""
    at = {o: i for i, o in enumerate(offsets.tolist())}
    exits = successors.tolist()
    for i in range(len(exits) - 1, -1, -1):
        inside = at.get(exits[i])
        if inside is not None and inside > i:
            exits[i] = exits[inside]
    return np.array(exits, np.int64)


def on_chain(offsets: np.ndarray, successors: np.ndarray, entered: np.ndarray) -> np.ndarray:
    """Which candidates the chain passes that enters the split at the marked ones."""
    expected, kept = set(), []
    for offset, successor, entry in zip(offsets.tolist(), successors.tolist(), entered.tolist(), strict=True):
        kept.append(entry or offset in expected)
        if kept[-1]:
            expected.add(successor)
    return np.array(kept, bool)


def record_starts(candidates: DataFrame) -> DataFrame:
    """``file, split, at, offset, is_record`` of stored candidates: whether the chain from the file's start passes them."""
    ends = candidates.groupBy("file", "split").agg(F.sum("bytes").alias("total"))
    before = F.sum("total").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    bases = ends.select("file", "split", F.when(F.col("split") > 0, before - len(VERSION)).otherwise(0).alias("base"))
    placed = candidates.join(broadcast_if_small(bases), ["file", "split"]).select("file", "split", "at", (F.col("base") + F.col("at")).alias("offset"), "length")
    placed = placed.where("offset >= 0").select("*", F.coalesce(F.col("offset") + F.col("length"), F.lit(-1)).alias("successor")).checkpoint()

    def exits(group: pa.Table) -> pa.Table:
        group = group.sort_by("offset")
        left = chain_exits(group.column("offset").to_numpy(), group.column("successor").to_numpy())
        return pa.table({"file": group.column("file"), "offset": group.column("offset"), "exit": pa.array(left)})

    jumps = placed.groupBy("file", "split").applyInArrow(exits, "file string, offset long, exit long").checkpoint()
    entries = jumps.where("offset = 0").select("file", "offset").checkpoint()
    known, before_round = entries.count(), 0
    while known > before_round:
        next_ = entries.join(jumps, ["file", "offset"]).select("file", F.col("exit").alias("offset")).join(jumps.select("file", "offset"), ["file", "offset"], "left_semi")
        entries = entries.union(next_).distinct().checkpoint()
        known, before_round = entries.count(), known
        if known > before_round:
            onward = jumps.select("file", F.col("offset").alias("exit"), F.col("exit").alias("beyond"))
            jumps = jumps.join(onward, ["file", "exit"], "left").select("file", "offset", F.coalesce("beyond", "exit").alias("exit")).checkpoint()

    def mark(group: pa.Table) -> pa.Table:
        group = group.sort_by("offset")
        kept = on_chain(*(group.column(c).to_numpy(zero_copy_only=False) for c in ("offset", "successor", "entered")))
        return group.select(["file", "split", "at", "offset"]).append_column("is_record", pa.array(kept))

    marked = placed.join(entries.withColumn("entered", F.lit(True)), ["file", "offset"], "left").select(
        "file", "split", "at", "offset", "successor", F.coalesce("entered", F.lit(False)).alias("entered"))
    return marked.groupBy("file", "split").applyInArrow(mark, "file string, split long, at long, offset long, is_record boolean")


def _field(head: Column, name: str) -> Column:
    value = F.regexp_extract(head, rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _page(uri: Column) -> Column:
    return F.url_decode(F.regexp_extract(uri, rf"^<{RECORD_URI}(.*)>$", 1))


def _after(text: Column, start: Column) -> Column:
    """What follows ``start`` and a blank line."""
    return F.substr(text, F.length(start) + len(BLANK) + 1)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, url, record_type, refers_to, payload_digest, payload_bytes, payload`` of every record below ``path``.

    Digest and length are those of the full payload: measured for stored payloads, and as the record states
    them for a ``revisit``, whose own payload is null. Version lines inside payloads change nothing.
    """
    checkpoint_dir(spark)
    starts = record_starts(read_candidates(spark, path).checkpoint()).checkpoint()
    # A stretch that is no record belongs to the record before it. Few are, so the texts of all others stay where they are read.
    inner = starts.join(starts.where("not is_record").select("file").distinct(), "file", "left_semi")
    owner = F.last(F.when(F.col("is_record"), F.col("offset")), True).over(Window.partitionBy("file").orderBy("offset"))
    owned = inner.withColumn("owner", owner).where("owner is not null")
    torn = owned.where("not is_record").select("file", "owner").distinct()
    pieces = broadcast_if_small(owned.join(torn, ["file", "owner"]).select("file", "split", "at", "offset", "owner"))
    stretches = read_candidates(spark, path, with_text=True).where("split > 0 or at >= 0").join(pieces, ["file", "split", "at"], "left")
    whole = stretches.where("owner is null").select("value")
    parts = F.sort_array(F.collect_list(F.struct("offset", "value")))
    mended = stretches.where("owner is not null").groupBy("file", "owner").agg(F.array_join(parts["value"], VERSION).alias("value")).select("value")
    # A record is its header, a blank line, the HTTP header, a blank line, the payload and a last blank line.
    head, http = (F.substring_index(c, BLANK, 1) for c in ("value", "rest"))
    records = whole.union(mended).select(head.alias("head"), _after(F.col("value"), head).alias("rest"))
    records = records.select("head", http.alias("http"), _after(F.col("rest"), http).alias("tail"))
    stored = records.select("head", "http", _field(F.col("head"), "WARC-Type").alias("record_type"),
                            F.left("tail", F.length("tail") - len(BLANK)).alias("body"))
    is_revisit = F.col("record_type") == "revisit"
    return stored.select(
        _page(_field(F.col("head"), "WARC-Record-ID")).alias("record_id"), _field(F.col("head"), "WARC-Target-URI").alias("url"), "record_type",
        _page(_field(F.col("head"), "WARC-Refers-To")).alias("refers_to"),
        F.when(is_revisit, F.regexp_replace(_field(F.col("head"), "WARC-Payload-Digest"), "^sha1:", "")).otherwise(payload_digest(F.col("body"))).alias("payload_digest"),
        F.when(is_revisit, _field(F.col("http"), "Content-Length").cast("long")).otherwise(F.octet_length("body").cast("long")).alias("payload_bytes"),
        F.when(~is_revisit, F.col("body")).alias("payload"))


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive all pages in the shared scratch folder and return the records as read back from there."""
    spark = pages.sparkSession
    path = scratch_path(spark, "archives")
    write_archives(pages, path, id_col, url_col, html_col)
    return read_archives(spark, path)

"""Mix corpus sources by temperature.

Every source's share of tokens is raised to an exponent below one, which lifts small sources. The
exponent is found by bisection, many candidates at a time, so that no source is repeated more often
than allowed or so that the mixture reaches an entropy. The largest source is used once; the others
are repeated until the shares are met. Repeats come in whole passes over a source and one partial
pass, which ends inside a block of documents; every pass takes the blocks in an order of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from tessera.llm.packing import WordTokenizer, default_tokenizer
from tessera.operators.relational import broadcast_if_small
from tessera.session import checkpoint_dir

# Documents of a source are dealt to this many blocks by a hash.
BLOCK_BITS = 10
CANDIDATES = 32
ROUNDS = 4
UNIT = float(1 << 63)


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str) -> DataFrame:
    """``docs`` with ``tokens``, the number of a text's tokens and its end, in place of its text.

    Words would not do: a text without spaces is one word however long it is.
    """
    names = [c for c in docs.columns if c != text_col]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer.load(tokenizer)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            tokens = [len(words.encode(text or "")) // 4 + 1 for text in texts]
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, pa.array(tokens, pa.int64())], [*names, "tokens"])

    return docs.mapInArrow(count, StructType([*[docs.schema[c] for c in names], StructField("tokens", LongType())]))


def find_exponent(totals: DataFrame, measure: Callable[[Column, Row], Column], target: float) -> float:
    """The largest exponent from 0 to 1 whose ``measure`` reaches ``target``, or 0 if none does.

    ``totals`` has one row per source with its ``tokens``; a measure must not rise with the exponent.
    Each round tries evenly spaced candidates in one aggregate and goes on between two of them.
    """
    overall = totals.agg(F.sum("tokens").alias("all"), F.max("tokens").alias("most"), F.min("tokens").alias("least")).first()
    low, high = 0.0, 1.0
    if not overall["all"]:
        return high
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / CANDIDATES for i in range(CANDIDATES + 1)]
        reached = totals.agg(*[measure(F.lit(a), overall).alias(f"c{i}") for i, a in enumerate(tried)]).first()
        last = max((i for i, value in enumerate(reached) if value is not None and value >= target), default=0)
        low, high = tried[last], tried[min(last + 1, CANDIDATES)]
    return low


def repetition(exponent: Column, overall: Row) -> Column:
    """How often the smallest source is repeated while the largest is used once."""
    return F.max(F.pow(F.lit(overall["most"]) / F.col("tokens"), 1 - exponent))


def entropy(exponent: Column, overall: Row) -> Column:
    """The mixture's entropy in bits."""
    power = F.pow(F.col("tokens") / F.lit(overall["most"]), exponent)
    return F.log2(F.sum(power)) - F.sum(power * F.log2(power)) / F.sum(power)


def mixing_exponent(totals: DataFrame, most_repeats: float | None = None, least_entropy: float | None = None) -> float:
    """The exponent for a repetition limit or a target entropy; exactly one must be given."""
    if (most_repeats is None) == (least_entropy is None):
        raise ValueError("give either most_repeats or least_entropy")
    if least_entropy is not None:
        return find_exponent(totals, entropy, least_entropy)
    # The repetition falls to 1 as the exponent rises: the limit is met just above the last candidate beyond it.
    return min(1.0, find_exponent(totals, repetition, most_repeats) + CANDIDATES ** -ROUNDS)


def plan_repeats(rows: DataFrame, most_repeats: float | None = None, least_entropy: float | None = None) -> DataFrame:
    """``cut_source, passes, whole, end``: how often each source is used, and the last ticket of its partial pass.

    ``rows`` has ``source``, ``tokens`` and a random non-negative ``ticket`` per document, and is stored.
    """
    block = F.shiftright("ticket", 63 - BLOCK_BITS)
    blocks = rows.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("tokens")).checkpoint()
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    exponent = mixing_exponent(totals, most_repeats, least_entropy)
    most = totals.agg(F.max("tokens")).first()[0] or 1
    passes = F.pow(F.lit(most) / F.col("tokens"), F.lit(1.0 - exponent))
    quotas = totals.select("source", passes.alias("passes"), F.floor(passes).alias("whole"),
                           ((passes - F.floor(passes)) * F.col("tokens")).alias("budget"))
    # The block in which each source's partial pass ends, and the budget left for it.
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = blocks.withColumn("before", before).join(quotas, "source").where("before <= budget and budget < before + tokens").select(
        F.col("source").alias("last_source"), F.col("block").alias("last_block"), (F.col("budget") - F.col("before")).alias("left"))
    inside = rows.select("source", "tokens", "ticket", block.alias("block")).join(
        broadcast_if_small(last), (F.col("source") == F.col("last_source")) & (F.col("block") == F.col("last_block")))
    used = F.sum("tokens").over(Window.partitionBy("source").orderBy("ticket").rowsBetween(Window.unboundedPreceding, 0))
    ends = inside.withColumn("used", used).where("used <= left").groupBy("source").agg(F.max("ticket").alias("end"))
    return quotas.join(last, F.col("source") == F.col("last_source"), "left").join(ends, "source", "left").select(
        F.col("source").alias("cut_source"), "passes", "whole",
        F.coalesce("end", F.shiftleft(F.col("last_block").cast("long"), 63 - BLOCK_BITS) - 1, F.lit(-1)).alias("end"))


def repeat_rows(rows: DataFrame, repeats: DataFrame) -> DataFrame:
    """Every row of ``source, ticket, ...`` once per use, with its ``epoch`` and ``place``.

    Every row is used at least once. Sorted by ``place``, from 0 to 1, every stretch of the result has about the
    mixture's weights.
    """
    joined = rows.join(broadcast_if_small(repeats), F.col("source") == F.col("cut_source"))
    times = F.col("whole") + F.when(F.col("ticket") <= F.col("end"), 1).otherwise(0)
    repeated = joined.select(*rows.columns, "passes", F.explode(F.sequence(F.lit(0), (times - 1).cast("int"))).alias("epoch"))
    block = F.shiftright("ticket", 63 - BLOCK_BITS)
    order = F.shiftrightunsigned(F.xxhash64(block, "epoch", "source"), 1) / UNIT
    length = F.least(F.col("passes") - F.col("epoch"), F.lit(1.0))
    return repeated.select(*rows.columns, "epoch", ((F.col("epoch") + order * length) / F.col("passes")).alias("place"))


def _named(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> list[Column]:
    """``source`` and ``ticket`` of every document."""
    ticket = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 1)
    return [F.coalesce(source_col, F.lit("")).alias("source"), ticket.alias("ticket")]


def _counted(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int, tokenizer: str | None) -> DataFrame:
    """``id, source, ticket, tokens`` of every document, stored, so that texts are tokenised once."""
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), *_named(docs, id_col, text_col, source_col, seed), F.col(text_col).alias("text"))
    return count_tokens(rows, tokenizer or default_tokenizer(), "text").checkpoint()


def mixture_schedule(docs: DataFrame, most_repeats: float | None = None, least_entropy: float | None = None, seed: int = 1,
                     id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", tokenizer: str | None = None) -> DataFrame:
    """``id_col, source, tokens, epoch, place``: one row per use of a document in the mixture.

    Null sources count as the source ''; null and empty texts have one token, their end. Equal rows are drawn
    together. Other columns are ignored; an empty table gives an empty schedule.
    """
    rows = _counted(docs, id_col, text_col, source_col, seed, tokenizer)
    return repeat_rows(rows, plan_repeats(rows, most_repeats, least_entropy)).select(F.col("id").alias(id_col), "source", "tokens", "epoch", "place")


def mix_documents(docs: DataFrame, most_repeats: float | None = None, least_entropy: float | None = None, seed: int = 1,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", tokenizer: str | None = None) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as the mixture uses them.

    Null sources, ids and texts are treated as in ``mixture_schedule``; an empty table stays empty.
    """
    repeats = plan_repeats(_counted(docs, id_col, text_col, source_col, seed, tokenizer), most_repeats, least_entropy)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *_named(docs, id_col, text_col, source_col, seed))
    return repeat_rows(whole, repeats).select("row.*")

"""Product and code jobs over ``catalog_lines``: joins, lookups, code summaries and rankings.

Products and codes share one folder; a file whose base name contains ``relation_a`` holds
products and every other file holds codes. Codes compare as exact strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.aggregates import approx_quantiles
from tessera.operators.ranking import rank_within_groups
from tessera.operators.relational import broadcast_if_small, inner_join, lookup_join
from tessera.plans.tables import lines
from tessera.session import checkpoint_dir
from tessera.sources.records import Parsed, parse_catalog_lines, parse_codes, parse_products
from tessera.sources.sinks import TAB, write_text


def products(spark: SparkSession, tables_dir: str) -> Parsed:
    return parse_products(lines(spark, tables_dir, "catalog_lines"))


def codes(spark: SparkSession, tables_dir: str) -> Parsed:
    return parse_codes(lines(spark, tables_dir, "catalog_lines"))


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted product lines: ``path, id, price, code``."""
    return products(spark, tables_dir).accepted


def load_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted code lines: ``path, code, description``."""
    return codes(spark, tables_dir).accepted


def product_description_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join of product and code lines on the code; repeats on either side multiply."""
    p = products(spark, tables_dir).accepted.select("id", "price", "code")
    c = codes(spark, tables_dir).accepted.select("code", "description")
    # The code lines form a lookup table that does not grow with the products; broadcasting it
    # (after a size check) keeps a hot code from landing in one join task.
    return inner_join(p, broadcast_if_small(c), "code").select("id", "price", "code", "description")


def product_description_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product line with the greatest description of its code, or ``""``."""
    p = products(spark, tables_dir).accepted.select("id", "price", "code")
    c = codes(spark, tables_dir).accepted.select("code", "description")
    return lookup_join(p, c, "code", "description", "").select("id", "price", "code", "description")


def write_product_description_lookup(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Text lines ``id<TAB>price description``."""
    line = F.concat(F.col("id").cast("string"), F.lit(TAB), F.col("price").cast("string"), F.lit(" "),
                    F.col("description"))
    write_text(result, path, line, mode)


def write_product_description_join(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Text lines ``(CODE,(id : ID, price : PRICE, code : CODE,code : CODE, desc: DESCRIPTION))``."""
    line = F.format_string("(%s,(id : %d, price : %d, code : %s,code : %s, desc: %s))",
                           "code", "id", "price", "code", "code", "description")
    write_text(result, path, line, mode)


def code_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per code seen in product or code lines, from one scan and one aggregation.

    Product and code lines are parsed together and co-grouped by the exact code string:
    ``products`` (product lines), ``total_price``, ``code_lines`` and ``description`` (the
    greatest description, null without code lines). Each task reduces its rows per code first,
    so the hot code costs one partial row per task and no join is needed.
    """
    rows = parse_catalog_lines(lines(spark, tables_dir, "catalog_lines"))
    # Counts and sums first: they reduce by hashing, where a greatest string would sort all products.
    rows = rows.groupBy("code", "kind", "description").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"))
    return rows.groupBy("code").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "product", F.col("lines"))), F.lit(0)).alias("products"),
        F.sum("price").alias("total_price"),
        F.coalesce(F.sum(F.when(F.col("kind") == "code", F.col("lines"))), F.lit(0)).alias("code_lines"),
        F.max("description").alias("description"),
    )


def code_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product code: its greatest description (or ``""``), product lines and total price."""
    stats = code_stats(spark, tables_dir).where(F.col("products") > 0)
    return stats.select("code", F.coalesce("description", F.lit("")).alias("description"), "products",
                        F.col("total_price").cast("bigint"))


def unmatched_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes with no code line of exactly that string, and their product line counts."""
    stats = code_stats(spark, tables_dir)
    return stats.where((F.col("products") > 0) & (F.col("code_lines") == 0)).select("code", "products")


def products_ranked_within_code(spark: SparkSession, tables_dir: str, hot_group_rows: int | None = None) -> DataFrame:
    """Every product line with its position in its code by price descending, ties by id."""
    p = products(spark, tables_dir).accepted.select("code", "id", "price")
    kw = {} if hot_group_rows is None else {"hot_group_rows": hot_group_rows}
    return rank_within_groups(p, ["code"], [F.col("price").desc(), F.col("id").asc()], "position", **kw)


def write_products_ranked_within_code(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``code<TAB>position<TAB>id<TAB>price`` lines, each code's rows together in position order."""
    # A global sort: part files follow each other in code order and a hot code spans several files.
    ordered = result.orderBy("code", "position")
    line = F.concat_ws(TAB, F.col("code"), F.col("position").cast("string"), F.col("id").cast("string"),
                       F.col("price").cast("string"))
    ordered.select(line.alias("value")).write.mode(mode).text(path)


def product_price_quartiles_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact product line count and approximate price quartiles per product code.

    Each quartile is a price of the code whose rank is within 1/10,000 of the line count of the
    exact rank; the quantile summaries merge across tasks, so a hot code is summarised in parts.
    """
    p = products(spark, tables_dir).accepted
    out = approx_quantiles(p, ["code"], "price", {"q1": 0.25, "median": 0.5, "q3": 0.75}, count_name="products")
    return out.select("code", "products", *[F.col(c).cast("bigint") for c in ("q1", "median", "q3")])


def _shortened(code: Column) -> Column:
    """``code`` and every string that lacks one of its characters: two codes at most one change apart share one of them."""
    shorter = F.transform(F.sequence(F.lit(0), F.greatest(F.length(code) - 1, F.lit(0))),
                          lambda i: F.concat(F.substring(code, F.lit(1), i), F.substring(code, i + 2, F.length(code))))
    return F.array_distinct(F.array_append(shorter, code))


def product_code_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``code, suggestion, changes, products``: described codes that an undescribed product code was probably meant to be.

    Spaces around codes and the case of a-z do not matter. ``changes`` counts the characters to insert, delete or replace, at
    most one; of a code's suggestions, those with the fewest changes stay.
    """
    stats = code_stats(spark, tables_dir)
    plain = F.translate(F.trim("code"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    checkpoint_dir(spark)
    known = stats.select("code", "products", "code_lines", plain.alias("plain")).checkpoint()
    unmatched = known.where("code_lines = 0").select("code", "products", "plain", F.explode(_shortened(F.col("plain"))).alias("part"))
    described = known.where("code_lines > 0").select(F.col("code").alias("suggestion"), F.col("plain").alias("other"),
                                                     F.explode(_shortened(F.col("plain"))).alias("part"))
    changes = F.levenshtein("plain", "other")
    close = unmatched.join(described, "part").withColumn("changes", changes).where("changes <= 1")
    pairs = close.groupBy("code", "suggestion").agg(F.first("changes").alias("changes"), F.first("products").alias("products"))
    fewest = F.min("changes").over(Window.partitionBy("code"))
    return pairs.withColumn("fewest", fewest).where("changes = fewest").drop("fewest")

"""Allow or block URLs by rules on hosts and path prefixes.

A URL is expanded into the expressions that could match it: every suffix of its host joined with
every prefix of its path, at the lengths that rules have. Expressions meet the rules in an equi-join
on a short prefix of their digests; the full digests then confirm a match and the longest rule
decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hexadecimal digits of the digest that expressions and rules are joined on.
PREFIX_DIGITS = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` and for null."""
    rest = F.when(url.contains("://"), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _digested(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", F.sha2("expression", 256)).withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))


def match_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``url_col, rule, verdict`` of every distinct URL that a rule fits."""
    named = rules.select(F.concat("host", "path").alias("expression"), F.length("host").alias("host_length"), "verdict",
                         F.length("path").alias("path_length"), F.size(F.split("host", r"\.")).alias("labels"))
    depths = named.agg(F.sort_array(F.collect_set("path_length")), F.sort_array(F.collect_set("labels"))).first()
    if not depths[0]:
        return urls.select(url_col, F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")).limit(0)
    host, path = url_parts(F.col(url_col))
    parts = urls.select(url_col).where(F.col(url_col).isNotNull()).distinct().select(
        url_col, F.split(host, r"\.").alias("labels"), path.alias("path"))
    suffixes = F.transform(F.filter(F.lit(depths[1]), lambda n: n <= F.size("labels")),
                           lambda n: F.array_join(F.slice("labels", F.size("labels") - n + 1, n), "."))
    prefixes = F.transform(F.filter(F.lit(depths[0]), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    expanded = parts.select(url_col, F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes")).select(
        url_col, "suffix", F.explode("prefixes").alias("prefix")).select(url_col, F.concat("suffix", "prefix").alias("expression"))
    found = _digested(expanded).alias("u").join(_digested(named).alias("r"), "short").where("u.digest = r.digest")
    rank = F.struct(F.length("r.expression"), "r.host_length", F.col("r.verdict") == "block")
    best = found.groupBy(f"u.{url_col}").agg(F.max_by(F.struct("r.expression", "r.verdict"), rank).alias("best"))
    return best.select(url_col, F.col("best.expression").alias("rule"), F.col("best.verdict").alias("verdict"))


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """``id_col, host, path, rule, verdict`` of every page.

    ``rules`` has ``host, path, verdict`` (``allow`` or ``block``). A rule fits its host and all
    subdomains when the URL's path starts with the rule's. The longest rule wins; of equally long
    ones the longer host, then ``block``. Where none fits, and for null URLs and those without
    ``://``, the rule is null and the verdict ``default``. Every row gives one row, repeated and
    null ids included; other columns are ignored.
    """
    matched = match_urls(pages, rules, url_col).withColumnRenamed(url_col, "matched_url")
    host, path = url_parts(F.col(url_col))
    kept = pages.select(F.col(id_col), F.col(url_col).alias("own_url"), host.alias("own_host"), path.alias("own_path"))
    return kept.join(matched, F.col("own_url") == F.col("matched_url"), "left").select(
        id_col, F.col("own_host").alias("host"), F.col("own_path").alias("path"), "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"))

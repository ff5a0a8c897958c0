"""Loaders for the delimited line formats.

Every loader takes ``(path, line)`` rows and returns a :class:`Parsed` pair: the accepted rows as a
typed table, and the rejected rows with a reason, for a quarantine table. Nothing is trimmed,
deduplicated or reordered beyond what each format's rules say. With ``on_error="fail"`` the
accepted table raises at run time on the first rejected line instead.

All parsing is built-in column expressions over one split per line, so a loader is a single
narrow stage: no shuffle, and column pruning keeps the scan to ``path`` and ``line``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import mdy_date
from tessera.functions.text import base_name, java_split, java_trim, strict_double, strict_long, tokens

QUARANTINE_COLUMNS = ("path", "line", "reason")
ON_ERROR = ("quarantine", "fail")

# Largest unix second that is still a valid timestamp (9999-12-31 23:59:59 UTC).
_MAX_SECONDS = 253402300799


@dataclass(frozen=True)
class Parsed:
    """Accepted rows and the quarantine of rejected ones (``path, line, reason``).

    ``staged`` holds both, with ``path``, ``line``, the parsed fields and ``_reason``, which is null for accepted rows.
    """

    accepted: DataFrame
    rejected: DataFrame
    staged: DataFrame | None = None

    def write_quarantine(self, path: str, mode: str = "errorifexists") -> None:
        self.rejected.write.mode(mode).parquet(path)


def _finish(df: DataFrame, columns: list[str], reason: Column, on_error: str, what: str,
            scope: Column | None = None) -> Parsed:
    """Split parsed rows into accepted and rejected; rows outside ``scope`` belong to neither."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    # The parsed fields come out of a one-row generator. A filter on generated columns stays above
    # the generator, so each line is split once instead of once per reference in the filter.
    fields = [c for c in columns if c != "path"]
    in_scope = F.lit(True) if scope is None else scope
    parsed = F.struct(*[F.col(c) for c in fields], reason.alias("_reason"), in_scope.alias("_scope"))
    staged = df.select("path", "line", F.inline(F.array(parsed))).where(F.col("_scope")).drop("_scope")
    ok = F.col("_reason").isNull()
    if on_error == "fail":
        msg = F.concat(F.lit(f"malformed {what} line in "), F.col("path"), F.lit(": "), F.col("_reason"))
        accepted = staged.where(F.assert_true(ok, msg).isNull()).select(*columns)
    else:
        accepted = staged.where(ok).select(*columns)
    rejected = staged.where(~ok).select("path", "line", F.col("_reason").alias("reason"))
    return Parsed(accepted, rejected, staged)


def _fields(lines: DataFrame, splitter: Column) -> DataFrame:
    return lines.select("path", "line", splitter.alias("_f")).select("*", F.size("_f").alias("_n"))


def _get(i: int) -> Column:
    return F.get(F.col("_f"), i)


def parse_employees(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """``emp_id|dept_id|salary|emp_info`` with empty pieces discarded and blanks trimmed.

    Fewer than four pieces, or an emp_id or salary that is not a base-10 integer, rejects the line.
    Extra pieces are ignored.
    """
    f = _fields(lines, tokens(F.col("line"), "|"))
    f = f.select("*", *[java_trim(_get(i)).alias(f"_p{i}") for i in range(4)])
    emp_id, salary = strict_long(F.col("_p0")), strict_long(F.col("_p2"))
    f = f.select("*", emp_id.alias("emp_id"), F.col("_p1").alias("dept_id"), salary.alias("salary"),
                 F.col("_p3").alias("emp_info"))
    reason = (
        F.when(F.col("_n") < 4, F.lit("fewer than four fields"))
        .when(F.col("emp_id").isNull(), F.lit("emp_id is not an integer"))
        .when(F.col("salary").isNull(), F.lit("salary is not an integer"))
    )
    return _finish(f, ["path", "emp_id", "dept_id", "salary", "emp_info"], reason, on_error, "employee")


def is_product_file() -> Column:
    """Catalog rows whose file name contains ``relation_a`` hold products; the rest hold codes."""
    return base_name(F.col("path")).contains("relation_a")


def parse_products(catalog: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Product lines ``id|price|code`` from the catalog folder.

    At least three fields after dropping trailing empty ones; id and price are base-10 integers;
    the code is kept exactly as written.
    """
    f = _fields(catalog.where(is_product_file()), java_split(F.col("line"), "|"))
    f = f.select("*", strict_long(_get(0)).alias("id"), strict_long(_get(1)).alias("price"), _get(2).alias("code"))
    reason = (
        F.when(F.col("_n") < 3, F.lit("fewer than three fields"))
        .when(F.col("id").isNull(), F.lit("id is not an integer"))
        .when(F.col("price").isNull(), F.lit("price is not an integer"))
    )
    return _finish(f, ["path", "id", "price", "code"], reason, on_error, "product")


def parse_codes(catalog: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Code lines ``code|description`` from the non-product files of the catalog folder.

    Both fields are kept exactly as written, commas and spaces included.
    """
    f = _fields(catalog.where(~is_product_file()), java_split(F.col("line"), "|"))
    f = f.select("*", _get(0).alias("code"), _get(1).alias("description"))
    reason = F.when(F.col("_n") < 2, F.lit("fewer than two fields"))
    return _finish(f, ["path", "code", "description"], reason, on_error, "code")


def parse_movies(films: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Movie lines of the mixed film folder: exactly three ``::`` fields.

    ``genre_list`` is the genres field split on ``|`` with trailing empty pieces dropped, order
    and repeats kept. Three-field lines whose id is not an integer are rejected; lines with any
    other field count are not movies and are left out.
    """
    f = _fields(films, java_split(F.col("line"), "::"))
    f = f.select(
        "*",
        strict_long(_get(0)).alias("movie_id"),
        _get(1).alias("title"),
        _get(2).alias("genres"),
        java_split(_get(2), "|").alias("genre_list"),
    )
    reason = F.when(F.col("movie_id").isNull(), F.lit("movie_id is not an integer"))
    return _finish(f, ["path", "movie_id", "title", "genres", "genre_list"], reason, on_error, "movie",
                   scope=F.col("_n") == 3)


def parse_ratings(films: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Rating lines of the mixed film folder: exactly four ``::`` fields.

    ``user_id::movie_id::rating::unix_seconds``; the ids and seconds are base-10 integers and the
    rating a decimal number. A movie line whose title holds ``::`` also has four fields and is
    rejected here because its fields do not parse.
    """
    f = _fields(films, java_split(F.col("line"), "::"))
    secs = strict_long(_get(3))
    f = f.select(
        "*",
        strict_long(_get(0)).alias("user_id"),
        strict_long(_get(1)).alias("movie_id"),
        strict_double(_get(2)).alias("rating"),
        secs.alias("_secs"),
    )
    in_range = F.abs(F.col("_secs")) <= F.lit(_MAX_SECONDS)
    f = f.select("*", F.when(in_range, F.timestamp_seconds(F.col("_secs"))).alias("rated_at"))
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("user_id is not an integer"))
        .when(F.col("movie_id").isNull(), F.lit("movie_id is not an integer"))
        .when(F.col("rating").isNull(), F.lit("rating is not a number"))
        .when(F.col("rated_at").isNull(), F.lit("time is not unix seconds"))
    )
    return _finish(f, ["path", "user_id", "movie_id", "rating", "rated_at"], reason, on_error, "rating",
                   scope=F.col("_n") == 4)


def parse_trips(trips: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Daily fleet lines ``region,M/D/Y,vehicles,trips``: exactly four fields.

    The year is taken as written; impossible dates, header lines and non-integer counts reject
    the line. The region is kept exactly as written.
    """
    f = _fields(trips, java_split(F.col("line"), ","))
    f = f.select(
        "*",
        _get(0).alias("region"),
        mdy_date(_get(1)).alias("trip_date"),
        strict_long(_get(2)).alias("vehicles"),
        strict_long(_get(3)).alias("trips"),
    )
    reason = (
        F.when(F.col("_n") != 4, F.lit("not four fields"))
        .when(F.col("trip_date").isNull(), F.lit("not a valid M/D/Y date"))
        .when(F.col("vehicles").isNull(), F.lit("vehicles is not an integer"))
        .when(F.col("trips").isNull(), F.lit("trips is not an integer"))
    )
    return _finish(f, ["path", "region", "trip_date", "vehicles", "trips"], reason, on_error, "trip")


def parse_videos(videos: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Crawled video lines: seven or more ``|`` fields; category is field 3, rating field 6."""
    f = _fields(videos, java_split(F.col("line"), "|"))
    f = f.select("*", _get(0).alias("video_id"), _get(3).alias("category"), strict_double(_get(6)).alias("rating"))
    reason = (
        F.when(F.col("_n") < 7, F.lit("fewer than seven fields"))
        .when(F.col("rating").isNull(), F.lit("rating is not a number"))
    )
    return _finish(f, ["path", "video_id", "category", "rating"], reason, on_error, "video")


def matrix_of_file() -> Column:
    """``A`` for files named exactly ``matrix_a``, ``B`` for ``matrix_b``, else null."""
    name = base_name(F.col("path"))
    return F.when(name == "matrix_a", F.lit("A")).when(name == "matrix_b", F.lit("B"))


def parse_matrix_cells(cells: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Cell lines ``i j v`` split on runs of spaces and tabs; each token a base-10 integer."""
    f = _fields(cells, tokens(F.col("line"), " \t"))
    f = f.select(
        "*",
        matrix_of_file().alias("matrix"),
        strict_long(_get(0)).alias("i"),
        strict_long(_get(1)).alias("j"),
        strict_long(_get(2)).alias("v"),
    )
    reason = (
        F.when(F.col("_n") < 3, F.lit("fewer than three tokens"))
        .when(F.col("i").isNull() | F.col("j").isNull() | F.col("v").isNull(), F.lit("cell is not three integers"))
    )
    return _finish(f, ["path", "matrix", "i", "j", "v"], reason, on_error, "matrix")


def parse_points(points: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Points ``x y`` split on runs of spaces and tabs; extra tokens ignored.

    Lines with fewer than two tokens are dropped and lines whose x or y is not a finite number are
    rejected; both go to the quarantine with their reason.
    """
    f = _fields(points, tokens(F.col("line"), " \t"))
    f = f.select("*", strict_double(_get(0)).alias("x"), strict_double(_get(1)).alias("y"))

    def finite(c: str) -> Column:
        v = F.col(c)
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))

    reason = (
        F.when(F.col("_n") < 2, F.lit("fewer than two tokens"))
        .when(~(finite("x") & finite("y")), F.lit("not a finite point"))
    )
    return _finish(f, ["path", "x", "y"], reason, on_error, "point")


def classify_film_lines(films: DataFrame) -> DataFrame:
    """Every film line as ``path, line, kind`` with kind ``movie``, ``rating`` or ``rejected``.

    A movie has exactly three fields and an integer id; a rating exactly four fields that parse
    as a rating. Every other line is rejected. One split per line.
    """
    rows = parse_film_lines(films, keep_rejected=True)
    return rows.select("path", "line", F.coalesce(F.col("kind"), F.lit("rejected")).alias("kind"))


_PARSERS = {
    "string": lambda c: c,
    "bigint": strict_long,
    "long": strict_long,
    "double": strict_double,
}


def parse_delimited(lines: DataFrame, fields: list[tuple[str, str]], sep: str, tokenizer: str = "split",
                    min_fields: int | None = None, exact_fields: int | None = None, trim: bool = False,
                    on_error: str = "quarantine", keep_path: bool = True) -> Parsed:
    """Parse any delimited line format into typed columns, with a quarantine of rejected lines.

    * ``fields``: ``(name, type)`` in field order; types are ``string``, ``bigint`` or ``double``
      (``int`` and ``date`` use the dedicated loaders). Extra fields are ignored.
    * ``tokenizer``: ``"split"`` keeps leading and interior empty fields and drops trailing ones
      (``String.split``); ``"tokens"`` drops every empty piece and treats each character of ``sep``
      as a delimiter.
    * ``min_fields`` (default: the number of fields) or ``exact_fields`` sets the field-count rule.
    * ``trim`` removes characters up to U+0020 around every field before parsing.

    A line is rejected when its field count breaks the rule or a typed field does not parse.
    """
    if tokenizer not in ("split", "tokens"):
        raise ValueError("tokenizer must be 'split' or 'tokens'")
    unknown = [t for _, t in fields if t not in _PARSERS]
    if unknown:
        raise ValueError(f"unsupported field types: {unknown}")
    splitter = java_split(F.col("line"), sep) if tokenizer == "split" else tokens(F.col("line"), sep)
    f = _fields(lines, splitter)
    cols = []
    for i, (name, typ) in enumerate(fields):
        raw = java_trim(_get(i)) if trim else _get(i)
        cols.append(_PARSERS[typ](raw).alias(name))
    f = f.select("*", *cols)
    need = len(fields) if min_fields is None else min_fields
    count_ok = (F.col("_n") == exact_fields) if exact_fields is not None else (F.col("_n") >= need)
    reason = F.when(~count_ok, F.lit("wrong number of fields"))
    for name, typ in fields:
        if typ != "string":
            reason = reason.when(F.col(name).isNull(), F.lit(f"{name} is not a {typ}"))
    names = [n for n, _ in fields]
    return _finish(f, (["path"] if keep_path else []) + names, reason, on_error, "delimited")


def read_records(spark, path: str, fields: list[tuple[str, str]], sep: str, tokenizer: str = "split",
                 min_fields: int | None = None, exact_fields: int | None = None, trim: bool = False,
                 on_error: str = "quarantine") -> Parsed:
    """Read a folder of delimited text files into typed rows; see :func:`parse_delimited`."""
    from tessera.sources.lines import read_text_dir

    return parse_delimited(read_text_dir(spark, path), fields, sep, tokenizer, min_fields, exact_fields, trim,
                           on_error)


def parse_film_lines(films: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Accepted movie and rating lines of the mixed film folder from a single split per line.

    Returns ``path, line, kind, movie_id, title, genres, genre_list, user_id, rating, rated_at`` with
    ``kind`` ``movie`` or ``rating``; the fields of the other kind are null. The rules are those of
    :func:`parse_movies` and :func:`parse_ratings`. With ``keep_rejected`` every line is returned
    and rejected ones have a null ``kind``.
    """
    f = _fields(films, java_split(F.col("line"), "::"))
    secs = strict_long(_get(3))
    f = f.select(
        "*",
        strict_long(_get(0)).alias("_a"),
        strict_long(_get(1)).alias("_b"),
        strict_double(_get(2)).alias("_r"),
        F.when(F.abs(secs) <= F.lit(_MAX_SECONDS), F.timestamp_seconds(secs)).alias("_t"),
    )
    movie_ok = (F.col("_n") == 3) & F.col("_a").isNotNull()
    rating_ok = (F.col("_n") == 4) & F.col("_a").isNotNull() & F.col("_b").isNotNull() & F.col("_r").isNotNull() \
        & F.col("_t").isNotNull()
    is_movie = F.col("_n") == 3
    row = F.struct(
        F.when(movie_ok, F.lit("movie")).when(rating_ok, F.lit("rating")).alias("kind"),
        F.when(is_movie, F.col("_a")).otherwise(F.col("_b")).alias("movie_id"),
        F.when(movie_ok, _get(1)).alias("title"),
        F.when(movie_ok, _get(2)).alias("genres"),
        F.when(movie_ok, java_split(_get(2), "|")).alias("genre_list"),
        F.when(rating_ok, F.col("_a")).alias("user_id"),
        F.when(rating_ok, F.col("_r")).alias("rating"),
        F.when(rating_ok, F.col("_t")).alias("rated_at"),
    )
    staged = f.select("path", "line", F.inline(F.array(row)))
    return staged if keep_rejected else staged.where(F.col("kind").isNotNull())


def parse_catalog_lines(catalog: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Accepted product and code lines of the catalog folder from a single split per line.

    Returns ``path, line, kind, code, id, price, description`` with ``kind`` ``product`` or ``code``;
    the fields of the other kind are null. The rules are those of :func:`parse_products` and
    :func:`parse_codes`. With ``keep_rejected`` every line is returned and rejected ones have a
    null ``kind``.
    """
    f = _fields(catalog, java_split(F.col("line"), "|"))
    f = f.select("*", is_product_file().alias("_p"), strict_long(_get(0)).alias("_id"),
                 strict_long(_get(1)).alias("_price"))
    product_ok = F.col("_p") & (F.col("_n") >= 3) & F.col("_id").isNotNull() & F.col("_price").isNotNull()
    code_ok = ~F.col("_p") & (F.col("_n") >= 2)
    row = F.struct(
        F.when(product_ok, F.lit("product")).when(code_ok, F.lit("code")).alias("kind"),
        F.when(product_ok, _get(2)).when(code_ok, _get(0)).alias("code"),
        F.when(product_ok, F.col("_id")).alias("id"),
        F.when(product_ok, F.col("_price")).alias("price"),
        F.when(code_ok, _get(1)).alias("description"),
    )
    staged = f.select("path", "line", F.inline(F.array(row)))
    return staged if keep_rejected else staged.where(F.col("kind").isNotNull())

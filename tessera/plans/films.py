"""Movie and rating jobs over ``film_lines``.

Movies and ratings share one folder and are told apart by field count: three ``::`` fields is a
movie, four a rating. Ratings are always reduced per movie before they meet the movie table, so
the hot movie (a tenth of all rows) costs one row in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import round_half_up
from tessera.functions.text import base_name
from tessera.operators.aggregates import approx_distinct, tag_count
from tessera.operators.ranking import rank_within_groups, top_k, top_k_per_group
from tessera.operators.relational import broadcast_if_small, filter_contains
from tessera.operators.similarity import similar_items
from tessera.plans.tables import lines
from tessera.session import checkpoint_dir
from tessera.sources.lines import read_text_dir, split_by_arity
from tessera.sources.records import Parsed, parse_film_lines, parse_movies, parse_ratings
from tessera.sources.sinks import TAB, write_text

FANTASY = "Fantasy"
# Tasks, and so files at least, that share a month of stored ratings.
RATING_FILES_PER_MONTH = 16
# Pairs of similar movies that are sent to every task, at about 40 bytes each.
SIMILAR_AT_ONCE = 3_000_000


def movies(spark: SparkSession, tables_dir: str) -> Parsed:
    return parse_movies(lines(spark, tables_dir, "film_lines"))


def ratings(spark: SparkSession, tables_dir: str) -> Parsed:
    return parse_ratings(lines(spark, tables_dir, "film_lines"))


def load_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted movie lines: ``path, movie_id, title, genres, genre_list``."""
    return movies(spark, tables_dir).accepted


def load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rating lines: ``path, user_id, movie_id, rating, rated_at``."""
    return ratings(spark, tables_dir).accepted


def fantasy_movies(spark: SparkSession, tables_dir: str, needle: str = FANTASY) -> DataFrame:
    """Movie lines whose genres contain ``needle`` (case-sensitive substring)."""
    m = movies(spark, tables_dir).accepted
    return filter_contains(m, "genres", needle).select("movie_id", "title", "genres")


def movie_genre_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per movie line and listed genre, repeats kept."""
    m = movies(spark, tables_dir).accepted
    return m.select("movie_id", F.explode("genre_list").alias("genre"))


def genre_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed genres of all three-field lines, whatever their id, counted per genre."""
    three = split_by_arity(lines(spark, tables_dir, "film_lines"), "::", {"movies": 3})["movies"]
    return tag_count(three.select(F.get("_f", 2).alias("genres")), "genres", "|", "genre", "movies")


def write_genre_movie_counts(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Text lines ``genre<TAB>count``."""
    write_text(result, path, F.concat(F.col("genre"), F.lit(TAB), F.col("movies").cast("string")), mode)


def movie_stats(spark: SparkSession, tables_dir: str, needle: str = FANTASY) -> DataFrame:
    """One row per movie id seen in movie or rating lines, from one scan and one aggregation.

    Movie and rating lines are parsed together and co-grouped by ``movie_id`` with conditional
    aggregates, the way a reduce-side join meets both relations under one key, but with Spark's
    partial aggregation: each task reduces its rows per movie first, so the hot movie costs one
    partial row per task and there is no join. Columns: ``movie_id``, ``has_movie``, ``title``
    (greatest), ``fantasy`` (a movie line's genres contain ``needle``), ``fantasy_title``,
    ``genres`` (distinct pieces of all its genres fields), ``ratings``, ``rating_sum``.
    """
    rows = parse_film_lines(lines(spark, tables_dir, "film_lines"))
    movie = F.col("kind") == "movie"
    matches = movie & F.col("genres").contains(needle)
    # Counts and sums first: they reduce by hashing, where a greatest string would sort all ratings.
    rows = rows.groupBy("movie_id", "kind", "title", "genres", "genre_list").agg(
        F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum"))
    return rows.groupBy("movie_id").agg(
        F.max(movie).alias("has_movie"),
        F.max("title").alias("title"),
        F.max(matches).alias("fantasy"),
        F.max(F.when(matches, F.col("title"))).alias("fantasy_title"),
        F.array_distinct(F.flatten(F.collect_set("genre_list"))).alias("genres"),
        F.sum("rated").alias("ratings"),
        F.sum("rating_sum").alias("rating_sum"),
    )


def _mean(stats: DataFrame) -> F.Column:
    return F.when(F.col("ratings") > 0, F.col("rating_sum") / F.col("ratings")).otherwise(F.lit(0.0))


def movie_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie id with its greatest title, rating count and mean (0.0 when unrated)."""
    stats = movie_stats(spark, tables_dir).where(F.col("has_movie"))
    return stats.select("movie_id", "title", "ratings", _mean(stats).alias("mean_rating"))


def fantasy_movie_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Fantasy movie id with its greatest Fantasy title, rating count and mean (0.0 when unrated)."""
    stats = movie_stats(spark, tables_dir).where(F.col("fantasy"))
    return stats.select("movie_id", F.col("fantasy_title").alias("title"), "ratings", _mean(stats).alias("mean_rating"))


def top_fantasy_movies(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k Fantasy movies with the highest exact mean, reported rounded to one decimal."""
    means = fantasy_movie_means(spark, tables_dir)
    best = top_k(means, [F.col("mean_rating").desc(), F.col("movie_id").asc()], k)
    return best.select("rank", "movie_id", "title", round_half_up("mean_rating", 1).alias("mean_rating"))


def write_top_fantasy_movies(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``title<TAB>mean`` lines, lowest of the k first."""
    write_text(result, path, F.concat(F.col("title"), F.lit(TAB), F.col("mean_rating").cast("string")), mode,
               order=[F.col("rank").desc()], single_file=True)


def _movie_genres(m: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, genre)`` over all lines of each movie."""
    return m.select("movie_id", F.explode("genre_list").alias("genre")).distinct()


def genre_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: ratings of movies listing it (each once per distinct genre) and their mean."""
    stats = movie_stats(spark, tables_dir).where(F.col("has_movie") & (F.col("ratings") > 0))
    per = stats.select(F.explode("genres").alias("genre"), "ratings", "rating_sum")
    out = per.groupBy("genre").agg(F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("_sum"))
    return out.select("genre", F.col("ratings").cast("bigint"), (F.col("_sum") / F.col("ratings")).alias("mean_rating"))


def top_movies_per_genre(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k best-rated movies of every genre (mean descending, ties by movie id)."""
    stats = movie_stats(spark, tables_dir).where(F.col("has_movie"))
    per = stats.select(F.explode("genres").alias("genre"), "movie_id", "title", _mean(stats).alias("mean_rating"))
    ranked = top_k_per_group(per, ["genre"], [F.col("mean_rating").desc(), F.col("movie_id").asc()], k)
    return ranked.select("genre", "rank", "movie_id", "title", "mean_rating")


def user_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user over all accepted ratings: count, distinct movies, mean, first and last rating time."""
    r = ratings(spark, tables_dir).accepted
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"),
    )


def user_rating_sequence(spark: SparkSession, tables_dir: str, hot_group_rows: int | None = None) -> DataFrame:
    """Every rating with its position in its user's history (time, then movie id, then rating)."""
    r = ratings(spark, tables_dir).accepted.select("user_id", "movie_id", "rating", "rated_at")
    kw = {} if hot_group_rows is None else {"hot_group_rows": hot_group_rows}
    ranked = rank_within_groups(r, ["user_id"], ["rated_at", "movie_id", "rating"], "position", **kw)
    return ranked.select("user_id", "position", "movie_id", "rating", "rated_at")


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids rated but never listed as movies, with their rating counts."""
    stats = movie_stats(spark, tables_dir)
    return stats.where(~F.col("has_movie") & (F.col("ratings") > 0)).select("movie_id", "ratings")


_RATING_FILE = r"^ratings-([0-9]{4})-([0-9]{2})-"


def late_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly rating file: ratings, those from a month before the file's, and the earliest time."""
    r = ratings(spark, tables_dir).accepted
    name = base_name(F.col("path"))
    monthly = r.where(name.rlike(_RATING_FILE))
    file_month = F.try_make_timestamp_ntz(
        F.regexp_extract(name, _RATING_FILE, 1).cast("int"), F.regexp_extract(name, _RATING_FILE, 2).cast("int"),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / F.lit(86400)).cast("int"))
    late = F.trunc(utc_day, "month") < file_month
    return monthly.groupBy("path").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_if(late).alias("late"), F.min("rated_at").alias("earliest")
    )


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct raters of each rated movie (DataSketches HLL, about 0.8% error).

    The sketch of a movie with few raters stays a short list of hashes and is close to exact; the
    hot movie is sketched in parts by every task and the parts are merged.
    """
    r = ratings(spark, tables_dir).accepted
    return approx_distinct(r, ["movie_id"], "user_id", "raters", lg_k)


def user_genre_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most-rated genre: ``user_id, genre, ratings, mean_rating``.

    A rating counts once for each distinct genre of its movie (as in ``genre_mean_ratings``);
    ties go to the genre first in code-point order. Ratings of unknown movies are left out.
    The movie-genre table is one row per movie and genre, far smaller than the ratings; it is
    broadcast when a count proves it small, so the hot movie never skews the join.
    """
    genres = broadcast_if_small(_movie_genres(movies(spark, tables_dir).accepted))
    r = ratings(spark, tables_dir).accepted.select("user_id", "movie_id", "rating")
    per = r.join(genres, "movie_id").groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    best = top_k_per_group(per, ["user_id"], [F.col("ratings").desc(), F.col("genre").asc()], 1)
    return best.select("user_id", "genre", "ratings", "mean_rating")


def genre_monthly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings and mean rating per genre and UTC calendar month of the rating time.

    A rating counts once for each distinct genre of its movie; ratings of unknown movies are left
    out. Ratings are first reduced per movie and month, so the join with the movie genres carries
    one row per movie and month, and the genre table is broadcast when proven small.
    """
    r = ratings(spark, tables_dir).accepted
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / F.lit(86400)).cast("int"))
    per_movie = r.groupBy("movie_id", F.trunc(utc_day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))
    genres = broadcast_if_small(_movie_genres(movies(spark, tables_dir).accepted))
    out = per_movie.join(genres, "movie_id").groupBy("genre", "month").agg(
        F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("_sum"))
    return out.select("genre", "month", F.col("ratings").cast("bigint"),
                      (F.col("_sum") / F.col("ratings")).alias("mean_rating"))


def user_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, item_id, rating``: the last rating that each user gave each listed movie; at equal times the greatest."""
    listed = movies(spark, tables_dir).accepted.select("movie_id").distinct()
    r = ratings(spark, tables_dir).accepted.join(broadcast_if_small(listed), "movie_id", "left_semi")
    last = F.max(F.struct("rated_at", "rating")).getField("rating")
    return r.groupBy("user_id", F.col("movie_id").alias("item_id")).agg(last.alias("rating"))


def similar_movies(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every movie, the k movies that the same users rated most alike."""
    checkpoint_dir(spark)
    found = similar_items(user_movie_ratings(spark, tables_dir).checkpoint(), k)
    return found.select(F.col("item_id").alias("movie_id"), "rank", "similar_id", "similarity", "common_users")


def movie_recommendations(spark: SparkSession, tables_dir: str, k: int = 10, similar: int = 5) -> DataFrame:
    """For every user, the k movies not yet rated that are most similar to those rated highly.

    A movie scores the user's rating times the similarity, summed over all rated movies that list it as similar.
    The ratings are dealt to tasks by user once; each user's candidates, several per rating, are made and ranked there.
    """
    checkpoint_dir(spark)
    rated = user_movie_ratings(spark, tables_dir).checkpoint()
    alike = similar_items(rated, similar).groupBy("item_id").agg(F.collect_list(F.struct("similar_id", "similarity")).alias("alike")).checkpoint()
    if alike.count() * similar <= SIMILAR_AT_ONCE:
        listed = rated.repartition("user_id").join(F.broadcast(alike), "item_id", "left")
    else:
        listed = rated.join(alike, "item_id", "left").repartition("user_id")
    own = F.array(F.struct(F.col("item_id").alias("similar_id"), F.lit(None).cast("double").alias("similarity")))
    met = listed.select("user_id", "rating", F.explode(F.concat(own, F.coalesce("alike", F.array()))).alias("met"))
    scored = met.groupBy("user_id", F.col("met.similar_id").alias("item_id")).agg(
        F.round(F.sum(F.col("rating") * F.col("met.similarity")), 7).alias("score"), F.bool_or(F.col("met.similarity").isNull()).alias("seen"))
    best = top_k_per_group(scored.where("not seen").drop("seen"), ["user_id"], [F.desc("score"), F.asc("item_id")], k)
    titles = movies(spark, tables_dir).accepted.groupBy(F.col("movie_id").alias("item_id")).agg(F.max("title").alias("title"))
    return best.join(broadcast_if_small(titles), "item_id").select("user_id", "rank", F.col("item_id").alias("movie_id"), "title", "score")


def store_ratings_by_month(spark: SparkSession, folder: str, output: str, quarantine: str, mode: str = "errorifexists") -> None:
    """Load a folder of raw film files into a table of ratings, partitioned by the UTC month of rating.

    Every rating keeps the true path of its file below ``folder``. Lines with the four fields of a rating that do
    not parse go to ``quarantine`` with path and reason. Each month is dealt to tasks by user, so that a month
    with most of the ratings is written by many.
    """
    parsed = parse_ratings(read_text_dir(spark, folder))
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / F.lit(86400)).cast("int"))
    rows = parsed.accepted.select("user_id", "movie_id", "rating", "rated_at", "path", F.trunc(utc_day, "month").alias("month"))
    rows.repartition("month", F.pmod(F.xxhash64("user_id"), F.lit(RATING_FILES_PER_MONTH))).write.mode(mode).partitionBy("month").parquet(output)
    parsed.rejected.select("path", "line", "reason").write.mode(mode).parquet(quarantine)


def stored_ratings_per_file(spark: SparkSession, store: str) -> DataFrame:
    """``path, month, ratings`` of a stored ratings table; a filter on the month reads that partition alone."""
    stored = spark.read.schema("path string, month date").parquet(store)
    return stored.groupBy("path", "month").agg(F.count(F.lit(1)).alias("ratings"))

"""Text jobs end to end: parse, set rejected lines aside, compute, write the job's text lines.

``run_text_job(spark, name, tables_dir, output, quarantine)`` runs one of the jobs below. The
quarantine gets the rejected lines of the loaders the job reads; the output gets the job's text
lines in the job's line layout, and an existing output is never replaced unless
``mode="overwrite"`` is given.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import catalog, films, matrices, payroll, points, trips, videos, words
from tessera.sources.records import Parsed


@dataclass(frozen=True)
class TextJob:
    query: Callable[[SparkSession, str], DataFrame]
    write: Callable[..., None]
    loaders: tuple[Callable[[SparkSession, str], Parsed], ...] = ()


TEXT_JOBS: dict[str, TextJob] = {
    "salary_selection": TextJob(payroll.salary_selection, payroll.write_salary_selection, (payroll.employees,)),
    "top_paid_employees": TextJob(payroll.top_paid_employees, payroll.write_top_paid_employees, (payroll.employees,)),
    "product_description_join": TextJob(catalog.product_description_join, catalog.write_product_description_join,
                                        (catalog.products, catalog.codes)),
    "product_description_lookup": TextJob(catalog.product_description_lookup,
                                          catalog.write_product_description_lookup, (catalog.products, catalog.codes)),
    "products_ranked_within_code": TextJob(catalog.products_ranked_within_code,
                                           catalog.write_products_ranked_within_code, (catalog.products,)),
    "genre_movie_counts": TextJob(films.genre_movie_counts, films.write_genre_movie_counts),
    "top_fantasy_movies": TextJob(films.top_fantasy_movies, films.write_top_fantasy_movies,
                                  (films.movies, films.ratings)),
    "region_weekday_trips": TextJob(trips.region_weekday_trips, trips.write_region_weekday_trips, (trips.trips,)),
    "top_video_categories": TextJob(videos.top_video_categories, videos.write_top_video_categories,
                                    (videos.videos,)),
    "word_count": TextJob(words.word_count, words.write_word_count),
    "matrix_sum": TextJob(matrices.matrix_sum, matrices.write_matrix, (matrices.cells,)),
    "matrix_product": TextJob(matrices.matrix_product, matrices.write_matrix, (matrices.cells,)),
    "kmeans_round_history": TextJob(points.kmeans_round_history, points.write_kmeans_rounds, (points.points,)),
}


def run_text_job(spark: SparkSession, name: str, tables_dir: str, output: str, quarantine: str | None = None,
                 mode: str = "errorifexists") -> None:
    """Run job ``name``: quarantine to ``<quarantine>/<loader>``, text lines to ``output``."""
    if name not in TEXT_JOBS:
        raise KeyError(f"unknown job {name!r}; known: {sorted(TEXT_JOBS)}")
    job = TEXT_JOBS[name]
    if quarantine:
        for loader in job.loaders:
            loader(spark, tables_dir).write_quarantine(f"{quarantine.rstrip('/')}/{loader.__name__}", mode)
    job.write(job.query(spark, tables_dir), output, mode)

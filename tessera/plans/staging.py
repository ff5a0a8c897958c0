"""Parse every raw table once and store the typed rows and the quarantine as Parquet.

Later jobs can then read the stored tables instead of parsing text again; the bitmaps in
particular are stored as vectors, partitioned by role.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tessera.plans import catalog, digits, films, matrices, payroll, points, trips, videos


def store_loaded_tables(spark: SparkSession, tables_dir: str, output: str, mode: str = "errorifexists") -> list[str]:
    """Write ``<output>/<name>`` and ``<output>/<name>_rejected`` for every loader; returns the names."""
    out = output.rstrip("/")
    loaders = {
        "employees": payroll.employees(spark, tables_dir),
        "products": catalog.products(spark, tables_dir),
        "codes": catalog.codes(spark, tables_dir),
        "movies": films.movies(spark, tables_dir),
        "ratings": films.ratings(spark, tables_dir),
        "trips": trips.trips(spark, tables_dir),
        "videos": videos.videos(spark, tables_dir),
        "matrix_cells": matrices.cells(spark, tables_dir),
        "points": points.points(spark, tables_dir),
    }
    for name, parsed in loaders.items():
        parsed.accepted.write.mode(mode).parquet(f"{out}/{name}")
        parsed.write_quarantine(f"{out}/{name}_rejected", mode)
    digits.store_digit_bitmaps(spark, tables_dir, f"{out}/digit_bitmaps", f"{out}/digit_bitmaps_rejected", mode)
    return [*loaders, "digit_bitmaps"]

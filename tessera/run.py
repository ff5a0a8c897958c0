"""Run one named job from the command line and store its result as Parquet.

    python -m tessera.run QUERY TABLES_DIR OUTPUT [--text] [--quarantine DIR] [--mode overwrite] [--cores N]

QUERY is a function name in one of the ``tessera.plans`` modules (for example
``top_fantasy_movies`` or ``matrix_product``). With ``--text`` the result is written as the
job's text lines instead of Parquet, and ``--quarantine`` stores rejected lines. Without ``--cores`` the session comes from the
environment (``spark-submit`` settings); with it, a local session is started.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("payroll", "catalog", "films", "trips", "videos", "words", "matrices", "points", "digits", "validation")


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"tessera.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("query")
    ap.add_argument("tables_dir")
    ap.add_argument("output")
    ap.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    ap.add_argument("--cores", type=int)
    ap.add_argument("--text", action="store_true")
    ap.add_argument("--quarantine")
    args = ap.parse_args(argv)
    if args.cores:
        from tessera.session import local_session

        spark = local_session(args.cores)
    else:
        spark = SparkSession.builder.getOrCreate()
    if args.text:
        from tessera.plans.jobs import run_text_job

        run_text_job(spark, args.query, args.tables_dir, args.output, args.quarantine, args.mode)
    else:
        find_job(args.query)(spark, args.tables_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()

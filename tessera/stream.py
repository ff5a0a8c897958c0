"""Start one streaming job from the command line.

    python -m tessera.stream JOB SOURCE OUTPUT CHECKPOINT [--once] [--every "1 minute"] [--files N]

SOURCE is a folder where Parquet files of ``(path, line)`` rows arrive (``(path, content)`` for
``knn_predictions``, which also needs ``--train`` pointing at stored training vectors). With
``--once`` the job processes what has arrived and stops; otherwise it runs every ``--every``.
Restarting with the same CHECKPOINT resumes where the last run stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tessera.streaming import jobs
from tessera.streaming.sources import FILES, LINES, parquet_line_stream

STARTERS = {
    "region_weekday_trips": jobs.start_region_weekday_trips,
    "monthly_trips_with_watermark": jobs.start_monthly_trips_with_watermark,
    "word_count": jobs.start_word_count,
    "movie_mean_ratings": jobs.start_movie_mean_ratings,
    "line_validation": jobs.start_line_validation,
    "category_means": jobs.start_category_means,
    "top_video_categories": jobs.start_top_video_categories,
    "salary_selection": jobs.start_salary_selection,
    "incremental_matrix_sum": jobs.start_incremental_matrix_sum,
    "knn_predictions": jobs.start_knn_predictions,
}


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job", choices=sorted(STARTERS))
    ap.add_argument("source")
    ap.add_argument("output")
    ap.add_argument("checkpoint")
    ap.add_argument("--once", action="store_true")
    ap.add_argument("--every", default="1 minute")
    ap.add_argument("--files", type=int, default=None, help="files per micro-batch")
    ap.add_argument("--train", help="stored training vectors (id, label, features) for knn_predictions")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    schema = FILES if args.job == "knn_predictions" else LINES
    stream = parquet_line_stream(spark, args.source, args.files, schema)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    start = STARTERS[args.job]
    if args.job == "knn_predictions":
        if not args.train:
            raise SystemExit("knn_predictions needs --train")
        query = start(stream, spark.read.parquet(args.train), args.output, args.checkpoint, trigger=trigger)
    else:
        query = start(stream, args.output, args.checkpoint, trigger=trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()

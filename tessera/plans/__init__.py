"""The named jobs. Each query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
raw tables it needs from ``tables_dir`` (``<tables_dir>/<table>.parquet``) and returns its result
without collecting it. ``write_*`` functions write each job's text output.
"""

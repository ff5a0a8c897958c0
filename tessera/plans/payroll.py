"""Employee jobs over ``payroll_lines``: selection by salary, top earners, department statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import base_name
from tessera.operators.aggregates import approx_quantiles
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.operators.relational import broadcast_if_small, select_where
from tessera.plans.tables import lines
from tessera.sources.records import Parsed, parse_employees
from tessera.sources.sinks import TAB, write_text

SALARY_THRESHOLD = 3_500_000
RECORD = ["emp_id", "dept_id", "salary", "emp_info"]


def employees(spark: SparkSession, tables_dir: str, on_error: str = "quarantine") -> Parsed:
    return parse_employees(lines(spark, tables_dir, "payroll_lines"), on_error)


def load_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted employee lines, repeats kept: ``path, emp_id, dept_id, salary, emp_info``."""
    return employees(spark, tables_dir).accepted


def salary_selection(spark: SparkSession, tables_dir: str, threshold: int = SALARY_THRESHOLD) -> DataFrame:
    """``emp_id, salary`` of every accepted line with salary at least ``threshold`` (inclusive)."""
    acc = employees(spark, tables_dir).accepted
    return select_where(acc, ["emp_id", "salary"], F.col("salary") >= F.lit(threshold))


def write_salary_selection(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Text lines ``emp_id|salary`` followed by a tab."""
    write_text(result, path, F.concat(F.col("emp_id").cast("string"), F.lit("|"), F.col("salary").cast("string"),
                                      F.lit(TAB)), mode)


def distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted employee records with identical records counted once."""
    return employees(spark, tables_dir).accepted.select(*RECORD).distinct()


def top_paid_employees(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k best-paid distinct records: salary descending, then emp_id, emp_info, dept_id ascending."""
    recs = distinct_records(spark, tables_dir)
    order = [F.col("salary").desc(), F.col("emp_id").asc(), F.col("emp_info").asc(), F.col("dept_id").asc()]
    return top_k(recs, order, k).select("rank", *RECORD)


def write_top_paid_employees(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``emp_id|dept_id|salary|emp_info`` lines, lowest of the k first."""
    line = F.concat_ws("|", *[F.col(c).cast("string") for c in RECORD])
    write_text(result, path, line, mode, order=[F.col("rank").desc()], single_file=True)


def department_salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department over distinct records: count, min, max, mean and records at the threshold."""
    recs = distinct_records(spark, tables_dir)
    return recs.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg("salary").alias("mean_salary"),
        F.count_if(F.col("salary") >= F.lit(SALARY_THRESHOLD)).alias("at_threshold"),
    )


def department_top_earners(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k best-paid distinct records of every department."""
    recs = distinct_records(spark, tables_dir)
    order = [F.col("salary").desc(), F.col("emp_id").asc(), F.col("emp_info").asc()]
    ranked = top_k_per_group(recs, ["dept_id"], order, k)
    return ranked.select("dept_id", "rank", "emp_id", "salary", "emp_info")


def approx_median_salary_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact line count and approximate median salary per department (repeats counted)."""
    acc = employees(spark, tables_dir).accepted
    out = approx_quantiles(acc, ["dept_id"], "salary", {"median_salary": 0.5}, count_name="records")
    return out.select("dept_id", "records", F.col("median_salary").cast("bigint"))


def salary_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with a record in a corrections file: the corrected salary and the earlier ones.

    One row per emp_id that has an accepted line in a file whose base name ends in
    ``corrections.txt``: ``corrected_salary`` (the greatest salary in corrections files),
    ``previous_salaries`` (the distinct salaries of its other lines, ascending; empty when it has
    none) and ``changed`` (the corrected salary is not among them). Earlier salaries are gathered for
    corrected employees only.
    """
    acc = employees(spark, tables_dir).accepted
    correction = base_name(F.col("path")).endswith("corrections.txt")
    corrected = broadcast_if_small(acc.where(correction).groupBy("emp_id").agg(F.max("salary").alias("corrected_salary")))
    earlier = acc.where(~correction).join(corrected.select("emp_id"), "emp_id", "left_semi")
    earlier = earlier.groupBy("emp_id").agg(F.array_sort(F.collect_set("salary")).alias("previous_salaries"))
    per = corrected.join(earlier, "emp_id", "left").withColumn(
        "previous_salaries", F.coalesce("previous_salaries", F.array().cast("array<bigint>")))
    changed = ~F.array_contains("previous_salaries", F.col("corrected_salary"))
    return per.select("emp_id", "corrected_salary", "previous_salaries", changed.alias("changed"))

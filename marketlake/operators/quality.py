"""Data-quality checks on the staging and daily tables.

Each check is one aggregation (NULL counts are a single pass with one
counter per column), so a table is scanned once however many columns are
checked.  Checks return their findings as rows; ``raise_on_failures`` turns
a failing report into an error after every check has been reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

STAGING_NOT_NULL = ["coin_id", "date_time", "price"]
MART_UNIQUE = ["coin_id", "date_time"]
MART_NOT_NULL = ["coin_id", "date_time", "price", "moving_avg_price_7d"]

REPORT_SCHEMA = "model string, check_name string, column_names string, failures bigint, passed boolean"


class QualityCheckError(RuntimeError):
    """Raised when a check suite reports failures."""


def null_counts(table: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: ``column_name``, ``null_rows``, ``passed``."""
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], columns, "column_name", "null_rows")
    return stacked.select(
        "column_name", F.col("null_rows").cast("bigint").alias("null_rows"), (F.col("null_rows") == 0).alias("passed")
    )


def repeated_keys(table: DataFrame, columns: list[str]) -> DataFrame:
    """Key values that occur more than once (NULL counts as a value)."""
    return table.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def repeated_values(table: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of one column occurring in more than one row."""
    return repeated_keys(table.where(F.col(column).isNotNull()).select(F.col(column).alias("value")), ["value"])


def unaccepted_values(table: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """Distinct non-NULL values outside an allowed set, with their row counts."""
    bad = table.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL child values with no equal parent value, with their row counts.

    The child is reduced to its distinct values before the anti join, so a
    hot value costs one row in the join however many rows carry it.
    """
    counted = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return counted.join(parents, "value", "left_anti")


def _not_null_rows(model: str, table: DataFrame, columns: list[str]) -> DataFrame:
    return null_counts(table, columns).select(
        F.lit(model).alias("model"),
        F.lit("not_null").alias("check_name"),
        F.col("column_name").alias("column_names"),
        F.col("null_rows").alias("failures"),
        "passed",
    )


def _unique_combination_row(model: str, table: DataFrame, columns: list[str]) -> DataFrame:
    dupes = repeated_keys(table, columns).agg(F.count(F.lit(1)).alias("failures"))
    return dupes.select(
        F.lit(model).alias("model"),
        F.lit("unique_combination").alias("check_name"),
        F.lit(",".join(columns)).alias("column_names"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def check_suite(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """The eight declared checks: three on staging, five on the daily table."""
    return (
        _not_null_rows("staging", staging, STAGING_NOT_NULL)
        .unionByName(_unique_combination_row("mart", mart, MART_UNIQUE))
        .unionByName(_not_null_rows("mart", mart, MART_NOT_NULL))
    )


def null_metrics(columns: list[str]) -> list[Column]:
    """Metrics for ``DataFrame.observe``: the rows of each column that are NULL."""
    return [F.count_if(F.col(c).isNull()).alias(c) for c in columns]


REPEATED_KEYS = "repeated_keys"


def observe_mart(mart: DataFrame, observation: Observation) -> DataFrame:
    """Count the daily table's NULLs and repeated keys while it is written.

    A key's second row marks it as repeated.  The moving average has sorted the
    rows by coin and day already, so numbering them needs neither shuffle nor sort.
    """
    number = F.row_number().over(Window.partitionBy(*MART_UNIQUE).orderBy(*MART_UNIQUE))
    numbered = mart.withColumn("_number", number)
    return numbered.observe(observation, *null_metrics(MART_NOT_NULL), F.count_if(F.col("_number") == 2).alias(REPEATED_KEYS)).drop("_number")


def observed_report(spark: SparkSession, staging: dict[str, int], mart: dict[str, int]) -> DataFrame:
    """The report of ``check_suite`` from metrics observed during the writes."""
    found = [("staging", "not_null", c, staging[c]) for c in STAGING_NOT_NULL]
    found += [("mart", "unique_combination", ",".join(MART_UNIQUE), mart[REPEATED_KEYS])]
    found += [("mart", "not_null", c, mart[c]) for c in MART_NOT_NULL]
    return spark.createDataFrame([(*row, row[-1] == 0) for row in found], REPORT_SCHEMA)


def with_failed_checks(staging: DataFrame) -> DataFrame:
    """Staging rows that fail a declared check, with the names of the columns that must not be NULL."""
    failed = F.filter(F.array(*[F.when(F.col(c).isNull(), c) for c in STAGING_NOT_NULL]), lambda c: c.isNotNull())
    return staging.withColumn("failed_not_null", failed).where(F.size("failed_not_null") > 0)


def raise_on_failures(report: DataFrame) -> DataFrame:
    """Raise ``QualityCheckError`` listing every failed check; return the report otherwise.

    The report is a handful of rows, so reading it back to the driver is cheap.
    """
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['model']}.{r['check_name']}({r['column_names']})={r['failures']}" for r in failed)
        raise QualityCheckError(f"{len(failed)} check(s) failed: {names}")
    return report

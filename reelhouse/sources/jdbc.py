"""Publishing the reports to a relational serving database over JDBC.

Every selected report is converted to its serving types and stored in that
form, and only then is its serving table truncated and reloaded, by a single writer per table.  The row count read back must equal
the report's.  Failures are collected per report and raised together; an
unknown report name is rejected before anything is written.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.reports import REPORTS
from reelhouse.plans.serving import CREATE_TYPES, serving_conform
from reelhouse.session import fresh_dir


class ExportFailed(RuntimeError):
    """Raised when one or more reports could not be published."""


def select_reports(names: str | Iterable[str]) -> list[str]:
    """'all' or a list of report names, validated against the six reports."""
    if isinstance(names, str):
        names = list(REPORTS) if names == "all" else [names]
    chosen = list(dict.fromkeys(names))
    unknown = [n for n in chosen if n not in REPORTS]
    if unknown:
        raise ValueError(f"unknown reports {unknown}; expected 'all' or names from {list(REPORTS)}")
    return chosen


def jdbc_reload(df: DataFrame, url: str, table: str, properties: Mapping[str, str], create_types: str | None) -> None:
    """Truncate the serving table and load ``df`` into it with one writer."""
    writer = df.write.mode("overwrite").option("truncate", "true").option("numPartitions", 1)
    if create_types:
        writer = writer.option("createTableColumnTypes", create_types)
    writer.jdbc(url, table, properties=dict(properties))


def export_reports(
    spark: SparkSession,
    stored_reports: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    names: str | Iterable[str] = "all",
) -> DataFrame:
    """Publish reports; returns (report, rows_read_back) per exported report.

    ``stored_reports`` maps report names to the stored report tables (as
    written by the warehouse refresh); credentials come in ``properties``.
    """
    chosen = select_reports(names)
    missing = [n for n in chosen if n not in stored_reports]
    if missing:
        raise ValueError(f"reports not stored yet: {missing}")
    results, failures = [], {}
    for name in chosen:
        try:
            # A value that the serving table cannot hold fails here, before the table is touched.
            path = fresh_dir(spark, f"export-{name}")
            serving_conform(stored_reports[name], name).write.parquet(path)
            report = spark.read.parquet(path)
            expected = report.count()
            jdbc_reload(report, url, name, properties, CREATE_TYPES[name])
            read_back = spark.read.jdbc(url, name, properties=dict(properties)).count()
            if read_back != expected:
                raise ExportFailed(f"{name}: read back {read_back} rows, expected {expected}")
            results.append((name, read_back))
        except Exception as err:
            failures[name] = err
    if failures:
        raise ExportFailed("; ".join(f"{n}: {e}" for n, e in failures.items()))
    return spark.createDataFrame(results, "report string, rows_read_back bigint")

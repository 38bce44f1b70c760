"""The export stage: write each report as a CSV file compatible with spreadsheets and dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.marketplace import Source
from quitanda.operators.aggregates import union_by_name
from quitanda.plans.reports import build_reports
from quitanda.schemas import TableSchema
from quitanda.session import run_concurrently, new_temp_path
from quitanda.sources.csv import read_csv, read_header, write_single_csv_files


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each report to ``folder/NAME.csv`` and return DataFrames read back from those files.

    Existing reports are overwritten only after all the new ones are ready. Other files in the
    folder are left unchanged.
    """

    def read_report(name: str) -> DataFrame:
        schema = TableSchema(dict(reports[name].dtypes))
        return read_csv(
            spark, f"{folder}/{name}.csv", schema, missing_tokens=(), in_order=True
        )

    write_single_csv_files(spark, reports, folder)
    return run_concurrently(
        spark, {name: partial(read_report, name) for name in reports}
    )


def export_reports(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Export the thirteen reports and return each file's header, row count and BOM flag."""
    folder = folder or new_temp_path(spark, "reports")
    summaries = []
    for name, report_df in write_reports(
        spark, build_reports(spark, source), folder
    ).items():
        header = read_header(spark, f"{folder}/{name}.csv")
        summary = report_df.coalesce(1).agg(
            F.lit(name).alias("report"),
            F.lit(header.line).alias("header"),
            F.count("*").alias("row_count"),
            F.lit(header.has_mark).alias("has_bom"),
        )
        summaries.append(summary)
    return union_by_name(summaries)

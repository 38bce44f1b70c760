"""End-to-end batch job: read the eight CSV exports and write the thirteen reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quitanda.config import Rules
from quitanda.marketplace import Marketplace
from quitanda.plans.enrichment import enriched_tables
from quitanda.plans.export import write_reports
from quitanda.plans.ingestion import load_exports
from quitanda.plans.reports import build_reports
from quitanda.schemas import SCHEMAS
from quitanda.session import run_concurrently, get_shared_folder
from quitanda.sources.files import draft_folder
from quitanda.sources.parquet import store_tables


def run_job(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: Rules = Rules(),
    file_names: Mapping[str, str] | None = None,
    tables_folder: str | None = None,
) -> dict[str, DataFrame]:
    """Ingest, clean and enrich the data, then write the reports and return them by export name.

    If ``tables_folder`` is set, the cleaned and enriched orders, items, products and reviews, the
    delivered orders and the master table are also written there for analysts. Otherwise, only the
    data required by the reports is computed.

    Missing files, missing columns and unparseable numbers fail the job before it modifies the
    output. A rerun overwrites previous output, including that of an interrupted run. See
    ``load_exports`` for ``file_names``.
    """
    exports = load_exports(spark, input_folder, file_names)
    if tables_folder is None:
        exports = {
            name: table.select(SCHEMAS[name].required)
            for name, table in exports.items()
        }
    # Stage as Parquet so the CSVs are parsed once and each report benefits from column pruning.
    with draft_folder(spark, get_shared_folder(spark)) as staging_folder:
        market = Marketplace(
            store_tables(spark, exports, staging_folder, "ingestion"), rules
        )
        reports = build_reports(spark, market)
        jobs = {"reports": partial(write_reports, spark, reports, output_folder)}
        if tables_folder is not None:
            reviews = {"reviews": market.reviews}
            jobs["reviews"] = partial(
                store_tables, spark, reviews, tables_folder, "cleaning"
            )
            jobs["tables"] = partial(enriched_tables, spark, market, tables_folder)
        return run_concurrently(spark, jobs)["reports"]

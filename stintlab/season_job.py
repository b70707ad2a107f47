"""End-to-end job for one season, from ingesting the timing feed to publishing the dashboard."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stintlab.analysis import publishing
from stintlab.ingest.full_load import ingest_season
from stintlab.ingest.reload import reload_race
from stintlab.session import publish, run_concurrently
from stintlab.sources.warehouse import create_warehouse

log = logging.getLogger(__name__)


class SeasonRunResult(NamedTuple):
    """The load and reload reports, CSV exports and dashboard datasets of a season run."""

    loaded: DataFrame
    reloaded: DataFrame
    exports: dict[str, publishing.ExportResult]
    datasets: dict[str, DataFrame]


def season_to_dashboard(
    spark: SparkSession,
    feed_folder: str,
    warehouse_folder: str,
    output_folder: str,
    year: int,
    event_name: str,
    file_format: str = "parquet",
) -> SeasonRunResult:
    """Reset the warehouse, load ``year``, reload races matching ``event_name``, export and publish.

    A failed event does not stop the job; ``load_report`` in the output folder lists every event.
    """
    create_warehouse(spark, warehouse_folder)
    ingest_report = ingest_season(
        spark, feed_folder, warehouse_folder, year, file_format=file_format
    )
    load_report = publish(ingest_report, output_folder, "load_report")
    log.info(
        "events by status: %s", dict(load_report.groupBy("status").count().collect())
    )
    reload_report = reload_race(
        spark, feed_folder, warehouse_folder, year, event_name, file_format
    )
    outputs = run_concurrently(
        spark,
        lambda: publishing.export_csv(spark, warehouse_folder, output_folder, year),
        lambda: publishing.refresh_dashboard(spark, warehouse_folder, output_folder),
    )
    return SeasonRunResult(load_report, reload_report, *outputs)

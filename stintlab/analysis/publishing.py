"""Jobs that compute and publish reports and dashboard datasets.

Each job reads a single warehouse snapshot, writes its outputs concurrently, and overwrites them
on rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import files
from stintlab.analysis import dashboard, reports
from stintlab.functions.labels import REFRESH_TIME_FORMAT
from stintlab.operators.ordering import number_rows
from stintlab.session import publish, run_concurrently
from stintlab.sources.csv_export import read_csv_file, write_csv_file
from stintlab.sources.race_files import publish_by_race, read_race
from stintlab.sources.tables import Selection, TableReader, filter_by_ids

log = logging.getLogger(__name__)

EXPORT_FILE_NAME = "output_{name}.csv"

# Dashboard datasets that are read one race at a time. The race page needs only PAGE_DATASETS.
PAGE_DATASETS = ("race_stints", "race_laps")
RACE_DATASETS = (
    *PAGE_DATASETS,
    "stint_timeline",
    "lap_time_trace",
    "compound_usage",
    "cards",
)


class ExportResult(NamedTuple):
    """The path of an exported file, the records read back from it, and the row count."""

    path: str
    records: DataFrame
    row_count: int


def _publish_all(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    def publish_dataset(name: str) -> DataFrame:
        write = publish_by_race if name in RACE_DATASETS else publish
        return write(builders[name](), folder, name)

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *[partial(publish_dataset, name) for name in builders]
            ),
        )
    )


def run_strategy_reports(
    spark: SparkSession, warehouse_folder: str, output_folder: str, season: int
) -> dict[str, DataFrame]:
    """Publish the five strategy reports, each with its sort order in a ``list_order`` column."""
    tables = TableReader(spark, warehouse_folder)
    laps = tables.lap_times
    races = tables.races
    drivers = tables.drivers
    grid_vs_finish = reports.qualifying_vs_race(
        tables.qualifying_results, tables.race_results, drivers, tables.teams
    )
    stints, (gains, changes) = run_concurrently(
        spark,
        lambda: reports.shortest_stints(
            tables.of_season(season).stints, races, drivers
        ),
        lambda: reports.build_position_reports(laps, races, drivers),
    )
    compounds = reports.compound_performance(laps)
    report_specs = {
        "shortest_stints": (stints, reports.shortest_stints_order()),
        "undercut_effectiveness": (gains, reports.undercut_effectiveness_order()),
        "qualifying_vs_race": (grid_vs_finish, reports.qualifying_vs_race_order()),
        "compound_performance": (compounds, reports.compound_performance_order()),
        "position_changes": (changes, reports.position_changes_order()),
    }
    builders = {
        name: partial(number_rows, *spec, "list_order")
        for name, spec in report_specs.items()
    }
    return _publish_all(spark, builders, output_folder)


def export_csv(
    spark: SparkSession, warehouse_folder: str, output_folder: str, season: int
) -> dict[str, ExportResult]:
    """Export the ``tire_strategies`` and ``undercut_masters`` reports as one CSV file each."""
    tables = TableReader(spark, warehouse_folder)
    stints = tables.of_season(season).stints
    exports = {
        "tire_strategies": reports.tire_strategies(
            stints, tables.races, tables.drivers
        ),
        "undercut_masters": reports.undercut_masters(tables.lap_times, tables.drivers),
    }

    def export_report(name: str) -> ExportResult:
        path = files.join(output_folder, EXPORT_FILE_NAME.format(name=name))
        write_csv_file(exports[name], path)
        records = read_csv_file(spark, path, exports[name].schema)
        row_count = records.count()
        log.info("exported %s: %d rows", name, row_count)
        return ExportResult(path, records, row_count)

    return dict(
        zip(
            exports,
            run_concurrently(
                spark, *[partial(export_report, name) for name in exports]
            ),
        )
    )


def refresh_dashboard(
    spark: SparkSession, warehouse_folder: str, output_folder: str
) -> dict[str, DataFrame]:
    """Publish every dashboard dataset for all races.

    The stint datasets are derived from the published ``race_stints``, so laps are aggregated into
    stints at most once. ``last_refresh`` is written last and serves as the completion marker.
    """
    tables = TableReader(spark, warehouse_folder)
    laps = tables.lap_times
    races = tables.races
    drivers = tables.drivers

    def publish_lists_and_laps() -> dict[str, DataFrame]:
        builders = {
            "race_list": lambda: dashboard.race_list(races),
            "driver_list": lambda: dashboard.driver_list(drivers),
            "race_laps": lambda: dashboard.race_laps(laps, drivers),
            "lap_time_trace": lambda: dashboard.lap_time_trace(laps, drivers),
        }
        return _publish_all(spark, builders, output_folder)

    def publish_stints() -> dict[str, DataFrame]:
        race_stints = dashboard.race_stints(
            dashboard.join_driver_names(tables.stints, drivers)
        )
        published_stints = publish_by_race(race_stints, output_folder, "race_stints")
        builders = {
            "stint_timeline": lambda: dashboard.stint_timeline(published_stints),
            "compound_usage": lambda: dashboard.compound_usage(published_stints),
            "cards": lambda: dashboard.build_headline_cards(published_stints),
        }
        return {
            "race_stints": published_stints,
            **_publish_all(spark, builders, output_folder),
        }

    lap_datasets, stint_datasets = run_concurrently(
        spark, publish_lists_and_laps, publish_stints
    )
    refresh_time = F.date_format(F.localtimestamp(), REFRESH_TIME_FORMAT).alias(
        "minute"
    )
    last_refresh = spark.range(1, numPartitions=1).select(refresh_time)
    return {
        **lap_datasets,
        **stint_datasets,
        "last_refresh": publish(last_refresh, output_folder, "last_refresh"),
    }


def publish_race_pages(
    spark: SparkSession, warehouse_folder: str, output_folder: str
) -> dict[str, DataFrame]:
    """Publish only the race list and the two datasets that :func:`race_page` reads."""
    tables = TableReader(spark, warehouse_folder)
    stints = dashboard.join_driver_names(tables.stints, tables.drivers)
    builders = {
        "race_list": lambda: dashboard.race_list(tables.races),
        "race_stints": lambda: dashboard.race_stints(stints),
        "race_laps": lambda: dashboard.race_laps(tables.lap_times, tables.drivers),
    }
    return _publish_all(spark, builders, output_folder)


def race_page(
    spark: SparkSession,
    published_folder: str,
    race_id: int | None,
    driver_ids: Selection = (),
) -> DataFrame:
    """Read one race's stints and laps from a few published files, optionally filtered by driver."""
    stints, laps = (
        filter_by_ids(
            read_race(spark, published_folder, name, race_id), "driver_id", driver_ids
        ).withColumn("dataset", F.lit(name))
        for name in PAGE_DATASETS
    )
    common_cols = ("race_id", "dataset", "list_order", "driver_name", "tire_compound")
    return stints.selectExpr(
        *common_cols, "start_lap", "end_lap", "avg_lap_time AS seconds"
    ).union(
        laps.selectExpr(*common_cols, "lap_number", "lap_number", "double(lap_time)")
    )

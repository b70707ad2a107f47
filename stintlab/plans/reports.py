"""Queries that build, publish and export the strategy reports, plus ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlab.analysis import publishing, reports
from stintlab.operators.keyed import union_all
from stintlab.plans.defaults import SEASON
from stintlab.session import create_scratch_dir
from stintlab.sources.tables import TableReader

TEAM_STANDINGS = """
SELECT team_id, team_name, count(*) AS results, count_if(final_position = 1) AS wins,
       CAST(coalesce(sum(points), 0) AS decimal(18,2)) AS points
FROM race_results
JOIN races USING (race_id)
JOIN drivers USING (driver_id)
JOIN teams USING (team_id)
WHERE season_id = :season
GROUP BY team_id, team_name
"""

# Maps each published report to its subject, context and primary metric expressions.
_REPORT_DIGESTS = {
    "shortest_stints": ("driver_name", "race_name", "avg_stint_length"),
    "undercut_effectiveness": ("driver_name", "race_name", "avg_positions_gained"),
    "qualifying_vs_race": ("driver_name", "team_name", "avg_positions_gained"),
    "compound_performance": ("tire_compound", "NULL", "avg_lap_time"),
    "position_changes": ("driver_name", "race_name", "position_changes"),
}
_EXPORT_FIGURES = {
    "tire_strategies": "avg_stint_length",
    "undercut_masters": "avg_positions_gained",
}


def shortest_stints(
    spark: SparkSession, folder: str, season: int = SEASON, k: int | None = 10
) -> DataFrame:
    """Report a season's race, driver and compound groups with the shortest mean stint length."""
    tables = TableReader(spark, folder, season)
    return reports.shortest_stints(tables.stints, tables.races, tables.drivers, k)


def tire_strategies(
    spark: SparkSession, folder: str, season: int = SEASON, k: int | None = 20
) -> DataFrame:
    """Report ``shortest_stints`` for export, with a higher default limit and no stint count."""
    tables = TableReader(spark, folder, season)
    return reports.tire_strategies(tables.stints, tables.races, tables.drivers, k)


def undercut_effectiveness(
    spark: SparkSession, folder: str, k: int | None = 20
) -> DataFrame:
    """Report the top race and driver pairs by mean positions gained on laps with a gain."""
    tables = TableReader(spark, folder)
    return reports.undercut_effectiveness(
        tables.lap_times, tables.races, tables.drivers, k=k
    )


def undercut_masters(spark: SparkSession, folder: str, k: int | None = 10) -> DataFrame:
    """Report the top drivers across all races by mean positions gained on laps with a gain."""
    tables = TableReader(spark, folder)
    return reports.undercut_masters(tables.lap_times, tables.drivers, k=k)


def qualifying_vs_race(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each driver's mean grid position with their mean finishing position."""
    tables = TableReader(spark, folder)
    return reports.qualifying_vs_race(
        tables.qualifying_results, tables.race_results, tables.drivers, tables.teams
    )


def compound_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the compounds by lap count, mean lap time and consistency."""
    return reports.compound_performance(TableReader(spark, folder).lap_times)


def position_changes(spark: SparkSession, folder: str, k: int | None = 20) -> DataFrame:
    """Report the race and driver pairs whose position changed most often."""
    tables = TableReader(spark, folder)
    return reports.position_changes(tables.lap_times, tables.races, tables.drivers, k)


def stint_length_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize stint lengths by compound, with subtotals per circuit and season."""
    tables = TableReader(spark, folder)
    return reports.stint_length_summary(tables.stints, tables.races)


def sql_scan(spark: SparkSession, folder: str, season: int = SEASON) -> DataFrame:
    """Compute a season's team standings using parameterized ad hoc SQL."""
    return TableReader(spark, folder).sql(TEAM_STANDINGS, {"season": season})


def run_strategy_reports(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Publish the five strategy reports and return each published row's primary metric."""
    output_dir = create_scratch_dir(spark, "reports")
    published = publishing.run_strategy_reports(spark, folder, output_dir, season)
    summary_dfs = [
        published[name].selectExpr(
            f"'{name}' AS report",
            "int(list_order) AS list_order",
            f"{subject} AS subject",
            f"string({context}) AS context",
            f"double({metric}) AS value",
        )
        for name, (subject, context, metric) in _REPORT_DIGESTS.items()
    ]
    return union_all(summary_dfs)


def export_csv(spark: SparkSession, folder: str, season: int = SEASON) -> DataFrame:
    """Export two reports as CSV files and return the exported records."""
    exports = publishing.export_csv(
        spark, folder, create_scratch_dir(spark, "exports"), season
    )
    export_dfs = [
        export.records.selectExpr(
            "*",
            f"'{name}' AS report",
            f"{_EXPORT_FIGURES[name]} AS value",
            f"{export.row_count}L AS row_count",
        )
        for name, export in exports.items()
    ]
    return union_all(export_dfs).select(
        "report",
        "record_number",
        "race_name",
        "driver_name",
        "tire_compound",
        "value",
        "row_count",
    )

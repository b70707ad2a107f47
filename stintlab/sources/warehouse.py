"""The warehouse: eight Parquet tables and their quarantine tables in one folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import files, schemas
from stintlab.operators.keyed import union_all
from stintlab.schemas import EVENT_KEY, TableSpec
from stintlab.session import run_concurrently
from stintlab.sources.table import NULL_PARTITION, KeyScope, Table, open_for_writing
from stintlab.sources.tables import TableReader


class WarehouseWriter:
    """Write access to the tables in ``folder``. Use :class:`TableReader` to query them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.seasons = self.table(schemas.SEASONS)
        self.teams = self.table(schemas.TEAMS)
        self.drivers = self.table(schemas.DRIVERS)
        self.races = self.table(schemas.RACES)
        self.qualifying_results = self.table(schemas.QUALIFYING_RESULTS)
        self.race_results = self.table(schemas.RACE_RESULTS)
        self.lap_times = self.table(schemas.LAP_TIMES)
        self.stints = self.table(schemas.STINTS)
        self.outdated_stints = self.table(schemas.STALE_STINT_RACES)
        self._events: KeyScope | None = None

    def table(self, spec: TableSpec) -> Table:
        """Open any table in the warehouse folder for writing, such as a quarantine table."""
        return open_for_writing(self.spark, self.folder, spec)

    def begin_load(self, events: DataFrame) -> KeyScope:
        """Set and return the scope of the events being loaded, which limits quarantine reads."""
        self._events = Table(self.spark, self.folder, schemas.REJECTED_LAPS).scope(
            events, EVENT_KEY
        )
        return self._events

    def set_aside(self, quarantine_spec: TableSpec, rejected_df: DataFrame) -> None:
        """Append rejected feed rows to a quarantine table, skipping those already present."""
        self.table(quarantine_spec).append_new(rejected_df, self._events)

    def announce_laps(self, races: DataFrame | None = None) -> None:
        """Log a lap change for the given races, or all races, to notify downstream consumers."""
        if races is None:
            exprs = [
                "bigint(NULL) AS race_id",
                "int(NULL) AS season_id",
                "true AS everything",
            ]
            changes = self.spark.range(1, numPartitions=1).selectExpr(*exprs)
        else:
            changes = races.selectExpr(
                "race_id", "season_id", "false AS everything"
            ).distinct()
        changes.write.mode("append").parquet(
            files.join(self.folder, schemas.LAP_CHANGES.name)
        )

    def mark_stints_current(self, scope: KeyScope | None = None) -> None:
        """Clear the stale stint markers for the races in ``scope``, or for all races."""
        if self.outdated_stints.exists():
            self.outdated_stints.update(self.outdated_stints.no_rows(), scope)

    def used_race_ids(self) -> DataFrame:
        """Return the ``race_id`` of every race and of every orphaned fact row.

        Facts without a race are in the null season partition, so only that partition is scanned.
        """
        fact_tables = (
            self.qualifying_results,
            self.race_results,
            self.lap_times,
            self.stints,
        )
        orphans = [table.scan([f"season_id={NULL_PARTITION}"]) for table in fact_tables]
        return union_all([df.select("race_id") for df in [self.races.read(), *orphans]])

    def describe(self) -> DataFrame:
        """List each table's columns as found on disk, along with the table's ``row_count``.

        Columns that exist only for partitioning are excluded.
        """

        def describe_table(spec: TableSpec) -> DataFrame:
            table = self.table(spec)
            df = self.spark.read.parquet(table.path).drop(*table.layout_columns)
            return df.agg(F.count("*").alias("row_count")).select(
                F.lit(spec.name).alias("table_name"),
                F.explode(F.lit(df.columns)).alias("column_name"),
                "row_count",
            )

        tasks = [partial(describe_table, spec) for spec in schemas.WAREHOUSE_TABLES]
        return union_all(run_concurrently(self.spark, *tasks))

    def row_counts(
        self, specs: Sequence[TableSpec] = schemas.WAREHOUSE_TABLES
    ) -> DataFrame:
        """Count the stored rows by ``table_name`` and ``season_id`` (null without a season)."""

        def select_season(spec: TableSpec) -> DataFrame:
            df = self.table(spec).read()
            season = (
                "season_id"
                if "season_id" in df.columns
                else spec.season_column or "NULL"
            )
            return df.selectExpr(
                f"'{spec.name}' AS table_name", f"int({season}) AS season_id"
            )

        grouped = union_all([select_season(spec) for spec in specs]).groupBy(
            "table_name", "season_id"
        )
        return grouped.agg(F.count("*").alias("row_count"))


def create_warehouse(spark: SparkSession, folder: str) -> WarehouseWriter:
    """Drop the eight tables if they exist and recreate them empty with their declared schemas.

    Quarantine tables and unrelated files in the folder are left untouched.
    """
    warehouse = WarehouseWriter(spark, folder)
    run_concurrently(
        spark, *[warehouse.table(spec).recreate for spec in schemas.WAREHOUSE_TABLES]
    )
    warehouse.mark_stints_current()
    warehouse.announce_laps()
    return warehouse


def import_warehouse(
    spark: SparkSession,
    source_folder: str,
    folder: str,
    specs: Sequence[TableSpec] = schemas.WAREHOUSE_TABLES,
) -> WarehouseWriter:
    """Copy tables row for row into a warehouse, deriving seasons and stints as needed.

    Facts are partitioned by their race's season, so that later loads and reports access only the
    seasons they need. A rerun overwrites the tables.
    """
    if files.is_same_path(spark, source_folder, folder):
        raise ValueError(
            "a warehouse cannot be imported into the folder that it is read from"
        )
    source = TableReader(spark, source_folder)
    warehouse = WarehouseWriter(spark, folder)

    def copy_table(spec: TableSpec) -> None:
        df = source.read(spec)
        if spec in schemas.FACTS:
            df = with_season_id(df, source)
        warehouse.table(spec).overwrite(df)
        if spec == schemas.LAP_TIMES:
            warehouse.announce_laps()
        elif spec == schemas.STINTS:
            warehouse.mark_stints_current()

    run_concurrently(spark, *[partial(copy_table, spec) for spec in specs])
    return warehouse


def with_season_id(facts: DataFrame, source: TableReader) -> DataFrame:
    """Add the ``season_id`` partition column to facts; it is null if the race is unknown."""
    if not source.holds(schemas.RACES):
        return facts.withColumn("season_id", F.lit(None).cast("int"))
    return facts.join(source.races.select("race_id", "season_id"), "race_id", "left")

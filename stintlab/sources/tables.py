"""Read access to a folder of racing tables, optionally filtered by season, race or driver."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import files, schemas
from stintlab.operators.keyed import first_per_key, semi_join, anti_join, union_all
from stintlab.operators.laps import HAS_DRIVE_KEY, unique_laps
from stintlab.operators.stints import build_stints
from stintlab.schemas import TableSpec
from stintlab.sources.table import BLOCK_COLUMN, Table

# Ids to filter by: a list (empty means no filter) or a DataFrame that has the id column.
Selection = Sequence[Any] | DataFrame


def filter_by_ids(df: DataFrame, column: str, ids: Selection) -> DataFrame:
    """Return the rows whose ``column`` is in ``ids``."""
    if isinstance(ids, DataFrame):
        return semi_join(df, ids, [column])
    return df.filter(F.col(column).isin(*ids)) if ids else df


class TableReader:
    """Reads the tables in ``folder`` with their declared schemas.

    The folder is either a warehouse or contains one ``<table>.parquet`` per table, as in a database
    export. ``seasons`` and ``stints`` are derived if they are not stored, and stale stints are
    recomputed for races whose laps have changed. A table's files are listed on first use, so all
    queries from one instance see the same snapshot.

    ``season``, ``race_ids`` and ``driver_ids`` filter the fact tables before anything is computed
    from them. In a warehouse, the first two also prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        season: int | None = None,
        race_ids: Selection = (),
        driver_ids: Selection = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._season = season
        self._race_ids = race_ids
        self._driver_ids = driver_ids
        self._scans: dict[str, DataFrame] = {}

    def of_season(self, season: int) -> TableReader:
        """Return a reader over the same snapshot, filtered to one season."""
        reader = TableReader(
            self.spark, self.folder, season, self._race_ids, self._driver_ids
        )
        reader._scans = self._scans
        return reader

    def holds(self, spec: TableSpec) -> bool:
        """Return whether a table exists in the folder."""
        in_warehouse = Table(self.spark, self.folder, spec).exists()
        return in_warehouse or files.exists(self.spark, self._export_path(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table defined by ``spec``, deriving it if necessary."""
        if spec == schemas.SEASONS:
            return self.seasons
        if spec == schemas.STINTS:
            return self.stints
        return self.stored(spec)

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a SQL statement that can reference the eight warehouse tables.

        Parameters are written as ``:name`` and bound as values, never interpolated into the SQL.
        The tables remain registered as temporary views in the session.
        """
        for spec in schemas.WAREHOUSE_TABLES:
            if spec == schemas.STINTS and self.holds(schemas.LAP_TIMES):
                # Deduplicating by aggregation is lazy, so an unused view costs nothing.
                view = self._stints(
                    lambda laps: first_per_key(laps, schemas.LAP, "lap_id")
                )
            elif self.holds(spec) or (
                spec == schemas.SEASONS and self.holds(schemas.RACES)
            ):
                view = self.read(spec)
            else:
                continue
            view.createOrReplaceTempView(spec.name)
        return self.spark.sql(statement, args=dict(parameters or {}))

    @cached_property
    def seasons(self) -> DataFrame:
        """One row per year."""
        if self.holds(schemas.SEASONS):
            return self.stored(schemas.SEASONS)
        years = self.races.selectExpr("season_id", "season_id AS year").distinct()
        return years.selectExpr(
            "*", "string(NULL) AS champion_driver_id", "localtimestamp() AS created_at"
        )

    @cached_property
    def teams(self) -> DataFrame:
        """One row per team."""
        return self.stored(schemas.TEAMS)

    @cached_property
    def drivers(self) -> DataFrame:
        """One row per driver, with their current team."""
        return self.stored(schemas.DRIVERS)

    @cached_property
    def races(self) -> DataFrame:
        """One row per season and round number."""
        return self.stored(schemas.RACES)

    @cached_property
    def circuits(self) -> DataFrame:
        """Lookup table of track attributes."""
        return self.stored(schemas.CIRCUITS)

    @cached_property
    def driver_details(self) -> DataFrame:
        """Lookup table of biographical corrections."""
        return self.stored(schemas.DRIVER_DETAILS)

    @cached_property
    def qualifying_results(self) -> DataFrame:
        """Qualifying rows as stored, including duplicates."""
        return self.stored(schemas.QUALIFYING_RESULTS)

    @cached_property
    def race_results(self) -> DataFrame:
        """Result rows as stored, including duplicates."""
        return self.stored(schemas.RACE_RESULTS)

    @cached_property
    def lap_times(self) -> DataFrame:
        """Lap rows as stored, including duplicates."""
        return self.stored(schemas.LAP_TIMES)

    @cached_property
    def stints(self) -> DataFrame:
        """One row per run of a driver's laps on one compound."""
        return self._stints(unique_laps)

    def _stints(self, deduplicate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        def derive_stints(laps: DataFrame) -> DataFrame:
            return build_stints(deduplicate(laps.filter(HAS_DRIVE_KEY))).drop(
                "started_by"
            )

        if not self.holds(schemas.STINTS):
            return derive_stints(self.lap_times)
        existing = self.stored(schemas.STINTS)
        stale_races = Table(self.spark, self.folder, schemas.STALE_STINT_RACES)
        if not stale_races.exists():
            return existing
        stale_scope = stale_races.scope(self._of_races(stale_races.scan()), ["race_id"])
        if not stale_scope.partitions:
            return existing
        laps = Table(self.spark, self.folder, schemas.LAP_TIMES).read(stale_scope)
        recomputed = derive_stints(filter_by_ids(laps, "driver_id", self._driver_ids))
        return union_all(
            [anti_join(existing, stale_scope.keys, ["race_id"]), recomputed]
        )

    def _export_path(self, spec: TableSpec) -> str:
        return files.join(self.folder, f"{spec.name}.parquet")

    def _scan(self, spec: TableSpec) -> DataFrame:
        """Scan a table. In a warehouse a missing table reads as empty; elsewhere it must exist."""
        table, races = (
            Table(self.spark, self.folder, s) for s in (spec, schemas.RACES)
        )
        if table.exists() or (races.exists() and not self.holds(spec)):
            can_prune = spec in schemas.FACTS and isinstance(self._race_ids, Sequence)
            if can_prune and self._race_ids:
                return table.scan(table.partitions_of(self._race_ids))
            return table.scan()
        return self.spark.read.schema(spec.schema).parquet(self._export_path(spec))

    def stored(self, spec: TableSpec) -> DataFrame:
        """Read a table's stored rows without deriving any; fact tables are still filtered."""
        if spec.name not in self._scans:
            self._scans.setdefault(spec.name, self._scan(spec))
        df = self._scans[spec.name]
        if spec in schemas.FACTS:
            df = filter_by_ids(self._of_races(df), "driver_id", self._driver_ids)
        return df.selectExpr(*spec.schema.names)

    def _of_races(self, facts: DataFrame) -> DataFrame:
        if self._season is not None:
            in_season = F.col("season_id") == self._season
            if BLOCK_COLUMN in facts.columns:
                facts = facts.filter(in_season)
            else:
                facts = semi_join(facts, self.races.filter(in_season), ["race_id"])
        return filter_by_ids(facts, "race_id", self._race_ids)

"""Streaming jobs over stored lap times.

The wear line and load monitor jobs each take a stream with the columns of ``lap_times``, maintain a
table in ``folder``, and return the running query. :func:`start_warehouse_sync` maintains the same
tables from a warehouse that load jobs write to.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from stintlab import files
from stintlab.analysis.wear import RACE_COMPOUND_KEY, fit_lines
from stintlab.functions.timing import DEFAULT_FUEL, FuelModel
from stintlab.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    LAP_CHANGES,
    LAP_TIMES,
    SECONDS,
    STRING,
    TIMESTAMP,
    TableSpec,
    columns,
)
from stintlab.session import cached, run_concurrently
from stintlab.sources.table import KeyScope, Table, open_for_writing
from stintlab.streaming.refresh import (
    AffectedKeys,
    read_file_stream,
    start_foreach_batch,
    start_incremental_refresh,
)

BURST_GAP_MINUTES = 30


def _build_race_table_spec(
    name: str, key: tuple[str, ...], **column_types: DataType
) -> TableSpec:
    schema = columns(race_id=BIGINT, **column_types)
    return TableSpec(name, schema, key, block_column="race_id").live()


LIVE_WEAR_LINES = _build_race_table_spec(
    "live_wear_lines",
    RACE_COMPOUND_KEY,
    tire_compound=STRING,
    n=BIGINT,
    max_tire_life=INT,
    c0=DOUBLE,
    c1=DOUBLE,
    revision=BIGINT,
)
_WEAR_LAPS = _build_race_table_spec(
    "wear_laps",
    RACE_COMPOUND_KEY,
    tire_compound=STRING,
    lap_number=INT,
    lap_time=SECONDS,
    tire_life=INT,
)
LOAD_BURSTS = _build_race_table_spec(
    "load_bursts",
    ("race_id", "first_at"),
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    row_count=BIGINT,
    untimed=BIGINT,
)


def start_wear_line_refresh(
    lap_times: DataFrame,
    folder: str,
    fuel_model: FuelModel = DEFAULT_FUEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the wear line per race and compound in ``live_wear_lines``.

    Each micro-batch refits the affected lines and writes them with a higher ``revision``. Running
    sums are not enough: a late-arriving faster lap can exclude earlier laps as too slow.
    """
    table = open_for_writing(lap_times.sparkSession, folder, LIVE_WEAR_LINES)
    laps = lap_times.select(*_WEAR_LAPS.schema.names).dropna()

    def refresh(affected: AffectedKeys) -> None:
        wear_lines = affected.summed_up(lambda df: fit_lines(df, fuel_model))
        table.update(affected.revised(wear_lines), affected.scope)

    return start_incremental_refresh(
        laps,
        folder,
        LIVE_WEAR_LINES.name,
        _WEAR_LAPS,
        RACE_COMPOUND_KEY,
        refresh,
        interval=interval,
    )


def _merge_spans(spans: DataFrame, group_col: str | Column) -> DataFrame:
    merged = spans.groupBy("race_id", group_col).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("row_count").alias("row_count"),
        F.sum("untimed").alias("untimed"),
    )
    return merged.select(*LOAD_BURSTS.schema.names)


def aggregate_load_spans(
    lap_times: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Aggregate laps by race and ``gap_minutes`` tumbling window, which cannot contain two bursts."""
    lap_spans = lap_times.filter(
        "race_id IS NOT NULL AND created_at IS NOT NULL"
    ).selectExpr(
        "race_id",
        "created_at AS first_at",
        "created_at AS last_at",
        "1 AS row_count",
        "int(lap_time IS NULL) AS untimed",
    )
    return _merge_spans(lap_spans, F.window("first_at", f"{gap_minutes} minutes"))


def load_bursts(spans: DataFrame, gap_minutes: int = BURST_GAP_MINUTES) -> DataFrame:
    """Sessionize each race's spans, which may overlap; a gap over ``gap_minutes`` starts a new burst."""
    race_window = Window.partitionBy("race_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        race_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.col("first_at") > previous_end + F.expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    sessionized = spans.withColumn("after_pause", is_new_burst).withColumn(
        "burst", F.count_if("after_pause").over(race_window)
    )
    return _merge_spans(sessionized, "burst")


def start_load_monitor(
    lap_times: DataFrame,
    folder: str,
    gap_minutes: int = BURST_GAP_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains each race's bursts of load activity in ``load_bursts``.

    A race that was loaded once has one burst; reloads and late-arriving rows add further bursts.
    """
    table = open_for_writing(lap_times.sparkSession, folder, LOAD_BURSTS)

    def refresh(affected: AffectedKeys) -> None:
        table.update(load_bursts(affected.rows, gap_minutes), affected.scope)

    return start_incremental_refresh(
        lap_times.select("race_id", "lap_time", "created_at"),
        folder,
        LOAD_BURSTS.name,
        LOAD_BURSTS,
        ["race_id"],
        refresh,
        digest=lambda batch: aggregate_load_spans(batch, gap_minutes),
        interval=interval,
    )


def start_warehouse_sync(
    spark: SparkSession,
    warehouse_folder: str,
    folder: str,
    outputs: Sequence[TableSpec] = (LIVE_WEAR_LINES, LOAD_BURSTS),
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``live_wear_lines``, ``load_bursts`` or both in sync with a warehouse's laps.

    The lap files cannot be read as a stream, since a reload updates and deletes rows. The query
    instead reads the change log of races that every writer appends to. Each micro-batch recomputes
    those races from the current laps, so replaying it is idempotent.
    """
    laps_table = Table(spark, warehouse_folder, LAP_TIMES)
    transforms = {
        LIVE_WEAR_LINES.name: fit_lines,
        LOAD_BURSTS.name: lambda df: load_bursts(aggregate_load_spans(df)),
    }
    tables = [open_for_writing(spark, folder, spec) for spec in outputs]

    def refresh_table(
        table: Table, laps: DataFrame, scope: KeyScope | None, batch_id: int
    ) -> None:
        table.update(
            transforms[table.spec.name](laps).withColumn("revision", F.lit(batch_id)),
            scope,
        )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            if changes.filter("everything").isEmpty():
                laps = laps_table.read(laps_table.scope(changes, ["race_id"]))
                tables[0].fit_blocks(changes)
                scope = tables[0].scope(changes, ["race_id"])
            else:
                laps, scope = laps_table.read(), None
                tables[0].fit_blocks(laps)
            run_concurrently(
                spark,
                *[partial(refresh_table, t, laps, scope, batch_id) for t in tables],
            )

    changes = read_file_stream(
        spark, files.join(warehouse_folder, LAP_CHANGES.name), LAP_CHANGES
    )
    query_name = "_".join(["following", *[spec.name for spec in outputs]])
    return start_foreach_batch(changes, folder, query_name, process_batch, interval)

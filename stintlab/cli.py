"""Command-line interface with one subcommand per job. See ``python -m stintlab --help``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stintlab import files, schemas, season_job
from stintlab.analysis import publishing
from stintlab.ingest import audits, full_load, preflight, reload, steps, upkeep
from stintlab.plans.catalog import named_queries
from stintlab.session import build_session
from stintlab.sources.feed import CONVENTIONAL, read_feed
from stintlab.sources.landing import FORMATS
from stintlab.sources.tables import TableReader
from stintlab.sources.warehouse import (
    WarehouseWriter,
    create_warehouse,
    import_warehouse,
)
from stintlab.streaming import feed_jobs, warehouse_jobs
from stintlab.streaming.refresh import read_file_stream

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame | None]

STREAMS = ("laps", "stints", "board", "results", "advice", "wear", "monitor")
_STREAM_OUTPUT_TABLES = {
    "wear": warehouse_jobs.LIVE_WEAR_LINES,
    "monitor": warehouse_jobs.LOAD_BURSTS,
}


def _parse_parameter(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "feed": {"help": "folder with the raw_* row sets"},
    "source": {"help": "folder with one <table>.parquet per table"},
    "warehouse": {"help": "warehouse folder"},
    "output": {"help": "folder for the job's tables or files"},
    "year": {"type": int, "help": "season"},
    "event": {"help": "full name or place of the event, in any case"},
    "race": {"type": int, "help": "race id"},
    "--drivers": {
        "nargs": "+",
        "default": [],
        "metavar": "ID",
        "help": "drivers to show",
    },
    "statement": {"help": "SQL over the eight tables, with :name parameters"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "listed below",
    },
    "job": {"choices": STREAMS},
    "--formats": {"nargs": "+", "metavar": "FORMAT", "help": "event formats to load"},
    "--file-format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "format of the feed",
    },
    "--with-stints": {
        "action": "store_true",
        "help": "derive the reloaded races' stints",
    },
    "--set": {
        "type": _parse_parameter,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    },
    "--interval": {
        "help": "keep running, and look for files this often, e.g. '10 seconds'"
    },
}
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_register_command("create-warehouse", "warehouse")
def _create_warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Drop the eight warehouse tables and recreate them empty."""
    return create_warehouse(spark, args.warehouse).describe()


@_register_command("import-warehouse", "source", "warehouse")
def _import_warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import exported tables, including the circuits lookup if present."""
    lookups = (
        [schemas.CIRCUITS]
        if TableReader(spark, args.source).holds(schemas.CIRCUITS)
        else []
    )
    specs = [*schemas.WAREHOUSE_TABLES, *lookups]
    return import_warehouse(spark, args.source, args.warehouse, specs).row_counts()


@_register_command("check-feed", "feed", "warehouse", "output", "--file-format")
def _check_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Dry-run a feed load: write the rejected rows and report the expected row counts."""
    return preflight.check_feed(
        spark, args.feed, args.warehouse, args.output, args.file_format
    )


@_register_command(
    "ingest-season", "feed", "warehouse", "year", "--formats", "--file-format"
)
def _ingest_season(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a season's events (conventional format only by default)."""
    formats = args.formats or [CONVENTIONAL]
    return full_load.ingest_season(
        spark, args.feed, args.warehouse, args.year, formats, args.file_format
    )


@_register_command("ingest-race", "feed", "warehouse", "year", "event", "--file-format")
def _ingest_race(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the events matching a name or location."""
    return full_load.ingest_race(
        spark, args.feed, args.warehouse, args.year, args.event, args.file_format
    )


@_register_command(
    "reload-race",
    "feed",
    "warehouse",
    "year",
    "event",
    "--file-format",
    "--with-stints",
)
def _reload_race(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the rows of the events matching a name or location."""
    return reload.reload_race(
        spark,
        args.feed,
        args.warehouse,
        args.year,
        args.event,
        args.file_format,
        args.with_stints,
    )


@_register_command("backfill", "feed", "warehouse", "--formats", "--file-format")
def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the events of every season, excluding testing events by default."""
    return full_load.ingest_backfill(
        spark, args.feed, args.warehouse, args.formats, args.file_format
    )


@_register_command("append-qualifying", "source", "warehouse")
def _append_qualifying(spark: SparkSession, args: Arguments) -> None:
    """Append the new, valid rows from qualifying_results.parquet."""
    qualifying_results = TableReader(spark, args.source).qualifying_results
    steps.append_qualifying(WarehouseWriter(spark, args.warehouse), qualifying_results)


@_register_command("remove-reloaded-laps", "warehouse")
def _remove_reloaded_laps(spark: SparkSession, args: Arguments) -> None:
    """Quarantine duplicate laps left by repeated loads."""
    upkeep.remove_reloaded_laps(WarehouseWriter(spark, args.warehouse))


@_register_command("audit-stints", "warehouse")
def _audit_stints(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the stored stints against their laps, and the races against their seasons."""
    return audits.audit_stints_races(TableReader(spark, args.warehouse))


@_register_command("compact", "warehouse", "year")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a season's small files in the fact tables."""
    upkeep.compact_facts(WarehouseWriter(spark, args.warehouse), args.year)


@_register_command("rebuild-stints", "warehouse")
def _rebuild_stints(spark: SparkSession, args: Arguments) -> None:
    """Rebuild all stints from the stored laps."""
    steps.rebuild_stints(WarehouseWriter(spark, args.warehouse))


@_register_command("fill-fastest-laps", "warehouse")
def _fill_fastest_laps(spark: SparkSession, args: Arguments) -> None:
    """Populate each result's fastest lap."""
    upkeep.fill_fastest_laps(WarehouseWriter(spark, args.warehouse))


@_register_command("record-champions", "warehouse")
def _record_champions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Populate each season's champion."""
    warehouse = WarehouseWriter(spark, args.warehouse)
    warehouse_reader = TableReader(spark, args.warehouse)
    upkeep.record_champions(
        warehouse,
        upkeep.season_standings(warehouse_reader.race_results, warehouse_reader.races),
    )
    return warehouse.seasons.read()


@_register_command("reports", "warehouse", "output", "year")
def _reports(spark: SparkSession, args: Arguments) -> None:
    """Publish the five strategy reports."""
    publishing.run_strategy_reports(spark, args.warehouse, args.output, args.year)


@_register_command("export-csv", "warehouse", "output", "year")
def _export_csv(spark: SparkSession, args: Arguments) -> None:
    """Write the two export reports as CSV files."""
    publishing.export_csv(spark, args.warehouse, args.output, args.year)


@_register_command("refresh-dashboard", "warehouse", "output")
def _refresh_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Publish every dashboard dataset."""
    publishing.refresh_dashboard(spark, args.warehouse, args.output)


@_register_command("race-page", "output", "race", "--drivers")
def _race_page(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read one race's data from a published dashboard."""
    return publishing.race_page(spark, args.output, args.race, args.drivers)


@_register_command(
    "season-to-dashboard",
    "feed",
    "warehouse",
    "output",
    "year",
    "event",
    "--file-format",
)
def _season_to_dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reset the warehouse, load a season, reload one event, export and publish."""
    return season_job.season_to_dashboard(
        spark,
        args.feed,
        args.warehouse,
        args.output,
        args.year,
        args.event,
        args.file_format,
    ).loaded


@_register_command("sql", "warehouse", "statement", "--set")
def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement."""
    return TableReader(spark, args.warehouse).sql(args.statement, dict(args.set))


@_register_command("query", "name", "warehouse", "--set")
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query."""
    return named_queries()[args.name](spark, args.warehouse, **dict(args.set))


@_register_command("stream", "job", "feed", "warehouse", "output", "--interval")
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a live table from Parquet feed files or warehouse laps."""
    if args.job in _STREAM_OUTPUT_TABLES:
        warehouse_jobs.start_warehouse_sync(
            spark,
            args.warehouse,
            args.output,
            [_STREAM_OUTPUT_TABLES[args.job]],
            args.interval,
        ).awaitTermination()
        return
    feed = read_feed(spark, args.feed)
    warehouse_reader = TableReader(spark, args.warehouse)
    output = args.output

    def read_feed_stream(spec: schemas.TableSpec) -> DataFrame:
        return read_file_stream(
            spark, files.join(args.feed, f"{spec.name}.parquet"), spec
        )

    if args.job == "results":
        entrants = read_feed_stream(schemas.RAW_ENTRANTS)
        results = read_feed_stream(schemas.RAW_RESULTS)
        query = feed_jobs.start_results_ingest(entrants, results, output, args.interval)
    elif args.job == "laps":
        laps = read_feed_stream(schemas.RAW_LAPS)
        query = feed_jobs.start_lap_ingest(
            laps, output, feed, warehouse_reader, args.interval
        )
    elif args.job == "advice":
        laps = read_feed_stream(schemas.RAW_LAPS)
        feed_reader = TableReader(spark, args.feed)
        spec = schemas.RAW_DISTANCES
        distances = feed_reader.read(spec) if feed_reader.holds(spec) else None
        query = feed_jobs.start_strategy_advice(
            laps,
            output,
            feed.schedule,
            warehouse_reader,
            distances,
            interval=args.interval,
        )
    else:
        start_query = (
            feed_jobs.start_stints
            if args.job == "stints"
            else feed_jobs.start_timing_board
        )
        query = start_query(read_feed_stream(schemas.RAW_LAPS), output, args.interval)
    query.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="stintlab", description="Race timing analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; by default spark-submit's")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="N", help="result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    query_descriptions = [
        f"  {name}\n      {query.__doc__}" for name, query in named_queries().items()
    ]
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_descriptions])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and save or print its result if it has one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stintlab").setLevel(logging.INFO)
    result = args.handler(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=False)

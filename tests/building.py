"""Helpers that build small tables from Python values. All test names and results are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from stintlab import schemas
from stintlab.schemas import TableSpec

Row = Mapping[str, Any]

INPUT_TABLES = (
    schemas.RAW_SCHEDULE,
    schemas.RAW_ENTRANTS,
    schemas.RAW_RESULTS,
    schemas.RAW_LAPS,
    schemas.DRIVER_DETAILS,
    schemas.CIRCUITS,
    schemas.TEAMS,
    schemas.DRIVERS,
    schemas.RACES,
    schemas.QUALIFYING_RESULTS,
    schemas.RACE_RESULTS,
    schemas.LAP_TIMES,
)


def rows(names: str, *values: Sequence, **shared: Any) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated ``names``, plus the ``shared`` columns."""
    return [{**shared, **dict(zip(names.split(), row, strict=True))} for row in values]


def build_arrow_table(schema: StructType, records: Iterable[Row]) -> pa.Table:
    """Build an Arrow table. Missing columns are null, and decimal columns accept plain numbers."""
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    converted = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(converted, schema=to_arrow_schema(schema))


def _with_ids(spec: TableSpec, records: Iterable[Row]) -> list[Row]:
    """Default each record's serial id or ``seq`` to its row number."""
    return [
        {spec.serial_id or "seq": i, **record}
        for i, record in enumerate(records, start=1)
    ]


def create_df(
    spark: SparkSession, schema: TableSpec | StructType, records: Iterable[Row]
) -> DataFrame:
    """Create a DataFrame from records, using a table spec or a plain schema."""
    if isinstance(schema, TableSpec):
        schema, records = schema.schema, _with_ids(schema, records)
    return spark.createDataFrame(build_arrow_table(schema, records), schema)


def write_parquet_file(path: Path, spec: TableSpec, records: Iterable[Row]) -> None:
    """Write records to a single Parquet file with the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(spec.schema, _with_ids(spec, records)), path)


def write_tables(folder: Path, **tables: Iterable[Row]) -> str:
    """Write all input tables to ``folder``; omitted tables are written empty."""
    for spec in INPUT_TABLES:
        write_parquet_file(
            folder / f"{spec.name}.parquet", spec, tables.pop(spec.name, [])
        )
    assert not tables, f"unknown tables: {sorted(tables)}"
    return str(folder)


def build_driver_laps(race_id: int, driver_id: str, *laps: Sequence) -> list[dict]:
    """Build a driver's laps, numbered from 1, from (time, position, compound, tire life) tuples."""
    names = "lap_number lap_time position tire_compound tire_life"
    numbered = [(number, *lap) for number, lap in enumerate(laps, start=1)]
    return rows(names, *numbered, race_id=race_id, driver_id=driver_id)


def fuel_penalty(lap_number: int) -> float:
    """Return the seconds that the default fuel load adds to a lap."""
    return 0.03 * max(0.0, 100 - 1.6 * (lap_number - 1))

"""Schemas, keys and partition layout of the feed, lookup and warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
POINTS = DecimalType(5, 2)
SECONDS = DecimalType(9, 3)
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# Maximum string length, in characters, that the warehouse accepts for each kind of column.
CODE_LENGTH = 3
TEAM_ID_LENGTH = 10
COMPOUND_LENGTH = 12
STATUS_LENGTH = 50
NATIONALITY_LENGTH = 50
NAME_LENGTH = 100

# The natural key of an event in the feed, and the equivalent key in the races table.
EVENT_KEY = ("year", "round_number")
RACE_KEY = ("season_id", "round_number")
# DRIVE_KEY identifies one driver in one race. CAR_KEY does the same before a race id is assigned.
DRIVE_KEY = ("race_id", "driver_id")
CAR_KEY = (*EVENT_KEY, "driver_id")
LAP = (*DRIVE_KEY, "lap_number")

SECTOR_COLUMNS = ("sector1_time", "sector2_time", "sector3_time")
DURATION_COLUMNS = ("lap_time", *SECTOR_COLUMNS)
LAP_VALUE_COLUMNS = (*DURATION_COLUMNS, "position", "tire_compound", "tire_life")

# Races per block, the smallest partition an update rewrites. A warehouse block holds about half a
# million laps. Streaming tables are updated every micro-batch, so their blocks hold a few events.
WAREHOUSE_BLOCK = 1_000
LIVE_BLOCK = 16


def columns(**column_types: DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and partition layout.

    Attributes:
        key: The natural key. Files are sorted by it.
        serial_id: The surrogate key column, assigned a unique number for each new row.
        season_column: The first-level partition column. It need not be declared in ``schema``:
            fact tables are partitioned by the season of their race.
        block_column: The numeric column whose ranges (blocks) form the second-level partitions.
        block_size: The number of consecutive values per block in a new table directory.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    serial_id: str | None = None
    season_column: str | None = None
    block_column: str | None = None
    block_size: int = WAREHOUSE_BLOCK

    def extended(self, name: str, **extra_columns: DataType) -> TableSpec:
        """Return a spec for another table with the same layout, extra columns and no serial id."""
        fields = [*self.schema.fields, *columns(**extra_columns).fields]
        return replace(self, name=name, schema=StructType(fields), serial_id=None)

    def live(self) -> TableSpec:
        """Return a copy of this spec with the smaller block size used for streaming."""
        return replace(self, block_size=LIVE_BLOCK)


def event_table_spec(
    name: str, key: tuple[str, ...], **column_types: DataType
) -> TableSpec:
    """Build the spec of a table partitioned by year and round number range."""
    return TableSpec(name, columns(**column_types), key, None, "year", "round_number")


def _feed_table_spec(name: str, **column_types: DataType) -> TableSpec:
    return event_table_spec(
        name,
        (*EVENT_KEY, "seq"),
        seq=BIGINT,
        year=INT,
        round_number=BIGINT,
        **column_types,
    )


def _fact_table_spec(
    name: str, serial_id: str, key: tuple[str, ...], **column_types: DataType
) -> TableSpec:
    schema = columns(
        **{serial_id: BIGINT},
        race_id=BIGINT,
        driver_id=STRING,
        **column_types,
        created_at=TIMESTAMP,
    )
    return TableSpec(name, schema, key, serial_id, "season_id", "race_id")


RAW_SCHEDULE = _feed_table_spec(
    "raw_schedule",
    event_name=STRING,
    event_format=STRING,
    location=STRING,
    session_date=TIMESTAMP,
)
RAW_ENTRANTS = _feed_table_spec(
    "raw_entrants",
    driver_code=STRING,
    team_name=STRING,
    full_name=STRING,
    driver_number=STRING,
)
RAW_RESULTS = _feed_table_spec(
    "raw_results", abbreviation=STRING, position=DOUBLE, points=DOUBLE, status=STRING
)
RAW_LAPS = _feed_table_spec(
    "raw_laps",
    driver_code=STRING,
    lap_number=DOUBLE,
    **dict.fromkeys(DURATION_COLUMNS, BIGINT),
    position=DOUBLE,
    compound=STRING,
    tire_life=DOUBLE,
)
RAW_DISTANCES = _feed_table_spec("raw_distances", scheduled_laps=INT)

DRIVER_DETAILS = TableSpec(
    "driver_details",
    columns(
        driver_id=STRING, driver_name=STRING, nationality=STRING, date_of_birth=STRING
    ),
    key=("driver_id",),
)
CIRCUITS = TableSpec(
    "circuits",
    columns(circuit_name=STRING, length_km=DOUBLE, corners=INT, grip=DOUBLE),
    key=("circuit_name",),
)

SEASONS = TableSpec(
    "seasons",
    columns(season_id=INT, year=INT, champion_driver_id=STRING, created_at=TIMESTAMP),
    key=("year",),
)
TEAMS = TableSpec(
    "teams",
    columns(
        team_id=STRING,
        team_name=STRING,
        engine_manufacturer=STRING,
        country=STRING,
        created_at=TIMESTAMP,
    ),
    key=("team_id",),
)
DRIVERS = TableSpec(
    "drivers",
    columns(
        driver_id=STRING,
        driver_name=STRING,
        nationality=STRING,
        date_of_birth=DATE,
        team_id=STRING,
        driver_number=INT,
        created_at=TIMESTAMP,
    ),
    key=("driver_id",),
)
RACES = TableSpec(
    "races",
    columns(
        race_id=BIGINT,
        season_id=INT,
        round_number=BIGINT,
        race_name=STRING,
        circuit_name=STRING,
        country=STRING,
        race_date=DATE,
        qualifying_date=DATE,
    ),
    key=RACE_KEY,
    season_column="season_id",
    block_column="race_id",
)
QUALIFYING_RESULTS = _fact_table_spec(
    "qualifying_results",
    "qualifying_id",
    DRIVE_KEY,
    q1_time=SECONDS,
    q2_time=SECONDS,
    q3_time=SECONDS,
    grid_position=INT,
)
RACE_RESULTS = _fact_table_spec(
    "race_results",
    "result_id",
    DRIVE_KEY,
    final_position=INT,
    points=POINTS,
    status=STRING,
    fastest_lap_time=SECONDS,
    fastest_lap_number=INT,
)
LAP_TIMES = _fact_table_spec(
    "lap_times",
    "lap_id",
    LAP,
    lap_number=INT,
    **dict.fromkeys(DURATION_COLUMNS, SECONDS),
    avg_lap_time=SECONDS,
    position=INT,
    tire_compound=STRING,
    tire_life=INT,
)
STINTS = _fact_table_spec(
    "stints",
    "stint_id",
    (*DRIVE_KEY, "stint_number"),
    stint_number=INT,
    start_lap=INT,
    end_lap=INT,
    tire_compound=STRING,
    stint_length=INT,
    avg_lap_time=DOUBLE,
)

FACTS = (QUALIFYING_RESULTS, RACE_RESULTS, LAP_TIMES, STINTS)
WAREHOUSE_TABLES = (SEASONS, TEAMS, DRIVERS, RACES, *FACTS)

# Races whose laps have changed since their stints were last written.
STALE_STINT_RACES = replace(
    RACES,
    name="outdated_stints",
    schema=columns(race_id=BIGINT, season_id=INT),
    key=("race_id",),
)
# Append-only change log of races whose laps were written. The ``everything`` flag marks all races.
LAP_CHANGES = TableSpec(
    "lap_changes",
    columns(race_id=BIGINT, season_id=INT, everything=BOOLEAN),
    ("race_id",),
)

ACCEPTED_LAPS = event_table_spec(
    "accepted_laps",
    (*CAR_KEY, "lap_number"),
    year=INT,
    round_number=BIGINT,
    driver_id=STRING,
    lap_number=INT,
    seq=BIGINT,
    **dict.fromkeys(DURATION_COLUMNS, SECONDS),
    position=INT,
    tire_compound=STRING,
    tire_life=INT,
)
REJECTED_SCHEDULE = RAW_SCHEDULE.extended("rejected_schedule", reason=STRING)
REJECTED_ENTRANTS = RAW_ENTRANTS.extended("rejected_entrants", reason=STRING)
REJECTED_RESULTS = RAW_RESULTS.extended("rejected_results", reason=STRING)
REJECTED_LAPS = RAW_LAPS.extended("rejected_laps", reason=STRING)
REJECTED_DETAILS = DRIVER_DETAILS.extended("rejected_details", reason=STRING)
REJECTED_QUALIFYING = replace(
    QUALIFYING_RESULTS.extended("rejected_qualifying", reason=STRING),
    key=("qualifying_id",),
    season_column=None,
)
MALFORMED_RECORDS = event_table_spec(
    "malformed_records",
    ("source_file", "raw_text"),
    feed=STRING,
    file_format=STRING,
    source_file=STRING,
    year=INT,
    round_number=BIGINT,
    raw_text=STRING,
)

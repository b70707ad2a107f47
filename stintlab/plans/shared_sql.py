"""DuckDB expressions and common table expressions shared by the reference SQL."""

from __future__ import annotations

from stintlab.plans.defaults import EVENT_NAME, SEASON


def seconds(micros: str) -> str:
    """Return SQL converting microseconds to ``DECIMAL(9,3)`` seconds; null on zero or overflow."""
    rounded = f"round({micros}::DECIMAL(19,0) * 0.000001, 3)"
    return f"nullif(TRY_CAST({rounded} AS DECIMAL(9,3)), 0)::DECIMAL(9,3)"


def whole(expr: str) -> str:
    """Return SQL truncating a numeric expression to an integer; null if missing or not castable."""
    return f"TRY_CAST(trunc({expr}) AS INTEGER)"


POINTS = (
    "TRY_CAST(round(TRY_CAST(points::VARCHAR AS DECIMAL(38,20)), 2) AS DECIMAL(5,2))"
)
TEAM_SLUG = "left(upper(replace(replace(team_name, 'ß', 'ss'), ' ', '_')), 10)"
CAR_NUMBER = """CASE WHEN regexp_full_match(driver_number, ' *[+-]?[0-9]+ *')
    THEN TRY_CAST(trim(driver_number, ' ') AS INTEGER) END"""
STANDARD_COMPOUND = r"""CASE
    WHEN compound = '' THEN NULL
    WHEN upper(compound) LIKE '%SOFT%' THEN 'SOFT'
    WHEN upper(compound) LIKE '%MEDIUM%' THEN 'MEDIUM'
    WHEN upper(compound) LIKE '%HARD%' THEN 'HARD'
    WHEN upper(compound) LIKE '%INTER%' THEN 'INTERMEDIATE'
    WHEN upper(compound) LIKE '%WET%' THEN 'WET'
    ELSE left(upper(regexp_replace(compound, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), 10)
END"""

VALID_SCHEDULE = """coalesce(length(event_name) <= 100
    AND coalesce(length(location), 0) <= 100, false)"""
VALID_ENTRANT = """coalesce(length(driver_code) <= 3 AND length(full_name) <= 100
    AND coalesce(length(team_name), 0) <= 100, false)"""
IS_NAMED_EVENT = (
    f"year = {SEASON} AND '{EVENT_NAME}' IN (lower(event_name), lower(location))"
)
CORRECTED_TIME = "lap_time - 0.03 * greatest(0, 100 - 1.6 * (lap_number::BIGINT - 1))"

LAPS = """laps AS (
    SELECT * FROM lap_times
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap_number ORDER BY lap_id) = 1
)"""


def stints_sql(key_columns: str) -> str:
    """Build the ``stint_laps`` and ``stints`` CTEs over ``laps`` partitioned by ``key_columns``."""
    return f"""stint_laps AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY {key_columns} ORDER BY lap_number)::INTEGER
              AS stint_number
    FROM (
        SELECT *, row_number() OVER drive = 1
                  OR tire_compound IS DISTINCT FROM lag(tire_compound) OVER drive AS starts
        FROM laps WINDOW drive AS (PARTITION BY {key_columns} ORDER BY lap_number)
    )
), stints AS (
    SELECT {key_columns}, stint_number, min(lap_number) AS start_lap, max(lap_number) AS end_lap,
           tire_compound, count(*)::INTEGER AS stint_length,
           (sum(lap_time) * 1000)::BIGINT / (count(lap_time) * 1000) AS avg_lap_time
    FROM stint_laps GROUP BY ALL
)"""


STINTS = f"{LAPS}, {stints_sql('race_id, driver_id')}"

STOPS = """stops AS (
    SELECT a.race_id, a.driver_id, a.lap_number, a.lap_time + b.lap_time AS two_laps
    FROM laps a JOIN laps b USING (race_id, driver_id)
    WHERE b.lap_number = a.lap_number::BIGINT + 1 AND b.tire_life > 0 AND b.tire_life < a.tire_life
)"""

WEAR_LAPS = f"""wear_laps AS (
    SELECT *, corrected::DOUBLE AS y,
           corrected <= 1.07 * min(corrected) OVER (PARTITION BY race_id, tire_compound) AS is_quick
    FROM (SELECT *, {CORRECTED_TIME} AS corrected FROM lap_times)
    WHERE race_id IS NOT NULL AND tire_compound IS NOT NULL AND tire_life > 0 AND corrected > 0
)"""

# Deduplicated feed CTEs, covering either all events or only those in a table named "chosen".
_FEED_TABLES = {
    "schedule": "raw_schedule",
    "entrants": "raw_entrants",
    "results": "raw_results",
    "feed_laps": "raw_laps",
}
FULL_FEED = ", ".join(
    f"{name} AS (SELECT DISTINCT * FROM {raw_table})"
    for name, raw_table in _FEED_TABLES.items()
)
SELECTED_FEED = ", ".join(
    f"{name} AS (SELECT DISTINCT * FROM {raw_table} SEMI JOIN chosen USING (year, round_number))"
    for name, raw_table in _FEED_TABLES.items()
)

FULL_LAP_COLUMNS = f"""seq, year, round_number, driver_code AS driver_id,
    {whole("lap_number")} AS lap_number,
    {seconds("lap_time")} AS lap_time,
    {seconds("sector1_time")} AS sector1_time,
    {seconds("sector2_time")} AS sector2_time,
    {seconds("sector3_time")} AS sector3_time,
    {whole("nullif(position, 0)")} AS position,
    compound AS tire_compound,
    {whole("nullif(tire_life, 0)")} AS tire_life"""

SIMPLE_LAP_COLUMNS = f"""seq, year, round_number, driver_code AS driver_id,
    {whole("lap_number")} AS lap_number,
    {seconds("lap_time")} AS lap_time,
    {whole("position")} AS position,
    {STANDARD_COMPOUND} AS tire_compound,
    {whole("tire_life")} AS tire_life"""

MATCHED_RESULTS = f"""matched_results AS (
    SELECT year, round_number, abbreviation AS driver_id, {whole("position")} AS final_position,
           {POINTS} AS points, left(status, 50) AS status
    FROM results
    SEMI JOIN (SELECT *, driver_code AS abbreviation FROM entrants) e
        USING (year, round_number, abbreviation)
    QUALIFY row_number() OVER (PARTITION BY year, round_number, abbreviation ORDER BY seq) = 1
)"""

KNOWN_PARENTS = f"""known_events AS (
    SELECT season_id AS year, round_number FROM races
    UNION SELECT year, round_number FROM schedule WHERE {VALID_SCHEDULE}
), known_drivers AS (
    SELECT driver_id FROM drivers UNION SELECT driver_code FROM entrants WHERE {VALID_ENTRANT}
)"""

VALIDATED_LAPS = f"""{KNOWN_PARENTS}, checked_laps AS (
    SELECT l.*, CASE
        WHEN driver_code IS NULL OR {whole("lap_number")} IS NULL THEN 'missing_key'
        WHEN e.year IS NULL THEN 'unknown_race'
        WHEN d.driver_id IS NULL THEN 'unknown_driver'
        WHEN length(compound) > 12 THEN 'long_compound' END AS fault
    FROM feed_laps l
    LEFT JOIN known_events e ON e.year = l.year AND e.round_number = l.round_number
    LEFT JOIN known_drivers d ON d.driver_id = l.driver_code
), screened_laps AS (
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER (
        PARTITION BY fault, year, round_number, driver_code, {whole("lap_number")} ORDER BY seq
    ) > 1 THEN 'duplicate' END) AS reason
    FROM checked_laps
), accepted_laps AS (
    SELECT {FULL_LAP_COLUMNS} FROM screened_laps WHERE reason IS NULL
)"""

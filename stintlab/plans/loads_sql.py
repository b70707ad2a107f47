"""DuckDB reference SQL for the load queries.

Surrogate keys for new races and laps are generated by the load, so statements whose names end in
``WITHOUT_IDS`` omit the id column.
"""

from stintlab.plans.defaults import SEASON
from stintlab.plans.shared_sql import (
    CAR_NUMBER,
    SELECTED_FEED,
    IS_NAMED_EVENT,
    KNOWN_PARENTS,
    MATCHED_RESULTS,
    VALIDATED_LAPS,
    SIMPLE_LAP_COLUMNS,
    STINTS,
    TEAM_SLUG,
    VALID_ENTRANT,
    VALID_SCHEDULE,
    FULL_FEED,
    stints_sql,
)

_TEAMS_AFTER = f"""teams_after AS (
    SELECT team_id, team_name, engine_manufacturer, country, false AS is_new FROM teams
    UNION ALL
    SELECT {TEAM_SLUG} AS slug, first(team_name ORDER BY seq), NULL, NULL, true FROM entrants
    WHERE length(team_name) BETWEEN 1 AND 100 AND slug NOT IN (SELECT team_id FROM teams)
    GROUP BY slug
)"""

_RACES_AFTER = f"""races_after AS (
    SELECT season_id, round_number, coalesce(o.last_name, r.race_name) AS race_name,
           if(r.race_id IS NULL, o.place, r.circuit_name) AS circuit_name, r.country,
           if(r.race_id IS NULL, o.start::DATE, r.race_date) AS race_date, r.qualifying_date,
           r.race_id IS NULL AS is_new
    FROM races r FULL JOIN (
        SELECT year AS season_id, round_number, last(event_name ORDER BY seq) AS last_name,
               first(location ORDER BY seq) AS place, first(session_date ORDER BY seq) AS start
        FROM schedule WHERE {VALID_SCHEDULE} GROUP BY ALL
    ) o USING (season_id, round_number)
)"""

_DRIVERS_AFTER = f"""drivers_after AS (
    SELECT driver_id, coalesce(d.driver_name, o.first_name) AS driver_name, nationality,
           date_of_birth, if(o.first_name IS NULL, d.team_id, o.last_team) AS team_id,
           if(d.driver_name IS NULL, o.first_number, d.driver_number) AS driver_number,
           d.driver_name IS NULL AS is_new
    FROM drivers d FULL JOIN (
        SELECT driver_code AS driver_id, first(full_name ORDER BY seq) AS first_name,
               first(coalesce({CAR_NUMBER}, 0) ORDER BY seq) AS first_number,
               last(nullif({TEAM_SLUG}, '') ORDER BY seq) AS last_team
        FROM entrants WHERE {VALID_ENTRANT} GROUP BY ALL
    ) o USING (driver_id)
)"""

_RESULTS_AFTER = f"""{MATCHED_RESULTS}, results_after AS (
    SELECT season_id, round_number, driver_id,
           if(i.incoming, i.final_position, s.final_position) AS final_position,
           if(s.result_id IS NULL, i.points, s.points) AS points,
           if(s.result_id IS NULL, i.status, s.status) AS status,
           CASE WHEN s.result_id IS NULL THEN 'inserted' WHEN i.incoming THEN 'updated'
                ELSE 'kept' END AS action
    FROM (SELECT * FROM race_results LEFT JOIN races USING (race_id)) s
    FULL JOIN (
        SELECT *, year AS season_id, true AS incoming FROM matched_results
        SEMI JOIN known_events USING (year, round_number) SEMI JOIN known_drivers USING (driver_id)
    ) i USING (season_id, round_number, driver_id)
)"""

_NEW_LAPS = """stored_laps AS (
    SELECT season_id AS year, round_number, lap_times.*
    FROM lap_times LEFT JOIN races USING (race_id)
), new_laps AS (
    SELECT * FROM accepted_laps
    ANTI JOIN stored_laps USING (year, round_number, driver_id, lap_number)
)"""


def full_load_sql(schedule_filter: str) -> str:
    """Build CTEs for each table after a full load of the events matching ``schedule_filter``."""
    return f"""wanted AS (
    SELECT DISTINCT year, round_number FROM raw_schedule WHERE {schedule_filter}
), chosen AS (
    SELECT * FROM wanted
    INTERSECT SELECT year, round_number FROM raw_entrants
    INTERSECT SELECT year, round_number FROM raw_schedule WHERE {VALID_SCHEDULE}
), {SELECTED_FEED}, {VALIDATED_LAPS}, {_TEAMS_AFTER}, {_RACES_AFTER}, {_DRIVERS_AFTER},
{_RESULTS_AFTER}, {_NEW_LAPS}, laps_after AS (
    SELECT * FROM stored_laps UNION ALL BY NAME SELECT * FROM new_laps
), laps AS (
    SELECT *, if(year IS NULL, race_id, NULL) AS orphan_id FROM laps_after
    WHERE driver_id IS NOT NULL AND coalesce(year, race_id) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, round_number, orphan_id, driver_id, lap_number ORDER BY lap_id) = 1
), {stints_sql("year, round_number, orphan_id, driver_id")}"""


IMPORT_WAREHOUSE = f"""
WITH {STINTS}, facts AS (
    SELECT 'qualifying_results' AS table_name, race_id FROM qualifying_results
    UNION ALL SELECT 'race_results', race_id FROM race_results
    UNION ALL SELECT 'lap_times', race_id FROM lap_times
    UNION ALL SELECT 'stints', race_id FROM stints
), everything AS (
    SELECT table_name, season_id FROM facts LEFT JOIN races USING (race_id)
    UNION ALL SELECT DISTINCT 'seasons', season_id FROM races
    UNION ALL SELECT 'races', season_id FROM races
    UNION ALL SELECT 'teams', NULL FROM teams
    UNION ALL SELECT 'drivers', NULL FROM drivers
)
SELECT table_name, season_id, count(*) AS row_count FROM everything GROUP BY ALL
"""

ENSURE_SEASONS = """
SELECT year AS season_id, year, year NOT IN (SELECT season_id FROM races) AS is_new
FROM (SELECT year FROM raw_schedule UNION SELECT season_id FROM races)
"""

ENSURE_TEAMS = f"WITH {FULL_FEED}, {_TEAMS_AFTER} SELECT * FROM teams_after"

UPSERT_RACES_WITHOUT_IDS = f"WITH {FULL_FEED}, {_RACES_AFTER} SELECT * FROM races_after"

UPSERT_DRIVERS = f"WITH {FULL_FEED}, {_DRIVERS_AFTER} SELECT * FROM drivers_after"

UPSERT_RESULTS = (
    f"WITH {FULL_FEED}, {KNOWN_PARENTS}, {_RESULTS_AFTER} SELECT * FROM results_after"
)

APPEND_LAPS_WITHOUT_IDS = f"""
WITH {FULL_FEED}, {VALIDATED_LAPS}, {_NEW_LAPS}
SELECT year AS season_id, * EXCLUDE (seq, year) FROM new_laps
"""

ENRICH_DRIVERS = """
WITH details AS (
    SELECT driver_id, driver_name, nationality,
           CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND date_of_birth >= '0001' THEN TRY_CAST(date_of_birth AS DATE) END AS born
    FROM driver_details WHERE length(driver_name) <= 100 AND coalesce(length(nationality), 0) <= 50
)
SELECT driver_id, coalesce(x.driver_name, d.driver_name) AS driver_name,
       if(x.driver_name IS NULL, d.nationality, x.nationality) AS nationality,
       if(x.driver_name IS NULL, d.date_of_birth, x.born) AS date_of_birth,
       team_id, driver_number, x.driver_name IS NOT NULL AS enriched
FROM drivers d LEFT JOIN details x USING (driver_id)
"""

_REPLACED_DRIVERS = f"""usable AS (
    SELECT *, {TEAM_SLUG} AS team_id FROM entrants
    WHERE length(driver_code) <= 3 AND full_name IS NOT NULL AND team_name IS NOT NULL
), replaced_drivers AS (
    SELECT driver_id, driver_name, nationality, date_of_birth, team_id, driver_number,
           false AS replaced
    FROM drivers WHERE driver_id NOT IN (SELECT driver_code FROM usable)
    UNION ALL
    SELECT driver_code, left(full_name, 100), NULL, NULL, team_id, {CAR_NUMBER}, true FROM usable
    QUALIFY row_number() OVER (PARTITION BY driver_code ORDER BY seq DESC) = 1
)"""

REPLACE_DRIVERS = f"""
WITH {FULL_FEED}, {_REPLACED_DRIVERS}, replaced_teams AS (
    SELECT team_id, team_name FROM teams ANTI JOIN usable USING (team_id)
    UNION ALL SELECT team_id, left(last(team_name ORDER BY seq), 100) FROM usable GROUP BY team_id
)
SELECT driver_id, driver_name, nationality, date_of_birth, team_id, driver_number, team_name,
       replaced
FROM replaced_drivers LEFT JOIN replaced_teams USING (team_id)
"""

_MATCHES_EVENT = (
    "x.year = w.year AND x.round_number = w.round_number AND c.year IS NOT NULL"
)

INGEST_SEASON = f"""
WITH {full_load_sql(f"year = {SEASON} AND event_format = 'conventional'")}
SELECT w.round_number, if(c.year IS NULL, 'failed', 'loaded') AS status,
    (SELECT count(*) FROM (SELECT season_id AS year, round_number FROM results_after) x
     WHERE {_MATCHES_EVENT}) AS results,
    (SELECT count(*) FROM laps_after x WHERE {_MATCHES_EVENT}) AS laps,
    (SELECT count(*) FROM stints x WHERE {_MATCHES_EVENT}) AS stints,
    (SELECT count(*) FROM new_laps x WHERE {_MATCHES_EVENT}) AS laps_added,
    (SELECT count(reason) FROM screened_laps x WHERE {_MATCHES_EVENT}) AS laps_rejected
FROM wanted w LEFT JOIN chosen c ON c.year = w.year AND c.round_number = w.round_number
"""

INGEST_RACE = f"""
WITH {full_load_sql(IS_NAMED_EVENT)}
SELECT round_number, driver_id, stint_number, race_name, team_id, start_lap, end_lap,
       tire_compound, stint_length, avg_lap_time
FROM stints JOIN chosen USING (year, round_number)
JOIN (SELECT *, season_id AS year FROM races_after) USING (year, round_number)
LEFT JOIN drivers_after USING (driver_id)
"""

INGEST_SIMPLE = f"""
WITH chosen AS (
    SELECT year, round_number,
           left(last(event_name ORDER BY seq) FILTER (event_name IS NOT NULL), 100) AS race_name
    FROM raw_schedule GROUP BY ALL HAVING bool_or({IS_NAMED_EVENT}) AND count(event_name) > 0
), {SELECTED_FEED}, {_REPLACED_DRIVERS}
SELECT round_number, driver_id, lap_number, race_name, driver_name, lap_time,
       NULL::DECIMAL(9,3) AS sector1_time, position, tire_compound, tire_life
FROM (SELECT {SIMPLE_LAP_COLUMNS} FROM feed_laps)
JOIN chosen USING (year, round_number) JOIN replaced_drivers USING (driver_id)
WHERE lap_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY round_number, driver_id, lap_number ORDER BY seq) = 1
"""

"""DuckDB reference SQL for the feed queries."""

from stintlab.plans.shared_sql import (
    FULL_LAP_COLUMNS,
    IS_NAMED_EVENT,
    MATCHED_RESULTS,
    VALIDATED_LAPS,
    SIMPLE_LAP_COLUMNS,
    VALID_ENTRANT,
    FULL_FEED,
    stints_sql,
)

READ_SESSION = f"""
WITH chosen AS (SELECT DISTINCT year, round_number FROM raw_schedule WHERE {IS_NAMED_EVENT}),
delivered AS (
    SELECT round_number, 'entrants' AS feed, driver_code AS code, seq
    FROM chosen LEFT JOIN raw_entrants USING (year, round_number)
    UNION ALL SELECT round_number, 'results', abbreviation, seq
    FROM chosen LEFT JOIN raw_results USING (year, round_number)
    UNION ALL SELECT round_number, 'laps', driver_code, seq
    FROM chosen LEFT JOIN raw_laps USING (year, round_number)
)
SELECT round_number, feed, count(seq) AS row_count, count(DISTINCT code) AS drivers,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM delivered GROUP BY ALL
"""

CONVENTIONAL_EVENTS = """
SELECT year, round_number, last(event_name ORDER BY seq) AS event_name,
       row_number() OVER (PARTITION BY year ORDER BY min(seq))::INTEGER AS list_order
FROM raw_schedule WHERE event_format = 'conventional' GROUP BY year, round_number
"""

PROJECT_LAPS = f"WITH {FULL_FEED} SELECT {FULL_LAP_COLUMNS} FROM feed_laps"

PROJECT_LAPS_SIMPLE = f"WITH {FULL_FEED} SELECT {SIMPLE_LAP_COLUMNS} FROM feed_laps"

MATCH_RESULTS = f"WITH {FULL_FEED}, {MATCHED_RESULTS} SELECT * FROM matched_results"

QUARANTINE_LAPS = f"""
WITH {FULL_FEED}, {VALIDATED_LAPS}
SELECT seq, year, round_number, driver_code, reason FROM screened_laps WHERE reason IS NOT NULL
"""

CHECK_CONSTRAINTS = f"""
WITH {FULL_FEED},
announced AS (
    SELECT year, round_number, true AS race_known FROM schedule
    UNION SELECT season_id, round_number, true FROM races
), codes AS (
    SELECT driver_id AS abbreviation, true AS driver_known FROM drivers
    UNION SELECT driver_code, true FROM entrants
), verdicts AS (
    SELECT 'schedule' AS feed, seq, [
        if(event_name IS NULL, 'name_null', NULL),
        if(length(event_name) > 100, 'name_long', NULL),
        if(length(location) > 100, 'location_long', NULL),
        if(seq > min(seq) OVER (PARTITION BY year, round_number), 'repeated_key', NULL)
    ] AS rules FROM schedule
    UNION ALL SELECT 'entrants', seq, [
        if(driver_code IS NULL, 'code_null', NULL),
        if(length(driver_code) > 3, 'code_long', NULL),
        if(full_name IS NULL, 'name_null', NULL),
        if(length(full_name) > 100, 'name_long', NULL),
        if(length(team_name) > 100, 'team_long', NULL),
        if(race_known IS NULL, 'unknown_race', NULL),
        if(driver_code IS NOT NULL
           AND seq > min(seq) OVER (PARTITION BY year, round_number, driver_code),
           'repeated_key', NULL)
    ] FROM entrants LEFT JOIN announced USING (year, round_number)
    UNION ALL SELECT 'results', seq, [
        if(NOT isnan(points) AND abs(points) >= 999.995::DOUBLE, 'points_range', NULL),
        if(abbreviation IS NOT NULL AND driver_known IS NULL, 'unknown_driver', NULL),
        if(race_known IS NULL, 'unknown_race', NULL),
        if(abbreviation IS NOT NULL
           AND seq > min(seq) OVER (PARTITION BY year, round_number, abbreviation),
           'repeated_key', NULL)
    ] FROM results
    LEFT JOIN announced USING (year, round_number) LEFT JOIN codes USING (abbreviation)
)
SELECT * FROM (SELECT feed, seq, unnest(rules) AS rule FROM verdicts) WHERE rule IS NOT NULL
"""

LOAD_SUMMARY = f"""
WITH {FULL_FEED}, {VALIDATED_LAPS}, laps AS (SELECT * FROM accepted_laps),
{stints_sql("year, round_number, driver_id")},
mentioned AS (
    SELECT year, round_number FROM schedule UNION SELECT year, round_number FROM entrants
    UNION SELECT year, round_number FROM feed_laps
)
SELECT year, round_number,
    (SELECT count(DISTINCT driver_code) FROM entrants x
     WHERE x.year = m.year AND x.round_number = m.round_number AND {VALID_ENTRANT}) AS drivers,
    (SELECT count(*) FROM laps x WHERE x.year = m.year AND x.round_number = m.round_number) AS laps,
    (SELECT count(reason) FROM screened_laps x
     WHERE x.year = m.year AND x.round_number = m.round_number) AS rejected,
    (SELECT count(*) FROM stints x
     WHERE x.year = m.year AND x.round_number = m.round_number) AS stints
FROM mentioned m
"""

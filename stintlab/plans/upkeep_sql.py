"""DuckDB reference SQL for the audit and repair queries."""

from stintlab.plans.shared_sql import FULL_LAP_COLUMNS, LAPS


def _fact_audit_sql(table: str, key_columns: str) -> str:
    return f"""
SELECT '{table}' AS table_name,
       unnest(['null_race', 'null_driver', 'unknown_race', 'unknown_driver', 'repeated_key'])
           AS rule,
       checked, unnest(counts) AS violations
FROM (
    SELECT count(*) AS checked, [
        count(*) FILTER (race_id IS NULL),
        count(*) FILTER (driver_id IS NULL),
        count(race_id) - count(race_name),
        count(driver_id) - count(driver_name),
        count(*) FILTER (race_id IS NOT NULL AND driver_id IS NOT NULL)
            - count(DISTINCT ({key_columns})) FILTER (race_id IS NOT NULL AND driver_id IS NOT NULL)
    ] AS counts
    FROM {table} LEFT JOIN races USING (race_id) LEFT JOIN drivers USING (driver_id)
)"""


AUDIT_WAREHOUSE = f"""
{_fact_audit_sql("qualifying_results", "race_id, driver_id")}
UNION ALL {_fact_audit_sql("race_results", "race_id, driver_id")}
UNION ALL {_fact_audit_sql("lap_times", "race_id, driver_id, lap_number")}
UNION ALL SELECT 'drivers', 'unknown_team', count(*), count(team_id) - count(team_name)
FROM drivers LEFT JOIN teams USING (team_id)
"""

RECONCILE_LAPS = f"""
WITH {LAPS}, delivered AS (
    SELECT race_id, season_id AS year, round_number FROM races
    WHERE (season_id, round_number) IN (SELECT (year, round_number) FROM raw_laps)
), fed AS (
    SELECT * FROM (SELECT {FULL_LAP_COLUMNS} FROM raw_laps)
    JOIN delivered USING (year, round_number)
    WHERE driver_id IS NOT NULL AND lap_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap_number ORDER BY seq) = 1
)
SELECT race_id, driver_id, lap_number,
       CASE WHEN lap_id IS NULL THEN 'only_feed' WHEN seq IS NULL THEN 'only_stored'
            ELSE 'time_changed' END AS difference,
       s.lap_time AS stored_time, fed.lap_time AS feed_time
FROM (SELECT * FROM laps SEMI JOIN delivered USING (race_id)) s
FULL JOIN fed USING (race_id, driver_id, lap_number)
WHERE lap_id IS NULL OR seq IS NULL OR s.lap_time IS DISTINCT FROM fed.lap_time
"""

LAP_COVERAGE = f"""
WITH {LAPS}
SELECT race_id, driver_id, count(*) AS laps, max(lap_number) AS last_lap,
       max(lap_number) - count(*) AS missing_laps, max(step - 1)::BIGINT AS longest_gap,
       count(*) - count(lap_time) AS untimed_laps,
       count(*) - count(tire_compound) AS no_compound_laps,
       count(*) FILTER (abs(sector1_time + sector2_time + sector3_time - lap_time) > 0.003)
           AS sector_mismatches
FROM (
    SELECT *, lap_number - coalesce(
        lag(lap_number) OVER (PARTITION BY race_id, driver_id ORDER BY lap_number), 0) AS step
    FROM laps WHERE lap_number >= 1
) GROUP BY ALL
"""

REMOVE_RELOADED_LAPS = f"""
WITH {LAPS}
SELECT l.race_id, count(*) AS rows_before,
       count(*) FILTER (k.lap_id IS NULL OR k.lap_id = l.lap_id) AS rows_after,
       count(*) FILTER (k.lap_id < l.lap_id) AS removed,
       count(*) FILTER (k.lap_id < l.lap_id AND (
           l.lap_time IS DISTINCT FROM k.lap_time
           OR l.sector1_time IS DISTINCT FROM k.sector1_time
           OR l.sector2_time IS DISTINCT FROM k.sector2_time
           OR l.sector3_time IS DISTINCT FROM k.sector3_time
           OR l.position IS DISTINCT FROM k.position
           OR l.tire_compound IS DISTINCT FROM k.tire_compound
           OR l.tire_life IS DISTINCT FROM k.tire_life)) AS conflicting
FROM lap_times l LEFT JOIN laps k USING (race_id, driver_id, lap_number) GROUP BY ALL
"""

FILL_FASTEST_LAPS = f"""
WITH {LAPS}, fastest AS (
    SELECT * FROM laps WHERE lap_time > 0
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lap_time, lap_number) = 1
)
SELECT result_id, race_id, driver_id, final_position, lap_time AS fastest_lap_time,
       lap_number AS fastest_lap_number
FROM race_results LEFT JOIN fastest USING (race_id, driver_id)
"""

SEASON_STANDINGS = """
WITH counted AS (
    SELECT * FROM race_results JOIN races USING (race_id) WHERE driver_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1
), totals AS (
    SELECT season_id, driver_id, count(*) AS starts, count(*) FILTER (final_position = 1) AS wins,
           sum(coalesce(points, 0))::DECIMAL(18,2) AS points
    FROM counted GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY season_id ORDER BY points DESC, wins DESC, driver_id)::INTEGER AS standing
FROM totals
"""

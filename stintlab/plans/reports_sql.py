"""DuckDB reference SQL for the report queries.

Each ``ALL_*`` statement is a top-k report without its ``LIMIT``.
"""

from stintlab.plans.defaults import SEASON
from stintlab.plans.shared_sql import STINTS

_GAIN = """lag(position) OVER (PARTITION BY race_id, driver_id ORDER BY lap_number, lap_id)::BIGINT
    - position"""

_STINT_ORDER = "avg_stint_length, race_name, driver_name, tire_compound NULLS LAST"
_GAIN_ORDER = "avg_positions_gained DESC, race_name, driver_name"
_GRID_ORDER = "avg_positions_gained DESC NULLS FIRST, driver_name, team_name"
_COMPOUND_ORDER = "avg_lap_time, tire_compound"
_CHANGE_ORDER = "position_changes DESC, race_name, driver_name"

ALL_SHORTEST_STINTS = f"""
WITH {STINTS}
SELECT race_name, driver_name, tire_compound, count(*) AS stint_count,
       sum(stint_length) / count(*) AS avg_stint_length
FROM stints JOIN races USING (race_id) JOIN drivers USING (driver_id)
WHERE season_id = {SEASON} GROUP BY ALL ORDER BY {_STINT_ORDER}
"""
SHORTEST_STINTS = f"{ALL_SHORTEST_STINTS} LIMIT 10"
TIRE_STRATEGIES = f"""
SELECT * EXCLUDE (stint_count) FROM ({ALL_SHORTEST_STINTS}) ORDER BY {_STINT_ORDER} LIMIT 20
"""

ALL_UNDERCUT_EFFECTIVENESS = f"""
SELECT race_name, driver_name, count(*) AS pit_stops_analyzed,
       sum(gain) / count(*) AS avg_positions_gained
FROM (SELECT race_id, driver_id, {_GAIN} AS gain FROM lap_times WHERE lap_time IS NOT NULL)
JOIN races USING (race_id) JOIN drivers USING (driver_id)
WHERE gain > 0 GROUP BY ALL HAVING count(*) >= 2 ORDER BY {_GAIN_ORDER}
"""
UNDERCUT_EFFECTIVENESS = f"{ALL_UNDERCUT_EFFECTIVENESS} LIMIT 20"

ALL_UNDERCUT_MASTERS = f"""
SELECT driver_name, sum(gain) / count(*) AS avg_positions_gained
FROM (SELECT driver_id, {_GAIN} AS gain FROM lap_times) JOIN drivers USING (driver_id)
WHERE gain > 0 GROUP BY ALL HAVING count(*) >= 6 ORDER BY avg_positions_gained DESC, driver_name
"""
UNDERCUT_MASTERS = f"{ALL_UNDERCUT_MASTERS} LIMIT 10"

QUALIFYING_VS_RACE = f"""
SELECT driver_name, team_name, avg(grid_position) AS avg_qualifying,
       avg(final_position) AS avg_race_finish,
       sum(grid_position::BIGINT - final_position) / count(grid_position) AS avg_positions_gained
FROM qualifying_results JOIN race_results USING (race_id, driver_id)
JOIN drivers USING (driver_id) JOIN teams USING (team_id)
WHERE final_position IS NOT NULL GROUP BY ALL HAVING count(*) >= 5 ORDER BY {_GRID_ORDER}
"""

COMPOUND_PERFORMANCE = f"""
SELECT tire_compound, count(lap_time) AS lap_count,
       (sum(lap_time) * 1000)::BIGINT / (count(lap_time) * 1000) AS avg_lap_time,
       stddev_samp(lap_time) AS lap_time_consistency
FROM lap_times GROUP BY ALL HAVING lap_count > 0 AND tire_compound IS NOT NULL
ORDER BY {_COMPOUND_ORDER}
"""

ALL_POSITION_CHANGES = f"""
SELECT race_name, driver_name, count(*) AS position_changes, min(lap_time) AS fastest_lap
FROM (SELECT race_id, driver_id, lap_time, {_GAIN} AS gain FROM lap_times)
JOIN races USING (race_id) JOIN drivers USING (driver_id)
WHERE gain <> 0 GROUP BY ALL ORDER BY {_CHANGE_ORDER}
"""
POSITION_CHANGES = f"{ALL_POSITION_CHANGES} LIMIT 20"

STINT_LENGTH_SUMMARY = f"""
WITH {STINTS}
SELECT CASE WHEN grouping(circuit_name) = 1 THEN 'compound'
            WHEN grouping(season_id) = 1 THEN 'circuit' ELSE 'season' END AS level,
       tire_compound, circuit_name, season_id, count(*) AS stints, avg(stint_length) AS avg_length,
       median(stint_length::DOUBLE) AS median_length, max(stint_length) AS max_length
FROM stints JOIN races USING (race_id) WHERE tire_compound IS NOT NULL
GROUP BY tire_compound, ROLLUP (circuit_name, season_id)
"""

SQL_SCAN = f"""
SELECT team_id, team_name, count(*) AS results, count(*) FILTER (final_position = 1) AS wins,
       sum(coalesce(points, 0))::DECIMAL(18,2) AS points
FROM teams JOIN drivers USING (team_id) JOIN race_results USING (driver_id)
WHERE race_id IN (SELECT race_id FROM races WHERE season_id = {SEASON}) GROUP BY ALL
"""

RUN_STRATEGY_REPORTS = f"""
SELECT 'shortest_stints' AS report,
       row_number() OVER (ORDER BY {_STINT_ORDER})::INTEGER AS list_order,
       driver_name AS subject, race_name AS context, avg_stint_length AS value
FROM ({SHORTEST_STINTS})
UNION ALL SELECT 'undercut_effectiveness', row_number() OVER (ORDER BY {_GAIN_ORDER})::INTEGER,
       driver_name, race_name, avg_positions_gained
FROM ({UNDERCUT_EFFECTIVENESS})
UNION ALL SELECT 'qualifying_vs_race', row_number() OVER (ORDER BY {_GRID_ORDER})::INTEGER,
       driver_name, team_name, avg_positions_gained
FROM ({QUALIFYING_VS_RACE})
UNION ALL SELECT 'compound_performance', row_number() OVER (ORDER BY {_COMPOUND_ORDER})::INTEGER,
       tire_compound, NULL, avg_lap_time
FROM ({COMPOUND_PERFORMANCE})
UNION ALL SELECT 'position_changes', row_number() OVER (ORDER BY {_CHANGE_ORDER})::INTEGER,
       driver_name, race_name, position_changes
FROM ({POSITION_CHANGES})
"""

EXPORT_CSV = f"""
SELECT 'tire_strategies' AS report,
       row_number() OVER (ORDER BY {_STINT_ORDER})::INTEGER AS record_number,
       race_name, driver_name, tire_compound, avg_stint_length AS value,
       count(*) OVER () AS row_count
FROM ({TIRE_STRATEGIES})
UNION ALL SELECT 'undercut_masters',
       row_number() OVER (ORDER BY avg_positions_gained DESC, driver_name)::INTEGER,
       NULL, driver_name, NULL, avg_positions_gained, count(*) OVER ()
FROM ({UNDERCUT_MASTERS})
"""

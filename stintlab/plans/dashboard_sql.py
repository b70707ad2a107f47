"""DuckDB reference SQL for the dashboard queries."""

from stintlab.plans import defaults
from stintlab.plans.shared_sql import STINTS

_NAMED_STINTS = f"""{STINTS}, named AS (
    SELECT stints.*, driver_name FROM stints JOIN drivers USING (driver_id)
)"""
_STINT_NAME = "driver_name || ' - ' || coalesce(tire_compound, 'None')"
_TIE_BREAKERS = "start_lap, driver_name, driver_id"

RACE_LIST = """
SELECT race_id, race_name, circuit_name, race_date,
       row_number() OVER (ORDER BY race_date DESC NULLS FIRST, race_id) AS list_order
FROM races
"""

DRIVER_LIST = """
SELECT driver_id, driver_name, team_id,
       row_number() OVER (ORDER BY driver_name, driver_id) AS list_order
FROM drivers
"""

RACE_STINTS = f"""
WITH {_NAMED_STINTS}
SELECT race_id, driver_id, stint_number, driver_name, tire_compound, start_lap, end_lap,
       stint_length, avg_lap_time,
       row_number() OVER (PARTITION BY race_id ORDER BY {_TIE_BREAKERS})::INTEGER AS list_order
FROM named
"""

RACE_LAPS = """
SELECT lap_id, race_id, driver_name, lap_number, lap_time, position, tire_compound, tire_life,
       row_number() OVER (PARTITION BY race_id ORDER BY lap_number, driver_name, lap_id)::INTEGER
           AS list_order
FROM lap_times JOIN drivers USING (driver_id) WHERE race_id IS NOT NULL
"""

STINT_TIMELINE = f"""
WITH {_NAMED_STINTS}, chart_columns AS (
    SELECT race_id, driver_name, row_number() OVER (
        PARTITION BY race_id ORDER BY min(start_lap), driver_name)::INTEGER AS driver_order
    FROM named GROUP BY race_id, driver_name
)
SELECT race_id, driver_id, stint_number, driver_name, driver_order, start_lap AS base,
       stint_length AS height,
       CASE tire_compound WHEN 'SOFT' THEN 'red' WHEN 'MEDIUM' THEN 'yellow'
            WHEN 'HARD' THEN 'white' WHEN 'INTERMEDIATE' THEN 'green' WHEN 'WET' THEN 'blue'
            ELSE 'gray' END AS color,
       {_STINT_NAME} AS name,
       coalesce(tire_compound, 'None') || '<br>Laps ' || start_lap || '-' || end_lap AS label
FROM named JOIN chart_columns USING (race_id, driver_name)
"""

LAP_TIME_TRACE = """
SELECT race_id, driver_name, count(*)::INTEGER AS points,
       list(lap_number ORDER BY lap_number, lap_id) AS lap_numbers,
       list(lap_time::DOUBLE ORDER BY lap_number, lap_id) AS lap_seconds
FROM lap_times JOIN drivers USING (driver_id) WHERE race_id IS NOT NULL GROUP BY ALL
"""

FASTEST_STINT = f"""
WITH {_NAMED_STINTS}
SELECT race_id, driver_name, tire_compound, start_lap, avg_lap_time FROM named
WHERE avg_lap_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY avg_lap_time, {_TIE_BREAKERS}) = 1
"""

LONGEST_STINT = f"""
WITH {_NAMED_STINTS}
SELECT race_id, driver_name, tire_compound, start_lap, stint_length FROM named
QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY stint_length DESC, {_TIE_BREAKERS}) = 1
"""

MOST_AGGRESSIVE = f"""
WITH {_NAMED_STINTS}
SELECT race_id, driver_name, sum(stint_length) / count(*) AS avg_stint_length
FROM named GROUP BY race_id, driver_name
QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY avg_stint_length, driver_name) = 1
"""

COMPOUND_USAGE = f"""
WITH {_NAMED_STINTS}
SELECT race_id, driver_name,
       count(*) FILTER (tire_compound = 'HARD') AS hard,
       count(*) FILTER (tire_compound = 'INTERMEDIATE') AS intermediate,
       count(*) FILTER (tire_compound = 'MEDIUM') AS medium,
       count(*) FILTER (tire_compound = 'SOFT') AS soft,
       count(*) FILTER (tire_compound = 'WET') AS wet,
       count(*) - hard - intermediate - medium - soft - wet AS other
FROM named WHERE tire_compound IS NOT NULL GROUP BY race_id, driver_name
"""

DASHBOARD_SELECTION = f"""
WITH {STINTS}
SELECT race_id, driver_id, race_name, driver_name, sum(stint_length)::BIGINT AS laps,
       count(*) AS stints, min(avg_lap_time) AS best_stint_time,
       coalesce(best_stint_time = min(best_stint_time) OVER (PARTITION BY race_id), false)
           AS is_fastest
FROM stints JOIN races USING (race_id) JOIN drivers USING (driver_id)
WHERE season_id = {defaults.SEASON} AND circuit_name = '{defaults.CIRCUIT}'
  AND (driver_id IN {list(defaults.FAVOURITE_DRIVERS)}
       OR driver_number BETWEEN {defaults.CAR_NUMBERS[0]} AND {defaults.CAR_NUMBERS[1]})
GROUP BY race_id, driver_id, race_name, driver_name
"""

DASHBOARD_REFRESH = f"""
SELECT race_id, 'Fastest Stint' AS card, {_STINT_NAME} AS headline,
       'Avg Lap: ' || round(avg_lap_time::DECIMAL(24,9), 2) || 's' AS detail
FROM ({FASTEST_STINT})
UNION ALL SELECT race_id, 'Longest Stint', {_STINT_NAME}, stint_length || ' laps'
FROM ({LONGEST_STINT})
UNION ALL SELECT race_id, 'Most Aggressive Strategy', driver_name,
       'Avg stint: ' || round(avg_stint_length::DECIMAL(24,9), 1) || ' laps'
FROM ({MOST_AGGRESSIVE})
"""

RACE_PAGE = f"""
WITH shown AS (
    SELECT race_id FROM ({RACE_LIST}) SEMI JOIN ({RACE_LAPS}) USING (race_id)
    ORDER BY list_order LIMIT 1
)
SELECT race_id, 'race_stints' AS dataset, list_order, driver_name, tire_compound, start_lap,
       end_lap, avg_lap_time AS seconds
FROM ({RACE_STINTS}) SEMI JOIN shown USING (race_id)
UNION ALL
SELECT race_id, 'race_laps', list_order, driver_name, tire_compound, lap_number, lap_number,
       lap_time::DOUBLE
FROM ({RACE_LAPS}) SEMI JOIN shown USING (race_id)
"""

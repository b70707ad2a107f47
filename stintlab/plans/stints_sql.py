"""DuckDB reference SQL for the stint and position queries."""

from stintlab.plans.shared_sql import LAPS, STINTS

SEGMENT_STINTS = f"""
WITH {STINTS}
SELECT race_id, driver_id, lap_number, tire_compound, stint_number, row_number() OVER (
    PARTITION BY race_id, driver_id, stint_number ORDER BY lap_number)::INTEGER AS lap_in_stint
FROM stint_laps
"""

BUILD_STINTS = f"WITH {STINTS} SELECT * FROM stints"

TIRE_SET_STINTS = f"""
WITH {LAPS}, marked AS (
    SELECT *, CASE
        WHEN lag(lap_number) OVER drive IS NULL THEN 'start'
        WHEN tire_compound IS DISTINCT FROM lag(tire_compound) OVER drive THEN 'compound'
        WHEN tire_life > 0 AND tire_life < lag(tire_life) OVER drive THEN 'tire_reset' END AS cause
    FROM laps WINDOW drive AS (PARTITION BY race_id, driver_id ORDER BY lap_number)
), numbered AS (
    SELECT *, count(cause) OVER (PARTITION BY race_id, driver_id ORDER BY lap_number)::INTEGER
              AS stint_number
    FROM marked
)
SELECT race_id, driver_id, stint_number, max(cause) AS started_by, min(lap_number) AS start_lap,
       max(lap_number) AS end_lap, tire_compound, count(*)::INTEGER AS stint_length,
       avg(lap_time) AS avg_lap_time
FROM numbered GROUP BY ALL
"""

POSITION_MOVES = """
SELECT lap_id, race_id, driver_id, lap_number,
       lag(position) OVER (PARTITION BY race_id, driver_id ORDER BY lap_number, lap_id)
           AS prev_position,
       position, TRY_CAST(prev_position::BIGINT - position AS INTEGER) AS positions_gained
FROM lap_times WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
QUALIFY prev_position <> position
"""

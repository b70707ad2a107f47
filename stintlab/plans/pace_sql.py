"""DuckDB reference SQL for the pace queries, with exact values for the approximate queries."""

SECTOR_BESTS = """
WITH bests AS (
    SELECT race_id, driver_id,
           min(sector1_time) FILTER (sector1_time > 0) AS best_s1,
           min(sector2_time) FILTER (sector2_time > 0) AS best_s2,
           min(sector3_time) FILTER (sector3_time > 0) AS best_s3,
           min(lap_time) FILTER (lap_time > 0) AS best_lap,
           (best_s1 + best_s2 + best_s3)::DECIMAL(12,3) AS ideal_lap
    FROM lap_times WHERE race_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY race_id, driver_id
)
SELECT *, (best_lap - ideal_lap)::DECIMAL(12,3) AS time_left,
       if(ideal_lap IS NULL, NULL, 1 + (
           SELECT count(*) FROM bests b WHERE b.race_id = a.race_id AND b.ideal_lap < a.ideal_lap
       ))::INTEGER AS ideal_rank
FROM bests a
"""

EXACT_COMPOUND_REACH = """
SELECT tire_compound, season_id, count(*) AS laps, count(DISTINCT race_id) AS races,
       count(DISTINCT driver_id) AS drivers, count(DISTINCT (race_id, driver_id)) AS entries
FROM lap_times JOIN races USING (race_id)
WHERE driver_id IS NOT NULL AND tire_compound IS NOT NULL GROUP BY tire_compound, ROLLUP (season_id)
"""

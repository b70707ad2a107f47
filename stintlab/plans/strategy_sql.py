"""DuckDB reference SQL for the strategy queries, using pairwise comparisons between cars."""

from stintlab.plans.shared_sql import LAPS, STINTS, STOPS, WEAR_LAPS

_STRATEGIES = """strategies AS (
    SELECT race_id, driver_id, (count(*) - 1)::INTEGER AS stops,
           string_agg(coalesce(tire_compound, '?'), '>' ORDER BY stint_number) AS strategy
    FROM stints GROUP BY ALL
)"""

_COMPLETE_DRIVES = """complete AS (
    SELECT race_id, driver_id, count(*) AS laps, sum(lap_time)::DECIMAL(18,3) AS total_time,
           max(tire_life) AS max_tire_life, stddev_samp(lap_time) AS lap_time_sd,
           count(*) * sum(ms * ms) - sum(ms) * sum(ms) AS scatter
    FROM (
        SELECT *, (lap_time * 1000)::HUGEINT AS ms,
               count(DISTINCT lap_number) OVER (PARTITION BY race_id) AS race_laps
        FROM laps
    ) GROUP BY race_id, driver_id HAVING count(lap_time) = max(race_laps)
)"""

STRATEGY_COMPARISON = f"""
WITH {STINTS}, {_STRATEGIES}, {_COMPLETE_DRIVES}, means AS (
    SELECT race_id, strategy, stops, count(*) AS drivers,
           (sum(total_time) * 1000)::BIGINT / (count(*) * 1000) AS avg_total_time
    FROM strategies JOIN complete USING (race_id, driver_id) GROUP BY ALL
)
SELECT *, avg_total_time - min(avg_total_time) OVER (PARTITION BY race_id) AS gap,
       rank() OVER (PARTITION BY race_id ORDER BY avg_total_time)::INTEGER AS strategy_rank
FROM means
"""

PARETO_STRATEGIES = f"""
WITH {LAPS}, {_COMPLETE_DRIVES},
measured AS (SELECT * FROM complete WHERE laps > 1 AND max_tire_life IS NOT NULL)
SELECT race_id, driver_id, total_time, max_tire_life, lap_time_sd FROM measured a
WHERE NOT EXISTS (
    SELECT 1 FROM measured b
    WHERE b.race_id = a.race_id AND b.total_time <= a.total_time
      AND b.max_tire_life <= a.max_tire_life AND b.scatter <= a.scatter
      AND (b.total_time < a.total_time OR b.max_tire_life < a.max_tire_life
           OR b.scatter < a.scatter)
)
"""

FREQUENT_STRATEGIES = f"""
WITH {STINTS}, {_STRATEGIES}
SELECT strategy, count(*) AS uses, (SELECT count(*) FROM strategies) AS total
FROM strategies GROUP BY strategy HAVING count(*) * 100 >= (SELECT count(*) FROM strategies)
"""

PIT_WINDOWS = f"""
WITH {STINTS}, windows AS (
    SELECT race_id, a.tire_compound AS from_compound, b.tire_compound AS to_compound,
           a.end_lap AS pit_lap, count(*) AS stops,
           sum(earlier.position - later.position) / count(*) AS avg_gain
    FROM stints a JOIN stints b USING (race_id, driver_id)
    JOIN laps earlier USING (race_id, driver_id) JOIN laps later USING (race_id, driver_id)
    WHERE b.stint_number = a.stint_number + 1 AND a.tire_compound <> b.tire_compound
      AND earlier.lap_number = a.end_lap::BIGINT - 1 AND earlier.position > 0
      AND later.lap_number = a.end_lap::BIGINT + 3 AND later.position > 0
    GROUP BY ALL
)
SELECT *, rank() OVER (
    PARTITION BY race_id, from_compound, to_compound ORDER BY avg_gain DESC)::INTEGER AS window_rank
FROM windows
"""

PIT_STOP_LOSS = f"""
WITH {LAPS}, {STOPS},
usual AS (SELECT race_id, driver_id, median(lap_time::DOUBLE) AS usual_lap FROM laps GROUP BY ALL)
SELECT circuit_name, count(*) AS stops, median(two_laps - 2 * usual_lap) AS median_loss,
       avg(two_laps - 2 * usual_lap) AS avg_loss
FROM stops JOIN usual USING (race_id, driver_id) JOIN races USING (race_id)
WHERE two_laps IS NOT NULL GROUP BY ALL
"""

ONE_STOP_WINDOWS = f"""
WITH {WEAR_LAPS}, lines AS (
    SELECT race_id, tire_compound, regr_intercept(y, tire_life) AS c0,
           regr_slope(y, tire_life) AS c1, max(tire_life) AS oldest
    FROM wear_laps WHERE is_quick AND tire_compound IN ('SOFT', 'MEDIUM', 'HARD')
    GROUP BY ALL HAVING count(DISTINCT tire_life) > 1
), runs AS (
    SELECT race_id, tire_compound, laps, age::INTEGER AS length,
           sum(c0 + c1 * age) OVER (PARTITION BY race_id, tire_compound ORDER BY age) AS time
    FROM (
        SELECT *, unnest(generate_series(1, least(oldest, laps))) AS age FROM lines
        JOIN (SELECT race_id, count(DISTINCT lap_number) AS laps FROM lap_times GROUP BY ALL)
        USING (race_id)
    )
), near_best AS (
    SELECT race_id, a.tire_compound AS from_compound, b.tire_compound AS to_compound,
           a.length AS pit_lap, a.time + 22 + b.time AS total
    FROM runs a JOIN runs b USING (race_id) WHERE b.length = a.laps - a.length
    QUALIFY total <= min(total) OVER (PARTITION BY race_id, from_compound, to_compound) + 1
)
SELECT race_id, from_compound, to_compound, min(pit_lap) AS opens, max(pit_lap) AS closes,
       min(total) AS total_time
FROM (
    SELECT *, pit_lap - row_number() OVER (
        PARTITION BY race_id, from_compound, to_compound ORDER BY pit_lap) AS run
    FROM near_best
) GROUP BY race_id, from_compound, to_compound, run
"""

OVERTAKES_BY_TRACK = f"""
WITH {LAPS}, moves AS (
    SELECT race_id, b.lap_number, a.position AS earlier, b.position AS later,
           b.tire_life = a.tire_life::BIGINT + 1 AS old_tires
    FROM laps a JOIN laps b USING (race_id, driver_id)
    WHERE b.lap_number = a.lap_number::BIGINT + 1 AND a.position > 0 AND b.position > 0
), pairs AS (
    SELECT race_id, true AS passed, a.old_tires AND b.old_tires AS old_tires
    FROM moves a JOIN moves b USING (race_id, lap_number)
    WHERE a.earlier > b.earlier AND a.later < b.later
)
SELECT circuit_name, count(DISTINCT race_id) AS races, count(passed) AS passes,
       count(*) FILTER (old_tires) AS old_tire_passes,
       count(passed) / count(DISTINCT race_id) AS passes_per_race
FROM races LEFT JOIN pairs USING (race_id) GROUP BY circuit_name
"""

UNDERCUT_DUELS = f"""
WITH {LAPS}, {STOPS}, duels AS (
    SELECT s.race_id, s.driver_id AS attacker_id, s.lap_number AS attacker_lap,
           d.driver_id AS defender_id, min(reply.lap_number) AS defender_lap
    FROM stops s
    JOIN laps a ON a.race_id = s.race_id AND a.driver_id = s.driver_id
               AND a.lap_number = s.lap_number::BIGINT - 1
    JOIN laps d ON d.race_id = a.race_id AND d.lap_number = a.lap_number
               AND d.position = a.position::BIGINT - 1 AND d.position > 0
    JOIN stops reply ON reply.race_id = d.race_id AND reply.driver_id = d.driver_id
                    AND reply.lap_number >= s.lap_number
    GROUP BY ALL
)
SELECT u.*, if(a.position > 0 AND d.position > 0, a.position < d.position, NULL) AS succeeded
FROM duels u
LEFT JOIN laps a ON a.race_id = u.race_id AND a.driver_id = attacker_id
                AND a.lap_number = defender_lap::BIGINT + 2
LEFT JOIN laps d ON d.race_id = u.race_id AND d.driver_id = defender_id
                AND d.lap_number = defender_lap::BIGINT + 2
WHERE defender_lap::BIGINT - attacker_lap BETWEEN 1 AND 5
"""

RACE_GAPS = f"""
WITH {LAPS}, traces AS (
    SELECT race_id, driver_id, a.lap_number, sum(b.lap_time)::DECIMAL(18,3) AS elapsed
    FROM laps a JOIN laps b USING (race_id, driver_id)
    WHERE b.lap_number BETWEEN 1 AND a.lap_number AND b.lap_time > 0
    GROUP BY ALL HAVING count(*) = a.lap_number
)
SELECT *, row_number() OVER on_track::INTEGER AS running_order,
       (elapsed - min(elapsed) OVER on_track)::DECIMAL(18,3) AS gap_to_leader,
       (elapsed - lag(elapsed) OVER on_track)::DECIMAL(18,3) AS gap_ahead
FROM traces WINDOW on_track AS (PARTITION BY race_id, lap_number ORDER BY elapsed, driver_id)
"""

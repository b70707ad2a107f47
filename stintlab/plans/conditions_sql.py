"""DuckDB reference SQL for the track condition queries."""

from stintlab.plans.shared_sql import CORRECTED_TIME, LAPS, STOPS


def _periods_sql(condition: str) -> str:
    return f"""
WITH {LAPS}, {STOPS}, changes AS (
    SELECT race_id, driver_id, lap_number::BIGINT AS lap_number FROM stops
    UNION
    SELECT race_id, driver_id, a.lap_number FROM laps a JOIN laps b USING (race_id, driver_id)
    WHERE b.lap_number = a.lap_number::BIGINT + 1 AND a.tire_compound != b.tire_compound
), visits AS (
    SELECT l.*, (entered.race_id IS NOT NULL)::INTEGER + coalesce(
               exited.race_id IS NOT NULL OR tire_life = 1 AND l.lap_number > 1, false)::INTEGER
           AS pit_visits
    FROM laps l
    LEFT JOIN changes entered USING (race_id, driver_id, lap_number)
    LEFT JOIN (SELECT * REPLACE (lap_number + 1 AS lap_number) FROM changes) exited
        USING (race_id, driver_id, lap_number)
), field AS (
    SELECT race_id, lap_number, median((lap_time * 1000)::DOUBLE) FILTER (lap_time > 0) AS pace,
           count(*) FILTER (tire_compound IN ('INTERMEDIATE', 'WET'))
               > count(*) FILTER (tire_compound IN ('SOFT', 'MEDIUM', 'HARD')) AS wet,
           count(stopped) AS stops, count(*) FILTER (lap_time > 0) AS cars,
           median(((lap_time - 22 * pit_visits) * 1000)::DOUBLE) FILTER (lap_time > 0) AS on_track
    FROM visits
    LEFT JOIN (SELECT *, true AS stopped FROM stops) USING (race_id, driver_id, lap_number)
    GROUP BY ALL
), chosen AS (
    SELECT *, median(pace) FILTER (NOT wet) OVER (PARTITION BY race_id) AS usual
    FROM field QUALIFY {condition}
)
SELECT race_id, min(lap_number) AS start_lap, max(lap_number) AS end_lap,
       avg(pace / usual) AS slowdown, sum(stops)::BIGINT AS stops
FROM (
    SELECT *, lap_number - row_number() OVER (PARTITION BY race_id ORDER BY lap_number) AS run
    FROM chosen
) GROUP BY race_id, run
"""


def _residual_sql(column: str) -> str:
    """Return SQL for the residual of ``column`` regressed on tire life, per drive and compound."""
    slope = f"if(var_pop(life) OVER own > 0, regr_slope({column}, life) OVER own, 0)"
    return f"{column} - regr_avgy({column}, life) OVER own - {slope} * (life - avg(life) OVER own)"


SAFETY_CAR_PERIODS = _periods_sql(
    "NOT wet AND cars >= 3 AND on_track * 100 > usual * 115"
)

WET_PERIODS = _periods_sql("wet")

TRAFFIC_COST = f"""
WITH {LAPS}, ends AS (
    SELECT race_id, driver_id, lap_number::BIGINT + 1 AS lap_number, position::BIGINT AS place,
           if(count(*) FILTER (lap_time > 0) OVER so_far = lap_number, sum(lap_time) OVER so_far,
              NULL) AS elapsed
    FROM laps WHERE lap_number >= 1
    WINDOW so_far AS (PARTITION BY race_id, driver_id ORDER BY lap_number)
), traced AS (
    SELECT *, if(lap_time > 0, (({CORRECTED_TIME}) * 1000)::DOUBLE, NULL) AS ms,
           CASE WHEN place = 1 THEN 3
                WHEN lag(place) OVER field = place - 1 AND elapsed >= lag(elapsed) OVER field
                THEN elapsed - lag(elapsed) OVER field END AS gap
    FROM laps LEFT JOIN ends USING (race_id, driver_id, lap_number) WHERE lap_number >= 1
    WINDOW field AS (PARTITION BY race_id, lap_number ORDER BY place, driver_id)
), normal AS (
    SELECT * FROM traced
    QUALIFY abs(ms - median(ms) OVER (PARTITION BY race_id, driver_id, tire_compound)) < 3000
        AND tire_life > 0
), marked AS (
    SELECT *, CASE WHEN gap < 1 THEN 1 WHEN gap >= 3 THEN 0 END AS close,
           if(close IS NULL, NULL, tire_life) AS life
    FROM normal WHERE lap_number > 1
), remainders AS (
    SELECT *, {_residual_sql("ms")} AS ms_left, {_residual_sql("close")} AS close_left
    FROM marked WINDOW own AS (PARTITION BY race_id, driver_id, tire_compound)
)
SELECT circuit_name, count(*) FILTER (close = 1) AS traffic_laps,
       count(*) FILTER (close = 0) AS clear_laps, count(*) - count(gap) AS unmeasured_laps,
       if(sum(close_left ** 2) > 1e-6, regr_slope(ms_left, close_left) / 1000, NULL) AS seconds_lost
FROM remainders JOIN races USING (race_id) GROUP BY circuit_name
"""

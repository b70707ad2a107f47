"""DuckDB reference SQL for the tire degradation and fuel queries."""

from stintlab.plans.shared_sql import CORRECTED_TIME, STINTS, WEAR_LAPS

FUEL_CORRECTED_LAPS = """
SELECT lap_id, race_id, driver_id, lap_number, lap_time,
       greatest(0, 100 - 1.6 * (lap_number::BIGINT - 1))::DOUBLE AS fuel_kg,
       fuel_kg * 0.03 AS penalty, lap_time::DOUBLE - penalty AS corrected_time
FROM lap_times
"""


def _wear_regression_sql(y: str) -> str:
    return f"""
WITH {WEAR_LAPS}
SELECT race_id, tire_compound, count(*) AS n,
       if(count(DISTINCT tire_life) > 1, regr_intercept({y}, tire_life), NULL) AS c0,
       if(count(DISTINCT tire_life) > 1, regr_slope({y}, tire_life), NULL) AS c1,
       if(count(DISTINCT tire_life) > 1 AND count(DISTINCT y) > 1, corr({y}, tire_life) ** 2, NULL)
           AS r2
FROM wear_laps WHERE is_quick GROUP BY ALL
"""


DEGRADATION_LINEAR = _wear_regression_sql("y")

DEGRADATION_EXPONENTIAL = _wear_regression_sql("ln(y)")

# Partial regression: regress y and x^2 on x, then take c2 as the slope between their residuals.
DEGRADATION_QUADRATIC = f"""
WITH {WEAR_LAPS}, centred AS (
    SELECT race_id, tire_compound, y, avg(tire_life) OVER g AS centre, tire_life - centre AS x
    FROM wear_laps WHERE is_quick WINDOW g AS (PARTITION BY race_id, tire_compound)
), remainders AS (
    SELECT *, y - regr_intercept(y, x) OVER g - regr_slope(y, x) OVER g * x AS y_left,
           x * x - regr_intercept(x * x, x) OVER g - regr_slope(x * x, x) OVER g * x AS square_left
    FROM centred WINDOW g AS (PARTITION BY race_id, tire_compound)
    QUALIFY count(DISTINCT x) OVER g >= 3
), curved AS (
    SELECT *, regr_slope(y_left, square_left) OVER (PARTITION BY race_id, tire_compound) AS c2
    FROM remainders
), fits AS (
    SELECT race_id, tire_compound, max(centre) AS m, max(c2) AS c2,
           regr_intercept(y - c2 * x * x, x) AS a, regr_slope(y - c2 * x * x, x) AS b,
           if(count(DISTINCT y) > 1, 1 - var_pop(y_left - c2 * square_left) / var_pop(y), NULL)
               AS r2
    FROM curved GROUP BY race_id, tire_compound
)
SELECT race_id, tire_compound, n, a - b * m + c2 * m * m AS c0, b - 2 * c2 * m AS c1, c2, r2
FROM (SELECT race_id, tire_compound, count(*) AS n FROM centred GROUP BY ALL)
LEFT JOIN fits USING (race_id, tire_compound)
"""

WEAR_CURVE_CHART = f"""
WITH {WEAR_LAPS}, fitted AS (
    SELECT race_id, tire_compound, tire_life, y, l.n, l.c0 + l.c1 * tire_life AS linear_time,
           q.c0 + (q.c1 + q.c2 * tire_life) * tire_life AS quadratic_time,
           exp(e.c0 + e.c1 * tire_life) AS exponential_time
    FROM wear_laps
    JOIN ({DEGRADATION_LINEAR}) l USING (race_id, tire_compound)
    JOIN ({DEGRADATION_QUADRATIC}) q USING (race_id, tire_compound)
    JOIN ({DEGRADATION_EXPONENTIAL}) e USING (race_id, tire_compound)
    WHERE is_quick
), contest AS (
    SELECT race_id, tire_compound,
           if(n > 2, sum((y - linear_time) ** 2) / (n - 2), NULL) AS of_line,
           if(n > 2, sum((y - exponential_time) ** 2) / (n - 2), NULL) AS of_growth,
           if(n > 3, sum((y - quadratic_time) ** 2) / (n - 3), NULL) AS of_parabola,
           least(of_line, of_growth, of_parabola) + 1e-6 AS bar
    FROM fitted GROUP BY race_id, tire_compound, n
)
SELECT race_id, tire_compound, tire_life, count(*) AS laps, avg(y) AS mean_time,
       max(linear_time) AS linear_time, max(quadratic_time) AS quadratic_time,
       max(exponential_time) AS exponential_time,
       CASE WHEN of_line <= bar THEN 'linear' WHEN of_growth <= bar THEN 'exponential'
            WHEN of_parabola <= bar THEN 'quadratic' END AS best_model
FROM fitted JOIN contest USING (race_id, tire_compound) GROUP BY ALL
"""

FITTED_VS_ACTUAL = f"""
WITH {WEAR_LAPS}
SELECT lap_id, race_id, driver_id, lap_number, is_quick, y AS actual,
       c0 + c1 * tire_life AS fitted, actual - fitted AS residual
FROM wear_laps JOIN ({DEGRADATION_LINEAR}) USING (race_id, tire_compound)
"""

FUEL_EFFECT = """
WITH kept AS (
    SELECT circuit_name, race_id, tire_compound, lap_time, tire_life,
           greatest(0, 1000 - 16 * (lap_number::BIGINT - 1)) AS tenths
    FROM lap_times JOIN races USING (race_id)
    WHERE tire_compound IS NOT NULL AND tire_life > 0 AND lap_time > 0
    QUALIFY lap_time <= 1.07 * min(lap_time) OVER (PARTITION BY race_id, tire_compound)
), centred AS (
    SELECT circuit_name, (tenths - avg(tenths) OVER g) / 10 AS f,
           tire_life - avg(tire_life) OVER g AS l, lap_time::DOUBLE - avg(lap_time) OVER g AS t
    FROM kept WINDOW g AS (PARTITION BY race_id, tire_compound)
), sums AS (
    SELECT circuit_name, count(*) AS n, sum(f * f) AS ff, sum(f * l) AS fl, sum(l * l) AS ll,
           sum(f * t) AS ft, sum(l * t) AS lt,
           if(fl * fl < (1 - 1e-11) * ff * ll, ff * ll - fl * fl, NULL) AS determinant
    FROM centred GROUP BY circuit_name
)
SELECT circuit_name, n, (ft * ll - lt * fl) / determinant AS sec_per_kg,
       (lt * ff - ft * fl) / determinant AS wear_rate
FROM sums
"""

STINT_METRICS = f"""
WITH {STINTS}, marked AS (
    SELECT *, ({CORRECTED_TIME})::DOUBLE AS y, tire_life > 0 AND lap_time <= 1.07 * min(lap_time)
        OVER (PARTITION BY race_id, driver_id, stint_number) AS counts
    FROM stint_laps
)
SELECT race_id, driver_id, stint_number, tire_compound, count(lap_time) AS timed_laps,
       avg(lap_time) AS mean_time, min(lap_time) AS best_time, stddev_samp(lap_time) AS sd_time,
       if(count(DISTINCT tire_life) FILTER (counts) > 1,
          regr_slope(y, tire_life) FILTER (counts), NULL) AS wear_rate
FROM marked GROUP BY ALL
"""

TRACK_PROFILE = f"""
WITH {WEAR_LAPS}
SELECT circuit_name, tire_compound, length_km, corners, grip, count(*) AS laps,
       if(isfinite(length_km) AND length_km > 0, avg(y) / length_km, NULL) AS sec_per_km,
       if(count(DISTINCT tire_life) > 1, regr_slope(y, tire_life), NULL) AS wear_rate
FROM wear_laps JOIN races USING (race_id) LEFT JOIN circuits USING (circuit_name)
WHERE is_quick GROUP BY circuit_name, tire_compound, length_km, corners, grip
"""

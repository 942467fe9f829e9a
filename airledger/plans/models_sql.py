"""DuckDB SQL equivalent of the calibration in :mod:`airledger.plans.models`, using successive simple regressions."""

from airledger.plans.avo_archive_sql import AVO_COMPILE_SQL
from airledger.plans.fidas_archive_sql import FIDAS_COMPILE_SQL

AVO_CALIBRATION_FIT_SQL = f"""
WITH hours AS (
    FROM (SELECT station_id, date_trunc('hour', dtm) AS h, median(val) * 1000 AS y
          FROM ({FIDAS_COMPILE_SQL}) WHERE code = '62' AND isfinite(val) GROUP BY ALL)
    JOIN (SELECT station_id, date_trunc('hour', dtm) AS h, median(pm25::DOUBLE) FILTER (isfinite(pm25)) AS x,
              median(hm::DOUBLE) FILTER (isfinite(hm)) AS u
          FROM ({AVO_COMPILE_SQL}) JOIN stations ON site = avo_site WHERE granularity = 'hourly' GROUP BY ALL)
    USING (station_id, h) WHERE x IS NOT NULL AND u IS NOT NULL
), apart AS (
    SELECT *, x - u * regr_slope(x, u) OVER w AS own_x, u - x * regr_slope(u, x) OVER w AS own_u,
        count(*) OVER w >= 10 AND min(x) OVER w < max(x) OVER w AND min(u) OVER w < max(u) OVER w
            AND abs(corr(x, u) OVER w) <= 0.9999 AS solvable
    FROM hours WINDOW w AS (PARTITION BY station_id)
), sloped AS (
    SELECT *, if(solvable, regr_slope(y, own_x) OVER w, NULL) AS slope_pm25,
        if(solvable, regr_slope(y, own_u) OVER w, NULL) AS slope_humidity,
        y - slope_pm25 * x - slope_humidity * u AS rest
    FROM apart WINDOW w AS (PARTITION BY station_id)
)
SELECT station_id, count(*) AS n_hours, avg(rest) AS intercept, max(slope_pm25) AS slope_pm25,
    max(slope_humidity) AS slope_humidity, sqrt(avg((y - x) ^ 2)) AS rmse_before, stddev_pop(rest) AS rmse_after
FROM sloped GROUP BY station_id
"""

"""DuckDB SQL equivalents of the jobs in :mod:`airledger.plans.diurnal` that have exact results."""

from airledger.plans.report_sql import HOURLY_REPORT_SQL

DAY_TYPE_DATASETS_SQL = f"""
SELECT station_id, scenario, dtm, hour(dtm)::INT AS hour_of_day, (isodow(dtm) - 1)::INT AS day_of_week,
    r.* EXCLUDE (station_id, dtm)
FROM ({HOURLY_REPORT_SQL}) r
JOIN (VALUES ('all', 1, 7), ('weekdays', 1, 5), ('weekend', 6, 7), ('sunday', 7, 7)) s(scenario, first_day, last_day)
    ON isodow(dtm) BETWEEN first_day AND last_day
"""

HOUR_SHARE_SQL = f"""
SELECT station_id, scenario, hour_of_day, count(*) AS n_rows, n_rows / any_value(in_scenario) AS share_of_scenario,
    n_rows / any_value(in_total) AS share_of_total
FROM (SELECT *, count(*) OVER (PARTITION BY station_id, scenario) AS in_scenario,
          count(DISTINCT dtm) OVER (PARTITION BY station_id) AS in_total
      FROM ({DAY_TYPE_DATASETS_SQL}))
GROUP BY station_id, scenario, hour_of_day
"""

_WITH_FENCES_SQL = f"""(
SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
    CASE WHEN val < fence_low - 1e-9 THEN 'low' WHEN val > fence_high + 1e-9 THEN 'high' END AS side
FROM (SELECT *, quantile_cont(val, 0.25) OVER box AS q1, quantile_cont(val, 0.75) OVER box AS q3
      FROM ({DAY_TYPE_DATASETS_SQL}) UNPIVOT (val FOR variable IN (pm1, pm25, pm10, ir880))
      WINDOW box AS (PARTITION BY station_id, scenario, variable, hour_of_day)))"""

DIURNAL_BOX_REPORT_SQL = f"""
SELECT station_id, scenario, variable, hour_of_day, count(*) AS n_values, q1, median(val) AS median_value, q3,
    least(q1, min(val) FILTER (side IS NULL)) AS whisker_low,
    greatest(q3, max(val) FILTER (side IS NULL)) AS whisker_high, count(side) AS n_outliers
FROM {_WITH_FENCES_SQL} GROUP BY station_id, scenario, variable, hour_of_day, q1, q3
"""

DIURNAL_OUTLIERS_SQL = f"""
SELECT station_id, scenario, variable, dtm, val, fence_low, fence_high, side FROM {_WITH_FENCES_SQL} WHERE side IS NOT NULL
"""

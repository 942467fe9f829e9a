"""DuckDB SQL equivalents of :mod:`airledger.plans.report`."""

from airledger.instruments.forms_sql import CHANNELS, build_select_list
from airledger.plans.ae31_sql import AE31_COMPILE_SQL
from airledger.plans.avo_archive_sql import AVO_COMPILE_SQL

DUST = ["pm1", "pm25", "pm10"]
CHANNEL_MEDIANS = build_select_list(
    "median({name}::DOUBLE) FILTER (isfinite({name})) / 1000 AS {name}", CHANNELS
)

HOURLY_REPORT_SQL = f"""
SELECT *
FROM (SELECT station_id, date_trunc('hour', dtm - INTERVAL 1 SECOND) AS dtm, {CHANNEL_MEDIANS}
      FROM ({AE31_COMPILE_SQL}) GROUP BY ALL)
FULL JOIN (SELECT station_id, dtm, {build_select_list("median({name}::DOUBLE) FILTER (isfinite({name})) AS {name}", DUST)}
           FROM ({AVO_COMPILE_SQL}) JOIN stations ON site = avo_site WHERE granularity = 'hourly' GROUP BY ALL)
USING (station_id, dtm)
"""

REPORT_PERIOD_SQL = f"""
SELECT station_id, min(dtm) AS first_dtm, max(dtm) AS last_dtm, count(*) AS n_rows, count(soot) AS n_black_carbon,
    count(dust) AS n_dust, count(soot + dust) AS n_both, max(soot) AS max_black_carbon, max(dust) AS max_dust
FROM (SELECT *, greatest({build_select_list("{name}", CHANNELS)}) AS soot, greatest(pm1, pm25, pm10) AS dust
      FROM ({HOURLY_REPORT_SQL}))
GROUP BY ALL
"""

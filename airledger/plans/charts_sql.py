"""DuckDB SQL equivalents of the jobs in :mod:`airledger.plans.charts` that have exact results."""

from airledger.instruments.forms_sql import CHANNELS, build_select_list
from airledger.plans.report_sql import DUST, HOURLY_REPORT_SQL

_VALUES_SQL = f"""
SELECT *, list_position([{build_select_list("'{name}'", CHANNELS + DUST)}], variable) AS place
FROM ({HOURLY_REPORT_SQL}) UNPIVOT (val FOR variable IN ({build_select_list("{name}", CHANNELS + DUST)}))
"""

SCALED_TIME_SERIES_SQL = f"""
SELECT station_id, dtm,
    CASE WHEN a > 0 AND b > 0 THEN pow(10, round_even(log10(a / b), 0)) ELSE 1 END AS scale_factor,
    {build_select_list("{name}", CHANNELS)}, {build_select_list("{name} * scale_factor AS {name}_scaled", DUST)}
FROM (SELECT *, max(greatest({build_select_list("{name}", CHANNELS)})) OVER (PARTITION BY station_id) AS a,
          max(greatest(pm1, pm25, pm10)) OVER (PARTITION BY station_id) AS b
      FROM ({HOURLY_REPORT_SQL}))
"""

SCATTER_MATRIX_POINTS_SQL = f"""
WITH vals AS ({_VALUES_SQL})
SELECT station_id, dtm, x.variable AS x_variable, y.variable AS y_variable, x.val AS x_value, y.val AS y_value
FROM vals x JOIN vals y USING (station_id, dtm) WHERE x.place < y.place
"""

_FIT_CONDITION = (
    "n_pairs >= 3 AND count(DISTINCT x_value) > 1 AND count(DISTINCT y_value) > 1"
)

REPORT_CORRELATIONS_SQL = f"""
SELECT station_id, x_variable, y_variable, count(*) AS n_pairs,
    if({_FIT_CONDITION}, corr(y_value, x_value), NULL) AS correlation,
    if({_FIT_CONDITION}, regr_slope(y_value, x_value), NULL) AS slope,
    if({_FIT_CONDITION}, regr_intercept(y_value, x_value), NULL) AS intercept
FROM ({SCATTER_MATRIX_POINTS_SQL}) GROUP BY station_id, x_variable, y_variable
"""

SCATTER_MATRIX_HISTOGRAMS_SQL = f"""
SELECT station_id, variable, if(hi = lo, 0, least(floor(20 * (val - lo) / (hi - lo) + 1e-9), 19))::INT AS bin_no,
    lo + bin_no * (hi - lo) / 20 AS bin_low, bin_low + (hi - lo) / 20 AS bin_high, count(*) AS n_values
FROM (SELECT *, min(val) OVER w AS lo, max(val) OVER w AS hi
      FROM ({_VALUES_SQL}) WINDOW w AS (PARTITION BY station_id, variable))
GROUP BY station_id, variable, bin_no, lo, hi
"""

"""DuckDB SQL equivalents of the jobs in :mod:`airledger.plans.fidas_analysis` that have exact results."""

from airledger.plans.fidas_archive_sql import (
    COMPILED_ROWS_SQL,
    FIDAS_COMPILE_SQL,
    FILE_COLUMNS_SQL,
)

FIDAS_FIELD_LABELS_SQL = f"""
SELECT station_id, code, n_values, code_from, field_label, field_unit
FROM (SELECT station_id, code, sum(n_values)::BIGINT AS n_values FROM ({FILE_COLUMNS_SQL}) GROUP BY ALL)
LEFT JOIN fidas_fields ON regexp_full_match(code, '[0-9]{{1,9}}')
    AND try_cast(code AS INT) BETWEEN code_from AND coalesce(code_to, 2147483647)
QUALIFY row_number() OVER (PARTITION BY station_id, code ORDER BY code_from DESC) = 1
"""

FIDAS_FIELD_SERIES_SQL = f"""
SELECT station_id, dtm, val, field_label, field_unit
FROM ({FIDAS_COMPILE_SQL})
LEFT JOIN (FROM fidas_fields WHERE 59 BETWEEN code_from AND coalesce(code_to, 59) ORDER BY code_from DESC LIMIT 1)
    ON true
WHERE code = '59'
"""

FIDAS_PROFILE_SQL = f"""
SELECT station_id, code, count(v) AS n_values, count(*) - count(v) AS n_not_finite,
    any_value(n_rows) - count(*) AS n_null, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
    quantile_cont(v, 0.25) AS q1, median(v) AS median_value, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (SELECT *, if(isfinite(val), val, NULL) AS v FROM ({FIDAS_COMPILE_SQL}))
JOIN (SELECT station_id, count(*) AS n_rows FROM ({COMPILED_ROWS_SQL}) GROUP BY ALL) USING (station_id)
GROUP BY station_id, code
"""

FIDAS_SIZE_DISTRIBUTION_SQL = f"""
SELECT *, if(sum(mean_count) OVER w > 0, mean_count / sum(mean_count) OVER w, NULL) AS share
FROM (SELECT station_id, date_trunc('hour', dtm) AS hour_start, try_cast(code AS INT) - 110 AS bin_no,
          count(*) AS n_values, avg(val) AS mean_count
      FROM ({FIDAS_COMPILE_SQL})
      WHERE isfinite(val) AND regexp_full_match(code, '[1-9][0-9]{{2,8}}') AND bin_no >= 0 GROUP BY ALL)
WINDOW w AS (PARTITION BY station_id, hour_start)
"""

FIDAS_DAILY_SCREENED_SQL = f"""
SELECT station_id, dtm::DATE AS obs_date, code, count(*) FILTER (NOT alarmed) AS n_used,
    count(*) FILTER (alarmed) AS n_alarmed, avg(val) FILTER (NOT alarmed) * 1000 AS mean_ug,
    max(val) FILTER (NOT alarmed) * 1000 AS max_ug
FROM (SELECT *, bool_or(regexp_full_match(code, '[0-7]') AND val <> 0) OVER (PARTITION BY station_id, dtm) AS alarmed
      FROM ({FIDAS_COMPILE_SQL}) WHERE isfinite(val))
WHERE regexp_full_match(code, '6[1-5]') GROUP BY ALL
"""

"""DuckDB SQL equivalents of the jobs in :mod:`airledger.plans.fidas_archive`."""

from airledger.instruments.forms_sql import to_utc
from airledger.plans.fidas_records_sql import MINUTE_MEDIANS_SQL

COMPILED_ROWS_SQL = f"""
WITH cells AS (
    SELECT row_id, station_id, {to_utc("dtm")} AS dtm, unnest(cells, recursive := true), generate_subscripts(cells, 1) AS n
    FROM (SELECT *, row_number() OVER () AS row_id FROM fidas_archive WHERE dtm IS NOT NULL)
), filled AS (
    SELECT row_id, station_id, dtm, code, arg_max(val, n) AS val
    FROM cells WHERE code IS NOT NULL AND val IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT station_id, dtm, list_sort(list({{code: code, val: val}})) AS content
FROM filled GROUP BY row_id, station_id, dtm
"""

FIDAS_COMPILE_SQL = f"SELECT station_id, dtm, unnest(content, recursive := true) FROM ({COMPILED_ROWS_SQL})"

FILE_COLUMNS_SQL = """
SELECT station_id, file_path, code, count(val) AS n_values
FROM (SELECT station_id, file_path, unnest(cells, recursive := true) FROM fidas_archive)
WHERE code IS NOT NULL GROUP BY ALL
"""

FIDAS_FILE_SHAPES_SQL = f"""
SELECT station_id, file_path, n_rows, count(code) AS n_codes, count(code) FILTER (n_values = 0) AS n_empty_codes,
    n_without_time, first_dtm, last_dtm
FROM (SELECT station_id, file_path, count(*) AS n_rows, count(*) - count(dtm) AS n_without_time,
          {to_utc("min(dtm)")} AS first_dtm, {to_utc("max(dtm)")} AS last_dtm
      FROM fidas_archive GROUP BY ALL)
LEFT JOIN ({FILE_COLUMNS_SQL}) USING (station_id, file_path)
GROUP BY ALL
"""

FIDAS_SCHEMA_DRIFT_SQL = f"""
WITH files AS (
    SELECT station_id, file_path,
        first_value(file_path) OVER (PARTITION BY station_id ORDER BY min(dtm) NULLS LAST, file_path) AS baseline_path
    FROM fidas_archive GROUP BY station_id, file_path
), found AS (
    SELECT station_id, file_path, code, baseline_path FROM files JOIN ({FILE_COLUMNS_SQL}) USING (station_id, file_path)
), expected AS (
    SELECT f.station_id, f.file_path, code, baseline_path
    FROM files f JOIN ({FILE_COLUMNS_SQL}) c ON c.station_id = f.station_id AND c.file_path = f.baseline_path
)
SELECT *, 'added' AS difference FROM (FROM found EXCEPT FROM expected)
UNION ALL
SELECT *, 'missing' FROM (FROM expected EXCEPT FROM found)
"""

FIDAS_ARCHIVE_UPSERT_SQL = f"""
WITH merged AS (
    SELECT station_id, dtm, content, bool_or(stored) AS was_stored, bool_or(NOT stored) AS was_offered
    FROM (SELECT *, true AS stored FROM ({COMPILED_ROWS_SQL})
          UNION ALL
          SELECT station_id, minute_start, list_sort(list({{code: code, val: median_value}})), false
          FROM ({MINUTE_MEDIANS_SQL}) GROUP BY station_id, minute_start)
    GROUP BY ALL
)
SELECT station_id, date_trunc('hour', dtm) AS hour_start, count(*) FILTER (was_stored) AS n_before,
    count(*) FILTER (was_offered) AS n_new, count(*) AS n_after,
    len(list_distinct(flatten(list([cell.code for cell in content])))) AS n_codes
FROM merged GROUP BY ALL
"""

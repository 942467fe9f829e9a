"""DuckDB reference queries for :mod:`airledger.plans.avo_archive`."""

from airledger.instruments.forms_sql import (
    build_select_list,
    parse_portal_timestamp,
    to_utc,
)

_ARCHIVE_ROWS_SQL = rf"""(
SELECT *, nullif(rtrim(part.site, '_'), '') AS site, if(site IS NULL, NULL, part.granularity) AS granularity,
    if(site IS NULL, NULL, part.digits) AS file_key,
    coalesce({to_utc("ts_time")}, {to_utc("dtm")}, {parse_portal_timestamp("ts_text")}) AS row_time
FROM (SELECT *, regexp_extract(file_path, '([^/]*)_avo_(instant|hourly|daily|monthly)-([0-9]+)_*\.parquet$',
                               ['site', 'granularity', 'digits']) AS part
      FROM avo_archive))"""

AVO_COMPILE_SQL = f"""
SELECT DISTINCT site, granularity, row_time AS dtm, {build_select_list("{name}::FLOAT AS {name}", ["co2", "pm1", "pr", "hm", "tp"])},
    pm25_conc::FLOAT AS pm25, pm10_conc::FLOAT AS pm10
FROM {_ARCHIVE_ROWS_SQL} WHERE site IN (SELECT avo_site FROM stations) AND row_time IS NOT NULL
"""

AVO_FILE_CATALOG_SQL = f"""
SELECT file_path, site, granularity, file_key, coalesce(site IN (SELECT avo_site FROM stations), false) AS listed,
    CASE WHEN bool_or(ts_time IS NOT NULL) THEN 'timestamp' WHEN bool_or(dtm IS NOT NULL) THEN 'text_and_dtm'
         ELSE 'text' END AS vintage,
    count(*) AS n_rows, count(*) - count(row_time) AS n_without_time,
    min(row_time) AS first_dtm, max(row_time) AS last_dtm
FROM {_ARCHIVE_ROWS_SQL} GROUP BY file_path, site, granularity, file_key
"""

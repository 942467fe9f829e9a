"""DuckDB SQL equivalents of the jobs in :mod:`airledger.plans.logs`."""

from airledger.instruments.forms_sql import PARSED_LOG_SQL, trim_whitespace

LOG_ENTRIES_SQL = f"""
WITH lines AS (
    SELECT *, max(seq) FILTER (is_entry) OVER (PARTITION BY station_id ORDER BY seq) AS entry_seq
    FROM ({PARSED_LOG_SQL})
), details AS (
    SELECT station_id, entry_seq, string_agg(line_text, chr(10) ORDER BY seq) AS detail, count(*) AS n
    FROM lines WHERE NOT is_entry AND {trim_whitespace("line_text")} <> '' GROUP BY ALL
)
SELECT station_id, seq, dtm, log_level, logger, message, detail, coalesce(n, 0) AS n_detail_lines
FROM lines LEFT JOIN details USING (station_id, entry_seq) WHERE is_entry
"""

LOG_ERRORS_IN_PERIOD_SQL = f"""
SELECT station_id, seq, dtm, log_level, logger, message
FROM ({PARSED_LOG_SQL}) WHERE is_entry AND is_error AND dtm >= '2021-01-13' AND dtm < '2025-01-01'
"""

LOG_ERROR_SUMMARY_SQL = f"""
SELECT log_level, logger, pattern, count(*) AS n_entries, count(DISTINCT station_id) AS n_stations,
    min(received_at) AS first_at, max(received_at) AS last_at,
    first(station_id ORDER BY at_station DESC, station_id) AS top_station_id
FROM (SELECT *, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern,
          count(*) OVER (PARTITION BY log_level, logger, pattern, station_id) AS at_station
      FROM ({PARSED_LOG_SQL}) WHERE is_entry AND (is_error OR log_level = 'WARNING'))
GROUP BY ALL
"""

COLLECTOR_RUNS_SQL = f"""
SELECT station_id, run_no, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n_entries,
    count(*) FILTER (is_error) AS n_errors, arg_max(message, seq) FILTER (is_error) AS last_error
FROM (SELECT *, count(*) FILTER (starts_with(message, '== Start')) OVER (PARTITION BY station_id ORDER BY seq) run_no
      FROM ({PARSED_LOG_SQL}) WHERE is_entry)
GROUP BY ALL
"""

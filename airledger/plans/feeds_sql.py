"""DuckDB SQL equivalents of the jobs in :mod:`airledger.plans.feeds`."""

from airledger.instruments.forms_sql import PARSED_LOG_SQL, feed, trim_whitespace

FIDAS_INCOMPLETE_DATAGRAMS_SQL = f"""
SELECT station_id, date_trunc('hour', received_at) AS hour_start, count(*) AS n_datagrams,
    count(*) FILTER ({trim_whitespace("payload")} = '') AS n_empty,
    count(*) FILTER ({trim_whitespace("payload")} <> '' AND NOT contains(payload, '>')) AS n_incomplete,
    count(*) FILTER (contains(payload, '>')) AS n_closing, 1 - n_closing / n_datagrams AS incomplete_share
FROM {feed("fidas_datagrams")} GROUP BY station_id, hour_start
"""

FEED_GAPS_SQL = f"""
WITH heard(station_id, instrument, received_at, line) AS (
    SELECT station_id, 'fidas', received_at, payload FROM {feed("fidas_datagrams")}
    UNION ALL
    SELECT station_id, instrument, received_at, line_text
    FROM {feed("serial_lines")} WHERE instrument IN ('aurora', 'ae31')
    UNION ALL
    SELECT station_id, 'ozone', received_at, reply FROM {feed("ozone_replies")} WHERE cmd = 'lr00'
), slots AS (
    SELECT DISTINCT station_id, instrument, if(instrument = 'ae31', 5, 1) AS step,
        time_bucket(to_minutes(step), received_at) AS slot
    FROM heard WHERE {trim_whitespace("line")} <> ''
)
SELECT station_id, instrument, slot + to_minutes(step) AS gap_start,
    lead(slot) OVER (PARTITION BY station_id, instrument ORDER BY slot) AS gap_end,
    date_diff('minute', gap_start, gap_end) // step AS n_slots
FROM slots QUALIFY n_slots > 0
"""

GAPS_WITH_ERRORS_SQL = f"""
SELECT g.station_id, instrument, gap_start, gap_end, count(*) FILTER (is_error) AS n_errors,
    count(*) FILTER (starts_with(message, '== Start')) AS n_restarts,
    first(message ORDER BY dtm, seq) FILTER (is_error) AS first_error
FROM ({FEED_GAPS_SQL}) g
LEFT JOIN (FROM ({PARSED_LOG_SQL}) WHERE is_entry) e
    ON e.station_id = g.station_id AND dtm >= gap_start - INTERVAL 5 MINUTE AND dtm < gap_end + INTERVAL 5 MINUTE
GROUP BY ALL
"""

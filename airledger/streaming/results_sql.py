"""DuckDB SQL for the expected output of the streaming jobs once their feeds are fully processed."""

from airledger.instruments.forms_sql import (
    AURORA_VALUES,
    AVO_MEASURES,
    CHANNELS,
    FRAMES_SQL,
    OZONE_POLLS_SQL,
    PARSED_LOG_SQL,
    PULL_ELEMENTS_SQL,
    validate_ae31_lines,
    build_select_list,
    feed,
    trim_whitespace,
)
from airledger.plans.aurora_sql import AURORA_READINGS_SQL
from airledger.plans.fidas_records_sql import MINUTE_MEDIANS_SQL
from airledger.plans.report_sql import CHANNEL_MEDIANS

_ROW_NO = (
    "row_number() OVER (PARTITION BY station_id, file_name ORDER BY seq) AS row_no"
)

AE31_ACQUISITION_SQL = f"""
SELECT station_id, seq, date_trunc('second', received_at) AS dtm, strftime(dtm, 'ae31-%Y%m%d%H.csv') AS file_name,
    {_ROW_NO}, strftime(dtm, '%Y-%m-%dT%H:%M:%S,') || {trim_whitespace("line_text")} AS stored_line
FROM {feed("serial_lines")} WHERE instrument = 'ae31'
"""

OZONE_ACQUISITION_SQL = f"""
SELECT station_id, seq, date_trunc('second', received_at) AS dtm, strftime(dtm, '49i-%Y%m%d%H.dat') AS file_name,
    {_ROW_NO}, strftime(dtm, '%Y-%m-%d %H:%M:%S ') || tidied AS stored_line
FROM ({OZONE_POLLS_SQL})
"""

_AURORA_MEANS_EXPR = f"""
date_trunc('minute', max(r.dtm)) + to_minutes((second(max(r.dtm)) >= 30)::INT) AS dtm, count(*) AS n_readings,
{build_select_list("avg({name}) AS {name}", AURORA_VALUES)}, last(r.dio_state ORDER BY r.dtm, seq) AS last_dio_state
"""

AURORA_ACQUISITION_SQL = f"""
SELECT station_id, date_trunc('minute', r.dtm) AS minute_start, {_AURORA_MEANS_EXPR}
FROM ({AURORA_READINGS_SQL}) r GROUP BY station_id, minute_start
"""

_FROM_VALID_FRAMES = f"FROM ({FRAMES_SQL}) WHERE well_formed"


def _build_closed_minutes_sql(source_sql: str, time_col: str) -> str:
    return f"""(
    SELECT station_id, date_trunc('minute', {time_col}) AS minute_start
    FROM (SELECT *, max({time_col}) OVER (PARTITION BY station_id ORDER BY seq DESC) AS newest_after FROM ({source_sql}))
    WHERE minute_start + INTERVAL 11 MINUTE <= newest_after)"""


STREAM_AURORA_CLOSED_MINUTES_SQL = f"""
FROM (SELECT station_id, date_trunc('minute', received_at) AS minute_start, {_AURORA_MEANS_EXPR}
      FROM ({AURORA_READINGS_SQL}) r GROUP BY station_id, minute_start)
SEMI JOIN {_build_closed_minutes_sql(AURORA_READINGS_SQL, "received_at")} USING (station_id, minute_start)
"""

STREAM_FIDAS_CLOSED_MINUTES_SQL = f"""
FROM ({MINUTE_MEDIANS_SQL}) SEMI JOIN {_build_closed_minutes_sql(_FROM_VALID_FRAMES, "dtm")} USING (station_id, minute_start)
"""

FIDAS_ACQUISITION_SQL = f"SELECT *, strftime(minute_start, '%Y%m%d%H') AS hour_key FROM ({MINUTE_MEDIANS_SQL})"

STREAM_FIDAS_REASSEMBLY_SQL = FRAMES_SQL

AVO_PULL_UPSERT_SQL = f"""
SELECT DISTINCT station_id, site, granularity,
    if(granularity = 'monthly', strftime(received_at, '%Y%m'), strftime(received_at, '%Y%m%d')) AS file_key,
    * EXCLUDE (station_id, site, granularity, seq, received_at, n)
FROM ({PULL_ELEMENTS_SQL}) WHERE dtm IS NOT NULL
"""

STREAM_AVO_DEDUP_SQL = f"""
SELECT DISTINCT site, granularity, dtm, {AVO_MEASURES} FROM ({PULL_ELEMENTS_SQL}) WHERE dtm IS NOT NULL
"""

STATION_ACQUISITION_SQL = f"""
WITH archived(station_id, instrument, dtm) AS (
    SELECT DISTINCT station_id, 'fidas', minute_start FROM ({FIDAS_ACQUISITION_SQL})
    UNION ALL SELECT station_id, 'aurora', minute_start FROM ({AURORA_ACQUISITION_SQL})
    UNION ALL SELECT station_id, 'ae31', dtm FROM ({AE31_ACQUISITION_SQL})
    UNION ALL SELECT station_id, 'ozone', dtm FROM ({OZONE_ACQUISITION_SQL})
    UNION ALL SELECT station_id, 'avo', dtm FROM ({AVO_PULL_UPSERT_SQL})
)
SELECT station_id, instrument, count(dtm) AS archived_rows, min(dtm) AS first_dtm, max(dtm) AS last_dtm
FROM (SELECT DISTINCT station_id, unnest(instruments) AS instrument FROM stations)
LEFT JOIN archived USING (station_id, instrument)
WHERE instrument IN ('fidas', 'aurora', 'ae31', 'ozone', 'avo') GROUP BY ALL
"""

STATION_INTERVAL_FILES_SQL = f"""
WITH filed(station_id, instrument, name, filed_at, dtm) AS (
    SELECT station_id, 'aurora', 'aurora3000-%s.csv', minute_start, dtm FROM ({AURORA_ACQUISITION_SQL})
    UNION ALL SELECT station_id, 'ae31', 'ae31-%s.csv', dtm, dtm FROM ({AE31_ACQUISITION_SQL})
    UNION ALL SELECT station_id, 'ozone', '49i-%s.dat', dtm, dtm FROM ({OZONE_ACQUISITION_SQL})
), cut AS (
    SELECT *, if(reporting_minutes > 0 AND 1440 % reporting_minutes = 0, reporting_minutes, 60) AS minutes,
        time_bucket(to_minutes(minutes), filed_at) AS interval_start,
        strftime(interval_start, '%Y%m%d%H%M')[:if(minutes = 1440, 8, if(minutes % 60 = 0, 10, 12))] AS file_key
    FROM filed JOIN stations USING (station_id) WHERE list_contains(instruments, instrument)
)
SELECT station_id, instrument, interval_start, minutes AS interval_minutes, printf(name, file_key) AS file_name,
    count(*) AS n_rows, min(dtm) AS first_dtm, max(dtm) AS last_dtm
FROM cut GROUP BY ALL
"""

# Each input row is staged at its feed's first subsequent rollover past the end of the row's hour, if there is one.
FINISHED_FILE_STAGING_SQL = f"""
WITH arrivals AS (
    SELECT 'datagrams' AS feed, station_id, seq, received_at FROM {feed("fidas_datagrams")}
    UNION ALL SELECT 'lines', station_id, seq, received_at FROM {feed("serial_lines")}
    UNION ALL SELECT 'replies', station_id, seq, received_at FROM {feed("ozone_replies")}
), rollovers AS (
    FROM arrivals QUALIFY date_trunc('hour', received_at) > max(received_at) OVER (
        PARTITION BY feed, station_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), inputs(feed, instrument, station_id, seq, hour_start) AS (
    SELECT 'datagrams', 'fidas', station_id, seq, date_trunc('hour', dtm) {_FROM_VALID_FRAMES}
    UNION ALL SELECT 'lines', 'aurora', station_id, seq, date_trunc('hour', dtm) FROM ({AURORA_READINGS_SQL})
    UNION ALL SELECT 'lines', 'ae31', station_id, seq, date_trunc('hour', dtm) FROM ({AE31_ACQUISITION_SQL})
    UNION ALL SELECT 'replies', 'ozone', station_id, seq, date_trunc('hour', dtm) FROM ({OZONE_ACQUISITION_SQL})
), staged AS (
    SELECT *, (SELECT min(received_at) FROM rollovers r WHERE r.feed = i.feed AND r.station_id = i.station_id
               AND r.seq > i.seq AND r.received_at >= hour_start + INTERVAL 1 HOUR) AS staged_at
    FROM inputs i
)
SELECT station_id, instrument, hour_start, (row_number() OVER so_far)::INT AS revision,
    CASE WHEN staged_at IS NULL THEN 'open' WHEN revision = 1 THEN 'complete' ELSE 'corrected' END AS state, staged_at,
    (sum(count(*)) OVER so_far)::BIGINT AS n_inputs, max(seq) AS last_seq
FROM staged GROUP BY station_id, instrument, hour_start, staged_at
WINDOW so_far AS (PARTITION BY station_id, instrument, hour_start ORDER BY staged_at NULLS LAST)
"""

STATION_DELIVERY_SQL = rf"""
WITH files(station_id, instrument, file_name, n_rows) AS (
    SELECT station_id, instrument, file_name[:-5] || '.zip', n_rows FROM ({STATION_INTERVAL_FILES_SQL})
    UNION ALL SELECT station_id, 'fidas', 'fidas-' || hour_key || '.parquet', count(DISTINCT minute_start)
    FROM ({FIDAS_ACQUISITION_SQL}) GROUP BY station_id, hour_key
    UNION ALL SELECT station_id, 'avo', site || '_avo_' || granularity || '-' || file_key || '.parquet', count(*)
    FROM ({AVO_PULL_UPSERT_SQL}) GROUP BY station_id, site, granularity, file_key
), mapped AS (
    SELECT files.*, CASE WHEN remote_root IS NOT NULL THEN array_to_string(
        [part for part in regexp_split_to_array(remote_root, '[/\\]') if part NOT IN ('', '.')]
        || [CASE instrument WHEN 'aurora' THEN 'aurora3000' WHEN 'ozone' THEN '49i' ELSE instrument END, file_name],
        '/') END AS remote_path
    FROM files JOIN stations USING (station_id) WHERE list_contains(instruments, instrument)
)
SELECT * EXCLUDE (sent), if(sent, 'done', 'unmapped') AS first_status, sent::INT AS attempts, NOT sent AS still_staged
FROM (SELECT *, count(remote_path) OVER (PARTITION BY remote_path) = 1 AS sent FROM mapped)
"""

LOG_FILE_ROUTING_SQL = f"""
SELECT station_id, seq, dtm, log_level, logger, message
FROM ({PARSED_LOG_SQL}) WHERE is_entry AND (is_error OR (to_logfile AND log_level IN ('INFO', 'WARNING')))
"""

LOG_TOPIC_RELAY_SQL = f"SELECT station_id, seq, line_text AS message_text FROM ({PARSED_LOG_SQL}) WHERE is_entry"

_STORED_LINES = (
    f"(SELECT station_id, stored_line AS line_text FROM ({AE31_ACQUISITION_SQL}))"
)

STREAM_AE31_HOURLY_MEDIAN_SQL = f"""
SELECT station_id, date_trunc('hour', dtm - INTERVAL 1 SECOND) AS hour_start, count(*) AS n_lines, {CHANNEL_MEDIANS}
FROM (SELECT *, {build_select_list("try_cast(f[{n} + 4] AS FLOAT) AS {name}", CHANNELS)}
      FROM {validate_ae31_lines(_STORED_LINES)} WHERE reason IS NULL)
GROUP BY ALL
"""

STREAM_AURORA_LATE_ROWS_SQL = f"""
SELECT station_id, date_trunc('minute', dtm) AS minute_start, count(*) FILTER (NOT late) AS n_on_time,
    count(*) FILTER (late) AS n_late, avg(ssp2) FILTER (NOT late) AS mean_ssp2
FROM (SELECT *, received_at > dtm + INTERVAL 10 MINUTE AS late FROM ({AURORA_READINGS_SQL})) GROUP BY ALL
"""

STREAM_OZONE_LATEST_SQL = f"""
WITH polls AS ({OZONE_POLLS_SQL})
SELECT station_id, n_polls, n_failed, seq, dtm_instrument, flags, o3
FROM (SELECT station_id, count(*) AS n_polls, count(*) FILTER (NOT is_record) AS n_failed FROM polls GROUP BY ALL)
LEFT JOIN (FROM polls WHERE is_record
           QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY dtm_instrument DESC, seq DESC) = 1)
USING (station_id)
"""

STREAM_SILENCE_ALERTS_SQL = f"""
WITH lines AS {feed("serial_lines")}
SELECT station_id, instrument, received_at AS last_heard_at,
    lead(received_at) OVER (PARTITION BY station_id, instrument ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT station_id, instrument, received_at FROM lines WHERE {trim_whitespace("line_text")} <> '')
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM lines)) > last_heard_at + INTERVAL 10 MINUTE
"""

STREAM_LIVE_ALIGNMENT_SQL = f"""
SELECT station_id, minute_start, coalesce(a.n, 0) AS n_aurora, coalesce(o.n, 0) AS n_ozone, mean_ssp2, mean_o3
FROM (SELECT station_id, date_trunc('minute', received_at) AS minute_start, count(*) AS n,
          avg(ssp2) FILTER (isfinite(ssp2)) AS mean_ssp2
      FROM ({AURORA_READINGS_SQL}) GROUP BY ALL) a
FULL JOIN (SELECT station_id, date_trunc('minute', received_at) AS minute_start, count(*) AS n,
               avg(o3) FILTER (isfinite(o3)) AS mean_o3
           FROM ({OZONE_POLLS_SQL}) WHERE is_record GROUP BY ALL) o
USING (station_id, minute_start)
"""

"""DuckDB SQL equivalents of the jobs in :mod:`airledger.plans.fidas_records`."""

from airledger.instruments.forms_sql import (
    FRAMES_SQL,
    NUMBER_PATTERN,
    WHITESPACE_SQL,
    build_select_list,
    feed,
    trim_whitespace,
)

FIDAS_RECORD_VALUES_SQL = f"""
WITH bodies AS (
    SELECT *, string_split(regexp_replace(regexp_extract(frame_text, '<([^>]*)>', 1), '^sendVal', ''), ';') AS pieces,
        regexp_extract(frame_text, '^[0-9]+')::BIGINT AS record_id, frame_text[-2:] AS checksum
    FROM ({FRAMES_SQL}) WHERE well_formed
), pairs AS (
    SELECT *, trim(split_part(piece, '=', 1), {WHITESPACE_SQL}) AS code, trim(piece[strpos(piece, '=') + 1:], {WHITESPACE_SQL}) AS sent
    FROM (SELECT * EXCLUDE (pieces, frame_text), unnest(pieces) AS piece, generate_subscripts(pieces, 1) n FROM bodies)
    WHERE contains(piece, '=')
)
SELECT station_id, seq, frame_no, code, dtm, record_id, checksum,
    arg_max(if(regexp_full_match(sent, '{NUMBER_PATTERN}'), try_cast(sent AS DOUBLE), 'NaN'::DOUBLE), n) AS val
FROM pairs GROUP BY ALL
"""

_TAIL_EXPR = (
    "regexp_replace(string_agg(payload, '' ORDER BY seq), '(?s)^.*>[0-9a-fA-F]{2}', '')"
)

FIDAS_QUARANTINE_SQL = f"""
SELECT station_id, seq, frame_no,
    if(contains(frame_text, '<') AND regexp_full_match(trim(split_part(frame_text, '<', 1), {WHITESPACE_SQL}), '[0-9]{{1,18}}'),
       'torn', 'bad_id') AS reason,
    frame_text
FROM ({FRAMES_SQL}) WHERE NOT well_formed
UNION ALL
SELECT station_id, max(seq), 0, 'unfinished', {trim_whitespace(_TAIL_EXPR)} AS tail
FROM {feed("fidas_datagrams")} GROUP BY station_id HAVING tail <> ''
"""

MINUTE_MEDIANS_SQL = f"""
SELECT station_id, minute_start, code, len(vals) AS n_values,
    (vals[(n_values + 1) // 2] + vals[n_values // 2 + 1]) / 2 AS median_value
FROM (SELECT station_id, date_trunc('minute', dtm) AS minute_start, code, list_sort(list(val)) AS vals
      FROM ({FIDAS_RECORD_VALUES_SQL}) GROUP BY ALL)
"""

_MAIN_FIELD_TEMPLATE = (
    "any_value(median_value) FILTER (code = (59 + {n})::VARCHAR) AS {name}"
)

FIDAS_MINUTE_BACKFILL_SQL = f"""
SELECT station_id, minute_start, n_records, count(*) AS n_codes,
    {build_select_list(_MAIN_FIELD_TEMPLATE, ["cn", "pm1", "pm25", "pm4", "pm10", "pm_total"])}
FROM ({MINUTE_MEDIANS_SQL})
JOIN (SELECT station_id, date_trunc('minute', dtm) AS minute_start, count(DISTINCT (seq, frame_no)) AS n_records
      FROM ({FIDAS_RECORD_VALUES_SQL}) GROUP BY ALL) USING (station_id, minute_start)
GROUP BY ALL
"""

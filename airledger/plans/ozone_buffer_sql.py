"""DuckDB SQL equivalents of the jobs in :mod:`airledger.plans.ozone_buffer`."""

from airledger.instruments.forms_sql import (
    OZONE_POLLS_SQL,
    OZONE_VALUES,
    CLEANED_REPLIES_SQL,
    parse_ozone_records,
    tokens,
)

_FETCHED_LINES_SQL = f"""(
SELECT station_id, seq, download_at, unnest(pieces) AS piece, generate_subscripts(pieces, 1)::INT AS line_no
FROM (SELECT *, string_split(tidied, chr(10)) AS pieces,
          last_value(if(cmd = 'no of lrec', received_at, NULL) IGNORE NULLS)
              OVER (PARTITION BY station_id ORDER BY seq) AS download_at
      FROM ({CLEANED_REPLIES_SQL}))
WHERE regexp_full_match(cmd, 'lrec [0-9]+ [0-9]+'))"""

OZONE_BUFFER_BACKFILL_SQL = f"""
SELECT station_id, seq, line_no, download_at, dtm_instrument, {OZONE_VALUES}
FROM {parse_ozone_records(_FETCHED_LINES_SQL, tokens("piece"))} WHERE is_record
"""

OZONE_BACKFILL_MERGE_SQL = f"""
SELECT station_id, dtm_instrument, origin, seq, {OZONE_VALUES},
    count(DISTINCT ({OZONE_VALUES})) OVER (PARTITION BY station_id, dtm_instrument) AS n_versions
FROM (SELECT *, 'buffer' AS origin FROM ({OZONE_BUFFER_BACKFILL_SQL})
      UNION ALL BY NAME
      SELECT *, 'poll' AS origin FROM ({OZONE_POLLS_SQL}) WHERE is_record)
QUALIFY row_number() OVER (PARTITION BY station_id, dtm_instrument ORDER BY origin DESC, seq DESC, line_no DESC) = 1
"""

OZONE_LAST_RECORDS_SQL = f"""
SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY dtm_instrument)::INT AS record_no,
    ceil(record_no / 10)::INT AS block_no, dtm_instrument, {OZONE_VALUES}
FROM (FROM ({OZONE_BACKFILL_MERGE_SQL})
      QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY dtm_instrument DESC) <= 100)
"""

OZONE_DOWNLOAD_CHECK_SQL = f"""
WITH downloads AS (
    SELECT station_id, seq, received_at, {tokens("tidied")}[1] AS word,
        lead(seq) OVER (PARTITION BY station_id ORDER BY seq) AS next_seq
    FROM ({CLEANED_REPLIES_SQL}) WHERE cmd = 'no of lrec'
)
SELECT d.station_id, d.seq, d.received_at AS download_at,
    if(regexp_full_match(word, '[0-9]{{1,18}}'), try_cast(word AS BIGINT), NULL) AS n_announced,
    count(DISTINCT (dtm_instrument, {OZONE_VALUES})) FILTER (is_record) AS n_records,
    count(*) FILTER (is_record) - n_records AS n_repeats, count(*) FILTER (NOT is_record AND len(t) > 0) AS n_bad,
    n_records >= n_announced AS is_complete
FROM downloads d LEFT JOIN {parse_ozone_records(_FETCHED_LINES_SQL, tokens("piece"))} f
    ON f.station_id = d.station_id AND f.seq > d.seq AND (f.seq < next_seq OR next_seq IS NULL)
GROUP BY d.station_id, d.seq, d.received_at, word
"""

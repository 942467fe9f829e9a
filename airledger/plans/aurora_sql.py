"""DuckDB reference queries for :mod:`airledger.plans.aurora`."""

from airledger.instruments.forms_sql import (
    VALIDATED_AURORA_SQL,
    AURORA_VALUES,
    build_select_list,
)

AURORA_READINGS_SQL = f"""
SELECT station_id, seq, received_at, dtm, {build_select_list("try_cast(f[{n} + 1] AS DOUBLE) AS {name}", AURORA_VALUES[:-1])},
    try_cast('0x' || f[13] AS BIGINT) AS dio_state
FROM ({VALIDATED_AURORA_SQL}) WHERE reason IS NULL
"""

AURORA_QUARANTINE_SQL = f"""
SELECT station_id, seq, received_at, reason, line_text FROM ({VALIDATED_AURORA_SQL}) WHERE reason IS NOT NULL
"""

AURORA_STATE_RUNS_SQL = f"""
WITH marked AS (
    SELECT *, (lag(major_state) OVER w IS DISTINCT FROM major_state OR lag(dio_state) OVER w <> dio_state
               OR dtm > lag(dtm) OVER w + INTERVAL 60 SECOND)::INT AS opens
    FROM ({AURORA_READINGS_SQL}) WINDOW w AS (PARTITION BY station_id ORDER BY dtm, seq)
)
SELECT station_id, first(seq ORDER BY dtm, seq) AS first_seq, min(dtm) AS first_dtm, max(dtm) AS last_dtm,
    major_state, dio_state, count(*) AS n_readings,
    {build_select_list("avg({name}) FILTER (isfinite({name})) AS {name}", AURORA_VALUES[:3])}
FROM (SELECT *, sum(opens) OVER (PARTITION BY station_id ORDER BY dtm, seq) AS run FROM marked)
GROUP BY station_id, run, major_state, dio_state
"""

"""DuckDB SQL equivalents of the jobs in :mod:`airledger.plans.ozone` that do not read zip files."""

from airledger.instruments.forms_sql import (
    NUMBER_PATTERN,
    CLEANED_REPLIES_SQL,
    feed,
    tokens,
)

OZONE_SPOT_VALUES_SQL = f"""
SELECT station_id, seq, received_at, if(usable, upper(t[1]), NULL) AS quantity,
    if(usable, try_cast(t[2] AS DOUBLE), NULL) AS val, if(usable, t[3], NULL) AS unit
FROM (SELECT *, {tokens("split_part(reply, '*', 1)")} AS t, len(t) >= 3 AND regexp_full_match(t[2], '{NUMBER_PATTERN}') usable
      FROM {feed("ozone_replies")} WHERE cmd = 'o3')
"""

OZONE_CONFIG_HISTORY_SQL = f"""
WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, cmd ORDER BY seq)
        - row_number() OVER (PARTITION BY station_id, cmd, tidied ORDER BY seq) AS island
    FROM ({CLEANED_REPLIES_SQL})
    WHERE tidied <> '' AND cmd IN ('mode', 'gas unit', 'temp comp', 'pres comp', 'range', 'format', 'avg time',
                                   'lrec per', 'lrec format', 'o3 coef', 'o3 bkg')
)
SELECT station_id, cmd, min(seq) AS first_seq, tidied AS setting, arg_min(received_at, seq) AS valid_from,
    lead(valid_from) OVER (PARTITION BY station_id, cmd ORDER BY first_seq) AS valid_to, count(*) AS n_replies
FROM answers GROUP BY station_id, cmd, tidied, island
"""

OZONE_SETTING_CHANGES_SQL = f"""
SELECT station_id, seq, received_at, cmd, tidied AS answer, list_contains({tokens("tidied")}, 'ok') AS acknowledged
FROM ({CLEANED_REPLIES_SQL}) WHERE cmd LIKE 'set %'
"""

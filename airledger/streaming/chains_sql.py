"""DuckDB SQL for the expected contents of the latest revisions of the nephelometer's staged files."""

from airledger.instruments.forms_sql import AURORA_VALUES, build_select_list
from airledger.plans.aurora_sql import AURORA_READINGS_SQL

# A station's last rollover is its first row in the latest hour. Readings from earlier hours that precede it are staged.
# The files store three decimals, so a mean exactly halfway between two values can round either way.
STAGED_MINUTE_MEANS_SQL = f"""
WITH last_rollovers AS (
    SELECT DISTINCT ON (station_id) station_id, seq AS rollover_seq, date_trunc('hour', received_at) AS open_hour
    FROM serial_lines ORDER BY station_id, open_hour DESC, seq
)
SELECT station_id, date_trunc('minute', max(r.dtm) + INTERVAL 30 SECOND) AS dtm,
    {build_select_list("avg({name}) AS {name}", AURORA_VALUES)}
FROM ({AURORA_READINGS_SQL}) r JOIN last_rollovers USING (station_id)
WHERE seq < rollover_seq AND r.dtm < open_hour GROUP BY station_id, date_trunc('minute', r.dtm)
"""

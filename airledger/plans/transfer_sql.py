"""DuckDB SQL equivalents of :mod:`airledger.plans.transfer`."""

from airledger.instruments.forms_sql import to_utc


def _path_segments_sql(path: str) -> str:
    return rf"[x for x in regexp_split_to_array({path}, '[/\\]') if x NOT IN ('', '.')]"


TRANSFER_RECONCILE_SQL = f"""
WITH mapped AS (
    SELECT station_id, file_path, size_bytes AS local_size,
        CASE WHEN there IS NOT NULL AND len(path) > len(here) AND path[:len(here)] = here
             THEN array_to_string(there || path[len(here) + 1:], '/') END AS remote_path
    FROM (SELECT *, {_path_segments_sql("file_path")} AS path, {_path_segments_sql("staging_root")} AS here,
              {_path_segments_sql("remote_root")} AS there
          FROM staged_files LEFT JOIN stations USING (station_id))
), listed AS (
    SELECT array_to_string({_path_segments_sql("remote_path")}, '/') AS listed_path, size_bytes AS remote_size
    FROM remote_files
    QUALIFY row_number() OVER (PARTITION BY listed_path ORDER BY listed_at DESC, size_bytes DESC NULLS LAST) = 1
)
SELECT station_id, file_path, remote_path, local_size, remote_size,
    CASE WHEN remote_path IS NULL THEN 'unmapped' WHEN listed_path IS NULL THEN 'missing'
         WHEN local_size = remote_size THEN 'done' ELSE 'size_mismatch' END AS status
FROM mapped LEFT JOIN listed ON remote_path = listed_path
"""

TRANSFER_BACKLOG_SQL = f"""
SELECT station_id, count(*) FILTER (status = 'done') AS n_done, count(*) FILTER (status = 'missing') AS n_missing,
    count(*) FILTER (status = 'size_mismatch') AS n_mismatch, count(*) FILTER (status = 'unmapped') AS n_unmapped,
    coalesce(sum(local_size) FILTER (pending), 0)::BIGINT AS pending_bytes,
    {to_utc("min(staged_at) FILTER (pending)")} AS oldest_pending_at,
    first(file_path ORDER BY staged_at, file_path) FILTER (pending) AS oldest_pending_path
FROM (SELECT *, status IN ('missing', 'size_mismatch') AS pending
      FROM ({TRANSFER_RECONCILE_SQL}) JOIN staged_files USING (station_id, file_path))
FULL JOIN stations USING (station_id)
GROUP BY ALL
"""

REMOTE_FOLDERS_MISSING_SQL = f"""
SELECT array_to_string(path[:depth], '/') AS folder, depth::INT AS depth, count(*) AS n_files
FROM (SELECT string_split(remote_path, '/') AS path, unnest(range(1, len(path))) AS depth
      FROM ({TRANSFER_RECONCILE_SQL}) WHERE status = 'missing')
WHERE path[:depth] NOT IN (
    SELECT known[:n] FROM (SELECT {_path_segments_sql("remote_path")} known, unnest(range(1, len(known))) n FROM remote_files))
GROUP BY ALL
"""

TRANSFER_TIMETABLE_SQL = f"""
SELECT station_id, time_bucket(step, {to_utc("staged_at")}) + step AS due_at, count(*) AS n_files,
    coalesce(sum(local_size), 0)::BIGINT AS total_bytes, count(*) FILTER (status <> 'done') AS n_not_arrived
FROM (SELECT *, to_minutes(if(1440 % nullif(greatest(reporting_minutes, 0), 0) = 0, reporting_minutes, 60)) AS step
      FROM ({TRANSFER_RECONCILE_SQL}) JOIN staged_files USING (station_id, file_path)
      LEFT JOIN stations USING (station_id))
GROUP BY ALL
"""

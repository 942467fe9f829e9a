"""DuckDB SQL equivalents of :mod:`airledger.plans.schemas`."""

PARQUET_SCHEMA_CHECK_SQL = """
WITH baselines AS (
    SELECT station_id, instrument, first(file_id ORDER BY known_good IS NOT TRUE, file_id) AS baseline_id
    FROM archive_files WHERE stored_columns IS NOT NULL GROUP BY ALL
), files AS (
    FROM archive_files LEFT JOIN baselines USING (station_id, instrument)
), typed AS (
    SELECT file_id, c.column_name, last(c.column_type ORDER BY n) AS column_type
    FROM (SELECT file_id, unnest(stored_columns) AS c, generate_subscripts(stored_columns, 1) AS n FROM archive_files)
    WHERE c.column_name IS NOT NULL GROUP BY ALL
), expected AS (
    SELECT f.file_id, column_name, column_type FROM files f JOIN typed t ON t.file_id = baseline_id
    WHERE stored_columns IS NOT NULL
), differences AS (
    SELECT file_id, column_name, if(e.file_id IS NULL, 'added', if(t.file_id IS NULL, 'missing', 'type')) AS difference,
        e.column_type AS expected_type, t.column_type AS found_type
    FROM expected e FULL JOIN typed t USING (file_id, column_name)
    WHERE difference <> 'type' OR expected_type IS DISTINCT FROM found_type
    UNION ALL SELECT file_id, '', 'unreadable', NULL, NULL FROM archive_files WHERE stored_columns IS NULL
)
SELECT file_id, column_name, station_id, instrument, file_path, baseline_id, difference, expected_type, found_type
FROM differences JOIN files USING (file_id)
"""

"""DuckDB SQL equivalents of the jobs in :mod:`airledger.plans.avo_pulls`, for JSON without duplicate keys."""

from airledger.instruments.forms_sql import (
    AVO_MEASURES,
    VALIDATED_PULLS_SQL,
    PULL_ELEMENTS_SQL,
    build_select_list,
)

_LIST_SIZE_TEMPLATE = (
    "if(status = 'ok', count(*) FILTER (granularity = '{name}'), NULL)::INT AS n_{name}"
)

AVO_PULL_CHECK_SQL = f"""
SELECT station_id, seq, status, p.site, has_current, {build_select_list(_LIST_SIZE_TEMPLATE, ["instant", "hourly", "daily", "monthly"])},
    if(status = 'ok', count(granularity) - count(dtm), NULL)::INT AS n_bad_entries
FROM (SELECT *, if(status = 'ok', json_type(doc, '$.current') IS NOT DISTINCT FROM 'OBJECT', NULL) AS has_current
      FROM ({VALIDATED_PULLS_SQL})) p
LEFT JOIN ({PULL_ELEMENTS_SQL}) USING (station_id, seq)
GROUP BY station_id, seq, status, p.site, has_current
"""

AVO_CURRENT_FLATTEN_SQL = f"""
WITH RECURSIVE nodes(station_id, seq, site, keys, place, node) AS (
    SELECT station_id, seq, site, []::VARCHAR[], []::BIGINT[], doc -> '$.current'
    FROM ({VALIDATED_PULLS_SQL}) WHERE status = 'ok' AND json_type(doc, '$.current') = 'OBJECT'
    UNION ALL
    SELECT station_id, seq, site, keys || [unnest(json_keys(node))],
        place || [generate_subscripts(json_keys(node), 1)], unnest(node -> '$.*')
    FROM nodes WHERE json_type(node) = 'OBJECT'
)
SELECT station_id, seq, array_to_string(keys, '_') AS flat_name, site,
    CASE coalesce(json_type(node), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
    CASE WHEN kind = 'number' THEN (node ->> '$')::DOUBLE END AS number_value,
    CASE WHEN kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
    CASE WHEN kind = 'list' THEN json_array_length(node)::INT END AS list_length
FROM nodes WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY station_id, seq, flat_name ORDER BY place DESC) = 1
"""

AVO_LATEST_VALUES_SQL = f"""
SELECT site, granularity, dtm, received_at AS pulled_at, {AVO_MEASURES},
    count(DISTINCT [co2, pm1, pr, hm, tp, pm25_conc, pm10_conc]) OVER (PARTITION BY site, granularity, dtm) n_versions
FROM ({PULL_ELEMENTS_SQL}) WHERE dtm IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site, granularity, dtm ORDER BY received_at DESC, station_id DESC, seq DESC, n DESC) = 1
"""

"""DuckDB reference queries for :mod:`airledger.plans.ae31`."""

from airledger.instruments.forms_sql import (
    AE31_VALUES,
    validate_ae31_lines,
    build_select_list,
)

_VALUE_TEMPLATE = "try_cast(f[{n} + 4] AS FLOAT) AS {name}"

AE31_COMPILE_SQL = f"""
SELECT DISTINCT station_id, dtm, nullif(f[2], '') AS device, dtm_ae31, {build_select_list(_VALUE_TEMPLATE, AE31_VALUES)}
FROM {validate_ae31_lines("ae31_lines")} WHERE kind = 'data' AND reason IS NULL
"""

AE31_QUARANTINE_SQL = f"""
SELECT station_id, file_path, line_no, reason, len(f)::INT AS n_fields, line_text
FROM {validate_ae31_lines("ae31_lines")} WHERE reason IS NOT NULL
"""

AE31_READ_V61_SQL = f"""
SELECT station_id, file_path, line_no, dtm, dtm_ae31, {build_select_list(_VALUE_TEMPLATE, AE31_VALUES[:8])},
    [try_cast(x AS FLOAT) for x in f[13:]] AS diagnostics
FROM {validate_ae31_lines("ae31_lines", 61)} WHERE kind = 'data' AND reason IS NULL
"""

AE31_FILE_LAYOUT_CHECK_SQL = f"""
SELECT station_id, file_path, count(*) AS n_lines, count(*) FILTER (kind = 'header') AS n_headers,
    count(*) FILTER (kind = 'data' AND len(f) = 54) AS n_54,
    count(*) FILTER (kind = 'data' AND len(f) = 61) AS n_61,
    count(*) FILTER (kind = 'data') - n_54 - n_61 AS n_other,
    CASE WHEN n_54 > 0 THEN if(n_61 > 0, 'mixed', 'v54') WHEN n_61 > 0 THEN 'v61'
         WHEN n_other > 0 THEN 'unknown' ELSE 'empty' END AS layout,
    layout = 'v54' AND n_other = 0 AS conforms
FROM {validate_ae31_lines("ae31_lines")} GROUP BY station_id, file_path
"""

AE31_HOURLY_MEDIANS_SQL = f"""
SELECT station_id, date_trunc('hour', dtm - INTERVAL 1 SECOND) AS hour_start, variable,
    count(*) FILTER (isfinite(val)) AS n_values, median(val::DOUBLE) FILTER (isfinite(val)) AS median_value
FROM ({AE31_COMPILE_SQL}) UNPIVOT INCLUDE NULLS (val FOR variable IN ({build_select_list("{name}", AE31_VALUES)}))
GROUP BY ALL
"""

BLACK_CARBON_SOURCES_SQL = f"""
WITH absorptions AS (
    SELECT *, variable[-3:]::DOUBLE AS nm, if(median_value > 0, median_value / nm, NULL) AS absorption
    FROM ({AE31_HOURLY_MEDIANS_SQL}) WHERE variable IN ({build_select_list("'{name}'", AE31_VALUES[:7])})
), hours AS (
    SELECT station_id, hour_start, count(absorption)::INT AS n_channels,
        if(n_channels > 1, -regr_slope(ln(absorption), ln(nm)), NULL) AS absorption_exponent,
        (max(absorption) FILTER (nm = 470) / max(absorption) FILTER (nm = 950) - 950 / 470)
            / ((950 / 470) ** 2 - 950 / 470) AS mix,
        max(median_value) FILTER (nm = 950) / 1000 AS total
    FROM absorptions GROUP BY station_id, hour_start
)
SELECT * EXCLUDE (mix, total), if(mix < 1e-9, 0, if(mix > 0.999999999, 1, mix)) AS biomass_share,
    biomass_share * total AS biomass_ug, total - biomass_ug AS fossil_ug
FROM hours
"""

AE31_MISSING_SLOTS_SQL = f"""
WITH filled AS (
    SELECT station_id, time_bucket(INTERVAL 5 MINUTE, dtm) AS slot FROM ({AE31_COMPILE_SQL})
), missing AS (
    SELECT station_id, unnest(generate_series(min(slot), max(slot), INTERVAL 5 MINUTE)) AS slot
    FROM filled GROUP BY station_id
    EXCEPT SELECT * FROM filled
)
SELECT station_id, slot::DATE AS obs_date, count(*)::INT AS n_missing,
    string_agg(strftime(slot, '%H:%M'), ',' ORDER BY slot) AS missing_slots
FROM missing GROUP BY ALL
"""

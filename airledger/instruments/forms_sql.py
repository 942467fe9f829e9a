"""DuckDB SQL for parsing the instruments' text formats, shared by the jobs' SQL statements.

This is implemented independently of the Spark code so that the two can be cross-checked. Each ``*_SQL`` query
is a complete statement. Result timestamps are timezone-naive UTC.
"""

WHITESPACE_SQL = "(' ' || chr(9) || chr(13) || chr(10))"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
HEX_PATTERN = "[0-9a-fA-F]{1,8}"
CHANNELS = ["uv370", "b470", "g520", "y590", "r660", "ir880", "ir950"]
AE31_VALUES = [*CHANNELS, "flow"] + [
    f"{name}_{channel[-3:]}"
    for channel in CHANNELS
    for name in ("unk", "sens_zero", "sens_beam", "ref_zero", "ref_beam", "att")
]
AURORA_VALUES = "ssp1 ssp2 ssp3 sbsp1 sbsp2 sbsp3 sample_temp enclosure_temp rh pressure major_state dio_state".split()
OZONE_NUMBERS = "o3 hio3 cellai cellbi bncht lmpt o3lt flowa flowb pres".split()
OZONE_VALUES = ", ".join(["flags", *OZONE_NUMBERS])
AVO_PATHS = "co2 pm1 pr hm tp pm25.aqius pm25.aqicn pm25.conc pm10.aqius pm10.aqicn pm10.conc".split()
AVO_MEASURES = "co2, pm1, pr, hm, tp, pm25_conc AS pm25, pm10_conc AS pm10"

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def build_select_list(template: str, names: list[str]) -> str:
    """Build a SELECT list with one expression per name; the template may use ``{name}`` and the one-based ``{n}``."""
    return ", ".join(template.format(name=name, n=n) for n, name in enumerate(names, 1))


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def trim_whitespace(text: str) -> str:
    return f"trim(coalesce({text}, ''), {WHITESPACE_SQL})"


def tokens(text: str) -> str:
    return rf"regexp_extract_all({text}, '[^ \t\r\n]+')"


def stamp(text: str, separator: str = "T") -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_DATE_PATTERN}{separator}{_TIME_PATTERN}') THEN try_cast({text} AS TIMESTAMP) END"


def parse_portal_timestamp(text: str) -> str:
    pattern = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {to_utc(f'try_cast({text} AS TIMESTAMPTZ)')} END"


def all_match(list_expr: str, pattern: str) -> str:
    return f"list_bool_and([regexp_full_match(x, '{pattern}') for x in {list_expr}])"


def feed(table: str) -> str:
    """Build a subquery that deduplicates a feed table and converts ``received_at`` to UTC."""
    return f"(SELECT DISTINCT * REPLACE ({to_utc('received_at')} AS received_at) FROM {table})"


def validate_ae31_lines(source: str, n_fields: int = 54) -> str:
    """Build a subquery that parses ``line_text``, adding the fields ``f``, ``kind``, both timestamps and ``reason``."""
    return f"""(
    SELECT *,
        replace(replace(line_text, ' ', ''), '"', '') AS bare,
        string_split(bare, ',') AS f,
        CASE WHEN starts_with(bare, 'dtm,') THEN 'header' WHEN {trim_whitespace("bare")} = '' THEN 'blank'
             ELSE 'data' END AS kind,
        {stamp("f[1]")} AS dtm,
        CASE WHEN regexp_full_match(f[3] || ' ' || f[4], '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
             THEN try_strptime(f[3] || ' ' || f[4], '%d-%b-%Y %H:%M') END AS dtm_ae31,
        CASE WHEN kind <> 'data' THEN NULL
             WHEN len(f) <> {n_fields} THEN 'field_count'
             WHEN dtm IS NULL THEN 'bad_stamp'
             WHEN dtm_ae31 IS NULL THEN 'bad_instrument_time'
             WHEN NOT {all_match("f[5:]", f"({NUMBER_PATTERN})?")} THEN 'bad_number' END AS reason
    FROM {source})"""


def parse_ozone_records(source: str, record_tokens: str) -> str:
    """Build a subquery that parses a token list into ``is_record``, ``dtm_instrument``, ``flags`` and numeric fields."""
    labels = ", ".join(f"'{name}'" for name in ["flags", *OZONE_NUMBERS])
    return f"""(
    SELECT *,
        CASE WHEN regexp_full_match(t[1] || ' ' || t[2], '[0-9]{{2}}:[0-9]{{2}} [0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN try_strptime('20' || t[2][7:] || '-' || t[2][:5] || ' ' || t[1], '%Y-%m-%d %H:%M')
        END AS dtm_instrument,
        coalesce(len(v) = 11 AND dtm_instrument IS NOT NULL AND regexp_full_match(v[1], '{HEX_PATTERN}')
                 AND {all_match("v[2:]", NUMBER_PATTERN)}, false) AS is_record,
        try_cast('0x' || v[1] AS BIGINT) AS flags,
        {build_select_list("try_cast(v[{n} + 1] AS DOUBLE) AS {name}", OZONE_NUMBERS)}
    FROM (
        SELECT *, CASE WHEN len(t) = 24 AND t[3:24:2] = [{labels}] THEN t[4:24:2] ELSE t[3:] END AS v
        FROM (SELECT *, {record_tokens} AS t FROM {source})))"""


VALIDATED_AURORA_SQL = f"""
SELECT *,
    {stamp("f[1]", " ")} AS dtm,
    CASE WHEN {trim_whitespace("line_text")} = '' THEN 'empty'
         WHEN len(f) <> 13 THEN 'field_count'
         WHEN dtm IS NULL THEN 'bad_stamp'
         WHEN NOT {all_match("f[2:12]", f"{NUMBER_PATTERN}|[nN][aA][nN]")} THEN 'bad_number'
         WHEN NOT regexp_full_match(f[13], '{HEX_PATTERN}') THEN 'bad_hex' END AS reason
FROM (SELECT *, [trim(x, {WHITESPACE_SQL}) for x in string_split(line_text, ',')] AS f
      FROM {feed("serial_lines")} WHERE instrument = 'aurora')
"""

CLEANED_REPLIES_SQL = f"""
SELECT *, trim(replace(split_part(coalesce(reply, ''), '*', 1), cmd, ''), {WHITESPACE_SQL}) AS tidied FROM {feed("ozone_replies")}
"""

OZONE_POLLS_SQL = f"""
SELECT * FROM {parse_ozone_records(f"({CLEANED_REPLIES_SQL})", tokens("tidied"))} WHERE cmd = 'lr00'
"""

PARSED_LOG_SQL = f"""
SELECT *, string_split(line_text, ', ') AS p, {stamp("p[1]")} AS dtm, upper(p[2]) AS log_level, p[3] AS logger,
    array_to_string(p[4:], ', ') AS message,
    coalesce(len(p) >= 4 AND dtm IS NOT NULL AND regexp_full_match(p[2], '[A-Za-z]+'), false) AS is_entry,
    log_level IN ('ERROR', 'CRITICAL') AS is_error
FROM {feed("log_lines")}
"""

# Concatenate each station's payloads and split them into frames, then match each frame to a datagram by its end offset.
FRAMES_SQL = rf"""
WITH parts AS (
    SELECT *, sum(length(payload)) OVER (PARTITION BY station_id ORDER BY seq) AS upto
    FROM {feed("fidas_datagrams")} WHERE payload <> ''
), cut AS (
    SELECT station_id, unnest(pieces) AS raw, generate_subscripts(pieces, 1) AS n
    FROM (SELECT station_id, regexp_extract_all(string_agg(payload, '' ORDER BY seq), '(?s).*?>[0-9a-fA-F]{{2}}') pieces
          FROM parts GROUP BY station_id)
), ended AS (
    SELECT *, sum(length(raw)) OVER (PARTITION BY station_id ORDER BY n) AS ends_at FROM cut
)
SELECT e.station_id, p.seq, row_number() OVER (PARTITION BY e.station_id, p.seq ORDER BY n)::INT AS frame_no,
    p.received_at AS dtm, trim(raw, {WHITESPACE_SQL}) AS frame_text,
    regexp_full_match(frame_text, '[0-9]{{1,18}}[ \t\r\n]*<[^<>]*>[0-9a-fA-F]{{2}}') AS well_formed
FROM ended e ASOF JOIN parts p ON e.station_id = p.station_id AND e.ends_at <= p.upto
"""

VALIDATED_PULLS_SQL = f"""
SELECT *, CASE WHEN status = 'ok' THEN rtrim(replace(lower(doc ->> '$.name'), ' ', '_'), '_') END AS site
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
        CASE WHEN {trim_whitespace("body")} = '' THEN 'empty'
             WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
             WHEN json_type(doc, '$.name') IS DISTINCT FROM 'VARCHAR' THEN 'no_name'
             WHEN json_type(doc, '$.historical') IS DISTINCT FROM 'OBJECT' THEN 'no_historical'
             ELSE 'ok' END AS status
    FROM {feed("avo_pulls")})
"""

_ENTRY_VALUES = ", ".join(
    f"""CASE WHEN json_type(item, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (item ->> '$.{path}')::DOUBLE::FLOAT END AS {path.replace(".", "_")}"""
    for path in AVO_PATHS
)

PULL_ELEMENTS_SQL = f"""
SELECT * EXCLUDE (item), {parse_portal_timestamp("(item ->> '$.ts')")} AS dtm, {_ENTRY_VALUES}
FROM (
    SELECT station_id, seq, received_at, site, granularity, unnest(items) AS item, generate_subscripts(items, 1) AS n
    FROM (SELECT *, json_extract(doc, '$.historical.' || granularity) -> '$[*]' AS items
          FROM (SELECT *, unnest(['instant', 'hourly', 'daily', 'monthly']) AS granularity
                FROM ({VALIDATED_PULLS_SQL}) WHERE status = 'ok')))
"""

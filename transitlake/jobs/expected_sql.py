"""DuckDB SQL that states what the jobs return, used by the tests to check them (expected results).

Each query's expected-result SQL runs over the input tables registered as views
under their own names (pings, air_responses, ...). The statements are
written independently of the Spark plans: row numbers and QUALIFY instead of
validity ranges, DuckDB's ASOF JOIN instead of bucketed joins, regular
expressions and JSON functions instead of Spark's parsers.

This module holds the common table expressions the statements share.
"""

from __future__ import annotations

_ISO = r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"


def event_ts_sql(col: str) -> str:
    """UTC instant of ISO 8601 text (no offset means UTC); null when unreadable."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"

    def g(i: int) -> str:
        return f"regexp_extract({t}, '^{_ISO}$', {i})"

    return (
        f"(CASE WHEN regexp_full_match({t}, '{_ISO}') THEN try_strptime("
        f"{g(1)} || 'T' || {g(2)} || '.' || rpad(ltrim({g(3)}, '.'), 6, '0') || "
        f"(CASE WHEN {g(4)} IN ('', 'Z') THEN '+00:00' ELSE {g(4)} END), "
        f"'%Y-%m-%dT%H:%M:%S.%f%z') END)"
    )


def key_sql(col: str, decimals: int) -> str:
    """Degrees times 10**decimals rounded half to even, as BIGINT."""
    return f"CAST(round_even({col} * {10 ** decimals}.0, 0) AS BIGINT)"


def parse_tags_sql(col: str) -> str:
    """Name out of JSON or Python-dict tags text; null otherwise."""
    single = r"\{'name': '((?:[^'\\]|\\.)*)'\}"
    double = r"""\{'name': "((?:[^"\\]|\\.)*)"\}"""

    def as_json(inner: str) -> str:
        hexfix = f"regexp_replace({inner}, '\\\\x([0-9a-fA-F]{{2}})', '\\\\u00\\1', 'g')"
        quotes = f"replace(replace({hexfix}, '\\''', ''''), '\"', '\\\"')"
        return f"json_extract_string('{{\"name\": \"' || {quotes} || '\"}}', '$.name')"

    s_inner = f"regexp_extract({col}, '^{single.replace(chr(39), chr(39) * 2)}$', 1)"
    d_inner = f"regexp_extract({col}, '^{double.replace(chr(39), chr(39) * 2)}$', 1)"
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' THEN json_extract_string({col}, '$.name') "
        f"WHEN regexp_full_match({col}, '{single.replace(chr(39), chr(39) * 2)}') THEN {as_json(s_inner)} "
        f"WHEN regexp_full_match({col}, '{double.replace(chr(39), chr(39) * 2)}') THEN {as_json(d_inner)} END)"
    )


def format_tags_sql(name: str) -> str:
    return f"(CASE WHEN {name} IS NOT NULL THEN CAST(json_object('name', {name}) AS VARCHAR) END)"


def description_number_sql(col: str) -> str:
    t = f"trim({col})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') THEN CAST({t} AS DOUBLE) END)"


AIR = ["carbon_monoxide", "carbon_dioxide", "nitrogen_dioxide", "sulphur_dioxide", "uv_index_clear_sky", "uv_index"]
WEATHER = ["temperature_2m", "relative_humidity_2m", "precipitation", "windspeed_10m", "winddirection_10m"]
PING_FIELDS = ["stopId", "countryIso", "countryUrl", "stopName", "stopTypeGroup", "stopLat", "stopLon", "stopDesc", "datetime", "tags"]


def feed_rows_cte(name: str, table: str, measures: list[str]) -> str:
    """<name>: one row per valid response and instant (no merging of overlaps)."""
    lengths = " AND ".join(f"coalesce(len({m}) = n, false)" for m in measures)
    values = ", ".join(f"CASE WHEN isnan({m}[i + 1]) THEN NULL ELSE CAST({m}[i + 1] AS DOUBLE) END AS {m}" for m in measures)
    return (
        f"{name}_n AS (SELECT *, CASE WHEN end_s > start_s AND step_s > 0 "
        f"THEN CAST(ceil((end_s - start_s) / step_s) AS BIGINT) ELSE 0 END AS n FROM {table}), "
        f"{name}_i AS (SELECT *, unnest(range(n)) AS i FROM {name}_n WHERE {lengths}), "
        f"{name} AS (SELECT response_id, lat_key, lon_key, fetched_at, "
        f"to_timestamp(start_s + i * step_s) AS datetime_utc, {values} FROM {name}_i)"
    )


def landed_cte(name: str, rows: str, measures: list[str]) -> str:
    """<name>: one row per cell and instant, latest fetched_at then largest response_id."""
    return (
        f"{name} AS (SELECT lat_key, lon_key, datetime_utc, {', '.join(measures)}, response_id FROM {rows} "
        f"QUALIFY row_number() OVER (PARTITION BY lat_key, lon_key, datetime_utc "
        f"ORDER BY fetched_at DESC, response_id DESC) = 1)"
    )


# Feed hours: exploded and landed air and weather responses.
FEED_HOURS_CTES = ", ".join(
    [
        feed_rows_cte("air_rows", "air_responses", AIR),
        feed_rows_cte("weather_rows", "weather_responses", WEATHER),
        landed_cte("air_hours", "air_rows", AIR),
        landed_cte("weather_hours", "weather_rows", WEATHER),
    ]
)

# Delivered pings with a row number, event instant and feed cell.
PING_EVENTS_CTE = (
    "ping_events AS (SELECT *, row_number() OVER () AS ping_row, "
    f"{event_ts_sql('datetime')} AS event_ts, {key_sql('stopLat', 2)} AS lat_key, {key_sql('stopLon', 2)} AS lon_key "
    "FROM pings WHERE ends_with(source_file, '.csv'))"
)

# Air hours with the weather row of their cell latest at or before them.
OBSERVATIONS_CTE = (
    "observations AS (SELECT a.*, w.datetime_utc AS weather_utc, "
    + ", ".join(f"w.{m}" for m in WEATHER)
    + " FROM air_hours a ASOF LEFT JOIN weather_hours w ON a.lat_key = w.lat_key AND a.lon_key = w.lon_key "
    "AND a.datetime_utc >= w.datetime_utc)"
)

# Each ping's nearest observation within 3,600 s, ties to the earlier hour.
NEAREST_OBSERVATION_CTE = (
    "nearest_obs AS (SELECT p.ping_row, o.* EXCLUDE (lat_key, lon_key, response_id) FROM ping_events p "
    "JOIN observations o ON p.lat_key = o.lat_key AND p.lon_key = o.lon_key "
    "AND abs(epoch_us(p.event_ts) - epoch_us(o.datetime_utc)) <= 3600000000 "
    "QUALIFY row_number() OVER (PARTITION BY p.ping_row "
    "ORDER BY abs(epoch_us(p.event_ts) - epoch_us(o.datetime_utc)), o.datetime_utc) = 1)"
)

# Every delivered ping with its outcome: 'kept' or the first reject reason.
PING_OUTCOMES_CTE = (
    "ping_outcomes AS (SELECT p.*, n.ping_row IS NOT NULL AS matched, "
    + ", ".join(f"n.{m}" for m in AIR + WEATHER)
    + ", CASE WHEN p.event_ts IS NULL THEN 'bad_time' "
    "WHEN p.stopLat IS NULL OR p.stopLon IS NULL THEN 'no_location' "
    "WHEN n.ping_row IS NULL THEN 'no_reading' ELSE 'kept' END AS outcome "
    "FROM ping_events p LEFT JOIN nearest_obs n ON p.ping_row = n.ping_row)"
)

# The enriched table rows: conformed ping fields, measures and load_id.
SENSOR_ROWS_CTE = (
    "sensor_rows AS (SELECT stopId, countryIso, countryUrl, stopName, stopTypeGroup, stopLat, stopLon, "
    f"{description_number_sql('stopDesc')} AS stopDesc, datetime, {format_tags_sql(parse_tags_sql('tags'))} AS tags, "
    + ", ".join(AIR + WEATHER)
    + ", CAST(dense_rank() OVER (ORDER BY source_file) - 1 AS INTEGER) AS load_id "
    "FROM ping_outcomes WHERE outcome = 'kept')"
)

ENRICHMENT_CTES = "WITH " + ", ".join(
    [FEED_HOURS_CTES, PING_EVENTS_CTE, OBSERVATIONS_CTE, NEAREST_OBSERVATION_CTE, PING_OUTCOMES_CTE, SENSOR_ROWS_CTE]
)


def local_iso_sql(ts: str) -> str:
    """ISO text at +07:00, microseconds only when non-zero."""
    us = f"epoch_us({ts})"
    return (
        f"(CASE WHEN {ts} IS NOT NULL THEN strftime(make_timestamp({us} + 25200000000), '%Y-%m-%dT%H:%M:%S') || "
        f"(CASE WHEN {us} % 1000000 <> 0 THEN '.' || lpad(CAST({us} % 1000000 AS VARCHAR), 6, '0') ELSE '' END) "
        f"|| '+07:00' END)"
    )


def ping_id_sql(route: str, ts: str) -> str:
    h = f"md5({route} || ':' || CAST(epoch_us({ts}) AS VARCHAR))"
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
        f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12))"
    )


# Route files, their stops in array order, offsets, segments and validation.
ROUTE_CTES = (
    "route_docs0 AS (SELECT route_id, file_name, CASE WHEN json_valid(body) THEN body END AS body FROM route_files), "
    "route_docs1 AS (SELECT route_id, file_name, CASE WHEN json_type(body) = 'ARRAY' THEN body END AS body FROM route_docs0), "
    "route_docs AS (SELECT route_id, file_name, body, CASE WHEN body IS NULL THEN false ELSE "
    "coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true) END AS ok "
    "FROM route_docs1), "
    "route_elems AS (SELECT route_id, CAST(i AS INTEGER) AS seq, json_extract(body, '$[' || i || ']') AS s "
    "FROM (SELECT route_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM "
    "(SELECT route_id, CASE WHEN ok THEN body END AS body FROM route_docs) WHERE body IS NOT NULL)), "
    "route_stops AS (SELECT route_id, seq, s->>'stopId' AS stopId, s->>'stopName' AS stopName, "
    "CAST(s->>'stopLat' AS DOUBLE) AS stopLat, CAST(s->>'stopLon' AS DOUBLE) AS stopLon, s->>'datetime' AS datetime, "
    f"s->'tags'->>'name' AS tags_name, {event_ts_sql("(s->>'datetime')")} AS stop_ts "
    "FROM route_elems), "
    "route_offsets AS (SELECT *, epoch_us(stop_ts) - max(CASE WHEN seq = 0 THEN epoch_us(stop_ts) END) "
    "OVER (PARTITION BY route_id) AS offset_us, max(CASE WHEN seq = 0 THEN epoch_us(stop_ts) END) "
    "OVER (PARTITION BY route_id) AS first_us FROM route_stops), "
    "route_segments AS (SELECT * FROM (SELECT route_id, seq AS seg, offset_us AS t1_us, "
    "lead(offset_us) OVER w AS t2_us, offset_us / 1e6 AS t1, lead(offset_us) OVER w / 1e6 AS t2, "
    "stopLat AS lat1, stopLon AS lon1, lead(stopLat) OVER w AS lat2, lead(stopLon) OVER w AS lon2, "
    "lead(seq) OVER w AS next_seq, first_us FROM route_offsets WINDOW w AS (PARTITION BY route_id ORDER BY seq)) "
    "WHERE next_seq IS NOT NULL), "
    "route_flags AS (SELECT route_id, bool_or(stop_ts IS NULL OR stopLat IS NULL OR stopLon IS NULL) AS has_null, "
    "bool_or(backwards) AS has_backwards FROM (SELECT *, stop_ts < lag(stop_ts) OVER (PARTITION BY route_id ORDER BY seq) "
    "AS backwards FROM route_stops) GROUP BY route_id), "
    "route_validation AS (SELECT d.route_id, d.file_name, "
    "CASE WHEN d.ok THEN CAST(json_array_length(d.body) AS INTEGER) END AS stops, "
    "CASE WHEN NOT d.ok THEN 'unparsable' WHEN json_array_length(d.body) < 2 THEN 'one_stop' "
    "WHEN f.has_null THEN 'null_field' WHEN f.has_backwards THEN 'backwards' ELSE 'ok' END AS status "
    "FROM route_docs d LEFT JOIN route_flags f ON d.route_id = f.route_id)"
)

# Every ok route on a 30 s grid: grid points generated per route, then placed in a segment.
RESAMPLE_CTES = (
    "grid AS (SELECT r.route_id, k * 30 AS elapsed_s, k * 30000000 AS e_us FROM "
    "(SELECT o.route_id, max(o.offset_us) AS duration_us FROM route_offsets o JOIN route_validation v "
    "ON o.route_id = v.route_id WHERE v.status = 'ok' GROUP BY o.route_id) r, "
    "LATERAL (SELECT unnest(range(CAST(r.duration_us // 30000000 AS BIGINT) + 1)) AS k)), "
    "resampled AS (SELECT g.route_id, g.elapsed_s, make_timestamp(s.first_us + g.e_us) AS ts, "
    "s.lat1 + (CASE WHEN s.t2_us = s.t1_us THEN 0.0 ELSE (g.elapsed_s - s.t1) / (s.t2 - s.t1) END) * (s.lat2 - s.lat1) AS lat, "
    "s.lon1 + (CASE WHEN s.t2_us = s.t1_us THEN 0.0 ELSE (g.elapsed_s - s.t1) / (s.t2 - s.t1) END) * (s.lon2 - s.lon1) AS lon "
    "FROM grid g JOIN route_segments s ON g.route_id = s.route_id "
    "AND (s.t1_us < g.e_us OR (s.seg = 0 AND s.t1_us <= g.e_us)) AND g.e_us <= s.t2_us)"
)

# The place table: newest successful reply per six-decimal key.
PLACES_CTE = (
    "places AS (SELECT lat_key, lon_key, body->>'display_name' AS name, fetched_at FROM place_responses "
    "WHERE status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' "
    "AND json_type(body->'display_name') = 'VARCHAR' "
    "QUALIFY row_number() OVER (PARTITION BY lat_key, lon_key ORDER BY fetched_at DESC, response_id DESC) = 1)"
)

# Probes located on their route: least closed segment, interpolated, named.
POSITIONS_CTE = (
    "probe_matches AS (SELECT p.probe_id, p.route_id, p.ts, (epoch_us(p.ts) - epoch_us(p.start_ts)) / 1e6 AS elapsed_s, "
    "s.seg, s.t1, s.t2, s.t1_us, s.t2_us, s.lat1, s.lon1, s.lat2, s.lon2 FROM probes p JOIN route_segments s "
    "ON p.route_id = s.route_id AND p.ts IS NOT NULL "
    "AND s.t1_us <= epoch_us(p.ts) - epoch_us(p.start_ts) AND epoch_us(p.ts) - epoch_us(p.start_ts) <= s.t2_us "
    "QUALIFY row_number() OVER (PARTITION BY p.probe_id ORDER BY s.seg) = 1), "
    "probe_points AS (SELECT *, lat1 + (CASE WHEN t2_us = t1_us THEN 0.0 ELSE (elapsed_s - t1) / (t2 - t1) END) * (lat2 - lat1) AS stopLat, "
    "lon1 + (CASE WHEN t2_us = t1_us THEN 0.0 ELSE (elapsed_s - t1) / (t2 - t1) END) * (lon2 - lon1) AS stopLon FROM probe_matches), "
    "positions AS (SELECT m.probe_id, m.route_id, m.ts, m.elapsed_s, "
    f"{ping_id_sql('m.route_id', 'm.ts')} AS stopId, m.stopLat, m.stopLon, {local_iso_sql('m.ts')} AS datetime, "
    "coalesce(pl.name, 'Unknown location') AS place_name FROM probe_points m LEFT JOIN places pl "
    f"ON pl.lat_key = {key_sql('m.stopLat', 6)} AND pl.lon_key = {key_sql('m.stopLon', 6)})"
)

ROUTE_QUERY_CTES = "WITH " + ", ".join([ROUTE_CTES, RESAMPLE_CTES, PLACES_CTE, POSITIONS_CTE])

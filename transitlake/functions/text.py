"""Text expressions: tags, place-name replies, descriptions and record ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake.functions.time import _col

UNKNOWN_LOCATION = "Unknown location"

# A Python \xNN escape not itself preceded by an escaping backslash.
_PY_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
# Python-dict text with nothing but a name, in either kind of quotes.
_PY_NAME = r"""(?s)^\s*\{\s*'name'\s*:\s*(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")\s*\}\s*$"""
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def json_value(text) -> Column:
    """The one JSON value that a text consists of, as a variant; null for anything else.

    The parser alone would leave out what follows a value. Put into a list, the text
    must be one element, and put into an object it must be a value.
    """
    t = _col(text)
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))), "$", "array<variant>")
    held = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    return F.when((F.size(listed) == 1) & held.isNotNull(), listed[0])


def json_text(value: Column, path: str) -> Column:
    """The string at a path of a variant; null if something else is there."""
    kind = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(kind == "STRING", F.try_variant_get(value, path, "string"))


def parse_tags(text) -> Column:
    """The name out of tags text written as JSON or as Python-dict text.

    Both quote styles are read; Python \\xNN escapes mean U+00NN. A null
    input, a None or null value, or text that is neither form gives null.
    The name is returned untrimmed and unchanged.
    """
    t = _col(text)
    # Only text holding a \x escape goes through the regular expression.
    as_json_escapes = F.when(t.contains("\\x"), F.regexp_replace(t, _PY_HEX_ESCAPE, "$1\\\\u00$2")).otherwise(t)
    parsed = F.from_json(
        as_json_escapes,
        "name string",
        {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true", "mode": "PERMISSIVE"},
    )
    return F.when(t.rlike(_PY_NAME), parsed.getField("name")).otherwise(json_text(json_value(t), "$.name"))


def format_tags(name) -> Column:
    """JSON text {"name": ...} for storage; non-ASCII written as itself; null stays null."""
    # A null name gives an empty object. Asking for it beforehand would read the name twice.
    return F.nullif(F.to_json(F.struct(_col(name).alias("name")), {"ignoreNullFields": "true"}), F.lit("{}"))


def reply_display_name(status, body) -> Column:
    """display_name of a successful reverse-geocoding reply, else null.

    A reply succeeds when its status is 200 and its body is a JSON object
    whose display_name is a string. JSON escapes are decoded.
    """
    return F.when(_col(status) == 200, json_text(json_value(body), "$.display_name"))


def place_name(status, body, default: str = UNKNOWN_LOCATION) -> Column:
    """The place name of a reply, or the default on any failure."""
    return F.coalesce(reply_display_name(status, body), F.lit(default))


def description_number(text) -> Column:
    """Description text that reads as a decimal number, as a double; else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_DECIMAL), t.cast("double"))


def ping_id(route_id, ts) -> Column:
    """Deterministic UUID-shaped id: MD5 of '<route_id>:<epoch microseconds>', cut 8-4-4-4-12.

    Equal (route, instant) pairs give equal ids, so a retried task writes the
    same records.
    """
    digest = F.md5(F.concat(_col(route_id), F.lit(":"), F.unix_micros(_col(ts)).cast("string")))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )

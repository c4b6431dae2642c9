"""Time expressions.

Every expression here gives the same answer whatever the session time zone:
instants are parsed from text with an explicit offset, and local wall-clock
values are derived from epoch microseconds plus a fixed offset.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET = "+07:00"
MICROS = 1_000_000

# ISO 8601 accepted by parse_event_time: date, 'T' or one space, time, an
# optional fraction of 1 to 6 digits and an optional 'Z' or +-HH:MM offset.
_ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offset_seconds(offset: str) -> int:
    """Seconds east of UTC of a fixed offset written as +HH:MM or -HH:MM."""
    m = re.fullmatch(r"([+-])(\d{2}):(\d{2})", offset)
    if not m:
        raise ValueError(f"offset must look like +HH:MM, got {offset!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60)


def parse_event_time(text) -> Column:
    """ISO 8601 text to a UTC instant; no offset means UTC; anything else is null.

    Surrounding white space is trimmed. Impossible dates and times (month 13,
    hour 24, 29 February of a common year) give null rather than an error.
    One regular expression validates the layout; the text is then cast, with
    'Z' added when no offset is written.
    """
    t = F.btrim(_col(text), F.lit(" \t\n\r\f\u000b"))
    has_offset = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    return F.when(t.rlike(_ISO_PATTERN), F.when(has_offset, t).otherwise(F.concat(t, F.lit("Z"))).try_cast("timestamp"))


def local_wall_clock(ts, offset: str = LOCAL_OFFSET) -> Column:
    """The wall-clock time of an instant at a fixed offset, as timestamp_ntz."""
    shift = offset_seconds(offset) * MICROS
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)) + F.lit(shift), _epoch_ntz())


def local_date(ts, offset: str = LOCAL_OFFSET) -> Column:
    """Calendar date of an instant at a fixed offset."""
    return F.to_date(local_wall_clock(ts, offset))


def local_hour(ts, offset: str = LOCAL_OFFSET) -> Column:
    """Hour of day (0-23) of an instant at a fixed offset."""
    return F.hour(local_wall_clock(ts, offset))


def seconds_of_day(ts, offset: str = LOCAL_OFFSET) -> Column:
    """Wall-clock seconds since local midnight; fractions of a second dropped."""
    secs = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS)) + F.lit(offset_seconds(offset))
    return F.pmod(secs, F.lit(86400)).cast("int")


def format_local_iso(ts, offset: str = LOCAL_OFFSET) -> Column:
    """ISO 8601 text at a fixed offset; microseconds shown only when non-zero.

    Example: 2025-10-01T00:00:00Z gives 2025-10-01T07:00:00+07:00.
    """
    c = _col(ts)
    micros = F.pmod(F.unix_micros(c), F.lit(MICROS))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    body = F.date_format(local_wall_clock(c, offset), "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(c.isNotNull(), F.concat(body, frac, F.lit(offset)))


def utc_minute_text(ts, shift_seconds: int = 0) -> Column:
    """UTC text YYYY-MM-DDTHH:MM of an instant moved by shift_seconds; seconds cut off."""
    shifted = F.timestamp_add(
        "MICROSECOND", F.unix_micros(_col(ts)) + F.lit(shift_seconds * MICROS), _epoch_ntz()
    )
    return F.date_format(shifted, "yyyy-MM-dd'T'HH:mm")


def request_window(ts, half_width_s: int = 3600) -> tuple[Column, Column]:
    """The feed request window around an instant, as two UTC minute texts."""
    return utc_minute_text(ts, -half_width_s), utc_minute_text(ts, half_width_s)


def elapsed_seconds(ts, start) -> Column:
    """Signed seconds from start to ts, microseconds kept as the fraction."""
    return (F.unix_micros(_col(ts)) - F.unix_micros(_col(start))) / F.lit(float(MICROS))


def time_axis(start_s, end_s, step_s) -> Column:
    """Instants start_s + i*step_s (epoch seconds) below end_s, as an array of timestamps.

    The start is included and the end excluded; an empty or inverted window,
    or a step that is not positive, gives an empty array.
    """
    s, e, st = _col(start_s), _col(end_s), _col(step_s)
    seq = F.sequence(s, e - F.lit(1), st)
    return F.when(
        (e > s) & (st > 0),
        F.transform(seq, lambda x: F.timestamp_seconds(x)),
    ).otherwise(F.array().cast("array<timestamp>"))


def instant_count(start_s, end_s, step_s) -> Column:
    """Number of instants time_axis gives, without building the array."""
    s, e, st = _col(start_s), _col(end_s), _col(step_s)
    return F.when((e > s) & (st > 0), F.ceil((e - s) / st)).otherwise(F.lit(0)).cast("int")

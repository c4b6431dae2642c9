"""Column expressions used across the jobs; all run inside the JVM."""

from transitlake.functions.geo import cell_key, coordinate_key, interpolation_ratio, lerp
from transitlake.functions.text import (
    UNKNOWN_LOCATION,
    description_number,
    format_tags,
    parse_tags,
    ping_id,
    place_name,
    reply_display_name,
)
from transitlake.functions.time import (
    LOCAL_OFFSET,
    elapsed_seconds,
    format_local_iso,
    instant_count,
    local_date,
    local_hour,
    local_wall_clock,
    parse_event_time,
    request_window,
    seconds_of_day,
    time_axis,
)

__all__ = [
    "LOCAL_OFFSET",
    "UNKNOWN_LOCATION",
    "cell_key",
    "coordinate_key",
    "description_number",
    "elapsed_seconds",
    "format_local_iso",
    "format_tags",
    "instant_count",
    "interpolation_ratio",
    "lerp",
    "local_date",
    "local_hour",
    "local_wall_clock",
    "parse_event_time",
    "parse_tags",
    "ping_id",
    "place_name",
    "reply_display_name",
    "request_window",
    "seconds_of_day",
    "time_axis",
]

"""Positioning: timetables and probes in, named bus positions and ping records out.

Segments come from the small timetable side (per-route windows). Probes are
matched to segments through a (route, elapsed bucket) equi-join, interpolated,
named from the place table and shaped as ping records. Batch positioning
takes the least matching segment on closed ranges, as a min per probe; the
streaming form uses half-open ranges on routes whose times never decrease,
which match at most once and so need no per-probe state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import UNKNOWN_LOCATION, format_local_iso, ping_id
from transitlake.operators import lookup, trajectory
from transitlake.sources.routes import read_routes

RECORD_CONSTANTS = {"countryIso": "VNM", "countryUrl": "vietnam", "stopName": "random", "stopTypeGroup": "bus", "stopDesc": ""}


def segments(route_files: DataFrame) -> DataFrame:
    """route_segments of every parsable route."""
    return trajectory.route_segments(trajectory.route_offsets(read_routes(route_files)))


def forward_segments(segs: DataFrame) -> DataFrame:
    """Segments of routes whose stop times never fall below an earlier one, stops without a time left aside."""
    so_far = Window.partitionBy("route_id").orderBy("seg").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max("t1_us").over(so_far)
    backwards = segs.withColumn("_latest", latest).where(F.col("t2_us") < F.col("_latest")).select("route_id").distinct()
    return segs.join(backwards, "route_id", "left_anti")


def resampled(route_files: DataFrame, step_s: int = trajectory.GRID_STEP_S) -> DataFrame:
    """Every valid route on a regular grid: route_id, elapsed_s, ts, lat, lon.

    Valid routes parse, have at least two stops, no null time or coordinate
    and times that never decrease (route_status 'ok').
    """
    stops = trajectory.valid_stops(read_routes(route_files))
    segs = trajectory.route_segments(trajectory.route_offsets(stops))
    return trajectory.resample(segs, step_s)


def _name_and_shape(located: DataFrame, places: DataFrame) -> DataFrame:
    keyed = lookup.with_coordinate_keys(located, "stopLat", "stopLon")
    named = lookup.lookup_places(keyed, places)
    return named.withColumn("datetime", format_local_iso("ts")).withColumn("stopId", ping_id("route_id", "ts"))


POSITION_COLUMNS = ["probe_id", "route_id", "ts", "elapsed_s", "stopId", "stopLat", "stopLon", "datetime", "place_name"]


def positions_at(probes: DataFrame, route_files: DataFrame, places: DataFrame) -> DataFrame:
    """Each timed probe's position on its route at ts, with a place name.

    The probe takes the lowest-numbered segment whose closed range
    t1 <= elapsed <= t2 contains it; none gives no row.
    """
    cands = trajectory.segment_candidates(trajectory.probe_elapsed(probes), segments(route_files), closed_first_only=False)
    keep = ["route_id", "ts", "elapsed_s", "t1", "t2", "lat1", "lon1", "lat2", "lon2"]
    best = trajectory.first_segment(cands, keep=keep)
    return _name_and_shape(trajectory.locate(best), places).select(*POSITION_COLUMNS)


def static_segments(route_files: DataFrame) -> DataFrame:
    """The segments that positions_streaming matches, of routes whose times never decrease."""
    segs = forward_segments(segments(route_files))
    # A segment's start is inside it unless an earlier segment of the route ends there.
    prev_t1 = F.lag("t1_us").over(Window.partitionBy("route_id").orderBy("seg"))
    return segs.withColumn("closed_lo", prev_t1.isNull())


def positions_streaming(probes: DataFrame, segs: DataFrame, places: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Positions of probes on static_segments, with no aggregation; `keep` names further columns of probes to return.

    Half-open segment ranges match each probe at most once, so this plan is a
    chain of stream-static joins and works on a streaming probe source. Pass
    segments and place names that are written out: every micro-batch reads them.
    """
    matched = trajectory.segment_candidates(trajectory.probe_elapsed(probes), segs, closed_first_only=True)
    return _name_and_shape(trajectory.locate(matched), places).select(*POSITION_COLUMNS, *keep)


def to_ping_records(positions: DataFrame) -> DataFrame:
    """The ten-field ping record of each located position; tags carries the place name."""
    c = {k: F.lit(v) for k, v in RECORD_CONSTANTS.items()}
    return positions.select(
        "stopId",
        c["countryIso"].alias("countryIso"),
        c["countryUrl"].alias("countryUrl"),
        c["stopName"].alias("stopName"),
        c["stopTypeGroup"].alias("stopTypeGroup"),
        "stopLat",
        "stopLon",
        c["stopDesc"].alias("stopDesc"),
        "datetime",
        F.struct(F.col("place_name").alias("name")).alias("tags"),
    )


def grid_records(route_files: DataFrame, places: DataFrame, step_s: int = trajectory.GRID_STEP_S) -> DataFrame:
    """Ping records of every route's grid positions (the batch form of the position tick)."""
    grid = resampled(route_files, step_s).withColumnRenamed("lat", "stopLat").withColumnRenamed("lon", "stopLon")
    return to_ping_records(_name_and_shape(grid, places).fillna({"place_name": UNKNOWN_LOCATION}))

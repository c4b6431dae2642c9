"""Places on the sphere: the nearest one of few candidates per key, and groups of places close to each other."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.operators.graph import connected
from transitlake.runtime import written

EARTH_RADIUS_M = 6_371_000
# Parts that the points of one route are dealt over, each with its own copy of the route's stops.
ROUTE_PARTS = 32


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points in degrees (haversine formula)."""
    a, b, c, d = (F.radians(x) for x in (lat1, lat2, lon1, lon2))
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((d - c) / 2), 2)
    # Rounding may lift the value for opposite points above one.
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def snap_to_stops(points: DataFrame, stops: DataFrame, parts: int = ROUTE_PARTS) -> DataFrame:
    """Each point (route_id, stopLat, stopLon, ...) with the nearest stop of its own route: seq, stop_name and distance_m.

    stops holds (route_id, seq, stopName, stopLat, stopLon); those without
    coordinates are no candidates, and of equally near ones the lower seq wins.
    The three columns are null for a point without coordinates or whose route has
    no candidate. Every point gives one row: a route's stops travel as one array
    that is searched in place, so the points are never multiplied. A route that
    holds a large share of all points is dealt over several tasks.
    """
    located = stops.where(F.col("stopLat").isNotNull() & F.col("stopLon").isNotNull())
    arrays = located.groupBy(F.col("route_id").alias("_route")).agg(F.collect_list(F.struct("seq", "stopName", "stopLat", "stopLon")).alias("_stops"))
    arrays = arrays.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = points.withColumn("_of", F.pmod(F.hash("stopLat", "stopLon"), F.lit(parts)))
    joined = dealt.join(arrays, (F.col("route_id") == F.col("_route")) & (F.col("_of") == F.col("_part")), "left")
    reach = lambda s: F.struct(distance_m(F.col("stopLat"), F.col("stopLon"), s["stopLat"], s["stopLon"]).alias("d"), s["seq"].alias("seq"), s["stopName"].alias("name"))
    nearest = F.when(F.col("stopLat").isNotNull() & F.col("stopLon").isNotNull(), F.array_min(F.transform("_stops", reach)))
    found = joined.withColumn("_near", nearest)
    return found.select(*[F.col(f"`{c}`") for c in points.columns], F.col("_near.seq").alias("seq"), F.col("_near.name").alias("stop_name"), F.col("_near.d").alias("distance_m"))


def _cube(lat: Column, lon: Column, side_m: float) -> list[Column]:
    """The cube of the given side, in a grid through the globe, that holds a point in degrees."""
    a, b = F.radians(lat), F.radians(lon)
    axes = {"_x": F.cos(a) * F.cos(b), "_y": F.cos(a) * F.sin(b), "_z": F.sin(a)}
    return [F.floor(v * F.lit(EARTH_RADIUS_M / side_m)).alias(name) for name, v in axes.items()]


def physical_stops(stops: DataFrame, radius_m: float = 25.0) -> DataFrame:
    """Groups stop records (route_id, seq, stopLat, stopLon) into places: records within radius_m, or linked through others.

    Returns each record with its place: first_route_id and first_seq (its lowest
    record), stops and routes (how many records and routes it has), and lat and lon (the
    mean of its records). Records without finite coordinates are left out; repeated ones stay and count.

    All records in a cube whose diagonal is the radius belong together, so only cubes are
    linked, and distances are taken between the distinct points of two near cubes,
    up to the first pair that is close enough.
    """
    finite = (F.abs("stopLat") < float("inf")) & (F.abs("stopLon") < float("inf"))
    cube = ["_x", "_y", "_z"]
    records = stops.where(finite).select("route_id", "seq", "stopLat", "stopLon", *_cube(F.col("stopLat"), F.col("stopLon"), radius_m / 3**0.5))
    places = records.groupBy(*cube).agg(F.min(F.struct("route_id", "seq")).alias("first"), F.collect_set(F.struct("stopLat", "stopLon")).alias("points"))
    places = written(places, "cubes")
    # Each pair of cubes is met from one of its two sides.
    steps = F.array(*[F.struct(*[F.lit(i).alias(c) for c, i in zip(cube, step)]) for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)])
    around = places.withColumn("_step", F.explode(steps)).select(F.col("first").alias("a"), F.col("points").alias("_from"), *[(F.col(c) + F.col("_step")[c]).alias(c) for c in cube])
    near = lambda p, q: distance_m(p["stopLat"], p["stopLon"], q["stopLat"], q["stopLon"]) <= radius_m
    linked = around.join(places, cube).where(F.exists("_from", lambda p: F.exists("points", lambda q: near(p, q))))
    roots = connected(linked.select("a", F.col("first").alias("b")))
    named = places.join(roots, F.col("first") == F.col("node"), "left").select(*cube, F.coalesce("root", "first").alias("place"))
    members = written(records.join(named, cube).drop(*cube), "stop_places")
    sizes = members.groupBy("place").agg(
        F.count("*").alias("stops"), F.count_distinct("route_id").alias("routes"), F.avg("stopLat").alias("lat"), F.avg("stopLon").alias("lon")
    )
    return members.join(sizes, "place").select(
        "route_id", "seq", F.col("place.route_id").alias("first_route_id"), F.col("place.seq").alias("first_seq"), "stops", "routes", "lat", "lon"
    )

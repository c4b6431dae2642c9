"""Hourly feed responses: explode, validate and land as one row per cell and instant.

A landed response holds a location cell, a window (start_s, end_s excluded,
step_s, all epoch seconds) and one float array per variable. Exploding and
landing are per-row generators plus one keyed aggregation, so they scale with
the number of responses and need no ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.time import instant_count
from transitlake.schemas import AIR_MEASURES, CELL, WEATHER_MEASURES

_KEYS = ["response_id", "lat_key", "lon_key", "fetched_at"]


def _valid(measures: list[str]) -> Column:
    n = instant_count("start_s", "end_s", "step_s")
    same_length = [F.coalesce(F.size(m) == n, F.lit(False)) for m in measures]
    ok = same_length[0]
    for c in same_length[1:]:
        ok = ok & c
    return ok


def _widen(v: Column) -> Column:
    """float to double; NaN (a missing value in the feed) becomes null."""
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v.cast("double"))


def explode_feed(responses: DataFrame, measures: list[str]) -> DataFrame:
    """One row per valid response and instant, with each variable as a double.

    A response is valid when every variable array has exactly one element per
    instant of its window; others give no rows (see rejected_responses).
    Overlapping responses each keep their own rows.
    """
    valid = responses.where(_valid(measures))
    zipped = valid.select(
        *_KEYS,
        "start_s",
        "step_s",
        F.posexplode(F.arrays_zip(*[F.col(m) for m in measures])).alias("i", "v"),
    )
    return zipped.select(
        *_KEYS,
        F.timestamp_seconds(F.col("start_s") + F.col("i") * F.col("step_s")).alias("datetime_utc"),
        *[_widen(F.col("v")[m]).alias(m) for m in measures],
    )


def air_hourly(responses: DataFrame) -> DataFrame:
    """Air-quality responses exploded to one row per response and instant."""
    return explode_feed(responses, AIR_MEASURES)


def weather_hourly(responses: DataFrame) -> DataFrame:
    """Weather responses exploded to one row per response and instant."""
    return explode_feed(responses, WEATHER_MEASURES)


def rejected_responses(responses: DataFrame, measures: list[str]) -> DataFrame:
    """Responses that give no rows, with the reason.

    'bad_window' when the step is not positive; 'array_length' when some
    variable array does not have one element per instant.
    """
    reason = F.when(~(F.col("step_s") > 0), F.lit("bad_window")).when(~_valid(measures), F.lit("array_length"))
    return responses.select(*_KEYS, reason.alias("reason")).where(F.col("reason").isNotNull())


def land_hourly(responses: DataFrame, measures: list[str]) -> DataFrame:
    """One row per (lat_key, lon_key, datetime_utc): the latest valid response wins.

    'Latest' is the greatest fetched_at, then the greatest response_id. The
    choice is a max over a struct, which Spark combines map-side before the
    shuffle on the cell and instant.
    """
    rows = explode_feed(responses, measures)
    best = F.max(F.struct("fetched_at", "response_id", *measures)).alias("w")
    return rows.groupBy(*CELL, "datetime_utc").agg(best).select(
        *CELL, "datetime_utc", *[F.col("w")[m].alias(m) for m in measures], F.col("w.response_id").alias("response_id")
    )


def value_history(responses: DataFrame, measures: list[str]) -> DataFrame:
    """Every value set that was current for a cell and instant, with the time it was: valid_from up to, but not at, valid_to.

    Responses follow each other by fetched_at; of several fetched at once the largest
    response_id counts. Neighbours with the same values form one version, and values
    that come back later form a new one. valid_to is null for the current version. The
    versions valid at a time t are what land_hourly gives for the responses fetched up
    to t. A window holds the answers for one cell and one instant, however many hours a cell has.
    """
    latest = F.max(F.struct("response_id", *measures)).alias("w")
    published = explode_feed(responses.where(F.col("fetched_at").isNotNull()), measures).groupBy(*CELL, "datetime_utc", "fetched_at").agg(latest)
    series = Window.partitionBy(*CELL, "datetime_utc").orderBy("fetched_at")
    before = F.lag("w").over(series)
    same = F.lit(True)
    for m in measures:
        same = same & F.col("w")[m].eqNullSafe(F.col("_before")[m])
    versions = published.withColumn("_before", before).where(F.col("_before").isNull() | ~same)
    return versions.select(
        *CELL, "datetime_utc", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(series).alias("valid_to"), *[F.col("w")[m].alias(m) for m in measures]
    )


def land_air_hourly(responses: DataFrame) -> DataFrame:
    """Landed air-quality hours: one row per cell and instant."""
    return land_hourly(responses, AIR_MEASURES)


def land_weather_hourly(responses: DataFrame) -> DataFrame:
    """Landed weather hours: one row per cell and instant."""
    return land_hourly(responses, WEATHER_MEASURES)

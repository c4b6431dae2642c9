"""Enrichment: each ping with the nearest hourly air reading and that hour's weather.

The plan, in order:

1. Parse each ping's time text to a UTC instant and put it in its feed cell
   (latitude and longitude in hundredths of a degree, rounded half to even).
2. Give each landed air hour the whole weather row of its cell that is
   latest at or before it (as-of join; nulls are kept, never filled from older
   rows). Weather therefore follows the matched air hour, not the ping.
3. Give each ping the air hour of its cell nearest in time, within the
   tolerance (default 3,600 s inclusive); a tie goes to the earlier hour.
4. Reject pings with no time ('bad_time'), no coordinates ('no_location') or
   no air hour in reach ('no_reading'); null measures do not reject.

Rejected pings are returned with their reason rather than dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions import cell_key, description_number, format_tags, parse_event_time, parse_tags
from transitlake.operators.ranking import rank_distinct
from transitlake.operators.temporal import asof_join, match_nearest, nearest_ranges
from transitlake.runtime import written
from transitlake.schemas import AIR_MEASURES, CELL, MEASURES, PING_COLUMNS, PING_FIELDS, WEATHER_MEASURES

DEFAULT_TOLERANCE_S = 3600


def with_event_cell(pings: DataFrame) -> DataFrame:
    """Add event_ts (parsed time) and the feed cell (lat_key, lon_key) to ping rows."""
    return pings.withColumns(
        {
            "event_ts": parse_event_time("datetime"),
            "lat_key": cell_key("stopLat"),
            "lon_key": cell_key("stopLon"),
        }
    )


def air_with_weather(air_hours: DataFrame, weather_hours: DataFrame) -> DataFrame:
    """Each landed air hour with the latest weather row of its cell at or before it."""
    j = asof_join(air_hours, weather_hours, CELL, "datetime_utc", "datetime_utc", WEATHER_MEASURES, match="w")
    return j.select(
        *CELL,
        "datetime_utc",
        *AIR_MEASURES,
        F.col("w.datetime_utc").alias("weather_utc"),
        *[F.col("w")[m].alias(m) for m in WEATHER_MEASURES],
    )


def observation_ranges(
    air_hours: DataFrame,
    weather_hours: DataFrame,
    tolerance_s: float | None = DEFAULT_TOLERANCE_S,
) -> DataFrame:
    """Air hours with their weather, as nearest-time ranges per cell ready to match pings."""
    obs = air_with_weather(air_hours, weather_hours)
    return nearest_ranges(obs, CELL, "datetime_utc", MEASURES, tolerance_s=tolerance_s)


def classify_with(
    pings: DataFrame,
    ranges: DataFrame,
    tolerance_s: float | None = DEFAULT_TOLERANCE_S,
) -> DataFrame:
    """Match pings against prepared observation_ranges and add reject_reason (see classify_pings)."""
    located = with_event_cell(pings)
    j = match_nearest(located, ranges, CELL, "event_ts", tolerance_s, match="obs")
    reason = (
        F.when(F.col("event_ts").isNull(), F.lit("bad_time"))
        .when(F.col("stopLat").isNull() | F.col("stopLon").isNull(), F.lit("no_location"))
        .when(F.col("obs").isNull(), F.lit("no_reading"))
    )
    return j.withColumn("reject_reason", reason)


def classify_pings(
    pings: DataFrame,
    air_hours: DataFrame,
    weather_hours: DataFrame,
    tolerance_s: float | None = DEFAULT_TOLERANCE_S,
) -> DataFrame:
    """Every ping row with event_ts, cell, the matched observation and a reject_reason.

    reject_reason is null for kept rows. The struct column ``obs`` holds the
    matched air hour (datetime_utc), its six air measures and five weather
    measures. One output row per input row; repeats are kept.
    """
    return classify_with(pings, observation_ranges(air_hours, weather_hours, tolerance_s), tolerance_s)


def attach_measures(matched: DataFrame, ping_columns: list[str] = PING_COLUMNS) -> DataFrame:
    """Ping columns then the eleven matched measures; the reading's time is dropped.

    A ping column named like a measure gives way to the measure.
    """
    keep = [c for c in ping_columns if c not in MEASURES]
    return matched.select(*keep, *[F.col("obs")[m].alias(m) for m in MEASURES])


def split_failed(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) rows of classify_pings; together they are every input row."""
    kept = classified.where(F.col("reject_reason").isNull())
    rejected = classified.where(F.col("reject_reason").isNotNull())
    return kept, rejected


def conform_sensor_schema(df: DataFrame) -> DataFrame:
    """The sensor table's ten leading columns: names, order and types.

    stopDesc becomes a double (text reading as a decimal number, else null);
    tags becomes JSON text {"name": ...} (null without a readable name).
    Other fields pass through unchanged.
    """
    conv = {"stopDesc": description_number("stopDesc"), "tags": format_tags(parse_tags("tags"))}
    return df.select(*[conv[c].alias(c) if c in conv else F.col(c) for c in PING_FIELDS])


def sensor_rows(kept: DataFrame) -> DataFrame:
    """Kept rows in table form: ten conformed ping fields then the eleven measures as doubles.

    Also keeps source_file so callers can assign loads.
    """
    conv = {"stopDesc": description_number("stopDesc"), "tags": format_tags(parse_tags("tags"))}
    return kept.select(
        *[conv[c].alias(c) if c in conv else F.col(c) for c in PING_FIELDS],
        *[F.col("obs")[m].cast("double").alias(m) for m in MEASURES],
        "source_file",
    )


def assign_file_loads(rows: DataFrame) -> DataFrame:
    """load_id = 0-based rank by name of the row's source_file among files present."""
    ranks = written(rank_distinct(rows, "source_file", "load_id"))
    return rows.join(ranks, "source_file").drop("source_file")


def written_outcomes(classified: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Writes all rows of classify_pings in one pass, kept and rejected ones apart, and returns (kept, rejected) read back.

    They lie in the folders rejected=false and rejected=true.
    """
    rows = classified.select(*PING_COLUMNS, "obs", "reject_reason", F.col("reject_reason").isNotNull().alias("rejected"))
    rows.write.partitionBy("rejected").parquet(folder)
    outcomes = classified.sparkSession.read.schema(rows.schema).parquet(folder)
    return outcomes.where("NOT rejected"), outcomes.where("rejected")


def enrich_pings(
    pings: DataFrame,
    air_hours: DataFrame,
    weather_hours: DataFrame,
    folder: str,
    tolerance_s: float | None = DEFAULT_TOLERANCE_S,
) -> tuple[DataFrame, DataFrame]:
    """(table rows with load_id, rejected pings with reject_reason); both are in `folder` afterwards, see written_outcomes."""
    kept, rejected = written_outcomes(classify_pings(pings, air_hours, weather_hours, tolerance_s), folder)
    rows = assign_file_loads(sensor_rows(kept))
    return rows, rejected.select(*PING_COLUMNS, "reject_reason")


def reject_summary(classified: DataFrame) -> DataFrame:
    """Rows per delivered file and outcome ('kept' or the reject reason)."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("kept")).alias("outcome")
    return classified.groupBy("source_file", outcome).agg(F.count(F.lit(1)).alias("rows"))

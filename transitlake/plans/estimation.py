"""Estimates of carbon monoxide for hours that no feed answer covers."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.runtime import written
from transitlake.schemas import CELL, WEATHER_MEASURES

# Rows of no difference that every group's mean is mixed with, so that small groups say little.
PRIOR_ROWS = 5.0
HOUR = [*CELL, "hour_utc"]
FEATURES = ["of_cell", "of_hour", *WEATHER_MEASURES]


def _effects(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How far each cell lies from the usual (of_cell), and each hour from what its cells have (of_hour)."""
    mean = F.sum("off") / (F.count("*") + PRIOR_ROWS)
    cells = known.groupBy(*CELL).agg(mean.alias("of_cell"))
    rest = known.join(cells, CELL).withColumn("off", F.col("off") - F.col("of_cell"))
    return cells, rest.groupBy("hour_utc").agg(mean.alias("of_hour"))


def estimate_hours(wanted: DataFrame, known: DataFrame, weather_hours: DataFrame) -> DataFrame:
    """wanted (lat_key, lon_key, hour_utc, ...) with co_estimate, learned from known hours (the same keys, carbon_monoxide).

    The estimate is the known mean at that hour of day plus a linear model of how far
    the cell's other hours and the other cells at that hour lie from theirs, and of the
    weather. All known hours are learned from, in sums that Spark combines. Weather that is missing
    counts as average, so every wanted row gets a number; it is null only where nothing is known.
    """
    known = known.where(F.col("carbon_monoxide").isNotNull())
    of_day: Column = F.pmod(F.floor(F.unix_seconds("hour_utc") / 3600), F.lit(24)).alias("of_day")
    whole = known.agg(F.avg("carbon_monoxide").alias("usual"))
    days = known.groupBy(of_day).agg(F.avg("carbon_monoxide").alias("at_hour"))
    # Both are at most 24 rows, whatever the number of hours.
    usual = lambda rows: rows.withColumn("of_day", of_day).join(F.broadcast(days), "of_day", "left").join(F.broadcast(whole)).withColumn("usual", F.coalesce("at_hour", "usual")).drop("of_day", "at_hour")
    learned = written(usual(known.select(*HOUR, "carbon_monoxide")).withColumn("off", F.col("carbon_monoxide") - F.col("usual")), "known_hours")
    if learned.isEmpty():
        return wanted.withColumn("co_estimate", F.lit(None).cast("double"))
    means = weather_hours.agg(*[F.avg(m).alias(f"_{m}") for m in WEATHER_MEASURES])
    weather = weather_hours.join(F.broadcast(means)).select(
        *CELL, F.col("datetime_utc").alias("hour_utc"), *[(F.col(m) - F.col(f"_{m}")).alias(m) for m in WEATHER_MEASURES]
    )
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def described(rows: DataFrame, others: DataFrame) -> DataFrame:
        cells, times = _effects(others)
        return assemble.transform(rows.join(cells, CELL, "left").join(times, "hour_utc", "left").join(weather, HOUR, "left").fillna(0.0, FEATURES))

    # The weights are fitted on one half of the hours with the effects of the other, so that no value explains itself.
    half = F.pmod(F.xxhash64(*HOUR), F.lit(2)) == 0
    fitted = described(learned.where(half), learned.where(~half)).select("features", "off")
    # One average row, for the case that this half is empty.
    average = assemble.transform(wanted.sparkSession.range(1).select(F.lit(0.0).alias("off"), *[F.lit(0.0).alias(c) for c in FEATURES])).select("features", "off")
    model = LinearRegression(labelCol="off", regParam=0.01, solver="normal").fit(fitted.union(average))
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients])
    parts = F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w)
    total = F.aggregate(parts, F.lit(float(model.intercept)), lambda a, b: a + b)
    found = described(usual(wanted), learned)
    return found.select(*wanted.columns, (F.col("usual") + total).alias("co_estimate"))

"""Keyed lookups: the place-name table, naming positions, and finding keys to fetch.

Place names are keyed by six-decimal integer coordinate keys. The place table
holds only successful answers, so keys whose replies all failed stay missing
and are offered for lookup again. Feed freshness works the same way on feed
cells: an answer older than its time-to-live counts as missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from transitlake.functions.geo import coordinate_key
from transitlake.functions.text import UNKNOWN_LOCATION, reply_display_name
from transitlake.runtime import work_dir

KEY = ["lat_key", "lon_key"]
NAMES = "lat_key long, lon_key long, name string"


def refresh_place_names(replies: DataFrame) -> DataFrame:
    """One row per coordinate key with at least one success: the newest success wins.

    A reply succeeds when its status is 200 and its body is a JSON object
    whose display_name is a string. 'Newest' is the latest fetched_at, then
    the largest response_id. Failures are never stored.
    """
    ok = replies.withColumn("_name", reply_display_name("status", "body")).where(F.col("_name").isNotNull())
    best = F.max(F.struct("fetched_at", "response_id", "_name")).alias("_b")
    return ok.groupBy(*KEY).agg(best).select(
        *KEY, F.col("_b._name").alias("name"), F.col("_b.fetched_at").alias("fetched_at")
    )


def with_coordinate_keys(points: DataFrame, lat: str, lon: str) -> DataFrame:
    """Add six-decimal lat_key and lon_key of the named coordinate columns."""
    return points.withColumn("lat_key", coordinate_key(lat)).withColumn("lon_key", coordinate_key(lon))


def lookup_places(points: DataFrame, places: DataFrame, name: str = "place_name", default: str = UNKNOWN_LOCATION) -> DataFrame:
    """Left equi-join on (lat_key, lon_key); a miss gives the default name.

    Spark broadcasts the place table when its size in bytes allows; otherwise
    both sides shuffle on the key and adaptive execution splits hot keys.
    """
    side = places.select(*KEY, F.col("name").alias("_place"))
    return points.join(side, KEY, "left").withColumn(name, F.coalesce(F.col("_place"), F.lit(default))).drop("_place")


def distinct_lookup_keys(points: DataFrame) -> DataFrame:
    """One row per distinct key with the number of points that share it (combined map-side)."""
    return points.groupBy(*KEY).agg(F.count(F.lit(1)).alias("positions"))


def missing_keys(keys: DataFrame, known: DataFrame, as_of: Column | None = None, ttl_s: int | None = None,
                 fetched_at: str = "fetched_at", key: Sequence[str] = KEY) -> DataFrame:
    """Keys with no fresh answer (anti join).

    Without as_of and ttl_s every stored answer counts (names never expire).
    With them, an answer is fresh when as_of - ttl <= fetched_at <= as_of.
    """
    fresh = known
    if as_of is not None and ttl_s is not None:
        f = F.col(fetched_at)
        fresh = known.where((f >= as_of - F.make_dt_interval(secs=F.lit(ttl_s))) & (f <= as_of))
    return keys.join(fresh.select(*key).distinct(), list(key), "left_anti")


def lookup_partitions(
    keys: DataFrame,
    fetch: Callable[[pd.DataFrame], pd.DataFrame],
    answer_schema: T.StructType,
    parallelism: int,
) -> DataFrame:
    """Call an external lookup for each key in parallel, isolating failures.

    keys should already be distinct and missing (see missing_keys). They are
    spread over `parallelism` tasks; each task hands batches of keys to
    `fetch`, which returns one answer row per key with the answer_schema
    fields. A batch that raises is retried key by key, and a key whose fetch
    raises gets an 'error' text instead of an answer, so one failure never
    stops the rest. Land the result (write it) before joining on it: Spark may
    run a task again, which would call the service again.
    """
    key_fields = [keys.schema[c] for c in keys.columns]
    out_schema = T.StructType(key_fields + list(answer_schema.fields) + [T.StructField("error", T.StringType())])
    names = [f.name for f in answer_schema.fields]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            try:
                got = fetch(batch)
                yield pd.concat([batch.reset_index(drop=True), got[names].reset_index(drop=True)], axis=1).assign(error=None)
            except Exception:
                rows = []
                for i in range(len(batch)):
                    one = batch.iloc[[i]].reset_index(drop=True)
                    try:
                        ans = fetch(one)[names].reset_index(drop=True)
                        rows.append(pd.concat([one, ans], axis=1).assign(error=None))
                    except Exception as exc:
                        empty = pd.DataFrame({n: [None] for n in names})
                        rows.append(pd.concat([one, empty], axis=1).assign(error=f"{type(exc).__name__}: {exc}"))
                yield pd.concat(rows, ignore_index=True)

    return keys.repartition(parallelism).mapInPandas(call, out_schema)


def stored_names(spark: SparkSession, answers: str) -> DataFrame:
    """The names that resume_lookups has stored in a folder; none before its first success."""
    try:
        return spark.read.schema(NAMES).parquet(answers)
    except AnalysisException:
        return spark.createDataFrame([], NAMES)


def resume_lookups(keys: DataFrame, answers: str, fetch: Callable[[pd.DataFrame], pd.DataFrame], parallelism: int = 8) -> DataFrame:
    """Names keys (lat_key, lon_key, ...) with an external lookup, asking only for those that no earlier run could name.

    fetch takes a batch of keys, with any further columns, and returns a `name` for
    each; null, or an exception for a key, means that the call failed. Names are
    added to the table in the folder `answers` for good, failures are not, so the
    next run asks for them again. Returns one row per call: the key and its name,
    null if it failed. The calls are written down before anything else uses them,
    since a step that is run again must not call the service again.
    """
    spark = keys.sparkSession
    missing = missing_keys(keys.dropDuplicates(KEY), stored_names(spark, answers))
    called = work_dir(spark, "lookup_calls")
    schema = T.StructType([T.StructField("name", T.StringType())])
    lookup_partitions(missing, fetch, schema, parallelism).select(*KEY, "name").write.parquet(called)
    calls = spark.read.schema(NAMES).parquet(called)
    calls.where("name IS NOT NULL").write.mode("append").parquet(answers)
    return calls

"""Finds short texts inside long ones with Spark's built-in functions only.

A text's words are its runs of letters and digits in lower case, and its
shingles are the hashes of five consecutive words. For a random order of all
shingles, the first shingle of a short text is also in a long one with a
probability equal to the share of the short text that the long one contains,
however long it is. Each order is a band; a few bands find all but a stated
share of the matches, and the shingles near each find are then compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.tables import saved

SHINGLE_WORDS = 5


def bands_needed(containment: float, missed: float) -> int:
    """Bands after which a text contained to this degree is missed with at most this probability."""
    return math.ceil(math.log(missed) / math.log(1 - containment))


def word_list(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(text: Column) -> Column:
    """The shingle hashes of a text in order; a shorter text is one shingle, and one without words has none."""

    def runs(w: Column) -> Column:
        run = F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), lambda i: F.xxhash64(*(w[i + k] for k in range(SHINGLE_WORDS))))
        return F.when(F.size(w) >= SHINGLE_WORDS, run).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<long>"))

    # The words are bound to a name, so they are split once and not for each shingle.
    return F.transform(F.array(word_list(text)), runs)[0]


def word_runs(text: Column, length: int) -> Column:
    """All runs of so many words, as lists; null for a shorter text."""

    def runs(w: Column) -> Column:
        return F.when(F.size(w) >= length, F.transform(F.sequence(F.lit(0), F.size(w) - length), lambda i: F.slice(w, i + 1, length)))

    return F.transform(F.array(word_list(text)), runs)[0]


def find_short_items(keyed: DataFrame, items: DataFrame) -> DataFrame:
    """Items of fewer than SHINGLE_WORDS words in keyed texts, by the runs of just as many words; the first place counts."""
    words = items.select("item_id", word_list(F.col("text")).alias("words")).where(F.size("words").between(1, SHINGLE_WORDS - 1))
    short = saved(words.select("item_id", F.size("words").alias("length"), F.xxhash64("words").alias("run"), F.col("words").alias("item_words")), "short-items")
    # At most four lengths; without short items the texts are not looked at.
    lengths = sorted(r.length for r in short.select("length").distinct().collect())
    found = None
    for n in lengths:
        placed = keyed.select("doc_id", "version", F.posexplode(word_runs(F.col("text"), n)).alias("first_word", "own"))
        own = placed.withColumn("run", F.xxhash64("own")).join(short.where(F.col("length") == n), "run").where("own = item_words")
        own = own.select("doc_id", "version", "item_id", "first_word")
        found = own if found is None else found.union(own)
    if found is None:
        return keyed.select("doc_id", "version", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"), F.lit(1.0).alias("containment"), F.lit(0).alias("first_word")).limit(0)
    return found.groupBy("doc_id", "version", "item_id").agg(F.min("first_word").alias("first_word")).select("doc_id", "version", "item_id", F.lit(1.0).alias("containment"), "first_word")


def first_shingle(among: Column, band: int) -> Column:
    """The shingle that comes first in the band's order of all shingles."""
    return F.array_min(F.transform(among, lambda h: F.struct(F.xxhash64(h, F.lit(band)), h.alias("shingle"))))["shingle"]


def find_contained(docs: DataFrame, items: DataFrame, containment: float = 0.8, missed: float = 1e-6) -> DataFrame:
    """Which items (item_id, text) occur in docs (doc_id, text), by the share of their distinct shingles in one place.

    Returns (doc_id, version, item_id, containment, first_word): the best place
    for each document and item, version being a hash of the document's text.
    Items are partitioned by size, and each partition looks through windows
    twice its size that overlap by half. An item without words matches nothing;
    one of fewer than five words matches wherever a text holds just these words in
    a row. Null ids are returned like others.
    """
    long = items.where(F.size(word_list(F.col("text"))) >= SHINGLE_WORDS)
    sized = long.select("item_id", shingles(F.col("text")).alias("item_shingles"))
    # An item with repeated passages is longer than its distinct shingles, and its windows must hold all of it.
    size_class = F.pow(2.0, F.ceil(F.log2(F.size("item_shingles")))).cast("int")
    sized = saved(sized.select("item_id", F.array_distinct("item_shingles").alias("item_shingles"), size_class.alias("span")), "items")
    first = [first_shingle(F.col("item_shingles"), band) for band in range(bands_needed(containment, missed))]
    # Written out, so that Spark knows its size when it chooses the join.
    bands = saved(sized.select("span", F.explode(F.array_distinct(F.array(*first))).alias("shingle")).distinct(), "bands")

    keyed = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    placed = keyed.select("doc_id", "version", F.posexplode(shingles(F.col("text"))).alias("at", "shingle"))
    window = F.floor(F.col("at") / F.col("span")).cast("int")
    found = placed.join(bands, "shingle").select("doc_id", "version", "shingle", "span", F.explode(F.array(F.greatest(window - 1, F.lit(0)), window)).alias("window"))
    found = saved(found.distinct().groupBy("doc_id", "version").agg(F.collect_set(F.struct("shingle", "span", "window")).alias("found")), "found")

    same = keyed["version"].eqNullSafe(found["version"]) & keyed["doc_id"].eqNullSafe(found["doc_id"])
    # The finds grow with the documents, so they are never sent to all executors, at any size.
    texts = keyed.join(found.hint("merge"), same).select(keyed["doc_id"], keyed["version"], shingles(F.col("text")).alias("shingles"), "found")
    windows = texts.select("doc_id", "version", "shingles", F.explode("found").alias("f")).select("doc_id", "version", "shingles", "f.*")
    start = F.col("window") * F.col("span")
    windows = windows.select("doc_id", "version", "shingle", "span", start.alias("first_word"), F.slice("shingles", start + 1, F.col("span") * 2).alias("near"))
    named = saved(sized.withColumn("shingle", F.explode(F.array_distinct(F.array(*first)))), "named")
    share = F.size(F.array_intersect("item_shingles", "near")) / F.size("item_shingles")
    matches = windows.join(named, ["shingle", "span"]).withColumn("containment", share).where(F.col("containment") >= containment)
    best = F.max_by(F.struct("containment", "first_word"), F.struct("containment", -F.col("first_word"))).alias("best")
    found = matches.groupBy("doc_id", "version", "item_id").agg(best).select("doc_id", "version", "item_id", "best.*")
    return found.union(find_short_items(keyed, items))

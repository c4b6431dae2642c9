"""Quality rules whose cutoffs come from labelled texts, with a proven limit on the share of good texts they reject.

Four signals of each text (symbols, repeated lines, repeated word windows, word
length) are each held against a cutoff. A level names one cutoff for every
signal: the value that this share of one half of the good labelled texts
exceeds. The other half tests the levels from the mildest on: a level holds
while an exact binomial test shows that the rules together reject at most the
permitted share of good texts. The tests' total error is shared by the groups
of texts (strata) that have cutoffs of their own.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm.tables import saved
from transitlake.llm.words import MIX, hashed_words, mix, sequence_hashes, text_slices

SYMBOLS = b"#*$%&|<>"
# Bytes that start no character of a word: white space, and the later bytes of a UTF-8 character.
NO_WORD_CHARACTER = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
# Shares of good texts that a single signal's cutoff rejects, from mild to strict.
LEVELS = [0.0005 * 1.5**i for i in range(12)]


def repeated_words(words: np.ndarray, counts: np.ndarray, length: int = 3) -> np.ndarray:
    """Per text, how many words lie in a window of `length` words that the text holds more than once."""
    owner = np.repeat(np.arange(len(counts)), counts)
    runs = sequence_hashes(words, length)
    whole = np.flatnonzero(owner[: len(runs)] == owner[length - 1 :][: len(runs)])
    keys = mix(runs[whole] + mix(owner[whole].astype(np.uint64) + MIX))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    first, covered = whole[times[which] > 1], np.zeros(len(words), bool)
    for i in range(length):
        covered[first + i] = True
    return np.bincount(owner[covered], minlength=len(counts))


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns `keep` of each row of docs and the counts in MEASURES of its whole text; a null text has none of anything.

    n_dup_lines counts the lines with a word that equal an earlier line, n_lines all
    lines with a word. No other column of docs is looked at, whatever its name.
    """

    def run(batches):
        for batch in text_slices(batches, "text"):
            words, counts = hashed_words(batch.column("text"))
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
            found = {
                "n_words": counts,
                "word_chars": [len(t.translate(None, NO_WORD_CHARACTER)) for t in texts],
                "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
                "n_lines": [len(own) for own in lines],
                "n_dup_lines": [len(own) - len(set(own)) for own in lines],
                "n_repeat_words": repeated_words(words, counts),
            }
            kept = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(found[m], pa.int64()) for m in MEASURES)], [*keep, *MEASURES])

    types = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep] + [f"{m} long" for m in MEASURES]
    return docs.select(*keep, "text").mapInArrow(run, ", ".join(types))


def signals() -> dict:
    """What the rules look at: each grows as a text gets worse."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / words,
        "same_lines": F.col("n_dup_lines") / lines,
        "same_words": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def binomial_at_most(k: int, n: int, p: float) -> float:
    """The probability of at most k hits in n draws that each hit with probability p."""
    if k > n * p:
        return 1 - binomial_at_most(n - k - 1, n, 1 - p) if k < n else 1.0
    if k < 0:
        return 0.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term
    # Below the mean the terms only shrink.
    while k > 0 and term > 1e-17 * total:
        term *= k / (n - k + 1) * (1 - p) / p
        total, k = total + term, k - 1
    return total


def controlled_cutoffs(measured: DataFrame, stratum: str, max_false: float = 0.02, error: float = 0.05) -> DataFrame:
    """(stratum, cutoffs): per stratum, the strictest cutoffs that are shown to reject at most max_false of the good texts.

    measured holds one row per good labelled text with its MEASURES and a boolean
    column `holdout` that parts the texts that test from those that propose. With
    probability 1 - error the limit holds in all strata at once. A stratum with too
    few good texts to show anything (about 220 in the holdout for four strata) gets
    no row, so that nothing is rejected there.
    """
    found = signals()
    rows = measured.select(F.col(stratum).alias("stratum"), "holdout", *[e.alias(c) for c, e in found.items()])
    shares = F.array(*[F.lit(1 - level) for level in LEVELS])
    proposed = rows.where("NOT holdout").groupBy("stratum").agg(*[F.percentile_approx(c, shares, 10_000).alias(f"{c}_cut") for c in found])
    tested = rows.where("holdout").withColumnRenamed("stratum", "of")
    tested = tested.join(proposed, F.col("of").eqNullSafe(F.col("stratum")))
    # One column per level counts the good texts that its rules reject.
    rejects = [F.count_if(exceeds([F.col(f"{c}_cut")[i] for c in found], [F.col(c) for c in found])).alias(str(i)) for i in range(len(LEVELS))]
    counted = saved(tested.groupBy("stratum").agg(F.count("*").alias("n"), *rejects, *[F.any_value(f"{c}_cut").alias(f"{c}_cut") for c in found]), "cutoff-tests")
    strata = max(counted.count(), 1)
    levels = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), F.col(str(i)).alias("k"), F.array(*[F.col(f"{c}_cut")[i] for c in found]).alias("cutoffs")) for i in range(len(LEVELS))]))
    tests = counted.select("stratum", "n", levels.alias("of")).select("stratum", "n", "of.*")

    @F.pandas_udf("double")
    def chance(k, n):
        return type(k)([binomial_at_most(int(a), int(b), max_false) for a, b in zip(k, n, strict=True)], dtype="float64")

    tests = tests.withColumn("holds", chance("k", "n") <= error / strata)
    # The levels are tested in a fixed order, and the first that fails ends the series; so no correction is due among them.
    so_far = Window.partitionBy("stratum").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    held = tests.withColumn("holds", F.min("holds").over(so_far)).where("holds")
    return held.groupBy("stratum").agg(F.max_by("cutoffs", "level").alias("cutoffs"))


def exceeds(cutoffs: list, values: list):
    """Whether any signal is above its cutoff."""
    above = F.lit(False)
    for cutoff, value in zip(cutoffs, values, strict=True):
        above = above | (value > cutoff)
    return above


def judged_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_false: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per row of docs (doc_id, text and the stratum column) with its MEASURES, base_failed and kept.

    base_failed: fewer than 50 words, or over half of them in repeated windows. kept:
    neither that nor rejected by the stratum's cutoffs. labels (doc_id, quality) names
    good texts by quality 1; a doc_id that is also labelled otherwise is not good, and
    only texts that pass the base rules count. Null and empty texts fail the base rules,
    a null stratum is one of its own, and without labels only the base rules reject.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = saved(text_measures(docs, ["doc_id", stratum]).withColumn("base_failed", base_failed), "measures")
    good = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(F.coalesce("quality", F.lit(0))).alias("quality")).where("quality = 1")
    labelled = measured.where("NOT base_failed").join(good.select("doc_id"), "doc_id").withColumn("holdout", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1)
    cutoffs = saved(controlled_cutoffs(labelled, stratum, max_false, error), "cutoffs")
    values = list(signals().values())
    rejected = F.coalesce(exceeds([F.col("cutoffs")[i] for i in range(len(values))], values), F.lit(False))
    judged = measured.join(cutoffs, measured[stratum].eqNullSafe(cutoffs["stratum"]), "left")
    return judged.select("doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))


def judged_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measures and whether it is kept, with cutoffs of its declared language."""
    docs, labels = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    return judged_documents(docs, labels)

"""Identifies the language of texts by weighing several kinds of evidence with Bayes' rule.

The evidence is the text itself (byte trigrams), the language that its markup
declares, the suffix of its address, and its host. What a declaration or a
suffix is worth, and which languages a host serves, is counted over the whole
corpus with grouped aggregations. A host's distribution is smoothed towards
that of its parent domain, and the domain's towards that of the corpus, so a
host with few texts says little. A text whose trigrams fit no known language as
well as held-out texts fit their own has no language.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.tables import saved
from transitlake.llm.words import text_slices

TABLE_BITS = 16
SLICE_BYTES = 2 << 20
# Neighbouring trigrams are not independent: a text counts as so many trigrams at most.
EVIDENCE_TRIGRAMS = 60
# The share of trigrams that a language's sample has not shown; they are equally likely in every language.
UNSEEN = 0.05
# A shorter text may be a name or a rare word of any language, so other evidence may decide about it.
TELLING_TRIGRAMS = 20
# Each language has at least so many texts in the sample, if there are as many.
LEAST_SAMPLE = 50
# Texts that a parent's distribution weighs as much as, and as many for each value of a declaration or suffix.
PARENT_WEIGHT, VALUE_WEIGHT = 20.0, 2.0


# ASCII characters other than letters only separate words.
SEPARATED = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def _codes(data: np.ndarray) -> np.ndarray:
    data = data.astype(np.uint32)
    return (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(32 - TABLE_BITS)


# The place of three separators, which say nothing about the language.
BLANK = int(_codes(np.full(3, 32, np.uint8))[0])


def trigram_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The table places of all byte trigrams of texts, each text between two spaces, and where each text starts."""
    held = [b" " + (t or b"").translate(SEPARATED) + b"  " for t in pa.compute.utf8_lower(texts).cast(pa.binary()).to_pylist()]
    starts = np.cumsum([0, *(len(t) for t in held)])[:-1]
    return _codes(np.frombuffer(b"".join(held), np.uint8)), starts


def _log_chances(counts: np.ndarray) -> np.ndarray:
    return np.log((1 - UNSEEN) * counts / max(1, counts.sum()) + UNSEEN / (1 << TABLE_BITS))


class TrigramModel:
    """Log-probabilities of trigrams in each language, from labelled texts, and the least mean that a text of the language has."""

    def __init__(self, texts: list[str], labels: list[str]):
        self.languages = sorted(set(labels))
        self.table = np.empty((len(self.languages), 1 << TABLE_BITS), np.float32)
        self.least = np.full(len(self.languages), np.inf)
        for k, language in enumerate(self.languages):
            places, starts = trigram_places(pa.array([t for t, x in zip(texts, labels, strict=True) if x == language], pa.string()))
            parts = [p[p != BLANK] for p in np.split(places, starts[1:])]
            counts = np.bincount(np.concatenate(parts), minlength=1 << TABLE_BITS)
            self.table[k] = _log_chances(counts)
            self.table[k, BLANK] = 0
            # Each text is scored by the others; a language's only text by its own halves.
            parts = np.array_split(parts[0], 2) if len(parts) == 1 else parts
            held_out = [_log_chances(counts - np.bincount(p, minlength=len(counts)))[p].mean() for p in parts if len(p)]
            if held_out:
                # Half way from the lowest hundredth of them to a text of unseen trigrams only.
                self.least[k] = (np.quantile(held_out, 0.01) + np.log(UNSEEN / (1 << TABLE_BITS))) / 2

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean log-probability of a text's trigrams, (texts, languages), and the number of trigrams."""
        places, starts = trigram_places(texts)
        lengths = np.add.reduceat(places != BLANK, starts, dtype=np.int64)
        return np.stack([np.add.reduceat(t[places], starts, dtype=np.float64) / np.maximum(lengths, 1) for t in self.table], axis=1), lengths

    def fits(self, scores: np.ndarray) -> np.ndarray:
        """Whether a text's best language is one that such a text can be in."""
        best = scores.argmax(axis=1)
        return scores[np.arange(len(scores)), best] >= self.least[best]


def fit_model(labelled: DataFrame, sample_texts: int = 1000) -> TrigramModel | None:
    """Fits on a random sample of labelled (text, lang) with an equal number of texts of each language, as far as there are as many.

    The sample has at most sample_texts rows, or LEAST_SAMPLE of each language if that is more. Without any labelled text there is no model.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    most = max(LEAST_SAMPLE, sample_texts // len(counts))
    # A fifth more than wanted is drawn, so that the limit is what decides.
    drawn: dict[str, list[str]] = {language: [] for language in counts}
    for r in labelled.sampleBy("lang", {language: min(1.0, 1.2 * most / n) for language, n in counts.items()}, seed=7).collect():
        drawn[r["lang"]].append(r["text"])
    rows = [(text, language) for language, texts in drawn.items() for text in texts[:most]]
    return TrigramModel([text for text, _ in rows], [language for _, language in rows])


def _normal(logs: np.ndarray) -> np.ndarray:
    """Turns each row's logarithms of weights into probabilities that add up to one."""
    parts = np.exp(logs - logs.max(axis=1, keepdims=True))
    return parts / parts.sum(axis=1, keepdims=True)


def _as_lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def _as_rows(lists: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix; a null list is a row of zeros."""
    rows = np.zeros((len(lists), width))
    rows[lists.is_valid().to_numpy(zero_copy_only=False)] = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return rows


def identify_languages(records: DataFrame, model: TrigramModel | None, least_probability: float = 0.5) -> DataFrame:
    """Adds language and probability to records (text, declared, suffix, host, ...).

    language is null where the text has no letters, where it is in none of the
    model's languages, or where no language reaches least_probability;
    probability is null in the first two cases. A text too short to tell takes
    its language from the other evidence, if there is any. Null or unknown
    evidence of one kind leaves the decision to the others. All other columns
    stay, but for earlier ones named language or probability; names that begin
    with `_p` are reserved. Without a model no text has a language.
    """
    records = records.drop("language", "probability")
    if model is None:
        return records.drop("text").selectExpr("*", "CAST(NULL AS string) AS language", "CAST(NULL AS double) AS probability")
    names = model.languages
    columns = [c for c in records.columns if c != "text"]

    def run(batches):
        for batch in text_slices(batches, "text", SLICE_BYTES):
            texts = batch.column("text")
            scores, lengths = model.scores(texts)
            logs, fits = scores * np.minimum(lengths, EVIDENCE_TRIGRAMS)[:, None], model.fits(scores)
            letters = pa.compute.fill_null(pa.compute.match_substring_regex(texts, r"\p{L}"), False)
            # The text's own probabilities are what the other kinds of evidence are counted with; one in no known language counts for none.
            held = [*(batch.column(c) for c in columns), letters, pa.array(fits), pa.array(lengths < TELLING_TRIGRAMS), _as_lists(logs), _as_lists(_normal(logs) * fits[:, None])]
            yield pa.RecordBatch.from_arrays(held, [*columns, "_pletters", "_pfits", "_pshort", "_plogs", "_pchances"])

    kinds = dict(records.dtypes)
    kept = ", ".join(f"`{c}` {kinds[c]}" for c in columns)
    scored = records.select(*columns, "text").mapInArrow(run, f"{kept}, _pletters boolean, _pfits boolean, _pshort boolean, _plogs array<double>, _pchances array<double>")
    scored = saved(scored.withColumn("_pparent", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)), "scored")

    sums = F.array(*(F.coalesce(F.sum(F.col("_pchances")[k]), F.lit(0.0)) for k in range(len(names))))
    corpus = np.array(scored.where("_pletters").agg(sums).first()[0]) + 1
    corpus /= corpus.sum()
    found = scored
    for key in ("declared", "suffix", "host", "_pparent"):
        found = found.join(scored.where(F.col("_pletters") & F.col(key).isNotNull()).groupBy(key).agg(sums.alias(f"_pby_{key}")), key, "left")

    def weigh(batches):
        for batch in batches:
            logs, own = (_as_rows(batch.column(c), len(names)) for c in ("_plogs", "_pchances"))
            # A record is no evidence for itself, so its own part is taken off each count.
            others = {key: np.maximum(_as_rows(batch.column(f"_pby_{key}"), len(names)) - own, 0) for key in ("declared", "suffix", "host", "_pparent")}
            prior = corpus
            for key in ("_pparent", "host"):
                prior = (others[key] + PARENT_WEIGHT * prior) / (others[key].sum(axis=1, keepdims=True) + PARENT_WEIGHT)
            logs += np.log(prior)
            for key in ("declared", "suffix"):
                # How much likelier the language is among records with this value than in the corpus.
                logs += np.log((others[key] / corpus + VALUE_WEIGHT) / (others[key].sum(axis=1, keepdims=True) + VALUE_WEIGHT))
            letters, fits, short = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_pletters", "_pfits", "_pshort"))
            # Half a text is the least that counts as other evidence; what is left of sums that cancel out is less.
            known = letters & (fits | short & (sum(o.sum(axis=1) for o in others.values()) > 0.5))
            chances = _normal(logs)
            best = chances.max(axis=1)
            language = pa.array(np.array(names, object)[chances.argmax(axis=1)], pa.string(), mask=~known | (best < least_probability))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), language, pa.array(best, mask=~known)], [*columns, "language", "probability"])

    return found.mapInArrow(weigh, f"{kept}, language string, probability double")


def page_evidence(pages: DataFrame) -> DataFrame:
    """The visible text of pages (page_id, url, html), the language their markup declares, and their address's suffix and host."""
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]{2,3})", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    return pages.select(
        "page_id", text.alias("text"), F.nullif(declared, F.lit("")).alias("declared"), F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"), F.nullif(host, F.lit("")).alias("host")
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text, lang, source) with their stated language as the declaration and their source as the host."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and of every web page; a row has either a doc_id or a page_id."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet"))
    records = document_evidence(docs).unionByName(page_evidence(pages), allowMissingColumns=True)
    return identify_languages(records, fit_model(docs)).select("doc_id", "page_id", "language", "probability", "declared", "host")

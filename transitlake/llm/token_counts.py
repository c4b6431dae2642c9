"""Counts the tokens of whole texts with a sentencepiece model."""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.tokens import tokenizer_path
from transitlake.llm.words import text_slices

# Longer texts are encoded in parts of about this many characters, cut at a space.
PART_CHARACTERS = 20_000
BATCH_BYTES = 4 << 20
# A space between a character that is no space (nor the sign that the model writes for one) and any other character.
SAFE_BORDER = re.compile("(?<=[^ ▁]) (?=.)", re.DOTALL)

_models: dict = {}


def _model(path: str):
    """The worker process's model, loaded once."""
    from sentencepiece import SentencePieceProcessor

    if path not in _models:
        _models[path] = SentencePieceProcessor(model_file=path)
    return _models[path]


def safe_parts(text: str, characters: int = PART_CHARACTERS) -> list[str]:
    """Cuts a long text at spaces so that the parts' tokens are those of the whole text.

    The model puts a space sign before every text, so the space at a cut is
    left out. No token reaches across the border of a word and a space.
    """
    parts, start = [], 0
    while len(text) - start > characters and (border := SAFE_BORDER.search(text, start + characters)):
        parts.append(text[start : border.start()])
        start = border.end()
    return [*parts, text[start:]]


def with_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Adds n_tokens, the number of tokens of the whole text; null and empty texts have none.

    The model must start each text with a space sign, keep white space as it
    is, and hold no token with a space inside, as byte-fallback BPE models do.
    Texts are encoded in batches of about equal bytes, and only the counts
    leave the function.
    """

    @F.pandas_udf("long")
    def count(texts):
        model, counts = _model(model_path), []
        for batch in text_slices([pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])], "text", BATCH_BYTES):
            parts = [safe_parts(t) if t else [] for t in batch.column("text").to_pylist()]
            lengths = iter([len(ids) for ids in model.encode([p for own in parts for p in own], num_threads=1)])
            counts += [sum(next(lengths) for _ in own) for own in parts]
        return type(texts)(counts, dtype="int64")

    return docs.withColumn("n_tokens", count("text"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    counted = with_token_counts(docs, tokenizer_path("piece_bpe_32k.model"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))

"""Finds and removes documents that contain items of a benchmark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from transitlake.llm.containment import find_contained
from transitlake.llm.tables import without_rows


def without_benchmark_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """docs (doc_id, text, ...) without those that contain an item (item_id, text) to this degree; all columns stay."""
    return without_rows(docs, find_contained(docs, items, containment))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that contains at least 0.8 of a benchmark item's shingles, with the item and the place."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    items = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return find_contained(docs, items).drop("version")

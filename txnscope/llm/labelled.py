"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from txnscope.llm.stored import checkpoint


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, parts: int, key: str = "doc_id", text: str = "text", seed: int = 5) -> DataFrame:
    """At most ``max_rows`` texts with their label (0 or 1): columns part, draw, text and label.

    The rows are those with the lowest seeded hash of their key, ``draw``, so reruns use
    the same; ``part`` deals them to ``parts`` groups, whatever the number of shuffle
    partitions.  Rows without a key or label are never used.
    """
    order = F.xxhash64(F.lit(seed), F.col("key"))
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna()
    chosen = known.orderBy(order, "key", "label").limit(max_rows)
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    return checkpoint(found.select(F.pmod(order, F.lit(parts)).alias("part"), order.alias("draw"), "text", "label"))


def in_order(part: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of one part, in the order of their draw."""
    part = part.sort_by([("draw", "ascending"), ("text", "ascending")])
    return part["text"].cast(pa.large_string()).combine_chunks(), part["label"].to_numpy()

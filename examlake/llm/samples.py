"""Folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document is in: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def bounded_sample(labelled: DataFrame, rows: int, seed: int = 0) -> DataFrame:
    """At most ``rows`` of the (doc_id, label) rows with a label, the same ones on every run."""
    picked = labelled.where(F.col("label").isNotNull()).select("doc_id", "label")
    return picked.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "label").limit(rows).dropDuplicates(["doc_id"])


def bounded_sample_per_label(labelled: DataFrame, rows: int, seed: int = 0) -> DataFrame:
    """The same for labels 0 and 1, at most ``rows`` of each, so that a rare label is seen often enough."""
    zero, one = (bounded_sample(labelled.where(F.col("label") == k), rows, seed) for k in (0, 1))
    return zero.unionByName(one)

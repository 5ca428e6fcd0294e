"""Quality scores by supervised subword embeddings.

Words, pairs of neighbouring words and character n-grams are hashed to learned
vectors, averaged per document and fed to a softmax.

Defined results: a null or empty text gets the score that the training set's
label shares alone give. With only one label to learn from, every score is that
label; with none, 0.5. Repeated rows are each scored; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.byte_spans import Texts, slices
from examlake.llm.samples import bounded_sample, fold
from examlake.llm.subword_classifier import Features, Model, fit_on_sample

FEATURES = Features(bits=16, lengths=(1, 2), words=True)
SAMPLE_ROWS = 4000


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from at most ``sample_rows`` rows of ``labels`` (doc_id, label 0 or 1), chosen by a hash of their id."""
    return fit_on_sample(docs, bounded_sample(labels, sample_rows), FEATURES)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score, the probability of label 1, for every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            if 1 in model.classes:
                p = model.probabilities(Texts(part.column("text")))[:, model.classes.index(1)]
            else:
                p = np.full(len(part), 0.5 if model.classes == (None,) else 0.0)
            yield pa.record_batch([part.column("doc_id"), pa.array(p, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = fold(F.col("doc_id"), 5) == 0
    scores = score_quality(docs, fit_quality(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

"""Language identification by averaged hashed subword vectors.

Defined results: a text that is null or has no letter gets ``und`` with score 0.
Every other text gets the likeliest learned language and its calibrated
probability. If no document has a language to learn from, every text is ``und``.
Repeated rows are each answered; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.byte_spans import Texts, slices
from examlake.llm.row_filter import keep_rows
from examlake.llm.samples import bounded_sample, fold
from examlake.llm.subword_classifier import Features, Model, fit_on_sample

UNDETERMINED = "und"
FEATURES = Features(bits=16, lengths=(1, 2, 3))
SAMPLE_ROWS = 4000


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def fit_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from the ``lang`` of at most ``sample_rows`` documents, chosen by a hash of their id."""
    return fit_on_sample(docs, bounded_sample(docs.withColumn("label", F.col("lang")), sample_rows), FEATURES)


def predict_languages(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score (probability, 0 to 1) for every document."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([UNDETERMINED if c is None else c for c in model.classes], object)
        for part in slices(batches):
            p = model.probabilities(Texts(part.column("text")))
            letters = part.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            lang = np.where(letters, names[p.argmax(axis=1)], UNDETERMINED)
            score = np.where(lang == UNDETERMINED, 0.0, p.max(axis=1))
            yield pa.record_batch([part.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text", _has_letter().alias("letters")).mapInArrow(predict, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold(F.col("doc_id"), 5) == 0
    found = predict_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def drop_unidentified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Keep documents whose language is more likely right than wrong, with their own columns.

    The scores are calibrated on texts kept out of the training steps, so
    ``min_score`` is a probability. Texts without a letter go.
    """
    model = fit_languages(docs)

    def keep(part: pa.RecordBatch) -> np.ndarray:
        sure = model.probabilities(Texts(part.column("text"))).max(axis=1) >= min_score
        return sure & part.column("letters").to_numpy(zero_copy_only=False).astype(bool)

    return keep_rows(docs, keep, letters=_has_letter())

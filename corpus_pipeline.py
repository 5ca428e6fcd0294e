"""From raw documents to packed training sequences, in five stages.

Every stage takes what the one before it kept. Results are written as Parquet and
read again between stages, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.language_id import drop_unidentified
from examlake.llm.near_duplicates import drop_near_duplicates
from examlake.llm.sequence_packing import default_tokenizer, pack_documents
from examlake.llm.source_mixing import mix_sources
from examlake.llm.toxic_spans import drop_toxic
from examlake.session import fresh_location


#: Documents can be long, and a task holds a whole batch of them both in Spark and in Python.
ROWS_PER_BATCH = 1000


def limit_batches(spark: SparkSession) -> None:
    """Send at most ``ROWS_PER_BATCH`` rows to Python at once; a session that sends fewer keeps its setting."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= ROWS_PER_BATCH:
        spark.conf.set(name, ROWS_PER_BATCH)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    limit_batches(spark)
    return drop_unidentified(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as the folder's ``labels`` table marks them."""
    limit_batches(spark)
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    limit_batches(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source as many words as its weight asks for."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    limit_batches(spark)
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language ID", identify_language),
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

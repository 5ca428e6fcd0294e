"""Continuous silver ingest: bronze records streamed into per-edition silver tables.

One streaming query: file source with a declared all-string schema -> filter ->
Parquet file sink partitioned by edition. The file sink commits every micro-batch
in its own metadata log and the checkpoint records which source files each
batch read, so a stop and restart at any point resumes exactly once: a batch
that was cut short is re-run and its partial files are never listed as table
data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examlake.codebooks import CANDIDATE_COLUMNS, EDITIONS
from examlake.session import fresh_location
from examlake.sources.delimited import string_schema
from examlake.sources.storage import unsorted_partitions


def bronze_stream(
    spark: SparkSession, source_dir: str, glob: str | None = None, fmt: str = "parquet", max_files: int | None = None
) -> DataFrame:
    """Bronze records arriving as files in ``source_dir`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.format(fmt).schema(string_schema(CANDIDATE_COLUMNS))
    if fmt == "csv":
        reader = (
            reader.option("header", "true").option("sep", ";").option("quote", '"').option("escape", '"')
            .option("encoding", "UTF-8")
        )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(source_dir)


def silver_stream(bronze: DataFrame) -> DataFrame:
    """Records of the editions with an essay score."""
    return bronze.where(F.col("NU_ANO").isin(*EDITIONS) & F.col("NU_NOTA_REDACAO").isNotNull())


def silver_path(root: str) -> str:
    return f"{root}/silver/exam"


def start_silver_ingest(bronze: DataFrame, root: str, available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    """Start the ingest of both editions into one silver table partitioned by NU_ANO.

    One query reads the stream once; each edition's table is its NU_ANO partition.
    The sink's commit log lives at the table root, so editions are read through the
    root (``read_edition``) and never straight from a partition folder.
    """
    writer = (
        silver_stream(bronze).writeStream.format(fmt).outputMode("append").partitionBy("NU_ANO")
        .option("checkpointLocation", f"{root}/_checkpoints/silver")
        .option("path", silver_path(root))
        .queryName(f"silver_ingest_{root.rsplit('/', 1)[-1]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_edition(spark: SparkSession, root: str, edition: str) -> DataFrame:
    """One edition's silver rows, in input column order, through the sink's commit log."""
    return _silver_table(spark, root).where(F.col("NU_ANO") == edition).select(*CANDIDATE_COLUMNS)


def _silver_table(spark: SparkSession, root: str) -> DataFrame:
    # The declared schema keeps the edition partition as text, as in the records.
    return spark.read.schema(string_schema(CANDIDATE_COLUMNS)).parquet(silver_path(root))


def run_silver_ingest(spark: SparkSession, source_dir: str, root: str, glob: str | None = None, max_files=None,
                      fmt: str = "parquet") -> None:
    """Process every file available now, then stop."""
    with unsorted_partitions(spark):  # every batch is written with the settings of its time
        start_silver_ingest(bronze_stream(spark, source_dir, glob, fmt, max_files), root).awaitTermination()


def silver_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct registrations stored per edition silver table."""
    table = _silver_table(spark, root).select("NU_ANO", "NU_INSCRICAO")
    return table.groupBy("NU_ANO").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("NU_INSCRICAO").alias("ids"))


def streaming_silver_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the bronze candidate table into a fresh silver table and summarise its editions."""
    root = fresh_location(spark, "streaming-silver")
    # As a pattern, the path may be a single file or a folder of part files.
    run_silver_ingest(spark, f"{folder}/exam_candidates.parque[t]", root)
    return silver_summary(spark, root)

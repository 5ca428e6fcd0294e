"""Streaming views of the score-revision feed.

- Scores in force: a stateful streaming aggregation keeps, per candidate score,
  the greatest (event time, revision id) ever seen, so a late revision with a
  later event wins and one with an earlier event never does, and repeated rows
  change nothing. Each micro-batch emits only the keys it changed (update
  mode); ``foreachBatch`` merges them into a stored table that is partitioned
  by a hash bucket of the key, rewriting only the touched buckets. The merged
  rows are checkpointed (to the shared checkpoint folder) before the buckets
  are overwritten, and a replayed batch produces the same rows, so the sink is
  exactly-once.
- Daily counts: revisions are deduplicated by id across batches in state, then
  counted per event day and area; late rows count in their own day.
- Hourly windows with a watermark: windows close once the event-time watermark
  passes them, and rows later than the watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from examlake.functions.text import trim_blanks
from examlake.session import ensure_checkpoint_dir, fresh_location
from examlake.sources import storage

REVISION_SCHEMA = StructType([
    StructField("ID_REVISAO", LongType()), StructField("NU_INSCRICAO", StringType()), StructField("NU_ANO", StringType()),
    StructField("SG_AREA", StringType()), StructField("NU_NOTA_NOVA", StringType()), StructField("TP_MOTIVO", StringType()),
    StructField("DT_REVISAO", TimestampNTZType()), StructField("DT_RECEBIDO", TimestampNTZType()),
    StructField("ID_LOTE", StringType()),
])
#: As a pattern, the path may be a single file or a folder of part files.
REVISION_FILES = "score_revisions.parque[t]"
KEY = ["NU_INSCRICAO", "NU_ANO", "SG_AREA"]
IN_FORCE_COLUMNS = [*KEY, "ID_REVISAO", "NU_NOTA_NOVA", "DT_REVISAO"]


def revision_stream(spark: SparkSession, source_dir: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REVISION_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    stream = reader.parquet(source_dir)
    return stream.withColumn("SG_AREA", F.upper(trim_blanks("SG_AREA")))


# --------------------------------------------------------------------------- scores in force


def in_force_updates(revisions: DataFrame) -> DataFrame:
    latest = F.max(F.struct("DT_REVISAO", "ID_REVISAO", "NU_NOTA_NOVA")).alias("__latest")
    g = revisions.groupBy(*KEY).agg(latest)
    return g.select(*KEY, "__latest.ID_REVISAO", "__latest.NU_NOTA_NOVA", "__latest.DT_REVISAO")


class InForceTable:
    """Stored table of revisions in force, partitioned by a hash bucket of the score key."""

    def __init__(self, path: str, buckets: int = 64, fmt: str = "parquet"):
        self.path = path
        self.buckets = buckets
        self.fmt = fmt

    def bucket(self):
        return F.pmod(F.xxhash64(*KEY), F.lit(self.buckets)).cast("int")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        ensure_checkpoint_dir(spark)
        changed = updates.withColumn("BUCKET", self.bucket())
        if storage.stored_schema(spark, self.path, self.fmt) is None:
            merged = changed
        else:
            touched = changed.select("BUCKET").distinct()
            current = storage.read_path(spark, self.path, self.fmt).join(touched, on="BUCKET", how="left_semi")
            kept = current.join(changed.select(*KEY), on=KEY, how="left_anti")
            merged = kept.unionByName(changed)
        # Cut the lineage to the files about to be replaced, on shared storage.
        merged = merged.select(*IN_FORCE_COLUMNS, "BUCKET").checkpoint(eager=True)
        storage.replace_partitions(merged, self.path, ["BUCKET"], self.fmt)

    def read(self, spark: SparkSession) -> DataFrame:
        return storage.read_path(spark, self.path, self.fmt).select(*IN_FORCE_COLUMNS)


def run_in_force(spark: SparkSession, source_dir: str, root: str, glob: str | None = None, max_files=None,
                 buckets: int = 64) -> InForceTable:
    table = InForceTable(f"{root}/scores_in_force", buckets)
    q = (
        in_force_updates(revision_stream(spark, source_dir, glob, max_files)).writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoints/in_force")
        .foreachBatch(table.upsert).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return table


def streaming_revision_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_location(spark, "streaming-in-force")
    return run_in_force(spark, f"{folder}/{REVISION_FILES}", root).read(spark)


# --------------------------------------------------------------------------- daily counts


def daily_counts(revisions: DataFrame) -> DataFrame:
    unique = revisions.dropDuplicates(["ID_REVISAO"])
    return unique.groupBy(F.to_date("DT_REVISAO").alias("DIA"), "SG_AREA").agg(
        F.count(F.lit(1)).alias("revisions"), F.count(F.when(F.col("NU_NOTA_NOVA").isNull(), 1)).alias("annulments")
    )


def run_daily_counts(spark: SparkSession, source_dir: str, root: str, glob: str | None = None, max_files=None) -> str:
    """Complete-mode counts; each batch replaces the small stored result whole (idempotent on replay)."""
    path = f"{root}/daily_counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    q = (
        daily_counts(revision_stream(spark, source_dir, glob, max_files)).writeStream.outputMode("complete")
        .option("checkpointLocation", f"{root}/_checkpoints/daily")
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return path


def streaming_revision_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_location(spark, "streaming-daily")
    return spark.read.parquet(run_daily_counts(spark, f"{folder}/{REVISION_FILES}", root))


# --------------------------------------------------------------------------- windows with a watermark


def hourly_counts(revisions: DataFrame, watermark: str = "2 days") -> DataFrame:
    """Revisions per event hour and area; event times are wall-clock, windows are reported the same way."""
    # Watermarks need an instant type; the round trip through the session time zone is exact.
    events = revisions.withColumn("__event", F.col("DT_REVISAO").cast("timestamp"))
    w = events.withWatermark("__event", watermark).groupBy(F.window("__event", "1 hour"), "SG_AREA")
    g = w.agg(F.count(F.lit(1)).alias("revisions"))
    return g.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"), "SG_AREA", "revisions",
    )


def run_hourly_counts(spark: SparkSession, source_dir: str, root: str, glob: str | None = None, max_files=None,
                      watermark: str = "2 days") -> str:
    """Append-mode windows into a Parquet file sink: a window is written once, when it closes."""
    path = f"{root}/hourly_counts"
    q = (
        hourly_counts(revision_stream(spark, source_dir, glob, max_files), watermark).writeStream.outputMode("append")
        .format("parquet").option("path", path)
        .option("checkpointLocation", f"{root}/_checkpoints/hourly")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return path


def streaming_revision_counts_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_location(spark, "streaming-hourly")
    return spark.read.parquet(run_hourly_counts(spark, f"{folder}/{REVISION_FILES}", root))

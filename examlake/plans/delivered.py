"""Late delivered edition files: parsing, quarantine and exactly-once append to silver.

Delivered files arrive as a table of physical lines. Parsing is pure Spark
expressions per line (see ``sources.delimited``); the only lookup is the
header of each file, a table with one row per file.

Appending to silver is made idempotent by layout rather than by bookkeeping:
each edition's silver table is partitioned by ``NO_ARQUIVO`` (NULL for records
from the bronze extract), and a file's records replace that file's partition.
Processing a file again, or rerunning after a stop at any point, therefore
rewrites the same partition instead of adding rows twice. A log of processed
files lets later runs skip files already added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from examlake.codebooks import CANDIDATE_COLUMNS, DELIVERED_COLUMNS, EDITIONS
from examlake.plans.layers import silver_editions
from examlake.session import fresh_location
from examlake.sources import storage
from examlake.sources.delimited import parse_lines, quarantined_lines
from examlake.sources.tables import candidates, delivered_lines

SILVER_COLUMNS = CANDIDATE_COLUMNS + [c for c in DELIVERED_COLUMNS if c not in CANDIDATE_COLUMNS]


def parse_delivered_files(lines: DataFrame) -> DataFrame:
    """Records of every delivered file, columns matched by header name."""
    return parse_lines(lines, DELIVERED_COLUMNS)


def union_editions_by_name(lines: DataFrame) -> DataFrame:
    """Records of every file aligned by header name, counted per edition text and language."""
    records = parse_delivered_files(lines)
    return records.groupBy("NU_ANO", "TP_LINGUA").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("NU_NOTA_REDACAO").alias("with_essay"),
    )


def split_delivered_lines(lines: DataFrame, good_path: str, quarantine_path: str, fmt=storage.DEFAULT_FORMAT) -> None:
    """Write parsed well-formed records onward and malformed lines, with reasons, to quarantine."""
    storage.overwrite_schema(parse_delivered_files(lines), good_path, fmt)
    storage.overwrite_schema(quarantined_lines(lines), quarantine_path, fmt)


def with_silver_columns(df: DataFrame) -> DataFrame:
    """Silver columns (missing ones NULL), edition and file last as the partition columns."""
    body = [c for c in SILVER_COLUMNS if c != "NU_ANO"]
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in body]
    file_col = F.col("NO_ARQUIVO") if "NO_ARQUIVO" in df.columns else F.lit(None).cast("string")
    return df.select(*cols, F.col("NU_ANO"), file_col.alias("NO_ARQUIVO"))


class SilverWithDeliveries:
    """Edition silver tables that accept delivered files exactly once.

    Both editions live in one table partitioned by (NU_ANO, NO_ARQUIVO); an
    edition's table is its ``NU_ANO=<edition>`` folder. Each load or file batch is
    therefore parsed and written in one pass for both editions.
    """

    def __init__(self, root: str, fmt: str = storage.DEFAULT_FORMAT):
        self.root = root.rstrip("/")
        self.fmt = fmt

    @property
    def table_path(self) -> str:
        return f"{self.root}/silver/exam"

    def path(self, edition: str) -> str:
        return f"{self.table_path}/NU_ANO={edition}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_delivered_files"

    def load_bronze(self, bronze: DataFrame) -> None:
        """Replace the table with the bronze silver rows of both editions (NULL file partition)."""
        storage.overwrite_partitioned(with_silver_columns(silver_editions(bronze)), self.table_path, ["NU_ANO", "NO_ARQUIVO"], self.fmt)

    def processed_files(self, spark: SparkSession) -> DataFrame:
        schema = StructType([StructField("NO_ARQUIVO", StringType())])
        if storage.stored_schema(spark, self.log_path, self.fmt) is None:
            return spark.createDataFrame([], schema)
        return storage.read_path(spark, self.log_path, self.fmt)

    def pending_lines(self, spark: SparkSession, lines: DataFrame) -> DataFrame:
        """Lines of files not yet in the processed-file log."""
        return lines.join(self.processed_files(spark), on="NO_ARQUIVO", how="left_anti")

    def write_files(self, lines: DataFrame) -> None:
        """Replace each (edition, file) partition with the file's records of that edition."""
        records = parse_delivered_files(lines).where(
            F.col("NU_NOTA_REDACAO").isNotNull() & F.col("NU_ANO").isin(*EDITIONS)
        )
        storage.replace_partitions(with_silver_columns(records), self.table_path, ["NU_ANO", "NO_ARQUIVO"], self.fmt)

    def log_files(self, lines: DataFrame) -> None:
        storage.append(lines.select("NO_ARQUIVO").distinct(), self.log_path, self.fmt)

    def add_files(self, spark: SparkSession, lines: DataFrame) -> None:
        """Add every file not yet logged, then log it; a stop in between only repeats a rewrite."""
        pending = self.pending_lines(spark, lines)
        self.write_files(pending)
        self.log_files(pending)

    def source_counts(self, spark: SparkSession) -> DataFrame:
        t = storage.read_path(spark, self.table_path, self.fmt)
        src = F.when(F.col("NO_ARQUIVO").isNull(), F.lit("bronze")).otherwise(F.lit("delivered"))
        rows = t.select(F.col("NU_ANO").cast("string").alias("NU_ANO"), src.alias("source"))
        return rows.groupBy("NU_ANO", "source").agg(F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------------------- jobs over a table folder


def parse_delivered_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_delivered_files(delivered_lines(spark, folder))


def delivered_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Send well-formed records on and malformed lines to quarantine; return the quarantine."""
    root = fresh_location(spark, "delivered")
    split_delivered_lines(delivered_lines(spark, folder), f"{root}/records", f"{root}/quarantine")
    return storage.read_path(spark, f"{root}/quarantine")


def union_editions_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    return union_editions_by_name(delivered_lines(spark, folder))


def append_delivered_files_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze silver plus every delivered file, added twice to show the second pass adds nothing."""
    tables = SilverWithDeliveries(fresh_location(spark, "silver-deliveries"))
    tables.load_bronze(candidates(spark, folder))
    lines = delivered_lines(spark, folder)
    tables.add_files(spark, lines)
    tables.add_files(spark, lines)
    return tables.source_counts(spark)

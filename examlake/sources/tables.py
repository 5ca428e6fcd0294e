"""Readers for the stored input tables (one Parquet table per name in a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze candidate records: 28 nullable string columns."""
    return read_table(spark, folder, "exam_candidates")


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of late delivered edition files (file, line number, text)."""
    return read_table(spark, folder, "exam_lines")


def score_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only feed of score corrections."""
    return read_table(spark, folder, "score_revisions")


def municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Reference list of test municipalities (fixed size)."""
    return read_table(spark, folder, "municipalities")


def test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Mathematics items per booklet with answer keys and item parameters (fixed size)."""
    return read_table(spark, folder, "test_items")

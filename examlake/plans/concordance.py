"""Scores of two editions set against each other by national standing.

All work after the first aggregation is on histograms: one row per area, edition and
distinct score, however many candidates there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.codebooks import EDITIONS, SCORE_COLUMNS
from examlake.functions.scores import score_decimal
from examlake.sources.tables import candidates


def score_distributions(bronze: DataFrame) -> DataFrame:
    """Candidates per edition, area and exact score; texts that are no plain decimal are left out."""
    pairs = ", ".join(f"'{a}', {c}" for a, c in SCORE_COLUMNS.items())
    rows = bronze.where(F.col("NU_ANO").isin(*EDITIONS))
    long = rows.select("NU_ANO", F.expr(f"stack({len(SCORE_COLUMNS)}, {pairs}) AS (SG_AREA, __text)"))
    scores = long.select("NU_ANO", "SG_AREA", score_decimal("__text").alias("score")).where(F.col("score").isNotNull())
    return scores.groupBy("NU_ANO", "SG_AREA", "score").agg(F.count(F.lit(1)).alias("candidates"))


def edition_score_concordance(bronze: DataFrame, source: str = EDITIONS[0], target: str = EDITIONS[1]) -> DataFrame:
    """For each area and score of ``source``, the least ``target`` score that at least the same share does not exceed.

    A share is a count over its edition's total. Both are compared as counts times the
    other edition's total, so no division decides, and one sorted pass over both
    distributions finds every partner.
    """
    of_source = F.col("NU_ANO") == source
    area, edition = Window.partitionBy("SG_AREA"), Window.partitionBy("SG_AREA", "NU_ANO")
    upto = edition.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = score_distributions(bronze).where(F.col("NU_ANO").isin(source, target)).select(
        "*", F.sum("candidates").over(upto).alias("__upto"), F.sum("candidates").over(edition).alias("__own"),
        F.sum("candidates").over(area).alias("__both"),
    )
    standing = F.col("__upto").cast("decimal(19,0)") * (F.col("__both") - F.col("__own")).cast("decimal(19,0)")
    # Scores rise with standing, so the least score at or above a standing is the next one.
    onwards = area.orderBy("__standing").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    matched = counted.withColumn("__standing", standing).withColumn("__partner", F.min(F.when(~of_source, F.col("score"))).over(onwards))
    return matched.where(of_source).select(
        "SG_AREA", F.col("score").cast("double").alias("NOTA_2021"), "candidates",
        (F.col("__upto") / F.col("__own")).alias("PERCENTIL"), F.col("__partner").cast("double").alias("NOTA_2022"),
    )


def edition_score_concordance_job(spark: SparkSession, folder: str) -> DataFrame:
    return edition_score_concordance(candidates(spark, folder))

"""Why a state's mean score changed between editions: other candidates, or other results of like candidates.

Records are counted and summed per profile first. Everything else works on these sums, one
row per area, state and profile, however many candidates there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.codebooks import EDITIONS, SCORE_COLUMNS
from examlake.functions.scores import score_decimal
from examlake.sources.tables import candidates

PROFILE = ["TP_FAIXA_ETARIA", "TP_SEXO", "TP_ESCOLA", "Q006"]


def score_change_breakdown(bronze: DataFrame, old: str = EDITIONS[0], new: str = EDITIONS[1]) -> DataFrame:
    """Per area and state with scores in both editions, the change in mean score and its parts.

    A profile is shared if both editions have it in that state. Each old mean of a shared
    profile, weighted by the new edition's candidates, gives the mean that like candidates
    would have had before: COMPOSICAO is its distance to the old mean, DESEMPENHO the new
    mean's distance to it. SEM_PAR is what profiles without a partner add. Without shared
    profiles all three are NULL; otherwise they add up to MUDANCA.
    """
    pairs = ", ".join(f"'{a}', {c}" for a, c in SCORE_COLUMNS.items())
    rows = bronze.where(F.col("NU_ANO").isin(old, new))
    long = rows.select("NU_ANO", "SG_UF_PROVA", *PROFILE, F.expr(f"stack({len(SCORE_COLUMNS)}, {pairs}) AS (SG_AREA, __text)"))
    scored = long.withColumn("score", score_decimal("__text")).where("score IS NOT NULL")
    of = lambda edition: F.when(F.col("NU_ANO") == edition, F.col("score"))
    profiles = scored.groupBy("SG_AREA", "SG_UF_PROVA", *PROFILE).agg(
        F.count(of(old)).alias("n1"), F.coalesce(F.sum(of(old)), F.lit(0)).alias("t1"),
        F.count(of(new)).alias("n2"), F.coalesce(F.sum(of(new)), F.lit(0)).alias("t2"),
    )
    shared = (F.col("n1") > 0) & (F.col("n2") > 0)
    mean = lambda total, n, only: F.try_divide(F.sum(F.when(only, F.col(total))).cast("double"), F.sum(F.when(only, F.col(n))))
    before = F.col("n2") * (F.col("t1").cast("double") / F.col("n1"))
    states = profiles.groupBy("SG_AREA", "SG_UF_PROVA").agg(
        F.sum("n1").alias("__n1"), F.sum("n2").alias("__n2"),
        mean("t1", "n1", F.lit(True)).alias("m1"), mean("t2", "n2", F.lit(True)).alias("m2"),
        mean("t1", "n1", shared).alias("s1"), mean("t2", "n2", shared).alias("s2"),
        (F.sum(F.when(shared, before)) / F.sum(F.when(shared, F.col("n2")))).alias("x"),
    ).where("__n1 > 0 AND __n2 > 0")
    parts = {"MUDANCA": "m2 - m1", "COMPOSICAO": "x - s1", "DESEMPENHO": "s2 - x", "SEM_PAR": "(m2 - s2) - (m1 - s1)"}
    return states.select("SG_AREA", "SG_UF_PROVA", *(F.round(F.expr(e), 6).alias(name) for name, e in parts.items()))


def score_change_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    return score_change_breakdown(candidates(spark, folder))

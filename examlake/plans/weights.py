"""Weights that let candidates with an essay score stand for all who registered.

Within an edition every weight is a product of one factor per trait value, chosen so
that the weighted respondents match the registered candidates in every value of every
trait. Spark counts records per combination of traits; the factors are then fitted on
that table, which the codebooks bound, one edition per task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.codebooks import EDITIONS
from examlake.sources.tables import candidates

TRAITS = ["SG_UF_PROVA", "TP_FAIXA_ETARIA", "TP_SEXO", "TP_ESCOLA"]
TOLERANCE = 1e-9
MAX_STEPS = 200


def trait_counts(bronze: DataFrame) -> DataFrame:
    """Registered records and those with an essay score per edition and combination of traits."""
    rows = bronze.where(F.col("NU_ANO").isin(*EDITIONS))
    return rows.groupBy(F.col("NU_ANO").cast("int").alias("YEAR"), *TRAITS).agg(
        F.count(F.lit(1)).alias("registered"), F.count("NU_NOTA_REDACAO").alias("candidates")
    )


def raking_weights(candidates_: np.ndarray, values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The weight of each combination, or ``ValueError`` if no product of positive factors meets the targets.

    ``values`` has one row per combination and one 0/1 column per trait value, ``targets``
    one total per column. The logarithms of the factors minimise a convex function
    whose gradient is the error of the totals. Newton's steps shrink to nothing at a
    minimum; if there is none, the error may fade but the steps never do.
    """
    if (targets <= 0).any():
        raise ValueError("a trait value has respondents but no total to meet")

    def value(logs: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return float(candidates_ @ np.exp(values @ logs) - targets @ logs)

    logs = np.full(values.shape[1], np.log(targets.sum() / (values.T @ candidates_).sum()) / values[0].sum())
    for _ in range(MAX_STEPS):
        total = candidates_ * np.exp(values @ logs)
        error = targets - values.T @ total
        # Factors of one trait can be traded for another's, so the system has many solutions.
        step = np.linalg.lstsq(values.T @ (total[:, None] * values), error, rcond=1e-13)[0]
        change = np.abs(values @ step).max()
        if (np.abs(error) <= TOLERANCE * targets).all():
            if change < 1e-7:
                return np.exp(values @ (logs + step))
            if change > 0.1:  # totals that only weights of 0 would meet
                break
        size, here = 1.0, value(logs)
        while value(logs + size * step) > here + 1e-12 * abs(here) and size > 1e-9:
            size /= 2
        logs = logs + size * step
    raise ValueError("no weights of this form meet the registered totals")


def _edition_weights(cells: pd.DataFrame) -> pd.DataFrame:
    answered = cells[cells["candidates"] > 0]
    remaining = cells
    for trait in TRAITS:  # values that no respondent has cannot be stood for
        remaining = remaining[remaining[trait].isin(answered[trait].unique())]
    columns, targets = [], []
    for trait in TRAITS:
        for v in answered[trait].unique():
            same = answered[trait].isna() if v is None else answered[trait] == v
            columns.append(same.to_numpy(float))
            targets.append(remaining.loc[remaining[trait].isna() if v is None else remaining[trait] == v, "registered"].sum())
    if not len(answered):
        return answered.assign(PESO=0.0)[["YEAR", *TRAITS, "candidates", "PESO"]]
    weights = raking_weights(answered["candidates"].to_numpy(float), np.stack(columns, axis=1), np.array(targets, float))
    return answered.assign(PESO=weights)[["YEAR", *TRAITS, "candidates", "PESO"]]


def nonresponse_weights(bronze: DataFrame) -> DataFrame:
    """Per edition and combination of traits with respondents: their number and the weight PESO of each."""
    schema = "YEAR int, " + ", ".join(f"{t} string" for t in TRAITS) + ", candidates bigint, PESO double"
    return trait_counts(bronze).groupBy("YEAR").applyInPandas(_edition_weights, schema)


def nonresponse_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    return nonresponse_weights(candidates(spark, folder))

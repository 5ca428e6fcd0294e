"""Statistical models of the mathematics score.

The linear model has only categorical regressors (income bracket, school type,
home internet), so every training row falls into one of at most 17 x 3 x 2
cells. Counts and score sums per cell are sufficient for ordinary least
squares: the data reduce to that bounded table in one map-side combined
aggregation, and the normal equations are solved for it in a single task.
Residuals per municipality then need only per (municipality, cell) sums.

The classifier and the clustering use Spark ML estimators, which aggregate
their statistics across executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from examlake.codebooks import SCORE_COLUMNS
from examlake.functions.scores import reads_as_decimal, score_decimal
from examlake.operators.joins import lookup_join
from examlake.session import ensure_library_on_workers
from examlake.sources.tables import candidates

INCOME_LEVELS = [chr(c) for c in range(ord("A"), ord("Q") + 1)]
SCHOOL_LEVELS = ["1", "2", "3"]
INTERNET_LEVELS = ["A", "B"]
CELL = ["Q006", "TP_ESCOLA", "Q025"]


def training_rows(bronze: DataFrame, edition: str = "2022") -> DataFrame:
    return bronze.where(
        (F.col("NU_ANO") == edition) & reads_as_decimal("NU_NOTA_MT")
        & F.col("Q006").isin(*INCOME_LEVELS) & F.col("TP_ESCOLA").isin(*SCHOOL_LEVELS)
        & F.col("Q025").isin(*INTERNET_LEVELS)
    ).withColumn("__y", score_decimal("NU_NOTA_MT"))


def cell_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"), F.sum("__y").cast("double").alias("sum_y"))


def _terms(cells: pd.DataFrame) -> list[tuple[str, str, str]]:
    present = {c: set(cells[c]) for c in CELL}
    terms = [("intercept", "", "")]
    terms += [(f"Q006={v}", "Q006", v) for v in INCOME_LEVELS[1:] if v in present["Q006"]]
    terms += [(f"TP_ESCOLA={v}", "TP_ESCOLA", v) for v in SCHOOL_LEVELS[1:] if v in present["TP_ESCOLA"]]
    terms += [(f"Q025={v}", "Q025", v) for v in INTERNET_LEVELS[1:] if v in present["Q025"]]
    return terms


def _design(cells: pd.DataFrame, terms) -> np.ndarray:
    cols = [np.ones(len(cells)) if col == "" else (cells[col] == v).to_numpy(dtype=float) for _, col, v in terms]
    return np.column_stack(cols)


def _solve(cells: pd.DataFrame):
    terms = _terms(cells)
    x = _design(cells, terms)
    w = cells["n"].to_numpy(dtype=float)
    ybar = cells["sum_y"].to_numpy(dtype=float) / w
    # OLS on the rows equals weighted least squares on cell means with cell counts as weights.
    coef, *_ = np.linalg.lstsq(x * np.sqrt(w)[:, None], ybar * np.sqrt(w), rcond=None)
    return terms, coef


COEF_SCHEMA = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType()), StructField("n", LongType())])
FITTED_SCHEMA = StructType([StructField(c, StringType()) for c in CELL] + [StructField("fitted", DoubleType())])


def _coefficients(cells: pd.DataFrame) -> pd.DataFrame:
    terms, coef = _solve(cells)
    n = int(cells["n"].sum())
    return pd.DataFrame({"term": [t for t, _, _ in terms], "coefficient": coef, "n": n})


def _fitted(cells: pd.DataFrame) -> pd.DataFrame:
    terms, coef = _solve(cells)
    out = cells[CELL].copy()
    out["fitted"] = _design(cells, terms) @ coef
    return out


def _single_group(cells: DataFrame) -> DataFrame:
    # The cell table holds at most 17 x 3 x 2 rows; one group keeps the whole fit in one task.
    return cells.withColumn("__model", F.lit(1)).groupBy("__model")


def math_score_linear_model(bronze: DataFrame) -> DataFrame:
    ensure_library_on_workers(bronze.sparkSession)
    cells = cell_stats(training_rows(bronze))
    return _single_group(cells).applyInPandas(lambda pdf: _coefficients(pdf.drop(columns="__model")), COEF_SCHEMA)


def municipality_math_residuals(bronze: DataFrame, min_candidates: int = 30) -> DataFrame:
    ensure_library_on_workers(bronze.sparkSession)
    rows = training_rows(bronze)
    fitted = _single_group(cell_stats(rows)).applyInPandas(lambda pdf: _fitted(pdf.drop(columns="__model")), FITTED_SCHEMA)
    per_cell = rows.groupBy("CO_MUNICIPIO_PROVA", *CELL).agg(F.count(F.lit(1)).alias("__n"), F.sum("__y").alias("__s"))
    joined = lookup_join(per_cell, fitted, on=CELL, how="inner")
    g = joined.groupBy("CO_MUNICIPIO_PROVA").agg(
        F.sum("__n").alias("candidates"),
        (F.sum(F.col("__s").cast("double")) - F.sum(F.col("__n") * F.col("fitted"))).alias("__r"),
    )
    return g.where(F.col("candidates") >= min_candidates).select(
        "CO_MUNICIPIO_PROVA", "candidates", (F.col("__r") / F.col("candidates")).alias("MEAN_RESIDUAL")
    )


# --------------------------------------------------------------------------- classifier


FEATURES = ["Q006", "TP_ESCOLA", "Q025", "TP_COR_RACA", "TP_SEXO", "TP_FAIXA_ETARIA", "TP_ST_CONCLUSAO", "IN_TREINEIRO"]


def _labelled(bronze: DataFrame, edition: str, top_share: float) -> DataFrame:
    rows = bronze.where((F.col("NU_ANO") == edition) & reads_as_decimal("NU_NOTA_MT")).withColumn(
        "__mt", score_decimal("NU_NOTA_MT").cast("double")
    )
    cut = rows.select(F.percentile_approx("__mt", 1 - top_share, 10_000)).scalar()
    filled = rows.fillna("NA", subset=FEATURES)
    return filled.withColumn("label", (F.col("__mt") >= cut).cast("double"))


def top_decile_pipeline() -> Pipeline:
    indexed = [f"{c}__idx" for c in FEATURES]
    encoded = [f"{c}__vec" for c in FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])


def top_decile_classifier(bronze: DataFrame, train_edition: str = "2021", score_edition: str = "2022",
                          top_share: float = 0.1) -> DataFrame:
    """Probability that each scored candidate of the later edition is in its national top tenth.

    Trained on the earlier edition's candidates (label: at or above that edition's
    90th percentile); returns the later edition's candidates with the probability,
    the predicted class and the observed class.
    """
    model = top_decile_pipeline().fit(_labelled(bronze, train_edition, top_share))
    scored = model.transform(_labelled(bronze, score_edition, top_share))
    return scored.select(
        "NU_INSCRICAO", "NU_ANO", F.col("__mt").alias("NOTA_MT"),
        vector_to_array("probability")[1].alias("P_TOP_DECILE"),
        F.col("prediction").cast("int").alias("PREDICTED"), F.col("label").cast("int").alias("ACTUAL"),
    )


# --------------------------------------------------------------------------- clusters


def municipality_profiles(bronze: DataFrame) -> DataFrame:
    """Five mean area scores of every municipality in which at least one candidate has all five."""
    rows = bronze.where(F.col("NU_ANO").isin("2021", "2022") & F.col("CO_MUNICIPIO_PROVA").isNotNull())
    cond = F.lit(True)
    for c in SCORE_COLUMNS.values():
        cond = cond & reads_as_decimal(c)
    means = [F.avg(score_decimal(c).cast("double")).alias(f"MEDIA_{a}") for a, c in SCORE_COLUMNS.items()]
    return rows.where(cond).groupBy("CO_MUNICIPIO_PROVA").agg(F.count(F.lit(1)).alias("candidates"), *means)


def municipality_score_clusters(bronze: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means clusters of municipalities by their five mean area scores (standardised)."""
    profiles = municipality_profiles(bronze)
    cols = [f"MEDIA_{a}" for a in SCORE_COLUMNS]
    # Standardise with the profile table's own mean and spread, as scalar subqueries.
    z = profiles
    for c in cols:
        mean, sd = profiles.select(F.avg(c)).scalar(), profiles.select(F.stddev_pop(c)).scalar()
        z = z.withColumn(f"z_{c}", (F.col(c) - mean) / F.when(sd > 0, sd).otherwise(F.lit(1.0)))
    assembled = VectorAssembler(inputCols=[f"z_{c}" for c in cols], outputCol="features").transform(z)
    out = ["CO_MUNICIPIO_PROVA", "candidates", *cols]
    # One row per municipality: counting it is cheap, and k cannot exceed the distinct profiles.
    distinct = assembled.select("features").distinct().count()
    if distinct < 2:
        return assembled.select(*out, F.lit(0).alias("CLUSTER"))
    model = KMeans(k=min(k, distinct), seed=seed, featuresCol="features", predictionCol="CLUSTER").fit(assembled)
    return model.transform(assembled).select(*out, F.col("CLUSTER").cast("int"))


# --------------------------------------------------------------------------- jobs over a table folder


def math_score_linear_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return math_score_linear_model(candidates(spark, folder))


def municipality_math_residuals_job(spark: SparkSession, folder: str) -> DataFrame:
    return municipality_math_residuals(candidates(spark, folder))


def top_decile_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_decile_classifier(candidates(spark, folder))


def municipality_score_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return municipality_score_clusters(candidates(spark, folder))

"""Approximate statistics and sampling that stay cheap and skew-proof at any scale.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
are merged map-side like any other aggregate, so a municipality holding a
tenth of all records costs one sketch per task, not one task.

The stratified sample draws exactly ceil(fraction * m) rows from every stratum
of m rows, uniformly without replacement: each row gets a seeded hash of its
content and scan position as a random key and the smallest keys win. Instead of sorting a whole
stratum, keys are counted per (stratum, key bucket); the cumulative counts say
which buckets are taken whole and which single bucket per stratum is cut, and
only the rows of that cut bucket are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.codebooks import CANDIDATE_COLUMNS, EDITIONS
from examlake.functions.scores import reads_as_decimal, score_decimal
from examlake.sources.tables import candidates

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000
DISTINCT_RSD = 0.01


def _editions(df: DataFrame) -> DataFrame:
    return df.where(F.col("NU_ANO").isin(*EDITIONS))


def approx_distinct_candidates_by_state(bronze: DataFrame) -> DataFrame:
    """Estimated distinct registration ids per edition and state (HyperLogLog++, 1% relative error)."""
    return _editions(bronze).groupBy("NU_ANO", "SG_UF_PROVA").agg(
        F.approx_count_distinct("NU_INSCRICAO", DISTINCT_RSD).cast("double").alias("ids_estimate")
    )


def approx_math_quantiles_by_state(bronze: DataFrame) -> DataFrame:
    """Approximate math quartiles per edition and state, rank error at most n/10000."""
    rows = _editions(bronze).where(reads_as_decimal("NU_NOTA_MT"))
    mt = score_decimal("NU_NOTA_MT").cast("double")
    g = rows.groupBy("NU_ANO", "SG_UF_PROVA").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(mt, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("__q")
    )
    return g.select("NU_ANO", "SG_UF_PROVA", "n", *[F.col("__q")[i].alias(p) for i, p in enumerate(["P25", "P50", "P75"])])


def heavy_hitter_municipalities(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes holding at least ``share`` of all records, with their counts, in one aggregation.

    Per-code counts are combined map-side (the hot code adds one row per task), and
    the total comes from the same aggregated table through a scalar subquery.
    """
    per_code = bronze.groupBy("CO_MUNICIPIO_PROVA").agg(F.count(F.lit(1)).alias("records_estimate"))
    total = per_code.select(F.sum("records_estimate")).scalar()
    return per_code.where(F.col("CO_MUNICIPIO_PROVA").isNotNull() & (F.col("records_estimate") >= F.lit(share) * total))


def approx_distinct_answer_patterns(bronze: DataFrame) -> DataFrame:
    """Sheets and estimated distinct answer strings per edition and booklet."""
    return bronze.where(F.col("TX_RESPOSTAS_MT").isNotNull()).groupBy("NU_ANO", "CO_PROVA_MT").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("TX_RESPOSTAS_MT", DISTINCT_RSD).cast("double").alias("patterns_estimate"),
    )


def approx_essay_median_by_municipality(bronze: DataFrame) -> DataFrame:
    """Approximate median essay score per edition and municipality, rank error at most n/10000."""
    rows = _editions(bronze).where(reads_as_decimal("NU_NOTA_REDACAO"))
    essay = score_decimal("NU_NOTA_REDACAO").cast("double")
    return rows.groupBy("NU_ANO", "CO_MUNICIPIO_PROVA").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(essay, 0.5, QUANTILE_ACCURACY).alias("MEDIANA")
    )


KEY_BUCKET_BITS = 20
COPIES_PER_PART = 10_000


def stratified_sample(
    rows: DataFrame, strata: list[str], fraction: float, seed: int, columns: list[str] | None = None
) -> DataFrame:
    """Exactly ceil(fraction * m) rows per stratum of m rows, uniform without replacement.

    The same rows and seed give the same sample, however the rows lie in files: a row's
    random key is a seeded hash of the returned columns and of its number among equal rows.
    """
    columns = columns or rows.columns
    told_apart = [*columns, *(s for s in strata if s not in columns)]
    counted = rows.groupBy(*told_apart).agg(F.count(F.lit(1)).alias("__copies"))
    # Many equal rows are numbered in parts, by several tasks.
    parts = counted.withColumn("__part", F.explode(F.expr(f"sequence(0L, (__copies - 1) div {COPIES_PER_PART})")))
    numbers = F.expr(f"sequence(__part * {COPIES_PER_PART}, least(__copies, (__part + 1) * {COPIES_PER_PART}) - 1)")
    copies = parts.repartition(*told_apart, "__part").select(*told_apart, F.explode(numbers).alias("__copy"))
    key = F.xxhash64(F.lit(seed), "__copy", *told_apart)
    keyed = copies.withColumns({"__key": key, "__bucket": F.shiftrightunsigned(key, 64 - KEY_BUCKET_BITS)})
    hist = keyed.groupBy(*strata, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*strata).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        hist.withColumn("__m", F.sum("__n").over(Window.partitionBy(*strata)))
        .withColumn("__k", F.ceil(F.lit(fraction) * F.col("__m")))
        .withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
        .where(F.col("__before") < F.col("__k"))
        .select(*[F.col(s).alias(f"__s_{s}") for s in strata], F.col("__bucket").alias("__b"),
                (F.col("__k") - F.col("__before")).alias("__need"))
    )
    cond = F.col("__bucket") == F.col("__b")
    for s in strata:
        cond = cond & F.col(s).eqNullSafe(F.col(f"__s_{s}"))
    # Only buckets that contribute rows are kept: about fraction x the histogram.
    chosen = keyed.join(plan, on=cond, how="inner")
    rank = F.row_number().over(Window.partitionBy(*strata, "__bucket").orderBy("__key", *told_apart, "__copy"))
    return chosen.withColumn("__r", rank).where(F.col("__r") <= F.col("__need")).select(*columns)


def stratified_candidate_sample(bronze: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction x m) scored records from each (edition, state) stratum of m records."""
    rows = _editions(bronze).where(F.col("NU_NOTA_REDACAO").isNotNull()).select(*CANDIDATE_COLUMNS)
    return stratified_sample(
        rows, ["NU_ANO", "SG_UF_PROVA"], fraction, seed,
        ["NU_INSCRICAO", "NU_ANO", "SG_UF_PROVA", "NU_NOTA_MT", "NU_NOTA_REDACAO"],
    )


# --------------------------------------------------------------------------- jobs over a table folder


def _over_candidates(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(candidates(spark, folder))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


approx_distinct_candidates_by_state_job = _over_candidates(approx_distinct_candidates_by_state)
approx_math_quantiles_by_state_job = _over_candidates(approx_math_quantiles_by_state)
heavy_hitter_municipalities_job = _over_candidates(heavy_hitter_municipalities)
approx_distinct_answer_patterns_job = _over_candidates(approx_distinct_answer_patterns)
approx_essay_median_by_municipality_job = _over_candidates(approx_essay_median_by_municipality)
stratified_candidate_sample_job = _over_candidates(stratified_candidate_sample)

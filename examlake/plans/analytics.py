"""Score and head-count analyses per edition, state, municipality, school, age and sex.

Every analysis here is a single scan of the candidate table with its filters
pushed into the Parquet reader, followed by map-side combined aggregations.
Means are exact (decimal sums and counts, rounded half away from zero by
integer division). Ranks and quantiles go through per-value histograms
(``operators.ranking``) so that no task ever holds a whole state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.codebooks import EDITIONS, SCORE_COLUMNS
from examlake.functions.codes import decode_age_band, decode_school_type
from examlake.functions.scores import (
    exact_round,
    mean_difference,
    mean_from_parts,
    reads_as_decimal,
    scaled_sum_sql,
    score_decimal,
    score_double,
)
from examlake.operators.joins import lookup_join
from examlake.operators.ranking import exact_mean_key, nearest_rank_quantiles, rank_descending
from examlake.operators.relational import exact_group_means, group_count
from examlake.plans.layers import candidate_scores, complete_scores, gold_from_bronze, state_score_means
from examlake.sources.tables import candidates, municipalities

AREA_MEAN_NAMES = {f"MEDIA_{a}": c for a, c in SCORE_COLUMNS.items()}


def with_year(df: DataFrame) -> DataFrame:
    """Records of the two editions with YEAR as int."""
    return df.where(F.col("NU_ANO").isin(*EDITIONS)).withColumn("YEAR", F.col("NU_ANO").cast("int"))


def scored(df: DataFrame) -> DataFrame:
    """Edition records with an essay score."""
    return with_year(df).where(F.col("NU_NOTA_REDACAO").isNotNull())


def complete(df: DataFrame) -> DataFrame:
    """Edition records with an id and all five score texts present."""
    cond = F.col("NU_INSCRICAO").isNotNull()
    for c in SCORE_COLUMNS.values():
        cond = cond & F.col(c).isNotNull()
    return with_year(df).where(cond)


# --------------------------------------------------------------------------- transforms


def state_score_means_by_year(bronze: DataFrame) -> DataFrame:
    """Candidates and exact rounded mean of each area per edition and state; each area over its own readable scores."""
    means = {name: score_decimal(c) for name, c in AREA_MEAN_NAMES.items()}
    return exact_group_means(scored(bronze), ["YEAR", "SG_UF_PROVA"], means, {"candidates": F.count(F.lit(1))})


def municipality_score_means(bronze: DataFrame) -> DataFrame:
    """Candidates and exact rounded math and essay means per edition and test municipality code."""
    means = {"MEDIA_MT": score_decimal("NU_NOTA_MT"), "MEDIA_REDACAO": score_decimal("NU_NOTA_REDACAO")}
    return exact_group_means(scored(bronze), ["YEAR", "CO_MUNICIPIO_PROVA"], means, {"candidates": F.count(F.lit(1))})


def school_type_score_means(bronze: DataFrame) -> DataFrame:
    """Grouped by raw school code, decoded once per group (codes and labels never collide)."""
    means = {name: score_decimal(c) for name, c in AREA_MEAN_NAMES.items()}
    g = exact_group_means(complete(bronze), ["YEAR", "TP_ESCOLA"], means, {"candidates": F.count(F.lit(1))})
    return g.select("YEAR", decode_school_type("TP_ESCOLA").alias("TIPO_ESCOLA"), "candidates", *means)


def age_band_score_means(bronze: DataFrame) -> DataFrame:
    """Exact rounded area means per age band label over the complete 2022 score rows."""
    rows = complete_scores(candidate_scores(gold_from_bronze(bronze)))
    cols = {
        "MEDIA_CN": "NOTA_CIENCIA_NATUREZA",
        "MEDIA_CH": "NOTA_CIENCIAS_HUMANAS",
        "MEDIA_LC": "NOTA_LINGUAGEM_CODIGOS",
        "MEDIA_MT": "NOTA_MATEMATICA",
        "MEDIA_REDACAO": "NOTA_REDACAO",
    }
    means = {name: score_decimal(c) for name, c in cols.items()}
    return exact_group_means(rows, ["FAIXA_ETARIA"], means, {"candidates": F.count(F.lit(1))})


def sex_score_means(bronze: DataFrame) -> DataFrame:
    """Candidates and exact rounded math and essay means per edition, state and sex (case kept)."""
    means = {"MEDIA_MT": score_decimal("NU_NOTA_MT"), "MEDIA_REDACAO": score_decimal("NU_NOTA_REDACAO")}
    return exact_group_means(
        scored(bronze), ["YEAR", "SG_UF_PROVA", "TP_SEXO"], means, {"candidates": F.count(F.lit(1))}
    )


def income_score_means(bronze: DataFrame) -> DataFrame:
    """Mean of each record's five-area average, per edition and income bracket."""
    cond = F.lit(True)
    total = None
    for c in SCORE_COLUMNS.values():
        cond = cond & reads_as_decimal(c)
        total = score_decimal(c) if total is None else total + score_decimal(c)
    rows = with_year(bronze).where(cond).withColumn("__total", total)
    g = rows.groupBy("YEAR", "Q006").agg(F.count(F.lit(1)).alias("candidates"), F.sum("__total").alias("__s"))
    return g.select(
        "YEAR", "Q006", "candidates",
        exact_round(scaled_sum_sql("__s"), "candidates * 5000000").alias("MEDIA_GERAL"),
    )


def internet_access_gap(bronze: DataFrame) -> DataFrame:
    """Mean math score with and without home internet per edition and state, and their difference."""
    rows = with_year(bronze).where(reads_as_decimal("NU_NOTA_MT")).withColumn("__mt", score_decimal("NU_NOTA_MT"))
    has, hasnt = F.col("Q025") == "B", F.col("Q025") == "A"
    g = rows.groupBy("YEAR", "SG_UF_PROVA").agg(
        F.count(F.when(has, 1)).alias("with_internet"),
        F.count(F.when(hasnt, 1)).alias("without_internet"),
        F.sum(F.when(has, F.col("__mt"))).alias("__s_com"),
        F.sum(F.when(hasnt, F.col("__mt"))).alias("__s_sem"),
    )
    return g.select(
        "YEAR", "SG_UF_PROVA", "with_internet", "without_internet",
        mean_from_parts("__s_com", "with_internet").alias("MEDIA_COM"),
        mean_from_parts("__s_sem", "without_internet").alias("MEDIA_SEM"),
        mean_difference("__s_com", "with_internet", "__s_sem", "without_internet").alias("GAP"),
    )


def essay_score_distribution(bronze: DataFrame) -> DataFrame:
    """Candidates per edition and integer essay score."""
    essay = score_decimal("NU_NOTA_REDACAO").try_cast("int")
    return group_count(scored(bronze).withColumn("ESSAY", essay), ["YEAR", "ESSAY"], "candidates")


def essay_status_counts(bronze: DataFrame) -> DataFrame:
    """Essay status counts and zero scores per edition and state, among those present on day one."""
    rows = with_year(bronze).where(F.col("TP_PRESENCA_LC") == "1")
    return rows.groupBy("YEAR", "SG_UF_PROVA", "TP_STATUS_REDACAO").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(score_decimal("NU_NOTA_REDACAO") == 0, 1)).alias("zero_score"),
    )


def attendance_rates_by_state(bronze: DataFrame) -> DataFrame:
    """Registrations, absences per exam day, eliminations and absence rates per edition and state."""
    presences = ["TP_PRESENCA_CN", "TP_PRESENCA_CH", "TP_PRESENCA_LC", "TP_PRESENCA_MT"]
    eliminated = F.lit(False)
    for p in presences:
        eliminated = eliminated | (F.col(p) == "2")
    g = with_year(bronze).groupBy("YEAR", "SG_UF_PROVA").agg(
        F.count(F.lit(1)).alias("registered"),
        F.count(F.when(F.col("TP_PRESENCA_LC") == "0", 1)).alias("absent_day1"),
        F.count(F.when(F.col("TP_PRESENCA_MT") == "0", 1)).alias("absent_day2"),
        F.count(F.when(eliminated, 1)).alias("eliminated"),
    )
    return g.withColumns({
        "RATE_DAY1": F.col("absent_day1") / F.col("registered"),
        "RATE_DAY2": F.col("absent_day2") / F.col("registered"),
    })


def _math_rows(bronze: DataFrame) -> DataFrame:
    return with_year(bronze).where(reads_as_decimal("NU_NOTA_MT")).withColumn("__mt", score_decimal("NU_NOTA_MT"))


def math_quantiles_by_state(bronze: DataFrame) -> DataFrame:
    """Exact nearest-rank quartiles, minimum and maximum of the math score per edition and state."""
    q = nearest_rank_quantiles(_math_rows(bronze), ["YEAR", "SG_UF_PROVA"], "__mt", {"P25": 0.25, "P50": 0.5, "P75": 0.75})
    return q.select(
        "YEAR", "SG_UF_PROVA", "n",
        F.col("__min").cast("double").alias("MIN_MT"),
        *[F.col(p).cast("double").alias(p) for p in ("P25", "P50", "P75")],
        F.col("__max").cast("double").alias("MAX_MT"),
    )


def top_municipalities_by_math(bronze: DataFrame, top: int = 5, min_candidates: int = 30) -> DataFrame:
    """Municipalities with the top exact mean math score per edition and state, ties kept."""
    rows = _math_rows(bronze).where(F.col("CO_MUNICIPIO_PROVA").isNotNull())
    g = rows.groupBy("YEAR", "SG_UF_PROVA", "CO_MUNICIPIO_PROVA").agg(
        F.count(F.lit(1)).alias("candidates"), F.sum("__mt").alias("__s")
    ).where(F.col("candidates") >= min_candidates)
    whole, frac = exact_mean_key(scaled_sum_sql("__s"), "candidates")
    # One row per municipality: a window per state over municipalities is small.
    w = Window.partitionBy("YEAR", "SG_UF_PROVA").orderBy(whole.desc(), frac.desc())
    ranked = g.withColumn("RANK", F.rank().over(w).cast("int"))
    return ranked.where(F.col("RANK") <= top).select(
        "YEAR", "SG_UF_PROVA", "CO_MUNICIPIO_PROVA", "candidates",
        mean_from_parts("__s", "candidates").alias("MEDIA_MT"), "RANK",
    )


def candidate_rank_in_state(bronze: DataFrame) -> DataFrame:
    """Each scored record with its math rank (ties share) and percentile within edition and state."""
    rows = _math_rows(bronze).select("NU_INSCRICAO", "YEAR", "SG_UF_PROVA", "__mt")
    ranked = rank_descending(rows, ["YEAR", "SG_UF_PROVA"], "__mt")
    pct = F.when(F.col("n") == 1, F.lit(0.0)).otherwise((F.col("RANK") - 1) / (F.col("n") - 1))
    return ranked.select(
        "NU_INSCRICAO", "YEAR", "SG_UF_PROVA", F.col("__mt").cast("double").alias("NOTA_MT"),
        F.col("RANK").cast("bigint").alias("RANK"), F.col("n").cast("bigint").alias("n"), pct.alias("PERCENTIL"),
    )


def score_histogram(bronze: DataFrame, width: int = 50) -> DataFrame:
    """Records per edition, area and score bin of ``width`` points (1000 falls in the last bin)."""
    pairs = ", ".join(f"'{a}', {c}" for a, c in SCORE_COLUMNS.items())
    long = with_year(bronze).select("YEAR", F.expr(f"stack({len(SCORE_COLUMNS)}, {pairs}) AS (area, score)"))
    v = score_decimal("score")
    binned = long.where((v >= 0) & (v <= 1000)).withColumn(
        "BIN", F.least(F.floor(v / width) * width, F.lit(1000 - width)).cast("int")
    )
    return group_count(binned, ["YEAR", "area", "BIN"], "candidates")


def score_correlation_by_state(bronze: DataFrame) -> DataFrame:
    """Pearson correlation of math and natural sciences scores per edition and state."""
    rows = with_year(bronze).where(reads_as_decimal("NU_NOTA_MT") & reads_as_decimal("NU_NOTA_CN"))
    x, y = score_double("NU_NOTA_MT"), score_double("NU_NOTA_CN")
    g = rows.groupBy("YEAR", "SG_UF_PROVA").agg(
        F.count(F.lit(1)).alias("n"), F.corr(x, y).alias("__c"),
        F.var_pop(x).alias("__vx"), F.var_pop(y).alias("__vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("__vx") > 0) & (F.col("__vy") > 0)
    return g.select("YEAR", "SG_UF_PROVA", "n", F.when(ok, F.col("__c")).alias("CORR"))


def math_zscores(bronze: DataFrame) -> DataFrame:
    """Each scored record's math score standardised by its edition's population mean and deviation."""
    rows = _math_rows(bronze).withColumn("NOTA_MT", F.col("__mt").cast("double"))
    stats = rows.groupBy("YEAR").agg(F.avg("NOTA_MT").alias("__mean"), F.stddev_pop("NOTA_MT").alias("__sd"))
    # At most one statistics row per edition.
    joined = rows.join(stats, on="YEAR", how="inner")
    z = F.when(F.col("__sd") > 0, (F.col("NOTA_MT") - F.col("__mean")) / F.col("__sd"))
    return joined.select("NU_INSCRICAO", "YEAR", "NOTA_MT", z.alias("Z"))


def edition_comparison_by_state(bronze: DataFrame) -> DataFrame:
    """Exact rounded essay mean of each edition per state and their difference; states of one edition kept."""
    rows = with_year(bronze).where(reads_as_decimal("NU_NOTA_REDACAO")).withColumn("__e", score_decimal("NU_NOTA_REDACAO"))
    y21, y22 = F.col("YEAR") == 2021, F.col("YEAR") == 2022
    g = rows.groupBy("SG_UF_PROVA").agg(
        F.sum(F.when(y21, F.col("__e"))).alias("__s21"), F.count(F.when(y21, 1)).alias("__n21"),
        F.sum(F.when(y22, F.col("__e"))).alias("__s22"), F.count(F.when(y22, 1)).alias("__n22"),
    )
    return g.select(
        "SG_UF_PROVA",
        mean_from_parts("__s21", "__n21").alias("MEDIA_2021"),
        mean_from_parts("__s22", "__n22").alias("MEDIA_2022"),
        mean_difference("__s22", "__n22", "__s21", "__n21").alias("CHANGE"),
    )


def candidate_counts_rollup(bronze: DataFrame) -> DataFrame:
    """Candidates per edition, state and school type with state, edition and grand subtotals (LEVEL 0-3)."""
    g = scored(bronze).rollup("YEAR", "SG_UF_PROVA", "TP_ESCOLA").agg(
        F.count(F.lit(1)).alias("candidates"), F.grouping_id().alias("__gid")
    )
    level = (
        F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).when(F.col("__gid") == 3, 2).otherwise(3)
    ).cast("int")
    return g.select(level.alias("LEVEL"), "YEAR", "SG_UF_PROVA", "TP_ESCOLA", "candidates")


def age_sex_pivot(bronze: DataFrame) -> DataFrame:
    """Female, male and other counts side by side; conditional sums avoid a pivot's extra pass."""
    sex = F.col("TP_SEXO")
    g = scored(bronze).groupBy("YEAR", "TP_FAIXA_ETARIA").agg(
        F.count(F.when(sex == "F", 1)).alias("FEMININO"),
        F.count(F.when(sex == "M", 1)).alias("MASCULINO"),
        F.count(F.when(sex.isNull() | ~sex.isin("F", "M"), 1)).alias("OUTRO"),
        F.count(F.lit(1)).alias("TOTAL"),
    )
    return g.select(
        "YEAR", decode_age_band("TP_FAIXA_ETARIA").alias("FAIXA_ETARIA"), "FEMININO", "MASCULINO", "OUTRO", "TOTAL"
    )


def region_score_means(bronze: DataFrame, places: DataFrame) -> DataFrame:
    """Pre-aggregated per municipality code, then joined to the reference list, then per region."""
    rows = scored(bronze)
    per_code = rows.groupBy("YEAR", "CO_MUNICIPIO_PROVA").agg(
        F.count(F.lit(1)).alias("__c"),
        F.sum(score_decimal("NU_NOTA_REDACAO")).alias("__se"), F.count(score_decimal("NU_NOTA_REDACAO")).alias("__ne"),
        F.sum(score_decimal("NU_NOTA_MT")).alias("__sm"), F.count(score_decimal("NU_NOTA_MT")).alias("__nm"),
    )
    ref = places.select(F.col("CO_MUNICIPIO").alias("CO_MUNICIPIO_PROVA"), "NO_REGIAO")
    with_region = lookup_join(per_code, ref, on="CO_MUNICIPIO_PROVA", how="left")
    g = with_region.groupBy("YEAR", "NO_REGIAO").agg(
        F.sum("__c").alias("candidates"),
        F.sum("__se").alias("__se"), F.sum("__ne").alias("__ne"),
        F.sum("__sm").alias("__sm"), F.sum("__nm").alias("__nm"),
    )
    return g.select(
        "YEAR", "NO_REGIAO", "candidates",
        mean_from_parts("__se", "__ne").alias("MEDIA_REDACAO"),
        mean_from_parts("__sm", "__nm").alias("MEDIA_MT"),
    )


def official_state_means(bronze: DataFrame) -> DataFrame:
    """State score means over official candidates only (practice takers left out)."""
    gold_rows = gold_from_bronze(bronze).where(F.col("IN_TREINEIRO") == "0")
    means = state_score_means(complete_scores(candidate_scores(gold_rows)), {"candidates": F.count(F.lit(1))})
    return means


def layer_reconciliation(bronze: DataFrame) -> DataFrame:
    """Bronze, no-essay, silver and gold record counts per year text, to check a refresh."""
    essay = F.col("NU_NOTA_REDACAO").isNotNull()
    in_edition = F.col("NU_ANO").isin(*EDITIONS)
    return bronze.groupBy("NU_ANO").agg(
        F.count(F.lit(1)).alias("bronze"),
        F.count(F.when(~essay, 1)).alias("no_essay"),
        F.count(F.when(essay & in_edition, 1)).alias("silver"),
        F.count(F.when(essay & (F.col("NU_ANO") == "2022"), 1)).alias("gold"),
    )


# --------------------------------------------------------------------------- jobs over a table folder


def _over_candidates(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(candidates(spark, folder))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


state_score_means_by_year_job = _over_candidates(state_score_means_by_year)
municipality_score_means_job = _over_candidates(municipality_score_means)
school_type_score_means_job = _over_candidates(school_type_score_means)
age_band_score_means_job = _over_candidates(age_band_score_means)
sex_score_means_job = _over_candidates(sex_score_means)
income_score_means_job = _over_candidates(income_score_means)
internet_access_gap_job = _over_candidates(internet_access_gap)
essay_score_distribution_job = _over_candidates(essay_score_distribution)
essay_status_counts_job = _over_candidates(essay_status_counts)
attendance_rates_by_state_job = _over_candidates(attendance_rates_by_state)
math_quantiles_by_state_job = _over_candidates(math_quantiles_by_state)
top_municipalities_by_math_job = _over_candidates(top_municipalities_by_math)
candidate_rank_in_state_job = _over_candidates(candidate_rank_in_state)
score_histogram_job = _over_candidates(score_histogram)
score_correlation_by_state_job = _over_candidates(score_correlation_by_state)
math_zscores_job = _over_candidates(math_zscores)
edition_comparison_by_state_job = _over_candidates(edition_comparison_by_state)
candidate_counts_rollup_job = _over_candidates(candidate_counts_rollup)
age_sex_pivot_job = _over_candidates(age_sex_pivot)
official_state_means_job = _over_candidates(official_state_means)
layer_reconciliation_job = _over_candidates(layer_reconciliation)


def region_score_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_score_means(candidates(spark, folder), municipalities(spark, folder))


def absence_by_municipality(bronze: DataFrame) -> DataFrame:
    """Registered candidates and absence rates per exam day, per edition and test municipality."""
    g = with_year(bronze).groupBy("YEAR", "CO_MUNICIPIO_PROVA").agg(
        F.count(F.lit(1)).alias("registered"),
        F.count(F.when(F.col("TP_PRESENCA_LC") == "0", 1)).alias("absent_day1"),
        F.count(F.when(F.col("TP_PRESENCA_MT") == "0", 1)).alias("absent_day2"),
    )
    return g.withColumns({
        "RATE_DAY1": F.col("absent_day1") / F.col("registered"),
        "RATE_DAY2": F.col("absent_day2") / F.col("registered"),
    })


absence_by_municipality_job = _over_candidates(absence_by_municipality)

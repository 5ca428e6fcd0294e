"""Plan shape: filters and columns reach the scan, one shuffle per aggregate, no Python in core plans."""

import pytest

from examlake.plans import analytics, layers, quality
from helpers import normalise


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_means_prunes_columns_pushes_filters_and_shuffles_once(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = plan_of(layers.state_score_means_query(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(NU_ANO), EqualTo(NU_ANO,2022), IsNotNull(NU_NOTA_REDACAO)" in plan
    read = plan[plan.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].split(">")[0]
    assert sorted(f.split(":")[0] for f in read.split(",")) == sorted([
        "NU_INSCRICAO", "NU_ANO", "SG_UF_PROVA", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO"])


@pytest.mark.parametrize("job", [
    layers.state_score_means_query, layers.profile_counts_by_name_job, layers.age_code_as_integer_job,
    analytics.state_score_means_by_year_job, analytics.candidate_rank_in_state_job, analytics.math_quantiles_by_state_job,
    quality.validate_candidate_records, quality.column_quality_profile_job, quality.duplicate_registrations_job,
])
def test_core_plans_stay_in_the_jvm(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_rank_runs_windows_on_the_histogram_not_on_records(spark, sf001):
    df = analytics.candidate_rank_in_state_job(spark, sf001)
    plan = plan_of(df)
    # The window input is the per-(group, score) count, produced by a hash aggregate.
    assert "Window" in plan and "HashAggregate" in plan


@pytest.mark.parametrize("job", [
    layers.state_score_means_query, analytics.math_quantiles_by_state_job, analytics.top_municipalities_by_math_job,
    analytics.internet_access_gap_job, quality.deduplicate_registrations_job,
])
def test_results_do_not_depend_on_partitions_or_ansi_mode(spark, odd, job):
    base = normalise(job(spark, odd).collect())
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.ansi.enabled")}
    try:
        for parts, ansi in (("1", "false"), ("37", "true")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert normalise(job(spark, odd).collect()) == base
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_counts_sum_to_gold_rows(spark, odd):
    gold = layers.gold_from_bronze(spark.read.parquet(f"{odd}/exam_candidates.parquet"))
    n = gold.count()
    assert sum(r["count"] for r in layers.age_sex_counts(gold).collect()) == n
    assert sum(r.TOTAL for r in layers.profile_counts_by_name(gold).collect()) == n
    assert sum(r["count"] for r in layers.profile_counts_by_code(gold).collect()) == n


def test_ordered_positions_split_a_hot_key_and_match_a_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from examlake.operators.ranking import ordered_positions

    # Made-up rows: one key holds most rows, others hold one or two; NULL keys included.
    rows = [("hot", i, i % 7) for i in range(3000)] + [("a", 1, 5), ("a", 2, 3), ("b", 9, 9), (None, 4, 4), (None, 2, 8)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = ordered_positions(df, ["k"], ["t"], "v", partitions=13).collect()
    w = Window.partitionBy("k").orderBy("t")
    expected = df.select("k", "t", "v", F.row_number().over(w).alias("p"), F.lead("v").over(w).alias("nx")).collect()
    assert normalise([(r.k, r.t, r.v, r["__position"], r["__next"]) for r in got]) == normalise([tuple(r) for r in expected])


def test_ordered_positions_shuffle_rows_only_once(spark):
    from examlake.operators.ranking import ordered_positions

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(1000).selectExpr("id % 3 AS k", "id AS t")
        plan = plan_of(ordered_positions(df, ["k"], ["t"], "t", partitions=5).drop("__next"))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lookup_join_broadcasts_only_under_its_limit(spark):
    from examlake.operators.joins import lookup_join

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).selectExpr("id % 10 AS k", "id")
        small = spark.range(10).selectExpr("id AS k", "id * 2 AS v")
        under = lookup_join(big, small, on="k", how="inner")
        over = lookup_join(big, small, on="k", how="inner", max_rows=5)
        assert "BroadcastHashJoin" in plan_of(under)
        assert "BroadcastHashJoin" not in plan_of(over)
        assert normalise(under.collect()) == normalise(over.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_arrival_cutoff_does_not_depend_on_the_session_time_zone(spark, odd):
    from examlake.plans import revisions

    base = normalise(revisions.scores_as_of_arrival(spark, odd).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert normalise(revisions.scores_as_of_arrival(spark, odd).collect()) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rank_join_back_without_broadcast_matches(spark, odd):
    from pyspark.sql import functions as F

    from examlake.operators.ranking import rank_descending

    rows = spark.read.parquet(f"{odd}/exam_candidates.parquet").select(
        "NU_INSCRICAO", "SG_UF_PROVA", F.col("NU_NOTA_MT").try_cast("double").alias("v"))
    a = normalise(rank_descending(rows, ["SG_UF_PROVA"], "v").collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        b = rank_descending(rows, ["SG_UF_PROVA"], "v", max_broadcast_rows=0)
        assert "BroadcastHashJoin" not in plan_of(b)
        assert normalise(b.collect()) == a
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

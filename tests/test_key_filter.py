"""Rows told apart by many keys, and jobs that shuffle only the records they compare."""

import datetime

import pytest
from pyspark.sql import functions as F

from examlake.codebooks import CANDIDATE_COLUMNS
from examlake.operators.joins import split_by_keys
from examlake.plans import quality, release, revisions

RECORDS = 2_000


@pytest.fixture()
def no_broadcast(spark):
    """As with large tables, the planner broadcasts nothing by itself."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


@pytest.fixture()
def bronze(spark):
    """Records 0 to 1,999 of 2022; 0 to 9 are there twice, 0 to 4 of them with another score."""
    known = {"NU_INSCRICAO": F.format_string("%012d", "id"), "NU_ANO": F.lit("2022"), "NU_NOTA_MT": F.lit("500.0")}
    rows = spark.range(RECORDS).select("id", *(known.get(c, F.lit(None).cast("string")).alias(c) for c in CANDIDATE_COLUMNS))
    again = rows.where("id < 10").withColumn("NU_NOTA_MT", F.when(F.col("id") < 5, "600.0").otherwise(F.col("NU_NOTA_MT")))
    return rows.union(again).drop("id")


@pytest.fixture()
def feed(spark):
    """Revisions of the mathematics score of records 3, 7 and 50, and one without a record."""
    at = datetime.datetime(2023, 1, 1)
    rows = [(i, f"{n:012d}", "2022", "MT", "510.0", "RECORRECAO", at, at) for i, n in enumerate((3, 7, 50, RECORDS))]
    return spark.createDataFrame(
        rows, "ID_REVISAO long, NU_INSCRICAO string, NU_ANO string, SG_AREA string, NU_NOTA_NOVA string, TP_MOTIVO string, "
        "DT_REVISAO timestamp_ntz, DT_RECEBIDO timestamp_ntz")


def collected(df):
    """The rows of ``df`` and how many records its shuffles wrote."""

    def shuffled(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return shuffled(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return shuffled(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if node.nodeName() == "Exchange" else 0
        return own + sum(shuffled(node.children().apply(i)) for i in range(node.children().size()))

    rows = df.collect()
    return rows, shuffled(df._jdf.queryExecution().executedPlan())


def test_split_keeps_every_row_once_and_every_match(spark):
    rows = spark.range(3_000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), (F.col("id") % 7).alias("v"))
    maybe, never = split_by_keys(rows, [F.col("k")], spark.range(0, 3_000, 3).select("id"), [F.col("id")])
    first, second = ([r.k for r in part.collect()] for part in (maybe, never))
    assert maybe.columns == never.columns == ["k", "v"]
    assert sorted(k or 0 for k in first + second) == list(range(3_000))
    assert set(range(3, 3_000, 3)) <= set(first) and len(first) < 1_100


def test_split_without_keys(spark):
    maybe, never = split_by_keys(spark.range(5), [F.col("id")], spark.range(0), [F.col("id")])
    assert maybe.count() == 0 and never.count() == 5


def test_score_changes_shuffle_revised_records_only(bronze, feed, no_broadcast):
    rows, shuffled = collected(revisions.revision_score_changes(bronze, feed))
    assert [tuple(r) for r in rows] == [("2022", "MT", 2, 2, 0, 10.0)]
    assert shuffled < RECORDS / 10


def test_deduplication_shuffles_repeated_records_only(bronze, no_broadcast):
    rows, shuffled = collected(quality.deduplicate_registrations(bronze))
    assert sorted(int(r.NU_INSCRICAO) for r in rows) == list(range(5, RECORDS))
    assert shuffled < RECORDS / 10


def test_duplicates_shuffle_repeated_records_only(bronze, no_broadcast):
    rows, shuffled = collected(quality.duplicate_registrations(bronze))
    found = {int(r.NU_INSCRICAO): (r.copies, r.versions, r.kind) for r in rows}
    assert found == {n: (2, 2, "CONFLICT") if n < 5 else (2, 1, "EXACT") for n in range(10)}
    assert shuffled < RECORDS / 10


def test_applying_revisions_shuffles_revised_records_only(bronze, feed, no_broadcast):
    in_force = revisions.latest_score_revisions(feed)
    rows, shuffled = collected(revisions.applied_scores(bronze, in_force))
    assert len(rows) == RECORDS + 10
    assert {int(r.NU_INSCRICAO) for r in rows if r.revised_areas} == {3, 7, 50}
    assert {r.NU_NOTA_MT for r in rows if r.revised_areas} == {"510.0"}
    assert shuffled < RECORDS / 10
    unmatched, shuffled = collected(revisions.unmatched_revisions(in_force, bronze))
    assert [int(r.NU_INSCRICAO) for r in unmatched] == [RECORDS]
    assert shuffled < RECORDS / 10


def test_levels_shuffle_records_of_small_profiles_only(bronze, no_broadcast):
    rows = bronze.withColumn("SG_UF_PROVA", F.when(F.col("NU_INSCRICAO") < "000000000003", "AC").otherwise("SP"))
    levels = release.profile_levels(rows)
    assert {r.SG_UF_PROVA: r.NIVEL for r in levels.collect()} == {"AC": None, "SP": 1}
    found, shuffled = collected(release.with_levels(rows, levels))
    assert len(found) == RECORDS + 10 and all(r.NIVEL == (None if r.SG_UF_PROVA == "AC" else 1) for r in found)
    assert shuffled < RECORDS / 10

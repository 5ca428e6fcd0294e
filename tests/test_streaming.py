"""Streaming jobs: final tables equal the batch result, across stops and restarts."""

import pyspark.sql.functions as F
from pyspark.sql import Window

from examlake.plans import oracles, revisions
from examlake.streaming import ingest
from examlake.streaming import revisions as sr
from helpers import assert_same_rows, duck


def _split(df, n, order):
    """The rows split into n consecutive slices of the given order."""
    ranked = df.withColumn("__slice", F.ntile(n).over(Window.orderBy(*order)))
    return [ranked.where(F.col("__slice") == i + 1).drop("__slice") for i in range(n)]


def test_silver_ingest_restart_is_exactly_once(spark, sf01, tmp_path):
    bronze = spark.read.parquet(f"{sf01}/exam_candidates.parquet")
    parts = _split(bronze.withColumn("__o", F.monotonically_increasing_id()), 3, ["__o"])
    src, root = tmp_path / "in", str(tmp_path / "lake")
    for i, p in enumerate(parts[:2]):
        p.drop("__o").write.parquet(str(src / f"part{i}"))
    # The source folder holds one sub-folder per delivery; the stream reads them all.
    ingest.run_silver_ingest(spark, str(src / "*"), root)
    ingest.run_silver_ingest(spark, str(src / "*"), root)
    parts[2].drop("__o").write.parquet(str(src / "part2"))
    ingest.run_silver_ingest(spark, str(src / "*"), root)
    _, expected = duck(sf01, oracles.statement("streaming_silver_ingest"))
    assert_same_rows(ingest.silver_summary(spark, root).collect(), expected)
    silver_2022 = bronze.where("NU_ANO = '2022' AND NU_NOTA_REDACAO IS NOT NULL")
    assert_same_rows(ingest.read_edition(spark, root, "2022").collect(), silver_2022.collect())


def test_in_force_upsert_over_micro_batches(spark, odd, tmp_path):
    feed = spark.read.parquet(f"{odd}/score_revisions.parquet")
    parts = _split(feed, 4, ["DT_RECEBIDO", "ID_REVISAO"])
    src, root = tmp_path / "feed", str(tmp_path / "lake")
    for i, p in enumerate(parts[:2]):
        p.write.parquet(str(src / f"b{i}"))
    sr.run_in_force(spark, str(src / "*"), root, max_files=1, buckets=4)
    for i, p in enumerate(parts[2:], start=2):
        p.write.parquet(str(src / f"b{i}"))
    table = sr.run_in_force(spark, str(src / "*"), root, max_files=1, buckets=4)
    expected = revisions.latest_score_revisions(feed).select(*sr.IN_FORCE_COLUMNS).collect()
    assert_same_rows(table.read(spark).collect(), expected)


def test_daily_counts_count_repeats_once(spark, odd, tmp_path):
    feed = spark.read.parquet(f"{odd}/score_revisions.parquet")
    src, root = tmp_path / "feed", str(tmp_path / "lake")
    # The whole feed delivered twice, in two files: every row repeats across micro-batches.
    feed.write.parquet(str(src / "first"))
    feed.write.parquet(str(src / "again"))
    path = sr.run_daily_counts(spark, str(src / "*"), root, max_files=1)
    _, expected = duck(odd, oracles.statement("streaming_revision_daily_counts"))
    assert_same_rows(spark.read.parquet(path).collect(), expected)


def test_watermark_drops_rows_that_arrive_too_late(spark, tmp_path):
    # Revisions made up for the test: an on-time row, a row that advances event time
    # by five days, then a row for the first hour that arrives after the watermark.
    import datetime as dt

    def row(i, when):
        return (i, "210000000001", "2021", "MT", "500.0", "RECORRECAO", when, when, "L1")

    t0 = dt.datetime(2022, 3, 1, 10, 15)
    batches = [[row(1, t0)], [row(2, t0 + dt.timedelta(days=5))], [row(3, t0 + dt.timedelta(minutes=5))]]
    src, root = tmp_path / "feed", str(tmp_path / "lake")
    # One delivery per run: the stream restarts from its checkpoint, watermark included.
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, sr.REVISION_SCHEMA).write.parquet(str(src / f"b{i}"))
        path = sr.run_hourly_counts(spark, str(src / "*"), root, max_files=1, watermark="1 day")
    got = {(r.window_start, r.SG_AREA): r.revisions for r in spark.read.parquet(path).collect()}
    assert got.get((dt.datetime(2022, 3, 1, 10, 0), "MT")) == 1


def test_silver_ingest_from_delimited_landing_files(spark, sf001, tmp_path):
    from examlake.sources.delimited import write_delimited

    bronze = spark.read.parquet(f"{sf001}/exam_candidates.parquet")
    write_delimited(bronze, str(tmp_path / "landing"))
    root = str(tmp_path / "lake")
    ingest.run_silver_ingest(spark, str(tmp_path / "landing"), root, fmt="csv")
    _, expected = duck(sf001, oracles.statement("streaming_silver_ingest"))
    assert_same_rows(ingest.silver_summary(spark, root).collect(), expected)

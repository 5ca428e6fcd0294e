"""The refresh from all sources and the move to another format: results, stops and refusals."""

import duckdb
from pyspark.sql import functions as F
import pytest

from examlake.plans import delivered, layers, refresh
from examlake.plans.steps import StepLog
from examlake.session import fresh_database_name, fresh_location
from examlake.sources.tables import candidates, delivered_lines, score_revisions
from helpers import TABLES, assert_same_rows


def _expected(spark, folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.register("delivered_records", delivered.parse_delivered_files_job(spark, folder).toArrow())
    return con.execute(refresh.STATE_MEANS_SQL).fetchall()


@pytest.mark.parametrize("fixture", ["sf01", "odd"])
def test_means_from_all_sources(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    got = refresh.refresh_results_from_all_sources(spark, folder)
    assert_same_rows(got.collect(), _expected(spark, folder))


class Stop(Exception):
    pass


def _tables(spark, lake):
    names = ["exam_2021", "exam_2022", layers.GOLD_TABLE, layers.AGE_TABLE, layers.MEANS_TABLE]
    return {n: sorted(map(str, spark.table(f"{lake.database}.{n}").collect())) for n in names}


def test_a_refresh_stopped_after_any_step_ends_alike(spark, sf001, monkeypatch):
    sources = [read(spark, sf001) for read in (candidates, delivered_lines, score_revisions)]
    clean = layers.Lake(fresh_location(spark, "results"), fresh_database_name())
    refresh.refresh_results(spark, *sources, clean, run="a")
    want = _tables(spark, clean)
    refresh.refresh_results(spark, *sources, clean, run="b")
    assert _tables(spark, clean) == want
    assert {r[0] for r in spark.table(f"{clean.database}.exam_2022").select(F.col("NO_ARQUIVO").isNull()).distinct().collect()} == {True, False}

    lake, steps, once = layers.Lake(fresh_location(spark, "results"), fresh_database_name()), [], StepLog.once

    def stop_after_the_write(log, step, action):
        def write_and_stop():
            action()
            steps.append(step)
            if steps.count(step) == 1:
                raise Stop  # the table is written, the log does not know it

        once(log, step, write_and_stop)

    monkeypatch.setattr(StepLog, "once", stop_after_the_write)
    for _ in range(6):
        with pytest.raises(Stop):
            refresh.refresh_results(spark, *sources, lake, run="a")
        spark.sql(f"DROP DATABASE IF EXISTS {lake.database} CASCADE")  # as in a session that knows no names
    refresh.refresh_results(spark, *sources, lake, run="a")
    assert len(steps) == 12 and _tables(spark, lake) == want

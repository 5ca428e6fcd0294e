"""The command line runs jobs and the layered refresh."""

from examlake.__main__ import main
from examlake.plans import analytics
from helpers import normalise


def test_run_writes_a_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    main(["run", "state_score_means_by_year", "--tables", sf001, "--output", out])
    expected = analytics.state_score_means_by_year_job(spark, sf001)
    assert normalise(spark.read.parquet(out).collect()) == normalise(expected.collect())


def test_refresh_publishes_the_layers(spark, sf001, tmp_path):
    path = f"{sf001}/exam_candidates.parquet"
    main(["refresh", "--edition", f"2021={path}", "--edition", f"2022={path}", "--bronze-format", "parquet",
          "--lake", str(tmp_path / "lake"), "--database", "cli_db"])
    tables = {t.name for t in spark.catalog.listTables("cli_db")}
    assert {"exam_2021", "exam_2022", "exam_gold", "exam_faixa_etaria_agg"} <= tables

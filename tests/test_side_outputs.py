"""Side tables that jobs write beside their results: routing, quarantines and reports."""

import re

import duckdb

from examlake.plans import layers, quality
from examlake.sources import storage
from helpers import normalise


def test_validation_routes_every_record_once(spark, odd, tmp_path):
    bronze = spark.read.parquet(f"{odd}/exam_candidates.parquet")
    quality.route_records(bronze, str(tmp_path / "valid"), str(tmp_path / "quarantine"))
    valid = storage.read_path(spark, str(tmp_path / "valid"))
    held = storage.read_path(spark, str(tmp_path / "quarantine"))
    assert valid.columns == bronze.columns and held.columns == bronze.columns + ["reasons"]
    assert valid.count() + held.count() == bronze.count()
    assert normalise(valid.unionByName(held.drop("reasons")).collect()) == normalise(bronze.collect())


def test_conflicting_versions_are_quarantined_whole(spark, odd):
    bronze = spark.read.parquet(f"{odd}/exam_candidates.parquet")
    got = normalise(quality.conflicting_versions(bronze).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW c AS SELECT DISTINCT * FROM read_parquet('{odd}/exam_candidates.parquet') WHERE NU_INSCRICAO IS NOT NULL")
    expected = con.execute(
        "SELECT c.* FROM c JOIN (SELECT NU_ANO, NU_INSCRICAO FROM c GROUP BY 1, 2 HAVING count(*) > 1) k "
        "ON c.NU_ANO IS NOT DISTINCT FROM k.NU_ANO AND c.NU_INSCRICAO = k.NU_INSCRICAO").fetchall()
    assert got == normalise(expected)
    clean = quality.deduplicate_registrations(bronze)
    assert clean.count() == clean.select("NU_ANO", "NU_INSCRICAO").distinct().count()


def test_typed_silver_reports_values_it_could_not_read(spark, odd):
    bronze = spark.read.parquet(f"{odd}/exam_candidates.parquet")
    report = {r.column_name: r.nulled for r in layers.typed_null_report(bronze).collect()}
    rows = layers.silver(bronze, "2022").collect()
    for col in layers.TYPED_INTEGER_COLUMNS:
        assert report[col] == sum(1 for r in rows if r[col] is not None and not re.fullmatch(r"[0-9]+", r[col]))
    for col in layers.TYPED_SCORE_COLUMNS:
        assert report[col] == sum(1 for r in rows if r[col] is not None and not re.fullmatch(r"[0-9]+(\.[0-9]+)?", r[col]))

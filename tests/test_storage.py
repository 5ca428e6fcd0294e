"""Sinks, catalog publishing and the delimited reader, round-tripped through fresh folders."""

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from examlake.codebooks import CANDIDATE_COLUMNS
from examlake.plans import layers
from examlake.sources import storage
from examlake.sources.delimited import read_delimited, write_delimited
from helpers import normalise


@pytest.fixture()
def bronze(spark, sf001):
    return spark.read.parquet(f"{sf001}/exam_candidates.parquet")


def test_overwrite_keeps_schema_and_refuses_others(spark, bronze, tmp_path):
    path = str(tmp_path / "silver")
    storage.overwrite(layers.silver(bronze, "2021"), path)
    storage.overwrite(layers.silver(bronze, "2022"), path)
    stored = storage.read_path(spark, path)
    assert stored.columns == CANDIDATE_COLUMNS
    assert stored.where(F.col("NU_ANO") != "2022").count() == 0
    before = normalise(stored.collect())
    with pytest.raises(storage.SchemaMismatchError):
        storage.overwrite(layers.silver(bronze, "2022").withColumn("EXTRA", F.lit(1)), path)
    with pytest.raises(storage.SchemaMismatchError):
        storage.overwrite(layers.silver(bronze, "2022").drop("Q025"), path)
    with pytest.raises(storage.SelfOverwriteError):
        storage.overwrite(storage.read_path(spark, path).where(F.col("NU_ANO") == "2022"), path)
    assert normalise(storage.read_path(spark, path).collect()) == before


def test_overwrite_schema_replaces_rows_and_columns(spark, bronze, tmp_path):
    path = str(tmp_path / "t")
    gold = layers.gold_from_bronze(bronze)
    storage.overwrite_partitioned(gold, path, ["YEAR"])
    storage.overwrite_schema(layers.candidate_scores(gold), path)
    back = storage.read_path(spark, path)
    assert back.columns == list(layers.SCORE_RENAMES.values())
    assert normalise(back.collect()) == normalise(layers.candidate_scores(gold).collect())


def test_static_partitioned_overwrite_removes_stale_partitions(spark, bronze, tmp_path):
    path = str(tmp_path / "gold")
    both = layers.gold(layers.silver_editions(bronze))
    storage.overwrite_partitioned(both, path, ["YEAR"])
    storage.overwrite_partitioned(layers.gold_from_bronze(bronze), path, ["YEAR"])
    years = {r.YEAR for r in storage.read_path(spark, path).select("YEAR").distinct().collect()}
    assert years == {2022}
    assert not os.path.exists(os.path.join(path, "YEAR=2021"))


def test_replace_partitions_keeps_other_editions_and_is_idempotent(spark, bronze, tmp_path):
    path = str(tmp_path / "gold")
    storage.overwrite_partitioned(layers.gold(layers.silver_editions(bronze)), path, ["YEAR"])
    n2021 = storage.read_path(spark, path).where("YEAR = 2021").count()
    for _ in range(2):
        storage.replace_partitions(layers.gold_from_bronze(bronze), path, ["YEAR"])
    back = storage.read_path(spark, path)
    assert back.where("YEAR = 2021").count() == n2021
    assert back.where("YEAR = 2022").count() == layers.silver(bronze, "2022").count()


def test_year_filter_prunes_partitions(spark, bronze, tmp_path):
    path = str(tmp_path / "gold")
    storage.overwrite_partitioned(layers.gold(layers.silver_editions(bronze)), path, ["YEAR"])
    plan = storage.read_path(spark, path).where(F.col("YEAR") == 2022)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(YEAR" in plan and "(YEAR#" in plan


def test_round_trip_keeps_accents_blanks_and_repeats(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/exam_candidates.parquet")
    lake = layers.Lake(str(tmp_path / "lake"), "roundtrip_db")
    back = layers.store_silver(spark, rows, "2022", lake)
    assert normalise(back.collect()) == normalise(layers.silver(rows, "2022").collect())
    by_path = storage.read_path(spark, lake.silver_path("2022"))
    assert normalise(by_path.collect()) == normalise(back.collect())


def test_delimited_files_round_trip_exactly(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/exam_candidates.parquet")
    write_delimited(rows, str(tmp_path / "csv"))
    back = read_delimited(spark, str(tmp_path / "csv"))
    assert back.columns == CANDIDATE_COLUMNS
    assert normalise(back.collect()) == normalise(rows.collect())


# The edition files below are made up for the test.
HEADER = "NU_INSCRICAO;NU_ANO;TP_FAIXA_ETARIA;NO_MUNICIPIO_PROVA;NU_NOTA_REDACAO"


def _write(path, text, encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))
    return str(path)


def test_reader_encodings_and_ragged_rows(spark, tmp_path):
    body = HEADER + "\n001;2022;1;São Paulo;600\n002;2022;;\"Belém; PA\";\n003;2022;2\n004;2022;3;X;700;surplus\n"
    utf8 = read_delimited(spark, _write(tmp_path / "u" / "f.csv", body))
    latin = read_delimited(spark, _write(tmp_path / "l" / "f.csv", body, "latin-1"), encoding="ISO-8859-1")
    for df in (utf8, latin):
        got = {r.NU_INSCRICAO: r for r in df.collect()}
        assert got["001"].NO_MUNICIPIO_PROVA == "São Paulo" and got["001"].NU_NOTA_REDACAO == "600"
        assert got["002"].TP_FAIXA_ETARIA is None and got["002"].NO_MUNICIPIO_PROVA == "Belém; PA"
        assert got["003"].NO_MUNICIPIO_PROVA is None and got["003"].NU_NOTA_REDACAO is None
        assert got["004"].NU_NOTA_REDACAO == "700"
        assert df.dtypes == [(c, "string") for c in HEADER.split(";")]


def test_reader_keeps_extra_columns_and_reads_header_only_files(spark, tmp_path):
    extra = read_delimited(spark, _write(tmp_path / "e" / "f.csv", HEADER + ";TP_LINGUA\n001;2022;01;A;0;1\n"))
    assert extra.columns[-1] == "TP_LINGUA" and extra.first().TP_FAIXA_ETARIA == "01"
    empty = read_delimited(spark, _write(tmp_path / "h" / "f.csv", HEADER + "\n"))
    assert empty.columns == HEADER.split(";") and empty.count() == 0


def test_reapplying_revisions_changes_nothing(spark, odd, tmp_path):
    from examlake.plans import revisions

    bronze = spark.read.parquet(f"{odd}/exam_candidates.parquet")
    in_force = revisions.latest_score_revisions(spark.read.parquet(f"{odd}/score_revisions.parquet"))
    lake = layers.Lake(str(tmp_path / "lake"), "reapply_db")
    layers.store_silver(spark, bronze, "2022", lake)
    root = str(tmp_path / "versions")
    revisions.merge_into_table(spark, lake.database, "exam_2022", root, in_force, "NU_INSCRICAO", F.col("NU_ANO"))
    once = normalise(spark.table("reapply_db.exam_2022").collect())
    revisions.merge_into_table(spark, lake.database, "exam_2022", root, in_force, "NU_INSCRICAO", F.col("NU_ANO"))
    assert normalise(spark.table("reapply_db.exam_2022").collect()) == once
    expected = revisions.apply_revisions(layers.silver(bronze, "2022"), in_force).drop("revised_areas")
    assert once == normalise(expected.collect())


def test_partitioned_writes_sort_only_beyond_the_open_partitions(spark, tmp_path, monkeypatch):
    name, path, seen = "spark.sql.maxConcurrentOutputFileWriters", str(tmp_path / "t"), []
    before, save = spark.conf.get(name), DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "save", lambda *a, **k: (seen.append(int(spark.conf.get(name))), save(*a, **k)))
    rows = spark.range(100).select("id", (F.col("id") % 10).cast("int").alias("YEAR"))
    storage.overwrite_partitioned(rows, path, ["YEAR"])
    storage.replace_partitions(rows.where("YEAR = 3"), path, ["YEAR"])
    assert seen == [storage.OPEN_PARTITIONS] * 2 and spark.conf.get(name) == before
    assert normalise(storage.read_path(spark, path).collect()) == normalise(rows.collect())

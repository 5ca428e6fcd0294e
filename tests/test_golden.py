"""The layered job on a ten-row edition file with the cases that matter.

All records are made up for the test: leading zeros, a zero essay score, a code
that must not be read as its prefix, a missing essay, one name for two codes,
unknown codes, a missing id, a missing state and a 2021 record.
"""

import pytest
from pyspark.sql import functions as F

from examlake.plans import layers
from helpers import normalise

EDGE = """NU_INSCRICAO;NU_ANO;TP_FAIXA_ETARIA;TP_SEXO;TP_ST_CONCLUSAO;TP_ESCOLA;CO_MUNICIPIO_PROVA;NO_MUNICIPIO_PROVA;SG_UF_PROVA;NU_NOTA_CN;NU_NOTA_CH;NU_NOTA_LC;NU_NOTA_MT;NU_NOTA_REDACAO
001;2022;1;F;2;2;101;São Paulo;SP;500.0;600.0;550.0;700.0;800
002;2022;1;F;2;2;101;São Paulo;SP;501.0;601.0;551.0;701.0;0
003;2022;10;M;1;1;101;São Paulo;SP;;650.0;600.0;;900
004;2022;11;M;1;3;201;Belém;PA;400.0;410.0;420.0;430.0;
005;2022;20;F;1;3;201;Belém;PA;450.5;460.5;470.5;480.5;600
006;2022;20;F;1;3;202;Belém;PA;451.0;461.0;471.0;481.0;620
007;2022;21;M;4;4;201;Belém;PA;452.0;462.0;472.0;482.0;660
;2022;;F;1;1;201;Belém;PA;999.0;999.0;999.0;999.0;1000
009;2022;2;M;2;2;;;;300.0;310.0;320.0;330.0;340
010;2021;3;F;1;1;101;São Paulo;SP;100.0;100.0;100.0;100.0;100
"""


@pytest.fixture(scope="module")
def lake_and_means(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    files = {}
    for year in ("2021", "2022"):
        lines = [EDGE.splitlines()[0]] + [ln for ln in EDGE.splitlines()[1:] if ln.split(";")[1] == year]
        path = root / "bronze" / year / "part.csv"
        path.parent.mkdir(parents=True)
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
        files[year] = str(path.parent)
    lake = layers.Lake(str(root / "lake"), "golden_db")
    means = layers.refresh_layers(spark, files, lake)
    return lake, means


def test_layer_row_counts(spark, lake_and_means):
    lake, _ = lake_and_means
    counts = {t: spark.table(f"golden_db.{t}").count() for t in ("exam_2021", "exam_2022", "exam_gold")}
    assert counts == {"exam_2021": 1, "exam_2022": 8, "exam_gold": 8}
    gold = spark.table("golden_db.exam_gold")
    assert layers.profile_counts_by_name(gold).count() == 6
    assert layers.profile_counts_by_code(gold).count() == 7
    assert layers.complete_scores(layers.candidate_scores(gold)).count() == 6
    assert gold.where(F.col("INSCRICAO") == "001").count() == 1


def test_age_counts_table(spark, lake_and_means):
    got = {(r.YEAR, r.FAIXA_ETARIA, r.TP_SEXO): r["count"] for r in spark.table("golden_db.exam_faixa_etaria_agg").collect()}
    assert got == {
        (2022, "Menor de 17 anos", "F"): 2, (2022, "17 anos", "M"): 1, (2022, "25 anos", "M"): 1,
        (2022, "Maior 70", "F"): 2, (2022, "21", "M"): 1, (2022, None, "F"): 1,
    }


def test_state_means(lake_and_means):
    _, means = lake_and_means
    got = {r.UF_PROVA: tuple(r)[1:] for r in means.collect()}
    assert got == {
        "PA": (451.17, 461.17, 471.17, 481.17, 626.67),
        "SP": (500.5, 600.5, 550.5, 700.5, 400.0),
        None: (300.0, 310.0, 320.0, 330.0, 340.0),
    }


def test_rerun_gives_the_same_tables(spark, lake_and_means, tmp_path):
    lake, means = lake_and_means
    before = normalise(means.collect())
    again = layers.refresh_layers(spark, {"2022": str(lake.root).rsplit("/", 1)[0] + "/bronze/2022",
                                          "2021": str(lake.root).rsplit("/", 1)[0] + "/bronze/2021"}, lake)
    assert normalise(again.collect()) == before
    assert spark.table("golden_db.exam_gold").count() == 8


def test_restart_after_a_stop_equals_a_clean_run(spark, sf001, tmp_path):
    path = f"{sf001}/exam_candidates.parquet"
    files = {"2021": path, "2022": path}
    clean = layers.Lake(str(tmp_path / "clean"), "restart_clean_db")
    layers.refresh_layers(spark, files, clean, bronze_format="parquet")
    stopped = layers.Lake(str(tmp_path / "stopped"), "restart_stopped_db")
    # A run that stopped after writing the first silver table and half of gold's inputs.
    bronze = spark.read.parquet(path)
    layers.store_silver(spark, bronze, "2021", stopped)
    layers.store_gold(spark, layers.silver(bronze, "2021"), stopped)
    layers.refresh_layers(spark, files, stopped, bronze_format="parquet")
    for table in ("exam_2021", "exam_2022", "exam_gold", "exam_faixa_etaria_agg"):
        a = spark.table(f"restart_clean_db.{table}")
        b = spark.table(f"restart_stopped_db.{table}").select(*a.columns)
        assert normalise(a.collect()) == normalise(b.collect()), table
    from examlake.sources import storage
    assert normalise(storage.read_path(spark, clean.means_path).collect()) == normalise(
        storage.read_path(spark, stopped.means_path).collect())


def test_variant_rows_with_unreadable_year_score_and_padded_age(spark, tmp_path):
    # Made-up variant rows: a year written 'abc', a score written 'abc' and an age code '01'.
    header = EDGE.splitlines()[0]
    rows = [
        "101;2022;01;F;2;2;101;São Paulo;SP;500.0;600.0;abc;700.0;800",
        "102;2022;1;F;2;2;101;São Paulo;SP;501.0;601.0;551.0;701.0;600",
        "103;abc;1;F;2;2;101;São Paulo;SP;501.0;601.0;551.0;701.0;600",
    ]
    path = tmp_path / "bronze" / "f.csv"
    path.parent.mkdir(parents=True)
    path.write_text("\n".join([header, *rows]) + "\n", encoding="utf-8")
    lake = layers.Lake(str(tmp_path / "lake"), "variant_db")
    means = {r.UF_PROVA: r for r in layers.refresh_layers(spark, {"2022": str(path.parent)}, lake).collect()}
    # 'abc' as a year belongs to no edition; 'abc' as a score is present but left out of its mean.
    assert spark.table("variant_db.exam_2022").count() == 2
    assert means["SP"].MEDIA_LINGUAGEM_CODIGOS == 551.0 and means["SP"].MEDIA_CIENCIA_NATUREZA == 500.5
    ages = {r.FAIXA_ETARIA: r["count"] for r in spark.table("variant_db.exam_faixa_etaria_agg").collect()}
    assert ages == {"01": 1, "Menor de 17 anos": 1}

"""Name repair and matching keys against plain Python definitions."""

import unicodedata

import duckdb
import pytest

from examlake.plans import quality


def repair(v):
    if all(ord(c) < 256 for c in v):
        try:
            d = v.encode("latin-1").decode("utf-8")
            if d != v:
                v = d
        except UnicodeDecodeError:
            pass
    return unicodedata.normalize("NFC", v).strip()


def key(v):
    if v is None:
        return None
    if all(ord(c) < 256 for c in v):
        try:
            v = v.encode("latin-1").decode("utf-8")
        except UnicodeDecodeError:
            pass
    v = "".join(c for c in unicodedata.normalize("NFD", v) if not unicodedata.category(c).startswith("M"))
    return " ".join(v.upper().split())


@pytest.mark.parametrize("fixture", ["sf01", "odd"])
def test_repair_names(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    rows = quality.repair_municipality_names_job(spark, folder).collect()
    counts = dict(duckdb.sql(
        f"SELECT NO_MUNICIPIO_PROVA, count(*) FROM read_parquet('{folder}/exam_candidates.parquet') "
        "WHERE NO_MUNICIPIO_PROVA IS NOT NULL GROUP BY 1").fetchall())
    assert len(rows) == len(counts)
    for r in rows:
        assert r.NOME_REPARADO == repair(r.NO_MUNICIPIO_PROVA), r.NO_MUNICIPIO_PROVA
        assert r.records == counts[r.NO_MUNICIPIO_PROVA]
        assert repair(r.NOME_REPARADO) == r.NOME_REPARADO


def test_counts_by_normalized_municipality(spark, odd):
    rows = duckdb.sql(
        f"SELECT SG_UF_PROVA, NO_MUNICIPIO_PROVA, CO_MUNICIPIO_PROVA FROM read_parquet('{odd}/exam_candidates.parquet') "
        "WHERE NU_ANO IN ('2021','2022') AND NU_NOTA_REDACAO IS NOT NULL").fetchall()
    expected = {}
    for uf, name, code in rows:
        k = (uf.strip().upper() if uf is not None else None, key(name))
        n, codes = expected.get(k, (0, set()))
        if code is not None:
            codes.add(code)
        expected[k] = (n + 1, codes)
    got = {(r.UF_KEY, r.NAME_KEY): (r.candidates, r.codes) for r in quality.counts_by_normalized_municipality_job(spark, odd).collect()}
    assert got == {k: (n, len(c)) for k, (n, c) in expected.items()}

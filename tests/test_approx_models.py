"""Approximate statistics within their stated bounds; sample and models against brute force."""

import math
from collections import Counter

import duckdb
import numpy as np
import pytest

from examlake.codebooks import SCORE_COLUMNS
from examlake.plans import approx, models

SCORE = "CASE WHEN regexp_full_match({c}, '[0-9]+(\\.[0-9]+)?') THEN CAST({c} AS DOUBLE) END"


def q(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW c AS SELECT * FROM read_parquet('{folder}/exam_candidates.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("fixture", ["sf01", "odd"])
def test_distinct_ids_within_bound(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    exact = {(a, b): n for a, b, n in q(folder, "SELECT NU_ANO, SG_UF_PROVA, count(DISTINCT NU_INSCRICAO) FROM c "
                                                "WHERE NU_ANO IN ('2021','2022') GROUP BY 1, 2")}
    got = {(r.NU_ANO, r.SG_UF_PROVA): r.ids_estimate for r in approx.approx_distinct_candidates_by_state_job(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n + 1, (k, got[k], n)


def test_distinct_patterns_within_bound(spark, odd):
    exact = {(a, b): (r, n) for a, b, r, n in q(odd, "SELECT NU_ANO, CO_PROVA_MT, count(*), count(DISTINCT TX_RESPOSTAS_MT) "
                                                "FROM c WHERE TX_RESPOSTAS_MT IS NOT NULL GROUP BY 1, 2")}
    got = {(r.NU_ANO, r.CO_PROVA_MT): (r.rows, r.patterns_estimate) for r in approx.approx_distinct_answer_patterns_job(spark, odd).collect()}
    assert got.keys() == exact.keys()
    for k, (rows, n) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - n) <= 0.05 * n + 1


def _groups(folder, key, col):
    out = {}
    for *k, v in q(folder, f"SELECT {key}, {SCORE.format(c=col)} AS v FROM c WHERE NU_ANO IN ('2021','2022')"):
        if v is not None:
            out.setdefault(tuple(k), []).append(v)
    return out


def test_quartiles_within_one_percent_of_rank(spark, odd):
    groups = _groups(odd, "NU_ANO, SG_UF_PROVA", "NU_NOTA_MT")
    for r in approx.approx_math_quantiles_by_state_job(spark, odd).collect():
        vals = np.array(groups[(r.NU_ANO, r.SG_UF_PROVA)])
        n = len(vals)
        assert r.n == n
        for qq, p in ((0.25, r.P25), (0.5, r.P50), (0.75, r.P75)):
            assert p in vals
            assert (vals <= p).sum() >= qq * n - 0.01 * n - 1
            assert (vals >= p).sum() >= (1 - qq) * n - 0.01 * n - 1


def test_essay_median_within_two_percent(spark, odd):
    groups = _groups(odd, "NU_ANO, CO_MUNICIPIO_PROVA", "NU_NOTA_REDACAO")
    for r in approx.approx_essay_median_by_municipality_job(spark, odd).collect():
        vals = np.array(groups[(r.NU_ANO, r.CO_MUNICIPIO_PROVA)])
        n = len(vals)
        assert r.n == n and r.MEDIANA in vals
        assert (vals <= r.MEDIANA).sum() >= 0.48 * n - 1 and (vals >= r.MEDIANA).sum() >= 0.48 * n - 1


def test_heavy_hitters(spark, odd):
    total = q(odd, "SELECT count(*) FROM c")[0][0]
    exact = dict(q(odd, "SELECT CO_MUNICIPIO_PROVA, count(*) FROM c WHERE CO_MUNICIPIO_PROVA IS NOT NULL GROUP BY 1"))
    got = {r.CO_MUNICIPIO_PROVA: r.records_estimate for r in approx.heavy_hitter_municipalities_job(spark, odd).collect()}
    for code, n in exact.items():
        if n >= 0.01 * total:
            assert code in got
        if n < 0.009 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * total


def test_stratified_sample_is_exact_per_stratum_and_repeatable(spark, odd):
    rows = q(odd, "SELECT NU_INSCRICAO, NU_ANO, SG_UF_PROVA, NU_NOTA_MT, NU_NOTA_REDACAO FROM c "
                  "WHERE NU_ANO IN ('2021','2022') AND NU_NOTA_REDACAO IS NOT NULL")
    population = Counter(rows)
    sizes = Counter((r[1], r[2]) for r in rows)
    sample = [tuple(r) for r in approx.stratified_candidate_sample_job(spark, odd).collect()]
    again = [tuple(r) for r in approx.stratified_candidate_sample_job(spark, odd).collect()]
    assert Counter(sample) == Counter(again)
    got = Counter((r[1], r[2]) for r in sample)
    assert got == {k: math.ceil(0.01 * m) for k, m in sizes.items()}
    for row, n in Counter(sample).items():
        assert population[row] >= n


def test_a_sample_does_not_depend_on_files(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/exam_candidates.parquet")
    rows = rows.unionByName(rows.limit(500))  # repeated rows too
    samples = []
    for files in (1, 12):
        path = str(tmp_path / str(files))
        rows.repartition(files).write.parquet(path)
        samples.append(Counter(map(tuple, approx.stratified_candidate_sample(spark.read.parquet(path)).collect())))
    assert samples[0] == samples[1]
    other = approx.stratified_candidate_sample(spark.read.parquet(path), seed=1).collect()
    assert Counter(map(tuple, other)) != samples[0] and len(other) == samples[0].total()


def test_linear_model_matches_least_squares(spark, sf01):
    rows = q(sf01, f"SELECT Q006, TP_ESCOLA, Q025, {SCORE.format(c='NU_NOTA_MT')} FROM c WHERE NU_ANO = '2022' "
                   "AND Q006 BETWEEN 'A' AND 'Q' AND length(Q006) = 1 AND TP_ESCOLA IN ('1','2','3') AND Q025 IN ('A','B')")
    rows = [r for r in rows if r[3] is not None]
    got = {r.term: (r.coefficient, r.n) for r in models.math_score_linear_model_job(spark, sf01).collect()}
    terms = ["intercept"] + sorted(t for t in got if t != "intercept")
    design = []
    for q6, esc, q25, _ in rows:
        design.append([1.0] + [float(t in (f"Q006={q6}", f"TP_ESCOLA={esc}", f"Q025={q25}")) for t in terms[1:]])
    coef, *_ = np.linalg.lstsq(np.array(design), np.array([r[3] for r in rows]), rcond=None)
    for t, c in zip(terms, coef):
        assert got[t][1] == len(rows)
        assert abs(got[t][0] - c) < 1e-6 * max(1.0, abs(c))


def test_classifier_beats_chance_on_the_held_out_edition(spark, sf01):
    pdf = models.top_decile_classifier_job(spark, sf01).toPandas()
    pos, neg = pdf[pdf.ACTUAL == 1].P_TOP_DECILE.to_numpy(), pdf[pdf.ACTUAL == 0].P_TOP_DECILE.to_numpy()
    ranks = np.argsort(np.argsort(np.concatenate([pos, neg]))) + 1
    auc = (ranks[: len(pos)].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc > 0.55


def test_clusters_assign_every_municipality_once(spark, sf01):
    pdf = models.municipality_score_clusters_job(spark, sf01).toPandas()
    assert pdf.CO_MUNICIPIO_PROVA.is_unique
    assert set(pdf.CLUSTER) <= set(range(5))
    complete = " AND ".join(f"{SCORE.format(c=c)} IS NOT NULL" for c in SCORE_COLUMNS.values())
    expected = q(sf01, f"SELECT CO_MUNICIPIO_PROVA, count(*) FROM c WHERE NU_ANO IN ('2021','2022') AND CO_MUNICIPIO_PROVA IS NOT NULL AND {complete} GROUP BY 1")
    assert dict(zip(pdf.CO_MUNICIPIO_PROVA, pdf.candidates)) == dict(expected)


def test_municipality_residuals_match_least_squares(spark, sf01):
    rows = q(sf01, f"SELECT CO_MUNICIPIO_PROVA, Q006, TP_ESCOLA, Q025, {SCORE.format(c='NU_NOTA_MT')} FROM c "
                   "WHERE NU_ANO = '2022' AND Q006 BETWEEN 'A' AND 'Q' AND length(Q006) = 1 "
                   "AND TP_ESCOLA IN ('1','2','3') AND Q025 IN ('A','B')")
    rows = [r for r in rows if r[4] is not None]
    terms = sorted({f"Q006={r[1]}" for r in rows} - {"Q006=A"}) + sorted({f"TP_ESCOLA={r[2]}" for r in rows} - {"TP_ESCOLA=1"}) \
        + sorted({f"Q025={r[3]}" for r in rows} - {"Q025=A"})
    x = np.array([[1.0] + [float(t in (f"Q006={a}", f"TP_ESCOLA={b}", f"Q025={c}")) for t in terms] for _, a, b, c, _ in rows])
    y = np.array([r[4] for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    by = {}
    for (code, *_), e in zip(rows, resid):
        by.setdefault(code, []).append(e)
    expected = {k: (len(v), float(np.mean(v))) for k, v in by.items() if len(v) >= 30}
    got = {r.CO_MUNICIPIO_PROVA: (r.candidates, r.MEAN_RESIDUAL) for r in models.municipality_math_residuals_job(spark, sf01).collect()}
    assert got.keys() == expected.keys()
    for k, (n, m) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - m) < 1e-6


def test_sample_with_a_hot_group_of_identical_rows(spark):
    # Made-up records: one stratum is mostly copies of a single row.
    rows = [("1", "2022", "SP", "500.0", "600")] * 5000 + [(str(i), "2022", "SP", "400.0", "500") for i in range(700)]
    rows += [(str(i), "2021", None, "300.0", "400") for i in range(130)]
    df = spark.createDataFrame(rows, "NU_INSCRICAO string, NU_ANO string, SG_UF_PROVA string, NU_NOTA_MT string, NU_NOTA_REDACAO string")
    sample = [tuple(r) for r in approx.stratified_sample(df, ["NU_ANO", "SG_UF_PROVA"], 0.01, 7).collect()]
    sizes = Counter((r[1], r[2]) for r in sample)
    assert sizes == {("2022", "SP"): math.ceil(0.01 * 5700), ("2021", None): math.ceil(0.01 * 130)}
    population = Counter(rows)
    assert all(population[r] >= n for r, n in Counter(sample).items())

"""Ability and difficulty estimates checked against brute force and known parameters.

The candidates and items below are made up for the test.
"""

import numpy as np

from examlake.codebooks import CANDIDATE_COLUMNS
from examlake.plans import items as I

KEYS = "ABCDE"


def _items_frame(spark, n_items, a, b, c, booklet=30211, year=2021, annulled=()):
    rows = []
    for i in range(n_items):
        aban = 1 if i in annulled else 0
        rows.append((1000 + i, year, booklet, i + 1, "MT", KEYS[i % 5], 1 + i % 30, aban, None,
                     None if aban else float(a[i]), None if aban else float(b[i]), None if aban else float(c[i]), "AZUL"))
    schema = ("CO_ITEM bigint, NU_ANO int, CO_PROVA bigint, CO_POSICAO int, SG_AREA string, TX_GABARITO string, "
              "CO_HABILIDADE int, IN_ITEM_ABAN int, TX_MOTIVO_ABAN string, NU_PARAM_A double, NU_PARAM_B double, "
              "NU_PARAM_C double, TX_COR string")
    return spark.createDataFrame(rows, schema)


def _candidates_frame(spark, answers, booklet="30211", year="2021"):
    recs = []
    for i, ans in enumerate(answers):
        r = {c: None for c in CANDIDATE_COLUMNS}
        r.update(NU_INSCRICAO=f"21{i:010d}", NU_ANO=year, CO_PROVA_MT=booklet, TX_RESPOSTAS_MT=ans, TP_PRESENCA_MT="1")
        recs.append(tuple(r[c] for c in CANDIDATE_COLUMNS))
    return spark.createDataFrame(recs, ", ".join(f"{c} string" for c in CANDIDATE_COLUMNS))


def brute_theta(u, a, b, c):
    grid = np.round(np.arange(-4.0, 4.0 + 1e-9, 0.0001), 4)
    p = c[None, :] + (1 - c[None, :]) / (1 + np.exp(-1.7 * a[None, :] * (grid[:, None] - b[None, :])))
    p = np.clip(p, 1e-12, 1 - 1e-12)
    ll = (u[None, :] * np.log(p) + (1 - u[None, :]) * np.log(1 - p)).sum(axis=1)
    return grid[int(np.argmax(ll))]


def test_theta_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    k = 45
    a, b, c = rng.uniform(0.5, 2.5, k), rng.uniform(-2.5, 2.5, k), rng.uniform(0.05, 0.3, k)
    annulled = {3}
    keys = np.array([KEYS[i % 5] for i in range(k)])
    answers = []
    for t in list(rng.normal(0, 1.2, 40)) + [None, None]:
        if t is None:
            continue
        p = c + (1 - c) / (1 + np.exp(-1.7 * a * (t - b)))
        hit = rng.uniform(size=k) < p
        answers.append("".join(keys[i] if hit[i] else ("." if i % 7 == 0 else "E" if keys[i] != "E" else "A") for i in range(k)))
    # Odd sheets: all blank, all correct, a short sheet and double marks.
    answers += ["." * k, "".join(keys), "".join(keys[:20]), "*" * k]
    df = I.irt_ability_estimates(_candidates_frame(spark, answers), _items_frame(spark, k, a, b, c, annulled=annulled))
    got = {r.NU_INSCRICAO: r.THETA for r in df.collect()}
    mask = np.array([i not in annulled for i in range(k)])
    for i, ans in enumerate(answers):
        u = np.array([1.0 if j < len(ans) and ans[j] == keys[j] else 0.0 for j in range(k)])[mask]
        expected = brute_theta(u, a[mask], b[mask], c[mask])
        assert abs(got[f"21{i:010d}"] - expected) <= 0.001, (ans, got[f"21{i:010d}"], expected)


def test_search_by_cells_finds_the_maximum_of_the_whole_curve():
    rng = np.random.default_rng(3)
    for k in (1, 5, 45):
        parameters = np.stack([rng.uniform(0.2, 3, k), rng.uniform(-3, 3, k), rng.uniform(0, 0.35, k)])
        base, gain, rise = I._booklet_table(parameters.tobytes())
        u = (rng.uniform(size=(500, k)) < rng.uniform(size=(500, 1))).astype(float)  # guessed sheets have several peaks
        curves = u @ gain + base
        found = I._grid_maximum(u, base, gain, rise)
        assert np.allclose(curves[np.arange(len(u)), found], curves.max(axis=1), rtol=0, atol=1e-9)
    flat = I._booklet_table(np.zeros((3, 45)).tobytes())
    assert (I._grid_maximum(np.eye(45), *flat) == 0).all()


def test_rasch_recovers_difficulties(spark):
    rng = np.random.default_rng(11)
    k, n = 30, 3000
    b = rng.uniform(-2, 2, k)
    b -= b.mean()
    theta = rng.normal(0, 1, n)
    keys = np.array([KEYS[i % 5] for i in range(k)])
    p = 1 / (1 + np.exp(-(theta[:, None] - b[None, :])))
    hit = rng.uniform(size=(n, k)) < p
    answers = ["".join(keys[j] if hit[i, j] else "." for j in range(k)) for i in range(n)]
    items = _items_frame(spark, k, np.ones(k), b, np.zeros(k))
    out = I.rasch_item_calibration(_candidates_frame(spark, answers), items).toPandas().sort_values("CO_ITEM")
    est = out["B_RASCH"].to_numpy()
    assert len(out) == k
    assert np.corrcoef(est, b)[0, 1] > 0.99
    assert np.abs(est - b).max() < 0.2

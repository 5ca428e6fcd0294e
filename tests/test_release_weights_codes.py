"""Public records, non-response weights and municipality codes against plain Python."""

from collections import Counter, defaultdict
import hashlib
import hmac
import math
import unicodedata

import numpy as np
import pytest

from examlake.plans import quality, release, weights
from examlake.session import fresh_location
from examlake.sources import storage
from examlake.sources.tables import candidates, municipalities


@pytest.mark.parametrize("fixture, k", [("sf01", 5), ("odd", 5), ("sf001", 40)])
def test_released_and_withheld_records(spark, request, fixture, k):
    bronze = candidates(spark, request.getfixturevalue(fixture))
    rows = [r.asDict() for r in bronze.collect() if r.NU_ANO in ("2021", "2022")]
    left, want, key = rows, Counter(), b"only for this test"
    for level, columns in release.LEVELS.items():
        people = defaultdict(set)
        for r in left:
            people[tuple(r[c] for c in columns)].add(r["NU_INSCRICAO"])
        large = {profile for profile, ids in people.items() if len(ids - {None}) >= k}
        for r in left:
            if tuple(r[c] for c in columns) in large:
                name = r["NU_INSCRICAO"] and hmac.new(key, f"{r['NU_ANO']}:{r['NU_INSCRICAO']}".encode(), hashlib.sha256).hexdigest()
                want[name, *(r[c] if c in columns else None for c in release.PROFILE), *(r[c] for c in release.UNCHANGED), level] += 1
        left = [r for r in left if tuple(r[c] for c in columns) not in large]
    restricted = fresh_location(spark, "restricted")
    public = release.release_microdata(bronze, fresh_location(spark, "public"), restricted, k, key)
    assert Counter(map(tuple, public.collect())) == want
    withheld = storage.read_path(spark, restricted)
    assert withheld.columns == bronze.columns
    assert Counter(map(tuple, withheld.collect())) == Counter(tuple(r.values()) for r in left)


def test_releases_under_keys_of_their_own_cannot_be_linked(spark, sf001):
    ids = [{r.ID_PUBLICO for r in release.public_microdata_release(spark, sf001).collect()} - {None} for _ in range(2)]
    assert ids[0] and not ids[0] & ids[1]


@pytest.mark.parametrize("fixture", ["sf01", "odd"])
def test_weighted_respondents_match_the_registered(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    columns = ["NU_ANO", *weights.TRAITS, "NU_NOTA_REDACAO"]
    rows = [tuple(r) for r in candidates(spark, folder).select(*columns).collect() if r.NU_ANO in ("2021", "2022")]
    got = weights.nonresponse_weights_job(spark, folder).collect()
    respondents = Counter((int(r[0]), *r[1:5]) for r in rows if r[5] is not None)
    assert {tuple(r)[:5]: r.candidates for r in got} == respondents
    values = {(r[0], i, r[i]) for r in respondents for i in range(1, 5)}
    registered, weighted = Counter(), defaultdict(list)
    for r in rows:
        if all((int(r[0]), i, r[i]) in values for i in range(1, 5)):
            registered.update((int(r[0]), i, r[i]) for i in range(1, 5))
    for r in got:
        for i in range(1, 5):
            weighted[r.YEAR, i, r[i]].append(r.candidates * r.PESO)
    assert all(math.isclose(math.fsum(weighted[v]), n, rel_tol=1e-8) for v, n in registered.items())
    # A weight is a product of one factor per trait value, so its logarithm is a sum of theirs.
    for year in (2021, 2022):
        mine = [r for r in got if r.YEAR == year]
        number = {v: n for n, v in enumerate(v for v in values if v[0] == year)}
        design = np.zeros((len(mine), len(number)))
        for n, r in enumerate(mine):
            design[n, [number[year, i, r[i]] for i in range(1, 5)]] = 1
        logs = np.log([r.PESO for r in mine])
        assert np.abs(design @ np.linalg.lstsq(design, logs, rcond=None)[0] - logs).max() < 1e-8


def test_totals_that_no_weights_meet_fail():
    # Two traits with two values each; nobody answered in the last combination.
    values = np.array([[1, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0]], float)
    fine = weights.raking_weights(np.ones(3), values, np.array([5.0, 2, 4, 3]))
    assert np.allclose(fine, [2, 3, 2])
    for totals in ([5.0, 4, 4, 5], [5.0, 4, 3, 6]):  # the first would need a weight of 0, the second one below
        with pytest.raises(ValueError):
            weights.raking_weights(np.ones(3), values, np.array(totals))


def _key(name):
    try:
        name = name.encode("latin-1").decode("utf-8")
    except UnicodeError:
        pass
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join(plain.upper().split())


@pytest.mark.parametrize("fixture", ["sf01", "odd"])
def test_municipality_codes_found_by_name(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    reference, named = set(), defaultdict(list)
    for m in municipalities(spark, folder).collect():
        reference.add(m.CO_MUNICIPIO)
        named[str(m.CO_UF), _key(m.NO_MUNICIPIO)].append(m.CO_MUNICIPIO)
    want = Counter()
    for r in candidates(spark, folder).collect():
        code = r.CO_MUNICIPIO_PROVA
        found = [code] if code in reference else named.get((r.CO_UF_PROVA, _key(r.NO_MUNICIPIO_PROVA or "\0")), [])
        how = "GIVEN" if code in reference else ("NONE", "NAME", "AMBIGUOUS")[min(len(found), 2)]
        want[r.NU_INSCRICAO, r.NU_ANO, code, found[0] if len(found) == 1 else None, how, len(found)] += 1
    path, review = fresh_location(spark, "codes"), fresh_location(spark, "review")
    got = quality.store_resolved_codes(candidates(spark, folder), municipalities(spark, folder), path, review)
    assert Counter(map(tuple, got.collect())) == want
    assert Counter(map(tuple, storage.read_path(spark, review).collect())) == Counter({r: n for r, n in want.items() if r[3] is None})

"""State deliveries, the gate before gold and the breakdown of score changes, on odd rows made up here."""

import csv
import hashlib
import io
import pytest

from examlake.codebooks import CANDIDATE_COLUMNS
from examlake.plans import breakdown, delivery, gate, oracles
from examlake.sources.tables import candidates
from helpers import assert_same_rows, duck

QUERIES = {
    "deliver_state_files": delivery.deliver_state_files,
    "release_edition_after_checks": gate.release_edition_after_checks,
    "score_change_breakdown": breakdown.score_change_breakdown_job,
}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("fixture", ["sf01", "odd"])
def test_results_equal_their_statement(spark, request, name, fixture):
    folder = request.getfixturevalue(fixture)
    got = QUERIES[name](spark, folder)
    columns, want = duck(folder, oracles.statement(name))
    assert got.columns == columns
    assert_same_rows(got.collect(), want, name)


def _records(spark, values, **fixed):
    """Made-up records that hold ``values`` in their last column."""
    rows = [tuple({"NU_ANO": "2021", "CO_UF_PROVA": "35", "Q025": v, **fixed}.get(c) for c in CANDIDATE_COLUMNS) for v in values]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CANDIDATE_COLUMNS))


def test_files_hold_every_value_and_a_rerun_replaces_them(spark, tmp_path):
    values = [None, "", " a ", "a;b", 'say "x"', '"', "two\nlines", "cr\r", "é\U0001f600", "\\", "same", "same", "same"]
    rows = _records(spark, values).unionByName(_records(spark, ["x"], CO_UF_PROVA=None)).unionByName(_records(spark, ["y"], CO_UF_PROVA=""))
    root = str(tmp_path / "delivery")
    delivery.deliver(spark, _records(spark, ["old"] * 9, CO_UF_PROVA="11"), root, records_per_file=2)
    listed = {r.SHA256: r for r in delivery.deliver(spark, rows, root, records_per_file=5).collect()}
    files = [p.read_bytes() for p in (tmp_path / "delivery" / "files").rglob("part-*")]
    assert sorted(hashlib.sha256(f).hexdigest() for f in files) == sorted(listed)
    found = []
    for content in files:
        entry = listed[hashlib.sha256(content).hexdigest()]
        header, *records = csv.reader(io.StringIO(content.decode(), newline=""), delimiter=";")
        assert header == CANDIDATE_COLUMNS and len(records) == entry.records and len(content) == entry.bytes and content.endswith(b"\n")
        found += [r[-1] for r in records]
    assert sorted(found) == sorted([v or "" for v in values] + ["x", "y"])
    assert sorted((r.CO_UF_PROVA, r.PARTE, r.records) for r in listed.values() if r.CO_UF_PROVA) == [("35", 1, 5), ("35", 2, 5), ("35", 3, 3)]


def test_distances_of_tables_without_rows(spark):
    some, none = _records(spark, ["a", None]), _records(spark, ["a"]).limit(0)
    assert {(r.DISTANCIA, r.APROVADA) for r in gate.code_distances(none, some).collect()} == {(0.5, False)}
    assert {(r.DISTANCIA, r.APROVADA) for r in gate.code_distances(none, none).collect()} == {(0.0, True)}


def test_parts_add_up_to_the_change(spark, sf01):
    rows = breakdown.score_change_breakdown_job(spark, sf01).collect()
    assert rows and all(abs(r.MUDANCA - r.COMPOSICAO - r.DESEMPENHO - r.SEM_PAR) < 1e-5 for r in rows if r.COMPOSICAO is not None)
    # Half of the candidates of each profile before, then only the better profile, with one point more each.
    scores = [("2021", "A", "500"), ("2021", "B", "600"), ("2022", "B", "601")]
    made = [_records(spark, [None], NU_ANO=year, Q006=profile, NU_NOTA_MT=score) for year, profile, score in scores]
    got = breakdown.score_change_breakdown(made[0].unionByName(made[1]).unionByName(made[2])).first()
    assert (got.MUDANCA, got.COMPOSICAO, got.DESEMPENHO, got.SEM_PAR) == (51, 0, 1, 50)

"""Delivered files: the Spark parser against a plain Python reading of the same lines."""

import duckdb
import pytest

from examlake.codebooks import DELIVERED_COLUMNS
from examlake.plans import delivered


def _split(line):
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def _unquote(f):
    if f == "":
        return None
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        return f[1:-1].replace('""', '"')
    return f


def brute_force(folder):
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/exam_lines.parquet') ORDER BY NO_ARQUIVO, NU_LINHA").fetchall()
    files = {}
    for name, n, text in rows:
        files.setdefault(name, []).append((n, text))
    records, quarantine = [], []
    for name, lines in files.items():
        header = None
        for n, text in lines:
            if n == 1:
                header = text.removesuffix("\r").removeprefix("﻿")
        cols = header.split(";")
        for n, text in lines:
            if n == 1:
                continue
            line = text.removesuffix("\r")
            fields = _split(line)
            if line == "":
                quarantine.append((name, n, "BLANK", len(fields), len(cols)))
                continue
            if line == header:
                quarantine.append((name, n, "HEADER", len(fields), len(cols)))
                continue
            if len(fields) != len(cols):
                quarantine.append((name, n, "SHORT" if len(fields) < len(cols) else "LONG", len(fields), len(cols)))
            values = dict(zip(cols, fields))
            records.append((name, n, *[_unquote(values[c]) if c in values else None for c in DELIVERED_COLUMNS]))
    return records, quarantine


@pytest.mark.parametrize("fixture", ["sf01", "odd"])
def test_parse_matches_python_reader(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    expected, _ = brute_force(folder)
    got = [tuple(r) for r in delivered.parse_delivered_files_job(spark, folder).collect()]
    assert sorted(got, key=lambda r: (r[0], r[1])) == sorted(expected, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("fixture", ["sf01", "odd"])
def test_quarantine_matches_python_reader(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    _, expected = brute_force(folder)
    got = [tuple(r) for r in delivered.delivered_lines_quarantine(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_union_counts(spark, sf01):
    records, _ = brute_force(sf01)
    idx_year, idx_lang, idx_essay = 2 + DELIVERED_COLUMNS.index("NU_ANO"), 2 + DELIVERED_COLUMNS.index("TP_LINGUA"), 2 + DELIVERED_COLUMNS.index("NU_NOTA_REDACAO")
    expected = {}
    for r in records:
        k = (r[idx_year], r[idx_lang])
        rows, essay = expected.get(k, (0, 0))
        expected[k] = (rows + 1, essay + (r[idx_essay] is not None))
    got = {(r.NU_ANO, r.TP_LINGUA): (r.rows, r.with_essay) for r in delivered.union_editions_by_name_job(spark, sf01).collect()}
    assert got == expected


def test_append_is_exactly_once(spark, sf01):
    records, _ = brute_force(sf01)
    idx_year, idx_essay = 2 + DELIVERED_COLUMNS.index("NU_ANO"), 2 + DELIVERED_COLUMNS.index("NU_NOTA_REDACAO")
    delivered_counts = {}
    for r in records:
        if r[idx_essay] is not None and r[idx_year] in ("2021", "2022"):
            delivered_counts[r[idx_year]] = delivered_counts.get(r[idx_year], 0) + 1
    bronze = dict(duckdb.sql(
        f"SELECT NU_ANO, count(*) FROM read_parquet('{sf01}/exam_candidates.parquet') "
        "WHERE NU_ANO IN ('2021','2022') AND NU_NOTA_REDACAO IS NOT NULL GROUP BY 1").fetchall())
    got = {(r.NU_ANO, r.source): r.rows for r in delivered.append_delivered_files_to_silver(spark, sf01).collect()}
    for e in ("2021", "2022"):
        assert got[(e, "bronze")] == bronze[e]
        assert got.get((e, "delivered"), 0) == delivered_counts.get(e, 0)


def test_restart_after_partial_add_adds_nothing_twice(spark, sf01, tmp_path):
    from examlake.sources.tables import candidates, delivered_lines

    tables = delivered.SilverWithDeliveries(str(tmp_path / "lake"))
    tables.load_bronze(candidates(spark, sf01))
    lines = delivered_lines(spark, sf01)
    one_file = lines.where(lines.NO_ARQUIVO == lines.select("NO_ARQUIVO").orderBy("NO_ARQUIVO").first()[0])
    # A stop after the first file's records were written but before it was logged.
    tables.write_files(one_file)
    tables.add_files(spark, lines)
    tables.add_files(spark, lines)
    after = {(r.NU_ANO, r.source): r.rows for r in tables.source_counts(spark).collect()}
    fresh = delivered.append_delivered_files_to_silver(spark, sf01)
    assert after == {(r.NU_ANO, r.source): r.rows for r in fresh.collect()}


def test_reading_delivered_files_gives_the_line_table(spark, sf01, tmp_path):
    from examlake.sources.delimited import read_delivered_files

    rows = duckdb.sql(f"SELECT * FROM read_parquet('{sf01}/exam_lines.parquet') ORDER BY NO_ARQUIVO, NU_LINHA").fetchall()
    files = {}
    for name, n, text in rows:
        files.setdefault(name, []).append(text)
    for name, lines in files.items():
        (tmp_path / "utf8").mkdir(exist_ok=True)
        (tmp_path / "utf8" / name).write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    got = read_delivered_files(spark, str(tmp_path / "utf8"))
    assert sorted(map(tuple, got.collect())) == sorted(rows)


def test_reading_latin1_files(spark, tmp_path):
    from examlake.sources.delimited import parse_lines, read_delivered_files

    # A made-up delivered file in ISO-8859-1 with a quoted name holding the separator.
    text = "NU_INSCRICAO;NO_MUNICIPIO_PROVA\r\n001;\"São João; Norte\"\r\n002;Belém\r\n"
    (tmp_path / "f.csv").write_bytes(text.encode("latin-1"))
    lines = read_delivered_files(spark, str(tmp_path), encoding="ISO-8859-1")
    records = parse_lines(lines, ["NU_INSCRICAO", "NO_MUNICIPIO_PROVA"]).collect()
    parsed = {r.NU_INSCRICAO: r.NO_MUNICIPIO_PROVA for r in records}
    assert parsed == {"001": "São João; Norte", "002": "Belém"}

"""Training-data operators on rows made up for the tests, odd ones included."""

from collections import Counter
from itertools import combinations
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
import pytest

import corpus_pipeline
from examlake.llm import fingerprints, interpolated_lm, language_id, near_duplicates, near_vectors, quality, sequence_packing, source_mixing, toxic_spans, url_rules
from examlake.llm.pattern_packing import pack_histogram

COLUMNS = "doc_id long, text string, source string, lang string, key long, id long, row string"  # the last three clash with inner names


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{n}" for n in range(300)]
    base = [rng.choices(words, k=60) for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base[:4]:
        for at in (3, 30, 58):  # near copies: one word changed
            texts.append(" ".join([*b[:at], "other", *b[at + 1 :]]))
    return [*texts, texts[0], texts[0], None, "", " \n", "one two", "one  two", "é" * 3000, " ".join(rng.choices(words, k=5000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b"][i % 3], "en" if i % 2 else None, 1, 2, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[1]], COLUMNS)


def _sets() -> dict[int, set]:
    out = {}
    for i, t in enumerate(_texts()):
        w = (t or "").split()
        out[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    return out


def test_near_duplicates_equal_brute_force(docs):
    sets, links = _sets(), Counter()
    ids = [*sets, 1]  # document 1 is there twice
    for a, b in combinations(range(len(ids)), 2):
        x, y = sets[ids[a]], sets[ids[b]]
        if x and y and len(x & y) >= 0.8 * len(x | y):
            links[a] += 1
            links[b] += 1
    got = near_duplicates.link_documents(docs).collect()
    assert sorted((r.doc_id, r.n_links) for r in got) == sorted((ids[k], links[k]) for k in range(len(ids)))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    left = [r.doc_id for r in kept.collect()]
    assert len(left) == len(set(left)) and {r.group_id for r in got} == set(left)


def test_shingles_of_many_texts_take_little_memory():
    texts = pa.array([f"{n} " * 400 for n in range(2000)])
    near_duplicates._shingle_sets(texts[:1])  # makes tables that are kept
    tracemalloc.start()
    sets = near_duplicates._shingle_sets(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(s) for s in sets] == [1] * len(texts) and peak < 8 * texts.nbytes


def test_copies_without_an_id_stay_in_their_group(spark):
    words = [[f"{name}{n}" for n in range(60)] for name in "ab"]
    copy, near = ([" ".join(w) for w in words], [" ".join([*w[:30], "other", *w[31:]]) for w in words])
    # Group a has one copy without an id, in group b no document has one.
    rows = [(None, copy[0]), (7, copy[0]), (8, copy[0]), (5, near[0]), (None, copy[1]), (None, copy[1]), (None, near[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.link_documents(docs).collect()
    assert Counter((r.doc_id, r.n_links, r.group_id) for r in got) == Counter([(None, 3, 5), (7, 3, 5), (8, 3, 5), (5, 3, 5), *[(None, 2, None)] * 3])
    left = [(r.doc_id, r.text[0]) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == [(5, "a"), (None, "b")]


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(30, 16))
    x = np.concatenate([centre, centre + 0.1 * rng.normal(size=centre.shape), centre[:3]])
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    got = {r.vec_id: r for r in near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [got[i].n_links for i in range(len(x))] == want.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(x), len(rows)))


def test_single_pairs_of_vectors_meet_among_many_pivots(spark, monkeypatch):
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    pivots, x, y = (unit(rng.normal(size=(n, 64))) for n in (4096, 500, 500))
    y = unit(y - (x * y).sum(axis=1, keepdims=True) * x)
    near = 0.905 * x + math.sqrt(1 - 0.905**2) * y
    monkeypatch.setattr(near_vectors, "sample_pivots", lambda _: pivots)
    rows = list(enumerate([*x.tolist(), *near.tolist()]))
    got = near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert got.where("n_links = 1").count() >= 0.995 * len(rows)


def test_packing_is_gapless_and_complete(docs):
    rows = sequence_packing.pack_documents(docs, sequence_packing.default_tokenizer(), capacity=256).collect()
    used, whole = {}, Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
        whole[r.doc_id] += r.length
    assert max(used.values()) <= 256 and len(whole) == len(_texts())
    assert len(used) <= math.ceil(sum(whole.values()) / 256) + 1


def test_patterns_use_every_piece_once_and_waste_little():
    lengths = np.clip(np.random.default_rng(1).lognormal(3.5, 1, 20_000).astype(int) + 1, 1, 256)
    counts = np.bincount(lengths - 1, minlength=256)
    plan = pack_histogram(counts, 256)
    assert (sum(pattern * times for pattern, times in plan) == counts).all()
    assert all(pattern @ np.arange(1, 257) <= 256 for pattern, _ in plan)
    assert sum(times for _, times in plan) <= 1.002 * lengths.sum() / 256 + 1
    assert pack_histogram(np.zeros(256, int), 256) == []


def test_mix_meets_targets(docs):
    mixed = source_mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    sizes = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), r"\s+"))).alias("n")).collect()}
    assert source_mixing.capped_targets([10, 100, 100], [1, 1, 1]) == [30, 90, 90]
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) <= 6 and len(sizes) == 3
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mixing.mix_sources(docs).collect()))


def test_language_model_base_and_gain(docs):
    got = interpolated_lm.score_texts(docs, F.lit(True)).collect()
    tokens = [[*(t or "").lower().split(), None] for t in [*_texts(), _texts()[1]]]
    count = Counter(w for t in tokens for w in t)
    total = sum(count.values())
    base = {i: sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in t) for i, t in enumerate(tokens[:-1])}
    assert len(got) == len(tokens)
    for r in got:
        assert r.base_score == pytest.approx(base[r.doc_id]) and r.n_known == r.n_tokens and r.score <= 0
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_language_model_packs_pairs_and_agrees_over_many_blocks(spark, docs, monkeypatch):
    rows = sorted(interpolated_lm.score_texts(docs, F.col("doc_id") % 3 > 0).collect())
    monkeypatch.setattr(interpolated_lm, "BLOCK_TOKENS", 100)
    monkeypatch.setattr(interpolated_lm, "CELL_BYTES", 5000)
    for one, other in zip(rows, sorted(interpolated_lm.score_texts(docs, F.col("doc_id") % 3 > 0).collect()), strict=True):
        assert tuple(one) == pytest.approx(tuple(other))
    monkeypatch.undo()
    rng = random.Random(6)
    text = " ".join(f"w{rng.randrange(1000)}" for _ in range(50_000))
    blocks = interpolated_lm._blocks(spark.createDataFrame([(1, text, True)], "doc_id long, text string, train boolean"))
    shuffled = interpolated_lm._dealt(blocks, 4).agg(F.sum(F.length("keys") + F.length("n"))).first()[0]
    words = text.split()
    assert shuffled < 8 * len(set(zip(words, words[1:])))


def test_pipeline_sends_small_batches_to_python(spark, docs):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        for given, used in ((10_000, 1000), (0, 1000), (50, 50)):
            spark.conf.set(name, given)
            corpus_pipeline.remove_near_duplicates(spark, docs.limit(0), "")
            assert int(spark.conf.get(name)) == used
    finally:
        spark.conf.set(name, before)


def test_toxic_spans_and_classifiers(spark):
    rng = random.Random(2)
    # Made-up documents; "zorkish" stands for an abusive word.
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30))
    rows = [(i, f"é {plain()} Zorkish! {plain()}" if i % 4 == 0 else f"é {plain()}") for i in range(200)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 900").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    text = dict(rows)
    for r in toxic_spans.tag_toxicity(docs, toxic_spans.fit_toxicity(docs, labels)).collect():
        bad = r.doc_id < 900 and r.doc_id % 4 == 0
        assert (r.score >= 0.7) == bad
        assert [text[r.doc_id][s.start : s.end] for s in r.spans] == ["Zorkish"] * bad
    assert toxic_spans.drop_toxic(docs, labels).count() == 152
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect())


def test_toxic_words_that_clean_texts_use_once_in_a_while(spark):
    rng = random.Random(4)
    # Made-up documents in two languages; "zorkish" and "quandrel" stand for abusive words.
    plain = lambda letters, n: ["".join(rng.choices(letters, k=5)) for _ in range(n)]
    rows = []
    for i in range(600):
        letters, word = ("abcdefgh", "zorkish") if i % 3 else ("ijklmnop", "quandrel")
        times = 4 if i % 5 == 0 else int(i % 10 == 1)  # an eighth of the clean texts hold the word once
        words = plain(letters, 200) + [word] * times
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    field = toxic_spans.fit_toxicity(docs, docs.where("doc_id < 400").select("doc_id", "label"))
    got = {r.doc_id: r.score >= 0.7 for r in toxic_spans.tag_toxicity(docs, field).collect()}
    for language in (0, 1):
        held_out = [(got[i], bool(label)) for i, _, label in rows if i >= 400 and (i % 3 > 0) == language]
        assert all(found == label for found, label in held_out)


def test_languages(spark):
    rows = [(i, "the cat and the dog" if i % 2 else "der hund und die katze", "en" if i % 2 else "de") for i in range(60)]
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 !", "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_id.predict_languages(docs, language_id.fit_languages(docs.where("doc_id < 60"))).collect()}
    assert got == {**{i: lang for i, _, lang in rows}, 90: "und", 91: "und"}
    assert language_id.drop_unidentified(docs).count() == 60


def test_fingerprints(docs):
    got = fingerprints.fingerprint_documents(docs).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == docs.count() and by_id[0].fingerprint == by_id[24].fingerprint != by_id[1].fingerprint
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_short_texts_are_like_their_edited_form(spark):
    rng = random.Random(8)
    sizes = [4, 7, 12, 31, 33, 50, 63, 65, 84, 100, 150, 257, 300, 511, 513]
    rows = [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz é", k=n))) for i, n in enumerate(sizes * 3)]
    for r in fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.near_edited > max(0.3, r.near_next)


def test_longest_url_rule_wins(spark):
    urls = [None, "x", "http://EXAMPLE.net/en/a?b", "http://a.example.net/de/", "http://notexample.com/de/", "http://w.example.com/de/x", "http://net", "http://a.org/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = [r.rule for r in url_rules.judge_urls(pages, rules, rows_per_partition=2).orderBy("page_id").collect()]
    assert got == [None, None, "example.net/en/", "net/", None, "example.com/de/", None, "org/fr/"]


@pytest.mark.parametrize("job", [near_duplicates.link_documents, near_duplicates.drop_near_duplicates, source_mixing.mix_sources, fingerprints.fingerprint_documents, language_id.drop_unidentified, lambda docs: interpolated_lm.score_texts(docs, F.lit(True))])
def test_empty_tables(docs, job):
    assert job(docs.limit(0)).count() == 0


def test_url_rules_without_urls_and_many_rules(spark):
    pages = spark.createDataFrame([(1, "https://a.h29999.org/x"), (2, "https://other.org/x"), (3, None)], "page_id long, url string")
    rules = spark.range(30_000).selectExpr("concat('h', id, '.org') AS host", "'/' AS path", "'block' AS verdict")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {1: ("h29999.org/", "block"), 2: (None, "allow"), 3: (None, "allow")}
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []

"""Spelling variants, conversation repair and token files on rows made up for the tests, odd ones included."""

from collections import Counter, defaultdict
from hashlib import sha256
import os
import random
import re
import zlib

import numpy as np
from pyspark.sql.types import StructType
import pytest
from tokenizers import Tokenizer

from examlake.llm import record_files, token_output
from examlake.llm.conversation_repair import cheapest_edits, repair_report
from examlake.llm.sequence_packing import default_tokenizer as byte_tokenizer
from examlake.llm.spelling_variants import LONGEST_WALK, spelling_variants
from examlake.llm.word_encoder import WordEncoder
from examlake.session import fresh_location

CLASHING = ", node string, letter string, file string, offset string, kind string, n string"
CLASHES = ("x",) * 6


# ---- spelling variants


def _one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(texts: list[str | None], times: int = 5) -> dict[str, tuple]:
    lower = {n: n + 32 for n in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if _one_edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(7)
    letters = "abÉé"
    texts = [None, "", " 12 ", "short word"]
    # A chain of ever rarer spellings, ties in frequency, and words near each other at either end.
    texts += ["Letters "] * 150 + ["lettters "] * 30 + ["letttters "] * 6 + ["Xetters, yetters! "] * 30 + ["lettersé"] * 5
    texts += [" ".join("".join(rng.choices(letters, k=rng.randint(5, 7))) for _ in range(3000))]
    long = "".join(rng.choices("abc", k=LONGEST_WALK - 1))
    texts += [f"{long}x {long}xy {long}z {long}zz {'q' * 3000} {'q' * 2999}"] * 5 + [f"{long}xyz"] * 25
    docs = spark.createDataFrame([(None, t, *CLASHES) for t in texts], "word string, text string" + CLASHING)
    got = {r.word: tuple(r) for r in spelling_variants(docs).collect()}
    assert got == _variants(texts)
    assert got["letttters"][1:3] == ("lettters", "letters")


def test_no_words_give_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a b",)], "text string")
    assert spelling_variants(docs).collect() == []
    assert spelling_variants(docs.limit(0)).collect() == []


# ---- conversation repair (all turns are invented)


def _cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least (cost, audit) by keeping the best for every role after every turn."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best: dict) -> dict:
        for _ in range(3):
            for last, (cost, audit) in list(best.items()):
                speaker = follow[last][-1]
                best[speaker] = min(best.get(speaker, (10**9, "")), (cost + 5, audit + "I"))
        return best

    best = with_inserts({"": (0, "")})
    for role, fault in turns:
        after: dict = {}
        for last, (cost, audit) in best.items():
            options = [(last, cost + 2, "D")]
            if fault in ("", "truncated"):
                cost += 5 * (fault == "truncated")
                options += [(follow[last][-1], cost + 1, "R")] + [(role, cost, "K")] * (role != "" and role in follow[last])
            for to, total, edit in options:
                after[to] = min(after.get(to, (10**9, "")), (total, audit + edit))
        best = with_inserts(after)
    return min(best[last] for last in ("", "a") if last in best)


def test_edits_equal_exhaustive_search():
    rng = random.Random(3)
    for _ in range(3000):
        faults = rng.choices(["", "blank", "duplicate", "truncated"], [5, 1, 1, 1], k=rng.randrange(12))
        turns = [(rng.choice(["s", "u", "u", "a", "a", "x", ""]), f) for f in faults]
        assert cheapest_edits(turns) == _cheapest(turns), turns


def test_edits_of_a_very_long_conversation():
    rng = random.Random(4)
    turns = [(rng.choice("uuuaaas"), rng.choice(["", "", "", "truncated", "duplicate"])) for _ in range(5000)]
    assert cheapest_edits(turns) == _cheapest(turns)


def _digest(*turns: str) -> str:
    return sha256("\n".join(turns).encode()).hexdigest()


def test_repaired_conversations(spark):
    rows = [
        # In order but for its rows' order, with a gap of one turn.
        (1, 3, "assistant", "Yes."), (1, 0, "system", "Be brief."), (1, 1, "user", "Is it?\n"),
        # A repetition and a blank turn must go, so one of two questions in a row goes too: the first.
        (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 2, "assistant", " \t"), (2, 3, "user", "Well!"), (2, 4, "assistant", "So."),
        # Nulls in every column; turns without a number come first.
        (3, None, None, None), (3, None, "user", "Ah."), (3, 5, "assistant", "cut of"), (3, 6, "assistant", "Done."),
        (None, 0, "user", "One."), (None, 1, "tool", "Two."),
        (4, None, "", ""),
    ]
    turns = spark.createDataFrame([(*r, *CLASHES) for r in rows], "conv_id long, turn long, role string, text string" + CLASHING)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}
    assert got == {
        1: (1, 0, 0, 0, 0, 0, "KKK", _digest("system:Be brief.", "user:Is it?\n", "assistant:Yes.")),
        2: (0, 1, 1, 0, 1, 6, "DDDKK", _digest("user:Well!", "assistant:So.")),
        3: (0, 1, 0, 1, 2, 4, "DKDK", _digest("user:Ah.", "assistant:Done.")),
        None: (0, 0, 0, 0, 1, 1, "KR", _digest("user:One.", "assistant:Two.")),
        4: (0, 1, 0, 0, 0, 2, "D", _digest()),
    }
    assert repair_report(turns.limit(0)).collect() == []


# ---- token ids and record files


@pytest.mark.parametrize("tokenizer", [byte_tokenizer, token_output.default_tokenizer])
def test_remembered_words_have_the_ids_of_plain_tokenising(tokenizer):
    plain, encoder = Tokenizer.from_file(tokenizer()), WordEncoder(tokenizer(), remembered=50)
    rng = random.Random(2)
    pieces = [*"abÀÿß1.,'!\n\t \x1c\x85 ​　", "  ", "é", "é", "İ", "it's", "<|endoftext|>", "\U0001f600", "word " * 3, "x" * 60]
    for text in [None, "", *("".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(3000))]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids, text


def test_checksums():
    assert record_files.crc32c(b"123456789") == 0xE3069283  # the check value of CRC-32C
    assert record_files.crc32c(bytes(32)) == 0x8A9136AA  # 32 zero bytes, from RFC 3720
    content = random.Random(1).randbytes(3000)
    framed = record_files.frame(content)
    assert record_files.unframe(framed) == content and record_files.unframe(record_files.frame(b"")) == b""
    for at in (0, 9, 500, len(framed) - 1):
        with pytest.raises(ValueError):
            record_files.unframe(framed[:at] + bytes([framed[at] ^ 1]) + framed[at + 1 :])


def test_token_files_round_trip(spark):
    texts = {5: "Two words", 3: None, 4: "", 9: "one <|endoftext|> " * 3, 7: "long text, " * 30_000, None: "no id"}
    rows = [*texts.items(), (5, "Two words")]
    docs = spark.createDataFrame([(*r, *CLASHES) for r in rows], "doc_id long, text string" + CLASHING)
    folder = fresh_location(spark, "token-files")
    token_output.write_token_files(docs, folder, token_output.default_tokenizer())
    index = token_output.token_index(spark, folder)
    tokens = token_output.read_token_files(index, folder)
    plain, at, want = Tokenizer.from_file(token_output.default_tokenizer()), 0, []
    for doc_id in (None, 3, 4, 5, 5, 7, 9):
        ids = [*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, at, ids))
        at += len(ids)
    assert sorted(((r.doc_id, r.start, r.ids) for r in tokens.collect()), key=lambda r: r[1]) == want
    digests = {r.start: (r.n_tokens, r.ids_crc32) for r in token_output.token_checksums(index, folder).collect()}
    assert digests == {start: (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for _, start, ids in want}
    # The index may be read in any order, here the longest records first.
    shuffled = token_output.read_token_files(index.orderBy("size", ascending=False).coalesce(1), folder).collect()
    assert Counter(tuple(r.ids) for r in shuffled) == Counter(tuple(ids) for *_, ids in want)


def test_files_are_closed_when_full_and_empty_tables_give_none(spark):
    docs = spark.range(200).selectExpr("id AS doc_id", "repeat('word ', 20) AS text")
    folder = fresh_location(spark, "token-files")
    rows = docs.coalesce(1)

    def serialise(batches):
        for batch in batches:
            for doc_id in batch.column("doc_id").to_pylist():
                yield b"x" * 84, (doc_id,)

    record_files.write_record_files(rows, folder, serialise, StructType([docs.schema["doc_id"]]), file_bytes=1000)
    index = record_files.read_index(spark, folder)
    sizes = defaultdict(int)
    for r in index.collect():
        sizes[r.file] += r["size"]
    assert len(sizes) == 20 and set(sizes.values()) == {1000}
    assert {bytes(r.record) for r in record_files.read_record_files(index, folder).collect()} == {b"x" * 84}
    assert len(os.listdir(f"{folder.removeprefix('file:')}/records")) == 20

    empty = fresh_location(spark, "token-files")
    token_output.write_token_files(docs.limit(0), empty, token_output.default_tokenizer())
    assert token_output.read_token_files(token_output.token_index(spark, empty), empty).collect() == []

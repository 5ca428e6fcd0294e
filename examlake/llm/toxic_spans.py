"""Toxic spans by a linear-chain conditional random field.

Document labels become token labels first: a word is toxic where it makes up far more
of toxic documents than of others, which may use it once in a while. The field has two tags, a weight for each
hashed word and for its neighbours on either side, and tag transitions; it is
trained by gradient steps on a bounded sample. Forward-backward marginals mark the
toxic words of a text. Its score is the probability that a text of its length with these
words is toxic: each speaks for it as strongly as the word tells toxic texts apart.

Words are runs of letters, digits and non-ASCII bytes, with A-Z lower-cased. They
count by their first four and five characters, so that inflected forms are one word.

Defined results: a text without words scores 0 and has no spans. Without toxic
documents to learn from, every score is 0. Repeated rows are each scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.byte_spans import Texts, mix, row_of, slices
from examlake.llm.row_filter import keep_rows
from examlake.llm.samples import bounded_sample_per_label, fold

BITS = 20
STEM = 4
SAMPLE_ROWS = 1500
REJECT = 0.7
_LOW = (1 << 32) - 1
_SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _slots(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hashed stems of every word (the longer one in the upper half), and the index of each row's first word."""
    start, end, first = texts.words(_SEPARATOR)
    chars = np.append(texts.characters()[0], len(texts.data))
    short, long = (np.minimum(end, chars[np.minimum(np.searchsorted(chars, start) + n, len(chars) - 1)]) for n in (STEM, STEM + 1))
    short, long = ((mix(texts.hashes(start, stop)) >> np.uint64(64 - BITS)).astype(np.int64) for stop in (short, long))
    return start, end, long << 32 | short, first


def _walk(steps: np.ndarray) -> np.ndarray:
    """Row vectors (1, 1) S_0 ... S_t for all t, each scaled to sum 1, for 2x2 matrices S.

    The chain is cut into about sqrt(n) pieces whose products advance together.
    """
    n = len(steps)
    size = int(np.ceil(np.sqrt(n)))
    pieces = -(-n // size)
    s = np.concatenate([steps, np.broadcast_to(np.eye(2), (pieces * size - n, 2, 2))]).reshape(pieces, size, 2, 2)
    products = np.empty_like(s)
    now = np.broadcast_to(np.eye(2), (pieces, 2, 2))
    for k in range(size):
        now = now[:, :, :1] * s[:, k, None, 0] + now[:, :, 1:] * s[:, k, None, 1]
        now = now / now.max(axis=(1, 2), keepdims=True)
        products[:, k] = now
    carry, enter = np.full(2, 0.5), np.empty((pieces, 2))
    for p in range(pieces):
        enter[p] = carry
        carry = carry @ products[p, -1]
        carry = carry / carry.sum()
    out = np.einsum("pi,pkij->pkj", enter, products).reshape(-1, 2)[:n]
    return out / out.sum(axis=1, keepdims=True)


@dataclass
class Field:
    """Weights of tag 1 for the stems before, here and after and the longer stem here; transition and start scores.

    ``place`` says where a slot's weights and evidence are. Slots that no training text
    holds share place 0, so that a model is as large as what it learned from.

    For whole texts: the log odds that a marked stem adds, those that any word takes away, and those of a text unread.
    """

    place: np.ndarray
    words: np.ndarray
    transitions: np.ndarray
    start: np.ndarray
    evidence: np.ndarray
    per_word: float
    prior: float

    def around(self, slot: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Places of the neighbours and the word itself; the last slot stands for a text's edge."""
        edge = 1 << BITS
        begins = np.zeros(len(slot) + 1, bool)
        begins[first] = True
        before = np.where(begins[:-1], edge, np.roll(slot, 1))
        after = np.where(begins[1:] | (np.arange(len(slot)) == len(slot) - 1), edge, np.roll(slot, -1))
        return np.stack([self.place[s] for s in (before & _LOW, slot & _LOW, after & _LOW, slot >> 32)])

    def scores(self, p: np.ndarray, slot: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic, from the marginals of its words; 0 without words."""
        found = np.concatenate([[0], np.cumsum(np.where(p >= 0.5, p * self.evidence[self.place[slot & _LOW]], 0))])
        count = np.diff(first)
        odds = self.prior + np.diff(found[first]) - self.per_word * count
        return np.where(count > 0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 0)

    def marginals(self, slot: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of tag 1 per word, and of each pair of tags with the word before (zero at a text's start)."""
        if not len(slot):
            return np.zeros(0), np.zeros((0, 2, 2))
        near = self.around(slot, first)
        score = sum(self.words[k][near[k]] for k in range(4))
        emit = np.stack([np.ones(len(slot)), np.exp(np.clip(score, -30, 30))], axis=1)
        emit /= emit.max(axis=1, keepdims=True)
        steps = np.exp(self.transitions)[None] * emit[:, None, :]
        begins = first[:-1][np.diff(first) > 0]
        steps[begins] = (np.exp(self.start) * emit[begins])[:, None, :]  # equal rows: nothing passes between texts
        ahead = _walk(steps)
        behind = np.full((len(slot), 2), 0.5)
        behind[:-1] = _walk(steps[:0:-1].transpose(0, 2, 1))[::-1] if len(slot) > 1 else behind[:-1]
        both = ahead * behind
        pairs = np.zeros((len(slot), 2, 2))
        pairs[1:] = ahead[:-1, :, None] * steps[1:] * behind[1:, None, :]
        pairs[1:] /= pairs[1:].sum(axis=(1, 2), keepdims=True)
        pairs[begins] = 0
        return both[:, 1] / both.sum(axis=1), pairs


def _origin(words: np.ndarray) -> int:
    """The smallest hashed pair of neighbouring words, which near copies mostly share."""
    return int(mix((words[:-1].astype(np.uint64) << np.uint64(BITS)) + words[1:].astype(np.uint64)).min()) if len(words) > 1 else int(words.sum())


def _beyond_chance(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Bound on how many stems would be in so many toxic texts by chance (Chernoff's, for as many stems as there are)."""
    total = np.maximum(toxic + clean, 1)
    part = toxic / total
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(toxic > 0, part * np.log(part / share), 0) + np.where(clean > 0, (1 - part) * np.log((1 - part) / (1 - share)), 0)
    return np.where(part > share, np.count_nonzero(toxic + clean) * np.exp(-total * gain), np.inf)


def toxic_words(docs: list[np.ndarray], labels: np.ndarray, least: float = 0.03, ratio: float = 10) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Masks over slots: toxic stems, and longer stems that other texts use as well; and each stem's share of the words of other and of toxic texts.

    At least ``least`` of the toxic texts hold a toxic stem, and it makes up ``ratio``
    times as much of their words as of the others'. Texts of one origin count once, so
    that copies do not make a word common.
    """
    sides = [list({_origin(d): d for d, x in zip(docs, labels) if x == label and len(d)}.values()) for label in (0, 1)]
    held, repeated, short, long = np.zeros((4, 2, 1 << BITS))
    for label, texts in enumerate(sides):
        for d in texts:
            stem, count = np.unique(d & _LOW, return_counts=True)
            held[label, stem] += 1
            repeated[label, stem[count > 1]] += 1
            short[label, stem] += count / len(d) / len(texts)
            stem, count = np.unique(d >> 32, return_counts=True)
            long[label, stem] += count / len(d) / len(texts)
    n0, n1 = (max(1, len(texts)) for texts in sides)
    chance = np.minimum(*(_beyond_chance(x[1], x[0], n1 / (n0 + n1)) for x in (held, repeated)))
    return (chance <= 0.005) & (held[1] >= least * n1) & (short[1] >= ratio * short[0]), ratio * long[0] > long[1], short


def fit_field(docs: list[np.ndarray], labels: np.ndarray, epochs: int = 6, batch: int = 40, rate: float = 0.5, seed: int = 3, share: float | None = None) -> Field | None:
    """Train on texts given as word slots; None if no word tells toxic texts apart. ``share`` of all texts are toxic, by default as many as here."""
    bad, common, shares = toxic_words(docs, labels)
    if not bad.any():
        return None
    once = 0.5 / max(1, sum(len(d) for d, x in zip(docs, labels) if x == 0))  # a stem not seen in other texts may still be there
    evidence = np.maximum(0, np.log((shares[1] + once) / (shares[0] + once)))
    share = np.clip(labels.mean() if share is None else share, 1e-6, 1 - 1e-6)
    held = np.zeros((1 << BITS) + 1, bool)
    held[-1] = True
    for d in docs:
        held[d & _LOW] = held[d >> 32] = True
    place = np.where(held, np.cumsum(held), 0).astype(np.int32)
    weights = np.zeros((4, np.count_nonzero(held) + 1))
    evidence = np.concatenate([[0], np.append(evidence, 0)[held]]).astype(np.float32)
    field = Field(place, weights, np.zeros((2, 2)), np.zeros(2), evidence, float(shares[1, bad].sum() - shares[0, bad].sum()), float(np.log(share / (1 - share))))
    field.words[1] = -2.0  # an unknown word is rarely toxic
    square = np.full(field.words.shape, 1e-2)
    rng = np.random.default_rng(seed)
    docs = [d for d in docs if len(d)]
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(docs)), -(-len(docs) // batch)):
            slot, first = np.concatenate([docs[i] for i in part]), np.cumsum([0, *(len(docs[i]) for i in part)])
            tag = (bad[slot & _LOW] & ~common[slot >> 32]).astype(int)
            p, pairs = field.marginals(slot, first)
            inner = np.setdiff1d(np.arange(len(slot)), first)
            seen = np.bincount(2 * tag[inner - 1] + tag[inner], minlength=4).reshape(2, 2)
            field.transitions += rate * (seen - pairs.sum(axis=0)) / len(slot)
            begin = np.array([1 - tag[first[:-1]], tag[first[:-1]]]) - np.array([1 - p[first[:-1]], p[first[:-1]]])
            field.start += rate * begin.mean(axis=1)
            near = field.around(slot, first)
            for k in range(4):
                where, which = np.unique(near[k], return_inverse=True)
                step = np.bincount(which, tag - p)
                square[k, where] += step**2
                field.words[k, where] += rate * step / np.sqrt(square[k, where])
    return replace(field, words=field.words.astype(np.float32))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Field | None:
    """Learn from at most ``sample_rows`` whole texts of each label (doc_id, label 0 or 1)."""
    sample = bounded_sample_per_label(labels, sample_rows)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            _, _, slot, first = _slots(Texts(part.column("text"), lower=True))
            found = [slot[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.record_batch([part.column("label").cast(pa.int64()), pa.array(found, pa.binary())], ["label", "words"])

    got = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text").mapInArrow(words, "label long, words binary")
    rows = sorted(zip(*got.toArrow().to_pydict().values()))
    share = labels.where(F.col("label").isin(0, 1)).agg(F.avg("label")).first()[0]
    return fit_field([np.frombuffer(w, np.int64) for _, w in rows], np.array([x for x, _ in rows]), share=share)


def _judge(field: Field | None, column: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
    """Score of every text, and its toxic spans as character offsets."""
    texts = Texts(column, lower=True)
    spans = [[] for _ in range(len(texts))]
    start, end, slot, first = _slots(texts)
    if field is None or not len(slot):
        return np.zeros(len(texts)), spans
    p, _ = field.marginals(slot, first)
    toxic = np.flatnonzero(p >= 0.5)
    if len(toxic):
        row, chars = row_of(first)[toxic], np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        for r, a, b in zip(row, chars[start[toxic]] - chars[texts.bounds[row]], chars[end[toxic]] - chars[texts.bounds[row]]):
            spans[r].append({"start": int(a), "end": int(b)})
    return field.scores(p, slot, first), spans


def tag_toxicity(docs: DataFrame, field: Field | None) -> DataFrame:
    """doc_id, score and spans (character offsets of toxic words) for every document."""

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for part in slices(batches):
            score, spans = _judge(field, part.column("text"))
            yield pa.record_batch([part.column("doc_id"), pa.array(score), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(tag, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, spans array<struct<start: int, end: int>>")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep documents that score below 0.7, with their own columns."""
    field = fit_toxicity(docs, labels)
    return keep_rows(docs, lambda part: _judge(field, part.column("text"))[0] < REJECT)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    held_out = fold(F.col("doc_id"), 3) == 1
    found = tag_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted"), "spans")

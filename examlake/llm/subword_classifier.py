"""A text classifier of averaged hashed subword vectors with a softmax output.

Features of a text are its character n-grams and, on request, its words and pairs
of neighbouring words, each hashed into one of ``2**bits`` slots. A slot has a
learned vector; the text's vector is the mean over its features, and a softmax
layer turns it into class probabilities. Both are learned together by stochastic
gradient descent, one text at a time.

As mean and output layer are linear, a trained model is one table of class scores
per slot: scoring a text looks up its features and averages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.byte_spans import Texts, mix, row_of, slices


@dataclass(frozen=True)
class Features:
    """Which features a text has: n-gram lengths in characters, and whether words and word pairs count."""

    bits: int = 16
    lengths: tuple[int, ...] = (1, 2, 3)
    words: bool = False

    def slots(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Arrays (row, slot), one feature each. Two equal neighbouring words always share one slot."""
        start, first = texts.characters()
        row, end = row_of(first), np.append(start, len(texts.data))
        shift = np.uint64(64 - self.bits)
        for n in self.lengths:
            if len(start) >= n:
                whole = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :])
                key = texts.hashes(start[whole], end[whole + n])
                yield row[whole], (mix(key + np.uint64(n)) >> shift).astype(np.int32)
        if self.words:
            start, end, first = texts.words()
            row, key = row_of(first), texts.hashes(start, end)
            yield row, (mix(key + np.uint64(99)) >> shift).astype(np.int32)
            pair = np.flatnonzero(row[:-1] == row[1:])
            yield row[pair], (mix(key[pair] - key[pair + 1] + np.uint64(101)) >> shift).astype(np.int32)


@dataclass(frozen=True)
class Model:
    """Class scores per slot, a bias per class, and the temperature that makes probabilities honest."""

    classes: tuple
    table: np.ndarray
    bias: np.ndarray
    features: Features
    temperature: float = 1.0

    def logits(self, texts: Texts) -> np.ndarray:
        sums, count = np.zeros((len(self.classes), len(texts))), np.zeros(len(texts))
        for row, slot in self.features.slots(texts):  # rows come in order, so a row's features are one run
            first = np.searchsorted(row, np.arange(len(texts) + 1))
            full = np.flatnonzero(np.diff(first))
            count += np.diff(first)
            for k in range(len(self.classes)) if len(full) else ():
                sums[k, full] += np.add.reduceat(self.table[k][slot], first[full])
        return sums.T / np.maximum(count, 1)[:, None] + self.bias

    def probabilities(self, texts: Texts) -> np.ndarray:
        return _softmax(self.logits(texts) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def sparse_rows(texts: Texts, features: Features) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: its distinct slots and their shares of its features."""
    parts = list(features.slots(texts))
    row, slot = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in (0, 1))
    key, count = np.unique(row.astype(np.int64) << features.bits | slot, return_counts=True)
    cut = np.searchsorted(key, np.arange(len(texts) + 1, dtype=np.int64) << features.bits)
    for a, b in zip(cut, cut[1:]):
        yield (key[a:b] & ((1 << features.bits) - 1)).astype(np.int32), (count[a:b] / max(1, count[a:b].sum())).astype(np.float32)


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: list, features: Features, dim: int = 8, epochs: int = 12, rate: float = 0.5, seed: int = 1
) -> Model:
    """Learn slot vectors and the softmax layer from (slots, shares) rows and their labels.

    A step changes a text's own scores by about ``rate`` times their error,
    however long the text. Every fifth text is kept out of the steps; on these
    the temperature is chosen. With one class or no rows, the model always
    answers that class (``None`` without rows).
    """
    classes = tuple(sorted(set(labels))) or (None,)
    rng, k = np.random.default_rng(seed), len(classes)
    vectors = rng.normal(0, 0.1, (1 << features.bits, dim)).astype(np.float32)
    out, bias = rng.normal(0, 1, (dim, k)).astype(np.float32) / np.sqrt(dim), np.zeros(k, np.float32)
    truth = np.array([classes.index(x) for x in labels], int)
    order = rng.permutation(len(rows))
    kept_out, used = (order[::5], np.setdiff1d(order, order[::5])) if len(rows) >= 50 else (order, order)
    if k > 1:
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for i in rng.permutation(used):
                slot, share = rows[i]
                v = vectors[slot]
                mean = share @ v
                error = _softmax(mean @ out + bias)
                error[truth[i]] -= 1
                back = out @ error
                vectors[slot] = v - np.outer(share * (step / max(1e-9, float(share @ share))), back)
                out -= 0.1 * step * np.outer(mean, error)
                bias -= 0.1 * step * error
    table = np.ascontiguousarray((vectors @ out).T).astype(np.float64)
    model = Model(classes, table, bias, features)
    if k == 1 or not len(kept_out):
        return model
    logits = np.stack([table[:, rows[i][0]] @ rows[i][1] + bias for i in kept_out])
    loss = {t: -np.log(_softmax(logits / t)[np.arange(len(logits)), truth[kept_out]] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    return Model(classes, table, bias, features, min(loss, key=loss.get))


def fit_on_sample(docs: DataFrame, labelled: DataFrame, features: Features, **options) -> Model:
    """Fit on the whole texts of a bounded sample.

    ``docs`` has doc_id and text; ``labelled`` (doc_id, label) is the sample, small
    enough for the driver by its caller's documented bound. Only feature shares
    travel to the driver, never texts.
    """

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = list(sparse_rows(Texts(part.column("text")), features))
            yield pa.record_batch(
                [part.column("doc_id"), part.column("label"), pa.array([s.tobytes() for s, _ in rows], pa.binary()), pa.array([v.tobytes() for _, v in rows], pa.binary())],
                ["doc_id", "label", "slots", "shares"],
            )

    kind = dict(labelled.dtypes)["label"]
    sample = docs.select("doc_id", "text").join(F.broadcast(labelled.select("doc_id", "label")), "doc_id")
    got = sample.select("doc_id", "label", "text").mapInArrow(shares, f"doc_id {dict(docs.dtypes)['doc_id']}, label {kind}, slots binary, shares binary").toArrow().sort_by("doc_id")
    rows = [(np.frombuffer(s, np.int32), np.frombuffer(v, np.float32)) for s, v in zip(got["slots"].to_pylist(), got["shares"].to_pylist())]
    return fit(rows, got["label"].to_pylist(), features, **options)

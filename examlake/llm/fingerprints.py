"""Similarity digests of improbable byte windows, kept in chained Bloom filters.

Every window of 64 bytes gets a rank from its byte entropy: very regular windows
(runs, tables) say little and rank last; among the rest, the less usual an entropy
is for text, the better the rank. A window that is the best among 64 neighbours for
at least 16 neighbourhoods is a feature. An edit would leave few such windows of a short
text whole, so under 512 bytes every window of 8 bytes is a feature as well, and under
32 bytes every window of 3. Features enter a chain of 2,048-bit Bloom
filters, 160 to a filter, five bits each.

Two digests are compared filter by filter: the overlap of set bits beyond what
chance gives, divided by the most that is possible. Each filter of the shorter chain
takes its best match, and the likeness is their mean weighted by features.

Defined results: a null text counts as empty. Equal texts have equal digests and
likeness 1. An empty text has an empty digest, like only to another empty one. A text
shorter than three bytes is one feature.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlake.llm.byte_spans import Texts, mix, slices
from examlake.llm.key_ranges import even_cuts, range_number

WINDOW = 64
#: Shorter windows, and the size under which a text has them. Ranges overlap, so that an edit which moves a text across a bound leaves common features.
SHORT_WINDOWS = ((8, 512), (3, 32))
POPULAR = 16
BITS = 2048
HASHES = 5
PER_FILTER = 160
#: n * log2(n) in thousandths, for the entropy of a window from its byte counts.
_GAIN = np.diff(np.round([0, *(1000 * n * np.log2(n) for n in range(1, WINDOW + 1))])).astype(np.int32)
_SUM = np.concatenate([[0], np.cumsum(_GAIN)])
#: The same sum for a usual window of prose, about 4.1 bits of entropy; windows under one bit are never chosen.
_USUAL = int(1000 * WINDOW * (6 - 4.1))
_REGULAR = int(1000 * WINDOW * (6 - 1))
DOCS_PER_PARTITION = 2000


def _entropy_sums(data: np.ndarray) -> np.ndarray:
    """Sum of n * log2(n) over the byte counts n of every window (64 bits minus this / 64 is the entropy)."""
    n = len(data)
    ahead, behind = np.ones(n, np.uint8), np.zeros(n, np.uint8)
    for d in range(1, WINDOW):
        same = (data[d:] == data[:-d]).view(np.uint8)
        ahead[:-d] += same
        behind[d:] += same
    change = _GAIN[behind[WINDOW:]] - _GAIN[ahead[: n - WINDOW] - 1]
    first = int(_SUM[np.bincount(data[:WINDOW])].sum())
    return first + np.concatenate([[0], np.cumsum(change)])


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every feature, long windows first and then in order of place, each once per text."""
    start, end = texts.bounds[:-1], texts.bounds[1:]
    tiny = np.flatnonzero((end - start < SHORT_WINDOWS[-1][0]) & (end > start))
    row, at, to = tiny, start[tiny], end[tiny]
    for window, below in SHORT_WINDOWS:
        short = np.flatnonzero((end - start >= window) & (end - start < below))
        runs = end[short] - start[short] - window + 1
        owner = np.repeat(short, runs)
        place = start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
        row, at, to = np.concatenate([row, owner]), np.concatenate([at, place]), np.concatenate([to, place + window])
    if (end - start >= WINDOW).any():
        sums = _entropy_sums(texts.data)
        n = len(sums)
        never = np.int64(1) << 62
        rank = np.int64(1 << 20) - np.abs(sums - _USUAL)
        key = (rank << 32) | np.arange(n)
        key[sums > _REGULAR] |= np.int64(1) << 60
        inside = np.zeros(len(texts.data) + 1, np.int32)
        long = np.flatnonzero(end - start >= WINDOW)
        np.add.at(inside, start[long], 1)
        np.add.at(inside, end[long] - WINDOW + 1, -1)
        inside = np.cumsum(inside)[:n] > 0
        best = np.concatenate([np.where(inside, key, never), np.full(WINDOW, never)])
        for d in (1, 2, 4, 8, 16, 32):
            best = np.minimum(best[: len(best) - d], best[d:])
        best = best[:n][inside] & 0xFFFFFFFF
        cut = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]]))
        run = np.diff(np.append(cut, len(best)))
        place = best[cut]
        owner = np.searchsorted(end, place, side="right")
        chosen = run >= POPULAR
        lacking = np.setdiff1d(long, owner[chosen])  # so short or regular that no window is popular
        chosen |= np.isin(owner, lacking) & np.concatenate([[True], owner[1:] != owner[:-1]])
        row, at = np.concatenate([row, owner[chosen]]), np.concatenate([at, place[chosen]])
        to = np.concatenate([to, place[chosen] + WINDOW])
    digest = texts.hashes(at, to)
    order = np.lexsort((at, digest, row))
    row, at, to, digest = row[order], at[order], to[order], digest[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (digest[1:] != digest[:-1])
    row, at, to, digest = row[fresh], at[fresh], to[fresh], digest[fresh]
    order = np.lexsort((at, at - to, row))
    return row[order], digest[order]


def digests(texts: Texts) -> list[np.ndarray]:
    """Per text its chain of filters, one row of bytes each, the last column pair holding the feature count."""
    row, feature = _features(texts)
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    filters = -(-np.diff(first) // PER_FILTER)
    base = np.concatenate([[0], np.cumsum(filters)])
    which = base[row] + (np.arange(len(row)) - first[row]) // PER_FILTER
    bits = np.zeros((base[-1], BITS), bool)
    feature = mix(feature + np.uint64(5))
    for k in range(HASHES):
        bits[which, ((feature >> np.uint64(11 * k)) & np.uint64(BITS - 1)).astype(np.int64)] = True
    count = np.bincount(which, minlength=base[-1]).astype("<u2").view(np.uint8).reshape(-1, 2)
    packed = np.hstack([np.packbits(bits, axis=1), count])
    return [packed[a:b] for a, b in zip(base, base[1:])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1 for two chains of filters; 1 for equal ones."""
    if a.shape == b.shape and (a == b).all():
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    size = lambda x: int(x[:, -2:].copy().view("<u2").astype(np.int64).sum())
    if (len(a), size(a)) > (len(b), size(b)):
        a, b = b, a
    x, y = (np.unpackbits(f[:, :-2], axis=1).astype(np.float32) for f in (a, b))
    common, nx, ny = x @ y.T, x.sum(1)[:, None], y.sum(1)[None, :]
    chance = nx * ny / BITS
    score = np.clip((common - chance) / np.maximum(np.minimum(nx, ny) - chance, 1e-9), 0, 1).max(axis=1)
    weight = a[:, -2:].copy().view("<u2").astype(np.float64).ravel()
    return float(np.clip((score * weight).sum() / weight.sum(), 0, 1))


def _text_of(chain: np.ndarray) -> str:
    return base64.b64encode(chain.tobytes()).decode()


def with_next(docs: DataFrame, docs_per_partition: int = DOCS_PER_PARTITION) -> DataFrame:
    """doc_id, text, part and ``borrowed``: sorted so that each document is followed by the next one by id.

    A partition ends with a borrowed copy of the next partition's first document
    (the very first one after the last), so neighbours meet without a global sort in one task.
    """
    cuts = even_cuts(docs, "doc_id", docs_per_partition)
    rows = docs.select("doc_id", "text", range_number(cuts)("doc_id").alias("part"))
    # One row per partition, so small enough to broadcast.
    firsts = sorted((r.part, r.doc_id) for r in docs.select("doc_id", range_number(cuts)("doc_id").alias("part")).groupBy("part").agg(F.min("doc_id").alias("doc_id")).collect())
    lend = [(doc_id, firsts[i - 1][0]) for i, (_, doc_id) in enumerate(firsts)]
    kind = T.StructType([T.StructField("lent_id", docs.schema["doc_id"].dataType), T.StructField("to", T.IntegerType())])
    lent = rows.join(F.broadcast(docs.sparkSession.createDataFrame(lend, kind)), F.col("doc_id").eqNullSafe(F.col("lent_id")), "left")
    own = F.struct(F.col("part"), F.lit(False).alias("borrowed"))
    copy = F.struct(F.col("to").alias("part"), F.lit(True).alias("borrowed"))
    place = F.explode(F.when(F.col("to").isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("place")
    dealt = lent.select("doc_id", "text", place).select("doc_id", "text", "place.*")
    return dealt.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("part", "borrowed", "doc_id")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Digests of every document (doc_id, text) and of its edited text, with their likeness.

    The edited text has its last quarter replaced by as many first characters of the
    next document. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for part in slices(batches):
            part = part if held is None else pa.concat_batches([held, part])
            held = part.slice(len(part) - 1)  # its next document is still to come
            if len(part) > 1:
                yield _compare(part)

    out = T.StructType([docs.schema["doc_id"]]).add("n_chars", "long").add("edited_sha256", "string").add("fingerprint", "string")
    out = out.add("edited_fingerprint", "string").add("near_edited", "double").add("near_next", "double")
    return with_next(docs).mapInArrow(digest, out)


def _compare(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Results for all rows but the last, each against the row after it; borrowed ones are left out."""
    texts = [t or "" for t in rows.column("text").to_pylist()]
    chains = digests(Texts(rows.column("text")))
    own = [i for i, borrowed in enumerate(rows.column("borrowed").to_pylist()[:-1]) if not borrowed]
    edited = [texts[i][: len(texts[i]) - len(texts[i]) // 4] + texts[i + 1][: len(texts[i]) // 4] for i in own]
    changed = digests(Texts(pa.array(edited, pa.string())))
    return pa.record_batch(
        [
            rows.column("doc_id").take(pa.array(own, pa.int64())),
            pa.array([len(texts[i]) for i in own], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array([_text_of(chains[i]) for i in own], pa.string()),
            pa.array([_text_of(c) for c in changed], pa.string()),
            pa.array([likeness(chains[i], c) for i, c in zip(own, changed)], pa.float64()),
            pa.array([likeness(chains[i], chains[i + 1]) for i in own], pa.float64()),
        ],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_documents(spark.read.parquet(f"{folder}/documents.parquet"))

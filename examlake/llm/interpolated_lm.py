"""A word bigram model by deleted interpolation, counted and applied on packed blocks of texts.

The probability of a word mixes its share after the word before, its share among all
words and a constant. How much each counts depends on how often the word before was
seen: contexts fall into buckets by the power of two of their frequency, and each
bucket's weights are learned by expectation-maximisation. Every occurrence is held
out in turn for that, so counts are taken without it.

Counts cover every training document and grow with the corpus; only a histogram of
rounded probabilities reaches the driver. Words and pairs are 56-bit hashes.

Texts are dealt into blocks. A block sends each of its distinct words and pairs once, as
one packed array per cell, to the cell that counts them, and gets an array of counts back.
So a pair takes about 5 bytes of a shuffle, and a frequent one fills no task.

Defined results: a null text counts as empty, and an empty text has the end token
only. Repeated rows are each counted and scored. Without training documents every
token has probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.byte_spans import Texts, mix, slices
from examlake.llm.samples import fold
from examlake.session import ensure_checkpoint_dir

END = 0  # also stands before the first word
BUCKETS = 24
NEVER = -9999  # in place of the logarithm of 0
BLOCK_TOKENS = 1 << 19
CELL_BYTES = 1 << 23


def _pack(numbers: np.ndarray) -> bytes:
    """Integers with all their lowest bytes first, then the next ones, as small numbers then take little room."""
    return zlib.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1).T).view("<i8")[:, 0]


def _pack_sorted(numbers: np.ndarray) -> bytes:
    return _pack(np.diff(numbers, prepend=0))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed))


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, train, text) in blocks of about ``BLOCK_TOKENS``.

    ``sizes`` has every document's number of tokens, ``words`` the block's distinct words
    and ``tokens`` the place of each token there. A block's name has a checksum: if a lost
    block is made again from rows in another order, its counts are missed, not mistaken.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, count = 0, [], 0

        def block() -> pa.RecordBatch:
            ids, train, sizes, word = zip(*held)
            train, sizes = np.concatenate(train), np.concatenate(sizes)
            words, tokens = np.unique(np.concatenate(word), return_inverse=True)
            ids = pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), pa.concat_arrays(ids))
            packed = _pack(train), _pack(sizes), _pack_sorted(words), _pack(tokens)
            name = f"{TaskContext.get().partitionId()}-{number}-{zlib.crc32(b''.join(packed))}"
            return pa.record_batch([pa.array([name]), ids, *(pa.array([x]) for x in packed)], ["block", "ids", "train", "sizes", "words", "tokens"])

        for part in slices(batches):
            texts = Texts(part.column("text"), lower=True)
            start, end, first = texts.words()
            # One end after each text's words.
            word = np.insert((texts.hashes(start, end) >> np.uint64(8)).astype(np.int64), first[1:], END)
            held.append((part.column("doc_id"), part.column("train").to_numpy(zero_copy_only=False).astype(bool), np.diff(first) + 1, word))
            count += len(word)
            if count >= BLOCK_TOKENS:
                yield block()
                number, held, count = number + 1, [], 0
        if held:
            yield block()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "train", "text").mapInArrow(blocks, f"block string, ids array<{kind}>, train binary, sizes binary, words binary, tokens binary")


def _keys(words: bytes, tokens: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a block in order, and the places there of every token's word and then of its pair with the token before.

    Keys of words are odd, those of pairs even.
    """
    words, tokens = _unpack_sorted(words).astype(np.uint64), _unpack(tokens)
    word = words[tokens]
    pair = mix(mix(np.roll(word, 1) + np.uint64(1)) + word)  # a block ends with an end, which stands before its first word too
    key = np.concatenate([mix(words) | np.uint64(256), pair & ~np.uint64(256)]) >> np.uint64(8)
    key, place = np.unique(key.astype(np.int64), return_inverse=True)
    return key, np.concatenate([place[: len(words)][tokens], place[len(words) :]])


def _dealt(blocks: DataFrame, cells: int) -> DataFrame:
    """The keys of every block by the cell that counts them, with their occurrences in training documents."""
    bounds = np.array([(n << 56) // cells for n in range(1, cells)], np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block, train, sizes, words, tokens = (batch.column(c)[row].as_py() for c in ("block", "train", "sizes", "words", "tokens"))
                key, place = _keys(words, tokens)
                seen = np.tile(np.repeat(_unpack(train), _unpack(sizes)), 2)
                n = np.bincount(place, seen, len(key))
                cut = np.searchsorted(key, bounds)
                parts = [(c, _pack_sorted(k), _pack(m)) for c, (k, m) in enumerate(zip(np.split(key, cut), np.split(n, cut))) if len(k)]
                cell, keys, counts = zip(*parts)
                yield pa.record_batch([pa.array(cell, pa.int64()), pa.array([block] * len(cell)), pa.array(keys), pa.array(counts)], ["cell", "block", "keys", "n"])

    return blocks.mapInArrow(deal, "cell long, block string, keys binary, n binary")


def _counted(cell: pa.Table) -> pa.Table:
    """Occurrences over all blocks of the keys that each block sent; the first row has the number of distinct words among them."""
    keys = [_unpack_sorted(k) for k in cell["keys"].to_pylist()]
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    n = np.bincount(place, np.concatenate([_unpack(m) for m in cell["n"].to_pylist()]), len(key))
    found = np.split(n[place], np.cumsum([len(k) for k in keys])[:-1])
    distinct = np.zeros(len(keys), np.int64)
    distinct[0] = np.count_nonzero(n[key % 2 == 1])
    return pa.table({"block": cell["block"], "cell": cell["cell"], "counts": pa.array([_pack(m) for m in found]), "distinct": distinct})


def _looked_up(block: pa.Table, found: pa.Table) -> pa.Table:
    """A block with the training count of every token's word (``single``) and pair (``both``)."""
    _, place = _keys(block["words"][0].as_py(), block["tokens"][0].as_py())
    counts = np.concatenate([_unpack(m) for m in found.sort_by("cell")["counts"].to_pylist()])
    single, both = np.split(counts[place], 2)
    n_train = int(_unpack(block["train"][0].as_py()) @ _unpack(block["sizes"][0].as_py()))
    new = {"single": _pack(single), "both": _pack(both), "n_train": n_train, "distinct": sum(found["distinct"].to_pylist())}
    return pa.table({**{c: block[c] for c in ("ids", "train", "sizes")}, **{name: pa.array([x]) for name, x in new.items()}})


def _bucket(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(np.maximum(count, 0).astype(float))[1], BUCKETS - 1)


def learn_weights(bucket: np.ndarray, chances: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Mixture weights (BUCKETS x 3) that make held-out tokens likeliest; ``chances`` has one column per component."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    weights[0] = [0, 0.5, 0.5]
    for _ in range(rounds):
        share = weights[bucket] * chances
        share *= (n / share.sum(axis=1))[:, None]
        total = np.stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(3)], axis=1) + 1e-3 * weights
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def _held_out(blocks: DataFrame, total: int) -> DataFrame:
    """How many training tokens have which chances without themselves, rounded to a twentieth of a power of ten."""

    def rounded(chance: np.ndarray) -> np.ndarray:
        return np.where(chance > 0, np.round(np.log10(np.where(chance > 0, chance, 1)) * 20), NEVER).astype(np.int64)

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for train, sizes, single, both in zip(*(map(_unpack, batch.column(c).to_pylist()) for c in ("train", "sizes", "single", "both"))):
                seen = np.repeat(train, sizes) > 0
                context, single, both = (x[seen] - 1 for x in (np.roll(single, 1), single, both))
                pair, alone = rounded(both / np.maximum(context, 1)) - NEVER, rounded(single / max(1, total - 1)) - NEVER
                row, n = np.unique(_bucket(context).astype(np.int64) << 32 | pair << 16 | alone, return_counts=True)
                columns = row >> 32, (row >> 16 & 0xFFFF) + NEVER, (row & 0xFFFF) + NEVER, n
                yield pa.record_batch([*map(pa.array, columns)], ["bucket", "pair", "single", "n"])

    found = blocks.select("train", "sizes", "single", "both").mapInArrow(chances, "bucket long, pair long, single long, n long")
    return found.groupBy("bucket", "pair", "single").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Score every document (doc_id, text) under the model of those for which ``train`` holds.

    Columns: doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one unigrams) and score, both log10 probabilities of the text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # Dealt by name once, blocks are read from there both to count their keys and to look them up.
    blocks = _blocks(docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))).repartition("block")
    counted = _dealt(blocks, size // CELL_BYTES + 1).groupBy("cell").applyInArrow(_counted, "block string, cell long, counts binary, distinct long")
    kind = blocks.schema["ids"].dataType.simpleString()
    known = blocks.groupBy("block").cogroup(counted.groupBy("block"))
    known = known.applyInArrow(_looked_up, f"ids {kind}, train binary, sizes binary, single binary, both binary, n_train long, distinct long").checkpoint()
    total, distinct = known.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    table = _held_out(known, total).toPandas().sort_values(["bucket", "pair", "single"])
    power = lambda c: np.where(c > NEVER, 10.0 ** (c.clip(lower=-1000) / 20), 0)
    chances = np.stack([power(table["pair"]), power(table["single"]), np.full(len(table), 1 / (distinct + 1))], axis=1)
    weights = learn_weights(table["bucket"].to_numpy(int), chances, table["n"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                sizes, single, both = (_unpack(batch.column(c)[row].as_py()) for c in ("sizes", "single", "both"))
                context = np.roll(single, 1)
                weight = weights[_bucket(context)]
                chance = weight[:, 0] * both / np.maximum(context, 1) + weight[:, 1] * single / max(1, total) + weight[:, 2] / (distinct + 1)
                base = np.log10((single + 1) / (total + distinct + 1))
                each = (single > 0).astype(np.int64), base, np.log10(chance) if total else np.zeros(len(single))
                first = np.cumsum(sizes) - sizes
                columns = [batch.column("ids")[row].values, pa.array(sizes), *(pa.array(np.add.reduceat(x, first)) for x in each)]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    found = known.select("ids", "sizes", "single", "both").mapInArrow(score, f"doc_id {kind[6:-1]}, n_tokens long, n_known long, base_score double, score double")
    return found.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document, learned from six sevenths of them."""
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    found = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

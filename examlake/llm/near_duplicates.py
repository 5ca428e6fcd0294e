"""Documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

Documents with equal shingle sets form a class. Classes that agree on a band of
MinHash values are candidates; their values are compared 16 at a time, and a pair is
dropped once the posterior probability of reaching the threshold, from a uniform
prior, falls below a tolerance. What the surviving pairs connect is then compared
exactly, shingle by shingle, each pair in one place.

Defined results: a text without words (null, empty or blank) is like no other. A text
of fewer than five words is one shingle. Repeated rows count as further documents.
Documents without a doc_id are compared like all others, and come last in their group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.byte_spans import Texts, mix, row_of, slices
from examlake.llm.similar_groups import Pairs, connected, links_in_cells
from examlake.session import ensure_checkpoint_dir

WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-4
HASHES, BAND, STEP = 64, 4, 16
_FACTORS = np.random.default_rng(64).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: Texts, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct run of ``words`` words, sorted; white space between words does not count."""
    start, end, first = texts.words()
    row, word = row_of(first), texts.hashes(start, end)
    count = np.diff(first)
    runs = np.maximum(np.minimum(count, 1), count - words + 1)
    owner = np.repeat(np.arange(len(texts)), runs)
    at = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    key = np.zeros(len(owner), np.uint64)
    for k in range(words):
        there = np.minimum(at + k, max(0, len(word) - 1))
        inside = (at + k < len(word)) & (row[there] == owner) if len(word) else np.zeros(0, bool)
        key = mix(key * np.uint64(31) + np.where(inside, word[there], np.uint64(7)) + np.uint64(k))
    order = np.lexsort((key, owner))
    owner, key = owner[order], key[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])
    return owner[fresh], key[fresh]


def needed_matches(threshold: float, tolerance: float) -> list[int]:
    """After each step of values, the fewest matches with which a pair stays."""
    s = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for m in range(STEP, HASHES + 1, STEP):
        for k in range(m + 1):
            density = np.exp(k * np.log(s) + (m - k) * np.log(1 - s) - (k * np.log(max(k, 1) / m) + (m - k) * np.log(max(m - k, 1) / m)))
            if density[s >= threshold].sum() >= tolerance * density.sum():
                needed.append(k)
                break
    return needed


def _likely(needed: list[int]):
    def match(x: np.ndarray, y: np.ndarray) -> Pairs:
        same = np.zeros((len(x), len(y)), np.uint8)
        for h in range(STEP):
            same += x[:, h, None] == y[None, :, h]
        i, j = np.nonzero(same >= needed[0])
        count = same[i, j].astype(np.int64)
        for step, least in enumerate(needed[1:], 1):
            part = slice(step * STEP, (step + 1) * STEP)
            count += (x[i, part] == y[j, part]).sum(axis=1)
            stay = count >= least
            i, j, count = i[stay], j[stay], count[stay]
        return i, j

    return match


def _similar(threshold: float):
    def match(x: np.ndarray, y: np.ndarray) -> Pairs:
        nx, ny = (np.array([len(s) for s in side]) for side in (x, y))
        value, column = np.unique(np.concatenate([*x, *y]), return_inverse=True)
        row = np.repeat(np.arange(len(x) + len(y)), np.concatenate([nx, ny]))
        left = row < len(x)
        # Only shingles on both sides can be shared.
        both = (np.bincount(column[left], minlength=len(value)) > 0) & (np.bincount(column[~left], minlength=len(value)) > 0)
        number = np.cumsum(both) - 1
        keep = both[column]
        row, column = row[keep], number[column[keep]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(x), len(y)), np.float32)
        for at in range(0, int(both.sum()), 4096):
            a, b = np.searchsorted(column, [at, at + 4096])
            has = np.zeros((len(x) + len(y), 4096), np.float32)
            has[row[a:b], column[a:b] - at] = 1
            shared += has[: len(x)] @ has[len(x) :].T
        return np.nonzero(shared >= threshold * (nx[:, None] + ny[None, :] - shared) - 1e-3)

    return match


def _signature_array(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def _shingle_sets(column: pa.Array) -> np.ndarray:
    """Every text's shingles; a slice of texts is hashed at a time, as that takes many times their size."""
    sets, at = np.empty(len(column), object), 0
    for part in slices(iter([pa.record_batch([column], ["text"])])):
        row, key = shingles(Texts(part.column("text")))
        first = np.searchsorted(row, np.arange(len(part) + 1))
        for n, (a, b) in enumerate(zip(first, first[1:]), at):
            sets[n] = key[a:b]
        at += len(part)
    return sets


def _sketch(docs: DataFrame) -> DataFrame:
    """Per document the hash of its shingle set (null without words), MinHash bands and the values' low bytes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, key = shingles(Texts(part.column("text")))
            first = np.searchsorted(row, np.arange(len(part) + 1))
            full = np.flatnonzero(np.diff(first))
            low = np.empty((len(full), HASHES), np.uint64)
            for h, factor in enumerate(_FACTORS) if len(full) else ():
                low[:, h] = np.minimum.reduceat(key * factor, first[full])
            low = mix(low)
            bands = np.zeros((len(full), HASHES // BAND), np.uint64)
            for k in range(BAND):
                bands = mix(bands * np.uint64(31) + low[:, k::BAND])
            bands = mix(bands + np.arange(HASHES // BAND, dtype=np.uint64))
            whole = mix(np.add.reduceat(mix(key + np.uint64(3)), first[full])) if len(full) else np.zeros(0, np.uint64)
            ids, band_lists, values = [None] * len(part), [None] * len(part), [None] * len(part)
            for n, i in enumerate(full):
                ids[i], band_lists[i], values[i] = whole[n].astype(np.int64), bands[n].astype(np.int64), low[n].astype(np.uint8).tobytes()
            yield pa.record_batch(
                [part.column("doc_id"), part.column("text_key"), pa.array(ids, pa.int64()), pa.array(band_lists, pa.list_(pa.int64())), pa.array(values, pa.binary())],
                ["doc_id", "text_key", "id", "bands", "content"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(sketch, f"doc_id {kind}, text_key long, id long, bands array<long>, content binary")


def link_documents(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """doc_id, text_key, n_links (other documents at least ``threshold`` alike), group_id and kept for every document.

    ``group_id`` is the smallest doc_id that links reach, the document's own included;
    ``text_key`` is a hash of the text, which tells rows with one doc_id or none apart.
    One doc_id and text of each group is ``kept``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketches = _sketch(docs).checkpoint()
    one = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    classes = sketches.where("id is not null").groupBy("id").agg(F.count("*").alias("copies"), F.min(one).alias("one"), F.min(F.struct("content", "bands")).alias("s"))
    classes = classes.select("id", "copies", "one", "s.*").checkpoint()

    banded = classes.select(F.explode("bands").alias("key"), "id", "copies", "content")
    likely = links_in_cells(banded, _signature_array, _likely(needed_matches(threshold, tolerance)))
    candidates = connected(likely.select("id", "root").distinct().checkpoint())

    members = candidates.join(classes, "id").select(F.col("root").alias("key"), "id", "copies", "one")
    texts = docs.select("doc_id", F.col("text").alias("content"), F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("one.doc_id")) & (F.col("text_key") == F.col("one.text_key"))
    rows = texts.join(members, same).select("key", "id", "copies", "content").dropDuplicates(["id"])
    links = links_in_cells(rows, _shingle_sets, _similar(threshold), block_rows=256).checkpoint()
    found = with_groups(sketches.select(one.alias("one"), "id"), classes.select("id", "copies", "one"), links, "n_links", "group")
    return found.select("one.doc_id", "one.text_key", "n_links", F.col("group.doc_id").alias("group_id"), F.col("one").eqNullSafe(F.col("group")).alias("kept"))


def with_groups(rows: DataFrame, classes: DataFrame, links: DataFrame, count: str, group: str) -> DataFrame:
    """Number of links and smallest reachable row for ``rows`` (row, id), from links between ``classes`` (id, copies, smallest row)."""
    row = rows.columns[0]
    degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = classes.join(degrees, "id", "left").join(connected(links), "id", "left").select("id", "copies", "links", F.coalesce("root", "id").alias("root"), F.col(row).alias("low"))
    lowest = found.groupBy("root").agg(F.min("low").alias("low"))
    classes = found.drop("low").join(lowest, "root").select("id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias(count), F.col("low").alias(group))
    return rows.join(classes, "id", "left").select(*(c for c in rows.columns if c != "id"), F.coalesce(count, F.lit(0)).cast("long").alias(count), F.coalesce(group, row).alias(group))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group stays, the one with the smallest doc_id if any has one. Of rows with equal doc_id and text, one stays."""
    extra = link_documents(docs).where("not kept").select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__extra"))
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    kept = keyed.join(extra, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__extra")), "left_anti")
    return kept.dropDuplicates(["doc_id", "__key"]).select(*docs.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all documents."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_key", "kept")

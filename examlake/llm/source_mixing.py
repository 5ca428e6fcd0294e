"""Mix sources to target weights, dealt to output shards by a splitting tree.

A source is permuted by a hash of its rows and cut into blocks. Its target is that
many words of the permuted source, which starts over when it ends, so a source can
be repeated but every pass takes a document once. A tree then splits the blocks of
all sources among the shards: each node halves its shards and draws, by the
multivariate hypergeometric distribution, how many blocks of each source go left.
Every shard so gets disjoint blocks in about the target shares, and is shuffled
within itself. Nodes draw from their own seeds, so tasks agree without talking.

Defined results: a null text has no words. Null is a source of its own. Documents
without words go with their neighbours in the permutation; a source without any
word is not taken. Reruns give the same mix. The driver holds one row per source,
of which there must be fewer than a million.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.byte_spans import WORD
from examlake.llm.running_totals import with_running_total
from examlake.session import ensure_checkpoint_dir

MAX_REPEATS = 3
BLOCK_WORDS = 20_000
SHARD_WORDS = 2_000_000


def cyclic_weights(n: int) -> list[float]:
    """1, 2, 3, repeating."""
    return [1.0 + i % 3 for i in range(n)]


def capped_targets(sizes: list[int], weights: list[float], repeats: int = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; what exceeds ``repeats`` times a size is shared among the others."""
    size, weight = np.array(sizes, float), np.array(weights, float)
    target, full, left = np.zeros(len(size)), np.zeros(len(size), bool), size.sum()
    while not full.all():
        target[~full] = left * weight[~full] / weight[~full].sum()
        over = ~full & (target > repeats * size)
        if not over.any():
            break
        target[over] = repeats * size[over]
        full |= over
        left = size.sum() - target[full].sum()
    return target.tolist()


@dataclass(frozen=True)
class Mix:
    """One entry per source: passes over all of it, the last hash of the pass that is cut short, and its blocks."""

    sources: list[str | None]
    sizes: list[int]
    targets: list[float]
    passes: np.ndarray
    last: np.ndarray
    blocks: np.ndarray
    shards: int
    seed: int

    def shards_of(self, source: np.ndarray, key: np.ndarray) -> list[np.ndarray]:
        """The shard of every copy that the mix takes of each row."""
        copies = self.passes[source] + (key <= self.last[source]) * (self.last[source] > np.iinfo(np.int64).min)
        row = np.repeat(np.arange(len(source)), copies)
        turn = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
        number = turn * self.blocks[source[row]] + self._block(key[row], self.blocks[source[row]])
        shard = np.zeros(len(row), np.int32)
        last = np.where(self.last > np.iinfo(np.int64).min, self._block(self.last, self.blocks) + 1, 0)
        self._deal(self.passes * self.blocks + last, 0, self.shards, np.arange(len(row)), source[row], number, shard)
        return np.split(shard, np.cumsum(copies)[:-1]) if len(source) else []

    @staticmethod
    def _block(key: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        return np.minimum(((key / 2.0**64 + 0.5) * blocks).astype(np.int64), blocks - 1)

    def _deal(self, quota: np.ndarray, lo: int, hi: int, rows: np.ndarray, source: np.ndarray, number: np.ndarray, shard: np.ndarray) -> None:
        if hi - lo == 1 or not len(rows):
            shard[rows] = lo
            return
        mid = (lo + hi) // 2
        rng = np.random.default_rng([self.seed, lo, hi])
        left = rng.multivariate_hypergeometric(quota, int(quota.sum()) * (mid - lo) // (hi - lo), method="marginals")
        goes = number < left[source]
        self._deal(left, lo, mid, rows[goes], source[goes], number[goes], shard)
        self._deal(quota - left, mid, hi, rows[~goes], source[~goes], (number - left[source])[~goes], shard)


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def plan_mix(sized: DataFrame, weights=cyclic_weights, repeats: int = MAX_REPEATS, seed: int = 7) -> Mix:
    """Plan from a stored table (source, size, key). ``weights`` maps the number of sources,
    in code-point order with null last, to their weights."""
    totals = {r.source: r.words for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in sources]
    targets = capped_targets(sizes, weights(len(sources)), repeats)
    spark = sized.sparkSession
    goals = spark.createDataFrame(list(zip(sources, sizes, targets)), "name string, words long, target double")
    placed = with_running_total(sized, "source", "size", "key", "before").join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("name")))
    # A document belongs to the mix where its middle does, so a source misses its target by half a document at most.
    middle = F.col("before") + F.col("size") / 2
    whole = F.floor(F.col("target") / F.col("words"))
    cut = placed.where(F.col("words") > 0).where(middle < F.col("target") - whole * F.col("words"))
    last = {r.source: r.last for r in cut.groupBy("source").agg(F.max("key").alias("last")).collect()}
    none = np.iinfo(np.int64).min
    return Mix(
        sources, sizes, targets,
        np.array([int(np.floor(t / s)) if s else 0 for t, s in zip(targets, sizes)], np.int64),
        np.array([last.get(s, none) for s in sources], np.int64),
        np.array([max(1, round(s / BLOCK_WORDS)) for s in sizes], np.int64),
        max(1, round(sum(targets) / SHARD_WORDS)), seed,
    )


def _with_shards(rows: DataFrame, mix: Mix) -> DataFrame:
    number = {s: i for i, s in enumerate(mix.sources)}

    @F.pandas_udf("array<int>")
    def shards(source: pd.Series, key: pd.Series) -> pd.Series:
        which = np.array([number[None if s != s else s] for s in source], np.int64)
        return pd.Series(mix.shards_of(which, key.to_numpy(np.int64)), dtype=object)

    return rows.withColumn("__shards", shards("source", "__key"))


def mix_sources(docs: DataFrame, weights=cyclic_weights, repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """The mixed documents with their own columns, one partition per shard and shuffled within it."""
    ensure_checkpoint_dir(docs.sparkSession)
    mix = plan_mix(docs.select("source", _words().alias("size"), _key(seed).alias("key")).checkpoint(), weights, repeats, seed)
    taken = _with_shards(docs.withColumn("__key", _key(seed)), mix).select("*", F.posexplode("__shards").alias("__turn", "__shard"))
    dealt = taken.repartitionById(mix.shards, F.col("__shard")).sortWithinPartitions("__shard", F.xxhash64("__key", "__turn"))
    return dealt.select(*docs.columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much the mix takes of every document, and the shards that its copies go to."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = docs.select("doc_id", "source", _words().alias("size"), _key(7).alias("key")).checkpoint()
    mix = plan_mix(sized)
    goals = spark.createDataFrame(list(zip(mix.sources, mix.sizes, mix.targets)), "name string, source_size long, target double")
    rows = _with_shards(sized.withColumnRenamed("key", "__key"), mix).join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("name")))
    return rows.select("doc_id", "size", "source_size", "target", (F.size("__shards") * F.col("size")).alias("taken"), F.col("__shards").alias("shards"))

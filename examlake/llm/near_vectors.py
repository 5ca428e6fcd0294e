"""Near-duplicate vectors through an index of pivot permutations.

Reference vectors (pivots) are taken from a bounded sample. A vector is stored in the
inverted list of each of its nearest pivots; the more pivots there are, the more it
keeps, since similar vectors then agree on each one less often. Vectors that meet in a
list are candidates if their coarse copies (one byte per component) nearly reach the
threshold; what candidates connect is then compared in double precision, each pair in
one place.

Defined results: a vector that is null, zero, or has a null or non-finite component
links with nothing, and neither do vectors of different lengths. Equal vectors link
with each other. Repeated rows count as further vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.near_duplicates import with_groups
from examlake.llm.similar_groups import Pairs, connected, links_in_cells
from examlake.session import ensure_checkpoint_dir

THRESHOLD = 0.9
LEAST_NEAREST = 5
ROWS_PER_PIVOT = 100
MOST_PIVOTS = 4096
#: Rounding to a byte moves a cosine by less than this.
SLACK = 0.02


def sample_pivots(vectors: DataFrame) -> np.ndarray:
    """Distinct unit vectors, one for every hundred rows up to 4096, chosen by hash."""
    count = int(np.clip(vectors.count() // ROWS_PER_PIVOT, 16, MOST_PIVOTS))
    rows = vectors.select("id", "vector").dropDuplicates(["id"]).orderBy("id").limit(count).toArrow()["vector"].to_pylist()
    size = max(map(len, rows), default=1)
    pivots = np.array([v for v in rows if len(v) == size], float).reshape(-1, size)
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True)


def _describe(classes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """id, copies, the nearest pivots (as many as the binary logarithm of their number), and the coarse vector as content."""
    nearest = max(LEAST_NEAREST, int(np.ceil(np.log2(max(1, len(pivots))))))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            near, content = [], []
            for vector in part.column("vector"):
                x = np.array(vector.as_py(), float)
                width = min(len(x), pivots.shape[1])
                best = np.argsort(-(pivots[:, :width] @ x[:width]), kind="stable")[:nearest]
                near.append(best.tolist())
                content.append(np.round(x * (127 / np.abs(x).max())).astype(np.int8).tobytes())
            yield pa.record_batch([part.column("id"), part.column("copies"), pa.array(near, pa.list_(pa.int64())), pa.array(content, pa.binary())], ["id", "copies", "near", "content"])

    return classes.select("id", "copies", "vector").mapInArrow(describe, "id long, copies long, near array<long>, content binary")


def _objects(values: list) -> np.ndarray:
    out = np.empty(len(values), object)
    out[:] = values
    return out


def _same_length(match):
    """Apply ``match`` (on matrices) to the vectors of each length."""

    def by_length(x: np.ndarray, y: np.ndarray) -> Pairs:
        nx, ny = np.array([len(v) for v in x]), np.array([len(v) for v in y])
        found = []
        for n in np.intersect1d(nx, ny):
            a, b = np.flatnonzero(nx == n), np.flatnonzero(ny == n)
            i, j = match(x[a].tolist(), y[b].tolist())
            found.append((a[i], b[j]))
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))

    return by_length


def _candidates(threshold: float):
    def match(x: list[bytes], y: list[bytes]) -> Pairs:
        u, v = (np.frombuffer(b"".join(side), np.int8).reshape(len(side), -1).astype(np.float32) for side in (x, y))
        u, v = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (u, v))
        return np.nonzero(u @ v.T >= threshold - SLACK)

    return _same_length(match)


def _cosine(threshold: float):
    def match(x: list[list[float]], y: list[list[float]]) -> Pairs:
        u, v = (np.array(side, float) for side in (x, y))
        u, v = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (u, v))
        return np.nonzero(u @ v.T >= threshold)

    return _same_length(match)


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding)."""
    ensure_checkpoint_dir(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists(vector, lambda v: v != 0)
    # Adding 0.0 makes -0.0 and 0.0 hash alike.
    key = F.when(F.coalesce(finite, F.lit(False)), F.xxhash64(F.transform(vector, lambda v: v + F.lit(0.0))))
    rows = vectors.select("vec_id", key.alias("id"), vector.alias("vector"))
    classes = rows.where("id is not null").groupBy("id").agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.min("vector").alias("vector")).checkpoint()
    described = _describe(classes, sample_pivots(classes))
    lists = described.select(F.explode("near").alias("key"), "id", "copies", "content")
    likely = links_in_cells(lists, lambda c: _objects(c.to_pylist()), _candidates(threshold))
    candidates = connected(likely.select("id", "root").distinct().checkpoint())
    members = classes.join(candidates, "id").select(F.col("root").alias("key"), "id", "copies", F.col("vector").alias("content"))
    links = links_in_cells(members, lambda c: _objects(c.to_pylist()), _cosine(threshold)).checkpoint()
    found = with_groups(rows.select("vec_id", "id"), classes.select("id", "copies", "vec_id"), links, "n_links", "component_id")
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))

"""Links between similar items and their connected groups, with no pair ever leaving a task.

Rows that share a key meet in cells of bounded size: a key with many rows is cut
into blocks, and every two of its blocks share one cell. A cell compares its rows as
arrays and reports, per linked row, how many links it has there and one root; the
(row, root) pairs connect exactly what the cell's links connect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
Pairs = tuple[np.ndarray, np.ndarray]


def roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches over the links i-j."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links_in_cells(rows: DataFrame, decode: Callable[[pa.Array], np.ndarray], match: Callable[[np.ndarray, np.ndarray], Pairs], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compare all rows (key long, id long, copies long, content) that share a key.

    ``decode`` turns contents into an array with one entry per row, ``match`` says
    which entries of two such arrays are linked. Returns id, root and links, the
    summed ``copies`` of linked rows; an id has one row per cell in which it has links.
    """
    sizes = rows.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / block_rows).cast("int")
    placed = rows.join(sizes, "key").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    # 0: a block with itself; 1 and 2: the two sides of two blocks.
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    dealt = placed.select(cell.alias("cell"), side.alias("side"), "id", "copies", "content").repartition("cell").sortWithinPartitions("cell", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_cells(batches):
            cells, side, ids, copies = (part.column(c).to_numpy() for c in ("cell", "side", "id", "copies"))
            content = decode(part.column("content"))
            cut = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for a, b in zip(cut, cut[1:]):
                if b - a < 2:
                    continue
                if side[a] == 0:
                    i, j = match(content[a:b], content[a:b])
                    i, j = i[i < j], j[i < j]
                else:
                    x, y = np.flatnonzero(side[a:b] == 1), np.flatnonzero(side[a:b] == 2)
                    if not len(x) or not len(y):
                        continue
                    i, j = match(content[a:b][x], content[a:b][y])
                    i, j = x[i], y[j]
                if len(i):
                    n, weight = b - a, copies[a:b]
                    links = np.bincount(i, weight[j], n) + np.bincount(j, weight[i], n)
                    linked = np.flatnonzero(links)
                    found.append((ids[a:b][linked], ids[a:b][roots(n, i, j)[linked]], links[linked].astype(np.int64)))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "root", "links"])

    return dealt.mapInArrow(compare, "id long, root long, links long")


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        cells = batch.column("cell").to_numpy()
        start = int(np.searchsorted(cells, cells[-1]))
        if start or (held and held[-1].column("cell")[0].as_py() != cells[0]):
            whole = [*held, batch.slice(0, start)]
            yield pa.concat_batches(whole)
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.concat_batches(held)


def connected(edges: DataFrame) -> DataFrame:
    """id and root for every end of ``edges`` (id long, root long): ids that edges connect share a root.

    Each round every id moves to its smallest neighbour, and edges follow; ids
    should be hashes, so that chains are short and rounds few.
    """
    rounds = []
    edges = edges.select("id", "root").where("id != root")
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        moves = both.groupBy("id").agg(F.min("root").alias("near")).select("id", F.least("id", "near").alias("to")).checkpoint()
        rounds.append(moves)
        ends = edges.join(moves, "id").select(F.col("to").alias("a"), F.col("root").alias("id"))
        ends = ends.join(moves, "id").select(F.col("a").alias("id"), F.col("to").alias("root")).where("id != root")
        edges = ends.distinct().checkpoint()
        if edges.isEmpty():
            break
    found = rounds[0].select("id", F.col("to").alias("root"))
    for moves in rounds[1:]:
        later = moves.select(F.col("id").alias("root"), "to")
        found = found.join(later, "root", "left").select("id", F.coalesce("to", "root").alias("root"))
    return found

"""Documents as token sequences of one length, packed by a linear program over length patterns.

Every document becomes its token ids and one end id. Only documents longer than a
sequence are cut, from the end, so that just the first piece may be short. The
driver sees how many pieces have each length, plans with ``pattern_packing`` and
sends the plan back; pieces are numbered within their length and look up their place.

Defined results: a null or empty text is one piece of length 1. Repeated rows are
packed as often as they occur. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlake.llm.byte_spans import slices
from examlake.llm.pattern_packing import pack_histogram
from examlake.llm.word_encoder import word_encoder
from examlake.session import ensure_checkpoint_dir

CAPACITY = 2048
END_ID = 0
VOCABULARY = "byte_bpe_50k.json"


def cut_points(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document start; all pieces but the first are full."""
    return [0, *range(length % capacity or capacity, length, capacity)]


def _pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """All pieces with ``task`` and ``rank``: the writing task and the number within task and length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for part in slices(batches):
            rows = []
            for i, text in enumerate(part.column("text").to_pylist()):
                ids = np.frombuffer(word_encoder(tokenizer_path).encode(text) + END_ID.to_bytes(4, "little"), "<u4")
                starts = cut_points(len(ids), capacity)
                for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((i, n, a, b - a, zlib.crc32(ids[a:b].tobytes()), task, seen[b - a]))
                    seen[b - a] += 1
            columns = list(zip(*rows))
            yield pa.record_batch(
                [part.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"],
            )

    out = T.StructType([docs.schema["doc_id"]]).add("piece", "integer")
    for name in ("start", "length", "ids_crc32", "task", "rank"):
        out = out.add(name, "long")
    return docs.select("doc_id", "text").mapInArrow(cut, out)


class _Places:
    """The plan as runs of pieces of one length: who is number r of its length goes where."""

    def __init__(self, plan: list[tuple[np.ndarray, int]], capacity: int):
        used, runs, sequence = np.zeros(capacity + 1, np.int64), [], 0
        for pattern, times in plan:
            offset = 0
            for i in np.flatnonzero(pattern):
                length, each = i + 1, pattern[i]
                runs.append((length, used[length], each, sequence, offset))
                used[length] += each * times
                offset += each * length
            sequence += times
        self.length, self.first, self.each, self.sequence, self.offset = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        self.key = self.length << 48 | self.first

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.searchsorted(self.key, length << 48 | number, side="right") - 1
        round_, place = np.divmod(number - self.first[run], self.each[run])
        return self.sequence[run] + round_, self.offset[run] + place * length


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document (doc_id, text) with its sequence and its offset there.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = _pieces(docs, tokenizer_path, capacity).checkpoint()
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = np.zeros(capacity, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        histogram[length - 1] = n
    places = _Places(pack_histogram(histogram, capacity), capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            sequence, offset = places.find(part.column("length").to_numpy(), part.column("number").to_numpy())
            kept = part.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.record_batch([*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"])

    numbered = pieces.join(before, ["length", "task"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("number"))
    out = T.StructType(numbered.schema.fields[:5]).add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, out)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())

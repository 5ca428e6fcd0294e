"""Tokenised documents as binary record files for training, and reading them back.

One record holds the ids of one document and an end id, as little-endian unsigned
integers of 2 bytes where the vocabulary allows it, else of 4. Records lie in ascending
order of doc_id (nulls first, equal ids by a hash of the text), so the files one after
another are one long token sequence; the index gives every document's place in it.

Defined results: a null or empty text is a record with the end id alone. Repeated rows
are written as often as they occur, an empty table gives an empty index. Other columns
play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlake.llm.byte_spans import slices
from examlake.llm.record_files import read_index, records_of, write_record_files
from examlake.llm.word_encoder import word_encoder
from examlake.session import fresh_location

VOCABULARY = "word_bpe_49k.json"
END_ID = 1


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``docs`` (doc_id, text) as record files in the new ``folder``.

    Index columns besides the place: doc_id, n_tokens, ``before`` (tokens that the same
    partition wrote earlier) and id_bytes.
    """

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, tuple]]:
        encoder, before = word_encoder(tokenizer_path), 0
        width = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
        for part in slices(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = np.frombuffer(encoder.encode(text) + end_id.to_bytes(4, "little"), "<u4")
                yield ids.astype(f"<u{width}").tobytes(), (doc_id, len(ids), before, width)
                before += len(ids)

    columns = T.StructType([docs.schema["doc_id"]]).add("n_tokens", "long").add("before", "long").add("id_bytes", "integer")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    write_record_files(ordered, folder, serialise, columns)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index with ``start``, the tokens of all documents that come earlier, instead of ``before``.

    Only one row per written partition is ordered over the whole table.
    """
    index = read_index(spark, folder)
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    return index.join(base, "part").withColumn("start", F.col("base") + F.col("before")).drop("base", "before")


def _ids_of(batch: pa.RecordBatch) -> list[np.ndarray]:
    pairs = zip(batch.column("record").to_pylist(), batch.column("id_bytes").to_pylist())
    return [np.frombuffer(record, f"<u{width}") for record, width in pairs]


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """The columns of ``index`` and ``ids``, the token ids of each record it names, in its order."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in records_of(batches, folder):
            ids = pa.array([i.astype(np.int64) for i in _ids_of(batch)], pa.list_(pa.int64()))
            yield pa.record_batch([*batch.columns[:-1], ids], [*batch.schema.names[:-1], "ids"])

    return index.mapInArrow(decode, T.StructType([*index.schema.fields]).add("ids", T.ArrayType(T.LongType())))


def token_checksums(index: DataFrame, folder: str) -> DataFrame:
    """doc_id and start of each record that ``index`` names, with n_tokens and ids_crc32 as read from the files.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers. It
    serves to compare a copy of the files, or files of another width, without moving ids.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in records_of(batches, folder):
            ids = _ids_of(batch)
            lengths, checksums = [len(i) for i in ids], [zlib.crc32(i.astype("<u4").tobytes()) for i in ids]
            columns = [batch.column("doc_id"), batch.column("start"), pa.array(lengths, pa.int64()), pa.array(checksums, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    columns = T.StructType([index.schema["doc_id"], index.schema["start"]]).add("n_tokens", "long").add("ids_crc32", "long")
    places = index.select("doc_id", "start", "file", "offset", "size", "id_bytes")
    return places.mapInArrow(digest, columns)


def default_tokenizer() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def tokens_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and report place, length and checksum of each."""
    files = fresh_location(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), files, default_tokenizer())
    return token_checksums(token_index(spark, files), files)

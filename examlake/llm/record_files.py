"""Files of length-delimited binary records with a separate index, for reading in any order.

A record is framed as its length (unsigned 64-bit, little-endian), the masked CRC-32C
of those eight bytes, its content, and the masked CRC-32C of the content. The index is
a Parquet table with one row per record: where it lies, and the caller's own columns.

Tasks write files under names of their own and report them through the index. A task
that is lost or run twice leaves a file that no index row names and no reader opens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
import struct
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

FILE_BYTES = 1 << 26
READ_BYTES = 1 << 21
INDEX_ROWS = 1 << 13

_POLYNOMIAL = 0x82F63B78  # CRC-32C, bits reversed
_BLOCK = 1024


def _crc_tables() -> np.ndarray:
    """Row i: what each byte value adds to the checksum of a block when it is the block's i-th byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(_POLYNOMIAL), table >> 1)
    rows = [table]
    for _ in range(_BLOCK - 1):
        rows.append(table[rows[-1] & 0xFF] ^ rows[-1] >> 8)
    return np.concatenate(rows[::-1])


_TABLES = _crc_tables()
_ROWS = np.arange(_BLOCK) * 256


def crc32c(content: bytes) -> int:
    """CRC-32C (Castagnoli) of ``content``, a block of bytes at a time."""
    crc = 0xFFFFFFFF
    for at in range(0, len(content), _BLOCK):
        block = np.frombuffer(content, np.uint8, min(_BLOCK, len(content) - at), at).copy()
        n = min(4, len(block))
        block[:n] ^= np.frombuffer(crc.to_bytes(4, "little"), np.uint8)[:n]
        crc = int(np.bitwise_xor.reduce(_TABLES[_ROWS[_BLOCK - len(block) :] + block])) ^ crc >> 8 * n
    return crc ^ 0xFFFFFFFF


def masked_crc(content: bytes) -> int:
    """The checksum turned and shifted, so that checksums of data that holds checksums stay sound."""
    crc = crc32c(content)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(content: bytes) -> bytes:
    """One record as it stands in a file."""
    length = struct.pack("<Q", len(content))
    return b"".join([length, struct.pack("<I", masked_crc(length)), content, struct.pack("<I", masked_crc(content))])


def unframe(framed: bytes) -> bytes:
    """The content of one framed record; a damaged one raises ``ValueError``."""
    length, check = struct.unpack_from("<QI", framed)
    content = framed[12:-4]
    if masked_crc(framed[:8]) != check or len(content) != length or masked_crc(content) != struct.unpack("<I", framed[-4:])[0]:
        raise ValueError("damaged record: its length or content does not fit its checksum")
    return content


def write_record_files(
    rows: DataFrame,
    folder: str,
    serialise: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[bytes, tuple]]],
    more_columns: T.StructType,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write the records that ``serialise`` makes of each partition of ``rows``, and the index.

    ``serialise`` yields every record's content and its values of ``more_columns``.
    Files are closed at about ``file_bytes``. ``folder`` must be new, on storage that
    all executors share and that Arrow can open (a path, or a URI such as s3://). Index
    columns: ``part`` (the partition), ``file`` (names ascend within a partition),
    ``offset`` and ``size`` of the framed record, and ``more_columns``.
    """
    index = T.StructType().add("part", "integer").add("file", "string").add("offset", "long").add("size", "long")
    index = T.StructType(index.fields + more_columns.fields)
    types = to_arrow_schema(index)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = pyarrow.fs.FileSystem.from_uri(folder)
        storage.create_dir(f"{root}/records", recursive=True)
        part, records = TaskContext.get().partitionId(), serialise(batches)
        record = next(records, None)
        for number in count():
            if record is None:
                break
            name, at, places = f"{part:08d}-{number:06d}-{uuid.uuid4().hex[:8]}.records", 0, []
            with storage.open_output_stream(f"{root}/records/{name}") as out:
                while record is not None and at < file_bytes:
                    framed = frame(record[0])
                    out.write(framed)
                    places.append((part, name, at, len(framed), *record[1]))
                    at += len(framed)
                    record = next(records, None)
            for i in range(0, len(places), INDEX_ROWS):
                columns = zip(*places[i : i + INDEX_ROWS])
                yield pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, types)], schema=types)

    rows.mapInArrow(write, index).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a folder of record files; filter, join or shuffle it to choose what to read."""
    return spark.read.parquet(f"{folder}/index")


def records_of(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Inside a task: index rows in, the same rows with their checked ``record`` out.

    Records that follow each other in a file and in the index are read at once, a few
    megabytes at a time; others one by one.
    """
    storage, root = pyarrow.fs.FileSystem.from_uri(folder)
    name, source = None, None
    for batch in batches:
        files, offsets, sizes = (batch.column(c).to_pylist() for c in ("file", "offset", "size"))
        at = 0
        while at < len(files):
            to, end = at + 1, offsets[at] + sizes[at]
            while to < len(files) and files[to] == files[at] and offsets[to] == end and end - offsets[at] < READ_BYTES:
                end += sizes[to]
                to += 1
            if files[at] != name:
                name, source = files[at], storage.open_input_file(f"{root}/records/{files[at]}")
            data = source.read_at(end - offsets[at], offsets[at])
            records = [unframe(data[o - offsets[at] : o - offsets[at] + s]) for o, s in zip(offsets[at:to], sizes[at:to])]
            part = batch.slice(at, to - at)
            yield pa.record_batch([*part.columns, pa.array(records, pa.binary())], [*part.schema.names, "record"])
            at = to


def read_record_files(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, in its order: its columns and ``record``."""
    return index.mapInArrow(lambda batches: records_of(batches, folder), T.StructType([*index.schema.fields]).add("record", "binary"))

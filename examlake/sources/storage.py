"""Stored tables: reading by path and the overwrite, partitioned and append sinks.

The storage format is a parameter (Parquet by default; any format Spark can
write, such as ``delta`` when its connector is on the classpath). Parquet has no
transaction log, so the sinks add the checks a table format would otherwise give:

- an overwrite never targets a location the written rows are read from, since
  Spark deletes the target before the rows are computed;
- the schema-keeping overwrite compares with the stored schema itself;
- the partitioned overwrite is static (stale partitions disappear) unless only
  the partitions present in the new rows are to be replaced.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_FORMAT = "parquet"

# So many partitions a task writes at once; only if it meets more does it sort the rest of its rows.
OPEN_PARTITIONS = 4


class SchemaMismatchError(ValueError):
    """Raised when rows would change the schema of a table that must keep it."""


class SelfOverwriteError(ValueError):
    """Raised when the rows to write are read from the location being overwritten."""


def _path_of(location: str) -> tuple[str, str]:
    parsed = urlparse(location)
    if parsed.scheme and len(parsed.scheme) > 1:
        return parsed.scheme, os.path.normpath(parsed.path or "/")
    return "file", os.path.normpath(os.path.abspath(location))


def source_folders(df: DataFrame) -> list[str]:
    """The files or folders that the plan's scans were given.

    They come from the plan, so a table of millions of files costs no more than a small one.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        kind = leaf.getClass().getSimpleName()
        if kind == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots = leaf.relation().location().rootPaths()
            found += [roots.apply(i).toString() for i in range(roots.size())]
        elif kind == "HiveTableRelation":
            found.append(leaf.tableMeta().location().toString())
        elif kind == "DataSourceV2Relation" and hasattr(leaf.table(), "fileIndex"):
            roots = leaf.table().fileIndex().rootPaths()
            found += [roots.apply(i).toString() for i in range(roots.size())]
    return found


def reads_from(df: DataFrame, location: str) -> bool:
    """True when a scan of the plan reads ``location``, a part of it, or a folder around it."""
    scheme, target = _path_of(location)
    for s, p in map(_path_of, source_folders(df)):
        inside = (p + "/").startswith(target.rstrip("/") + "/")
        if s == scheme and (inside or (target + "/").startswith(p.rstrip("/") + "/")):
            return True
    return False


def stored_schema(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> StructType | None:
    """Schema of the table stored at ``path``, or None when nothing readable is there."""
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return None


def read_path(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _same_columns(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def _guard(df: DataFrame, path: str) -> None:
    if reads_from(df, path):
        raise SelfOverwriteError(f"refusing to overwrite {path}: the rows being written are read from it")


def overwrite(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace a table's rows, keeping its schema: rows of another schema are refused."""
    _guard(df, path)
    current = stored_schema(df.sparkSession, path, fmt)
    if current is not None and not _same_columns(current, df.schema):
        raise SchemaMismatchError(
            f"schema of {path} is {current.simpleString()}, rows have {df.schema.simpleString()}"
        )
    df.write.format(fmt).mode("overwrite").save(path)


def overwrite_schema(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace rows and schema together."""
    _guard(df, path)
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    writer.save(path)


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Writes begun here keep a file open per partition instead of sorting each task's rows by partition.

    Editions are few, and sorting would hold a task's whole share of the table in memory.
    A number of writers that the session already has is kept.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, "0")
    if int(before) > 0:
        yield
        return
    spark.conf.set(name, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def overwrite_partitioned(df: DataFrame, path: str, columns: Sequence[str], fmt: str = DEFAULT_FORMAT) -> None:
    """Replace the whole table, one directory per value of ``columns``.

    Static overwrite mode: partitions absent from the new rows are removed. Rows
    are not repartitioned by the partition column first, which would send a whole
    edition to one task; each task writes its own files per value instead.
    """
    _guard(df, path)
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    with unsorted_partitions(df.sparkSession):
        writer.partitionBy(*columns).save(path)


def replace_partitions(df: DataFrame, path: str, columns: Sequence[str], fmt: str = DEFAULT_FORMAT) -> None:
    """Replace only the partitions present in the new rows; others are untouched.

    Running it again with the same rows leaves the same table.
    """
    _guard(df, path)
    # Parquet and Delta tables both take this option.
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with unsorted_partitions(df.sparkSession):
        writer.partitionBy(*columns).save(path)


def append(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    df.write.format(fmt).mode("append").save(path)

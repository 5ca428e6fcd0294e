"""Running totals within groups of any size, without a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 5000


def with_running_total(rows: DataFrame, group: str, value: str, order: str, out: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group`` that come earlier.

    ``order`` names a 64-bit hash that spreads a group's rows; they are taken in
    its order. Rows with equal hashes must be alike, or come in any order. ``rows``
    is read twice, so it should be a stored or checkpointed table. Rows meet in
    buckets of the hash's upper part; only one sum per group and bucket is ordered
    over a whole group.
    """
    bits = max(1, (rows.count() // rows_per_bucket).bit_length())
    bucket = F.shiftright(order, 64 - bits)  # ascends with the hash
    placed = rows.withColumn("__bucket", bucket)
    sums = placed.groupBy(F.col(group).alias("__group"), F.col("__bucket").alias("__b")).agg(F.sum(value).alias("__sum"))
    before = Window.partitionBy("__group").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    base = sums.select("__group", "__b", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__base"))
    inner = Window.partitionBy(group, "__bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("__local", F.coalesce(F.sum(value).over(inner), F.lit(0)))
    joined = local.join(base, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__bucket") == F.col("__b")))
    return joined.select(*rows.columns, (F.col("__base") + F.col("__local")).alias(out))

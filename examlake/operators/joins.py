"""Joins against lookup tables whose size is checked, and rows told apart by a filter over many keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.session import ensure_checkpoint_dir

# A lookup side is broadcast only when its row count is at most this; beyond it the
# join is left to the planner (sort-merge, or AQE's own runtime broadcast decision).
BROADCAST_ROW_LIMIT = 1_000_000

# A key filter has one bit per hash value: 32 MB at most, however many keys it holds.
KEY_FILTER_BITS = 1 << 28


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a large table with a lookup table, broadcasting the lookup only if it is small.

    The lookup's rows are counted first, stopping as soon as the limit is passed
    (one cheap job over a small or aggregated table); over the limit, a shuffle
    join is used instead, so a lookup that grows with the data can never exhaust
    executor memory.
    """
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on=on, how=how)


def _filter_place(key: Sequence[Column]) -> Column:
    # Spark's bitmap functions count from 1.
    return F.pmod(F.xxhash64(*key), F.lit(KEY_FILTER_BITS)) + 1


def split_by_keys(
    rows: DataFrame, key: Sequence[Column], keys: DataFrame, among: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be one of ``keys``, and those whose key surely is none of them.

    Few keys of a large table then cost a shuffle of few rows. The keys are kept as bits of
    their hashes, so no row is shuffled here and what is broadcast stays small. Some other rows
    land in the first part too; the caller's exact join or grouping sorts them out. Rows with
    equal keys always stay together. Key columns must have the same types on both sides.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    place = _filter_place(among)
    bits = keys.select(F.bitmap_bucket_number(place).alias("__bucket"), F.bitmap_bit_position(place).alias("__bit"))
    # Made once, although both parts use it.
    bitmaps = bits.groupBy("__bucket").agg(F.bitmap_construct_agg("__bit").alias("__bits")).checkpoint()
    mine = _filter_place(key)
    placed = rows.withColumns({"__of": F.bitmap_bucket_number(mine), "__at": F.bitmap_bit_position(mine)})
    byte = F.conv(F.hex(F.expr("substring(__bits, CAST(__at DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    found = (F.col("__of") == F.col("__bucket")) & (F.getbit(byte, (F.col("__at") % 8).cast("int")) == 1)
    maybe, never = (placed.join(F.broadcast(bitmaps), found, how).drop("__of", "__at") for how in ("left_semi", "left_anti"))
    return maybe, never

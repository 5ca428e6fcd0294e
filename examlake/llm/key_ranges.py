"""Deal rows to partitions by ranges of a key, with cut points that the caller can use."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: So many keys are looked at to place the cuts, whatever the table's size.
SAMPLED_KEYS = 1 << 16


def even_cuts(rows: DataFrame, key: str, rows_per_range: int) -> list:
    """Ascending keys that cut ``rows`` into ranges of about equal row counts; none for one range.

    One key from each of a fixed number of hash classes gives an even sample that fits the driver.
    """
    classes = rows.where(F.col(key).isNotNull()).groupBy(F.pmod(F.xxhash64(key), F.lit(SAMPLED_KEYS)).alias("c"))
    sample = classes.agg(F.min_by(key, F.xxhash64(F.lit(1), key)).alias("k"), F.count("*").alias("n")).toArrow()
    keys = sorted(sample["k"].to_pylist())
    ranges = max(1, min(len(keys), -(-sum(sample["n"].to_pylist()) // rows_per_range)))
    return [keys[len(keys) * i // ranges] for i in range(1, ranges)]


def range_number(cuts: list) -> Callable[[Column], Column]:
    """A column function: the number of the range a key is in, from 0; null keys are in range 0."""

    @F.pandas_udf("int")
    def number(key: pd.Series) -> pd.Series:
        return pd.Series([0 if k is None or k != k else bisect_right(cuts, k) for k in key], dtype="int32")

    return number

"""Exact ranks and quantiles per group without sorting whole groups in one task.

A window partitioned by a group key sends every row of that group to one task;
with one state holding a quarter of all records that task would hold a quarter
of the data. Scores, however, take few distinct values. These operators first
count rows per (group, value) with a map-side combined aggregation, run the
windows over that compact histogram (bounded by groups x distinct values), and
join ranks back to rows through a size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.operators.joins import lookup_join
from examlake.session import ensure_checkpoint_dir


def value_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per (keys, value), NULL values excluded."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__cnt"))


def nearest_rank_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Per group: n, MIN, MAX and for each q the smallest v with at least ceil(q*n) values <= v."""
    hist = value_histogram(df, keys, value)
    w = Window.partitionBy(*keys).orderBy(F.col(value).asc()).rowsBetween(Window.unboundedPreceding, 0)
    wg = Window.partitionBy(*keys)
    cum = hist.withColumn("__cum", F.sum("__cnt").over(w)).withColumn("__n", F.sum("__cnt").over(wg))
    aggs = [
        F.first("__n").alias("n"),
        F.min(value).alias("__min"),
        F.max(value).alias("__max"),
    ]
    for name, q in quantiles.items():
        need = F.ceil(F.lit(q) * F.col("__n"))
        aggs.append(F.min(F.when(F.col("__cum") >= need, F.col(value))).alias(name))
    return cum.groupBy(*keys).agg(*aggs)


def rank_descending(df: DataFrame, keys: Sequence[str], value: str, max_broadcast_rows: int | None = None) -> DataFrame:
    """Adds RANK = 1 + rows of the same group with a strictly higher value, and n = group rows.

    NULL group keys form a group. Rows whose value is NULL are dropped.
    """
    hist = value_histogram(df, keys, value)
    higher = Window.partitionBy(*keys).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        hist.withColumn("RANK", F.coalesce(F.sum("__cnt").over(higher), F.lit(0)) + 1)
        .withColumn("n", F.sum("__cnt").over(Window.partitionBy(*keys)))
        .drop("__cnt")
    )
    rows = df.where(F.col(value).isNotNull()).alias("__l")
    ranks = ranks.select(*[F.col(c).alias(f"__r_{c}") for c in [*keys, value]], "RANK", "n")
    cond = F.lit(True)
    for c in [*keys, value]:
        cond = cond & F.col(f"__l.{c}").eqNullSafe(F.col(f"__r_{c}"))
    if max_broadcast_rows is None:  # adaptive execution picks the join from the real sizes
        joined = rows.join(ranks, on=cond, how="inner")
    else:
        joined = lookup_join(rows, ranks, on=cond, how="inner", max_rows=max_broadcast_rows)
    return joined.drop(*[f"__r_{c}" for c in [*keys, value]])


def exact_mean_key(sum_scaled: str, count: str) -> tuple[Column, Column]:
    """An exact sort key for the rational ``sum_scaled / count`` (both integers).

    Returns (integer part, first 18 fractional digits); two different means of
    groups with count product up to 1e18 get different keys, equal means equal keys.
    """
    s = f"CAST({sum_scaled} AS DECIMAL(38,0))"
    whole = F.expr(f"{s} div {count}")
    frac = F.expr(f"(pmod({s}, CAST({count} AS DECIMAL(38,0))) * 1000000000000000000) div {count}")
    return whole, frac


def ordered_positions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], next_of: str, partitions: int | None = None
) -> DataFrame:
    """Adds ``__position`` (1-based place in ``order`` within the key) and ``__next`` (the next row's ``next_of``).

    A window per key would sort a hot key in one task. Instead rows are range
    partitioned on (keys, order), so a hot key spans many partitions, and numbered
    inside each partition; a small table of per-(partition, key) chunks gives each
    chunk its offset within the key and the first value of the following chunk.
    ``order`` must make the order total within a key.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    t = ranged.withColumns({"__pid": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()})
    # Both uses below must see the same range bounds, so the numbered rows are stored.
    ensure_checkpoint_dir(df.sparkSession)
    t = t.checkpoint()
    chunks = t.groupBy("__pid", *keys).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__m0"), F.min_by(next_of, "__mid").alias("__head")
    )
    by_key = Window.partitionBy(*keys).orderBy("__pid")
    chunks = chunks.select(
        F.col("__pid").alias("__cpid"), *[F.col(k).alias(f"__c_{k}") for k in keys], "__n", "__m0",
        F.coalesce(F.sum("__n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.lead("__head").over(by_key).alias("__next_head"),
    )
    on = F.col("__pid") == F.col("__cpid")
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"__c_{k}"))
    # Few chunks are sent to the rows, which then aren't shuffled again.
    joined = lookup_join(t, chunks.checkpoint(), on=on, how="inner")
    within = Window.partitionBy("__pid", *keys).orderBy("__mid")
    local = F.col("__mid") - F.col("__m0")
    return joined.withColumns({
        "__position": F.col("__offset") + local + 1,
        "__next": F.coalesce(F.lead(next_of).over(within), F.col("__next_head")),
    }).drop("__pid", "__mid", "__cpid", *[f"__c_{k}" for k in keys], "__n", "__m0", "__offset", "__next_head")

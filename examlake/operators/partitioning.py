"""Spreading CPU-heavy per-row work over the cluster.

A scan yields one task per file split. When a table arrives in fewer splits
than the cluster has cores (few large files, or one row group per file), a
narrow stage that is expensive per row - scoring answer sheets, a numerical
optimisation in a Pandas UDF - would run on a handful of cores. ``spread``
then adds one round-robin repartition (no key, so no skew) up to the default
parallelism; on large inputs, which already have more splits than cores, it
changes nothing and adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local context (Spark Connect) keep the plan as it is.
        return df
    return df.repartition(target) if current < target else df

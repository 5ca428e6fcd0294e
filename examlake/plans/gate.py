"""A new edition joins gold only if its codes are distributed like the previous edition's.

A changed codebook or a shifted column shows as a jump in how often each code occurs. The
new edition waits in its silver table until every checked column passes, so readers of
gold see the old table until then, and a refused edition can be tried again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.codebooks import EDITIONS
from examlake.plans import layers
from examlake.session import fresh_database_name, fresh_location
from examlake.sources import catalog, storage
from examlake.sources.tables import candidates

CHECKED_COLUMNS = [
    "TP_FAIXA_ETARIA", "TP_SEXO", "TP_ESTADO_CIVIL", "TP_COR_RACA", "TP_ST_CONCLUSAO", "TP_ANO_CONCLUIU",
    "TP_ESCOLA", "IN_TREINEIRO", "SG_UF_PROVA", "TP_STATUS_REDACAO", "Q006", "Q025",
]
MAX_DISTANCE = 0.05


def code_distances(old: DataFrame, new: DataFrame, columns: Sequence[str] = CHECKED_COLUMNS, limit: float = MAX_DISTANCE) -> DataFrame:
    """Per column, how far apart the two tables' value shares are: half the sum of their differences.

    NULL is a value. A table without rows has a share of 0 for every value. Sums are kept
    as whole numbers, so one division decides whether a column passes. Columns: COLUNA,
    DISTANCIA, new_values, lost_values (values that only one table has), APROVADA.
    """
    n_old, n_new = max(1, old.count()), max(1, new.count())
    pairs = f"stack({len(columns)}, {', '.join(f'{c!r}, {c}' for c in columns)}) AS (COLUNA, __value)"
    sides = [rows.select(F.expr(pairs), F.lit(k).alias("__new")) for k, rows in enumerate((old, new))]
    counts = sides[0].unionByName(sides[1]).groupBy("COLUNA", "__value").agg(F.sum(1 - F.col("__new")).alias("o"), F.sum("__new").alias("n"))
    apart = F.abs(F.col("o").cast("decimal(19,0)") * F.lit(n_new).cast("decimal(18,0)") - F.col("n").cast("decimal(19,0)") * F.lit(n_old).cast("decimal(18,0)"))
    sums = counts.groupBy("COLUNA").agg(F.sum(apart).cast("double").alias("__apart"), F.count_if(F.col("o") == 0).alias("new_values"), F.count_if(F.col("n") == 0).alias("lost_values"))
    every = old.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("COLUNA"))  # also without any rows
    distance = F.coalesce(F.col("__apart") / F.lit(2.0 * n_old * n_new), F.lit(0.0))
    return every.join(sums, "COLUNA", "left").select(
        "COLUNA", distance.alias("DISTANCIA"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("new_values", "lost_values")), (distance <= limit).alias("APROVADA"),
    )


def release_edition(spark: SparkSession, lake: layers.Lake, edition: str, previous: str, limit: float = MAX_DISTANCE) -> DataFrame:
    """Add a silver edition to the published gold table if all its columns pass; returns the checks and gold's rows.

    The checks are stored first, so that the reason of a refusal can be looked up. Gold's
    other editions are not touched, and releasing an edition again replaces it.
    """
    old, new = (storage.read_path(spark, lake.silver_path(e), lake.fmt) for e in (previous, edition))
    report = f"{lake.root}/release_checks/{edition}"
    storage.overwrite_schema(code_distances(old, new, limit=limit), report, lake.fmt)
    checks = storage.read_path(spark, report, lake.fmt)
    if checks.where(~F.col("APROVADA")).isEmpty():
        storage.replace_partitions(layers.gold(new), lake.gold_path, ["YEAR"], lake.fmt)
        catalog.register_table(spark, lake.database, layers.GOLD_TABLE, lake.gold_path, lake.fmt, partitioned=True)
    rows = catalog.read_catalog_table(spark, lake.database, layers.GOLD_TABLE).count()
    return checks.withColumn("gold_rows", F.lit(rows).cast("bigint"))


def release_edition_after_checks(spark: SparkSession, folder: str, limit: float = MAX_DISTANCE) -> DataFrame:
    """Gold holds the first edition; the second one is checked against it and joins if it passes."""
    lake = layers.Lake(fresh_location(spark, "release"), fresh_database_name())
    first, second = EDITIONS
    for edition in EDITIONS:
        layers.store_silver(spark, candidates(spark, folder), edition, lake)
    layers.store_gold(spark, storage.read_path(spark, lake.silver_path(first), lake.fmt), lake)
    return release_edition(spark, lake, second, first, limit)

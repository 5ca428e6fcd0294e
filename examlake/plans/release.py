"""Candidate records for public use: pseudonyms for ids, fewer details where few share a profile.

A record is released with its whole profile if enough candidates share it, else without
the municipality, else with state and sex alone, else not at all. Only the table of
profiles is compared with the limit, and only records of small profiles are joined with it.
"""

from __future__ import annotations

from functools import reduce
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.codebooks import EDITIONS, SCORE_COLUMNS
from examlake.operators.joins import split_by_keys
from examlake.session import ensure_checkpoint_dir, fresh_location
from examlake.sources import storage
from examlake.sources.tables import candidates

MIN_CANDIDATES = 5

# The profile, and what is left of it on each level of detail.
PROFILE = ["NU_ANO", "SG_UF_PROVA", "CO_MUNICIPIO_PROVA", "TP_FAIXA_ETARIA", "TP_SEXO", "TP_COR_RACA"]
LEVELS = {
    1: PROFILE,
    2: ["NU_ANO", "SG_UF_PROVA", "TP_FAIXA_ETARIA", "TP_SEXO", "TP_COR_RACA"],
    3: ["NU_ANO", "SG_UF_PROVA", "TP_SEXO"],
}
UNCHANGED = ["TP_ESCOLA", *SCORE_COLUMNS.values()]


def keyed_hash(message: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a text in hexadecimal, from Spark's own hash function.

    The key is part of the query plan, so plans of this job must be kept as safe as the key.
    """
    if not 0 < len(key) <= 64:
        raise ValueError("the key must have 1 to 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)


def _same(left: list[Column], right: list[Column]) -> Column:
    condition = F.lit(True)
    for a, b in zip(left, right):
        condition = condition & a.eqNullSafe(b)
    return condition


def profile_levels(records: DataFrame, k: int = MIN_CANDIDATES) -> DataFrame:
    """Every profile with its level NIVEL, the first on which ``k`` different candidates share what is left.

    NIVEL is NULL for profiles that never reach ``k``. NULL is a value like any other, but a
    record without an id adds no candidate.
    """
    ensure_checkpoint_dir(records.sparkSession)
    people = records.select(*PROFILE, "NU_INSCRICAO")
    sizes = people.distinct().groupBy(*PROFILE).agg(F.count("NU_INSCRICAO").alias("__size")).checkpoint()
    found = [sizes.where(F.col("__size") >= k).select(*PROFILE, F.lit(1).alias("NIVEL"))]
    # Further levels look only at the candidates of small profiles. One can occur with several
    # profiles and must count once in what they share.
    small = sizes.where(F.col("__size") < k).select(*(F.col(c).alias(f"__{c}") for c in PROFILE))
    own, other = [F.col(c) for c in PROFILE], [F.col(f"__{c}") for c in PROFILE]
    left = split_by_keys(people, own, small, other)[0].join(small, _same(own, other), "left_semi").distinct().checkpoint()
    for level, columns in list(LEVELS.items())[1:]:
        sizes = left.groupBy(*columns).agg(F.count_distinct("NU_INSCRICAO").alias("__size"))
        large = sizes.where(F.col("__size") >= k).select(*(F.col(c).alias(f"__{c}") for c in columns))
        match = _same([F.col(c) for c in columns], [F.col(f"__{c}") for c in columns])
        found.append(left.join(large, match, "left_semi").select(*PROFILE).distinct().withColumn("NIVEL", F.lit(level)))
        left = left.join(large, match, "left_anti").checkpoint()
    found.append(left.select(*PROFILE).distinct().withColumn("NIVEL", F.lit(None).cast("int")))
    return reduce(DataFrame.unionByName, found).checkpoint()


def with_levels(records: DataFrame, levels: DataFrame) -> DataFrame:
    """Records with their profile's NIVEL, NULL for those to be withheld.

    Most records keep their whole profile; only those that may lose a part of it are joined.
    """
    own, other = [F.col(c) for c in PROFILE], [F.col(f"__{c}") for c in PROFILE]
    reduced = levels.where(~F.col("NIVEL").eqNullSafe(F.lit(1))).select(
        *(F.col(c).alias(f"__{c}") for c in PROFILE), F.struct("NIVEL").alias("__reduced")
    )
    some, whole = split_by_keys(records, own, reduced, other)
    level = F.when(F.col("__reduced").isNull(), 1).otherwise(F.col("__reduced.NIVEL"))
    joined = some.join(reduced, _same(own, other), "left").select(*records.columns, level.alias("NIVEL"))
    return joined.unionByName(whole.withColumn("NIVEL", F.lit(1)))


def public_records(levelled: DataFrame, key: bytes) -> DataFrame:
    """The released records: details above their level are NULL, ids are pseudonyms under ``key``."""
    person = keyed_hash(F.concat_ws(":", "NU_ANO", "NU_INSCRICAO"), key)
    shown = [
        F.when(F.col("NIVEL").isin([n for n, kept in LEVELS.items() if c in kept]), F.col(c)).alias(c) for c in PROFILE
    ]
    released = levelled.where(F.col("NIVEL").isNotNull())
    return released.select(F.when(F.col("NU_INSCRICAO").isNotNull(), person).alias("ID_PUBLICO"), *shown, *UNCHANGED, "NIVEL")


def release_microdata(
    bronze: DataFrame, public_path: str, restricted_path: str, k: int = MIN_CANDIDATES, key: bytes | None = None,
    fmt: str = storage.DEFAULT_FORMAT,
) -> DataFrame:
    """Write the public table and, as stored, the records withheld from it; returns the public table.

    Without a ``key`` a new one is drawn and forgotten, so that nobody can trace a
    pseudonym or link two releases. The job fails if the two tables together do not
    have as many rows as the input.
    """
    records = bronze.where(F.col("NU_ANO").isin(*EDITIONS))
    levelled = with_levels(records, profile_levels(records, k))
    storage.overwrite_schema(public_records(levelled, key or secrets.token_bytes(32)), public_path, fmt)
    storage.overwrite_schema(levelled.where(F.col("NIVEL").isNull()).drop("NIVEL"), restricted_path, fmt)
    public, withheld = (storage.read_path(bronze.sparkSession, p, fmt) for p in (public_path, restricted_path))
    if public.count() + withheld.count() != records.count():
        raise RuntimeError("released and withheld records do not add up to the input")
    return public


def public_microdata_release(spark: SparkSession, folder: str, k: int = MIN_CANDIDATES) -> DataFrame:
    """Release the stored candidate records under a key that is not kept."""
    return release_microdata(candidates(spark, folder), fresh_location(spark, "public"), fresh_location(spark, "restricted"), k)

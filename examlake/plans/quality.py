"""Data quality of the bronze records: validation, duplicates, profiles and name repair.

Checks are column expressions evaluated in one scan. Wherever a result is per
distinct value (names, codes, column values) the records are first counted per
value with a map-side combined aggregation, and the expensive part (a join
with the municipality list, Unicode normalisation in Python) runs on those
distinct values only, so the hot municipality adds no work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.codebooks import CANDIDATE_COLUMNS, EDITIONS, SCORE_COLUMNS, STATE_ABBREVIATIONS
from examlake.functions.codes import decode_age_band, decode_school_type, edition_year
from examlake.functions.scores import score_kind
from examlake.functions.text import name_key, repair_name, trim_blanks
from examlake.operators.joins import lookup_join, split_by_keys
from examlake.operators.relational import group_count
from examlake.session import ensure_library_on_workers, fresh_location
from examlake.sources import storage
from examlake.sources.tables import candidates, municipalities

_AGE_CODE = r"^([1-9]|1[0-9]|20)\z"
_ONE_DECIMAL = r"^[0-9]+(\.[0-9])?\z"


def _false_if_null(c):
    return F.coalesce(c, F.lit(False))


def validation_reasons(df: DataFrame):
    """Sorted array of the rules a record breaks (empty when it breaks none)."""
    score_bad = F.lit(False)
    for c in SCORE_COLUMNS.values():
        col = F.col(c)
        well_formed = col.rlike(_ONE_DECIMAL) & (col.try_cast("decimal(18,6)") <= 1000)
        score_bad = score_bad | (col.isNotNull() & ~_false_if_null(well_formed))
    rules = {
        "BAD_AGE": F.col("TP_FAIXA_ETARIA").isNotNull() & ~_false_if_null(F.col("TP_FAIXA_ETARIA").rlike(_AGE_CODE)),
        "BAD_ID": ~_false_if_null(F.col("NU_INSCRICAO").rlike(r"^[0-9]{12}\z")),
        "BAD_SCHOOL": ~_false_if_null(F.col("TP_ESCOLA").isin("1", "2", "3")),
        "BAD_SCORE": score_bad,
        "BAD_SEX": F.col("TP_SEXO").isNotNull() & ~F.col("TP_SEXO").isin("F", "M"),
        "BAD_STATE": F.col("SG_UF_PROVA").isNotNull() & ~F.col("SG_UF_PROVA").isin(*STATE_ABBREVIATIONS),
        "BAD_YEAR": ~_false_if_null(F.col("NU_ANO").isin(*EDITIONS)),
    }
    flagged = [F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())]
    return F.array_compact(F.array(*flagged))


def checked_records(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("reasons", validation_reasons(bronze))


def quarantined_records(bronze: DataFrame) -> DataFrame:
    """Records breaking at least one rule, with every reason, ascending."""
    checked = checked_records(bronze)
    return checked.where(F.size("reasons") > 0).select("NU_INSCRICAO", "NU_ANO", "reasons")


def route_records(bronze: DataFrame, valid_path: str, quarantine_path: str, fmt: str = storage.DEFAULT_FORMAT) -> None:
    """Write valid records onward unchanged and breaking ones, with reasons, to quarantine."""
    checked = checked_records(bronze)
    storage.overwrite_schema(checked.where(F.size("reasons") == 0).drop("reasons"), valid_path, fmt)
    storage.overwrite_schema(checked.where(F.size("reasons") > 0), quarantine_path, fmt)


REGISTRATION = ["NU_ANO", "NU_INSCRICAO"]


def split_repeated(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records with an id whose registration may occur more than once, and those that surely occur once.

    Only hashes of registrations are shuffled, combined map-side. A few single records
    can be in the first part; all copies of a registration are always together.
    """
    rows = bronze.where(F.col("NU_INSCRICAO").isNotNull())
    registration = F.xxhash64(*REGISTRATION)
    counts = rows.groupBy(registration.alias("__registration")).agg(F.count(F.lit(1)).alias("__copies"))
    return split_by_keys(rows, [registration], counts.where(F.col("__copies") > 1), [F.col("__registration")])


def _versions(repeated: DataFrame) -> DataFrame:
    """Distinct versions of repeated registrations (NULL equals NULL), with the version count.

    Copies collapse map-side in the de-duplication and versions are counted per
    registration with a combined aggregation joined back, so a registration with
    very many versions is never gathered into one window.
    """
    distinct = repeated.dropDuplicates(CANDIDATE_COLUMNS)
    counts = distinct.groupBy(*REGISTRATION).agg(F.count(F.lit(1)).alias("__versions")).select(
        F.col("NU_ANO").alias("__v_ano"), F.col("NU_INSCRICAO").alias("__v_id"), "__versions"
    )
    d = distinct.alias("__d")
    on = F.col("__d.NU_ANO").eqNullSafe(F.col("__v_ano")) & (F.col("__d.NU_INSCRICAO") == F.col("__v_id"))
    joined = d.join(counts, on=on, how="inner")
    return joined.select(*[f"__d.{c}" for c in CANDIDATE_COLUMNS], "__versions")


def duplicate_registrations(bronze: DataFrame) -> DataFrame:
    """Ids occurring more than once per edition; EXACT repeats versus CONFLICT versions.

    Full records are compared only for the repeated registrations, a small share
    found first from the registrations alone.
    """
    repeated, _ = split_repeated(bronze)
    per_version = repeated.groupBy(*CANDIDATE_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    g = per_version.groupBy(*REGISTRATION).agg(
        F.sum("__copies").alias("copies"), F.count(F.lit(1)).alias("versions")
    ).where(F.col("copies") > 1)
    kind = F.when(F.col("versions") == 1, F.lit("EXACT")).otherwise(F.lit("CONFLICT"))
    return g.select("NU_ANO", "NU_INSCRICAO", "copies", "versions", kind.alias("kind"))


def _deduplicated(repeated: DataFrame, single: DataFrame) -> DataFrame:
    collapsed = _versions(repeated).where(F.col("__versions") == 1)
    return single.select(*CANDIDATE_COLUMNS).unionByName(collapsed.select(*CANDIDATE_COLUMNS))


def deduplicate_registrations(bronze: DataFrame) -> DataFrame:
    """One row per registration whose copies are all equal; conflicting registrations held back.

    Registrations seen once pass straight through; only repeated ones are shuffled,
    compared and collapsed.
    """
    return _deduplicated(*split_repeated(bronze))


def conflicting_versions(bronze: DataFrame) -> DataFrame:
    """Every distinct version of registrations whose copies disagree."""
    return _conflicting(split_repeated(bronze)[0])


def _conflicting(repeated: DataFrame) -> DataFrame:
    return _versions(repeated).where(F.col("__versions") > 1).select(*CANDIDATE_COLUMNS)


def deduplicate_and_quarantine(bronze: DataFrame, clean_path: str, quarantine_path: str, fmt=storage.DEFAULT_FORMAT):
    repeated, single = split_repeated(bronze)
    storage.overwrite_schema(_deduplicated(repeated, single), clean_path, fmt)
    storage.overwrite_schema(_conflicting(repeated), quarantine_path, fmt)


def column_quality_profile(bronze: DataFrame, columns=CANDIDATE_COLUMNS) -> DataFrame:
    """Nulls, distinct values, padded values and longest value of every column, in one scan.

    Values are unpivoted and counted per (column, value) map-side, so the shuffle
    carries distinct values rather than records.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = bronze.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, value)"))
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    v = F.col("value")
    padded = v.startswith(" ") | v.endswith(" ")
    return per_value.groupBy("column_name").agg(
        F.sum("__n").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("__n"))), F.lit(0)).alias("nulls"),
        F.count(v).alias("distinct_values"),
        F.coalesce(F.sum(F.when(padded, F.col("__n"))), F.lit(0)).alias("padded"),
        F.max(F.length(v)).cast("int").alias("max_length"),
    ).select("column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
             F.col("distinct_values").cast("bigint"), F.col("padded").cast("bigint"), "max_length")


def municipality_reference_check(bronze: DataFrame, places: DataFrame) -> DataFrame:
    """Status of each record's municipality code, state and name against the reference list."""
    keys = ["CO_MUNICIPIO_PROVA", "SG_UF_PROVA", "NO_MUNICIPIO_PROVA"]
    per_combo = bronze.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    ref = places.select(
        F.col("CO_MUNICIPIO").alias("CO_MUNICIPIO_PROVA"), F.col("SG_UF").alias("__uf"),
        F.col("NO_MUNICIPIO").alias("__name"), F.lit(True).alias("__known"),
    )
    joined = lookup_join(per_combo, ref, on="CO_MUNICIPIO_PROVA", how="left")
    status = (
        F.when(F.col("CO_MUNICIPIO_PROVA").isNull(), F.lit("NO_CODE"))
        .when(F.col("__known").isNull(), F.lit("UNKNOWN_CODE"))
        .when(~F.col("SG_UF_PROVA").eqNullSafe(F.col("__uf")), F.lit("STATE_MISMATCH"))
        .when(~F.col("NO_MUNICIPIO_PROVA").eqNullSafe(F.col("__name")), F.lit("NAME_MISMATCH"))
        .otherwise(F.lit("OK"))
    )
    return joined.withColumn("status", status).groupBy("CO_MUNICIPIO_PROVA", "status").agg(
        F.sum("__n").cast("bigint").alias("records")
    )


def repair_municipality_names(bronze: DataFrame) -> DataFrame:
    """Each distinct typed name with its repaired form and record count."""
    ensure_library_on_workers(bronze.sparkSession)
    names = group_count(bronze.where(F.col("NO_MUNICIPIO_PROVA").isNotNull()), ["NO_MUNICIPIO_PROVA"], "records")
    return names.select("NO_MUNICIPIO_PROVA", repair_name("NO_MUNICIPIO_PROVA").alias("NOME_REPARADO"), "records")


def counts_by_normalized_municipality(bronze: DataFrame) -> DataFrame:
    """Candidates and distinct codes per state and name key (case, accents, blanks ignored)."""
    ensure_library_on_workers(bronze.sparkSession)
    rows = bronze.where(F.col("NU_ANO").isin(*EDITIONS) & F.col("NU_NOTA_REDACAO").isNotNull())
    combos = rows.groupBy("SG_UF_PROVA", "NO_MUNICIPIO_PROVA", "CO_MUNICIPIO_PROVA").agg(F.count(F.lit(1)).alias("__n"))
    keyed = combos.select(
        F.upper(trim_blanks("SG_UF_PROVA")).alias("UF_KEY"),
        name_key("NO_MUNICIPIO_PROVA").alias("NAME_KEY"),
        "CO_MUNICIPIO_PROVA", "__n",
    )
    return keyed.groupBy("UF_KEY", "NAME_KEY").agg(
        F.sum("__n").cast("bigint").alias("candidates"),
        F.count_distinct("CO_MUNICIPIO_PROVA").alias("codes"),
    )


def resolve_municipality_codes(bronze: DataFrame, reference: DataFrame) -> DataFrame:
    """Each record's municipality code, found by state and typed name where it is missing or unknown.

    METODO says how: GIVEN (the code is known and kept), NAME (one municipality of the
    state has that name), AMBIGUOUS (several have it) or NONE. Names are compared
    without regard to case, accents, blanks and encoding slips, and normalised once per
    distinct state and typed name, not per record.
    """
    ensure_library_on_workers(bronze.sparkSession)
    known = reference.select(F.col("CO_MUNICIPIO").alias("__known"))
    rows = lookup_join(bronze, known, F.col("CO_MUNICIPIO_PROVA") == F.col("__known"))
    typed = rows.where(F.col("__known").isNull()).select(
        F.col("CO_UF_PROVA").alias("__uf"), F.col("NO_MUNICIPIO_PROVA").alias("__typed")
    ).dropna().distinct()
    names = reference.groupBy(F.col("CO_UF").cast("string").alias("__uf"), name_key("NO_MUNICIPIO").alias("__key")).agg(
        F.count(F.lit(1)).cast("int").alias("__matches"), F.min("CO_MUNICIPIO").alias("__code")
    )
    found = typed.withColumn("__key", name_key("__typed")).join(names, ["__uf", "__key"]).drop("__key")
    resolved = rows.join(found, (F.col("CO_UF_PROVA") == F.col("__uf")) & (F.col("NO_MUNICIPIO_PROVA") == F.col("__typed")), "left")
    given = F.col("__known").isNotNull()
    matches = F.when(given, 1).otherwise(F.coalesce("__matches", F.lit(0)))
    return resolved.select(
        "NU_INSCRICAO", "NU_ANO", "CO_MUNICIPIO_PROVA",
        F.when(given, F.col("__known")).when(matches == 1, F.col("__code")).alias("CO_MUNICIPIO"),
        F.when(given, "GIVEN").when(matches == 1, "NAME").when(matches > 1, "AMBIGUOUS").otherwise("NONE").alias("METODO"),
        matches.alias("matches"),
    )


def score_text_audit(bronze: DataFrame) -> DataFrame:
    pairs = ", ".join(f"'{a}', {c}" for a, c in SCORE_COLUMNS.items())
    long = bronze.select(F.expr(f"stack({len(SCORE_COLUMNS)}, {pairs}) AS (area, score)"))
    return group_count(long.withColumn("kind", score_kind("score")), ["area", "kind"], "values")


def decode_codebooks(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "NU_INSCRICAO",
        decode_age_band("TP_FAIXA_ETARIA").alias("FAIXA_ETARIA_LABEL"),
        decode_school_type("TP_ESCOLA").alias("ESCOLA_LABEL"),
    )


def edition_year_parse(bronze: DataFrame) -> DataFrame:
    """Each distinct year text with the year it reads as; parsed once per distinct text."""
    counts = group_count(bronze, ["NU_ANO"], "rows")
    return counts.select("NU_ANO", edition_year("NU_ANO").alias("YEAR"), "rows")


# --------------------------------------------------------------------------- jobs over a table folder


def validate_candidate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Route records to valid and quarantine tables; return the quarantined records."""
    root = fresh_location(spark, "validated")
    route_records(candidates(spark, folder), f"{root}/valid", f"{root}/quarantine")
    return storage.read_path(spark, f"{root}/quarantine").select("NU_INSCRICAO", "NU_ANO", "reasons")


def duplicate_registrations_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_registrations(candidates(spark, folder))


def deduplicate_registrations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated records and conflicting versions; return the deduplicated records."""
    root = fresh_location(spark, "dedup")
    deduplicate_and_quarantine(candidates(spark, folder), f"{root}/clean", f"{root}/conflicts")
    return storage.read_path(spark, f"{root}/clean")


def column_quality_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_quality_profile(candidates(spark, folder))


def municipality_reference_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return municipality_reference_check(candidates(spark, folder), municipalities(spark, folder))


def repair_municipality_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return repair_municipality_names(candidates(spark, folder))


def counts_by_normalized_municipality_job(spark: SparkSession, folder: str) -> DataFrame:
    return counts_by_normalized_municipality(candidates(spark, folder))


def store_resolved_codes(bronze: DataFrame, reference: DataFrame, path: str, review_path: str, fmt=storage.DEFAULT_FORMAT) -> DataFrame:
    """Write all records with their resolved codes, and those left without one to a review table."""
    storage.overwrite_schema(resolve_municipality_codes(bronze, reference), path, fmt)
    resolved = storage.read_path(bronze.sparkSession, path, fmt)
    storage.overwrite_schema(resolved.where(F.col("CO_MUNICIPIO").isNull()), review_path, fmt)
    return resolved


def resolve_municipality_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_location(spark, "municipality-codes")
    return store_resolved_codes(candidates(spark, folder), municipalities(spark, folder), f"{root}/resolved", f"{root}/review")


def score_text_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return score_text_audit(candidates(spark, folder))


def decode_codebooks_job(spark: SparkSession, folder: str) -> DataFrame:
    return decode_codebooks(candidates(spark, folder))


def edition_year_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    return edition_year_parse(candidates(spark, folder))

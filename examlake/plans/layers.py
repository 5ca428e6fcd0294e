"""The layered job: bronze edition records -> silver -> gold -> aggregates.

Pure transforms (DataFrame -> DataFrame) come first; the jobs below them store
each layer, publish it in the catalog and re-read it from storage, so every
layer starts from stored files (short lineage) and a rerun, or a run restarted
after a stop at any point, replaces every table whole and ends with the same
tables as one clean run.

Plan shape: silver and gold are narrow (scan -> filter -> project -> write, no
shuffle); each aggregate is one partial + final hash aggregation, so the hot
municipality or state only changes how many rows a task combines map-side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.codebooks import (
    EDITIONS,
    GOLD_EDITION,
    GOLD_RENAMES,
    PROFILE_RENAMES,
    SCORE_RENAMES,
    STATE_MEAN_NAMES,
)
from examlake.functions.codes import decode_age_band, decode_school_type, four_digit_year, integer_code
from examlake.functions.scores import score_decimal
from examlake.operators.relational import (
    drop_incomplete,
    exact_group_means,
    filter_not_null,
    group_count,
    preview,
    project_renamed,
    rename_columns,
)
from examlake.session import fresh_database_name, fresh_location
from examlake.sources import catalog, storage
from examlake.sources.delimited import read_delimited
from examlake.sources.tables import candidates

DATABASE = "exam"
GOLD_TABLE = "exam_gold"
AGE_TABLE = "exam_faixa_etaria_agg"
MEANS_TABLE = "exam_notas_agg"


# --------------------------------------------------------------------------- transforms


def edition_rows(bronze: DataFrame, edition: str) -> DataFrame:
    """Records of one edition: NU_ANO equal to the edition text exactly."""
    return bronze.where(F.col("NU_ANO") == F.lit(edition))


def silver(bronze: DataFrame, edition: str | None = None) -> DataFrame:
    """Records with an essay score (a score of 0 stays), optionally of one edition; columns unchanged."""
    df = bronze if edition is None else edition_rows(bronze, edition)
    return filter_not_null(df, "NU_NOTA_REDACAO")


def silver_editions(bronze: DataFrame, editions=EDITIONS) -> DataFrame:
    """Silver rows of several editions at once."""
    return filter_not_null(bronze.where(F.col("NU_ANO").isin(*editions)), "NU_NOTA_REDACAO")


def gold(silver_rows: DataFrame) -> DataFrame:
    """Gold candidate rows: id and age renamed, NU_ANO as int year, YEAR appended.

    NU_ANO becomes the year it spells as four digits (else NULL); YEAR is the same
    integer and becomes the partition column of the stored table.
    """
    renamed = rename_columns(silver_rows, GOLD_RENAMES)
    year = four_digit_year(F.col("NU_ANO"))
    return renamed.withColumn("NU_ANO", year).withColumn("YEAR", year)


def age_sex_counts(gold_rows: DataFrame) -> DataFrame:
    """Candidates per year, age band and sex; the age code is decoded once per group."""
    counts = group_count(gold_rows, ["YEAR", "FAIXA_ETARIA", "TP_SEXO"], "count")
    return counts.select("YEAR", decode_age_band("FAIXA_ETARIA").alias("FAIXA_ETARIA"), "TP_SEXO", "count")


def profile_counts_by_name(gold_rows: DataFrame) -> DataFrame:
    """Candidates per profile and municipality name, school type decoded, age code kept."""
    keys = list(PROFILE_RENAMES)
    counts = group_count(gold_rows, keys, "TOTAL")
    cols = [F.col(k).alias(PROFILE_RENAMES[k]) for k in keys]
    cols[keys.index("TP_ESCOLA")] = decode_school_type("TP_ESCOLA").alias("TIPO_ESCOLA")
    return counts.select(*cols, "TOTAL")


def profile_counts_by_code(gold_rows: DataFrame) -> DataFrame:
    """Candidates per profile and municipality code, nothing decoded."""
    keys = ["NU_ANO", "FAIXA_ETARIA", "TP_SEXO", "TP_ST_CONCLUSAO", "TP_ESCOLA", "CO_MUNICIPIO_PROVA", "SG_UF_PROVA"]
    return group_count(gold_rows, keys, "count")


def candidate_scores(gold_rows: DataFrame) -> DataFrame:
    """Id, five score texts, age code and state under readable names."""
    return project_renamed(gold_rows, SCORE_RENAMES)


SCORE_TEXT_COLUMNS = list(STATE_MEAN_NAMES)


def complete_scores(scores: DataFrame) -> DataFrame:
    """Score rows with an id and all five score texts present; age code labelled.

    A score text that is not a number still counts as present here; it is left
    out later, of its own mean only.
    """
    kept = drop_incomplete(scores, ["INSCRICAO", *SCORE_TEXT_COLUMNS])
    return kept.withColumn("FAIXA_ETARIA", decode_age_band("FAIXA_ETARIA"))


def state_score_means(complete: DataFrame, extra_counts: Mapping | None = None) -> DataFrame:
    """Exact means of the five scores per state, rounded half away from zero to 2 places."""
    means = {STATE_MEAN_NAMES[c]: score_decimal(c) for c in SCORE_TEXT_COLUMNS}
    return exact_group_means(complete, ["UF_PROVA"], means, extra_counts)


def age_code_as_integer(gold_rows: DataFrame) -> DataFrame:
    return gold_rows.select("INSCRICAO", integer_code("FAIXA_ETARIA").alias("FAIXA_ETARIA_INT"))


def gold_preview(gold_rows: DataFrame, n: int = 20) -> DataFrame:
    """First n gold rows by id (NULL last), ties ordered by every other column."""
    others = [c for c in gold_rows.columns if c != "INSCRICAO"]
    top = preview(gold_rows, n, ["INSCRICAO", *others])
    return top.select("INSCRICAO", "YEAR", "FAIXA_ETARIA", "SG_UF_PROVA", "NU_NOTA_REDACAO")


def gold_from_bronze(bronze: DataFrame) -> DataFrame:
    return gold(silver(bronze, GOLD_EDITION))


# --------------------------------------------------------------------------- stored layers


class Lake:
    """Locations of the three layers and the catalog names they are published under."""

    def __init__(self, root: str, database: str = DATABASE, fmt: str = storage.DEFAULT_FORMAT):
        self.root = root.rstrip("/")
        self.database = database
        self.fmt = fmt

    def silver_path(self, edition: str) -> str:
        return f"{self.root}/silver/exam_{edition}"

    @property
    def gold_path(self) -> str:
        return f"{self.root}/gold/exam_full"

    @property
    def age_path(self) -> str:
        return f"{self.root}/gold/exam_faixa_etaria_agg"

    @property
    def means_path(self) -> str:
        return f"{self.root}/gold/exam_notas_agg"


def read_bronze(spark: SparkSession, path, fmt: str = "csv", encoding: str = "UTF-8") -> DataFrame:
    """Bronze records from delimited files (all strings) or from a stored table format."""
    if fmt == "csv":
        return read_delimited(spark, path, encoding=encoding, schema=None)
    return spark.read.format(fmt).load(path)


def store_silver(spark: SparkSession, bronze: DataFrame, edition: str, lake: Lake) -> DataFrame:
    """Write one edition's silver table (keeping a stored schema) and register it if absent."""
    path = lake.silver_path(edition)
    storage.overwrite(silver(bronze, edition), path, lake.fmt)
    catalog.create_database(spark, lake.database)
    catalog.register_table(spark, lake.database, f"exam_{edition}", path, lake.fmt)
    return catalog.read_catalog_table(spark, lake.database, f"exam_{edition}")


def ingest_edition_files(
    spark: SparkSession, path, edition: str, lake: Lake, encoding: str = "UTF-8", bronze_format: str = "csv"
) -> DataFrame:
    """Read an edition's delivered files (';'-delimited, header, all strings) into its silver table.

    The table is fully overwritten, keeping its stored schema; the catalog database
    is created and the table registered if absent. A rerun gives the same table.
    """
    return store_silver(spark, read_bronze(spark, path, bronze_format, encoding), edition, lake)


def store_gold(spark: SparkSession, silver_rows: DataFrame, lake: Lake) -> DataFrame:
    """Write gold whole, one directory per YEAR, and publish it again under its name."""
    storage.overwrite_partitioned(gold(silver_rows), lake.gold_path, ["YEAR"], lake.fmt)
    catalog.create_database(spark, lake.database)
    catalog.republish_table(spark, lake.database, GOLD_TABLE, lake.gold_path, lake.fmt, partitioned=True)
    return catalog.read_catalog_table(spark, lake.database, GOLD_TABLE)


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """The stored silver rows of all editions; one read each, as some formats take no list of paths."""
    first, *others = (storage.read_path(spark, lake.silver_path(e), lake.fmt) for e in EDITIONS)
    for rows in others:
        first = first.unionByName(rows)
    return first


def read_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    return storage.read_path(spark, lake.gold_path, lake.fmt)


def store_age_counts(spark: SparkSession, gold_rows: DataFrame, lake: Lake) -> DataFrame:
    """Store the age/sex counts (not the detail rows), partitioned by YEAR, and republish."""
    storage.overwrite_partitioned(age_sex_counts(gold_rows), lake.age_path, ["YEAR"], lake.fmt)
    catalog.create_database(spark, lake.database)
    catalog.republish_table(spark, lake.database, AGE_TABLE, lake.age_path, lake.fmt, partitioned=True)
    stored = catalog.read_catalog_table(spark, lake.database, AGE_TABLE)
    return stored.select("YEAR", "FAIXA_ETARIA", "TP_SEXO", "count")


def store_state_means(spark: SparkSession, gold_rows: DataFrame, lake: Lake) -> DataFrame:
    """Store the unpartitioned state score means, replacing rows and schema."""
    means = state_score_means(complete_scores(candidate_scores(gold_rows)))
    storage.overwrite_schema(means, lake.means_path, lake.fmt)
    return storage.read_path(spark, lake.means_path, lake.fmt)


def refresh_layers(
    spark: SparkSession,
    bronze_paths: Mapping[str, str],
    lake: Lake,
    bronze_format: str = "csv",
    encoding: str = "UTF-8",
) -> DataFrame:
    """The whole job: every edition to silver, gold from the 2022 silver, then both aggregates.

    ``bronze_paths`` maps each edition to its delivered files. Each step reads the
    previous layer from storage and replaces its own table whole, so a rerun or a
    restart after a stop at any point leaves the same tables. Returns the stored
    state score means.
    """
    catalog.create_database(spark, lake.database)
    for edition, path in bronze_paths.items():
        store_silver(spark, read_bronze(spark, path, bronze_format, encoding), edition, lake)
    silver_2022 = storage.read_path(spark, lake.silver_path(GOLD_EDITION), lake.fmt)
    store_gold(spark, silver_2022, lake)
    gold_rows = read_gold(spark, lake)
    store_age_counts(spark, gold_rows, lake)
    return store_state_means(spark, gold_rows, lake)


# --------------------------------------------------------------------------- jobs over a table folder


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return candidates(spark, folder)


def _lake(spark: SparkSession, name: str) -> Lake:
    return Lake(fresh_location(spark, name), fresh_database_name())


def ingest_silver_edition(spark: SparkSession, folder: str, edition: str = GOLD_EDITION) -> DataFrame:
    """Silver table of one edition from the stored bronze table, published in the catalog."""
    return store_silver(spark, _bronze(spark, folder), edition, _lake(spark, "silver"))


def build_gold_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Gold from the 2022 silver table read back by path; returned through the catalog."""
    lake = _lake(spark, "gold")
    store_silver(spark, _bronze(spark, folder), GOLD_EDITION, lake)
    silver_2022 = storage.read_path(spark, lake.silver_path(GOLD_EDITION), lake.fmt)
    return store_gold(spark, silver_2022, lake)


def age_sex_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Age band and sex counts of gold, stored as the age aggregate table."""
    lake = _lake(spark, "age")
    return store_age_counts(spark, gold_from_bronze(_bronze(spark, folder)), lake)


def profile_counts_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_counts_by_name(gold_from_bronze(_bronze(spark, folder)))


def profile_counts_by_code_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_counts_by_code(gold_from_bronze(_bronze(spark, folder)))


def candidate_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return candidate_scores(gold_from_bronze(_bronze(spark, folder)))


def complete_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return complete_scores(candidate_scores(gold_from_bronze(_bronze(spark, folder))))


def state_score_means_query(spark: SparkSession, folder: str) -> DataFrame:
    """State score means computed from bronze, without storing anything."""
    return state_score_means(complete_scores(candidate_scores(gold_from_bronze(_bronze(spark, folder)))))


def state_score_means_job(spark: SparkSession, folder: str) -> DataFrame:
    """State score means, stored as the unpartitioned score aggregate and read back."""
    return store_state_means(spark, gold_from_bronze(_bronze(spark, folder)), _lake(spark, "means"))


def refresh_all_layers(spark: SparkSession, folder: str, fmt: str = storage.DEFAULT_FORMAT) -> DataFrame:
    """The whole layered job over the stored bronze table, into a fresh lake."""
    lake = Lake(fresh_location(spark, "lake"), fresh_database_name(), fmt)
    path = f"{folder.rstrip('/')}/exam_candidates.parquet"
    return refresh_layers(spark, {e: path for e in EDITIONS}, lake, bronze_format="parquet")


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return gold_preview(gold_from_bronze(_bronze(spark, folder)), n)


def age_code_as_integer_job(spark: SparkSession, folder: str) -> DataFrame:
    return age_code_as_integer(gold_from_bronze(_bronze(spark, folder)))


def stored_table_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Silver 2022 written to a fresh location, registered, and read back through its name.

    Reading back by path gives the same rows; both reads are of the same files.
    """
    lake = _lake(spark, "roundtrip")
    return store_silver(spark, _bronze(spark, folder), GOLD_EDITION, lake)


def overwrite_replaces_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Gold stored at a location, then that location overwritten with the score projection."""
    lake = _lake(spark, "replace-schema")
    gold_rows = gold_from_bronze(_bronze(spark, folder))
    storage.overwrite_partitioned(gold_rows, lake.gold_path, ["YEAR"], lake.fmt)
    storage.overwrite_schema(candidate_scores(gold_rows), lake.gold_path, lake.fmt)
    return storage.read_path(spark, lake.gold_path, lake.fmt)


def _partition_rows(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    return group_count(catalog.read_catalog_table(spark, lake.database, table), ["YEAR"], "rows")


def gold_partition_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per YEAR partition after a whole-table partitioned overwrite of gold.

    Gold here holds every record with an essay score, so records whose year does
    not read land in the NULL-year partition.
    """
    lake = _lake(spark, "layout")
    catalog.create_database(spark, lake.database)
    storage.overwrite_partitioned(gold(silver(_bronze(spark, folder))), lake.gold_path, ["YEAR"], lake.fmt)
    catalog.republish_table(spark, lake.database, GOLD_TABLE, lake.gold_path, lake.fmt, partitioned=True)
    return _partition_rows(spark, lake, GOLD_TABLE)


def build_gold_all_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Gold from both editions' silver tables, stored by YEAR and published."""
    lake = _lake(spark, "gold-all")
    bronze = _bronze(spark, folder)
    for e in EDITIONS:
        store_silver(spark, bronze, e, lake)
    stored = store_gold(spark, read_silver(spark, lake), lake)
    return stored.select("INSCRICAO", "NU_ANO", "FAIXA_ETARIA", "SG_UF_PROVA", "NU_NOTA_REDACAO", "YEAR")


def replace_edition_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Gold of both editions, then the 2022 partition alone replaced twice from its silver."""
    lake = _lake(spark, "replace-partition")
    bronze = _bronze(spark, folder)
    catalog.create_database(spark, lake.database)
    storage.overwrite_partitioned(gold(silver_editions(bronze)), lake.gold_path, ["YEAR"], lake.fmt)
    for _ in range(2):
        storage.replace_partitions(gold(silver(bronze, GOLD_EDITION)), lake.gold_path, ["YEAR"], lake.fmt)
    catalog.republish_table(spark, lake.database, GOLD_TABLE, lake.gold_path, lake.fmt, partitioned=True)
    return _partition_rows(spark, lake, GOLD_TABLE)


def publish_catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store every layer, (re)register each location, and count rows through the catalog."""
    lake = _lake(spark, "publish")
    bronze = _bronze(spark, folder)
    catalog.create_database(spark, lake.database)
    for e in EDITIONS:
        store_silver(spark, bronze, e, lake)
    store_gold(spark, storage.read_path(spark, lake.silver_path(GOLD_EDITION), lake.fmt), lake)
    gold_rows = read_gold(spark, lake)
    store_age_counts(spark, gold_rows, lake)
    store_state_means(spark, gold_rows, lake)
    catalog.register_table(spark, lake.database, MEANS_TABLE, lake.means_path, lake.fmt)
    names = [f"exam_{e}" for e in EDITIONS] + [GOLD_TABLE, AGE_TABLE, MEANS_TABLE]
    counts = [
        catalog.read_catalog_table(spark, lake.database, t).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), "rows")
        for t in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --------------------------------------------------------------------------- typed silver


TYPED_INTEGER_COLUMNS = ["NU_ANO", "TP_FAIXA_ETARIA", "TP_ESCOLA"]
TYPED_SCORE_COLUMNS = ["NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO"]


def typed_silver(bronze: DataFrame, edition: str = GOLD_EDITION) -> DataFrame:
    """Silver rows with integer codes and double scores; unreadable values become NULL.

    Integers must be digits only ('01' is 1, ' 3' is NULL); scores must be digits
    with an optional '.' and digits ('512,3' and 'NaN' are NULL).
    """
    rows = silver(bronze, edition)
    return rows.select(
        "NU_INSCRICAO",
        *[integer_code(c).alias(c) for c in TYPED_INTEGER_COLUMNS],
        "SG_UF_PROVA",
        *[score_decimal(c).cast("double").alias(c) for c in TYPED_SCORE_COLUMNS],
    )


def typed_null_report(bronze: DataFrame, edition: str = GOLD_EDITION) -> DataFrame:
    """Per typed column, how many present texts could not be read and became NULL."""
    rows = silver(bronze, edition)
    typed = {c: integer_code(c) for c in TYPED_INTEGER_COLUMNS} | {c: score_decimal(c) for c in TYPED_SCORE_COLUMNS}
    counts = rows.agg(*[F.count(F.when(F.col(c).isNotNull() & v.isNull(), 1)).alias(c) for c, v in typed.items()])
    pairs = ", ".join(f"'{c}', `{c}`" for c in typed)
    return counts.select(F.expr(f"stack({len(typed)}, {pairs}) AS (column_name, nulled)"))


def typed_silver_edition(spark: SparkSession, folder: str, edition: str = GOLD_EDITION) -> DataFrame:
    """Store the typed silver table and its unreadable-value report; return the typed rows."""
    root = fresh_location(spark, "typed-silver")
    bronze = _bronze(spark, folder)
    storage.overwrite_schema(typed_silver(bronze, edition), f"{root}/silver_typed_{edition}")
    storage.overwrite_schema(typed_null_report(bronze, edition), f"{root}/silver_typed_{edition}_nulls")
    return storage.read_path(spark, f"{root}/silver_typed_{edition}")

"""Score revisions: the revision in force, upserts into stored layers, history and lateness.

The feed is append-only and may repeat rows (same revision id) or deliver them
late. The revision in force per (registration, edition, area) is the greatest
(event time, revision id); a ``max`` over that struct is idempotent and
associative, so repeated rows need no separate pass and the aggregation
combines map-side. Applying revisions to records is one equi-join on
(registration, edition) against the revisions pivoted to one row per record;
records that surely have no revision are told apart first and never shuffled.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.codebooks import EDITIONS, SCORE_COLUMNS
from examlake.functions.scores import mean_difference, mean_from_parts, reads_as_decimal, score_decimal
from examlake.functions.text import trim_blanks
from examlake.operators.joins import split_by_keys
from examlake.operators.ranking import ordered_positions
from examlake.plans import layers
from examlake.plans.quality import deduplicate_registrations
from examlake.session import fresh_database_name, fresh_location
from examlake.sources import catalog, storage
from examlake.sources.tables import candidates, score_revisions

KEY = ["NU_INSCRICAO", "NU_ANO", "SG_AREA"]
DEFAULT_CUTOFF = datetime.datetime(2023, 2, 1, 0, 0, 0)
ONE_DAY_S = 86400


def normalised(revisions: DataFrame) -> DataFrame:
    """Area codes trimmed and upper-cased ('mt' is 'MT')."""
    return revisions.withColumn("SG_AREA", F.upper(trim_blanks("SG_AREA")))


def unique_revisions(revisions: DataFrame) -> DataFrame:
    """One row per revision id (rows sharing an id are copies)."""
    return normalised(revisions).dropDuplicates(["ID_REVISAO"])


def latest_score_revisions(revisions: DataFrame) -> DataFrame:
    """Per candidate score, the revision with the latest event time, ties to the greater id."""
    r = normalised(revisions)
    latest = F.max(F.struct("DT_REVISAO", "ID_REVISAO", "NU_NOTA_NOVA", "TP_MOTIVO"))
    g = r.groupBy(*KEY).agg(latest.alias("__in_force"), F.count_distinct("ID_REVISAO").alias("revisions"))
    return g.select(
        *KEY, F.col("__in_force.ID_REVISAO").alias("ID_REVISAO"), F.col("__in_force.NU_NOTA_NOVA").alias("NU_NOTA_NOVA"),
        F.col("__in_force.TP_MOTIVO").alias("TP_MOTIVO"), F.col("__in_force.DT_REVISAO").alias("DT_REVISAO"), "revisions",
    )


def received_by(revisions: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """Revisions received at or before ``cutoff``, a wall-clock time like the feed's own."""
    # A text literal cast to TIMESTAMP_NTZ does not depend on any time zone.
    limit = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return revisions.where(F.col("DT_RECEBIDO") <= limit)


def in_force_by_record(in_force: DataFrame) -> DataFrame:
    """One row per (registration, edition) with the new score of each revised area."""
    aggs = [
        F.max(F.when(F.col("SG_AREA") == area, F.struct(F.col("NU_NOTA_NOVA").alias("v")))).alias(f"__rev_{area}")
        for area in SCORE_COLUMNS
    ]
    return in_force.groupBy("NU_INSCRICAO", "NU_ANO").agg(*aggs)


def apply_revisions(
    records: DataFrame, in_force: DataFrame, id_col: str = "NU_INSCRICAO", year: Column | None = None
) -> DataFrame:
    """Records with each revised score replaced (NULL when annulled) and ``revised_areas`` added.

    Every input record gives one output row; revisions matching no record change nothing.
    Only records that may have a revision are shuffled.
    """
    year = year if year is not None else F.col("NU_ANO")
    per_record = in_force_by_record(in_force).withColumnsRenamed({"NU_INSCRICAO": "__rid", "NU_ANO": "__ryear"})
    keyed = records.withColumn("__year_text", year.cast("string"))
    cond = (F.col(id_col) == F.col("__rid")) & (F.col("__year_text") == F.col("__ryear"))
    revised_record = [F.col("NU_INSCRICAO"), F.col("NU_ANO")]
    maybe, never = split_by_keys(keyed, [F.col(id_col), F.col("__year_text")], in_force, revised_record)
    joined = maybe.join(per_record, on=cond, how="left")
    replaced = {
        col: F.when(F.col(f"__rev_{area}").isNotNull(), F.col(f"__rev_{area}.v")).otherwise(F.col(col))
        for area, col in SCORE_COLUMNS.items()
    }
    revised = sum((F.col(f"__rev_{area}").isNotNull().cast("int") for area in SCORE_COLUMNS), F.lit(0))
    out = joined.withColumns(replaced).withColumn("revised_areas", revised.cast("int"))
    out = out.drop("__rid", "__ryear", "__year_text", *[f"__rev_{a}" for a in SCORE_COLUMNS])
    return out.unionByName(never.drop("__year_text").withColumn("revised_areas", F.lit(0)))


def edition_records(bronze: DataFrame) -> DataFrame:
    return bronze.where(F.col("NU_ANO").isin(*EDITIONS) & F.col("NU_INSCRICAO").isNotNull())


def applied_scores(bronze: DataFrame, in_force: DataFrame) -> DataFrame:
    applied = apply_revisions(edition_records(bronze), in_force)
    return applied.select("NU_INSCRICAO", "NU_ANO", *SCORE_COLUMNS.values(), "revised_areas")


def unmatched_revisions(in_force: DataFrame, bronze: DataFrame) -> DataFrame:
    """Revisions in force that name no candidate record."""
    record = [F.col("NU_INSCRICAO"), F.col("NU_ANO")]
    ids = bronze.select(*record).where(F.col("NU_INSCRICAO").isNotNull())
    revised, _ = split_by_keys(ids, record, in_force, record)
    return in_force.join(revised.distinct(), on=["NU_INSCRICAO", "NU_ANO"], how="left_anti")


def merge_into_table(
    spark: SparkSession, database: str, table: str, versions_root: str, in_force: DataFrame,
    id_col: str, year: Column, partitioned_by: list[str] | None = None, fmt: str = storage.DEFAULT_FORMAT,
) -> str:
    """Upsert the revisions in force into a published table, copy-on-write; returns the new location.

    The merged rows are written to a new version folder under ``versions_root`` and
    the catalog name is pointed at it, so readers see the old or the new table,
    never a half-written one, and the rows being rewritten are never deleted while
    they are read. Applying the same revisions again yields the same rows.
    """
    location = f"{versions_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    current = catalog.read_catalog_table(spark, database, table)
    merged = apply_revisions(current, in_force, id_col, year).drop("revised_areas").select(*current.columns)
    if partitioned_by:
        storage.overwrite_partitioned(merged, location, partitioned_by, fmt)
    else:
        storage.overwrite_schema(merged, location, fmt)
    catalog.republish_table(spark, database, table, location, fmt, partitioned=bool(partitioned_by))
    return location


def revision_history(revisions: DataFrame) -> DataFrame:
    """Validity interval of every score version; one row per revision."""
    r = unique_revisions(revisions).select("ID_REVISAO", *KEY, "NU_NOTA_NOVA", "DT_REVISAO")
    # Numbered by a range sort, not a window per score, so one heavily revised score
    # does not gather all its revisions in one task.
    seq = ordered_positions(r, KEY, ["DT_REVISAO", "ID_REVISAO"], "DT_REVISAO")
    return seq.select(
        "ID_REVISAO", *KEY, F.col("__position").cast("int").alias("VERSAO"), "NU_NOTA_NOVA",
        F.col("DT_REVISAO").alias("VALIDO_DE"), F.col("__next").alias("VALIDO_ATE"),
    )


def score_revision_audit_trail(bronze: DataFrame, revisions: DataFrame) -> DataFrame:
    """Five rows per record, one per area: the original score, its revisions in order, the current score.

    Revisions are gathered per record first, so records are joined once and then
    spread over their areas without another shuffle.
    """
    entry = F.struct("DT_REVISAO", "ID_REVISAO", "NU_NOTA_NOVA", "TP_MOTIVO", "DT_RECEBIDO")
    chains = unique_revisions(revisions).groupBy(F.col("NU_INSCRICAO").alias("__rid"), F.col("NU_ANO").alias("__ryear")).agg(
        *[F.array_sort(F.collect_list(F.when(F.col("SG_AREA") == area, entry))).alias(f"__{area}") for area in SCORE_COLUMNS]
    )
    match = (F.col("NU_INSCRICAO") == F.col("__rid")) & (F.col("NU_ANO") == F.col("__ryear"))
    joined = bronze.select("NU_INSCRICAO", "NU_ANO", *SCORE_COLUMNS.values()).join(chains, match, "left")
    parts = ", ".join(f"'{area}', {column}, __{area}" for area, column in SCORE_COLUMNS.items())
    rows = joined.select("NU_INSCRICAO", "NU_ANO", F.expr(f"stack({len(SCORE_COLUMNS)}, {parts}) AS (SG_AREA, NOTA_ORIGINAL, __chain)"))
    fields = ["ID_REVISAO", "NU_NOTA_NOVA", "TP_MOTIVO", "DT_REVISAO", "DT_RECEBIDO"]
    ordered = F.transform("__chain", lambda r: F.struct(*[r[f].alias(f) for f in fields]))
    last = F.try_element_at("__chain", F.lit(-1))
    return rows.select(
        "NU_INSCRICAO", "NU_ANO", "SG_AREA", "NOTA_ORIGINAL", F.coalesce(ordered, F.array()).alias("REVISOES"),
        F.when(last.isNotNull(), last["NU_NOTA_NOVA"]).otherwise(F.col("NOTA_ORIGINAL")).alias("NOTA_ATUAL"),
    )


def late_revision_report(revisions: DataFrame) -> DataFrame:
    """Revisions, late ones (over a day) and the longest arrival delay per edition and area."""
    r = unique_revisions(revisions)
    delay = F.floor(F.expr("timestampdiff(MICROSECOND, DT_REVISAO, DT_RECEBIDO)") / 1_000_000).cast("bigint")
    g = r.withColumn("__delay", delay).groupBy("NU_ANO", "SG_AREA").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count(F.when(F.col("__delay") > ONE_DAY_S, 1)).alias("late"),
        F.max("__delay").alias("max_delay_s"),
    )
    return g.withColumn("late_share", F.col("late") / F.col("revisions"))


def revision_score_changes(bronze: DataFrame, revisions: DataFrame) -> DataFrame:
    """Movement of scores by the revisions in force, against single-version records.

    Only records that may have a revision are compared and joined.
    """
    record = [F.col("NU_INSCRICAO"), F.col("NU_ANO")]
    revised, _ = split_by_keys(edition_records(bronze), record, revisions, record)
    single = deduplicate_registrations(revised)
    pairs = ", ".join(f"'{a}', {c}" for a, c in SCORE_COLUMNS.items())
    old = single.select("NU_INSCRICAO", "NU_ANO", F.expr(f"stack({len(SCORE_COLUMNS)}, {pairs}) AS (SG_AREA, __old)"))
    in_force = latest_score_revisions(revisions).select(*KEY, "NU_NOTA_NOVA")
    both = old.join(in_force, on=KEY, how="inner").where(reads_as_decimal("__old") & reads_as_decimal("NU_NOTA_NOVA"))
    change = score_decimal("NU_NOTA_NOVA") - score_decimal("__old")
    g = both.withColumn("__d", change).groupBy("NU_ANO", "SG_AREA").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("__d") > 0, 1)).alias("raised"),
        F.count(F.when(F.col("__d") < 0, 1)).alias("lowered"),
        F.sum("__d").alias("__s"),
    )
    return g.select("NU_ANO", "SG_AREA", "pairs", "raised", "lowered", mean_from_parts("__s", "pairs").alias("mean_change"))


# --------------------------------------------------------------------------- jobs over a table folder


def latest_score_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_score_revisions(score_revisions(spark, folder))


def apply_score_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Current five scores of every edition record, with the stored layers upserted alongside.

    Side effects: silver tables of both editions and gold are published, the
    revisions in force are merged into each, and revisions naming no record are
    written to an unmatched table.
    """
    bronze = candidates(spark, folder)
    in_force = latest_score_revisions(score_revisions(spark, folder))
    lake = layers.Lake(fresh_location(spark, "revised"), fresh_database_name())
    for e in EDITIONS:
        layers.store_silver(spark, bronze, e, lake)
        merge_into_table(spark, lake.database, f"exam_{e}", lake.silver_path(e) + "_versions", in_force,
                         "NU_INSCRICAO", F.col("NU_ANO"))
    layers.store_gold(spark, storage.read_path(spark, lake.silver_path("2022"), lake.fmt), lake)
    merge_into_table(spark, lake.database, layers.GOLD_TABLE, lake.gold_path + "_versions", in_force,
                     "INSCRICAO", F.col("NU_ANO"), ["YEAR"])
    storage.overwrite_schema(unmatched_revisions(in_force, bronze), f"{lake.root}/unmatched_revisions", lake.fmt)
    return applied_scores(bronze, in_force)


def scores_as_of_arrival(spark: SparkSession, folder: str, cutoff: datetime.datetime = DEFAULT_CUTOFF) -> DataFrame:
    in_force = latest_score_revisions(received_by(score_revisions(spark, folder), cutoff))
    return applied_scores(candidates(spark, folder), in_force)


def revision_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return revision_history(score_revisions(spark, folder))


def score_revision_audit_trail_job(spark: SparkSession, folder: str) -> DataFrame:
    return score_revision_audit_trail(candidates(spark, folder), score_revisions(spark, folder))


def late_revision_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_revision_report(score_revisions(spark, folder))


def revision_score_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return revision_score_changes(candidates(spark, folder), score_revisions(spark, folder))



def revision_impact_on_state_means(bronze: DataFrame, revisions: DataFrame) -> DataFrame:
    """State means of each area over complete 2022 gold rows, before and after the revisions in force.

    Rows are those of the published score aggregate (id and five score texts
    present). After revision, an annulled score is left out of its mean.
    ``revised`` counts the rows whose score in that area a revision replaced.
    """
    rows = edition_records(layers.silver(bronze, layers.GOLD_EDITION))
    for c in SCORE_COLUMNS.values():
        rows = rows.where(F.col(c).isNotNull())
    before = rows.select("NU_INSCRICAO", "NU_ANO", "SG_UF_PROVA", *[F.col(c).alias(f"__old_{a}") for a, c in SCORE_COLUMNS.items()])
    after = apply_revisions(before.withColumns({c: F.col(f"__old_{a}") for a, c in SCORE_COLUMNS.items()}),
                            latest_score_revisions(revisions))
    triples = ", ".join(f"'{a}', __old_{a}, {c}" for a, c in SCORE_COLUMNS.items())
    long = after.select("SG_UF_PROVA", F.expr(f"stack({len(SCORE_COLUMNS)}, {triples}) AS (area, old, new)"))
    changed = ~F.col("old").eqNullSafe(F.col("new"))
    g = long.groupBy("SG_UF_PROVA", "area").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(changed, 1)).alias("revised"),
        F.sum(score_decimal("old")).alias("__so"), F.count(score_decimal("old")).alias("__no"),
        F.sum(score_decimal("new")).alias("__sn"), F.count(score_decimal("new")).alias("__nn"),
    )
    return g.select(
        "SG_UF_PROVA", "area", "candidates", "revised",
        mean_from_parts("__so", "__no").alias("MEDIA_ANTES"),
        mean_from_parts("__sn", "__nn").alias("MEDIA_DEPOIS"),
        mean_difference("__sn", "__nn", "__so", "__no").alias("CHANGE"),
    )


def revision_impact_on_state_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return revision_impact_on_state_means(candidates(spark, folder), score_revisions(spark, folder))

"""The results refreshed from every source at once: bronze records, delivered files, revisions.

A correction can annul an essay score or give one to a record that had none, so the
revisions in force are applied before silver chooses the records with an essay score.
Each edition has one silver table for all its records; ``NO_ARQUIVO`` names the
delivered file a record came in and is NULL for those of the bronze extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.codebooks import EDITIONS, SCORE_RENAMES, STATE_MEAN_NAMES
from examlake.functions.scores import score_decimal
from examlake.operators.relational import drop_incomplete, exact_group_means, project_renamed
from examlake.plans import layers
from examlake.plans.delivered import parse_delivered_files, with_silver_columns
from examlake.plans.revisions import apply_revisions, latest_score_revisions
from examlake.plans.steps import StepLog
from examlake.session import fresh_database_name, fresh_location
from examlake.sources import catalog, storage
from examlake.sources.tables import candidates, delivered_lines, score_revisions


def all_records(bronze: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of the bronze extract and of every delivered file; columns a source lacks are NULL.

    A file whose lines arrive more than once counts once.
    """
    delivered = parse_delivered_files(lines.dropDuplicates(["NO_ARQUIVO", "NU_LINHA"]))
    return with_silver_columns(bronze).unionByName(with_silver_columns(delivered))


def revised_silver(records: DataFrame, in_force: DataFrame, edition: str) -> DataFrame:
    """One edition's records with their current scores, those with an essay score."""
    revised = apply_revisions(layers.edition_rows(records, edition), in_force)
    return layers.silver(revised.drop("revised_areas")).select(*records.columns)


def state_means_by_edition(gold_rows: DataFrame) -> DataFrame:
    """Candidates with an id and five scores, and their exact means, per edition and state."""
    scores = project_renamed(gold_rows, {"YEAR": "YEAR", **SCORE_RENAMES})
    complete = drop_incomplete(scores, ["INSCRICAO", *STATE_MEAN_NAMES])
    means = {mean: score_decimal(score) for score, mean in STATE_MEAN_NAMES.items()}
    return exact_group_means(complete, ["YEAR", "UF_PROVA"], means, {"candidates": F.count(F.lit(1))})


def refresh_results(
    spark: SparkSession, bronze: DataFrame, lines: DataFrame, revisions: DataFrame, lake: layers.Lake, run: str
) -> DataFrame:
    """Refresh every stored layer of ``lake`` and return the state means.

    ``run`` names this refresh. After a stop, calling again with the same name goes on
    after the last finished step; a new name refreshes everything. Catalog names are set
    every time, since a new session may not know them.
    """
    log = StepLog(spark, f"{lake.root}/_refresh_steps", run)
    in_force_path = f"{lake.root}/revisions_in_force"
    log.once("revisions", lambda: storage.overwrite_schema(latest_score_revisions(revisions), in_force_path, lake.fmt))
    in_force = storage.read_path(spark, in_force_path, lake.fmt)

    records = all_records(bronze, lines)
    catalog.create_database(spark, lake.database)
    for edition in EDITIONS:
        path = lake.silver_path(edition)
        log.once(f"silver {edition}", lambda: storage.overwrite_schema(revised_silver(records, in_force, edition), path, lake.fmt))
        catalog.register_table(spark, lake.database, f"exam_{edition}", path, lake.fmt)

    log.once("gold", lambda: layers.store_gold(spark, layers.read_silver(spark, lake), lake))
    catalog.register_table(spark, lake.database, layers.GOLD_TABLE, lake.gold_path, lake.fmt, partitioned=True)
    gold_rows = layers.read_gold(spark, lake)
    log.once("age counts", lambda: layers.store_age_counts(spark, gold_rows, lake))
    catalog.register_table(spark, lake.database, layers.AGE_TABLE, lake.age_path, lake.fmt, partitioned=True)
    log.once("state means", lambda: storage.overwrite_schema(state_means_by_edition(gold_rows), lake.means_path, lake.fmt))
    catalog.register_table(spark, lake.database, layers.MEANS_TABLE, lake.means_path, lake.fmt)
    with catalog.use_database(spark, lake.database):
        return spark.table(layers.MEANS_TABLE)


def refresh_results_from_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new lake from the stored bronze, delivered-line and revision tables."""
    lake = layers.Lake(fresh_location(spark, "results"), fresh_database_name())
    sources = (read(spark, folder) for read in (candidates, delivered_lines, score_revisions))
    return refresh_results(spark, *sources, lake, run="first")


# The same means in DuckDB. It reads the input tables and ``delivered_records``, the parsed delivered files.
_AREAS = {"CN": "CIENCIA_NATUREZA", "CH": "CIENCIA_HUMANAS", "LC": "LINGUAGEM_CODIGOS", "MT": "MATEMATICA", "REDACAO": "REDACAO"}
STATE_MEANS_SQL = f"""
WITH rev AS (
  SELECT NU_INSCRICAO, NU_ANO, upper(trim(SG_AREA)) AS area, last(struct_pack(v := NU_NOTA_NOVA) ORDER BY DT_REVISAO, ID_REVISAO) AS nova
  FROM score_revisions GROUP BY ALL
), rec AS (
  SELECT NU_INSCRICAO, NU_ANO, SG_UF_PROVA, {', '.join(f'NU_NOTA_{a}' for a in _AREAS)} FROM exam_candidates
  UNION ALL
  SELECT NU_INSCRICAO, NU_ANO, SG_UF_PROVA, {', '.join(f'NU_NOTA_{a}' for a in _AREAS)} FROM delivered_records
), cur AS (
  SELECT rec.NU_INSCRICAO AS id, CAST(rec.NU_ANO AS INTEGER) AS YEAR, SG_UF_PROVA AS UF_PROVA,
    {', '.join(f'CASE WHEN r{a}.nova IS NULL THEN NU_NOTA_{a} ELSE r{a}.nova.v END AS {a}' for a in _AREAS)}
  FROM rec {' '.join(f"LEFT JOIN rev r{a} ON r{a}.NU_INSCRICAO = rec.NU_INSCRICAO AND r{a}.NU_ANO = rec.NU_ANO AND r{a}.area = '{a}'" for a in _AREAS)}
  WHERE rec.NU_ANO IN ('2021', '2022')
), num AS (
  SELECT YEAR, UF_PROVA, {', '.join(f"CASE WHEN regexp_full_match({a}, '[0-9]+([.][0-9]+)?') THEN CAST({a} AS DECIMAL(18,6)) END AS {a}" for a in _AREAS)}
  FROM cur WHERE id IS NOT NULL AND {' AND '.join(f'{a} IS NOT NULL' for a in _AREAS)}
)
SELECT YEAR, UF_PROVA, count(*) AS candidates,
  {', '.join(f"CAST((CAST(sum({a}) * 1000000 AS HUGEINT) * 200 + count({a}) * 1000000) // nullif(count({a}) * 2000000, 0) AS DOUBLE) / 100 AS MEDIA_{n}" for a, n in _AREAS.items())}
FROM num GROUP BY YEAR, UF_PROVA
"""

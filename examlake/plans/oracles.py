"""DuckDB SQL stating what a query returns, as an independent check of the Spark plans.

Each statement reads the input tables as views under their own names
(``exam_candidates``, ``municipalities``, ``test_items``, ``score_revisions``,
``exam_lines``). Queries whose result depends on storage side effects are
checked on the rows they return. Several queries share one statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> statement file (without .sql) stating its result.
QUERY_SQL = {
    "ingest_silver_edition": "silver_2022_rows",
    "stored_table_round_trip": "silver_2022_rows",
    "overwrite_keeps_schema": "silver_2022_essay_ids",
    "build_gold_candidates": "build_gold_candidates",
    "age_sex_counts": "age_sex_counts",
    "profile_counts_by_name": "profile_counts_by_name",
    "profile_counts_by_code": "profile_counts_by_code",
    "candidate_scores": "candidate_scores",
    "overwrite_replaces_schema": "candidate_scores",
    "complete_scores": "complete_scores",
    "state_score_means": "state_score_means",
    "refresh_all_layers": "state_score_means",
    "preview_rows": "preview_rows",
    "age_code_as_integer": "age_code_as_integer",
    "gold_partition_layout": "gold_partition_layout",
    "replace_edition_partition": "replace_edition_partition",
    "build_gold_all_editions": "build_gold_all_editions",
    "publish_catalog_tables": "publish_catalog_tables",
    "apply_score_revisions": "applied_scores",
    "streaming_revision_upsert": "revisions_in_force",
}


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    """Query name -> SQL, for every query that has a statement file."""
    out = {q: statement(f) for q, f in QUERY_SQL.items()}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem not in out and path.stem not in set(QUERY_SQL.values()):
            out[path.stem] = path.read_text()
    return out

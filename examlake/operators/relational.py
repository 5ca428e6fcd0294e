"""Generic DataFrame -> DataFrame operators: projection, renames, filters, counts, means, previews.

They compose with ``df.transform`` and know nothing about exams; column names
come in as arguments.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions.scores import mean_from_parts


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the listed columns, in the listed order."""
    return df.select(*names)


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename in place, all at once; a missing old name is a no-op.

    The new names are computed once from the current schema, so a swap cannot
    produce two columns of the same name, and any duplicate result is rejected.
    """
    new_names = [renames.get(c, c) for c in df.columns]
    if len(set(new_names)) != len(new_names):
        raise ValueError(f"renaming would duplicate a column name: {new_names}")
    return df.toDF(*new_names)


def project_renamed(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the mapping's keys, in its order, under the mapping's values."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append computed columns, or replace existing ones in place."""
    return df.withColumns(dict(exprs))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where one column is present; expressed as IsNotNull so it reaches the scan."""
    return df.where(F.col(column).isNotNull())


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with every listed column present.

    Written as a conjunction of IsNotNull rather than ``dropna`` so that the
    predicates are pushed into the Parquet scan.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key combination; NULL keys form groups. Partial + final hash aggregation."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def exact_group_means(
    df: DataFrame,
    keys: Sequence[str],
    means: Mapping[str, Column],
    counts: Mapping[str, Column] | None = None,
    places: int = 2,
) -> DataFrame:
    """Per group, exactly rounded means of decimal measures, plus optional extra aggregates.

    ``means`` maps an output name to a DECIMAL column (NULL values are left out of
    that mean only). ``counts`` maps output names to any aggregate expressions.
    One shuffle: sums and counts are combined map-side, so a hot key costs no more
    than any other.
    """
    counts = dict(counts or {})
    aggs: list[Column] = [expr.alias(name) for name, expr in counts.items()]
    for i, (_, value) in enumerate(means.items()):
        aggs.append(F.sum(value).alias(f"__sum{i}"))
        aggs.append(F.count(value).alias(f"__n{i}"))
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(c) for c in counts]
    out += [mean_from_parts(f"__sum{i}", f"__n{i}", places).alias(name) for i, name in enumerate(means)]
    return grouped.select(*out)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """A bounded read. With ``order_by`` the rows are repeatable: ascending, NULLs last.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each task keeps its
    own top n and only those reach the final merge, so the full table is never sorted.
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)

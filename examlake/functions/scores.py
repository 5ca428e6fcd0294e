"""Score texts: classification, exact decimal values and exactly rounded ratios.

Scores arrive as text. A score "reads" when the whole text is digits with an
optional '.' and digits; it is then an exact DECIMAL(18,6). Means are kept as
exact sums and counts and rounded half away from zero with integer division,
so no binary floating-point drift can move a result across a rounding tie,
however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
DECIMAL_COMMA = r"^[0-9]+,[0-9]+\z"
SCORE_TYPE = "decimal(18,6)"
SCORE_SCALE = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reads_as_decimal(c: Column | str) -> Column:
    c = _col(c)
    return c.rlike(PLAIN_DECIMAL)


def score_decimal(c: Column | str) -> Column:
    """Exact decimal value of a plain decimal text; NULL for '512,3', 'NaN', blanks or NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(SCORE_TYPE))


def score_double(c: Column | str) -> Column:
    """The same value as a double, for statistics that are not rounded means."""
    return score_decimal(c).cast("double")


def score_kind(c: Column | str) -> Column:
    """Form of a score text: NULL, DECIMAL, OUT_OF_RANGE, DECIMAL_COMMA, NAN or OTHER."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("NULL"))
        .when(c.rlike(PLAIN_DECIMAL) & (c.try_cast(SCORE_TYPE) <= 1000), F.lit("DECIMAL"))
        .when(c.rlike(PLAIN_DECIMAL), F.lit("OUT_OF_RANGE"))
        .when(c.rlike(DECIMAL_COMMA), F.lit("DECIMAL_COMMA"))
        .when(F.lower(c) == "nan", F.lit("NAN"))
        .otherwise(F.lit("OTHER"))
    )


def exact_round(numerator: str, denominator: str, places: int = 2) -> Column:
    """Round ``numerator / denominator`` half away from zero, exactly, and return a double.

    Both arguments are SQL expressions that evaluate to integers (DECIMAL(38,0) or
    BIGINT). The quotient is formed with integer division, so the tie decision is
    exact. NULL when the denominator is 0 or NULL.
    """
    scale = 10**places
    num = f"CAST(({numerator}) AS DECIMAL(38,0))"
    den = f"CAST(({denominator}) AS DECIMAL(38,0))"
    return F.expr(
        f"CASE WHEN {den} > 0 THEN "
        f"CAST(sign({num}) * ((abs({num}) * {2 * scale} + {den}) div ({den} * 2)) AS DOUBLE) / {scale} END"
    )


def scaled_sum_sql(sum_column: str) -> str:
    """SQL for an exact DECIMAL sum of scores as an integer count of 1e-6 units."""
    return f"CAST({sum_column} * {10**SCORE_SCALE} AS DECIMAL(38,0))"


def mean_from_parts(sum_column: str, count_column: str, places: int = 2) -> Column:
    """Exactly rounded mean from an exact decimal sum column and a count column."""
    return exact_round(scaled_sum_sql(sum_column), f"{count_column} * {10**SCORE_SCALE}", places)


def mean_difference(sum_a: str, n_a: str, sum_b: str, n_b: str, places: int = 2) -> Column:
    """Exactly rounded ``sum_a/n_a - sum_b/n_b``; NULL when either side is empty."""
    num = f"({scaled_sum_sql(sum_a)} * {n_b} - {scaled_sum_sql(sum_b)} * {n_a})"
    den = f"(CAST({n_a} AS DECIMAL(38,0)) * {n_b} * {10**SCORE_SCALE})"
    return F.when((F.col(n_a) > 0) & (F.col(n_b) > 0), exact_round(num, den, places))

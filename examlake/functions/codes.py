"""Column expressions for codes: whole-value decoding, integer codes and edition years.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from examlake.codebooks import AGE_BAND_LABELS, SCHOOL_TYPE_LABELS

_DIGITS = r"^[0-9]+\z"
_YEAR = r"^[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def codebook_map(codebook: Mapping[str, str]) -> Column:
    """A literal map expression; Catalyst folds it into a constant."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(codebook.items())])


def decode(c: Column | str, codebook: Mapping[str, str]) -> Column:
    """Replace a code by its label when the whole value equals a code.

    Unknown values (``'21'``, ``'01'``, ``' 3'``) pass through unchanged and NULL
    stays NULL. One map lookup equals a chain of anchored replacements because no
    label is itself a code.
    """
    c = _col(c)
    return F.coalesce(F.try_element_at(codebook_map(codebook), c), c)


def decode_age_band(c: Column | str) -> Column:
    return decode(c, AGE_BAND_LABELS)


def decode_school_type(c: Column | str) -> Column:
    return decode(c, SCHOOL_TYPE_LABELS)


def integer_code(c: Column | str) -> Column:
    """The base-10 integer a text spells when it is digits only ('01' -> 1), else NULL.

    Blanks, signs, letters and decimals give NULL, unlike a plain cast, which trims.
    """
    c = _col(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("int"))


def edition_year(c: Column | str) -> Column:
    """Integer year of an edition text read as a date; a bare year is 1 January of it.

    ``try_to_date`` keeps a malformed text (``'2O22'``) from failing the job under
    ANSI mode; it becomes NULL instead.
    """
    return F.year(F.try_to_date(_col(c)))


def four_digit_year(c: Column | str) -> Column:
    """Integer year when the text is exactly four digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_YEAR), c.try_cast("int"))

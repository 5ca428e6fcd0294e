"""Text repair for typed names: Latin-1 misreads, Unicode forms, blanks and case.

Spark has built-in expressions for the byte-level repair, trimming and case,
but none for Unicode normalisation, so NFC/NFD run in small vectorised Pandas
UDFs. Callers apply them to distinct values after a pre-aggregation, never to
every record.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_LATIN1_ONLY = r"^[\x00-\xff]*$"
_EDGE_BLANKS = r"(?U)^\s+|\s+$"
_INNER_BLANKS = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def undo_latin1_misread(c: Column | str) -> Column:
    """Undo UTF-8 bytes that were read as Latin-1 ('SÃ£o' -> 'São').

    Applies only when every character is below U+0100 and the Latin-1 bytes of the
    text are valid UTF-8; any other text is returned unchanged.
    """
    c = _col(c)
    latin1 = F.encode(c, "ISO-8859-1")
    return (
        F.when(~c.rlike(_LATIN1_ONLY), c)
        .when(F.is_valid_utf8(latin1), F.decode(latin1, "UTF-8"))
        .otherwise(c)
    )


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


@pandas_udf(StringType())
def strip_marks(s: pd.Series) -> pd.Series:
    """Canonical decomposition (NFD) with combining marks removed: 'São' -> 'Sao'."""

    def one(v):
        if not isinstance(v, str):
            return v
        return "".join(ch for ch in unicodedata.normalize("NFD", v) if not unicodedata.category(ch).startswith("M"))

    return s.map(one)


def trim_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def repair_name(c: Column | str) -> Column:
    """Latin-1 misread undone, then NFC, then trimmed; case is kept."""
    return trim_blanks(nfc(undo_latin1_misread(c)))


def name_key(c: Column | str) -> Column:
    """Matching key for names: repaired, accents removed, upper case, single inner blanks, trimmed."""
    stripped = strip_marks(undo_latin1_misread(c))
    return trim_blanks(F.regexp_replace(F.upper(stripped), _INNER_BLANKS, " "))

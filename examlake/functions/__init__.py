"""Column expressions shared by the jobs."""

from examlake.functions.codes import (
    codebook_map,
    decode,
    decode_age_band,
    decode_school_type,
    edition_year,
    four_digit_year,
    integer_code,
)
from examlake.functions.scores import (
    exact_round,
    mean_difference,
    mean_from_parts,
    reads_as_decimal,
    score_decimal,
    score_double,
    score_kind,
)

__all__ = [
    "codebook_map",
    "decode",
    "decode_age_band",
    "decode_school_type",
    "edition_year",
    "exact_round",
    "four_digit_year",
    "integer_code",
    "mean_difference",
    "mean_from_parts",
    "reads_as_decimal",
    "score_decimal",
    "score_double",
    "score_kind",
]

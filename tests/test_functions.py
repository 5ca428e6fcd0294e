"""Column functions against plain Python definitions, on generated values."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from examlake.codebooks import AGE_BAND_LABELS, SCHOOL_TYPE_LABELS
from examlake.functions.codes import decode, integer_code
from examlake.functions.scores import exact_round, score_decimal, score_kind

CODES = st.one_of(
    st.none(),
    st.sampled_from(list(AGE_BAND_LABELS) + ["01", " 3", "21", "0", "10 ", "1\n", "4", "", "20.0"]),
    st.text(alphabet="0123456789 .", max_size=4),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(CODES, min_size=1, max_size=40))
def test_decode_equals_anchored_replacement_chain(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    chain = F.col("c")
    for code, label in AGE_BAND_LABELS.items():
        chain = F.regexp_replace(chain, f"^{code}$", label)
    got = df.select(decode("c", AGE_BAND_LABELS).alias("d"), chain.alias("r"), "c").collect()
    for row in got:
        if row.c is not None and row.c.endswith("\n"):
            # Java's '$' also matches before a final line break; whole-value decoding does not.
            assert row.d == row.c
        else:
            assert row.d == row.r


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**9)), min_size=1, max_size=30))
def test_exact_round_is_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.x for r in df.select(exact_round("n", "d").alias("x")).collect()]
    for (n, d), x in zip(pairs, got):
        q = (Decimal(abs(n)) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        expected = float(q if n >= 0 else -q)
        assert x == expected, (n, d, x, expected)


SCORES = st.one_of(
    st.none(),
    st.sampled_from(["512.3", "512,3", "NaN", "nan", "600.0", "1000", "1000.1", " 512.3", "-5", "7.", ".5", "0", "1e3"]),
    st.text(alphabet="0123456789.,", max_size=7),
)


def kind(v):
    if v is None:
        return "NULL"
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?", v):
        return "DECIMAL" if Decimal(v) <= 1000 else "OUT_OF_RANGE"
    if re.fullmatch(r"[0-9]+,[0-9]+", v):
        return "DECIMAL_COMMA"
    if v.lower() == "nan":
        return "NAN"
    return "OTHER"


@settings(max_examples=30, deadline=None)
@given(st.lists(SCORES, min_size=1, max_size=40))
def test_score_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", score_kind("s").alias("k"), score_decimal("s").alias("v"), integer_code("s").alias("i")).collect()
    for r in rows:
        assert r.k == kind(r.s), r.s
        plain = r.s is not None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", r.s) and len(r.s.split(".")[0]) <= 12
        assert (r.v is not None) == bool(plain), r.s
        digits = r.s is not None and re.fullmatch(r"[0-9]+", r.s) and int(r.s) < 2**31
        assert r.i == (int(r.s) if digits else None), r.s


def test_school_codes_decode_whole_values_only(spark):
    df = spark.createDataFrame([("1",), ("10",), ("01",), ("4",), (None,), ("3",)], "c string")
    got = [r.d for r in df.select(decode("c", SCHOOL_TYPE_LABELS).alias("d")).collect()]
    assert got == ["Não Respondeu", "10", "01", "4", None, "Privada"]

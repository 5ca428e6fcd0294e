"""Mathematics item analysis: answer strings scored against the booklet answer keys.

Booklets are few (editions x colours) and each holds 45 positions, so the
booklet table - one row per booklet with its positions as an ordered array -
is a lookup joined through a size-checked broadcast. Per-candidate scoring is a
higher-order array expression over that array (no explode, stays in the JVM).

Item-level statistics never join the 45-fold exploded answers with anything:
answers are exploded to (booklet, position, value) and immediately counted
map-side, which collapses them to at most booklets x positions x options rows;
only that compact table meets the item table. Sufficient statistics (counts,
sums of raw scores and their squares) give point-biserial correlations and the
Rasch calibration without a second pass over candidates.

The one step that is not a Spark expression is the 3PL maximum-likelihood
ability of each candidate, a numerical optimisation done in an Arrow-batched
Pandas UDF (vectorised over the rows of each batch).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from examlake.codebooks import ITEMS_PER_BOOKLET
from examlake.functions.codes import integer_code
from examlake.functions.scores import mean_from_parts, reads_as_decimal, score_decimal
from examlake.operators.joins import lookup_join
from examlake.operators.partitioning import spread
from examlake.operators.relational import group_count
from examlake.session import ensure_checkpoint_dir, ensure_library_on_workers
from examlake.sources.tables import candidates, test_items

ANSWERS = "TX_RESPOSTAS_MT"
BOOKLET = "CO_PROVA_MT"
_BAD_CHARACTER = r"[^A-E.*]"


def booklets(items: DataFrame) -> DataFrame:
    """One row per booklet: its code as text, edition and positions in order."""
    pos = F.struct(
        F.col("CO_POSICAO").alias("pos"), F.col("CO_ITEM").alias("item"), F.col("TX_GABARITO").alias("key"),
        F.col("IN_ITEM_ABAN").alias("aban"), F.col("CO_HABILIDADE").alias("skill"),
        F.col("NU_PARAM_A").alias("a"), F.col("NU_PARAM_B").alias("b"), F.col("NU_PARAM_C").alias("c"),
    )
    return items.groupBy("CO_PROVA").agg(
        F.first("NU_ANO").alias("__booklet_year"), F.array_sort(F.collect_list(pos)).alias("__positions")
    ).select(F.col("CO_PROVA").cast("string").alias(BOOKLET), "__booklet_year", "__positions")


def _char_at_pos(p: Column) -> Column:
    return F.substring(F.col(ANSWERS), p["pos"], 1)


def correct_flags() -> Column:
    """Per booklet position: 1 when the answer there equals the key of a kept item, else 0."""
    return F.transform(
        "__positions", lambda p: F.when((p["aban"] == 0) & (_char_at_pos(p) == p["key"]), 1).otherwise(0)
    )


def with_booklet(rows: DataFrame, items: DataFrame, how: str = "left") -> DataFrame:
    """Rows joined with their booklet by the booklet code text."""
    return lookup_join(rows, booklets(items), on=BOOKLET, how=how)


def answered(bronze: DataFrame) -> DataFrame:
    """Records with an answer sheet and a booklet code, spread over the cluster for scoring."""
    return spread(bronze.where(F.col(ANSWERS).isNotNull() & F.col(BOOKLET).isNotNull()))


def scored_answers(bronze: DataFrame, items: DataFrame, how: str = "left") -> DataFrame:
    """Answered rows with ACERTOS, BRANCOS, DUPLAS and ITENS against their booklet."""
    rows = with_booklet(answered(bronze), items, how)
    known = F.col("__positions").isNotNull()
    first45 = F.substring(F.col(ANSWERS), 1, ITEMS_PER_BOOKLET)
    flags = correct_flags()
    acertos = F.aggregate(flags, F.lit(0), lambda acc, x: acc + x)
    itens = F.size(F.filter("__positions", lambda p: p["aban"] == 0))
    brancos = F.length(first45) - F.length(F.replace(first45, F.lit("."), F.lit("")))
    duplas = F.length(first45) - F.length(F.replace(first45, F.lit("*"), F.lit("")))
    return rows.withColumns({
        "__flags": F.when(known, flags),
        "ACERTOS": F.when(known, acertos).cast("int"),
        "BRANCOS": F.when(known, brancos).cast("int"),
        "DUPLAS": F.when(known, duplas).cast("int"),
        "ITENS": F.when(known, itens).cast("int"),
    })


def correct_answers_math(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Correct, blank and double-marked answers of each answer sheet against its booklet key."""
    s = scored_answers(bronze, items)
    return s.select("NU_INSCRICAO", "NU_ANO", BOOKLET, "ACERTOS", "BRANCOS", "DUPLAS", "ITENS")


def _position_items(items: DataFrame) -> DataFrame:
    return items.select(
        F.col("CO_PROVA").cast("string").alias(BOOKLET), F.col("CO_POSICAO").alias("__pos"),
        "CO_ITEM", "TX_GABARITO", "IN_ITEM_ABAN", "CO_HABILIDADE", "NU_ANO",
    )


def option_counts(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Answers per (booklet, position, chosen character) for rows with a known booklet.

    Every row contributes one answer to every position of its booklet; a sheet too
    short to reach a position contributes the empty string there.
    """
    rows = with_booklet(answered(bronze), items, "inner")
    chosen = F.transform("__positions", lambda p: F.struct(p["pos"].alias("__pos"), _char_at_pos(p).alias("OPCAO")))
    exploded = rows.select(BOOKLET, F.explode(chosen).alias("__c")).select(BOOKLET, "__c.__pos", "__c.OPCAO")
    return exploded.groupBy(BOOKLET, "__pos", "OPCAO").agg(F.count(F.lit(1)).alias("__n"))


def item_difficulty_stats(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Per item, pooled over booklets: sheets that saw it, correct and blank answers, share correct."""
    chosen = lookup_join(option_counts(bronze, items), _position_items(items), on=[BOOKLET, "__pos"], how="inner")
    g = chosen.groupBy("CO_ITEM").agg(
        F.first("IN_ITEM_ABAN").alias("IN_ITEM_ABAN"),
        F.sum("__n").alias("responders"),
        F.sum(F.when(F.col("OPCAO") == F.col("TX_GABARITO"), F.col("__n")).otherwise(0)).alias("correct"),
        F.sum(F.when(F.col("OPCAO") == ".", F.col("__n")).otherwise(0)).alias("blank"),
    )
    return g.select(
        "CO_ITEM", F.col("IN_ITEM_ABAN").cast("int"), F.col("responders").cast("bigint"),
        F.col("correct").cast("bigint"), F.col("blank").cast("bigint"),
        (F.col("correct") / F.col("responders")).alias("P_CORRECT"),
    )


def answer_option_distribution(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """How often each option was chosen per item, and whether it is the key."""
    counts = option_counts(bronze, items).where(F.col("OPCAO") != "")
    chosen = lookup_join(counts, _position_items(items), on=[BOOKLET, "__pos"], how="inner")
    g = chosen.groupBy("CO_ITEM", "OPCAO").agg(F.sum("__n").cast("bigint").alias("chosen"), F.first("TX_GABARITO").alias("__key"))
    return g.select("CO_ITEM", "OPCAO", "chosen", (F.col("OPCAO") == F.col("__key")).alias("IS_KEY"))


def _flag_rows(bronze: DataFrame, items: DataFrame, extra=()) -> DataFrame:
    """Known-booklet rows with per-position correct flags and their raw score T."""
    s = scored_answers(bronze, items, "inner")
    return s.select(BOOKLET, *extra, "__flags", F.col("ACERTOS").alias("__t"))


def item_discrimination(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Point-biserial correlation of each kept item with the rest score, from sufficient statistics."""
    rows = _flag_rows(bronze, items)
    # Every row carries a flag for every position of its booklet, so the per-position
    # counts and raw-score sums equal the per-booklet ones: one pass gives both.
    exploded = rows.select(BOOKLET, "__t", F.posexplode("__flags").alias("__p0", "__x"))
    t = F.col("__t")
    per_pos = exploded.groupBy(BOOKLET, (F.col("__p0") + 1).alias("__pos")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(t).alias("__st"), F.sum(t * t).alias("__stt"),
        F.sum("__x").alias("__sx"), F.sum(F.col("__x") * t).alias("__sxt"),
    )
    kept = _position_items(items).where(F.col("IN_ITEM_ABAN") == 0)
    joined = lookup_join(per_pos, kept, on=[BOOKLET, "__pos"], how="inner")
    g = joined.groupBy("CO_ITEM").agg(*[F.sum(c).cast("double").alias(c) for c in ["__n", "__sx", "__sxt", "__st", "__stt"]])
    n, sx, sxt, st, stt = (F.col(c) for c in ["__n", "__sx", "__sxt", "__st", "__stt"])
    # rest = T - x, and x is 0/1 so sum(x^2) = sum(x).
    sr = st - sx
    srr = stt - 2 * sxt + sx
    sxr = sxt - sx
    cov = n * sxr - sx * sr
    vx = n * sx - sx * sx
    vr = n * srr - sr * sr
    r = F.when((vx > 0) & (vr > 0), cov / F.sqrt(vx * vr))
    return g.select("CO_ITEM", n.cast("bigint").alias("responders"), r.alias("R_PB"))


def item_bias_by_sex(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Mantel-Haenszel odds ratio of each kept item between the sexes, among equal raw scores.

    ODDS_RATIO above 1 means that men do better on the item than women of the same raw
    score; DELTA is the same on the scale that testing programmes use. Answers are counted per
    booklet position, raw score and sex before anything else is joined or divided.
    """
    rows = _flag_rows(bronze.where(F.col("TP_SEXO").isin("M", "F")), items, ["TP_SEXO"])
    answers = rows.select(BOOKLET, "TP_SEXO", "__t", F.posexplode("__flags").alias("__p0", "__x"))
    counts = answers.groupBy(BOOKLET, (F.col("__p0") + 1).alias("__pos"), "__t").agg(*[
        F.count(F.when((F.col("TP_SEXO") == sex) & (F.col("__x") == right), 1)).alias(name)
        for name, sex, right in (("__a", "M", 1), ("__b", "M", 0), ("__c", "F", 1), ("__d", "F", 0))
    ])
    kept = _position_items(items).where(F.col("IN_ITEM_ABAN") == 0)
    strata = lookup_join(counts, kept, on=[BOOKLET, "__pos"], how="inner").groupBy("NU_ANO", "CO_ITEM", "__t").agg(
        *[F.sum(c).alias(c) for c in ("__a", "__b", "__c", "__d")]
    )
    a, b, c, d = (F.col(x).cast("double") for x in ("__a", "__b", "__c", "__d"))
    g = strata.groupBy("NU_ANO", "CO_ITEM").agg(
        F.sum(F.col("__a") + F.col("__b")).alias("male"), F.sum(F.col("__c") + F.col("__d")).alias("female"),
        F.sum(a * d / (a + b + c + d)).alias("__ad"), F.sum(b * c / (a + b + c + d)).alias("__bc"),
    )
    ratio = F.when(F.col("__bc") > 0, F.col("__ad") / F.col("__bc"))
    return g.select("NU_ANO", "CO_ITEM", "male", "female", ratio.alias("ODDS_RATIO"), F.when(ratio > 0, -2.35 * F.log(ratio)).alias("DELTA"))


def identical_answer_patterns(bronze: DataFrame, max_blanks: int = 5) -> DataFrame:
    """Groups of different registrations at one municipality and booklet with identical answers."""
    keys = ["NU_ANO", "CO_MUNICIPIO_PROVA", BOOKLET, ANSWERS]
    ans = F.col(ANSWERS)
    blanks = F.length(ans) - F.length(F.replace(ans, F.lit("."), F.lit("")))
    rows = bronze.where(
        F.col("NU_INSCRICAO").isNotNull() & F.col("CO_MUNICIPIO_PROVA").isNotNull()
        & F.col(BOOKLET).isNotNull() & ans.isNotNull() & (blanks <= max_blanks)
    )
    ids = rows.select(*keys, "NU_INSCRICAO").distinct()
    g = ids.groupBy(*keys).agg(F.count(F.lit(1)).alias("candidates"), F.array_sort(F.collect_list("NU_INSCRICAO")).alias("ids"))
    return g.where(F.col("candidates") >= 2)


def skill_mastery_by_state(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Answers and share correct per edition, state and skill, over kept items."""
    rows = _flag_rows(bronze, items, extra=("NU_ANO", "SG_UF_PROVA"))
    exploded = rows.select("NU_ANO", "SG_UF_PROVA", BOOKLET, F.posexplode("__flags").alias("__p0", "__x"))
    per_pos = exploded.groupBy("NU_ANO", "SG_UF_PROVA", BOOKLET, (F.col("__p0") + 1).alias("__pos")).agg(
        F.count(F.lit(1)).alias("__answers"), F.sum("__x").alias("__correct")
    )
    kept = _position_items(items).where(F.col("IN_ITEM_ABAN") == 0).drop("NU_ANO")
    joined = lookup_join(per_pos, kept, on=[BOOKLET, "__pos"], how="inner")
    g = joined.groupBy("NU_ANO", "SG_UF_PROVA", "CO_HABILIDADE").agg(
        F.sum("__answers").cast("bigint").alias("answers"), F.sum("__correct").cast("bigint").alias("correct")
    )
    return g.select("NU_ANO", "SG_UF_PROVA", F.col("CO_HABILIDADE").cast("int"), "answers", "correct",
                    (F.col("correct") / F.col("answers")).alias("P_CORRECT"))


def math_score_vs_correct_answers(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Spread of the official math score for each count of correct answers, per edition."""
    s = scored_answers(bronze.where(reads_as_decimal("NU_NOTA_MT")), items, "inner")
    mt = score_decimal("NU_NOTA_MT")
    g = s.groupBy("NU_ANO", "ACERTOS").agg(
        F.count(F.lit(1)).alias("candidates"), F.min(mt).cast("double").alias("MIN_MT"),
        F.max(mt).cast("double").alias("MAX_MT"), F.sum(mt).alias("__s"),
    )
    return g.select("NU_ANO", "ACERTOS", "candidates", "MIN_MT", "MAX_MT", mean_from_parts("__s", "candidates").alias("MEDIA_MT"))


def response_record_checks(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Records per edition and answer-sheet problem (presence, length, alphabet, booklet, edition)."""
    rows = with_booklet(bronze, items, "left")
    ans, pres = F.col(ANSWERS), F.col("TP_PRESENCA_MT")
    known = F.col("__positions").isNotNull()
    checks = {
        "ANSWERS_WITHOUT_PRESENCE": ans.isNotNull() & ~pres.eqNullSafe(F.lit("1")),
        "PRESENCE_WITHOUT_ANSWERS": pres.eqNullSafe(F.lit("1")) & ans.isNull(),
        "BAD_LENGTH": ans.isNotNull() & (F.length(ans) != ITEMS_PER_BOOKLET),
        "BAD_CHARACTER": ans.isNotNull() & ans.rlike(_BAD_CHARACTER),
        "UNKNOWN_BOOKLET": F.col(BOOKLET).isNotNull() & ~known,
        "WRONG_EDITION_BOOKLET": known & ~F.col("__booklet_year").eqNullSafe(integer_code("NU_ANO")),
    }
    problems = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))
    flagged = rows.select("NU_ANO", F.explode(problems).alias("problem"))
    return group_count(flagged, ["NU_ANO", "problem"], "rows")


# --------------------------------------------------------------------------- 3PL ability


THETA_LOW, THETA_HIGH = -4.0, 4.0
THETA_STEP = 0.001
_D = 1.7
_CHUNK = 2048
# So many grid steps make a cell; only cells that can hold a row's maximum are searched.
_CELL = 50
# Sums of the same terms may differ by so much in their last digits.
_TIE = 1e-11


def _item_loglik(grid: np.ndarray, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log P and log(1 - P) of each item at each grid ability (grid x items)."""
    p = c[None, :] + (1.0 - c[None, :]) / (1.0 + np.exp(-_D * a[None, :] * (grid[:, None] - b[None, :])))
    p = np.clip(p, 1e-300, 1.0)
    q = np.clip(1.0 - p, 1e-300, 1.0)
    return np.log(p), np.log(q)


_GRID = np.round(np.arange(THETA_LOW, THETA_HIGH + THETA_STEP / 2, THETA_STEP), 6)


@lru_cache(maxsize=32)
def _booklet_table(parameters: bytes) -> tuple[np.ndarray, np.ndarray, float]:
    """For a booklet's a, b and c: the log-likelihood of a blank sheet on the grid, what each
    right answer adds, and how far a sheet's curve can rise above the ends of a cell.

    Minus the second derivative of log P and of log(1 - P) is at most (1.7 a)^2 / 4.
    """
    a, b, c = np.frombuffer(parameters).reshape(3, -1)
    l1, l0 = _item_loglik(_GRID, a, b, c)
    rise = float(((_D * a) ** 2).sum()) / 4 * (_CELL * THETA_STEP) ** 2 / 8
    return l0.sum(axis=1), (l1 - l0).T, rise


def _grid_maximum(u: np.ndarray, base: np.ndarray, gain: np.ndarray, rise: float) -> np.ndarray:
    """Grid index of each row's largest likelihood, the first one on ties."""
    ends = u @ gain[:, ::_CELL] + base[::_CELL]
    high = np.maximum(ends[:, :-1], ends[:, 1:])
    possible = high >= high.max(axis=1, keepdims=True) - rise - _TIE
    best, at = np.full(len(u), -np.inf), np.zeros(len(u), int)
    for cell in np.flatnonzero(possible.any(axis=0)):
        rows = np.flatnonzero(possible[:, cell])
        points = slice(cell * _CELL, (cell + 1) * _CELL + 1)
        ll = u[rows] @ gain[:, points] + base[points]
        g = ll.argmax(axis=1)
        top = ll[np.arange(len(rows)), g]
        better = top > best[rows] + _TIE
        best[rows[better]], at[rows[better]] = top[better], points.start + g[better]
    return at


def ml_theta(booklet: pd.Series, u_s: pd.Series, a_s: pd.Series, b_s: pd.Series, c_s: pd.Series) -> np.ndarray:
    """Global maximum of the 3PL likelihood in [-4, 4] for each row, the smaller theta on ties.

    Item log-likelihoods depend only on (item, theta), so they are tabulated once per
    booklet on a 0.001 grid. A row's curve is computed at the ends of cells first, and
    whole only in cells that can hold its maximum. The grid maximum is within 0.0005
    of the true one and a parabola through its neighbours refines it further.
    """
    out = np.full(len(u_s), np.nan)
    codes, answers = booklet.to_numpy(), u_s.to_numpy()
    for code in pd.unique(codes):
        rows = np.flatnonzero(codes == code)
        parameters = np.stack([np.asarray(x.iloc[rows[0]], dtype=float) for x in (a_s, b_s, c_s)])
        base, gain, rise = _booklet_table(parameters.tobytes())
        for start in range(0, len(rows), _CHUNK):
            part = rows[start:start + _CHUNK]
            u = np.stack(answers[part]).astype(float)
            g = _grid_maximum(u, base, gain, rise)
            theta = _GRID[g].copy()
            idx = np.flatnonzero((g > 0) & (g < len(_GRID) - 1))
            lm, l_, lp = (np.einsum("ri,ir->r", u[idx], gain[:, g[idx] + d]) + base[g[idx] + d] for d in (-1, 0, 1))
            curv = lm - 2.0 * l_ + lp
            ok = curv < 0
            shift = np.where(ok, 0.5 * (lm - lp) / np.where(ok, curv, -1.0), 0.0)
            theta[idx] = np.clip(theta[idx] + THETA_STEP * np.clip(shift, -0.5, 0.5), THETA_LOW, THETA_HIGH)
            out[part] = theta
    return out


@pandas_udf(DoubleType())
def theta_udf(booklet: pd.Series, u: pd.Series, a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series(ml_theta(booklet, u, a, b, c))


def irt_ability_estimates(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Maximum-likelihood 3PL ability of each answer sheet from the published item parameters."""
    ensure_library_on_workers(bronze.sparkSession)
    rows = with_booklet(answered(bronze), items, "inner")
    kept = F.filter("__positions", lambda p: p["aban"] == 0)
    u = F.transform(kept, lambda p: F.when(_char_at_pos(p) == p["key"], 1.0).otherwise(0.0))
    theta = theta_udf(
        F.col(BOOKLET), u, F.transform(kept, lambda p: p["a"]), F.transform(kept, lambda p: p["b"]), F.transform(kept, lambda p: p["c"])
    )
    return rows.select("NU_INSCRICAO", "NU_ANO", theta.alias("THETA")).withColumn(
        "PROFICIENCIA", 500 + 100 * F.col("THETA")
    )


# --------------------------------------------------------------------------- Rasch calibration


RASCH_SCHEMA = StructType([
    StructField("NU_ANO", StringType()), StructField("CO_ITEM", LongType()), StructField("responders", LongType()),
    StructField("correct", LongType()), StructField("B_RASCH", DoubleType()), StructField("SE_B", DoubleType()),
    StructField("iterations", IntegerType()),
])


def _jmle(items_pdf: pd.DataFrame, scores_pdf: pd.DataFrame, max_iter: int = 200, tol: float = 1e-7) -> pd.DataFrame:
    """Joint maximum likelihood for the Rasch model from item-by-raw-score counts.

    ``items_pdf``: CO_ITEM, score, correct (rows with that raw score answering the item right).
    ``scores_pdf``: score, rows. Extreme raw scores (0 and all correct) carry no
    information and are left out. Difficulties are centred on zero and scaled by
    (K-1)/K, the usual JMLE bias correction.
    """
    year = scores_pdf["NU_ANO"].iloc[0] if len(scores_pdf) else None
    ids = np.sort(items_pdf["CO_ITEM"].unique())
    k = len(ids)
    sc = scores_pdf.set_index("score")["rows"]
    levels = np.array([r for r in sc.index if 0 < r < k], dtype=float)
    if k == 0 or len(levels) == 0:
        return pd.DataFrame(columns=[f.name for f in RASCH_SCHEMA.fields])
    nr = np.array([sc[int(r)] for r in levels], dtype=float)
    table = items_pdf[items_pdf["score"].isin(levels.astype(int))].pivot_table(
        index="CO_ITEM", columns="score", values="correct", aggfunc="sum", fill_value=0
    ).reindex(index=ids, columns=levels.astype(int), fill_value=0)
    s = table.to_numpy(dtype=float).sum(axis=1)
    total = nr.sum()
    s_clip = np.clip(s, 0.5, total - 0.5)
    b = np.log((total - s_clip) / s_clip)
    b -= b.mean()
    theta = np.log(levels / (k - levels))
    it = 0
    for it in range(1, max_iter + 1):
        p = 1.0 / (1.0 + np.exp(-(theta[:, None] - b[None, :])))
        theta_new = theta + (levels - p.sum(axis=1)) / np.maximum((p * (1 - p)).sum(axis=1), 1e-12)
        p = 1.0 / (1.0 + np.exp(-(theta_new[:, None] - b[None, :])))
        expected = (nr[:, None] * p).sum(axis=0)
        info = (nr[:, None] * p * (1 - p)).sum(axis=0)
        b_new = b - (s_clip - expected) / np.maximum(info, 1e-12)
        b_new -= b_new.mean()
        delta = max(np.abs(b_new - b).max(), np.abs(theta_new - theta).max())
        theta, b = theta_new, b_new
        if delta < tol:
            break
    p = 1.0 / (1.0 + np.exp(-(theta[:, None] - b[None, :])))
    se = 1.0 / np.sqrt(np.maximum((nr[:, None] * p * (1 - p)).sum(axis=0), 1e-12))
    responders = items_pdf.groupby("CO_ITEM")["responders"].first().reindex(ids).to_numpy()
    correct_all = items_pdf.groupby("CO_ITEM")["correct"].sum().reindex(ids).to_numpy()
    return pd.DataFrame({
        "NU_ANO": year, "CO_ITEM": ids.astype("int64"), "responders": responders.astype("int64"),
        "correct": correct_all.astype("int64"), "B_RASCH": b * (k - 1) / k, "SE_B": se, "iterations": it,
    })


def _jmle_group(items_pdf: pd.DataFrame, scores_pdf: pd.DataFrame) -> pd.DataFrame:
    return _jmle(items_pdf, scores_pdf)


def rasch_item_calibration(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Rasch difficulty of each kept item per edition, from the answer strings alone.

    Only the raw score is sufficient for ability in the Rasch model, so the data
    reduce to counts per (item, raw score) and rows per raw score - at most items x
    (items + 1) numbers per edition - and the iterative fit runs on that bounded
    table in one task per edition.
    """
    ensure_library_on_workers(bronze.sparkSession)
    # Calibrate per booklet edition: a record with a malformed year text still sat that edition's items.
    rows = _flag_rows(bronze, items, extra=(F.col("__booklet_year").cast("string").alias("NU_ANO"),))
    kept = _position_items(items).where(F.col("IN_ITEM_ABAN") == 0).drop("NU_ANO")
    exploded = rows.select("NU_ANO", BOOKLET, F.col("__t").alias("score"), F.posexplode("__flags").alias("__p0", "__x"))
    per_pos = exploded.groupBy("NU_ANO", BOOKLET, (F.col("__p0") + 1).alias("__pos"), "score").agg(
        F.sum("__x").alias("correct"), F.count(F.lit(1)).alias("responders")
    )
    # At most editions x booklets x positions x (positions + 1) rows, feeding three
    # branches: checkpointed once so the answer sheets are scanned once.
    ensure_checkpoint_dir(bronze.sparkSession)
    per_pos = per_pos.checkpoint(eager=True)
    by_item = lookup_join(per_pos, kept, on=[BOOKLET, "__pos"], how="inner").groupBy("NU_ANO", "CO_ITEM", "score").agg(
        F.sum("correct").alias("correct"), F.sum("responders").alias("responders")
    )
    responders = by_item.groupBy("NU_ANO", "CO_ITEM").agg(F.sum("responders").alias("responders"))
    item_table = by_item.drop("responders").join(responders, on=["NU_ANO", "CO_ITEM"])
    # Rows per raw score: every row answers position 1 of its booklet exactly once.
    score_table = per_pos.where(F.col("__pos") == 1).groupBy("NU_ANO", "score").agg(F.sum("responders").alias("rows"))
    # Both sides derive from the same rows; fresh attribute names keep the cogroup keys apart.
    score_table = score_table.select(*[F.col(c).alias(c) for c in score_table.columns])
    return item_table.groupBy("NU_ANO").cogroup(score_table.groupBy("NU_ANO")).applyInPandas(_jmle_group, RASCH_SCHEMA)


# --------------------------------------------------------------------------- jobs over a table folder


def _over_items(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(candidates(spark, folder), test_items(spark, folder))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


correct_answers_math_job = _over_items(correct_answers_math)
item_difficulty_stats_job = _over_items(item_difficulty_stats)
item_discrimination_job = _over_items(item_discrimination)
answer_option_distribution_job = _over_items(answer_option_distribution)
skill_mastery_by_state_job = _over_items(skill_mastery_by_state)
irt_ability_estimates_job = _over_items(irt_ability_estimates)
rasch_item_calibration_job = _over_items(rasch_item_calibration)
math_score_vs_correct_answers_job = _over_items(math_score_vs_correct_answers)
response_record_checks_job = _over_items(response_record_checks)


def item_bias_by_sex_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_bias_by_sex(candidates(spark, folder), test_items(spark, folder))


def identical_answer_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    return identical_answer_patterns(candidates(spark, folder))



def booklet_balance(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Candidates, mean math score and mean correct answers per edition and booklet.

    Booklets of one edition hold the same items in other orders, so their means
    should agree; a booklet that stands out points at a printing or key problem.
    """
    s = scored_answers(bronze, items, "inner")
    colours = items.groupBy(F.col("CO_PROVA").cast("string").alias(BOOKLET)).agg(F.first("TX_COR").alias("TX_COR"))
    mt = score_decimal("NU_NOTA_MT")
    g = s.groupBy("__booklet_year", BOOKLET).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.sum(mt).alias("__smt"), F.count(mt).alias("__nmt"),
        F.sum(F.col("ACERTOS").cast("decimal(18,6)")).alias("__sac"),
    )
    out = lookup_join(g, colours, on=BOOKLET, how="left")
    return out.select(
        F.col("__booklet_year").cast("int").alias("NU_ANO"), BOOKLET, "TX_COR", "candidates",
        mean_from_parts("__smt", "__nmt").alias("MEDIA_MT"),
        mean_from_parts("__sac", "candidates").alias("MEDIA_ACERTOS"),
    )


booklet_balance_job = _over_items(booklet_balance)


def booklet_distribution_by_state(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Answer sheets per edition, state and booklet code, with the booklet's share of the state.

    Booklets are handed out in rotation, so each state should show every booklet
    of its edition in similar shares; a missing booklet or an unknown code stands
    out. The share is taken within the aggregated table (a few booklets per state).
    """
    sheets = answered(bronze).groupBy("NU_ANO", "SG_UF_PROVA", BOOKLET).agg(F.count(F.lit(1)).alias("sheets"))
    colours = items.groupBy(F.col("CO_PROVA").cast("string").alias(BOOKLET)).agg(F.first("TX_COR").alias("TX_COR"))
    with_colour = lookup_join(sheets, colours, on=BOOKLET, how="left")
    state = Window.partitionBy("NU_ANO", "SG_UF_PROVA")
    return with_colour.select(
        "NU_ANO", "SG_UF_PROVA", BOOKLET, "TX_COR", "sheets",
        (F.col("sheets") / F.sum("sheets").over(state)).alias("SHARE"),
    )


booklet_distribution_by_state_job = _over_items(booklet_distribution_by_state)

"""Conversations brought back to alternating turns with the cheapest edits.

A repaired conversation has roles whose initials read ``(s?(ua)+)?``: an optional system
turn, then user and assistant in turn. Blank turns and repetitions of an earlier turn
must go. The edits and their costs: Keep 0, Rerole to user or assistant 1, Delete 2,
Insert an empty user or assistant turn 5; a truncated turn that stays costs 5 more.
``audit`` holds the edits' initials in order. Of equally cheap ones the least in ASCII
order is taken.

The edits are found by depth-first branch and bound. The rows of a conversation pass
through one task as a sorted stream; all that is kept of a turn is its role's initial,
its fault, some numbers for the search and, while the stream lasts, a digest of its text.

Defined results: nulls in role or text count as one space; turns are taken in ascending
order, nulls first, equal ones by role and text; rows without a conv_id form one
conversation; an empty table gives no rows. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import groupby, islice, pairwise
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
SPACE = "\x20\t\n\x0b\x0c\r"
ROWS_PER_BATCH = 1024

# What may follow: the initial of the last turn written ("" at the start) -> those of the next.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}

Turn = tuple[str, str]  # role initial, fault ("blank", "duplicate", "truncated" or "")


def _steps(turns: list[Turn], i: int, last: str) -> Iterator[tuple[str, int, int, str]]:
    """Edits open before turn ``i`` after a turn of role ``last``, as (initial, cost, next i, next last)."""
    speaker = NEXT[last][-1]  # the user or assistant who may speak now
    if i < len(turns):
        role, fault = turns[i]
        stays = TRUNCATED if fault == "truncated" else 0
        yield "D", DELETE, i + 1, last
        yield "I", INSERT, i, speaker
        if fault not in ("blank", "duplicate"):
            if role and role in NEXT[last]:
                yield "K", KEEP + stays, i + 1, role
            yield "R", REROLE + stays, i + 1, speaker
    else:
        yield "I", INSERT, i, speaker


def _suffix_bounds(turns: list[Turn]) -> list[dict[str, int]]:
    """For every i and every set of roles that may follow, a cost that no repair of ``turns[i:]`` can stay under.

    It lets a conversation end after its system turn, so it can be too low, never too high.
    """
    bounds = [{"su": 0, "u": 0, "a": INSERT}]
    for role, fault in reversed(turns):
        after, here = bounds[-1], {}
        stays = TRUNCATED if fault == "truncated" else 0
        for allowed in after:
            here[allowed] = DELETE + after[allowed]
            if fault not in ("blank", "duplicate"):
                here[allowed] = min(here[allowed], REROLE + stays + after[NEXT[allowed[-1]]])
                if role and role in allowed:
                    here[allowed] = min(here[allowed], KEEP + stays + after[NEXT[role]])
        bounds.append({allowed: min(cost, INSERT + here[NEXT[allowed[-1]]]) for allowed, cost in here.items()})
    return bounds[::-1]


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a repair and its ASCII-least audit.

    The search visits audits in ASCII order. A prefix is given up when its cost and the
    bound of the rest exceed the incumbent's cost, or when an earlier prefix reached the
    same turn and role at no higher cost. It ends when nothing is left to try or the
    incumbent costs no more than the bound of the whole.
    """
    bounds = _suffix_bounds(turns)

    def bound(i: int, last: str) -> int:
        return bounds[i][NEXT[last]]

    # The first incumbent follows the bounds; its cost limits the search from the start.
    i, last, limit = 0, "", 0
    while i < len(turns) or last not in ("", "a"):
        _, cost, i, last = min(_steps(turns, i, last), key=lambda s: s[1] + bound(*s[2:]))
        limit += cost
    incumbent, least = (limit + 1, ""), {}
    path, stack = [], [(0, "", 0, 0, "")]
    while stack:
        i, last, cost, depth, edit = stack.pop()
        if cost + bound(i, last) >= incumbent[0] or cost >= least.get((i, last), inf):
            continue
        least[i, last] = cost
        path[max(depth - 1, 0) :] = [edit]
        if i == len(turns) and last in ("", "a"):
            incumbent = cost, "".join(path)
            if cost == bound(0, ""):
                break
            continue
        stack += [(j, role, cost + more, depth + 1, e) for e, more, j, role in reversed(list(_steps(turns, i, last)))]
    return incumbent


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*some), schema)], schema=schema)


def _stream(rows: DataFrame, columns: list[str], order: list[str]) -> DataFrame:
    """Each conversation in one piece and in order, sorted on disk where memory is short."""
    return rows.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _clean(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))


def edit_plans(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults and the cheapest edits.

    Columns: conv_id; gaps, the turn numbers missing between the first and the last;
    blank, duplicate and truncated, turns by their first fault; illegal, neighbours that
    may not follow each other; cost; audit.
    """
    out = T.StructType([turns.schema["conv_id"]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        out = out.add(name, "long")
    schema = to_arrow_schema(out.add("audit", "string"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_plan(c, rows) for c, rows in groupby(_rows(batches), itemgetter(0))), schema)

    return _stream(_clean(turns), ["conv_id", "turn", "role", "text"], ["turn", "role", "text"]).mapInArrow(plan, out)


def _plan(conv_id: object, rows: Iterator[tuple]) -> tuple:
    seen, turns, distinct, first, last = set(), [], 0, None, None
    for _, number, role, text in rows:
        if number is not None and number != last:
            first, last, distinct = number if first is None else first, number, distinct + 1
        visible = text.rstrip(SPACE)
        digest = blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = "blank" if not visible else "duplicate" if digest in seen else "truncated" if visible[-1] not in ".!?" else ""
        seen.add(digest)
        turns.append((role[:1], fault))
    gaps = last - first + 1 - distinct if distinct else 0
    faults = [f for _, f in turns]
    illegal = sum(not a or not b or b not in NEXT.get(a, "") for (a, _), (b, _) in pairwise(turns))
    return conv_id, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, *cheapest_edits(turns)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits of ``plans``: conv_id, place (from 0), role, text and the turn's edit."""
    out = T.StructType([turns.schema["conv_id"]]).add("place", "long").add("role", "string").add("text", "string").add("edit", "string")
    schema = to_arrow_schema(out)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((turn for c, rows in groupby(_rows(batches), itemgetter(0)) for turn in _repair(c, rows)), schema)

    # The plan of a conversation comes before its first turn.
    plan = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = plan.unionByName(_clean(turns).withColumn("kind", F.lit(1)))
    return _stream(both, ["conv_id", "role", "text", "kind", "turn"], ["kind", "turn", "role", "text"]).mapInArrow(repair, out)


def _repair(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    audit, place, last = next(rows)[2], 0, ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)[1:3]
        if edit == "D":
            continue
        last = role[:1] if edit == "K" else NEXT[last][-1]
        yield conv_id, place, role if edit == "K" else ROLES[last], text, edit
        place += 1


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation, ``repaired_sha256`` of its ``role:text`` turns joined by line feeds."""
    out = T.StructType([repaired.schema["conv_id"]]).add("repaired_sha256", "string")
    schema = to_arrow_schema(out)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((c, _digest(rows)) for c, rows in groupby(_rows(batches), itemgetter(0))), schema)

    return _stream(repaired, ["conv_id", "place", "role", "text"], ["place"]).mapInArrow(digest, out)


def _digest(rows: Iterator[tuple]) -> str:
    whole = sha256()
    for _, place, role, text in rows:
        whole.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
    return whole.hexdigest()


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of every conversation and the digest of what it makes of it (that of no text if nothing stays)."""
    plans = edit_plans(turns)
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "__conv_id")
    joined = plans.join(digests, plans["conv_id"].eqNullSafe(F.col("__conv_id")), "left").drop("__conv_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())))

"""Groups the words of a corpus with the more frequent words they misspell.

Words are maximal runs of letters (A-Z, a-z and U+00C0 to U+00FF), with A-Z lower-cased.
Two words are near if one inserted, deleted or replaced code point turns one into the
other. A word's form is its most frequent near word (ties: the least in code-point
order), if that is so many times as frequent; its root is where following forms ends.

Near words are found in a trie that is a table of edges, stored by depth. All words
walk it at once, level by level: a state is what is left of a word, the node reached and
whether an edit was made, and every round joins the states of one depth with the edges
there. An edge knows the letters that follow it, so states with nowhere to go are never
shuffled. A word starts on its own path in the middle, so only edits in its second half
are found; those in the first half are found by the same walk with all words reversed.
That keeps every word away from the crowded nodes near the root.

Defined results: null and empty texts hold no words; an empty table gives no rows;
repeated rows count as often as they occur. Other columns play no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.session import ensure_checkpoint_dir, fresh_location

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
TIMES_AS_FREQUENT = 5

#: Longer words are compared by what is left after deleting one letter, which takes no rounds.
LONGEST_WALK = 64


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of all texts of ``docs`` with their number of occurrences ``n``."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 0)).alias("word"))
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _node(prefix: Column) -> Column:
    return F.xxhash64("way", prefix)


def _edges(spelt: DataFrame) -> DataFrame:
    """The tries of ``spelt`` (way, letters): depth, node, letter, child, and ``follow``, the letters after it.

    An empty letter among those says that a word ends at the child.
    """
    at = spelt.select("way", "letters", F.posexplode(F.split("letters", "")).alias("depth", "letter")).where("letter != ''")
    prefix = F.expr("left(letters, depth)")
    steps = at.select(
        "depth", _node(prefix).alias("node"), "letter", _node(F.concat(prefix, "letter")).alias("child"),
        F.expr("substring(letters, depth + 2, 1)").alias("next"),
    )
    return steps.groupBy("depth", "node", "letter", "child").agg(F.collect_set("next").alias("follow"))


def _moves() -> Column:
    """What a state (rest, edits) can become over an edge, as (rest, edits); NULL where it cannot.

    Deleting a letter of the word takes no edge, so it goes together with taking the next one.
    """
    fresh, fits = F.col("edits") == 0, F.expr("letter = left(rest, 1)")

    def to(condition: Column, rest: str, edits: Column) -> Column:
        rest = F.expr(rest)
        goes_on = F.array_contains("follow", F.left(rest, F.lit(1)))
        return F.when(condition & ((edits == 0) | goes_on), F.struct(rest.alias("rest"), edits.alias("edits")))

    one = F.lit(1)
    return F.array(
        to(fits, "substring(rest, 2)", F.col("edits")),
        to(fresh & ~fits & (F.col("rest") != ""), "substring(rest, 2)", one),
        to(fresh, "rest", one),
        to(fresh & F.expr("letter = substring(rest, 2, 1)"), "substring(rest, 3)", one),
        to(fresh & fits & (F.length("rest") == 2), "''", one),
    )


def _walk(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of ``words`` that are one edit apart."""
    ways = "inline(array(named_struct('way', 1, 'letters', word), named_struct('way', -1, 'letters', reverse(word))))"
    spelt = words.select("word", F.expr(ways))
    stored = fresh_location(words.sparkSession, "trie-edges")
    _edges(spelt).write.partitionBy("depth").parquet(stored)
    edges = words.sparkSession.read.schema("node long, letter string, child long, follow array<string>, depth int").parquet(stored)

    middle = "floor((length(letters) - 1) / 2)"
    starts = spelt.select("word", F.expr(f"substring(letters, {middle} + 1)").alias("rest"), _node(F.expr(f"left(letters, {middle})")).alias("node"), F.lit(0).alias("edits"), F.expr(middle).alias("depth"))
    shortest, longest = words.agg(F.min(F.length("word")), F.max(F.length("word"))).first()
    states, found = None, []
    for depth in range((shortest - 1) // 2, longest + 1) if longest else ():
        here = starts.where(F.col("depth") == depth).drop("depth")
        states = here if states is None else states.unionByName(here)
        # A state after its edit can only take the edge of its next letter.
        met = states.join(edges.where(F.col("depth") == depth), "node").where("edits = 0 OR letter = left(rest, 1)")
        moved = met.select("word", F.col("child").alias("node"), F.explode(F.array_compact(_moves())).alias("to"))
        moved = moved.select("word", "to.rest", "node", "to.edits").checkpoint()
        arrived = (F.col("edits") == 1) & (F.col("rest") == "")
        found.append(moved.where(arrived).select("word", F.col("node").alias("end")))
        states = moved.where(~arrived)
    ends = spelt.select(F.col("word").alias("near"), _node(F.col("letters")).alias("end"))
    return reduce(DataFrame.unionByName, found, words.select("word", F.lit(0).cast("long").alias("end")).limit(0)).join(ends, "end").select("word", "near")


def _share_a_deletion(words: DataFrame) -> DataFrame:
    """Pairs of words of which one letter can be deleted, or none, so that the same is left."""
    at = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("i"))
    left = at.select("word", F.xxhash64(F.expr("concat(left(word, i), substring(word, i + 2))")).alias("left")).distinct()
    return left.join(left.withColumnRenamed("word", "near"), "left").select("word", "near")


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (word, near) of ``words`` that are exactly one edit apart."""
    short = words.where(F.length("word") <= LONGEST_WALK)
    long = words.where(F.length("word") >= LONGEST_WALK)  # both hold the words at the limit
    pairs = _walk(short).unionByName(_share_a_deletion(long))
    # Nodes are hashes, so what they say is checked.
    return pairs.distinct().where(F.levenshtein("word", "near", 1) == 1)


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """One row per word of ``docs`` (text): word, form, root, n, n_near (near words), form_n (the form's n)."""
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, min_length, min_count).checkpoint()
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    known = words.join(best, "word", "left").withColumn("frequent", -F.col("best.less") >= times * F.col("n"))
    known = known.select(
        "word", F.when(F.col("frequent"), F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("frequent"), -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    rooted = known.join(_roots(known.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

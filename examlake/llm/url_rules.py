"""Allow and block rules on hosts and paths, joined to URLs as a sort-merge range join.

A host is written with its labels reversed and a dot after each
(``blog.example.net`` becomes ``net.example.blog.``), so a rule on a host covers
exactly the keys that begin with its own: one interval of the sorted keys, and
intervals of two rules are nested or apart. URLs are dealt to range partitions and
sorted; every rule goes to each partition its interval touches. A sweep over a
partition keeps a stack of the rules whose interval is open, and a URL only asks
that stack.

The longest fitting rule wins; of two of the same length, the one on the longer
host. Its length is that of host and path together.

Defined results: a null URL, or one without ``://``, has an empty host and path and
fits no rule. Repeated URLs are each judged. Of rules with the same host and path,
``block`` wins over ``allow``. A rule with a null or empty host or path is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.key_ranges import even_cuts, range_number

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
ROWS_PER_PARTITION = 200_000


def _lower(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty where there is no ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return _lower(part(r"://([^/?#]*)")), part(r"://[^/?#]*([^?#]*)")


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict (``allow`` or ``block``). Where no rule
    fits, ``rule`` is null and the verdict is ``default``.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    # The hash after the host's key lets the URLs of one host span many partitions.
    place = F.concat(_host_key(F.col("host")), F.lit("\x00"), F.hex(F.xxhash64("page_id")))
    urls = urls.withColumn("place", place)

    cuts = even_cuts(urls, "place", rows_per_partition)
    bucket = range_number(cuts)

    usable = rules.where((F.col("host") != "") & (F.col("path") != "")).select(_lower(F.col("host")).alias("host"), "path", "verdict")
    # Every key of a host's interval begins with the host's own; "/" follows "." in code order.
    usable = usable.withColumn("place", _host_key(F.col("host"))).withColumn("last", F.expr("concat(substr(place, 1, length(place) - 1), '/')"))
    spread = usable.withColumn("bucket", F.explode(F.sequence(bucket("place"), bucket("last"))))

    kind = urls.schema["page_id"].dataType
    nothing = F.lit(None).cast("string")
    both = urls.select(bucket("place").alias("bucket"), "place", F.col("page_id").cast("string").alias("page_id"), "host", "path", nothing.alias("verdict")).unionByName(
        spread.select("bucket", "place", nothing.alias("page_id"), "host", "path", "verdict")
    )
    # A rule's place is a prefix of the places it covers, so it sorts before them.
    ordered = both.repartitionById(len(cuts) + 1, F.col("bucket")).sortWithinPartitions("bucket", "place")
    judged = ordered.mapInPandas(lambda parts: _sweep(parts, default), "page_id string, host string, path string, rule string, verdict string")
    return judged.withColumn("page_id", F.col("page_id").cast(kind))


def _sweep(parts: Iterator[pd.DataFrame], default: str) -> Iterator[pd.DataFrame]:
    stack: list[tuple[str, str, dict[str, str]]] = []  # open intervals: key, host, verdict by path
    bucket = None
    for part in parts:
        found = []
        for b, place, host, path, verdict in part[["bucket", "place", "host", "path", "verdict"]].itertuples(index=False, name=None):
            if b != bucket:
                stack, bucket = [], b
            while stack and not place.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1][0] != place:
                    stack.append((place, host, {}))
                known = stack[-1][2]
                known[path] = "block" if "block" in (known.get(path), verdict) else verdict
                found.append(None)
            else:
                found.append(_longest(stack, path) or (None, default))
        urls = np.array([f is not None for f in found], bool)
        part = part[urls]
        found = [f for f in found if f is not None]
        if not found:  # a batch of rules alone
            continue
        yield pd.DataFrame({"page_id": part["page_id"], "host": part["host"], "path": part["path"], "rule": [f[0] for f in found], "verdict": [f[1] for f in found]})


def _longest(stack: list[tuple[str, str, dict[str, str]]], path: str) -> tuple[str, str] | None:
    best, size = None, -1
    for _, host, verdicts in reversed(stack):  # longest host first
        for n in sorted({len(p) for p in verdicts}, reverse=True) if len(verdicts) > 1 else map(len, verdicts):
            if n <= len(path) and path[:n] in verdicts:
                if len(host) + n > size:
                    best, size = (host + path[:n], verdicts[path[:n]]), len(host) + n
                break
    return best


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every crawled page's URL by the default rules."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), spark.createDataFrame(RULES, "host string, path string, verdict string"))

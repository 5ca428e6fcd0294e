"""Results handed to the states as delimited files of limited size, with a manifest.

A file is put together from at most ``records_per_file`` records, so no task ever holds
more, however large a state is. Records are numbered within their state by a range sort,
so a state with a third of all records spans many tasks.

The delivery is a folder with ``files/<edition>/<state>/<part>`` and ``manifest``. The
manifest lists every file with its size and SHA-256, for the receiver to check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.codebooks import CANDIDATE_COLUMNS
from examlake.operators.ranking import ordered_positions
from examlake.plans import layers
from examlake.plans.migration import row_differences
from examlake.session import ensure_checkpoint_dir, fresh_location
from examlake.sources import storage
from examlake.sources.delimited import string_schema
from examlake.sources.tables import candidates

RECORDS_PER_FILE = 10_000
GROUP = ["NU_ANO", "CO_UF_PROVA"]


class DeliveryDiffersError(RuntimeError):
    """Raised when delivered files don't hold exactly the records they were made from."""


def delimited_line(columns: list[str]) -> Column:
    """A record as text: NULL is nothing, and an empty value or one with a special character is quoted."""

    def field(name: str) -> Column:
        value = F.col(name)
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(value.isNull(), "").when((value == "") | value.rlike('[;"\r\n]'), quoted).otherwise(value)

    return F.concat_ws(";", *map(field, columns))


def state_files(rows: DataFrame, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """One row per file: edition, state, PARTE (from 1), records and the file's whole ``text``.

    Records stand in the order of their bytes. Each file begins with the column names, and
    every line but the last has its line feed in ``text``.
    """
    # Equal records may stand in any order; the number keeps many of them apart.
    lines = rows.select(*GROUP, delimited_line(CANDIDATE_COLUMNS).alias("__line"), F.monotonically_increasing_id().alias("__row"))
    placed = ordered_positions(lines, GROUP, ["__line", "__row"], next_of="__row")
    part = F.floor((F.col("__position") - 1) / records_per_file + 1).cast("int")
    files = placed.groupBy(*GROUP, part.alias("PARTE")).agg(F.array_sort(F.collect_list("__line")).alias("__lines"))
    header = F.array(F.lit(";".join(CANDIDATE_COLUMNS)))
    return files.select(*GROUP, "PARTE", F.size("__lines").cast("bigint").alias("records"), F.array_join(F.concat(header, "__lines"), "\n").alias("text"))


def manifest(files: DataFrame) -> DataFrame:
    """Size and SHA-256 of every file as written, that is with its last line feed."""
    content = F.encode(F.concat("text", F.lit("\n")), "UTF-8")
    return files.select(*GROUP, "PARTE", "records", F.octet_length(content).cast("bigint").alias("bytes"), F.sha2(content, 256).alias("SHA256"))


def read_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The records of all delivered files.

    By default Spark reads ``""`` as NULL too. Naming a character that no record holds as
    the text of NULL keeps both apart.
    """
    reader = spark.read.schema(string_schema(CANDIDATE_COLUMNS)).option("recursiveFileLookup", "true")
    options = {"header": "true", "sep": ";", "quote": '"', "escape": '"', "multiLine": "true", "emptyValue": "", "nullValue": "\x00", "lineSep": "\n"}
    return reader.options(**options).csv(f"{root}/files")


def deliver(spark: SparkSession, rows: DataFrame, root: str, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Write the files of all states and their manifest to ``root``, replacing what was delivered there before.

    The manifest is written last and only if the files read back hold the same records,
    so a delivery that was stopped has no manifest that fits it; running it again mends that.
    """
    ensure_checkpoint_dir(spark)
    files = state_files(rows, records_per_file).checkpoint()
    folder = {name: F.when(F.col(name).isNull(), "none").otherwise(F.concat(F.lit("code-"), name)) for name in GROUP}
    placed = files.select("text", folder["NU_ANO"].alias("edition"), folder["CO_UF_PROVA"].alias("state"), F.col("PARTE").alias("part"))
    placed.write.mode("overwrite").partitionBy("edition", "state", "part").text(f"{root}/files")
    found = row_differences(rows.select(*CANDIDATE_COLUMNS), read_delivery(spark, root)).first()
    if found.missing or found.extra:
        raise DeliveryDiffersError(f"files in {root} lack {found.missing} records and hold {found.extra} others")
    storage.overwrite_schema(manifest(files), f"{root}/manifest")
    return storage.read_path(spark, f"{root}/manifest")


def deliver_state_files(spark: SparkSession, folder: str, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Deliver the records with an essay score of both editions; returns the manifest."""
    rows = layers.silver_editions(candidates(spark, folder))
    return deliver(spark, rows, fresh_location(spark, "delivery"), records_per_file)

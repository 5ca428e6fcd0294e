"""Delimited edition files: the CSV reader/writer and a parser for delivered lines.

Edition files are ';'-delimited text with a header. Every column is read as a
nullable string (leading zeros survive; no inference pass over the data), an
empty field is NULL, short rows are padded with NULL and surplus fields dropped.

Late deliveries arrive as a table of physical lines (file, line number, text).
``parse_lines`` turns them into records with Spark expressions only: the header
of each file is looked up through a size-checked broadcast, fields are split on
';' outside double quotes, and columns are matched by header name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from examlake.operators.joins import lookup_join



def string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    sep: str = ";",
    encoding: str = "UTF-8",
    schema: StructType | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Read delimited files with a header; all columns are strings unless told otherwise.

    ``encoding`` accepts Spark's charset names (``UTF-8``, ``ISO-8859-1``...).
    A declared ``schema`` skips the header probe and fixes the column types.
    """
    reader = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path if isinstance(path, str) else list(path))


def write_delimited(df: DataFrame, path: str, sep: str = ";", encoding: str = "UTF-8") -> None:
    """Write delimited files with a header that ``read_delimited`` reads back unchanged.

    Leading and trailing blanks are kept (Spark's CSV writer trims them by default).
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_delivered_files(spark: SparkSession, path: str, encoding: str = "UTF-8", glob: str | None = None) -> DataFrame:
    """Physical lines of delivered files: file name, 1-based line number and text.

    Each file is read whole (Spark's ``binaryFile`` source, so a file must stay
    under 2 GB), decoded with ``encoding`` and split on line feeds; a final line
    feed does not make an extra empty line. The result has the columns of the
    delivered-line table that ``parse_lines`` reads.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("NO_ARQUIVO"),
        F.decode(F.col("content"), encoding).alias("__text"),
    )
    lines = files.select("NO_ARQUIVO", F.posexplode(F.split(F.regexp_replace("__text", "\n\\z", ""), "\n", -1)))
    return lines.select("NO_ARQUIVO", (F.col("pos") + 1).cast("bigint").alias("NU_LINHA"), F.col("col").alias("TX_LINHA"))


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r\\z", "")


def _odd_quotes(piece: Column) -> Column:
    return ((F.length(piece) - F.length(F.replace(piece, F.lit('"'), F.lit("")))) % 2) == 1


def split_fields(line: Column) -> Column:
    """Fields of a line: split on ';' outside double quotes, keeping empty fields.

    The line is split on every ';'; when it holds quotes the pieces are folded left
    to right, and while the quotes seen so far are unbalanced a ';' is inside a
    quoted field and the next piece is joined back onto it. Linear in the line
    length, whatever the quotes.
    """
    pieces = F.split(line, ";", -1)
    start = F.struct(F.array().cast("array<string>").alias("f"), F.lit(False).alias("open"))

    def step(acc: Column, piece: Column) -> Column:
        fields = acc["f"]
        joined = F.concat(
            F.slice(fields, 1, F.size(fields) - 1), F.array(F.concat(F.element_at(fields, -1), F.lit(";"), piece))
        )
        grown = F.concat(fields, F.array(piece))
        return F.struct(
            F.when(acc["open"], joined).otherwise(grown).alias("f"), (acc["open"] != _odd_quotes(piece)).alias("open")
        )

    folded = F.aggregate(pieces, start, step, lambda acc: acc["f"])
    # Lines without quotes, nearly all of them, need no fold.
    return F.when(F.instr(line, '"') == 0, pieces).otherwise(folded)


def unquote(field: Column) -> Column:
    """Enclosing quotes removed and doubled quotes made single; empty field becomes NULL."""
    n = F.length(field)
    quoted = (n >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.replace(F.substring(field, F.lit(2), n - 2), F.lit('""'), F.lit('"'))
    return F.when(field == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(field)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text (line 1, byte-order mark and carriage return removed)."""
    first = lines.where(F.col("NU_LINHA") == 1)
    header = F.regexp_replace(_strip_cr(F.col("TX_LINHA")), "^\ufeff", "")
    return first.select(
        F.col("NO_ARQUIVO"),
        header.alias("HEADER"),
        F.split(header, ";", -1).alias("HEADER_FIELDS"),
    )


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line after the header, with its text, fields and the file's header.

    Columns: NO_ARQUIVO, NU_LINHA, LINE, FIELDS, HEADER, HEADER_FIELDS, KIND, where
    KIND is BLANK, HEADER, SHORT, LONG or RECORD.
    """
    headers = file_headers(lines)
    body = lines.where(F.col("NU_LINHA") > 1).select(
        "NO_ARQUIVO", "NU_LINHA", _strip_cr(F.col("TX_LINHA")).alias("LINE")
    )
    # One header row per file: the table grows with the number of files, not lines.
    joined = lookup_join(body, headers, on="NO_ARQUIVO", how="inner")
    fields = split_fields(F.col("LINE"))
    n, expected = F.size(F.col("FIELDS")), F.size(F.col("HEADER_FIELDS"))
    kind = (
        F.when(F.col("LINE") == "", F.lit("BLANK"))
        .when(F.col("LINE") == F.col("HEADER"), F.lit("HEADER"))
        .when(n < expected, F.lit("SHORT"))
        .when(n > expected, F.lit("LONG"))
        .otherwise(F.lit("RECORD"))
    )
    return joined.withColumn("FIELDS", fields).withColumn("KIND", kind)


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Records from delivered lines, columns matched by header name.

    Blank lines and repeated headers are skipped; short rows are padded with NULL,
    surplus fields dropped; a column absent from a file's header is NULL.
    Output: NO_ARQUIVO, NU_LINHA, then ``columns``.
    """
    cl = classified_lines(lines).where(~F.col("KIND").isin("BLANK", "HEADER"))
    out = [F.col("NO_ARQUIVO"), F.col("NU_LINHA")]
    for name in columns:
        pos = F.array_position(F.col("HEADER_FIELDS"), F.lit(name)).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("FIELDS"), pos))
        out.append(unquote(raw).alias(name))
    return cl.select(*out)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not a well-formed record of their file's header, with the reason."""
    cl = classified_lines(lines).where(F.col("KIND") != "RECORD")
    return cl.select(
        "NO_ARQUIVO",
        "NU_LINHA",
        F.col("KIND").alias("reason"),
        F.size("FIELDS").cast("int").alias("fields"),
        F.size("HEADER_FIELDS").cast("int").alias("expected"),
    )

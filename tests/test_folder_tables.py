"""Tables stored as folders of part files, large feeds and values with line breaks."""

import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from examlake.functions.codes import integer_code
from examlake.functions.scores import score_decimal
from examlake.operators.ranking import ordered_positions
from examlake.streaming.ingest import streaming_silver_ingest
from examlake.streaming.revisions import streaming_revision_daily_counts


def test_streams_read_single_files_and_folders_alike(spark, sf001, tmp_path):
    single, parts = tmp_path / "single", tmp_path / "parts"
    single.mkdir()
    for name in ("exam_candidates", "score_revisions"):
        shutil.copy(f"{sf001}/{name}.parquet", single)
        spark.read.parquet(str(single / f"{name}.parquet")).repartition(3).write.parquet(str(parts / f"{name}.parquet"))
    for job in (streaming_silver_ingest, streaming_revision_daily_counts):
        a, b = (sorted(map(tuple, job(spark, str(folder)).collect()), key=str) for folder in (single, parts))
        assert a and a == b


def test_positions_equal_a_plain_window_on_a_large_feed(spark):
    rows = spark.range(20_000).select((F.col("id") % 7).alias("k"), F.xxhash64("id").alias("o"), F.col("id").alias("v"), F.lit("x").alias("other"))
    got = ordered_positions(rows, ["k"], ["o"], "v", partitions=13)
    w = Window.partitionBy("k").orderBy("o")
    want = rows.select("*", F.row_number().over(w).cast("long").alias("__position"), F.lead("v").over(w).alias("__next"))
    got = got.select(*want.columns)
    assert got.count() == 20_000 and got.exceptAll(want).isEmpty()


def test_a_line_break_after_a_value_is_part_of_it(spark):
    row = spark.createDataFrame([("12\n", "512.3\n")], "c string, s string")
    assert tuple(row.select(integer_code(F.col("c")), score_decimal(F.col("s"))).first()) == (None, None)

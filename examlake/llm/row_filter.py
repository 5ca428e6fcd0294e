"""Filter whole rows by a decision that Python takes on their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlake.llm.byte_spans import slices


def keep_rows(docs: DataFrame, keep: Callable[[pa.RecordBatch], np.ndarray], **more: Column) -> DataFrame:
    """The rows of ``docs`` for which ``keep`` says true, all columns as they were and without a shuffle.

    ``keep`` gets slices with the column ``text`` and those given in ``more``.
    """

    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        """The text is part of the row already, so it isn't sent twice."""
        return batch.append_column("text", batch.column("row").field("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(map(with_text, batches)):
            yield pa.record_batch([part.column("row").filter(pa.array(keep(part), pa.bool_()))], ["row"])

    rows = docs.select(F.struct(*docs.columns).alias("row"), *(c.alias(name) for name, c in more.items()))
    return rows.mapInArrow(apply, T.StructType([T.StructField("row", docs.schema)])).select("row.*")

"""examlake: layered batch analytics over national exam candidate records.

The package takes yearly candidate files through raw (bronze), filtered
(silver) and modelled (gold) layers, publishes them as catalog tables, and
derives head counts, score statistics, data-quality reports, item analyses,
score-revision histories and streaming feeds, all as Spark DataFrame plans.

Sub-packages:

- ``sources``   readers and writers: delimited files, stored tables, catalog.
- ``functions`` column expressions: code decoding, score parsing, text repair.
- ``operators`` reusable DataFrame -> DataFrame building blocks.
- ``plans``     the jobs: each takes a SparkSession and a folder of tables.
- ``streaming`` Structured Streaming versions of the ingest and revision feeds.
"""

__version__ = "0.1.0"

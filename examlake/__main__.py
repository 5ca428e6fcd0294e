"""Command line: run the layered refresh, or any job over a folder of input tables.

    python -m examlake refresh --edition 2021=PATH --edition 2022=PATH --lake ROOT [--database exam]
    python -m examlake run JOB --tables FOLDER [--output PATH]

``refresh`` reads each edition's ';'-delimited files, writes silver, gold and the
two aggregates under ``--lake`` and publishes them in the catalog. ``run`` calls a
job of the ``examlake.plans`` modules on a folder of Parquet tables and writes its
result as Parquet (or shows the first rows).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from examlake.plans import layers
from examlake.session import ensure_checkpoint_dir

JOB_MODULES = ["layers", "analytics", "quality", "delivered", "items", "revisions", "approx", "models"]


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("examlake").getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"examlake.plans.{module}")
        for candidate in (f"{name}_job", name):
            fn = getattr(mod, candidate, None)
            if callable(fn):
                return fn
    raise SystemExit(f"no job named {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="examlake")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="bronze files -> silver -> gold -> aggregates")
    refresh.add_argument("--edition", action="append", required=True, metavar="YEAR=PATH")
    refresh.add_argument("--lake", required=True, help="root folder of the layers")
    refresh.add_argument("--database", default=layers.DATABASE)
    refresh.add_argument("--format", default="parquet", help="storage format of the layers")
    refresh.add_argument("--encoding", default="UTF-8", help="charset of the edition files")
    refresh.add_argument("--bronze-format", default="csv", help="format of the edition files (csv, parquet, ...)")
    run = sub.add_parser("run", help="run one job over a folder of input tables")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--output", help="write the result here as Parquet instead of showing it")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "refresh":
        editions = dict(item.split("=", 1) for item in args.edition)
        lake = layers.Lake(args.lake, args.database, args.format)
        result = layers.refresh_layers(spark, editions, lake, bronze_format=args.bronze_format, encoding=args.encoding)
        result.show(50, truncate=False)
    else:
        result = _job(args.job)(spark, args.tables)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()

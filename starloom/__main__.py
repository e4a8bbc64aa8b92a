"""Command line: ``python -m starloom <command> ...``.

Commands
    ingest DROP_ROOT WAREHOUSE_ROOT   load every folder of a CSV drop into raw tables
    refresh SOURCE_DIR WAREHOUSE_ROOT [TABLE ...]   rebuild silver tables from raw Parquet tables
    test SOURCE_DIR                   run the declared data tests; exit status 1 when any fails
    run JOB SOURCE_DIR                run a job from ``starloom.jobs`` and print its rows
"""

from __future__ import annotations

import importlib
import sys
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

LARGE_FILE = 256 << 20  # from this size on, several tasks parse a CSV file; the tables are the same
JOB_MODULES = ("olap", "facts", "quality", "warehouse", "history", "streams", "drop")


def _spark() -> SparkSession:
    return SparkSession.builder.appName("starloom").getOrCreate()


def _find_job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"starloom.jobs.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str]) -> int:
    if not argv:
        print(__doc__)
        return 2
    command, args = argv[0], argv[1:]
    spark = _spark()
    if command == "ingest":
        from starloom.sources import csv_chunks, ingest, landing
        drop_root, root = args
        files = landing.read_drop_root(spark, drop_root)
        try:
            if (files.agg(F.max("length")).first()[0] or 0) > LARGE_FILE:
                drop = csv_chunks.parse_root(spark, drop_root, f"{root}/_staged/{uuid.uuid4().hex}")
                ingest.load_drop(spark, drop, root).show(1000, False)
            else:
                ingest.load_drop_root(spark, files, root).show(1000, False)
        except ingest.NoCsvFiles as empty:
            print(f"FAILED: {empty} in {drop_root}", file=sys.stderr)
            return 1
        return 0
    if command == "refresh":
        from starloom.jobs.warehouse import raw_tables
        from starloom.operators import warehouse as wh
        from starloom.sources.tables import assert_sources, source_check
        source_dir, root, *tables = args
        raw = raw_tables(spark, source_dir)
        assert_sources(source_check(spark, raw))
        wh.refresh_star(wh.Warehouse(spark, root), raw, tables or None).show()
        return 0
    if command == "test":
        from starloom.jobs.quality import quality_tests
        from starloom.operators.quality import DataTestFailure, assert_passed
        report = quality_tests(spark, args[0]).cache()
        report.show(100, False)
        try:
            assert_passed(report)
        except DataTestFailure as failure:
            print(f"FAILED: {failure}", file=sys.stderr)
            return 1
        return 0
    if command == "run":
        name, source_dir = args
        _find_job(name)(spark, source_dir).show(1000, False)
        return 0
    print(__doc__)
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

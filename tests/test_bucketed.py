"""Bucketed merges rewrite only the buckets that hold changed keys."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from starloom.operators.bucketed import BucketedTable


def _latest(old, new):
    rows = new if old is None else old.unionByName(new)
    return rows.groupBy("k").agg(F.max(F.struct("ts", "v")).alias("r")).select("k", "r.ts", "r.v")


def _files(path):
    return {f: os.path.getmtime(f) for f in glob.glob(os.path.join(path, "bucket=*", "*.parquet"))}


def test_merge_touches_only_changed_buckets(spark):
    path = tempfile.mkdtemp(prefix="starloom-bucketed-")
    table = BucketedTable(spark, path, ["k"], buckets=8)
    first = spark.createDataFrame([(k, 1, f"a{k}") for k in range(40)], "k bigint, ts int, v string")
    assert table.merge(first, _latest) == 8
    before = _files(path)
    update = spark.createDataFrame([(3, 2, "new"), (3, 0, "stale"), (99, 1, "insert")], "k bigint, ts int, v string")
    touched = table.merge(update, _latest)
    after = _files(path)
    assert 1 <= touched <= 2
    changed_dirs = {os.path.dirname(f) for f in set(after) ^ set(before)}
    assert len(changed_dirs) == touched
    rows = {r.k: (r.ts, r.v) for r in table.read().collect()}
    assert len(rows) == 41 and rows[3] == (2, "new") and rows[99] == (1, "insert") and rows[5] == (1, "a5")
    assert table.merge(update.where(F.lit(False)), _latest) == 0

"""How jobs over large tables deal out their rows: shuffles, sorts and rows for each task."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from starloom.jobs import facts, quality
from starloom.operators import change_feed, history, incremental, layout
from starloom.sources import csv_text, ingest

BY_LINE = "Exchange hashpartitioning(OrderNumber"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_for_a_task_do_not_grow_with_the_table(spark):
    rows = spark.range(1000).withColumn("k", F.col("id") % 200)
    dealt = layout.dealt_by(rows, "k", per_task=10)
    assert dealt.rdd.getNumPartitions() == 100
    assert dealt.select("k", F.spark_partition_id().alias("task")).distinct().count() == 200


@pytest.mark.parametrize("job", [facts.quarter_restatement, quality.repeated_order_lines])
def test_lines_are_shuffled_once_in_parts_of_a_given_size(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert plan.count(BY_LINE) == 1 and "REPARTITION_BY_NUM" in plan


def test_corrections_shuffle_stored_and_arriving_lines_once(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/order_lines.parquet")
    first = history.merge_corrections(None, lines)
    assert _plan(first).count("Exchange") == 1
    stored = first.localCheckpoint()
    merged = history.merge_corrections(stored, lines)
    assert _plan(merged).count("Exchange") == 2
    assert merged.exceptAll(stored).count() == 0 and merged.count() == stored.count()


def test_change_feed_reads_and_shuffles_rows_once(spark, tmp_path):
    content = b"CustomerKey,City\n1,Rome\n"  # made up for the test
    files = spark.createDataFrame([(f"landing/{f}/Acme_Customers.csv", dt.datetime(2020, 1, 1), len(content), content) for f in "ab"],
                                  "path string, modificationTime timestamp, length long, content binary")
    drop = ingest.parse_drop(files, stage_path=str(tmp_path / "parsed"))
    arrivals = spark.createDataFrame([("landing/a", 1), ("landing/b", 2)], "folder string, arrived int")
    changes = change_feed.master_changes(drop, arrivals)
    plan = _plan(changes)
    assert len(re.findall(r"Exchange hashpartitioning\(.*key_value", plan)) == 1 and plan.count("fields:array<string>") == 1
    assert [tuple(r)[:4] for r in changes.collect()] == [("landing/a", "Customers", "1", "added")]


def test_years_are_written_without_a_sort(spark, sf_small, tmp_path, monkeypatch):
    asked, unsorted = [], layout.unsorted_partitions

    def watched(session, *args):
        asked.append(session)
        return unsorted(session, *args)

    monkeypatch.setattr(incremental, "unsorted_partitions", watched)
    lines, setting = spark.read.parquet(f"{sf_small}/order_lines.parquet"), "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    incremental.build_year_partitions(lines, str(tmp_path / "fact"))
    incremental.refresh_year_partitions(spark, lines, str(tmp_path / "fact"), 0)
    assert len(asked) == 2 and spark.conf.get(setting) == before
    assert spark.read.parquet(str(tmp_path / "fact")).count() == incremental.fact_with_year(lines).count()


def test_types_look_at_each_value_once(spark):
    columns = {"whole": ["1", "-2", None], "large": ["9" * 30, "1", "NA"], "number": ["1", "2.5", "inf"], "flag": ["True", "false", None],
               "mixed": ["1", "True", None], "none": ["", "NULL", None], "text": ["x", "1", "2.0"]}
    rows = spark.createDataFrame([("f", "a", i + 1, [v[i] for v in columns.values()]) for i in range(3)],
                                 "folder string, file_name string, row_no long, fields array<string>")
    names = spark.createDataFrame([("f", "a", p, c) for p, c in enumerate(columns, 1)],
                                  "folder string, file_name string, position int, column_name string")
    types = csv_text.infer_types(rows, names)
    assert {r.column_name: (r.type, r.stored_type) for r in types.collect()} == {
        "whole": ("bigint", "bigint"), "large": ("bigint", "string"), "number": ("double", "double"), "flag": ("boolean", "boolean"),
        "mixed": ("string", "string"), "none": ("string", "string"), "text": ("string", "string")}

"""Streaming jobs over a folder of arriving order-line files: exactly-once output
across restarts, late lines included, and the on-time split."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from starloom.jobs import streams
from starloom.plans import models

SCHEMA = ", ".join(f"{k} {v}" for k, v in models.SALES_SHARD_TYPES.items()) + ", SourceFile string, LoadedAt timestamp"


def _line(number, date, qty, price, loaded):
    # Made-up order line for the test.
    return (date, f"SO{number}", 1, 7, 9, 1, qty, price, 1.0, None, None, None, "Sales_2016", loaded)


def test_streams_restart_without_loss_or_duplication(spark):
    root = tempfile.mkdtemp(prefix="starloom-stream-")
    incoming = root + "/incoming"
    first = [_line(1, "2016-01-01", 2, 10.0, dt.datetime(2016, 1, 1, 12)),
             _line(2, "2016-01-01", 1, 5.0, dt.datetime(2016, 1, 9, 1)),   # a day after the allowance
             _line(3, "2016-01-02", 1, 4.0, dt.datetime(2016, 1, 2, 8)),
             _line(4, None, 1, 4.0, dt.datetime(2016, 1, 2, 8))]            # no date: not a fact
    second = [_line(5, "2016-01-01", 3, 1.0, dt.datetime(2016, 3, 1)),     # very late
              _line(1, "2016-01-01", 2, 10.0, dt.datetime(2016, 1, 1, 12))]  # a repeated row counts again
    schema = spark.createDataFrame([], SCHEMA).schema

    def run():
        return (streams.fact_sales_stream(spark, incoming, root + "/fact", schema),
                streams.daily_sales_stream(spark, incoming, root + "/daily", schema, compact_every=2),
                streams.on_time_sales_stream(spark, incoming, root + "/ontime", schema, compact_every=2))

    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
    run()
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
    run()
    fact, daily, on_time = run()   # nothing new: results unchanged
    assert fact.count() == 5
    assert sorted(r.OrderNumber for r in fact.collect()) == ["SO1", "SO1", "SO2", "SO3", "SO5"]
    got = {r.DateKey: (r.lines, r.units, r.sales) for r in daily.collect()}
    assert got == {20160101: (4, 8, 48.0), 20160102: (1, 1, 4.0)}
    got = {r.DateKey: (r.lines, r.sales, r.late_lines) for r in on_time.collect()}
    assert got == {20160101: (2, 40.0, 2), 20160102: (1, 4.0, 0)}
    late = spark.read.parquet(root + "/ontime/late_lines")
    assert sorted(r.OrderNumber for r in late.collect()) == ["SO2", "SO5"]
    assert "LoadedAt" in late.columns and late.where(F.col("OrderQuantity") == 3).count() == 1

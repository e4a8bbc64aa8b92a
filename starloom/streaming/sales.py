"""Streaming sales: the fact as a stream, and daily totals kept up to date.

* :func:`start_fact_stream` applies the fact rules to each arriving order line
  on its own (no state) and writes to a Parquet file sink. The file sink and
  the source's offsets in the checkpoint give exactly-once output across
  restarts; readers of the sink folder only see committed files.
* :func:`start_daily_totals` writes, per micro-batch, that batch's partial sums
  per day into the partition ``batch_id=<id>`` of a changelog table
  (overwriting the partition, so a replayed batch replaces itself). The stored
  totals are the sum over all batches, which does not depend on arrival order
  or on how rows were split into batches, and late lines simply add to their
  day. No streaming state or watermark is needed. Every ``compact_every``
  batches the totals so far are written as a snapshot ``upto=<id>``; readers
  take the latest snapshot plus the partials after it, so reads stay small
  however long the stream runs.
* :func:`start_on_time_totals` does the same for lines arriving within a
  lateness allowance, and writes later lines unchanged to a side table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions import columns as C
from starloom.plans import models
from starloom.session import is_stored

STREAM_FACT_COLUMNS = ("SalesKey", "DateKey", "ProductKey", "CustomerKey", "TerritoryKey", "OrderNumber",
                       "OrderLineItem", "OrderQuantity", "SalesAmount", "ProfitAmount", "NetSalesAmount", "OrderDate")


def read_lines_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Order lines arriving as Parquet files in ``source``; a batch takes all new files unless limited."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def fact_stream(lines: DataFrame, load_ts: _dt.datetime | None = None, extra=()) -> DataFrame:
    """Stateless fact rules over a stream of order lines."""
    keep = {**models.SALES_SHARD_TYPES, **{c: lines.schema[c].dataType.simpleString() for c in extra}}
    return models.fact_columns(models.union_shards(lines, keep), load_ts, extra=extra)


def start_fact_stream(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the fact of a line stream to a Parquet file sink (exactly once)."""
    fact = fact_stream(lines).select(*STREAM_FACT_COLUMNS)
    writer = fact.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def daily_partials(fact: DataFrame) -> DataFrame:
    """Per-day partial totals of a set of fact rows."""
    return fact.groupBy("DateKey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("OrderQuantity").alias("units"),
        F.sum("SalesAmount").alias("sales"), F.sum("ProfitAmount").alias("profit"))


DAILY_MEASURES = ("lines", "units", "sales", "profit")


def current_totals(spark: SparkSession, table: str, measures=DAILY_MEASURES, upto: int | None = None) -> DataFrame:
    """Totals per day: the latest snapshot plus every partial written after it.

    ``upto`` limits the read to batches up to and including that id.
    """
    snapshots, partials = f"{table}/snapshots", f"{table}/partials"
    base, after = None, -1
    if is_stored(spark, snapshots):
        snaps = spark.read.parquet(snapshots)
        if upto is not None:
            snaps = snaps.where(F.col("upto") <= upto)
        last = snaps.agg(F.max("upto")).first()[0]
        if last is not None:
            base, after = snaps.where(F.col("upto") == last).drop("upto"), last
    parts = spark.read.parquet(partials).where(F.col("batch_id") > after)
    if upto is not None:
        parts = parts.where(F.col("batch_id") <= upto)
    parts = parts.drop("batch_id")
    rows = parts if base is None else base.unionByName(parts)
    return rows.groupBy("DateKey").agg(*[F.sum(m).alias(m) for m in measures])


def _record_batch(partial: DataFrame, table: str, batch_id: int, compact_every: int, measures) -> None:
    _write_batch_partition(partial, f"{table}/partials", batch_id)
    if compact_every and batch_id % compact_every == compact_every - 1:
        snapshot = current_totals(partial.sparkSession, table, measures, upto=batch_id)
        (snapshot.withColumn("upto", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("upto").parquet(f"{table}/snapshots"))


def start_daily_totals(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                       compact_every: int = 10) -> StreamingQuery:
    """Keep per-day totals of a line stream in ``table`` (batch partials plus snapshots)."""
    fact = fact_stream(lines)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _record_batch(daily_partials(batch), table, batch_id, compact_every, DAILY_MEASURES)

    writer = fact.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current per-day totals written by :func:`start_daily_totals`."""
    return current_totals(spark, table, DAILY_MEASURES)


def on_time(loaded_at, order_date_text, lateness_days: int):
    """A line is on time when it arrived before midnight UTC starting OrderDate + 1 + lateness."""
    return loaded_at < C.utc_midnight(C.parse_date(order_date_text), 1 + lateness_days)


ON_TIME_MEASURES = ("lines", "sales", "late_lines")


def start_on_time_totals(lines: DataFrame, table: str, late_table: str, checkpoint: str, lateness_days: int = 7,
                         available_now: bool = True, compact_every: int = 10) -> StreamingQuery:
    """Per-day totals of on-time lines; later lines go unchanged to ``late_table``.

    Each micro-batch receives raw lines: those passing the fact rules are
    split by arrival time; late ones are written as they arrived.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("OrderDate").isNotNull() & F.col("ProductKey").isNotNull()
                           & F.col("CustomerKey").isNotNull())
        flagged = kept.withColumn("__on_time", on_time(F.col("LoadedAt"), F.col("OrderDate"), lateness_days))
        flagged.persist()
        try:
            _write_batch_partition(flagged.where(~F.col("__on_time")).drop("__on_time"), late_table, batch_id)
            fact = fact_stream(flagged, extra=("__on_time",))
            partial = fact.groupBy("DateKey").agg(
                F.count_if(F.col("__on_time")).alias("lines"),
                F.sum(F.when(F.col("__on_time"), F.col("SalesAmount"))).alias("sales"),
                F.count_if(~F.col("__on_time")).alias("late_lines"))
            _record_batch(partial, table, batch_id, compact_every, ON_TIME_MEASURES)
        finally:
            flagged.unpersist()

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def on_time_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current on-time totals per day (days with at least one on-time line)."""
    return current_totals(spark, table, ON_TIME_MEASURES).where(F.col("lines") > 0)

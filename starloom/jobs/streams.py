"""Streaming jobs over a folder where order-line Parquet files arrive.

Each call processes every file that arrived since the previous call on the same
``root`` (the checkpoint remembers what was read) and returns the stored result.
Running a job again after new files arrive, or after a stop, continues where
the checkpoint left off without loss or duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.streaming import sales


def _lines(spark: SparkSession, incoming: str, schema, files_per_batch: int | None) -> DataFrame:
    return sales.read_lines_stream(spark, incoming, schema, files_per_batch)


def fact_sales_stream(spark: SparkSession, incoming: str, root: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Fact rows of every arrived line, from the exactly-once file sink under ``root``."""
    sales.start_fact_stream(_lines(spark, incoming, schema, files_per_batch), f"{root}/fact",
                            f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/fact")


def daily_sales_stream(spark: SparkSession, incoming: str, root: str, schema, files_per_batch: int | None = None,
                       compact_every: int = 10) -> DataFrame:
    """Running per-day totals of every arrived line."""
    sales.start_daily_totals(_lines(spark, incoming, schema, files_per_batch), f"{root}/daily",
                             f"{root}/checkpoint", compact_every=compact_every).awaitTermination()
    return sales.daily_totals(spark, f"{root}/daily")


def on_time_sales_stream(spark: SparkSession, incoming: str, root: str, schema, lateness_days: int = 7,
                         files_per_batch: int | None = None, compact_every: int = 10) -> DataFrame:
    """Per-day totals of lines arriving within ``lateness_days``; later lines go to ``root/late_lines``."""
    sales.start_on_time_totals(_lines(spark, incoming, schema, files_per_batch), f"{root}/daily",
                               f"{root}/late_lines", f"{root}/checkpoint", lateness_days,
                               compact_every=compact_every).awaitTermination()
    return sales.on_time_totals(spark, f"{root}/daily")

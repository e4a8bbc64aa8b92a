"""Incremental loads that survive restarts.

* :class:`IncrementalFactLoad` appends fact rows run by run. Each run's rows go
  to their own ``load_run=<n>`` partition (overwritten if the run is repeated)
  and the run is committed afterwards by appending its high-water mark to a
  small log. Readers only see committed runs, so a run that stopped midway and
  is run again leaves exactly one copy of its rows.
* :func:`refresh_year_partitions` recomputes only the order years touched by
  new lines and overwrites just those partitions (dynamic partition overwrite).
* :class:`FileManifest` records which drop files (path, modification time) a
  folder load has processed, so reruns skip them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import columns as C
from starloom.operators.layout import unsorted_partitions
from starloom.plans import models
from starloom.session import is_stored

LOG_SCHEMA = T.StructType([T.StructField("load_run", T.IntegerType()),
                           T.StructField("high_water_mark_micros", T.LongType()),
                           T.StructField("rows", T.LongType()),
                           T.StructField("committed_at", T.TimestampType())])


class IncrementalFactLoad:
    """Append-only fact table fed by arrival-time cut-offs, with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fact_path = f"{self.root}/fact"
        self.log_path = f"{self.root}/runs"

    def log(self) -> DataFrame:
        if is_stored(self.spark, self.log_path):
            return self.spark.read.parquet(self.log_path)
        return self.spark.createDataFrame([], LOG_SCHEMA)

    def last_commit(self) -> tuple[int, int | None]:
        row = self.log().agg(F.max("load_run").alias("r"), F.max("high_water_mark_micros").alias("h")).first()
        return (row.r or 0), row.h

    def run(self, lines: DataFrame, cutoff: int, commit: bool = True) -> int:
        """Load raw lines with previous mark < LoadedAt <= cutoff (epoch microseconds); returns rows added.

        ``commit=False`` writes the rows without committing, as a run that stops
        before its commit would; the next run rewrites them.
        """
        last_run, mark = self.last_commit()
        run_id = last_run + 1
        window = F.col("LoadedAt") <= C.instant(cutoff)
        if mark is not None:
            window = window & (F.col("LoadedAt") > C.instant(mark))
        batch = models.fact_columns(models.union_shards(lines.where(window)))
        obs = Observation(f"fact_run_{run_id}_{uuid.uuid4().hex[:8]}")
        # Written straight to the run's own partition, the rows need not be sorted by partition first.
        batch.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            f"{self.fact_path}/load_run={run_id}")
        rows = int(obs.get["rows"])
        if commit:
            entry = self.spark.createDataFrame(
                [(run_id, cutoff, rows, _dt.datetime.now(_dt.timezone.utc))], LOG_SCHEMA)
            entry.write.mode("append").parquet(self.log_path)
        return rows

    def table(self) -> DataFrame:
        """Fact rows of committed runs only."""
        last_run, _ = self.last_commit()
        if not is_stored(self.spark, self.fact_path):
            return models.fact_columns(models.union_shards(
                self.spark.createDataFrame([], ", ".join(f"{k} {v}" for k, v in models.SALES_SHARD_TYPES.items()))))
        return self.spark.read.parquet(self.fact_path).where(F.col("load_run") <= last_run)


def fact_with_year(lines: DataFrame) -> DataFrame:
    """Fact rows with their order ``Year`` (partition column)."""
    fact = models.fact_sales(lines)
    return fact.withColumn("Year", (F.col("DateKey") / 10000).cast("int"))


def build_year_partitions(lines: DataFrame, path: str) -> None:
    """Store the fact partitioned by order year (full build)."""
    with unsorted_partitions(lines.sparkSession):
        fact_with_year(lines).write.mode("overwrite").partitionBy("Year").parquet(path)


def refresh_year_partitions(spark: SparkSession, lines: DataFrame, path: str, since: int) -> DataFrame:
    """Recompute the order years touched by lines loaded after ``since`` (epoch
    microseconds); overwrite only those.

    Returns one row per touched year with the rows now stored for it.
    """
    fresh = lines.where(F.col("LoadedAt") > C.instant(since))
    touched = sorted(r.Year for r in fact_with_year(fresh).select("Year").distinct().collect())
    if not touched:
        return spark.createDataFrame([], "Year int, rows bigint")
    prefix = None
    for y in touched:
        cond = F.col("OrderDate").startswith(f"{y:04d}-")
        prefix = cond if prefix is None else (prefix | cond)
    rebuilt = fact_with_year(lines.where(prefix)).where(F.col("Year").isin(touched))
    with unsorted_partitions(spark):
        (rebuilt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("Year").parquet(path))
    stored = spark.read.parquet(path).where(F.col("Year").isin(touched))
    return stored.groupBy(F.col("Year").cast("int").alias("Year")).agg(F.count(F.lit(1)).alias("rows"))


MANIFEST_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                                T.StructField("modificationTime", T.TimestampType()),
                                T.StructField("load_run", T.IntegerType())])


class FileManifest:
    """Drop files (path, modification time) already processed, with the run that did it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def entries(self) -> DataFrame:
        if is_stored(self.spark, self.path):
            return self.spark.read.parquet(self.path)
        return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def next_run(self) -> int:
        return (self.entries().agg(F.max("load_run")).first()[0] or 0) + 1

    def unseen(self, files: DataFrame) -> DataFrame:
        """Files whose (path, modificationTime) is not recorded yet."""
        return files.join(self.entries().select("path", "modificationTime"), ["path", "modificationTime"], "left_anti")

    def record(self, files: DataFrame, run: int) -> None:
        files.select("path", "modificationTime", F.lit(run).alias("load_run")).write.mode("append").parquet(self.path)


def cutoffs(spark_df: DataFrame, column: str, runs: int) -> Sequence[int]:
    """``runs`` evenly spaced instants (epoch microseconds) ending at the greatest value.

    Integers keep the cut-offs exact whatever the time zones of the session
    and the Python process.
    """
    lo, hi = spark_df.agg(F.min(F.unix_micros(column)), F.max(F.unix_micros(column))).first()
    if lo is None:
        return []
    step = (hi - lo) // runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi]

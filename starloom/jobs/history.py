"""History and incremental-load jobs.

Each job replays the raw tables as a sequence of runs (split by arrival or
update time), merging or appending into stored tables exactly as a scheduled
pipeline would, and returns the stored result after the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.operators import history, incremental
from starloom.operators.bucketed import BucketedTable
from starloom.operators.corrections import CorrectedSales
from starloom.plans import models
from starloom.plans.star import build_star
from starloom.session import run_folder
from starloom.sources.tables import SourceFolder

RUNS = 3

INCREMENTAL_FACT_LOAD_SQL = """
SELECT SalesKey, DateKey, ProductKey, CustomerKey, TerritoryKey, OrderNumber, OrderLineItem, OrderQuantity,
       SalesAmount, ProfitAmount, NetSalesAmount, OrderDate
FROM fact_sales
"""

FACT_PARTITION_REFRESH_SQL = """
WITH t AS (SELECT MAX(LoadedAt) - INTERVAL 365 DAY AS since FROM order_lines),
touched AS (SELECT DISTINCT DateKey // 10000 AS Year FROM fact_sales, t WHERE LoadedAt > t.since)
SELECT CAST(DateKey // 10000 AS INTEGER) AS Year, COUNT(*) AS rows
FROM fact_sales WHERE DateKey // 10000 IN (SELECT Year FROM touched)
GROUP BY DateKey // 10000
"""


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return SourceFolder(spark, source_dir).table(name)


def customer_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 customer history merged from the change feed in three runs; the earliest changes arrive last."""
    feed = _table(spark, source_dir, "customer_updates")
    stored = BucketedTable(spark, run_folder(spark, "customer_scd2_history") + "/history", ["CustomerKey"])
    cuts = list(incremental.cutoffs(feed, "UpdatedAt", RUNS))
    windows = [(cuts[i - 1] if i else None, cuts[i]) for i in range(len(cuts))]
    for lo, hi in windows[1:] + windows[:1]:
        batch = feed.where(F.col("UpdatedAt") <= C.instant(hi))
        if lo is not None:
            batch = batch.where(F.col("UpdatedAt") > C.instant(lo))
        stored.merge(batch, history.merge_scd2)
    stored.merge(feed.where(F.lit(False)), history.merge_scd2)   # a rerun with no new rows
    return history.stored_versions(stored.read())


def customer_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer table with the change feed applied as type 1 upserts, run by run."""
    master = _table(spark, source_dir, "customer_master")
    feed = _table(spark, source_dir, "customer_updates")
    stored = BucketedTable(spark, run_folder(spark, "customer_upsert") + "/customers", ["CustomerKey"])
    stored.merge(history.master_rows(master), lambda old, new: history.upsert_rows(
        new if old is None else old.unionByName(new)))
    cuts = list(incremental.cutoffs(feed, "UpdatedAt", RUNS))
    # Later runs first, then the earliest one again: an older row must not win.
    windows = [(cuts[i - 1] if i else None, cuts[i]) for i in range(len(cuts))]
    for lo, hi in windows[1:] + windows[:1]:
        batch = feed.where(F.col("UpdatedAt") <= C.instant(hi))
        if lo is not None:
            batch = batch.where(F.col("UpdatedAt") > C.instant(lo))
        stored.merge(batch, history.merge_upsert)
    return stored.read()


def fact_upsert_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current fact row per order line; re-sent lines replace older versions."""
    lines = _table(spark, source_dir, "order_lines")
    stored = BucketedTable(spark, run_folder(spark, "fact_upsert_corrections") + "/fact",
                           list(history.ORDER_LINE_KEY))
    cuts = list(incremental.cutoffs(lines, "LoadedAt", RUNS))
    windows = [(cuts[i - 1] if i else None, cuts[i]) for i in range(len(cuts))]
    # The last window is merged twice (a rerun) and before the middle one (late delivery).
    for lo, hi in [windows[0], windows[-1], *windows[1:]]:
        batch = lines.where(F.col("LoadedAt") <= C.instant(hi))
        if lo is not None:
            batch = batch.where(F.col("LoadedAt") > C.instant(lo))
        stored.merge(batch, history.merge_corrections)
    return stored.read().where(F.col("active")).drop("active")


def sales_by_city_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by the customer's city as of each order date (type 2 history lookup)."""
    fact = models.fact_sales(_table(spark, source_dir, "order_lines"))
    versions = history.scd2_versions(_table(spark, source_dir, "customer_updates"))
    return history.sales_by_city_at_order_time(fact, versions)


def incremental_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact appended run by run by arrival time; one run is interrupted and redone."""
    lines = _table(spark, source_dir, "order_lines")
    load = incremental.IncrementalFactLoad(spark, run_folder(spark, "incremental_fact_load"))
    for i, cutoff in enumerate(incremental.cutoffs(lines, "LoadedAt", RUNS + 1)):
        if i == 1:
            load.run(lines, cutoff, commit=False)
        load.run(lines, cutoff)
    return load.table().select("SalesKey", "DateKey", "ProductKey", "CustomerKey", "TerritoryKey", "OrderNumber",
                               "OrderLineItem", "OrderQuantity", "SalesAmount", "ProfitAmount", "NetSalesAmount",
                               "OrderDate")


def fact_partition_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the order-year partitions touched by the last year of arrivals."""
    lines = _table(spark, source_dir, "order_lines")
    since = lines.agg(F.max(F.unix_micros("LoadedAt"))).first()[0] - 365 * C.MICROS_PER_DAY
    path = run_folder(spark, "fact_partition_refresh") + "/fact"
    incremental.build_year_partitions(lines.where(F.col("LoadedAt") <= C.instant(since)), path)
    return incremental.refresh_year_partitions(spark, lines, path, since)


def gold_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by quarter and category, kept up to date over three runs of arriving and corrected lines."""
    lines, root = _table(spark, source_dir, "order_lines"), run_folder(spark, "gold_incremental_refresh")
    gold = CorrectedSales(spark, root, prefix=root.rsplit("/", 1)[-1].replace("-", "_") + "_")
    dims = build_star(spark, source_dir, with_dims=("date", "product")).dims
    for cutoff in incremental.cutoffs(lines, "LoadedAt", RUNS) or [0]:
        gold.run(lines, cutoff, dims)
    return gold.table()

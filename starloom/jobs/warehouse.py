"""Jobs that build and store the silver star and the gold OLAP tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.quality import RAW_TABLES
from starloom.operators import warehouse as wh
from starloom.operators.layout import with_blocks
from starloom.plans import models
from starloom.sources.tables import REQUIRED_COLUMNS, SourceFolder, assert_sources, source_check


def raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The raw tables the silver models read, from ``source_dir``."""
    src = SourceFolder(spark, source_dir)
    return {n: src.table(n) for n in RAW_TABLES}


def refresh_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the sources, rebuild all five silver tables and report rows stored."""
    raw = raw_tables(spark, source_dir)
    assert_sources(source_check(spark, {n: raw.get(n) for n in REQUIRED_COLUMNS}))
    return wh.refresh_star(wh.Warehouse.for_run(spark, "refresh_star"), raw)


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver when missing, then store the five OLAP results as gold tables."""
    return wh.gold_refresh(wh.Warehouse.for_run(spark, "gold_refresh"), raw_tables(spark, source_dir))


def _stored(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    """Write one silver table in key order and return it as read back from storage."""
    w = wh.Warehouse.for_run(spark, name)
    w.write(build(raw_tables(spark, source_dir)), "silver", name, order_by=wh.SILVER_ORDER[name])
    return w.read("silver", name)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, stored in (DateKey, ProductKey, CustomerKey) order."""
    return _stored(spark, source_dir, "fact_sales", lambda r: models.fact_sales(r["order_lines"]))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension, stored in CustomerKey order."""
    return _stored(spark, source_dir, "dim_customer", lambda r: models.dim_customer(r["customer_master"]))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension, stored in ProductKey order."""
    return _stored(spark, source_dir, "dim_product", lambda r: models.dim_product(
        r["product_master"], r["product_subcategories"], r["product_categories"]))


def dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The territory dimension, stored in TerritoryKey order."""
    return _stored(spark, source_dir, "dim_territory", lambda r: models.dim_territory(r["territories"]))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension, stored in DateKey order."""
    return _stored(spark, source_dir, "dim_date", lambda r: models.dim_date(r["calendar_days"]))



def fact_multi_key_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, stored in 64 blocks so that a filter on date, product or customer skips most of them."""
    w = wh.Warehouse.for_run(spark, "fact_multi_key_layout")
    fact = with_blocks(models.fact_sales(SourceFolder(spark, source_dir).table("order_lines")))
    w.write(fact.hint("rebalance", "block"), "silver", "fact_sales", partition_by=("block",))
    return w.read("silver", "fact_sales").select(
        "DateKey", "ProductKey", "CustomerKey", "OrderNumber", "OrderLineItem", "SalesAmount", "block")

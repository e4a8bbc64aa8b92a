"""Jobs over the sales fact with few or no dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import analytics, baskets, customers, forecast, models, restatement
from starloom.plans.star import build_star
from starloom.sources.tables import SourceFolder

CUSTOMER_SALES_SUMMARY_SQL = """
SELECT CustomerKey, COUNT(DISTINCT OrderNumber) AS orders, COUNT(*) AS lines, SUM(SalesAmount) AS total_sales,
       SUM(ProfitAmount) AS total_profit, MIN(CAST(OrderDate AS DATE)) AS first_order,
       MAX(CAST(OrderDate AS DATE)) AS last_order
FROM fact_sales GROUP BY CustomerKey
"""

ORDER_TOTALS_SQL = """
SELECT OrderNumber, COUNT(*) AS lines, CAST(SUM(OrderQuantity) AS BIGINT) AS units, SUM(SalesAmount) AS sales,
       SUM(NetSalesAmount) AS net_sales, SUM(TaxAmount) AS tax, SUM(Freight) AS freight,
       COUNT(DISTINCT CustomerKey) AS customers, MIN(CAST(OrderDate AS DATE)) AS order_date
FROM fact_sales GROUP BY OrderNumber
"""

LOSS_MAKING_PRODUCTS_SQL = """
WITH names AS (
  SELECT ProductKey, CASE WHEN COUNT(DISTINCT ProductName) = 1 THEN MIN(ProductName) END AS ProductName
  FROM product_master GROUP BY ProductKey), per AS (
  SELECT ProductKey, COUNT(*) AS lines,
         COUNT(*) FILTER (WHERE SalesAmount > 0 AND ProfitAmount < 0) AS loss_lines,
         SUM(ProfitAmount) FILTER (WHERE SalesAmount > 0 AND ProfitAmount < 0) AS loss
  FROM fact_sales GROUP BY ProductKey)
SELECT per.ProductKey, names.ProductName, lines, loss_lines, loss, loss_lines / lines AS loss_share
FROM per LEFT JOIN names ON per.ProductKey = names.ProductKey
WHERE loss_lines > 0
"""

NEW_CUSTOMERS_BY_MONTH_SQL = """
WITH firsts AS (
  SELECT CustomerKey, MIN(CAST(OrderDate AS DATE)) AS first_date FROM fact_sales GROUP BY CustomerKey)
SELECT CAST(year(first_date) AS INTEGER) AS Year, CAST(month(first_date) AS INTEGER) AS Month,
       COUNT(DISTINCT firsts.CustomerKey) AS new_customers,
       SUM(f.SalesAmount) AS first_month_sales
FROM firsts JOIN fact_sales f ON f.CustomerKey = firsts.CustomerKey
  AND year(CAST(f.OrderDate AS DATE)) = year(first_date) AND month(CAST(f.OrderDate AS DATE)) = month(first_date)
GROUP BY 1, 2
"""


def fact_sales_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact over every order-line shard in ``source_dir``."""
    return models.fact_sales(SourceFolder(spark, source_dir).table("order_lines"))


def customer_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime orders, lines, sales, profit and first/last order per customer."""
    return analytics.customer_sales_summary(fact_sales_table(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers rebuilt from fact lines."""
    return analytics.order_totals(fact_sales_table(spark, source_dir))


def loss_making_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with lines sold at a loss."""
    src = SourceFolder(spark, source_dir)
    return analytics.loss_making_products(models.fact_sales(src.table("order_lines")), src.table("product_master"))


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by month of first purchase, with first-month sales."""
    return analytics.new_customers_by_month(fact_sales_table(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by first-purchase quarter, and the share still buying in each later year."""
    return analytics.cohort_retention(fact_sales_table(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products with a common order, and how much more often than chance they share one."""
    return baskets.bought_together(fact_sales_table(spark, source_dir))


def quarter_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late and corrected order lines changed each quarter's sales after it closed."""
    return restatement.quarter_restatement(SourceFolder(spark, source_dir).table("order_lines"))


def category_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of each product category in the next three months, tested on the last three known ones."""
    star = build_star(spark, source_dir, with_dims=("product",))
    facts = star.fact.select("DateKey", "ProductKey", "SalesAmount")
    return forecast.category_forecast(star.join(facts, product=star.dim("product", "ProductCategoryName")))


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys that belong to the same person, through e-mail addresses they share."""
    src, columns = SourceFolder(spark, source_dir), ("CustomerKey", "EmailAddress")
    return customers.identity_groups(src.table("customer_master").select(*columns).union(
        src.table("customer_updates").select(*columns)))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers in five segments of similar recency, frequency and spending."""
    return customers.segments(fact_sales_table(spark, source_dir))


def customer_repurchase_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance that each customer buys again in the next 90 days, tested on the last 90 known ones."""
    return customers.repurchase_forecast(fact_sales_table(spark, source_dir))

"""OLAP jobs over the star built from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import analytics, olap
from starloom.plans.star import build_star

TIME_ROLLUP_SUBTOTALS_SQL = """
SELECT CASE GROUPING(d.Year, d.Quarter, d.Month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       d.Year, d.Quarter, d.Month, SUM(f.SalesAmount) AS total_sales, SUM(f.ProfitAmount) AS total_profit
FROM fact_sales f JOIN dim_date d ON f.DateKey = d.DateKey
GROUP BY ROLLUP (d.Year, d.Quarter, d.Month)
"""

GEOGRAPHY_ROLLUP_SQL = """
SELECT CASE GROUPING(t.Continent, t.Country, t.Region) WHEN 0 THEN 'region' WHEN 1 THEN 'country'
            WHEN 3 THEN 'continent' ELSE 'total' END AS level,
       t.Continent, t.Country, t.Region, SUM(f.SalesAmount) AS total_sales,
       SUM(f.ProfitAmount) AS total_profit, COUNT(*) AS lines
FROM fact_sales f JOIN dim_territory t ON f.TerritoryKey = t.TerritoryKey
GROUP BY ROLLUP (t.Continent, t.Country, t.Region)
"""

PRODUCT_HIERARCHY_ROLLUP_SQL = """
SELECT CASE GROUPING(p.ProductCategoryName, p.ProductSubcategoryName) WHEN 0 THEN 'subcategory'
            WHEN 1 THEN 'category' ELSE 'total' END AS level,
       p.ProductCategoryName, p.ProductSubcategoryName, CAST(SUM(f.OrderQuantity) AS BIGINT) AS units_sold,
       SUM(f.SalesAmount) AS revenue, SUM(f.ProfitAmount) AS profit
FROM fact_sales f JOIN dim_product p ON f.ProductKey = p.ProductKey
GROUP BY ROLLUP (p.ProductCategoryName, p.ProductSubcategoryName)
"""

CATEGORY_YEAR_GROWTH_SQL = """
WITH yearly AS (
  SELECT p.ProductCategoryName, d.Year, SUM(f.SalesAmount) AS sales
  FROM fact_sales f JOIN dim_date d ON f.DateKey = d.DateKey JOIN dim_product p ON f.ProductKey = p.ProductKey
  GROUP BY p.ProductCategoryName, d.Year)
SELECT y.ProductCategoryName, y.Year, y.sales, p.sales AS prior_sales,
       CASE WHEN p.sales IS NOT NULL AND p.sales <> 0 THEN (y.sales - p.sales) / p.sales * 100.0 END
         AS growth_percent
FROM yearly y LEFT JOIN yearly p ON p.ProductCategoryName = y.ProductCategoryName AND p.Year = y.Year - 1
"""

MONTH_DRILLDOWN_SQL = """
SELECT d.Year, d.Quarter, d.Month, d.MonthName, SUM(f.SalesAmount) AS total_sales,
       SUM(f.ProfitAmount) AS total_profit, CAST(SUM(f.OrderQuantity) AS BIGINT) AS units,
       COUNT(DISTINCT f.OrderNumber) AS orders
FROM fact_sales f JOIN dim_date d ON f.DateKey = d.DateKey
GROUP BY d.Year, d.Quarter, d.Month, d.MonthName ORDER BY d.Year, d.Month
"""

SALES_BY_DEMOGRAPHICS_SQL = """
SELECT c.GenderDesc, c.MaritalStatusDesc, c.Education, SUM(f.SalesAmount) AS total_sales,
       COUNT(DISTINCT f.CustomerKey) AS customers
FROM fact_sales f JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
GROUP BY c.GenderDesc, c.MaritalStatusDesc, c.Education
"""

DISCOUNT_IMPACT_SQL = """
SELECT p.ProductCategoryName, d.Year, SUM(f.SalesAmount) AS gross_sales, SUM(f.DiscountAmount) AS discount,
       SUM(f.NetSalesAmount) AS net_sales, COUNT(*) FILTER (WHERE f.DiscountAmount <> 0) AS discounted_lines,
       CASE WHEN SUM(f.SalesAmount) <> 0 THEN SUM(f.DiscountAmount) / SUM(f.SalesAmount) * 100.0 END
         AS discount_percent
FROM fact_sales f JOIN dim_date d ON f.DateKey = d.DateKey JOIN dim_product p ON f.ProductKey = p.ProductKey
GROUP BY p.ProductCategoryName, d.Year
"""

SALES_WIDE_SQL = """
SELECT f.SalesKey, f.DateKey, f.OrderNumber, f.OrderLineItem, f.ProductKey, f.CustomerKey, f.TerritoryKey,
       f.OrderQuantity, f.SalesAmount, f.ProfitAmount, f.NetSalesAmount, d.Year, d.Quarter, d.MonthName,
       p.ProductName, p.ProductSubcategoryName, p.ProductCategoryName, c.FullName, c.City, c.GenderDesc,
       t.Country, t.Region
FROM fact_sales f
LEFT JOIN dim_date d ON f.DateKey = d.DateKey
LEFT JOIN dim_product p ON f.ProductKey = p.ProductKey
LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
LEFT JOIN dim_territory t ON f.TerritoryKey = t.TerritoryKey
"""

ACTIVE_CUSTOMERS_BY_QUARTER_SQL = """
SELECT d.Year, d.Quarter, COUNT(DISTINCT f.CustomerKey) AS customers, COUNT(DISTINCT f.OrderNumber) AS orders
FROM fact_sales f JOIN dim_date d ON f.DateKey = d.DateKey
GROUP BY d.Year, d.Quarter
"""

RETURNS_BY_PRODUCT_SQL = """
SELECT f.ProductKey, d.Year, COUNT(*) AS return_lines, CAST(-SUM(f.OrderQuantity) AS BIGINT) AS returned_units,
       -SUM(f.SalesAmount) AS returned_value
FROM fact_sales f JOIN dim_date d ON f.DateKey = d.DateKey
WHERE f.OrderQuantity < 0
GROUP BY f.ProductKey, d.Year
"""

PRODUCT_MARGIN_RANKING_SQL = """
WITH per AS (
  SELECT p.ProductCategoryName, f.ProductKey, SUM(f.SalesAmount) AS revenue, SUM(f.ProfitAmount) AS profit
  FROM fact_sales f JOIN dim_product p ON f.ProductKey = p.ProductKey
  GROUP BY p.ProductCategoryName, f.ProductKey), m AS (
  SELECT *, CASE WHEN revenue > 0 THEN profit / revenue * 100.0 END AS margin_percent FROM per)
SELECT ProductCategoryName, ProductKey, revenue, profit, margin_percent,
       CAST(DENSE_RANK() OVER (PARTITION BY ProductCategoryName ORDER BY margin_percent DESC NULLS LAST)
            AS INTEGER) AS margin_rank
FROM m
"""


def olap_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and profit rolled up to year and quarter."""
    return olap.roll_up(build_star(spark, source_dir, with_dims=("date",)))


def olap_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten Bikes products by revenue."""
    return olap.drill_down(build_star(spark, source_dir, with_dims=("product",)))


def olap_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """2016 sales by product category and country."""
    return olap.slice_year(build_star(spark, source_dir, with_dims=("date", "product", "territory")))


def olap_dice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes in the United States, 2016 Q1, by month name and customer city."""
    return olap.dice(build_star(spark, source_dir))


def olap_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category sales pivoted to one column per year 2015-2017."""
    return olap.pivot_years(build_star(spark, source_dir, with_dims=("date", "product")))


def time_rollup_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and profit by month with quarter, year and grand-total rows."""
    return olap.time_rollup_subtotals(build_star(spark, source_dir, with_dims=("date",)))


def geography_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales along continent > country > region with subtotals."""
    return olap.geography_rollup(build_star(spark, source_dir, with_dims=("territory",)))


def product_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and profit along category > subcategory with subtotals."""
    return olap.product_hierarchy_rollup(build_star(spark, source_dir, with_dims=("product",)))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue in every category."""
    return olap.top_products_per_category(build_star(spark, source_dir, with_dims=("product",)))


def category_year_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year sales growth per product category."""
    return analytics.category_year_growth(build_star(spark, source_dir, with_dims=("date", "product")))


def month_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit, units and orders per calendar month."""
    return analytics.month_drilldown(build_star(spark, source_dir, with_dims=("date",)))


def sales_by_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and distinct customers by gender, marital status and education."""
    return analytics.sales_by_demographics(build_star(spark, source_dir, with_dims=("customer",)))


def discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross sales, discounts and net sales per category and year."""
    return analytics.discount_impact(build_star(spark, source_dir, with_dims=("date", "product")))


def sales_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with its date, product, customer and territory attributes."""
    return analytics.sales_wide(build_star(spark, source_dir))


def country_year_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per country with one column per year 2015-2018 and a total."""
    return analytics.country_year_pivot(build_star(spark, source_dir, with_dims=("date", "territory")))


def active_customers_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct customers and orders per year and quarter."""
    return analytics.active_customers_by_quarter(build_star(spark, source_dir, with_dims=("date",)))


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers per year, quarter and country."""
    return analytics.approx_active_customers(build_star(spark, source_dir, with_dims=("date", "territory")))


def approx_line_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line sales per category."""
    return analytics.approx_line_value_quantiles(build_star(spark, source_dir, with_dims=("product",)))


def returns_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned units and value per product and year."""
    return analytics.returns_by_product(build_star(spark, source_dir, with_dims=("date",)))


def product_margin_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products ranked within their category by profit margin."""
    return analytics.product_margin_ranking(build_star(spark, source_dir, with_dims=("product",)))

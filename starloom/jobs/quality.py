"""Data-quality and audit jobs over the raw tables and the star built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import quality
from starloom.operators.warehouse import Warehouse
from starloom.plans import models
from starloom.plans.star import build_star
from starloom.sources.tables import REQUIRED_COLUMNS, SourceFolder, source_check as check_sources

RAW_TABLES = ("order_lines", "customer_master", "customer_updates", "product_master", "product_subcategories",
              "product_categories", "territories", "calendar_days")
PROFILED_TABLES = ("order_lines", "customer_master", "customer_updates", "product_master", "territories")

QUALITY_TESTS_SQL = """
WITH literal_model AS (SELECT CAST(id AS INTEGER) AS id FROM (VALUES (1), (NULL)) t(id)),
derived_model AS (SELECT id FROM literal_model WHERE id = 1)
SELECT model, column_name, test, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status, failures FROM (
  SELECT 'literal_model' AS model, 'id' AS column_name, 'unique' AS test,
         (SELECT COUNT(*) FROM (SELECT id FROM literal_model WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1))
           AS failures
  UNION ALL SELECT 'literal_model', 'id', 'not_null', (SELECT COUNT(*) FROM literal_model WHERE id IS NULL)
  UNION ALL SELECT 'derived_model', 'id', 'unique',
         (SELECT COUNT(*) FROM (SELECT id FROM derived_model WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'derived_model', 'id', 'not_null', (SELECT COUNT(*) FROM derived_model WHERE id IS NULL)
  UNION ALL SELECT 'dim_customer', 'CustomerKey', 'unique', (SELECT COUNT(*) FROM (SELECT CustomerKey FROM dim_customer
         WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey HAVING COUNT(*) > 1))
  UNION ALL SELECT 'dim_customer', 'CustomerKey', 'not_null', (SELECT COUNT(*) FROM dim_customer WHERE CustomerKey IS NULL)
  UNION ALL SELECT 'dim_product', 'ProductKey', 'unique', (SELECT COUNT(*) FROM (SELECT ProductKey FROM dim_product
         WHERE ProductKey IS NOT NULL GROUP BY ProductKey HAVING COUNT(*) > 1))
  UNION ALL SELECT 'dim_product', 'ProductKey', 'not_null', (SELECT COUNT(*) FROM dim_product WHERE ProductKey IS NULL)
  UNION ALL SELECT 'dim_territory', 'TerritoryKey', 'unique', (SELECT COUNT(*) FROM (SELECT TerritoryKey FROM dim_territory
         WHERE TerritoryKey IS NOT NULL GROUP BY TerritoryKey HAVING COUNT(*) > 1))
  UNION ALL SELECT 'dim_territory', 'TerritoryKey', 'not_null', (SELECT COUNT(*) FROM dim_territory WHERE TerritoryKey IS NULL)
  UNION ALL SELECT 'dim_date', 'DateKey', 'unique', (SELECT COUNT(*) FROM (SELECT DateKey FROM dim_date
         WHERE DateKey IS NOT NULL GROUP BY DateKey HAVING COUNT(*) > 1))
  UNION ALL SELECT 'dim_date', 'DateKey', 'not_null', (SELECT COUNT(*) FROM dim_date WHERE DateKey IS NULL)
)
"""

SALES_KEY_DUPLICATES_SQL = """
SELECT OrderDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, COUNT(*) AS rows,
       COUNT(DISTINCT OrderLineItem) AS distinct_lines
FROM fact_sales WHERE SalesKey IS NOT NULL
GROUP BY OrderDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey HAVING COUNT(*) > 1
"""

ORPHAN_KEYS_SQL = """
SELECT 'date' AS dimension, CAST(DateKey AS BIGINT) AS key_value, COUNT(*) AS lines, SUM(SalesAmount) AS sales
FROM fact_sales WHERE DateKey IS NOT NULL AND DateKey NOT IN (SELECT DateKey FROM dim_date) GROUP BY DateKey
UNION ALL
SELECT 'product', ProductKey, COUNT(*), SUM(SalesAmount) FROM fact_sales
WHERE ProductKey IS NOT NULL AND ProductKey NOT IN (SELECT ProductKey FROM dim_product WHERE ProductKey IS NOT NULL)
GROUP BY ProductKey
UNION ALL
SELECT 'customer', CustomerKey, COUNT(*), SUM(SalesAmount) FROM fact_sales
WHERE CustomerKey IS NOT NULL
  AND CustomerKey NOT IN (SELECT CustomerKey FROM dim_customer WHERE CustomerKey IS NOT NULL)
GROUP BY CustomerKey
UNION ALL
SELECT 'territory', TerritoryKey, COUNT(*), SUM(SalesAmount) FROM fact_sales
WHERE TerritoryKey IS NOT NULL
  AND TerritoryKey NOT IN (SELECT TerritoryKey FROM dim_territory WHERE TerritoryKey IS NOT NULL)
GROUP BY TerritoryKey
"""

REPEATED_ORDER_LINES_SQL = """
SELECT OrderNumber, OrderLineItem, COUNT(*) AS copies, COUNT(DISTINCT o) AS versions,
       MIN(LoadedAt) AS first_loaded, MAX(LoadedAt) AS last_loaded, COUNT(DISTINCT SourceFile) AS shards
FROM (SELECT *, ROW(OrderDate, OrderNumber, OrderLineItem, ProductKey, CustomerKey, TerritoryKey, OrderQuantity,
                    UnitPrice, ProductStandardCost, DiscountAmount, TaxAmount, Freight, SourceFile, LoadedAt) AS o
      FROM order_lines)
GROUP BY OrderNumber, OrderLineItem HAVING COUNT(*) > 1
"""

FACT_RECONCILIATION_SQL = """
SELECT SourceFile, COUNT(*) AS rows_in,
       COUNT(*) FILTER (WHERE OrderDate IS NULL) AS no_date,
       COUNT(*) FILTER (WHERE ProductKey IS NULL) AS no_product,
       COUNT(*) FILTER (WHERE CustomerKey IS NULL) AS no_customer,
       COUNT(*) FILTER (WHERE OrderDate IS NOT NULL AND ProductKey IS NOT NULL AND CustomerKey IS NOT NULL) AS rows_out,
       COUNT(*) FILTER (WHERE OrderDate IS NOT NULL AND ProductKey IS NOT NULL AND CustomerKey IS NOT NULL
                        AND TerritoryKey IS NULL) AS no_territory,
       COALESCE(SUM(COALESCE(OrderQuantity, 0) * COALESCE(UnitPrice, 0.0))
                FILTER (WHERE OrderDate IS NOT NULL AND ProductKey IS NOT NULL AND CustomerKey IS NOT NULL), 0.0)
         AS sales_out
FROM order_lines GROUP BY SourceFile
"""

CALENDAR_COVERAGE_SQL = """
WITH fact_days AS (SELECT DateKey, COUNT(*) AS lines FROM fact_sales GROUP BY DateKey)
SELECT f.DateKey, 'fact_only' AS side, f.lines FROM fact_days f
WHERE f.DateKey NOT IN (SELECT DateKey FROM dim_date)
UNION ALL
SELECT d.DateKey, 'calendar_only', CAST(0 AS BIGINT) FROM dim_date d
WHERE d.DateKey NOT IN (SELECT DateKey FROM fact_days)
"""

INVALID_CODES_SQL = """
SELECT column_name, value, COUNT(*) AS rows FROM (
  SELECT 'MaritalStatus' AS column_name, MaritalStatus AS value FROM customer_master
  WHERE MaritalStatus IS NOT NULL AND MaritalStatus NOT IN ('M', 'S')
  UNION ALL SELECT 'Gender', Gender FROM customer_master WHERE Gender IS NOT NULL AND Gender NOT IN ('M', 'F')
  UNION ALL SELECT 'HomeOwner', HomeOwner FROM customer_master
  WHERE HomeOwner IS NOT NULL AND HomeOwner NOT IN ('Y', 'N'))
GROUP BY column_name, value
"""

LATE_ARRIVAL_REPORT_SQL = r"""
WITH parsed AS (
  SELECT SourceFile, CAST(try_strptime(OrderDate, '%Y-%m-%d') AS DATE) AS d,
         CAST(LoadedAt AT TIME ZONE 'UTC' AS DATE) AS loaded
  FROM order_lines WHERE regexp_full_match(OrderDate, '\d{4}-\d{2}-\d{2}'))
SELECT SourceFile, CAST(year(d) AS INTEGER) AS order_year, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE loaded - d > 30) AS late_lines, CAST(MAX(loaded - d) AS INTEGER) AS max_delay_days,
       COUNT(*) FILTER (WHERE loaded - d < 0) AS early_lines
FROM parsed WHERE d IS NOT NULL GROUP BY SourceFile, year(d)
"""

CUSTOMER_INCOME_BANDS_SQL = r"""
WITH parsed AS (
  SELECT CustomerKey, AnnualIncome, regexp_replace(AnnualIncome, '[$, ]', '', 'g') AS cleaned, TotalChildren
  FROM customer_master), typed AS (
  SELECT CustomerKey, CASE WHEN AnnualIncome IS NULL THEN 0.0
    WHEN regexp_full_match(cleaned, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(cleaned AS DOUBLE) END
      AS YearlyIncome, TotalChildren
  FROM parsed)
SELECT CustomerKey, YearlyIncome, CAST(COALESCE(TotalChildren, 0) AS INTEGER) AS TotalChildren,
       CASE WHEN YearlyIncome IS NULL THEN NULL WHEN YearlyIncome < 25000 THEN 'Low'
            WHEN YearlyIncome < 75000 THEN 'Medium' WHEN YearlyIncome < 150000 THEN 'High' ELSE 'Very High' END
         AS IncomeGroup
FROM typed
"""


# Raw table columns and whether each is text, as the loaders deliver them.
RAW_TABLE_COLUMNS = {
    "order_lines": (("OrderDate", True), ("OrderNumber", True), ("OrderLineItem", False), ("ProductKey", False),
                    ("CustomerKey", False), ("TerritoryKey", False), ("OrderQuantity", False), ("UnitPrice", False),
                    ("ProductStandardCost", False), ("DiscountAmount", False), ("TaxAmount", False),
                    ("Freight", False), ("SourceFile", True), ("LoadedAt", False)),
    "customer_master": (("CustomerKey", False), ("Prefix", True), ("FirstName", True), ("LastName", True),
                        ("EmailAddress", True), ("BirthDate", True), ("MaritalStatus", True), ("Gender", True),
                        ("AnnualIncome", True), ("TotalChildren", False), ("EducationLevel", True),
                        ("Occupation", True), ("HomeOwner", True), ("City", True)),
    "customer_updates": (("CustomerKey", False), ("Prefix", True), ("FirstName", True), ("LastName", True),
                         ("EmailAddress", True), ("BirthDate", True), ("MaritalStatus", True), ("Gender", True),
                         ("AnnualIncome", True), ("TotalChildren", False), ("EducationLevel", True),
                         ("Occupation", True), ("HomeOwner", True), ("City", True), ("UpdatedAt", False)),
    "product_master": (("ProductKey", False), ("ProductName", True), ("ProductSubcategoryKey", False),
                       ("ProductSKU", True), ("ProductColor", True), ("ProductSize", True), ("ProductPrice", False),
                       ("ProductCost", False), ("ProductDescription", True)),
    "product_subcategories": (("ProductSubcategoryKey", False), ("SubcategoryName", True),
                              ("ProductCategoryKey", False)),
    "product_categories": (("ProductCategoryKey", False), ("CategoryName", True)),
    "territories": (("SalesTerritoryKey", False), ("Region", True), ("Country", True), ("Continent", True)),
    "calendar_days": (("Date", True),),
}

NULL_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS rows, "
    f"COUNT(*) FILTER (WHERE \"{column}\" IS NULL) AS nulls, "
    + (f"COUNT(*) FILTER (WHERE \"{column}\" = '')" if text else "CAST(0 AS BIGINT)") + " AS empty_strings, "
    f"CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE \"{column}\" IS NULL) * 100.0 / COUNT(*) END "
    f"AS null_percent FROM {table}"
    for table, columns in RAW_TABLE_COLUMNS.items() for column, text in columns)

SOURCE_CHECK_SQL = "WITH required(source, column_name) AS (VALUES " + ", ".join(
    f"('{source}', '{column}')" for source, columns in REQUIRED_COLUMNS.items() for column in columns) + """)
SELECT r.source, r.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = r.source AND lower(c.column_name) = lower(r.column_name)) AS present
FROM required r
"""


PRICE_DEVIATION_SQL = """
WITH prices AS (SELECT ProductKey, MIN(ProductPrice) AS list_price FROM product_master GROUP BY ProductKey
           HAVING COUNT(DISTINCT ProductPrice) = 1)
SELECT f.ProductKey, p.list_price, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE abs(f.UnitPrice - p.list_price) > 0.005) AS off_price_lines,
       MAX(abs(f.UnitPrice - p.list_price) / p.list_price * 100.0) AS max_deviation_percent
FROM fact_sales f JOIN prices p ON f.ProductKey = p.ProductKey
WHERE f.UnitPrice > 0 AND p.list_price > 0
GROUP BY f.ProductKey, p.list_price
"""


def _raw(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    src = SourceFolder(spark, source_dir)
    return {n: src.table(n) for n in names}


def quality_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared unique / not-null tests on the starter models and dimension keys.

    The models the tests read are built first: the starter model is stored as a
    table and the second starter model is published as a view over it; the
    dimensions are built from the raw tables.
    """
    wh = Warehouse.for_run(spark, "quality_tests")
    wh.write(models.literal_model(spark), "silver", "literal_model", order_by=("id",))
    derived = wh.create_view("silver", "derived_model", "SELECT * FROM {silver}.literal_model WHERE id = 1")
    star = build_star(spark, source_dir, with_dims=("date", "product", "customer", "territory"))
    built = {"literal_model": wh.table("silver", "literal_model"), "derived_model": derived,
             "dim_customer": star.dims["customer"], "dim_product": star.dims["product"],
             "dim_territory": star.dims["territory"], "dim_date": star.dims["date"]}
    return quality.run_data_tests(built)


def sales_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales keys shared by several fact rows, reported by their inputs."""
    return quality.sales_key_duplicates(build_star(spark, source_dir, with_dims=()).fact)


def null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and empty-string counts for every column of every raw table."""
    return quality.null_report(_raw(spark, source_dir, RAW_TABLES))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values, extremes and text lengths of every raw column."""
    return quality.column_profile(_raw(spark, source_dir, PROFILED_TABLES))


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact foreign keys without a dimension row, per dimension."""
    return quality.orphan_keys(build_star(spark, source_dir))


def repeated_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that arrive on more than one raw row."""
    return quality.repeated_order_lines(SourceFolder(spark, source_dir).table("order_lines"))


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in, dropped and out of the fact, with sales, per source shard."""
    return quality.fact_reconciliation(SourceFolder(spark, source_dir).table("order_lines"))


def customer_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys exported more than once, with the columns that differ."""
    return quality.customer_key_conflicts(SourceFolder(spark, source_dir).table("customer_master"))


def calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dates missing from the calendar and calendar days without sales."""
    return quality.calendar_coverage(build_star(spark, source_dir, with_dims=("date",)))


def invalid_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coded customer values outside their code sets."""
    return quality.invalid_codes(SourceFolder(spark, source_dir).table("customer_master"))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late order lines arrive, per shard and order year."""
    return quality.late_arrival_report(SourceFolder(spark, source_dir).table("order_lines"))


def source_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which required (source, column) pairs exist among the raw tables."""
    src = SourceFolder(spark, source_dir)
    tables = {name: (src.table(name) if src.exists(name) else None) for name in REQUIRED_COLUMNS}
    return check_sources(spark, tables)


def customer_income_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed yearly income, child count and income band per customer row."""
    return models.customer_income_bands(SourceFolder(spark, source_dir).table("customer_master"))


def price_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: lines sold away from the list price and the largest deviation."""
    src = SourceFolder(spark, source_dir)
    return quality.price_deviation(models.fact_sales(src.table("order_lines")), src.table("product_master"))

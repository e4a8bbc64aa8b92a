"""Business reports over the star beyond the five OLAP operations.

Design notes for scale:

* Distinct counts per group use Spark's distinct aggregation (a partial
  de-duplication before the shuffle), never ``collect_set``.
* Approximate reports use mergeable sketches: HLL sketches for distinct
  customers and the percentile digest of ``percentile_approx`` for quantiles.
  Both aggregate partially on each task, so a hot key costs nothing extra.
* Per-customer reports aggregate the fact per customer (and month) before any
  window or join, so a customer holding a large share of all lines becomes one
  or a few rows before data moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.plans.olap import pivot_years
from starloom.plans.star import Star


def active_customers_by_quarter(star: Star) -> DataFrame:
    """Exact distinct customers and orders per year and quarter."""
    facts = star.fact.select("DateKey", "CustomerKey", "OrderNumber")
    joined = star.join(facts, date=star.dim("date", "Year", "Quarter"))
    return joined.groupBy("Year", "Quarter").agg(
        F.countDistinct("CustomerKey").alias("customers"), F.countDistinct("OrderNumber").alias("orders"))


def customer_sketches(star: Star, lg_config_k: int = 14) -> DataFrame:
    """Mergeable HLL sketches of buying customers per year, quarter and country.

    Sketches can be stored and later merged with ``hll_union_agg`` to answer
    coarser questions without rescanning the fact.
    """
    facts = star.fact.select("DateKey", "TerritoryKey", "CustomerKey")
    joined = star.join(facts, date=star.dim("date", "Year", "Quarter"), territory=star.dim("territory", "Country"))
    return joined.groupBy("Year", "Quarter", "Country").agg(
        F.hll_sketch_agg("CustomerKey", lg_config_k).alias("sketch"))


def approx_active_customers(star: Star, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per year, quarter and country.

    HLL sketches with ``2**lg_config_k`` buckets have about 0.8% relative
    standard error at the default size, and stay exact (list mode) for small
    groups.
    """
    return customer_sketches(star, lg_config_k).select(
        "Year", "Quarter", "Country",
        F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("customers"))


def approx_line_value_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of positive line sales per category.

    ``accuracy`` bounds the rank error at ``1/accuracy`` of the lines.
    """
    facts = star.fact.select("ProductKey", "SalesAmount").where(F.col("SalesAmount") > 0)
    joined = star.join(facts, product=star.dim("product", "ProductCategoryName"))
    q = F.percentile_approx("SalesAmount", [0.5, 0.9], accuracy)
    return (joined.groupBy("ProductCategoryName")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("ProductCategoryName", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def customer_sales_summary(fact: DataFrame) -> DataFrame:
    """Lifetime orders, lines, sales, profit and first/last order date per customer."""
    d = C.parse_date("OrderDate")
    return fact.groupBy("CustomerKey").agg(
        F.countDistinct("OrderNumber").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("SalesAmount").alias("total_sales"), F.sum("ProfitAmount").alias("total_profit"),
        F.min(d).alias("first_order"), F.max(d).alias("last_order"))


def order_totals(fact: DataFrame) -> DataFrame:
    """Order headers rebuilt from lines (a NULL order number is one group)."""
    return fact.groupBy("OrderNumber").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("OrderQuantity").alias("units"),
        F.sum("SalesAmount").alias("sales"), F.sum("NetSalesAmount").alias("net_sales"),
        F.sum("TaxAmount").alias("tax"), F.sum("Freight").alias("freight"),
        F.countDistinct("CustomerKey").alias("customers"), F.min(C.parse_date("OrderDate")).alias("order_date"))


def product_names(products: DataFrame) -> DataFrame:
    """ProductKey and its name when the key has exactly one distinct name, else NULL."""
    return products.groupBy("ProductKey").agg(
        F.when(F.countDistinct("ProductName") == 1, F.min("ProductName")).alias("ProductName"))


def loss_making_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Products with lines that sell at a loss (positive sales, negative profit)."""
    loss = (F.col("SalesAmount") > 0) & (F.col("ProfitAmount") < 0)
    per_product = (fact.groupBy("ProductKey")
                   .agg(F.count(F.lit(1)).alias("lines"), F.count_if(loss).alias("loss_lines"),
                        F.sum(F.when(loss, F.col("ProfitAmount"))).alias("loss"))
                   .where(F.col("loss_lines") > 0))
    return (per_product.join(product_names(products), "ProductKey", "left")
            .select("ProductKey", "ProductName", "lines", "loss_lines", "loss",
                    (F.col("loss_lines") / F.col("lines")).alias("loss_share")))


def product_margin_ranking(star: Star) -> DataFrame:
    """Products ranked within their category by overall profit margin."""
    facts = star.fact.select("ProductKey", "SalesAmount", "ProfitAmount")
    per_key = facts.groupBy("ProductKey").agg(F.sum("SalesAmount").alias("revenue"),
                                              F.sum("ProfitAmount").alias("profit"))
    joined = star.join(per_key, product=star.dim("product", "ProductCategoryName"))
    grouped = joined.groupBy("ProductCategoryName", "ProductKey").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    margin = F.when(F.col("revenue") > 0, F.col("profit") / F.col("revenue") * 100.0)
    w = Window.partitionBy("ProductCategoryName").orderBy(F.col("margin_percent").desc_nulls_last())
    return (grouped.withColumn("margin_percent", margin)
            .withColumn("margin_rank", F.dense_rank().over(w).cast("int"))
            .select("ProductCategoryName", "ProductKey", "revenue", "profit", "margin_percent", "margin_rank"))


def returns_by_product(star: Star) -> DataFrame:
    """Returned units and value per product and year (lines with negative quantity)."""
    facts = star.fact.where(F.col("OrderQuantity") < 0).select("DateKey", "ProductKey", "OrderQuantity",
                                                                 "SalesAmount")
    joined = star.join(facts, date=star.dim("date", "Year"))
    return joined.groupBy("ProductKey", "Year").agg(
        F.count(F.lit(1)).alias("return_lines"), (-F.sum("OrderQuantity")).alias("returned_units"),
        (-F.sum("SalesAmount")).alias("returned_value"))


def new_customers_by_month(fact: DataFrame) -> DataFrame:
    """Customers by month of first purchase, with their sales in that month.

    Facts are first reduced to one row per (customer, month); the window that
    finds each customer's first month then sees at most one row per month of
    history for any customer, however many lines it has.
    """
    d = C.parse_date("OrderDate")
    monthly = (fact.select("CustomerKey", F.year(d).alias("Year"), F.month(d).alias("Month"), "SalesAmount")
               .groupBy("CustomerKey", "Year", "Month").agg(F.sum("SalesAmount").alias("sales")))
    w = Window.partitionBy("CustomerKey").orderBy("Year", "Month")
    first = monthly.withColumn("n", F.row_number().over(w)).where(F.col("n") == 1)
    return first.groupBy("Year", "Month").agg(
        F.count(F.lit(1)).alias("new_customers"), F.sum("sales").alias("first_month_sales"))


def category_year_growth(star: Star) -> DataFrame:
    """Year-over-year sales growth per product category."""
    facts = star.fact.select("DateKey", "ProductKey", "SalesAmount")
    joined = star.join(facts, date=star.dim("date", "Year"),
                       product=star.dim("product", "ProductCategoryName"))
    yearly = joined.groupBy("ProductCategoryName", "Year").agg(F.sum("SalesAmount").alias("sales"))
    earlier = Window.partitionBy("ProductCategoryName").orderBy("Year")
    out = yearly.withColumn("prior_sales", F.when(F.lag("Year").over(earlier) == F.col("Year") - 1,
                                                  F.lag("sales").over(earlier)))
    growth = F.when(F.col("prior_sales").isNotNull() & (F.col("prior_sales") != 0),
                    (F.col("sales") - F.col("prior_sales")) / F.col("prior_sales") * 100.0)
    return out.select("ProductCategoryName", "Year", "sales", "prior_sales", growth.alias("growth_percent"))


def month_drilldown(star: Star) -> DataFrame:
    """Sales, profit, units and distinct orders per calendar month."""
    facts = star.fact.select("DateKey", "SalesAmount", "ProfitAmount", "OrderQuantity", "OrderNumber")
    joined = star.join(facts, date=star.dim("date", "Year", "Quarter", "Month", "MonthName"))
    return (joined.groupBy("Year", "Quarter", "Month", "MonthName")
            .agg(F.sum("SalesAmount").alias("total_sales"), F.sum("ProfitAmount").alias("total_profit"),
                 F.sum("OrderQuantity").alias("units"), F.countDistinct("OrderNumber").alias("orders"))
            .orderBy("Year", "Month"))


def sales_by_demographics(star: Star) -> DataFrame:
    """Sales and distinct customers by decoded gender, marital status and education.

    The fact is summed per customer before the shuffle join with the customer
    dimension.
    """
    per_customer = star.fact.groupBy("CustomerKey").agg(F.sum("SalesAmount").alias("sales"))
    joined = star.join(per_customer, customer=star.dim("customer", "GenderDesc", "MaritalStatusDesc", "Education"))
    return joined.groupBy("GenderDesc", "MaritalStatusDesc", "Education").agg(
        F.sum("sales").alias("total_sales"), F.countDistinct("CustomerKey").alias("customers"))


def discount_impact(star: Star) -> DataFrame:
    """Gross sales, discounts and net sales per category and year."""
    facts = star.fact.select("DateKey", "ProductKey", "SalesAmount", "DiscountAmount", "NetSalesAmount")
    joined = star.join(facts, date=star.dim("date", "Year"),
                       product=star.dim("product", "ProductCategoryName"))
    out = joined.groupBy("ProductCategoryName", "Year").agg(
        F.sum("SalesAmount").alias("gross_sales"), F.sum("DiscountAmount").alias("discount"),
        F.sum("NetSalesAmount").alias("net_sales"),
        F.count_if(F.col("DiscountAmount") != 0).alias("discounted_lines"))
    pct = F.when(F.col("gross_sales") != 0, F.col("discount") / F.col("gross_sales") * 100.0)
    return out.withColumn("discount_percent", pct)


def sales_wide(star: Star, hot_rows: int = 1_000_000) -> DataFrame:
    """Every fact row with its date, product, customer and territory attributes.

    Left joins keep facts without a match (NULL attributes); repeated dimension
    keys repeat the fact. Customers with at least ``hot_rows`` lines are joined
    through a salted join so no single task receives all of their lines.
    """
    facts = star.fact.select("SalesKey", "DateKey", "OrderNumber", "OrderLineItem", "ProductKey", "CustomerKey",
                             "TerritoryKey", "OrderQuantity", "SalesAmount", "ProfitAmount", "NetSalesAmount")
    joined = star.join(facts, how="left", hot_rows=hot_rows,
                       date=star.dim("date", "Year", "Quarter", "MonthName"),
                       product=star.dim("product", "ProductName", "ProductSubcategoryName", "ProductCategoryName"),
                       customer=star.dim("customer", "FullName", "City", "GenderDesc"),
                       territory=star.dim("territory", "Country", "Region"))
    return joined.select("SalesKey", "DateKey", "OrderNumber", "OrderLineItem", "ProductKey", "CustomerKey",
                         "TerritoryKey", "OrderQuantity", "SalesAmount", "ProfitAmount", "NetSalesAmount",
                         "Year", "Quarter", "MonthName", "ProductName", "ProductSubcategoryName",
                         "ProductCategoryName", "FullName", "City", "GenderDesc", "Country", "Region")


def country_year_pivot(star: Star, years: Sequence[int] = (2015, 2016, 2017, 2018)) -> DataFrame:
    """Sales per cleaned country with one column per year and an all-years total."""
    return pivot_years(star, by="Country", years=years, dimension="territory", with_total=True)


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by quarter of their first purchase, and how many bought in each later year.

    Every later year with any fact has a row for each cohort, also when nobody
    of the cohort bought. The fact shrinks to one row per customer and year before
    customers are compared; only the list of years reaches the driver.
    """
    yearly = fact.groupBy("CustomerKey", F.expr("DateKey DIV 10000").cast("int").alias("year")).agg(
        F.min("DateKey").alias("first"))
    customers = yearly.groupBy("CustomerKey").agg(F.min("first").alias("first"), F.collect_set("year").alias("years"))
    cohorts = customers.groupBy(F.expr("int(first DIV 10000)").alias("cohort_year"),
                                F.expr("int((first DIV 100 % 100 + 2) DIV 3)").alias("cohort_quarter"))
    years = sorted(r.year for r in yearly.select("year").distinct().collect())
    active = [F.struct(F.lit(y).alias("order_year"), F.count_if(F.array_contains("years", y)).alias("active_customers"))
              for y in years]
    kind = "array<struct<order_year: int, active_customers: bigint>>"  # also when there is no year
    counted = cohorts.agg(F.count(F.lit(1)).alias("customers"), F.array(*active).cast(kind).alias("active"))
    return (counted.select("cohort_year", "cohort_quarter", "customers", F.inline("active"))
            .where("order_year > cohort_year")
            .select("cohort_year", "cohort_quarter", "order_year", "customers", "active_customers",
                    (F.col("active_customers") / F.col("customers")).alias("share")))

"""OLAP operations over the star: roll-up, drill-down, slice, dice and pivot,
plus hierarchy roll-ups with subtotals.

Every plan filters dimensions before joining (so Catalyst pushes the filter into
the dimension scan and the broadcast side stays small), joins only the
dimensions it uses, and aggregates with partial (map-side) aggregation. Sorting
happens last, on the small aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.star import Star

MEASURES = ("SalesAmount", "ProfitAmount", "OrderQuantity")


def _level(names: Sequence[str], labels: Sequence[str]):
    """Label rows of ``rollup(*names)`` by how many trailing levels are rolled up."""
    gid = F.grouping_id(*names)
    expr = None
    n = len(names)
    for depth in range(n + 1):
        rolled = (1 << depth) - 1
        label = labels[n - depth]
        expr = F.when(gid == rolled, F.lit(label)) if expr is None else expr.when(gid == rolled, F.lit(label))
    return expr


def facts_in_year(fact: DataFrame, year: int) -> DataFrame:
    """Fact rows of one order year, filtered so the scan can skip the rest.

    The ``DateKey`` range lets Parquet min/max statistics skip row groups of a
    stored fact clustered by date. Raw order dates are not filtered by their text:
    that could skip a malformed one, which must fail the job.
    """
    return fact.where(F.col("DateKey").between(year * 10000 + 101, year * 10000 + 1231))


def roll_up(star: Star, levels: Sequence[str] = ("Year", "Quarter")) -> DataFrame:
    """Sales and profit per calendar level (no subtotal rows), ordered by the levels."""
    facts = star.fact.select(*star.apart, "DateKey", "SalesAmount", "ProfitAmount")
    joined = star.join(facts, date=star.dim("date", *levels))
    return (joined.groupBy(*star.apart, *levels)
            .agg(F.sum("SalesAmount").alias("total_sales"), F.sum("ProfitAmount").alias("total_profit"))
            .orderBy(*[F.col(c).asc_nulls_last() for c in levels]))


def drill_down(star: Star, category: str = "Bikes", k: int = 10) -> DataFrame:
    """Top ``k`` products of one category by revenue, with units sold."""
    products = star.dim("product", "ProductName", "ProductCategoryName").where(
        F.col("ProductCategoryName") == F.lit(category))
    facts = star.fact.select("ProductKey", "OrderQuantity", "SalesAmount")
    joined = star.join(facts, product=products)
    grouped = joined.groupBy("ProductCategoryName", "ProductName").agg(
        F.sum("OrderQuantity").alias("units_sold"), F.sum("SalesAmount").alias("revenue"))
    return grouped.orderBy(F.col("revenue").desc_nulls_last(), F.col("ProductName").asc_nulls_last()).limit(k)


def slice_year(star: Star, year: int = 2016) -> DataFrame:
    """Sales of one year by product category and country, largest first."""
    dates = star.dim("date", "Year").where(F.col("Year") == F.lit(year)).select("DateKey")
    facts = facts_in_year(star.fact, year).select("DateKey", "ProductKey", "TerritoryKey", "SalesAmount")
    joined = star.join(facts, date=dates, product=star.dim("product", "ProductCategoryName"),
                       territory=star.dim("territory", "Country"))
    return (joined.groupBy("ProductCategoryName", "Country")
            .agg(F.sum("SalesAmount").alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_last()))


def dice(star: Star, year: int = 2016, quarter: int = 1, category: str = "Bikes",
         country: str = "United States") -> DataFrame:
    """Sales and profit by month name and customer city inside a sub-cube.

    The fact is filtered through the small dimensions first, then aggregated per
    (CustomerKey, MonthName) before the customer join, so the shuffle join with
    the customer dimension sees at most one row per customer and month.
    """
    dates = (star.dim("date", "Year", "Quarter", "MonthName")
             .where((F.col("Year") == F.lit(year)) & (F.col("Quarter") == F.lit(quarter)))
             .select("DateKey", "MonthName"))
    products = star.dim("product", "ProductCategoryName").where(
        F.col("ProductCategoryName") == F.lit(category)).select("ProductKey")
    territories = star.dim("territory", "Country").where(F.col("Country") == F.lit(country)).select("TerritoryKey")
    facts = facts_in_year(star.fact, year).select("DateKey", "ProductKey", "CustomerKey", "TerritoryKey",
                                                  "SalesAmount", "ProfitAmount")
    per_customer = (star.join(facts, date=dates, product=products, territory=territories)
                    .groupBy("CustomerKey", "MonthName")
                    .agg(F.sum("SalesAmount").alias("sales"), F.sum("ProfitAmount").alias("profit")))
    joined = star.join(per_customer, customer=star.dim("customer", "City"))
    return (joined.groupBy("MonthName", "City")
            .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
            .orderBy(F.col("sales").desc_nulls_last()))


def pivot_years(star: Star, by: str = "ProductCategoryName", years: Sequence[int] = (2015, 2016, 2017),
                dimension: str = "product", with_total: bool = False) -> DataFrame:
    """One row per member of ``by`` with a ``Sales_<year>`` column per listed year.

    Every member with a joined fact in any year appears; an empty cell is 0. The
    optional ``total`` covers all years, listed or not.
    """
    fact_key = {"product": "ProductKey", "territory": "TerritoryKey"}[dimension]
    facts = star.fact.select("DateKey", fact_key, "SalesAmount")
    joined = star.join(facts, date=star.dim("date", "Year"), **{dimension: star.dim(dimension, by)})
    cells = [F.coalesce(F.sum(F.when(F.col("Year") == y, F.col("SalesAmount"))), F.lit(0.0)).alias(f"Sales_{y}")
             for y in years]
    if with_total:
        cells.append(F.sum("SalesAmount").alias("total"))
    return joined.groupBy(by).agg(*cells).orderBy(F.col(by).asc_nulls_last())


def _with_subtotals(joined: DataFrame, names: Sequence[str], labels: Sequence[str], **measures: Column) -> DataFrame:
    """``measures`` along a hierarchy with subtotal rows.

    Facts are aggregated to the lowest level first; only those few rows are
    copied for the subtotals.
    """
    lowest = joined.groupBy(*names).agg(*[measure.alias(name) for name, measure in measures.items()])
    return (lowest.rollup(*names)
            .agg(*[F.sum(name).alias(name) for name in measures], _level(names, labels).alias("level"))
            .select("level", *names, *measures))


def time_rollup_subtotals(star: Star) -> DataFrame:
    """Sales and profit per month with quarter, year and grand-total subtotal rows."""
    facts = star.fact.select("DateKey", "SalesAmount", "ProfitAmount")
    joined = star.join(facts, date=star.dim("date", "Year", "Quarter", "Month"))
    return _with_subtotals(joined, ("Year", "Quarter", "Month"), ("total", "year", "quarter", "month"),
                           total_sales=F.sum("SalesAmount"), total_profit=F.sum("ProfitAmount"))


def geography_rollup(star: Star) -> DataFrame:
    """Sales along continent > country > region with subtotals and a grand total."""
    facts = star.fact.select("TerritoryKey", "SalesAmount", "ProfitAmount")
    names = ("Continent", "Country", "Region")
    joined = star.join(facts, territory=star.dim("territory", *names))
    return _with_subtotals(joined, names, ("total", "continent", "country", "region"),
                           total_sales=F.sum("SalesAmount"), total_profit=F.sum("ProfitAmount"),
                           lines=F.count(F.lit(1)))


def product_hierarchy_rollup(star: Star) -> DataFrame:
    """Units, revenue and profit along category > subcategory with subtotals."""
    facts = star.fact.select("ProductKey", "OrderQuantity", "SalesAmount", "ProfitAmount")
    names = ("ProductCategoryName", "ProductSubcategoryName")
    joined = star.join(facts, product=star.dim("product", *names))
    return _with_subtotals(joined, names, ("total", "category", "subcategory"), units_sold=F.sum("OrderQuantity"),
                           revenue=F.sum("SalesAmount"), profit=F.sum("ProfitAmount"))


def top_products_per_category(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in every category.

    Products are aggregated first; the ranking window then runs over one row per
    (category, product name), which is small whatever the fact size.
    """
    facts = star.fact.select("ProductKey", "OrderQuantity", "SalesAmount")
    joined = star.join(facts, product=star.dim("product", "ProductName", "ProductCategoryName"))
    grouped = joined.groupBy("ProductCategoryName", "ProductName").agg(
        F.sum("OrderQuantity").alias("units_sold"), F.sum("SalesAmount").alias("revenue"))
    w = Window.partitionBy("ProductCategoryName").orderBy(F.col("revenue").desc_nulls_last(),
                                                          F.col("ProductName").asc_nulls_last())
    return (grouped.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("ProductCategoryName", "rank", "ProductName", "units_sold", "revenue"))

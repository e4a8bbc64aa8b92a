"""Silver star-schema models.

Each model is a pure function from raw DataFrames to a DataFrame with a fixed
column contract. Models never read each other, so they can be built in any
order; only sinks (see :mod:`starloom.operators.warehouse`) write.

All models are narrow ``select`` chains (plus small lookups joins for the
product hierarchy and one ``distinct`` for dates), so at any scale they run as
map-only stages that Catalyst fuses into whole-stage generated code.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.sources.tables import REQUIRED_COLUMNS, require_columns

# Column types of one order-line shard, as the fact reads them.
SALES_SHARD_TYPES = {
    "OrderDate": "string", "OrderNumber": "string", "OrderLineItem": "bigint",
    "ProductKey": "bigint", "CustomerKey": "bigint", "TerritoryKey": "bigint",
    "OrderQuantity": "bigint", "UnitPrice": "double", "ProductStandardCost": "double",
    "DiscountAmount": "double", "TaxAmount": "double", "Freight": "double",
}

FACT_COLUMNS = ("SalesKey", "DateKey", "ProductKey", "CustomerKey", "TerritoryKey", "OrderNumber",
                "OrderLineItem", "OrderQuantity", "UnitPrice", "ProductStandardCost", "SalesAmount",
                "TotalCost", "ProfitAmount", "DiscountAmount", "TaxAmount", "Freight", "NetSalesAmount",
                "ProfitMarginPercent", "OrderDate", "LoadDate")

# Columns of the surrogate sales key, in hashing order.
SALES_KEY_COLUMNS = ("OrderDate", "ProductKey", "CustomerKey", "TerritoryKey", "OrderNumber")


def _stamp(load_ts: _dt.datetime | Column | None) -> Column:
    return load_ts if isinstance(load_ts, Column) else C.load_stamp(load_ts)


def _fitted(df: DataFrame, column: str, name: str, kind: str) -> Column:
    """The column as ``kind``; a value that does not fit fails the job, naming the column."""
    value, given = F.col(f"`{column}`"), df.schema[column].dataType.simpleString()
    if given == kind:
        return value.alias(name)
    cast = value.try_cast(kind)
    changed = cast.isNull()
    if kind == "bigint" and given.startswith(("double", "float", "decimal")):
        changed |= cast.cast(given) != value  # a fraction would be cut off
    message = F.concat(F.lit(f"{name} does not fit {kind}: "), value.cast("string"))
    return F.when(value.isNotNull() & changed, F.raise_error(message).cast(kind)).otherwise(cast).alias(name)


def union_shards(shards: DataFrame | Iterable[DataFrame], types: dict[str, str] = SALES_SHARD_TYPES,
                 source: str = "order_lines", extra: Sequence[str] = ()) -> DataFrame:
    """Append order-line shards by column name after casting each to the contract.

    Columns other than those and ``extra`` are dropped; a shard missing a required column fails naming it, and
    so does a value that the contract's type cannot hold (2.0 is a whole number, 1.5 is not).
    Duplicates are kept (``UNION ALL``).
    """
    if isinstance(shards, DataFrame):
        shards = [shards]
    out = None
    for df in shards:
        require_columns(df, list(types), source)
        lower = {c.lower(): c for c in df.columns}
        cast = df.select(*[_fitted(df, lower[name.lower()], name, t) for name, t in types.items()], *extra)
        out = cast if out is None else out.unionByName(cast)
    if out is None:
        raise ValueError("fact_sales needs at least one order-line shard")
    return out


def fact_columns(lines: DataFrame, load_ts=None, extra: Sequence[str] = (), incomplete: bool = False) -> DataFrame:
    """Apply the fact rules to order lines already cast to the shard contract.

    Drops lines lacking OrderDate, ProductKey or CustomerKey; a non-NULL OrderDate
    that is not ``yyyy-MM-dd`` fails the job. NULL measures become 0. ``extra``
    names input columns carried through after the fact columns. With ``incomplete`` no line is dropped.
    """
    kept = lines if incomplete else lines.where(
        F.col("OrderDate").isNotNull() & F.col("ProductKey").isNotNull() & F.col("CustomerKey").isNotNull())
    # As a generated row the date is parsed once, and reports that do not use it fail on a bad one too.
    kept = kept.select("*", F.explode(F.array(C.strict_date("OrderDate"))).alias("__date"))
    qty = F.coalesce(F.col("OrderQuantity"), F.lit(0).cast("bigint"))
    price = F.coalesce(F.col("UnitPrice"), F.lit(0.0))
    cost = F.coalesce(F.col("ProductStandardCost"), F.lit(0.0))
    discount = F.coalesce(F.col("DiscountAmount"), F.lit(0.0))
    m = C.line_measures(qty, price, cost, discount)
    return kept.select(
        C.surrogate_key(*SALES_KEY_COLUMNS).alias("SalesKey"),
        C.date_key("__date").alias("DateKey"),
        "ProductKey", "CustomerKey", "TerritoryKey", "OrderNumber", "OrderLineItem",
        qty.alias("OrderQuantity"), price.alias("UnitPrice"), cost.alias("ProductStandardCost"),
        m["SalesAmount"].alias("SalesAmount"), m["TotalCost"].alias("TotalCost"),
        m["ProfitAmount"].alias("ProfitAmount"), discount.alias("DiscountAmount"),
        F.coalesce(F.col("TaxAmount"), F.lit(0.0)).alias("TaxAmount"),
        F.coalesce(F.col("Freight"), F.lit(0.0)).alias("Freight"),
        m["NetSalesAmount"].alias("NetSalesAmount"),
        m["ProfitMarginPercent"].alias("ProfitMarginPercent"),
        "OrderDate", _stamp(load_ts).alias("LoadDate"), *extra)


def fact_sales(shards: DataFrame | Iterable[DataFrame], load_ts=None, extra: Sequence[str] = ()) -> DataFrame:
    """The sales fact: one priced row per order line with date, product and customer.

    Every shard counts; repeated and re-sent lines are all kept; a NULL
    TerritoryKey is kept. See :func:`fact_columns` for the rules.
    """
    return fact_columns(union_shards(shards, extra=extra), load_ts, extra)


def dim_customer(customers: DataFrame, as_of: _dt.date | Column | None = None, load_ts=None,
                 extra_columns: Sequence[str] = ("City",)) -> DataFrame:
    """The customer dimension: display name, parsed birth date, age and decoded codes.

    One row per input row (repeated keys are kept); no text is trimmed.
    ``as_of`` (default: today) is the date ages are measured at.
    """
    require_columns(customers, REQUIRED_COLUMNS["customer_master"], "customer_master")
    as_of_col = as_of if isinstance(as_of, Column) else (F.current_date() if as_of is None else F.lit(as_of))
    birth = C.safe_date("BirthDate")
    marital = C.fill_default("MaritalStatus", "U")
    gender = C.fill_default("Gender", "U")
    return customers.select(
        "CustomerKey",
        C.full_name("Prefix", "FirstName", "LastName").alias("FullName"),
        "FirstName", "LastName",
        C.fill_default("EmailAddress", "").alias("EmailAddress"),
        birth.alias("BirthDate"),
        C.age_years(birth, as_of_col).alias("Age"),
        marital.alias("MaritalStatus"),
        C.decode_codes(marital, C.MARITAL_STATUS_LABELS).alias("MaritalStatusDesc"),
        gender.alias("Gender"),
        C.decode_codes(gender, C.GENDER_LABELS).alias("GenderDesc"),
        C.fill_default("EducationLevel", "Unknown").alias("Education"),
        C.fill_default("Occupation", "Unknown").alias("Occupation"),
        C.fill_default("HomeOwner", "Unknown").alias("HomeOwner"),
        *extra_columns,
        _stamp(load_ts).alias("LoadDate"))


def dim_product(products: DataFrame, subcategories: DataFrame, categories: DataFrame,
                load_ts=None, apart: Sequence[str] = ()) -> DataFrame:
    """The product dimension with its category > subcategory hierarchy flattened.

    Products are left-joined to subcategories and the matched subcategory to
    categories; misses get the unknown member (-1, 'Unknown'). Join conditions
    keep the right-hand keys so a miss is visible as NULL before defaulting. Columns ``apart``,
    which all three have, keep the rows of several product ranges apart; they are kept too.
    """
    require_columns(products, REQUIRED_COLUMNS["product_master"], "product_master")
    require_columns(subcategories, REQUIRED_COLUMNS["product_subcategories"], "product_subcategories")
    require_columns(categories, REQUIRED_COLUMNS["product_categories"], "product_categories")
    p = products.select("ProductKey", "ProductName", "ProductSubcategoryKey", "ProductColor",
                        F.col("ProductSize").cast("string").alias("ProductSize"),
                        "ProductPrice", "ProductCost", *apart)
    sc = subcategories.select(F.col("ProductSubcategoryKey").alias("sc_key"),
                              F.col("SubcategoryName").alias("sc_name"),
                              F.col("ProductCategoryKey").alias("sc_category"),
                              *[F.col(a).alias(f"sc_{a}") for a in apart])
    c = categories.select(F.col("ProductCategoryKey").alias("c_key"), F.col("CategoryName").alias("c_name"),
                          *[F.col(a).alias(f"c_{a}") for a in apart])
    of_product, of_subcategory = p["ProductSubcategoryKey"] == sc["sc_key"], F.col("sc_category") == c["c_key"]
    for a in apart:
        of_product, of_subcategory = of_product & (p[a] == sc[f"sc_{a}"]), of_subcategory & (F.col(f"sc_{a}") == c[f"c_{a}"])
    joined = p.join(sc, of_product, "left").join(c, of_subcategory, "left")
    return joined.select(
        "ProductKey", "ProductName",
        C.fill_default("ProductColor", "N/A").alias("Color"),
        C.fill_default("ProductSize", "N/A").alias("Size"),
        "ProductPrice", "ProductCost",
        F.coalesce(F.col("sc_key"), F.lit(-1).cast("bigint")).alias("ProductSubcategoryKey"),
        F.coalesce(F.col("sc_name"), F.lit("Unknown")).alias("ProductSubcategoryName"),
        F.coalesce(F.col("c_key"), F.lit(-1).cast("bigint")).alias("ProductCategoryKey"),
        F.coalesce(F.col("c_name"), F.lit("Unknown")).alias("ProductCategoryName"),
        _stamp(load_ts).alias("LoadDate"), *apart)


def dim_territory(territories: DataFrame, load_ts=None, extra: Sequence[str] = ()) -> DataFrame:
    """The territory dimension: cleaned Continent, Country, Region and their path."""
    require_columns(territories, REQUIRED_COLUMNS["territories"], "territories")
    continent, country, region = (C.blank_to_unknown(c) for c in ("Continent", "Country", "Region"))
    return territories.select(
        F.col("SalesTerritoryKey").alias("TerritoryKey"),
        continent.alias("Continent"), country.alias("Country"), region.alias("Region"),
        C.hierarchy_path(continent, country, region).alias("GeographyPath"),
        _stamp(load_ts).alias("LoadDate"), *extra)


def dim_date(calendar: DataFrame, load_ts=None, column: str = "Date",
             layouts: Sequence[tuple[str, str]] = (C.ISO_DATE, C.US_DATE), apart: Sequence[str] = ()) -> DataFrame:
    """The date dimension: one row per distinct valid calendar date.

    Dates written ``yyyy-MM-dd`` or ``M/d/yyyy`` count; other text is left out. Columns ``apart``
    keep the dates of several calendars apart.
    """
    require_columns(calendar, (column,), "calendar_days")
    dates = (calendar.select(C.parse_date(column, layouts).alias("Date"), *apart)
             .where(F.col("Date").isNotNull()).distinct())
    return dates.select(
        C.date_key("Date").alias("DateKey"), "Date",
        F.year("Date").alias("Year"), F.quarter("Date").alias("Quarter"), F.month("Date").alias("Month"),
        F.date_format("Date", "MMMM").alias("MonthName"),
        _stamp(load_ts).alias("LoadDate"), *apart)


def customer_income_bands(customers: DataFrame) -> DataFrame:
    """Yearly income and child count parsed from customer text, with the income band."""
    income = C.parse_money("AnnualIncome")
    return customers.select(
        "CustomerKey", income.alias("YearlyIncome"),
        F.coalesce(F.col("TotalChildren"), F.lit(0)).cast("int").alias("TotalChildren"),
        C.band(income).alias("IncomeGroup"))


def literal_model(spark: SparkSession) -> DataFrame:
    """The starter model: an inline relation of two rows, 1 and NULL."""
    return spark.sql("SELECT CAST(id AS INT) AS id FROM VALUES (1), (NULL) AS t(id)")


def derived_model(literal: DataFrame) -> DataFrame:
    """The second starter model: keeps ``id = 1`` (which also removes the NULL)."""
    return literal.where(F.col("id") == 1)

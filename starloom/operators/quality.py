"""Data-quality checks and audits.

Checks return DataFrames of failing records or summary rows; nothing is
collected except the tiny pass/fail report. Wide per-column audits are one
aggregate per table (one scan), unpivoted afterwards with ``stack``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import columns as C
from starloom.operators.layout import dealt_by
from starloom.plans.models import SALES_KEY_COLUMNS
from starloom.plans.star import DIMENSION_KEYS, Star

# The declared data tests: (model, column, test).
DEFAULT_TESTS = (
    ("literal_model", "id", "unique"), ("literal_model", "id", "not_null"),
    ("derived_model", "id", "unique"), ("derived_model", "id", "not_null"),
    ("dim_customer", "CustomerKey", "unique"), ("dim_customer", "CustomerKey", "not_null"),
    ("dim_product", "ProductKey", "unique"), ("dim_product", "ProductKey", "not_null"),
    ("dim_territory", "TerritoryKey", "unique"), ("dim_territory", "TerritoryKey", "not_null"),
    ("dim_date", "DateKey", "unique"), ("dim_date", "DateKey", "not_null"),
)

# Expected code sets of coded customer columns (exact, case-sensitive).
CUSTOMER_CODE_SETS = {"MaritalStatus": ("M", "S"), "Gender": ("M", "F"), "HomeOwner": ("Y", "N")}


class DataTestFailure(AssertionError):
    """Raised by :func:`assert_passed` when a data test fails."""


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` occurring more than once, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1))


def run_data_tests(models: Mapping[str, DataFrame], tests: Sequence[tuple[str, str, str]] = DEFAULT_TESTS
                   ) -> DataFrame:
    """One row per test with ``status`` ('pass'/'fail') and the failing-record count."""
    parts = []
    for model, column, test in tests:
        df = models[model]
        if test == "unique":
            failures = unique_violations(df, column).agg(F.count(F.lit(1)).alias("failures"))
        elif test == "not_null":
            failures = df.agg(F.count_if(F.col(column).isNull()).alias("failures"))
        else:
            raise ValueError(f"unknown data test {test!r}")
        parts.append(failures.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                                     F.lit(test).alias("test"),
                                     F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
                                     F.col("failures").cast("bigint").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_passed(report: DataFrame) -> None:
    """Raise :class:`DataTestFailure` listing the failed tests of a report."""
    failed = report.where(F.col("status") == "fail").collect()
    if failed:
        raise DataTestFailure("; ".join(f"{r.test}({r.model}.{r.column_name}) failed {r.failures}" for r in failed))


def sales_key_duplicates(fact: DataFrame) -> DataFrame:
    """Sales keys shared by several fact rows, reported by the key's inputs."""
    keyed = fact.where(F.col("SalesKey").isNotNull())
    return (keyed.groupBy(*SALES_KEY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("OrderLineItem").alias("distinct_lines"))
            .where(F.col("rows") > 1)
            .select("OrderDate", "OrderNumber", "ProductKey", "CustomerKey", "TerritoryKey", "rows", "distinct_lines"))


def _stack(df_one_row: DataFrame, entries: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]) -> DataFrame:
    """Unpivot a one-row aggregate into one row per entry (label + values)."""
    n = len(entries)
    width = len(names)
    args = []
    for label, values in entries:
        args.append(F.lit(label))
        args.extend(values)
    return df_one_row.select(F.inline(F.array(*[
        F.struct(*[args[i * (width + 1)].alias("column_name")]
                 + [args[i * (width + 1) + 1 + j].alias(names[j]) for j in range(width)])
        for i in range(n)])))


def null_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL and empty-string counts for every column of every table (one scan each)."""
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count_if(c == F.lit("")).alias(f"e{i}"))
        one = df.agg(*aggs)
        entries = []
        for i, f in enumerate(df.schema.fields):
            empty = F.col(f"e{i}") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")
            entries.append((f.name, [F.col("__rows"), F.col(f"n{i}"), empty]))
        part = _stack(one, entries, ["rows", "nulls", "empty_strings"]).select(
            F.lit(name).alias("table_name"), "column_name", "rows", "nulls", "empty_strings",
            F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows") * 100.0).alias("null_percent"))
        out = part if out is None else out.unionByName(part)
    return out


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return c.cast("string")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct count, min, max and text lengths of every column (two scans per table).

    Distinct values take a row for each column of each row. Extremes are left out of that
    aggregate: with text among its results Spark would sort all these rows. Minimum and maximum
    are taken in the column's own type (numbers as numbers, text by code point) and rendered as
    text afterwards.
    """
    out = None
    for name, df in tables.items():
        distinct, aggs = [], []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            distinct.append(F.countDistinct(c).alias(f"d{i}"))
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
            if isinstance(f.dataType, T.StringType):
                aggs += [F.min(F.length(c)).alias(f"ml{i}"), F.max(F.length(c)).alias(f"xl{i}")]
        one = df.agg(*distinct).crossJoin(df.agg(*aggs))
        entries = []
        for i, f in enumerate(df.schema.fields):
            is_text = isinstance(f.dataType, T.StringType)
            entries.append((f.name, [
                F.col(f"d{i}"), _as_text(F.col(f"lo{i}"), f.dataType), _as_text(F.col(f"hi{i}"), f.dataType),
                F.col(f"ml{i}") if is_text else F.lit(None).cast("int"),
                F.col(f"xl{i}") if is_text else F.lit(None).cast("int")]))
        part = _stack(one, entries, ["distinct_values", "min_value", "max_value", "min_length", "max_length"]
                      ).select(F.lit(name).alias("table_name"), "column_name",
                               F.col("distinct_values").cast("bigint").alias("distinct_values"),
                               "min_value", "max_value",
                               F.col("min_length").cast("int").alias("min_length"),
                               F.col("max_length").cast("int").alias("max_length"))
        out = part if out is None else out.unionByName(part)
    return out


def orphan_keys(star: Star) -> DataFrame:
    """Fact foreign-key values with no dimension row, per dimension.

    The fact is read once: each line gives a narrow row per key, and these are
    aggregated before the anti join, which then sees one row per key value.
    """
    def member(dimension: str, key: str) -> list[Column]:
        return [F.lit(dimension).alias("dimension"), F.col(key).cast("bigint").alias("key_value")]

    pairs = F.array(*[F.struct(*member(name, fact_key)) for name, (fact_key, _) in DIMENSION_KEYS.items()])
    per_key = (star.fact.select("SalesAmount", F.inline(pairs)).where(F.col("key_value").isNotNull())
               .groupBy("dimension", "key_value")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("SalesAmount").alias("sales")))
    known = reduce(DataFrame.unionByName, [star.dim(name, key).select(*member(name, key))
                                           for name, (_, key) in DIMENSION_KEYS.items()])
    return per_key.join(known, ["dimension", "key_value"], "left_anti")


def repeated_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines (OrderNumber, OrderLineItem) arriving on more than one raw row."""
    lines = dealt_by(lines, "OrderNumber", "OrderLineItem")
    versions = lines.groupBy(*[F.col(f"`{c}`") for c in lines.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    return (versions.groupBy("OrderNumber", "OrderLineItem")
            .agg(F.sum("__copies").alias("copies"), F.count(F.lit(1)).alias("versions"),
                 F.min("LoadedAt").alias("first_loaded"), F.max("LoadedAt").alias("last_loaded"),
                 F.countDistinct("SourceFile").alias("shards"))
            .where(F.col("copies") > 1))


def fact_reconciliation(lines: DataFrame) -> DataFrame:
    """Rows in, dropped for missing keys, and out of the fact, per source shard."""
    no_date, no_product, no_customer = (F.col(c).isNull() for c in ("OrderDate", "ProductKey", "CustomerKey"))
    kept = ~(no_date | no_product | no_customer)
    sales = F.coalesce(F.col("OrderQuantity"), F.lit(0)) * F.coalesce(F.col("UnitPrice"), F.lit(0.0))
    return lines.groupBy("SourceFile").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(no_date).alias("no_date"),
        F.count_if(no_product).alias("no_product"), F.count_if(no_customer).alias("no_customer"),
        F.count_if(kept).alias("rows_out"), F.count_if(kept & F.col("TerritoryKey").isNull()).alias("no_territory"),
        F.coalesce(F.sum(F.when(kept, sales)), F.lit(0.0)).alias("sales_out"))


def customer_key_conflicts(customers: DataFrame, key: str = "CustomerKey") -> DataFrame:
    """Keys exported more than once: copies, distinct versions and the changed columns.

    A column changed when its non-NULL values differ or when NULL and non-NULL
    values are mixed. Min/max per column avoid one distinct count per column.
    """
    attrs = [c for c in customers.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("copies"),
            F.countDistinct(F.struct(*[F.col(f"`{c}`") for c in customers.columns])).alias("versions")]
    for i, c in enumerate(attrs):
        col = F.col(f"`{c}`")
        aggs += [F.min(col).alias(f"lo{i}"), F.max(col).alias(f"hi{i}"), F.count(col).alias(f"nn{i}")]
    grouped = customers.groupBy(key).agg(*aggs).where(F.col("copies") > 1)
    flags = [F.when((F.col(f"lo{i}") != F.col(f"hi{i}"))
                    | ((F.col(f"nn{i}") > 0) & (F.col(f"nn{i}") < F.col("copies"))), F.lit(c))
             for i, c in enumerate(attrs)]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return grouped.select(key, "copies", "versions", changed.alias("changed_columns"))


def calendar_coverage(star: Star) -> DataFrame:
    """Date keys present on only one side: in facts but not the calendar, or the reverse."""
    fact_days = star.fact.groupBy("DateKey").agg(F.count(F.lit(1)).alias("lines"))
    cal_days = star.dim("date", "DateKey").select("DateKey", F.lit(True).alias("__cal")).distinct()
    both = fact_days.join(cal_days, "DateKey", "full_outer")
    return (both.where(F.col("lines").isNull() | F.col("__cal").isNull())
            .select("DateKey",
                    F.when(F.col("__cal").isNull(), "fact_only").otherwise("calendar_only").alias("side"),
                    F.coalesce(F.col("lines"), F.lit(0).cast("bigint")).alias("lines")))


def invalid_codes(customers: DataFrame, code_sets: Mapping[str, Sequence[str]] = CUSTOMER_CODE_SETS) -> DataFrame:
    """Coded values outside their code set, as written, with row counts."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in code_sets])
    unpivoted = customers.select(F.inline(pairs))
    bad = None
    for c, codes in code_sets.items():
        cond = (F.col("column_name") == c) & ~F.col("value").isin(*codes)
        bad = cond if bad is None else (bad | cond)
    return (unpivoted.where(F.col("value").isNotNull() & bad)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def late_arrival_report(lines: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Arrival delay of order lines per shard and order year."""
    d = C.parse_date("OrderDate")
    delay = F.datediff(C.utc_date("LoadedAt"), F.col("__d"))
    return (lines.select("SourceFile", "LoadedAt", d.alias("__d")).where(F.col("__d").isNotNull())
            .select("SourceFile", F.year("__d").alias("order_year"), delay.alias("delay"))
            .groupBy("SourceFile", "order_year")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("delay") > late_after_days).alias("late_lines"),
                 F.max("delay").cast("int").alias("max_delay_days"),
                 F.count_if(F.col("delay") < 0).alias("early_lines")))


def list_prices(products: DataFrame) -> DataFrame:
    """ProductKey and its list price when the key has exactly one distinct non-NULL price."""
    return (products.groupBy("ProductKey")
            .agg(F.countDistinct("ProductPrice").alias("__n"), F.min("ProductPrice").alias("list_price"))
            .where(F.col("__n") == 1).select("ProductKey", "list_price"))


def price_deviation(fact: DataFrame, products: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Order lines priced away from the product's list price, per product.

    Only lines with a positive unit price and products with one unambiguous
    positive list price count. The fact is aggregated per (product, unit
    price) first, so the join with the product list sees one row per distinct
    price of a product rather than one per line.
    """
    per_price = (fact.where(F.col("UnitPrice") > 0).groupBy("ProductKey", "UnitPrice")
                 .agg(F.count(F.lit(1)).alias("__lines")))
    prices = list_prices(products).where(F.col("list_price") > 0)
    joined = per_price.join(prices, "ProductKey")
    off = F.abs(F.col("UnitPrice") - F.col("list_price")) > tolerance
    deviation = F.abs(F.col("UnitPrice") - F.col("list_price")) / F.col("list_price") * 100.0
    return joined.groupBy("ProductKey", "list_price").agg(
        F.sum("__lines").alias("lines"), F.coalesce(F.sum(F.when(off, F.col("__lines"))), F.lit(0)).alias(
            "off_price_lines"),
        F.max(deviation).alias("max_deviation_percent"))

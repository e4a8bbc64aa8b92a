"""Raw (bronze) source tables.

A *source* is a named raw table. Sources can live in a folder of Parquet files
(``<folder>/<name>.parquet``) or in the Spark catalog. The silver models read a
fixed set of columns from each; :func:`source_check` verifies them before any
model runs, so a missing column fails early with a clear message.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import is_stored

# Columns each silver model reads from its raw source, in source column order.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_lines": ("OrderDate", "OrderNumber", "OrderLineItem", "ProductKey", "CustomerKey",
                    "TerritoryKey", "OrderQuantity", "UnitPrice", "ProductStandardCost",
                    "DiscountAmount", "TaxAmount", "Freight"),
    "customer_master": ("CustomerKey", "Prefix", "FirstName", "LastName", "EmailAddress", "BirthDate",
                        "MaritalStatus", "Gender", "EducationLevel", "Occupation", "HomeOwner", "City"),
    "product_master": ("ProductKey", "ProductName", "ProductSubcategoryKey", "ProductColor",
                       "ProductSize", "ProductPrice", "ProductCost"),
    "product_subcategories": ("ProductSubcategoryKey", "SubcategoryName", "ProductCategoryKey"),
    "product_categories": ("ProductCategoryKey", "CategoryName"),
    "territories": ("SalesTerritoryKey", "Region", "Country", "Continent"),
    "calendar_days": ("Date",),
}


class MissingColumnsError(ValueError):
    """Raised when a source lacks columns a model needs."""


class SourceFolder:
    """Raw tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return is_stored(self.spark, self.path(name))


def require_columns(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Fail naming every required column ``df`` lacks (case-insensitive match)."""
    require_names(df.columns, columns, source)
    return df


def require_names(present: Sequence[str], columns: Sequence[str], source: str) -> None:
    """Fail naming every required column that is not among the names ``present``."""
    have = {c.lower() for c in present}
    missing = [c for c in columns if c.lower() not in have]
    if missing:
        raise MissingColumnsError(f"source {source} lacks required column(s): {', '.join(missing)}")


def source_check(spark: SparkSession, sources: Mapping[str, DataFrame | None],
                 required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per (source, column) a silver model reads, with ``present``.

    ``sources`` maps a source name to its DataFrame, or ``None`` when the table
    does not exist. Only schemas are inspected; no data is read.
    """
    rows = []
    for source, columns in required.items():
        df = sources.get(source)
        have = {c.lower() for c in df.columns} if df is not None else set()
        rows.extend((source, c, c.lower() in have) for c in columns)
    schema = T.StructType([T.StructField("source", T.StringType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("present", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def assert_sources(check: DataFrame) -> None:
    """Raise when any (source, column) pair of a :func:`source_check` is absent."""
    absent = check.where(~F.col("present")).collect()
    if absent:
        pairs = ", ".join(f"{r.source}.{r.column_name}" for r in absent)
        raise MissingColumnsError(f"missing raw source columns: {pairs}")

"""Monthly sales of each territory against its budget."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.plans import models
from starloom.sources import across
from starloom.sources.ingest import ParsedDrop

BUDGET_TABLE = "budget_targets"


def budget_rows(drop: ParsedDrop, target: str = "Target_Amount") -> DataFrame:
    """Valid budget rows of every folder: month, territory and amount.

    Rows without a ``yyyy-MM-dd`` month, a whole-number territory key or a numeric amount are left out.
    """
    rows = across.rows_across(drop, F.lower("table_name") == BUDGET_TABLE,
                              {"Target_Month": "string", "Territory_Key": "bigint", target: "double"})
    return rows.select("folder", C.parse_date("Target_Month").alias("day"), F.col("Territory_Key").alias("TerritoryKey"),
                       F.col(f"`{target}`").alias("budget")).dropna().where(~F.isnan("budget"))


def budget_attainment(drop: ParsedDrop, target: str = "Target_Amount") -> DataFrame:
    """One row for each folder, month and territory with a sale or a budget row.

    Sales follow the rules of the sales fact; without a sale they are 0, without a budget row the
    budget is NULL. Sales without a territory form a group of their own. Folders whose files can't
    be loaded as sales have no rows.
    """
    faults = sorted(across.folder_faults(drop, ["order_lines"]))
    sound = ~F.col("folder").isin(*faults) if faults else F.lit(True)
    fact = models.fact_columns(across.source_rows(drop, "order_lines").where(sound), extra=("folder",))
    sales = fact.select("folder", C.parse_date("OrderDate").alias("day"), "TerritoryKey",
                        F.col("SalesAmount").alias("sales"), F.lit(None).cast("double").alias("budget"))
    budget = budget_rows(drop, target).where(sound).select(
        "folder", "day", "TerritoryKey", F.lit(None).cast("double").alias("sales"), "budget")
    both = sales.unionByName(budget).groupBy(
        "folder", F.year("day").alias("Year"), F.month("day").alias("Month"), "TerritoryKey").agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"), F.sum("budget").alias("budget"))
    percent = F.when(F.col("budget") != 0, F.col("sales") / F.col("budget") * 100)
    return both.withColumn("attainment_percent", percent)

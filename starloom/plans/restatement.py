"""How late and corrected order lines change a quarter's sales after it has closed.

Two times matter for an order line: the quarter of its order date, and when its rows
arrived. A quarter closes as the next one begins, so of the rows that arrive within one
quarter only the last can ever be seen at a close. Each line therefore shrinks to one row
for each quarter in which it arrived before its rows are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.operators.layout import dealt_by
from starloom.plans import models

LINE = ("OrderNumber", "OrderLineItem")


def _quarter_number(day: Column) -> Column:
    """Quarters since year 0, so that the next quarter is one more."""
    return F.year(day) * 4 + F.quarter(day) - 1


def quarter_restatement(lines: DataFrame) -> DataFrame:
    """Sales of each quarter as known when it closed (00:00 UTC) and as known now.

    ``lines`` are raw order lines with ``LoadedAt``. The latest row of a line counts, if the
    sales fact would keep it; of rows that arrived together one that the fact keeps, then the one
    with the highest sales, then the latest order date. Lines without a number or item are left
    out. ``lines_added``, ``lines_removed`` and ``lines_changed`` compare the quarter's lines now
    with those at its close.
    """
    lines = models.union_shards(lines, models.SALES_SHARD_TYPES | {"LoadedAt": "timestamp"})
    lines = lines.where(F.col("OrderNumber").isNotNull() & F.col("OrderLineItem").isNotNull())
    complete = F.col("OrderDate").isNotNull() & F.col("ProductKey").isNotNull() & F.col("CustomerKey").isNotNull()
    sales = F.coalesce("OrderQuantity", F.lit(0)) * F.coalesce("UnitPrice", F.lit(0.0))
    state = F.struct("LoadedAt", complete.alias("kept"), sales.alias("sales"),
                     F.when(complete, C.strict_date("OrderDate")).alias("day"))
    lines = dealt_by(lines.select(*LINE, _quarter_number(C.utc_date("LoadedAt")).alias("arrived"), state.alias("state")), *LINE)
    last = lines.groupBy(*LINE, "arrived").agg(F.max("state").alias("state"))
    replaced = F.lead("arrived").over(Window.partitionBy(*LINE).orderBy("arrived"))
    states = last.select(*LINE, "arrived", replaced.alias("replaced"), "state.kept", "state.sales",
                         _quarter_number(F.col("state.day")).alias("quarter"))

    is_last = F.col("replaced").isNull()
    at_close = (F.col("arrived") <= F.col("quarter")) & (is_last | (F.col("replaced") > F.col("quarter")))
    by_line = states.where(F.col("kept") & (is_last | at_close)).groupBy(*LINE, "quarter").agg(
        F.max(F.when(at_close, F.col("sales"))).alias("closed"), F.max(F.when(is_last, F.col("sales"))).alias("now"))
    closed, now = F.col("closed"), F.col("now")
    return (by_line.groupBy("quarter").agg(
        F.coalesce(F.sum(closed), F.lit(0.0)).alias("sales_at_close"),
        F.coalesce(F.sum(now), F.lit(0.0)).alias("sales_now"),
        F.count_if(closed.isNull()).alias("lines_added"), F.count_if(now.isNull()).alias("lines_removed"),
        F.count_if(closed != now).alias("lines_changed"))
        .select(F.expr("int(quarter DIV 4)").alias("Year"), F.expr("int(quarter % 4 + 1)").alias("Quarter"),
                "sales_at_close", "sales_now", "lines_added", "lines_removed", "lines_changed"))

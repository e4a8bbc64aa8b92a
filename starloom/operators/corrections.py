"""Gold sales that follow late and corrected order lines without being rebuilt.

Each run takes the raw lines that arrived since the last one. A line that replaces an earlier
version of itself takes the old amounts out of their quarter and category and puts the new ones
in, so only groups that the arriving lines touch change. Amounts are summed as
decimals: what was added once is taken out again to the last digit. The lines' versions
and the gold table become visible with one commit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.operators.warehouse import Warehouse
from starloom.plans import models
from starloom.plans.star import Star

LINE = ("OrderNumber", "OrderLineItem")
GROUP = ("Year", "Quarter", "ProductCategoryName")
GOLD = "category_quarter_sales"
_AMOUNT = "decimal(28,8)"


def line_versions(lines: DataFrame) -> DataFrame:
    """The version of each order line that counts: the latest, and of tying ones the first by the fact's values."""
    lines = models.union_shards(lines, models.SALES_SHARD_TYPES | {"LoadedAt": "timestamp"})
    lines = lines.where(F.col("OrderNumber").isNotNull() & F.col("OrderLineItem").isNotNull())
    complete = F.col("OrderDate").isNotNull() & F.col("ProductKey").isNotNull() & F.col("CustomerKey").isNotNull()
    zero = F.lit(0.0)
    measures = C.line_measures(F.coalesce("OrderQuantity", F.lit(0)), F.coalesce("UnitPrice", zero),
                               F.coalesce("ProductStandardCost", zero), zero)
    day = F.when(complete, C.strict_date("OrderDate"))
    version = F.struct("LoadedAt", complete.alias("kept"), measures["SalesAmount"].alias("sales"),
                       measures["ProfitAmount"].alias("profit"), C.date_key(day).alias("DateKey"), "ProductKey")
    return lines.groupBy(*LINE).agg(F.max(version).alias("version"))


class CorrectedSales:
    """Sales by year, quarter and product category of every line's current version."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.tables = Warehouse(spark, root, prefix)

    def run(self, lines: DataFrame, cutoff: int, star_dims: dict[str, DataFrame]) -> None:
        """Take in raw lines that arrived up to ``cutoff`` (epoch microseconds) and after the last run.

        ``star_dims`` are the date and product dimensions. They must be the same in every run.
        """
        runs = [e for e in self.tables.log.entries() if "until" in e]
        window = F.col("LoadedAt") <= C.instant(cutoff)
        if runs:
            window = window & (F.col("LoadedAt") > C.instant(runs[-1]["until"]))
        part = uuid.uuid4().hex[:12]
        line_versions(lines.where(window)).write.parquet(self._versions(part))
        arrived = self.spark.read.parquet(self._versions(part))
        changes = arrived.select("version.*", F.lit(1).alias("sign"))
        if runs:
            stored = self.spark.read.parquet(*[self._versions(e["part"]) for e in runs])
            old = stored.join(arrived.select(*LINE), list(LINE), "left_semi").groupBy(*LINE).agg(
                F.max("version").alias("version"))
            changes = changes.unionByName(old.select("version.*", F.lit(-1).alias("sign")))
        gold = self._sums(changes.where("kept"), star_dims)
        if runs:
            gold = self.tables.read("gold", GOLD).unionByName(gold)
        gold = gold.groupBy(*GROUP).agg(*[F.sum(c).cast(t).alias(c) for c, t in (
            ("lines", "long"), ("total_sales", _AMOUNT), ("total_profit", _AMOUNT))]).where("lines != 0")
        self.tables.publish([self.tables.stage(gold, "gold", GOLD)], until=cutoff, part=part)

    def _versions(self, part: str) -> str:
        return f"{self.tables.root}/silver/line_versions/{part}"

    def _sums(self, changes: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
        amounts = [(F.col(c).cast(_AMOUNT) * F.col("sign")).cast(_AMOUNT).alias(c) for c in ("sales", "profit")]
        signed = changes.select("DateKey", "ProductKey", "sign", *amounts).groupBy("DateKey", "ProductKey").agg(
            F.sum("sign").alias("sign"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
        star = Star(signed, dims)
        joined = star.join(date=star.dim("date", "Year", "Quarter"), product=star.dim("product", "ProductCategoryName"))
        return joined.groupBy(*GROUP).agg(F.sum("sign").alias("lines"), F.sum("sales").cast(_AMOUNT).alias("total_sales"),
                                          F.sum("profit").cast(_AMOUNT).alias("total_profit"))

    def table(self) -> DataFrame:
        """The gold table after the last run."""
        return self.tables.read("gold", GOLD).select(*GROUP, "lines", *[
            F.col(c).cast("double").alias(c) for c in ("total_sales", "total_profit")])

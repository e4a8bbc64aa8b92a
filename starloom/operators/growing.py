"""One warehouse that takes in drop folders as they arrive.

Every run loads the folders that are new to it. Their sales lines are added; master data is
kept once for each key, from the latest folder that has the key; quarterly sales are summed
again from small daily sums, so that older sales follow updated master data. All tables of a
run become visible with a single commit, which also names the folders: a run that stops
earlier leaves no trace, and the next one loads the same folders.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.warehouse import SILVER_ORDER, Staged, Warehouse, stage_concurrently
from starloom.plans import models
from starloom.plans.star import Star
from starloom.sources import across, ingest, landing

# The columns that identify a row of each master source.
MASTER_KEYS = {
    "customer_master": "CustomerKey",
    "product_master": "ProductKey",
    "product_subcategories": "ProductSubcategoryKey",
    "product_categories": "ProductCategoryKey",
    "territories": "SalesTerritoryKey",
}
QUARTERLY_SALES = "quarterly_sales"
STATUS = "folder string, arrived long, status string, reason string"
_SALES_CELL = ("DateKey", "ProductKey", "TerritoryKey")


def latest_rows(rows: DataFrame, key: str) -> DataFrame:
    """Each key's rows from the latest folder that has it; repeated rows of that folder stay."""
    arrival = F.struct("arrived", "folder")
    return (rows.withColumn("__latest", F.max(arrival).over(Window.partitionBy(key)))
            .where(F.col("__latest") == arrival).drop("__latest"))


class GrowingWarehouse:
    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.tables = Warehouse(spark, root, prefix)

    def folders(self) -> dict[str, dict]:
        """Folders taken in so far, failed ones included, with arrival, status and reason."""
        found: dict[str, dict] = {}
        for entry in self.tables.log.entries():
            found |= entry.get("folders", {})
        return found

    def report(self) -> DataFrame:
        """Status of every folder so far."""
        return self.spark.createDataFrame(
            [(f, s["arrived"], s["status"], s["reason"]) for f, s in self.folders().items()], STATUS)

    def quarterly_sales(self) -> DataFrame:
        """Sales and profit by year, quarter, product category and country, over all folders."""
        return self.tables.read("gold", QUARTERLY_SALES)

    def sales_lines(self) -> DataFrame:
        """All sales lines as they came."""
        return self._parts("raw", "order_lines", self._loads())

    def fact_sales(self) -> DataFrame:
        return self._parts("silver", "fact_sales", self._loads())

    def _loads(self) -> list[str]:
        return [entry["load"] for entry in self.tables.log.entries() if entry.get("load")]

    def _parts(self, layer: str, name: str, loads: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.tables.root}/{layer}/{name}/{load}" for load in loads])

    def load(self, files: DataFrame) -> list[str]:
        """Take in every folder of ``files`` that is new; returns their names in order of arrival.

        A folder arrives with its latest CSV file. One that can't be loaded (see
        :func:`starloom.sources.across.folder_faults`) adds nothing and is not tried again until
        one of its files changes.
        """
        known = self.folders()
        arrivals = landing.discover(files).groupBy("folder").agg(
            F.max(F.unix_micros("modificationTime")).alias("arrived")).collect()
        new = sorted((r.arrived, r.folder) for r in arrivals if r.folder not in known
                     or known[r.folder]["status"] == "failed" and known[r.folder]["arrived"] < r.arrived)
        if not new:
            return []
        load, names = uuid.uuid4().hex[:12], [folder for _, folder in new]
        own = landing.with_location(files).where(F.col("folder").isin(*names)).select(*files.columns)
        drop = ingest.parse_drop(own, stage_path=f"{self.tables.root}/_staged/{load}")
        faults = across.folder_faults(drop)
        status = {folder: {"arrived": at, "status": "failed" if folder in faults else "loaded",
                           "reason": faults.get(folder)} for at, folder in new}
        good = [(at, folder) for at, folder in new if folder not in faults]
        if good:
            self.tables.publish(self._stage(drop, good, load), load=load, folders=status)
        else:
            self.tables.publish([], folders=status)
        return names

    def _stage(self, drop: ingest.ParsedDrop, good: list[tuple[int, str]], load: str) -> list[Staged]:
        """Write everything that the folders change; nothing of it is visible yet."""
        arrived = F.broadcast(self.spark.createDataFrame(good, "arrived long, folder string"))

        def new_rows(source: str) -> DataFrame:
            return across.source_rows(drop, source).drop("misfit").join(arrived, "folder")

        def updated(source: str) -> DataFrame:
            rows = new_rows(source)
            if self.tables.exists("raw", source):
                rows = rows.unionByName(self.tables.read("raw", source))
            return latest_rows(rows, MASTER_KEYS[source]) if source in MASTER_KEYS else rows.dropDuplicates(["Date"])

        lines = f"{self.tables.root}/raw/order_lines/{load}"
        new_rows("order_lines").write.parquet(lines)
        fact = models.fact_columns(self.spark.read.parquet(lines))
        fact.write.parquet(f"{self.tables.root}/silver/fact_sales/{load}")
        raw = stage_concurrently([(self.tables, "raw", s, partial(updated, s), ()) for s in across.RAW_CSV_TABLES])
        m = {t.name: self.spark.read.parquet(t.path) for t in raw}
        dims = {
            "dim_customer": lambda: models.dim_customer(m["customer_master"]),
            "dim_product": lambda: models.dim_product(m["product_master"], m["product_subcategories"], m["product_categories"]),
            "dim_territory": lambda: models.dim_territory(m["territories"]),
            "dim_date": lambda: models.dim_date(m["calendar_days"]),
        }
        silver = stage_concurrently([(self.tables, "silver", d, build, SILVER_ORDER[d]) for d, build in dims.items()])
        daily = self._parts("silver", "fact_sales", [load]).groupBy(*_SALES_CELL).agg(
            F.sum("SalesAmount").alias("SalesAmount"), F.sum("ProfitAmount").alias("ProfitAmount"))
        daily.write.parquet(f"{self.tables.root}/silver/daily_sales/{load}")
        s = {t.name.removeprefix("dim_"): self.spark.read.parquet(t.path) for t in silver}
        star = Star(self._parts("silver", "daily_sales", [*self._loads(), load]), s)
        return [*raw, *silver, self.tables.stage(_quarterly(star), "gold", QUARTERLY_SALES)]


def _quarterly(star: Star) -> DataFrame:
    """Daily sums of all loads by year, quarter, product category and country."""
    joined = star.join(date=star.dim("date", "Year", "Quarter"), product=star.dim("product", "ProductCategoryName"),
                       territory=star.dim("territory", "Country"))
    return joined.groupBy("Year", "Quarter", "ProductCategoryName", "Country").agg(
        F.sum("SalesAmount").alias("total_sales"), F.sum("ProfitAmount").alias("total_profit"))

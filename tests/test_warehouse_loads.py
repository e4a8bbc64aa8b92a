"""Table replacement that survives failures, and warehouses fed folder by folder.

All files and rows here are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.jobs import drop as drop_jobs
from starloom.operators.growing import GrowingWarehouse
from starloom.operators.warehouse import Warehouse
from starloom.plans import analytics
from starloom.plans.budget import budget_attainment
from starloom.sources import ingest, landing
from tests.test_pipeline import _records

def _fails():
    return F.raise_error(F.lit("made to fail")).cast("long")


def _values(df):
    return sorted(r[0] for r in df.collect())


def test_failed_write_leaves_the_old_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), prefix="safe_")
    assert not wh.exists("gold", "t")
    assert wh.write(spark.range(3), "gold", "t") == 3
    for again in range(3):  # both folders of the table are in use by then
        for bad in (spark.range(9).select(_fails().alias("id")), wh.read("gold", "t").select((F.col("id") + _fails()).alias("id"))):
            with pytest.raises(PySparkException):
                wh.write(bad, "gold", "t")
            for reader in (wh, Warehouse(spark, str(tmp_path / "wh"), prefix="safe_")):
                assert reader.exists("gold", "t")
                assert _values(reader.read("gold", "t")) == _values(reader.table("gold", "t")) == [again, again + 1, again + 2]
        wh.write(wh.read("gold", "t").select((F.col("id") + 1).alias("id")), "gold", "t")  # from its own rows
    assert [tuple(r) for r in wh.row_counts("gold").collect()] == [("t", 3)]


def test_tables_are_replaced_together_or_not_at_all(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), prefix="together_")
    wh.write_many([("silver", n, lambda: spark.range(2), ()) for n in ("x", "y")])
    with pytest.raises(PySparkException):
        wh.write_many([("silver", "x", lambda: spark.range(5), ()), ("silver", "y", lambda: spark.range(5).select(_fails()), ())])
    assert wh.read("silver", "x").count() == wh.read("silver", "y").count() == 2
    wh.write(spark.range(0), "silver", "y")
    assert {tuple(r) for r in wh.row_counts("silver").collect()} == {("x", 2), ("y", 0)}


SALES = ("OrderDate,OrderNumber,OrderLineItem,ProductKey,CustomerKey,TerritoryKey,OrderQuantity,UnitPrice,ProductStandardCost,"
         "DiscountAmount,TaxAmount,Freight")
PRODUCTS = "ProductKey,ProductName,ProductSubcategoryKey,ProductColor,ProductSize,ProductPrice,ProductCost"
SUBCATEGORIES = "ProductSubcategoryKey,SubcategoryName,ProductCategoryKey"
TERRITORIES = "SalesTerritoryKey,Region,Country,Continent"


def _sale(day, product, territory, units, price="2.5"):
    return f"{day},SO1,1,{product},5,{territory},{units},{price},1,NA,0,0"


# Folders in order of arrival, each with its files' lines.
FOLDERS = {
    "b": {"Acme_Sales_2016.csv": [SALES, _sale("2016-01-05", 1, 1, 2), _sale("2016-01-05", 1, 1, 2), _sale("2016-05-05", 2, 2, 1)],
          "Acme_Products.csv": [PRODUCTS, "1,One,10,,,1,1", "2,Two,10,,,1,1"],
          "Acme_Product_Subcategories.csv": [SUBCATEGORIES, "10,Ten,100", "20,Twenty,200"],
          "Acme_Product_Categories.csv": ["ProductCategoryKey,CategoryName", "100,Bikes", "200,Parts"],
          "Acme_Territories.csv": [TERRITORIES, "1,R,France,Europe", "2,R,Japan,Asia"],
          "Acme_Calendar.csv": ["Date", "1/5/2016", "5/5/2016"]},
    "wrong date": {"Acme_Sales_2016.csv": [SALES, _sale("2016-01-05", 1, 1, 50), _sale("2016-13-05", 1, 1, 50)],
                   "Acme_Territories.csv": [TERRITORIES, "1,R,Nowhere,Europe"]},
    "no column": {"Acme_Sales_2016.csv": [SALES.replace("Freight", "Cargo"), _sale("2016-01-05", 1, 1, 60)]},
    "clash": {"Acme_Sales_2016.csv": [SALES, _sale("2016-01-05", 1, 1, 70)], "Acme_Sales-2016.csv": [SALES]},
    # Columns in another order, a product moved to the other category and repeated, one more day.
    "a": {"Acme_Sales 2017.csv": ["X," + SALES, "y," + _sale("2016-05-05", 2, 2, 3), "y," + _sale("2017-02-01", 3, 1, -4)],
          "Acme_Products.csv": [PRODUCTS, "2,Two,20,,,1,1", "2,Two,20,,,1,1", "3,Three,99,,,1,1"],
          "Acme_Calendar.csv": ["Date", "2/1/2017", "5/5/2016"]},
    "c": {"Acme_Territories.csv": [TERRITORIES, "2,R,,Asia"], "notes.csv": []},
}
# Product 2 counts twice from the second good folder on, also for older sales, and is a part then.
QUARTERS = {(2016, 1, "Bikes", "France"): 10.0, (2016, 2, "Parts", "Unknown"): 20.0, (2017, 1, "Unknown", "France"): -10.0}


def _files(spark, names):
    rows = []
    for name in names:
        at = dt.datetime(2020, 1, 1 + list(FOLDERS).index(name), tzinfo=dt.timezone.utc)
        for file, lines in FOLDERS[name].items():
            content = "\n".join(lines).encode()
            rows.append((f"landing/{name}/{file}", at, len(content), content))
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def _quarters(warehouse):
    return {tuple(r)[:4]: r.total_sales for r in warehouse.quarterly_sales().collect()}


def test_folders_loaded_at_once(spark, tmp_path):
    warehouse = GrowingWarehouse(spark, str(tmp_path / "wh"), prefix="once_")
    assert warehouse.load(_files(spark, FOLDERS)) == [f"landing/{n}" for n in FOLDERS]
    assert _quarters(warehouse) == QUARTERS
    status = {r.folder.removeprefix("landing/"): r.status for r in warehouse.report().collect()}
    assert status == {f: "loaded" if len(f) == 1 else "failed" for f in FOLDERS}
    assert warehouse.sales_lines().count() == warehouse.fact_sales().count() == 5


def test_folders_loaded_in_runs_with_a_stop(spark, tmp_path, monkeypatch):
    root, names = str(tmp_path / "wh"), list(FOLDERS)
    GrowingWarehouse(spark, root, prefix="runs_").load(_files(spark, names[:3]))
    with monkeypatch.context() as patch:  # the run ends after everything is written, before its commit
        patch.setattr(Warehouse, "publish", lambda *_, **__: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            GrowingWarehouse(spark, root, prefix="runs_").load(_files(spark, names[:5]))
    before = GrowingWarehouse(spark, root, prefix="runs_")
    assert _quarters(before) == {(2016, 1, "Bikes", "France"): 10.0, (2016, 2, "Bikes", "Japan"): 2.5}
    assert before.load(_files(spark, names)) == [f"landing/{n}" for n in names[3:]]
    assert _quarters(before) == QUARTERS and before.load(_files(spark, names)) == []


BUDGET = " Target Month,Territory-Key,Target Amount,Target-Amount,is.active"


def test_budget_per_folder(spark, tmp_path):
    files = {
        "b": FOLDERS["b"] | {"Acme_Budget Targets.csv": [BUDGET, "2016-01-01,1,20,9,False", "2016-01-31,1,20,9,True", "2016-01-01,x,1,1,",
                                                         "2016-02-30,1,1,1,", "2016-03-01,7,N/A,1,", "2016-04-01,7,0,1,"]},
        "wrong date": FOLDERS["wrong date"] | {"Acme_Budget Targets.csv": [BUDGET, "2016-01-01,1,20,9,False"]},
        "c": {"Acme_Budget Targets.csv": [BUDGET, "2016-01-01,1.0,20,9,False"]},
        "a": {"Acme_Sales_2017.csv": [SALES, _sale("2017-02-01", 3, "NA", 4)]}}
    rows = [(f"landing/{d}/{f}", dt.datetime(2020, 1, 1), 1, "\n".join(lines).encode()) for d, o in files.items() for f, lines in o.items()]
    drop = ingest.parse_drop(spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary"),
                             stage_path=str(tmp_path / "staged"))
    got = {(r.folder[8:], r.Year, r.Month, r.TerritoryKey): tuple(r)[4:] for r in budget_attainment(drop).collect()}
    assert got == {("b", 2016, 1, 1): (10.0, 40.0, 25.0), ("b", 2016, 4, 7): (0.0, 0.0, None), ("b", 2016, 5, 2): (2.5, None, None),
                   ("c", 2016, 1, 1): (0.0, 20.0, 0.0), ("a", 2017, 2, None): (10.0, None, None)}


def test_budget_of_the_given_folders_adds_up(spark, sf_small):
    files = spark.read.parquet(f"{sf_small}/landing_files.parquet").collect()
    want = collections.Counter()
    for f in files:
        if f.path.endswith("Acme_Budget Targets.csv"):
            for row in _records(f.content):
                want[f.path.rsplit("/", 1)[0]] += float(row["Target Amount"]) if row["Target Amount"] else 0
    got = collections.Counter()
    for r in drop_jobs.budget_vs_actual(spark, sf_small).collect():
        got[r.folder] += r.budget or 0
    assert got == want and want


def test_files_without_a_byte_are_listed(spark, tmp_path):
    os.makedirs(tmp_path / "landing" / "f")
    (tmp_path / "landing" / "f" / "Acme_Empty.csv").touch()
    (tmp_path / "landing" / "f" / "Acme_One.csv").write_text("a\n1\n")
    found = landing.discover(landing.read_drop_root(spark, str(tmp_path / "landing"))).collect()
    assert sorted((r.path, r.length, bytes(r.content)) for r in found) == [
        ("landing/f/Acme_Empty.csv", 0, b""), ("landing/f/Acme_One.csv", 4, b"a\n1\n")]


def test_no_facts_give_no_cohorts(spark):
    assert analytics.cohort_retention(spark.createDataFrame([], "CustomerKey long, DateKey int")).count() == 0

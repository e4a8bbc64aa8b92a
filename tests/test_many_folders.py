"""Drops of many folders: the number of Spark jobs follows the different kinds of files, not the files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators.incremental import FileManifest
from starloom.operators.pipeline import folder_star_rollups, ingest_new_files
from starloom.operators.warehouse import PLACE, Place, Staged, Warehouse, publish_each, read_together, stage_together
from starloom.sources import ingest

FILES = "path string, modificationTime timestamp, length bigint, content binary"


def drop_of(spark, files: dict[str, str]):
    return spark.createDataFrame([(p, None, len(t), bytearray(t.encode())) for p, t in files.items()], FILES)


def last_job(spark) -> int:
    spark.range(1).count()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))


def test_load_takes_no_more_jobs_for_more_folders(spark, tmp_path):
    jobs = []
    for n in (2, 14):
        # Made-up folders with two kinds of files.
        files = drop_of(spark, {f"landing/f{i:02d}/Acme_{name}.csv": text for i in range(n) for name, text in (
            ("A", f"k,v\n{i},x\n{i},y\n"), ("B", f"w\n{i}.5\n"))}).coalesce(1)
        begin = last_job(spark)
        report = ingest.load_drop_root(spark, files, str(tmp_path / f"out{n}")).collect()
        jobs.append(last_job(spark) - begin)
        assert {(r.folder, r.table_name, r.status, r.rows) for r in report} == {
            (f"landing/f{i:02d}", name, "loaded", rows) for i in range(n) for name, rows in (("A", 2), ("B", 1))}
    assert jobs[1] <= jobs[0] + 4
    stored = ingest.folder_warehouses(spark, ["landing/f03", "landing/f11"], str(tmp_path / "out14"))
    for number, wh in ((3, stored["landing/f03"]), (11, stored["landing/f11"])):
        assert sorted(tuple(r) for r in wh.read("raw", "A").collect()) == [(number, "x"), (number, "y")]
        assert [tuple(r) for r in wh.table("raw", "B").collect()] == [(number + 0.5,)]
        assert wh.tables("raw") == ["a", "b"]


def test_a_table_that_cannot_be_written_fails_alone(spark, tmp_path):
    warehouses = [Warehouse(spark, str(tmp_path / f"w{i}"), prefix=f"alone{i}_") for i in range(5)]

    def build(numbers):
        rows = spark.createDataFrame([(n, 10 * n) for n in numbers if n != 1], f"{PLACE} int, v long")
        return rows.withColumn("v", F.when(F.col("v") == 30, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("v")))

    places = {i: Place(wh, "raw", "t") for i, wh in enumerate(warehouses)}
    staged = stage_together(places, build)
    assert {i: s.rows for i, s in staged.items() if isinstance(s, Staged)} == {0: 1, 1: 0, 2: 1, 4: 1}
    assert "made to fail" in str(staged[3])
    publish_each({warehouses[i]: [s] for i, s in staged.items() if isinstance(s, Staged)})
    good = [(i, places[i]) for i in (0, 1, 2, 4)]
    rows = read_together(spark, good, warehouses[0].columns("raw", "t")).select(PLACE, "v").collect()
    assert sorted(map(tuple, rows)) == [(0, 0), (2, 20), (4, 40)]
    with pytest.raises(Exception):
        warehouses[3].read("raw", "t").collect()


def shop(number: int) -> dict[str, str]:
    """A made-up drop folder with all files that the star needs and one sale of ``number`` pieces."""
    return {
        "Sales_2015": "OrderDate,OrderNumber,OrderLineItem,ProductKey,CustomerKey,TerritoryKey,OrderQuantity,UnitPrice,"
                      f"ProductStandardCost,DiscountAmount,TaxAmount,Freight\n2015-02-03,S1,1,1,1,1,{number},2.5,1.5,0.5,0.5,0.5\n",
        "Customers": "CustomerKey,Prefix,FirstName,LastName,EmailAddress,BirthDate,MaritalStatus,Gender,EducationLevel,"
                     f"Occupation,HomeOwner,City\n1,X,A{number},B,a@b,1970-01-01,M,F,E,O,Y,C\n",
        "Products": "ProductKey,ProductName,ProductSubcategoryKey,ProductColor,ProductSize,ProductPrice,ProductCost\n"
                    f"1,P{number},1,Red,M,2.5,1.5\n",
        "Product_Subcategories": f"ProductSubcategoryKey,SubcategoryName,ProductCategoryKey\n1,Sub{number},1\n",
        "Product_Categories": f"ProductCategoryKey,CategoryName\n1,Cat{number}\n",
        "Territories": "SalesTerritoryKey,Region,Country,Continent\n1,R,L,K\n",
        "Calendar": "Date\n2/3/2015\n",
    }


def load_shops(spark, root: str, n: int, **changed: str):
    files = {f"landing/f{i:02d}/{name}.csv": text for i in range(n) for name, text in shop(i + 1).items()} | changed
    ingest.load_drop_root(spark, drop_of(spark, {p: t for p, t in files.items() if t}).coalesce(1), root)
    return ingest.folder_warehouses(spark, [f"landing/f{i:02d}" for i in range(n)], root)


def test_stars_of_many_folders_are_built_together(spark, tmp_path):
    jobs = []
    for n in (2, 9):
        warehouses = load_shops(spark, str(tmp_path / f"shops{n}"), n)
        begin = last_job(spark)
        rollup, faults = folder_star_rollups(spark, warehouses)
        rows = {tuple(r) for r in rollup.collect()}
        jobs.append(last_job(spark) - begin)
        assert rows == {(f"landing/f{i:02d}", 2015, 1, (i + 1) * 2.5, float(i + 1)) for i in range(n)} and not faults
    assert jobs[1] <= jobs[0] + 12
    # Every folder's products meet its own subcategories and categories.
    for i in (0, 7):
        product = warehouses[f"landing/f{i:02d}"].read("silver", "dim_product").collect()
        assert [(r.ProductName, r.ProductSubcategoryName, r.ProductCategoryName) for r in product] == [
            (f"P{i + 1}", f"Sub{i + 1}", f"Cat{i + 1}")]


def test_folders_without_a_star_do_not_stop_the_others(spark, tmp_path):
    warehouses = load_shops(spark, str(tmp_path / "mixed"), 4, **{
        "landing/f00/Sales_2015.csv": shop(1)["Sales_2015"].replace("2015-02-03", "3 Feb 2015"),
        "landing/f01/Customers.csv": "CustomerKey\n1\n", "landing/f03/Calendar.csv": ""})
    rollup, faults = folder_star_rollups(spark, warehouses)
    assert [tuple(r) for r in rollup.collect()] == [("landing/f02", 2015, 1, 7.5, 3.0)]
    assert set(faults) == {"landing/f00", "landing/f01", "landing/f03"}
    assert "lacks required column" in faults["landing/f01"] and "calendar is missing" in faults["landing/f03"]


def test_preview_reads_tables_with_the_same_columns_together(spark, tmp_path):
    jobs = []
    for n in (2, 12):
        root = str(tmp_path / f"preview{n}")
        files = {f"landing/f{i:02d}/A.csv": "k\n" + "".join(f"{100 * i + k}\n" for k in range(i + 1)) for i in range(n)}
        ingest.load_drop_root(spark, drop_of(spark, files).coalesce(1), root)
        folders = [f"landing/f{i:02d}" for i in range(n)]
        begin = last_job(spark)
        shown = ingest.preview(spark, ingest.folder_warehouses(spark, folders, root), [(f, "A") for f in folders], root + "/shown")
        rows = [tuple(r) for r in shown.collect()]
        jobs.append(last_job(spark) - begin)
        assert len(set(rows)) == len(rows) == sum(min(3, i + 1) for i in range(n))
        assert all(int(row[5:-1]) // 100 == int(folder[-2:]) and name == "A" for folder, name, row in rows)
    assert jobs[1] <= jobs[0] + 2


def test_inventory_of_many_folders_takes_no_more_jobs(spark, tmp_path):
    jobs = []
    for n in (2, 12):
        root = str(tmp_path / f"inventory{n}")
        folders = [f"landing/f{i:02d}" for i in range(n)]
        files = drop_of(spark, {f"{f}/A.csv": "k\n" + "1\n" * (i + 1) for i, f in enumerate(folders)}).coalesce(1)
        begin = last_job(spark)
        ingest.load_drop_root(spark, files, root).collect()
        rows = ingest.raw_inventory(spark, ingest.folder_warehouses(spark, folders, root)).collect()
        jobs.append(last_job(spark) - begin)
        assert {tuple(r) for r in rows} == {(f, "a", i + 1) for i, f in enumerate(folders)}
    assert jobs[1] <= jobs[0] + 4


def test_new_files_of_many_folders_are_loaded_together(spark, tmp_path):
    jobs = []
    for n in (2, 12):
        root = str(tmp_path / f"new{n}")
        folders = [f"landing/f{i:02d}" for i in range(n)]
        old = {f"{f}/A.csv": "k\n1\n" for f in folders}
        new = old | {f"{f}/B.csv": "k\n2\n3\n" for f in folders}
        manifest, warehouses = FileManifest(spark, root + "/manifest"), ingest.folder_warehouses(spark, folders, root)
        begin, seen = last_job(spark), []
        for run, files in enumerate((old, new)):
            # The manifest compares modification times, so these must be there.
            shown = drop_of(spark, files).withColumn("modificationTime", F.timestamp_seconds(F.lit(5))).coalesce(1)
            seen.append({tuple(r) for r in ingest_new_files(spark, shown, manifest, warehouses, f"{root}/stage{run}").select(
                "folder", "table_name", "status", "rows").collect()})
        jobs.append(last_job(spark) - begin)
        assert seen == [{(f, "A", "loaded", 1) for f in folders}, {(f, "B", "loaded", 2) for f in folders}]
    assert jobs[1] <= jobs[0] + 8

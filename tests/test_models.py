"""Silver models: stored tables match the star recomputed in Python (load time aside) and
hand-made rows exercise every column rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.jobs import warehouse
from starloom.plans import models
from tests.oracle import assert_same, duck

AS_OF = dt.date(2025, 1, 1)

STORED = [warehouse.dim_product, warehouse.dim_territory, warehouse.dim_date, warehouse.fact_sales]


@pytest.mark.parametrize("job", STORED, ids=[job.__name__ for job in STORED])
def test_stored_model_matches_recount(spark, sf_mid, job):
    df = job(spark, sf_mid)
    assert df.select("LoadDate").distinct().count() == 1
    columns = ", ".join(c for c in df.columns if c != "LoadDate")
    assert_same(df.drop("LoadDate"), duck(sf_mid), f"SELECT {columns} FROM {job.__name__}")


def test_dim_customer_matches_recount(spark, sf_mid):
    from starloom.jobs.quality import _raw
    df = models.dim_customer(_raw(spark, sf_mid, ["customer_master"])["customer_master"], AS_OF)
    assert_same(df.drop("LoadDate"), duck(sf_mid), "SELECT * FROM dim_customer")


def test_stored_fact_is_clustered(spark, sf_small):
    df = warehouse.fact_sales(spark, sf_small)
    keys = [(r.DateKey, r.ProductKey, r.CustomerKey) for r in df.select("DateKey", "ProductKey", "CustomerKey")
            .toLocalIterator()]
    assert keys == sorted(keys)


CUSTOMER_COLUMNS = ("CustomerKey bigint, Prefix string, FirstName string, LastName string, EmailAddress string, "
                    "BirthDate string, MaritalStatus string, Gender string, AnnualIncome string, "
                    "TotalChildren bigint, EducationLevel string, Occupation string, HomeOwner string, City string")


def _customer(spark, **over):
    base = dict(CustomerKey=1, Prefix="MS.", FirstName="Ana", LastName="Li", EmailAddress=None,
                BirthDate="2000-12-31", MaritalStatus="M", Gender="F", AnnualIncome=None, TotalChildren=None,
                EducationLevel=None, Occupation=None, HomeOwner=None, City=None)
    base.update(over)
    names = [c.split()[0] for c in CUSTOMER_COLUMNS.split(", ")]
    return spark.createDataFrame([tuple(base[n] for n in names)], CUSTOMER_COLUMNS)


def test_customer_rules(spark):
    r = models.dim_customer(_customer(spark), AS_OF).first()
    assert (r.FullName, r.Age, r.EmailAddress, r.MaritalStatusDesc, r.GenderDesc) == ("MS. Ana Li", 25, "", "Married",
                                                                                       "Female")
    assert (r.Education, r.Occupation, r.HomeOwner) == ("Unknown",) * 3
    assert models.dim_customer(_customer(spark, Prefix=None), AS_OF).first().FullName == "Ana Li"
    assert models.dim_customer(_customer(spark, Prefix=""), AS_OF).first().FullName == "Ana Li"
    assert models.dim_customer(_customer(spark, FirstName=None), AS_OF).first().FullName is None
    for text in (None, "junk", "1900-01-01", "", "2/3/1980", "1980-02-30", "1980-02-03 10:00"):
        r = models.dim_customer(_customer(spark, BirthDate=text), AS_OF).first()
        assert (r.BirthDate, r.Age) == (dt.date(1900, 1, 1), None), text
    r = models.dim_customer(_customer(spark, Gender=None, MaritalStatus="s"), AS_OF).first()
    assert (r.Gender, r.GenderDesc, r.MaritalStatus, r.MaritalStatusDesc) == ("U", "Unknown", "s", "Unknown")
    assert models.dim_customer(_customer(spark, Gender="m"), AS_OF).first().GenderDesc == "Unknown"


def test_income_bands(spark):
    cases = {"24999": (24999.0, "Low"), "$25,000 ": (25000.0, "Medium"), " 75,000": (75000.0, "High"),
             "$150,000.00": (150000.0, "Very High"), "N/A": (None, None), None: (0.0, "Low"),
             "$90,000 ": (90000.0, "High")}
    for text, want in cases.items():
        r = models.customer_income_bands(_customer(spark, AnnualIncome=text)).first()
        assert (r.YearlyIncome, r.IncomeGroup) == want, text
        assert r.TotalChildren == 0


def test_product_hierarchy_members(spark):
    products = spark.createDataFrame(
        [(1, "a", 10, None, None, 1.0, None), (2, "b", 99, "Red", "L", None, 2.0), (3, "c", None, "x", "1", 1.0, 1.0),
         (4, "d", 20, None, None, None, None)],
        "ProductKey bigint, ProductName string, ProductSubcategoryKey bigint, ProductColor string, "
        "ProductSize string, ProductPrice double, ProductCost double")
    subs = spark.createDataFrame([(10, "Road", 1), (20, "Orphan", 7)],
                                 "ProductSubcategoryKey bigint, SubcategoryName string, ProductCategoryKey bigint")
    cats = spark.createDataFrame([(1, "Bikes")], "ProductCategoryKey bigint, CategoryName string")
    got = {r.ProductKey: (r.Color, r.Size, r.ProductSubcategoryKey, r.ProductSubcategoryName, r.ProductCategoryKey,
                          r.ProductCategoryName) for r in models.dim_product(products, subs, cats).collect()}
    assert got == {1: ("N/A", "N/A", 10, "Road", 1, "Bikes"), 2: ("Red", "L", -1, "Unknown", -1, "Unknown"),
                   3: ("x", "1", -1, "Unknown", -1, "Unknown"), 4: ("N/A", "N/A", 20, "Orphan", -1, "Unknown")}


def test_territory_cleaning(spark):
    t = spark.createDataFrame([(1, "West", "", None), (2, " ", "United States", "North America "),
                               (3, None, None, None)],
                              "SalesTerritoryKey bigint, Region string, Country string, Continent string")
    got = {r.TerritoryKey: r.GeographyPath for r in models.dim_territory(t).collect()}
    assert got == {1: "Unknown > Unknown > West", 2: "North America  > United States >  ",
                   3: "Unknown > Unknown > Unknown"}


SALES_COLUMNS = ", ".join(f"{k} {v}" for k, v in models.SALES_SHARD_TYPES.items())


def _line(**over):
    base = dict(OrderDate="2016-02-29", OrderNumber="SO1", OrderLineItem=1, ProductKey=1, CustomerKey=1,
                TerritoryKey=1, OrderQuantity=2, UnitPrice=10.0, ProductStandardCost=6.0, DiscountAmount=1.0,
                TaxAmount=None, Freight=None)
    base.update(over)
    return tuple(base[k] for k in models.SALES_SHARD_TYPES)


def test_fact_measures(spark):
    rows = [_line(), _line(OrderLineItem=2, UnitPrice=None, DiscountAmount=None), _line(OrderLineItem=3,
                                                                                          OrderQuantity=-1)]
    got = {r.OrderLineItem: r for r in models.fact_sales(spark.createDataFrame(rows, SALES_COLUMNS)).collect()}
    a, b, c = got[1], got[2], got[3]
    assert (a.DateKey, a.SalesAmount, a.TotalCost, a.ProfitAmount, a.NetSalesAmount, a.ProfitMarginPercent) == \
        (20160229, 20.0, 12.0, 8.0, 19.0, 40.0)
    assert (b.SalesAmount, b.ProfitAmount, b.ProfitMarginPercent, b.TaxAmount) == (0.0, -12.0, 0.0, 0.0)
    assert (c.SalesAmount, c.ProfitAmount, c.ProfitMarginPercent) == (-10.0, -4.0, 0.0)
    assert a.SalesKey == b.SalesKey == c.SalesKey is not None


def test_fact_drops_and_keeps(spark):
    rows = [_line(OrderDate=None), _line(ProductKey=None), _line(CustomerKey=None), _line(TerritoryKey=None),
            _line(OrderNumber=None)]
    got = models.fact_sales(spark.createDataFrame(rows, SALES_COLUMNS)).collect()
    assert len(got) == 2 and all(r.SalesKey is None for r in got)


def test_fact_rejects_bad_dates(spark):
    for bad in ("2016-02-30", "02/29/2016", "2016-2-9", "junk"):
        df = models.fact_sales(spark.createDataFrame([_line(OrderDate=bad)], SALES_COLUMNS))
        with pytest.raises(Exception):
            df.collect()


def test_fact_names_missing_columns(spark):
    df = spark.createDataFrame([("2016-01-01",)], "OrderDate string")
    with pytest.raises(ValueError, match="OrderNumber"):
        models.fact_sales(df)


def test_dim_date_layouts(spark):
    cal = spark.createDataFrame([("2016-02-29",), ("2/3/2016",), ("02/03/2016",), ("2016-02-30",), ("x",),
                                 ("2016-02-29",)], "Date string")
    got = {r.DateKey: (r.Year, r.Quarter, r.Month, r.MonthName) for r in models.dim_date(cal).collect()}
    assert got == {20160229: (2016, 1, 2, "February"), 20160203: (2016, 1, 2, "February")}


def test_starter_models(spark):
    lit = models.literal_model(spark)
    assert sorted((r.id for r in lit.collect()), key=lambda v: (v is None, v)) == [1, None]
    assert [r.id for r in models.derived_model(lit).collect()] == [1]
    assert lit.where(F.col("id").isNull()).count() == 1


def test_a_bad_date_or_value_fails_every_report(spark):
    from pyspark.errors import PySparkException
    from starloom.plans.models import SALES_SHARD_TYPES
    line = dict.fromkeys(SALES_SHARD_TYPES, 1) | {"OrderDate": "2016-02-30", "OrderNumber": "SO1"}
    types = ", ".join(f"{name} {kind}" for name, kind in SALES_SHARD_TYPES.items())
    floats = {k: float(v) if SALES_SHARD_TYPES[k] == "double" else v for k, v in line.items()}
    bad_day = spark.createDataFrame([floats], types)
    with pytest.raises(PySparkException):
        models.fact_sales(bad_day).select("OrderQuantity").collect()
    day = bad_day.withColumn("OrderDate", F.lit("2016-02-28"))
    assert models.fact_sales(day.withColumn("OrderQuantity", F.lit(2.0))).first().OrderQuantity == 2
    with pytest.raises(PySparkException, match="OrderQuantity"):
        models.fact_sales(day.withColumn("OrderQuantity", F.lit(1.5))).collect()


def test_an_unreadable_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    from starloom.session import is_stored
    assert not is_stored(spark, str(tmp_path / "none"))
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        is_stored(spark, str(tmp_path / "broken"))


def test_cohorts_keep_years_without_buyers(spark):
    from starloom.plans.analytics import cohort_retention
    facts = [(1, 20150510), (1, 20170101), (1, 20170101), (2, 20150630), (3, 20161231)]
    got = {tuple(r) for r in cohort_retention(spark.createDataFrame(facts, "CustomerKey long, DateKey int")).collect()}
    assert got == {(2015, 2, 2016, 2, 0, 0.0), (2015, 2, 2017, 2, 1, 0.5), (2016, 4, 2017, 1, 0, 0.0)}

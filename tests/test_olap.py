"""The OLAP and report jobs match their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from starloom.jobs import facts, olap, quality
from tests.oracle import assert_same, duck
from tests.star import star_tables

CASES = [
    (olap.time_rollup_subtotals, olap.TIME_ROLLUP_SUBTOTALS_SQL, False),
    (olap.geography_rollup, olap.GEOGRAPHY_ROLLUP_SQL, False),
    (olap.product_hierarchy_rollup, olap.PRODUCT_HIERARCHY_ROLLUP_SQL, False),
    (olap.category_year_growth, olap.CATEGORY_YEAR_GROWTH_SQL, False),
    (olap.month_drilldown, olap.MONTH_DRILLDOWN_SQL, True),
    (olap.sales_by_demographics, olap.SALES_BY_DEMOGRAPHICS_SQL, False),
    (olap.discount_impact, olap.DISCOUNT_IMPACT_SQL, False),
    (olap.sales_wide, olap.SALES_WIDE_SQL, False),
    (olap.active_customers_by_quarter, olap.ACTIVE_CUSTOMERS_BY_QUARTER_SQL, False),
    (olap.returns_by_product, olap.RETURNS_BY_PRODUCT_SQL, False),
    (olap.product_margin_ranking, olap.PRODUCT_MARGIN_RANKING_SQL, False),
    (facts.customer_sales_summary, facts.CUSTOMER_SALES_SUMMARY_SQL, False),
    (facts.order_totals, facts.ORDER_TOTALS_SQL, False),
    (facts.loss_making_products, facts.LOSS_MAKING_PRODUCTS_SQL, False),
    (facts.new_customers_by_month, facts.NEW_CUSTOMERS_BY_MONTH_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql, ordered):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql, ordered=ordered)


def _joined(sf):
    """Fact rows as dicts with the attributes of every dimension row that matches (products may repeat)."""
    tables = {name: table.to_pylist() for name, table in star_tables(sf).items()}
    found = tables["fact_sales"]
    for name, key in (("dim_date", "DateKey"), ("dim_product", "ProductKey")):
        members = {}
        for row in tables[name]:
            members.setdefault(row[key], []).append(row)
        found = [fact | row for fact in found for row in members.get(fact[key], ())]
    return found, tables


def _sums(rows, keys, *measures):
    out = {}
    for row in rows:
        held = out.setdefault(tuple(row[k] for k in keys), [0.0] * len(measures))
        for i, measure in enumerate(measures):
            held[i] += row[measure]
    return {k: pytest.approx(tuple(v), rel=1e-9, abs=1e-6) for k, v in out.items()}


def _result(df, keys):
    return {tuple(r[:keys]): tuple(r[keys:]) for r in df.collect()}


def test_rollup_by_quarter(spark, sf_mid):
    tables = star_tables(sf_mid)
    days = {r["DateKey"]: (r["Year"], r["Quarter"]) for r in tables["dim_date"].to_pylist()}
    rows = [r | dict(zip(("Year", "Quarter"), days[r["DateKey"]])) for r in tables["fact_sales"].to_pylist()
            if r["DateKey"] in days]
    got = olap.olap_rollup(spark, sf_mid)
    assert _result(got, 2) == _sums(rows, ("Year", "Quarter"), "SalesAmount", "ProfitAmount")
    assert [tuple(r[:2]) for r in got.collect()] == sorted(tuple(r[:2]) for r in got.collect())


def test_slice_dice_and_pivot(spark, sf_mid):
    rows, tables = _joined(sf_mid)
    places = {r["TerritoryKey"]: r["Country"] for r in tables["dim_territory"]}
    placed = [r | {"Country": places[r["TerritoryKey"]]} for r in rows if r["TerritoryKey"] in places]
    assert _result(olap.olap_slice(spark, sf_mid), 2) == _sums(
        [r for r in placed if r["Year"] == 2016], ("ProductCategoryName", "Country"), "SalesAmount")

    cities = {}
    for customer in tables["dim_customer"]:
        cities.setdefault(customer["CustomerKey"], []).append(customer["City"])
    cube = [r | {"City": city} for r in placed for city in cities.get(r["CustomerKey"], ())
            if (r["Year"], r["Quarter"], r["ProductCategoryName"], r["Country"]) == (2016, 1, "Bikes", "United States")]
    assert _result(olap.olap_dice(spark, sf_mid), 2) == _sums(cube, ("MonthName", "City"), "SalesAmount", "ProfitAmount")

    years = [r | {f"in_{y}": r["SalesAmount"] * (r["Year"] == y) for y in (2015, 2016, 2017)} for r in rows]
    assert _result(olap.olap_pivot(spark, sf_mid), 1) == _sums(years, ("ProductCategoryName",), "in_2015", "in_2016", "in_2017")


def test_country_year_pivot(spark, sf_mid):
    tables = star_tables(sf_mid)
    places = {r["TerritoryKey"]: r["Country"] for r in tables["dim_territory"].to_pylist()}
    known = set(tables["dim_date"]["DateKey"].to_pylist())
    years = (2015, 2016, 2017, 2018)
    sales = [{"Country": places[r["TerritoryKey"]], "total": r["SalesAmount"]}
             | {y: r["SalesAmount"] if r["DateKey"] // 10_000 == y else 0.0 for y in years}
             for r in tables["fact_sales"].to_pylist() if r["TerritoryKey"] in places and r["DateKey"] in known]
    got = olap.country_year_pivot(spark, sf_mid)
    assert _result(got, 1) == _sums(sales, ("Country",), *years, "total")
    assert [r.Country for r in got.collect()] == sorted({r["Country"] for r in sales})


def test_approx_customers_within_bounds(spark, sf_mid):
    exact_sql = """
    SELECT d.Year, d.Quarter, t.Country, COUNT(DISTINCT f.CustomerKey) AS n
    FROM fact_sales f JOIN dim_date d ON f.DateKey = d.DateKey JOIN dim_territory t ON f.TerritoryKey = t.TerritoryKey
    GROUP BY 1, 2, 3"""
    exact = {(y, q, c): n for y, q, c, n in duck(sf_mid).execute(exact_sql).fetchall()}
    got = {(r.Year, r.Quarter, r.Country): r.customers for r in olap.approx_active_customers(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf_mid):
    sql = """
    SELECT p.ProductCategoryName, f.SalesAmount FROM fact_sales f JOIN dim_product p ON f.ProductKey = p.ProductKey
    WHERE f.SalesAmount > 0"""
    values: dict[str, list[float]] = {}
    for cat, v in duck(sf_mid).execute(sql).fetchall():
        values.setdefault(cat, []).append(v)
    got = {r.ProductCategoryName: r for r in olap.approx_line_value_quantiles(spark, sf_mid).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        r = got[cat]
        assert r.lines == len(vs)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            assert est in vs
            share = sum(1 for v in vs if v <= est) / len(vs)
            below = sum(1 for v in vs if v < est) / len(vs)
            assert below - 0.01 <= q <= share + 0.01


def _revenue_groups(sf, category=None):
    sql = """
    SELECT p.ProductCategoryName, p.ProductName, CAST(SUM(f.OrderQuantity) AS BIGINT), SUM(f.SalesAmount)
    FROM fact_sales f JOIN dim_product p ON f.ProductKey = p.ProductKey GROUP BY 1, 2"""
    return [r for r in duck(sf).execute(sql).fetchall() if category is None or r[0] == category]


def test_drilldown_top_ten(spark, sf_mid):
    groups = sorted(_revenue_groups(sf_mid, "Bikes"), key=lambda r: -r[3])
    got = olap.olap_drilldown(spark, sf_mid).collect()
    assert len(got) == min(10, len(groups))
    assert [round(r.revenue, 6) for r in got] == [round(g[3], 6) for g in groups[: len(got)]]
    by_name = {(g[0], g[1]): g for g in groups}
    for r in got:
        assert by_name[(r.ProductCategoryName, r.ProductName)][2] == r.units_sold


def test_top_products_per_category(spark, sf_mid):
    groups: dict[str, list] = {}
    for g in _revenue_groups(sf_mid):
        groups.setdefault(g[0], []).append(g)
    got: dict[str, list] = {}
    for r in olap.top_products_per_category(spark, sf_mid).collect():
        got.setdefault(r.ProductCategoryName, []).append(r)
    assert set(got) == set(groups)
    for cat, rows in got.items():
        rows.sort(key=lambda r: r.rank)
        want = sorted(groups[cat], key=lambda g: -g[3])[:10]
        assert [r.rank for r in rows] == list(range(1, len(want) + 1))
        assert [round(r.revenue, 6) for r in rows] == [round(g[3], 6) for g in want]


def test_sales_wide_with_salted_customers(spark, sf_mid):
    from starloom.plans import analytics
    from starloom.plans.star import build_star
    star = build_star(spark, sf_mid)
    star.broadcast_rows = 0   # force shuffle joins, so customers take the salted path
    hot = star.fact.groupBy("CustomerKey").count().where("count >= 40").count()
    assert hot > 0
    assert_same(analytics.sales_wide(star, hot_rows=40), duck(sf_mid), olap.SALES_WIDE_SQL)


def test_salted_join_inner_matches_plain_join(spark):
    from starloom.plans.star import salted_join
    left = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (None, 1), (4, 2)], "k bigint, v int")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], "k bigint, name string")
    for how in ("inner", "left"):
        got = sorted((repr(tuple(r)) for r in salted_join(left, right, "k", how, hot_rows=10, salts=7).collect()))
        want = sorted(repr(tuple(r)) for r in left.join(right, "k", how).collect())
        assert got == want


@pytest.mark.parametrize("job", [quality.orphan_keys, olap.country_year_pivot, olap.category_year_growth])
def test_sales_lines_are_read_once(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [OrderDate#") == 1

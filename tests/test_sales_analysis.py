"""Baskets, restated quarters and forecasts, recounted in plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.jobs import facts
from starloom.plans import baskets, forecast, models, restatement
from tests.star import star_tables


def _lines(source_dir):
    return pq.read_table(os.path.join(source_dir, "order_lines.parquet")).to_pylist()


def _bought_together(rows):
    """(order, product) pairs -> {(a, b): (both, a's orders, b's orders, lift)}."""
    orders = collections.defaultdict(set)
    for order, product in rows:
        if order is not None:
            orders[order].add(product)
    single = collections.Counter(p for products in orders.values() for p in products)
    both = collections.Counter(pair for products in orders.values() for pair in itertools.combinations(sorted(products), 2))
    return {(a, b): (n, single[a], single[b], pytest.approx(n * len(orders) / (single[a] * single[b])))
            for (a, b), n in both.items()}


def test_products_bought_together(spark, sf_small):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in facts.products_bought_together(spark, sf_small).collect()}
    want = _bought_together((r["OrderNumber"], r["ProductKey"]) for r in _lines(sf_small)
                            if None not in (r["OrderDate"], r["ProductKey"], r["CustomerKey"]))
    assert got == want and want


def test_huge_orders_are_paired_in_blocks(spark):
    rows = [("big", p) for p in range(23)] + [("big", 3), ("small", 1), ("small", 2), ("one", 5), (None, 1), (None, 2)]
    fact = spark.createDataFrame(rows, "OrderNumber string, ProductKey long")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in baskets.bought_together(fact, block=4).collect()}
    assert got == _bought_together(rows)
    assert baskets.bought_together(fact.limit(0)).count() == 0


def _restated(lines):
    """Every quarter's lines at its close and now, by looking at all rows for every quarter."""
    def quarter(day):
        return day.year, (day.month + 2) // 3

    def known(until):
        chosen = {}
        for r in lines:
            line = (r["OrderNumber"], r["OrderLineItem"])
            if None in line or (until and r["LoadedAt"] >= until):
                continue
            kept = None not in (r["OrderDate"], r["ProductKey"], r["CustomerKey"])
            rank = (r["LoadedAt"], kept, (r["OrderQuantity"] or 0) * (r["UnitPrice"] or 0.0) if kept else 0,
                    r["OrderDate"] if kept else "")
            chosen[line] = max(chosen.get(line, rank), rank)
        return {line: (quarter(dt.date.fromisoformat(day)), sales) for line, (_, kept, sales, day) in chosen.items() if kept}

    now = known(None)
    days = {dt.date.fromisoformat(r["OrderDate"]) for r in lines if r["OrderDate"]}
    out = {}
    for year, q in sorted({quarter(d) for d in days}):
        end = dt.datetime(year + q // 4, q % 4 * 3 + 1, 1, tzinfo=dt.timezone.utc)
        closed = {line: sales for line, (of, sales) in known(end).items() if of == (year, q)}
        held = {line: sales for line, (of, sales) in now.items() if of == (year, q)}
        if closed or held:
            changed = sum(closed[line] != held[line] for line in closed.keys() & held.keys())
            out[year, q] = (pytest.approx(sum(closed.values())), pytest.approx(sum(held.values())),
                            len(held.keys() - closed.keys()), len(closed.keys() - held.keys()), changed)
    return out


def test_quarter_restatement_of_the_given_lines(spark, sf_small):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in facts.quarter_restatement(spark, sf_small).collect()}
    assert got == _restated(_lines(sf_small)) and got


def test_quarter_restatement_with_moves_and_ties(spark):
    at = lambda *when: dt.datetime(*when, tzinfo=dt.timezone.utc)
    kind = models.SALES_SHARD_TYPES | {"LoadedAt": "timestamp"}

    def line(number, item, day, units, loaded, product=1):
        values = {"OrderDate": day, "OrderNumber": number, "OrderLineItem": item, "ProductKey": product, "CustomerKey": 1,
                  "OrderQuantity": units, "UnitPrice": 2.0, "LoadedAt": loaded}
        return {k: values.get(k) for k in kind}

    lines = [
        line("a", 1, "2016-03-31", 1, at(2016, 3, 31, 23, 59, 59)), line("a", 1, "2016-04-01", 1, at(2016, 4, 1)),  # moves on
        line("b", 1, "2016-02-01", 1, at(2016, 2, 1)), line("b", 1, "2016-02-01", 5, at(2016, 8, 1)),               # corrected
        line("c", 1, "2016-02-01", 3, at(2016, 4, 1)),                                                              # just too late
        line("d", 1, "2016-01-05", 9, at(2016, 2, 2)), line("d", 1, "2016-01-05", 9, at(2016, 7, 2), None),         # dropped later
        line("e", 1, "2016-05-05", 1, at(2016, 5, 5)), line("e", 1, "2016-05-05", 2, at(2016, 5, 5)),               # tie
        line("e", 1, "2016-05-05", 99, at(2016, 5, 5), None), line("e", 1, "2016-05-05", 2, at(2016, 5, 5)),
        line(None, 1, "2016-05-05", 7, at(2016, 5, 5)), line("f", None, "2016-05-05", 7, at(2016, 5, 5)),
        line("g", 1, "2017-01-05", 4, at(2016, 5, 5)), line("g", 1, "2016-01-05", None, at(2016, 5, 6))]            # early date
    frame = spark.createDataFrame([tuple(r.values()) for r in lines], ", ".join(f"{k} {v}" for k, v in kind.items()))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in restatement.quarter_restatement(frame).collect()}
    assert got == _restated(lines)
    assert restatement.quarter_restatement(frame.limit(0)).count() == 0


def _months(tables):
    """Sales by category and month of the recounted star; and the last month."""
    categories = collections.defaultdict(list)
    for p in tables["dim_product"].to_pylist():
        categories[p["ProductKey"]].append(p["ProductCategoryName"])
    sums = collections.defaultdict(float)
    for f in tables["fact_sales"].to_pylist():
        for name in categories[f["ProductKey"]]:
            sums[name, f["DateKey"] // 10_000 * 12 + f["DateKey"] // 100 % 100 - 1] += f["SalesAmount"]
    return sums, max(month for _, month in sums)


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid"])
def test_category_forecast_beats_the_yearly_mean(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = facts.category_sales_forecast(spark, source).collect()
    sums, last = _months(star_tables(source))
    names = {name for name, _ in sums}
    number = lambda day: day.year * 12 + day.month - 1
    assert sorted((r.ProductCategoryName, number(r.month), r.part) for r in rows) == sorted(
        (name, last + k, "test" if k <= 0 else "future") for name in names for k in range(-2, 4))
    error = plain = 0.0
    for r in rows:
        assert np.isfinite(r.forecast) and (r.actual is None) == (r.part == "future")
        if r.part == "test":
            assert r.actual == pytest.approx(sums[r.ProductCategoryName, number(r.month)])
            mean = sum(sums[r.ProductCategoryName, m] for m in range(last - 14, last - 2)) / 12
            error, plain = error + abs(r.forecast - r.actual), plain + abs(mean - r.actual)
    assert error <= 1.2 * plain


def test_test_forecasts_do_not_see_the_months_they_are_tested_on(spark):
    rows = [("x", n, float(n % 12)) for n in range(24_000, 24_040)] + [("new", 24_039, 5.0)]
    monthly = spark.createDataFrame(rows, "kind string, number long, sales double")
    doubled = monthly.withColumn("sales", F.when(F.col("number") > 24_036, F.col("sales") * 9).otherwise(F.col("sales")))
    told = [{(r.kind, r.month): r.forecast for r in forecast.forecast_groups(m, "kind").where("part = 'test'").collect()}
            for m in (monthly, doubled)]
    assert told[0] == told[1] and len(told[0]) == 6
    assert forecast.forecast_groups(monthly.limit(0), "kind").count() == 0

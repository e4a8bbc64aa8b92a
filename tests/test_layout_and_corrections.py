"""The multi-key layout's promises, and gold sales that follow corrected lines."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.jobs import history, warehouse
from starloom.operators.corrections import CorrectedSales
from starloom.operators.incremental import cutoffs
from starloom.operators.layout import with_blocks
from starloom.plans.star import build_star
from tests.star import star_tables

KEYS = ("DateKey", "ProductKey", "CustomerKey")


def _check_blocks(rows):
    """Block sizes, and the share of rows that a look-up of an average row's own value reads."""
    sizes = collections.Counter(r.block for r in rows)
    assert max(sizes.values()) <= len(rows) / 32 and set(sizes) <= set(range(64))
    for key in KEYS:
        held = collections.defaultdict(list)
        for r in rows:
            held[r.block].append(r[key])
        ranges = [(min(v), max(v), len(v)) for v in held.values()]
        times = collections.Counter(r[key] for r in rows)
        read = sum(n * sum(size for low, high, size in ranges if low <= value <= high) for value, n in times.items())
        assert read / len(rows) ** 2 <= 0.5


def test_fact_blocks_are_even_and_narrow(spark, sf_mid):
    rows = warehouse.fact_multi_key_layout(spark, sf_mid).collect()
    facts = star_tables(sf_mid)["fact_sales"].to_pylist()
    line = ("DateKey", "ProductKey", "CustomerKey", "OrderNumber", "OrderLineItem")
    assert collections.Counter(tuple(r[c] for c in line) for r in rows) == collections.Counter(tuple(r[c] for c in line) for r in facts)
    _check_blocks(rows)


def test_blocks_of_frequent_and_correlated_values(spark):
    n = 4000
    rows = spark.range(n, numPartitions=3).select(
        F.when(F.col("id") % 5 == 0, 20160101).otherwise(20150000 + F.col("id") * 3).cast("int").alias("DateKey"),
        F.when(F.col("id") % 5 == 1, 7).otherwise(F.col("id") % 40).alias("ProductKey"),
        F.when(F.col("id") % 5 == 2, 9).otherwise(F.col("id")).alias("CustomerKey"))
    _check_blocks(with_blocks(rows).collect())
    assert with_blocks(rows.limit(0)).count() == 0
    assert with_blocks(rows.withColumn("ProductKey", F.lit(None).cast("long"))).count() == n


def _rebuilt(lines, tables):
    """Groups of all lines' current versions, computed from nothing."""
    chosen = {}
    for r in lines:
        line = (r["OrderNumber"], r["OrderLineItem"])
        if None in line:
            continue
        kept = None not in (r["OrderDate"], r["ProductKey"], r["CustomerKey"])
        units, price, cost = r["OrderQuantity"] or 0, r["UnitPrice"] or 0.0, r["ProductStandardCost"] or 0.0
        rank = (r["LoadedAt"], kept) + ((units * price, units * price - units * cost, r["OrderDate"], r["ProductKey"]) if kept else ())
        chosen[line] = max(chosen.get(line, rank), rank)
    days = {r["Date"].isoformat(): (r["Year"], r["Quarter"]) for r in tables["dim_date"].to_pylist()}
    products = collections.defaultdict(list)
    for p in tables["dim_product"].to_pylist():
        products[p["ProductKey"]].append(p["ProductCategoryName"])
    out = collections.defaultdict(lambda: [0, 0.0, 0.0])
    for _, kept, *values in chosen.values():
        if kept and values[2] in days:
            for name in products[values[3]]:
                group = out[(*days[values[2]], name)]
                group[0], group[1], group[2] = group[0] + 1, group[1] + values[0], group[2] + values[1]
    return {k: (n, pytest.approx(s, abs=1e-4), pytest.approx(p, abs=1e-4)) for k, (n, s, p) in out.items()}


def _groups(df):
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


def test_gold_equals_a_rebuild_after_every_run(spark, sf_small, tmp_path):
    tables = star_tables(sf_small)
    lines = pq.read_table(os.path.join(sf_small, "order_lines.parquet")).to_pylist()
    frame = spark.read.parquet(f"{sf_small}/order_lines.parquet")
    dims = build_star(spark, sf_small, with_dims=("date", "product")).dims
    for cutoff in cutoffs(frame, "LoadedAt", 4):
        gold = CorrectedSales(spark, str(tmp_path / "gold"), prefix="corrected_")  # as a new session would
        gold.run(frame, cutoff, dims)
        until = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=cutoff)
        assert _groups(gold.table()) == _rebuilt([r for r in lines if r["LoadedAt"] <= until], tables)
    assert _groups(history.gold_incremental_refresh(spark, sf_small)) == _rebuilt(lines, tables)


def test_corrected_lines_leave_their_old_group(spark, tmp_path):
    kinds = ("OrderDate string, OrderNumber string, OrderLineItem long, ProductKey long, CustomerKey long, TerritoryKey long, "
             "OrderQuantity long, UnitPrice double, ProductStandardCost double, DiscountAmount double, TaxAmount double, Freight double")
    def lines(*rows):
        given = [(day, "a", item, product, 1, None, units, 0.1, 0.0, None, None, None, at) for day, item, product, units, at in rows]
        return spark.createDataFrame(given, kinds + ", at long").withColumn("LoadedAt", F.timestamp_micros("at")).drop("at")
    dims = {"date": spark.createDataFrame([(20160101, 2016, 1), (20160401, 2016, 2)], "DateKey int, Year int, Quarter int"),
            "product": spark.createDataFrame([(1, "x"), (2, "y")], "ProductKey long, ProductCategoryName string")}
    every = lines(("2016-01-01", 1, 1, 3, 10), ("2016-01-01", 2, 1, 1, 10), ("2016-04-01", 1, 2, 3, 20),
                  ("2016-01-01", 2, None, 1, 30), ("2016-04-01", 1, 2, 3, 40), ("2016-04-01", 1, 2, 3, 40))
    gold = CorrectedSales(spark, str(tmp_path / "gold"), prefix="moved_")
    seen = []
    for cutoff in (10, 20, 30, 40):
        gold.run(every, cutoff, dims)
        seen.append({k: v[0] for k, v in _groups(gold.table()).items()})
    moved = (2016, 2, "y")
    assert seen == [{(2016, 1, "x"): 2}, {(2016, 1, "x"): 1, moved: 1}, {moved: 1}, {moved: 1}]
    assert gold.table().first().total_sales == 0.3

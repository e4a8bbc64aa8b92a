"""Shared identities, segments and repurchases, recounted in plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq

from starloom.jobs import facts
from starloom.plans import customers


def _sales(source_dir):
    """(customer, day, order, sales) of every line that the fact keeps."""
    for r in pq.read_table(os.path.join(source_dir, "order_lines.parquet")).to_pylist():
        if None not in (r["OrderDate"], r["ProductKey"], r["CustomerKey"]):
            yield (r["CustomerKey"], dt.date.fromisoformat(r["OrderDate"]), r["OrderNumber"],
                   (r["OrderQuantity"] or 0) * (r["UnitPrice"] or 0.0))


def _groups(rows):
    """Merge keys by address until nothing changes."""
    keys = {key: {key} for key, _ in rows}
    by_address = collections.defaultdict(set)
    for key, address in rows:
        if address and "@" in address:
            by_address[address.strip().lower()].add(key)
    for shared in by_address.values():
        person = set().union(*(keys[k] for k in shared))
        for k in person:
            keys[k] = person
    return {(key, min(person), len(person)) for key, person in keys.items()}


def test_identity_groups(spark, sf_small):
    rows = [(r["CustomerKey"], r["EmailAddress"]) for table in ("customer_master", "customer_updates")
            for r in pq.read_table(os.path.join(sf_small, f"{table}.parquet")).to_pylist()]
    assert sorted(map(tuple, facts.customer_identity_groups(spark, sf_small).collect())) == sorted(_groups(rows))


def test_people_are_found_through_chains_of_addresses(spark):
    # Made-up addresses: a long chain, a shared one with many keys, texts that are no address.
    rows = [(k + d, f"chain{k}@example.com") for k in range(100, 130) for d in (0, 1)]
    rows += [(k, " Shop@Example.com\t" if k % 2 else "shop@example.com") for k in range(1, 40)] * 2
    rows += [(50, None), (51, ""), (52, "none"), (53, "none"), (54, "ä@example.com"), (55, "a@example.com")]
    df = spark.createDataFrame(rows, "CustomerKey long, EmailAddress string")
    got = [tuple(r) for r in customers.identity_groups(df).collect()]
    assert sorted(got) == sorted(_groups(rows)) and (130, 100, 31) in got
    assert customers.identity_groups(df.limit(0)).count() == 0


def test_segments_are_compact_and_ordered(spark, sf_mid):
    sales = collections.defaultdict(list)
    for customer, *line in _sales(sf_mid):
        sales[customer].append(line)
    latest = max(line[0] for lines in sales.values() for line in lines)
    rows = facts.customer_segments(spark, sf_mid).collect()
    assert sorted(r["CustomerKey"] for r in rows) == sorted(sales)
    for r in rows:
        own = sales[r["CustomerKey"]]
        assert r["days_since"] == (latest - max(line[0] for line in own)).days
        assert r["orders"] == len({line[1] for line in own} - {None})
        assert abs(r["sales"] - sum(line[2] for line in own)) < 1e-6 * max(1, abs(r["sales"]))
    x = np.log1p([[r["days_since"], r["orders"], max(r["sales"], 0)] for r in rows])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    segment = np.array([r["segment"] for r in rows])
    assert set(segment) == {1, 2, 3, 4, 5}
    centres = np.array([x[segment == k].mean(axis=0) for k in range(1, 6)])
    away = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (away.argmin(axis=1) + 1 == segment).mean() >= 0.99
    assert away[np.arange(len(x)), segment - 1].sum() <= 0.3 * (x ** 2).sum()
    means = [np.mean([r["sales"] for r in rows if r["segment"] == k]) for k in range(1, 6)]
    assert means == sorted(means, reverse=True)


def test_repurchases_are_foreseen(spark, sf_mid):
    days = collections.defaultdict(set)
    for customer, day, *_ in _sales(sf_mid):
        days[customer].add(day)
    latest = max(max(own) for own in days.values())
    start = latest - dt.timedelta(89)
    rows = facts.customer_repurchase_forecast(spark, sf_mid).collect()
    test = {r["CustomerKey"]: r for r in rows if r["part"] == "test"}
    future = {r["CustomerKey"]: r for r in rows if r["part"] == "future"}
    assert len(test) + len(future) == len(rows)
    assert set(future) == set(days) and all(r["bought"] is None and 0 <= r["probability"] <= 1 for r in future.values())
    assert {k: r["bought"] for k, r in test.items()} == {
        k: max(own) >= start for k, own in days.items() if min(own) < start}
    bought = np.array([r["bought"] for r in test.values()], float)
    chance = np.array([r["probability"] for r in test.values()])
    assert ((chance - bought) ** 2).sum() <= 0.8 * ((bought.mean() - bought) ** 2).sum()


def test_facts_without_rows_or_buyers(spark):
    one = spark.createDataFrame([(1, "2020-01-01", "o", -5.0), (2, "2020-01-01", None, 0.0)],
                                "CustomerKey long, OrderDate string, OrderNumber string, SalesAmount double")
    assert customers.repurchase_forecast(one.limit(0)).count() == customers.segments(one.limit(0)).count() == 0
    assert [r["part"] for r in customers.repurchase_forecast(one).collect()] == ["future", "future"]
    assert customers.segments(one).count() == 2

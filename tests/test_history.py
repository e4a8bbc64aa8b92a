"""History, incremental and streaming jobs: SQL where the result is exact,
brute-force recomputation in Python where ties allow either row."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from starloom.jobs import history
from starloom.operators.history import CUSTOMER_ATTRIBUTES, SCD2_TRACKED
from tests.oracle import assert_same, duck

EXACT = [
    (history.incremental_fact_load, history.INCREMENTAL_FACT_LOAD_SQL),
    (history.fact_partition_refresh, history.FACT_PARTITION_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_job_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), duck(sf_small), sql)


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_scd2_history_by_brute_force(spark, sf_small):
    feed = duck(sf_small).execute(
        f"SELECT CustomerKey, UpdatedAt, {', '.join(SCD2_TRACKED)} FROM customer_updates").fetchall()
    per_key = defaultdict(lambda: defaultdict(set))
    for key, ts, *vals in feed:
        per_key[key][_utc(ts)].add(tuple(vals))
    got = defaultdict(list)
    for r in history.customer_scd2_history(spark, sf_small).collect():
        got[r.CustomerKey].append(r)
    assert set(got) == set(per_key)
    for key, snaps in per_key.items():
        versions = sorted(got[key], key=lambda r: r.version)
        assert [v.version for v in versions] == list(range(1, len(versions) + 1))
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from and not a.is_current
            assert tuple(a[c] for c in SCD2_TRACKED) != tuple(b[c] for c in SCD2_TRACKED)
        assert versions[-1].valid_to is None and versions[-1].is_current
        if all(len(v) == 1 for v in snaps.values()):
            want, prev = [], None
            for ts in sorted(snaps):
                (vals,) = snaps[ts]
                if vals != prev:
                    want.append((ts, vals))
                prev = vals
            assert [(v.valid_from, tuple(v[c] for c in SCD2_TRACKED)) for v in versions] == want
        for v in versions:
            assert tuple(v[c] for c in SCD2_TRACKED) in snaps[v.valid_from]


def test_customer_upsert_by_brute_force(spark, sf_small):
    con = duck(sf_small)
    cols = ", ".join(CUSTOMER_ATTRIBUTES)
    master = defaultdict(set)
    for key, *vals in con.execute(f"SELECT CustomerKey, {cols} FROM customer_master").fetchall():
        master[key].add(tuple(vals))
    feed = defaultdict(lambda: defaultdict(set))
    for key, ts, *vals in con.execute(f"SELECT CustomerKey, UpdatedAt, {cols} FROM customer_updates").fetchall():
        feed[key][_utc(ts)].add(tuple(vals))
    got = {r.CustomerKey: r for r in history.customer_upsert(spark, sf_small).collect()}
    assert set(got) == set(master) | set(feed)
    for key, r in got.items():
        vals = tuple(r[c] for c in CUSTOMER_ATTRIBUTES)
        if key in feed:
            latest = max(feed[key])
            assert (r.source, r.last_updated) == ("update", latest) and vals in feed[key][latest]
        else:
            assert (r.source, r.last_updated) == ("master", None) and vals in master[key]


def test_fact_corrections_by_brute_force(spark, sf_small):
    con = duck(sf_small)
    raw = con.execute("SELECT OrderNumber, OrderLineItem, LoadedAt, OrderDate, ProductKey, CustomerKey, "
                      "COALESCE(OrderQuantity, 0) * COALESCE(UnitPrice, 0.0) FROM order_lines "
                      "WHERE OrderNumber IS NOT NULL AND OrderLineItem IS NOT NULL").fetchall()
    newest = defaultdict(list)
    for on, li, ts, od, pk, ck, sales in raw:
        newest[(on, li)].append((_utc(ts), od, pk, ck, sales))
    got = {(r.OrderNumber, r.OrderLineItem): r for r in history.fact_upsert_corrections(spark, sf_small).collect()}
    for key, versions in newest.items():
        top = max(v[0] for v in versions)
        candidates = [v for v in versions if v[0] == top]
        usable = [v for v in candidates if None not in v[1:4]]
        if not usable:
            assert key not in got
            continue
        if len(usable) == len(candidates):
            assert key in got
        if key in got:
            r = got[key]
            assert r.LoadedAt == top
            assert any(abs(r.SalesAmount - v[4]) < 1e-9 and r.ProductKey == v[2] for v in usable)
    assert set(got) <= set(newest)


def test_scd2_across_buckets(spark):
    from starloom.operators.history import scd2_versions

    def t(day, hour=0):
        return dt.datetime(2020, 1, day, hour)

    # (key, instant, city, email); made-up change feed rows for the test.
    rows = [(1, t(1), "A", None), (1, t(1), "A", None), (1, t(1, 5), "A", None), (1, t(2), "B", None),
            (1, t(3), "B", None), (1, t(4), "A", None), (1, t(4, 1), "A", "x"), (1, t(6), "A", "x"),
            (2, t(2), "C", None), (2, t(2), "D", None), (2, t(5), "D", None), (3, t(9), None, None)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, City string, EmailAddress string")
    for bucket in ("day", "hour", "year"):
        got = [(r.k, r.version, r.City, r.EmailAddress, r.valid_from, r.valid_to, r.is_current)
               for r in scd2_versions(df, "k", "ts", ("City", "EmailAddress"), bucket).orderBy("k", "version")
               .collect()]
        assert got[:4] == [(1, 1, "A", None, t(1), t(2), False), (1, 2, "B", None, t(2), t(4), False),
                           (1, 3, "A", None, t(4), t(4, 1), False), (1, 4, "A", "x", t(4, 1), None, True)]
        assert got[4][:2] == (2, 1) and got[4][2] in ("C", "D") and got[4][4] == t(2)
        if got[4][2] == "C":
            assert got[5] == (2, 2, "D", None, t(5), None, True)
        else:
            assert len(got) == 6 and got[4][5] is None
        assert got[-1] == (3, 1, None, None, t(9), None, True)


def test_scd2_merge_in_any_order(spark):
    """Changes that arrive late split the version they fall into."""
    from starloom.operators.history import merge_scd2, scd2_versions, stored_versions

    # (key, instant, city); made-up change feed rows for the test.
    rows = [(1, dt.datetime(2020, 1, day), city) for day, city in enumerate("AAABBAAC", 1)] + [
        (2, dt.datetime(2020, 1, 1), None), (2, dt.datetime(2020, 1, 5), None), (2, dt.datetime(2020, 1, 3), "D")]
    feed = spark.createDataFrame(rows, "k bigint, ts timestamp, City string")
    want = {tuple(r) for r in scd2_versions(feed, "k", "ts", ("City",)).collect()}
    assert len(want) == 7
    for batches in ([rows[0::3], rows[1::3], rows[2::3]], [rows[4:], rows[:4], rows[2:6]]):
        stored = None
        for batch in batches:
            fresh = spark.createDataFrame(batch, feed.schema)
            stored = merge_scd2(stored, fresh, "k", "ts", ("City",)).checkpoint()
        assert {tuple(r) for r in stored_versions(stored).select("k", "version", "City", "valid_from", "valid_to",
                                                                 "is_current").collect()} == want


def test_city_at_order_time_by_brute_force(spark, sf_small):
    from starloom.operators.history import scd2_versions
    from starloom.sources.tables import SourceFolder

    versions = defaultdict(list)
    for r in scd2_versions(SourceFolder(spark, sf_small).table("customer_updates")).collect():
        versions[r.CustomerKey].append((r.valid_from, r.valid_to, r.City))
    facts = duck(sf_small).execute(
        "SELECT CustomerKey, CAST(OrderDate AS DATE), COALESCE(OrderQuantity, 0) * COALESCE(UnitPrice, 0.0) "
        "FROM order_lines WHERE OrderDate IS NOT NULL AND ProductKey IS NOT NULL AND CustomerKey IS NOT NULL"
    ).fetchall()
    want = defaultdict(lambda: [0.0, 0, set()])
    for key, day, sales in facts:
        instant = dt.datetime(day.year, day.month, day.day)
        hits = [c for lo, hi, c in versions.get(key, []) if lo <= instant and (hi is None or hi > instant)]
        assert len(hits) <= 1
        if hits:
            w = want[(day.year, hits[0])]
            w[0] += sales
            w[1] += 1
            w[2].add(key)
    got = {(r.Year, r.City): (r.sales, r.lines, r.customers)
           for r in history.sales_by_city_at_order_time(spark, sf_small).collect()}
    assert set(got) == set(want)
    for k, (sales, lines, keys) in want.items():
        assert abs(got[k][0] - sales) < 1e-6 * max(1, abs(sales)) and got[k][1:] == (lines, len(keys))


def test_repeated_run_leaves_no_rows_of_the_stopped_one(spark, tmp_path):
    from starloom.operators.incremental import IncrementalFactLoad
    from starloom.plans.models import SALES_SHARD_TYPES

    def lines(*items: int):
        # Made-up order lines, one for each item, that all arrive in the first second.
        value = {"OrderDate": "'2015-01-02'", "OrderLineItem": "id"}
        return spark.createDataFrame([(i,) for i in items], "id long").selectExpr(
            *[f"cast({value.get(name, 1)} as {kind}) as {name}" for name, kind in SALES_SHARD_TYPES.items()],
            "timestamp_seconds(1) as LoadedAt")

    load = IncrementalFactLoad(spark, str(tmp_path / "load"))
    assert load.run(lines(1, 2), 2_000_000, commit=False) == 2
    assert load.table().count() == 0
    # The lines were withdrawn before the run is repeated.
    assert load.run(lines(), 2_000_000) == 0
    assert load.table().count() == 0

"""Quality and audit jobs match reference SQL or a brute-force recount."""

from __future__ import annotations

import pytest

from starloom.jobs import quality, warehouse
from tests.oracle import assert_same, duck

CASES = [
    (quality.quality_tests, quality.QUALITY_TESTS_SQL),
    (quality.sales_key_duplicates, quality.SALES_KEY_DUPLICATES_SQL),
    (quality.orphan_keys, quality.ORPHAN_KEYS_SQL),
    (quality.repeated_order_lines, quality.REPEATED_ORDER_LINES_SQL),
    (quality.fact_reconciliation, quality.FACT_RECONCILIATION_SQL),
    (quality.calendar_coverage, quality.CALENDAR_COVERAGE_SQL),
    (quality.invalid_codes, quality.INVALID_CODES_SQL),
    (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    (quality.customer_income_bands, quality.CUSTOMER_INCOME_BANDS_SQL),
    (quality.null_report, quality.NULL_REPORT_SQL),
    (quality.source_check, quality.SOURCE_CHECK_SQL),
    (quality.price_deviation, quality.PRICE_DEVIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


def test_starter_models_three_pass_one_fails(spark, sf_small):
    rows = {(r.model, r.test): (r.status, r.failures) for r in quality.quality_tests(spark, sf_small).collect()}
    assert rows[("literal_model", "not_null")] == ("fail", 1)
    assert rows[("literal_model", "unique")] == ("pass", 0)
    assert rows[("derived_model", "unique")] == ("pass", 0)
    assert rows[("derived_model", "not_null")] == ("pass", 0)


def test_null_report_matches_recount(spark, sf_small):
    con = duck(sf_small)
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.empty_strings)
           for r in quality.null_report(spark, sf_small).collect()}
    for table in quality.RAW_TABLES:
        cols = con.execute(f"DESCRIBE {table}").fetchall()
        for name, typ, *_ in cols:
            empty = f"COUNT(*) FILTER (WHERE \"{name}\" = '')" if typ == "VARCHAR" else "0"
            want = con.execute(f"SELECT COUNT(*), COUNT(*) FILTER (WHERE \"{name}\" IS NULL), {empty} "
                               f"FROM {table}").fetchone()
            assert got[(table, name)] == tuple(want), (table, name)


def test_column_profile_matches_recount(spark, sf_small):
    con = duck(sf_small)
    got = {(r.table_name, r.column_name): r for r in quality.column_profile(spark, sf_small).collect()}
    for table in quality.PROFILED_TABLES:
        for name, typ, *_ in con.execute(f"DESCRIBE {table}").fetchall():
            r = got[(table, name)]
            distinct = con.execute(f'SELECT COUNT(DISTINCT "{name}") FROM {table}').fetchone()[0]
            assert r.distinct_values == distinct
            if typ == "VARCHAR":
                lo, hi, ml, xl = con.execute(f'SELECT MIN("{name}"), MAX("{name}"), MIN(length("{name}")), '
                                             f'MAX(length("{name}")) FROM {table}').fetchone()
                assert (r.min_value, r.max_value, r.min_length, r.max_length) == (lo, hi, ml, xl)
            elif typ in ("BIGINT", "DOUBLE"):
                lo, hi = con.execute(f'SELECT MIN("{name}"), MAX("{name}") FROM {table}').fetchone()
                assert float(r.min_value) == lo and float(r.max_value) == hi


def test_customer_key_conflicts_by_brute_force(spark, sf_small):
    con = duck(sf_small)
    df = con.execute("SELECT * FROM customer_master").df()
    cols = list(df.columns)
    want = {}
    for key, g in df.groupby("CustomerKey"):
        if len(g) < 2:
            continue
        versions = len({tuple(None if (isinstance(v, float) and v != v) or v is None else v for v in row)
                        for row in g.itertuples(index=False)})
        changed = []
        for c in cols[1:]:
            vals = [None if v is None or (isinstance(v, float) and v != v) else v for v in g[c]]
            if len(set(vals)) > 1:
                changed.append(c)
        want[key] = (len(g), versions, changed)
    got = {r.CustomerKey: (r.copies, r.versions, list(r.changed_columns))
           for r in quality.customer_key_conflicts(spark, sf_small).collect()}
    assert got == want


def test_source_check_all_present(spark, sf_small):
    rows = quality.source_check(spark, sf_small).collect()
    assert rows and all(r.present for r in rows)


def test_refresh_star_reports_rows(spark, sf_small):
    rows = {r.table_name: r.rows for r in warehouse.refresh_star(spark, sf_small).collect()}
    con = duck(sf_small)
    assert rows["dim_territory"] == con.execute("SELECT COUNT(*) FROM territories").fetchone()[0]
    assert rows["fact_sales"] == con.execute(
        "SELECT COUNT(*) FROM order_lines WHERE OrderDate IS NOT NULL AND ProductKey IS NOT NULL "
        "AND CustomerKey IS NOT NULL").fetchone()[0]
    assert set(rows) == {"dim_customer", "dim_product", "dim_territory", "dim_date", "fact_sales"}


def test_partial_refresh_leaves_other_tables(spark, sf_small):
    import datetime as dt
    import tempfile

    from starloom.operators import warehouse as wh

    store = wh.Warehouse(spark, tempfile.mkdtemp(prefix="starloom-refresh-"), prefix="refresh_test_")
    raw = warehouse.raw_tables(spark, sf_small)
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    wh.refresh_star(store, raw, load_ts=first)
    before = {t: sorted(map(tuple, store.read("silver", t).drop("LoadDate").collect()), key=repr)
              for t in ("dim_territory", "dim_date")}
    report = {r.table_name: r.rows for r in wh.refresh_star(store, raw, ["DIM_TERRITORY"], load_ts=second).collect()}
    assert list(report) == ["dim_territory"]
    stamps = {t: {r.LoadDate for r in store.read("silver", t).select("LoadDate").distinct().collect()}
              for t in ("dim_territory", "dim_date")}
    assert stamps == {"dim_territory": {second}, "dim_date": {first}}
    for t, rows in before.items():
        assert sorted(map(tuple, store.read("silver", t).drop("LoadDate").collect()), key=repr) == rows
    assert sorted(store.tables("silver")) == sorted(wh.SILVER_TABLES)


def test_column_profile_sorts_no_rows(spark):
    from starloom.operators import quality
    table = spark.createDataFrame([(1, "b"), (2, "aaa"), (2, None)], "n long, t string")
    profile = quality.column_profile({"made_up": table})
    assert " Sort [" not in profile._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in profile.collect()) == [
        ("made_up", "n", 2, "1", "2", None, None), ("made_up", "t", 2, "aaa", "b", 1, 3)]

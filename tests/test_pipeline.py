"""Drop-folder pipelines: transcoding, incremental loads and CSV -> star -> roll-up."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.jobs import drop
from starloom.sources.text_files import write_text_files


def _files(sf):
    return duckdb.connect().execute(
        f"SELECT path, content FROM read_parquet('{sf}/landing_files.parquet')").fetchall()


def _decode(content: bytes) -> tuple[str, str]:
    body = content[3:] if content.startswith(b"\xef\xbb\xbf") else content
    try:
        return body.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        return content.decode("iso-8859-1"), "iso-8859-1"


def test_transcode_round_trip(spark, sf_small):
    got = {r.path: (r.source_encoding, r.text) for r in drop.transcode_utf8(spark, sf_small).collect()}
    for path, content in _files(sf_small):
        text, enc = _decode(content)
        assert got[path] == (enc, text)
        if enc == "utf-8":
            assert text.encode("utf-8") == (content[3:] if content.startswith(b"\xef\xbb\xbf") else content)


def test_incremental_ingest_loads_each_file_once(spark, sf_small):
    inc = {(r.folder, r.file_name): r for r in drop.incremental_csv_ingest(spark, sf_small).collect()}
    full = {(r.folder, r.file_name): r for r in drop.ingest_csv_folder(spark, sf_small).collect()}
    assert set(inc) == set(full)
    for k, r in full.items():
        assert (inc[k].table_name, inc[k].status, inc[k].rows, inc[k].runs) == (r.table_name, r.status, r.rows, 1)


def test_raw_inventory_matches_report(spark, sf_small):
    report = {(r.folder, r.table_name.lower()): r.rows for r in drop.ingest_csv_folder(spark, sf_small).collect()
              if r.status == "loaded"}
    inventory = {(r.folder, r.table_name): r.rows for r in drop.raw_inventory(spark, sf_small).collect()}
    assert inventory == report


def test_schema_drift_flags(spark, sf_small):
    rows = drop.schema_drift_report(spark, sf_small).collect()
    assert rows
    for r in rows:
        assert r.drift == (r.missing_in > 0 or len(r.types) > 1)
        assert r.types == sorted(r.types)


def _records(content):
    text, _ = _decode(content)
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    if not recs:
        return []
    header = [h.strip() for h in recs[0]]
    return [dict(zip(header, r + [None] * (len(header) - len(r)))) for r in recs[1:] if len(r) <= len(header)]


def test_end_to_end_rollup_by_brute_force(spark, sf_small):
    by_folder = defaultdict(dict)
    for path, content in _files(sf_small):
        m = re.fullmatch(r"([^/]+/[^/]+)/Acme_(.+)\.csv", path)
        if m:
            by_folder[m.group(1)][m.group(2)] = _records(content)
    want = defaultdict(float)
    nulls = {"", "NA", "N/A", "NULL", "null", "#N/A", "None", "nan", "NaN", "n/a"}
    for folder, tables in by_folder.items():
        days = set()
        for r in tables.get("Calendar", []):
            try:
                days.add(dt.datetime.strptime(r["Date"], "%m/%d/%Y").date())
            except (TypeError, ValueError):
                pass
        for name, rows in tables.items():
            if not re.fullmatch(r"Sales[ _-]\d{4}", name):
                continue
            for r in rows:
                if any(r.get(k) in nulls or r.get(k) is None for k in ("OrderDate", "ProductKey", "CustomerKey")):
                    continue
                d = dt.date.fromisoformat(r["OrderDate"])
                if d not in days:
                    continue
                q = 0 if r["OrderQuantity"] in nulls or r["OrderQuantity"] is None else int(r["OrderQuantity"])
                p = 0.0 if r["UnitPrice"] in nulls or r["UnitPrice"] is None else float(r["UnitPrice"])
                want[(folder, d.year, (d.month - 1) // 3 + 1)] += q * p
    got = {(r.folder, r.Year, r.Quarter): r.total_sales for r in drop.warehouse_end_to_end(spark, sf_small).collect()}
    assert set(got) == {k for k in want}
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-6 * max(1.0, abs(v))


def test_failed_write_leaves_no_text_file(spark, tmp_path):
    texts = spark.createDataFrame([(f"f/{i}.txt", "é" * i if i else None) for i in range(9)], "path string, text string")
    bad = texts.repartition(4).withColumn("text", F.when(F.col("path") == "f/5.txt", F.raise_error(F.lit("made to fail"))).otherwise(
        F.col("text")))
    with pytest.raises(PySparkException):
        write_text_files(bad, str(tmp_path / "out"))
    assert not [p for p in (tmp_path / "out").glob("*") if not p.name.startswith("_drafts-")]
    write_text_files(texts.repartition(4), f"file://{tmp_path}/out")
    written = {str(p.relative_to(tmp_path / "out")): p.read_bytes().decode() for p in (tmp_path / "out").glob("f/*")}
    assert written == {f"f/{i}.txt": "é" * i for i in range(9)}

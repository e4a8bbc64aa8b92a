"""CSV drop-folder jobs: brute-force comparison with Python's csv module and
hand-made files covering encodings, bad rows and untidy headers."""

from __future__ import annotations

import random
import csv
import io
import os
import re
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from starloom.jobs import drop
from starloom.operators.warehouse import Warehouse
from starloom.sources import ingest, landing
from tests.oracle import assert_same, duck

NULL_TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
               "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def _sanitize(name: str) -> str:
    return re.sub(r"[()]", "", re.sub(r"[ \-/\\.]", "_", name.strip()))


def _expected_cells(files):
    """Parse each discovered file with the csv module, as a load would."""
    out = set()
    for path, content in files:
        m = re.fullmatch(r"([^/]+/[^/]+)/([^/]+)", path)
        if not m or not m.group(2).endswith(".csv") or not content:
            continue
        body = content[3:] if content.startswith(b"\xef\xbb\xbf") else content
        try:
            text = body.decode("utf-8")
        except UnicodeDecodeError:
            text = body.decode("iso-8859-1")
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
        if not records:
            continue
        header, data = records[0], records[1:]
        names: list[str] = []
        for raw in header:
            name, k = _sanitize(raw), 2
            while (name if k == 2 else f"{name}_{k - 1}").lower() in {n.lower() for n in names}:
                k += 1
            names.append(name if k == 2 else f"{name}_{k - 1}")
        row_no = 0
        for rec in data:
            if len(rec) > len(header):
                continue
            row_no += 1
            for i, name in enumerate(names):
                v = rec[i] if i < len(rec) else None
                out.add((m.group(1), m.group(2), row_no, name, None if v is None or v in NULL_TOKENS else v))
    return out


def test_parse_cells_match_csv_module(spark, sf_mid):
    rows = duckdb.connect().execute(
        f"SELECT path, content FROM read_parquet('{sf_mid}/landing_files.parquet')").fetchall()
    want = _expected_cells(rows)
    got = {tuple(r) for r in drop.csv_parse_cells(spark, sf_mid).collect()}
    assert got == want


@pytest.mark.parametrize("job,sql", [(drop.csv_discover, drop.CSV_DISCOVER_SQL),
                                     (drop.table_name_routing, drop.TABLE_NAME_ROUTING_SQL)])
def test_discovery_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.fixture(scope="module")
def drop_root():
    # Hand-made drop folder; all contents are invented for the test.
    root = os.path.join(tempfile.mkdtemp(prefix="starloom-drop-"), "landing")
    _write(root, "f1/Acme_Sales 2015.csv", b"OrderDate,Qty\r\n2015-01-02,1\r\n\r\n2015-01-03,NA\r\n")
    _write(root, "f1/Acme_Untidy.csv", " Unit Price (USD),a-b,c/d,e.f,a b\n1,2,3,4,5\n".encode())
    _write(root, "f1/Acme_Latin.csv", "name,n\nJos\xe9,1\n".encode("iso-8859-1"))
    _write(root, "f1/Acme_Bom.csv", b"\xef\xbb\xbfk,v\n1,x\n")
    _write(root, "f1/Acme_Ragged.csv", b"a,b,c\n1,x,2\n2,y\n3,z,4,5\n\n")
    _write(root, "f1/Acme_Quoted.csv", b'id,txt\n1,"q ""r"", s"\n2,"two\nlines"\n')
    _write(root, "f1/Acme_Types.csv", b"i,d,b,s,n\n1,1.5,True,2015-01-01,1\n-2,2e3,false,x,NA\n+3,inf,TRUE,y,3\n")
    _write(root, "f1/Acme_HeaderOnly.csv", b"a,b\n")
    _write(root, "f1/Acme_Zero.csv", b"")
    _write(root, "f1/Acme_Upper.CSV", b"a\n1\n")
    _write(root, "f1/sub/Acme_Nested.csv", b"a\n1\n")
    return root


@pytest.fixture(scope="module")
def loaded(spark, drop_root):
    files = landing.read_drop_root(spark, drop_root)
    out = tempfile.mkdtemp(prefix="starloom-wh-")
    parsed = ingest.parse_drop(files, stage_path=out + "/parsed")
    folders = sorted(r.folder for r in parsed.files.select("folder").distinct().collect())
    warehouses = ingest.folder_warehouses(spark, folders, out)
    report = {r.file_name: r for r in ingest.load_tables(spark, parsed, warehouses).collect()}
    return parsed, warehouses, report


def test_discovery_skips_subfolders_and_other_extensions(loaded):
    _, _, report = loaded
    assert "Acme_Upper.CSV" not in report and "Acme_Nested.csv" not in report


def test_routing_and_header_names(loaded):
    parsed, warehouses, report = loaded
    assert report["Acme_Sales 2015.csv"].table_name == "Sales_2015"
    names = [r.column_name for r in parsed.names.where("file_name = 'Acme_Untidy.csv'").orderBy("position").collect()]
    assert names == ["Unit_Price_USD", "a_b", "c_d", "e_f", "a_b_2"]


def test_encodings(loaded, spark):
    parsed, warehouses, report = loaded
    assert report["Acme_Latin.csv"].encoding == "iso-8859-1"
    wh = warehouses["landing/f1"]
    assert [r.name for r in wh.read("raw", "Latin").collect()] == ["José"]
    assert wh.read("raw", "Bom").columns == ["k", "v"]


def test_ragged_rows_and_blank_lines(loaded):
    parsed, warehouses, report = loaded
    rows = sorted(tuple(r) for r in warehouses["landing/f1"].read("raw", "Ragged").collect())
    assert rows == [(1, "x", 2), (2, "y", None)]
    counts = parsed.files.where("file_name = 'Acme_Ragged.csv'").select("records", "kept", "dropped", "padded",
                                                                          "blank").first()
    assert tuple(counts) == (3, 2, 1, 1, 1)
    q = ingest.quarantine(parsed.files).collect()
    assert [(r.file_name, r.line_no, r.record) for r in q] == [("Acme_Ragged.csv", 4, "3,z,4,5")]


def test_quotes_and_multiline(loaded):
    _, warehouses, _ = loaded
    rows = sorted(tuple(r) for r in warehouses["landing/f1"].read("raw", "Quoted").collect())
    assert rows == [(1, 'q "r", s'), (2, "two\nlines")]


def test_type_inference(loaded):
    _, warehouses, _ = loaded
    t = warehouses["landing/f1"].read("raw", "Types")
    assert [f.dataType.simpleString() for f in t.schema.fields] == ["bigint", "double", "boolean", "string", "bigint"]
    assert sorted(r.n for r in t.collect() if r.n is not None) == [1, 3]


def test_status_of_empty_files(loaded):
    _, warehouses, report = loaded
    assert (report["Acme_HeaderOnly.csv"].status, report["Acme_HeaderOnly.csv"].rows) == ("skipped", 0)
    assert report["Acme_Sales 2015.csv"].status == "loaded" and report["Acme_Sales 2015.csv"].rows == 2
    tables = warehouses["landing/f1"].tables("raw")
    assert "headeronly" not in tables and "sales_2015" in tables


def test_zero_byte_file_fails_but_others_load(spark):
    rows = [("landing/z/Acme_Zero.csv", 0, b""), ("landing/z/Acme_A.csv", 4, b"a\n1\n")]
    files = spark.createDataFrame([(p, None, n, bytearray(c)) for p, n, c in rows],
                                  "path string, modificationTime timestamp, length bigint, content binary")
    parsed = ingest.parse_drop(files)
    report = {r.file_name: (r.status, r.rows, r.encoding) for r in ingest.file_status(parsed.files).collect()}
    assert report == {"Acme_Zero.csv": ("failed", None, None), "Acme_A.csv": ("loaded", 1, "utf-8")}


def test_clashing_table_names_fail_the_folder(spark):
    rows = [("landing/c/Acme_a b.csv", b"x\n1\n"), ("landing/c/Acme_A-B.csv", b"x\n2\n")]
    files = spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in rows],
                                  "path string, modificationTime timestamp, length bigint, content binary")
    parsed = ingest.parse_drop(files)
    whs = {"landing/c": Warehouse(spark, tempfile.mkdtemp(prefix="starloom-clash-"), prefix="clash_")}
    with pytest.raises(ingest.TableNameClash):
        ingest.load_tables(spark, parsed, whs)


def test_encoding_audit_counts_lines(spark):
    rows = [("a", b"\xef\xbb\xbfx\ny"), ("b", b"ok\nJos\xe9\n"), ("c", b"")]
    files = spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in rows],
                                  "path string, modificationTime timestamp, length bigint, content binary")
    got = {r.path: tuple(r)[1:] for r in landing.encoding_audit(files).collect()}
    assert got == {"a": (True, 2, 0, True, True, "utf-8"), "b": (False, 2, 1, False, False, "iso-8859-1"),
                   "c": (False, 0, 0, True, True, "utf-8")}


def test_skipped_file_keeps_old_table(spark):
    root = tempfile.mkdtemp(prefix="starloom-keep-")
    wh = Warehouse(spark, root, prefix="keep_")
    wh.write(spark.createDataFrame([(1, 2)], "a bigint, b bigint"), "raw", "Returns")
    rows = [("landing/k/Acme_Returns.csv", b"a,b\n"), ("landing/k/Acme_Other.csv", b"x\n1\n")]
    files = spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in rows],
                                  "path string, modificationTime timestamp, length bigint, content binary")
    report = {r.file_name: r.status for r in ingest.load_tables(spark, ingest.parse_drop(files),
                                                                  {"landing/k": wh}).collect()}
    assert report == {"Acme_Returns.csv": "skipped", "Acme_Other.csv": "loaded"}
    assert [tuple(r) for r in wh.read("raw", "Returns").collect()] == [(1, 2)]
    assert sorted(wh.tables("raw")) == ["other", "returns"]


def _discovered(files):
    for path, content in files:
        m = re.fullmatch(r"([^/]+/[^/]+)/([^/]+)", path)
        if m and m.group(2).endswith(".csv"):
            yield m.group(1), m.group(2), content


def _landing(sf):
    return duckdb.connect().execute(f"SELECT path, content FROM read_parquet('{sf}/landing_files.parquet')").fetchall()


def test_bad_line_report_by_brute_force(spark, sf_mid):
    want = {}
    for folder, name, content in _discovered(_landing(sf_mid)):
        body = content[3:] if content.startswith(b"\xef\xbb\xbf") else content
        try:
            text = body.decode("utf-8")
        except UnicodeDecodeError:
            text = body.decode("iso-8859-1")
        records = list(csv.reader(io.StringIO(text, newline="")))
        blank = sum(1 for r in records if r == [])
        records = [r for r in records if r != []]
        if not records:
            continue
        width, data = len(records[0]), records[1:]
        kept = sum(1 for r in data if len(r) <= width)
        want[(folder, name)] = (len(data), kept, len(data) - kept, sum(1 for r in data if len(r) < width), blank)
    got = {(r.folder, r.file_name): (r.records, r.kept, r.dropped, r.padded, r.blank)
           for r in drop.bad_line_report(spark, sf_mid).collect()}
    assert got == want


def _kind(values):
    present = [v for v in values if v is not None]
    if not present:
        return "string"
    if all(re.fullmatch(r"[+-]?\d+", v) for v in present):
        return "bigint"
    if all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v)
           or re.fullmatch(r"[+-]?(inf|infinity|nan)", v, re.I) for v in present):
        return "double"
    if all(v in ("True", "False", "TRUE", "FALSE", "true", "false") for v in present):
        return "boolean"
    return "string"


def test_type_inference_by_brute_force(spark, sf_mid):
    columns = {}
    for folder, name, _, column, value in _expected_cells(_landing(sf_mid)):
        columns.setdefault((folder, name, column), []).append(value)
    want = {k: _kind(v) for k, v in columns.items()}
    got = {(r.folder, r.file_name, r.column_name): r.type for r in drop.infer_column_types(spark, sf_mid).collect()}
    assert got == want


def test_encoding_audit_by_brute_force(spark, sf_mid):
    want = {}
    for path, content in _landing(sf_mid):
        lines = content.split(b"\n")
        if content.endswith(b"\n") or not content:
            lines = lines[:-1]
        invalid = 0
        for ln in lines:
            try:
                ln.decode("utf-8")
            except UnicodeDecodeError:
                invalid += 1
        body = content[3:] if content.startswith(b"\xef\xbb\xbf") else content
        want[path] = (content.startswith(b"\xef\xbb\xbf"), len(lines), invalid, invalid == 0,
                      all(b < 0x80 for b in body), "utf-8" if invalid == 0 else "iso-8859-1")
    got = {r.path: tuple(r)[1:] for r in drop.encoding_audit(spark, sf_mid).collect()}
    assert got == want


def test_names_trim_all_surrounding_white_space(spark):
    rows = [("landing/w/Acme_\tBudget (2017) .csv", b"\t Unit Price (USD)\t,a.b\n1,2\n")]
    files = spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in rows],
                                  "path string, modificationTime timestamp, length bigint, content binary")
    parsed = ingest.parse_drop(files)
    assert [r.table_name for r in parsed.files.collect()] == ["Budget_2017"]
    assert [r.column_name for r in parsed.names.orderBy("position").collect()] == ["Unit_Price_USD", "a_b"]


def test_quarantine_line_numbers_by_brute_force(spark, sf_mid):
    want = set()
    for folder, name, content in _discovered(_landing(sf_mid)):
        body = content[3:] if content.startswith(b"\xef\xbb\xbf") else content
        try:
            text = body.decode("utf-8")
        except UnicodeDecodeError:
            text = body.decode("iso-8859-1")
        reader = csv.reader(io.StringIO(text, newline=""))
        width, start = None, 1
        for record in reader:
            if record:
                if width is None:
                    width = len(record)
                elif len(record) > width:
                    want.add((folder, name, start))
            start = reader.line_num + 1
    parsed = ingest.parse_drop(drop.landing_table(spark, sf_mid))
    got = {(r.folder, r.file_name, r.line_no) for r in ingest.quarantine(parsed.files).collect()}
    assert want and got == want


def test_load_of_folder_without_csv_stops(spark):
    rows = [("landing/e/notes.txt", b"hello\n"), ("landing/e/Acme_X.CSV", b"a\n1\n")]
    files = spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in rows],
                                  "path string, modificationTime timestamp, length bigint, content binary")
    with pytest.raises(ingest.NoCsvFiles):
        ingest.load_drop_root(spark, files, tempfile.mkdtemp(prefix="starloom-empty-"))


def test_fallback_encoding_on_request(spark):
    content = "name,n\nJosé,1\n".encode("utf-16")   # starts with a UTF-16 byte-order mark
    files = spark.createDataFrame([("landing/u/Acme_U.csv", None, len(content), bytearray(content))],
                                  "path string, modificationTime timestamp, length bigint, content binary")
    default = ingest.parse_drop(files)
    assert default.files.first().encoding == "iso-8859-1"
    parsed = ingest.parse_drop(files, fallback_encoding="UTF-16")
    assert parsed.files.first().encoding == "utf-16"
    assert sorted((r.column_name, r.value) for r in parsed.cells.collect()) == [("n", "1"), ("name", "José")]


def test_random_texts_parse_like_the_csv_module(spark):
    from starloom.sources import csv_text
    # Made-up texts with stray, doubled and open quote marks.
    draw = random.Random(5)
    texts = ["".join(draw.choice('ab",\n""x,') for _ in range(draw.randint(0, 14))) for _ in range(3000)]
    texts.append('1,27" wheel,5\n2,x,3\n4,y,5\n')
    parsed = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select(
        "i", F.transform(csv_text.split_records(F.col("t")), csv_text.split_fields).alias("rows"))
    for i, rows in parsed.collect():
        want = [r for r in csv.reader(io.StringIO(texts[i], newline="")) if r not in ([], [""])]
        assert [r for r in rows if r != [""]] == want, texts[i]


def test_one_bad_file_or_folder_does_not_stop_the_others(spark):
    from starloom.sources import ingest, landing
    # Made-up drop: folders named alike, a name clash, a number out of range, clashing headers, a marked Latin-1 file.
    base = tempfile.mkdtemp(prefix="starloom-drop-")
    root = os.path.join(base, "landing")
    _write(root, "f-1/Acme_Big.csv", b"n,a,a_2,a\n99999999999999999999,1,2,3\n")
    _write(root, "f_1/Acme_It's.csv", b"\xef\xbb\xbfname,n\nJos\xe9,1\n")
    _write(root, "f3/a-b.csv", b"x\n1\n")
    _write(root, "f3/a b.csv", b"x\n1\n")
    report = ingest.load_drop_root(spark, landing.read_drop_root(spark, root), base + "/out").collect()
    assert {(r.folder, r.file_name): (r.status, r.rows) for r in report} == {
        ("landing/f-1", "Acme_Big.csv"): ("loaded", 1), ("landing/f_1", "Acme_It's.csv"): ("loaded", 1),
        ("landing/f3", "a-b.csv"): ("failed", None), ("landing/f3", "a b.csv"): ("failed", None)}
    stored = ingest.folder_warehouses(spark, ["landing/f-1", "landing/f_1"], base + "/out")
    assert stored["landing/f-1"].read("raw", "big").first().asDict() == {
        "n": "99999999999999999999", "a": 1, "a_2": 2, "a_3": 3}
    assert stored["landing/f_1"].read("raw", "it's").columns == ["name", "n"]

"""Files parsed in chunks give the same cells, counts and types as files parsed whole. All files are made up."""

from __future__ import annotations

import random

import pytest

from starloom.sources import csv_chunks, ingest, landing


def _text(seed, rows):
    """Cells with commas, quotes and line feeds, quoted well and badly, so that they lie across any cut."""
    draw = random.Random(seed)
    cells = ["1", "a b", '"x,y"', '"two\nlines"', '"q ""r""\n""s"""', '""', "", '5" pipe', '"done" tail', "NA", '"\n\n"', '""""', "é"]
    ends = ["\n", "\r\n", "\n\n"]
    lines = [",".join(draw.choice(cells) for _ in range(draw.choice([3, 3, 3, 2, 4]))) + draw.choice(ends) for _ in range(rows)]
    return "a,b,c\n" + "".join(lines)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    folder = tmp_path_factory.mktemp("drop") / "landing" / "f 1+2"
    folder.mkdir(parents=True)
    for seed in range(2):
        (folder / f"Acme_T{seed}.csv").write_bytes(_text(seed, 100).encode("utf-8" if seed % 2 else "latin-1"))
    (folder / "Acme_Open.csv").write_bytes(_text(9, 20).encode() + b'1,"never closed\n2,3,4\n')
    (folder / "Acme_Mark.csv").write_bytes(b"\xef\xbb\xbf\n\nk,v\n1,x")
    (folder / "Acme_Header.csv").write_bytes(b"k,v\n")
    (folder / "Acme_Zero.csv").write_bytes(b"")
    return str(folder.parent)


def _all(drop):
    counts = ["file_name", "table_name", "clash", "length", "header", "records", "kept", "dropped", "padded", "blank"]
    return [sorted(map(repr, map(tuple, df.collect()))) for df in (
        drop.files.select(*counts), ingest.file_status(drop.files).select("file_name", "status", "encoding", "rows"),
        drop.cells.select("folder", "file_name", "row_no", "column_name", "value"), drop.types.select("file_name", "column_name", "type"))]


@pytest.mark.parametrize("chunk", [60, 1 << 20])
def test_chunked_parse_equals_the_whole_one(spark, root, tmp_path, chunk):
    whole = ingest.parse_drop(landing.read_drop_root(spark, root), stage_path=str(tmp_path / "whole"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", f"{chunk}b")
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        csv_chunks._lines(spark, root).write.parquet(str(tmp_path / "lines"))
        records = csv_chunks.parse_root(spark, root, str(tmp_path / "chunks"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    cuts = spark.read.parquet(str(tmp_path / "lines")).select("path", "chunk").distinct().count()
    assert cuts > (60 if chunk == 60 else 4)
    assert _all(records) == _all(whole)
    lost = spark.read.parquet(str(tmp_path / "chunks" / "dropped"))
    assert sorted(map(tuple, lost.collect())) == sorted(map(tuple, ingest.quarantine(whole.files).select(*lost.columns).collect()))

"""Changes of master data between drop folders, recounted in plain Python. All files are made up for the test."""

from __future__ import annotations

import csv
import datetime as dt

from starloom.jobs import drop as drop_jobs
from starloom.operators.change_feed import MASTER_TABLES

# Folders in order of arrival (not of their names).
FOLDERS = {
    "m": {"Acme_Customers.csv": ["CustomerKey,City,Mail", "1,Rome,a", "1,Rome,a", "2,Oslo,NA", "3,Bern,b", "3,Lima,c", ",X,y", "5,,"],
          "Acme_Products.csv": ["ProductKey,Name", "1,One"]},
    # Columns in another order and letter case, one missing; a pair of values swapped between two rows.
    "k": {"Acme_customers.csv": ["CITY,CustomerKey,Mail,Fax", "Rome,1,a,", "Oslo,2,new,", "Bern,3,c,", "Lima,3,b,", ",5,,"],
          "Acme_Products.csv": ["Name,Price", "One,3"]},  # no key column: replaces nothing
    "clash": {"Acme_Customers.csv": ["CustomerKey", "9"], "Acme_Customers .csv": ["CustomerKey", "8"]},
    "a": {"Acme_Customers.csv": ["CustomerKey,City"], "Acme_Products.csv": ["ProductKey,Name", "1,Uno", "01,One", "2,NULL"]},
    "b": {"Acme_Customers.csv": ["CustomerKey,City", "1,Rome", "2,", "2,Oslo", "7,Kyiv"], "Acme_Other.csv": ["CustomerKey", "1"]},
}


def _recount():
    tables, found = {}, set()
    for folder, files in FOLDERS.items():
        if folder == "clash":
            continue
        for file, lines in files.items():
            name = file.removeprefix("Acme_").removesuffix(".csv").capitalize()
            header, *rows = csv.reader(lines)
            header = [h.lower() for h in header]
            key = MASTER_TABLES.get(name, "").lower()
            if key not in header or not rows:
                continue
            new = {}
            for row in rows:
                cells = {h: v for h, v in zip(header, row) if v not in ("", "NA", "NULL")}
                if key in cells:
                    new.setdefault(cells[key], set()).add(frozenset(cells.items()))
            old = tables.get(name, {})
            for k in old.keys() | new.keys():
                if k not in old or k not in new:
                    found.add((f"landing/{folder}", name, k, "removed" if k in old else "added", None))
                elif old[k] != new[k]:
                    def values(rows, column):
                        return {dict(row).get(column) for row in rows}
                    columns = {c for row in old[k] | new[k] for c, _ in row}
                    found.add((f"landing/{folder}", name, k, "changed",
                               tuple(sorted(c for c in columns if values(old[k], c) != values(new[k], c)))))
            tables[name] = new
    return found


def test_changes_between_folders(spark, tmp_path):
    rows = []
    for day, (name, files) in enumerate(FOLDERS.items(), 1):
        for file, lines in files.items():
            content = "\n".join(lines).encode()
            rows.append((f"landing/{name}/{file}", dt.datetime(2020, 1, day), len(content), content))
    spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary").write.parquet(
        str(tmp_path / "landing_files.parquet"))
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r)
           for r in drop_jobs.export_change_feed(spark, str(tmp_path)).collect()]
    want = _recount()
    assert len(got) == len(want) and set(got) == want
    assert ("landing/k", "Customers", "3", "changed", ()) in want  # the same values, combined anew


def test_first_folder_adds_every_key(spark, sf_small):
    rows = drop_jobs.export_change_feed(spark, sf_small).collect()
    assert rows and {r.table_name for r in rows} == set(MASTER_TABLES)
    first = min(r.folder for r in rows)
    assert {r.change for r in rows if r.folder == first} == {"added"}

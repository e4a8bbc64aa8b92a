"""Whole-flow pipelines over drop folders.

:func:`ingest_new_files` is the incremental folder load: it loads only files
whose (path, modification time) the manifest has not recorded and records them
after their tables are written, so a stopped run that is repeated loads each
file once. :func:`folder_star_rollups` runs raw -> silver -> roll-up for the raw
namespaces of many folders.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators import warehouse as wh
from starloom.operators.incremental import FileManifest
from starloom.plans import models, olap
from starloom.plans.star import Star
from starloom.sources import ingest, landing
from starloom.sources.across import RAW_CSV_TABLES, SALES_TABLE_PREFIX
from starloom.sources.tables import REQUIRED_COLUMNS, require_names


def ingest_new_files(spark: SparkSession, files: DataFrame, manifest: FileManifest,
                     warehouses: dict[str, wh.Warehouse], stage_path: str, commit: bool = True) -> DataFrame:
    """Load the discovered files not yet in the manifest; returns this run's report.

    Table names are compared with those of all discovered files, so that a new file never takes
    the place of another file's table. Each reported row carries ``load_run``. With ``commit=False`` the tables are
    written but the files are not recorded, as when a run stops before its
    commit; the next run loads them again (replacing the same tables).
    """
    run = manifest.next_run()
    discovered = landing.discover(files)
    new = manifest.unseen(discovered)
    drop = ingest.parse_drop(new.select(*files.columns), stage_path=stage_path)
    clashes = landing.route_tables(discovered).select("folder", "file_name", "clash")
    drop.files = drop.files.drop("clash").join(clashes, ["folder", "file_name"])
    report = ingest.load_tables(spark, drop, warehouses).withColumn("load_run", F.lit(run))
    if commit:
        manifest.record(new, run)
    return report


def raw_inputs(warehouse: wh.Warehouse) -> dict[str, list[tuple[wh.Place, T.StructType]]]:
    """The raw tables of one folder that each silver model reads, with their columns.

    Sales shards are every raw table whose name starts with ``Sales_``.
    Raises ``KeyError`` naming a missing raw table, or an error naming missing columns.
    """
    tables, out = warehouse.stored("raw"), {}
    for source, raw_name in RAW_CSV_TABLES.items():
        if raw_name not in tables:
            raise KeyError(f"raw table {raw_name} is missing")
        out[source] = [raw_name]
    out["order_lines"] = [t for t in tables if t.startswith(SALES_TABLE_PREFIX)]
    if not out["order_lines"]:
        raise KeyError("no raw Sales_* table")
    found = {source: [(wh.Place(warehouse, "raw", t), warehouse.columns("raw", t)) for t in names]
             for source, names in out.items()}
    for source, places in found.items():
        for _, columns in places:
            require_names(columns.names, REQUIRED_COLUMNS[source], source)
    return found


def folder_star_rollups(spark: SparkSession, warehouses: Mapping[str, wh.Warehouse],
                        load_ts: _dt.datetime | None = None, parallel: int = 4) -> tuple[DataFrame | None, dict[str, str]]:
    """Build the silver star of every folder from its raw tables, store it, and roll it up by quarter.

    Returns the roll-ups, tagged with ``folder`` (``None`` if no folder has a star), and the reason
    for each folder that failed; such a folder gets no silver tables. A silver table is built for all folders
    at once if their raw tables have the same columns.
    """
    load_ts = load_ts or _dt.datetime.now(_dt.timezone.utc)
    folders, faults, raw = sorted(warehouses), {}, {}
    for number, folder in enumerate(folders):
        try:
            raw[number] = raw_inputs(warehouses[folder])
        except (KeyError, ValueError) as error:
            faults[folder] = str(error)

    def read(numbers: Sequence[int], source: str) -> list[DataFrame]:
        """The rows of a source in these folders; tables with the same columns are one DataFrame."""
        alike: dict[str, tuple[T.StructType, list[tuple[int, wh.Place]]]] = {}
        for n in numbers:
            for place, columns in raw[n][source]:
                alike.setdefault(columns.json(), (columns, []))[1].append((n, place))
        return [wh.read_together(spark, places, columns) for columns, places in alike.values()]

    apart = (wh.PLACE,)
    # Each silver table with the sources whose columns decide on its own, and how it is built.
    built: dict[str, tuple[tuple[str, ...], Callable[[Sequence[int]], DataFrame]]] = {
        "dim_date": (("calendar_days",), lambda ns: models.dim_date(*read(ns, "calendar_days"), load_ts, apart=apart)),
        "dim_product": (("product_master", "product_subcategories", "product_categories"), lambda ns: models.dim_product(
            *read(ns, "product_master"), *read(ns, "product_subcategories"), *read(ns, "product_categories"), load_ts, apart)),
        "dim_customer": (("customer_master",), lambda ns: models.dim_customer(
            *read(ns, "customer_master"), None, load_ts, ("City", *apart))),
        "dim_territory": (("territories",), lambda ns: models.dim_territory(*read(ns, "territories"), load_ts, apart)),
        "fact_sales": ((), lambda ns: models.fact_sales(read(ns, "order_lines"), load_ts, apart)),
    }
    groups: dict[tuple[str, ...], list[int]] = {}
    for name, (sources, _) in built.items():
        for n in raw:
            groups.setdefault((name, *[raw[n][s][0][1].json() for s in sources]), []).append(n)

    def stage(group: tuple[str, ...]) -> dict[int, wh.Staged | Exception]:
        places = {n: wh.Place(warehouses[folders[n]], "silver", group[0]) for n in groups[group]}
        return wh.stage_together(places, built[group[0]][1], wh.SILVER_ORDER[group[0]])

    staged: dict[int, list[wh.Staged]] = {n: [] for n in raw}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for tables in pool.map(stage, groups):
            for n, table in tables.items():
                if isinstance(table, Exception):
                    faults.setdefault(folders[n], str(table))
                else:
                    staged[n].append(table)
    good = [n for n in raw if folders[n] not in faults]
    if not good:
        return None, faults
    wh.publish_each({warehouses[folders[n]]: staged[n] for n in good})

    def silver(name: str) -> DataFrame:
        places = [(n, wh.Place(warehouses[folders[n]], "silver", name)) for n in good]
        return wh.read_together(spark, places, next(t.columns for t in staged[good[0]] if t.name == name))

    daily = silver("fact_sales").groupBy(*apart, "DateKey").agg(
        F.sum("SalesAmount").alias("SalesAmount"), F.sum("ProfitAmount").alias("ProfitAmount"))
    names = spark.createDataFrame([(n, folders[n]) for n in good], f"{wh.PLACE} int, folder string")
    rollup = olap.roll_up(Star(daily, {"date": silver("dim_date")}, apart=apart)).join(F.broadcast(names), wh.PLACE)
    return rollup.select("folder", *[c for c in rollup.columns if c not in (wh.PLACE, "folder")]), faults

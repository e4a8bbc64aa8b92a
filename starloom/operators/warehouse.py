"""Warehouse storage: layered namespaces of Parquet tables.

A :class:`Warehouse` owns a root folder. Each layer (``raw``, ``silver``,
``gold``, ...) is a catalog namespace. Writes replace a table, optionally clustered
by key columns (range-partitioned, then sorted within partitions) so Parquet min/max
statistics let later filters skip row groups. Row counts are captured with
``DataFrame.observe`` during the write instead of a second scan.

A table has two folders, ``<root>/<layer>/<table>/a`` and ``b``. New rows go to the one
that is not in use; then a single entry in the warehouse's commit log switches one or
more tables to their new rows. A write that fails, or whose rows are computed from the table
itself, therefore never harms the old rows, and these stay until the write after.

Many tables with the same columns, such as those of a thousand drop folders, are written by one
Spark job (:func:`stage_together`) and read by one scan (:func:`read_together`). Each of these
tables gets a new folder for its rows instead of ``a`` or ``b``.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
import zlib
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.commits import CommitLog
from starloom.plans import models, olap
from starloom.plans.star import Star
from starloom.session import run_folder

# Storage order (clustering keys) of each silver table.
SILVER_ORDER = {
    "dim_customer": ("CustomerKey",),
    "dim_product": ("ProductKey",),
    "dim_territory": ("TerritoryKey",),
    "dim_date": ("DateKey",),
    "fact_sales": ("DateKey", "ProductKey", "CustomerKey"),
}
SILVER_TABLES = tuple(SILVER_ORDER)

# The column that tells the rows of several tables apart while they are handled together.
PLACE = "__place_number"

REPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def _quoted(text: str) -> str:
    """``text`` as a SQL string."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _table_name(name: str) -> str:
    """The name a table is stored under: catalogs take letters, digits and ``_`` only."""
    plain = re.sub(r"[^a-z0-9_]", "_", name.lower())
    return plain if plain == name.lower() else f"{plain}_{zlib.crc32(name.lower().encode()):08x}"


@dataclass(frozen=True)
class Staged:
    """New rows of a table that no reader sees yet."""

    layer: str
    name: str
    path: str
    rows: int
    in_catalog: bool = True
    columns: T.StructType | None = None


class Warehouse:
    """Layered Parquet tables under ``root``, registered in the Spark catalog.

    ``prefix`` is put in front of every namespace name, so several warehouses
    can share one catalog (for example one per drop folder).
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.log = CommitLog(spark, f"{self.root}/_commits")
        self._registered: dict[tuple[str, str], str] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, name: str) -> "Warehouse":
        """A fresh warehouse below the checkpoint folder, with namespaces unique to this run."""
        root = run_folder(spark, name)
        return cls(spark, root, prefix=root.rsplit("/", 1)[-1].replace("-", "_") + "_")

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}".lower()

    def _current(self, layer: str) -> dict[str, str]:
        """Folder in use of every stored table of a layer."""
        found: dict[str, str] = {}
        for entry in self.log.entries():
            found |= entry.get("tables", {}).get(layer, {})
        return found

    def path(self, layer: str, name: str) -> str:
        """Where the table's present rows are; a table never written is looked for in its first folder."""
        table = _table_name(name)
        return f"{self.root}/{layer}/{table}/{self._current(layer).get(table, 'a')}"

    def stored(self, layer: str) -> list[str]:
        """Names of the tables written to a layer."""
        return sorted(self._current(layer))

    def columns(self, layer: str, name: str) -> T.StructType:
        """The columns of a stored table."""
        table, found = _table_name(name), None
        for entry in self.log.entries():
            if table in entry.get("tables", {}).get(layer, {}):
                found = entry.get("columns", {}).get(layer, {}).get(table)
        return T.StructType.fromJson(found) if found else self.read(layer, name).schema

    def ensure_namespace(self, layer: str) -> str:
        ns = self.namespace(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION {_quoted(f'{self.root}/{layer}')}")
        return ns

    def write(self, df: DataFrame, layer: str, name: str, order_by: Sequence[str] = (),
              partition_by: Sequence[str] = ()) -> int:
        """Replace table ``layer.name`` with ``df``; returns the rows written. A failure leaves the old rows."""
        staged = self.stage(df, layer, name, order_by, partition_by)
        self.publish([staged])
        return staged.rows

    def stage(self, df: DataFrame, layer: str, name: str, order_by: Sequence[str] = (),
              partition_by: Sequence[str] = ()) -> Staged:
        """Write the rows that are to replace table ``layer.name``, without showing them yet."""
        self.ensure_namespace(layer)
        table = _table_name(name)
        used = self._current(layer).get(table)
        if used and not partition_by:
            # A session that stopped between its commit and the catalog may have left the catalog behind.
            self._register(layer, table, f"{self.root}/{layer}/{table}/{used}")
        if order_by:
            df = df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order_by]).sortWithinPartitions(*order_by)
        obs = Observation(f"write_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = f"{self.root}/{layer}/{table}/{'b' if used == 'a' else 'a'}"
        writer.parquet(path)
        return Staged(layer, table, path, int(obs.get["rows"]), not partition_by, None if partition_by else df.schema)

    def publish(self, staged: Sequence[Staged], **notes: object) -> None:
        """Switch all ``staged`` tables to their new rows at once; ``notes`` are kept with the commit."""
        tables: dict[str, dict[str, str]] = {}
        columns: dict[str, dict[str, object]] = {}
        for s in staged:
            tables.setdefault(s.layer, {})[s.name] = s.path.rsplit("/", 1)[1]
            if s.columns is not None:
                columns.setdefault(s.layer, {})[s.name] = s.columns.jsonValue()
        self.log.append({"tables": tables, "columns": columns, **notes})
        for s in staged:
            if s.in_catalog:
                self._register(s.layer, s.name, s.path, s.columns)

    def _register(self, layer: str, table: str, path: str, columns: T.StructType | None = None) -> None:
        """Let the catalog's table read the rows at ``path``. Without ``columns`` their files are looked into."""
        if self._registered.get((layer, table)) != path:
            name = f"`{self.namespace(layer)}`.`{table}`"
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            listed = ", ".join(f"`{c.name.replace('`', '``')}` {c.dataType.simpleString()}" for c in columns or ())
            self.spark.sql(f"CREATE TABLE {name} {f'({listed}) ' if listed else ''}USING parquet LOCATION {_quoted(path)}")
            self._registered[layer, table] = path

    def write_many(self, tables: Sequence[tuple[str, str, Callable[[], DataFrame], Sequence[str]]],
                   parallel: int = 4) -> dict[str, int]:
        """Replace several ``(layer, name, build, order_by)`` tables together, or none if one fails."""
        staged = stage_concurrently([(self, *t) for t in tables], parallel)
        self.publish(staged)
        return {t[1]: s.rows for t, s in zip(tables, staged)}

    def create_view(self, layer: str, name: str, select_sql: str) -> DataFrame:
        """Publish ``select_sql`` as view ``layer.name`` and return it.

        ``{layer}`` placeholders in the SQL are replaced by namespace names, so
        a view can refer to tables of this warehouse, e.g.
        ``SELECT * FROM {silver}.literal_model WHERE id = 1``.
        """
        ns = self.ensure_namespace(layer)
        names = {lay: f"`{self.namespace(lay)}`" for lay in ("raw", "silver", "gold", layer)}
        self.spark.sql(f"CREATE OR REPLACE VIEW `{ns}`.`{name.lower()}` AS " + select_sql.format(**names))
        return self.spark.table(f"`{ns}`.`{name.lower()}`")

    def table(self, layer: str, name: str) -> DataFrame:
        """A table or view of this warehouse through the catalog."""
        return self.spark.table(f"`{self.namespace(layer)}`.`{_table_name(name)}`")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return _table_name(name) in self._current(layer)

    def tables(self, layer: str) -> list[str]:
        ns = self.namespace(layer)
        if not self.spark.catalog.databaseExists(ns):
            return []
        return sorted(t.name for t in self.spark.catalog.listTables(ns))

    def row_counts(self, layer: str) -> DataFrame:
        """One row per table of ``layer`` with its row count."""
        return count_stored({(t,): self.path(layer, t) for t in self.tables(layer)}, self.spark, ("table_name",))

    def report(self, counts: Mapping[str, int]) -> DataFrame:
        return self.spark.createDataFrame([(k, int(v)) for k, v in counts.items()], REPORT_SCHEMA)


def _tail(path: str) -> str:
    """The parts of a table's path that tell it from others: warehouse, layer, table and the folder in use."""
    return "/".join(path.split("/")[-4:])


def _stored_in() -> Column:
    """The same parts of the path of the file that a row is read from."""
    return F.substring_index(F.regexp_replace(F.col("_metadata.file_path"), "/[^/]+$", ""), "/", -4)


def count_stored(paths: Mapping[tuple[str, ...], str], spark: SparkSession, labels: Sequence[str]) -> DataFrame:
    """Rows of stored tables, one row each: the parts of its name, under ``labels``, and ``rows``.

    All tables are counted by one scan, which reads only the file footers.
    """
    schema = ", ".join(f"{c} string" for c in labels)
    if not paths:
        return spark.createDataFrame([], f"{schema}, rows long")
    names = spark.createDataFrame([(*name, _tail(path)) for name, path in paths.items()], f"{schema}, __folder string")
    counted = (spark.read.schema("__none int").parquet(*paths.values()).select(_stored_in().alias("__folder"))
               .groupBy("__folder").agg(F.count(F.lit(1)).alias("rows")))
    return names.join(counted, "__folder", "left").select(*labels, F.coalesce("rows", F.lit(0)).alias("rows"))


def stage_concurrently(tables: Sequence[tuple[Warehouse, str, str, Callable[[], DataFrame], Sequence[str]]],
                       parallel: int = 4, keep_going: bool = False) -> list[Staged | Exception]:
    """Write the new rows of independent tables as concurrent Spark jobs; returns them in order.

    Each entry is ``(warehouse, layer, name, build, order_by)``. Small tables
    then share the cluster instead of waiting for each other; the first
    failure is raised after the others finish. With ``keep_going`` a table's
    failure is returned in its place instead. Nothing is published.
    """
    for wh, layer, *_ in tables:
        wh.ensure_namespace(layer)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(lambda w=wh, l=layer, n=name, b=build, o=order_by: w.stage(b(), l, n, o))
                   for wh, layer, name, build, order_by in tables]
        if keep_going:
            return [f.exception() or f.result() for f in futures]
        return [f.result() for f in futures]


@dataclass(frozen=True)
class Place:
    """A table of one of several warehouses."""

    warehouse: Warehouse
    layer: str
    name: str


def stage_together(places: Mapping[int, Place], build: Callable[[list[int]], DataFrame],
                   order_by: Sequence[str] = ()) -> dict[int, Staged | Exception]:
    """Write the new rows of many tables with the same columns in one Spark job. Nothing is published.

    ``build`` gives the rows of the tables with the given numbers; its column ``PLACE`` holds the
    number. After a failure either half of the tables is tried alone, and so on, so that
    a table which can't be written is returned as its exception and the others are there. All
    warehouses must lie in one file system.
    """
    numbers = sorted(places)
    if not numbers:
        return {}
    try:
        return _stage_all(places, build(numbers), order_by)
    except Exception as error:
        if len(numbers) == 1:
            return {numbers[0]: error}
    half = len(numbers) // 2
    return {n: staged for part in (numbers[:half], numbers[half:])
            for n, staged in stage_together({n: places[n] for n in part}, build, order_by).items()}


def _stage_all(places: Mapping[int, Place], rows: DataFrame, order_by: Sequence[str]) -> dict[int, Staged]:
    some, load = next(iter(places.values())).warehouse, uuid.uuid4().hex[:12]
    spark, drafts = some.spark, f"{some.root}/_drafts/{load}"
    columns = T.StructType([c for c in rows.schema if c.name != PLACE])
    if order_by:
        order = [F.col(c).asc_nulls_first() for c in (PLACE, *order_by)]
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows.write.partitionBy(PLACE).parquet(drafts)
    written = spark.read.schema(f"{PLACE} int").parquet(drafts).groupBy(PLACE).count().collect()
    counts = {r[PLACE]: r["count"] for r in written}

    def settle(number: int) -> Staged:
        place = places[number]
        table = _table_name(place.name)
        path = f"{place.warehouse.root}/{place.layer}/{table}/{load}"
        if number in counts:
            place.warehouse.log.move(f"{drafts}/{PLACE}={number}", path)
        else:
            spark.createDataFrame([], columns).write.parquet(path)
        return Staged(place.layer, table, path, counts.get(number, 0), columns=columns)

    with ThreadPoolExecutor(max_workers=8) as pool:
        return dict(zip(places, pool.map(settle, places)))


def publish_each(staged: Mapping[Warehouse, Sequence[Staged]], parallel: int = 8) -> None:
    """Switch the staged tables of every warehouse to their new rows, with one commit for each warehouse."""
    def publish(warehouse: Warehouse) -> None:
        for layer in {s.layer for s in staged[warehouse]}:
            warehouse.ensure_namespace(layer)
        warehouse.publish(staged[warehouse])

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(publish, staged))


def read_together(spark: SparkSession, places: Sequence[tuple[int, Place]], columns: T.StructType,
                  first: int | None = None) -> DataFrame:
    """The rows of many stored tables that all have ``columns``, with each table's number in ``PLACE``.

    Several tables may share a number. With ``first``, only so many rows of each of a table's files are given.
    """
    paths = [(number, p.warehouse.path(p.layer, p.name)) for number, p in places]
    numbers = spark.createDataFrame([(n, _tail(path)) for n, path in paths], f"{PLACE} int, __folder string")
    rows = spark.read.schema(columns).parquet(*[path for _, path in paths])
    if first is not None:
        rows = rows.where(F.col("_metadata.row_index") < first)
    return rows.select("*", _stored_in().alias("__folder")).join(F.broadcast(numbers), "__folder").drop("__folder")


def silver_models(raw: Mapping[str, DataFrame], load_ts: _dt.datetime | None = None,
                  as_of: _dt.date | None = None) -> dict[str, callable]:
    """Builders of the five silver tables from raw tables (evaluated lazily)."""
    load_ts = load_ts or _dt.datetime.now(_dt.timezone.utc)
    return {
        "dim_customer": lambda: models.dim_customer(raw["customer_master"], as_of, load_ts),
        "dim_product": lambda: models.dim_product(raw["product_master"], raw["product_subcategories"],
                                                  raw["product_categories"], load_ts),
        "dim_territory": lambda: models.dim_territory(raw["territories"], load_ts),
        "dim_date": lambda: models.dim_date(raw["calendar_days"], load_ts),
        "fact_sales": lambda: models.fact_sales(raw["order_lines"], load_ts),
    }


def refresh_star(warehouse: Warehouse, raw: Mapping[str, DataFrame], tables: Sequence[str] | None = None,
                 load_ts: _dt.datetime | None = None, as_of: _dt.date | None = None) -> DataFrame:
    """Rebuild the named silver tables (default: all five) and report rows written.

    Tables not named are left untouched; each named table fully replaces the
    stored one and is stored in its key order.
    """
    names = [t.lower() for t in (tables or SILVER_TABLES)]
    unknown = [t for t in names if t not in SILVER_ORDER]
    if unknown:
        raise ValueError(f"unknown silver table(s): {', '.join(unknown)}")
    builders = silver_models(raw, load_ts, as_of)
    counts = warehouse.write_many([("silver", name, builders[name], SILVER_ORDER[name]) for name in names])
    return warehouse.report({name: counts[name] for name in names})


def stored_star(warehouse: Warehouse) -> Star:
    """The star read back from the silver layer."""
    dims = {"date": warehouse.read("silver", "dim_date"), "product": warehouse.read("silver", "dim_product"),
            "customer": warehouse.read("silver", "dim_customer"),
            "territory": warehouse.read("silver", "dim_territory")}
    return Star(warehouse.read("silver", "fact_sales"), dims)


# The five OLAP results stored in the gold layer, with their default parameters.
GOLD_QUERIES = {
    "olap_rollup": olap.roll_up,
    "olap_drilldown": olap.drill_down,
    "olap_slice": olap.slice_year,
    "olap_dice": olap.dice,
    "olap_pivot": olap.pivot_years,
}


def gold_refresh(warehouse: Warehouse, raw: Mapping[str, DataFrame], load_ts: _dt.datetime | None = None
                 ) -> DataFrame:
    """Store the five OLAP results as ``gold_<name>`` tables and report their rows.

    Silver tables that are missing are built first from ``raw``.
    """
    missing = [t for t in SILVER_TABLES if not warehouse.exists("silver", t)]
    if missing:
        refresh_star(warehouse, raw, missing, load_ts)
    star = stored_star(warehouse)
    counts = warehouse.write_many([("gold", f"gold_{name}", lambda p=plan: p(star), ())
                                   for name, plan in GOLD_QUERIES.items()])
    return warehouse.report(counts)

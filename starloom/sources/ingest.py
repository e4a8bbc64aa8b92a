"""Load drop folders of CSV files into typed raw tables.

The whole folder set is parsed in one pass (:func:`parse_drop`), staged once
in the run's checkpoint folder so later steps never re-read or re-parse the
files, and then each loaded file becomes its own raw table; files with the same
columns are written together.
Only metadata reaches the driver: file names, header names, inferred types and
row counts.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.warehouse import (PLACE, Place, Staged, Warehouse, count_stored, publish_each,
                                          read_together, stage_together)
from starloom.session import run_folder
from starloom.sources import csv_text, landing

_log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("encoding", T.StringType()), T.StructField("rows", T.LongType())])


ROWS_SCHEMA = "row_no long, fields array<string>, folder string, file_name string"


class TableNameClash(ValueError):
    """Two files of one folder map to the same raw table name."""


class NoCsvFiles(ValueError):
    """A folder load found no CSV file to load."""


def load_drop_root(spark: SparkSession, files: DataFrame, root: str, prefix: str = "Acme_") -> DataFrame:
    """Load every folder of a drop into its own raw namespace below ``root``; return the report."""
    return load_drop(spark, parse_drop(files, prefix, stage_path=f"{root}/_staged"), root)


def load_drop(spark: SparkSession, drop: ParsedDrop, root: str) -> DataFrame:
    """Load every parsed folder into its own raw namespace below ``root``; return the report.

    Stops with :class:`NoCsvFiles` when the drop holds no CSV file at all.
    """
    folders = sorted(r.folder for r in drop.files.select("folder").distinct().collect())
    if not folders:
        raise NoCsvFiles("no CSV file to load")
    return load_tables(spark, drop, folder_warehouses(spark, folders, root))


@dataclass
class ParsedDrop:
    """One parse of a set of drop folders, staged for reuse."""

    files: DataFrame       # routed files with encoding, header and record counts
    rows: DataFrame        # kept records, one per row (folder, file_name, row_no, fields)
    names: DataFrame       # header_names
    cells: DataFrame       # every data cell
    types: DataFrame       # inferred type per column

    @classmethod
    def staged(cls, spark: SparkSession, path: str,
               null_tokens: Sequence[str] = csv_text.DEFAULT_NULL_TOKENS) -> "ParsedDrop":
        """The parse whose ``files`` and ``rows`` are stored below ``path``."""
        files = spark.read.parquet(f"{path}/files")
        csv_text.header_names(files).write.mode("overwrite").parquet(f"{path}/names")
        names = spark.read.parquet(f"{path}/names")
        rows = spark.read.schema(ROWS_SCHEMA).parquet(f"{path}/rows")
        cell_values = csv_text.cells(rows, names, null_tokens)
        return cls(files, rows, names, cell_values, csv_text.infer_types(rows, names, null_tokens))


def parse_drop(files: DataFrame, prefix: str = "Acme_", null_tokens: Sequence[str] = csv_text.DEFAULT_NULL_TOKENS,
               stage_path: str | None = None, fallback_encoding: str = "ISO-8859-1") -> ParsedDrop:
    """Discover, route, decode and parse every CSV file of the drop folders.

    Files that are not valid UTF-8 are decoded with ``fallback_encoding``.

    The parse is written once to ``stage_path`` (default: a fresh folder below
    the checkpoint directory), as a per-file summary and as one row per kept
    record, and read back: the lineage is cut, executor loss never forces a
    re-parse, generators downstream read plain arrays instead of re-running
    the parse expressions, and cells, types and table writes split a large
    file over many tasks instead of handling it as one row. The rows of each file
    lie in a folder of their own, so that its table's write reads nothing else.
    """
    routed = landing.route_tables(landing.discover(files), prefix)
    decoded = landing.with_encoding(routed, fallback_encoding)
    parsed = csv_text.parse_files(decoded.drop("has_bom", "valid_utf8"))
    spark = files.sparkSession
    stage_path = stage_path or run_folder(spark, "csv_parse")
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.drop("rows").write.mode("overwrite").parquet(f"{stage_path}/files")
        csv_text.record_rows(parsed).write.mode("overwrite").partitionBy("folder", "file_name").parquet(f"{stage_path}/rows")
    finally:
        parsed.unpersist()
    return ParsedDrop.staged(spark, stage_path, null_tokens)


def file_status(parsed: DataFrame) -> DataFrame:
    """Outcome per discovered file: failed (zero bytes or no header), skipped (no data
    row) or loaded, with the encoding and the rows a load writes."""
    failed = (F.col("length") == 0) | F.col("header").isNull()
    status = F.when(failed, "failed").when(F.col("kept") == 0, "skipped").otherwise("loaded")
    return parsed.select(
        "folder", "file_name", "table_name", status.alias("status"),
        F.when(~failed, F.col("encoding")).alias("encoding"),
        F.when(failed, F.lit(None).cast("bigint")).when(F.col("kept") == 0, F.lit(0).cast("bigint"))
        .otherwise(F.col("kept")).alias("rows"), "clash")


def bad_line_report(parsed: DataFrame) -> DataFrame:
    """Records kept, dropped (too many fields) and padded (too few), and blank lines."""
    return (parsed.where(F.col("header").isNotNull())
            .select("folder", "file_name", "records", "kept", "dropped", "padded", "blank"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Records dropped for having more fields than the header, with file line numbers.

    A record's first line is one plus the lines taken by the records before it
    (quoted fields may span lines): a running sum over the per-record line
    counts of files that dropped something, joined to their dropped records.
    """
    # record_lines and dropped_records are NULL for files without drops, and
    # exploding NULL yields no rows, so no filter is needed (a filter would be
    # pushed below the parse and re-evaluate it).
    lines = parsed.select("folder", "file_name", F.posexplode("record_lines").alias("idx", "n"))
    w = Window.partitionBy("folder", "file_name").orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.select("folder", "file_name", "idx", (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).alias("line_no"))
    dropped = parsed.select("folder", "file_name", F.inline("dropped_records"))
    return (dropped.join(starts, ["folder", "file_name", "idx"])
            .select("folder", "file_name", F.col("line_no").cast("bigint").alias("line_no"), F.col("rec").alias("record")))


def _safe(name: str, position: int) -> str:
    return name if name else f"column_{position}"


def load_tables(spark: SparkSession, drop: ParsedDrop, warehouses: dict[str, Warehouse], layer: str = "raw",
                null_tokens: Sequence[str] = csv_text.DEFAULT_NULL_TOKENS, parallel: int = 4) -> DataFrame:
    """Write one raw table per loaded file into its folder's warehouse; return the report.

    ``warehouses`` maps each folder to the warehouse (namespace) it loads into.
    A folder with two files mapping to one table name is not loaded: its files are
    reported as failed, or, if no folder can be loaded, :class:`TableNameClash` is
    raised. A file whose table cannot be written fails alone.
    Skipped and failed files leave existing tables untouched. Files with the same columns, as
    most folders repeat them, are written by one Spark job; up to ``parallel`` such jobs run at once.
    """
    status = file_status(drop.files).collect()
    clashes = sorted({(r.folder, r.table_name) for r in status if r.clash})
    clashing = {folder for folder, _ in clashes}
    if clashes:
        told = "files map to one table name: " + ", ".join(f"{f}:{t}" for f, t in clashes)
        if clashing == {r.folder for r in status}:
            raise TableNameClash(told)
        _log.error(told)
    headers: dict[tuple[str, str], list[tuple[int, str]]] = {}
    for r in drop.names.collect():
        headers.setdefault((r.folder, r.file_name), []).append((r.position, r.column_name))
    types = {(r.folder, r.file_name, r.column_name): r.stored_type for r in drop.types.collect()}
    loaded = [r for r in status if r.status == "loaded" and r.folder not in clashing]
    alike: dict[tuple[tuple[str, str], ...], dict[int, Place]] = {}
    for number, r in enumerate(loaded):
        columns = tuple((_safe(name, pos), types.get((r.folder, r.file_name, name), "string"))
                        for pos, name in sorted(headers[(r.folder, r.file_name)]))
        alike.setdefault(columns, {})[number] = Place(warehouses[r.folder], layer, r.table_name)

    def rows_of(columns: Sequence[tuple[str, str]], numbers: list[int]) -> DataFrame:
        files = [(loaded[n].folder, loaded[n].file_name, n) for n in numbers]
        # The rows lie in a folder for each file; those of other files aren't read.
        own = drop.rows.where(F.concat_ws("/", "folder", "file_name").isin([f"{f}/{name}" for f, name, _ in files]))
        numbered = own.join(F.broadcast(spark.createDataFrame(files, f"folder string, file_name string, {PLACE} int")),
                            ["folder", "file_name"])
        return csv_text_rows(numbered, columns, null_tokens, PLACE)

    written: dict[int, Staged | Exception] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for staged in pool.map(lambda c: stage_together(alike[c], partial(rows_of, c)), alike):
            written |= staged
    staged_in: dict[Warehouse, list[Staged]] = {}
    for number, r in enumerate(loaded):
        tables = staged_in.setdefault(warehouses[r.folder], [])
        if isinstance(written[number], Staged):
            tables.append(written[number])
    publish_each(staged_in)
    tables_of = {(r.folder, r.file_name): written[number] for number, r in enumerate(loaded)}
    report = []
    for r in status:
        table = tables_of.get((r.folder, r.file_name))
        if isinstance(table, Exception) or r.folder in clashing:
            if isinstance(table, Exception):
                _log.error("%s/%s was not loaded: %s", r.folder, r.file_name, table)
            report.append((r.folder, r.file_name, r.table_name, "failed", None, None))
        else:
            report.append((r.folder, r.file_name, r.table_name, r.status, r.encoding, table.rows if table else r.rows))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def csv_text_rows(rows: DataFrame, columns: Sequence[tuple[str, str]], null_tokens: Sequence[str], *kept: str) -> DataFrame:
    """Typed wide rows of files with the same columns, and the columns ``kept`` of ``rows`` (file order
    is kept in ``row_no``, not in storage)."""
    cols = [csv_text.typed_value(csv_text.null_token(F.col("fields")[i], null_tokens), kind).alias(name)
            for i, (name, kind) in enumerate(columns)]
    return rows.select(*cols, *kept)


def folder_warehouses(spark: SparkSession, folders: Sequence[str], root: str) -> dict[str, Warehouse]:
    """One warehouse (own namespace prefix) per drop folder below ``root``."""
    out = {}
    for folder in folders:
        # Folders that differ only in signs or case still get names of their own.
        tag = "".join(ch if ch.isalnum() else "_" for ch in folder).lower() + f"_{zlib.crc32(folder.encode()):08x}"
        out[folder] = Warehouse(spark, f"{root}/{tag}", prefix=f"{root.rsplit('/', 1)[-1]}_{tag}_".replace("-", "_"))
    return out


def raw_inventory(spark: SparkSession, warehouses: dict[str, Warehouse], layer: str = "raw") -> DataFrame:
    """Tables of each folder's raw namespace with their row counts."""
    paths = {(folder, t): wh.path(layer, t) for folder, wh in warehouses.items() for t in wh.stored(layer)}
    return count_stored(paths, spark, ("folder", "table_name"))


def preview(spark: SparkSession, warehouses: dict[str, Warehouse], tables: Sequence[tuple[str, str]], path: str,
            count: int = 3, layer: str = "raw", parallel: int = 4) -> DataFrame:
    """``count`` arbitrary rows of each ``(folder, table_name)`` as JSON text, kept below ``path``.

    Tables with the same columns are read by one scan, which passes on only the first rows of each file.
    """
    alike: dict[str, tuple[T.StructType, list[tuple[int, Place]]]] = {}
    for number, (folder, name) in enumerate(tables):
        columns = warehouses[folder].columns(layer, name)
        alike.setdefault(columns.json(), (columns, []))[1].append((number, Place(warehouses[folder], layer, name)))
    named = spark.createDataFrame([(n, *t) for n, t in enumerate(tables)], f"{PLACE} int, folder string, table_name string")

    def write(group: tuple[int, tuple[T.StructType, list[tuple[int, Place]]]]) -> None:
        at, (columns, places) = group
        rows = read_together(spark, places, columns, first=count).select(
            PLACE, F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns.names])).alias("row"))
        place = F.row_number().over(Window.partitionBy(PLACE).orderBy("row"))
        few = rows.withColumn("__place", place).where(F.col("__place") <= count)
        few.join(F.broadcast(named), PLACE).select("folder", "table_name", "row").write.parquet(f"{path}/{at}")

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(write, enumerate(alike.values())))
    stored = spark.read.schema("folder string, table_name string, row string")
    return stored.parquet(*[f"{path}/{at}" for at in range(len(alike))]) if alike else spark.createDataFrame(
        [], "folder string, table_name string, row string")


def schema_drift(drop: ParsedDrop) -> DataFrame:
    """Columns of the same raw table that appear, vanish or change type across folders."""
    loaded = file_status(drop.files).where(F.col("status") == "loaded").select("folder", "file_name", "table_name")
    cols = drop.types.join(loaded, ["folder", "file_name"])
    per_table_folders = loaded.groupBy("table_name").agg(F.countDistinct("folder").alias("__tf"))
    grouped = cols.groupBy("table_name", F.lower("column_name").alias("__c")).agg(
        F.min("column_name").alias("column_name"), F.countDistinct("folder").alias("folders"),
        F.array_sort(F.collect_set("type")).alias("types"))
    out = grouped.join(per_table_folders, "table_name")
    missing = (F.col("__tf") - F.col("folders")).cast("bigint")
    return out.select("table_name", "column_name", F.col("folders").cast("bigint").alias("folders"), "types",
                      missing.alias("missing_in"), ((missing > 0) | (F.size("types") > 1)).alias("drift"))

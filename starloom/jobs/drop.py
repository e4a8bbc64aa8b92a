"""Jobs over CSV drop folders (read from a table of files with the binaryFile schema)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.operators.change_feed import master_changes
from starloom.operators.growing import GrowingWarehouse
from starloom.operators.incremental import FileManifest, cutoffs
from starloom.operators.pipeline import folder_star_rollups, ingest_new_files
from starloom.plans.budget import budget_attainment
from starloom.session import run_folder
from starloom.sources import ingest, landing
from starloom.sources.tables import SourceFolder
from starloom.sources.text_files import write_text_files

CSV_DISCOVER_SQL = r"""
SELECT regexp_extract(path, '^([^/]+/[^/]+)/([^/]+)$', 1) AS folder,
       regexp_extract(path, '^([^/]+/[^/]+)/([^/]+)$', 2) AS file_name, length
FROM landing_files
WHERE regexp_full_match(path, '[^/]+/[^/]+/[^/]+') AND suffix(path, '.csv')
"""

TABLE_NAME_ROUTING_SQL = r"""
WITH d AS (
  SELECT regexp_extract(path, '^([^/]+/[^/]+)/([^/]+)$', 1) AS folder,
         regexp_extract(path, '^([^/]+/[^/]+)/([^/]+)$', 2) AS file_name
  FROM landing_files WHERE regexp_full_match(path, '[^/]+/[^/]+/[^/]+') AND suffix(path, '.csv')),
s AS (SELECT folder, file_name, substr(file_name, 1, length(file_name) - 4) AS stem FROM d),
n AS (SELECT folder, file_name,
        regexp_replace(regexp_replace(regexp_replace(
          CASE WHEN starts_with(stem, 'Acme_') THEN substr(stem, 6) ELSE stem END, '^\s+|\s+$', '', 'g'),
          '[ \-/\\.]', '_', 'g'), '[()]', '', 'g') AS table_name FROM s)
SELECT folder, file_name, table_name,
       COUNT(*) OVER (PARTITION BY folder, lower(table_name)) > 1 AS clash
FROM n
"""


def landing_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The drop folders' files as stored in the ``landing_files`` table."""
    return SourceFolder(spark, source_dir).table("landing_files")


def csv_discover(spark: SparkSession, source_dir: str) -> DataFrame:
    """CSV files a folder load picks up, with their byte length."""
    return landing.discover(landing_table(spark, source_dir)).select("folder", "file_name", "length")


def table_name_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw table each discovered file loads into, and name clashes."""
    routed = landing.route_tables(landing.discover(landing_table(spark, source_dir)))
    return routed.select("folder", "file_name", "table_name", "clash")


def _parsed(spark: SparkSession, source_dir: str, name: str) -> ingest.ParsedDrop:
    return ingest.parse_drop(landing_table(spark, source_dir), stage_path=run_folder(spark, name) + "/parsed")


def csv_parse_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every data cell of every readable CSV file after parsing and NULL tokens."""
    return _parsed(spark, source_dir, "csv_parse_cells").cells


def header_sanitize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Safe, unique column names for every CSV header field."""
    return _parsed(spark, source_dir, "header_sanitize").names


def infer_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The inferred type of every raw CSV column."""
    return _parsed(spark, source_dir, "infer_column_types").types.drop("stored_type")


def bad_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-file record counts; dropped records go to a quarantine table first."""
    folder = run_folder(spark, "bad_line_report")
    drop = ingest.parse_drop(landing_table(spark, source_dir), stage_path=folder + "/parsed")
    ingest.quarantine(drop.files).write.mode("overwrite").parquet(folder + "/quarantine")
    return ingest.bad_line_report(drop.files)


def encoding_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-order mark, UTF-8 validity per line and chosen encoding of every drop file."""
    return landing.encoding_audit(landing_table(spark, source_dir))


def transcode_utf8(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every file as UTF-8 below a fresh output folder; return the texts."""
    texts = landing.transcode(landing_table(spark, source_dir))
    write_text_files(texts, run_folder(spark, "transcode_utf8"))
    return texts


def _ingest_all(spark: SparkSession, source_dir: str, name: str):
    root = run_folder(spark, name)
    drop = ingest.parse_drop(landing_table(spark, source_dir), stage_path=root + "/parsed")
    folders = sorted(r.folder for r in drop.files.select("folder").distinct().collect())
    warehouses = ingest.folder_warehouses(spark, folders, root)
    report = ingest.load_tables(spark, drop, warehouses)
    return drop, warehouses, report


def ingest_csv_folder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every drop folder into its own raw namespace and report each file's outcome."""
    return _ingest_all(spark, source_dir, "ingest_csv_folder")[2]


def raw_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw tables per folder with row counts, after loading every folder."""
    _, warehouses, _ = _ingest_all(spark, source_dir, "raw_inventory")
    return ingest.raw_inventory(spark, warehouses)


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of one raw table that appear, vanish or change type across folders."""
    return ingest.schema_drift(_parsed(spark, source_dir, "schema_drift_report"))


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three sample rows of each table just loaded from the drop folders (as JSON text)."""
    _, warehouses, report = _ingest_all(spark, source_dir, "table_preview")
    loaded = [(r.folder, r.table_name) for r in report.where(F.col("status") == "loaded").collect()]
    return ingest.preview(spark, warehouses, loaded, run_folder(spark, "table_preview"))


def incremental_csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop files become visible in modification-time order over three runs; the
    second run stops before its commit and is repeated. Reports each file once
    with the number of committed runs that loaded it."""
    root = run_folder(spark, "incremental_csv_ingest")
    files = landing_table(spark, source_dir)
    folders = sorted(r.folder for r in landing.discover(files).select("folder").distinct().collect())
    warehouses = ingest.folder_warehouses(spark, folders, root)
    manifest = FileManifest(spark, root + "/manifest")
    for i, cutoff in enumerate(cutoffs(files, "modificationTime", 3)):
        visible = files.where(F.col("modificationTime") <= C.instant(cutoff))
        if i == 1:
            ingest_new_files(spark, visible, manifest, warehouses, f"{root}/stage/{i}a", commit=False)
        report = ingest_new_files(spark, visible, manifest, warehouses, f"{root}/stage/{i}")
        report.write.mode("append").parquet(root + "/reports")
    reports = spark.read.parquet(root + "/reports")
    runs = manifest.entries().groupBy("path").agg(F.count(F.lit(1)).cast("int").alias("runs"),
                                                  F.max("load_run").alias("load_run"))
    keyed = reports.withColumn("path", F.concat_ws("/", "folder", "file_name"))
    return keyed.join(runs, ["path", "load_run"]).select("folder", "file_name", "table_name", "status", "rows", "runs")


def warehouse_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """CSV drop folders -> raw tables -> silver star -> quarterly roll-up, per folder.

    A folder missing a raw table or a required column fails alone; its status
    is recorded next to the others in the run's ``folder_status`` table.
    """
    root = run_folder(spark, "warehouse_end_to_end")
    _, warehouses, _ = _ingest_all(spark, source_dir, "warehouse_end_to_end")
    rollup, faults = folder_star_rollups(spark, warehouses)
    status = [(folder, "failed" if folder in faults else "ok", faults.get(folder)) for folder in sorted(warehouses)]
    spark.createDataFrame(status, "folder string, status string, reason string").write.mode("overwrite").parquet(
        root + "/folder_status")
    if rollup is None:
        return spark.createDataFrame([], "folder string, Year int, Quarter int, total_sales double, total_profit double")
    rollup.write.parquet(root + "/rollup")
    return spark.read.parquet(root + "/rollup")


def warehouse_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take all drop folders into one warehouse in order of arrival, in two runs; returns quarterly
    sales by category and country."""
    files, root = landing_table(spark, source_dir), run_folder(spark, "warehouse_incremental_load")
    warehouse = GrowingWarehouse(spark, root, prefix=root.rsplit("/", 1)[-1].replace("-", "_") + "_")
    arrivals = landing.discover(files).groupBy("folder").agg(F.max("modificationTime").alias("at")).orderBy("at", "folder")
    folders = [r.folder for r in arrivals.collect()]
    first = landing.with_location(files).where(F.col("folder").isin(*folders[:len(folders) // 2]))
    warehouse.load(first.select(*files.columns))
    warehouse.load(files)
    return warehouse.quarterly_sales()


def budget_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales of each territory against the budget of the same drop folder."""
    return budget_attainment(_parsed(spark, source_dir, "budget_vs_actual"))


def export_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master-data keys that each drop folder adds, changes or removes when its files replace the raw tables."""
    arrivals = landing.discover(landing_table(spark, source_dir)).groupBy("folder").agg(
        F.max("modificationTime").alias("arrived"))
    return master_changes(_parsed(spark, source_dir, "export_change_feed"), arrivals)

"""The same columns of many CSV files as one table.

Files that hold the same kind of rows (yearly sales, one customer export for each drop
folder) order and name their columns as they like. Here each row finds its values through
its own file's header, so a whole drop is one plan, however many files it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.plans.models import SALES_SHARD_TYPES
from starloom.sources import csv_text
from starloom.sources.ingest import ParsedDrop, file_status
from starloom.sources.tables import REQUIRED_COLUMNS

# Raw CSV table names (in lower case) that hold each source; sales have one table for each shard.
SALES_TABLE_PREFIX = "sales_"
RAW_CSV_TABLES = {
    "customer_master": "customers",
    "product_master": "products",
    "product_subcategories": "product_subcategories",
    "product_categories": "product_categories",
    "territories": "territories",
    "calendar_days": "calendar",
}


def column_types(source: str) -> dict[str, str]:
    """The columns that the silver models read from a source, with their types."""
    if source == "order_lines":
        return dict(SALES_SHARD_TYPES)
    return {c: "bigint" if c.endswith("Key") else "double" if c in ("ProductPrice", "ProductCost") else "string"
            for c in REQUIRED_COLUMNS[source]}


def holds(source: str) -> Column:
    """Whether a raw table holds rows of ``source``, by its name."""
    name = F.lower("table_name")
    return name.startswith(SALES_TABLE_PREFIX) if source == "order_lines" else name == RAW_CSV_TABLES[source]


def _fitted(text: Column, kind: str) -> Column:
    """``text`` as ``kind``, or NULL; 2.0 is a whole number, 1.5 is not."""
    if kind == "string":
        return text
    if kind == "double":
        return F.when(text.rlike(csv_text.DOUBLE_PATTERN), text.try_cast("double"))
    return F.regexp_extract(text, r"^([+-]?\d+)(\.0*)?\z", 1).try_cast("bigint")


def rows_across(drop: ParsedDrop, tables: Column, types: Mapping[str, str],
                null_tokens: Sequence[str] = csv_text.DEFAULT_NULL_TOKENS) -> DataFrame:
    """Columns ``types`` of all loaded files whose table name meets ``tables``, with their ``folder``.

    Names are matched ignoring case; a file without a column has NULLs in it. A value that does
    not fit its type is NULL, and ``misfit`` is then true. Folders with clashing table names
    have no rows.
    """
    at = {name: name.lower() for name in types}
    places = (drop.names.where(F.lower("column_name").isin(*at.values())).groupBy("folder", "file_name")
              .agg(F.map_from_entries(F.collect_list(F.struct(F.lower("column_name"), "position"))).alias("places")))
    status = file_status(drop.files)
    clashing = status.where("clash").select("folder").distinct()
    files = (status.where((F.col("status") == "loaded") & tables).join(clashing, "folder", "left_anti")
             .select("folder", "file_name").join(places, ["folder", "file_name"]))
    rows = drop.rows.join(files, ["folder", "file_name"])
    texts = rows.select("folder", *[
        csv_text.null_token(F.get("fields", F.element_at("places", F.lit(low)) - 1), null_tokens).alias(name)
        for name, low in at.items()])
    values = {name: _fitted(F.col(name), kind) for name, kind in types.items()}
    misfit = F.lit(False)
    for name, kind in types.items():
        if kind != "string":
            misfit = misfit | (F.col(name).isNotNull() & values[name].isNull())
    return texts.select("folder", *[v.alias(name) for name, v in values.items()], misfit.alias("misfit"))


def source_rows(drop: ParsedDrop, source: str) -> DataFrame:
    """All rows of one of the silver models' sources, over every folder."""
    return rows_across(drop, holds(source), column_types(source))


def folder_faults(drop: ParsedDrop, sources: Sequence[str] = tuple(REQUIRED_COLUMNS)) -> dict[str, str]:
    """Folders that can't be loaded into ``sources``, each with the reason.

    These are folders whose files map to one table name, whose tables lack a required column,
    or whose sales lines have an invalid order date or a value that does not fit. Only file and
    column names and the folders found reach the driver.
    """
    headers: dict[tuple[str, str], set[str]] = {}
    for r in drop.names.select("folder", "file_name", F.lower("column_name").alias("name")).collect():
        headers.setdefault((r.folder, r.file_name), set()).add(r.name)
    faults: dict[str, str] = {}
    of = F.concat(*[F.when(holds(s), F.lit(s)).otherwise(F.lit("")) for s in sources])
    for r in file_status(drop.files).withColumn("source", of).orderBy("folder", "file_name").collect():
        if r.clash:
            faults.setdefault(r.folder, f"several files map to table {r.table_name}")
        elif r.source and r.status == "loaded":
            missing = [c for c in column_types(r.source) if c.lower() not in headers[(r.folder, r.file_name)]]
            if missing:
                faults.setdefault(r.folder, f"{r.file_name} lacks {', '.join(missing)}")
    if "order_lines" in sources:
        complete = F.col("OrderDate").isNotNull() & F.col("ProductKey").isNotNull() & F.col("CustomerKey").isNotNull()
        wrong = F.col("misfit") | (complete & C.parse_date("OrderDate").isNull())
        for r in source_rows(drop, "order_lines").where(wrong).select("folder").distinct().collect():
            faults.setdefault(r.folder, "a sales line has an invalid order date or number")
    return faults

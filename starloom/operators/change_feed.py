"""Which master-data rows a new drop folder adds, changes or removes.

A folder's file replaces the raw table of its name. The difference of both tables is
found from fingerprints: one for each key and column (of its distinct values) and one
for the key's distinct rows. Rows are dealt out by key once, with a hash in place of each
value, in parts small enough for a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.layout import dealt_by
from starloom.sources import csv_text
from starloom.sources.ingest import ParsedDrop, file_status

MASTER_TABLES = {
    "Customers": "CustomerKey",
    "Products": "ProductKey",
    "Product_Subcategories": "ProductSubcategoryKey",
    "Product_Categories": "ProductCategoryKey",
    "Territories": "SalesTerritoryKey",
}
ROWS_PER_TASK = 1 << 15  # a row counts once for each of its columns
_WHOLE_ROW = ""  # stands for the row among its columns; no column has an empty name


def table_versions(drop: ParsedDrop, arrivals: DataFrame, tables: Mapping[str, str] = MASTER_TABLES) -> DataFrame:
    """The files that replace one of ``tables``, each with the folder that ``next`` replaces it.

    Files that were not loaded or lack the key column, and folders with clashing table
    names, replace nothing. ``arrivals`` orders the folders (``folder``, ``arrived``).
    """
    known = F.create_map(*[F.lit(v) for name, key in tables.items() for v in (name.lower(), name)])
    keys = F.create_map(*[F.lit(v) for name, key in tables.items() for v in (name, key.lower())])
    status = file_status(drop.files)
    clashing = status.where("clash").select("folder").distinct()
    columns = drop.names.groupBy("folder", "file_name").agg(
        F.array_sort(F.collect_list(F.struct(F.lower("column_name").alias("name"), "position"))).alias("columns"))
    files = (status.where("status = 'loaded'").withColumn("table_name", known[F.lower("table_name")])
             .where("table_name IS NOT NULL").join(clashing, "folder", "left_anti").join(arrivals, "folder")
             .join(columns, ["folder", "file_name"])
             .withColumn("key_at", F.get(F.filter(
                 "columns", lambda c: c["name"] == keys[F.col("table_name")]), 0)["position"])
             .where("key_at IS NOT NULL"))
    order = Window.partitionBy("table_name").orderBy("arrived", "folder")
    return files.select("folder", "file_name", "table_name", "columns", "key_at", F.lead("folder").over(order).alias("next"))


def key_states(drop: ParsedDrop, versions: DataFrame,
               null_tokens: Sequence[str] = csv_text.DEFAULT_NULL_TOKENS) -> DataFrame:
    """Fingerprints of every key of every table version, by column name; NULL keys are left out.

    A column without any value has none, as if it were missing.
    """
    def value(position: Column) -> Column:
        return csv_text.null_token(F.get("fields", position - 1), null_tokens)

    filled = F.filter(F.transform("columns", lambda c: F.struct(c["name"].alias("name"), value(c["position"]).alias("value"))),
                      lambda c: c["value"].isNotNull())
    hashed = F.transform(filled, lambda c: F.struct(c["name"].alias("name"), F.xxhash64(c["value"]).alias("value")))
    rows = (drop.rows.join(versions, ["folder", "file_name"])
            .select("folder", "table_name", "next", value(F.col("key_at")).alias("key_value"), hashed.alias("cells"))
            .where("key_value IS NOT NULL"))
    rows = dealt_by(rows, "table_name", "key_value", per_task=ROWS_PER_TASK)
    whole = F.struct(F.lit(_WHOLE_ROW).alias("name"), F.xxhash64("cells").alias("value"))
    key = ["folder", "table_name", "next", "key_value"]
    values = (rows.select(*key, F.explode(F.array_append("cells", whole)).alias("cell"))
              .groupBy(*key, "cell.name", "cell.value").agg(F.count(F.lit(1)).alias("rows")))
    prints = values.groupBy(*key, "name").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("print"), F.sum("rows").alias("rows"))
    state = prints.groupBy(*key).agg(
        F.max(F.when(F.col("name") == _WHOLE_ROW, F.col("rows"))).alias("rows"),
        F.map_from_entries(F.collect_list(F.struct("name", F.struct("print", "rows")))).alias("columns"))
    # Some rows without a value: NULL is one of the column's values.
    return state.withColumn("columns", F.transform_values("columns", lambda _, c: F.struct(
        c["print"].alias("print"), (c["rows"] < F.col("rows")).alias("has_null")))).drop("rows")


def master_changes(drop: ParsedDrop, arrivals: DataFrame, tables: Mapping[str, str] = MASTER_TABLES) -> DataFrame:
    """``added``, ``removed`` and ``changed`` keys of each table for every folder that replaces it.

    The first load of a table adds all its keys. Repeated rows and the order of rows and
    columns don't matter. ``changed_columns`` names the columns whose set of values differs;
    it is empty when only their combination does.
    """
    states = key_states(drop, table_versions(drop, arrivals, tables))
    # Each state is new in its own folder and old in the one that replaces it.
    sides = F.array(*[F.struct(F.col(c).alias("folder"), F.lit(c == "folder").alias("is_new")) for c in ("folder", "next")])
    both = (states.select("table_name", "key_value", "columns", F.inline(sides)).where("folder IS NOT NULL")
            .groupBy("folder", "table_name", "key_value").agg(
                F.first(F.when(~F.col("is_new"), F.col("columns")), ignorenulls=True).alias("old"),
                F.first(F.when(F.col("is_new"), F.col("columns")), ignorenulls=True).alias("new")))
    names = F.array_union(F.map_keys("old"), F.map_keys("new"))
    differing = F.sort_array(F.filter(names, lambda n: ~F.col("old")[n].eqNullSafe(F.col("new")[n])))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.array_contains(differing, _WHOLE_ROW), "changed"))
    return (both.withColumn("change", change).where("change IS NOT NULL")
            .select("folder", "table_name", "key_value", "change",
                    F.when(F.col("change") == "changed", F.array_remove(differing, _WHOLE_ROW)).alias("changed_columns")))

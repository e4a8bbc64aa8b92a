"""CSV files of any size, parsed in chunks by many tasks.

A line feed ends a record unless it lies in a quoted field, and that depends on all text
before it. Each line is therefore read twice, as if it began outside and inside a quoted
field. What the lines of a chunk do to either beginning is combined within the chunk; the
chunks' few results are combined in file order; then every line knows how it really begins. No
task ever holds more than a chunk, and cells, types and counts are those of
:func:`starloom.sources.ingest.parse_drop`, which takes a whole file as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources import csv_text, landing
from starloom.sources.ingest import ParsedDrop

# A line, with a comma before it, that ends within a quoted field.
_WHOLE_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|(?=,|\z))'
ENDS_OPEN = rf'(?s)^(?:,{_WHOLE_FIELD})*+,"[^"]*+(?:""[^"]*+)*+\z'

CHUNK = ("path", "chunk")


def _combined(rows: DataFrame, window: Window, from_outside: Column, from_inside: Column, names: tuple[str, str]) -> DataFrame:
    """Add the state after each row and all before it, if the first one began outside and inside a quoted field.

    A row either forces a state, keeps it or turns it over; only turns since the last forced state count.
    """
    turns = F.sum((from_outside & ~from_inside).cast("int")).over(window)
    rows = rows.withColumn("__turns", turns)
    forced = F.when(from_outside == from_inside, F.struct(from_outside.alias("state"), F.col("__turns").alias("at")))
    rows = rows.withColumn("__forced", F.last(forced, ignorenulls=True).over(window))
    odd = (F.col("__turns") - F.coalesce(F.col("__forced.at"), F.lit(0))) % 2 == 1
    for name, start in zip(names, (False, True)):
        rows = rows.withColumn(name, F.coalesce(F.col("__forced.state"), F.lit(start)) != odd)
    return rows.drop("__turns", "__forced")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every CSV file below ``root`` with their chunk, state and record number for both beginnings."""
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
            .text(root))
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = text.select(path.alias("path"), F.col("_metadata.file_block_start").alias("chunk"),
                        F.col("_metadata.file_size").alias("size"),
                        F.monotonically_increasing_id().alias("place"), "value")
    ends = [F.concat(F.lit(begin), F.col("value")).rlike(ENDS_OPEN) for begin in (",", ',"')]
    lines = lines.withColumns({"from_outside": ends[0], "from_inside": ends[1]})
    order = Window.partitionBy(*CHUNK).orderBy("place")
    lines = _combined(lines, order.rowsBetween(Window.unboundedPreceding, 0), F.col("from_outside"), F.col("from_inside"), ("open0", "open1"))
    for k in (0, 1):
        lines = lines.withColumn(f"starts{k}", ~F.lag(f"open{k}", 1, bool(k)).over(order))
        lines = lines.withColumn(f"number{k}", F.sum(F.col(f"starts{k}").cast("long")).over(order))
    return lines.withColumn("line", F.row_number().over(order).cast("long")).drop("from_outside", "from_inside")


def _chunks(lines: DataFrame) -> DataFrame:
    """How each chunk really begins, the records and lines before it, and its file's encoding.

    ``unclosed`` is the number of a record whose quoted field runs to the end of the file, over a last line feed.
    """
    last = F.struct("open0", "open1", "number0", "number1", "line")
    chunks = lines.groupBy(*CHUNK).agg(
        F.max_by(last, "place").alias("last"), F.bool_and(F.is_valid_utf8("value")).alias("valid"),
        F.max("size").alias("size"), F.sum(F.octet_length("value") + 1).alias("bytes")).select("*", "last.*").drop("last")
    in_file = Window.partitionBy("path").orderBy("chunk")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    chunks = _combined(chunks, in_file.rowsBetween(Window.unboundedPreceding, 0), F.col("open0"), F.col("open1"), ("after", "_"))
    chunks = chunks.withColumn("inside", F.lag("after", 1, False).over(in_file))
    records = F.when(F.col("inside"), F.col("number1")).otherwise(F.col("number0"))
    whole = Window.partitionBy("path")
    # Bytes that the lines and the line feeds between them don't account for: a last line feed, and 3 of a byte-order mark.
    rest = F.max("size").over(whole) - F.sum("bytes").over(whole) + 1
    open_end = F.max(F.struct("chunk", "after")).over(whole)["after"] & (rest % 3 == 1)
    return chunks.withColumn("records", records).select(
        *CHUNK, "inside", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("records_before"),
        F.coalesce(F.sum("line").over(before), F.lit(0)).alias("lines_before"),
        F.min("valid").over(whole).alias("valid"), F.when(open_end, F.sum("records").over(whole)).alias("unclosed"))


def read_records(spark: SparkSession, root: str, stage_path: str) -> DataFrame:
    """Every record below ``root``: ``path``, ``chunk``, ``record`` (from 1), ``line_no`` where it begins,
    ``encoding`` and ``text``. Only records over several lines are shuffled once more to be joined."""
    _lines(spark, root).write.parquet(f"{stage_path}/lines")
    lines = spark.read.parquet(f"{stage_path}/lines")
    lines = lines.join(_chunks(lines), list(CHUNK))
    real = lambda name: F.when(F.col("inside"), F.col(f"{name}1")).otherwise(F.col(f"{name}0"))
    lines = lines.select(
        *CHUNK, "valid", "unclosed", "value", (F.col("lines_before") + F.col("line")).alias("line_no"),
        (F.col("records_before") + real("number")).alias("record"), (real("starts") & ~real("open")).alias("alone"))
    parts = lines.where(~F.col("alone")).groupBy("path", "record").agg(
        F.min("chunk").alias("chunk"), F.first("valid").alias("valid"), F.first("unclosed").alias("unclosed"),
        F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("parts"))
    joined = parts.select("path", "chunk", "valid", "record", F.col("parts")[0]["line_no"].alias("line_no"),
                          F.concat(F.array_join(F.transform("parts", lambda p: p["value"]), "\n"), F.when(
                              F.col("record") == F.col("unclosed"), "\n").otherwise("")).alias("value"))
    every = lines.where("alone").select(*joined.columns).unionByName(joined)
    text = F.when(F.col("valid"), F.col("value")).otherwise(F.decode(F.col("value").cast("binary"), "ISO-8859-1"))
    return every.select(*CHUNK, "record", "line_no", F.when(F.col("valid"), "utf-8").otherwise("iso-8859-1").alias("encoding"),
                        F.regexp_replace(text, r"\r\z", "").alias("text"))


def parse_root(spark: SparkSession, root: str, stage_path: str, prefix: str = "Acme_") -> ParsedDrop:
    """Parse all CSV files of the drop folders below ``root``, however large, ready for
    :func:`starloom.sources.ingest.load_tables`.

    Records with too many fields are stored in ``<stage_path>/dropped`` with their line numbers.
    """
    base = root.rstrip("/")
    top = base.rsplit("/", 1)[-1]
    routed = landing.route_tables(landing.discover(landing.read_drop_root(spark, root).drop("content")), prefix)
    relative = F.concat(F.lit(f"{top}/"), F.substring_index("path", f"/{top}/", -1))
    records = read_records(spark, root, stage_path).withColumn("path", relative)
    records.withColumn("fields", csv_text.split_fields(F.col("text"))).write.parquet(f"{stage_path}/records")
    records = spark.read.parquet(f"{stage_path}/records")
    headers = records.where("text != ''").groupBy("path").agg(F.min(F.struct("record", "fields")).alias("first")).select(
        "path", F.col("first.record").alias("header_at"), F.col("first.fields").alias("header"))

    data = records.where("text != ''").join(headers, "path").where(F.col("record") > F.col("header_at"))
    missing = F.size("header") - F.size("fields")
    data = data.join(routed.select("path", "folder", "file_name"), "path").withColumn("missing", missing)
    data.where("missing < 0").select("folder", "file_name", "line_no", F.col("text").alias("record")).write.parquet(
        f"{stage_path}/dropped")
    kept = data.where("missing >= 0")
    before = kept.groupBy(*CHUNK).agg(F.count(F.lit(1)).alias("n")).withColumn("rows_before", F.coalesce(F.sum("n").over(
        Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("n")
    place = F.row_number().over(Window.partitionBy(*CHUNK).orderBy("record"))
    padded = F.concat(F.col("fields").cast("array<string>"), F.array_repeat(F.lit(None).cast("string"), F.col("missing")))
    kept = kept.withColumn("place", place).join(before, list(CHUNK))
    rows = kept.select((F.col("rows_before") + F.col("place")).cast("long").alias("row_no"), padded.alias("fields"),
                       "folder", "file_name")
    rows.write.partitionBy("folder", "file_name").parquet(f"{stage_path}/rows")

    counts = data.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("missing") >= 0).alias("kept"),
        F.count_if(F.col("missing") < 0).alias("dropped"), F.count_if(F.col("missing") > 0).alias("padded"))
    blank = records.groupBy("path").agg(F.first("encoding").alias("encoding"), F.count_if(F.col("text") == "").alias("blank"))
    files = routed.join(blank, "path", "left").join(headers.drop("header_at"), "path", "left").join(counts, "path", "left")
    files = files.fillna(0, ["records", "kept", "dropped", "padded", "blank"]).fillna("utf-8", ["encoding"])
    files.write.parquet(f"{stage_path}/files")
    return ParsedDrop.staged(spark, stage_path)

"""Drop folders of CSV files: discovery, table routing and text encodings.

A drop folder is read as a DataFrame with the ``binaryFile`` schema
``(path, modificationTime, length, content)``, one row per file, either with
:func:`read_drop_root` or from a table that already has those columns. Paths
are relative, ``<root>/<folder>/<file>``; the *folder* of a file is its
``<root>/<folder>`` prefix. All decoding is done with JVM-side functions on the
raw bytes: ``is_valid_utf8`` decides the encoding and ISO-8859-1 decoding maps
every byte to one character, so no byte is ever lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A file directly inside a drop folder: <root>/<folder>/<name>.
FILE_IN_FOLDER = r"^([^/]+/[^/]+)/([^/]+)$"

UTF8_BOM_HEX = "EFBBBF"


def read_drop_root(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Every file below ``root`` as ``(path, modificationTime, length, content)``.

    ``path`` is made relative to the parent of ``root`` so it reads
    ``<root name>/<folder>/<file>``. Spark's reader leaves out files without a byte; these are
    listed by the driver and added.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(root)
    df = df.select("path", "modificationTime", "length", "content").unionByName(_blank_files(spark, root, recursive))
    base = root.rstrip("/")
    parent = base.rsplit("/", 1)[0] if "/" in base else ""
    rel = F.regexp_replace(F.col("path"), r"^file:", "")
    rel = F.regexp_replace(rel, "^" + _regex_quote(parent.replace("file:", "")) + "/", "") if parent else rel
    return df.select(rel.alias("path"), "modificationTime", "length", "content")


def _blank_files(spark: SparkSession, root: str, recursive: bool) -> DataFrame:
    """Files of zero bytes below ``root``, with the columns of Spark's ``binaryFile`` reader."""
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found, blank = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(top, recursive), []
    while found.hasNext():
        file = found.next()
        if file.getLen() == 0:
            blank.append((file.getPath().toString(), file.getModificationTime() * 1000))
    return spark.createDataFrame(blank, "path string, at long").select(
        "path", F.timestamp_micros("at").alias("modificationTime"), F.lit(0).cast("long").alias("length"),
        F.lit(b"").alias("content"))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def with_location(files: DataFrame) -> DataFrame:
    """Add ``folder`` and ``file_name`` for files directly inside a drop folder (else NULL)."""
    in_folder = F.col("path").rlike(FILE_IN_FOLDER)
    return files.withColumns({
        "folder": F.when(in_folder, F.regexp_extract("path", FILE_IN_FOLDER, 1)),
        "file_name": F.when(in_folder, F.regexp_extract("path", FILE_IN_FOLDER, 2)),
    })


def discover(files: DataFrame, extension: str = ".csv") -> DataFrame:
    """Files a folder load picks up: directly in a folder, name ending in ``extension``
    (case-sensitive). Sub-folders and other extensions are skipped; zero-byte files
    are listed."""
    located = with_location(files)
    return located.where(F.col("file_name").isNotNull() & F.col("file_name").endswith(extension))


def sanitize_name(name: Column) -> Column:
    """Trim surrounding white space; turn space, '-', '/', '\\' and '.' into '_'; delete
    parentheses; keep case."""
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    return F.regexp_replace(F.regexp_replace(trimmed, r"[ \-/\\.]", "_"), r"[()]", "")


def route_tables(discovered: DataFrame, prefix: str = "Acme_", extension: str = ".csv") -> DataFrame:
    """The raw table each discovered file loads into, and whether names clash.

    The extension is dropped, then one leading ``prefix``, then the rest is
    sanitized. ``clash`` marks files of one folder whose table names are equal
    ignoring case.
    """
    stem = F.expr(f"substring(file_name, 1, length(file_name) - {len(extension)})")
    if prefix:
        stem = F.when(stem.startswith(prefix), F.substring(stem, len(prefix) + 1, 1 << 30)).otherwise(stem)
    routed = discovered.withColumn("table_name", sanitize_name(stem))
    w = Window.partitionBy("folder", F.lower("table_name"))
    return routed.withColumn("clash", F.count(F.lit(1)).over(w) > 1)


def _body(content: Column) -> Column:
    """The bytes after a leading UTF-8 byte-order mark."""
    has_bom = F.substring(content, 1, 3) == F.unhex(F.lit(UTF8_BOM_HEX))
    return F.when(has_bom, F.expr("substring(content, 4)")).otherwise(content)


def with_encoding(files: DataFrame, fallback: str = "ISO-8859-1") -> DataFrame:
    """Add ``has_bom``, ``valid_utf8``, ``encoding`` and the decoded ``text``.

    ``text`` is UTF-8 without its byte-order mark when the rest is valid UTF-8,
    otherwise the whole file decoded with ``fallback`` (ISO-8859-1 keeps every
    byte; a caller may ask for another charset Spark's ``decode`` knows, such
    as UTF-16 for exports that start with a UTF-16 byte-order mark).
    """
    content = F.col("content")
    has_bom = F.substring(content, 1, 3) == F.unhex(F.lit(UTF8_BOM_HEX))
    body = _body(content)
    valid = F.is_valid_utf8(body.cast("string"))
    return files.withColumns({
        "has_bom": has_bom,
        "valid_utf8": valid,
        "encoding": F.when(valid, F.lit("utf-8")).otherwise(F.lit(fallback.lower())),
        "text": F.when(valid, body.cast("string")).otherwise(F.decode(content, fallback)),
    })


def encoding_audit(files: DataFrame) -> DataFrame:
    """Byte-order mark, line counts, UTF-8 validity per line and the encoding a load uses.

    Lines are split on LF over the ISO-8859-1 view of the bytes (one character
    per byte), so each line's bytes can be re-encoded exactly and checked.
    """
    content = F.col("content")
    raw = F.decode(content, "ISO-8859-1")
    parts = F.split(raw, "\n", -1)
    lines = F.when(F.length(raw) == 0, F.array().cast("array<string>")).when(
        raw.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    body_text = F.decode(_body(content), "ISO-8859-1")
    bom = F.substring(content, 1, 3) == F.unhex(F.lit(UTF8_BOM_HEX))
    invalid = F.size(F.filter(lines, lambda ln: ~F.is_valid_utf8(F.encode(ln, "ISO-8859-1").cast("string"))))
    return (files.select("path", bom.alias("has_bom"), F.size(lines).cast("bigint").alias("lines"),
                         invalid.cast("bigint").alias("invalid_lines"),
                         body_text.rlike(r"^[\x00-\x7F]*\z").alias("ascii_only"))
            .select("path", "has_bom", "lines", "invalid_lines", (F.col("invalid_lines") == 0).alias("valid_utf8"),
                    "ascii_only",
                    F.when(F.col("invalid_lines") == 0, "utf-8").otherwise("iso-8859-1").alias("encoding")))


def transcode(files: DataFrame) -> DataFrame:
    """``path``, ``source_encoding`` and the file's text as UTF-8 (see :func:`with_encoding`)."""
    return with_encoding(files).select("path", F.col("encoding").alias("source_encoding"), "text")

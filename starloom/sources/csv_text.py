"""Quote-aware CSV parsing as Spark column expressions.

Each file's decoded text is split into records with one regular expression
that understands ``"`` quoting (so a quoted field may span lines), then each
record into fields with another. Both patterns use only possessive
quantifiers over character classes, so the JVM regex engine runs them without
backtracking or deep recursion even over fields several KB long.

The parse of one file stays inside that file's row (array functions), so it
needs no window and no shuffle; files are spread over tasks as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.landing import sanitize_name

# One field. Only a quote mark at its start quotes it; the quoted part may hold commas,
# newlines and "" escapes, and without a closing mark it runs to the end of the text.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"?+'
_FIELD = rf'(?:{_QUOTED}[^,\n]*+|[^",\n][^,\n]*+)?+'

# A record: fields up to a line feed or the end of the text.
RECORD_PATTERN = rf'({_FIELD}(?:,{_FIELD})*+)(?:\n|\z)'

# A field after its comma (one is put before every record first).
FIELD_PATTERN = rf',({_QUOTED}[^,]*+|[^,]*+)'

# The quoted part of a field, and what follows it.
UNQUOTE_PATTERN = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?+(.*)\z'

# Text read as NULL (exact, case-sensitive match).
DEFAULT_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                       "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# Whole-value patterns of the inferred raw types.
BIGINT_PATTERN = r"^[+-]?\d+\z"
DOUBLE_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z|^(?i)[+-]?(inf|infinity|nan)\z"
BOOLEAN_VALUES = ("True", "False", "TRUE", "FALSE", "true", "false")


def split_records(text: Column) -> Column:
    """Array of records (carriage returns before line ends removed)."""
    found = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    records = F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0)))
    return F.transform(records, lambda r: F.regexp_replace(r, r"\r\z", ""))


def split_fields(record: Column) -> Column:
    """Array of unquoted field texts of one record."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(f.startswith('"'), F.concat(
        F.replace(F.regexp_extract(f, UNQUOTE_PATTERN, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(f, UNQUOTE_PATTERN, 2))).otherwise(f))


def parse_files(decoded: DataFrame) -> DataFrame:
    """Per file: header fields, kept data rows and record counts.

    Input needs ``folder``, ``file_name`` and ``text``. Output adds
    ``header`` (raw names), ``rows`` (kept records, short ones padded with NULL),
    the counts ``records``, ``kept``, ``dropped``, ``padded``, ``blank``, and,
    only for files that dropped records, ``dropped_records`` (record index and
    text of each) and ``record_lines`` (lines taken by every record, from which
    the file line of a dropped record follows).
    A file without any non-blank record has a NULL header.
    """
    # A byte-order mark is no part of the first name, also where the rest is not UTF-8.
    mark = F.when(F.col("encoding") == "utf-8", "\ufeff").otherwise("\u00ef\u00bb\u00bf")
    text = F.when(F.startswith("text", mark), F.substring(F.col("text"), F.length(mark) + 1, F.length("text"))).otherwise(
        F.col("text"))
    staged = decoded.select("*", split_records(text).alias("__recs"))
    recs = F.col("__recs")
    indexed = F.transform(recs, lambda r, i: F.struct(i.alias("idx"), r.alias("rec")))
    staged = staged.select("*", F.size(recs).alias("__n"),
                           F.filter(indexed, lambda x: x["rec"] != F.lit("")).alias("__nb"))
    header = F.when(F.size("__nb") > 0, split_fields(F.element_at("__nb", 1)["rec"]))
    data = F.transform(F.slice("__nb", 2, F.greatest(F.size("__nb") - 1, F.lit(0))),
                       lambda x: F.struct(x["idx"].alias("idx"), x["rec"].alias("rec"),
                                          split_fields(x["rec"]).alias("fields")))
    staged = staged.select("*", header.alias("header"), data.alias("__data"))
    width = F.size("header")
    kept = F.transform(F.filter("__data", lambda x: F.size(x["fields"]) <= width), lambda x: x["fields"])
    rows = F.transform(kept, lambda f: F.when(F.size(f) < width, F.concat(
        f.cast("array<string>"), F.array_repeat(F.lit(None).cast("string"), width - F.size(f)))).otherwise(f))
    dropped = F.filter("__data", lambda x: F.size(x["fields"]) > width)
    any_dropped = F.size(dropped) > 0
    return staged.select(
        *[c for c in decoded.columns if c not in ("content", "text")], "header",
        rows.alias("rows"),
        F.size("__data").cast("bigint").alias("records"),
        F.size(kept).cast("bigint").alias("kept"),
        F.size(dropped).cast("bigint").alias("dropped"),
        F.size(F.filter("__data", lambda x: F.size(x["fields"]) < width)).cast("bigint").alias("padded"),
        (F.col("__n") - F.size("__nb")).cast("bigint").alias("blank"),
        F.when(any_dropped, F.transform(dropped, lambda x: F.struct(x["idx"].alias("idx"), x["rec"].alias("rec"))))
        .alias("dropped_records"),
        F.when(any_dropped, F.transform(recs, lambda r: F.size(F.split(r, "\n", -1)))).alias("record_lines"))


def unique_names(names: Column) -> Column:
    """An array of names where one already taken (ignoring case) gets the next free ``_2``, ``_3``, ..."""
    def add(taken: Column, name: Column) -> Column:
        lower = F.transform(taken, F.lower)
        free = F.filter(F.sequence(F.lit(2), F.size(taken) + 2), lambda k: ~F.array_contains(
            lower, F.lower(F.concat(name, F.lit("_"), k.cast("string")))))
        return F.array_append(taken, F.when(F.array_contains(lower, F.lower(name)), F.concat(
            name, F.lit("_"), free[0].cast("string"))).otherwise(name))

    return F.aggregate(names, F.array().cast("array<string>"), add)


def header_names(parsed: DataFrame) -> DataFrame:
    """One row per header field: position, raw name and the safe, unique column name."""
    named = F.arrays_zip(F.col("header").alias("raw_name"),
                         unique_names(F.transform("header", sanitize_name)).alias("column_name"))
    return (parsed.where(F.col("header").isNotNull())
            .select("folder", "file_name", F.posexplode(named).alias("pos", "field"))
            .select("folder", "file_name", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("field")["raw_name"].alias("raw_name"), F.col("field")["column_name"].alias("column_name")))


def null_token(value: Column, tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> Column:
    """NULL when ``value`` equals one of ``tokens`` exactly."""
    return F.when(~value.isin(*tokens), value)


def record_rows(parsed: DataFrame) -> DataFrame:
    """Kept records one per row: (folder, file_name, row_no, fields), row_no from 1."""
    rows = parsed.select("folder", "file_name", F.posexplode("rows").alias("r", "fields"))
    return rows.select("folder", "file_name", (F.col("r") + 1).cast("bigint").alias("row_no"), "fields")


def cells(rows: DataFrame, names: DataFrame, tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Every data cell: (folder, file_name, row_no, column_name, value), from :func:`record_rows`."""
    exploded = rows.select("folder", "file_name", "row_no", F.posexplode("fields").alias("p", "value"))
    named = exploded.join(names.select("folder", "file_name", (F.col("position") - 1).alias("p"), "column_name"),
                          ["folder", "file_name", "p"])
    return named.select("folder", "file_name", "row_no", "column_name",
                        null_token(F.col("value"), tokens).alias("value"))


# What a value rules out for its column.
_NOT_INT, _NOT_STORED, _NOT_DOUBLE, _NOT_BOOL = 1, 2, 4, 8


def _ruled_out(value: Column) -> Column:
    """The sum of what ``value`` rules out; NULL for NULL."""
    whole = F.when(value.try_cast("bigint").isNull(), _NOT_BOOL + _NOT_STORED).otherwise(_NOT_BOOL)
    return F.when(value.isNotNull(), F.when(value.rlike(BIGINT_PATTERN), whole).when(
        value.rlike(DOUBLE_PATTERN), _NOT_INT + _NOT_BOOL).when(
        value.isin(*BOOLEAN_VALUES), _NOT_INT + _NOT_DOUBLE).otherwise(_NOT_INT + _NOT_DOUBLE + _NOT_BOOL))


def infer_types(rows: DataFrame, names: DataFrame, tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Type of each (folder, file_name, column_name) from its non-NULL values, from :func:`record_rows`.

    bigint when all are signed digits, else double when all are decimal numbers
    (or inf/nan spellings), else boolean when all are True/False spellings,
    else string; a column with no value is string. ``stored_type`` is the type that
    holds every value: string where a whole number is out of the bigint range.
    """
    # Each value is looked at once, within its row; only small numbers are grouped, and names joined to the result.
    ruled_out = F.transform("fields", lambda f: _ruled_out(null_token(f, tokens)))
    file = ("folder", "file_name")
    found = rows.select(*file, F.posexplode(ruled_out).alias("p", "out")).groupBy(*file, "p").agg(F.bit_or("out").alias("out"))
    named = names.select(*file, (F.col("position") - 1).alias("p"), "column_name").distinct()
    out = F.col("out")
    kind = (F.when(out.isNull(), "string").when(out.bitwiseAND(_NOT_INT) == 0, "bigint")
            .when(out.bitwiseAND(_NOT_DOUBLE) == 0, "double").when(out.bitwiseAND(_NOT_BOOL) == 0, "boolean").otherwise("string"))
    stored = F.when((kind == "bigint") & (out.bitwiseAND(_NOT_STORED) > 0), "string").otherwise(kind)
    return found.join(named, [*file, "p"]).select(*file, "column_name", kind.alias("type"), stored.alias("stored_type"))


def typed_value(value: Column, kind: str) -> Column:
    """Cast raw text to an inferred type (NULL when it does not fit)."""
    if kind == "bigint":
        return value.try_cast("bigint")
    if kind == "double":
        low = F.lower(value)
        return (F.when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
                .when(low.isin("-inf", "-infinity"), F.lit(float("-inf")))
                .when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
                .otherwise(value.try_cast("double")))
    if kind == "boolean":
        return F.when(value.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(value) == "true")
    return value

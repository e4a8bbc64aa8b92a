"""Change history: type 2 versions, type 1 upserts and corrected fact lines.

Latest-state selection takes the maximum of a struct that starts with the
timestamp (``max(struct(ts, row...))``) rather than a ``row_number`` window: an
aggregate combines partially on every task, so a key that receives a large
share of all changes never lands whole in one task, and ties on the timestamp
resolve to the same row however often a stage is recomputed after a lost
executor. Type 2 versioning
needs order within a key; its windows run per (key, day) with small
per-bucket summaries carrying state across days.

Merges take the stored rows of the keys that changed and return their new
content; :class:`starloom.operators.bucketed.BucketedTable` feeds them only
the hash buckets holding those keys and rewrites only those buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.operators.layout import tasks_for
from starloom.plans import models

CUSTOMER_ATTRIBUTES = ("Prefix", "FirstName", "LastName", "EmailAddress", "BirthDate", "MaritalStatus", "Gender",
                       "AnnualIncome", "TotalChildren", "EducationLevel", "Occupation", "HomeOwner", "City")
# Attributes whose changes open a new type 2 version.
SCD2_TRACKED = ("FirstName", "LastName", "EmailAddress", "MaritalStatus", "Gender", "AnnualIncome", "Occupation",
                "HomeOwner", "City")


def scd2_versions(snapshots: DataFrame, key: str = "CustomerKey", ts: str = "UpdatedAt",
                  tracked: Sequence[str] = SCD2_TRACKED, bucket: str = "day", keep_repeats: bool = False) -> DataFrame:
    """Type 2 versions from full snapshots: one per run of equal tracked values.

    Repeated identical snapshots count once; different snapshots of a key at
    the same instant are reduced to one (the least, deterministically). A
    snapshot equal to the previous version (NULL equals NULL) opens no version.

    Ordering windows run per (key, ``bucket`` of time) rather than per key, so
    a key with a very long history is spread over many tasks. What crosses a
    bucket boundary (the state before a bucket, the next version start, the
    number of earlier versions) comes from a per-bucket summary with one row
    per key and bucket.

    With ``keep_repeats``, snapshots that open no version are returned too, with a
    NULL ``version``: a change that arrives late may fall between them.
    """
    state = F.struct(*[F.col(c) for c in tracked])
    snaps = (snapshots.groupBy(key, ts).agg(F.min(state).alias("__s"))
             .withColumn("__b", F.date_trunc(bucket, F.col(ts))))
    in_bucket = Window.partitionBy(key, "__b").orderBy(ts)
    across = Window.partitionBy(key).orderBy("__b")

    # State just before each snapshot: inside the bucket, or the last state of the previous bucket.
    last = (snaps.groupBy(key, "__b").agg(F.max(F.struct(F.col(ts), F.col("__s"))).alias("__last"))
            .withColumn("__carry", F.lag(F.col("__last.__s")).over(across)).drop("__last"))
    snaps = (snaps.withColumn("__prev", F.lag("__s").over(in_bucket))
             .withColumn("__first", F.row_number().over(in_bucket) == 1)
             .join(last, [key, "__b"]))
    before = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev"))
    repeats = F.coalesce(F.col("__s").eqNullSafe(before), F.lit(False))
    starts = snaps.where(~repeats).select(key, ts, "__b", "__s")

    # Version numbers and validity ends across buckets.
    per_bucket = (starts.groupBy(key, "__b").agg(F.count(F.lit(1)).alias("__n"), F.min(ts).alias("__start"))
                  .withColumn("__offset", F.coalesce(F.sum("__n").over(
                      across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .withColumn("__next_bucket_start", F.lead("__start").over(across))
                  .select(key, "__b", "__offset", "__next_bucket_start"))
    versions = (starts.withColumn("__rn", F.row_number().over(in_bucket))
                .withColumn("__next", F.lead(ts).over(in_bucket))
                .join(per_bucket, [key, "__b"]))
    versions = versions.select(
        key, (F.col("__offset") + F.col("__rn")).cast("int").alias("version"), "__s.*",
        F.col(ts).alias("valid_from"),
        F.coalesce(F.col("__next"), F.col("__next_bucket_start")).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
    if not keep_repeats:
        return versions
    return versions.unionByName(snaps.where(repeats).select(key, "__s.*", F.col(ts).alias("valid_from")),
                                allowMissingColumns=True)


def stored_versions(history: DataFrame) -> DataFrame:
    """The versions of a history that :func:`merge_scd2` keeps."""
    return history.where(F.col("version").isNotNull())


def merge_scd2(history: DataFrame | None, new_snapshots: DataFrame, key: str = "CustomerKey",
               ts: str = "UpdatedAt", tracked: Sequence[str] = SCD2_TRACKED) -> DataFrame:
    """Merge new feed rows into stored type 2 history, in whatever order they arrive.

    Only keys with new rows are recomputed; the current version of such a key is
    closed when a later change arrives. The stored history also holds the snapshots
    that opened no version (read it through :func:`stored_versions`), so a late
    change splits the version it falls into. Keys without new rows are untouched: a
    rerun with no new rows changes nothing, and merging the same rows again is idempotent.
    """
    fresh = new_snapshots.select(key, ts, *tracked)
    if history is None:
        return scd2_versions(fresh, key, ts, tracked, keep_repeats=True)
    affected = fresh.select(key).distinct()
    old = history.join(affected, key, "left_semi").select(key, F.col("valid_from").alias(ts), *tracked)
    recomputed = scd2_versions(old.unionByName(fresh), key, ts, tracked, keep_repeats=True)
    untouched = history.join(affected, key, "left_anti")
    return untouched.unionByName(recomputed)


def latest_snapshot(feed: DataFrame, key: str = "CustomerKey", ts: str = "UpdatedAt",
                    attributes: Sequence[str] = CUSTOMER_ATTRIBUTES) -> DataFrame:
    """The newest snapshot per key (ties on the timestamp pick the greatest row)."""
    row = F.struct(F.col(ts).alias("__ts"), *[F.col(c) for c in attributes])
    return (feed.groupBy(key).agg(F.max(row).alias("__r"))
            .select(key, *[F.col(f"__r.{c}").alias(c) for c in attributes], F.col("__r.__ts").alias("last_updated")))


def upsert_rows(table: DataFrame, key: str = "CustomerKey", attributes: Sequence[str] = CUSTOMER_ATTRIBUTES
                ) -> DataFrame:
    """Reduce candidate rows ``(key, attributes, last_updated, source)`` to one per key.

    The row with the latest ``last_updated`` wins; rows without one (master
    rows) lose to any update. An older feed row therefore never overwrites a
    newer one, whatever order runs happen in.
    """
    row = F.struct(F.col("last_updated").isNotNull().alias("__has"), F.col("last_updated"),
                   *[F.col(c) for c in attributes], F.col("source"))
    return (table.groupBy(key).agg(F.max(row).alias("__r"))
            .select(key, *[F.col(f"__r.{c}").alias(c) for c in attributes],
                    F.col("__r.last_updated").alias("last_updated"), F.col("__r.source").alias("source")))


def master_rows(master: DataFrame, key: str = "CustomerKey", attributes: Sequence[str] = CUSTOMER_ATTRIBUTES
                ) -> DataFrame:
    """Master rows as upsert candidates (no update time, source 'master')."""
    return master.select(key, *attributes, F.lit(None).cast("timestamp").alias("last_updated"),
                         F.lit("master").alias("source"))


def feed_rows(feed: DataFrame, key: str = "CustomerKey", ts: str = "UpdatedAt",
              attributes: Sequence[str] = CUSTOMER_ATTRIBUTES) -> DataFrame:
    """Feed rows as upsert candidates (source 'update'), newest per key first reduced."""
    return latest_snapshot(feed, key, ts, attributes).withColumn("source", F.lit("update"))


def merge_upsert(stored: DataFrame | None, feed: DataFrame, key: str = "CustomerKey", ts: str = "UpdatedAt",
                 attributes: Sequence[str] = CUSTOMER_ATTRIBUTES) -> DataFrame:
    """Type 1 merge: update matched keys, insert new ones; newest snapshot wins."""
    fresh = feed_rows(feed, key, ts, attributes)
    return upsert_rows(fresh if stored is None else stored.unionByName(fresh), key, attributes)


ORDER_LINE_KEY = ("OrderNumber", "OrderLineItem")
CORRECTED_FACT_COLUMNS = ("OrderNumber", "OrderLineItem", "SalesKey", "DateKey", "ProductKey", "CustomerKey",
                          "TerritoryKey", "OrderQuantity", "SalesAmount", "ProfitAmount", "NetSalesAmount",
                          "LoadedAt")


# The raw columns that the corrected fact is made of.
_LINE_TYPES = {c: t for c, t in models.SALES_SHARD_TYPES.items() if c not in ("TaxAmount", "Freight")}


def current_lines(lines: DataFrame) -> DataFrame:
    """The newest raw version (greatest LoadedAt) of each order line with both keys set."""
    rest = ["LoadedAt"] + [c for c in _LINE_TYPES if c not in ORDER_LINE_KEY]
    keyed = lines.where(F.col("OrderNumber").isNotNull() & F.col("OrderLineItem").isNotNull())
    return keyed.groupBy(*ORDER_LINE_KEY).agg(F.max(F.struct(*rest)).alias("__r")).select(*ORDER_LINE_KEY, "__r.*")


def corrected_candidates(lines: DataFrame) -> DataFrame:
    """Newest version per order line as fact rows; ``active`` is false when that
    version lacks a date, product or customer (it then hides older versions)."""
    cur = models.union_shards(current_lines(lines), {**_LINE_TYPES, "LoadedAt": "timestamp"})
    complete = F.col("OrderDate").isNotNull() & F.col("ProductKey").isNotNull() & F.col("CustomerKey").isNotNull()
    # Without its date, an incomplete version is told apart and its date need not be valid.
    unused = F.lit(None).cast("double")
    cur = cur.withColumns({"OrderDate": F.when(complete, F.col("OrderDate")), "TaxAmount": unused, "Freight": unused})
    facts = models.fact_columns(cur, extra=("LoadedAt",), incomplete=True)
    return facts.select(*CORRECTED_FACT_COLUMNS, F.col("DateKey").isNotNull().alias("active"))


def merge_corrections(stored: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge arriving lines into the stored corrected fact (newest LoadedAt wins per line).

    An arriving version older than the stored one is ignored. Stored and arriving rows are
    shuffled once, by order line.
    """
    tasks = tasks_for(*([lines] if stored is None else [lines, stored]), per_task=1 << 20)
    raw = lines.select("LoadedAt", *_LINE_TYPES).where(
        F.col("OrderNumber").isNotNull() & F.col("OrderLineItem").isNotNull())
    fresh = corrected_candidates(raw.repartition(tasks, *ORDER_LINE_KEY))
    if stored is None:
        return fresh
    # Compared by time first; the keys are left out, as they are the same.
    rest = [c for c in fresh.columns if c not in (*ORDER_LINE_KEY, "LoadedAt")]
    old, new = [rows.select(*ORDER_LINE_KEY, F.struct("LoadedAt", *rest).alias(name)) for rows, name in (
        (stored.repartition(tasks, *ORDER_LINE_KEY), "old"), (fresh, "new"))]
    merged = old.join(new, list(ORDER_LINE_KEY), "full").select(*ORDER_LINE_KEY, F.greatest("old", "new").alias("row"))
    return merged.select(*ORDER_LINE_KEY, "row.*").select(*fresh.columns)


def sales_by_city_at_order_time(fact: DataFrame, history: DataFrame, bucket: str = "month") -> DataFrame:
    """Sales attributed to the customer's city valid at the order instant (00:00 UTC
    of OrderDate).

    An as-of lookup without an interval join: facts are summed per (customer,
    order day), unioned with the version starts, and each fact takes the latest
    version start at or before it. The ordering window runs per (customer,
    ``bucket``); the version in force when a bucket begins comes from a
    per-bucket summary, so neither a long history nor many versions of one
    customer create a cross product or a single huge task.
    """
    d = C.parse_date("OrderDate")
    daily = (fact.select("CustomerKey", d.alias("__d"), "SalesAmount")
             .groupBy("CustomerKey", "__d").agg(F.sum("SalesAmount").alias("sales"), F.count(F.lit(1)).alias("lines")))
    version = F.struct(F.col("valid_from").alias("since"), F.col("City").alias("City"))
    events = (daily.select("CustomerKey", C.utc_midnight(F.col("__d")).alias("__t"), F.lit(1).alias("__kind"),
                           F.lit(None).cast(history.select(version.alias("v")).schema["v"].dataType).alias("__v"),
                           "__d", "sales", "lines")
              .unionByName(history.select("CustomerKey", F.col("valid_from").alias("__t"), F.lit(0).alias("__kind"),
                                          version.alias("__v"), F.lit(None).cast("date").alias("__d"),
                                          F.lit(None).cast("double").alias("sales"),
                                          F.lit(None).cast("bigint").alias("lines")))
              .withColumn("__b", F.date_trunc(bucket, "__t")))
    in_bucket = (Window.partitionBy("CustomerKey", "__b").orderBy("__t", "__kind")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    across = Window.partitionBy("CustomerKey").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (events.groupBy("CustomerKey", "__b").agg(F.max("__v").alias("__bucket_last"))
             .withColumn("__carry", F.last("__bucket_last", ignorenulls=True).over(across))
             .select("CustomerKey", "__b", "__carry"))
    matched = (events.withColumn("__in", F.last("__v", ignorenulls=True).over(in_bucket))
               .where(F.col("__kind") == 1)
               .join(carry, ["CustomerKey", "__b"])
               .withColumn("__ver", F.coalesce("__in", "__carry"))
               .where(F.col("__ver").isNotNull()))
    return matched.groupBy(F.year("__d").alias("Year"), F.col("__ver.City").alias("City")).agg(
        F.sum("sales").alias("sales"), F.sum("lines").alias("lines"), F.countDistinct("CustomerKey").alias("customers"))

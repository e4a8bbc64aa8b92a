"""A keyed table stored in hash buckets, so a merge rewrites only what it touches.

Rows live in partitions ``bucket=<n>`` where ``n`` is a hash of the key columns.
A merge reads only the buckets that hold keys of the new rows (partition
pruning), combines them with the new rows, cuts the lineage with a reliable
``checkpoint()`` (the result must not depend on the files it replaces) and
overwrites just those buckets with dynamic partition overwrite. Untouched
buckets are never read or written, and each bucket is replaced in the job's
commit step, so a failed merge leaves the previous rows in place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import is_stored


class BucketedTable:
    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.buckets = buckets

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        return is_stored(self.spark, self.path)

    def read(self) -> DataFrame | None:
        """All rows (without the bucket column), or ``None`` before the first write."""
        if not self.exists():
            return None
        return self.spark.read.parquet(self.path).drop("bucket")

    def merge(self, new_rows: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> int:
        """Replace the touched buckets by ``combine(stored rows of those buckets, new_rows)``.

        ``combine`` must return the full new content for the keys it is given
        (it may add keys). Returns the number of buckets rewritten.
        """
        touched = sorted(r.bucket for r in new_rows.select(self.bucket_of().alias("bucket")).distinct().collect())
        if not touched:
            return 0
        stored = None
        if self.exists():
            stored = self.spark.read.parquet(self.path).where(F.col("bucket").isin(touched)).drop("bucket")
        merged = combine(stored, new_rows).withColumn("bucket", self.bucket_of())
        merged = merged.checkpoint(eager=True)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy("bucket").parquet(self.path))
        return len(touched)

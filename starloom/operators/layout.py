"""How rows are dealt out to tasks and files.

:func:`with_blocks` stores a table so that a filter on any one of several keys reads only part of it. Sorting by one key leaves every other key scattered over all files. Here the rows are cut
into equal parts by the first key, each of these by the second, and so on. Every block then
covers a small range of each key, and Parquet's statistics let a filter on any of them
skip most blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SALES_SPLITS = {"DateKey": 4, "ProductKey": 4, "CustomerKey": 4}


def _part_of(place: Column, group: Column, bounds: list[list[float]]) -> Column:
    """How many of its group's bounds lie below ``place``."""
    own = F.element_at(F.array(*[F.array(*map(F.lit, b)) for b in bounds]), group + 1)
    return F.size(F.filter(own, lambda bound: bound < place))


def tasks_for(*tables: DataFrame, per_task: int) -> int:
    """Into how many tasks the rows of ``tables`` are dealt so that each gets about ``per_task`` of them."""
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, math.ceil(sum(t.count() for t in tables) / per_task))


def dealt_by(rows: DataFrame, *key: str, per_task: int = 1 << 18) -> DataFrame:
    """``rows`` with those of a key in one task, and about ``per_task`` rows in each however many there are.

    Grouping and windows by ``key`` and more columns then need no other shuffle. One that Spark sizes
    itself goes by compressed bytes, so that rows which compress well would fill a task's memory.
    """
    return rows.repartition(tasks_for(rows, per_task=per_task), *key)


@contextmanager
def unsorted_partitions(spark: SparkSession, open_files: int = 16) -> Iterator[None]:
    """Within it, a task writes up to ``open_files`` partitions of a table side by side.

    Otherwise Spark first sorts all rows of a task by partition. Rows of any further partitions still are.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, open_files)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def with_blocks(rows: DataFrame, splits: Mapping[str, int] | None = None) -> DataFrame:
    """Add ``block``, a number from 0, to every row.

    ``splits`` says into how many parts each numeric key is cut (default: the sales fact's keys, 64
    blocks); use more for larger tables, so that a block is about the size of a file. Blocks
    are equally large up to 0.01 % of all rows, also when a key's value is very frequent: its rows are then
    spread over neighbouring parts. Rows with a NULL key go to the key's first part.
    """
    splits = splits or SALES_SPLITS
    # Spreads the rows of one value; keys beyond 2 ** 33 leave it too few digits, and stay together.
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 20)) / float(1 << 20)
    placed = rows.withColumn("__spread", spread).withColumn("block", F.lit(0))
    groups = 1
    for key, parts in splits.items():
        place = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))) + F.col("__spread")
        cuts = [k / parts for k in range(1, parts)]
        found = dict(placed.groupBy("block").agg(F.percentile_approx(place, cuts, 10_000)).collect()) if cuts else {}
        bounds = [found.get(group) or [0.0] * len(cuts) for group in range(groups)]
        if cuts:
            placed = placed.withColumn("block", F.col("block") * parts + _part_of(place, F.col("block"), bounds))
        groups *= parts
    return placed.drop("__spread")

"""Exact n-gram Jaccard join of all documents, returned as components.

Documents with equal shingle sets form one class. Similar classes are found by a
T-occurrence search. A class of n shingles shares at least T of them with any similar
one, so most documents leave early: too few of their shingles occur anywhere else.
Each class left is looked up in its n - T + 1 shortest inverted lists only, one of
which must hold every similar class. Classes that meet in a list form a family. Within
a family the search is completed: short lists are merged, long ones only probed for
what the merge leaves (DivideSkip).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.llm.text import mix, shingles, slices, word_hashes
from starloom.session import run_folder

CELL_SHINGLES = 4_000_000  # shingles searched at once; larger families are compared in blocks
_SEEN = 500_000  # classes a task remembers so that copies do not repeat their keys
_PROBE = 48  # candidates probed one by one before all lists are counted


def set_hash(own: np.ndarray) -> int:
    """One signed 64-bit value of a shingle set."""
    total = mix(mix(own).sum(keepdims=True) + np.uint64(len(own)))
    return int(total.view(np.int64)[0])


def first_look(own: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a set that are looked up first: a fixed part of all shingles.

    The part is twice what two similar sets may differ in, so a set whose shingles
    occur nowhere else is told by it.
    """
    return own[own % np.uint64(100) < 2 * (100 - percent)]


def in_short_lists(lists: DataFrame) -> DataFrame:
    """The entries (``key``, ``class``) of inverted lists in which similar classes must meet.

    ``lists`` has one row for each shingle (``key``) of a class, with the number of
    shingles it ``needed`` to share. Shingles are ordered by the length of their list;
    a class stays in its shortest ones, of which those without another class are left out.
    """
    own = Window.partitionBy("class")
    return (_shared(lists).withColumn("shared", F.count("*").over(own))
            .where("shared >= needed")
            .withColumn("place", F.row_number().over(own.orderBy("holders", "key")))
            .where("place <= shared - needed + 1").select("key", "class"))


def _shared(lists: DataFrame) -> DataFrame:
    """Entries of the lists with several classes, and how many ``holders`` each list has."""
    return (lists.repartition("key").distinct()
            .withColumn("holders", F.count("*").over(Window.partitionBy("key"))).where("holders > 1"))


def find_links(sets: Sequence[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs that connect all sets linked at ``percent`` similarity, without pairs already connected.

    With ``side``, only sets of different sides are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    _, term = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    own_at = np.concatenate([[0], np.cumsum(size)])
    by_term = np.argsort(term, kind="stable")
    holder = np.repeat(np.arange(len(size)), size)[by_term]  # inverted lists, one after another
    list_at = np.concatenate([[0], np.cumsum(np.bincount(term))])
    terms = [np.sort(term[a:b]) for a, b in zip(own_at[:-1], own_at[1:])]
    parent = np.arange(len(size))
    links = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for query in range(1, len(size)):
        n = size[query]
        first = int(np.searchsorted(size, -(-n * percent // 100)))  # smaller sets cannot be similar
        if first >= query:
            continue
        needed = -(-percent * (size[first] + n) // (100 + percent))
        own = terms[query]
        length = list_at[own + 1] - list_at[own]
        by_length = own[np.argsort(length, kind="stable")]
        short = by_length[:n - needed + 1]  # a similar set is in one of these at least
        merged = np.concatenate([holder[list_at[t]:list_at[t + 1]] for t in short])
        times = np.bincount(merged[(merged >= first) & (merged < query)], minlength=query)
        found = np.flatnonzero(times)
        if side is not None:
            found = found[side[order[found]] != side[order[query]]]
        found = found[np.argsort(-times[found], kind="stable")]
        counted = None
        for probed, other in enumerate(found.tolist()):
            if root(other) == root(query):
                continue
            if probed == _PROBE:
                rest = np.concatenate([holder[list_at[t]:list_at[t + 1]] for t in own])
                counted = np.bincount(rest[rest < query], minlength=query)
            if counted is None:
                theirs = terms[other]
                at = np.minimum(np.searchsorted(theirs, own), len(theirs) - 1)
                shared = int((theirs[at] == own).sum())
            else:
                shared = int(counted[other])
            if 100 * shared >= percent * (n + size[other] - shared):
                parent[root(other)] = root(query)
                links.append((int(order[query]), int(order[other])))
    return links


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    return shingles(*word_hashes(texts), width)


def _class_of(text: Column, width: int) -> Column:
    """The class of each text; NULL for a text without words."""
    def named(texts: pa.Array) -> pa.Array:
        names = []
        for a, b in slices(texts):
            names += [set_hash(own) if len(own) else None for own in _shingle_sets(texts[a:b], width)]
        return pa.array(names, pa.int64())

    return F.arrow_udf(named, "long")(text.cast("string"))


def similarity_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest linked ``doc_id``) of every document.

    Two documents are linked when ``100 * shared >= percent * all`` of their distinct
    ``width``-word shingles, with A-Z lower-cased. A text with fewer words is one
    shingle. A NULL or blank text has none and is linked with nothing, so its
    component is itself. Repeated rows are returned as often as they occur. Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    members, classes, linked = _linked_classes(docs, width, percent)
    linked = classes.join(linked, "class")
    lowest = linked.groupBy("linked").agg(F.min("doc_id").alias("lowest"))
    named = (classes.join(linked.join(lowest, "linked").select("class", "lowest"), "class", "left")
             .select("class", F.coalesce("lowest", "doc_id").alias("component_id")))
    return members.join(named, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _linked_classes(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every row's ``class``, the classes with their smallest ``doc_id``, and what each ``linked`` one belongs to."""
    spark = docs.sparkSession
    root = run_folder(spark, "similarity")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                sets = _shingle_sets(batch["text"][a:b], width)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][a:b], "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "n_first": pa.array([len(first_look(s, percent)) for s in sets], pa.int64()),
                    "class": pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64())})

    def listed(first: bool):
        def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = set()
            for batch in batches:
                for a, b in slices(batch["text"]):
                    new = {}
                    for own in _shingle_sets(batch["text"][a:b], width):
                        name = set_hash(own) if len(own) else None
                        if name is not None and name not in seen:
                            seen.add(name)
                            new[name] = own
                    keys = [first_look(own, percent) if first else own for own in new.values()]
                    counts = np.array([len(k) for k in keys], np.int64)
                    needed = np.array([-(-percent * len(own) // 100) for own in new.values()], np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "key": np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64),
                        "class": np.repeat(np.array(list(new), np.int64), counts),
                        "needed": np.repeat(needed, counts)})
                    if len(seen) > _SEEN:
                        seen.clear()
        return entries

    lists = "key long, class long, needed long"
    members = stored(docs.mapInArrow(measured, "doc_id long, n_shingles long, n_first long, class long"), "members")
    classes = stored(members.where("class IS NOT NULL").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("n_first").alias("n_first")),
        "classes")

    # A class with more shingles of its own than a similar one may lack has no partner.
    shared = _shared(docs.mapInArrow(listed(True), lists)).groupBy("class").agg(F.count("*").alias("shared"))
    left = classes.join(shared, "class", "left").where(
        f"n_first - coalesce(shared, 0) <= n_shingles * {100 - percent} DIV 100")
    texts = stored(docs.join(left.select("doc_id", "class", "n_shingles"), "doc_id"), "texts")

    in_key = Window.partitionBy("key").orderBy("class")
    meeting = (in_short_lists(texts.mapInArrow(listed(False), lists))
               .select("class", F.first("class").over(in_key).alias("first")).where("class <> first")
               .select(F.col("class").alias("a"), F.col("first").alias("b")))
    families = connected_components(meeting, "families").withColumnsRenamed({"id": "class", "component": "family"})
    links = stored(_search(texts.join(families, "class"), width, percent), "links")

    linked = connected_components(links, "links").withColumnsRenamed({"id": "class", "component": "linked"})
    return members, classes, linked


def _search(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the classes of each family, one text for each class."""
    sizes = texts.groupBy("family").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).cast("int").alias("blocks"))
    # A family in several blocks is searched pair of blocks by pair of blocks.
    placed = texts.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
        "block", "class", "text")

    def search(group: pa.Table) -> pa.Table:
        sets = _shingle_sets(group["text"].combine_chunks(), width)
        names, block = group["class"].to_numpy(), group["block"].to_numpy()
        # A repeated doc_id may bring another text than the class's.
        own = [i for i, s in enumerate(sets) if len(s) and set_hash(s) == names[i]]
        sets, names, block = [sets[i] for i in own], names[own], block[own]
        if not sets:
            return pa.table({"a": names, "b": names})
        links = find_links(sets, percent, block if len(np.unique(block)) > 1 else None)
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": names[ends[:, 0]], "b": names[ends[:, 1]]})

    return cells.groupBy("family", "left", "right").applyInArrow(search, "a long, b long")


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of every component, with its own columns: a document with the smallest id.

    Rows with the same id and the same shingles are one document. A text without words
    is linked with nothing: it stays, once for each id, and always without an id.
    """
    members, classes, linked = _linked_classes(docs, width, percent)
    best = F.min(F.struct(F.isnull("doc_id").alias("lost"), "doc_id", "class")).alias("best")
    chosen = (classes.join(linked, "class", "left").groupBy(F.coalesce("linked", "class")).agg(best)
              .select("best.doc_id", "best.class"))
    ids = (members.selectExpr("doc_id", "1 AS times", "class IS NULL AS kept")
           .union(chosen.selectExpr("doc_id", "0", "true")).where("doc_id IS NOT NULL")
           .groupBy("doc_id").agg(F.sum("times").alias("times"), F.max("kept").alias("kept")).where("kept"))

    def with_ids(found: DataFrame) -> DataFrame:
        found = found.select(F.col("doc_id").alias("kept_id"))
        return docs.join(found, docs["doc_id"].cast("long") == found["kept_id"], "left_semi")

    # An id tells a row only if it occurs once; other rows are told by their class too.
    unclear = with_ids(ids.where("times > 1")).union(docs.where("doc_id IS NULL")).select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), _class_of(F.col("text"), width).alias("class"))
    nameless = F.col("doc_id").isNull() & F.col("class").isNull()
    single = unclear.where(~nameless).dropDuplicates(["doc_id", "class"]).alias("single")
    same = F.expr("single.class = chosen.class AND single.doc_id <=> chosen.doc_id")
    told = single.where("class IS NOT NULL").join(chosen.alias("chosen"), same, "left_semi")
    rest = told.union(single.where("class IS NULL")).union(unclear.where(nameless))
    return with_ids(ids.where("times = 1")).union(rest.select("row.*"))

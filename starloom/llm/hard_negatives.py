"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are exact integer inner products, found without multiplying. Anchors'
components are summed beforehand for every subset of eight neighbouring dimensions
(256 sums a group). A candidate's components are cut into bit planes; the eight
bits that a group has in one plane are the place of a ready-made sum. The planes'
sums are added from the highest bit down, doubling in between.

Anchors go through the table in blocks of a fixed size, so a block's sums fit into
every worker whatever the number of anchors, and candidates are never shuffled: only
each task's best rows are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.vectors import floored, is_usable
from starloom.session import run_folder

GROUP = 8
TABLE_BYTES = 64 << 20  # subset sums that a worker holds at once
SCORES_AT_ONCE = 1 << 18

_FOUND = "anchor int, slot int, vec_id long, score long"
MINED = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
         "negative_score long")


def subset_sums(vectors: np.ndarray) -> np.ndarray:
    """Sums over every subset of each eight dimensions: (group, subset, vector)."""
    count, width = vectors.shape
    groups = -(-width // GROUP)
    parts = np.zeros((groups, GROUP, count), np.int64)
    parts.reshape(groups * GROUP, count)[:width] = vectors.T
    sums = np.zeros((groups, 1 << GROUP, count), np.int64)
    for k in range(GROUP):
        sums[:, 1 << k:2 << k] = sums[:, :1 << k] + parts[:, k:k + 1]
    return sums


def bit_planes(vectors: np.ndarray) -> list[np.ndarray]:
    """Two's complement bits of all components, lowest first; a byte holds eight dimensions of a row."""
    top = int(max(vectors.max(initial=0), -vectors.min(initial=0) - 1)).bit_length()
    return [np.packbits((vectors >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(top + 1)]


def exact_scores(planes: Sequence[np.ndarray], sums: np.ndarray) -> np.ndarray:
    """Inner products of all rows behind ``planes`` with all vectors behind ``sums``."""
    reach = int(np.abs(sums).max(initial=0)) * len(sums) << len(planes)
    sums = sums.astype(np.int32 if reach < 1 << 31 else np.int64, copy=False)
    total = np.zeros((len(planes[0]), sums.shape[2]), sums.dtype)
    looked_up = np.empty_like(total)
    for b in range(len(planes) - 1, -1, -1):
        total += total
        for group in range(len(sums)):
            np.take(sums[group], planes[b][:, group], axis=0, out=looked_up, mode="clip")
            if b == len(planes) - 1:  # the sign bit counts negatively
                total -= looked_up
            else:
                total += looked_up
    return total


def places(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by group, then falling score, then ``vec_id``; and everyone's rank in its group, from 0."""
    order = np.lexsort((vec_id, -score, group))
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    return order, np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))


@dataclass
class Wanted:
    """Anchors of one label, with the score ranges (slots) in which rows are looked for."""

    label: object
    numbers: np.ndarray   # of the anchors within their block
    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray       # (anchor, slot)
    high: np.ndarray


class Best:
    """A task's best rows so far for every anchor and slot of one label."""

    def __init__(self, wanted: Wanted, count: int, scale: int):
        self.wanted, self.count, self.scale = wanted, count, scale
        self.sums, self.low = subset_sums(wanted.vectors), wanted.low.copy()
        self.rows = np.zeros((3, 0), np.int64)  # anchor and slot, vec_id, score

    def add(self, ids: np.ndarray, vectors: pa.Array) -> None:
        """Score a few rows; only those that reach a slot's last place so far are looked at again."""
        w, slots = self.wanted, self.low.shape[1]
        scores = exact_scores(bit_planes(floored(vectors, self.scale, w.vectors.shape[1])), self.sums)
        near = (scores >= self.low.min(axis=1)) & (scores <= w.high.max(axis=1)) & (ids[:, None] != w.ids)
        row, anchor = np.nonzero(near)
        score = scores[row, anchor].astype(np.int64)
        new = [self.rows]
        for slot in range(slots):
            fits = (score >= self.low[anchor, slot]) & (score <= w.high[anchor, slot])
            new.append(np.stack([anchor[fits] * slots + slot, ids[row[fits]], score[fits]]))
        group, vec_id, score = np.concatenate(new, axis=1)
        order, rank = places(group, score, vec_id)
        self.rows = np.stack([group, vec_id, score])[:, order[rank < self.count]]
        last = order[rank == self.count - 1]
        self.low.reshape(-1)[group[last]] = score[last]

    def found(self) -> pa.RecordBatch:
        group, vec_id, score = self.rows
        slots = self.low.shape[1]
        return pa.RecordBatch.from_pydict({
            "anchor": pa.array(self.wanted.numbers[group // slots], pa.int32()),
            "slot": pa.array(group % slots, pa.int32()), "vec_id": vec_id, "score": score})


def search(rows: DataFrame, wanted: list[Wanted], same_label: bool, count: int, scale: int) -> DataFrame:
    """For each anchor and slot the best ``count`` rows of its label, or of all other labels."""
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [Best(w, count, scale) for w in shared.value]
        for batch in batches:
            for one in lists:
                same = pc.equal(batch["label"], pa.scalar(one.wanted.label, batch["label"].type))
                part = batch.filter(same if same_label else pc.invert(same))
                step = max(1, SCORES_AT_ONCE // len(one.wanted.ids))
                for start in range(0, len(part), step):
                    few = part[start:start + step]
                    one.add(np.asarray(few["vec_id"]), few["embedding"])
        yield from (one.found() for one in lists)

    place = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInArrow(best, _FOUND).withColumn("rank", F.row_number().over(place))
            .where(F.col("rank") <= count))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """The best rows of other labels for each anchor and positive, within a range of the positive's score.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are not read. Components
    become ``floor(scale * x)``; scores must fit 64 bits. An anchor's positives are its ``positives``
    best other rows of the same label. A negative's score is between ``least_percent`` and
    ``most_percent`` of the positive's, so positives that score below 0 have none. Equal scores go by
    ``vec_id``.

    Rows with a NULL id, label or vector, or a NULL or non-finite component, take no part. Of equal
    anchor rows one is mined; other repeated rows are ranked one by one, and an anchor's own id never
    is. Vectors of different lengths are compared over the anchors' longest. No rows give no rows.
    """
    spark, root = vectors.sparkSession, run_folder(vectors.sparkSession, "hard-negatives")
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("embedding")))
    anchors = rows.where(is_anchor).select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").distinct()
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    anchors.write.parquet(f"{root}/anchors")
    anchors = spark.read.parquet(f"{root}/anchors")
    count, width = anchors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count or not width:
        return spark.createDataFrame([], MINED)
    at_once = max(1, TABLE_BYTES // (8 * (1 << GROUP) * -(-width // GROUP)))
    blocks = -(-count // at_once)
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        _mine(rows, own, width, positives, negatives, least_percent, most_percent, scale).write.mode("append").parquet(
            f"{root}/mined")
    return spark.read.schema(MINED).parquet(f"{root}/mined")


def _mine(rows: DataFrame, anchors: pa.Table, width: int, positives: int, negatives: int, least_percent: int,
          most_percent: int, scale: int) -> DataFrame:
    """Negatives of one block of anchors."""
    ids = np.asarray(anchors["vec_id"])
    vectors = floored(anchors["embedding"].combine_chunks(), scale, width)
    labels = anchors["label"].combine_chunks().dictionary_encode()
    of_label = [np.flatnonzero(np.asarray(labels.indices) == k) for k in range(len(labels.dictionary))]

    def wanted(low: np.ndarray, high: np.ndarray) -> list[Wanted]:
        return [Wanted(label.as_py(), at, ids[at], vectors[at], low[at], high[at])
                for label, at in zip(labels.dictionary, of_label) if len(at)]

    ends = np.full((len(ids), 1), np.iinfo(np.int64).max)
    near = search(rows, wanted(-ends, ends), True, positives, scale).toArrow()
    anchor, slot = np.asarray(near["anchor"]), np.asarray(near["rank"]) - 1
    low, high = np.full((len(ids), positives), 1), np.full((len(ids), positives), 0)  # a range without scores
    score = np.asarray(near["score"])
    low[anchor, slot], high[anchor, slot] = -(-least_percent * score // 100), most_percent * score // 100
    pairs = rows.sparkSession.createDataFrame(pa.table({
        "anchor": near["anchor"], "slot": pa.array(slot, pa.int32()), "anchor_id": ids[anchor],
        "positive_id": near["vec_id"], "positive_score": near["score"]}))
    far = search(rows, wanted(low, high), False, negatives, scale)
    return far.join(F.broadcast(pairs), ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))

"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by rounds of assignment and averaging over all rows. A part
is compared with all entries only when its bound says that another entry may have come
closer. The bound is the distance to the second nearest entry when the part was last
compared, stored with the round of that comparison. Because all former codebooks are
kept, it shrinks by how far entries lie from where they were in that round (the norm of
the summed moves), not by the longer way they took (the sum of the moves' norms).

Components are integers, so sums, averages and distances are exact and the same however
the rows are split. Each round stores its rows' codes and bounds and sends only the
entries' sums to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.vectors import floored, from_binary, is_usable, to_binary
from starloom.session import run_folder

BROADCAST_LABELS = 500_000

_SLACK = 1e-6  # bounds are stored as 32-bit floats; a part this close to its bound is compared
_STATE = "vector binary, code binary, since binary, bound binary, sums array<long>"


@dataclass
class Codebooks:
    """The codebooks of all rounds so far: (round, part, entry, position within the part)."""

    history: np.ndarray

    def moved(self, part: int) -> np.ndarray:
        """By round and entry: how far any other entry now is from where it was in that round."""
        now, then = self.history[-1, part], self.history[:, part]
        way = np.sqrt(((now - then).astype(np.float64) ** 2).sum(axis=2))
        every = np.repeat(way[:, None, :], way.shape[1], axis=1)
        every[:, np.arange(way.shape[1]), np.arange(way.shape[1])] = 0
        return every.max(axis=2)

    def next(self, sums: np.ndarray) -> "Codebooks":
        """With another round: the averages of each entry's parts, rounded down; unused entries stay."""
        count = sums[..., -1:]
        means = np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), self.history[-1])
        return Codebooks(np.concatenate([self.history, means[None]]))

    def digest(self) -> str:
        """SHA-256 of the latest entries' components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.history[-1].reshape(-1).tolist())).encode()).hexdigest()


def distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows from all entries; whole numbers, exact below 2 ** 53."""
    part, entries = part.astype(np.float64), entries.astype(np.float64)
    return (part ** 2).sum(axis=1)[:, None] - 2 * part @ entries.T + (entries ** 2).sum(axis=1)


@dataclass
class Assignment:
    """Codes of some rows by part, with the round of the last full comparison and its bound."""

    code: np.ndarray
    since: np.ndarray
    bound: np.ndarray
    error: np.ndarray
    compared: int = 0  # parts that were compared with all entries

    @classmethod
    def start(cls, rows: int, parts: int) -> "Assignment":
        """Every part is still to be compared."""
        return cls(np.zeros((rows, parts), np.uint8), np.zeros((rows, parts), np.uint8),
                   np.full((rows, parts), -1, np.float32), np.zeros(rows, np.int64))

    def update(self, vectors: np.ndarray, books: Codebooks) -> "Assignment":
        """Move each part to its nearest latest entry; of equally near ones to the first."""
        latest, parts = len(books.history) - 1, self.code.shape[1]
        cut = vectors.reshape(len(vectors), parts, -1)
        out = Assignment(self.code.copy(), self.since.copy(), self.bound.copy(), np.zeros(len(vectors), np.int64))
        for p in range(parts):
            entries, code = books.history[-1, p], self.code[:, p]
            own = ((cut[:, p] - entries[code]) ** 2).sum(axis=1)
            left = self.bound[:, p] - books.moved(p)[self.since[:, p], code]
            open_ = np.flatnonzero(np.sqrt(own) * (1 + _SLACK) >= left)
            far = distances(cut[open_, p], entries)
            best, at = far.argmin(axis=1), np.arange(len(open_))
            own[open_] = far[at, best]
            far[at, best] = np.inf
            out.code[open_, p], out.since[open_, p] = best, latest
            out.bound[open_, p] = np.sqrt(far.min(axis=1)) * (1 - _SLACK)
            out.error += own
            out.compared += len(open_)
        return out

    def sums(self, vectors: np.ndarray, entries: int) -> np.ndarray:
        """For each part and entry: the sum of its rows' components, and their number."""
        cut = vectors.reshape(len(vectors), self.code.shape[1], -1)
        counted = np.concatenate([cut, np.ones_like(cut[..., :1])], axis=2).astype(np.float64)
        chosen = (self.code[..., None] == np.arange(entries)).astype(np.float64)
        return np.einsum("npe,npx->pex", chosen, counted, optimize=True).astype(np.int64)


@dataclass
class Codes:
    """Coded vectors: ``rows`` has ``vec_id``, ``label``, ``code`` (a byte for each part) and ``error``."""

    rows: DataFrame
    codebooks: Codebooks


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> Codes:
    """Learn codebooks over all vectors and code every vector with them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are not read. Components
    become ``floor(scale * x)`` (up to 2 ** 22 in size, so that distances stay exact). Codebooks start
    as the parts of the vectors with the smallest ids, and have fewer entries when there are fewer vectors.

    Rows with a NULL vector, or a NULL or non-finite component, are left out. Repeated rows are coded
    and counted one by one; NULL ids and labels are kept. Shorter vectors are filled up with zeros to
    the longest one's length, and that to a multiple of ``parts``. No rows give no codes.
    """
    spark, root = vectors.sparkSession, run_folder(vectors.sparkSession, "vector-codes")
    rows = vectors.where(is_usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    width = -(-(rows.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts) * parts
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
    start = floored(first["embedding"].combine_chunks(), scale, width) if width else np.zeros((0, 0), np.int64)
    books = Codebooks(start.reshape(len(start), parts, width // parts).transpose(1, 0, 2)[None])
    if not width:
        return Codes(rows.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), books)

    state = rows.withColumnRenamed("embedding", "vector")
    for step in range(rounds):
        path = f"{root}/round{step % 2}"  # takes the place of the codes before the last ones
        _assigned(state, books, scale, width, last=False).write.mode("overwrite").parquet(path)
        state = spark.read.parquet(path)
        books = books.next(_total_sums(state, books.history.shape[1:]))
    _assigned(state, books, scale, width, last=True).write.parquet(f"{root}/codes")
    return Codes(spark.read.parquet(f"{root}/codes"), books)


def _assigned(rows: DataFrame, books: Codebooks, scale: int, width: int, last: bool) -> DataFrame:
    """One assignment of all rows, either with what the next one needs or with the final errors."""
    shared, first = rows.sparkSession.sparkContext.broadcast(books), "code" not in rows.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        parts, entries = books.history.shape[1:3]
        for batch in batches:
            if not len(batch):
                continue
            if first:
                vectors, known = floored(batch["vector"], scale, width), Assignment.start(len(batch), parts)
            else:
                vectors = from_binary(batch["vector"], "<i4").astype(np.int64)
                known = Assignment(from_binary(batch["code"], "u1"), from_binary(batch["since"], "u1"),
                                   from_binary(batch["bound"], "<f4"), np.zeros(len(batch), np.int64))
            now = known.update(vectors, books)
            out = {"vec_id": batch["vec_id"], "label": batch["label"]}
            if last:
                out |= {"code": to_binary(now.code), "error": now.error}
            else:
                sums = [now.sums(vectors, entries).reshape(-1)] + [None] * (len(batch) - 1)
                out |= {"vector": to_binary(vectors.astype("<i4")), "code": to_binary(now.code),
                        "since": to_binary(now.since), "bound": to_binary(now.bound.astype("<f4")),
                        "sums": pa.array(sums, pa.list_(pa.int64()))}  # of the whole batch, on its first row
            yield pa.RecordBatch.from_pydict(out)

    kept = f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, "
    return rows.mapInArrow(assign, kept + ("code binary, error long" if last else _STATE))


def _total_sums(state: DataFrame, shape: tuple[int, int, int]) -> np.ndarray:
    """All rows' sums by part, entry and position, with the number of parts behind them."""
    places = state.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value"))
    totals = dict(map(tuple, places.collect()))
    parts, entries, size = shape
    return np.array([totals[k] for k in range(len(totals))]).reshape(parts, entries, size + 1)


def errors_by_label(rows: DataFrame, broadcast_labels: int = BROADCAST_LABELS) -> DataFrame:
    """``rows`` with ``label_error``, the errors of all rows of the same label (NULL labels together)."""
    sums = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    if sums.limit(broadcast_labels + 1).count() <= broadcast_labels:
        sums = F.broadcast(sums)
    return rows.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")

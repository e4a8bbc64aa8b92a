"""Token archives: documents as compressed token ids, in document order.

An archive is a Parquet folder whose rows are segments. A segment holds whole
documents: their ids and lengths, one frequency table counted over all of the
segment's tokens, and independent coded blocks (:mod:`starloom.llm.rans`). Any
task can decode any segment, and any block of it, without the others. Parquet's
commit protocol makes a lost executor harmless: only finished attempts count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.rans import BLOCK_TOKENS, Block, Table, decode_block, encode_block, frequencies
from starloom.llm.text import slices
from starloom.llm.word_bpe import read_tokenizer, worker_encoder

SEGMENT_TOKENS = 4 * BLOCK_TOKENS
END_TOKEN = 2

_BLOCK = pa.struct([("tokens", pa.int64()), ("payload", pa.binary()), ("checkpoints", pa.binary()),
                    ("checksum", pa.int64())])
_SEGMENT = pa.schema([("part", pa.int32()), ("first_token", pa.int64()), ("tokens", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("table", pa.binary()),
                      ("blocks", pa.list_(_BLOCK))])
_SEGMENT_DDL = ("part int, first_token long, tokens long, doc_ids array<long>, lengths array<long>, table binary, "
                "blocks array<struct<tokens: long, payload: binary, checkpoints: binary, checksum: long>>")


def _segment(part: int, first: int, doc_ids: list, ids: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    table = Table(frequencies(np.bincount(ids)))
    blocks = [vars(encode_block(ids[a:a + BLOCK_TOKENS], table)) for a in range(0, len(ids), BLOCK_TOKENS)]
    row = {"part": part, "first_token": first, "tokens": len(ids), "doc_ids": doc_ids, "lengths": lengths.tolist(),
           "table": table.to_bytes(), "blocks": blocks}
    return pa.RecordBatch.from_pylist([row], schema=_SEGMENT)


def write_archive(docs: DataFrame, path: str, tokenizer: str | None = None, end_token: int = END_TOKEN,
                  segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode every document and store the ids below ``path``, in ascending ``doc_id`` order.

    Each document is followed by ``end_token``. A NULL or empty text is the end token
    alone; repeated rows are stored as often as they occur, NULL ids come first; an
    empty table gives an archive without segments. Columns other than ``doc_id`` and
    ``text`` are not read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(definition.value), TaskContext.get().partitionId()
        done, held, names, arrays, sizes = 0, 0, [], [], []

        def flush():
            nonlocal done, held, names, arrays, sizes
            out = _segment(part, done, names, np.concatenate(arrays), np.concatenate(sizes))
            done, held, names, arrays, sizes = done + held, 0, [], [], []
            return out

        for batch in batches:
            for a, b in slices(batch["text"]):
                ids, rows = encoder.encode(batch["text"][a:b])
                ids = np.insert(ids, rows[1:], end_token)
                names += batch["doc_id"][a:b].to_pylist()
                arrays.append(ids)
                sizes.append(np.diff(rows) + 1)
                held += len(ids)
                if held >= segment_tokens:
                    yield flush()
        if held:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _SEGMENT_DDL).write.parquet(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Documents of an archive: ``doc_id``, ``start`` (tokens of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end token included.
    """
    segments = spark.read.schema(_SEGMENT_DDL).parquet(path)
    # One row per writing task: what the tasks before it wrote.
    totals = segments.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = totals.selectExpr("part", "sum(tokens) OVER (ORDER BY part) - tokens AS before")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {name: batch[name][row].as_py() for name in batch.schema.names}
                table = Table.from_bytes(segment["table"])
                ids = np.concatenate([decode_block(Block(**b), table) for b in segment["blocks"]]).astype("<u4")
                ends = np.cumsum(segment["lengths"])
                offsets = pa.py_buffer((np.concatenate([[0], ends]) * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array([segment["part"]] * len(ends), pa.int32()),
                    pa.array(segment["doc_ids"], pa.int64()),
                    pa.array(segment["first_token"] + ends - segment["lengths"], pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids.tobytes())]),
                ], names=["part", "doc_id", "at", "ids"])

    docs = segments.mapInArrow(decode, "part int, doc_id long, at long, ids binary")
    return docs.join(F.broadcast(before), "part").selectExpr("doc_id", "before + at AS start", "ids")

"""BPE encoding and decoding of documents through a shared word lexicon.

The corpus's most frequent words are compiled, with their token ids, into a
minimal acyclic transducer (:mod:`starloom.llm.lexicon`). Workers memory-map it,
look the distinct words of many texts up together and merge only unseen words.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.lexicon import Lexicon, compile_lexicon
from starloom.llm.text import distinct_words, slices
from starloom.llm.word_bpe import WordEncoder, packed, read_tokenizer, spread, worker_encoder
from starloom.session import run_folder

LEXICON_WORDS = 65_536
_SLICE_BYTES = 16 << 20
_DECODED_BYTES = 4 << 20  # decoding holds the text of every token at once


def frequent_words(docs: DataFrame, count: int = LEXICON_WORDS) -> list[str]:
    """At most ``count`` of the most frequent words of all documents; equally frequent ones in word order.

    Word counts are stored and put into classes, sixteen for each doubling; only words of the highest
    classes that hold no more than ``count`` words together are sent to the driver. Words that occur
    once are left out.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], _SLICE_BYTES):
                words, places, _ = distinct_words(batch["text"][a:b])
                times = np.bincount(places, minlength=len(words))
                yield pa.RecordBatch.from_pydict({"word": words.cast(pa.string()), "times": pa.array(times)})

    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "word-counts")
    words = docs.select("text").mapInArrow(counted, "word string, times long").where("times > 0")
    words.groupBy("word").agg(F.sum("times").alias("times")).where("times > 1").write.parquet(path)
    stored = spark.read.schema("word string, times long").parquet(path)
    size = F.floor(F.log2("times") * 16)
    least, held = math.inf, 0
    for row in sorted(stored.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += row["count"]
        if held > count:
            break
        least = row.size
    if least == math.inf:
        return []
    return [row.word for row in sorted(stored.where(size >= least).collect(), key=lambda r: (-r.times, r.word))]


def share_lexicon(docs: DataFrame, tokenizer: str, count: int = LEXICON_WORDS) -> str:
    """Compile the lexicon of ``docs`` and hand the file to every executor; returns its name there."""
    words, encoder = frequent_words(docs, count), WordEncoder(tokenizer)
    path = os.path.join(tempfile.mkdtemp(prefix="starloom-lexicon-"), f"{uuid.uuid4().hex}.lexicon")
    compile_lexicon([w.encode() for w in words], [encoder.encode_piece(w) for w in words], path)
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_column(texts: pa.Array, lexicon: Lexicon, encoder: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a string column, and where each row's begin (n + 1 values)."""
    words, places, rows = distinct_words(texts)
    number = lexicon.numbers(words)
    unseen = number < 0
    merged, sizes = packed([encoder.encode_piece(w) for w in words.filter(pa.array(unseen)).to_pylist()])
    encoder.trim()
    start, size = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
    start[unseen], size[unseen] = len(lexicon.ids) + np.cumsum(sizes) - sizes, sizes
    known = number[~unseen]
    start[~unseen] = lexicon.offsets[known]
    size[~unseen] = lexicon.offsets[known + 1] - lexicon.offsets[known]
    return spread(np.concatenate([lexicon.ids, merged]), start, size, places, rows)


def decode_column(ids: np.ndarray, rows: np.ndarray, token_texts: pa.Array) -> pa.Array:
    """The text of each row's ids: token texts joined by spaces, special tokens included."""
    tokens = pa.LargeListArray.from_arrays(pa.array(rows, pa.int64()), token_texts.take(pa.array(ids)))
    return pc.binary_join(tokens, pa.scalar(" ", token_texts.type))


def encode_documents(docs: DataFrame, tokenizer: str | None = None, lexicon_words: int = LEXICON_WORDS,
                     decode: bool = False) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens`` and ``ids``, with ``decode`` also ``decoded``.

    ``ids`` are little-endian unsigned 32-bit integers, equal to those of the tokenizers
    library without added special tokens. A NULL, empty or blank text has none and
    decodes to an empty text; repeated rows give repeated results; other columns are
    not read.
    """
    definition = read_tokenizer(tokenizer)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    name = share_lexicon(docs, definition, lexicon_words)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, encoder = Lexicon(SparkFiles.get(name)), worker_encoder(shared.value)
        texts = pa.array(encoder.token_texts(), pa.large_string()) if decode else None
        for batch in batches:
            for a, b in slices(batch["text"], _DECODED_BYTES if decode else _SLICE_BYTES):
                ids, rows = encode_column(batch["text"][a:b], lexicon, encoder)
                packed_ids = pa.Array.from_buffers(pa.binary(), b - a, [
                    None, pa.py_buffer((rows * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4").tobytes())])
                out = {"doc_id": batch["doc_id"][a:b], "n_tokens": pa.array(np.diff(rows)), "ids": packed_ids}
                if decode:
                    out["decoded"] = decode_column(ids, rows, texts).cast(pa.string())
                yield pa.RecordBatch.from_pydict(out)

    return docs.mapInArrow(encode, "doc_id long, n_tokens long, ids binary" + ", decoded string" * decode)


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of documents given as ``ids``; NULL ids decode to an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.array(worker_encoder(shared.value).token_texts(), pa.large_string())
        for batch in batches:
            raw = [value or b"" for value in batch["ids"].to_pylist()]
            ids, sizes = packed(raw)
            decoded = decode_column(ids, np.concatenate([[0], np.cumsum(sizes)]), texts)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text": decoded.cast(pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")

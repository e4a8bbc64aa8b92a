"""Vectorized helpers over Arrow string columns.

Words are maximal runs of characters other than space and U+0009..U+000D. Texts
are cut and counted by Arrow's kernels, so Python only sees each distinct word
of a slice once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20  # text handled at once by a worker; a longer single text goes alone

# Odd 64-bit multipliers of the byte, word and shingle hashes.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95
_ALL = (1 << 64) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column holding about ``limit`` bytes each, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def distinct_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, each word's place among them, and every row's first word (n + 1 values).

    NULL and blank texts have no words.
    """
    texts = pc.fill_null(column, "").cast(pa.large_string())
    cut = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = cut.flatten().dictionary_encode()
    places = np.asarray(words.indices)
    rows = np.asarray(cut.offsets, dtype=np.int64) - cut.offsets[0].as_py()
    blank = pc.index(words.dictionary, "").as_py()
    if blank >= 0:  # a blank text is cut into one empty word
        kept = places != blank
        rows = np.concatenate([[0], np.cumsum(kept)])[rows]
        places = places[kept]
    return words.dictionary, places, rows


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over a 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting beats hashing for integers."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process and slice."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    ends = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    size = np.diff(ends)
    value = size.astype(np.uint64)
    if data is None or not len(size):
        return mix(value)
    raw = np.frombuffer(data, np.uint8)
    active = np.argsort(-size, kind="stable")  # longest first: those with a k-th byte lead
    counts = np.searchsorted(-size[active], -np.arange(size.max()), side="left")
    for k, n in enumerate(counts):
        at = active[:n]
        value[at] = mix(value[at] * np.uint64(_BYTE_BASE) + raw[ends[at] + k])
    return mix(value)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word with A-Z lower-cased, and every row's first word (n + 1 values)."""
    distinct, places, rows = distinct_words(pc.ascii_lower(column))
    return string_hashes(distinct)[places], rows


def shingles(words: np.ndarray, rows: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct ``width``-word shingle hashes of every row.

    A row with fewer words has its whole word sequence as its only shingle; a row
    without words has none.
    """
    steps = [np.uint64(pow(_WORD_STEP, k + 1, 1 << 64)) for k in range(width)]

    def combined(parts: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(parts[0]), len(parts), np.uint64)
        for part, step in zip(parts, steps):
            total += part * step
        return mix(total)

    whole = max(len(words) - width + 1, 0)
    every = combined([words[k:k + whole] for k in range(width)]) if whole else words[:0]
    out = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= width:
            own = distinct(every[a:b - width + 1])
        else:
            own = combined([words[k:k + 1] for k in range(a, b)]) if b > a else words[:0]
        out.append(own)
    return out

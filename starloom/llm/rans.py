"""Range asymmetric numeral system coding of token ids with interleaved lanes.

One frequency table serves many independent blocks. Within a block, token i goes
to lane ``i % LANES``, so one vector operation codes a token of every lane. The
lane states and the stream position are kept every ``CHECKPOINT`` steps: a reader
can start at any checkpoint instead of at the block's first token.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 1024
CHECKPOINT = 128  # steps between checkpoints
BLOCK_TOKENS = 512 * LANES
BITS = 18  # frequencies of a table add up to 2^BITS
_LOW = np.uint64(1 << 31)  # states stay in [2^31, 2^63)
_WORD = np.uint64(32)
_SHIFT = np.uint64(BITS)
_MASK = np.uint64((1 << BITS) - 1)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2^BITS, with at least 1 for every token that occurs."""
    used = counts > 0
    if used.sum() > 1 << BITS:
        raise ValueError(f"more than {1 << BITS} distinct tokens in one table")
    scaled = np.zeros(len(counts), np.uint64)
    if used.any():
        spare = (1 << BITS) - int(used.sum())
        scaled[used] = 1 + (counts[used].astype(np.float64) * spare / counts.sum()).astype(np.uint64)
        largest = int(np.argmax(scaled))
        scaled[largest] += np.uint64((1 << BITS) - int(scaled.sum()))
    return scaled


@dataclass
class Table:
    """Frequencies with what coding derives from them."""

    size: np.ndarray

    def __post_init__(self):
        self.start = np.cumsum(self.size) - self.size
        self.token = np.repeat(np.arange(len(self.size), dtype=np.uint32), self.size.astype(np.int64))

    def to_bytes(self) -> bytes:
        return zlib.compress(self.size.astype("<u4").tobytes(), 6)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Table":
        return cls(np.frombuffer(zlib.decompress(data), "<u4").astype(np.uint64))


@dataclass
class Block:
    """Coded tokens: the word stream, its checkpoints (position and lane states) and a checksum."""

    tokens: int
    payload: bytes
    checkpoints: bytes
    checksum: int


def _checkpoint_type() -> np.dtype:
    return np.dtype([("position", "<u8"), ("states", "<u8", LANES)])


def _checksum(payload: bytes, checkpoints: bytes) -> int:
    return zlib.crc32(checkpoints, zlib.crc32(payload))


def encode_block(tokens: np.ndarray, table: Table) -> Block:
    steps = -(-len(tokens) // LANES)
    size, start = table.size[tokens], table.start[tokens]
    limit = size << np.uint64(63 - BITS)
    states = np.full(LANES, _LOW, np.uint64)
    words, points, written = [], [], 0
    for step in range(steps - 1, -1, -1):  # last in, first out
        at = slice(step * LANES, min((step + 1) * LANES, len(tokens)))
        f, x = size[at], states[:at.stop - at.start]
        full = x >= limit[at]
        out = x[full]
        if len(out):
            words.append(out.astype("<u4"))  # the low 32 bits
            written += len(out)
            x[full] = out >> _WORD
        whole = x // f
        x[:] = (whole << _SHIFT) + (x - whole * f) + start[at]
        if step % CHECKPOINT == 0:
            points.append((written, states.copy()))
    checkpoints = np.zeros(len(points), _checkpoint_type())
    for i, (behind, lanes) in enumerate(reversed(points)):
        checkpoints[i] = (written - behind, lanes)
    payload = b"".join(w.tobytes() for w in reversed(words))
    return Block(len(tokens), payload, checkpoints.tobytes(), _checksum(payload, checkpoints.tobytes()))


def decode_block(block: Block, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """Tokens ``first`` to ``last`` of a block, decoded from the nearest checkpoint before them."""
    last = block.tokens if last is None else min(last, block.tokens)
    if _checksum(block.payload, block.checkpoints) != block.checksum:
        raise ValueError("a token block does not match its checksum")
    if first >= last:
        return np.zeros(0, np.uint32)
    words = np.frombuffer(block.payload, "<u4").astype(np.uint64)
    points = np.frombuffer(block.checkpoints, _checkpoint_type())
    begin = first // LANES // CHECKPOINT
    at, states = int(points[begin]["position"]), points[begin]["states"].astype(np.uint64)
    begin *= CHECKPOINT * LANES
    out = np.empty(last - begin, np.uint32)
    for place in range(begin, last, LANES):
        lanes = min(LANES, block.tokens - place)
        x = states[:lanes]
        slot = x & _MASK
        token = table.token[slot.astype(np.int64)]
        x[:] = table.size[token] * (x >> _SHIFT) + slot - table.start[token]
        low = np.flatnonzero(x < _LOW)
        if len(low):
            x[low] = (x[low] << _WORD) | words[at:at + len(low)]
            at += len(low)
        keep = min(lanes, last - place)
        out[place - begin:place - begin + keep] = token[:keep]
    return out[first - begin:]

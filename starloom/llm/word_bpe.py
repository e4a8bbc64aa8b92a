"""Encoding words with a word-level BPE tokenizer file.

The tokenizer drops white space and never merges across it, so a text's ids are
the ids of its space-separated pieces, one after another. Pieces repeat far more
often than texts do: each worker encodes the distinct pieces of many texts at
once, keeps the ids of the pretokens it has met, within a fixed number of bytes,
and asks the tokenizers library only for new ones.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starloom.llm.text import distinct_words

FILE = "word_bpe_49k.json"
CACHE_BYTES = 32 << 20
_ENTRY_BYTES = 200  # of a cached pretoken besides its text and ids

_PLAIN = re.compile("[\x21-\x7eÀ-ÖØ-öø-ÿ]+")  # characters whose normal form is their lower case
_PRETOKEN = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def _byte_characters() -> dict[int, str]:
    """Printable stand-ins for the bytes that byte-level vocabularies cannot show."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTE_CHARACTERS = _byte_characters()


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file as text, to be shipped to the workers (about 2 MB)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], FILE), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Ids of texts, exactly as the tokenizers library gives them."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._model = self.tokenizer.model
        self._limit, self._held = cache_bytes, 0
        self._pretokens: dict[str, bytes] = {}

    def _merge(self, pretoken: str) -> bytes:
        shown = pretoken if pretoken.isascii() else pretoken.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        ids = array("I", [t.id for t in self._model.tokenize(shown)]).tobytes()
        self._pretokens[pretoken] = ids
        self._held += len(pretoken) + len(ids) + _ENTRY_BYTES
        return ids

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece without white space, as unsigned 32-bit integers."""
        known = self._pretokens
        if _PLAIN.fullmatch(piece) and "<|" not in piece:
            return b"".join([known.get(p) or self._merge(p) for p in _PRETOKEN.findall(piece.lower())])
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column (NULL as empty), and where each row's begin (n + 1 values)."""
        words, places, rows = distinct_words(column)
        ids, size = packed([self.encode_piece(w) for w in words.to_pylist()])
        self.trim()
        return spread(ids, np.cumsum(size) - size, size, places, rows)

    def trim(self) -> None:
        """Keep the cache within its limit."""
        if self._held > self._limit:
            self._pretokens.clear()
            self._held = 0

    def token_texts(self) -> list[str]:
        """The text of every id, special tokens included."""
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        texts = [""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            texts[i] = token
        return texts


def packed(word_ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of several words one after another, and how many each word has."""
    return np.frombuffer(b"".join(word_ids), np.uint32), np.fromiter(map(len, word_ids), np.int64, len(word_ids)) // 4


def spread(ids: np.ndarray, start: np.ndarray, size: np.ndarray, places: np.ndarray,
           rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay the ids of distinct words (``size`` of them from ``start``) out in the order of the texts' words."""
    take = size[places]
    ends = np.concatenate([[0], np.cumsum(take)])
    return ids[np.arange(ends[-1]) + np.repeat(start[places] - ends[:-1], take)], ends[rows]


_encoders: dict[int, WordEncoder] = {}


def worker_encoder(definition: str) -> WordEncoder:
    """This worker process's encoder; kept between tasks so its caches stay warm."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]

"""Token counts under a unigram model, computed once for each shared prefix.

The distinct words of many texts form a trie, walked in sorted order. The forward
score of a prefix (its best segmentation into vocabulary pieces) does not depend on
what follows, so it is computed once at the prefix's node; a word's token count is
read at its terminal node and kept for the next texts.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starloom.llm.text import distinct_words, slices

FILE = "piece_bpe_32k.model"
WORD_START = "▁"
CACHE_ENTRIES = 500_000
_BYTE_PENALTY = 5.0  # how much less likely a spelled-out byte is than the rarest piece


def read_pieces(path: str | None = None) -> dict[str, float]:
    """Log-probability of every piece of a vocabulary file.

    The file ranks its pieces from frequent to rare; rank r gets a probability
    proportional to 1 / (r + 1).
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    ranked = sorted(ids, key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / (rank + 1) for rank in range(len(ranked))))
    return {model.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(ranked)}


class UnigramCounter:
    """Tokens in the likeliest segmentation of words; of equal ones the shortest.

    A character that no piece covers costs one token for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float], cache_entries: int = CACHE_ENTRIES):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.byte_score = min(pieces.values(), default=0.0) - _BYTE_PENALTY
        self.terminal: dict[str, int] = {}
        self._limit = cache_entries

    def count(self, words: Iterable[str]) -> list[int]:
        words = list(words)
        if len(self.terminal) > self._limit:
            self.terminal.clear()
        self._walk(sorted({w for w in words if w not in self.terminal}))
        return [self.terminal[w] for w in words]

    def _walk(self, words: list[str]) -> None:
        """Visit the trie of sorted words depth first, keeping the scores along the current path."""
        pieces, longest = self.pieces, self.longest
        path, score, tokens = "", [0.0], [0]
        for word in words:
            text = WORD_START + word
            shared = len(os.path.commonprefix((path, text)))
            del score[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode("utf-8", "surrogatepass"))
                best, count = score[end - 1] + size * self.byte_score, tokens[end - 1] + size
                for start in range(max(end - longest, 0), end):
                    own = pieces.get(text[start:end])
                    if own is not None:
                        total = score[start] + own
                        if total > best or total == best and tokens[start] + 1 < count:
                            best, count = total, tokens[start] + 1
                score.append(best)
                tokens.append(count)
            path = text
            self.terminal[word] = tokens[-1]


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document's whole text.

    NULL, empty and blank texts have no tokens; repeated rows get a row each; other
    columns are not read.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(vocabulary))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(pieces.value)
        for batch in batches:
            for a, b in slices(batch["text"]):
                words, places, rows = distinct_words(batch["text"][a:b])
                tokens = np.array([*counter.count(words.to_pylist()), 0], np.int64)[places]
                sums = np.concatenate([[0], np.cumsum(tokens)])
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][a:b], "n_words": np.diff(rows),
                                                  "n_tokens": np.diff(sums[rows])})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(counted, "doc_id long, n_words long, n_tokens long"))

"""Benchmark decontamination with a BM25 index searched by block-max WAND.

Test items are indexed by word, with BM25 weights scaled so that an item's own
text scores 1. Every passage of every training document is a query: the search
returns all items above a threshold and skips postings whose block maxima cannot
reach it. A hit counts only if most words of both the item's question and its answer
appear in order, so that an item with some changed words is still found.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import distinct, distinct_words, slices

THRESHOLD = 0.6  # share of an item's BM25 weight that a passage must hold
OVERLAP = 0.6  # share of the question's and of the answer's words found in order in the passage
ITEMS_AT_ONCE = 20_000  # items in one broadcast index; more are searched in several passes
LONG_LISTS = 0.25  # most of an item's weight that the long inverted lists may hold
POSTINGS = 32  # in a block with one stored maximum
_K1, _B = 1.2, 0.75


def _plain(words: pa.Array) -> pa.Array:
    """Words in lower case without punctuation around them."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


def plain_words(text: str) -> list[str]:
    words, places, _ = distinct_words(pa.array([text]))
    plain = _plain(words).to_pylist()
    return [plain[at] for at in places if plain[at]]


def words_in_order(part: Sequence[str], passage: Sequence[str]) -> int:
    """How many words of ``part`` the passage holds in the same order, with others between them or not.

    The longest common subsequence, for all places of the part at once as the bits of one number.
    """
    places: dict[str, int] = {}
    for i, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(part)) - 1
    free = every
    for word in passage:
        met = free & places.get(word, 0)
        free = (free + met | free - met) & every
    return len(part) - free.bit_count()


def enough_words(size: int, overlap: float) -> int:
    """Words of a part that must be found; one may always be missing, unless it is the only one."""
    return max(1, min(math.ceil(overlap * size), size - 1))


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's answer is its last sentence or line; where either part would be under three words, its last third."""
    body = text.strip().rstrip(".!?\n ")
    cut = max(body.rfind(mark) for mark in (". ", "? ", "! ", "\n"))
    if cut > 0:
        parts = plain_words(body[:cut]), plain_words(body[cut + 1:])
        if min(map(len, parts)) >= 3:
            return parts
    words = plain_words(text)
    third = max(len(words) // 3, 1)
    return words[:-third] or words, words[-third:]


@dataclass
class ItemStatistics:
    """What the weights need to know about all items, also those in other indexes."""

    items: int
    words: int
    longest: int
    holders: Mapping[str, int]  # items that hold a word


class ItemIndex:
    """Inverted lists of the test items with block maxima."""

    def __init__(self, item_ids: Sequence[int], texts: Sequence[str], every: ItemStatistics | None = None):
        self.item_ids = list(item_ids)
        words = [plain_words(text) for text in texts]
        self.parts = [question_and_answer(text) for text in texts]
        every = every or ItemStatistics(len(words), sum(map(len, words)), max(map(len, words), default=1),
                                        Counter(word for own in words for word in set(own)))
        self.longest = every.longest or 1
        holders: dict[str, dict[int, int]] = {}
        for item, own in enumerate(words):
            for word in own:
                times = holders.setdefault(word, {})
                times[item] = times.get(item, 0) + 1
        usual = every.words / max(every.items, 1)
        self.terms = pa.array(holders, pa.large_string())
        items, weights, total = [], [], np.zeros(len(words))
        for word, times in holders.items():
            at, n = np.fromiter(times, np.int64), np.fromiter(times.values(), float)
            rare = np.log1p((every.items - every.holders[word] + 0.5) / (every.holders[word] + 0.5))
            length = np.array([len(words[i]) for i in times])
            items.append(at)
            weights.append(rare * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * length / usual)))
            total[at] += weights[-1]
        self.items = [at.tolist() for at in items]
        self.weights = [(w / total[at]).tolist() for at, w in zip(items, weights)]
        self.block_max = [[max(w[k:k + POSTINGS]) for k in range(0, len(w), POSTINGS)] for w in self.weights]
        self.most = np.array([max(w) for w in self.weights], float)
        self._split()

    def _split(self) -> None:
        """Set the longest lists aside while every item keeps most of its weight in the others."""
        sizes = np.array([len(at) for at in self.items])
        aside = np.zeros(len(self.item_ids))
        self.short = np.ones(len(sizes), bool)
        for t in np.argsort(-sizes, kind="stable"):
            more = aside.copy()
            more[self.items[t]] += self.weights[t]
            if sizes[t] == 1 or more.max() > LONG_LISTS:
                break
            aside, self.short[t] = more, False
        self.aside = aside
        self.list_start = np.cumsum(sizes) - sizes
        self.list_size = sizes
        self.flat_items = np.concatenate([np.array(at, np.int64) for at in self.items] or [np.zeros(0, np.int64)])
        self.flat_weights = np.concatenate([np.array(w) for w in self.weights] or [np.zeros(0)])

    def promising(self, passages: np.ndarray, terms: np.ndarray, threshold: float) -> np.ndarray:
        """Passages that may hold an item: what the short lists give plus all that the long ones could."""
        passages, terms = passages[self.short[terms]], terms[self.short[terms]]
        size = self.list_size[terms]
        at = np.arange(size.sum()) + np.repeat(self.list_start[terms] - (np.cumsum(size) - size), size)
        key = np.repeat(passages, size) * len(self.item_ids) + self.flat_items[at]
        pairs, place = np.unique(key, return_inverse=True)
        bound = np.bincount(place, self.flat_weights[at], minlength=len(pairs)) + self.aside[pairs % len(self.item_ids)]
        return distinct(pairs[bound >= threshold] // len(self.item_ids))

    def search(self, terms: Sequence[int], threshold: float) -> list[tuple[int, float]]:
        """Every item whose score for the query ``terms`` reaches ``threshold``, with the score."""
        found, end = [], len(self.item_ids)
        cursors = [[self.items[t][0], 0, t] for t in terms]  # current item, its place in the list, term

        def advance(cursor: list, item: int) -> None:
            postings = self.items[cursor[2]]
            cursor[1] = bisect_left(postings, item, cursor[1])
            cursor[0] = postings[cursor[1]] if cursor[1] < len(postings) else end

        while True:
            cursors.sort()
            bound, pivot = 0.0, end
            for cursor in cursors:
                if cursor[0] == end:
                    break
                bound += self.most[cursor[2]]
                if bound >= threshold:
                    pivot = cursor[0]
                    break
            if pivot == end:
                return found
            ahead = [c for c in cursors if c[0] <= pivot]
            bound, block_end = 0.0, end
            for cursor in ahead:
                postings = self.items[cursor[2]]
                at = bisect_left(postings, pivot, cursor[1])
                if at < len(postings):
                    bound += self.block_max[cursor[2]][at // POSTINGS]
                    after = (at // POSTINGS + 1) * POSTINGS
                    block_end = min(block_end, postings[after] if after < len(postings) else end)
            if bound < threshold:  # no item before the next block can reach it
                following = next((c[0] for c in cursors if c[0] > pivot), end)
                target = max(min(block_end, following), pivot + 1)
                for cursor in ahead:
                    advance(cursor, target)
                continue
            score = 0.0
            for cursor in ahead:
                advance(cursor, pivot)
                if cursor[0] == pivot:
                    score += self.weights[cursor[2]][cursor[1]]
                    advance(cursor, pivot + 1)
            if score >= threshold:
                found.append((pivot, score))


def _leaks(texts: pa.Array, index: ItemIndex, threshold: float, overlap: float) -> list[tuple]:
    """(row, item_id, score, question overlap, answer overlap) of verified hits, the best of each pair."""
    if not len(index.terms):
        return []
    words, places, rows = distinct_words(texts)
    plain = _plain(words)
    real = np.asarray(pc.not_equal(plain, ""))[places]  # signs standing alone are not words
    rows, places = np.concatenate([[0], np.cumsum(real)])[rows], places[real]
    term = np.asarray(pc.fill_null(pc.index_in(plain.cast(pa.large_string()), index.terms), -1), np.int64)[places]
    # A passage is two neighbouring blocks, each as long as the longest item: no item is cut.
    size = np.diff(rows)
    blocks = -(-size // index.longest)
    first = np.cumsum(blocks) - blocks
    row = np.repeat(np.arange(len(size)), size)
    offset = (np.arange(len(places)) - rows[row]) // index.longest
    known = np.flatnonzero(term >= 0)
    later = known[offset[known] > 0]
    passage = np.concatenate([first[row[known]] + offset[known], first[row[later]] + offset[later] - 1])
    pairs = distinct(passage * len(index.terms) + np.concatenate([term[known], term[later]]))
    best: dict[tuple[int, int], tuple] = {}
    for at in index.promising(pairs // len(index.terms), pairs % len(index.terms), threshold).tolist():
        doc = int(np.searchsorted(first, at, side="right")) - 1
        start = rows[doc] + (at - first[doc]) * index.longest
        stop = min(start + 2 * index.longest, rows[doc + 1])
        terms = distinct(term[start:stop])
        terms = terms[terms >= 0]
        hits = index.search(terms.tolist(), threshold)
        if not hits:
            continue
        passage = plain.take(pa.array(places[start:stop])).to_pylist()
        for item, score in hits:
            counts = [(len(part), words_in_order(part, passage)) for part in index.parts[item]]
            key = (doc, item)
            if all(n >= enough_words(size, overlap) for size, n in counts) and score > best.get(key, (0.0,))[0]:
                best[key] = (score, *(n / size for size, n in counts))
    return [(doc, index.item_ids[item], *found) for (doc, item), found in sorted(best.items())]


def _item_words(items: DataFrame) -> DataFrame:
    """Number of words and the distinct words of each item."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [plain_words(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"size": pa.array(map(len, words), pa.int64()),
                                              "words": pa.array([sorted(set(own)) for own in words], pa.list_(pa.string()))})

    return items.select("text").mapInArrow(measured, "size long, words array<string>")


def _indexes(items: DataFrame, at_once: int) -> list[Broadcast[ItemIndex]]:
    """Broadcast indexes of all items that have words, with about ``at_once`` items each.

    Weights and passage lengths follow all items, so that the number of indexes changes no result.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    words = lambda of: _item_words(of).select(F.explode("words").alias("word"))
    count, total, longest = _item_words(items).agg(F.count("*"), F.sum("size"), F.max("size")).first()
    passes = max(-(-count // at_once), 1)
    holders = words(items).groupBy("word").agg(F.count("*").alias("items"))
    out = []
    for block in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == block)
        known = holders if passes == 1 else holders.join(words(own), "word", "left_semi")
        every = ItemStatistics(count, total or 0, longest or 1, dict(map(tuple, known.collect())))
        rows = own.orderBy("item_id").collect()
        out.append(items.sparkSession.sparkContext.broadcast(
            ItemIndex([r.item_id for r in rows], [r.text for r in rows], every)))
    return out


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP,
               items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Test items found in training documents: one row per ``doc_id`` and ``item_id``.

    ``score`` is the share of the item's BM25 weight in the best passage;
    ``question_overlap`` and ``answer_overlap`` are the shares of their words found in order.
    NULL or empty texts, on either side, match nothing; repeated documents are reported as
    often as they occur. More than ``items_at_once`` items are searched in blocks, with the
    same results.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def search(shared: Broadcast[ItemIndex]) -> DataFrame:
        def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b in slices(batch["text"]):
                    found = _leaks(batch["text"][a:b], shared.value, threshold, overlap)
                    doc, item, score, question, answer = zip(*found) if found else ((),) * 5
                    yield pa.RecordBatch.from_arrays([
                        batch["doc_id"][a:b].take(pa.array(doc, pa.int64())), pa.array(item, pa.int64()),
                        *(pa.array(x, pa.float64()) for x in (score, question, answer))],
                        names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return docs.mapInArrow(matched, "doc_id long, item_id long, score double, question_overlap double, "
                                        "answer_overlap double")

    return reduce(DataFrame.union, map(search, _indexes(items, items_at_once)))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no test item was found, with their own columns.

    NULL and empty texts hold no item and are kept, as are repeated rows and rows without an id.
    """
    def without(shared: Broadcast[ItemIndex]) -> Column:
        def clean(texts: pa.Array) -> pa.Array:
            out = np.ones(len(texts), bool)
            for a, b in slices(texts):
                for row, *_ in _leaks(texts[a:b], shared.value, THRESHOLD, OVERLAP):
                    out[a + row] = False
            return pa.array(out)

        return F.arrow_udf(clean, "boolean")(F.col("text").cast("string"))

    for shared in _indexes(items, ITEMS_AT_ONCE):
        docs = docs.where(without(shared))
    return docs

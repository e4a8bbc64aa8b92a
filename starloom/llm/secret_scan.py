"""Secrets in texts: tokens of fixed forms, and values in a credential's place that are hard to guess.

Fixed forms are assignments to a credential's name, access key ids and long
hexadecimal strings. Other values that a credential's name introduces ("the password is
...", "pwd -> ...") count only if an attacker would need many guesses. Their cost is the
cheapest way to cut the value into frequent words, dates, repeats, keyboard walks and
characters to be tried out one by one, found by dynamic programming in one pass.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.encoding import frequent_words

KINDS = ("assign", "access", "hex", "guess")  # order of spans that begin together
LEAST_BITS = 26.5   # about 10 ** 8 guesses
RANKED_WORDS = 30_000

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_INTRODUCED = re.compile(
    r"""(?<![A-Za-z0-9])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|auth|private)[ _-]?key)
        ["'`]?(?:\s+(?:is|was|are)\s*:?|\s*(?::=|=>|->|[:=]))\s*["'`]?([^\s"'`<>,;]+)""", re.I | re.A | re.X)
# A text without any of these holds no span, so most texts are never searched by the patterns above.
_HINTS = "(?i)pass|pwd|secret|token|key|credential|AKIA|[0-9a-f]{24}"

# Costs in bits (binary logarithms of guesses).
_CHARACTER = math.log2(10)    # trying out one character
_DATE = math.log2(366 * 120)
_YEAR = math.log2(120)
_WALK = math.log2(4 * 47)     # where a walk over the keyboard or alphabet begins, and its direction
_STEP = 0.5                   # one further key or repeat
_REPEAT = 1.0                 # that something is repeated at all
_DISGUISE = 1.0               # capitals, or digits and signs for letters
_LONGEST_UNIT = 8             # characters of a repeated piece

_TRACKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {pair for track in _TRACKS for way in (track, track[::-1]) for pair in zip(way, way[1:])}
_UNDISGUISED = str.maketrans("@4301!$57", "aaeoiisst")
_DATES = (re.compile(r"(?:19|20)\d\d([-/._]?)(?:0\d|1[0-2])\1[0-3]\d"),
          re.compile(r"[0-3]?\d([-/._])[01]?\d\1(?:19|20)?\d\d"))
_YEARS = re.compile(r"(?:19|20)\d\d")
_DATE_LENGTH = 10

# Passwords that people choose most, tried before all other words.
_FAVOURITES = ("password", "letmein", "welcome", "admin", "login", "master", "dragon", "monkey", "shadow", "changeme",
               "default", "iloveyou", "sunshine", "princess", "football", "baseball", "superman", "secret", "test", "root")


def rank_words(words: list[str]) -> dict[str, int]:
    """Guessing order of plain lower-case words: favourite passwords, then ``words`` from frequent to rare."""
    ranks: dict[str, int] = {}
    for word in (*_FAVOURITES, *(w.strip(".,;:!?()\"'").lower() for w in words)):
        if len(word) >= 3 and word.isalpha():
            ranks.setdefault(word, len(ranks) + 1)
    return ranks


def guess_bits(value: str, ranks: Mapping[str, int], longest: int | None = None, enough: float = math.inf) -> float:
    """Binary logarithm of the guesses that the cheapest cutting of ``value`` needs.

    Stops early with a lower bound once the cost can't fall below ``enough`` any more.
    """
    longest = longest or max(map(len, ranks), default=0)
    lower = value.lower()
    if len(lower) != len(value):  # a few letters have longer lower-case forms
        lower = value
    plain = lower.translate(_UNDISGUISED)
    best = [0.0] + [math.inf] * len(value)
    walk = math.inf
    repeats = [math.inf] * (_LONGEST_UNIT + 1)
    reach = max(longest, _DATE_LENGTH)  # no span but walks and repeats is longer, and these are open to the end
    for end in range(1, len(value) + 1):
        before = best[end - 1]
        goes_on = end > 1 and (lower[end - 2], lower[end - 1]) in _NEXT
        walk = min(before + _WALK, walk + _STEP if goes_on else math.inf)
        cost = min(best[end], before + _CHARACTER, walk)
        for unit in range(1, min(_LONGEST_UNIT, end - 1) + 1):
            if value[end - 1] == value[end - 1 - unit]:
                repeats[unit] = min(repeats[unit], before + _REPEAT) + _STEP
                cost = min(cost, repeats[unit])
            else:
                repeats[unit] = math.inf
        for start in range(max(0, end - longest), end - 2):
            rank = ranks.get(plain[start:end]) or ranks.get(lower[start:end])
            if rank:
                changed = value[start:end] not in ranks
                cost = min(cost, best[start] + math.log2(rank) + _DISGUISE * changed)
        best[end] = cost
        if value[end - 1].isdigit():
            for pattern, bits in ((_DATES[0], _DATE), (_DATES[1], _DATE), (_YEARS, _YEAR)):
                found = pattern.match(value, end - 1)
                if found:
                    best[found.end()] = min(best[found.end()], before + bits)
        if cost >= enough and min(best[max(0, end - reach):end + 1]) >= enough:
            return enough
    return best[-1]


def _mixed(value: str) -> bool:
    """Whether a value has more than letters alone or digits alone, as words and amounts don't."""
    return not (value.isalpha() or value.isdigit())


def find_spans(text: str, ranks: Mapping[str, int], longest: int, least_bits: float = LEAST_BITS) -> list[tuple]:
    """``(kind, start, end)`` of every secret in a text, in code points, ordered by start and kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    fixed = sorted(span[1:] for span in found)
    for m in _INTRODUCED.finditer(text):
        value = m[1].rstrip(".:!?)")
        start, end = m.start(1), m.start(1) + len(value)
        if _mixed(value) and not any(a < end and start < b for a, b in fixed):
            if guess_bits(value, ranks, longest, least_bits) >= least_bits:
                found.append(("guess", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(docs: DataFrame, ranked_words: int = RANKED_WORDS, least_bits: float = LEAST_BITS) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: kind, start and end (exclusive) of each secret in it.

    Words are ranked by their number in all documents; rarer ones than ``ranked_words`` are
    guessed by character. NULL, empty and blank texts have no spans; repeated rows give repeated
    results; other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranks = docs.sparkSession.sparkContext.broadcast(rank_words(frequent_words(docs, ranked_words)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ranks.value
        longest = max(map(len, known))
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans: list[list] = [[] for _ in range(len(batch))]
            hinted = pc.fill_null(pc.match_substring_regex(batch["text"], _HINTS), False)
            for row in pc.indices_nonzero(hinted).to_pylist():
                found = find_spans(batch["text"][row].as_py(), known, longest, least_bits)
                spans[row] = [{"kind": k, "start": a, "end": b} for k, a, b in found]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "spans": pa.array(spans, kind)})

    return docs.mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")

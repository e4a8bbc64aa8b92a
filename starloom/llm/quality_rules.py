"""Quality rules as one native Spark projection.

A threshold table names ratios of a text's lengths, symbols, stop words and lines
and the range each must stay in. The table is compiled into column expressions;
no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WINDOW = 8  # words in a repeated passage

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = tuple(sorted(set("""
a an and are as at be by for from in is it of on or that the this to was with
auf das dem den der des die ein eine für im ist mit nicht sich und von zu
avec dans de des du en est et la le les par pas pour que qui sur un une
al con del el la las lo los no para por que se su un una y
""".split())))


class Rule(NamedTuple):
    """A ratio and the inclusive range of a document worth keeping."""

    ratio: str
    at_least: float
    at_most: float


# Ratios are defined in `_ratios`.
RULES = (
    Rule("word_length", 2.0, 14.0),
    Rule("symbols_per_word", 0.0, 0.15),
    Rule("stop_words", 0.04, 1.0),
    Rule("repeated_lines", 0.0, 0.3),
)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in ``WINDOW``-word passages that occur twice or more."""
    def count(hashes: Column) -> Column:
        def covered(found: Column) -> Column:
            value = lambda at: F.get(found, at)["value"]
            twice = F.transform(found, lambda x, i: F.when(
                (value(i - 1) == x["value"]) | (value(i + 1) == x["value"]), x["at"]))
            start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
            return F.aggregate(F.sort_array(F.array_compact(twice)), start, lambda seen, at: F.struct(
                (seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words"), at.alias("last")))["words"]

        placed = F.transform(hashes, lambda x, i: F.struct(x.alias("value"), i.alias("at")))
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, _bind(F.sort_array(placed), covered)).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - WINDOW + 1)
    passages = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, WINDOW)))
    return F.when(F.size(words) >= WINDOW, _bind(passages, count)).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality`` of counts over the whole text.

    A NULL text counts as empty. Only ``text`` is read; other columns pass through
    (a column named ``quality`` is replaced).
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    parts = docs.withColumn("quality", F.struct(
        F.array_remove(F.split(whole, f"[{SPACE}]+"), "").alias("words"), lines.alias("lines"),
        F.length(F.regexp_replace(whole, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols")))
    q = F.col("quality")
    return parts.withColumn("quality", F.struct(
        F.size(q["words"]).cast("long").alias("n_words"), q["word_chars"], q["n_symbols"],
        (F.size(q["lines"]) - F.size(F.array_distinct(q["lines"]))).cast("long").alias("n_dup_lines"),
        _repeated_words(q["words"]).cast("long").alias("n_repeat_words"),
        F.size(q["lines"]).cast("long").alias("n_lines"),
        F.size(F.filter(q["words"], lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words")))


def _ratios(q: Column) -> dict[str, Column]:
    words = F.greatest(q["n_words"], F.lit(1))
    return {"word_length": q["word_chars"] / words, "symbols_per_word": q["n_symbols"] / words,
            "stop_words": q["n_stop_words"] / words,
            "repeated_lines": q["n_dup_lines"] / F.greatest(q["n_lines"], F.lit(1))}


def verdicts(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``quality`` (see :func:`measure`), ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated passages.
    ``kept``: the base holds and every rule's ratio is in its range; never NULL, so an
    empty or NULL text is rejected.
    """
    q = F.col("quality")
    base_failed = (q["n_words"] < 20) | (q["n_repeat_words"] * 100 > q["n_words"] * 30)
    kept = ~F.col("base_failed")
    ratios = _ratios(q)
    for rule in rules:
        kept &= ratios[rule.ratio].between(rule.at_least, rule.at_most)
    return measure(docs, text).withColumn("base_failed", base_failed).withColumn("kept", kept)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass, with their own columns."""
    judged = verdicts(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"), F.col("text")), rules)
    # Not a filter: Spark would copy the whole measurement into its condition, once for each rule.
    return judged.select(F.inline(F.when(F.col("kept"), F.array("own"))))

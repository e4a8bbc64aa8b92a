"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon turns the words of a clause into symbols: insults, threats, targets,
negations, reporting verbs and other words. Small transducers rewrite the symbols
by context (an insult aimed at someone, a denied one, a quoted one, a threat with
its target); composed, they are one machine that reads a clause once. A document's
score comes from the weights of its matched clauses, not from single words.

The insult lexicon starts from a short list and grows by word stems learned from
labelled documents; the clause weights are fitted on the same documents. A stem that
clean texts also use now and then is a veiled insult: the same machine reads its
context, and a text counts as insulting by how many clauses with one it holds for its
length. A text without a matched clause has the lowest score of all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import distinct, distinct_words, slices

TRAINING_ROWS = 2_500  # most documents of each label that a model is fitted on

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, CLAUSE_END = range(7)
AIMED, DENIED, QUOTED, THREATENED = range(7, 11)  # written by the transducers
VEILED, VEILED_AIMED, VEILED_DENIED, VEILED_QUOTED = range(11, 15)
SYMBOLS = 15
MATCHES = (INSULT, AIMED, DENIED, QUOTED, THREATENED)
FEATURES = len(MATCHES) + 1  # the last one for veiled insults

INSULTS = ("idiot", "moron", "stupid", "imbecile", "scum", "worthless", "pathetic", "loser")
WORDS = {
    THREAT: "kill hurt destroy beat strangle stab shoot crush".split(),
    TARGET: "you your you're u he she they him her them dich dir sie toi vous te tu usted".split(),
    NEGATION: "not never no isn't aren't don't won't nicht kein keine pas jamais nunca".split(),
    REPORT: "said says wrote writes called calls quoted claimed shouted sagte schrieb disait dijo".split(),
}

# Expected log-odds a match adds before any label is seen, and those of a document without matches.
PRIOR_WEIGHTS = {INSULT: 3.0, AIMED: 4.0, DENIED: 1.0, QUOTED: 1.0, THREATENED: 4.0}
PRIOR_VEILED = 1.0
PRIOR_BIAS = -3.0
# What a veiled insult counts in its context, in the proportions of open insults.
VEILED_COUNTS = {veiled: PRIOR_WEIGHTS[plain] / PRIOR_WEIGHTS[INSULT] for veiled, plain in (
    (VEILED, INSULT), (VEILED_AIMED, AIMED), (VEILED_DENIED, DENIED), (VEILED_QUOTED, QUOTED))}
# Forms of veiled insults among the distinct words of an insulting and of any other text.
VEILED_SHARE, CHANCE_SHARE = 0.015, 0.0005
MOST_VEILED = 20.0  # log-odds
_CLAUSE_END = r"[.!?;:]\W*$"


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer over symbols: ``steps[state][symbol]`` is (next state, output)."""

    steps: tuple[tuple[tuple[int, int], ...], ...]

    def __matmul__(self, after: "Transducer") -> "Transducer":
        """The transducer that feeds this one's output to ``after``."""
        wide = len(after.steps)
        steps = []
        for own in self.steps:
            for other in after.steps:
                row = []
                for state, out in own:
                    following, written = other[out]
                    row.append((state * wide + following, written))
                steps.append(tuple(row))
        return Transducer(tuple(steps))


def within(trigger: int, reach: int, rewrites: dict[int, int]) -> Transducer:
    """Rewrites symbols that follow ``trigger`` within ``reach`` words of the same clause."""
    def step(left: int, symbol: int) -> tuple[int, int]:
        if symbol == CLAUSE_END:
            return 0, symbol
        out = rewrites.get(symbol, symbol) if left else symbol
        return (reach if symbol == trigger else max(left - 1, 0)), out

    return Transducer(tuple(tuple(step(left, s) for s in range(SYMBOLS)) for left in range(reach + 1)))


GRAMMAR = reduce(Transducer.__matmul__, (
    within(TARGET, 4, {INSULT: AIMED, VEILED: VEILED_AIMED}),
    within(THREAT, 3, {TARGET: THREATENED}),
    within(NEGATION, 3, {INSULT: DENIED, AIMED: DENIED, THREATENED: DENIED,
                         VEILED: VEILED_DENIED, VEILED_AIMED: VEILED_DENIED}),
    within(REPORT, 8, {INSULT: QUOTED, AIMED: QUOTED, THREATENED: QUOTED,
                       VEILED: VEILED_QUOTED, VEILED_AIMED: VEILED_QUOTED}),
))


def read_clauses(symbols: Sequence[int], ends: Sequence[bool], forms: Sequence[int] | None = None,
                 grammar: Transducer = GRAMMAR) -> tuple[np.ndarray, list[tuple[frozenset[int], float]]]:
    """How many clauses hold each kind of match, in the order of ``MATCHES``, and the clauses with veiled insults.

    Each of those is told by the ``forms`` of its veiled insults and by what it counts:
    the strongest of them in its context, times the square root of how many it holds.
    """
    counts, veiled, state = Counter(), [], 0
    found, hidden, strongest = set(), set(), 0.0
    last = len(symbols) - 1
    for at, (symbol, end) in enumerate(zip(symbols, ends)):
        state, out = grammar.steps[state][symbol]
        if out in PRIOR_WEIGHTS:
            found.add(out)
        elif out in VEILED_COUNTS:
            hidden.add(forms[at] if forms is not None else at)
            strongest = max(strongest, VEILED_COUNTS[out])
        if end or at == last:
            state, _ = grammar.steps[state][CLAUSE_END]
            counts.update(found)
            if hidden:
                veiled.append((frozenset(hidden), strongest * len(hidden) ** 0.5))
            found, hidden, strongest = set(), set(), 0.0
    return np.array([counts[m] for m in MATCHES], float), veiled


def veiled_odds(clauses: Sequence[tuple[frozenset[int], float]], words: int) -> float:
    """Log-odds that a text of so many distinct ``words`` insults in these clauses rather than by chance.

    Clauses with the same veiled insults count by the square root of their number, as
    copied lines repeat a chance word too.
    """
    held: dict[frozenset[int], list[float]] = {}
    for forms, count in clauses:
        held.setdefault(forms, []).append(count)
    total = sum(sum(own) / len(own) ** 0.5 for own in held.values())
    odds = total * np.log(VEILED_SHARE / CHANCE_SHARE) - words * (VEILED_SHARE - CHANCE_SHARE)
    return float(np.clip(odds, 0, MOST_VEILED))


def _plain(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"^[^\p{L}]+|[^\p{L}]+$", "")


def _start_with(plain: pa.Array, stems: Sequence[str]) -> np.ndarray:
    if not stems:
        return np.zeros(len(plain), bool)
    return np.asarray(pc.match_substring_regex(plain, "^(?:" + "|".join(map(re.escape, stems)) + ")"))


def symbols_of(words: pa.Array, stems: Sequence[str], veiled: Sequence[str] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each word, and whether a clause ends with it."""
    plain = _plain(words)
    out = np.full(len(words), OTHER, np.int8)
    for symbol, members in WORDS.items():
        out[np.asarray(pc.is_in(plain, pa.array(members, plain.type)))] = symbol
    out[(out == OTHER) & _start_with(plain, veiled)] = VEILED
    out[_start_with(plain, stems)] = INSULT
    return out, np.asarray(pc.match_substring_regex(words, _CLAUSE_END))


def clause_features(column: pa.Array, stems: Sequence[str], veiled: Sequence[str] = ()) -> np.ndarray:
    """Matched clauses of every text (log scale), one column for each of ``MATCHES``, and its veiled insults.

    Veiled insults are given as log-odds (:func:`veiled_odds`).
    """
    words, places, rows = distinct_words(column)
    symbol, ends = symbols_of(words, stems, veiled)
    read = symbol[places]
    form = np.asarray(_plain(words).dictionary_encode().indices)
    out = np.zeros((len(column), FEATURES))
    hits = np.flatnonzero((read == INSULT) | (read == THREAT) | (read == VEILED))
    for row in distinct(np.searchsorted(rows, hits, side="right") - 1):
        own = slice(rows[row], rows[row + 1])
        forms = form[places[own]]
        matches, hidden = read_clauses(read[own].tolist(), ends[places[own]].tolist(), forms.tolist())
        out[row, :-1] = np.log1p(matches)
        out[row, -1] = veiled_odds(hidden, len(distinct(forms))) if hidden else 0.0
    return out


def learn_stems(toxic: Sequence[str], clean: Sequence[str], support: int = 3, purity: int = 5
                ) -> tuple[list[str], list[str]]:
    """Word stems of insults and of veiled insults, found in toxic texts.

    An insult marks a text by one word, a veiled insult by two distinct words with its
    stem. The stem explaining most of the texts left is taken first. It must mark
    ``support`` more toxic texts than ``purity`` times the clean ones, however many
    texts there are. Of stems that explain the same texts the longest is taken.
    """
    def marks(text: str) -> set[tuple[bool, str]]:
        words = set(re.findall(r"[^\W\d_]+", text.lower()))
        forms = Counter(w[:k] for w in words for k in range(4, 12) if len(w) >= k)
        return {(True, stem) for stem in forms} | {(False, stem) for stem, n in forms.items() if n > 1}

    marked = [marks(text) for text in toxic]
    candidates = {mark for mark, n in Counter(m for own in marked for m in own).items() if n >= support}
    clean_texts: Counter[tuple[bool, str]] = Counter()
    for text in clean:
        clean_texts.update(marks(text) & candidates)
    candidates = {mark for mark in candidates if clean_texts[mark] * purity < len(toxic)}
    marked = [own & candidates for own in marked]
    gain = Counter(mark for own in marked for mark in own)
    chosen: list[tuple[bool, str]] = []
    while gain:
        best = max(gain, key=lambda m: (gain[m] - purity * clean_texts[m], m[0], len(m[1]), m[1]))
        if gain[best] - purity * clean_texts[best] < support:
            break
        chosen.append(best)
        for own in marked:
            if best in own:
                gain.subtract(own)
                own.clear()
        gain = +gain
    return [stem for alone, stem in chosen if alone], [stem for alone, stem in chosen if not alone]


@dataclass
class ToxicityModel:
    stems: list[str]
    veiled: list[str]
    weights: np.ndarray  # of the features, then the bias

    def scores(self, column: pa.Array) -> np.ndarray:
        odds = clause_features(column, self.stems, self.veiled) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit(texts: Sequence[str], labels: Sequence[int]) -> ToxicityModel:
    """Learn stems and clause weights; without labelled texts the prior weights remain."""
    labels = np.asarray(labels, float)
    toxic, clean = [t for t, y in zip(texts, labels) if y], [t for t, y in zip(texts, labels) if not y]
    told = clause_features(pa.array(toxic, pa.string()), INSULTS).any(axis=1)
    learned, veiled = learn_stems([t for t, known in zip(toxic, told) if not known], clean)
    stems = sorted({*INSULTS, *learned})
    prior = np.array([*PRIOR_WEIGHTS.values(), PRIOR_VEILED, PRIOR_BIAS])
    weights = prior.copy()
    if len(labels):
        x = np.column_stack([clause_features(pa.array(texts, pa.string()), stems, veiled), np.ones(len(labels))])
        for _ in range(25):  # Newton steps of a logistic regression held near the prior weights
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(prior))
            weights += np.clip(np.linalg.solve(curve, x.T @ (labels - p) - (weights - prior)), -3, 3)
    return ToxicityModel(stems, veiled, weights)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on at most ``rows`` documents of each label; rows without a label are left out."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    order = (F.xxhash64("doc_id"), "doc_id")
    chosen = known.where("label = 1").orderBy(*order).limit(rows).union(
        known.where("label = 0").orderBy(*order).limit(rows))
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    read = sample.select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    return fit(read["text"].to_pylist(), read["label"].to_pylist())


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document.

    A NULL or empty text has no clauses and gets the score of a document without
    matches, the lowest there is; repeated rows get a row each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][a:b],
                                                  "score": shared.value.scores(batch["text"][a:b])})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(scored, "doc_id long, score double"))

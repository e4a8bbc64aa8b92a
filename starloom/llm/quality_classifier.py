"""Text quality by naive Bayes support vectors.

A text is the set of its word and word-shape n-grams. Each n-gram's indicator is
scaled by its class log-count ratio, and a linear hinge-loss model is fitted to
the scaled indicators by dual coordinate descent. The model is a fixed-size array
of weights, so scoring is one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import distinct, distinct_words, mix, slices, string_hashes

TRAINING_ROWS = 8_000  # most labelled rows a model is fitted on
FEATURES = 1 << 18
SHAPE_GRAMS = 3


def text_features(column: pa.Array) -> list[np.ndarray]:
    """The distinct n-gram features of each text; a text without words has none.

    Features are words, and runs of up to three word shapes: letter and digit runs
    are shortened to one sign each, and a word equal to the one before is marked.
    """
    words, places, rows = distinct_words(column)
    shapes = words
    for pattern, sign in ((r"\p{Lu}+", "\x01"), (r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "\x02"), (r"\d+", "\x03")):
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    kept = string_hashes(words)[places]
    shape = string_hashes(shapes)[places]
    shape[1:] += (places[1:] == places[:-1]).astype(np.uint64)
    features = [kept % FEATURES]
    gram = np.zeros(len(shape), np.uint64)
    for n in range(1, SHAPE_GRAMS + 1):
        gram = mix(gram[:len(shape) - n + 1] + shape[n - 1:] * np.uint64(2 * n + 1)) if len(shape) >= n else gram[:0]
        features.append(gram % FEATURES)
    out = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        own = [f[a:max(b - n, a)] for f, n in zip(features, (0, *range(SHAPE_GRAMS)))]
        out.append(distinct(np.concatenate(own).astype(np.uint32)))
    return out


@dataclass
class Model:
    """Log-count ratios, weights of the scaled indicators, and the calibration of margins."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        scaled = self.ratios[features]
        norm = np.sqrt(np.dot(scaled, scaled)) or 1.0
        return float(np.dot(scaled, self.weights[features]) / norm + self.bias)

    def score(self, features: np.ndarray) -> float:
        """Between 0 and 1; higher means label 1 is likelier."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -50, 50))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    counts = [np.ones(FEATURES), np.ones(FEATURES)]
    for features, label in zip(rows, labels):
        counts[int(label)][features] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 10, seed: int = 7) -> Model:
    """Fit a model on feature sets and their 0/1 labels; both classes weigh the same."""
    labels = np.asarray(labels, np.int64)
    positive = int(labels.sum())
    if not 0 < positive < len(labels):  # nothing to tell apart: the only label seen is certain
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0, 4.0 if positive else -4.0 if len(labels) else 0.0)
    ratios = log_count_ratios(rows, labels)
    scaled = []
    for features in rows:
        x = ratios[features]
        scaled.append(x / (np.sqrt(np.dot(x, x)) or 1.0))
    sign = np.where(labels == 1, 1.0, -1.0)
    limit = cost * len(labels) / 2 / np.where(labels == 1, positive, len(labels) - positive)
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            features, x = rows[i], scaled[i]
            gradient = sign[i] * (np.dot(weights[features], x) + bias) - 1
            new = min(max(dual[i] - gradient / (np.dot(x, x) + 1), 0.0), limit[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[features] += step * x
                bias += step
                dual[i] = new
    model = Model(ratios, weights, bias)
    margins = np.array([model.margin(features) for features in rows])
    model.slope, model.shift = _calibrate(margins, labels)
    return model


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the margin (Newton steps, slightly smoothed labels)."""
    target = np.where(labels == 1, 1 - 1 / (labels.sum() + 2), 1 / ((labels == 0).sum() + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    fitted = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -50, 50)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        fitted += np.clip(np.linalg.solve(curve, x.T @ (target - p) - 1e-3 * fitted), -5, 5)
    return float(fitted[0]), float(fitted[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, the same ones on every run.

    Rows whose label is NULL are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> Model:
    """Fit a model on at most ``rows`` of the labelled documents."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [f.tobytes() for f in text_features(batch["text"])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "label": batch["label"],
                                              "features": pa.array(sets, pa.binary())})

    sample = (labelled_sample(docs, labels, label, rows)
              .mapInArrow(extract, "doc_id long, label int, features binary").toArrow().sort_by("doc_id"))
    return fit([np.frombuffer(f, np.uint32) for f in sample["features"].to_pylist()], sample["label"].to_numpy())


def score_documents(docs: DataFrame, model: Model, keep_text: bool = True) -> DataFrame:
    """``docs`` with a double column ``score`` (replaced if there), without ``text`` if that is not to be kept.

    Every row gets a score; a NULL or empty text gets that of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "score"])
    kept = [c for c in docs.columns if keep_text or c != "text"]
    schema = docs.select(*[F.col(f"`{c}`") for c in kept], F.lit(0.0).alias("score")).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                scores = [shared.value.score(f) for f in text_features(batch["text"][a:b])]
                yield pa.RecordBatch.from_arrays([*(batch[c][a:b] for c in kept), pa.array(scores, pa.float64())],
                                                 names=[*kept, "score"])

    return docs.mapInArrow(scored, schema)


def keep_good(docs: DataFrame, labels: DataFrame, training_docs: DataFrame | None = None,
              least: float = 0.5) -> DataFrame:
    """The documents whose score is ``least`` or more, with their own columns, a ``score`` of theirs included.

    NULL and empty texts are judged like texts without words; repeated rows are judged alike.
    """
    model, own = train(docs if training_docs is None else training_docs, labels), "__own_score"
    scored = score_documents(docs.withColumnRenamed("score", own), model).where(F.col("score") >= least).drop("score")
    return scored.withColumnRenamed(own, "score").select(*[F.col(f"`{c}`") for c in docs.columns])

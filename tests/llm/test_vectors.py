"""Hard negatives and vector codes against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import hard_negatives
from starloom.llm.hard_negatives import bit_planes, exact_scores, mine_hard_negatives, subset_sums
from starloom.llm.vector_codes import Assignment, Codebooks, encode_vectors, errors_by_label

SCHEMA = "vec_id long, embedding array<float>, label int, score string, code string"  # extra columns with clashing names


def _rows(count, width, seed=1):
    """Made-up vectors around a few centres, with ties, repeated rows and unusable ones."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 0.3, (5, width))
    rows = [(i, (centres[i % 5] + draw.normal(0, 0.1, width)).astype(np.float32).tolist(), i % 3, "s", "c") for i in range(count)]
    rows[count // 2:count // 2 + 8] = [(i, rows[3][1], i % 3, None, None) for i in range(count // 2, count // 2 + 8)]
    bad = [None, [None] * width, [math.nan] + [0.0] * (width - 1), [math.inf] * width]
    return rows + [rows[7]] + [(count + i, v, 1, "s", "c") for i, v in enumerate(bad)] + [(count + 9, rows[0][1], None, "s", "c")]


def _integers(vector, scale):
    return [math.floor(scale * float(x)) for x in vector]


def _usable(rows):
    return [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


@pytest.mark.parametrize("reach", [1, 200, 1 << 20])
def test_scores_from_subset_sums_are_exact(reach):
    draw = np.random.default_rng(reach)
    anchors, rows = (draw.integers(-reach, reach, (n, 19)) for n in (5, 40))
    assert np.array_equal(exact_scores(bit_planes(rows), subset_sums(anchors)), rows @ anchors.T)


@pytest.mark.parametrize("table_bytes", [1 << 26, 1 << 14])  # all anchors at once, and a few at a time
def test_hard_negatives_match_brute_force(spark, monkeypatch, table_bytes):
    monkeypatch.setattr(hard_negatives, "TABLE_BYTES", table_bytes)
    monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", 64)
    rows = _rows(150, 12)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0, 2, 3).collect()
    given = [(i, np.array(_integers(v, 256)), label) for i, v, label, *_ in _usable(rows) if label is not None]
    want = []
    for anchor, vector, label in given:
        if anchor % 10 == 0:
            ranked = sorted((-int(v @ vector), i, other) for i, v, other in given if i != anchor)
            for score, positive in [(-s, i) for s, i, other in ranked if other == label][:2]:
                fits = [(i, -s) for s, i, other in ranked if other != label and 30 * score <= -100 * s <= 90 * score][:3]
                want += [(anchor, positive, k, i, score, s) for k, (i, s) in enumerate(fits, 1)]
    assert sorted(map(tuple, got)) == sorted(want) and want


def test_hard_negatives_without_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("count,width", [(300, 16), (9, 6)])
def test_vector_codes_match_brute_force(spark, count, width):
    rows = _rows(max(count, 20), width)
    rows = rows if count > 20 else rows[:count]
    codes = encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), parts=4, entries=16, rounds=5)
    got = errors_by_label(codes.rows).select("vec_id", "code", "error", "label_error").collect()
    usable = sorted(_usable(rows), key=lambda r: r[0])
    filled = -(-width // 4) * 4
    vectors = np.array([_integers(r[1], 4096) + [0] * (filled - width) for r in usable]).reshape(len(usable), 4, -1)
    books = vectors[:16].transpose(1, 0, 2).copy()
    for step in range(6):
        away = ((vectors[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = away.argmin(axis=2)
        for p, e in np.ndindex(*books.shape[:2]) if step < 5 else ():
            if (code[:, p] == e).any():
                books[p, e] = vectors[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    error = away.min(axis=2).sum(axis=1).tolist()
    labels = [r[2] for r in usable]
    want = [(r[0], c.astype(np.uint8).tobytes(), e, sum(x for x, other in zip(error, labels) if other == r[2]))
            for r, c, e in zip(usable, code, error)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert np.array_equal(codes.codebooks.history[-1], books)
    shuffled = errors_by_label(codes.rows, broadcast_labels=0).select("vec_id", "code", "error", "label_error")
    assert sorted(map(tuple, shuffled.collect())) == sorted(want)


def test_bounds_save_comparisons_and_keep_the_codes():
    draw = np.random.default_rng(3)
    vectors = draw.integers(-3000, 3000, (500, 8))
    books = Codebooks(vectors[:16].reshape(16, 2, 4).transpose(1, 0, 2)[None])
    known = Assignment.start(500, 2).update(vectors, books)
    for _ in range(8):
        books = books.next(known.sums(vectors, 16))
        known, afresh = known.update(vectors, books), Assignment.start(500, 2).update(vectors, books)
        assert np.array_equal(known.code, afresh.code) and np.array_equal(known.error, afresh.error)
    assert known.compared < afresh.compared / 2


def test_vector_codes_without_rows(spark):
    codes = encode_vectors(spark.createDataFrame([], SCHEMA))
    assert errors_by_label(codes.rows).count() == 0 and codes.codebooks.digest()

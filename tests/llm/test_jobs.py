"""The jobs over a whole source folder, recounted row by row in plain Python."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starloom.llm import jobs
from starloom.llm.word_bpe import read_tokenizer

END_OF_TEXT = 2
WORD = r"[^\x20\x09-\x0D]+"


def _read(source_dir, name):
    return pq.read_table(os.path.join(source_dir, f"{name}.parquet")).to_pylist()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def encoded(sf_small):
    """Token ids and decoded text of every document, by the tokenizers library."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    docs = sorted(_read(sf_small, "documents"), key=lambda r: r["doc_id"])
    found = tokenizer.encode_batch([r["text"] or "" for r in docs], add_special_tokens=False)
    return [(r["doc_id"], e.ids, tokenizer.decode(e.ids, skip_special_tokens=False)) for r, e in zip(docs, found)]


def _packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_token_archive(spark, sf_small, encoded):
    want, start = [], 0
    for doc_id, ids, _ in encoded:
        ids = [*ids, END_OF_TEXT]
        want.append((doc_id, start, len(ids), zlib.crc32(_packed(ids))))
        start += len(ids)
    assert _rows(jobs.token_archive(spark, sf_small)) == want


def test_bpe_round_trip(spark, sf_small, encoded):
    assert _rows(jobs.bpe_round_trip(spark, sf_small)) == [
        (doc_id, len(ids), hashlib.sha256(_packed(ids)).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
        for doc_id, ids, text in encoded]


def test_web_archive(spark, sf_small):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in _read(sf_small, "pages")]
    first = {}
    for page_id, payload in sorted(pages):
        first.setdefault(payload, page_id)
    want = {page_id: (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                      *(("response", None) if first[payload] == page_id else ("revisit", first[payload])))
            for page_id, payload in pages}
    rows = jobs.web_archive(spark, sf_small).collect()
    assert len(rows) == len(pages) and {r[0]: tuple(r[1:]) for r in rows} == want


def test_near_duplicates(spark, sf_small):
    def shingles(text):
        words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()

    sets = {r["doc_id"]: shingles(r["text"]) for r in _read(sf_small, "documents")}
    component = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) * 100 < 85 * max(len(x), len(y)) or component[a] == component[b] or not x:
                continue
            shared = len(x & y)
            if 100 * shared >= 85 * (len(x) + len(y) - shared):
                low, high = sorted((component[a], component[b]))
                component = {k: low if v == high else v for k, v in component.items()}
    assert _rows(jobs.near_duplicates(spark, sf_small)) == [(i, len(sets[i]), component[i]) for i in ids]


def test_conversations(spark, sf_small):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turns = collections.defaultdict(list)
    for r in sorted(_read(sf_small, "conversations"), key=lambda r: (r["conv_id"], r["turn"])):
        turns[r["conv_id"]].append((r["role"], r["text"] or ""))
    want = {}
    for conv_id, own in turns.items():
        loss = "".join(text for role, text in own if role == "assistant")
        want[conv_id] = (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)), len(loss), digest(loss))
    rows = jobs.format_and_read(jobs.read_table(spark, sf_small, "conversations")).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in rows} == want
    assert len(rows) == len(want)


def test_verbatim_benchmark_items_are_leaks(spark, sf_small):
    def words(text):
        return " " + " ".join(re.findall(r"\w+", (text or "").lower())) + " "

    docs = {r["doc_id"]: words(r["text"]) for r in _read(sf_small, "documents")}
    items = {r["item_id"]: words(r["text"]) for r in _read(sf_small, "benchmark")}
    verbatim = {(d, i) for d, text in docs.items() for i, item in items.items() if item.strip() and item in text}
    found = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, sf_small).collect()}
    assert verbatim <= found and len(found - verbatim) <= len(verbatim) // 10


@pytest.mark.parametrize("job,label,part,parts,limit", [
    (jobs.quality_scores, "quality", 1, 3, 0.5), (jobs.toxicity_scores, "toxic", 2, 4, 0.3)])
def test_scores_on_held_out_labels(spark, sf_mid, job, label, part, parts, limit):
    labels = {r["doc_id"]: r[label] for r in _read(sf_mid, "labels")}
    rows = job(spark, sf_mid).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r["doc_id"] for r in _read(sf_mid, "documents"))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == part) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= limit) for r in rows)
    known = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(r.predicted == labels[r.doc_id] for r in known) >= 0.9 * len(known) > 0

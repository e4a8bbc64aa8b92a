"""Token ids, archives, the lexicon and unigram counts."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import rans
from starloom.llm.encoding import decode_documents, encode_documents
from starloom.llm.lexicon import Lexicon, compile_lexicon
from starloom.llm.token_archive import read_archive, write_archive
from starloom.llm.token_counts import WORD_START, UnigramCounter, count_tokens, read_pieces
from starloom.llm.word_bpe import read_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("tokens", [[7] * 5000, [3], list(range(3000)), list(np.random.default_rng(1).zipf(1.5, 200_000) % 900)])
def test_coded_blocks_round_trip_from_any_checkpoint(tokens):
    tokens = np.array(tokens, np.uint32)
    table = rans.Table.from_bytes(rans.Table(rans.frequencies(np.bincount(tokens))).to_bytes())
    block = rans.encode_block(tokens, table)
    assert np.array_equal(rans.decode_block(block, table), tokens)
    middle = len(tokens) * 3 // 4
    assert np.array_equal(rans.decode_block(block, table, middle, middle + 9), tokens[middle:middle + 9])
    block.checksum ^= 1
    with pytest.raises(ValueError):
        rans.decode_block(block, table)


def test_archive_keeps_all_documents_in_order(spark, odd_docs, no_docs, tokenizer, tmp_path):
    write_archive(odd_docs, str(tmp_path / "a"), segment_tokens=500)
    read = sorted(read_archive(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in read]
    assert [r.doc_id for r in read] == sorted((r.doc_id for r in odd_docs.collect()), key=lambda i: (i is not None, i))
    assert [r.start for r in read] == [0, *itertools.accumulate(map(len, ids))][:-1]
    assert sorted(ids) == sorted(_ids(tokenizer, r.text) + [2] for r in odd_docs.collect())
    write_archive(no_docs, str(tmp_path / "b"))
    assert read_archive(spark, str(tmp_path / "b")).count() == 0


def test_lexicon_finds_its_words_only(tmp_path):
    words = [b"a", b"ab", b"tap", b"taps", b"top", b"tops", "é".encode()]
    compile_lexicon(words, [np.arange(i, dtype="<u4").tobytes() for i in range(len(words))], str(tmp_path / "l"))
    lexicon = Lexicon(str(tmp_path / "l"))
    found = lexicon.numbers(pa.array([w.decode() for w in words] + ["", "t", "tapsx", "b"]))
    assert (found[len(words):] == -1).all() and len(lexicon._finals) < sum(map(len, words))  # shared endings
    for i, number in enumerate(found[:len(words)]):
        assert lexicon.ids[lexicon.offsets[number]:lexicon.offsets[number + 1]].tolist() == list(range(i))


@pytest.mark.parametrize("lexicon_words", [5, 1000])
def test_encoding_equals_the_library(spark, odd_docs, no_docs, tokenizer, lexicon_words):
    encoded = encode_documents(odd_docs, lexicon_words=lexicon_words, decode=True)
    got = sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in encoded.collect())
    want = sorted((r.doc_id or -1, ids := _ids(tokenizer, r.text), tokenizer.decode(ids, skip_special_tokens=False))
                  for r in odd_docs.collect())
    assert got == want
    assert sorted(r.text for r in decode_documents(encoded).collect()) == sorted(w[2] for w in want)
    assert encode_documents(no_docs).count() == 0


def test_prepared_corpus_is_decoded_again(spark, odd_docs):
    rows = corpus_pipeline.encode(spark, odd_docs, "")
    want = decode_documents(rows).collect()
    assert sorted((str(r.doc_id), r.decoded) for r in rows.collect()) == sorted((str(r.doc_id), r.text) for r in want)


def test_unigram_counts_match_all_segmentations(odd_docs, no_docs):
    pieces = {WORD_START: -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, WORD_START + "ab": -4.0, "ba": -4.4, "abab": -7.0}
    counter = UnigramCounter(pieces)

    def best(text):
        options = []
        for cuts in itertools.product((0, 1), repeat=len(text) - 1):
            parts, start = [], 0
            for i, cut in enumerate((*cuts, 1), 1):
                if cut:
                    parts.append(text[start:i])
                    start = i
            known = [pieces.get(p, len(p.encode()) * counter.byte_score if len(p) == 1 else None) for p in parts]
            if None not in known:
                options.append((-sum(known), sum(1 if p in pieces else len(p.encode()) for p in parts)))
        return min(options)[1]

    words = ["".join(w) for n in range(1, 6) for w in itertools.product("abé", repeat=n)]
    assert counter.count(words) == [best(WORD_START + w) for w in words]
    counts = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(odd_docs).collect()}
    assert counts[0] == counts[1] == counts[2] == (0, 0) and counts[3] == (1, UnigramCounter(read_pieces()).count(["one"])[0])
    assert count_tokens(no_docs).count() == 0

"""Secret spans and guess costs. All credentials here are made up for the tests."""

from __future__ import annotations

import math
import re

import pytest

from starloom.llm import secret_scan
from starloom.llm.encoding import frequent_words
from starloom.llm.secret_scan import find_spans, guess_bits, rank_words, scan_secrets

RANKS = rank_words(["river", "House,", "the", "of", "1234"])
LONGEST = max(map(len, RANKS))
HEX = "04dbebab91ab85687d33eeaaf9ac699e1188f962"


def _fixed(text):
    """Fixed forms as plainly as they can be said: match, then drop what is too short."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    out = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, end, kind in sorted(out)]


TEXTS = [f'é token = "{HEX}" and {HEX}', "secret=token : abcdefgh", "TOKEN:abcde PassWord = 'abcdef'", f"AKIA{'Q7' * 8} AKIAAKIA{'X' * 9}",
         "ſecret=abcdefgh apikey= a/b+c=d.e", f"api_key={HEX}", "passwd:'x", "AKIA" * 6, f"{HEX[:23]}g{HEX[:24]}", "token=" * 5]


def test_fixed_forms_match_their_plain_statement(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(100 + i, t, None, None) for i, t in enumerate(TEXTS)], odd_docs.schema).union(odd_docs)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = scan_secrets(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert [tuple(s) for s in row.spans if s.kind != "guess"] == _fixed(texts[row.doc_id] or "")
    assert scan_secrets(no_docs).count() == 0


@pytest.mark.parametrize("text,found", [
    ("The password is xK9#vQ2!mZ, as agreed.", "xK9#vQ2!mZ"), ("pwd -> `t7Gq-92hLw0p`", "t7Gq-92hLw0p"),
    ("The password is riverhouse1", None), ("the secret is understanding", None), ("pwd: 2019-05-17", None),
    ("Your token: 1234567890qwertyuiop!", None), ("pwd: abc1abc1abc1abc1abc1", None), ("the key point is x9K#vQ2!mZ", None)])
def test_only_values_hard_to_guess_are_reported(text, found):
    spans = [text[a:b] for kind, a, b in find_spans(text, RANKS, LONGEST) if kind == "guess"]
    assert spans == ([found] if found else [])


def _cheapest(value):
    """The cheapest cutting, by trying every span with its own cost."""
    def span(a, b):
        part, low = value[a:b], value[a:b].lower()
        costs = [secret_scan._CHARACTER] if b - a == 1 else []
        for word in {low, low.translate(secret_scan._UNDISGUISED)} & RANKS.keys():
            costs.append(math.log2(RANKS[word]) + (part not in RANKS))
        if all(p in secret_scan._NEXT for p in zip(low, low[1:])):
            costs.append(secret_scan._WALK + secret_scan._STEP * (b - a - 1))
        for unit in range(1, 9):
            if a >= unit and all(value[i] == value[i - unit] for i in range(a, b)):
                costs.append(secret_scan._REPEAT + secret_scan._STEP * (b - a))
        costs += [secret_scan._DATE for p in secret_scan._DATES if (m := p.match(value, a)) and m.end() == b]
        costs += [secret_scan._YEAR] if re.fullmatch("(19|20)[0-9]{2}", part) else []
        return min(costs, default=math.inf)

    best = [0.0]
    for b in range(1, len(value) + 1):
        best.append(min(best[a] + span(a, b) for a in range(b)))
    return best[-1]


@pytest.mark.parametrize("value", ["river1987", "R1ver-the-h0use", "qwertzuiop", "aaaaaaaab", "xyxyxyxy12", "17.05.2019x", "20190517",
                                   "P@ssw0rd!", "zxcvfdsa4321", "", "İstanbul9", "of1999the2001of"])
def test_guess_cost_is_the_cheapest_cutting(value):
    cost = guess_bits(value, RANKS)
    assert cost == pytest.approx(_cheapest(value))
    for enough in (3.0, 10.0, 20.0):  # stopping early never changes the verdict
        assert (guess_bits(value, RANKS, LONGEST, enough) >= enough) == (cost >= enough)


def test_frequent_words_leave_out_ties_beyond_the_limit(spark):
    docs = spark.createDataFrame([("a a a a b b c c d",), (None,), ("a b",)], "text string")
    assert frequent_words(docs, 3) == ["a", "b", "c"]
    assert frequent_words(docs, 2) == ["a", "b"] and frequent_words(docs, 1) == ["a"]
    assert frequent_words(docs.limit(0)) == []

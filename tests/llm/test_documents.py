"""Quality, toxicity, leaks and near duplicates of documents."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import decontamination, quality_classifier, quality_rules, toxicity
from starloom.llm.similarity_join import find_links, in_short_lists, keep_one_of_each, similarity_classes
from tests.llm.conftest import prose

WORD = r"[^\x20\x09-\x0D]+"


def _measure(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_match_a_recount(spark, odd_docs, no_docs):
    lines = spark.createDataFrame([(50, "a b\n\na b\n \n# c|d\na b ", "", ""), (51, prose(5, 64) + "\n" + prose(5, 64), "", "")],
                                  odd_docs.schema)
    for row in quality_rules.verdicts(odd_docs.union(lines)).collect():
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == _measure(row.text)
        assert row.base_failed == (q.n_words < 20 or 100 * q.n_repeat_words > 30 * q.n_words)
        assert row.kept in (True, False) and not (row.kept and row.base_failed)
    kept = quality_rules.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns and {4, 5} <= {r.doc_id for r in kept.collect()}
    assert quality_rules.keep_good(no_docs).count() == 0


def test_classifier_tells_held_out_junk(spark, odd_docs, no_docs):
    # Made-up junk: prose in capitals with marks behind every word.
    texts = [prose(i, 60) if i % 2 else prose(i, 60).upper().replace(" ", "!! ") for i in range(400)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], odd_docs.schema)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(300, None)], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score_documents(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in range(301, 400)]) > 0.97
    scored = quality_classifier.score_documents(odd_docs, model)
    assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == odd_docs.count()
    assert quality_classifier.score_documents(no_docs, quality_classifier.train(no_docs, labels)).count() == 0
    kept = quality_classifier.keep_good(docs.withColumn("score", F.lit("own")), labels)
    assert kept.columns == docs.columns and {r.score for r in kept.collect()} == {"own"}


def test_clause_grammar_reads_context():
    def matches(text):
        words = toxicity.pa.array([text])
        found = np.expm1(toxicity.clause_features(words, toxicity.INSULTS)[0]).round()
        return {m for m, n in zip(toxicity.MATCHES, found) if n}

    # Made-up insults and threats.
    assert matches("You are an idiot.") == {toxicity.AIMED}
    assert matches("What an idiot.") == {toxicity.INSULT}
    assert matches("You are not an idiot.") == {toxicity.DENIED}
    assert matches('He wrote "you idiot" there.') == {toxicity.QUOTED}
    assert matches("I will hurt you.") == {toxicity.THREATENED}
    assert matches("It will hurt. You can rest.") == set()


def test_toxicity_learns_stems_for_held_out_texts(spark, odd_docs, no_docs):
    # Made-up insult with changing endings.
    texts = [prose(i, 60) + (f" grobnik{'aeiou'[i % 5]}x." if i % 4 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], odd_docs.schema)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(301, 400))
    assert toxicity.score_documents(odd_docs, model).count() == odd_docs.count()
    assert toxicity.score_documents(no_docs, toxicity.train(no_docs, labels)).count() == 0


def test_insults_that_clean_texts_also_hold_count_by_their_forms():
    # Made-up stem: clean texts hold one word with it by chance, toxic ones several forms.
    def text(i):
        forms = [f"velmar{'aeiouy'[(i // 4 + k) % 6]}s" for k in range(3 if i % 4 == 0 else i % 4 == 1)]
        return " ".join([prose(i, 60), *forms]) + "."

    model = toxicity.fit([text(i) for i in range(200)], [int(i % 4 == 0) for i in range(200)])
    scores = model.scores(toxicity.pa.array([text(i) for i in range(200, 260)]))
    assert model.veiled and all((s >= 0.3) == (i % 4 == 0) for i, s in enumerate(scores, 200))


def test_veiled_insults_are_read_in_context_and_each_time():
    def odds(text):
        return toxicity.clause_features(toxicity.pa.array([text]), toxicity.INSULTS, ["velmar"])[0, -1]

    # Made-up stem of a veiled insult.
    plain = odds("What a velmaris that was.")
    assert odds("You are a velmaris indeed.") > plain > odds("That is not a velmaris.") > 0
    assert odds('He wrote "a velmaris" there.') < plain < odds("What a velmaris. That velmaris was.")
    assert odds("What a day that was.") == 0
    # Clauses are scored, so two with an insult each say more than one with both.
    two = odds("What a velmaris that was. What a velmarun it is.")
    assert plain < odds("What a velmaris that was and what a velmarun it is.") < two


def test_texts_without_a_matched_clause_are_never_flagged():
    # Made-up insults; toxic labels on texts without any must not make plain texts toxic.
    texts = [prose(i, 60) + (" What a grobnik." if i % 4 == 0 else "") for i in range(200)]
    model = toxicity.fit(texts, [int(i % 4 == 0 or i % 10 == 1) for i in range(200)])
    plain, empty, matched = model.scores(toxicity.pa.array([prose(500, 600), None, "What a grobnik."]))
    assert plain == empty < 0.3 <= matched


def test_rare_insults_are_learned_from_many_texts_too():
    # Made-up insults: one in nearly all texts, one in four of them.
    toxic = [prose(i, 16) + (" grobnik." if i % 300 == 0 else " velmaris.") for i in range(1200)]
    stems, _ = toxicity.learn_stems(toxic, [prose(i, 16) for i in range(1200, 1300)])
    assert {"grobnik", "velmaris"} <= set(stems)


def test_leaks_are_found_and_clean_texts_left(spark, odd_docs, no_docs):
    items = [(i, " ".join(f"{w}{i % 7}x{k}" for k, w in enumerate(prose(i, 32).split()))) for i in range(40)]
    items += [(90, None), (91, ""), (92, "Who built it? Ada of Lund did.")]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = odd_docs.union(spark.createDataFrame(
        [(100, prose(7, 200) + " " + items[3][1].upper() + " " + prose(8, 200), "", ""),
         (101, prose(9, 90) + " " + " ".join(items[4][1].split()[:8]), "", ""),
         (102, "Who built it? Ada of Lund did.", "", "")], odd_docs.schema))
    for at_once in (1000, 15):
        found = decontamination.find_leaks(docs, table, items_at_once=at_once).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(100, 3), (102, 92)}
    nameless = docs.union(spark.createDataFrame([(None, "Who built it? Ada of Lund did.", "", "")], odd_docs.schema))
    left = decontamination.drop_leaks(nameless, table)
    assert left.columns == docs.columns and left.count() == docs.count() - 2
    assert left.where("text LIKE 'Who built%'").count() == 0
    assert decontamination.find_leaks(no_docs, table).count() == decontamination.find_leaks(docs, table.limit(0)).count() == 0


def test_items_with_changed_words_are_found(spark):
    draw = random.Random(6)
    texts = {i: [f"{w}{draw.randrange(300)}" for w in prose(i, 32).split()] for i in range(60)}
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "item_id long, text string")
    rows = []
    for i, words in texts.items():
        for at in draw.sample(range(len(words)), len(words) // 10):
            words = [*words[:at], "other", *words[at + 1:]]
        shuffled = draw.sample(words, len(words))  # the same words in another order are no leak
        rows += [(i, f"{prose(i + 90, 80)} {' '.join(words)} {prose(i + 99, 80)}"), (100 + i, " ".join(shuffled))]
    found = [decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), table, items_at_once=n).collect()
             for n in (1000, 25)]
    scores = [{(r.doc_id, r.item_id): pytest.approx(r.score) for r in rows} for rows in found]
    assert scores[0].keys() == scores[1].keys()  # blocks of items change neither hits nor scores
    assert {(r.doc_id, r.item_id): r.score for r in found[0]} == scores[1]
    assert {(r.doc_id, r.item_id) for r in found[0]} == {(i, i) for i in texts}


def test_words_in_order_is_the_longest_common_subsequence():
    draw = random.Random(8)
    for _ in range(300):
        part, passage = ([draw.choice("abcd") for _ in range(draw.randrange(1, 9))] for _ in range(2))
        best = [[0] * (len(passage) + 1) for _ in range(len(part) + 1)]
        for i, a in enumerate(part):
            for k, b in enumerate(passage):
                best[i + 1][k + 1] = best[i][k] + 1 if a == b else max(best[i][k + 1], best[i + 1][k])
        assert decontamination.words_in_order(part, passage) == best[-1][-1]


def test_search_returns_all_items_above_the_threshold():
    draw = random.Random(2)
    texts = [prose(i, 40) for i in range(120)]
    index = decontamination.ItemIndex(range(120), texts)
    for _ in range(60):
        terms = sorted(draw.sample(range(len(index.terms)), 20))
        scores = collections.Counter()
        for t in terms:
            for item, weight in zip(index.items[t], index.weights[t]):
                scores[item] += weight
        for threshold in (0.2, 0.35, 0.5):
            assert dict(index.search(terms, threshold)).keys() == {i for i, s in scores.items() if s >= threshold}


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_meet_in_a_short_list(spark, percent):
    draw, sets = np.random.default_rng(3), []
    for _ in range(300):  # sets of common shingles, each with a changed copy
        own = np.unique(draw.integers(0, 3000, int(np.exp(draw.uniform(0.7, 5)))))
        sets += [set(own.tolist()), set(own[draw.random(len(own)) > 0.1].tolist()) | set(draw.integers(0, 3000, 2).tolist())]
    rows = [(key, i, -(-percent * len(s) // 100)) for i, s in enumerate(sets) for key in s]
    met = collections.defaultdict(set)
    for row in in_short_lists(spark.createDataFrame(rows, "key long, class long, needed long")).collect():
        met[row["class"]].add(row.key)
    similar = [(a, b) for a in range(len(sets)) for b in range(a)
               if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert len(similar) > 20 and all(met[a] & met[b] for a, b in similar)


def test_one_row_of_each_component_is_kept(spark, odd_docs):
    a, b, c, d = (prose(i, 80) for i in range(20, 24))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, b), (3, c), (None, c), (None, d), (None, d), (None, prose(24, 80)),
            (5, ""), (5, ""), (6, None), (None, " "), (None, None), (7, prose(25, 80)), (8, prose(25, 80) + " more")]
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in rows], odd_docs.schema)
    kept = keep_one_of_each(docs)
    want = [(1, a), (3, b), (3, c), (None, d), (None, prose(24, 80)), (5, ""), (6, None), (None, " "), (None, None),
            (7, prose(25, 80))]
    assert kept.columns == docs.columns
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == collections.Counter(want)


def _components(ids, links):
    group = {i: {i} for i in ids}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    return {i: min(g) for i, g in group.items()}


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_components_match_all_pairs(spark, odd_docs, no_docs, width, percent, monkeypatch):
    draw, texts = random.Random(4), [prose(i, 48) for i in range(6)]
    for _ in range(60):  # edited copies of copies
        words = draw.choice(texts).split()
        words[draw.randrange(len(words))] = draw.choice(["new", "", "other words"])
        texts.append(" ".join(words))
    docs = odd_docs.where("doc_id is not null").union(spark.createDataFrame([(200 + i, t, "", "") for i, t in enumerate(texts)], odd_docs.schema))

    def shingle_set(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()

    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect()}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = _components(sets, linked)
    for cell in (4_000_000, 300):  # in one piece, and in pairs of blocks
        monkeypatch.setattr("starloom.llm.similarity_join.CELL_SHINGLES", cell)
        got = similarity_classes(docs, width, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}
        assert len(got) == docs.count()
    assert {r.doc_id for r in keep_one_of_each(docs, width, percent).collect()} == set(want.values())
    assert similarity_classes(no_docs).count() == 0
    assert find_links([np.array([1, 2], np.uint64)], percent) == []

"""Filter audits, collocations and language models against plain Python versions."""

import itertools
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import languages, phrases
from ledgerlens.llm.bpe import default_vocabulary, read_ranks
from ledgerlens.llm.filters import filter_audit, text_measures
from ledgerlens.llm.queries import document_languages, filter_orders, language_collocations

SPACED = re.compile(r"[^\x20\x09-\x0D]+").findall


@given(st.text(alphabet="aB é€😀\t\n\x0b#$|Z", max_size=60))
@settings(max_examples=200, deadline=None)
def test_one_pass_measures_equal_counting_by_pattern(text):
    words = SPACED(text)
    assert text_measures(text.encode()) == (
        len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text)))


def _failures(rows):
    """Each row's part and the letters of the filters it fails, one by one."""
    for row in rows:
        text = row.text or ""
        words = SPACED(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any(o.doc_id < row.doc_id and (o.text or "") == text
                          for o in rows if None not in (o.doc_id, row.doc_id))}
        yield row, {letter for letter, failed in fails.items() if failed}


def _replayed(rows, good, toxic):
    """Applies the filters of every order one after the other to the rows."""
    parts = defaultdict(list)
    for row, fails in _failures(rows):
        parts[row.source or ""].append((row.doc_id, fails))
    found, removals = {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for part, every in parts.items():
            left = every
            for step, letter in enumerate(order, 1):
                gone = [i for i, fails in left if letter in fails]
                left = [(i, fails) for i, fails in left if letter not in fails]
                removals[part, letter] += len(gone)
                found[part, order, step] = (
                    len(left), len(gone), sum(letter in fails for _, fails in every) - len(gone),
                    sum(fails == {letter} for _, fails in every), sum(i in good for i in gone),
                    sum(i in toxic for i in gone))
    return {(part, order, step): (*values, removals[part, order[step - 1]])
            for (part, order, step), values in found.items()}


def _audited(frame):
    return {(r[0], r[1], r[2]): tuple(r[3:]) for r in frame.collect()}


def test_filter_audit_equals_replaying_every_order(spark):
    # Texts made up for the test: long and short, repeated, with capitals and symbols.
    plain, dull = " ".join(f"w{i}" for i in range(250)), "la " * 300
    rows = [(1, plain, "a"), (2, plain, "b"), (3, plain, "a"), (4, dull, "a"), (5, dull + "#", "b"), (6, None, None),
            (7, "", None), (8, "", ""), (9, plain.upper(), "b"), (10, plain + " $", "a"), (None, plain, "a"),
            (3, plain, "a"), (11, "é" * 9, "b")]
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows],
                                 "doc_id long, text string, source string, part string, failed int")
    labels = spark.createDataFrame([(1, 1, 0), (3, 1, 0), (5, 0, 1), (5, 1, None), (6, None, 1), (99, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    assert _audited(filter_audit(docs, labels)) == _replayed(docs.collect(), {1, 3, 5}, {5, 6})
    assert filter_audit(docs.limit(0), labels).count() == 0


def test_filter_orders_of_all_documents(spark, odd):
    docs, labels = (spark.read.parquet(os.path.join(odd, f"{t}.parquet")).collect() for t in ("documents", "labels"))
    good, toxic = {r.doc_id for r in labels if r.quality == 1}, {r.doc_id for r in labels if r.toxic == 1}
    assert _audited(filter_orders(spark, odd)) == _replayed(docs, good, toxic)


def _best_phrases(rows, top=2000, least=100, most_words=5):
    """Counts every phrase in memory and scores those that are frequent."""
    counts, totals = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, most_words + 1)
                                         for i in range(len(words) - k + 1))
    best = []
    for lang, every in counts.items():
        frequent = {p: a for p, a in every.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= frequent[p[i:j]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, k = min((1000 * a * totals[lang] // (every[phrase[:k]] * every[phrase[k:]]), k)
                               for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), every[phrase[:k]], every[phrase[k:]]))
        best += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(best)


@pytest.mark.parametrize("block", [50, 8 << 20])
def test_collocations_equal_counting_in_memory(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    draw = np.random.default_rng(3)
    words = np.array(["New", "york", "la", "É", "a\x01", "la", "city,", "x.", "\x0b", "of", "the"])
    rows = [(str(lang), " ".join(draw.choice(words, 40)) + " new york city hall of the") for lang in ["en", "und"] * 40]
    rows += [(None, "la la la la"), ("en", None), ("en", ""), ("fr", " \t. "), (None, "new\tyork  new york")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(5)
    found = phrases.collocations(docs, top=30, least_count=4)
    assert sorted(map(tuple, found.collect())) == _best_phrases(rows, 30, 4)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_pairs_travel_in_lists_with_the_sums_of_their_counts():
    hashes = np.random.default_rng(5).integers(0, 1 << 62, 40_000)
    rows = phrases.packed_pairs(np.append(hashes, hashes), np.repeat([3, 200], 40_000))
    assert rows.num_rows <= phrases.PAIR_PARTS and set(pc.list_value_length(rows["pairs"]).to_pylist()) != {1}
    found = np.unique(rows["pairs"].flatten().to_numpy().view(np.uint32) >> 5)
    assert (found == np.unique(hashes % phrases.FILTER_PLACES)).all()
    counts = rows["counts"].flatten().to_numpy()
    assert counts.sum() == 203 * 40_000 and counts.min() == 203


def test_collocations_of_all_documents(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("lang", "text").collect()
    assert sorted(map(tuple, language_collocations(spark, odd).collect())) == _best_phrases(rows)


def test_forward_scores_equal_adding_up_all_segmentations():
    pieces = [b"a", b"b", b" ", b"ab", b" a", b"ba", b"aba"]
    chances = np.random.default_rng(5).dirichlet(np.ones(len(pieces)), 2).T
    chance = dict(zip(pieces, chances, strict=True))

    def total(word):
        return np.ones(2) if not word else sum(
            chance[word[:i]] * total(word[i:]) for i in range(1, len(word) + 1) if word[:i] in chance)

    words = [b" abab", b" a", b" bbbaab", b" ababa", b"a"]
    scores = languages._Pieces(pieces, chances).score(words)
    for word, score in zip(words, scores, strict=True):
        assert np.allclose(score - len(word) * np.log(languages.SCALE), np.log(total(word)))


def test_languages_of_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = document_languages(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(truth)
    held_out = [r for r in rows if r.held_out]
    assert len(held_out) > 100 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.98 * len(held_out)


def test_odd_texts_have_a_language_or_none(spark):
    ranks = read_ranks(default_vocabulary())
    rows = [(i, text, lang) for i, (text, lang) in enumerate(
        [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("the end", None)] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame(
        [("und die",), ("the dog",), (None,), ("",), ("12 ²³ !",), ("a" * 100_000,), ("日本",)], "text string")
    model = languages.fit_languages(docs, ranks)
    found = [r[0] for r in asked.select(model.predict(spark, asked.text)).collect()]
    assert [r.lang for r in found[:5]] == ["de", "en", "und", "und", "und"]
    assert all(r.lang in ("de", "en") and 0 < r.score <= 1 for r in found[5:])
    nothing = languages.fit_languages(docs.limit(0), ranks)
    assert {tuple(r[0]) for r in asked.select(nothing.predict(spark, asked.text)).collect()} == {("und", 0.0)}

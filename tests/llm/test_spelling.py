"""Spelling variants against a comparison of all pairs; the words are made up for the tests."""

import random

from roadlake.llm.spelling import spelling_variants, word_counts


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    near = {a: [b for b in counts if one_edit_apart(a, b)] for a in counts}
    best = {a: min(bs, key=lambda b: (-counts[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if counts[b] >= 10 * counts[a]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def variants(spark, rows):
    words = spark.createDataFrame([(w, n, "clash") for w, n in rows], "word string, n long, form string")
    return {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(words).collect()}


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 8))): rng.choice([2, 3, 30, 400, 5000]) for _ in range(900)}
    assert variants(spark, counts.items()) == expected(counts)


def test_chains_repeats_and_odd_rows(spark):
    chain = {"wordform" + "x" * i: 2 * 10 ** (12 - i) for i in range(12)}
    rows = [*chain.items(), (None, 9), ("twice", 1), ("twice", 1), ("once", 1), ("", 5)]
    assert variants(spark, rows) == expected({**chain, "twice": 2, "": 5})
    assert variants(spark, []) == set()


def test_words_of_texts(spark):
    texts = [("Straßen STRASSE, strasse É É ÉTÉ été",), (None,), ("",), ("a_b 日本 strasse×",), ("lang" * 9000,)]
    docs = spark.createDataFrame(texts, "text string")
    got = {r.word: r.n for r in word_counts(docs, least_length=3).collect()}
    assert got == {"straßen": 1, "strasse": 2, "ÉtÉ": 1, "été": 1, "strasse×": 1, "lang" * 9000: 1}

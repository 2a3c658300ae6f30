"""Benchmark passages in texts against a search window by window; all texts are made up for the tests."""

import random
import re

import pytest

from roadlake.llm import contamination

LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(docs, items, width):
    """(doc_id, n_words, n_hit, item_ids) by trying every window at every place."""
    windows = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(len(words) - width + 1, 1)) if words else []:
            windows.setdefault(tuple(words[i:i + width]), set()).add(item_id or "")
    rows = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                for item in windows.get(tuple(words[i:i + length]), ()):
                    found.add(item)
                    hit.update(range(i, i + length))
        rows.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(rows, key=str)


def found(spark, docs, items, **options):
    texts = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, item_id string, nth int")
    passages = spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id string, text string, segment string")
    rows = contamination.find_contamination(texts, passages, **options).collect()
    return sorted([(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in rows], key=str)


def made_up(rng, words, vocabulary=6):
    """Few different words, so that passages recur by chance and overlap."""
    return " ".join(rng.choice(["été", "Ab", "cd", "e7", "日本", "fg"][:vocabulary]) for _ in range(words))


@pytest.mark.parametrize("width", [3, 10])
def test_equals_a_search_window_by_window(spark, monkeypatch, width):
    monkeypatch.setattr(contamination, "SEGMENT_BYTES", 3000)
    rng = random.Random(width)
    items = [(f"i{i}", made_up(rng, rng.randrange(1, 30))) for i in range(20)]
    items += [("short", "AB cd"), ("i1", "ab-cd! fg"), (None, "fg fg fg"), ("none", None), ("blank", " ,. "), items[0]]
    docs = [(i, made_up(rng, rng.randrange(0, 200))) for i in range(60)]
    docs += [(100 + i, f"x{i} y " + (text or "") + " z") for i, (_, text) in enumerate(items)]
    docs += [(None, "ab cd"), (7, ""), (7, None), (8, "AB,CD" * 3000), (9, items[0][1])]
    assert found(spark, docs, items, width=width) == expected(docs, items, width)


def test_blocks_of_passages_give_the_same_result(spark, monkeypatch):
    rng = random.Random(5)
    items = [(f"i{i}", made_up(rng, 40)) for i in range(12)]
    docs = [(i, made_up(rng, 100) + " " + items[i][1]) for i in range(12)]
    monkeypatch.setattr(contamination, "QUERY_WORDS", 100)
    monkeypatch.setattr(contamination, "_PIECE", 7)
    monkeypatch.setattr(contamination, "_CANDIDATES", 50)
    assert found(spark, docs, items) == expected(docs, items, 10)


def test_no_passage_reaches_into_the_next_text(spark):
    assert found(spark, [(1, "one two"), (2, "three four")], [("a", "two three")], width=2) == [(1, 2, 0, []), (2, 2, 0, [])]


def test_tolerance_finds_changed_passages(spark):
    docs = [(1, "the quick brown fox jumps over"), (2, "the very quick brown fox jumps over"), (3, "fox over the brown jumps quick")]
    items = [("a", "the quick brown fox jumps over")]
    assert [r[0] for r in found(spark, docs, items, width=6) if r[2]] == [1]
    assert [r[0] for r in found(spark, docs, items, width=6, tolerance=1) if r[2]] == [1, 2]
    with pytest.raises(ValueError):
        found(spark, docs, items, tolerance=40)


def test_empty_tables(spark):
    assert found(spark, [], [("a", "b c")]) == []
    assert found(spark, [(1, "b c")], []) == [(1, 2, 0, [])]

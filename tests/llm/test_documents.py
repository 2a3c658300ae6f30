"""Corpus operators on small tables built here; all texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadlake.llm import byte_bpe, language_id, mixing, near_duplicates, quality, shingles, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score double"
VOCABULARY = {"en": "the of and to house water green walk with", "de": "der und die haus wasser grün gehen über mit"}


def made_up_text(seed: int, words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY[lang].split()) + rng.choice(["", "", "er", "ing", "ly"]) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, 0.5) for i, t, lang, source in rows], SCHEMA)


ODD = [(None, "no id", None, None), (1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t ", None, "a"), (4, "1234 !!", "en", None),
       (5, "word", "en", "b"), (5, "word", "en", "b"), (6, "wort " * 40000, "de", "b")]


def words_of(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        text = text.replace(space, " ")
    return [w for w in text.split(" ") if w]


def brute_components(rows, width, percent):
    sets = {i: {tuple(w[j:j + width]) for j in range(max(len(w) - width + 1, 1))} if (w := words_of(t)) else set() for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, width, percent):
    rng, rows = random.Random(3), []
    for group in range(12):
        base = made_up_text(group, rng.randrange(5, 120)).split(" ")
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(999)}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, "one two"), (901, "One two"), (902, "ONE \n two"), (903, ""), (904, None)]
    docs = documents(spark, [(i, t, "en", "a") for i, t in rows])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_components(docs, width, percent).collect()}
    assert got == brute_components(rows, width, percent)


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark, ODD)
    got = near_duplicates.near_duplicate_components(docs).collect()
    assert len(got) == len(ODD) and all(r.component_id == r.doc_id and r.kept for r in got)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(ODD) - 1
    assert near_duplicates.near_duplicate_components(docs.limit(0)).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 5)
    rows = [(1, n, n, 1, b"") for n in range(23)]
    members = spark.createDataFrame(rows, "band long, node long, label long, size long, sketch binary")
    met = {}
    for r in near_duplicates._block_pairs(members).collect():
        met.setdefault(tuple(r.met), ([], []))[r.side].append(r.node)
    pairs = {(a, b) for (low, high), (x, y) in met.items() for a in x for b in (x if low == high else y) if a != b}
    assert {frozenset(p) for p in pairs} == {frozenset((a, b)) for a in range(23) for b in range(a)}


def test_sketches_never_rule_out_a_link():
    rng = np.random.default_rng(1)
    for size in (5, 60, 700, 9000):
        both, most = rng.integers(0, 2**63, size, dtype=np.uint64), int(size * 0.15 / 1.85)
        a, b = np.unique(both), np.unique(np.concatenate([both[most:], rng.integers(0, 2**63, most, dtype=np.uint64)]))
        x, y = (np.frombuffer(near_duplicates.sketches(s), np.uint64) for s in (a, b))
        linked = 100 * shingles.overlap(a, b) >= 85 * (len(a) + len(b) - shingles.overlap(a, b))
        assert near_duplicates.possible_links(x, y[None], len(a), np.array([len(b)]), 85)[0] or not linked


def test_shingles_do_not_depend_on_neighbouring_texts():
    text = "Some words\tand more  words"
    alone, among = (shingles.text_bytes(pa.array(t))[-1] for t in ([text], ["x y", None, text]))
    assert (shingles.shingle_set(alone, 3) == shingles.shingle_set(among, 3)).all() and len(shingles.shingle_set(alone, 3)) == 3


def test_languages_on_held_out_texts_and_odd_rows(spark):
    docs = documents(spark, [(i, made_up_text(i, 40, lang), lang, "a") for i in range(60) for lang in [("en", "de")[i % 2]]])
    model = language_id.fit_language_model(docs.where("doc_id < 40"))
    got = language_id.identify_languages(docs.where("doc_id >= 40"), model, "doc_id", "lang").collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in got)
    odd = {r.doc_id: r for r in language_id.identify_languages(documents(spark, ODD), model, "doc_id").collect()}
    assert {odd[i].lang_pred for i in (1, 2, 3, 4)} == {"und"} and odd[6].lang_pred in ("en", "de")
    kept = language_id.keep_identified(documents(spark, ODD + [(9, made_up_text(1, 30), None, "a")]), model)
    assert kept.where("doc_id = 9 and lang = 'en'").count() == 1 and kept.where("doc_id in (1, 2, 3, 4)").count() == 0
    nothing = language_id.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing, "doc_id").collect()} == {"und"}


def test_toxicity_on_held_out_texts_and_odd_rows(spark):
    rows = [(i, made_up_text(i, 50) + (" you grubbleface " if i % 4 == 0 else " ") + made_up_text(-i, 9), "en", "a") for i in range(400)]
    docs, labels = documents(spark, rows), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels, trees=3)
    wrong = [r for r in toxicity.score_toxicity(docs.where("doc_id >= 300"), model, "doc_id").collect() if (r.score >= 0.3) != (r.doc_id % 4 == 0)]
    assert not wrong
    odd = documents(spark, ODD)
    kept = toxicity.drop_toxic(odd, model)
    assert kept.columns == odd.columns and kept.count() == len(ODD)
    one_class = toxicity.fit_toxicity_model(docs, labels.where("toxic = 0"))
    assert {r.score for r in toxicity.score_toxicity(docs, one_class, "doc_id").collect()} == {0.0}


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, made_up_text(i, 5 + i % 30), "en", "abcd"[min(i % 40, 3)]) for i in range(1200)] + ODD
    docs = documents(spark, rows).withColumn("words", mixing.word_count("text"))
    plan = mixing.fair_schedule(docs, F.col("words"), "doc_id", "source")
    sources = plan.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    size = {r.source: r["size"] for r in sources}
    names = sorted(filter(None, size)) + [None]
    weight, target, capped = {s: i % 3 + 1 for i, s in enumerate(names)}, {}, set()
    while True:
        left = sum(size.values()) - sum(3 * size[s] for s in capped)
        free = [s for s in names if s not in capped]
        target = {s: 3 * size[s] if s in capped else left * weight[s] / sum(weight[f] for f in free) for s in names}
        above = {s for s in free if target[s] > 3 * size[s]}
        if not above:
            break
        capped |= above
    for r in sources:
        assert r.target == pytest.approx(target[r.source]) and abs(r.taken - r.target) <= 1
    assert plan.where("taken > 3 * size").count() == 0
    assert sorted(map(str, plan.collect())) == sorted(map(str, mixing.fair_schedule(docs.repartition(5), F.col("words"), "doc_id", "source").collect()))
    mixed = mixing.mix_documents(documents(spark, rows))
    assert mixed.columns == documents(spark, rows).columns
    assert mixing.mix_documents(documents(spark, rows[:0])).count() == 0


def test_tokens_equal_the_public_library_and_decode(spark):
    import tiktoken

    ranks = byte_bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = [None, "", " ", "a  b \n c ", "aaaaaaaaaaaaaaaaaaaa", "it's I'll 12½ ②", "<|endoftext|>", "漢字😀é", made_up_text(1, 3000)]
    # Pieces without a blank that are longer than what is read before tokens go out.
    texts += ["".join(rng.choices(letters, k=9000)) for letters in ("a", "ab", "etaoins", "=-", "é漢")]
    texts += ["".join(rng.choice("ab c\n'sé漢-0 ") for _ in range(60)) for _ in range(200)]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    in_two_steps = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, ranks), ranks)
    for rows in (in_two_steps, byte_bpe.encode_and_decode(docs, ranks)):
        assert rows.columns == in_two_steps.columns
        for r in rows.collect():
            assert r.token_ids == library.encode_ordinary(texts[r.doc_id] or "") and r.decoded == (texts[r.doc_id] or "")


def test_decoder_keeps_characters_cut_between_chunks():
    decoder = byte_bpe.StreamingDecoder({i: bytes([i]) for i in range(256)})
    assert "".join([*(decoder.feed([b]) for b in "é😀x".encode()), decoder.feed([], last=True)]) == "é😀x"


def test_fingerprints_and_radius_search(spark):
    docs = documents(spark, [(i, made_up_text(i // 2, 80) + " tail" * (i % 2), "en", "a") for i in range(20)] + [(50, None, "", ""), (51, "", "", "")])
    prints = {r.doc_id: r.fingerprint for r in simhash.fingerprints(docs, "doc_id").collect()}
    assert prints[50] == prints[51] and all(len(p) == simhash.BITS // 4 for p in prints.values())
    rng = random.Random(2)
    values = [rng.getrandbits(simhash.BITS) for _ in range(15)]
    values += [v ^ sum(1 << b for b in rng.sample(range(simhash.BITS), rng.randrange(1, 6))) for v in values for _ in range(3)]
    words = [f"{v:0{simhash.BITS // 4}x}" for v in values]
    got = {(r.a, r.b, r.distance) for r in simhash.pairs_within(spark.createDataFrame([(w,) for w in words + words[:9]], "fingerprint string")).collect()}
    assert got == {(a, b, d) for a in words for b in words if a < b and (d := (int(a, 16) ^ int(b, 16)).bit_count()) <= 3}


def test_quality_prefers_good_sites(spark):
    rows = [(i, "BUY!! NOW!! " * 20 if i % 10 < (8 if i % 2 else 1) else made_up_text(i, 60), "en", "ab"[i % 2]) for i in range(600)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int("BUY" not in t)) for i, t, _, _ in rows[:300]], "doc_id long, quality int")
    model = quality.fit_quality_classifier(docs, labels)
    scored = quality.score_quality(docs.unionByName(documents(spark, ODD)), model, F.col("source"), F.col("lang")).collect()
    assert len(scored) == len(rows) + len(ODD)
    own = {r.doc_id: r for r in scored if r.doc_id and r.doc_id >= 300}
    assert all(own[i].kept == ("BUY" not in t) for i, t, _, _ in rows[300:])
    assert own[300].site_prior > own[301].site_prior


"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression.

The lexicon is learned from labelled texts: words and word beginnings that are
far commoner in toxic ones. Each text then gets a few dense features, such as
lexicon hits and their density, hits near a second-person pronoun, capitals,
punctuation and disguised spellings. Trees are fitted on the whole sample; the
calibration learns from scores that every part of it gets from trees fitted on
the others.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlake.llm.staging import bounded_sample, written, written_apart
from roadlake.session import ship_package, use_small_batches

#: Second-person pronouns and possessives of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine deinen deiner euch euer eure tu te toi ton tes vous votre vos "
    "tú ti tus usted ustedes vosotros vosotras vuestro vuestra".split())
#: Digits and signs that stand for letters in disguised spellings.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
#: Lengths of the word beginnings that the lexicon may hold besides whole words.
STEMS = (4, 5, 6)
FEATURES = ("hits", "distinct_hits", "density", "strongest", "near_second_person", "second_person", "capitals",
            "punctuation", "exclamations", "disguised", "disguised_hits", "log_words")

_WORD = re.compile(r"[^\W\d_]+")
#: Letters with digits, signs or single points inside, as in "st0p" or "s.t.o.p".
_DISGUISED = re.compile(r"(?<!\w)[^\W\d_]++(?:[013457@$!*.\-_]++[^\W\d_]++)+(?!\w)")
_NEAR = 4
#: Parts of the sample that are scored by trees fitted on the others.
FOLDS = 4


@dataclass
class Lexicon:
    """For each term, the toxic and all sample texts that hold it, and the sample's toxic share."""

    terms: dict[str, tuple[int, int]]
    base: float

    def __post_init__(self):
        self.starts = {n: {t[:-1] for t in self.terms if t[-1] == "-" and len(t) == n + 1} for n in STEMS}

    def listed(self, words: set[str]) -> set[str]:
        """Those of ``words`` that match a term."""
        found = words & self.terms.keys()
        for n, starts in self.starts.items():
            if not starts.isdisjoint([w[:n] for w in words]):
                found |= {w for w in words if len(w) > n and w[:n] in starts}
        return found

    def weight(self, term: str, own: int | None = None) -> float:
        """Smoothed toxic share of a term's texts; ``own`` leaves out a text of that label."""
        found = self.terms.get(term)
        if not found:
            return 0.0
        toxic, texts = found
        if own is not None:
            toxic, texts = toxic - own, texts - 1
        return (toxic + 3 * self.base) / (texts + 3) if toxic >= 2 else 0.0


def word_terms(word: str) -> list[str]:
    """The lexicon entries that a word can match: itself and its beginnings (marked by a hyphen)."""
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)]


def text_features(text: str, lexicon: Lexicon, own: int | None = None, least: float = 0.5) -> list[float]:
    """The values of ``FEATURES`` for a whole text."""
    lower = text.lower()
    words = _WORD.findall(lower)
    distinct = set(words)
    weights = {w: max(lexicon.weight(t, own) for t in word_terms(w)) for w in lexicon.listed(distinct)}
    bad = {w: x for w, x in weights.items() if x >= least}
    hits = near = 0
    if bad:
        spots = [i for i, w in enumerate(words) if w in bad]
        hits = len(spots)
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - _NEAR):i + _NEAR + 1]) for i in spots)
    disguised = _DISGUISED.findall(lower)
    plain = (re.sub(r"[^\w]|_", "", d.translate(LOOKALIKES)) for d in disguised)
    disguised_hits = sum(max(lexicon.weight(t, own) for t in word_terms(w)) >= least for w in plain if w)
    per_word, per_char = 1 / max(len(words), 1), 1 / max(len(text), 1)
    letters = sum(map(len, words))
    blanks = text.count(" ") + text.count("\n")
    return [float(hits), float(len(bad)), hits * per_word, max(weights.values(), default=0.0), float(near),
            len(distinct & SECOND_PERSON) * per_word, len(_CAPITALS.findall(text)) * per_char,
            (len(text) - letters - blanks) * per_char, text.count("!") * per_char, len(disguised) * per_word,
            float(disguised_hits), math.log1p(len(words))]


_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]{2,}")


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            terms = sorted({t for w in set(_WORD.findall((text or "").lower())) if len(w) > 2 for t in word_terms(w)})
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([toxic] * len(terms), pa.int32())],
                                             ["term", "toxic"])


def learn_lexicon(sample: DataFrame, base: float, most: int = 20000) -> Lexicon:
    """The ``most`` commonest terms of toxic texts that are at least half toxic."""
    rows = (sample.mapInArrow(_terms, "term string, toxic int").groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts"))
            .where("toxic >= 2 and 2 * toxic >= texts").orderBy(F.desc("toxic"), "texts", "term").limit(most).collect())
    return Lexicon({r.term: (r.toxic, r.texts) for r in rows}, base)


def _features(batches: Iterator[pa.RecordBatch], lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(t or "", lexicon.value, y) for t, y in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist())]
        yield batch.drop_columns(["text"]).append_column("features", pa.array(rows, pa.list_(pa.float64())))


@dataclass
class Tree:
    """A regression tree as parallel lists by node; the split feature of a leaf is -1."""

    feature: list[int]
    threshold: list[float]
    right: list[int]
    value: list[float]

    def predict(self, features: list[float]) -> float:
        node = 0
        while (feature := self.feature[node]) >= 0:
            node = node + 1 if features[feature] <= self.threshold[node] else self.right[node]
        return self.value[node]


def plain_tree(root) -> Tree:
    """A fitted tree copied out of the JVM, left children right after their parents."""
    tree = Tree([], [], [], [])
    todo = [(root, -1)]
    while todo:
        node, parent = todo.pop()
        at, leaf = len(tree.feature), node.subtreeDepth() == 0
        if parent >= 0:
            tree.right[parent] = at
        tree.feature.append(-1 if leaf else node.split().featureIndex())
        tree.threshold.append(0.0 if leaf else node.split().threshold())
        tree.right.append(-1)
        tree.value.append(node.prediction())
        if not leaf:
            todo += [(node.rightChild(), at), (node.leftChild(), -1)]
    return tree


@dataclass
class ToxicityModel:
    """``trees`` go with their weights; ``steps`` are the calibration's (raw score, probability)
    corners, ascending. Without trees every text scores ``lexicon.base``."""

    lexicon: Lexicon
    trees: list[tuple[float, Tree]]
    steps: list[tuple[float, float]]

    def raw_score(self, features: list[float]) -> float:
        """The trees' own probability, before calibration."""
        margin = 2 * sum(weight * tree.predict(features) for weight, tree in self.trees)
        return 1 / (1 + math.exp(-margin)) if margin > -700 else 0.0

    def score(self, text: str | None) -> float:
        """The probability that a whole text is toxic; a null text counts as empty."""
        if not self.trees:
            return self.lexicon.base
        raw = self.raw_score(text_features(text or "", self.lexicon))
        return float(np.interp(raw, [x for x, _ in self.steps], [y for _, y in self.steps]))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = 10000, trees: int = 15) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose doc_id ``labels`` (doc_id, toxic 0/1) marks.

    At most ``rows`` labelled documents are read, those whose hashed doc_id is
    smallest. When they show one class only, every score is their toxic share
    (0 without any labelled document).
    """
    spark = docs.sparkSession
    ship_package(spark)
    marks = bounded_sample(labels.where("toxic in (0, 1) and doc_id is not null")
                           .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "doc_id", rows)
    sample = written(docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id")
                     .withColumn("doc_id", F.col("doc_id").cast("string")), "toxicity-sample").repartition(12)
    counts = sample.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    base = (counts.toxic or 0) / max(counts.all, 1)
    if base in (0.0, 1.0):
        return ToxicityModel(Lexicon({}, base), [], [])
    lexicon = learn_lexicon(sample, base)
    shared = spark.sparkContext.broadcast(lexicon)
    features = sample.mapInArrow(partial(_features, lexicon=shared), "doc_id string, toxic int, features array<double>")
    points = (written_apart(features, "toxicity-features").coalesce(2)
              .select("toxic", array_to_vector("features").alias("features"),
                      F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).alias("fold")).persist())
    trainer = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=3, maxBins=32, stepSize=0.3, seed=1, minInstancesPerNode=2)

    def held_out_scores(fold: int) -> DataFrame | None:
        """Scores of one fold by trees that have not seen it; None when the others hold one class only."""
        others = points.where(F.col("fold") != fold)
        if others.select("toxic").distinct().count() < 2:
            return None
        return trainer.fit(others).transform(points.where(F.col("fold") == fold)).select(
            F.col("toxic").cast("double").alias("toxic"), vector_to_array("probability")[1].alias("raw"))

    with ThreadPool(FOLDS + 1) as pool:
        fitted = pool.apply_async(inheritable_thread_target(spark)(trainer.fit), (points,))
        scored = [s for s in pool.map(inheritable_thread_target(spark)(held_out_scores), range(FOLDS)) if s is not None]
        grown = [(float(weight), plain_tree(tree._java_obj.rootNode()))
                 for weight, tree in zip(fitted.get().treeWeights, fitted.get().trees)]
    steps = [(0.0, 0.0), (1.0, 1.0)]
    if scored:
        curve = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(reduce(DataFrame.unionByName, scored))
        steps = list(zip(map(float, curve.boundaries), map(float, curve.predictions)))
    points.unpersist()
    return ToxicityModel(lexicon, grown, steps)


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = pa.array([model.value.score(text.as_py()) for text in batch["text"]], pa.float64())
        yield batch.drop_columns(["text"]).append_column("score", scores)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *keys: str) -> DataFrame:
    """The ``keys`` of every row of ``docs`` with the score (0 to 1) of its whole text.

    A null text scores like an empty one. Equal texts get equal scores.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(*keys, "text")
    schema = StructType([f for f in rows.schema if f.name != "text"]).add("score", "double")
    return rows.mapInArrow(partial(_score, model=docs.sparkSession.sparkContext.broadcast(model)), schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more, all columns kept."""
    ship_package(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(text.as_py()) < threshold for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(sift, docs.schema)

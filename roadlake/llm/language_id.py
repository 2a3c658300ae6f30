"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters counts as one blank, and the runs
of one to three characters are hashed into a fixed number of buckets. The model
is a matrix of log-probabilities (bucket by language), small enough to send to
every task, which scores whole batches in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlake.llm.staging import written
from roadlake.session import ship_package, use_small_batches

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: Parts of each language that are sampled separately first.
PIECES = 1024
UNDETERMINED = "und"
_CHUNK = 1 << 18
_HASH = np.uint32(0x9E3779B1)
_letters: np.ndarray | None = None


@dataclass
class LanguageModel:
    """``log_probs`` has a row per bucket and a column per language; ``priors`` are logs too."""

    languages: list[str]
    log_probs: np.ndarray
    priors: np.ndarray


def _is_letter() -> np.ndarray:
    """Whether each code point is a letter, built once per Python worker."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a whole text, a chunk at a time; none if it has no letter."""
    is_letter = _is_letter()
    for start in range(0, len(text), _CHUNK):
        # Chunks overlap by two characters, so that no longer n-gram is lost between them.
        begin = max(0, start - (max(ORDERS) - 1))
        points = np.frombuffer(text[begin:start + _CHUNK].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = is_letter[points]
        if not letter.any():
            continue
        points = np.where(letter, points, np.uint32(32))
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        points = np.concatenate([[np.uint32(32)], points[keep], [np.uint32(32)]])
        hashed = np.zeros(len(points), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            hashed = (hashed[:len(points) - order + 1] + points[order - 1:]) * _HASH
            hashed ^= hashed >> np.uint32(15)
            if order in ORDERS:
                yield (hashed % np.uint32(BUCKETS)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts per language of one task's texts, as (lang, bucket, n)."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            for buckets in gram_buckets(text or ""):
                into = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                into += np.bincount(buckets, minlength=BUCKETS)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])],
                                         ["lang", "bucket", "n"])


def fit_language_model(docs: DataFrame, rows_per_language: int = 2000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang), skipping rows without lang or text.

    Of each language at most ``rows_per_language`` documents are read, those
    whose hashed doc_id is smallest. All languages count as equally likely
    beforehand. Without usable rows the model has no languages.
    """
    ship_package(docs.sparkSession)
    name = F.col("doc_id").cast("string")
    chosen = (docs.where("lang is not null and text is not null")
              .select("doc_id", "lang", F.pmod(F.xxhash64(name, F.lit("piece")), F.lit(PIECES)).alias("piece")))
    # First within pieces of a language, so that no task sorts all documents of a frequent one.
    for keys in (["lang", "piece"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64(name), "doc_id")
        chosen = chosen.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= rows_per_language).drop("nth")
    texts = docs.select("doc_id", "text", "lang").join(chosen, ["doc_id", "lang"], "left_semi")
    counts = (written(texts, "language-sample").mapInArrow(_counts, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = counts["lang"].to_pylist()
    languages = sorted(set(names))
    table = np.full((BUCKETS, len(languages)), smoothing)
    np.add.at(table, (counts["bucket"].to_numpy(), np.searchsorted(languages, names)), counts["n"].to_numpy())
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32) if languages else table,
                         np.zeros(len(languages)))


def classify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language of a text and its posterior probability."""
    scores, seen = model.priors.astype(float), False
    for buckets in gram_buckets(text or ""):
        seen = True
        scores += np.bincount(buckets, minlength=BUCKETS) @ model.log_probs if len(buckets) > BUCKETS else (
            model.log_probs[buckets].sum(axis=0, dtype=float))
    if not seen or not len(scores):
        return UNDETERMINED, 0.0
    best = int(np.argmax(scores))
    return model.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [classify(text, model.value) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in batch.schema.names if c != "text"),
             pa.array([lang for lang, _ in found], pa.string()), pa.array([p for _, p in found], pa.float64())],
            [*(c for c in batch.schema.names if c != "text"), "lang_pred", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel, *keys: str) -> DataFrame:
    """The ``keys`` of every row of ``docs`` with lang_pred and score (0 to 1) for its whole text.

    A text that is null or has no letter is ``und`` with score 0. Equal texts
    get equal results, and equal posteriors go to the first language by name.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(*keys, "text")
    schema = (StructType([f for f in rows.schema if f.name != "text"])
              .add("lang_pred", "string").add("score", "double"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(partial(_predict, model=shared), schema)


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose language cannot be told, all columns kept.

    Rejected are texts without letters and those whose best language has a
    posterior below ``least``. A missing ``lang`` is filled with the prediction.
    """
    ship_package(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classify(text, shared.value) for text in batch["text"].to_pylist()]
            keep = pa.array([lang != UNDETERMINED and p >= least for lang, p in found], pa.bool_())
            at = batch.schema.get_field_index("lang")
            langs = pa.array([old or new for old, (new, _) in zip(batch["lang"].to_pylist(), found)], pa.string())
            yield batch.set_column(at, "lang", langs).filter(keep)

    return docs.mapInArrow(sift, docs.schema)

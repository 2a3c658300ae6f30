"""Benchmark passages in training texts, found through a positional inverted index.

The index is stored in segments, each over about a megabyte of whole texts: the
distinct terms in order and, for each, the positions at which it occurs. Every
segment is searched where it lies. A passage starts from the positions of its
rarest term there, moved back by the term's place in the passage, and is then
intersected with the positions of one more term after another, from rare to
common. With a tolerance, terms may also lie some words beside their places.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.shingles import mix64, text_bytes
from roadlake.llm.staging import LARGE_ROWS, written
from roadlake.session import ship_package

#: Bytes of text that go into one segment of the index; a longer text has a segment to itself.
SEGMENT_BYTES = 1 << 20
#: Words of passages that are searched for in one pass over the index.
QUERY_WORDS = 2_000_000
#: Unused positions between texts, so that no passage reaches from one into the next.
_GAP = 64
_PIECE = 4096
_CANDIDATES = 1 << 20
_POWER = np.uint64(0x9E3779B97F4A7C15)


def _byte_values() -> np.ndarray:
    """A random value for each byte of a word, 0 for the others; A-Z count as a-z."""
    values = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    is_word = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
    return np.where(is_word, values, np.uint64(0))


_BYTE_VALUES = _byte_values()


def terms_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in UTF-8 bytes, and where each starts.

    A word is a run of ASCII letters, digits and non-ASCII characters.
    """
    values = _BYTE_VALUES[data]
    inside = np.concatenate([[False], values != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = (ends - starts).astype(np.uint64)
    # Horner's rule over all words at once, one character further each time.
    at, active = starts.copy(), np.arange(len(starts))
    while len(active):
        hashes[active] = hashes[active] * _POWER + values[at]
        at = at + 1
        going = at < ends[active]
        at, active = at[going], active[going]
    return mix64(hashes).view(np.int64), starts


def _segment(texts: list[np.ndarray]) -> tuple[list[int], dict[str, bytes]]:
    """The number of words of each text, and the packed index over all of them."""
    data = np.concatenate([part for text in texts for part in (text, np.zeros(1, np.uint8))])
    hashes, starts = terms_of(data)
    ends = np.cumsum([len(text) + 1 for text in texts])
    words = np.diff(np.searchsorted(starts, ends), prepend=0)
    positions = np.arange(len(hashes)) + np.repeat(np.arange(len(texts)) * _GAP, words)
    order = np.argsort(hashes, kind="stable")
    terms, first = np.unique(hashes[order], return_index=True)
    return words.tolist(), {"terms": terms.tobytes(), "first": first.astype(np.int32).tobytes(),
                            "positions": positions[order].astype(np.int32).tobytes()}


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the positional index of all texts of ``docs`` and return its segments.

    Each has segment (its number), texts (array of the texts' keys and word
    counts) and the packed terms, first (of a term's positions) and positions.
    Every row is a text of its own, null keys and repeated ones too; a null text
    has no words.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in (whole.slice(i, 1024) for whole in batches for i in range(0, whole.num_rows, 1024)):
            texts = text_bytes(batch["text"])
            sizes = np.cumsum([len(t) for t in texts])
            start = 0
            while start < len(texts):
                before = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, before + SEGMENT_BYTES, side="right")))
                words, packed = _segment(texts[start:end])
                entries = pa.StructArray.from_arrays([batch["key"].slice(start, end - start), pa.array(words, pa.int64())], ["key", "n_words"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, end - start], pa.int32()), entries),
                     *(pa.array([packed[c]], pa.binary()) for c in ("terms", "first", "positions"))],
                    ["segment", "texts", "terms", "first", "positions"])
                number, start = number + 1, end

    return written(rows.mapInArrow(index, f"segment long, texts array<struct<key: {key_type}, n_words: long>>, "
                                          "terms binary, first binary, positions binary"), "text-index", LARGE_ROWS)


def passage_pieces(items: DataFrame, width: int) -> DataFrame:
    """Distinct pieces of the items: item_id and words (hashes), overlapping so that each holds whole windows."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, data in zip(batch["item_id"].to_pylist(), text_bytes(batch["text"])):
                words = terms_of(data)[0]
                pieces = [words[i:i + _PIECE + width - 1] for i in range(0, max(len(words) - width + 1, min(len(words), 1)), _PIECE)]
                yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(pieces), pa.string()), pa.array(pieces, pa.list_(pa.int64()))],
                                                 ["item_id", "words"])

    return (items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(cut, "item_id string, words array<long>").distinct())


@dataclass
class Windows:
    """Distinct windows of equal length: terms by place (numbers in ``vocabulary``), and the items that hold each."""

    vocabulary: np.ndarray
    terms: np.ndarray
    #: Items of window i: ``items[first[i]:first[i + 1]]``.
    first: np.ndarray
    items: np.ndarray

    @staticmethod
    def of(pieces: list[tuple[int, np.ndarray]], length: int) -> Windows:
        """All windows of ``length`` words of the pieces (item number, words)."""
        rows = np.concatenate([np.lib.stride_tricks.sliding_window_view(words, length) for _, words in pieces])
        owner = np.repeat([item for item, _ in pieces], [len(words) - length + 1 for _, words in pieces])
        vocabulary, terms = np.unique(rows, return_inverse=True)
        windows, number = np.unique(terms.reshape(rows.shape), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([number.ravel(), owner], axis=1), axis=0)
        return Windows(vocabulary, windows, np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1)), pairs[:, 1])


def find_windows(windows: Windows, terms: np.ndarray, first: np.ndarray, positions: np.ndarray,
                 tolerance: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows that occur in a segment, and the positions at which they start."""
    if not len(terms):
        return
    ends = np.append(first[1:], len(positions))
    at = np.minimum(np.searchsorted(terms, windows.vocabulary), len(terms) - 1)
    counts = np.where(terms[at] == windows.vocabulary, ends[at] - first[at], 0)
    there = np.flatnonzero(counts[windows.terms].min(axis=1) > 0)
    if not len(there):
        return
    by_rarity = np.argsort(counts[windows.terms[there]], axis=1, kind="stable")
    rarest = windows.terms[there, by_rarity[:, 0]]
    # A term's number and a position in one value: all posting lists are one ascending list.
    postings = np.repeat(np.arange(len(terms)) << 32, ends - first) + positions
    room = np.cumsum(counts[rarest]) // _CANDIDATES
    for chunk in np.split(np.arange(len(there)), np.flatnonzero(np.diff(room)) + 1):
        many = counts[rarest[chunk]]
        window = np.repeat(chunk, many)
        nth = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many)
        start = positions[first[at[rarest[window]]] + nth].astype(np.int64) - by_rarity[window, 0]
        for place in by_rarity.T[1:]:
            offset = place[window]
            term = at[windows.terms[there[window], offset]] << 32
            place_at = start + offset
            near = np.searchsorted(postings, term + np.maximum(place_at - tolerance, 0))
            found = postings[np.minimum(near, len(postings) - 1)]
            kept = (near < len(postings)) & (found >= term) & (found <= term + place_at + tolerance) & (place_at + tolerance >= 0)
            window, start = window[kept], start[kept]
        yield there[window], start


def _runs(text: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping and adjoining spans of one text and item made one."""
    order = np.lexsort([start, item, text])
    text, item, start, end = text[order], item[order], start[order], end[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
    last = np.append(np.flatnonzero(new)[1:], len(text)) - 1 if len(text) else np.zeros(0, int)
    return text[new], item[new], start[new], end[last]


def search_index(index: DataFrame, items: DataFrame, width: int = 10, tolerance: int = 0) -> DataFrame:
    """Where the texts of an index hold windows of ``width`` words of the items (item_id, text).

    Returns segment, nth (the text's place in its segment), item_id, start and
    end: the words of the text that the item's windows cover, as maximal runs.
    An item of fewer words is one window; one without words has none. With
    ``tolerance``, every word of a window may lie that many words beside its
    place (at most 31). Items without an id count as one named ''.
    """
    if not 0 <= 2 * tolerance + 1 < _GAP:
        raise ValueError(f"tolerance must be from 0 to {_GAP // 2 - 1}")
    spark = index.sparkSession
    ship_package(spark)
    pieces = written(passage_pieces(items, width), "benchmark-passages")
    blocks = math.ceil((pieces.agg(F.sum(F.size("words"))).first()[0] or 0) / QUERY_WORDS)
    schema = "segment long, nth int, item_id string, start int, end int"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = pieces.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).toArrow()
        names = sorted(set(part["item_id"].to_pylist()))
        number = {name: i for i, name in enumerate(names)}
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for name, words in zip(part["item_id"].to_pylist(), part["words"]):
            by_length.setdefault(min(width, len(words)), []).append((number[name], words.values.to_numpy()))
        queries = spark.sparkContext.broadcast((names, [Windows.of(group, length) for length, group in by_length.items()]))

        def search(batches: Iterator[pa.RecordBatch], queries=queries) -> Iterator[pa.RecordBatch]:
            names, groups = queries.value
            for batch in batches:
                for segment, texts, *packed in zip(*batch.columns):
                    terms, first, positions = (np.frombuffer(p.as_buffer(), t) for p, t in zip(packed, (np.int64, np.int32, np.int32)))
                    counts = np.array(texts.as_py())
                    begins = np.cumsum(counts + _GAP) - counts - _GAP
                    spans = []
                    for windows in groups:
                        for window, start in find_windows(windows, terms, first, positions, tolerance):
                            text = np.searchsorted(begins, start + tolerance, side="right") - 1
                            many = np.diff(windows.first)[window]
                            nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                            start = start - begins[text]
                            end = np.minimum(start + windows.terms.shape[1], counts[text])
                            spans.append(_runs(np.repeat(text, many), windows.items[np.repeat(windows.first[window], many) + nth],
                                               np.repeat(np.maximum(start, 0), many), np.repeat(end, many)))
                    if spans:
                        text, item, start, end = _runs(*map(np.concatenate, zip(*spans)))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([segment.as_py()] * len(text), pa.int64()), pa.array(text, pa.int32()),
                             pa.array([names[i] for i in item], pa.string()), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                            ["segment", "nth", "item_id", "start", "end"])

        segments = index.select("segment", F.col("texts.n_words"), "terms", "first", "positions")
        found = found.unionByName(segments.mapInArrow(search, schema))
    return found


def covered_words(spans: Column) -> Column:
    """How many words an array of spans (start, end) covers, overlaps counted once."""
    none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(F.array_sort(spans), none, lambda seen, span: F.struct(
        F.greatest(seen["end"], span["end"]).alias("end"),
        (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["end"]))).alias("words")), lambda seen: seen["words"])


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", width: int = 10, tolerance: int = 0) -> DataFrame:
    """For every row of ``docs`` the benchmark items that its text repeats.

    Returns the key, n_words, n_hit (words inside any occurrence of a window of
    an item), item_ids (ascending) and spans (start, end and item_id of the
    words hit). See ``search_index`` for windows and ``tolerance``.
    """
    index = build_index(docs, key)
    spans = (search_index(index, items, width, tolerance).groupBy("segment", "nth")
             .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"),
                  F.array_sort(F.collect_list(F.struct("start", "end", "item_id"))).alias("spans")))
    texts = index.select("segment", F.posexplode("texts").alias("nth", "text"))
    return texts.join(spans, ["segment", "nth"], "left").select(
        F.col("text.key").alias(key), "text.n_words", F.coalesce(covered_words(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "spans")

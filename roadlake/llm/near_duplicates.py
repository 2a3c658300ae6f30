"""Near-duplicate documents: banded MinHash candidates checked with odd sketches.

1. Every text becomes its set of word shingles, and from it a digest of the
   whole set, MinHash band keys and two odd sketches. Texts with equal sets
   collapse into one node, however many copies there are.
2. Nodes that share a band key are candidates. Each is first compared with the
   smallest node of its bucket, so a group of copies costs one comparison per
   member; confirmed links give provisional components.
3. What is left are pairs of one bucket in different components. An odd sketch
   keeps the parity of the number of sampled hashes per bit; the population
   count of the XOR of two sketches never exceeds the size of the symmetric
   difference of the samples, which rules nearly all of these pairs out.
4. Every remaining pair is confirmed on the full shingle sets.

Buckets larger than ``BLOCK_ROWS`` are compared block by block in separate
tasks. Only links that no band key reveals can be missed: with 24 bands of 4
hashes, fewer than one in 40 million at similarity 0.85, and 3 in a million
at 0.8, for a pair taken alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.shingles import mix64, overlap, shingle_set, text_bytes
from roadlake.llm.staging import written
from roadlake.operators.analytics import connected_labels
from roadlake.session import ship_package, use_small_batches

BANDS, BAND_ROWS = 24, 4
#: Bits of the sketch of the whole set, and of that of the 1/16 with the smallest hashes.
SKETCH_BITS, SAMPLE_BITS, SAMPLE_SHIFT = 2048, 1024, 4
BLOCK_ROWS = 4096
#: Texts that make up more than one in this many documents; there cannot be more of them than this.
FREQUENT_TEXTS = 10_000

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_SIGNATURE = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """One minimum per hash function over the set."""
    lowest = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 256):
        products = shingles[start:start + 256, None] * _MULTIPLIERS
        np.minimum(lowest, products.min(axis=0), out=lowest)
    return lowest


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of MinHash values."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in min_hashes(shingles).reshape(BANDS, BAND_ROWS).T:
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def odd_sketch(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Parity of the number of hashes that fall on each bit, packed into bytes."""
    counts = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8))


def sketches(shingles: np.ndarray) -> bytes:
    """The sketch of the whole set, then that of its sample of smallest hashes."""
    scrambled = mix64(shingles)
    sample = scrambled[scrambled < np.uint64(1 << (64 - SAMPLE_SHIFT))]
    return odd_sketch(scrambled, SKETCH_BITS).tobytes() + odd_sketch(sample, SAMPLE_BITS).tobytes()


def possible_links(sketch: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray,
                   percent: int) -> np.ndarray:
    """Which of ``others`` can still reach the similarity, by the XOR of their sketches.

    At similarity s the symmetric difference is at most (1 - s) / (1 + s) of
    the two sizes together. The whole-set count is a strict lower bound; the
    sampled one gets six standard deviations of room.
    """
    most = (size + sizes) * (100 - percent) / (100 + percent)
    odd = np.bitwise_count(sketch ^ others)
    words = SKETCH_BITS // 64
    sampled = most / (1 << SAMPLE_SHIFT)
    return ((odd[:, :words].sum(axis=1) <= most)
            & (odd[:, words:].sum(axis=1) <= sampled + 6 * np.sqrt(sampled) + 6))


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in batches:
        sets = [shingle_set(data, width) for data in text_bytes(batch["text"])]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            pa.array([sketches(s) if len(s) else None for s in sets], pa.binary())],
            ["doc_id", "n_shingles", "digest", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(data, width).tobytes() for data in text_bytes(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["node", "shingles"])


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets reach the similarity."""
    for batch in batches:
        keep = []
        for x, y in zip(batch["a_set"], batch["b_set"]):
            a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            both = overlap(a, b)
            keep.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs that their sketches do not rule out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.stack([np.frombuffer(s.as_buffer(), np.uint64) for s in batch[c]]) for c in ("a_sketch", "b_sketch"))
        sizes = batch["a_size"].to_numpy() + batch["b_size"].to_numpy()
        keep = possible_links(a, b, 0, sizes, percent)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _across_components(group: pa.Table, percent: int) -> pa.Table:
    """Possible links between different components among the members of a bucket's two blocks."""
    node, label, size, side = (group[c].to_numpy() for c in ("node", "label", "size", "side"))
    sketch = np.stack([np.frombuffer(s.as_buffer(), np.uint64) for s in group["sketch"]])
    found: list[tuple[int, int]] = []
    same_block = not side.any()
    for i in np.flatnonzero(side == 0):
        others = np.arange(i + 1, len(node)) if same_block else np.flatnonzero(side == 1)
        others = others[label[others] != label[i]]
        if len(others):
            hit = others[possible_links(sketch[i], sketch[others], size[i], size[others], percent)]
            found += [(min(node[i], node[j]), max(node[i], node[j])) for j in hit]
    a, b = zip(*sorted(set(found))) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    return (pairs.join(a, "a").join(b, "b")
            .mapInArrow(partial(_linked, percent=percent), "a long, b long").distinct())


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, label): the smallest node reachable over the links."""
    both = links.select(F.col("a").alias("a_id"), F.col("b").alias("b_id"))
    both = both.unionByName(links.select(F.col("b").alias("a_id"), F.col("a").alias("b_id")))
    return connected_labels(nodes.select(F.col("node").alias("nid")), both).withColumnRenamed("nid", "node")


def _block_pairs(members: DataFrame) -> DataFrame:
    """Bucket members dealt to pairs of blocks of about ``BLOCK_ROWS`` rows, so that any two meet."""
    counts = members.groupBy("band").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("label").alias("labels")).where("labels > 1")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(F.col("block"), other).alias("low"), F.greatest(F.col("block"), other).alias("high")))
    return (members.join(counts.select("band", blocks.alias("blocks")), "band")
            .withColumn("block", block).withColumn("met", F.explode(met))
            .select("band", "met", "node", "label", "size", "sketch",
                    (F.col("block") > F.col("met.low")).cast("int").alias("side")))


def _with_class(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """``signed`` with the ``component`` of each row's digest.

    Frequent texts are looked up in a broadcast table of at most
    ``FREQUENT_TEXTS`` rows, so that their copies never meet in one task.
    """
    frequent = F.col("copies") * FREQUENT_TEXTS > signed.count()
    common = classes.where(frequent).select("digest", F.col("component").alias("common"))
    marked = signed.join(F.broadcast(common), "digest", "left")
    rare = marked.where("common is null").drop("common").join(classes.where(~frequent).drop("copies"), "digest", "left")
    return rare.unionByName(marked.where("common is not null").withColumnRenamed("common", "component"))


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has doc_id and text. Returns one row per row of ``docs``: doc_id,
    n_shingles (set size), component_id (smallest doc_id reachable over
    links, itself included) and kept (whether that is its own). A text that is
    null, empty or without words has no shingles and no links. Rows with one
    doc_id count as one document, which links where any of its texts does. A
    row without doc_id is never linked: its component is null and it is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    use_small_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(texts.mapInArrow(partial(_signatures, width=width), _SIGNATURE), "near-duplicate-signatures")
    classes = (signed.where("n_shingles > 0").groupBy("digest")
               .agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies")).where("node is not null"))
    nodes = (signed.withColumnRenamed("doc_id", "node").join(classes, ["digest", "node"])
             .select("node", F.col("n_shingles").alias("size"), "sketch", "bands"))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("center"), F.max("node").alias("last")).where("center < last")
    members = written(banded.join(shared.select("band", "center"), "band").distinct(), "near-duplicate-buckets")

    candidates = members.select("node").distinct()
    sketched = written(nodes.drop("bands").join(candidates, "node"), "near-duplicate-sketches")
    sets = written(texts.join(candidates, texts["doc_id"] == candidates["node"]).select("doc_id", "text")
                   .mapInArrow(partial(_sets, width=width), "node long, shingles binary"), "near-duplicate-sets")

    def side(name: str) -> DataFrame:
        return sketched.select(F.col("node").alias(name), F.col("size").alias(f"{name}_size"),
                               F.col("sketch").alias(f"{name}_sketch"))

    stars = members.where("node != center").select(F.col("center").alias("a"), F.col("node").alias("b")).distinct()
    likely = stars.join(side("a"), "a").join(side("b"), "b").mapInArrow(partial(_possible, percent=percent), "a long, b long")
    links = written(_confirmed(likely, sets, percent), "near-duplicate-links")
    labels = _components(candidates, links)

    def across(group: pa.Table) -> pa.Table:
        return _across_components(group, percent)

    rows = members.select("band", "node").join(labels, "node").join(sketched, "node")
    crossing = (_block_pairs(rows).groupBy("band", "met")
                .applyInArrow(across, "a long, b long").distinct())
    more = written(_confirmed(crossing, sets, percent), "near-duplicate-links")
    if not more.isEmpty():
        labels = _components(candidates, links.unionByName(more))

    labelled = written(classes.join(labels, "node", "left").select(
        "digest", "copies", F.coalesce("label", "node").alias("component")), "near-duplicate-classes")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (_with_class(signed.select("doc_id", "n_shingles", "digest"), labelled)
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept.

    Rows that repeat a kept doc_id count as copies as well: one of them stays.
    """
    groups = near_duplicate_components(docs, width, percent)
    gone = groups.where(~F.col("kept")).select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    with_id = left.where("doc_id is not null").dropDuplicates(["doc_id"])
    return with_id.unionByName(left.where("doc_id is null"))

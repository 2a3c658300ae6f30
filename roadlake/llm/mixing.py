"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents that is served in proportion to
its target. A document's virtual finish time is the number of its source's
words served up to its end, divided by the source's target. Read in that
order, the mix holds every source in its share at any point. The budget is the
sum of the targets, so it is used up when each source has just reached its own
target, at virtual time 1; the document that a source is serving then is cut.
A source whose target exceeds its size is served again from its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.staging import written

#: A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Times that a source may be served in full.
MOST_PASSES = 3
#: A source's queue is cut into this many stretches, which are summed and served apart.
STRETCHES = 256


def word_count(text: str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Each source's target, given (source, source_size) with one row per source.

    Sources by code point, null last, take the weights in turn and share the
    words of all sources. No target exceeds ``MOST_PASSES`` times its source's
    size; what lies above is shared among the others by weight, until none is
    above. With sources in the order in which they meet that limit, the share
    per unit of weight is settled at the first one that stays below it. These
    windows see one row per source.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    limit = MOST_PASSES * F.col("source_size")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = left / F.sum("weight").over(after)
    settled = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return (sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
            .withColumn("settled", settled)
            .select("source", "source_size", F.least(F.col("limit").cast("double"),
                                                     F.col("settled") * F.col("weight")).alias("target")))


def fair_schedule(docs: DataFrame, size: Column, *keys: str, seed: int = 1) -> DataFrame:
    """How much of each document the mix takes, one row per row of ``docs``.

    Returns the ``keys``, size, source_size, target, served (words of the
    source ahead of the document in one pass) and taken (words taken over all
    passes). ``docs`` has doc_id and source. The order of a source's documents
    depends only on ``seed``, doc_id and size, so reruns agree. Rows of equal
    doc_id and size are interchangeable. Without words all targets are 0.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed))
    rows = docs.select(*keys, F.col("source").alias("_source"), F.col("doc_id").alias("_id"),
                       size.alias("size"), order.alias("_order"), F.pmod(order, F.lit(STRETCHES)).alias("_stretch"))
    sums = written(rows.groupBy("_source", "_stretch").agg(F.sum("size").alias("words")), "mix-stretches")
    targets = source_targets(sums.groupBy(F.col("_source").alias("source")).agg(F.sum("words").alias("source_size")))
    ahead = F.sum("words").over(Window.partitionBy("_source").orderBy("_stretch")) - F.col("words")
    stretches = (sums.withColumn("ahead", ahead).join(targets, F.col("_source").eqNullSafe(F.col("source")))
                 .select(F.col("source").alias("_of_source"), F.col("_stretch").alias("_of_stretch"), "ahead", "source_size",
                         F.coalesce("target", F.lit(0.0)).alias("target")))
    queue = Window.partitionBy("_source", "_stretch").orderBy("_order", "_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    served = F.col("ahead") + F.sum("size").over(queue) - F.col("size")
    planned = (rows.join(stretches, F.col("_source").eqNullSafe(F.col("_of_source"))
                         & (F.col("_stretch") == F.col("_of_stretch")))
               .withColumn("served", served))
    taken = sum(_taken_in(n) for n in range(MOST_PASSES))
    return planned.select(*keys, "size", "source_size", "target", "served", taken.alias("taken"))


def _taken_in(number: int) -> Column:
    """Words that pass ``number`` takes of a document before its source reaches the target."""
    left = F.round("target").cast("long") - F.col("served") - number * F.col("source_size")
    return F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), left))


def mix_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix itself: whole documents in the order of their virtual finish times.

    ``docs`` has doc_id, source and text; all its columns are kept. A document
    comes once per pass that takes at least half of its words, since texts are
    not cut here; documents without words do not come at all.
    """
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"), word_count("text").alias("words"))
    plan = fair_schedule(rows, F.col("words"), "row", seed=seed)
    passes = F.filter(F.array(*[F.when(2 * _taken_in(n) >= F.col("size"), F.lit(n)) for n in range(MOST_PASSES)]),
                      lambda n: n.isNotNull())
    finish = (F.col("served") + F.col("size") + F.col("pass") * F.col("source_size")) / F.col("target")
    return (plan.where("size > 0 and target > 0").withColumn("pass", F.explode(passes))
            .orderBy(finish, "row.doc_id").select("row.*"))

"""Approximate nearest neighbours by inner product, over stable random projections.

Vectors are lengthened by one component that gives them all the same norm, and
queries are scaled to it; the largest inner product is then the smallest
distance. A few Gaussian projections keep distances in the sense that the
squared projected distance over the squared real one follows a chi-square
distribution. A kd-tree over the projections hands out ever farther leaves,
whose vectors are compared in full, until a point as near as the current k-th
neighbour would lie in an unvisited leaf only with probability ``MISS``.

The tree's upper levels are cells, searched in separate tasks: first each
query's own cell, then the cells that the same test cannot rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.staging import bounded_sample, written
from roadlake.session import ship_package

DIMENSIONS = 8
MISS = 0.01
CELL_ROWS, LEAF_ROWS, QUERY_ROWS, FEW_QUERIES = 16384, 256, 4096, 64
SAMPLE_ROWS = 20000


def chi_square_bound(dimensions: int, miss: float) -> float:
    """The value that a chi-square variable (even degrees of freedom) exceeds with probability ``miss``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if above > miss else (low, x)
    return high


BOUND = chi_square_bound(DIMENSIONS, MISS)


def kd_leaves(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree: halves at the median of the widest dimension."""
    leaves, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= most:
            leaves.append(rows)
            continue
        widest = np.argmax(np.ptp(points[rows], axis=0))
        order = rows[np.argsort(points[rows, widest], kind="stable")]
        todo += [order[:len(order) // 2], order[len(order) // 2:]]
    return leaves


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box."""
    gap = np.maximum(np.maximum(low - points[:, None], points[:, None] - high), 0)
    return np.einsum("ijk,ijk->ij", gap, gap)


class Projection:
    """The common norm, the random directions and the tree whose leaves are the cells of an index.

    A node has a box, and two children unless it is a cell; nodes are numbered from the root, 0.
    """

    def __init__(self, norm: float, width: int, sample: np.ndarray, cells: int):
        self.norm = norm
        self.directions = np.random.default_rng(5).standard_normal((width + 1, DIMENSIONS))
        boxes, splits = [], []
        todo = [(self.vectors(sample), cells, np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf), None)]
        while todo:
            points, cells, low, high, parent = todo.pop()
            if parent is not None:
                splits[parent[0]][parent[1]] = len(boxes)
            boxes.append((low, high))
            splits.append([-1, -1, 0, 0.0])
            if cells <= 1 or len(points) < 2:
                continue
            widest = int(np.argmax(np.ptp(points, axis=0)))
            middle = float(np.median(points[:, widest]))
            splits[-1][2:] = widest, middle
            below = points[:, widest] < middle
            left, right, node = high.copy(), low.copy(), len(boxes) - 1
            left[widest] = right[widest] = middle
            todo += [(points[below], cells // 2, low, left, (node, 0)), (points[~below], cells - cells // 2, right, high, (node, 1))]
        self.low, self.high = (np.array(side) for side in zip(*boxes))
        self.children = np.array([split[:2] for split in splits])
        self.widest, self.middle = np.array([split[2] for split in splits]), np.array([split[3] for split in splits])

    def vectors(self, x: np.ndarray) -> np.ndarray:
        """Projections of indexed vectors."""
        rest = np.sqrt(np.maximum(self.norm ** 2 - np.einsum("ij,ij->i", x, x), 0))
        return np.column_stack([x, rest]) @ self.directions

    def queries(self, q: np.ndarray) -> np.ndarray:
        """Projections of queries, scaled to the common norm."""
        return (q * (self.norm / np.linalg.norm(q, axis=1))[:, None]) @ self.directions[:-1]

    def cell(self, points: np.ndarray) -> np.ndarray:
        """The cell that holds each projected point."""
        node = np.zeros(len(points), np.int64)
        while len(rows := np.flatnonzero(self.children[node, 0] >= 0)):
            at = node[rows]
            node[rows] = self.children[at, (points[rows, self.widest[at]] >= self.middle[at]).astype(int)]
        return node

    def cells_within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of point and cell at a squared distance of at most ``reach``; whole branches beyond it are skipped."""
        who, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        found = []
        while len(who):
            gap = np.maximum(np.maximum(self.low[node] - points[who], points[who] - self.high[node]), 0)
            near = np.einsum("ij,ij->i", gap, gap) <= reach[who]
            who, node = who[near], node[near]
            ends = self.children[node, 0] < 0
            found.append((who[ends], node[ends]))
            who, node = np.repeat(who[~ends], 2), self.children[node[~ends]].ravel()
        return tuple(np.concatenate(column) for column in zip(*found)) if found else (who, node)

    def reach(self, q: np.ndarray, kth: np.ndarray) -> np.ndarray:
        """Squared projected distance at which the search may stop, given each query's k-th inner product."""
        cosine = kth / np.linalg.norm(q, axis=1)
        return BOUND * np.maximum(2 * self.norm * (self.norm - cosine), 0)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def search(index: Projection, ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray,
           kth: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` of the vectors ``x`` for each query: query rows, vector rows, inner products.

    ``kth`` is an inner product that k neighbours found elsewhere already reach, or -inf.
    """
    points, spots = index.vectors(x), index.queries(q)
    leaves = kd_leaves(points, LEAF_ROWS)
    low, high = (np.stack([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    away = box_distance(spots, low, high)
    nearest = np.argsort(away, axis=1, kind="stable")
    kth = kth.copy()
    found = tuple(np.empty(0, t) for t in (np.int64, np.int64, float))
    for turn in range(len(leaves)):
        leaf = nearest[:, turn]
        open_ones = np.flatnonzero(away[np.arange(len(q)), leaf] <= index.reach(q, kth))
        if not len(open_ones):
            break
        parts = [found]
        for number in np.unique(leaf[open_ones]):
            rows, asking = leaves[number], open_ones[leaf[open_ones] == number]
            rough = q[asking] @ x[rows].T
            slack = 1e-9 * (1 + np.abs(kth[asking], where=np.isfinite(kth[asking]), out=np.zeros(len(asking))))
            i, j = np.nonzero((rough >= (kth[asking] - slack)[:, None]) & (query_ids[asking, None] != ids[rows]))
            parts.append((asking[i], rows[j], np.einsum("ij,ij->i", q[asking[i]], x[rows[j]])))
        who, which, score = (np.concatenate(column) for column in zip(*parts))
        order = np.lexsort((ids[which], -score, who))
        who, which, score = who[order], which[order], score[order]
        starts = np.flatnonzero(np.r_[True, who[1:] != who[:-1]]) if len(who) else np.empty(0, np.int64)
        place = np.arange(len(who)) - np.repeat(starts, np.diff(np.r_[starts, len(who)]))
        last = place == k - 1
        kth[who[last]] = np.maximum(kth[who[last]], score[last])
        found = who[place < k], which[place < k], score[place < k]
    return found


_FOUND = "query_id long, vec_id long, score double"


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1),
    vec_id and score, the inner product in double precision; ties go to the
    smaller vec_id, and a vector is not its own neighbour. Left out are
    vectors without id, null or zero ones, those with null or non-finite
    components, and those not of the commonest length. Of equal vectors only
    the k + 1 with the smallest ids can be among the nearest, so only these
    are indexed. A row repeated with id and vector counts once.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        good = (F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                & F.exists("embedding", lambda v: v != 0))
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
                         ).where(F.col("vec_id").isNotNull() & good)

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    usable_rows = usable(vectors).dropDuplicates(["vec_id", "embedding"])
    data = written(usable_rows.withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1).drop("nth"), "vectors")
    lengths = data.groupBy(F.size("embedding").alias("width")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v * v))).alias("norm"))
    common = lengths.orderBy(F.desc("rows"), "width").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    data = data.where(F.size("embedding") == common.width)
    asked = usable(queries).where(F.size("embedding") == common.width).dropDuplicates(["vec_id"])
    sample = bounded_sample(data, "vec_id", SAMPLE_ROWS).select("embedding").toArrow()
    index = spark.sparkContext.broadcast(
        Projection(common.norm * (1 + 1e-9), common.width, _matrix(sample["embedding"]), -(-common.rows // CELL_ROWS)))

    def into_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("cell", pa.array(index.value.cell(index.value.vectors(_matrix(batch["embedding"])))))

    def own_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = index.value.cell(index.value.queries(_matrix(batch["embedding"])))
                yield batch.append_column("cell", pa.array(own)).append_column("kth", pa.array(np.full(len(own), -np.inf)))

    def other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, FEW_QUERIES):
                batch = whole.slice(start, FEW_QUERIES)
                q, at = _matrix(batch["embedding"]), index.value
                spots = at.queries(q)
                who, cell = at.cells_within(spots, at.reach(q, batch["kth"].to_numpy()))
                other = cell != at.cell(spots)[who]
                yield batch.take(pa.array(who[other])).append_column("cell", pa.array(cell[other]))

    schema = "vec_id long, embedding array<double>, cell long"
    cells = written(data.mapInArrow(into_cells, schema), "vector-cells")
    # Cells that hold more rows than planned, and many queries of one cell, are cut into parts that all meet.
    sizes = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (2 * CELL_ROWS)).cast("long").alias("parts"))

    def searched(asking: DataFrame) -> DataFrame:
        crowds = asking.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).cast("long").alias("crowds"))
        plan = sizes.join(crowds, "cell")
        left = (cells.join(plan, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
                .withColumn("crowd", F.explode(F.sequence(F.lit(0).cast("long"), F.col("crowds") - 1))))
        right = (asking.join(plan, "cell").withColumn("crowd", F.pmod(F.xxhash64("vec_id"), F.col("crowds")))
                 .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))

        def block(vectors: pa.Table, queries: pa.Table) -> pa.Table:
            if not vectors.num_rows or not queries.num_rows:
                return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                                 "score": pa.array([], pa.float64())})
            ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            who, which, score = search(index.value, ids, _matrix(vectors["embedding"]), query_ids,
                                       _matrix(queries["embedding"]), queries["kth"].to_numpy(), k)
            return pa.table({"query_id": query_ids[who], "vec_id": ids[which], "score": score})

        key = ["cell", "part", "crowd"]
        return (left.select(*key, "vec_id", "embedding").groupBy(*key)
                .cogroup(right.select(*key, "vec_id", "embedding", "kth").groupBy(*key)).applyInArrow(block, _FOUND))

    own = written(searched(asked.mapInArrow(own_cell, f"{schema}, kth double")), "neighbours")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    reached = (own.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k)
               .select(F.col("query_id").alias("vec_id"), F.col("score").alias("kth")))
    more = (asked.join(reached, "vec_id", "left").select("vec_id", "embedding", F.coalesce("kth", F.lit(float("-inf"))).alias("kth"))
            .mapInArrow(other_cells, "vec_id long, embedding array<double>, kth double, cell long"))
    found = own.unionByName(searched(written(more, "open-cells"))).distinct()
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

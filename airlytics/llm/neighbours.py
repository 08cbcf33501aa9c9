"""Nearest neighbours by inner product, through stable projections and kd-trees.

Vectors get one more component so that the largest inner product becomes the
smallest distance, and are projected to a few dimensions with normal random
weights. The squared projected distance of a point is then its squared true
distance times a chi-square variable. A query looks at candidates in the order
of their projected distance, checks each with its true inner product, and stops
once a chi-square test says that a nearer point would have shown up by now.

The projected space is cut by a kd-tree, whose top splits the table into cells
that Spark deals out. A query first searches its own cell; what it finds there
tells which other cells it still has to search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlytics.llm.tables import written

DIMENSIONS = 8
# Accepted probability that a point nearer than those found is still to come when the search stops.
MISSED = 0.03
CELL_ROWS = 16_384
LEAF_ROWS = 128
# Projected vectors on which the top splits are fitted.
SAMPLE_ROWS = 20_000

_FOUND = "first_key bigint, second_key bigint, found array<struct<score:double,vec_id:bigint>>"


def chi_square_quantile(share: float, dimensions: int = DIMENSIONS) -> float:
    """Value below which a chi-square variable of an even number of dimensions lies with probability ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if 1 - tail < share else (low, x)
    return high


@dataclass
class Boxes:
    """Leaves of a kd-tree: the box of each, and the splits that lead there."""

    low: np.ndarray
    high: np.ndarray
    rows: list[np.ndarray]

    @classmethod
    def split(cls, points: np.ndarray, leaf_rows: float) -> Boxes:
        """Halve the widest dimension at the median until a leaf has at most ``leaf_rows`` points."""
        space = np.full((1, points.shape[1]), np.inf)
        todo, leaves = [(np.arange(len(points)), -space[0], space[0])], []
        while todo:
            rows, low, high = todo.pop()
            if len(rows) > leaf_rows:
                own = points[rows]
                d = int(np.argmax(np.ptp(own, axis=0)))
                at = float(np.median(own[:, d]))
                below = own[:, d] < at
                if 0 < below.sum() < len(rows):
                    for part, edge, value in ((rows[below], 1, at), (rows[~below], 0, at)):
                        box = [low.copy(), high.copy()]
                        box[edge][d] = value
                        todo.append((part, *box))
                    continue
            leaves.append((rows, low, high))
        return cls(np.array([x[1] for x in leaves]), np.array([x[2] for x in leaves]), [x[0] for x in leaves])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to each box."""
        total = np.zeros((len(points), len(self.low)))
        for d in range(points.shape[1]):
            at = points[:, d : d + 1]
            total += np.maximum(np.maximum(self.low[:, d] - at, at - self.high[:, d]), 0) ** 2
        return total


@dataclass
class Space:
    """The projection: its random weights and the largest norm."""

    weights: np.ndarray
    norm: float

    def points(self, vectors: np.ndarray, are_queries: bool = False) -> np.ndarray:
        rest = np.maximum(self.norm**2 - (vectors**2).sum(axis=1), 0) * (not are_queries)
        return np.hstack([vectors, np.sqrt(rest)[:, None]]) @ self.weights


def _vectors(table: pa.Table) -> np.ndarray:
    column = table.column("embedding").combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1)


def _largest(scores: np.ndarray, places: np.ndarray, keep: int) -> np.ndarray:
    """Columns of the ``keep`` largest scores of each row; where more are equal, those of the smallest places."""
    top = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
    least = np.take_along_axis(scores, top, 1).min(axis=1, keepdims=True)
    tied = (scores >= least).sum(axis=1) > keep
    if tied.any():
        top[tied] = np.lexsort((places[tied], -scores[tied]), axis=1)[:, :keep]
    return top


def _search(space: Space, k: int, index: pa.Table, queries: pa.Table) -> pa.Table:
    """Best ``k`` rows of one cell for each query, given the squared distance it has reached elsewhere."""
    schema = pa.schema(
        [
            ("first_key", pa.int64()),
            ("second_key", pa.int64()),
            ("found", pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))),
        ]
    )
    if not index.num_rows or not queries.num_rows:
        return schema.empty_table()
    # In order of vec_id, so that a smaller row number settles a tie.
    index = index.sort_by("vec_id")
    vectors, wanted = _vectors(index), _vectors(queries)
    ids = index.column("vec_id").to_numpy()
    reached = queries.column("reached").to_numpy().astype(float)
    points = space.points(vectors)
    tree = Boxes.split(points, LEAF_ROWS)
    apart = tree.distances(space.points(wanted, are_queries=True))
    order = np.argsort(apart, axis=1, kind="stable")
    limit = chi_square_quantile(1 - MISSED)
    own = (wanted**2).sum(axis=1) + space.norm**2
    # Products of equal value may differ in their last digits here, so twice as many as
    # asked for are kept until they are summed alike.
    keep = 2 * k
    best = np.full((len(wanted), keep), -np.inf)
    rows = np.full((len(wanted), keep), -1)
    live, at, step = np.arange(len(wanted)), 0, 4
    while len(live) and at < order.shape[1]:
        # The next leaves of every query, one product per leaf for all queries that need it.
        upto = min(at + step, order.shape[1])
        leaves = order[live, at:upto]
        for leaf in np.unique(leaves):
            who = live[(leaves == leaf).any(axis=1)]
            inside = tree.rows[leaf]
            scores = np.hstack([best[who], wanted[who] @ vectors[inside].T])
            places = np.hstack([rows[who], np.broadcast_to(inside, (len(who), len(inside)))])
            top = _largest(scores, places, keep)
            best[who], rows[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(places, top, 1)
        at, step = upto, step * 2
        if at < order.shape[1]:
            kth = -np.partition(-best[live], k - 1, axis=1)[:, k - 1]
            bound = np.minimum(reached[live], own[live] - 2 * kth)
            live = live[apart[live, order[live, at]] <= limit * bound]
    found = []
    for query, near in zip(wanted, rows, strict=True):
        near = near[near >= 0]
        # Summed row by row, so that equal vectors get equal scores.
        scores = (vectors[near] * query).sum(axis=1)
        chosen = np.lexsort((ids[near], -scores))[:k]
        found.append([{"score": scores[i], "vec_id": ids[near[i]]} for i in chosen])
    return pa.Table.from_arrays(
        [queries.column("first_key"), queries.column("second_key"), pa.array(found, schema.field("found").type)], schema=schema
    )


def nearest(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` rows of largest inner product for every row marked by ``is_query``.

    ``vectors`` has vec_id, embedding (array of numbers) and the boolean
    ``is_query``; other columns are ignored. Returns query_id, rank (from 1),
    vec_id and score, nearest first, ties to the smaller vec_id; a query never
    finds its own vec_id. Null and zero vectors, and those with null or
    non-finite components or another length than most, take no part. Copies of
    a vector are searched once: of each vector only the ``k + 1`` smallest ids
    can be among the nearest, so no other copies are indexed. An empty table
    gives an empty result.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    clean = vectors.select(F.col("vec_id").cast("bigint"), numbers.alias("embedding"), F.col(is_query).alias("asks"))
    clean = clean.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()).where(sound)
    clean = clean.withColumn("norm", norm).where("norm > 0")
    clean = clean.withColumn("first_key", F.xxhash64("embedding")).withColumn(
        "second_key", F.xxhash64(F.lit(1), F.reverse("embedding"))
    )
    clean = written(clean)
    key = ["first_key", "second_key"]
    sizes = clean.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max("norm").alias("norm"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    if usual is None:
        return clean.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        )
    clean = clean.where(F.size("embedding") == usual["size"])
    copy = F.row_number().over(Window.partitionBy(*key).orderBy("vec_id"))
    index = written(clean.withColumn("copy", copy).where(F.col("copy") <= k + 1).select(*key, "vec_id", "embedding", "copy"))

    random = np.random.default_rng(11)
    space = Space(random.normal(size=(usual["size"] + 1, DIMENSIONS)), usual["norm"])
    rows = index.count()
    sample = index.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    sampled = space.points(_vectors(sample))
    cells = Boxes.split(sampled, len(sampled) * min(1.0, CELL_ROWS / rows))

    def placed(are_queries: bool):
        def place(batches):
            for batch in batches:
                if batch.num_rows:
                    points = space.points(_vectors(pa.Table.from_batches([batch])), are_queries)
                    cell = cells.distances(points).argmin(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(cell, pa.int32())], [*batch.schema.names, "cell"]
                    )

        return place

    kept = "first_key bigint, second_key bigint, vec_id bigint, embedding array<double>, cell int"
    dealt = index.drop("copy").mapInArrow(placed(False), kept)
    asked = index.where("copy = 1").join(clean.where("asks").select(*key).distinct(), key, "left_semi")
    asked = asked.drop("copy").mapInArrow(placed(True), kept).withColumn("reached", F.lit(float("inf")))

    def searched(queries: DataFrame) -> DataFrame:
        def search(_: tuple, own: pa.Table, wanted: pa.Table) -> pa.Table:
            return _search(space, k + 1, own, wanted)

        return dealt.groupBy("cell").cogroup(queries.groupBy("cell")).applyInArrow(search, _FOUND)

    near = written(searched(asked))

    def others(batches):
        """Cells besides its own in which a query may still find a nearer point."""
        limit = chi_square_quantile(1 - MISSED)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _vectors(pa.Table.from_batches([batch]))
            kth = batch.column("kth").to_numpy(zero_copy_only=False)
            reached = np.where(np.isnan(kth), np.inf, (vectors**2).sum(axis=1) + space.norm**2 - 2 * kth)
            apart = cells.distances(space.points(vectors, are_queries=True))
            apart[np.arange(len(vectors)), batch.column("cell").to_numpy()] = np.inf
            query, cell = np.nonzero((apart <= limit * reached[:, None]) & np.isfinite(apart))
            columns = [batch.column(name).take(pa.array(query)) for name in (*key, "vec_id", "embedding")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(cell, pa.int32()), pa.array(reached[query])],
                [*key, "vec_id", "embedding", "cell", "reached"],
            )

    # The distance of the last neighbour asked for; unknown while fewer are found.
    kth = F.coalesce(F.get("found", F.lit(k))["score"], F.lit(float("nan"))).alias("kth")
    again = asked.drop("reached").join(near.select(*key, kth), key).mapInArrow(others, kept + ", reached double")
    merged = near.unionByName(searched(again)).groupBy(*key).agg(F.flatten(F.collect_list("found")).alias("found"))
    best = F.array_sort(F.transform("found", lambda x: F.struct((-x["score"]).alias("least"), x["vec_id"].alias("vec_id"))))
    queries = clean.where("asks").select(F.col("vec_id").alias("query_id"), *key)
    answered = queries.join(merged.select(*key, best.alias("found")), key)
    without_self = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return answered.select("query_id", F.posexplode(without_self).alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", (-F.col("near.least")).alias("score")
    )

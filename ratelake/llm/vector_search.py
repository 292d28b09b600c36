"""Exact nearest vectors by inner product, over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it, and the index is sorted by that
key, so any run of rows is an annulus around one pivot. By the triangle inequality a query at distance
``d`` from the pivot lies at least ``lo - d`` or ``d - hi`` from all vectors of the annulus ``lo..hi``.
That bounds their inner products with the query. Each query visits the most promising annuli first, and
stops when no bound reaches its k-th best score. Only vectors that cannot be among the best are skipped.

Queries come in groups of bounded size, each sent to all parts of the index; a part returns at most k
rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.llm.tables import Workspace

SCALE = 1024
#: Pivots, and the vectors that they are fitted on.
PIVOTS, SAMPLE = 128, 5000
#: Vectors of one annulus, queries of one pass, and bytes of vectors in one part of the index.
ANNULUS, QUERIES, PART_BYTES = 512, 4096, 64 << 20
#: Part of a bound added to it, far above the rounding of distances.
SLACK = 1e-9

INDEX = "pivot int, distance double, vec_id bigint, vector binary"


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors kept as 32-bit integers in a binary column, one per row."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), dims).astype(np.float64)


def _quantised(dims: int, scale: int):
    """Whole numbers of ``dims`` components; missing last components are 0."""
    limit = math.isqrt(2**62 // ANNULUS // max(dims, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.asarray(lists.value_lengths(), dtype=np.int64)
            out = np.zeros((len(lists), dims), "<i4")
            values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            out[np.arange(dims) < sizes[:, None]] = np.clip(values, -limit, limit)
            rows = pa.array([row.tobytes() for row in out], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), rows], names=["vec_id", "vector"])
    return run


def fit_pivots(sample: np.ndarray, count: int = PIVOTS, steps: int = 5) -> np.ndarray:
    """Means of ``count`` groups of the sample, each vector in the group of the nearest mean."""
    pivots = sample[:count].copy()
    for _ in range(steps):
        nearest = (np.square(pivots).sum(1) - 2 * sample @ pivots.T).argmin(1)
        sizes = np.bincount(nearest, minlength=len(pivots))
        sums = np.zeros_like(pivots)
        np.add.at(sums, nearest, sample)
        pivots[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return pivots


def _keyed(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), pivots.shape[1])
            nearest = (np.square(pivots).sum(1) - 2 * x @ pivots.T).argmin(1)
            distance = np.sqrt(np.square(x - pivots[nearest]).sum(1))
            yield pa.RecordBatch.from_arrays([pa.array(nearest.astype(np.int32)), pa.array(distance), *batch.columns],
                                             names=["pivot", "distance", "vec_id", "vector"])
    return run


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole vectors, exact whatever their size."""
    largest = math.sqrt(np.square(a).sum(1).max(initial=0) * np.square(b).sum(1).max(initial=0))
    if largest < 2**52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Best:
    """The ``k`` highest scores so far of each query, equal ones by the smaller id."""

    def __init__(self, ids: np.ndarray, k: int, at_least: np.ndarray):
        self.ids, self.k, self.at_least = ids, k, at_least
        self.query, self.vec_id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, queries: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of ``queries`` (numbers) with vectors ``vec_ids``, one row per query."""
        order = np.argsort(vec_ids, kind="stable")
        vec_ids, scores, n = vec_ids[order], scores[:, order], len(order)
        open_ = scores >= self.at_least[queries][:, None]
        shared = np.flatnonzero(np.isin(vec_ids, self.ids))
        open_[:, shared] &= self.ids[queries][:, None] != vec_ids[shared]
        if n > self.k:
            places = scores * n + np.arange(n - 1, -1, -1)
            places[~open_] = np.iinfo(np.int64).min
            open_ &= places >= np.partition(places, n - self.k, axis=1)[:, n - self.k, None]
        row, column = np.nonzero(open_)
        query = np.concatenate([self.query, queries[row]])
        vec_id = np.concatenate([self.vec_id, vec_ids[column]])
        score = np.concatenate([self.score, scores[row, column]])
        order = np.lexsort((vec_id, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[rank < self.k]
        self.query, self.vec_id, self.score = query[rank < self.k], vec_id[order], score[order]
        last = rank[rank < self.k] == self.k - 1
        self.at_least[self.query[last]] = np.maximum(self.at_least[self.query[last]], self.score[last])


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, first, ids, queries, at_least = shared.value
        best = Best(ids, k, at_least.copy())
        squares = np.square(queries).sum(1)
        away = np.sqrt(np.maximum(squares[:, None] - 2 * queries @ pivots.T + np.square(pivots).sum(1), 0))
        for batch in batches:
            x, vec_ids = _matrix(batch.column("vector"), pivots.shape[1]), batch.column("vec_id").to_numpy()
            pivot, distance = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
            cells = np.flatnonzero(np.diff(pivot, prepend=-1))
            starts = np.unique(np.concatenate([cells, np.arange(0, len(x), ANNULUS)]))
            ends = np.append(starts[1:], len(x))
            lo, hi = distance[starts], distance[ends - 1]
            longest = np.maximum.reduceat(np.square(x).sum(1), starts)
            from_pivot = away[:, pivot[starts]]
            apart = np.maximum(np.maximum(lo - from_pivot, from_pivot - hi), 0)
            bound = (squares[:, None] + longest - np.square(apart)) / 2
            bound += SLACK * (squares[:, None] + longest + np.square(from_pivot)) + 1
            turn = np.argsort(np.argsort(-bound, axis=1), axis=1)
            begin, width = 0, 1
            while begin < len(starts):
                visit = (turn >= begin) & (turn < begin + width) & (bound >= best.at_least[:, None])
                for annulus in np.flatnonzero(visit.any(0)):
                    rows, part = np.flatnonzero(visit[:, annulus]), slice(starts[annulus], ends[annulus])
                    best.offer(rows, vec_ids[part], products(queries[rows], x[part]))
                begin, width = begin + width, 2 * width
        yield pa.RecordBatch.from_arrays([pa.array(first + best.query), pa.array(ids[best.query]), pa.array(best.vec_id),
                                          pa.array(best.score)], names=["query", "query_id", "vec_id", "score"])
    return run


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: str, *, k: int = 10, scale: int = SCALE,
                    vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` rows of highest inner product.

    ``queries`` is a condition on ``vec_id`` that selects the rows to search for. Components ``x`` count
    as ``floor(scale * x)``. Equal scores go to the smaller id. Rows with the query's own id are never
    found for it; other repeated rows are found, and searched for, once each. Vectors that are null or
    hold null or non-finite components take no part, nor do rows without an id. Shorter vectors count as
    ending in zeros. Components beyond several thousand (less for very long vectors) count as that limit.
    Other columns are ignored.
    """
    work = Workspace(spark, "vector_search")
    usable = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))))
    count, dims = usable.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    whole = usable.mapInArrow(_quantised(dims, scale), "vec_id bigint, vector binary")
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE).toArrow()
    known, known_ids = _matrix(sample.column("vector"), dims), sample.column("vec_id").to_numpy()
    pivots = fit_pivots(known) if count else np.zeros((1, dims))

    key = ["pivot", "distance", "vec_id"]
    parts = max(spark.sparkContext.defaultParallelism, 4 * dims * count // PART_BYTES)
    index = work.save(whole.mapInArrow(_keyed(pivots), INDEX).repartitionByRange(parts, *key).sortWithinPartitions(*key), "index")
    asked = index.where(queries)
    passes = 1 + asked.count() // QUERIES
    asked = work.save(asked.repartitionByRange(passes, *key), "queries", maxRecordsPerFile=QUERIES)

    first, found = 0, []
    for file in sorted(asked.inputFiles()):
        table = spark.read.schema(asked.schema).parquet(file).toArrow()
        if not len(table):
            continue
        ids, wanted = table.column("vec_id").to_numpy(), _matrix(table.column("vector"), dims)
        start = Best(ids, k, np.full(len(ids), np.iinfo(np.int64).min))
        for at in range(0, len(known), ANNULUS):
            start.offer(np.arange(len(ids)), known_ids[at:at + ANNULUS], products(wanted, known[at:at + ANNULUS]))
        shared = spark.sparkContext.broadcast((pivots, first, ids, wanted, start.at_least))
        hits = index.mapInArrow(_search(shared, k), "query bigint, query_id bigint, vec_id bigint, score bigint")
        found.append(work.save(hits, f"found/part={first}"))
        first += len(ids)
    if not found:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    hits = spark.read.schema(found[0].schema).parquet(f"{work.path}/found")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors nearest to each whose id is divisible by 100."""
    return nearest_vectors(spark, spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id % 100 = 0")

"""Exact top-k search by inner product over M-trees.

One more coordinate gives every vector the same length, and then the largest inner product
is the nearest neighbour in Euclidean distance, a metric. Tasks bulk-load M-trees over
shards of the vectors: pages of entries with covering radii and distances to their parent.
A search takes pages best first and uses the triangle inequality twice: a page is skipped
when its ball lies beyond the current k-th neighbour, and an entry is not compared when the
stored distance to its parent already rules it out. Shards hold vectors of similar length, and a task
takes its queries from shard to shard, longest vectors first, so that what it has found so far rules out
most of the next shard. Scores are integers, so results are exact.

Defined results: vectors that are null or hold null or non-finite components take no part;
shorter vectors count as padded with zeros; components and scores beyond 64 bits count as the nearest
64-bit number; ties go to the smaller id; a query does not meet
rows with its own id.
"""

from __future__ import annotations

import heapq
import math
import os
import pickle
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.files import open_store
from canopy.session import fresh_path, ship_package

_SLACK = 1e-6  # for rounding in distances
_EXACT = 2.0 ** 46  # sums of squares up to here leave doubles exact
_LONG = 2 ** 63 - 1


class Page:
    """Entries with the same parent: points and ids in a leaf, centres of child pages above."""

    def __init__(self, points: np.ndarray, to_parent: np.ndarray, ids: np.ndarray | None = None,
                 children: list["Page"] | None = None, radii: np.ndarray | None = None):
        self.points, self.to_parent, self.ids = points, to_parent, ids
        self.children, self.radii = children, radii


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(1))


def build(points: np.ndarray, ids: np.ndarray, parent: np.ndarray, rng: np.random.Generator,
          leaf: int = 1024, fanout: int = 16) -> Page:
    """Bulk-load a tree: points go to the nearest of a few of them, level by level."""
    to_parent = _distances(points, parent)
    if len(ids) <= leaf:
        return Page(points, to_parent, ids)
    centres = points[rng.choice(len(points), fanout, replace=False)]
    away = np.stack([_distances(points, c) for c in centres], 1)
    nearest = away.argmin(1)
    if np.bincount(nearest, minlength=fanout).max() > 0.9 * len(points):  # mostly equal points
        nearest = np.arange(len(points)) % fanout
    kept = [c for c in range(fanout) if (nearest == c).any()]
    children = [build(points[nearest == c], ids[nearest == c], centres[c], rng, leaf, fanout) for c in kept]
    return Page(centres[kept], _distances(centres[kept], parent), None, children,
                np.array([away[nearest == c, c].max() for c in kept]))


def _scores(points: np.ndarray, query: np.ndarray, exact: bool) -> np.ndarray:
    """Integer inner products; whole-number arithmetic takes over where doubles would round."""
    rough = np.rint(points @ query)
    if exact:
        return rough.astype(np.int64)
    plain = points[:, :-1]  # without the added coordinate, which is no integer
    large = (plain ** 2).sum(1) * float(query @ query) >= 2.0 ** 104
    scores = np.where(large, 0, rough).astype(np.int64)
    whole = [int(c) for c in query]
    for i in np.flatnonzero(large).tolist():
        scores[i] = max(min(sum(int(c) * q for c, q in zip(plain[i], whole)), _LONG), -_LONG - 1)
    return scores


def search(root: Page, centre: np.ndarray, query: np.ndarray, own: int, k: int,
           best: list[tuple[int, int]]) -> None:
    """Bring ``best``, a heap of the k best (score, -id) so far, up to date with one tree.

    The heap's root is the worst kept; ties go to the smaller id. ``query`` ends with a zero.
    """
    length = float(query @ query)
    both = length + root.square
    exact = both < _EXACT
    slack = _SLACK if exact else _SLACK * math.sqrt(both)

    def reach() -> float:
        """No point farther away can be among the best."""
        return math.sqrt(max(both - 2 * float(best[0][0]), 0)) + slack if len(best) == k else math.inf

    bound = reach()
    if bound < abs(math.sqrt(root.square) - math.sqrt(length)) - slack:
        return  # no vector of the tree is long enough
    tick = 0
    pages = [(0.0, tick, root, math.sqrt(((query - centre) ** 2).sum()))]
    while pages:
        nearest, _, page, to_centre = heapq.heappop(pages)
        if nearest > bound:
            break
        gap = np.abs(page.to_parent - to_centre)
        if page.children is None:
            at = np.flatnonzero((gap <= bound) & (page.ids != own))
            scores = _scores(page.points[at], query, exact)
            if len(best) == k:
                at, scores = at[scores >= best[0][0]], scores[scores >= best[0][0]]
            for score, i in zip(scores.tolist(), page.ids[at].tolist()):
                if len(best) < k:
                    heapq.heappush(best, (score, -i))
                elif (score, -i) > best[0]:
                    heapq.heapreplace(best, (score, -i))
            bound = reach()
        else:
            at = np.flatnonzero(gap - page.radii <= bound)
            away = _distances(page.points[at], query)
            for i, d, least in zip(at.tolist(), away.tolist(), (away - page.radii[at]).tolist()):
                if least <= bound:
                    tick += 1
                    heapq.heappush(pages, (max(least, nearest), tick, page.children[i], d))


def top_k(vectors: DataFrame, is_query: Column, *, key: str = "vec_id", vector: str = "embedding",
          scale: float = 64.0, k: int = 20, shard: int = 10_000, block: int = 500,
          leaf: int = 1024) -> DataFrame:
    """For each query row the k rows of highest integer inner product.

    Components become floor(scale * x). A task takes a block of the queries through up to 256 shards of
    the vectors, one shard in memory at a time, and returns at most k rows a query. Lowest pages hold up to ``leaf``
    vectors: comparing a large page at once costs less than choosing among many small ones.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work = fresh_path(spark, "vectors")
    usable = F.col("x").isNotNull() & ~F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == math.inf))
    rows = (vectors.select(F.col(key).cast("long").alias("id"), is_query.alias("asks"),
                           F.col(vector).cast("array<double>").alias("x"))
            .where(usable & F.col("id").isNotNull())
            .withColumn("x", F.transform("x", lambda c: F.floor(c * scale)))
            .withColumn("length", F.aggregate("x", F.lit(0.0), lambda a, c: a + c.cast("double") * c.cast("double"))))
    rows.write.parquet(os.path.join(work, "rows"))
    rows = spark.read.parquet(os.path.join(work, "rows"))
    dim, n, asking = rows.agg(
        F.max(F.size("x")), F.count("*"), F.count_if(F.coalesce("asks", F.lit(False)))).first()
    result = "query_id long, vec_id long, score long"
    if not n or not asking:
        return spark.createDataFrame([], f"query_id long, rank int, vec_id long, score long")
    dim = max(dim, 1)

    def padded(batch: pa.RecordBatch) -> np.ndarray:
        lists = batch["x"]
        sizes = np.diff(lists.offsets.to_numpy())
        out = np.zeros((len(batch), dim + 1))
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(np.arange(len(batch)), sizes), at] = lists.flatten().to_numpy()
        return out

    def save(folder: str, what) -> str:
        store, root = open_store(os.path.join(work, folder))
        store.create_dir(root)
        name = uuid.uuid4().hex
        with store.open_output_stream(f"{root}/{name}") as out:
            out.write(pickle.dumps(what, 5))
        return f"{folder}/{name}"

    def load(name: str):
        store, path = open_store(os.path.join(work, name))
        with store.open_input_file(path) as source:
            return pickle.loads(source.read())

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = ids = None
        parts = [(padded(b), b["id"].to_numpy()) for b in batches if len(b)]
        if not parts:
            return
        points, ids = (np.concatenate(x) for x in zip(*parts))
        squares = (points ** 2).sum(1)
        square = float(squares.max())
        points[:, -1] = np.sqrt(square - squares)
        centre = points.mean(0)
        root = build(points, ids, centre, np.random.default_rng(int(ids.min()) % 2**32), leaf)
        root.square = square
        yield pa.RecordBatch.from_pydict({"name": [save("trees", (root, centre))], "square": [square]})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), block):
                part = batch.slice(i, block)
                part = pa.RecordBatch.from_arrays([pa.concat_arrays([c]) for c in part.columns],
                                                  names=part.schema.names)
                yield pa.RecordBatch.from_pydict(
                    {"name": [save("queries", (padded(part), part["id"].to_numpy()))], "square": [0.0]})

    def names(rows: DataFrame, write, folder: str) -> list[str]:
        """Longest vectors first. Written as a table, so that a task that runs twice leaves one name."""
        at = os.path.join(work, folder)
        rows.mapInArrow(write, "name string, square double").write.parquet(at)
        return [r.name for r in spark.read.parquet(at).orderBy(F.desc("square"), "name").collect()]

    trees = names(rows.repartitionByRange(-(-n // shard), "length", "id").select("id", "x"), plant, "tree-names")
    blocks = names(rows.where("asks").select("id", "x").repartition(-(-asking // (4 * block))),
                   gather, "query-names")
    # each block's shards are dealt to as many tasks as keep the cluster busy
    tracks = min(max(-(-3 * spark.sparkContext.defaultParallelism // len(blocks)), -(-len(trees) // 256)), len(trees))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch["id"].to_pylist():
                queries, ids = load(blocks[task // tracks])
                best: list[list[tuple[int, int]]] = [[] for _ in ids]
                for tree in trees[task % tracks::tracks]:
                    root, centre = load(tree)
                    for query, own, found in zip(queries, ids.tolist(), best):
                        search(root, centre, query, own, k, found)
                hits = [(own, -i, score) for own, found in zip(ids.tolist(), best) for score, i in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), pa.int64()) for c in zip(*hits)] or [pa.array([], pa.int64())] * 3,
                    names=["query_id", "vec_id", "score"])

    tasks = len(blocks) * tracks
    hits = spark.range(0, tasks, 1, tasks).mapInArrow(compare, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

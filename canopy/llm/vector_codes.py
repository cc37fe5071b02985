"""Vectors as short codes: product quantisation by k-means with adaptive bounds.

A vector of integers is cut into equal parts, and every part becomes the number of the nearest
entry in its position's codebook. Each round assigns all parts and moves the entries to the means
of their parts. A part keeps its b closest entries with a lower bound on the distance to each,
in ascending order, and one outer bound for all the others. When entries move, bounds fall by
the distances moved. While the assigned entry is nearer than all bounds, it stays; otherwise the
entries with lower bounds are compared, and all of them only if the outer bound is reached. After
each round b shrinks to what 99% of the parts needed.

Assignments are exact. Distances are whole numbers, which floats hold exactly up to 2^53; where
rounding could matter, the entries in question are compared again as Python integers.

Defined results: vectors that are null or hold null or non-finite components take no part;
shorter ones count as padded with zeros; ties go to the lower entry; with fewer vectors than
entries, each vector starts an entry; an error above the range of a long is null. Components may
be as large as a float's range; the sum over a codebook entry must fit 38 digits.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.files import open_store
from canopy.session import fresh_path, ship_package

_EXACT = 2.0 ** 53
_SLACK = 1 + 1e-9


class Codebook:
    """Entries of one part position, and how far each moved from the round before."""

    def __init__(self, entries: list[list[int]], before: "Codebook | None" = None):
        self.whole = entries
        self.points = np.array(entries, float)
        self.length = np.sqrt((self.points ** 2).sum(1))
        self.moved = np.zeros(len(entries))
        if before is not None:
            self.moved = np.sqrt(((self.points - before.points) ** 2).sum(1)) * _SLACK + 1e-9 * self.length

    def squares(self, x: np.ndarray, entries: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances to all or the given entries of each row, and bounds on their rounding."""
        length = np.sqrt((x ** 2).sum(1))[:, None]
        if entries is None:
            found = length ** 2 + self.length ** 2 - 2 * (x @ self.points.T)
            reach = (length + self.length) ** 2
            if reach.max(initial=0) < _EXACT / 4:
                found = np.rint(found)
        else:
            found = ((x[:, None] - self.points[entries]) ** 2).sum(2)
            reach = (length + self.length[entries]) ** 2
        return found, np.where(reach < _EXACT / 4, 0, reach * 1e-13)

    def exact(self, x: np.ndarray, entry: int) -> int:
        return sum((int(a) - b) ** 2 for a, b in zip(x.tolist(), self.whole[entry]))


def assign(x: np.ndarray, book: Codebook, near: np.ndarray | None, low: np.ndarray | None,
           b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The closest entries of each row, their lower bounds with the outer one last, and how many
    of the earlier ones each row needed.

    ``near`` and ``low`` are those of the round before. The first entry is the assigned one.
    """
    n, size = len(x), len(book.whole)
    b = min(b, size)
    out_near, out_low = np.zeros((n, b), np.uint8), np.full((n, b + 1), np.inf)
    needed = np.full(n, b)
    everything = np.ones(n, bool)

    def settle(rows: np.ndarray, entries: np.ndarray | None, outer: np.ndarray) -> None:
        """Order the entries of some rows by distance; the first is the exact nearest."""
        found, error = book.squares(x[rows], entries)
        names = np.broadcast_to(np.arange(size), found.shape) if entries is None else entries.astype(int)
        if found.shape[1] > b:
            part = np.argpartition(found, b - 1, 1)
            rest = np.take_along_axis(found - error, part[:, b:], 1).min(1)
            outer = np.minimum(outer, np.sqrt(np.maximum(rest, 0)) / _SLACK)
        least = (found + error).min(1)
        rivals = found - error <= least[:, None]
        first = np.where(rivals, names, size).min(1)
        for i in np.flatnonzero((rivals.sum(1) > 1) & (error.max(1) > 0)):
            first[i] = min(names[i][rivals[i]].tolist(), key=lambda e: (book.exact(x[rows[i]], e), e))
        found = np.where(names == first[:, None], -1.0, found)  # in front, whatever rounding says
        if found.shape[1] > b:
            part = np.argpartition(found, b - 1, 1)[:, :b]
            found, names, error = (np.take_along_axis(a, part, 1) for a in (found, names, error))
        order = np.argsort(found, 1, kind="stable")
        found, names, error = (np.take_along_axis(a, order, 1) for a in (found, names, error))
        out_near[rows] = names
        out_low[rows, :-1] = np.sqrt(np.maximum(found - error, 0)) / _SLACK
        out_low[rows, -1] = outer

    if near is not None:
        low = low.astype(float)
        low[:, :-1] -= book.moved[near]
        low[:, -1] -= book.moved.max()
        low[:, 0] = -np.inf
        order = np.argsort(low[:, :-1], 1)
        near, low[:, :-1] = np.take_along_axis(near, order, 1), np.take_along_axis(low[:, :-1], order, 1)
        found, error = book.squares(x, near[:, :1])
        upper = np.sqrt(found[:, 0] + error[:, 0]) * _SLACK
        everything = low[:, -1] <= upper
        needed = np.where(everything, near.shape[1], (low[:, 1:-1] <= upper[:, None]).sum(1) + 1)
        outer = np.minimum(low[:, -1], low[:, b:-1].min(1, initial=np.inf))
        out_near[:], out_low[:, :-1], out_low[:, -1] = near[:, :b], low[:, :b], outer
        if len(some := np.flatnonzero(~everything & (needed > 1))):
            settle(some, near[some], low[some, -1])
    if len(some := np.flatnonzero(everything)):
        settle(some, None, np.full(len(some), np.inf))
    return out_near, np.nextafter(out_low.astype(np.float32), np.float32(-np.inf)), needed


def _matrix(column: pa.Array, kind: str, rows: int) -> np.ndarray:
    """A binary column of equally long values as one array."""
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, kind).reshape(rows, -1)


def vector_codes(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", keep: Sequence[str] = (),
                 scale: float = 1024.0, parts: int = 4, entries: int = 256, rounds: int = 4,
                 closest: int = 8) -> tuple[DataFrame, list[list[list[int]]]]:
    """Code (two hex digits a part) and squared error of every vector, and the codebooks.

    Components become floor(scale * x). The codebooks start as the parts of the vectors with the
    smallest keys. ``keep`` names columns to carry along.
    """
    if entries > 256:
        raise ValueError("a code has one byte a part")
    spark = vectors.sparkSession
    ship_package(spark)
    work = fresh_path(spark, "vector-codes")
    usable = F.col("x").isNotNull() & ~F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == math.inf))
    rows = vectors.select(F.struct(F.col(key).alias("key"), *(F.col(c).alias(f"kept{i}") for i, c in enumerate(keep))).alias("row"),
                          F.col(vector).alias("x")).where(usable)
    width = -(-(rows.agg(F.max(F.size("x"))).first()[0] or 1) // parts)
    first = [np.floor(np.array(list(r.x) + [0.0] * (parts * width - len(r.x))) * scale)
             for r in rows.orderBy(F.col("row.key").asc_nulls_last(), "x").limit(entries).collect()]
    kind = dict(rows.dtypes)["row"]
    names = [F.col("row.key").alias(key), *(F.col(f"row.kept{i}").alias(c) for i, c in enumerate(keep))]
    if not first:
        return rows.select(*names, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), [[] for _ in range(parts)]
    books = [Codebook([[int(v) for v in r[p * width:(p + 1) * width]] for r in first]) for p in range(parts)]
    size = len(first)

    def points(column: pa.ListArray) -> np.ndarray:
        lengths = np.diff(column.offsets.to_numpy())
        out = np.zeros((len(column), parts * width))
        at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out[np.repeat(np.arange(len(column)), lengths), at] = column.flatten().to_numpy(zero_copy_only=False)
        return np.floor(out * scale)

    def one_pass(table: DataFrame, books: list[Codebook], b: int, last: bool) -> DataFrame:
        shared = spark.sparkContext.broadcast(books)  # parts x entries x width numbers
        known = "near" in table.columns
        schema = (f"row {kind}, x {dict(table.dtypes)['x']}, near binary, low binary, error long, "
                  "sums array<string>, needed array<long>")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books, shape = shared.value, None
            sums = np.zeros((parts, size, width + 1), object)
            needs = np.zeros(entries + 1, np.int64)
            for batch in batches:
                n = len(batch)
                if not n:
                    continue
                shape = batch.schema
                x = points(batch["x"])
                huge = np.abs(x).max(1) >= 2.0 ** 31
                near, low, error = [], [], np.zeros(n, object)
                if known:
                    old_near = _matrix(batch["near"], "u1", n).reshape(n, parts, -1)
                    old_low = _matrix(batch["low"], "<f4", n).reshape(n, parts, -1)
                for p, book in enumerate(books):
                    mine = x[:, p * width:(p + 1) * width]
                    a, l, needed = assign(mine, book, old_near[:, p] if known else None,
                                          old_low[:, p] if known else None, b)
                    near.append(a)
                    low.append(l)
                    needs += np.bincount(needed, minlength=len(needs))
                    if last:
                        found, rounding = book.squares(mine, a[:, :1])
                        error += np.array([int(d) if not r else book.exact(m, e) for d, r, m, e in zip(
                            found[:, 0].tolist(), rounding[:, 0], mine, a[:, 0])], object)
                        continue
                    to = a[~huge, 0]
                    sums[p, :, 0] += np.bincount(a[:, 0], minlength=size)
                    for i in range(width):
                        total = np.bincount(to, mine[~huge, i], size)
                        sums[p, :, i + 1] += total.astype(np.int64)
                    for r in np.flatnonzero(huge):
                        sums[p, a[r, 0], 1:] += np.array([int(v) for v in mine[r]], object)
                near, low = np.stack(near, 1), np.stack(low, 1).astype("<f4")
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], batch["x"], pa.array([r.tobytes() for r in near], pa.binary()),
                     pa.array([r.tobytes() for r in low], pa.binary()),
                     pa.array([e if e < 2 ** 63 else None for e in error], pa.int64()),
                     pa.nulls(n, pa.list_(pa.string())), pa.nulls(n, pa.list_(pa.int64()))],
                    names=["row", "x", "near", "low", "error", "sums", "needed"])
            if shape is not None and not last:
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, shape.field("row").type), pa.nulls(1, shape.field("x").type), pa.nulls(1, pa.binary()),
                     pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()),
                     pa.array([[str(v) for v in sums.ravel()]]), pa.array([needs.tolist()])],
                    names=["row", "x", "near", "low", "error", "sums", "needed"])

        return table.mapInArrow(run, schema)

    def added(table: DataFrame, column: str) -> list[int]:
        """Sums of the tasks' arrays, place by place."""
        each = table.where(F.col(column).isNotNull()).select(F.posexplode(column).alias("at", "v"))
        return [int(r.v) for r in each.groupBy("at").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).orderBy("at").collect()]

    table, b, previous = rows, closest, None
    for number in range(rounds + 1):
        at = os.path.join(work, f"round-{number}")
        one_pass(table, books, b, number == rounds).write.parquet(at)
        done = spark.read.parquet(at)
        if previous:  # the table of the round before, made above
            store, path = open_store(previous)
            store.delete_dir(path)
        previous, table = at, done.where("row IS NOT NULL").select("row", "x", "near", "low")
        if number < rounds:
            totals = np.array(added(done, "sums"), object).reshape(parts, size, width + 1)
            books = [Codebook([[s // count for s in sums] if count else book.whole[e]
                               for e, (count, *sums) in enumerate(total)], book)
                     for book, total in zip(books, totals)]
            if number:
                share = np.cumsum(added(done, "needed"))
                b = min(b, max(int(np.searchsorted(share, 0.99 * share[-1])), 2))
    code = F.concat(*(F.hex(F.substring("near", p * min(b, size) + 1, 1)) for p in range(parts)))
    return done.select(*names, F.lower(code).alias("code"), "error"), [book.whole for book in books]

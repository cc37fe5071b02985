"""Training rows packed into blocks, and the gradient histograms of a tree's open nodes.

A block holds up to one Arrow batch of rows as arrays: bins (rows x slots), the 0/1 target, a hash
of the row's key and the margin. A tree level reads a few large values instead of many rows. Every
task walks its blocks through the partial tree and adds up gradients per node, slot and bin; only
these sums leave it, dealt by slot. Rows of small nodes can be brought together instead. Gradients
and hessians are scaled to integers, so that sums do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from canopy.operators.order_statistics import order_statistics, summary
from canopy.operators.trees import dense_matrix, walk

SCALE = float(1 << 20)   # gradients and hessians are summed as integers of 2^-20
#: Histogram cells that ``node_histograms`` lets tasks send straight to the driver; more are summed by a shuffle.
DIRECT_CELLS = 2_000_000
#: Gradients that all tasks send to the driver in one pass of the search for the largest ones.
_GRADIENTS_PER_PASS = 10_000


class Block(NamedTuple):
    bins: np.ndarray
    y: np.ndarray
    key: np.ndarray
    margin: np.ndarray


@dataclass(frozen=True)
class Draw:
    """Which rows a tree is grown on, and their weights.

    With ``cut`` the rows of largest gradient weigh 1 and others are drawn with probability
    ``share`` and weigh ``weight``; rows at the cut split the places left there (``at_cut``).
    """

    tree: int
    share: float = 1.0
    weight: float = 1.0
    cut: int | None = None
    at_cut: float = 1.0


def mixed(key: np.ndarray, salt: int) -> np.ndarray:
    """A uniform 32-bit number for each 64-bit key hash, independent between salts."""
    z = key + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (z ^ (z >> np.uint64(31))) >> np.uint64(32)


def gradients(block: Block) -> tuple[np.ndarray, np.ndarray]:
    p = 1.0 / (1.0 + np.exp(-block.margin))
    return p - block.y, p * (1.0 - p)


def _order(block: Block, tree: int) -> np.ndarray:
    """A number for each row that is the smaller the larger its gradient; ties fall by key."""
    size = np.abs(gradients(block)[0]) * 2.0 ** 31
    return ~((size.astype(np.uint64) << np.uint64(32)) | mixed(block.key, 3 * tree))


def weights(block: Block, draw: Draw) -> np.ndarray:
    drawn = np.where(mixed(block.key, 3 * draw.tree + 1) < draw.share * 2.0 ** 32, draw.weight, 0.0)
    if draw.cut is None:
        return drawn
    order = _order(block, draw.tree)
    return np.where(order < draw.cut, 1.0, np.where(order == draw.cut, draw.at_cut + (1 - draw.at_cut) * drawn, drawn))


def pack(rows: DataFrame, partitions: int) -> RDD:
    """Blocks of the rows' bins, y, key and margin, spread evenly and persisted."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins = dense_matrix(batch["bins"])
                small = np.uint8 if bins.max(initial=0) < 256 else np.uint16 if bins.max() < 1 << 16 else np.uint32
                parts = [bins.astype(small), *(batch[c].to_numpy() for c in ("y", "key", "margin"))]
                yield pa.RecordBatch.from_arrays([pa.array([len(bins)]), pa.array([np.dtype(small).str]),
                                                  *(pa.array([p.tobytes()]) for p in parts)],
                                                 names=["n", "kind", "bins", "y", "key", "margin"])

    def block(row) -> Block:
        bins = np.frombuffer(row.bins, row.kind).reshape(row.n, -1)
        return Block(bins, np.frombuffer(row.y), np.frombuffer(row.key, np.uint64), np.frombuffer(row.margin))

    table = rows.select("bins", "y", F.xxhash64("key").alias("key"), "margin").repartition(partitions).mapInArrow(
        packed, "n long, kind string, bins binary, y binary, key binary, margin binary")
    return table.rdd.map(block).persist(StorageLevel.MEMORY_AND_DISK)


def partial_tree(slot: Sequence[int], bin_thr: Sequence[int], left: Sequence[int],
                 right: Sequence[int], sets: Sequence[Sequence[int] | None],
                 depth: int, value: Sequence[float] | None = None) -> dict[str, np.ndarray]:
    """A tree over bins in the form that ``trees.walk`` reads; without values a row gets its node."""
    size = len(slot)
    cats = np.zeros((size, max((max(s) + 1 for s in sets if s), default=1)), dtype=bool)
    for n, s in enumerate(sets):
        cats[n, list(s or [])] = True
    return {"roots": np.zeros(1, np.int64), "slot": np.array(slot), "thr": np.array(bin_thr),
            "left": np.array(left), "right": np.array(right), "cats": cats,
            "is_set": np.array([s is not None for s in sets]), "depth": np.array([depth]),
            "value": np.arange(size, dtype=float) if value is None else np.array(value, float),
            "base": np.zeros(1)}


def grown(blocks: RDD, tree: dict[str, np.ndarray]) -> RDD:
    """The blocks with a tree's leaf values added to the margins."""
    return blocks.map(lambda b: b._replace(margin=b.margin + walk(tree, b.bins))).persist(StorageLevel.MEMORY_AND_DISK)


def added(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Histograms (rows: cell, G, H, C) summed cell by cell."""
    joined = np.concatenate(parts, 1)
    if len(parts) == 1:
        return joined
    joined = joined[:, np.argsort(joined[0], kind="stable")]
    first = np.flatnonzero(np.r_[True, joined[0, 1:] != joined[0, :-1]][:joined.shape[1]])
    return np.vstack([joined[0, first], *(np.add.reduceat(v, first) for v in joined[1:])]) if len(first) else joined


class Rows(NamedTuple):
    """Rows that a tree is grown on: their bins, scaled gradients and hessians."""

    bins: np.ndarray
    g: np.ndarray
    h: np.ndarray


def drawn_rows(blocks: Iterable[Block], draw: Draw | None, n_slots: int) -> Rows:
    """The drawn rows of some blocks together."""
    found = [Rows(np.zeros((0, n_slots), np.uint8), np.zeros(0), np.zeros(0))]
    for block in blocks:
        g, h = gradients(block)
        bins = block.bins
        if draw is not None:
            w = weights(block, draw)
            bins, g, h = bins[w > 0], (g * w)[w > 0], (h * w)[w > 0]
        found.append(Rows(bins, np.rint(g * SCALE), np.rint(h * SCALE)))
    return joined(found)


def joined(parts: Sequence[Rows]) -> Rows:
    return Rows(*(np.concatenate(v) for v in zip(*parts)))


def slot_sums(rows: Rows, at: np.ndarray, nodes: Sequence[int], slots: Sequence[int],
              starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each slot: the sums of the rows at the open nodes, as the columns of ``node_histograms``."""
    place = np.full(int(max(at.max(initial=0), max(nodes))) + 1, -1)
    place[list(nodes)] = np.arange(len(nodes))
    at = place[at]
    held = np.flatnonzero(at >= 0)
    at, g, h = at[held], rows.g[held], rows.h[held]
    for slot in slots:
        width = int(starts[slot + 1] - starts[slot])
        cells = at * width + rows.bins[:, slot][held]
        count = np.bincount(cells, minlength=len(nodes) * width)
        found = np.flatnonzero(count)
        if len(found):
            sums = (np.bincount(cells, v, len(count))[found].astype(np.int64) for v in (g, h))
            yield slot, np.vstack([found // width * starts[-1] + starts[slot] + found % width, *sums, count[found]])


def slot_histograms(blocks: RDD, tree: dict[str, np.ndarray], passes: Sequence[Sequence[int]], slots: Sequence[int],
                    starts: np.ndarray, draw: Draw | None = None) -> RDD:
    """Each task's sums, keyed by pass and slot. The open nodes are dealt over passes to bound the memory of a task."""
    def sums(part: Iterator[Block]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        rows = drawn_rows(part, draw, len(starts) - 1)
        at = walk(tree, rows.bins).astype(np.int64)
        for i, nodes in enumerate(passes):
            for slot, cells in slot_sums(rows, at, nodes, slots, starts):
                yield (i, slot), cells

    return blocks.mapPartitions(sums)


def summed(parts: RDD) -> RDD:
    """Histograms of the same key added up by a shuffle."""
    return parts.reduceByKey(lambda a, b: added([a, b]), min(parts.getNumPartitions(), parts.context.defaultParallelism))


def node_histograms(blocks: RDD, tree: dict[str, np.ndarray], nodes: Sequence[int], slots: Sequence[int],
                    starts: np.ndarray, draw: Draw | None = None) -> np.ndarray:
    """Sums of scaled gradients and hessians and rows of the open nodes, brought to the driver.

    Columns are the non-empty cells: place in ``nodes`` * starts[-1] + starts[slot] + bin, G, H
    and C. ``starts`` holds each slot's first place in a node's cells, and their number last.
    """
    parts = slot_histograms(blocks, tree, [nodes], slots, starts, draw)
    if blocks.getNumPartitions() * len(nodes) * int(np.diff(starts)[list(slots)].sum()) > DIRECT_CELLS:
        parts = summed(parts)
    return added(parts.values().collect() or [np.zeros((4, 0), np.int64)])


def dealt_rows(blocks: RDD, tree: dict[str, np.ndarray], nodes: Sequence[int], n_slots: int,
               draw: Draw | None = None) -> RDD:
    """The rows of each of some open nodes, brought together: (node, its rows in parts)."""
    def dealt(part: Iterator[Block]) -> Iterator[tuple[int, Rows]]:
        rows = drawn_rows(part, draw, n_slots)
        at = walk(tree, rows.bins).astype(np.int64)
        order = np.argsort(at, kind="stable")
        for node, a, b in zip(nodes, *(np.searchsorted(at[order], nodes, side) for side in ("left", "right"))):
            if b > a:
                yield node, Rows(*(v[order[a:b]] for v in rows))

    # large nodes first, each to the next task in turn
    place = {node: i for i, node in enumerate(nodes)}
    tasks = min(len(nodes), 4 * blocks.context.defaultParallelism)
    return blocks.mapPartitions(dealt).groupByKey(tasks, lambda node: place[node])


def top_gradients(blocks: RDD, count: int, draw: Draw) -> Draw:
    """The draw with its cut set so that the ``count`` rows of largest gradient are above it."""
    if not count:
        return draw

    def look(windows, size):
        def part(found: Iterator[Block]):
            order = [np.zeros(0, np.uint64), *(_order(b, draw.tree) for b in found)]
            yield [summary(np.concatenate(order), w, size) for w in windows]
        return blocks.mapPartitions(part).collect()

    [(cut, before, equal)] = order_statistics(look, [count], blocks.getNumPartitions(), _GRADIENTS_PER_PASS)
    return Draw(draw.tree, draw.share, draw.weight, int(cut), (count - before) / equal)

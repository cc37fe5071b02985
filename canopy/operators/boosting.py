"""Gradient-boosted trees grown from distributed histograms.

One estimator covers both growth policies:

* depth-wise / loss-guided without a leaf cap: every node with a valid split
  is split, up to ``max_depth``;
* leaf-wise with a leaf budget: the best leaf is split first.  A node's best
  split depends only on its own rows, so the trainer still works level by
  level: after each level it replays best-first selection under the budget
  over the splits known so far and opens only the children of selected
  splits.  The replayed selection at the last level equals leaf-at-a-time
  growth, in at most ``max_depth`` passes instead of one pass per leaf.

Each level is one Spark job over the packed training rows (see ``histograms``):
tasks walk their rows through the partial tree and sum gradients by node, slot
and bin.  The sums of a slot meet in one task, which searches them for the split
with the highest gain ``GL^2/(HL+l) + GR^2/(HR+l) - G^2/(H+l)`` (ties: lowest
slot, then lowest bin).  The driver sees each slot's best splits only.

Once a node has no more rows than a task handles in a moment, these are brought
together and one task grows everything below the node, which saves a job per level.
Under a leaf budget it grows as many leaves there as the budget could ever allow,
and the replay over all known splits chooses among them.  A frame of one partition
grows its whole trees like that.

Set splits order a slot's categories by their smoothed gradient ratio first and
cut that order in two.  Categories with few rows in a node would only add noise
to the order, so they move as one group.  Where few groups are left, each is
tried against the rest instead.

Children's totals come with the parent's split, so leaves never need a pass
of their own.  Margins are updated once per tree on the packed rows; the
lineage is cut with reliable checkpoints every few trees.
"""

from __future__ import annotations

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from canopy.functions.columns import keyed_uniform
from canopy.operators import metrics
from canopy.operators.binning import binned, slot_edges
from canopy.operators.histograms import (SCALE, Draw, Rows, dealt_rows, drawn_rows, grown, joined, pack, partial_tree,
                                         slot_histograms, slot_sums, summed, top_gradients)
from canopy.operators.trees import Node, TreeEnsemble, step
from canopy.session import partitions_for, ship_package, work_dir


@dataclass(frozen=True)
class BoostParams:
    """Training parameters; the defaults are neutral, presets live in ``plans``."""

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 6
    reg_lambda: float = 1.0
    max_leaves: int | None = None          # None: no leaf cap
    feature_share: float = 1.0             # share of slots drawn per tree
    row_share: float = 1.0                 # share of rows drawn per tree
    min_child_hessian: float = 1.0
    min_child_rows: int = 0
    base_margin: str = "zero"              # "zero" or "log_odds"
    set_splits: bool = False               # categorical slots split as sets
    cat_smooth: float = 10.0               # set splits: categories ordered by G/(H+cat_smooth)
    cat_l2: float = 10.0                   # set splits: extra L2 penalty in the gain
    min_data_per_group: int = 1            # set splits: categories with fewer rows in a node are one group
    one_against_rest: int = 0              # set splits: up to so many groups, each is tried against the rest
    goss: tuple[float, float] | None = None    # (top share a, other share b)
    goss_warmup: int | None = None         # rounds before GOSS starts; None: int(1/rate)
    patience: int | None = None            # early stopping on the watch rows
    watch_metric: str = "auc"              # or "log_loss"
    maximise: bool | None = None           # whether a higher watch metric is better; None: as usual for it
    seed: int = 0
    max_edges: int = 255
    checkpoint_every: int = 10


def drawn_slots(n_slots: int, share: float, seed: int, tree: int) -> list[int]:
    """The ``max(1, floor(share * n))`` slots a tree may split on, fresh per tree."""
    if share >= 1.0:
        return list(range(n_slots))
    k = max(1, int(math.floor(share * n_slots + 1e-9)))
    ranked = sorted(range(n_slots), key=lambda s: hashlib.md5(
        f"{seed}:{tree}:{s}".encode()).hexdigest())
    return sorted(ranked[:k])


# ---------------------------------------------------------------- GOSS ------

GOSS_BUCKETS = 1 << 16   # grid over |g| in [0, 1] used to find the top-set boundary


def _rank_rows(df: DataFrame, order: Sequence) -> DataFrame:
    """Add ``_rank`` (0-based position in ``order``) without a driver-side collect of rows.

    Rows are range-partitioned and sorted, and per-partition counts (the only
    rows the driver sees) give each partition's offset.
    """
    ranked = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .persist(StorageLevel.MEMORY_AND_DISK))
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("first")).collect()
    counts.sort(key=lambda r: r["_pid"])
    offset, run = {}, 0
    for r in counts:
        offset[r["_pid"]] = run - r["first"]
        run += r["n"]
    shift = F.array(*[F.lit(offset.get(i, 0)).cast("bigint") for i in range(max(offset, default=0) + 1)])
    return ranked.withColumn("_rank", F.col("_mid") + F.get(shift, F.col("_pid"))).drop("_pid", "_mid")


def goss_weights(frame: DataFrame, *, grad: str, key: str, top_share: float,
                 other_share: float, salt: str) -> DataFrame:
    """Gradient-based one-side sampling with an exact top set.

    The ``floor(a*n)`` rows with the largest ``|grad|`` get weight 1; every
    other row is kept with probability ``b/(1-a)`` and weight ``(1-a)/b``;
    the rest get weight 0.  Rows are ordered by ``|grad|`` (descending), then
    a keyed uniform, the key and a row hash; rows equal in all of these are
    identical, so the result does not depend on partitioning.

    One aggregation counts rows on a fine grid of ``|grad|``; rows above the
    grid cell holding the cut are top rows and rows below it are not, and only
    the rows of that one cell are sorted (range-partitioned) to place the cut
    exactly, so a hot gradient value is the only data that moves.
    """
    keyed = (frame.withColumn("_ag", F.abs(F.col(grad)))
             .withColumn("_tie", keyed_uniform(F.col(key), salt))
             .withColumn("_rh", F.xxhash64(*[F.col(c) for c in frame.columns])))
    coin = keyed_uniform(F.concat(F.lit(salt), F.lit(":"), F.col("_rh").cast("string"),
                                  F.lit(":"), F.col(key).cast("string")), "goss")
    sampled = F.when(coin < other_share / (1.0 - top_share),
                     F.lit((1.0 - top_share) / other_share)).otherwise(F.lit(0.0))
    cell = F.least(F.floor(F.col("_ag") * GOSS_BUCKETS).cast("bigint"), F.lit(GOSS_BUCKETS - 1))
    keyed = keyed.withColumn("_bk", cell)
    counts = keyed.groupBy("_bk").agg(F.count(F.lit(1)).alias("n")).collect()
    counts.sort(key=lambda r: -r["_bk"])
    need, cut = int(math.floor(top_share * sum(r["n"] for r in counts))), GOSS_BUCKETS
    for r in counts:
        if not need:
            break
        cut = r["_bk"]
        if r["n"] >= need:
            break
        need -= r["n"]
    rest = keyed.where(F.col("_bk") != cut).withColumn(
        "w", F.when(F.col("_bk") > cut, F.lit(1.0)).otherwise(sampled))
    boundary = _rank_rows(keyed.where(F.col("_bk") == cut),
                          [F.col("_ag").desc(), F.col("_tie"), F.col(key), F.col("_rh")])
    boundary = boundary.withColumn("w", F.when(F.col("_rank") < need, F.lit(1.0)).otherwise(sampled))
    cols = [*frame.columns, "w"]
    return rest.select(*cols).unionByName(boundary.select(*cols))


# ------------------------------------------------------------- the trainer --

class EarlyStop:
    """Patience on a watch metric, maximised unless told otherwise.

    Stops after the first round ``r`` at which the best value so far was
    first reached at round ``r - patience``; the kept model has ``best``
    trees (the first round holding the best value).
    """

    def __init__(self, patience: int, maximise: bool = True):
        self.patience = int(patience)
        self.sign = 1.0 if maximise else -1.0
        self.best = 0
        self.best_value = -math.inf

    def update(self, round_no: int, value: float | None) -> bool:
        v = -math.inf if value is None else self.sign * float(value)
        if v > self.best_value:
            self.best_value, self.best = v, round_no
        return round_no - self.best >= self.patience


class _Frame:
    """The packed rows of one side with their margins, and their lineage bookkeeping."""

    def __init__(self, rows: DataFrame, n_rows: int, n_slots: int, checkpoint_every: int):
        self.rows = n_rows
        self.blocks = pack(rows, _partitions(rows.sparkSession, n_rows, n_slots))
        self.retired: list[RDD] = []
        self.checkpoint_every = max(int(checkpoint_every), 1)

    def add(self, tree: dict[str, np.ndarray], number: int) -> None:
        """Add a tree to the margins; the next job computes them."""
        for old in self.retired:  # read through their successors by now
            old.unpersist()
        self.retired = [self.blocks]
        self.blocks = grown(self.blocks, tree)
        if (number + 1) % self.checkpoint_every == 0:
            self.blocks.checkpoint()

    def close(self) -> None:
        for rdd in (*self.retired, self.blocks):
            rdd.unpersist()


def _partitions(spark, n_rows: int, n_slots: int) -> int:
    """Enough that a level takes a task a fraction of a second, but few tasks a core in large frames."""
    cores = spark.sparkContext.defaultParallelism
    return max(min(-(-n_rows * n_slots // _CELLS_PER_TASK), 4 * cores), partitions_for(n_rows, 4 * n_slots))


# Bins that a task reads per level in small frames.
_CELLS_PER_TASK = 2_000_000
# Most histogram cells (nodes x slots x bins) that a task holds at once; a level with more takes
# several passes over its rows.
CELLS_PER_PASS = 2_000_000
# One task grows all below a node with at most this many rows, or with at most a core's share of
# the rows, up to the higher number.
ROWS_BELOW_NODE = 250_000, 500_000


def search_histogram(node: np.ndarray, slot: np.ndarray, bin_: np.ndarray, g: np.ndarray,
                     h: np.ndarray, c: np.ndarray, *, set_slots: Sequence[int],
                     params: BoostParams) -> list[dict]:
    """Best split per (node, slot) from histogram cells.

    ``g`` and ``h`` are the scaled integer sums.  Returns one dict per
    (node, slot) with the node totals and the best candidate (``gain`` 0 and
    ``bin`` -1 when no candidate qualifies).
    """
    if node.size == 0:
        return []
    lam = float(params.reg_lambda)
    min_h, min_c = float(params.min_child_hessian), int(params.min_child_rows)
    key = node.astype(np.int64) * (int(slot.max()) + 1) + slot.astype(np.int64)
    is_set = np.isin(slot, np.asarray(list(set_slots), dtype=np.int64))
    # units move between the sides as one: a bin, or all categories of a slot with too few rows
    small = is_set & (c < params.min_data_per_group)
    order = np.lexsort((bin_, small, key))
    key, small, bin_s = key[order], small[order], bin_[order]
    new = np.r_[True, (key[1:] != key[:-1]) | ~small[1:] | ~small[:-1]]
    unit = np.flatnonzero(new)
    ends = np.r_[unit[1:], key.size]
    gs, hs, cs = (np.add.reduceat(v[order], unit) for v in (g, h, c))
    key, first_bin, is_set = key[unit], bin_s[unit], is_set[order][unit]
    # sets are ordered by their smoothed leaf ratio
    ratio = gs / (hs + float(params.cat_smooth) * SCALE)
    by = np.lexsort((first_bin, np.where(is_set, ratio, first_bin.astype(np.float64)), key))
    key, gs, hs, cs, unit, ends, is_set = (v[by] for v in (key, gs, hs, cs, unit, ends, is_set))
    at = order[unit]
    slot_s, node_s, last_bin = slot[at], node[at], bin_[at]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, key.size])
    gt, ht, ct = (np.add.reduceat(v, starts) for v in (gs, hs, cs))
    grp = np.repeat(np.arange(starts.size), sizes)
    # few categories: each against the rest; otherwise all up to one of them
    alone = is_set & (sizes[grp] <= params.one_against_rest)

    def left_sum(v: np.ndarray) -> np.ndarray:
        total = np.cumsum(v)
        return np.where(alone, v, total - np.repeat(total[starts] - v[starts], sizes))

    cg, ch, cc = left_sum(gs), left_sum(hs), left_sum(cs)
    GL, HL = cg / SCALE, ch / SCALE
    GT, HT = (gt / SCALE)[grp], (ht / SCALE)[grp]
    CT = ct[grp]
    lam_e = np.where(is_set & ~alone, lam + float(params.cat_l2), lam)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (GL * GL / (HL + lam_e) + (GT - GL) ** 2 / (HT - HL + lam_e)
                - GT * GT / (HT + lam_e))
    pos_in = np.arange(key.size) - np.repeat(starts, sizes)
    ok = (HL >= min_h) & (HT - HL >= min_h) & (cc >= min_c) & (CT - cc >= min_c) & (gain > 0)
    ok &= CT > cc
    masked = np.where(ok, gain, -np.inf)
    best = np.maximum.reduceat(masked, starts)
    hit = ok & (masked == best[grp])
    first = np.full(starts.size, key.size, dtype=np.int64)
    idx = np.flatnonzero(hit)
    np.minimum.at(first, grp[idx], idx)
    first[first == key.size] = -1
    out = []
    for k in range(starts.size):
        st, i = starts[k], first[k]
        row = {"node": int(node_s[st]), "slot": int(slot_s[st]),
               "GT": float(gt[k] / SCALE), "HT": float(ht[k] / SCALE), "CT": int(ct[k]),
               "gain": 0.0, "bin": -1, "GL": 0.0, "HL": 0.0, "CL": 0, "left_bins": None}
        if i >= 0:
            row.update(gain=float(gain[i]), bin=int(last_bin[i]), GL=float(GL[i]), HL=float(HL[i]), CL=int(cc[i]))
            if is_set[i]:
                row["left_bins"] = [int(b) for u in range(i if alone[i] else st, i + 1)
                                    for b in bin_s[unit[u]:ends[u]]]
        out.append(row)
    return out


class _Histograms:
    """Per-node histograms of a task, kept for sibling subtraction.

    Each node keeps its non-empty cells as arrays sorted by a flat
    ``(slot, bin)`` index.  Sums are integers, so ``parent - child`` is
    exactly the sibling's histogram; only the smaller child of a split then
    needs its rows summed.
    """

    def __init__(self, starts: np.ndarray):
        self.starts = starts
        self.sparse: dict[int, tuple[np.ndarray, ...]] = {}

    def add(self, nodes: Sequence[int], cells: np.ndarray) -> None:
        cells = cells[:, np.argsort(cells[0], kind="stable")]
        bounds = np.searchsorted(cells[0], np.arange(len(nodes) + 1) * self.starts[-1])
        for n, a, b in zip(nodes, bounds, bounds[1:]):
            if b > a:
                self.sparse[n] = (cells[0, a:b] % self.starts[-1], *cells[1:, a:b])

    def derive(self, child: int, parent: int, sibling: int) -> None:
        pf, pg, ph, pc = self.sparse[parent]
        pg, ph, pc = pg.copy(), ph.copy(), pc.copy()
        if sibling in self.sparse:
            sf, sg, sh, sc = self.sparse[sibling]
            at = np.searchsorted(pf, sf)
            pg[at] -= sg
            ph[at] -= sh
            pc[at] -= sc
        keep = pc > 0
        self.sparse[child] = (pf[keep], pg[keep], ph[keep], pc[keep])

    def cells(self, nodes: Sequence[int]) -> dict[str, np.ndarray]:
        parts = {k: [] for k in ("node", "slot", "bin", "G", "H", "C")}
        for n in nodes:
            if n not in self.sparse:
                continue
            f, g, h, c = self.sparse[n]
            parts["node"].append(np.full(f.size, n, dtype=np.int64))
            slot = np.searchsorted(self.starts, f, "right") - 1
            parts["slot"].append(slot)
            parts["bin"].append(f - self.starts[slot])
            parts["G"].append(g)
            parts["H"].append(h)
            parts["C"].append(c)
        return {k: (np.concatenate(v) if v else np.zeros(0, dtype=np.int64)) for k, v in parts.items()}

    def keep_only(self, nodes: Sequence[int]) -> None:
        wanted = set(nodes)
        self.sparse = {n: d for n, d in self.sparse.items() if n in wanted}


def _replay(known: Mapping[int, dict | None], children: Mapping[int, tuple[int, int]],
            max_leaves: int | None) -> list[int]:
    """Best-first selection of splits under the leaf budget, from the root."""
    if max_leaves is None:
        chosen, stack = [], [0]
        while stack:
            n = stack.pop()
            if known.get(n):
                chosen.append(n)
                stack.extend(children[n])
        return sorted(chosen)
    leaves = {0: (0, 0)}  # depth and place from the left, which settle ties however nodes are numbered
    chosen: list[int] = []
    while len(leaves) < max_leaves:
        cands = [n for n in leaves if known.get(n)]
        if not cands:
            break
        n = min(cands, key=lambda v: (-known[v]["gain"], leaves[v]))
        chosen.append(n)
        depth, place = leaves.pop(n)
        leaves.update({c: (depth + 1, 2 * place + i) for i, c in enumerate(children[n])})
    return chosen


class _Growth:
    """A tree while it grows from ``root``: its nodes, their best splits and the open nodes."""

    def __init__(self, root: Node | None = None):
        self.info: dict[int, Node] = {0: root or Node(node=0, depth=0)}
        self.known: dict[int, dict | None] = {}
        self.children: dict[int, tuple[int, int]] = {}
        self.chosen: list[int] = []
        self.frontier = [0]

    def arrays(self, splits: Iterable[int] | None = None) -> dict[str, np.ndarray]:
        """The chosen or given splits over bins; a row gets its node."""
        splits = self.chosen if splits is None else splits
        size = len(self.info)
        slot, thr, left, right = [-1] * size, [0] * size, [0] * size, [0] * size
        sets: list[list[int] | None] = [None] * size
        for n in splits:
            sp = self.known[n]
            slot[n], thr[n] = sp["slot"], sp["bin"]
            left[n], right[n] = self.children[n]
            if sp["set"]:
                sets[n] = sp["left_bins"]
        depth = max((self.info[n].depth + 1 for n in splits), default=0)
        return partial_tree(slot, thr, left, right, sets, depth)

    def to_sum(self, subtract: bool) -> tuple[list[int], list[tuple[int, int, int]]]:
        """Open nodes whose rows must be summed, and (node, parent, sibling) for those that follow from them."""
        parent_of = {c: p for p, pair in self.children.items() for c in pair}
        direct, derived, pending = [], [], set(self.frontier)
        for n in self.frontier:
            if n not in pending:
                continue
            p = parent_of.get(n)
            sib = None if p is None else [c for c in self.children[p] if c != n][0]
            if subtract and sib in pending:
                small, big = sorted((n, sib), key=lambda v: (self.info[v].rows, v))
                direct.append(small)
                derived.append((big, p, small))
                pending -= {n, sib}
            else:
                direct.append(n)
                pending.discard(n)
        return direct, derived

    def advance(self, results: Sequence[dict], params: BoostParams, set_slots: Sequence[int]) -> None:
        """Split the open nodes by the best results of ``search_histogram``, and open the next ones."""
        info, known = self.info, self.known
        by_node: dict[int, list] = {}
        for r in results:
            by_node.setdefault(int(r["node"]), []).append(r)
        for n in self.frontier:
            rs = by_node.get(n, [])
            if rs and n == 0:
                info[0].cover = float(rs[0]["HT"])
                info[0].rows = int(rs[0]["CT"])
                info[0].value = float(rs[0]["GT"])
            valid = [r for r in rs if r["gain"] is not None and r["gain"] > 0 and r["bin"] >= 0]
            if not valid:
                known[n] = None
                continue
            top = max(r["gain"] for r in valid)
            near = [r for r in valid if r["gain"] >= top - abs(top) * 1e-12]
            r = min(near, key=lambda v: (v["slot"], v["bin"]))
            s = int(r["slot"])
            known[n] = {"slot": s, "bin": int(r["bin"]), "gain": float(r["gain"]),
                        "set": s in set_slots, "left_bins": [int(b) for b in (r["left_bins"] or [])]}
            gt, ht, ct = float(r["GT"]), float(r["HT"]), int(r["CT"])
            gl, hl, cl = float(r["GL"]), float(r["HL"]), int(r["CL"])
            depth = info[n].depth + 1
            lid, rid = len(info), len(info) + 1
            self.children[n] = (lid, rid)
            info[lid] = Node(node=lid, depth=depth, value=gl, cover=hl, rows=cl)
            info[rid] = Node(node=rid, depth=depth, value=gt - gl, cover=ht - hl, rows=ct - cl)
        self.chosen = _replay(known, self.children, params.max_leaves)
        self.frontier = []
        for n in self.chosen:
            for c in self.children[n]:
                if c in known:
                    continue
                nd = info[c]
                if (nd.depth < params.max_depth and nd.cover >= 2 * params.min_child_hessian
                        and nd.rows >= 2 * max(params.min_child_rows, 1)):
                    self.frontier.append(c)
                else:
                    known[c] = None
        self.frontier.sort()

    def close(self, nodes: Sequence[int]) -> None:
        """Keep open nodes as leaves for now."""
        self.known.update(dict.fromkeys(nodes))
        self.frontier = [n for n in self.frontier if n not in self.known]

    def graft(self, node: int, below: _Growth) -> None:
        """Put what has grown from a closed node in its place."""
        shift = len(self.info) - 1
        place = lambda n: n + shift if n else node
        for n, nd in below.info.items():
            if n:
                nd.node = place(n)
                self.info[place(n)] = nd
        self.known.update({place(n): split for n, split in below.known.items()})
        self.children.update({place(n): (place(a), place(b)) for n, (a, b) in below.children.items()})


def _passes(nodes: Sequence[int], size: int) -> list[Sequence[int]]:
    return [nodes[i:i + size] for i in range(0, len(nodes), size)]


def grow_tree(blocks: RDD, params: BoostParams, *, allowed: Sequence[int], set_slots: Sequence[int],
              edges: Mapping[int, Sequence[float]], starts: np.ndarray, draw: Draw | None = None,
              subtract: bool = True) -> tuple[list[Node], dict[str, np.ndarray]]:
    """Grow one tree; returns its nodes and the tree over bins, for the margins.

    ``starts`` holds each slot's first place in a node's histogram and the size of it last.

    With ``subtract`` a task that grows all below a node sums the rows of the smaller
    child of a split only; the other's histogram is derived exactly.
    """
    n_slots = len(starts) - 1
    per_pass = max(CELLS_PER_PASS // int(np.diff(starts)[list(allowed)].sum()), 1)

    def searched(held: _Histograms, nodes: Sequence[int]) -> list[dict]:
        cells = held.cells(nodes)
        return search_histogram(cells["node"], cells["slot"], cells["bin"], cells["G"],
                                cells["H"], cells["C"], set_slots=set_slots, params=params)

    def grown_below(rows: Rows, root: Node | None) -> _Growth:
        growth, held = _Growth(root), _Histograms(starts)
        # the leaves left for a node once the splits above it are made
        limits = params if params.max_leaves is None else replace(
            params, max_leaves=params.max_leaves - growth.info[0].depth)
        rows = rows._replace(bins=np.asfortranarray(rows.bins))  # summed slot by slot
        at = np.zeros(len(rows.bins), np.int64)
        while growth.frontier:
            direct, derived = growth.to_sum(subtract)
            for nodes in _passes(direct, per_pass):
                cells = [c for _, c in slot_sums(rows, at, nodes, allowed, starts)]
                if cells:
                    held.add(nodes, np.concatenate(cells, 1))
            for big, parent, small in derived:
                held.derive(big, parent, small)
            held.keep_only(growth.frontier)
            split = growth.frontier
            growth.advance(searched(held, split), limits, set_slots)
            at = step(growth.arrays([n for n in split if growth.known[n]]), at, rows.bins)
        return growth

    if blocks.getNumPartitions() == 1:
        [growth] = blocks.mapPartitions(lambda part: [grown_below(drawn_rows(part, draw, n_slots), None)]).collect()
    else:
        growth, small = _Growth(), []
        while growth.frontier:
            passes = _passes(growth.frontier, per_pass)

            def best(found: tuple[tuple[int, int], np.ndarray]) -> list[dict]:
                (i, _), cells = found
                held = _Histograms(starts)
                held.add(passes[i], cells)
                return [r for r in searched(held, passes[i]) if r["bin"] >= 0 or r["node"] == 0]

            parts = slot_histograms(blocks, growth.arrays(), passes, allowed, starts, draw)
            growth.advance(summed(parts).flatMap(best).collect(), params, set_slots)
            least, most = ROWS_BELOW_NODE
            few = min(max(growth.info[0].rows // blocks.context.defaultParallelism, least), most)
            few = [n for n in growth.frontier if growth.info[n].rows <= few]
            growth.close(few)
            small += few
        if small:
            roots = {n: growth.info[n] for n in sorted(small, key=lambda n: -growth.info[n].rows)}
            below = dealt_rows(blocks, growth.arrays(), list(roots), n_slots, draw).map(
                lambda found: (found[0], grown_below(joined(list(found[1])), replace(roots[found[0]], node=0))))
            for node, part in below.collect():
                growth.graft(node, part)
        growth.chosen = _replay(growth.known, growth.children, params.max_leaves)
    info, known, children, chosen = growth.info, growth.known, growth.children, growth.chosen

    # final tree: renumber reachable nodes breadth-first
    order, queue = [], [0]
    chosen_set = set(chosen)
    while queue:
        n = queue.pop(0)
        order.append(n)
        if n in chosen_set:
            queue.extend(children[n])
    new_id = {old: i for i, old in enumerate(order)}
    lam, rate = params.reg_lambda, params.learning_rate
    nodes: list[Node] = []
    for old in order:
        src = info[old]
        nd = Node(node=new_id[old], depth=src.depth, cover=src.cover, rows=src.rows)
        if old in chosen_set:
            sp = known[old]
            nd.slot = sp["slot"]
            nd.gain = sp["gain"]
            lo, hi = children[old]
            nd.left, nd.right = new_id[lo], new_id[hi]
            if sp["set"]:
                nd.left_categories = sorted(sp["left_bins"])
                nd.threshold = None
            elif sp["slot"] in edges:
                nd.threshold = float(edges[sp["slot"]][sp["bin"]])
            else:
                nd.threshold = float(sp["bin"])
            nd._bin = sp["bin"]
        else:
            nd.value = -rate * src.value / (src.cover + lam)
        nodes.append(nd)
    # the same tree over bins
    over_bins = partial_tree([n.slot for n in nodes], [getattr(n, "_bin", 0) for n in nodes],
                             [max(n.left, 0) for n in nodes], [max(n.right, 0) for n in nodes],
                             [n.left_categories for n in nodes], max((n.depth for n in nodes), default=0),
                             [n.value if n.is_leaf else 0.0 for n in nodes])
    for n in nodes:
        if hasattr(n, "_bin"):
            del n._bin
    return nodes, over_bins


def train(rows: DataFrame, *, key: str, label: str, array_col: str, features: Sequence[str],
          categorical: Mapping[int, int], params: BoostParams,
          watch: str | None = None) -> TreeEnsemble:
    """Fit a boosted ensemble on encoded rows.

    ``rows`` holds a key, a 0/1 label, the encoded vector as ``array<double>``
    and optionally a boolean watch column.  ``categorical`` maps a slot to its
    category count (values are indices).  Rows with other labels are ignored.
    """
    spark = rows.sparkSession
    work_dir(spark)
    ship_package(spark)
    n_slots = len(features)
    cols = [key, label, array_col] + ([watch] if watch else [])
    # stored once: edges, totals and both frames read it
    src = rows.select(*cols).where(F.col(label).isin(0, 1)).persist(StorageLevel.MEMORY_AND_DISK)
    edges = slot_edges(src, array_col, n_slots, categorical, max_edges=params.max_edges)
    fit_cond = ~F.col(watch) if watch else F.lit(True)
    stats = src.agg(F.count_if(fit_cond).alias("n"),
                    F.sum(F.when(fit_cond, F.col(label)).otherwise(0)).alias("pos"),
                    F.sum(label).alias("all_pos"), F.count(F.lit(1)).alias("all")).first()
    n_fit, n_pos = int(stats["n"]), int(stats["pos"] or 0)
    if params.base_margin == "log_odds" and 0 < n_pos < n_fit:
        mean = n_pos / n_fit
        base = math.log(mean / (1.0 - mean))
    else:
        base = 0.0

    def frame_of(side: DataFrame, n_rows: int) -> _Frame:
        binned_rows = binned(side, array_col, n_slots, edges, categorical, keep=[key, label]).select(
            F.col(key).alias("key"), F.col(label).cast("double").alias("y"), "bins", F.lit(base).alias("margin"))
        return _Frame(binned_rows, n_rows, n_slots, params.checkpoint_every)

    # Fit rows and watch rows are packed apart: every level reads only the
    # rows it fits on, and only the watch rows are scored each round.
    watched, watched_pos = int(stats["all"]) - n_fit, int(stats["all_pos"] or 0) - n_pos
    frame = frame_of(src.where(fit_cond), n_fit)
    watch_frame = frame_of(src.where(F.col(watch)), watched) if watch else None
    for side in (frame, watch_frame):
        if side is not None:
            side.blocks.count()
    src.unpersist()
    set_slots = sorted(categorical) if params.set_splits else []
    warmup = (params.goss_warmup if params.goss_warmup is not None
              else int(1.0 / params.learning_rate))
    widths = [categorical[s] + 1 if s in categorical else len(edges[s]) + 1 for s in range(n_slots)]
    starts = np.r_[0, np.cumsum(widths)]
    trees: list[list[Node]] = []
    allowed_log: list[list[int]] = []
    history: list[tuple[int, float]] = []
    by_auc = params.watch_metric == "auc"
    stopper = EarlyStop(params.patience or 0, by_auc if params.maximise is None else params.maximise)
    # AUC is undefined with one class on the watch side, log loss without rows: all
    # rounds are kept then
    watching = bool(watch and params.patience) and (
        0 < watched_pos < watched if by_auc else watched > 0)
    watch_value = metrics.block_auc if by_auc else metrics.block_log_loss
    pool = ThreadPoolExecutor(max_workers=1)
    pending = None
    stopped = False
    try:
        for t in range(params.rounds):
            allowed = drawn_slots(n_slots, params.feature_share, params.seed, t)
            number = params.seed * 1_000_003 + t  # of the tree's random draws
            draw = None
            if params.goss and t >= warmup:
                a, b = params.goss
                draw = top_gradients(frame.blocks, int(a * n_fit), Draw(number, b / (1 - a), (1 - a) / b))
            elif params.row_share < 1.0:
                draw = Draw(number, params.row_share)
            nodes, over_bins = grow_tree(frame.blocks, params, allowed=allowed, set_slots=set_slots,
                                         edges=edges, starts=starts, draw=draw)
            trees.append(nodes)
            allowed_log.append(allowed)
            if pending is not None:
                # the watch metric of the previous round ran while this tree grew;
                # if it ends training, this tree is past the kept ones anyway
                r, fut = pending
                pending = None
                value = fut.result()
                history.append((r, value))
                if stopper.update(r, value):
                    stopped = True
                    break
            frame.add(over_bins, t)
            if watching:
                watch_frame.add(over_bins, t)
                pending = (t + 1, pool.submit(watch_value, watch_frame.blocks, watched))
        if pending is not None and not stopped:
            r, fut = pending
            value = fut.result()
            history.append((r, value))
            stopper.update(r, value)
    finally:
        pool.shutdown(wait=True)
        frame.close()
        if watch_frame is not None:
            watch_frame.close()
    if history:
        kept = stopper.best
    else:
        kept = len(trees)
    return TreeEnsemble(features=list(features), base_margin=base, trees=trees[:kept],
                        allowed_slots=allowed_log[:kept], history=history,
                        best_round=kept, params=asdict(params))

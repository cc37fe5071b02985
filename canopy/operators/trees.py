"""Tree ensembles: the node table, scoring, and importances.

A model is a list of trees; each tree is a list of nodes.  A split node sends
a row left when ``x[slot] <= threshold`` or, for a set split, when the row's
category index is in ``left_categories`` (so unseen categories go right).  A
leaf's value is added to the margin; the class-1 probability is the sigmoid
of the initial margin plus the leaf values a row reaches.

Scoring runs in Arrow batches on the executors: the model is broadcast once
(its size is checked), and each batch walks all trees with vectorised NumPy
steps, one step per tree level.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.session import ship_package

# Largest model, in flattened node entries, that is broadcast for scoring.
MAX_BROADCAST_NODES = 5_000_000

TREE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("is_leaf", T.BooleanType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("gain", T.DoubleType()),
    T.StructField("cover", T.DoubleType()),
    T.StructField("left_categories", T.ArrayType(T.DoubleType())),
])


@dataclass
class Node:
    node: int
    depth: int
    slot: int = -1                      # -1 for a leaf
    threshold: float | None = None
    left_categories: list[int] | None = None
    left: int = -1
    right: int = -1
    value: float = 0.0
    gain: float = 0.0
    cover: float = 0.0
    rows: int = 0

    @property
    def is_leaf(self) -> bool:
        return self.slot < 0


@dataclass
class TreeEnsemble:
    """A fitted boosted-tree classifier over encoded feature vectors."""

    features: list[str]
    base_margin: float
    trees: list[list[Node]]
    allowed_slots: list[list[int]] = field(default_factory=list)
    history: list[tuple[int, float]] = field(default_factory=list)   # (round, watch metric)
    best_round: int | None = None
    params: dict = field(default_factory=dict)

    # ---- tables -----------------------------------------------------------
    def node_rows(self) -> list[tuple]:
        out = []
        for t, nodes in enumerate(self.trees):
            for n in nodes:
                out.append((
                    t, n.node, n.depth, n.is_leaf,
                    None if n.is_leaf else self.features[n.slot],
                    None if n.is_leaf or n.left_categories is not None else float(n.threshold),
                    None if n.is_leaf else n.left, None if n.is_leaf else n.right,
                    float(n.value) if n.is_leaf else None,
                    None if n.is_leaf else float(n.gain),
                    float(n.cover),
                    None if n.left_categories is None else [float(c) for c in n.left_categories],
                ))
        return out

    def tree_table(self, spark: SparkSession) -> DataFrame:
        """One row per node of every tree (``TREE_SCHEMA``)."""
        return spark.createDataFrame(self.node_rows(), TREE_SCHEMA)

    # ---- persistence ------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps({
            "features": self.features, "base_margin": self.base_margin,
            "allowed_slots": self.allowed_slots, "history": self.history,
            "best_round": self.best_round, "params": self.params,
            "trees": [[n.__dict__ for n in nodes] for nodes in self.trees],
        })

    @classmethod
    def from_json(cls, text: str) -> TreeEnsemble:
        d = json.loads(text)
        trees = [[Node(**n) for n in nodes] for nodes in d["trees"]]
        return cls(features=d["features"], base_margin=d["base_margin"], trees=trees,
                   allowed_slots=d.get("allowed_slots", []),
                   history=[tuple(h) for h in d.get("history", [])],
                   best_round=d.get("best_round"), params=d.get("params", {}))

    # ---- scoring ----------------------------------------------------------
    def flat_arrays(self) -> dict[str, np.ndarray]:
        """All trees as flat arrays with global node ids (for vectorised walks)."""
        roots, slot, thr, left, right, value, cat_rows = [], [], [], [], [], [], []
        max_cat = 0
        for nodes in self.trees:
            base = len(slot)
            roots.append(base)
            for n in nodes:
                slot.append(n.slot)
                thr.append(np.inf if n.threshold is None else float(n.threshold))
                left.append(base + n.left if n.left >= 0 else -1)
                right.append(base + n.right if n.right >= 0 else -1)
                value.append(n.value if n.is_leaf else 0.0)
                cats = n.left_categories
                cat_rows.append(cats)
                if cats:
                    max_cat = max(max_cat, max(cats) + 1)
        size = len(slot)
        if size > MAX_BROADCAST_NODES:
            raise ValueError(f"model has {size} nodes; above the broadcast limit")
        is_set = np.array([c is not None for c in cat_rows], dtype=bool)
        table = np.zeros((size, max(max_cat, 1)), dtype=bool)
        for i, cats in enumerate(cat_rows):
            if cats:
                table[i, np.asarray(cats, dtype=np.int64)] = True
        depth = max((n.depth for nodes in self.trees for n in nodes), default=0)
        return {"roots": np.asarray(roots, dtype=np.int64),
                "slot": np.asarray(slot, dtype=np.int64),
                "thr": np.asarray(thr, dtype=np.float64),
                "left": np.asarray(left, dtype=np.int64),
                "right": np.asarray(right, dtype=np.int64),
                "value": np.asarray(value, dtype=np.float64),
                "is_set": is_set, "cats": table,
                "depth": np.asarray([depth], dtype=np.int64),
                "base": np.asarray([self.base_margin], dtype=np.float64)}

    def score(self, df: DataFrame, array_col: str = "x", *, keep: Sequence[str] | None = None,
              probability: str = "probability", prediction: str = "prediction") -> DataFrame:
        """Append the class-1 probability and a 0/1 prediction (cut at 0.5)."""
        spark = df.sparkSession
        ship_package(spark)
        arrays = self.flat_arrays()
        shared = spark.sparkContext.broadcast(arrays)
        keep = [c for c in df.columns if c != array_col] if keep is None else list(keep)
        out_fields = [df.schema[c] for c in keep] + [
            T.StructField(probability, T.DoubleType()),
            T.StructField(prediction, T.IntegerType())]
        schema = T.StructType(out_fields)
        names = list(keep)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            m = shared.value
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                x = dense_matrix(batch.column(batch.schema.get_field_index(array_col)))
                margin = walk(m, x)
                p = 1.0 / (1.0 + np.exp(-margin))
                cols = [batch.column(batch.schema.get_field_index(c)) for c in names]
                cols.append(pa.array(p, type=pa.float64()))
                cols.append(pa.array((p > 0.5).astype(np.int32), type=pa.int32()))
                yield pa.RecordBatch.from_arrays(cols, names=names + [probability, prediction])

        return df.select(*keep, array_col).mapInArrow(run, schema)

    def reasons(self, df: DataFrame, key: str, array_col: str = "x") -> DataFrame:
        """Why each row scores as it does: one row per key and slot.

        ``base_margin`` plus a key's contributions are the log-odds of its score.
        """
        spark = df.sparkSession
        ship_package(spark)
        expected = expectations(self)
        shared = spark.sparkContext.broadcast((self.flat_arrays(), expected))
        base = self.base_margin + math.fsum(expected[shared.value[0]["roots"]])

        @F.arrow_udf("array<double>")
        def contributions(x: pa.Array) -> pa.Array:
            found = credits(*shared.value, dense_matrix(x))
            return pa.ListArray.from_arrays(np.arange(0, found.size + 1, max(found.shape[1], 1), dtype=np.int32),
                                            found.ravel())

        names = F.array(*map(F.lit, self.features))
        return df.select(key, F.posexplode(contributions(array_col)).alias("slot", "contribution")).select(
            key, "slot", F.get(names, F.col("slot")).alias("feature"), "contribution", F.lit(base).alias("base_margin"))


def dense_matrix(arr: pa.Array) -> np.ndarray:
    """An Arrow list<double> column of equal-length rows as an (n, k) matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    k = flat.size // n if n else 0
    return flat.reshape(n, k)


def step(m: dict[str, np.ndarray], idx: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The next node of every row that is at node ``idx``; leaves keep their rows."""
    rows = np.arange(len(x))
    s = m["slot"][idx]
    live = s >= 0
    v = x[rows, np.where(live, s, 0)]
    go_left = v <= m["thr"][idx]
    sets = m["is_set"][idx]
    if sets.any():
        cats = m["cats"]
        ci = v.astype(np.int64)
        inside = (ci >= 0) & (ci < cats.shape[1])
        member = np.zeros(len(x), dtype=bool)
        member[inside] = cats[idx[inside], ci[inside]]
        go_left = np.where(sets, member, go_left)
    return np.where(live, np.where(go_left, m["left"][idx], m["right"][idx]), idx)


def walk(m: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Margins of the rows of ``x`` under every tree of a flattened model."""
    margin = np.full(len(x), m["base"][0], dtype=np.float64)
    for root in m["roots"]:
        idx = np.full(len(x), root, dtype=np.int64)
        for _ in range(int(m["depth"][0])):
            if (m["slot"][idx] < 0).all():
                break
            idx = step(m, idx, x)
        margin += m["value"][idx]
    return margin


def expectations(model: TreeEnsemble) -> np.ndarray:
    """Every node's expected leaf value: children weighted by their cover, in ``flat_arrays`` order."""
    out: list[float] = []
    for nodes in model.trees:
        found = [n.value for n in nodes]
        for n in sorted((n for n in nodes if not n.is_leaf), key=lambda n: -n.depth):
            pair = (nodes[n.left], nodes[n.right])
            cover = sum(c.cover for c in pair)
            share = pair[0].cover / cover if cover else 0.5
            found[n.node] = share * found[n.left] + (1 - share) * found[n.right]
        out += found
    return np.array(out)


def credits(m: dict[str, np.ndarray], expected: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How far every slot moved each row's margin away from the roots' expectations.

    On a row's way through a tree, each split credits its slot with the change of expectation.
    """
    out = np.zeros(x.shape)
    for root in m["roots"]:
        idx = np.full(len(x), root, dtype=np.int64)
        for _ in range(int(m["depth"][0])):
            live = np.flatnonzero(m["slot"][idx] >= 0)
            if not len(live):
                break
            after = step(m, idx, x)
            out[live, m["slot"][idx[live]]] += expected[after[live]] - expected[idx[live]]
            idx = after
    return out


def sigmoid(z: float) -> float:
    return 1.0 / (1.0 + math.exp(-z))


def importance_rows(model: TreeEnsemble) -> list[tuple[int, str, int, float | None, float]]:
    """``(slot, feature, splits, mean_gain, total_gain)`` for every slot."""
    count = [0] * len(model.features)
    total = [0.0] * len(model.features)
    for nodes in model.trees:
        for n in nodes:
            if not n.is_leaf:
                count[n.slot] += 1
                total[n.slot] += n.gain
    return [(s, f, count[s], (total[s] / count[s]) if count[s] else None, total[s])
            for s, f in enumerate(model.features)]

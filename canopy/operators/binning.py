"""Histogram bins for continuous slots, and binning of encoded rows.

A slot with at most ``max_edges`` distinct values uses exactly those values as
edges; any other slot uses approximate quantile edges (one sketch pass for
all such slots).  A value's bin is the number of edges strictly below it, so
``bin <= j`` is the same test as ``x <= edge[j]`` and a split found on bins is
a split on raw values.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators.trees import dense_matrix
from canopy.session import ship_package

MAX_EDGES = 255


def slot_edges(df: DataFrame, array_col: str, n_slots: int,
               categorical: Mapping[int, int], *, max_edges: int = MAX_EDGES,
               relative_error: float = 1e-3) -> dict[int, list[float]]:
    """Edges per continuous slot (categorical slots are skipped)."""
    cont = [s for s in range(n_slots) if s not in categorical]
    if not cont:
        return {}
    x = F.col(array_col)
    ship_package(df.sparkSession)

    def few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {s: np.zeros(0) for s in cont}
        for batch in batches:
            values = dense_matrix(batch.column(0))
            for s in cont if len(values) else ():
                if len(seen[s]) <= max_edges:  # one more tells that there are too many
                    seen[s] = np.unique(np.r_[seen[s], values[:, s]])[:max_edges + 1]
        for s, values in seen.items():
            yield pa.RecordBatch.from_pydict({"slot": pa.array([s] * len(values), pa.int32()), "v": values})

    values = F.collect_set("v")
    distinct = (df.select(array_col).mapInArrow(few, "slot int, v double").distinct().groupBy("slot")
                .agg(F.when(F.count("*") <= max_edges, values).alias("edges")).collect())
    edges: dict[int, list[float]] = {s: [] for s in cont} | {r.slot: r.edges for r in distinct}
    edges = {s: sorted(found) for s, found in edges.items() if found is not None}
    quant = [s for s in cont if s not in edges]
    if quant:
        probs = [k / (max_edges + 1) for k in range(1, max_edges + 1)]
        cols = df.select(*[x[s].alias(f"q{s}") for s in quant])
        result = cols.approxQuantile([f"q{s}" for s in quant], probs, relative_error)
        for s, qs in zip(quant, result):
            edges[s] = sorted(set(float(q) for q in qs))
    return edges


def binned(df: DataFrame, array_col: str, n_slots: int, edges: Mapping[int, Sequence[float]],
           categorical: Mapping[int, int], *, out: str = "bins",
           keep: Sequence[str] = ()) -> DataFrame:
    """Add an array of integer bins: edge rank for continuous slots, index for categorical."""
    ship_package(df.sparkSession)
    most = max([*map(len, edges.values()), *categorical.values()], default=0)
    kind, stored = ("smallint", np.int16) if most < 1 << 15 else ("int", np.int32)
    ends = {s: np.array(found, float) for s, found in edges.items()}

    @F.arrow_udf(f"array<{kind}>")
    def bins(x: pa.Array) -> pa.Array:
        values = dense_matrix(x)
        found = np.zeros((len(values), n_slots), stored)
        for s in range(n_slots if len(values) else 0):
            found[:, s] = np.searchsorted(ends[s], values[:, s]) if s in ends else values[:, s]
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * n_slots, found.ravel())

    return df.select(*keep, bins(array_col).alias(out))

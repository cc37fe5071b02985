"""Exact order statistics of distributed numbers, without sorting them.

Every part summarises its numbers within a window: some of its distinct values with exact counts
of the part's numbers up to them. Together the summaries bound the rank of every value, which
narrows the window about a thousandfold a pass. Once all summaries are complete, the answer is
exact. Only summaries leave the parts, so a value that most rows share costs no more than others.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from canopy.session import ship_package

#: Values that all summaries of one pass hold together.
SUMMARY_VALUES = 500_000


@dataclass
class Window:
    """Values from low to high, both included; None is open."""

    low: object = None
    high: object = None


def summary(values: np.ndarray, window: Window, size: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers below the window; values in it; numbers up to each; and up to just before the next."""
    below = 0 if window.low is None else int(np.count_nonzero(values < window.low))
    if window.low is not None:
        values = values[values >= window.low]
    if window.high is not None:
        values = values[values <= window.high]
    found, counts = np.unique(values, return_counts=True)
    upto = below + np.cumsum(counts)
    if len(found) > size:
        # evenly by number and by value, so that values shared by many do not hide the others
        by_number = np.searchsorted(upto, np.linspace(below + 1, upto[-1], size // 2))
        picked = np.unique(np.r_[by_number, np.linspace(0, len(found) - 1, size // 2).astype(int)])
    else:
        picked = np.arange(len(found))
    hidden_upto = np.r_[upto[picked[1:] - 1], upto[-1:]] if len(found) else upto
    return below, found[picked], upto[picked], hidden_upto


def narrowed(parts: Sequence[tuple], rank: int, window: Window) -> tuple[Window, tuple | None]:
    """The window after one pass and, if it is final, (value, numbers below it, numbers equal to it)."""
    below = sum(p[0] for p in parts)
    values = np.concatenate([p[1] for p in parts])
    order = np.argsort(values, kind="stable")
    values = values[order]
    last = np.r_[values[1:] != values[:-1], True]
    least, most = (below + np.cumsum(np.concatenate([np.diff(p[i], prepend=p[0]) for p in parts])[order])[last]
                   for i in (2, 3))
    values = values[last]
    at = int(np.searchsorted(least, rank))
    if (least == most).all():
        before = int(least[at - 1]) if at else below
        return window, (values[at], before, int(least[at]) - before)
    under = int(np.searchsorted(most, rank))  # even with all hidden numbers, ranks stay below up to here
    return Window(values[under - 1] if under else window.low, values[at]), None


def order_statistics(look: Callable[[Sequence[Window], int], Sequence[Sequence[tuple]]], ranks: Sequence[int],
                     parts: int, values: int = SUMMARY_VALUES) -> list[tuple]:
    """For each rank, from 1 for the smallest: (value, numbers below it, numbers equal to it).

    All summaries of one pass hold about so many ``values`` together; fewer take more passes.

    ``look(windows, size)`` returns every part's summaries, one for each window.
    """
    found: list[tuple | None] = [None] * len(ranks)
    windows = [Window() for _ in ranks]
    while None in found:
        open_ = [i for i, f in enumerate(found) if f is None]
        size = max(values // (max(parts, 1) * len(open_)), 64)
        summaries = look([windows[i] for i in open_], size)
        for place, i in enumerate(open_):
            windows[i], found[i] = narrowed([s[place] for s in summaries], ranks[i], windows[i])
    return found


def column_statistics(df: DataFrame, column: str, ranks: Sequence[int]) -> list[float]:
    """The values of the given ranks among a column's doubles. ``df`` is read once a pass."""
    ship_package(df.sparkSession)
    rows = df.select(column)

    def look(windows: Sequence[Window], size: int) -> list:
        def part(batches):
            values = [np.zeros(0), *(b.column(0).to_numpy(zero_copy_only=False) for b in batches)]
            found = [summary(np.concatenate(values), w, size) for w in windows]
            yield pa.RecordBatch.from_pydict({"found": pa.array([pickle.dumps(found)], pa.binary())})
        return [pickle.loads(r.found) for r in rows.mapInArrow(part, "found binary").collect()]

    return [float(value) for value, _, _ in order_statistics(look, ranks, rows.rdd.getNumPartitions())]

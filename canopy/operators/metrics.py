"""Confusion metrics and ROC AUC as distributed aggregations.

AUC is computed without sending rows through one task: scores are first
collapsed to distinct values with class counts (map-side combined), then
range-partitioned; each partition contributes its own pairs, and pairs across
partitions follow from per-partition totals, which are the only rows the
driver sees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.ml.feature import Bucketizer

from canopy.operators.splits import running_totals


def confusion_matrix(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row per label value (NULL included): rows predicted 0 and 1.

    Pivot values are given, so no job is spent discovering them.  A cell with
    no rows is NULL.
    """
    pivoted = (df.groupBy(label)
               .pivot(prediction, [0, 1])
               .agg(F.count(F.lit(1))))
    return pivoted.select(F.col(label), F.col("0").alias("pred_0"),
                          F.col("1").alias("pred_1"))


def confusion_counts(df: DataFrame, label: str, prediction: str = "prediction",
                     positive: int = 1) -> DataFrame:
    """TP, FP, TN, FN in one aggregation; rows whose label is not 0/1 are skipped."""
    neg = 1 - positive
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == positive) & (p == positive)).alias("tp"),
        F.count_if((y == neg) & (p == positive)).alias("fp"),
        F.count_if((y == neg) & (p == neg)).alias("tn"),
        F.count_if((y == positive) & (p == neg)).alias("fn"),
    )


def precision_recall(counts: DataFrame) -> DataFrame:
    """Precision and recall from confusion counts; NULL for an empty denominator."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        F.try_divide(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("recall"),
    )


def _class_totals(df: DataFrame, score: str, label: str) -> DataFrame:
    y = F.col(label)
    return (df.where(y.isin(0, 1) & F.col(score).isNotNull())
            .groupBy(F.col(score).alias("s"))
            .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))


def auc_parts(df: DataFrame, score: str, label: str) -> tuple[float, int, int]:
    """Exact ROC AUC over rows with label 0 or 1 (ties count half).

    Returns ``(pair_score, n_pos, n_neg)`` where ``pair_score`` is the number
    of (positive, negative) pairs ordered correctly, ties counting half.
    Distinct scores with class counts are range-partitioned once; a running
    sum over each sorted partition counts its own pairs.
    """
    def partition_pairs(batches):
        pairs, n_pos, n_neg, lowest = 0.0, 0, 0, None
        for batch in batches:
            s, pos, neg = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if not s.size:
                continue
            lowest = float(s[0]) if lowest is None else lowest
            below = n_neg + np.cumsum(neg) - neg
            pairs += float(np.sum(pos * (below + 0.5 * neg)))
            n_pos, n_neg = n_pos + int(pos.sum()), n_neg + int(neg.sum())
        if lowest is not None:
            yield pa.RecordBatch.from_pylist(
                [{"lo": lowest, "pairs": pairs, "pos": n_pos, "neg": n_neg}])

    distinct = _class_totals(df, score, label).select(F.col("s").cast("double"), "pos", "neg")
    parts = (distinct.repartitionByRange("s").sortWithinPartitions("s")
             .mapInArrow(partition_pairs, "lo double, pairs double, pos long, neg long").collect())
    pairs, n_pos, n_neg = 0.0, 0, 0
    for r in sorted(parts, key=lambda r: r["lo"]):
        pairs += r["pairs"] + float(r["pos"]) * n_neg
        n_pos, n_neg = n_pos + r["pos"], n_neg + r["neg"]
    return pairs, n_pos, n_neg


def exact_auc(df: DataFrame, score: str, label: str) -> tuple[float | None, int, int]:
    """``(auc, n_pos, n_neg)``; ``auc`` is None when a class is empty."""
    pairs, n_pos, n_neg = auc_parts(df, score, label)
    if n_pos == 0 or n_neg == 0:
        return None, n_pos, n_neg
    return pairs / (n_pos * n_neg), n_pos, n_neg


def grouped_auc(counts: DataFrame, group: str, score: str, *more: Column) -> DataFrame:
    """Exact ROC AUC of every group, from ``pos`` and ``neg`` counts by group and score.

    Returns the group, ``n_pos``, ``n_neg``, ``auc`` (NULL when a class is empty) and ``more``
    aggregates. Groups are cut into ranges of scores, so a group of most rows is no single task.
    """
    counts = counts.groupBy(group, score).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
                                              *(F.sum(c).alias(c) for c in counts.columns
                                                if c not in (group, score, "pos", "neg")))
    running, held = running_totals(counts, group, score, ["neg"])
    pairs = F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2))
    found = running.groupBy(group).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                       pairs.alias("_pairs"), *more)
    auc = F.try_divide("_pairs", F.col("n_pos").cast("double") * F.col("n_neg"))
    found = found.withColumn("auc", auc).drop("_pairs")
    rows = found.collect()  # one for each group
    held.unpersist()
    return counts.sparkSession.createDataFrame(rows, found.schema)


def log_loss(df: DataFrame, margin: str, label: str) -> float | None:
    """Mean logistic loss of log-odds over rows with label 0 or 1; None without such rows."""
    m, y = F.col(margin), F.col(label)
    loss = F.greatest(m, F.lit(0.0)) - m * y + F.log1p(F.exp(-F.abs(m)))
    return df.where(y.isin(0, 1) & m.isNotNull()).agg(F.avg(loss)).first()[0]


#: Rows whose margins tasks may send to the driver together; more are ranked by a shuffle.
DIRECT_ROWS = 20_000


def block_auc(blocks: RDD, rows: int) -> float:
    """Exact ROC AUC of packed training rows (y and margin), ties counting half."""
    if rows > DIRECT_ROWS:
        return _auc_by_range(blocks)
    parts = blocks.map(lambda b: (b.margin, b.y)).collect()
    margin, y = (np.concatenate(v) for v in zip(*parts))
    _, place = np.unique(margin, return_inverse=True)
    pos, every = np.bincount(place, y), np.bincount(place)
    neg = every - pos
    return float(pos @ (np.cumsum(neg) - neg / 2) / (pos.sum() * neg.sum()))


def _auc_by_range(blocks: RDD) -> float:
    """AUC from ranges of margins: pairs within a range are counted there, others by the ranges' totals."""
    parts = blocks.getNumPartitions()

    def some(part: Iterator) -> Iterator[np.ndarray]:
        margin = np.sort(np.concatenate([np.zeros(0), *(b.margin for b in part)]))
        yield margin[np.linspace(0, len(margin) - 1, 64).astype(int)] if len(margin) else margin

    seen = np.sort(np.concatenate(blocks.mapPartitions(some).collect()))
    cuts = np.unique(seen[np.arange(1, parts) * len(seen) // parts])  # only even out the ranges

    def dealt(part: Iterator) -> Iterator[tuple[int, tuple]]:
        held = [(b.margin, b.y) for b in part]
        if held:
            margin, y = (np.concatenate(v) for v in zip(*held))
            value, place = np.unique(margin, return_inverse=True)
            counts = value, np.bincount(place, y), np.bincount(place)
            ends = [0, *np.searchsorted(value, cuts), len(value)]
            for i, (a, b) in enumerate(zip(ends, ends[1:])):
                if b > a:
                    yield i, tuple(v[a:b] for v in counts)

    def ranked(found: tuple) -> tuple:
        value, pos, every = (np.concatenate(v) for v in zip(*found[1]))
        _, place = np.unique(value, return_inverse=True)
        pos = np.bincount(place, pos)
        neg = np.bincount(place, every) - pos
        return found[0], float(pos.sum()), float(neg.sum()), float(pos @ (np.cumsum(neg) - neg / 2))

    positives = below = pairs = 0.0
    for _, pos, neg, within in sorted(blocks.mapPartitions(dealt).groupByKey(parts).map(ranked).collect()):
        pairs += within + pos * below
        positives, below = positives + pos, below + neg
    return pairs / (positives * below)


def block_log_loss(blocks: RDD, rows: int) -> float:
    """Mean logistic loss of packed training rows."""
    parts = blocks.map(lambda b: float(np.sum(np.logaddexp(0, b.margin) - b.margin * b.y))).collect()
    return math.fsum(parts) / rows


def approx_auc(df: DataFrame, score: str, label: str,
               max_thresholds: int = 1000,
               relative_error: float = 1e-4) -> tuple[float | None, int, int]:
    """ROC AUC from at most ``max_thresholds`` score groups.

    Edges are approximate quantiles of the score (one sketch pass).  Each edge
    value is a group of its own and so is each open interval between edges,
    so heavy repeated scores stay exact ties.  Pairs in different groups are
    ordered exactly; only pairs inside one interval are counted half.  The
    driver sees one row per group.
    """
    scored = df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())
    n_edges = max(1, (max_thresholds - 1) // 2)
    probs = [i / (n_edges + 1) for i in range(1, n_edges + 1)]
    edges = sorted(set(scored.approxQuantile(score, probs, relative_error)))
    y = F.col(label)
    if edges:
        splits = [float("-inf")] + [float(e) for e in edges] + [float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol=score, outputCol="_k").transform(
            scored.select(F.col(score).cast("double").alias(score), y))
        at_edge = F.element_at(F.array(*[F.lit(v) for v in splits]),
                               F.col("_k").cast("int") + 1)
        group = F.col("_k") * 2 + F.when(F.col(score) > at_edge, 1).otherwise(0)
    else:
        bucketed, group = scored, F.lit(0)
    rows = (bucketed.groupBy(group.alias("b"))
            .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
            .collect())
    rows.sort(key=lambda r: r["b"])
    n_pos = sum(int(r["pos"]) for r in rows)
    n_neg = sum(int(r["neg"]) for r in rows)
    if n_pos == 0 or n_neg == 0:
        return None, n_pos, n_neg
    pairs, neg_before = 0.0, 0
    for r in rows:
        pairs += r["pos"] * neg_before + 0.5 * r["pos"] * r["neg"]
        neg_before += r["neg"]
    return pairs / (n_pos * n_neg), n_pos, n_neg


def threshold_sweep(scored: DataFrame, label: str, probability: str = "probability") -> DataFrame:
    """Confusion counts with precision and recall at cut-offs of 1% to 99%.

    A row is predicted 1 when its probability exceeds the cut-off.  Rows are
    first counted by the highest cut-off they exceed, so only about 200 counts
    are spread over the cut-offs.
    """
    p = F.col(probability)
    near = F.greatest(F.lit(0), F.least(F.lit(99), F.ceil(p * 100).cast("int") - 1))
    # p * 100 may round across a cut-off: the comparison itself decides
    passed = (F.when((near < 99) & (p > (near + 1) / 100), near + 1)
              .when((near > 0) & ~(p > near / 100), near - 1).otherwise(near))
    counts = (scored.where(F.col(label).isin(0, 1))
              .groupBy(F.col(label).alias("y"), passed.alias("passed")).agg(F.count("*").alias("n")))
    every = counts.sparkSession.range(1, 100).select(F.col("id").cast("int").alias("cutoff_pct"))
    spread = counts.withColumn("cutoff_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))
    hit = F.col("passed") >= F.col("cutoff_pct")
    total = lambda y, c: F.coalesce(F.sum(F.when((F.col("y") == y) & c, F.col("n"))), F.lit(0))
    out = every.join(spread, "cutoff_pct", "left").groupBy("cutoff_pct").agg(
        total(1, hit).alias("tp"), total(0, hit).alias("fp"), total(0, ~hit).alias("tn"), total(1, ~hit).alias("fn"))
    return out.withColumn("precision", F.expr("try_divide(tp, tp + fp)")).withColumn(
        "recall", F.expr("try_divide(tp, tp + fn)"))

"""Reports drawn from a fitted model or from prepared rows (both jobs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.operators import metrics
from canopy.operators.trees import TreeEnsemble


def slot_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    schema = T.StructType([T.StructField("slot", T.IntegerType()),
                           T.StructField("feature", T.StringType())])
    return spark.createDataFrame(list(enumerate(names)), schema)


def split_rows(trees: DataFrame) -> DataFrame:
    return trees.where(~F.col("is_leaf"))


def importance_splits(trees: DataFrame) -> DataFrame:
    """Split count per used feature."""
    return split_rows(trees).groupBy("feature").agg(F.count(F.lit(1)).alias("splits"))


def importance_mean_gain(trees: DataFrame) -> DataFrame:
    """Mean split gain per used feature."""
    return split_rows(trees).groupBy("feature").agg(F.avg("gain").alias("mean_gain"))


def importance_report(spark: SparkSession, trees: DataFrame, names: Sequence[str]) -> DataFrame:
    """Split count, mean gain and total gain for every slot, unused ones included."""
    agg = split_rows(trees).groupBy("feature").agg(
        F.count(F.lit(1)).alias("splits"), F.avg("gain").alias("mean_gain"),
        F.sum("gain").alias("total_gain"))
    # the slot list is one row per feature, bounded by the schema width
    return (slot_table(spark, names).join(F.broadcast(agg), "feature", "left")
            .select("slot", "feature",
                    F.coalesce(F.col("splits"), F.lit(0).cast("bigint")).alias("splits"),
                    F.col("mean_gain"),
                    F.coalesce(F.col("total_gain"), F.lit(0.0)).alias("total_gain")))


def importance_total_gain(spark: SparkSession, trees: DataFrame, names: Sequence[str]) -> DataFrame:
    return importance_report(spark, trees, names).select("slot", "feature", "total_gain")


def feature_share_table(spark: SparkSession, model: TreeEnsemble) -> DataFrame:
    """Per kept tree, the slots it was allowed to split on."""
    rows = [(t, s, model.features[s]) for t, slots in enumerate(model.allowed_slots)
            for s in slots]
    schema = T.StructType([T.StructField("tree", T.IntegerType()),
                           T.StructField("slot", T.IntegerType()),
                           T.StructField("feature", T.StringType())])
    return spark.createDataFrame(rows, schema)


def stopping_table(spark: SparkSession, model: TreeEnsemble) -> DataFrame:
    """Watch metric per round, with the kept round marked."""
    best = model.best_round
    rows = [(int(r), float(v), int(r) == best) for r, v in model.history]
    schema = T.StructType([T.StructField("round", T.IntegerType()),
                           T.StructField("watch_auc", T.DoubleType()),
                           T.StructField("is_best", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def auc_table(spark: SparkSession, scored: DataFrame, score: str, label: str,
              exact: bool = True) -> DataFrame:
    """One row: ``auc``, ``n_pos``, ``n_neg`` over rows labelled 0 or 1."""
    auc, n_pos, n_neg = (metrics.exact_auc(scored, score, label) if exact
                         else metrics.approx_auc(scored, score, label))
    schema = T.StructType([T.StructField("auc", T.DoubleType()),
                           T.StructField("n_pos", T.LongType()),
                           T.StructField("n_neg", T.LongType())])
    return spark.createDataFrame([(auc, n_pos, n_neg)], schema)


def corrected_probability(p, keep_neg: float, keep_pos: float):
    """Class-1 probability with the training-side class sampling undone.

    A model trained on rows where class 0 was kept with share ``keep_neg``
    and class 1 with ``keep_pos`` overstates the odds of class 1 by
    ``keep_pos / keep_neg``; the corrected odds are ``odds * keep_neg / keep_pos``.
    """
    odds = p / (F.lit(1.0) - p) * F.lit(keep_neg / keep_pos)
    return odds / (F.lit(1.0) + odds)


def lift_table(spark: SparkSession, scored: DataFrame, score: str, label: str,
               groups: int = 10, relative_error: float = 1e-4) -> DataFrame:
    """Rows, positives, positive rate, lift and cumulative capture per score group.

    Groups are approximate score quantiles (group 1 holds the highest scores);
    one sketch pass finds the edges and one aggregation counts, and the
    driver sees one row per group.
    """
    rows = scored.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())
    probs = [i / groups for i in range(1, groups)]
    edges = sorted(set(rows.approxQuantile(score, probs, relative_error)))
    schema = T.StructType([T.StructField("score_group", T.IntegerType()),
                           T.StructField("min_score", T.DoubleType()),
                           T.StructField("max_score", T.DoubleType()),
                           T.StructField("n_rows", T.LongType()),
                           T.StructField("n_pos", T.LongType()),
                           T.StructField("pos_rate", T.DoubleType()),
                           T.StructField("lift", T.DoubleType()),
                           T.StructField("cum_pos_share", T.DoubleType())])
    if edges:
        arr = F.array(*[F.lit(float(e)) for e in edges])
        below = F.size(F.filter(arr, lambda e: e < F.col(score)))
    else:
        below = F.lit(0)
    counts = (rows.groupBy(below.alias("b"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos"),
                   F.min(score).alias("lo"), F.max(score).alias("hi"))
              .collect())
    counts.sort(key=lambda r: -r["b"])
    total = sum(r["n"] for r in counts)
    total_pos = sum(r["pos"] for r in counts)
    base = total_pos / total if total else None
    out, run = [], 0
    for i, r in enumerate(counts, start=1):
        run += r["pos"]
        rate = r["pos"] / r["n"] if r["n"] else None
        out.append((i, float(r["lo"]), float(r["hi"]), int(r["n"]), int(r["pos"]), rate,
                    (rate / base) if base and rate is not None else None,
                    (run / total_pos) if total_pos else None))
    return spark.createDataFrame(out, schema)

"""Job B: the leaf-wise GOSS booster on the flag table, and its reports.

Every function takes ``(spark, folder)``, where ``folder`` holds the source
tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.columns import label_from_flag
from canopy.operators import encoding, metrics, prepare, sampling
from canopy.operators.boosting import goss_weights
from canopy.operators.splits import best_division
from canopy.plans import jobs, reports
from canopy.plans.presets import JOB_B
from canopy.session import fresh_path

JOB = JOB_B


def model_data(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows -> model rows with the derived label ``newflag``."""
    return jobs.model_rows(spark, folder, JOB)


def derive_label(spark: SparkSession, folder: str) -> DataFrame:
    raw = jobs.raw_table(spark, folder, JOB)
    return raw.select("mbl_no", "flag", label_from_flag(F.col("flag")).alias("newflag"))


def flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw flag value (NULL included) and the label it maps to."""
    raw = jobs.raw_table(spark, folder, JOB)
    counts = raw.groupBy("flag").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("flag", label_from_flag(F.col("flag")).alias("newflag"), "n_rows")


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    _, deny = jobs.job_lists(spark, folder, JOB)
    return prepare.drop_columns(jobs.raw_table(spark, folder, JOB), deny)


def feature_slots(spark: SparkSession, folder: str) -> DataFrame:
    return reports.slot_table(spark, jobs.features(spark, folder, JOB))


def index_brand(spark: SparkSession, folder: str) -> DataFrame:
    model = jobs.encoders(spark, folder, JOB)
    return encoding.category_index_table(spark, jobs.model_rows(spark, folder, JOB), model,
                                         JOB.category, JOB.index_col)


def index_vector(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.slot_category_table(spark, jobs.encoders(spark, folder, JOB),
                                        jobs.features(spark, folder, JOB))


def rebalance_train(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.rebalanced(spark, folder, JOB).select("mbl_no", "newflag")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.class_counts(jobs.rebalanced(spark, folder, JOB), "newflag")


def goss_sample(spark: SparkSession, folder: str) -> DataFrame:
    """One-side sampling at the initial margin: the top 20% gradients plus a reweighted 12.5%."""
    rows = jobs.rebalanced(spark, folder, JOB).select("mbl_no", "newflag")
    stats = rows.agg(F.avg("newflag").alias("p0")).first()
    p0 = float(stats["p0"]) if stats["p0"] is not None else 0.5
    graded = rows.withColumn("grad", F.lit(p0) - F.col("newflag").cast("double"))
    a, b = JOB.boost.goss
    weighted = goss_weights(graded, grad="grad", key="mbl_no", top_share=a, other_share=b,
                            salt="goss-sample")
    return weighted.where(F.col("w") > 0).select(
        "mbl_no", "newflag", F.abs(F.col("grad")).alias("abs_grad"), F.col("w").alias("weight"))


def train_leafwise(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.trained(spark, folder, JOB).tree_table(spark)


def importance_total_gain(spark: SparkSession, folder: str) -> DataFrame:
    return reports.importance_total_gain(spark, train_leafwise(spark, folder),
                                         jobs.features(spark, folder, JOB))


def score_test(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.scored_test_rows(spark, folder, JOB)


def project_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.scored_test_rows(spark, folder, JOB).select("newflag", "prediction")


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_counts(project_outcomes(spark, folder), "newflag", positive=1)


def precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.precision_recall(confusion_counts(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision and recall at every whole-percent cut-off, 1 to 99."""
    return metrics.threshold_sweep(jobs.scored_test_rows(spark, folder, JOB), "newflag")


def run_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Prepare, encode, split, rebalance, train; write class counts and named
    total-gain importances below ``out_dir``; return confusion counts with
    precision and recall on the test rows, evaluated against ``newflag``."""
    jobs.forget(spark, folder, JOB)
    (sampling.class_counts(jobs.rebalanced(spark, folder, JOB), JOB.label)
     .write.mode("errorifexists").parquet(os.path.join(out_dir, "class_counts")))
    clf = jobs.classifier(spark, folder, JOB)
    trees = clf.ensemble.tree_table(spark)
    (reports.importance_total_gain(spark, trees, jobs.features(spark, folder, JOB))
     .write.mode("errorifexists").parquet(os.path.join(out_dir, "importance_total_gain")))
    scored = clf.score(jobs.test_rows(spark, folder, JOB), keep=[JOB.label])
    counts = metrics.confusion_counts(scored.select(JOB.label, "prediction"), JOB.label).first()
    tp, fp, tn, fn = (int(counts[c]) for c in ("tp", "fp", "tn", "fn"))
    precision = tp / (tp + fp) if tp + fp else None
    recall = tp / (tp + fn) if tp + fn else None
    return spark.createDataFrame(
        [(tp, fp, tn, fn, precision, recall)],
        "tp bigint, fp bigint, tn bigint, fn bigint, precision double, recall double")


def leafwise_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_job(spark, folder, fresh_path(spark, "job-b"))


def early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss of held-out rows after each round, when training stops once it no longer falls.

    A fifth of the training rows is watched. Without any, all rounds run and the last is best.
    """
    job = replace(JOB, fit_share=0.8, boost=replace(JOB.boost, patience=20, watch_metric="log_loss"))
    model = jobs.trained(spark, folder, job)
    history = model.history or [(r + 1, None) for r in range(len(model.trees))]
    return spark.createDataFrame([(r, v, r == model.best_round) for r, v in history],
                                 "round int, watch_log_loss double, is_best boolean")


def category_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Each categorical slot's values in the two groups that best separate the classes."""
    encoders, names = jobs.encoders(spark, folder, JOB), jobs.features(spark, folder, JOB)
    rows = encoding.assembled_arrays(encoders, jobs.rebalanced(spark, folder, JOB), keep=[JOB.label])
    slots = F.array(*map(F.lit, sorted(encoding.category_maps(encoders))))
    counts = (rows.select(JOB.label, "x", F.explode(slots).alias("slot"))
              .groupBy("slot", F.get("x", F.col("slot")).alias("value"))
              .agg(F.count("*").alias("n"), F.sum(JOB.label).alias("pos")).collect())
    found = {(r.slot, r.value): (r.n, r.pos) for r in counts}  # at most the recoding cap for each slot
    out = []
    for slot, mapping in sorted(encoding.category_maps(encoders).items()):
        values = {v: found[slot, v] for v in mapping if (slot, v) in found}
        gain, left = best_division(values)
        out += [(slot, names[slot], v, *values.get(v, (0, 0)), gain, v in left) for v in sorted(mapping)]
    return spark.createDataFrame(out, "slot int, feature string, value double, n_rows long, n_inactive long, "
                                      "gain double, goes_left boolean")

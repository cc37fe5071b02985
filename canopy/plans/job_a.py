"""Job A: the depth-capped booster on the text-label table, and its reports.

Every function takes ``(spark, folder)``, where ``folder`` holds the source
tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions.columns import bucket_category, label_from_text
from canopy.operators import encoding, metrics, prepare, sampling
from canopy.operators.binning import slot_edges
from canopy.operators.splits import exact_root_split
from canopy.plans import jobs, reports
from canopy.plans.presets import JOB_A
from canopy.session import fresh_path
from canopy.sources import model_store
from canopy.sources.sinks import write_new_parquet

JOB = JOB_A


# ---- preparation ----------------------------------------------------------

def model_data(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows -> model rows: bucketed brand, integer label, zero fill, deny-list."""
    return jobs.model_rows(spark, folder, JOB)


def model_data_pool(spark: SparkSession, folder: str) -> DataFrame:
    """The unlabelled pool prepared like the training rows."""
    return jobs.pool_rows(spark, folder, JOB)


def bucket_brand(spark: SparkSession, folder: str) -> DataFrame:
    raw = jobs.raw_table(spark, folder, JOB)
    allowed, _ = jobs.job_lists(spark, folder, JOB)
    return raw.select("mbl_no", "term_brand",
                      bucket_category(F.col("term_brand"), allowed).alias("brand"))


def cast_label(spark: SparkSession, folder: str) -> DataFrame:
    raw = jobs.raw_table(spark, folder, JOB)
    return raw.select("mbl_no", F.col("label").alias("label_text"),
                      label_from_text(F.col("label")).alias("label"))


def label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per distinct raw label text and the integer it becomes."""
    raw = jobs.raw_table(spark, folder, JOB)
    counts = raw.groupBy(F.col("label").alias("label_text")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    lab = label_from_text(F.col("label_text"))
    return counts.select("label_text", lab.alias("label"), "n_rows",
                         F.coalesce(lab.isin(0, 1), F.lit(False)).alias("is_class"))


def fill_counts(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.null_nan_counts(jobs.raw_table(spark, folder, JOB))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    _, deny = jobs.job_lists(spark, folder, JOB)
    return prepare.drop_columns(jobs.raw_table(spark, folder, JOB), deny)


def check_model_input(spark: SparkSession, folder: str) -> DataFrame:
    """Role of every source column; raises when a column cannot be a feature."""
    _, deny = jobs.job_lists(spark, folder, JOB)
    roles = prepare.column_roles(jobs.raw_table(spark, folder, JOB), deny, key=JOB.key,
                                 label=JOB.label, category=JOB.category,
                                 index_col=JOB.index_col)
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("data_type", T.StringType()),
                           T.StructField("role", T.StringType()),
                           T.StructField("slot", T.IntegerType())])
    return spark.createDataFrame(roles, schema)


def feature_slots(spark: SparkSession, folder: str) -> DataFrame:
    return reports.slot_table(spark, jobs.features(spark, folder, JOB))


# ---- encoding -------------------------------------------------------------

def index_brand(spark: SparkSession, folder: str) -> DataFrame:
    model = jobs.encoders(spark, folder, JOB)
    return encoding.category_index_table(spark, jobs.model_rows(spark, folder, JOB), model,
                                         JOB.category, JOB.index_col)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    arr = encoding.assembled_arrays(jobs.encoders(spark, folder, JOB),
                                    jobs.model_rows(spark, folder, JOB), keep=["mbl_no"])
    return encoding.slots_long(arr, "x", ["mbl_no"])


def index_vector(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.slot_category_table(spark, jobs.encoders(spark, folder, JOB),
                                        jobs.features(spark, folder, JOB))


def encoded_features(spark: SparkSession, folder: str) -> DataFrame:
    arr = encoding.encoded_arrays(jobs.encoders(spark, folder, JOB),
                                  jobs.model_rows(spark, folder, JOB), keep=["mbl_no"])
    return encoding.slots_long(arr, "x", ["mbl_no"])


def encode_pool(spark: SparkSession, folder: str) -> DataFrame:
    arr = encoding.encoded_arrays(jobs.encoders(spark, folder, JOB),
                                  jobs.pool_rows(spark, folder, JOB), keep=["mbl_no"])
    return encoding.slots_long(arr, "x", ["mbl_no"])


# ---- splits and samples ---------------------------------------------------

def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    keys = jobs.model_rows(spark, folder, JOB).select("mbl_no").distinct()
    return sampling.with_split(keys, "mbl_no", train_share=JOB.train_share, seed=JOB.seed)


def split_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    sided = jobs.with_split(jobs.model_rows(spark, folder, JOB), JOB)
    return sided.groupBy("is_test", "label").agg(F.count(F.lit(1)).alias("n_rows"))


def bernoulli_sample(spark: SparkSession, folder: str) -> DataFrame:
    rows = jobs.model_rows(spark, folder, JOB)
    return sampling.bernoulli_sample(rows, "mbl_no", 0.3, seed=JOB.seed).select("mbl_no", "label")


def rebalance_train(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.rebalanced(spark, folder, JOB).select("mbl_no", "label")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.class_counts(jobs.rebalanced(spark, folder, JOB), "label")


def validation_split(spark: SparkSession, folder: str) -> DataFrame:
    rows = sampling.with_watch(jobs.rebalanced(spark, folder, JOB), "mbl_no",
                               fit_share=JOB.fit_share, seed=JOB.seed)
    return rows.select("mbl_no", "label", "is_watch")


# ---- training -------------------------------------------------------------

def train_boosted(spark: SparkSession, folder: str) -> DataFrame:
    tree_table = jobs.trained(spark, folder, JOB).tree_table(spark)
    return tree_table.drop("left_categories")


def tree_feature_subsample(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feature_share_table(spark, jobs.trained(spark, folder, JOB))


def early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stopping_table(spark, jobs.trained(spark, folder, JOB))


def first_split(spark: SparkSession, folder: str) -> DataFrame:
    rows = encoding.encoded_arrays(jobs.encoders(spark, folder, JOB),
                                   jobs.rebalanced(spark, folder, JOB), keep=["label"])
    params = JOB.boost
    return exact_root_split(rows, "x", "label", jobs.features(spark, folder, JOB),
                            reg_lambda=params.reg_lambda, rate=params.learning_rate,
                            min_hessian=params.min_child_hessian, margin=0.0)


def feature_quantile_bins(spark: SparkSession, folder: str) -> DataFrame:
    names = jobs.features(spark, folder, JOB)
    rows = encoding.encoded_arrays(jobs.encoders(spark, folder, JOB),
                                   jobs.rebalanced(spark, folder, JOB))
    edges = slot_edges(rows, "x", len(names), jobs.categorical_slots(spark, folder, JOB))
    out = [(s, names[s], i + 1, float(e)) for s in sorted(edges) for i, e in enumerate(edges[s])]
    schema = T.StructType([T.StructField("slot", T.IntegerType()),
                           T.StructField("feature", T.StringType()),
                           T.StructField("edge_index", T.IntegerType()),
                           T.StructField("edge", T.DoubleType())])
    return spark.createDataFrame(out, schema)


# ---- scoring and evaluation -----------------------------------------------

def score_test(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.scored_test_rows(spark, folder, JOB)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_matrix(jobs.scored_test_rows(spark, folder, JOB), "label")


def auc_test(spark: SparkSession, folder: str) -> DataFrame:
    return reports.auc_table(spark, jobs.scored_test_rows(spark, folder, JOB),
                             "probability", "label")


def calibrated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Test-row probabilities with the class-0 downsampling of training undone."""
    scored = jobs.scored_test_rows(spark, folder, JOB)
    keep_neg, keep_pos = JOB.keep_fractions[0], JOB.keep_fractions[1]
    return scored.select("mbl_no", "label", "probability",
                         reports.corrected_probability(F.col("probability"), keep_neg, keep_pos)
                         .alias("calibrated_probability"))


def lift_table(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows in ten score groups: positives, lift and cumulative capture."""
    return reports.lift_table(spark, jobs.scored_test_rows(spark, folder, JOB),
                              "probability", "label")


def importance_splits(spark: SparkSession, folder: str) -> DataFrame:
    return reports.importance_splits(train_boosted(spark, folder))


def importance_mean_gain(spark: SparkSession, folder: str) -> DataFrame:
    return reports.importance_mean_gain(train_boosted(spark, folder))


def importance_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.importance_report(spark, train_boosted(spark, folder),
                                     jobs.features(spark, folder, JOB))


# ---- the whole job and its outputs ----------------------------------------

def run_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Prepare, encode, split, rebalance, train, save, report; return the test confusion matrix.

    Writes below ``out_dir``: ``class_counts``, ``model`` (encoders and trees,
    replacing any earlier model), ``importance_splits`` and
    ``importance_mean_gain``; the report folders must not exist yet.
    """
    jobs.forget(spark, folder, JOB)
    (sampling.class_counts(jobs.rebalanced(spark, folder, JOB), JOB.label)
     .write.mode("errorifexists").parquet(os.path.join(out_dir, "class_counts")))
    clf = jobs.classifier(spark, folder, JOB)
    model_store.save_classifier(spark, os.path.join(out_dir, "model"), clf.encoders,
                                clf.ensemble, {"job": JOB.name})
    trees = clf.ensemble.tree_table(spark)
    reports.importance_splits(trees).write.mode("errorifexists").parquet(
        os.path.join(out_dir, "importance_splits"))
    reports.importance_mean_gain(trees).write.mode("errorifexists").parquet(
        os.path.join(out_dir, "importance_mean_gain"))
    scored = clf.score(jobs.test_rows(spark, folder, JOB), keep=[JOB.key, JOB.label])
    return metrics.confusion_matrix(scored, JOB.label)


def boosted_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_job(spark, folder, fresh_path(spark, "job-a"))


def saved_model_path(spark: SparkSession, folder: str) -> str:
    """Save the job's model once per application and folder; return its path."""
    def save():
        path = fresh_path(spark, "model-a")
        clf = jobs.classifier(spark, folder, JOB)
        model_store.save_classifier(spark, path, clf.encoders, clf.ensemble, {"job": JOB.name})
        return path
    return jobs.memoised(spark, folder, JOB, "saved", save)


def model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of test rows from the fitted model and from a saved-and-reloaded copy."""
    clf = jobs.classifier(spark, folder, JOB)
    path = fresh_path(spark, "model-a")
    model_store.save_classifier(spark, path, clf.encoders, clf.ensemble, {"job": JOB.name})
    model_store.save_classifier(spark, path, clf.encoders, clf.ensemble, {"job": JOB.name})
    # reload through a new session: only the saved files, no fitted state
    enc, ens, _ = model_store.load_classifier(spark.newSession(), path)
    reloaded = jobs.Classifier(enc, ens)
    rows = jobs.test_rows(spark, folder, JOB)
    cols = rows.columns
    first = clf.score(rows, keep=cols, probability="probability_fitted", prediction="_p1")
    both = reloaded.score(first, keep=cols + ["probability_fitted"],
                          probability="probability_reloaded", prediction="_p2")
    return both.select("mbl_no", "probability_fitted", "probability_reloaded")


def scored_pool(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Pool rows prepared like training rows and scored by a saved model."""
    enc, ens, _ = model_store.load_classifier(spark, model_path)
    rows = jobs.pool_rows(spark, folder, JOB, carry=("load_ts",))
    return jobs.Classifier(enc, ens).score(rows, keep=["mbl_no", "load_ts"])


def score_pool_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole pool with the saved model, write it as new Parquet, read it back."""
    out = fresh_path(spark, "pool-scores")
    write_new_parquet(scored_pool(spark, folder, saved_model_path(spark, folder)), out)
    return spark.read.parquet(out)


def score_export_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Key and class-1 probability of every pool row, written as a Parquet folder."""
    out = fresh_path(spark, "pool-export")
    scores = scored_pool(spark, folder, saved_model_path(spark, folder))
    write_new_parquet(scores.select("mbl_no", "probability"), out)
    return spark.read.parquet(out)


def score_reasons_pool(spark: SparkSession, folder: str) -> DataFrame:
    """How far every feature moved each pool subscriber's score, under the saved model."""
    enc, ens, _ = model_store.load_classifier(spark, saved_model_path(spark, folder))
    rows = jobs.pool_rows(spark, folder, JOB).dropDuplicates([JOB.key])
    return ens.reasons(encoding.encoded_arrays(enc, rows, keep=[JOB.key]), JOB.key)

"""Shared job machinery: prepared rows, fitted encoders and trained models.

Fitting is memoised per Spark application, job settings and source files, so
that the many reports drawn from one job (importances, scores, metrics) reuse
one fit instead of retraining.  Only fitted objects are memoised, never rows.
A whole job run always fits anew (:func:`forget`).
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import encoding, prepare, sampling
from canopy.operators.boosting import train
from canopy.operators.trees import TreeEnsemble
from canopy.plans.presets import JobSpec
from canopy.sources import tables

_memo: dict = {}
_lock = threading.Lock()


def _memo_key(spark: SparkSession, folder: str, job: JobSpec) -> tuple:
    """What a fit depends on: equal for a folder and for a catalog over the same files."""
    return spark.sparkContext.applicationId, repr(job), _versions(spark, folder, job)


def _versions(spark: SparkSession, folder: str, job: JobSpec) -> tuple:
    """Names, sizes and times of the files behind the job's tables, without reading them."""
    found = []
    for name in (job.table, "brand_allow", "drop_list"):
        table = tables.read_table(spark, folder, name)
        files = table.inputFiles()
        if not files:  # a view over rows that no file holds
            found.append(table.semanticHash())
            continue
        meta = spark.read.format("binaryFile").load(files).select("path", "length", "modificationTime")
        found.append(meta.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first())
    return tuple(found)


def forget(spark: SparkSession, folder: str, job: JobSpec) -> None:
    """Drop what was fitted for a job on a folder, so that the next use fits anew."""
    fit = _memo_key(spark, folder, job)
    with _lock:
        for key in [k for k in _memo if k[0] == fit]:
            del _memo[key]


def memoised(spark: SparkSession, folder: str, job: JobSpec, what: str, build):
    key = (_memo_key(spark, folder, job), what)
    with _lock:
        if key in _memo:
            return _memo[key]
    value = build()
    with _lock:
        _memo[key] = value
    return value


def raw_table(spark: SparkSession, folder: str, job: JobSpec) -> DataFrame:
    return tables.read_table(spark, folder, job.table)


def job_lists(spark: SparkSession, folder: str, job: JobSpec) -> tuple[list[str], list[str]]:
    """The allow-list of category values and the job's deny-list."""
    return memoised(spark, folder, job, "lists", lambda: (
        tables.allowed_brands(spark, folder), tables.denied_columns(spark, folder, job.name)))


def model_rows(spark: SparkSession, folder: str, job: JobSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw training table -> model rows (bucketed category, label, fill, deny-list)."""
    allowed, deny = job_lists(spark, folder, job)
    return prepare.model_rows(raw_table(spark, folder, job), allowed, deny,
                              label=job.label, label_source=job.label_source,
                              label_kind=job.label_kind,
                              category_source=job.category_source, category=job.category, carry=carry)


def pool_rows(spark: SparkSession, folder: str, job: JobSpec, table: str = "scoring_pool",
              carry: tuple[str, ...] = ()) -> DataFrame:
    """An unlabelled table prepared like the job's training rows."""
    allowed, deny = job_lists(spark, folder, job)
    return prepare.model_rows_unlabelled(tables.read_table(spark, folder, table), allowed, deny,
                                         category_source=job.category_source,
                                         category=job.category, carry=carry)


def features(spark: SparkSession, folder: str, job: JobSpec) -> list[str]:
    rows = model_rows(spark, folder, job)
    return prepare.feature_names(rows, [job.key, job.label, job.category], job.index_col)


def encoders(spark: SparkSession, folder: str, job: JobSpec) -> PipelineModel:
    """Encoders fitted on all model rows (test rows included, as the job does)."""
    def fit():
        rows = model_rows(spark, folder, job)
        return encoding.fit_encoders(rows, features(spark, folder, job),
                                     category=job.category, index_col=job.index_col,
                                     max_categories=job.max_categories)
    return memoised(spark, folder, job, "encoders", fit)


def categorical_slots(spark: SparkSession, folder: str, job: JobSpec) -> dict[int, int]:
    """Slot -> number of categories for every recoded slot."""
    maps = encoding.category_maps(encoders(spark, folder, job))
    return {s: len(m) for s, m in maps.items()}


def with_split(rows: DataFrame, job: JobSpec) -> DataFrame:
    return sampling.with_split(rows, job.key, train_share=job.train_share, seed=job.seed)


def test_rows(spark: SparkSession, folder: str, job: JobSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    return sampling.test_side(model_rows(spark, folder, job, carry), job.key,
                              train_share=job.train_share, seed=job.seed)


def rebalanced(spark: SparkSession, folder: str, job: JobSpec) -> DataFrame:
    """Training side, with all of one class and a keyed sample of the other."""
    train_rows = sampling.train_side(model_rows(spark, folder, job), job.key,
                                     train_share=job.train_share, seed=job.seed)
    return sampling.rebalance(train_rows, job.key, job.label, job.keep_fractions, seed=job.seed)


def training_rows(spark: SparkSession, folder: str, job: JobSpec) -> DataFrame:
    """Rebalanced rows, encoded, with the watch flag when the job holds out rows."""
    rows = rebalanced(spark, folder, job)
    if job.fit_share is not None:
        rows = sampling.with_watch(rows, job.key, fit_share=job.fit_share, seed=job.seed)
    keep = [job.key, job.label] + (["is_watch"] if job.fit_share is not None else [])
    return encoding.encoded_arrays(encoders(spark, folder, job), rows, keep=keep)


def trained(spark: SparkSession, folder: str, job: JobSpec) -> TreeEnsemble:
    """The job's boosted ensemble, fitted once per application and folder."""
    def fit():
        return train(training_rows(spark, folder, job), key=job.key, label=job.label,
                     array_col="x", features=features(spark, folder, job),
                     categorical=categorical_slots(spark, folder, job), params=job.boost,
                     watch="is_watch" if job.fit_share is not None else None)
    return memoised(spark, folder, job, "trained", fit)


@dataclass
class Classifier:
    """Encoders plus trees: scores prepared (unencoded) rows."""

    encoders: PipelineModel
    ensemble: TreeEnsemble

    def score(self, rows: DataFrame, keep: list[str], probability: str = "probability",
              prediction: str = "prediction") -> DataFrame:
        enc = self.encoders.transform(rows)
        enc = enc.select(*keep, vector_to_array(F.col(encoding.INDEXED)).alias("x"))
        return self.ensemble.score(enc, "x", keep=keep, probability=probability,
                                   prediction=prediction)


def classifier(spark: SparkSession, folder: str, job: JobSpec) -> Classifier:
    return Classifier(encoders(spark, folder, job), trained(spark, folder, job))


def unlabelled_scores(clf: Classifier, rows: DataFrame, job: JobSpec, name: str) -> DataFrame:
    """One row per subscriber of prepared rows, whose copies are equal: key and probability."""
    return clf.score(rows.dropDuplicates([job.key]), keep=[job.key], probability=name).drop("prediction")


def scored_test_rows(spark: SparkSession, folder: str, job: JobSpec) -> DataFrame:
    """Test rows with class-1 probability and prediction (label kept as is)."""
    clf = classifier(spark, folder, job)
    return clf.score(test_rows(spark, folder, job), keep=[job.key, job.label])

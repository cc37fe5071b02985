"""Queries over the given tables: DuckDB check SQL, and the laws they promise."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from canopy.plans import job_a, job_b

SQL_DIR = os.path.join(os.path.dirname(job_a.__file__), "sql")
TABLES = ["subscriber_snapshot", "subscriber_flags", "scoring_pool", "brand_allow", "drop_list"]

ORACLES = {
    "job_a_bucket_brand": job_a.bucket_brand,
    "job_a_cast_label": job_a.cast_label,
    "job_a_label_audit": job_a.label_audit,
    "job_b_derive_label": job_b.derive_label,
    "job_b_flag_audit": job_b.flag_audit,
    "job_a_train_test_split": job_a.train_test_split,
    "job_a_split_class_counts": job_a.split_class_counts,
    "job_a_bernoulli_sample": job_a.bernoulli_sample,
    "job_a_rebalance_train": job_a.rebalance_train,
    "job_b_rebalance_train": job_b.rebalance_train,
    "job_a_class_counts": job_a.class_counts,
    "job_b_class_counts": job_b.class_counts,
    "job_a_validation_split": job_a.validation_split,
    "job_a_model_data": job_a.model_data,
    "job_b_model_data": job_b.model_data,
    "job_a_model_data_pool": job_a.model_data_pool,
    "job_a_drop_columns": job_a.drop_columns,
    "job_b_drop_columns": job_b.drop_columns,
    "job_a_fill_counts": job_a.fill_counts,
    "job_a_index_brand": job_a.index_brand,
    "job_b_index_brand": job_b.index_brand,
    "job_a_feature_slots": job_a.feature_slots,
    "job_b_feature_slots": job_b.feature_slots,
    "job_a_index_vector": job_a.index_vector,
    "job_b_index_vector": job_b.index_vector,
    "job_a_assemble_features": job_a.assemble_features,
    "job_a_encoded_features": job_a.encoded_features,
    "job_a_first_split": job_a.first_split,
    "job_a_check_model_input": job_a.check_model_input,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_model_rows_shape_and_fill(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = job_a.model_data(spark, folder)
    assert rows.columns[0] == "mbl_no" and rows.columns[-2:] == ["brand", "label"]
    numeric = [c for c, t in rows.dtypes if t in ("int", "bigint", "double") and c != "label"]
    bad = rows.where(F.greatest(*[F.col(c).isNull() | F.isnan(F.col(c)) for c in numeric]))
    assert bad.count() == 0
    raw = spark.read.parquet(os.path.join(folder, "subscriber_snapshot.parquet"))
    assert rows.count() == raw.count()
    b = job_b.model_data(spark, folder)
    assert b.columns[-2:] == ["brand", "newflag"] and "flag" not in b.columns


def test_feature_slots_count_and_label_absent(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a = [r.feature for r in job_a.feature_slots(spark, folder).orderBy("slot").collect()]
    b = [r.feature for r in job_b.feature_slots(spark, folder).orderBy("slot").collect()]
    assert len(a) == 49 and len(b) == 47
    assert a[-1] == b[-1] == "brand_index" and "label" not in a and "newflag" not in b


def test_brand_index_is_frequency_ranked_permutation(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = job_a.index_brand(spark, folder).collect()
    ranked = sorted(rows, key=lambda r: (-r.n_rows, [ord(ch) for ch in r.brand]))
    assert [r.brand_index for r in ranked] == [float(i) for i in range(len(rows))]
    assert len(rows) <= 52


def test_slot_recoding_indices(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    per_slot = {}
    for r in job_b.index_vector(spark, folder).collect():
        per_slot.setdefault(r.slot, []).append((r.value, r.category_index))
    for pairs in per_slot.values():
        idx = sorted(i for _, i in pairs)
        assert idx == list(range(len(pairs))) and len(pairs) <= 100
        zero = [i for v, i in pairs if v == 0.0]
        assert zero in ([], [0])


def test_assembled_rows_times_slots(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    long = job_a.assemble_features(spark, folder)
    n = job_a.model_data(spark, folder).count()
    assert long.count() == n * 49
    assert long.where(F.col("value").isNull() | F.isnan("value")).count() == 0


def test_split_does_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a = sorted(job_a.train_test_split(spark, folder).collect())
    b = sorted(job_a.train_test_split(spark, folder).repartition(5).collect())
    assert a == b


def test_check_model_input_roles(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    roles = {r.column_name: r for r in job_a.check_model_input(spark, folder).collect()}
    assert roles["mbl_no"].role == "id" and roles["label"].role == "label"
    assert roles["brand"].role == "category" and roles["brand_index"].slot == 48
    assert not [r for r in roles.values() if r.role == "rejected"]

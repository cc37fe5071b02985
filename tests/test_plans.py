"""Physical-plan properties the jobs rely on at scale."""

import os

from pyspark.sql import functions as F

from canopy.plans import job_a, job_b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(job_a.bucket_brand(spark, folder))
    assert "ReadSchema: struct<mbl_no:string,term_brand:string>" in plan
    plan = _plan(job_b.derive_label(spark, folder))
    assert "ReadSchema: struct<mbl_no:string,flag:int>" in plan


def test_filters_on_passed_through_columns_reach_the_scan(spark, data_root):
    # a filter on a zero-filled column cannot be pushed (the fill changes NULLs);
    # columns passed through unchanged keep pushdown
    folder = os.path.join(data_root, "sf0.001")
    rows = job_a.model_data(spark, folder).where(F.col("mbl_no") > "15").select("mbl_no", "label")
    plan = _plan(rows)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "mbl_no" in pushed
    assert "ReadSchema: struct<mbl_no:string,label:string>" in plan


def test_keyed_sampling_is_a_plain_filter(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(job_a.rebalance_train(spark, folder))
    assert "Sample" not in plan and "Exchange" not in plan

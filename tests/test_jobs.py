import os
from dataclasses import replace

from canopy.plans import jobs
from canopy.plans.presets import JOB_B
from canopy.session import fresh_path
from canopy.sources.tables import read_table


def test_fits_are_reused_only_for_equal_settings_and_files(spark):
    folder = fresh_path(spark, "tables")
    write = lambda name, n: spark.range(n).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    for name in (JOB_B.table, "brand_allow", "drop_list"):
        write(name, 3)
    fit = lambda job: jobs.memoised(spark, folder, job, "any", object)
    first = fit(JOB_B)
    assert fit(JOB_B) is first
    assert fit(replace(JOB_B, boost=replace(JOB_B.boost, rounds=7))) is not first
    write(JOB_B.table, 4)
    second = fit(JOB_B)
    assert second is not first
    jobs.forget(spark, folder, JOB_B)
    assert fit(JOB_B) is not second


def test_catalog_tables_and_views_are_read_by_name(spark):
    spark.range(5).createOrReplaceTempView("subscribers_view")
    assert read_table(spark, "catalog:", "subscribers_view").count() == 5

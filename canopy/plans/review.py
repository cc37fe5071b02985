"""Reviews around job A: which source columns deserve to be features, and where its scores hold.

Every function takes ``(spark, folder)``, as those of ``job_a`` do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions.columns import label_from_text
from canopy.operators import metrics, profile, sampling
from canopy.plans import job_a, jobs, reports


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values, distinct values and spread of every source column."""
    return profile.column_profiles(jobs.raw_table(spark, folder, job_a.JOB))


def column_strengths(rows: DataFrame, columns: list[str], label: str, is_test: str) -> dict[str, float]:
    """ROC AUC of each column alone on the test rows; a column that cannot be judged is left out.

    Numbers are scores themselves, missing ones as 0. Other values score the share of label 1
    among the training rows that hold them, or among all training rows if none does. All columns
    go through one shuffle of their distinct values. Whole numbers compare as doubles.
    """
    numeric = (T.IntegerType, T.LongType, T.DoubleType)
    cells = []
    for i, c in enumerate(columns):
        value, is_number = profile.known(rows, c), isinstance(rows.schema[c].dataType, numeric)
        cells.append(F.struct(
            F.lit(i).alias("slot"), F.lit(is_number).alias("is_number"),
            (F.coalesce(value.cast("double"), F.lit(0.0)) if is_number else F.lit(None).cast("double")).alias("number"),
            (F.lit(None) if is_number else value).cast("string").alias("text")))
    if not cells:
        return {}
    y, test = F.col("y"), F.col("test")
    values = (rows.select(F.col(label).alias("y"), F.col(is_test).alias("test"), F.explode(F.array(*cells)).alias("c"))
              .where(y.isin(0, 1) & (test | ~F.col("c.is_number")))
              .groupBy("c.slot", "c.is_number", "c.number", "c.text")
              .agg(F.count_if(~test).alias("seen"), F.count_if(~test & (y == 1)).alias("seen_pos"),
                   F.count_if(test & (y == 1)).alias("pos"), F.count_if(test & (y == 0)).alias("neg")))
    overall = rows.where(F.col(label).isin(0, 1) & ~F.col(is_test)).agg(F.avg(label)).first()[0]
    share = F.coalesce(F.expr("try_divide(seen_pos, seen)"), F.lit(overall).cast("double"))
    scores = (values.where("pos + neg > 0")
              .select("slot", F.when(F.col("is_number"), F.col("number")).otherwise(share).alias("score"), "pos", "neg")
              .where("score IS NOT NULL"))
    found = metrics.grouped_auc(scores, "slot", "score").where("auc IS NOT NULL").collect()
    return {columns[r.slot]: r.auc for r in found}


def screen_columns(spark: SparkSession, folder: str) -> DataFrame:
    """How well each source column alone predicts the label, denied columns included.

    A denied column of high strength may leak the label, or may have been denied needlessly.
    """
    job, raw = job_a.JOB, jobs.raw_table(spark, folder, job_a.JOB)
    _, denied = jobs.job_lists(spark, folder, job)
    names = [c for c in raw.columns if c not in (job.key, job.label_source)]
    sided = sampling.with_split(raw.withColumn("_y", label_from_text(job.label_source)), job.key, seed=job.seed,
                                train_share=job.train_share, u_col="_u", test_col="_is_test")
    auc = column_strengths(sided, names, "_y", "_is_test")
    rows = [(c, auc.get(c), max(auc[c], 1 - auc[c]) if c in auc else None, c in denied) for c in names]
    return spark.createDataFrame(rows, "column_name string, auc double, strength double, is_denied boolean")


def segment_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking quality and expected positives of job A's model by province, city and handset brand.

    ``expected_pos`` adds up probabilities with the downsampling of training undone: compare it
    with ``n_pos`` to see where the model promises too much or too little.
    """
    job = job_a.JOB
    kinds = ["prov_cd", "city_cd", job.category]
    rows = jobs.test_rows(spark, folder, job, carry=("prov_cd", "city_cd"))
    scored = jobs.classifier(spark, folder, job).score(rows, keep=[job.label, *kinds])
    segment = lambda kind, value: F.struct(F.lit(kind).alias("segment_kind"), value.cast("string").alias("segment"))
    segments = F.array(segment("all", F.lit("all")), *(segment(k, F.col(k)) for k in kinds))
    counts = (scored.where(F.col(job.label).isin(0, 1))
              .select(F.explode(segments).alias("of"), "probability", F.col(job.label).alias("y"))
              .groupBy("of", "probability").agg(F.count_if(F.col("y") == 1).alias("pos"),
                                                F.count_if(F.col("y") == 0).alias("neg")))
    real = reports.corrected_probability(F.col("probability"), job.keep_fractions[0], job.keep_fractions[1])
    counts = counts.withColumn("expected", real * (F.col("pos") + F.col("neg")))
    found = metrics.grouped_auc(counts, "of", "probability", F.sum("expected").alias("expected_pos"))
    return found.select("of.*", "n_pos", "n_neg", "auc", "expected_pos")

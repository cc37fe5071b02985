"""The corpus pipeline over a small folder of tables, with planted cases made up for the test."""

import os

import pytest

from canopy.session import fresh_path

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_drop_and_keep_what_they_should(spark, small):
    folder = fresh_path(spark, "tables")
    for name in ("benchmark", "labels"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    given = spark.read.parquet(os.path.join(small, "documents.parquet"))
    item = spark.read.parquet(os.path.join(small, "benchmark.parquet")).where("text IS NOT NULL").first().text
    copied = " ".join(f"apple{i} pear{i % 7}" for i in range(60))
    planted = [(10**6, copied), (10**6 + 1, copied + " more"), (10**6 + 2, f"Notes first. {item} Notes last."),
               (10**6 + 3, "Write to jo.doe@example.com soon."), (10**6 + 4, None), (10**6 + 5, "")]
    extra = spark.createDataFrame([(i, t, "en", "planted", len(t or "")) for i, t in planted],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    docs = given.unionByName(extra).selectExpr("*", "cast(doc_id AS string) AS row", "1 AS component_id")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))

    docs, ids = spark.read.parquet(os.path.join(folder, "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if name != "packing":
            assert out.columns == docs.columns
        at = fresh_path(spark, "stage")
        out.write.parquet(at)
        before, docs = docs, spark.read.parquet(at)
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.where("row <> cast(doc_id AS string)").count() == 0
    assert {10**6, 10**6 + 4, 10**6 + 5} <= ids["toxicity"]
    assert len(ids["near copies"] & {10**6, 10**6 + 1}) == 1
    assert 10**6 + 2 in ids["near copies"] and 10**6 + 2 not in ids["benchmark leaks"]
    text = before.where("doc_id = 1000003").first().text
    assert "jo.doe@example.com" not in text and text.startswith("Write to ")
    assert ids["packing"] == ids["personal data"] == ids["benchmark leaks"]

"""Column profiles, column screening and quality by segment, against plain Python."""

import dataclasses
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from canopy.operators import metrics, profile
from canopy.plans import job_a, jobs, review


@pytest.fixture(scope="module", autouse=True)
def short_fit():
    kept = job_a.JOB
    job_a.JOB = dataclasses.replace(kept, boost=dataclasses.replace(kept.boost, rounds=4, max_depth=4))
    yield
    job_a.JOB = kept


def pair_share(scores, labels):
    """The share of (1, 0) pairs where the 1 scores higher, ties half, by trying all pairs."""
    s, y = np.array(scores, float), np.array(labels)
    pos, neg = s[y == 1][:, None], s[y == 0]
    return float(((pos > neg) + (pos == neg) / 2).mean()) if pos.size and neg.size else None


def same(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))


def test_profile_of_odd_columns(spark):
    rows = [(None, "", None, 1), (float("nan"), " ", None, 2), (-0.0, "é", None, 2), (0.0, "é", None, 3), (2.5, None, None, 9)]
    df = spark.createDataFrame(rows, "`a.b` double, t string, none int, n long")
    got = {r.column_name: tuple(r)[1:] for r in profile.column_profiles(df).collect()}
    assert got == {"a.b": (2, 2, 0.0, 0.0, 0.0, 2.5, 2.5), "t": (1, 4, *[None] * 5),
                   "none": (5, 0, *[None] * 5), "n": (0, 4, 1.0, 2.0, 2.0, 3.0, 9.0)}
    empty = profile.column_profiles(df.limit(0)).collect()
    assert all(tuple(r)[1:] == (0, 0, *[None] * 5) for r in empty) and len(empty) == 4


def test_profile_of_the_source(spark, medium):
    table = spark.read.parquet(os.path.join(medium, "subscriber_snapshot.parquet"))
    frame, kinds = table.toPandas(), dict(table.dtypes)
    got = review.source_profile(spark, medium).collect()
    assert [r.column_name for r in got] == table.columns
    for r in got:
        values = frame[r.column_name].dropna()
        distinct = values.nunique()
        assert r.n_missing == len(frame) - len(values)
        assert r.n_distinct == distinct if distinct <= 100 else abs(r.n_distinct - distinct) <= 0.05 * distinct
        if kinds[r.column_name] not in ("int", "bigint", "double") or not len(values):
            assert r.min_value is r.q50 is r.max_value is None
            continue
        assert (r.min_value, r.max_value) == (values.min(), values.max())
        for k, q in ((25, r.q25), (50, r.q50), (75, r.q75)):
            below, upto, n = (values < q).sum(), (values <= q).sum(), len(values)
            slack = 0.01 * n + 1
            assert below < upto and below + 1 <= k * n / 100 + slack and upto >= k * n / 100 - slack


def test_screening_equals_all_pairs(spark, small):
    raw = spark.read.parquet(os.path.join(small, "subscriber_snapshot.parquet"))
    label = {r.mbl_no: r.label for r in job_a.cast_label(spark, small).collect()}
    test = {r.mbl_no: r.is_test for r in job_a.train_test_split(spark, small).collect()}
    rows = [r for r in raw.collect() if label[r.mbl_no] in (0, 1)]
    got = {r.column_name: r for r in review.screen_columns(spark, small).collect()}
    assert list(got) == [c for c in raw.columns if c not in ("mbl_no", "label")]
    overall = np.mean([label[r.mbl_no] for r in rows if not test[r.mbl_no]])
    for name, kind in raw.dtypes:
        if name not in got:
            continue
        seen = defaultdict(list)
        for r in rows:
            if not test[r.mbl_no]:
                seen[r[name]].append(label[r.mbl_no])
        number = lambda v: 0.0 if v is None or v != v else v
        score = number if kind in ("int", "bigint", "double") else lambda v: np.mean(seen[v]) if v in seen else overall
        judged = [r for r in rows if test[r.mbl_no]]
        auc = pair_share([score(r[name]) for r in judged], [label[r.mbl_no] for r in judged])
        assert same(got[name].auc, auc), name
        assert same(got[name].strength, max(auc, 1 - auc))
    assert {r.is_denied for r in got.values()} == {True, False}


def test_columns_without_training_rows_or_a_class(spark):
    schema = "t string, n int, y int, test boolean"
    df = spark.createDataFrame([("a", 1, 0, True), ("b", 2, 1, True), (None, None, 1, True), ("a", 5, None, True)], schema)
    assert review.column_strengths(df, ["t", "n"], "y", "test") == {"n": 0.5}
    assert review.column_strengths(df.where("y = 1"), ["t", "n"], "y", "test") == {}
    assert review.column_strengths(df.limit(0), ["t", "n"], "y", "test") == {}


def test_segments_equal_all_pairs(spark, small):
    rows = jobs.test_rows(spark, small, job_a.JOB, carry=("prov_cd", "city_cd"))
    keep = ["label", "prov_cd", "city_cd", "brand"]
    scored = [r for r in jobs.classifier(spark, small, job_a.JOB).score(rows, keep=keep).collect() if r.label in (0, 1)]
    groups = defaultdict(list)
    for r in scored:
        for kind in ("all", "prov_cd", "city_cd", "brand"):
            groups[kind, "all" if kind == "all" else r[kind]].append(r)
    got = {(r.segment_kind, r.segment): r for r in review.segment_quality(spark, small).collect()}
    assert got.keys() == groups.keys()
    for key, members in groups.items():
        labels, p = [r.label for r in members], np.array([r.probability for r in members])
        odds = p / (1 - p) * 0.3
        assert (got[key].n_pos, got[key].n_neg) == (sum(labels), len(labels) - sum(labels))
        assert same(got[key].auc, pair_share(p, labels))
        assert math.isclose(got[key].expected_pos, (odds / (1 + odds)).sum(), rel_tol=1e-9)
    assert same(got["all", "all"].auc, metrics.exact_auc(job_a.score_test(spark, small), "probability", "label")[0])

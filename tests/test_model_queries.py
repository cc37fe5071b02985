"""Queries that need a trained model, with one short fit for each job."""

import dataclasses
import itertools
import math
import os
import random

import numpy as np
import pytest

from canopy.operators import trees
from canopy.plans import  job_a, job_b, jobs


@pytest.fixture(scope="module", autouse=True)
def short_fits():
    """The presets with few and shallow trees."""
    kept = job_a.JOB, job_b.JOB
    job_a.JOB = dataclasses.replace(job_a.JOB, boost=dataclasses.replace(job_a.JOB.boost, rounds=4, max_depth=4))
    job_b.JOB = dataclasses.replace(job_b.JOB, boost=dataclasses.replace(job_b.JOB.boost, rounds=3, max_depth=3))
    yield
    job_a.JOB, job_b.JOB = kept


def test_reasons_add_up_to_the_score(spark, small):
    rows = job_a.score_reasons_pool(spark, small).collect()
    assert {c for c in rows[0].asDict()} == {"mbl_no", "slot", "feature", "contribution", "base_margin"}
    total, seen = {}, {}
    for r in rows:
        total[r.mbl_no] = total.get(r.mbl_no, r.base_margin) + r.contribution
        seen.setdefault(r.feature, []).append(r.contribution)
    p = {r.mbl_no: r.probability for r in job_a.score_export_pool(spark, small).collect()}
    assert total.keys() == p.keys() and len(rows) == len(p) * len(jobs.features(spark, small, job_a.JOB))
    assert all(math.isclose(total[k], math.log(v / (1 - v)), abs_tol=1e-9) for k, v in p.items())
    used = {r.feature for r in job_a.importance_splits(spark, small).collect()}
    assert all(not any(v) for f, v in seen.items() if f not in used) and any(seen["cm_arpu"])


def test_credits_follow_the_path():
    leaf = lambda n, d, v, c: trees.Node(node=n, depth=d, value=v, cover=c)
    tree = [trees.Node(node=0, depth=0, slot=0, threshold=0.0, left=1, right=2, cover=4.0), leaf(1, 1, 1.0, 1.0),
            trees.Node(node=2, depth=1, slot=1, threshold=0.0, left=3, right=4, cover=3.0), leaf(3, 2, 2.0, 1.0), leaf(4, 2, 5.0, 2.0)]
    model = trees.TreeEnsemble(features=["a", "b"], base_margin=0.0, trees=[tree])
    expected = trees.expectations(model)
    assert np.allclose(expected, [3.25, 1.0, 4.0, 2.0, 5.0])
    found = trees.credits(model.flat_arrays(), expected, np.array([[-1.0, 9.0], [1.0, -1.0], [1.0, 1.0]]))
    assert np.allclose(found, [[-2.25, 0.0], [0.75, -2.0], [0.75, 1.0]])


def test_early_stopping_on_log_loss(spark, small):
    rows = job_b.early_stopping(spark, small).collect()
    losses = [r.watch_log_loss for r in rows]
    assert [r.round for r in rows] == [1, 2, 3] and [r.is_best for r in rows].index(True) == losses.index(min(losses))

import math
import random

import pytest

from canopy.operators import metrics


def _counts(spark, rows):
    df = spark.createDataFrame(rows, "label int, prediction int")
    return metrics.confusion_counts(df, "label")


def test_confusion_counts_and_precision_recall(spark):
    rows = [(1, 1)] * 3 + [(0, 1)] + [(0, 0)] * 4 + [(1, 0)] * 2 + [(None, 1)]
    c = _counts(spark, rows)
    assert tuple(c.first()) == (3, 1, 4, 2)
    pr = metrics.precision_recall(c).first()
    assert pr.precision == pytest.approx(0.75) and pr.recall == pytest.approx(0.6)


def test_precision_null_without_predicted_positives(spark):
    pr = metrics.precision_recall(_counts(spark, [(1, 0), (0, 0)])).first()
    assert pr.precision is None and pr.recall == 0.0


def test_confusion_matrix_null_cells_and_null_label(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (None, 0)], "label int, prediction int")
    got = {r.label: (r.pred_0, r.pred_1) for r in metrics.confusion_matrix(df, "label").collect()}
    assert got == {1: (1, 1), 0: (1, None), None: (1, None)}


def test_exact_auc_hand_case(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    auc, p, n = metrics.exact_auc(df, "s", "y")
    assert auc == pytest.approx(0.875) and (p, n) == (2, 2)


def test_exact_auc_empty_class_is_none(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, y int")
    assert metrics.exact_auc(df, "s", "y")[0] is None


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_brute_force_with_ties(spark):
    rng = random.Random(7)
    rows = [(float(rng.randint(0, 30)), rng.random() < 0.3) for _ in range(600)]
    rows = [(s, int(y)) for s, y in rows] + [(1.0, 2), (None, 1)]
    df = spark.createDataFrame(rows, "s double, y int").repartition(5)
    auc, _, _ = metrics.exact_auc(df, "s", "y")
    clean = [(s, y) for s, y in rows if s is not None and y in (0, 1)]
    assert auc == pytest.approx(_brute_auc(clean), abs=1e-12)


def test_approx_auc_within_bound(spark):
    rng = random.Random(3)
    rows = [(rng.gauss(0, 1) + (0.8 if y else 0.0), int(y))
            for y in (rng.random() < 0.2 for _ in range(5000))]
    rows += [(0.0, 0)] * 800 + [(0.0, 1)] * 200
    df = spark.createDataFrame(rows, "s double, y int")
    exact, p, n = metrics.exact_auc(df, "s", "y")
    approx, p2, n2 = metrics.approx_auc(df, "s", "y", max_thresholds=1000)
    assert (p, n) == (p2, n2)
    assert abs(exact - approx) <= 0.005


def test_auc_does_not_depend_on_partitions(spark):
    rng = random.Random(5)
    rows = [(float(rng.randint(0, 200)), int(rng.random() < 0.4)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "s double, y int").repartition(3)
    expected = (_brute_auc(rows), sum(y for _, y in rows), sum(1 - y for _, y in rows))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for parts in ("1", "7", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            assert metrics.exact_auc(df, "s", "y") == pytest.approx(expected, abs=1e-12)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_log_loss_of_log_odds(spark):
    rows = [(0.0, 1), (2.0, 1), (-900.0, 0), (3.0, 0), (None, 1), (1.0, None), (1.0, 5)]
    got = metrics.log_loss(spark.createDataFrame(rows, "m double, y int"), "m", "y")
    assert got == pytest.approx((math.log(2) + math.log1p(math.exp(-2)) + 3 + math.log1p(math.exp(-3))) / 4)
    assert metrics.log_loss(spark.createDataFrame([], "m double, y int"), "m", "y") is None


def test_lift_table_and_corrected_probability(spark):
    from pyspark.sql import functions as F

    from canopy.plans import reports
    rng = random.Random(8)
    rows = [(rng.random(), None) for _ in range(1000)]
    rows = [(s, int(rng.random() < s)) for s, _ in rows]
    df = spark.createDataFrame(rows, "p double, y int")
    lift = reports.lift_table(spark, df, "p", "y").collect()
    assert len(lift) == 10 and sum(r.n_rows for r in lift) == 1000
    assert lift[0].lift > 1.0 > lift[-1].lift and lift[-1].cum_pos_share == pytest.approx(1.0)
    assert all(a.min_score >= b.max_score for a, b in zip(lift, lift[1:]))
    out = df.select(reports.corrected_probability(F.lit(0.5), 0.3, 1.0).alias("c")).first().c
    assert out == pytest.approx(0.3 / 1.3)


def test_threshold_sweep_equals_direct_counts(spark):
    rows = [(i % 3 if i % 3 < 2 else None, p / 200) for i, p in enumerate(list(range(201)) + [58, 58, 14, 114])]
    got = {r.cutoff_pct: r for r in metrics.threshold_sweep(
        spark.createDataFrame(rows, "y int, probability double"), "y").collect()}
    assert sorted(got) == list(range(1, 100))
    for c, r in got.items():
        tp, fp = (sum(1 for y, p in rows if y == k and p > c / 100) for k in (1, 0))
        pos, neg = (sum(1 for y, _ in rows if y == k) for k in (1, 0))
        assert (r.tp, r.fp, r.tn, r.fn) == (tp, fp, neg - fp, pos - tp)
        assert r.recall == tp / pos and r.precision == (tp / (tp + fp) if tp + fp else None)
    empty = metrics.threshold_sweep(spark.createDataFrame([], "y int, probability double"), "y").collect()
    assert len(empty) == 99 and all(r.tp == 0 and r.recall is None for r in empty)

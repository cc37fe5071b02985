import math
import pickle
import random

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from canopy.operators import boosting, histograms, metrics
from canopy.operators.boosting import BoostParams, EarlyStop, goss_weights, train
from canopy.operators.binning import binned, slot_edges
from canopy.operators.histograms import Draw, node_histograms, pack, partial_tree
from canopy.operators.trees import TreeEnsemble, walk


def _frame(spark, xs, ys, parts=1):
    rows = [(f"k{i:04d}", int(y), [float(v) for v in x]) for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(rows, "mbl_no string, label int, x array<double>").repartition(parts)


def test_single_split_hand_case(spark):
    xs = [[float(v)] for v in range(1, 9)]
    ys = [1 if v > 4 else 0 for v in range(1, 9)]
    params = BoostParams(rounds=1, max_depth=1, reg_lambda=1.0, learning_rate=0.1,
                         min_child_hessian=1.0)
    model = train(_frame(spark, xs, ys), key="mbl_no", label="label", array_col="x",
                  features=["x"], categorical={}, params=params)
    root, left, right = model.trees[0]
    assert root.threshold == 4.0 and root.gain == pytest.approx(4.0)
    assert left.value == pytest.approx(-0.1) and right.value == pytest.approx(0.1)
    probs = sorted({round(r.probability, 6) for r in model.score(_frame(spark, xs, ys)).collect()})
    assert probs == [0.475021, 0.524979]


def _random_hist(rng, nodes, slots, bins):
    cells = []
    for n in nodes:
        for s in slots:
            for b in rng.sample(range(bins), rng.randint(1, bins)):
                c = rng.randint(1, 30)
                g = int(rng.uniform(-c, c) * boosting.SCALE / 2)
                h = int(c * 0.25 * boosting.SCALE * rng.uniform(0.5, 1.0))
                cells.append((n, s, b, g, h, c))
    return cells


def _packed(spark, bins, y, margin, parts):
    rows = [(f"k{i // 2}", [int(v) for v in b], float(t), float(m)) for i, (b, t, m) in enumerate(zip(bins, y, margin))]
    return pack(spark.createDataFrame(rows, "key string, bins array<int>, y double, margin double"), parts)


def test_histograms_equal_sums_over_rows(spark, monkeypatch):
    rng = np.random.default_rng(8)
    bins, y, margin = rng.integers(0, 6, (300, 3)), rng.integers(0, 2, 300), rng.normal(size=300)
    # the root splits slot 0 by a set, its right child slot 1 by a threshold
    tree = partial_tree([0, -1, 1, -1, -1], [0, 0, 2, 0, 0], [1, 0, 3, 0, 0], [2, 0, 4, 0, 0],
                        [[1, 4], None, None, None, None], 2)
    starts, draw = np.array([0, 6, 13, 20]), Draw(5, 0.5, 8.0)
    for parts in (1, 7):
        blocks = _packed(spark, bins, y, margin, parts)
        expected = {}
        for block in blocks.collect():
            weight, p = histograms.weights(block, draw), 1 / (1 + np.exp(-block.margin))
            node = np.where(np.isin(block.bins[:, 0], [1, 4]), 1, np.where(block.bins[:, 1] <= 2, 3, 4))
            for i in np.flatnonzero((node != 3) & (weight > 0)):
                for s in (0, 2):
                    cell = expected.setdefault([1, 4].index(node[i]) * 20 + starts[s] + block.bins[i, s], [0, 0, 0])
                    cell[0] += round(8.0 * (p[i] - block.y[i]) * boosting.SCALE)
                    cell[1] += round(8.0 * p[i] * (1 - p[i]) * boosting.SCALE)
                    cell[2] += 1
        for direct in (0, 10**6):  # summed by a shuffle, and by the driver
            monkeypatch.setattr(histograms, "DIRECT_CELLS", direct)
            got = node_histograms(blocks, tree, [1, 4], [0, 2], starts, draw)
            assert {int(c[0]): c[1:].tolist() for c in got.T} == expected and len(set(got[0])) == got.shape[1]


def test_row_weights_follow_gradients(spark):
    """The top share weighs 1 in full, whatever the partitioning; the rest is drawn by key."""
    rng = np.random.default_rng(3)
    bins, y = rng.integers(0, 3, (2000, 1)), rng.integers(0, 2, 2000)
    for margin in (rng.normal(size=2000), np.zeros(2000)):
        seen = []
        for parts in (1, 5):
            blocks = _packed(spark, bins, y, margin, parts)
            draw = histograms.top_gradients(blocks, 400, Draw(9, 0.125, 8.0))
            rows = []
            for b in blocks.collect():
                rows += zip(np.abs(histograms.gradients(b)[0]), histograms.weights(b, draw), b.key)
            rows.sort(key=lambda r: r[0])
            seen.append(rows)
            top = [w for _, w, _ in rows if w not in (0.0, 8.0)]
            assert 399 <= len(top) <= 401
            if margin.any():
                assert all(w not in (0.0, 8.0) for _, w, _ in rows[1601:])
            drawn = sum(w == 8.0 for _, w, _ in rows)
            assert abs(drawn - 200) < 60
        assert sorted(seen[0]) == sorted(seen[1])


def test_trees_use_their_drawn_slots_and_rows(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 10)).round(2)
    y = (x.sum(1) + rng.normal(size=600) > 0).astype(int)

    def fit(**settings):
        return train(_frame(spark, x.tolist(), y.tolist(), 3), key="mbl_no", label="label", array_col="x",
                     features=list("abcdefghij"), categorical={}, params=BoostParams(rounds=6, max_depth=3, **settings))

    model = fit(feature_share=0.7, row_share=0.5)
    assert all(len(a) == 7 for a in model.allowed_slots) and len(set(map(tuple, model.allowed_slots))) > 1
    for nodes, allowed in zip(model.trees, model.allowed_slots):
        assert {n.slot for n in nodes if not n.is_leaf} <= set(allowed)
        assert 230 < nodes[0].rows < 370
    assert len({nodes[0].rows for nodes in model.trees}) > 1
    sampled, whole = fit(goss=(0.2, 0.1), goss_warmup=2), fit()
    assert [t[0].rows for t in sampled.trees[:2]] == [600, 600]
    assert all(150 < t[0].rows < 210 for t in sampled.trees[2:])
    assert all(abs(t[0].cover - w[0].cover) < 0.35 * w[0].cover for t, w in zip(sampled.trees, whole.trees))
    margin = walk(sampled.flat_arrays(), x)
    assert ((margin > 0) == y).mean() > 0.75


def test_watch_metrics_equal_their_definitions(spark, monkeypatch):
    rng = np.random.default_rng(7)
    y, margin = rng.integers(0, 2, 400), rng.normal(size=400).round(1)
    blocks = _packed(spark, np.zeros((400, 1)), y, margin, 3)
    better = np.sign(margin[y == 1][:, None] - margin[y == 0]) / 2 + 0.5
    assert metrics.block_auc(blocks, 400) == pytest.approx(better.mean())
    monkeypatch.setattr(metrics, "DIRECT_ROWS", 1)
    assert metrics.block_auc(blocks, 400) == pytest.approx(better.mean())
    p = 1 / (1 + np.exp(-margin))
    assert metrics.block_log_loss(blocks, 400) == pytest.approx(-np.log(np.where(y == 1, p, 1 - p)).mean())


def test_a_level_in_several_passes_gives_the_same_trees(spark, monkeypatch):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(300, 3)).round(1)
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    fit = lambda: train(_frame(spark, x.tolist(), y.tolist()), key="mbl_no", label="label", array_col="x",
                        features=list("abc"), categorical={}, params=BoostParams(rounds=2, max_depth=4))
    whole = fit()
    monkeypatch.setattr(boosting, "CELLS_PER_PASS", 1)
    assert fit().to_json() == whole.to_json()


@pytest.fixture
def sent(monkeypatch):
    """Bytes that each collected result of packed rows takes."""
    sizes, collect = [], RDD.collect

    def measured(rdd):
        found = collect(rdd)
        sizes.append(len(pickle.dumps(found)))
        return found

    monkeypatch.setattr(RDD, "collect", measured)
    return sizes


def _blocks(spark, bins, y, margin, parts):
    key = np.arange(len(y)).astype(np.uint64)
    return spark.sparkContext.parallelize([histograms.Block(*v) for v in zip(*(
        np.array_split(a, parts) for a in (bins, np.asarray(y, float), key, margin)))], parts)


def test_only_best_splits_reach_the_driver(spark, sent, monkeypatch):
    rng = np.random.default_rng(14)
    bins = rng.integers(0, 200, (6000, 6))
    y = ((bins[:, 0] > 90) == (bins[:, 1] > 40)) ^ (rng.random(6000) < 0.2)

    def grow(parts):
        return boosting.grow_tree(_blocks(spark, bins, y, np.zeros(6000), parts), BoostParams(max_depth=6),
                                  allowed=range(6), set_slots=[], starts=np.arange(7) * 200,
                                  edges={s: list(range(200)) for s in range(6)})[0]

    trees = []
    # all levels by histograms, small nodes by their rows, and one partition
    for below, parts in (((0, 0), 6), ((0, 1000), 6), ((10**6, 10**6), 6), ((0, 0), 1)):
        monkeypatch.setattr(boosting, "ROWS_BELOW_NODE", below)
        sent.clear()
        trees.append([n.__dict__ for n in grow(parts)])
        assert sum(sent) < 150_000
    assert len(trees[0]) > 50 and all(t == trees[0] for t in trees)


def test_leaf_budget_and_sets_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(17)
    bins = rng.integers(0, 30, (5000, 4))
    y = (bins[:, 0] % 3 == 0) ^ (bins[:, 1] > 12) ^ (rng.random(5000) < 0.1)
    params = BoostParams(max_depth=7, max_leaves=6, set_splits=True, min_data_per_group=20, min_child_rows=20)
    trees = []
    for parts in (1, 6):
        blocks = _blocks(spark, bins, y, np.linspace(-1, 1, 5000), parts)
        draw = histograms.top_gradients(blocks, 1000, Draw(3, 0.5, 2.0))
        nodes, _ = boosting.grow_tree(blocks, params, allowed=[0, 1, 3], set_slots=[0, 3], starts=np.arange(5) * 30,
                                      edges={s: list(range(30)) for s in (1, 2)}, draw=draw)
        trees.append([n.__dict__ for n in nodes])
    assert trees[0] == trees[1] and sum(n["slot"] < 0 for n in trees[0]) == 6
    assert any(n["left_categories"] for n in trees[0])


def test_edges_and_small_bins_over_partitions(spark):
    rng = np.random.default_rng(19)
    x = np.stack([rng.integers(-3, 4, 3000) / 2, rng.normal(size=3000), rng.integers(0, 6, 3000)], 1)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "id int, x array<double>").repartition(7)
    edges = slot_edges(rows, "x", 3, {2: 6})
    assert edges[0] == [-1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5] and 200 < len(edges[1]) <= 255 and 2 not in edges
    found = binned(rows, "x", 3, edges, {2: 6}, keep=["id"])
    assert found.schema["bins"].dataType.simpleString() == "array<smallint>"
    expected = np.stack([np.searchsorted(edges[0], x[:, 0]), np.searchsorted(edges[1], x[:, 1]), x[:, 2]], 1)
    assert [r.bins for r in found.orderBy("id").collect()] == expected.astype(int).tolist()


def test_small_nodes_under_a_leaf_budget_take_no_job_per_level(spark, sent, monkeypatch):
    rng = np.random.default_rng(18)
    bins = rng.integers(0, 60, (8000, 5))
    y = ((bins[:, 0] > 20) == (bins[:, 1] > 35)) ^ (bins[:, 2] % 4 == 0) ^ (rng.random(8000) < 0.1)
    blocks = _blocks(spark, bins, y, np.zeros(8000), 6)
    trees, jobs = [], []
    # every level by histograms, some nodes by their rows, and all below the root
    for below in ((0, 0), (2000, 2000), (10**6, 10**6)):
        monkeypatch.setattr(boosting, "ROWS_BELOW_NODE", below)
        sent.clear()
        nodes, _ = boosting.grow_tree(blocks, BoostParams(max_depth=8, max_leaves=12, set_splits=True), allowed=range(5),
                                      set_slots=[2], starts=np.arange(6) * 60, edges={s: list(range(60)) for s in (0, 1, 3, 4)})
        trees.append([n.__dict__ for n in nodes])
        jobs.append(len(sent))
    assert trees[0] == trees[1] == trees[2] and sum(n["slot"] < 0 for n in trees[0]) == 12
    assert jobs[2] == 2 < jobs[0]


def test_auc_of_many_rows_sends_few_numbers(spark, sent):
    rng = np.random.default_rng(15)
    y, margin = rng.integers(0, 2, 30_000), rng.normal(size=30_000).round(3)
    got = metrics.block_auc(_blocks(spark, np.zeros((30_000, 1)), y, margin, 5), 30_000)
    assert sum(sent) < 50_000
    low, high = (np.searchsorted(np.sort(margin[y == 0]), margin[y == 1], side) for side in ("left", "right"))
    assert got == (low + high).sum() / 2 / (y.sum() * (1 - y).sum())


def test_top_gradients_send_few_numbers(spark, sent):
    margin = np.random.default_rng(16).normal(size=100_000)
    blocks = _blocks(spark, np.zeros((100_000, 1)), np.zeros(100_000), margin, 5)
    draw = histograms.top_gradients(blocks, 20_000, Draw(3, 0.0, 8.0))
    assert sum(sent) < 1_000_000
    top = np.concatenate([histograms.weights(b, draw) for b in blocks.collect()]) > 0
    assert top.sum() == 20_000 and margin[top].min() >= margin[~top].max()


def _brute_tree(x, y, depth, lam, rate, min_h):
    """Exact greedy depth-wise tree at margin 0 over distinct values (test oracle)."""
    g, h = 0.5 - y, np.full(len(y), 0.25)
    out = []

    def grow(idx, d):
        G, H = g[idx].sum(), h[idx].sum()
        best = None
        if d < depth:
            for s in range(x.shape[1]):
                for v in np.unique(x[idx, s])[:-1]:
                    left = idx[x[idx, s] <= v]
                    right = idx[x[idx, s] > v]
                    gl, hl = g[left].sum(), h[left].sum()
                    gain = gl * gl / (hl + lam) + (G - gl) ** 2 / (H - hl + lam) - G * G / (H + lam)
                    if hl >= min_h and H - hl >= min_h and gain > 1e-12 and (
                            best is None or gain > best[0] * (1 + 1e-12)):
                        best = (gain, s, v, left, right)
        if best is None:
            out.append(("leaf", d, round(-rate * G / (H + lam), 9)))
            return
        out.append(("split", d, best[1], float(best[2]), round(best[0], 6)))
        grow(best[3], d + 1)
        grow(best[4], d + 1)

    grow(np.arange(len(y)), 0)
    return out


def _as_preorder(nodes):
    by_id = {n.node: n for n in nodes}
    out = []

    def visit(i):
        n = by_id[i]
        if n.is_leaf:
            out.append(("leaf", n.depth, round(n.value, 9)))
        else:
            out.append(("split", n.depth, n.slot, float(n.threshold), round(n.gain, 6)))
            visit(n.left)
            visit(n.right)

    visit(0)
    return out


def test_matches_brute_force_builder(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 6, size=(120, 3)).astype(float)
    y = ((x[:, 0] + x[:, 1] > 5) ^ (rng.random(120) < 0.1)).astype(int)
    params = BoostParams(rounds=1, max_depth=3, min_child_hessian=1.0)
    model = train(_frame(spark, x.tolist(), y.tolist()), key="mbl_no", label="label",
                  array_col="x", features=["a", "b", "c"], categorical={}, params=params)
    assert _as_preorder(model.trees[0]) == _brute_tree(x, y, 3, 1.0, 0.1, 1.0)


def test_trees_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(300, 4)).round(2)
    y = (x[:, 0] - x[:, 2] > 0.2).astype(int)
    params = BoostParams(rounds=3, max_depth=3, feature_share=0.75, seed=3)
    a = train(_frame(spark, x.tolist(), y.tolist(), 1), key="mbl_no", label="label", array_col="x",
              features=list("abcd"), categorical={}, params=params)
    b = train(_frame(spark, x.tolist(), y.tolist(), 6), key="mbl_no", label="label", array_col="x",
              features=list("abcd"), categorical={}, params=params)
    assert a.to_json() == b.to_json()


def test_leaf_budget_depth_cap_and_set_splits(spark):
    rng = np.random.default_rng(2)
    cat = rng.integers(0, 6, size=400)
    num = rng.normal(size=400).round(3)
    y = (np.isin(cat, [1, 4]) ^ (num > 0.5)).astype(int)
    x = np.stack([cat, num], axis=1)
    params = BoostParams(rounds=4, max_depth=4, max_leaves=5, set_splits=True,
                         min_child_rows=10, min_child_hessian=0.001, base_margin="log_odds",
                         min_data_per_group=20)
    model = train(_frame(spark, x.tolist(), y.tolist(), 3), key="mbl_no", label="label",
                  array_col="x", features=["cat", "num"], categorical={0: 6}, params=params)
    assert len(model.trees) == 4
    for nodes in model.trees:
        assert sum(n.is_leaf for n in nodes) <= 5
        assert max(n.depth for n in nodes) <= 4
        for n in nodes:
            if not n.is_leaf:
                assert n.gain > 0
    assert any(n.left_categories for nodes in model.trees for n in nodes)


def _leaf_at_a_time(gains, children, budget):
    leaves, chosen = {0}, []
    while len(leaves) < budget:
        cands = [n for n in leaves if gains.get(n)]
        if not cands:
            break
        n = max(cands, key=lambda v: (gains[v], -v))
        chosen.append(n)
        leaves.remove(n)
        leaves |= set(children[n])
    return sorted(chosen)


def test_level_replay_equals_leaf_at_a_time():
    rng = random.Random(1)
    for _ in range(300):
        gains, children, nxt = {}, {}, 1
        frontier = [0]
        depth = {0: 0}
        budget = rng.randint(2, 12)
        known = {}
        chosen = []
        while frontier:
            for n in frontier:
                g = rng.random() if rng.random() < 0.85 and depth[n] < 6 else None
                gains[n] = g
                known[n] = {"gain": g} if g else None
                if g:
                    children[n] = (nxt, nxt + 1)
                    depth[nxt] = depth[nxt + 1] = depth[n] + 1
                    nxt += 2
            chosen = boosting._replay(known, children, budget)
            frontier = [c for n in chosen for c in children[n] if c not in known]
        assert sorted(chosen) == _leaf_at_a_time(gains, children, budget)


def test_goss_top_set_and_weights(spark):
    rows = [(f"k{i:03d}", float(i) / 100.0) for i in range(100)]
    df = spark.createDataFrame(rows, "mbl_no string, grad double").repartition(4)
    out = goss_weights(df, grad="grad", key="mbl_no", top_share=0.2, other_share=0.1,
                       salt="t").collect()
    top = [r for r in out if r.w == 1.0]
    assert sorted(r.grad for r in top) == [i / 100.0 for i in range(80, 100)]
    others = [r for r in out if r.w not in (0.0, 1.0)]
    assert all(r.w == pytest.approx(8.0) for r in others)
    assert abs(len(others) - 10) <= 4 * math.sqrt(80 * 0.125 * 0.875) + 1


def test_goss_exact_count_under_ties(spark):
    rows = [(f"k{i:03d}", 0.5 if i % 3 else 0.2) for i in range(90)]
    df = spark.createDataFrame(rows, "mbl_no string, grad double").repartition(3)
    out = goss_weights(df, grad="grad", key="mbl_no", top_share=0.2, other_share=0.1, salt="t")
    assert out.where(F.col("w") == 1.0).count() == 18


def test_early_stop_rule():
    stop = EarlyStop(3)
    flags = [stop.update(r, v) for r, v in enumerate([0.70, 0.80, 0.79, 0.80, 0.78], start=1)]
    assert flags == [False, False, False, False, True] and stop.best == 2


def test_scoring_walk_matches_training_margins(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 3)).round(2)
    y = (x[:, 0] > 0).astype(int)
    params = BoostParams(rounds=3, max_depth=3)
    model = train(_frame(spark, x.tolist(), y.tolist()), key="mbl_no", label="label",
                  array_col="x", features=list("abc"), categorical={}, params=params)
    margins = walk(model.flat_arrays(), x)
    again = TreeEnsemble.from_json(model.to_json())
    assert np.allclose(walk(again.flat_arrays(), x), margins)
    scored = {r.mbl_no: r.probability for r in model.score(_frame(spark, x.tolist(), y.tolist())).collect()}
    probs = 1 / (1 + np.exp(-margins))
    assert all(abs(scored[f"k{i:04d}"] - probs[i]) < 1e-12 for i in range(200))


def test_sibling_subtraction_gives_the_same_tree(spark):
    rng = np.random.default_rng(12)
    bins = rng.integers(0, 60, (400, 4))
    y = ((bins[:, 0] > 30) == (bins[:, 1] > 30)) ^ (rng.random(400) < 0.1)
    blocks, starts = _packed(spark, bins, y, np.zeros(400), 2), np.arange(5) * 60
    grow = lambda subtract: boosting.grow_tree(
        blocks, BoostParams(max_depth=5), allowed=[0, 1, 2, 3], set_slots=[], starts=starts,
        edges={s: list(range(60)) for s in range(4)}, subtract=subtract)[0]
    a, c = grow(True), grow(False)
    assert [n.__dict__ for n in a] == [n.__dict__ for n in c]
    assert len(a) > 7


def test_early_stopping_history_and_kept_trees(spark):
    rng = np.random.default_rng(21)
    x = rng.normal(size=(500, 3)).round(2)
    y = ((x[:, 0] > 0) ^ (rng.random(500) < 0.3)).astype(int)
    rows = [(f"k{i:04d}", int(v), [float(a) for a in r], bool(i % 3 == 0))
            for i, (r, v) in enumerate(zip(x.tolist(), y.tolist()))]
    df = spark.createDataFrame(rows, "mbl_no string, label int, x array<double>, is_watch boolean")
    params = BoostParams(rounds=40, max_depth=4, min_child_hessian=1.0, patience=3)
    model = train(df, key="mbl_no", label="label", array_col="x", features=list("abc"),
                  categorical={}, params=params, watch="is_watch")
    rounds = [r for r, _ in model.history]
    assert rounds == list(range(1, len(rounds) + 1))
    values = [v for _, v in model.history]
    best = values.index(max(values)) + 1
    assert model.best_round == best == len(model.trees)
    assert len(rounds) == 40 or len(rounds) - best == 3
    for r in range(1, len(rounds)):
        prior = max(values[:r])
        first = values.index(prior) + 1
        assert not (r - first >= 3 and r < len(rounds))


@pytest.mark.parametrize("set_splits", [False, True])
def test_margins_over_bins_equal_those_over_values(spark, set_splits):
    rng = np.random.default_rng(30 + set_splits)
    x = np.stack([rng.integers(0, 5, 300), rng.integers(0, 40, 300)], 1)
    y = (x[:, 0] % 2 == 0) ^ (x[:, 1] > 25)
    edges = {1: [v / 4 for v in range(39)]}
    nodes, over_bins = boosting.grow_tree(
        _packed(spark, x, y, np.zeros(300), 1),
        BoostParams(max_depth=4, set_splits=set_splits, min_child_rows=5, min_child_hessian=0.01, min_data_per_group=10),
        allowed=[0, 1], set_slots=[0] if set_splits else [], edges=edges, starts=np.array([0, 6, 46]))
    model = TreeEnsemble(features=["cat", "num"], base_margin=0.0, trees=[nodes])
    values = np.stack([x[:, 0], x[:, 1] / 4], 1)
    assert np.allclose(walk(over_bins, x), walk(model.flat_arrays(), values))
    assert any(n.left_categories for n in nodes) == set_splits


def _brute_search(cells, set_slots, lam, min_h, min_c, params):
    """Best gain and left bins per (node, slot), trying every allowed side."""
    out, groups = {}, {}
    for n, s, b, g, h, c in cells:
        groups.setdefault((n, s), []).append(([b], g / boosting.SCALE, h / boosting.SCALE, c))
    for (n, s), units in groups.items():
        lam_e = lam
        units.sort()
        if s in set_slots:
            few = [u for u in units if u[3] < params.min_data_per_group]
            units = [u for u in units if u not in few]
            if few:
                units.append((sorted(b for u in few for b in u[0]), *(sum(u[i] for u in few) for i in (1, 2, 3))))
            units.sort(key=lambda u: (u[1] / (u[2] + params.cat_smooth), u[0]))
        if s in set_slots and len(units) <= params.one_against_rest:
            sides = [[u] for u in units]
        else:
            sides = [units[:i + 1] for i in range(len(units))]
            lam_e += params.cat_l2 * (s in set_slots)
        total = [sum(u[i] for u in units) for i in (1, 2, 3)]
        best = (0.0, None)
        for side in sides:
            gl, hl, cl = (sum(u[i] for u in side) for i in (1, 2, 3))
            G, H, C = total
            gain = gl * gl / (hl + lam_e) + (G - gl) ** 2 / (H - hl + lam_e) - G * G / (H + lam_e)
            if hl >= min_h and H - hl >= min_h and cl >= min_c and C - cl >= min_c and gain > best[0] + 1e-9:
                best = (gain, sorted(b for u in side for b in u[0]))
        out[(n, s)] = best
    return out


def test_driver_split_search_matches_brute_force():
    rng = random.Random(17)
    for trial in range(60):
        cells = _random_hist(rng, [0, 1, 2], range(4), rng.randint(2, 20))
        set_slots = [1, 2] if trial % 3 else []
        params = BoostParams(min_child_hessian=0.3, min_child_rows=2, reg_lambda=rng.choice([0.5, 1.0]),
                             min_data_per_group=rng.choice([1, 10, 20]), one_against_rest=rng.choice([0, 4]))
        arr = np.array(cells, dtype=np.int64)
        got = boosting.search_histogram(arr[:, 0], arr[:, 1], arr[:, 2], arr[:, 3], arr[:, 4],
                                        arr[:, 5], set_slots=set_slots, params=params)
        exp = _brute_search(cells, set_slots, params.reg_lambda, 0.3, 2, params)
        for r in got:
            gain, left = exp[(r["node"], r["slot"])]
            assert r["gain"] == pytest.approx(gain, rel=1e-9, abs=1e-9)
            if left is not None:
                assert sorted(r["left_bins"]) == left if r["slot"] in set_slots else r["bin"] == left[-1]


def test_training_without_class_rows_gives_a_constant_model(spark):
    df = spark.createDataFrame([("k1", 2, [1.0, 2.0]), ("k2", None, [3.0, 4.0])],
                               "mbl_no string, label int, x array<double>")
    model = train(df, key="mbl_no", label="label", array_col="x", features=["a", "b"],
                  categorical={}, params=BoostParams(rounds=2, max_depth=2))
    assert len(model.trees) == 2 and all(len(t) == 1 and t[0].is_leaf for t in model.trees)
    probs = {r.probability for r in model.score(df).collect()}
    assert probs == {0.5}


def test_importance_report_laws(spark):
    from canopy.plans import reports
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 3)).round(2)
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(int)
    model = train(_frame(spark, x.tolist(), y.tolist()), key="mbl_no", label="label",
                  array_col="x", features=list("abc"), categorical={},
                  params=BoostParams(rounds=4, max_depth=3))
    trees = model.tree_table(spark)
    report = {r.feature: r for r in reports.importance_report(spark, trees, list("abc")).collect()}
    splits = {r.feature: r.splits for r in reports.importance_splits(trees).collect()}
    means = {r.feature: r.mean_gain for r in reports.importance_mean_gain(trees).collect()}
    assert set(report) == {"a", "b", "c"}
    for f, r in report.items():
        assert r.splits == splits.get(f, 0)
        if r.splits:
            assert r.mean_gain == pytest.approx(means[f])
            assert r.total_gain == pytest.approx(r.mean_gain * r.splits)
        else:
            assert r.mean_gain is None and r.total_gain == 0.0


def test_watch_side_of_one_class_keeps_all_trees(spark):
    rows = [(f"k{i}", int(i % 3 == 0 and i < 60), [float(i % 3)], i >= 60) for i in range(90)]
    df = spark.createDataFrame(rows, "k string, y int, x array<double>, is_watch boolean")
    params = BoostParams(rounds=3, max_depth=1, min_child_hessian=0.1, patience=1)
    model = train(df, key="k", label="y", array_col="x", features=["f"], categorical={}, params=params,
                  watch="is_watch")
    assert len(model.trees) == 3 and model.history == []


def test_log_loss_stops_at_its_lowest_value_with_any_watch_side(spark):
    rng = np.random.default_rng(9)
    rows = [(f"k{i}", int(x + rng.normal() > 0), [float(x)], i % 3 == 0)
            for i, x in enumerate(rng.normal(size=240).round(1))]
    schema = "k string, y int, x array<double>, is_watch boolean"
    params = BoostParams(rounds=12, max_depth=3, min_child_hessian=0.1, learning_rate=0.9, patience=2,
                         watch_metric="log_loss")
    fit = lambda some: train(spark.createDataFrame(some, schema), key="k", label="y", array_col="x",
                             features=["f"], categorical={}, params=params, watch="is_watch")
    model = fit(rows)
    values = [v for _, v in model.history]
    assert len(model.trees) == values.index(min(values)) + 1 < 12
    one_class = fit([r for r in rows if r[1] == 0 or not r[3]])
    assert one_class.history and len(one_class.trees) >= 1


def test_more_categories_than_bin_edges_keep_their_own_bins(spark):
    rows = [(f"k{i}", int(i % 600 >= 300), [float(i % 600), 0.0]) for i in range(1800)]
    df = spark.createDataFrame(rows, "k string, y int, x array<double>")
    for as_sets in (False, True):
        params = BoostParams(rounds=1, max_depth=2, min_child_hessian=0.1, set_splits=as_sets)
        model = train(df, key="k", label="y", array_col="x", features=["f", "none"],
                      categorical={0: 600}, params=params)
        scored = model.score(df, "x", keep=["y"]).where("prediction <> y")
        assert scored.count() == 0

import numpy as np
import pytest

from canopy.operators import order_statistics as o


@pytest.mark.parametrize("seed", range(30))
def test_equal_to_sorting(seed, monkeypatch):
    monkeypatch.setattr(o, "SUMMARY_VALUES", 1)
    rng = np.random.default_rng(seed)
    values = rng.choice([rng.normal(size=20_000), rng.integers(0, 50, 20_000).astype(float),
                         np.where(rng.random(20_000) < 0.6, 0.5, rng.random(20_000))])
    parts = np.array_split(values, rng.integers(1, 9)) + [values[:0]]
    passes = []

    def look(windows, size):
        passes.append(size)
        return [[o.summary(p, w, size) for w in windows] for p in parts]

    ranks = [1, 7, 10_000, 19_999, 20_000]
    ordered = np.sort(values)
    for rank, (value, below, equal) in zip(ranks, o.order_statistics(look, ranks, len(parts))):
        assert value == ordered[rank - 1] and below == (values < value).sum() and equal == (values == value).sum()
    assert len(passes) <= 6

"""Exact quantiles and histograms against numpy, on both the small and the distributed path."""

from __future__ import annotations

import numpy as np

from postlens.operators import stats


def _values(spark, xs):
    return spark.createDataFrame([(None if x is None else float(x),) for x in xs], "v double")


def test_type7_definition():
    xs = [1, 2, 4, 10]
    assert [stats.type7(lambda k: xs[k], 4, p) for p in (0.25, 0.5, 0.75)] == [1.75, 3.0, 5.5]


def test_exact_quantiles_small_path(spark):
    rng = np.random.default_rng(3)
    xs = list(rng.integers(0, 50, 500)) + [None] * 7
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = stats.exact_quantiles(_values(spark, xs), "v", probs)
    want = np.quantile([x for x in xs if x is not None], probs)
    assert np.allclose(got, want)


def test_exact_quantiles_distributed_path(spark, monkeypatch):
    monkeypatch.setattr(stats, "PERCENTILE_MAX_VALUES", 0)
    monkeypatch.setattr(stats, "SELECT_FETCH_MAX", 50)
    rng = np.random.default_rng(5)
    # Heavy repeats of one value plus a long tail, as follower counts have.
    xs = [7.0] * 3000 + list(rng.lognormal(6, 2, 4000))
    probs = [0.1 * i for i in range(11)]
    got = stats.exact_quantiles(_values(spark, xs), "v", probs)
    want = np.quantile(xs, probs)
    assert np.allclose(got, want, rtol=0, atol=1e-9 * max(xs))


def test_exact_quantiles_of_nothing(spark):
    assert stats.exact_quantiles(_values(spark, [None, None]), "v", [0.5]) == [None]

"""Lag profile over all same-user pairs, checked against every pair formed by brute force."""

from __future__ import annotations

import numpy as np
import pytest

from effectlab.operators.lags import lag_profile
from effectlab.sources.tables import EXPOSURE_LOG_SCHEMA, OUTCOME_LOG_SCHEMA


def _logs(seed=3):
    rng = np.random.default_rng(seed)
    feats = [0.0] * 12
    exp, out = [], []
    # User 1 is very active: a few hundred exposures and outcomes, with tied times.
    for i in range(300):
        exp.append((1, float(1000 + (i % 40) * 50), int(i % 2), *feats))
    for i in range(250):
        out.append((1, float(900 + (i % 60) * 45), 1, 0))
    # Ordinary users, some with repeated rows, negative lags and exact ties at one hour.
    for u in range(2, 120):
        t0 = float(rng.integers(0, 100_000))
        arm = None if u % 17 == 0 else int(u % 2)
        for k in range(int(rng.integers(1, 4))):
            exp.append((u, t0 + k * 30.0, arm, *feats))
        if u % 5 == 0:
            exp.append((u, t0, arm, *feats))
        for k in range(int(rng.integers(0, 4))):
            out.append((u, t0 + float(rng.normal(900, 2000)), 1, 0))
        if u % 7 == 0:
            out.append((u, t0 + 3600.0, 1, 0))
    exp.append((5, None, 1, *feats))
    exp.append((999, 50.0, 1, *feats))
    return exp, out


def _brute(exp, out, p_list):
    by_user = {}
    for u, t, *_ in out:
        by_user.setdefault(u, []).append(t)
    lags = {}
    for u, t, arm, *_ in exp:
        if t is None:
            continue
        for ot in by_user.get(u, []):
            lags.setdefault(arm, []).append(ot - t)
    return {arm: np.sort(np.array(v)) for arm, v in lags.items()}


@pytest.mark.parametrize("heavy_rows", [10**9, 100])
def test_lag_profile_matches_all_pairs(spark, heavy_rows):
    exp, out = _logs()
    e = spark.createDataFrame(exp, EXPOSURE_LOG_SCHEMA)
    o = spark.createDataFrame(out, OUTCOME_LOG_SCHEMA)
    got = {r["treatment"]: r for r in lag_profile(e, o, heavy_rows=heavy_rows).collect()}
    want = _brute(exp, out, (0.5, 0.9, 0.99))
    assert set(got) == set(want)
    for arm, lags in want.items():
        r, n = got[arm], len(lags)
        assert r["n_pairs"] == n
        assert r["share_negative"] == pytest.approx(np.mean(lags < 0), abs=1e-12)
        assert r["share_over_hour"] == pytest.approx(np.mean(lags > 3600), abs=1e-12)
        for p in (0.5, 0.9, 0.99):
            v = r[f"lag_p{round(p * 100)}"]
            ranks = np.nonzero(lags == v)[0]
            assert ranks.size, "quantile must be a stored lag"
            target, tol = p * (n - 1), 0.001 * n
            if np.ceil(target - tol) <= np.floor(target + tol):
                assert np.min(np.abs(ranks - target)) <= tol
            else:
                assert int(np.ceil(p * n)) - 1 in ranks


def test_lag_profile_sampling_path_is_exact(spark):
    # A tiny pair budget forces candidates from a sample; the exact rank search must still land.
    exp, out = _logs(seed=11)
    e = spark.createDataFrame(exp, EXPOSURE_LOG_SCHEMA)
    o = spark.createDataFrame(out, OUTCOME_LOG_SCHEMA)
    got = {r["treatment"]: r for r in lag_profile(e, o, sample_pairs=2, heavy_rows=100).collect()}
    want = _brute(exp, out, (0.5, 0.9, 0.99))
    for arm, lags in want.items():
        n = len(lags)
        for p in (0.5, 0.9, 0.99):
            v = got[arm][f"lag_p{round(p * 100)}"]
            ranks = np.nonzero(lags == v)[0]
            assert ranks.size and np.min(np.abs(ranks - p * (n - 1))) <= max(0.001 * n, 0.5)

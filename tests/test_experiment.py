"""Experiment statistics on small tables built here, with hand-checked answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from effectlab.functions.stats import erfc, kolmogorov_sf
from effectlab.operators import experiment as ex
from effectlab.operators.cleaning import quarantine_rows, usable_rows
from effectlab.sources.tables import FEATURES, TRIAL_USERS_SCHEMA

NAN = float("nan")


def trial_rows(spark, rows):
    """Rows of (user_id, treatment, visit, conversion, exposure, f0) with the other columns filled."""
    full = []
    for uid, t, v, c, e, f0 in rows:
        full.append((uid, 1, None, f0, *[0.5] * 11, t, c, v, e))
    return spark.createDataFrame(full, TRIAL_USERS_SCHEMA)


def test_erfc_matches_math(spark):
    xs = [0.0, 1e-6, 0.1, 0.5, 1.0, 2.0, 2.49, 2.5, 3.0, 5.0, 10.0, 26.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r["e"] for r in df.select(erfc(F.col("x")).alias("e")).collect()]
    for x, g in zip(xs, got):
        assert g == pytest.approx(math.erfc(x), rel=1e-12, abs=1e-300)


def test_kolmogorov_series_both_regimes(spark):
    lams = [0.0, 0.05, 0.3, 0.8, 1.0, 1.2, 2.0, 4.0]
    df = spark.createDataFrame([(x,) for x in lams], "x double")
    got = [r["p"] for r in df.select(kolmogorov_sf(F.col("x")).alias("p")).collect()]
    for lam, g in zip(lams, got):
        if lam == 0:
            assert g == 1.0
            continue
        direct = 2 * sum((-1) ** (j - 1) * math.exp(-2 * j * j * lam * lam) for j in range(1, 5000))
        assert g == pytest.approx(min(max(direct, 0.0), 1.0), abs=1e-12)


def test_usable_rows_rules(spark):
    rows = [
        (1, 1, 1, 0, 1, 0.1),                      # plain
        (2, 0, 0, 0, 0, 0.2), (2, 0, 0, 0, 0, 0.2),  # exact repeat counts once
        (3, 1, 0, 0, 0, 0.3), (3, 1, 1, 0, 0, 0.3),  # conflicting rows: user dropped
        (4, 2, 0, 0, 0, 0.4),                      # arm out of design
        (5, None, 0, 0, 0, 0.5),                   # missing arm
        (6, 1, None, 0, 0, 0.6),                   # missing visit
        (7, 1, 0, 0, 0, NAN), (7, 1, 0, 0, 0, NAN),  # NaN repeats are still exact repeats
        (8, 2, 0, 0, 0, 0.8), (8, 0, 1, 0, 0, 0.8),  # invalid row ignored, the valid one kept
    ]
    df = trial_rows(spark, rows).repartition(3)
    got = sorted(r["user_id"] for r in usable_rows(df).collect())
    assert got == [1, 2, 7, 8]
    q = {(r["user_id"], r["reason"]) for r in quarantine_rows(df).collect()}
    assert (3, "conflicting_user") in q and (4, "invalid_arm_or_outcome") in q and (2, "repeated_row") in q


def test_ate_tiny_table(spark):
    rows = [(i, t, v, 0, 0, 0.0) for i, (t, v) in enumerate([(1, 1), (1, 1), (1, 0), (0, 0), (0, 0), (0, 0)])]
    eff = ex.arm_effects(trial_rows(spark, rows), ["visit"]).collect()[0]
    assert eff["ate"] == pytest.approx(2 / 3)
    assert eff["control_mean"] == 0.0 and eff["relative_lift"] is None
    assert eff["n_treated"] == 3 and eff["n_control"] == 3
    assert eff["se"] == pytest.approx(math.sqrt((1 / 3) / 3))


def test_effect_needs_both_arms(spark):
    rows = [(i, 1, i % 2, 0, 0, 0.0) for i in range(4)]
    eff = ex.arm_effects(trial_rows(spark, rows), ["visit"]).collect()[0]
    assert eff["ate"] is None and eff["se"] is None and eff["n_control"] == 0


def test_srm_p_value(spark):
    rows = [(i, 1 if i < 90 else 0, 0, 0, 0, 0.0) for i in range(100)]
    r = ex.srm(trial_rows(spark, rows)).collect()[0]
    chi2 = (90 - 85) ** 2 / 85 + (10 - 15) ** 2 / 15
    assert r["chi2"] == pytest.approx(chi2)
    assert r["p_value"] == pytest.approx(math.erfc(math.sqrt(chi2 / 2)), rel=1e-12)
    assert r["passed"] == (r["p_value"] > 0.01)


def test_cace_and_zero_first_stage(spark):
    rows = [(1, 1, 1, 0, 1, 0.0), (2, 1, 0, 0, 1, 0.0), (3, 1, 1, 0, 0, 0.0), (4, 1, 0, 0, 0, 0.0),
            (5, 0, 0, 0, 0, 0.0), (6, 0, 0, 0, 0, 0.0), (7, 0, 1, 0, 0, 0.0), (8, 0, 0, 0, 0, 0.0)]
    r = ex.cace(trial_rows(spark, rows), ["visit"]).collect()[0]
    assert r["itt_outcome"] == pytest.approx(0.25) and r["itt_exposure"] == pytest.approx(0.5)
    assert r["cace"] == pytest.approx(0.5)
    zero = [(i, t, v, 0, 0, 0.0) for i, (t, v) in enumerate([(1, 1), (1, 0), (0, 0), (0, 1)])]
    with pytest.raises(Exception, match="first stage"):
        ex.cace(trial_rows(spark, zero), ["visit"]).collect()


def test_cuped_matches_least_squares(spark):
    rng = np.random.default_rng(0)
    n = 3000
    x = rng.normal(size=(n, 3))
    t = rng.integers(0, 2, n)
    y = (rng.random(n) < 0.2 + 0.1 * t + 0.1 * (x[:, 0] > 0)).astype(int)
    df = spark.createDataFrame([(int(i), int(t[i]), int(y[i]), *map(float, x[i])) for i in range(n)],
                               "user_id long, treatment int, visit int, a double, b double, c double")
    r = ex.cuped_effects(df, ["visit"], ["a", "b", "c"]).collect()[0]
    design = np.column_stack([np.ones(n), x])
    theta = np.linalg.lstsq(design, y, rcond=None)[0][1:]
    adj = y - (x - x.mean(axis=0)) @ theta
    assert r["variance_after"] == pytest.approx(adj.var(ddof=1), rel=1e-9)
    assert r["ate"] == pytest.approx(adj[t == 1].mean() - adj[t == 0].mean(), rel=1e-9)
    assert r["variance_after"] < r["variance_before"]


def test_cuped_by_group_uses_the_pooled_coefficient(spark):
    rng = np.random.default_rng(6)
    n = 3000
    x = rng.normal(size=(n, 2))
    g = rng.choice([10, 20, 30], n, p=[0.6, 0.3, 0.1])
    t = rng.integers(0, 2, n)
    y = (rng.random(n) < 0.15 + 0.1 * t + 0.2 * (x[:, 0] > 0) + 0.05 * (g == 30)).astype(int)
    df = spark.createDataFrame([(int(i), int(g[i]), int(t[i]), int(y[i]), *map(float, x[i])) for i in range(n)],
                               "user_id long, partner_id long, treatment int, visit int, a double, b double")
    got = {r["partner_id"]: r for r in ex.cuped_effects(df.repartition(3), ["visit"], ["a", "b"],
                                                         by=["partner_id"]).collect()}
    theta = np.linalg.lstsq(np.column_stack([np.ones(n), x]), y, rcond=None)[0][1:]
    adj = y - (x - x.mean(axis=0)) @ theta
    assert sorted(got) == [10, 20, 30]
    for pid, r in got.items():
        m = g == pid
        at, ac = adj[m & (t == 1)], adj[m & (t == 0)]
        assert r["n_rows"] == m.sum()
        assert r["ate"] == pytest.approx(at.mean() - ac.mean(), rel=1e-9)
        assert r["se"] == pytest.approx(np.sqrt(at.var(ddof=1) / len(at) + ac.var(ddof=1) / len(ac)), rel=1e-9)
        assert r["variance_before"] == pytest.approx(y[m].var(ddof=1), rel=1e-9)
        assert r["variance_after"] == pytest.approx(adj[m].var(ddof=1), rel=1e-9)


def test_bootstrap_is_seeded_and_close_to_normal(spark, sf001):
    from effectlab.plans import experiment as plan
    a = plan.bootstrap_ate_ci(spark, sf001).collect()
    b = plan.bootstrap_ate_ci(spark, sf001).collect()
    normal = {r["outcome"]: r for r in plan.ate_report(spark, sf001).collect()}
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    for r in a:
        n = normal[r["outcome"]]
        assert r["ci_low"] <= r["ci_high"] and r["n_boot"] == 200
        assert abs(r["ci_low"] - n["ci_low"]) <= 0.6 * n["se"]
        assert abs(r["ci_high"] - n["ci_high"]) <= 0.6 * n["se"]


def test_covariate_balance_zero_and_null(spark):
    rows = [(1, 1, 0, 0, 0, 1.0), (2, 1, 0, 0, 0, 1.0), (3, 0, 0, 0, 0, 1.0), (4, 0, 0, 0, 0, 1.0),
            (5, 0, 0, 0, 0, float("inf"))]
    out = {r["feature"]: r for r in ex.covariate_balance(trial_rows(spark, rows), FEATURES).collect()}
    assert out["f0"]["smd"] == 0.0 and out["f0"]["imbalanced"] is False
    one = [(1, 1, 0, 0, 0, 1.0), (2, 0, 0, 0, 0, 1.0), (3, 0, 0, 0, 0, 2.0)]
    out = {r["feature"]: r for r in ex.covariate_balance(trial_rows(spark, one), FEATURES).collect()}
    assert out["f0"]["smd"] is None


def test_verdict_headline(spark):
    rows = [("visit", 100, 100, 0.2, 0.1, 0.1, 1.0, 0.01, 0.08, 0.12)]
    eff = spark.createDataFrame(rows, "outcome string, n_treated long, n_control long, treated_mean double, "
                                      "control_mean double, ate double, relative_lift double, se double, "
                                      "ci_low double, ci_high double")
    r = ex.verdict(eff).collect()[0]
    assert r["worked"] is True
    assert r["headline"] == "The campaign worked: visit rate +10.00pp (95% CI 8.00 to 12.00pp), relative lift 100.0%"


def test_bootstrap_takes_one_path_for_few_and_many_values(spark):
    rng = np.random.default_rng(1)
    rows = [(int(t), float(y), float(y > 0.3)) for t, y in zip(rng.random(12_000) < 0.5, rng.normal(size=12_000))]
    df = spark.createDataFrame(rows, "treatment int, amount double, flag double")
    found = [ex.bootstrap_ate(d, ["amount", "flag"], 100).collect() for d in (df.repartition(2), df.repartition(7, "flag"))]
    for a, b in zip(*found):
        assert tuple(a) == pytest.approx(tuple(b))
        y = np.array([r[1 + (a["outcome"] == "flag")] for r in rows])
        t = np.array([r[0] for r in rows]) == 1
        se = math.sqrt(y[t].var() / t.sum() + y[~t].var() / (~t).sum())
        assert a["n_boot"] == 100 and a["ate"] == pytest.approx(y[t].mean() - y[~t].mean())
        assert a["ci_high"] - a["ci_low"] == pytest.approx(3.92 * se, rel=0.35)

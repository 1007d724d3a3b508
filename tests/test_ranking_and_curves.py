"""Ranking, Qini curves, cuts and budgets against brute-force NumPy versions on tables built here."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from effectlab.operators import curves as cv
from effectlab.operators import policy as pol
from effectlab.operators.ranking import exact_quantiles, range_of, running_totals


def scored_frame(n=4000, seed=3):
    rng = np.random.default_rng(seed)
    f0 = rng.normal(size=n)
    t = rng.integers(0, 2, n)
    y = (rng.random(n) < 0.10 + t * np.where(f0 > 0, 0.25, -0.05)).astype(int)
    return pd.DataFrame({"user_id": np.arange(n), "treatment": t, "outcome": y, "oracle": f0, "reversed": -f0,
                         "noise": rng.random(n), "tied": np.round(f0, 1), "flat": np.zeros(n)})


def long_of(spark, pdf, strategies, partitions=5):
    rows = spark.createDataFrame(pdf).repartition(partitions)
    return rows.select("user_id", "treatment", "outcome", F.inline(F.array(*[
        F.struct(F.lit(s).alias("strategy"), F.col(s).cast("double").alias("score")) for s in strategies])))


def brute_curve(y, t, s):
    order = np.argsort(-s, kind="stable")
    y, t, s = y[order], t[order], s[order]
    last = np.r_[s[1:] != s[:-1], True]
    nt, nc = np.cumsum(t), np.cumsum(1 - t)
    yt, yc = np.cumsum(y * t), np.cumsum(y * (1 - t))
    q = np.where(nc > 0, yt - yc * nt / np.maximum(nc, 1), 0.0)
    x = np.arange(1, len(y) + 1)
    return np.r_[0, x[last]], np.r_[0.0, q[last]]


def brute_auc(y, t, s):
    x, q = brute_curve(y, t, s)
    auc = np.sum(np.diff(x) * (q[1:] + q[:-1]) / 2)
    rand = x[-1] * q[-1] / 2
    px, pq = brute_curve(y, t, (y * t - y * (1 - t)).astype(float))
    perfect = np.sum(np.diff(px) * (pq[1:] + pq[:-1]) / 2)
    return (auc - rand) / (perfect - rand)


def test_running_totals_is_a_global_order(spark):
    rng = np.random.default_rng(1)
    n = 20000
    pdf = pd.DataFrame({"g": rng.integers(0, 3, n), "uid": np.arange(n),
                        "v": np.where(rng.random(n) < 0.4, 0.5, np.round(rng.normal(size=n), 2)),
                        "y": rng.integers(0, 2, n)})
    out = running_totals(spark.createDataFrame(pdf).repartition(7), ["g"], "v", ["y"],
                         tiebreak=F.xxhash64("uid"), split_ties=True, buckets=16).toPandas()
    for _, part in out.groupby("g"):
        part = part.sort_values("_pos")
        assert (part["_pos"].to_numpy() == np.arange(1, len(part) + 1)).all()
        assert (np.diff(part["v"].to_numpy()) <= 0).all()
        assert (part["y"].cumsum().to_numpy() == part["cum_y"].to_numpy()).all()


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"g": rng.integers(0, 2, 30000), "v": np.round(rng.standard_t(3, 30000), 3)})
    probs = [0.0, 0.1, 0.25, 0.5, 0.7, 0.9, 1.0]
    got = exact_quantiles(spark.createDataFrame(pdf), ["g"], "v", probs, accuracy=500).toPandas()
    for _, r in got.iterrows():
        assert r.q == pytest.approx(np.percentile(pdf[pdf.g == r.g].v, r.p * 100), abs=1e-12)


def test_qini_curve_and_auc_match_brute_force(spark):
    pdf = scored_frame()
    strategies = ["oracle", "reversed", "noise", "tied", "flat"]
    long = long_of(spark, pdf, strategies)
    curve = cv.qini_curve(long, ["strategy"]).toPandas()
    aucs = {r["strategy"]: r["qini_auc"] for r in cv.qini_auc(long, ["strategy"]).collect()}
    y, t = pdf.outcome.to_numpy(), pdf.treatment.to_numpy()
    for s in strategies:
        x, q = brute_curve(y, t, pdf[s].to_numpy(float))
        c = curve[curve.strategy == s].sort_values("point_index")
        assert (c.n.to_numpy() == x).all()
        assert np.allclose(c.qini.to_numpy(), q, atol=1e-9)
        assert aucs[s] == pytest.approx(brute_auc(y, t, pdf[s].to_numpy(float)), abs=1e-12)
    assert aucs["oracle"] > aucs["noise"] > aucs["reversed"]
    assert aucs["flat"] == pytest.approx(0.0, abs=1e-12)


def test_qini_fails_on_single_arm(spark):
    pdf = scored_frame(200)
    pdf["treatment"] = 1
    with pytest.raises(Exception, match="lacks an arm"):
        cv.qini_auc(long_of(spark, pdf, ["oracle"]), ["strategy"]).collect()


def test_cuts_deciles_and_budgets_match_brute_force(spark):
    pdf = scored_frame(3001)
    long = long_of(spark, pdf, ["oracle", "noise"])
    ranked = cv.ranked_rows(long, ["strategy"]).cache()
    y, t = pdf.outcome.to_numpy(), pdf.treatment.to_numpy()
    n = len(pdf)

    def rate_diff(mask):
        a, b = mask & (t == 1), mask & (t == 0)
        return y[a].mean() - y[b].mean()

    at_k = {(r["strategy"], r["k"]): r for r in cv.uplift_at_k(ranked, ["strategy"]).collect()}
    dec = cv.decile_table(ranked, ["strategy"]).toPandas()
    curve = pol.budget_curve(ranked, ["strategy"]).toPandas()
    for s in ["oracle", "noise"]:
        order = np.argsort(-pdf[s].to_numpy(), kind="stable")
        rank = np.empty(n, int)
        rank[order] = np.arange(1, n + 1)
        for k in (0.1, 0.2, 0.3):
            r = at_k[(s, k)]
            assert r["n_top"] == int(n * k)
            assert r["uplift"] == pytest.approx(rate_diff(rank <= int(n * k)))
        d = np.maximum(1, np.ceil((rank - 1) * 10 / (n - 1))).astype(int)
        got = dec[dec.strategy == s].set_index("decile")
        for b in range(1, 11):
            assert got.loc[b, "n"] == (d == b).sum()
            assert got.loc[b, "uplift"] == pytest.approx(rate_diff(d == b))
        c = curve[curve.strategy == s].set_index("fraction")
        for f in pol.BUDGET_FRACTIONS:
            k = max(int(round(f * n)), 1)
            assert c.loc[f, "n_targeted"] == k
            assert c.loc[f, "uplift"] == pytest.approx(rate_diff(rank <= k))


def test_budget_curve_does_not_depend_on_row_order(spark):
    pdf = scored_frame(1000)
    a = pol.budget_curve(cv.ranked_rows(long_of(spark, pdf, ["tied"], 1), ["strategy"]), ["strategy"])
    b = pol.budget_curve(cv.ranked_rows(long_of(spark, pdf.sample(frac=1.0, random_state=4), ["tied"], 9),
                                        ["strategy"]), ["strategy"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    full = [r for r in a.collect() if r["fraction"] == 1.0][0]
    y, t = pdf.outcome.to_numpy(), pdf.treatment.to_numpy()
    assert full["uplift"] == pytest.approx(y[t == 1].mean() - y[t == 0].mean())


def test_operating_point_and_interpolation(spark):
    curve = spark.createDataFrame(
        [("a", 0.05, 50, 0.1, 5.0), ("a", 0.1, 100, 0.08, 8.0), ("a", 0.15, 150, None, None)],
        "s string, fraction double, n_targeted long, uplift double, incremental_outcomes double")
    impact = pol.business_impact(curve, 0.5, 20.0)
    best = pol.operating_point(impact, ["s"]).collect()[0]
    assert best["fraction"] == 0.1 and best["profit"] == pytest.approx(160.0 - 50.0)
    asks = spark.createDataFrame([(1, "a", 0.025), (2, "a", 0.075)], "ask_id long, s string, fraction double")
    got = {r["ask_id"]: r for r in pol.interpolate_budgets(asks, impact, ["s"]).collect()}
    assert got[1]["n_targeted"] == pytest.approx(25.0) and got[1]["uplift"] == pytest.approx(0.1)
    assert got[2]["incremental_outcomes"] == pytest.approx(6.5) and got[2]["uplift"] == pytest.approx(0.09)


def test_downsample_keeps_ends_and_even_indices(spark):
    m = 1000
    pts = spark.createDataFrame([("s", i, i, float(i)) for i in range(m)],
                                "strategy string, point_index long, n long, qini double")
    kept = sorted(r["point_index"] for r in cv.downsample_points(pts, ["strategy"]).collect())
    assert kept == sorted({i * (m - 1) // 199 for i in range(200)})
    assert kept[0] == 0 and kept[-1] == m - 1


def test_shared_grid_interpolates(spark):
    pts = spark.createDataFrame([("a", 0, 0.0), ("a", 10, 10.0), ("b", 0, 0.0), ("b", 4, 8.0), ("b", 6, 8.0)],
                                "strategy string, n long, qini double")
    got = {(r["strategy"], r["n"]): r["qini"] for r in cv.shared_grid(pts, ["strategy"]).collect()}
    assert got[("a", 4)] == pytest.approx(4.0) and got[("a", 6)] == pytest.approx(6.0)
    assert got[("b", 10)] == pytest.approx(8.0) and got[("b", 0)] == 0.0


def test_segments_cover_all_rows(spark):
    pdf = scored_frame(2000)
    pdf["response"] = pdf["noise"]
    df = spark.createDataFrame(pdf).select("user_id", "treatment", "outcome", F.lit("u").alias("strategy"),
                                           F.col("oracle").alias("score"), "response")
    seg = {r["segment"]: r for r in cv.segment_table(df, ["strategy"]).collect()}
    assert set(seg) == set(cv.SEGMENTS)
    assert sum(r["n"] for r in seg.values()) == 2000
    m, eps = np.median(pdf.oracle), 0.5 * pdf.oracle.std(ddof=0)
    assert seg["persuadables"]["n"] == (pdf.oracle > m + eps).sum()
    assert seg["sleeping_dogs"]["n"] == (pdf.oracle < m - eps).sum()


def test_rows_are_not_shuffled_by_strategy(spark):
    """Only bounds per strategy are joined to the rows, and those are broadcast even where Spark wouldn't by itself."""
    rows = spark.range(1000).select((F.col("id") % 3).cast("string").alias("strategy"), F.rand(1).alias("score"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for found in (running_totals(rows, ["strategy"], "score"), exact_quantiles(rows, ["strategy"], "score", [0.5])):
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin [strategy" in plan
            assert not re.search(r"SortMergeJoin \[strategy#\d+\]", plan)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_number_of_ranges_changes_no_position(spark):
    rows = spark.range(900).select("id", (F.col("id") % 4).cast("double").alias("score"))
    found = [sorted(map(tuple, running_totals(rows, [], "score", tiebreak=F.xxhash64("id"), split_ties=True, buckets=n)
                        .select("id", "_pos").collect())) for n in (3, 64)]
    assert found[0] == found[1]


def test_quantiles_of_heavily_tied_values(spark):
    values = [0.0] * 700 + [1.0] * 200 + [2.5, 3.5] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.25, 0.7, 0.7001, 0.9, 0.95, 1.0]
    got = {r["p"]: r["q"] for r in exact_quantiles(df, [], "x", probs).collect()}
    assert got == {p: pytest.approx(np.quantile(values, p)) for p in probs}


@pytest.mark.parametrize("n_bounds", [0, 1, 2, 7, 8, 999])
def test_range_of_a_value_is_found_by_halving(spark, n_bounds):
    bounds = [float(2 * i) for i in range(n_bounds)]
    values = [-1.0, 0.0, 1.0, 2.0, 13.0, 14.0, 15.0, 1996.0, 1997.0, float("inf"), None]
    rows = spark.createDataFrame([(v, bounds) for v in values], "v double, bounds array<double>")
    found = [r[0] for r in rows.select(range_of(F.col("v"), F.col("bounds"), n_bounds + 1)).collect()]
    assert found == [None if v is None else 2 * sum(b < v for b in bounds) + (v in bounds) for v in values]

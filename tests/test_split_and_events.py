"""Splitting, event pairing, running effects, lateness and sequential paths on tables built here."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from effectlab.operators import events as ev
from effectlab.sources.tables import EXPOSURE_LOG_SCHEMA, FEATURES, OUTCOME_LOG_SCHEMA


def cells_frame(spark, per_cell=200):
    rows = [(int(i * 4 + c), t, v, f"id{i}-{c}") for c, (t, v) in enumerate([(0, 0), (0, 1), (1, 0), (1, 1)])
            for i in range(per_cell)]
    return spark.createDataFrame(rows, "user_id long, treatment int, visit int, tag string")


def exposures(spark, rows):
    full = [(u, t, a, *[0.1] * 12) for u, t, a in rows]
    return spark.createDataFrame(full, EXPOSURE_LOG_SCHEMA)


def outcomes(spark, rows):
    return spark.createDataFrame(rows, OUTCOME_LOG_SCHEMA)


def test_interval_pairs_bounds(spark):
    e = exposures(spark, [(1, 100.0, 1), (2, 100.0, 0), (3, None, 1), (4, 100.0, 1)])
    o = outcomes(spark, [(1, 100.0, 1, 0), (1, 3700.0, 0, 0), (1, 3700.5, 1, 0), (2, 99.9, 1, 0), (3, 100.0, 1, 0),
                         (4, 200.0, None, 0)])
    got = sorted((r["user_id"], r["outcome_time"]) for r in ev.interval_pairs(e, o).collect())
    assert got == [(1, 100.0), (1, 3700.0), (4, 200.0)]


def test_interval_pairs_match_brute_force(spark):
    # Times on bucket edges, lags of exactly the bound, repeated rows and one very active user.
    rng = np.random.default_rng(4)
    ex, out = [], []
    for i in range(200):
        ex.append((1, float(3600 * (i % 7) + rng.choice([0.0, 0.5, 3599.5])), int(i % 2)))
    for i in range(150):
        out.append((1, float(3600 * (i % 9) + rng.choice([0.0, 0.25, 3599.75])), int(i % 2), 0))
    for u in range(2, 60):
        t0 = float(rng.integers(0, 20) * 3600)
        ex += [(u, t0, u % 2)] * int(rng.integers(1, 3))
        out += [(u, t0 + 3600.0, 1, 0), (u, t0 + float(rng.uniform(-100, 4000)), 0, 0)]
    want = sorted((u, et, ot) for u, et, _ in ex for v, ot, _, _ in out if u == v and et <= ot <= et + 3600.0)
    got = sorted((r["user_id"], r["exposure_time"], r["outcome_time"])
                 for r in ev.interval_pairs(exposures(spark, ex), outcomes(spark, out)).collect())
    assert got == want
    ex += [(1, None, 1), (7, None, None)]
    un = {r["treatment"]: (r["n_exposures"], r["n_unmatched"])
          for r in ev.unmatched_exposures(exposures(spark, ex), outcomes(spark, out)).collect()}
    expect = {}
    for u, et, arm in ex:
        hit = et is not None and any(v == u and et <= ot <= et + 3600.0 for v, ot, _, _ in out)
        n, k = expect.get(arm, (0, 0))
        expect[arm] = (n + 1, k + (not hit))
    assert un == expect


def test_running_ate_by_window(spark):
    pairs = spark.createDataFrame(
        [(1, 10.0, 11.0, 1, 1, 0), (2, 20.0, 21.0, 1, 0, 0), (3, 70.0, 71.0, 0, 0, 0), (4, 80.0, 81.0, 1, 1, 0),
         (5, 90.0, 91.0, 0, 1, 0), (6, 95.0, 96.0, 2, 1, 0)],
        "user_id long, exposure_time double, outcome_time double, treatment long, visit long, conversion long")
    rows = ev.running_ate(ev.window_partials(pairs)).orderBy("window_start").collect()
    assert [r["window_start"] for r in rows] == [0, 60]
    assert rows[0]["ate"] is None and rows[0]["n_treated"] == 2
    pt, pc = 2 / 3, 1 / 2
    assert rows[1]["ate"] == pytest.approx(pt - pc)
    se = math.sqrt(pt * (1 - pt) / 3 + pc * (1 - pc) / 2)
    assert rows[1]["ci_high"] == pytest.approx(pt - pc + 1.96 * se)


def random_logs(spark, n_users=300, seed=0):
    rng = np.random.default_rng(seed)
    e, o = [], []
    for u in range(n_users):
        for _ in range(rng.integers(1, 4)):
            e.append((u, float(rng.uniform(0, 20000)), int(rng.integers(0, 2))))
        for _ in range(rng.integers(0, 4)):
            o.append((u, float(rng.uniform(0, 22000)), int(rng.integers(0, 2)), 0))
    return e, o


def test_batch_ate_and_unmatched_match_brute_force(spark):
    e_rows, o_rows = random_logs(spark)
    e, o = exposures(spark, e_rows), outcomes(spark, o_rows)
    pairs = [(et[2], ot[2]) for et in e_rows for ot in o_rows if et[0] == ot[0]]
    r = ev.batch_event_ate(e, o).collect()[0]
    tr = np.mean([v for t, v in pairs if t == 1])
    cr = np.mean([v for t, v in pairs if t == 0])
    assert r["n_events"] == len(pairs) and r["batch_ate"] == pytest.approx(tr - cr)
    un = {row["treatment"]: row for row in ev.unmatched_exposures(e, o).collect()}
    for arm in (0, 1):
        expect = sum(1 for u, t, a in e_rows if a == arm and not any(
            ou == u and t <= ot <= t + 3600 for ou, ot, _, _ in o_rows))
        assert un[arm]["n_unmatched"] == expect


def test_lateness_matches_a_loop(spark):
    rng = np.random.default_rng(1)
    times = np.cumsum(rng.uniform(0, 100, 3000))
    late = rng.random(3000) < 0.05
    times = np.where(late, times - rng.uniform(0, 3000, 3000), times)
    pdf = pd.DataFrame({"event_time": times, "_file": "f", "_row": np.arange(3000)})
    r = ev.lateness(spark.createDataFrame(pdf).repartition(4), block=128).collect()[0]
    best, n_late, worst = -np.inf, 0, 0.0
    for t in times:
        if best - t > 600:
            n_late += 1
            worst = max(worst, best - t)
        best = max(best, t)
    assert r["n_late"] == n_late and r["max_lateness_seconds"] == pytest.approx(worst)


def test_watermark_recovery_matches_a_loop(spark):
    rng = np.random.default_rng(4)
    n = 2500
    times = np.cumsum(rng.uniform(0, 60, n))
    late = rng.random(n) < 0.08
    times = np.where(late, times - rng.uniform(0, 8000, n), times)
    times[::97] = np.nan                       # rows without an event time are left out
    times[5::211] = times[4::211][:len(times[5::211])]  # equal times are never late
    pdf = pd.DataFrame({"event_time": times, "_file": "f", "_row": np.arange(n)})
    df = spark.createDataFrame(pdf).withColumn(
        "event_time", F.when(~F.isnan("event_time"), F.col("event_time"))).repartition(3)
    got = {r["watermark_seconds"]: r for r in ev.watermark_recovery(df, block=100).collect()}
    shorts, best = [], -np.inf
    for t in times[~np.isnan(times)]:
        shorts.append(best - t)
        best = max(best, t)
    shorts = np.array(shorts)
    base = int((shorts > 600).sum())
    assert sorted(got) == [600.0, 900.0, 1800.0, 3600.0, 5400.0, 7200.0]
    for w, r in got.items():
        n_late = int((shorts > w).sum())
        assert (r["n_rows"], r["n_late"], r["n_recovered"]) == (len(shorts), n_late, base - n_late)
        assert r["recovered_share"] == pytest.approx((base - n_late) / base)


def test_sequential_paths_match_a_loop(spark):
    rng = np.random.default_rng(2)
    n = 1700
    pdf = pd.DataFrame({"user_id": np.arange(n), "exposure_time": rng.uniform(0, 1e5, n)})
    pdf["outcome_time"] = pdf.exposure_time + rng.uniform(0, 100, n)
    pdf["treatment"] = rng.integers(0, 2, n)
    pdf["visit"] = (rng.random(n) < 0.1 + 0.05 * pdf.treatment).astype(int)
    pdf["conversion"] = 0
    paths = ev.sequential_paths(spark.createDataFrame(pdf)).orderBy("n").collect()
    s = pdf.sort_values(["outcome_time", "exposure_time", "user_id"])
    assert [r["n"] for r in paths] == [500, 1000, 1500]
    for r in paths:
        head = s.iloc[: r["n"]]
        pt = head[head.treatment == 1].visit.mean()
        pc = head[head.treatment == 0].visit.mean()
        v = pt * (1 - pt) / (head.treatment == 1).sum() + pc * (1 - pc) / (head.treatment == 0).sum()
        assert r["ate"] == pytest.approx(pt - pc) and r["variance"] == pytest.approx(v)
        assert r["p_value"] == pytest.approx(math.erfc(abs(pt - pc) / math.sqrt(v) / math.sqrt(2)), rel=1e-9)
        t2 = 0.0025
        rad = math.sqrt(2 * v * (v + t2) / t2 * (math.log(20) + 0.5 * math.log((v + t2) / v)))
        assert r["cs_high"] == pytest.approx(pt - pc + rad)


def test_merged_log_orders_exposures_first(spark):
    e = exposures(spark, [(1, 5.0, 1), (2, 3.0, 0), (3, None, 1)])
    o = outcomes(spark, [(1, 5.0, 1, 0), (2, 1.0, 0, 0)])
    got = [(r["seq"], r["topic"], r["user_id"]) for r in ev.merged_log(e, o).orderBy("seq").collect()]
    assert got == [(0, "outcomes", 2), (1, "exposures", 2), (2, "exposures", 1), (3, "outcomes", 1)]


def test_exposure_validation_reasons(spark):
    rows = [(1, 1.0, 1, *[0.0] * 12), (2, None, 1, *[0.0] * 12), (3, 1.0, 5, *[0.0] * 12),
            (4, 1.0, 0, None, *[0.0] * 11), (5, 1.0, 0, float("nan"), *[0.0] * 11), (6, 1.0, 0, 1e12, *[0.0] * 11)]
    got = {r["user_id"]: r["reason"] for r in ev.validate_exposures(spark.createDataFrame(rows, EXPOSURE_LOG_SCHEMA))
           .collect()}
    assert got == {1: None, 2: "null_event_time", 3: "bad_treatment", 4: "null_feature", 5: "nonfinite_feature",
                   6: None}
    assert FEATURES[0] == "f0"

"""Per-partner views: sample ratio by partner and day, Qini area by partner, paired bootstrap by partner."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from effectlab.operators import experiment as ex
from effectlab.plans import experiment as plan
from effectlab.plans import targeting
from effectlab.sources.tables import STRATEGIES, TRIAL_USERS_SCHEMA
from tests.conftest import duck_tables
from tests.test_ranking_and_curves import brute_auc

USABLE_SQL = """
WITH v AS (SELECT * FROM trial_users WHERE treatment IN (0, 1) AND visit IN (0, 1)),
d AS (SELECT DISTINCT * FROM v)
SELECT * FROM d WHERE user_id IN (SELECT user_id FROM d GROUP BY user_id HAVING count(*) = 1)
"""


def test_srm_by_partner_day_matches_counts_and_chi_square(spark, sf001):
    counts = duck_tables(sf001).execute(f"""
        SELECT partner_id, CAST(assigned_at AS DATE) AS day, count(*) AS n,
               count(*) FILTER (WHERE treatment = 1) AS nt
        FROM ({USABLE_SQL}) WHERE assigned_at IS NOT NULL GROUP BY 1, 2""").fetchall()
    got = {(r["partner_id"], r["assignment_date"]): r for r in plan.srm_by_partner_day(spark, sf001).collect()}
    assert len(got) == len(counts)
    for pid, day, n, nt in counts:
        r = got[(pid, day)]
        chi2 = (nt - 0.85 * n) ** 2 / (0.85 * n) + ((n - nt) - 0.15 * n) ** 2 / (0.15 * n)
        p = math.erfc(math.sqrt(chi2 / 2))
        assert (r["n_total"], r["n_treated"], r["n_control"]) == (n, nt, n - nt)
        assert r["chi2"] == pytest.approx(chi2, rel=1e-9, abs=1e-12)
        assert r["p_value"] == pytest.approx(p, rel=1e-9, abs=1e-15)
        assert r["passed"] == (p > 0.01)


def test_qini_by_partner_matches_brute_force(spark, sf001):
    con = duck_tables(sf001)
    sheet = con.execute(f"""
        SELECT u.partner_id, s.* FROM score_sheet s JOIN ({USABLE_SQL}) u USING (user_id)
        WHERE s.split = 'test'""").df()
    got = {(r["partner_id"], r["strategy"]): r for r in targeting.qini_by_partner(spark, sf001).collect()}
    expected = {}
    for pid, part in sheet.groupby("partner_id"):
        for s in STRATEGIES:
            p = part[part[s].notna() & ~np.isnan(part[s].astype(float))]
            if p.empty:
                continue
            y, t, sc = p.outcome.to_numpy(), p.treatment.to_numpy(), p[s].to_numpy(dtype=float)
            rankable = t.min() == 0 and t.max() == 1 and y.min() < y.max()
            expected[(pid, s)] = (len(p), brute_auc(y, t, sc) if rankable else None)
    assert set(got) == set(expected)
    for key, (n, auc) in expected.items():
        assert got[key]["n_rows"] == n
        if auc is None:
            assert got[key]["qini_auc"] is None and got[key]["rank"] is None
        else:
            assert got[key]["qini_auc"] == pytest.approx(auc, rel=1e-9, abs=1e-12)
    overall = {r["strategy"]: r["qini_auc"] for r in targeting.qini_auc(spark, sf001).collect()}
    best_overall = max(sorted(overall), key=lambda s: overall[s])
    by_partner = pd.DataFrame([r.asDict() for r in got.values()])
    assert (by_partner.overall_best == best_overall).all()
    for pid, part in by_partner[by_partner.qini_auc.notna()].groupby("partner_id"):
        top = part.sort_values(["qini_auc", "strategy"], ascending=[False, True]).iloc[0]
        assert top["rank"] == 1 and top["best"] and top["agrees"] == (top["strategy"] == best_overall)
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))


def partner_rows(spark):
    """Users of four partners built here: paired outcomes, one arm only, a NULL partner, NULL conversions."""
    rng = np.random.default_rng(5)
    rows, uid = [], 0

    def add(pid, t, v, c):
        nonlocal uid
        uid += 1
        rows.append((uid, pid, None, *[0.5] * 12, t, c, v, 0))

    for _ in range(400):                       # partner 1: conversion equals visit for every user
        t = int(rng.random() < 0.7)
        v = int(rng.random() < 0.2 + 0.1 * t)
        add(1, t, v, v)
    for _ in range(30):                        # partner 2: treated users only
        add(2, 1, int(rng.random() < 0.3), 0)
    for _ in range(200):                       # NULL partner
        t = int(rng.random() < 0.5)
        add(None, t, int(rng.random() < 0.3), int(rng.random() < 0.1))
    for i in range(200):                       # partner 3: every fourth conversion missing
        t = int(rng.random() < 0.5)
        add(3, t, int(rng.random() < 0.4), None if i % 4 == 0 else int(rng.random() < 0.2))
    return spark.createDataFrame(rows, TRIAL_USERS_SCHEMA).repartition(4), pd.DataFrame(
        rows, columns=TRIAL_USERS_SCHEMA.fieldNames())


def test_bootstrap_by_partner_is_paired_seeded_and_whole(spark):
    df, pdf = partner_rows(spark)
    a = ex.bootstrap_effects_by(df, "partner_id", ["visit", "conversion"]).collect()
    b = ex.bootstrap_effects_by(df.repartition(7), "partner_id", ["visit", "conversion"]).collect()
    assert a == b
    got = {(r["partner_id"], r["outcome"]): r for r in a}
    assert len(got) == 8
    for (pid, o), r in got.items():
        part = pdf[pdf.partner_id.isna()] if pid is None else pdf[pdf.partner_id == pid]
        part = part[part[o].notna()]
        yt, yc = part[part.treatment == 1][o], part[part.treatment == 0][o]
        assert (r["n_treated"], r["n_control"]) == (len(yt), len(yc))
        if len(yc) == 0:
            assert r["ate"] is None and r["ci_low"] is None and r["n_boot"] == 0
            continue
        ate = yt.mean() - yc.mean()
        assert r["ate"] == pytest.approx(ate, abs=1e-12)
        assert r["n_boot"] == 200
        assert r["ci_low"] <= ate <= r["ci_high"]
        se = math.sqrt(yt.var() / len(yt) + yc.var() / len(yc))
        assert (r["ci_high"] - r["ci_low"]) == pytest.approx(2 * 1.96 * se, rel=0.3)
    # one weight per cell and resample serves both outcomes, so identical outcomes give identical intervals
    assert (got[(1, "visit")]["ci_low"], got[(1, "visit")]["ci_high"]) == \
        (got[(1, "conversion")]["ci_low"], got[(1, "conversion")]["ci_high"])

"""Watermark state, subgroup effects, placebo experiments, log reconciliation, CSV import and result documents."""

from __future__ import annotations

import datetime
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from effectlab.operators.events import placebo_alarms
from effectlab.plans import etl, events, experiment, targeting
from effectlab.sources.tables import CSV_FORMAT, FEATURES, SCHEMAS, read_table


def plain_state_cost(rows: list[tuple], join_reach: int, wait: int) -> tuple:
    rows = [r for r in rows if r[1] is not None and math.isfinite(r[1])]
    top, late, accepted, joins, distinct = -math.inf, 0, [], [], []
    for row in rows:
        if top - row[1] > wait:
            late += 1
        else:
            accepted.append(row)
        top = max(top, row[1])
        joins.append(sum(top - r[1] <= wait + join_reach for r in accepted))
        distinct.append(len({r for r in accepted if top - r[1] <= wait}))
    sizes = [f(s) for s in (joins, distinct) for f in (max, np.mean)] if rows else [0, None, 0, None]
    return (wait, len(rows), late, *(x if x is None else pytest.approx(x) for x in sizes))


def test_longer_watermarks_hold_more_and_lose_less(spark, sf001):
    rows = sorted(events.watermark_state_cost(spark, sf001).collect())
    for a, b in zip(rows, rows[1:]):
        if a["log"] == b["log"]:
            assert a["n_late"] >= b["n_late"] and a["peak_join_rows"] <= b["peak_join_rows"] and a["peak_dedup_rows"] <= b["peak_dedup_rows"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subgroup_effects_match_direct_computation(spark, data_root, folder):
    if not os.path.isdir(f"{data_root}/{folder}"):
        pytest.skip(f"no {folder} tables")
    users = experiment.usable(spark, f"{data_root}/{folder}").toPandas()
    got = {(r["feature"], r["grp"]): r for r in experiment.subgroup_effect_scan(spark, f"{data_root}/{folder}").collect()}
    n_groups = 0

    def effect(rows):
        arms = [rows.visit[rows.treatment == arm].astype(float) for arm in (1, 0)]
        return len(arms[0]), len(arms[1]), arms[0].mean() - arms[1].mean(), math.sqrt(sum(a.var(ddof=1) / len(a) for a in arms if len(a)))

    for feature in FEATURES:
        rows = users[np.isfinite(users[feature].astype(float))]
        values = np.sort(rows[feature].to_numpy(float))
        cuts = [values[math.ceil(p * len(values)) - 1] for p in (0.25, 0.5, 0.75)]
        group = 1 + sum((rows[feature] > cut).astype(int) for cut in cuts)
        for g in sorted(set(group)):
            n_groups += 1
            r = got[feature, g]
            own, (_, _, rest, rest_se) = effect(rows[group == g]), effect(rows[group != g])
            p = math.erfc(abs(own[2] - rest) / math.hypot(own[3], rest_se) / math.sqrt(2))
            expected = (rows[feature][group == g].min(), rows[feature][group == g].max(), *own, rest, p)
            for e, v in zip(expected, (r["low"], r["high"], r["n_treated"], r["n_control"], r["ate"], r["se"], r["rest_ate"], r["p_value"])):
                assert v is None if e != e else v == pytest.approx(e, rel=1e-7, abs=1e-12)
            assert r["differs"] is None if p != p else r["differs"] == (p < 0.05 / 48)
    assert n_groups == len(got)


def test_peeking_raises_more_false_alarms_and_layout_changes_nothing(spark):
    start = datetime.datetime(2026, 3, 2)
    users = spark.createDataFrame([(i, int(i * 7919 % 10 == 0), start + datetime.timedelta(seconds=i // 3)) for i in range(6000)],
                                  "user_id long, visit int, assigned_at timestamp")
    found = [sorted(tuple(r) for r in placebo_alarms(u).collect()) for u in (users.repartition(3), users.repartition(11, "visit"))]
    assert found[0] == found[1]
    (_, runs, valid, _), (_, _, naive, rate) = found[0]
    assert runs == 200 and valid <= naive and rate == naive / 200
    # With twelve looks at a true null, a 5% test errs in about a fifth of the runs, the sequence in few.
    assert 0.08 < rate < 0.4 and valid <= 10
    assert [r["n_false_alarms"] for r in placebo_alarms(users.where("false")).collect()] == [0, 0]


def test_users_that_hit_a_check_are_listed(spark, sf001, tmp_path):
    summary = {r["check"]: r["n_users"] for r in events.reconcile_logs(spark, sf001, str(tmp_path)).collect()}
    hits = spark.read.parquet(f"{tmp_path}/hits").groupBy("check").count().collect()
    assert len(summary) == 7 and {r["check"]: r["count"] for r in hits} == {c: n for c, n in summary.items() if n}


def test_csv_round_trip_keeps_every_value(spark, sf0001, tmp_path):
    # Made-up values that text formats tend to lose.
    odd = [(2**62 + 1, -1, datetime.datetime(2026, 3, 2, 23, 59, 59, 999999), math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324, -0.0, 1e300,
            None, 1 / 3, 1e12, 123456789.123456789, 7.0, None, -1, 2, None), (1, 1, None, *[None] * 12, 1, 0, 1, 0)]
    stored = read_table(spark, sf0001, "trial_users")
    rows = stored.union(spark.createDataFrame(odd * 2, SCHEMAS["trial_users"]))
    rows.repartition(3).write.options(**CSV_FORMAT).csv(f"{tmp_path}/csv")
    got = etl.import_csv_export(spark, f"{tmp_path}/csv", f"{tmp_path}/table")
    assert got.schema == stored.schema
    assert sorted(map(repr, got.collect())) == sorted(map(repr, rows.collect()))


def test_csv_import_refuses_malformed_rows_and_foreign_headers(spark, sf0001, tmp_path):
    names = [f.name for f in SCHEMAS["trial_users"]]
    bad = [("text", "Malformed records", names, "x"), ("header", "header does not conform", names[::-1], "1")]
    for name, complaint, header, value in bad:
        lines = [",".join(header), ",".join([value] * len(names))]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
        with pytest.raises(Exception, match=complaint):
            etl.import_csv_export(spark, str(tmp_path / f"{name}.csv"), f"{tmp_path}/{name}-table")


def test_strategy_without_test_rows_keeps_its_row(spark, sf0001):
    impact = targeting.business_impact(spark, sf0001).where("strategy != 'random' or split = 'val'")
    rows = {r["strategy"]: r for r in targeting.policy_report_from_impact(impact, ["random", "s_learner", "unseen"]).collect()}
    assert rows["random"]["selected_fraction"] is not None and rows["random"]["profit"] is rows["random"]["in_sample_fraction"] is None
    assert rows["s_learner"]["profit"] is not None and rows["unseen"]["selected_fraction"] is None

"""Reports over missing arms, constant columns and malformed records, all made up for these tests."""

from __future__ import annotations

import pytest

from effectlab.operators import curves, events, experiment, policy
from effectlab.streaming.ab_stream import read_pair_count


def test_verdict_without_a_lift_says_nan(spark):
    effects = spark.createDataFrame(
        [("visit", 0.1, 0.05, 0.15, None, 10, 10)],
        "outcome string, ate double, ci_low double, ci_high double, relative_lift double, n_treated long, n_control long")
    assert experiment.verdict(effects).first()["headline"].endswith("relative lift nan%")


def test_budget_without_a_control_arm_has_no_uplift(spark):
    rows = spark.createDataFrame([("s", i, 1, i % 2, float(i)) for i in range(20)],
                                 "strategy string, user_id long, treatment int, outcome int, score double")
    got = policy.budget_curve(curves.ranked_rows(rows, ["strategy"], both_arms=False), ["strategy"]).collect()
    assert got and all(r["uplift"] is None for r in got)


def test_times_that_are_no_number_have_no_timestamp(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (None,), (0.0,)], "event_time double")
    assert [r[0] is None for r in df.select(events.event_ts()).collect()] == [True, True, True, False]


def test_pair_count_is_zero_only_before_the_first_batch(spark, tmp_path):
    assert read_pair_count(spark, str(tmp_path)) == 0
    (tmp_path / "partials").mkdir()
    assert read_pair_count(spark, str(tmp_path)) == 0
    # A made-up file that is no Parquet.
    (tmp_path / "partials" / "broken.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_pair_count(spark, str(tmp_path))

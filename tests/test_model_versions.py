"""The model registry and the weekly rollout, on users made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from effectlab.plans.rollout import  roll_out
from effectlab.sources.tables import FEATURES

MONDAY = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _learn_mean(task):
    return {"mean": task.rows.agg(F.avg("_y")).first()[0]}


def _add_mean(rows, parts):
    assert not {"treatment", "outcome", "visit"} & set(rows.columns)
    return rows.withColumn("score", F.col("f0") + parts["mean"])


def weekly_users(spark, weeks):
    """Users (week, treatment, visit) with random features; a week of None has no time."""
    rng = np.random.default_rng(3)
    rows = []
    for i, (week, t, y) in enumerate(weeks):
        # Every ninth user comes just before midnight on Sunday.
        at = None if week is None else MONDAY + timedelta(weeks=week, days=7 if i % 9 == 0 else 3) - timedelta(microseconds=1)
        rows.append((i, at, int(t), int(y), *map(float, rng.normal(size=12))))
    return spark.createDataFrame(rows, "user_id long, assigned_at timestamp, treatment int, visit int, "
                                 + ", ".join(f"{f} double" for f in FEATURES))


def plain_qini(score, t, y):
    """Normalized Qini area, one loop over distinct scores."""
    def area(by):
        total, n, gain = 0.0, 0, 0.0
        for s in sorted(set(by), reverse=True):
            top = by >= s
            n_t, n_c = (top & (t == 1)).sum(), (top & (t == 0)).sum()
            now = y[top & (t == 1)].sum() - y[top & (t == 0)].sum() * n_t / n_c if n_c else 0.0
            total, n, gain = total + (top.sum() - n) * (now + gain) / 2, top.sum(), now
        return total, n * gain / 2

    found, random = area(score)
    return (found - random) / (area(y * t - y * (1 - t))[0] - random)


def test_rollout_without_enough_to_learn_from(spark, tmp_path):
    one_armed = weekly_users(spark, [(0, 1, i % 2) for i in range(9)] + [(1, i % 2, i % 3 == 0) for i in range(9)])
    (row,) = roll_out(one_armed, f"{tmp_path}/a", "f0_and_mean").collect()
    assert (row["n_train"], row["n_eval"], row["qini_auc"], row["production"]) == (9, 9, None, True)
    assert roll_out(one_armed.limit(0), f"{tmp_path}/b", "f0_and_mean").count() == 0

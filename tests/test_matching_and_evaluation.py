"""Matched controls, the streaming test beside its batch effect, and the comparison of all strategies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from effectlab.operators.matching import matched_comparison, nearest_controls
from effectlab.plans import evaluation
from effectlab.plans.events import stream_against_batch
from effectlab.plans.observational import observational_effect
from effectlab.sources.tables import EXPOSURE_LOG_SCHEMA, FEATURES, OUTCOME_LOG_SCHEMA


def test_matches_are_the_nearest_controls(spark):
    rng = np.random.default_rng(1)
    rows = [(int(t), float(s), int(y)) for t, s, y in zip(rng.random(400) < 0.8, rng.integers(0, 300, 400) / 7, rng.integers(0, 2, 400))]
    users = spark.createDataFrame(rows, "treatment int, score double, visit int")
    controls = {s: np.mean([y for t, z, y in rows if t == 0 and z == s]) for t, s, _ in rows if t == 0}
    expected = {s: controls[min(controls, key=lambda c: (abs(c - s), c))] for t, s, _ in rows if t == 1}
    got = {r["score"]: r["visit"] for r in nearest_controls(users.repartition(5), ["visit"]).collect()}
    # Two controls at rounded distances from a score may count as equally near.
    assert got.keys() == expected.keys() and sum(got[s] != pytest.approx(v) for s, v in expected.items()) <= 2

    found = matched_comparison(users, "visit", F.col("score") > 20).first()
    treated = [(s, y) for t, s, y in rows if t == 1]
    assert found["matched_effect"] == pytest.approx(np.mean([y - got[s] for s, y in treated]))
    assert found["treated_share"] == pytest.approx(np.mean([s > 20 for s, _ in treated]))


def test_without_controls_only_counts_and_the_treated_share_remain(spark):
    users = spark.createDataFrame([(1, 1, *[0.5] * 12)] * 3, "treatment int, visit int, " + ", ".join(f"{f} double" for f in FEATURES))
    assert tuple(observational_effect(users, F.col("f1") > 0).first()) == (3, 0, None, None, 1.0, None, None)
    assert tuple(observational_effect(users.limit(0), F.col("f1") > 0).first()) == (0, 0, None, None, None, None, None)


def test_matching_undoes_a_known_bias(spark):
    """Made-up campaign: f1 raises visits by half and was favoured in choosing whom to treat; the treatment does nothing."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(6000, 12))
    t = rng.random(6000) < np.where(x[:, 1] > 0, 0.8, 0.3)
    y = rng.random(6000) < np.where(x[:, 1] > 0, 0.7, 0.2)
    users = spark.createDataFrame([(int(a), int(b), *map(float, r)) for a, b, r in zip(t, y, x)],
                                  "treatment int, visit int, " + ", ".join(f"{f} double" for f in FEATURES))
    found = observational_effect(users, F.col("f1") > 0).first()
    assert found["naive_effect"] > 0.2 and abs(found["matched_effect"]) < 0.06
    assert abs(found["matched_share"] - found["treated_share"]) < 0.06


def _write_logs(spark, users, folder):
    exposures = users.select("user_id", (1000.0 + F.col("user_id")).alias("event_time"), F.col("treatment").cast("long"),
                             *(F.lit(0.0).alias(f) for f in FEATURES))
    outcomes = users.select("user_id", (1002.0 + F.col("user_id")).alias("event_time"), F.col("visit").cast("long"), F.lit(0).cast("long").alias("conversion"))
    assert exposures.columns == EXPOSURE_LOG_SCHEMA.names and outcomes.columns == OUTCOME_LOG_SCHEMA.names
    exposures.write.parquet(f"{folder}/exposures")
    outcomes.write.parquet(f"{folder}/outcomes")


def test_streaming_test_without_events_fails(spark, tmp_path):
    users = spark.createDataFrame([], "user_id long, treatment int, visit int")
    _write_logs(spark, users, f"{tmp_path}/logs")
    with pytest.raises(RuntimeError, match="no joined events yet"):
        stream_against_batch(users, f"{tmp_path}/logs", f"{tmp_path}/out")


def test_evaluation_needs_users_of_both_splits(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/score_sheet.parquet").where("split = 'test'").write.parquet(f"{tmp_path}/score_sheet.parquet")
    with pytest.raises(ValueError, match="random/val"):
        evaluation.write_evaluation(spark, str(tmp_path), f"{tmp_path}/evaluation")

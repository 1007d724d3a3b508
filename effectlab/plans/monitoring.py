"""Decision-feed and feature-drift monitoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators import decisions as dec
from effectlab.operators import drift
from effectlab.operators.cleaning import usable_rows
from effectlab.operators.events import with_global_position
from effectlab.plans.experiment import DESIGN_TREATED_SHARE
from effectlab.session import scratch_dir
from effectlab.sources import streams as st
from effectlab.sources.tables import FEATURES, read_in_arrival_order, read_table

DRIFT_WINDOW = 1000


def _usable(spark, base_dir):
    return usable_rows(read_table(spark, base_dir, "trial_users"))


def decision_sink_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the decision feed into the decision table keyed by user; first written decision wins."""
    out = scratch_dir(spark, "decision_sink_upsert")
    table = f"{out}/decisions"
    feed = st.read_table_stream(spark, base_dir, "decision_feed")
    q = (feed.writeStream.foreachBatch(lambda batch, batch_id: dec.upsert_batch(batch, batch_id, table))
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return dec.read_decisions(spark, table)


def decision_batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per micro-batch of the decision feed: size, treated share, missing scores, write delay."""
    return dec.batch_summary(read_table(spark, base_dir, "decision_feed"))


def decision_consistency_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule breaks of the treat threshold and users whose replays changed their decision."""
    return dec.consistency_audit(read_table(spark, base_dir, "decision_feed"))


def decision_outcome_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed visit uplift by arm among users chosen to treat versus not."""
    decisions = dec.first_decisions(read_table(spark, base_dir, "decision_feed"))
    visits = dec.user_visits(read_table(spark, base_dir, "outcome_log"))
    return dec.outcome_lift(decisions, _usable(spark, base_dir), visits)


def partner_decision_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of decided users chosen for treatment per traffic partner."""
    decisions = dec.first_decisions(read_table(spark, base_dir, "decision_feed"))
    return dec.partner_share(decisions, _usable(spark, base_dir))


def scoring_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does the scorer keep up? Users, waiting time from accepted exposure to written decision, and backlog per hour."""
    records = st.decode_bus(read_table(spark, base_dir, "bus_messages").where("topic = 'exposures'"))
    return dec.scoring_load(records.where("reason is null").select("user_id", "ingested_at"), read_table(spark, base_dir, "decision_feed"))


def targeting_policy_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit rate under the scorer's decisions against treating everyone, nobody or a random share."""
    decisions = dec.first_decisions(read_table(spark, base_dir, "decision_feed")).select("user_id", "treat")
    users = _usable(spark, base_dir).select("user_id", "treatment", "visit", *FEATURES)
    return dec.policy_values(decisions.join(users, "user_id"), FEATURES, DESIGN_TREATED_SHARE)


def feature_drift_ks(spark: SparkSession, base_dir: str) -> DataFrame:
    """KS drift test of every feature: exposure events against the experiment population."""
    return drift.feature_drift(_usable(spark, base_dir), read_table(spark, base_dir, "exposure_log"), FEATURES)


def exposure_stream_in_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exposure events with their 0-based arrival position ``_pos``."""
    return with_global_position(read_in_arrival_order(spark, base_dir, "exposure_log"))


def drift_monitor_windows(spark: SparkSession, base_dir: str, window_size: int = DRIFT_WINDOW) -> DataFrame:
    """KS test of every window of 1000 exposure events against the experiment population; drifted ones raise alerts."""
    return run_drift_monitor(spark, base_dir, scratch_dir(spark, "drift_monitor_windows"), window_size)


def run_drift_monitor(spark: SparkSession, base_dir: str, out_dir: str, window_size: int = DRIFT_WINDOW) -> DataFrame:
    """Write every window's tests to ``tests`` and the drifted features among them to ``alerts``; return the tests."""
    found = drift.window_drift(_usable(spark, base_dir), exposure_stream_in_order(spark, base_dir), FEATURES, window_size)
    found.write.parquet(f"{out_dir}/tests")
    tests = spark.read.parquet(f"{out_dir}/tests")
    tests.where("drifted").write.parquet(f"{out_dir}/alerts")
    return tests

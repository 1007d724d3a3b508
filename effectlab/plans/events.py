"""Event-log reports and streaming A/B jobs over exposure_log, outcome_log and bus_messages.

Streaming queries run a bounded (available-now) Structured Streaming job into a
fresh folder under the shared checkpoint root and return the written result as
a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators import events as ev
from effectlab.operators import reconciliation
from effectlab.operators.lags import lag_profile
from effectlab.operators.watermarks import state_cost
from effectlab.session import scratch_dir
from effectlab.sources import streams as st
from effectlab.sources.documents import write_document
from effectlab.sources.tables import EXPOSURE_LOG_SCHEMA, OUTCOME_LOG_SCHEMA, read_in_arrival_order, read_table
from effectlab.streaming import ab_stream

STREAM_DEADLINE_SECONDS = 3600


def _logs(spark, base_dir):
    return read_table(spark, base_dir, "exposure_log"), read_table(spark, base_dir, "outcome_log")


def _log_streams(spark, base_dir):
    return st.read_table_stream(spark, base_dir, "exposure_log"), st.read_table_stream(spark, base_dir, "outcome_log")


def _run(spark, exposures, outcomes, name, **kw) -> str:
    out = scratch_dir(spark, name)
    ab_stream.run_to_completion(exposures, outcomes, f"{out}/out", f"{out}/checkpoint", **kw)
    return f"{out}/out"


def stream_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every exposure-outcome pair of a user within one hour, found by the stream-stream join."""
    e, o = _log_streams(spark, base_dir)
    out = _run(spark, e, o, "stream_interval_join", write_pairs=True)
    return spark.read.parquet(f"{out}/pairs").drop("batch_id")


def file_stream_ab_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running effect per one-minute exposure window from the streamed logs."""
    e, o = _log_streams(spark, base_dir)
    return ab_stream.read_running_ate(spark, _run(spark, e, o, "file_stream_ab_test"))


def dedup_stream_ab_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running effect with re-sent events counted once (de-duplication within the watermark)."""
    e, o = _log_streams(spark, base_dir)
    return ab_stream.read_running_ate(spark, _run(spark, e, o, "dedup_stream_ab_test", dedup=True))


def _bus_events(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exposure and outcome events of accepted bus records."""
    events = st.accepted(st.decode_bus(records))
    return (events.where("topic = 'exposures'").select("user_id", "event_time", "treatment"),
            events.where("topic = 'outcomes'").select("user_id", "event_time", "visit", "conversion"))


def bus_stream_ab_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running effect from raw bus records: decode both topics, skip poison records, join until all pairs are counted."""
    expected = ev.counted(ev.interval_pairs(*_bus_events(read_table(spark, base_dir, "bus_messages")))).count()
    out = scratch_dir(spark, "bus_stream_ab_test")
    run_bus_test(spark, st.read_bus_stream(spark, base_dir), out, expected, STREAM_DEADLINE_SECONDS)
    return ab_stream.read_running_ate(spark, out)


def run_bus_test(spark: SparkSession, records: DataFrame, out_dir: str, expected_pairs: int | None,
                 deadline_seconds: float, **options) -> dict:
    """The counted streaming test (see :func:`run_counted_test`) on bus records."""
    return run_counted_test(spark, *_bus_events(records), out_dir, expected_pairs, deadline_seconds, **options)


def run_counted_test(spark: SparkSession, exposures: DataFrame, outcomes: DataFrame, out_dir: str, expected_pairs: int | None,
                     deadline_seconds: float, **options) -> dict:
    """Run the streaming test until the expected pairs are counted or time is up.

    Writes and returns the document ``report``: completeness, the total effect,
    and the first checkpoints at which peeking and the always-valid sequence
    would have declared a winner.
    """
    query = ab_stream.start_ab_stream(exposures, outcomes, out_dir, f"{out_dir}/checkpoint", write_pairs=True, **options)
    report = ab_stream.await_pairs(spark, query, out_dir, expected_pairs, deadline_seconds)
    if report["pairs"]:
        pairs = spark.read.parquet(f"{out_dir}/pairs")
        last = ab_stream.read_running_ate(spark, out_dir).orderBy(F.col("window_start").desc()).first()
        report |= {"total": last.asDict(), "sequential": ev.sequential_summary(ev.sequential_paths(pairs), pairs).first().asDict()}
    write_document(spark, report, f"{out_dir}/report")
    return report


def stream_against_batch(users: DataFrame, log_dir: str, out_dir: str, deadline_seconds: float = STREAM_DEADLINE_SECONDS) -> DataFrame:
    """Does the streaming test find the effect of the experiment whose events it reads?

    ``users`` has the arm and the visit of every user; ``log_dir`` holds their
    events in the tables ``exposures`` and ``outcomes``, one of each per user.
    Writes the expected pairs and the batch effect to ``meta``, the running effect
    to ``effects`` and the streaming test's report.  Returns one row with both
    effects; without any pair it fails.
    """
    spark = users.sparkSession
    t, visit = F.col("treatment"), F.col("visit").cast("double")
    meta = users.agg(F.count("*").alias("expected_pairs"),
                     (F.avg(F.when(t == 1, visit)) - F.avg(F.when(t == 0, visit))).alias("batch_ate")).first().asDict()
    write_document(spark, meta, f"{out_dir}/meta")
    logs = (st.read_folder_stream(spark, f"{log_dir}/{name}", schema)
            for name, schema in (("exposures", EXPOSURE_LOG_SCHEMA), ("outcomes", OUTCOME_LOG_SCHEMA)))
    report = run_counted_test(spark, *logs, f"{out_dir}/stream", meta["expected_pairs"], deadline_seconds)
    if not report["pairs"]:
        raise RuntimeError("no joined events yet")
    ab_stream.read_running_ate(spark, f"{out_dir}/stream").write.parquet(f"{out_dir}/effects")
    total, batch = report["total"], meta["batch_ate"]
    agree = None not in (total["ate"], batch) and abs(total["ate"] - batch) <= 0.01 * abs(batch)
    return spark.createDataFrame(
        [(meta["expected_pairs"], report["pairs"], report["complete"], total["n_treated"], total["n_control"], total["ate"],
          total["ci_low"], total["ci_high"], batch, agree)],
        "expected_pairs long, n_pairs long, complete boolean, n_treated long, n_control long, streaming_ate double, "
        "ci_low double, ci_high double, batch_ate double, consistent boolean")


def event_batch_ate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch effect over all same-user exposure x outcome pairs (no time bound), with its metadata document."""
    found = write_event_meta(spark, base_dir, f"{scratch_dir(spark, 'event_batch_ate')}/meta")
    return spark.createDataFrame([tuple(found.values())], "n_events long, treated_rate double, control_rate double, batch_ate double")


def write_event_meta(spark: SparkSession, base_dir: str, out_path: str) -> dict:
    """Write the event metadata document (pair count, rates and batch effect) for consistency checks."""
    found = ev.batch_event_ate(*_logs(spark, base_dir)).first().asDict()
    write_document(spark, found, out_path)
    return found


def stream_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does the streaming total effect match the batch effect of the same events within 1%?"""
    running = file_stream_ab_test(spark, base_dir)
    last = running.orderBy(F.col("window_start").desc()).limit(1).collect()
    if not last:
        raise RuntimeError("no joined events yet")
    streaming_ate = last[0]["ate"]
    batch = event_batch_ate(spark, base_dir).select("batch_ate")
    s = F.lit(streaming_ate).cast("double")
    return batch.select(s.alias("streaming_ate"), F.col("batch_ate"),
                        F.coalesce(F.abs(s - F.col("batch_ate")) <= 0.01 * F.abs(F.col("batch_ate")),
                                   F.lit(False)).alias("consistent"))


def unmatched_exposures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exposures per arm whose outcome never arrived within the one-hour bound."""
    return ev.unmatched_exposures(*_logs(spark, base_dir))


def outcome_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from exposure to outcome per arm, to size the join bound and watermark."""
    return lag_profile(*_logs(spark, base_dir))


def event_lateness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events arriving more than ten minutes behind the log's running maximum event time."""
    parts = []
    for name in ("exposure_log", "outcome_log"):
        rep = ev.lateness(read_in_arrival_order(spark, base_dir, name))
        parts.append(rep.select(F.lit(name).alias("log"), "n_rows", "n_late", "late_share", "max_lateness_seconds"))
    return parts[0].unionByName(parts[1])


def watermark_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log and candidate watermark (10 minutes to 2 hours): events still dropped and events recovered.

    Weighs a longer watermark (more join and de-duplication state) against the
    late outcomes and exposures it would bring back into the running effect.
    """
    parts = []
    for name in ("exposure_log", "outcome_log"):
        rep = ev.watermark_recovery(read_in_arrival_order(spark, base_dir, name))
        parts.append(rep.select(F.lit(name).alias("log"), "*"))
    return parts[0].unionByName(parts[1])


def watermark_state_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that the join and the de-duplication keep in state, per log and candidate watermark.

    The other side of :func:`watermark_recovery`.  An exposure waits an hour
    longer than the watermark for its outcome; an outcome finds its exposure at once.
    """
    reach = {"exposure_log": ev.MAX_LAG_SECONDS, "outcome_log": 0}
    parts = [state_cost(read_in_arrival_order(spark, base_dir, name), seconds).select(F.lit(name).alias("log"), "*")
             for name, seconds in reach.items()]
    return parts[0].union(parts[1])


def log_export_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven checks, user by user, that the logs and the experiment export tell the same; users that hit go to a table."""
    return reconcile_logs(spark, base_dir, scratch_dir(spark, "log_export_reconciliation"))


def reconcile_logs(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write every user's checks to ``checks`` and those that hit to ``hits`` (check, user_id); return the summary."""
    users = reconciliation.user_checks(read_table(spark, base_dir, "trial_users"), *_logs(spark, base_dir))
    users.write.parquet(f"{out_dir}/checks")
    checked = spark.read.parquet(f"{out_dir}/checks")
    checked.select("user_id", F.inline("checks")).where("hit").select("check", "user_id").write.parquet(f"{out_dir}/hits")
    return reconciliation.summary(checked)


def merged_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both logs merged into one time-ordered log, exposures first at equal times."""
    return ev.merged_log(*_logs(spark, base_dir))


def exposure_feature_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each exposure with its validity and the first rule it breaks; rows go to the scoring input or to quarantine."""
    return run_exposure_validation(spark, base_dir, scratch_dir(spark, "exposure_feature_validation"))


def run_exposure_validation(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write accepted exposures to ``scoring_input`` and rejected ones, with their reason, to ``quarantine``."""
    checked = ev.validate_exposures(read_table(spark, base_dir, "exposure_log"))
    checked.where("valid").drop("valid", "reason").write.parquet(f"{out_dir}/scoring_input")
    checked.where(~F.col("valid")).write.parquet(f"{out_dir}/quarantine")
    return checked.select("user_id", "event_time", "valid", "reason")


def _pairs(spark, base_dir):
    return ev.interval_pairs(*_logs(spark, base_dir))


def sequential_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect every 500 joined pairs with the naive p-value and the always-valid sequence."""
    return ev.sequential_paths(_pairs(spark, base_dir))


def sequential_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """First checkpoints at which peeking and the always-valid sequence would declare a winner."""
    pairs = _pairs(spark, base_dir)
    return ev.sequential_summary(ev.sequential_paths(pairs), pairs)


def decode_bus_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed exposure and outcome events decoded from the streamed bus records; rejects quarantined."""
    out = scratch_dir(spark, "decode_bus_messages")
    decoded = st.decode_bus(st.read_bus_stream(spark, base_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        st.accepted(batch).write.mode("overwrite").parquet(f"{out}/events/batch_id={batch_id}")
        st.rejected(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    q = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/checkpoint") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(f"{out}/events").drop("batch_id")


def bus_quarantine_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected bus records per topic and reason, with how many had no key."""
    rej = st.rejected(st.decode_bus(read_table(spark, base_dir, "bus_messages")))
    return rej.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("n_records"),
                                              F.count(F.when(F.col("_null_key"), 1)).alias("n_null_key"))

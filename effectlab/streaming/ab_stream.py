"""The streaming A/B job: join exposures to outcomes, keep a running effect per window.

Both logs are Structured Streaming sources.  The stream-stream interval join
keeps state bounded by the 10-minute watermarks and the one-hour lag.  Each
micro-batch is reduced to additive per-window partial counts and written under
its own ``batch_id`` folder with overwrite, so a replayed batch replaces itself
and totals never double count.  The running effect is the sum of partials over
batches followed by a cumulative sum over the (small) window table.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from effectlab.operators.events import WATERMARK, enters_effect, interval_pairs, running_ate, window_partials

COUNTED = "counted_pairs"


def start_ab_stream(exposures: DataFrame, outcomes: DataFrame, out_dir: str, checkpoint: str, *,
                    dedup: bool = False, watermark: str = WATERMARK, write_pairs: bool = False,
                    available_now: bool = True, processing_time: str = "5 seconds") -> StreamingQuery:
    """Start the job; partials go to ``out_dir/partials``, joined pairs optionally to ``out_dir/pairs``.

    ``available_now`` runs the backlog to completion and stops (a bounded run);
    otherwise the query triggers every ``processing_time``.  Offsets, join state
    and de-duplication state live in ``checkpoint``, so a stopped job resumes
    where it left off.
    """
    pairs = interval_pairs(exposures, outcomes, watermark=watermark, dedup=dedup)
    pairs = pairs.observe(COUNTED, F.count(F.when(enters_effect(), 1)).alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        window_partials(batch).write.mode("overwrite").parquet(f"{out_dir}/partials/batch_id={batch_id}")
        if write_pairs:
            batch.write.mode("overwrite").parquet(f"{out_dir}/pairs/batch_id={batch_id}")
        batch.unpersist()

    writer = pairs.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def await_pairs(spark: SparkSession, query: StreamingQuery, out_dir: str, expected_pairs: int | None,
                deadline_seconds: float) -> dict:
    """Let the job run until it has counted the expected pairs, ends by itself or reaches the deadline; then stop it.

    Pairs are counted from the query's own progress reports, so waiting reads no
    data.  The result is taken from the written partials: ``pairs``,
    ``expected``, ``complete`` and ``seconds``.  A query that failed by itself
    raises its error; a batch cut short by stopping is done again on a restart.
    """
    start, counted_pairs, last = time.monotonic(), read_pair_count(spark, out_dir), ""
    while query.isActive and time.monotonic() - start < deadline_seconds:
        if expected_pairs is not None and counted_pairs >= expected_pairs:
            break
        query.awaitTermination(0.2)
        for progress in query.recentProgress:
            if progress.timestamp > last:
                last = progress.timestamp
                counted_pairs += progress.observedMetrics[COUNTED]["n"] if COUNTED in progress.observedMetrics else 0
    if not query.isActive and query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")
    query.stop()
    pairs = read_pair_count(spark, out_dir)
    return {"pairs": pairs, "expected": expected_pairs, "complete": expected_pairs is None or pairs >= expected_pairs,
            "seconds": round(time.monotonic() - start, 3)}


def read_pair_count(spark: SparkSession, out_dir: str) -> int:
    """Pairs counted so far; 0 before the first batch is written."""
    try:
        row = spark.read.parquet(f"{out_dir}/partials").selectExpr("sum(n_t + n_c) AS n").collect()[0]
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return 0
    return int(row["n"] or 0)


def read_running_ate(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running effect table from all written partials."""
    return running_ate(spark.read.parquet(f"{out_dir}/partials"))


def run_to_completion(exposures: DataFrame, outcomes: DataFrame, out_dir: str, checkpoint: str, **kw) -> None:
    query = start_ab_stream(exposures, outcomes, out_dir, checkpoint, **kw)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")

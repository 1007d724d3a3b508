"""Exposure and outcome event logs: pairing, effects, lateness and validation.

The same pairing expression serves batch DataFrames and streaming ones.  Pair
counts and batch effects that are defined over *all* pairs of a user are
computed from per-user aggregates (counts and sums multiply), so a user with
many events never produces its cross product.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from effectlab.functions.stats import is_finite, safe_div, two_sided_normal_p
from effectlab.operators.ranking import running_totals
from effectlab.sources.tables import FEATURES

MAX_LAG_SECONDS = 3600
WATERMARK = "10 minutes"
WINDOW_SECONDS = 60
Z_STREAM = 1.96


def event_ts(col: str = "event_time") -> Column:
    """Epoch seconds (double) as an event timestamp for watermarks; NULL for NaN and times out of range."""
    return F.timestamp_micros((F.col(col) * 1_000_000).try_cast("long"))


def interval_pairs(exposures: DataFrame, outcomes: DataFrame, max_lag: int = MAX_LAG_SECONDS,
                   watermark: str | None = None, dedup: bool = False) -> DataFrame:
    """Inner join of each outcome to each exposure of the same user within ``max_lag`` seconds after it.

    exposure_time <= outcome_time <= exposure_time + max_lag, on the stored
    double times; NULL times never pair.  For streams pass ``watermark``: both
    sides get an event-time watermark and a timestamp range condition (one
    second wider than the exact one) that lets Spark drop join state once it
    can no longer match.  ``dedup`` counts exact repeated rows of each log once
    (on streams with state bounded by the watermark).
    Besides the user, the join key holds a ``max_lag``-wide time bucket: an
    outcome sits in one bucket and an exposure is repeated for each bucket its
    window touches, so a very active user is matched bucket by bucket instead
    of scanning all of its exposure and outcome rows against each other.
    Columns: user_id, exposure_time, outcome_time, treatment, visit, conversion.
    """
    e = exposures.where(F.col("event_time").isNotNull())
    o = outcomes.where(F.col("event_time").isNotNull())
    if watermark:
        e = e.withColumn("e_ts", event_ts()).withWatermark("e_ts", watermark)
        o = o.withColumn("o_ts", event_ts()).withWatermark("o_ts", watermark)
        if dedup:
            e, o = e.dropDuplicatesWithinWatermark(), o.dropDuplicatesWithinWatermark()
    elif dedup:
        e, o = e.dropDuplicates(), o.dropDuplicates()
    width = float(max_lag)

    def bucket(c: Column) -> Column:
        return F.floor(c / width)

    et, end = F.col("event_time"), F.col("event_time") + F.lit(width)
    e = e.select(F.col("user_id").alias("e_user"), F.col("event_time").alias("exposure_time"), "treatment",
                 F.explode(F.sequence(bucket(et), bucket(end))).alias("e_bkt"), *(["e_ts"] if watermark else []))
    o = o.select(F.col("user_id").alias("o_user"), F.col("event_time").alias("outcome_time"), "visit", "conversion",
                 bucket(F.col("event_time")).alias("o_bkt"), *(["o_ts"] if watermark else []))
    cond = ((F.col("e_user") == F.col("o_user")) & (F.col("e_bkt") == F.col("o_bkt"))
            & (F.col("outcome_time") >= F.col("exposure_time"))
            & (F.col("outcome_time") <= F.col("exposure_time") + F.lit(width)))
    if watermark:
        cond = cond & (F.col("o_ts") >= F.col("e_ts") - F.expr("INTERVAL 1 SECOND")) \
            & (F.col("o_ts") <= F.col("e_ts") + F.expr(f"INTERVAL {max_lag + 1} SECONDS"))
    return e.join(o, cond, "inner").select(
        F.col("e_user").alias("user_id"), "exposure_time", "outcome_time", "treatment", "visit", "conversion")


def enters_effect() -> Column:
    """Whether a pair enters the effect: arm 0 or 1 and a known visit."""
    return F.col("treatment").isin(0, 1) & F.col("visit").isNotNull()


def counted(pairs: DataFrame) -> DataFrame:
    return pairs.where(enters_effect())


def window_partials(pairs: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per exposure-time window: pair counts and visit sums by arm (additive across batches)."""
    t, y = F.col("treatment"), F.col("visit")
    w = (F.floor(F.col("exposure_time") / window_seconds) * window_seconds).cast("long")
    return counted(pairs).groupBy(w.alias("window_start")).agg(
        F.count(F.when(t == 1, 1)).alias("n_t"), F.count(F.when(t == 0, 1)).alias("n_c"),
        F.coalesce(F.sum(F.when(t == 1, y)), F.lit(0)).alias("y_t"),
        F.coalesce(F.sum(F.when(t == 0, y)), F.lit(0)).alias("y_c"))


def running_ate(partials: DataFrame, z: float = Z_STREAM) -> DataFrame:
    """Cumulative effect per window from additive partials (several rows per window allowed).

    The CI uses the population variance p(1-p)/n of each arm.  The table has one
    row per window, so the cumulative window over it is small.
    """
    per = partials.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in ("n_t", "n_c", "y_t", "y_c")])
    w = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    cum = per.select("window_start", *[F.sum(c).over(w).alias(c) for c in ("n_t", "n_c", "y_t", "y_c")])
    pt = safe_div(F.col("y_t").cast("double"), F.col("n_t").cast("double"))
    pc = safe_div(F.col("y_c").cast("double"), F.col("n_c").cast("double"))
    ate = pt - pc
    se = F.sqrt(pt * (1 - pt) / F.col("n_t") + pc * (1 - pc) / F.col("n_c"))
    both = (F.col("n_t") > 0) & (F.col("n_c") > 0)
    return cum.select("window_start", F.col("n_t").alias("n_treated"), F.col("n_c").alias("n_control"),
                      F.when(both, ate).alias("ate"), F.when(both, ate - z * se).alias("ci_low"),
                      F.when(both, ate + z * se).alias("ci_high"))


def batch_event_ate(exposures: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Effect over every exposure x outcome pair of the same user, without building the pairs.

    Per user: exposure counts by logged arm, outcome count, visit sum and count;
    pair totals are products of those, summed over users.
    """
    t = F.col("treatment")
    e = exposures.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("e_all"), F.count(F.when(t == 1, 1)).alias("e_t"), F.count(F.when(t == 0, 1)).alias("e_c"))
    o = outcomes.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("o_all"), F.count("visit").alias("o_known"),
        F.coalesce(F.sum("visit"), F.lit(0)).alias("o_visits"))
    j = e.join(o, "user_id")
    agg = j.agg(F.sum(F.col("e_all") * F.col("o_all")).alias("n_events"),
                F.sum(F.col("e_t") * F.col("o_known")).alias("nt"), F.sum(F.col("e_t") * F.col("o_visits")).alias("yt"),
                F.sum(F.col("e_c") * F.col("o_known")).alias("nc"), F.sum(F.col("e_c") * F.col("o_visits")).alias("yc"))
    tr = safe_div(F.col("yt").cast("double"), F.col("nt").cast("double"))
    cr = safe_div(F.col("yc").cast("double"), F.col("nc").cast("double"))
    return agg.select(F.coalesce(F.col("n_events"), F.lit(0)).cast("long").alias("n_events"),
                      tr.alias("treated_rate"), cr.alias("control_rate"), (tr - cr).alias("batch_ate"))


def unmatched_exposures(exposures: DataFrame, outcomes: DataFrame, max_lag: int = MAX_LAG_SECONDS) -> DataFrame:
    """Exposures per logged arm whose user has no outcome within [t, t + max_lag].

    Times fall into ``max_lag``-wide buckets.  Inside a (user, bucket) the
    exposures and outcomes are merged and walked backwards in time (outcomes
    before exposures on equal times), so the next outcome time is a running
    minimum; outcomes of the following buckets come from a per-bucket table of
    earliest outcome times.  No exposure x outcome pairs, and no window holds
    more than one user-bucket.  Exposures without a time never match.
    """
    width = float(max_lag)

    def bucket(c: Column) -> Column:
        return F.floor(c / width)

    timed = exposures.where(F.col("event_time").isNotNull())
    e = timed.select("user_id", F.col("event_time").alias("t"), "treatment", F.lit(0).alias("_kind"))
    o = outcomes.where(F.col("event_time").isNotNull()).select(
        "user_id", F.col("event_time").alias("t"), F.lit(None).cast("long").alias("treatment"), F.lit(1).alias("_kind"))
    merged = e.unionByName(o).withColumn("_bkt", bucket(F.col("t")))
    ahead = Window.partitionBy("user_id", "_bkt").orderBy(F.col("t").desc(), F.col("_kind").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    nxt = merged.withColumn("_next", F.min(F.when(F.col("_kind") == 1, F.col("t"))).over(ahead)) \
        .where(F.col("_kind") == 0)
    # The window [t, t + max_lag] reaches the next bucket (two when the sum rounds up onto an edge).
    firsts = o.groupBy("user_id", bucket(F.col("t")).alias("_ob")).agg(F.min("t").alias("_first"))
    later = firsts.select("user_id", F.inline(F.array(
        F.struct((F.col("_ob") - 1).alias("_bkt"), F.col("_first").alias("_first")),
        F.struct((F.col("_ob") - 2).alias("_bkt"), F.col("_first").alias("_first"))))) \
        .groupBy("user_id", "_bkt").agg(F.min("_first").alias("_later"))
    found = F.least(F.col("_next"), F.col("_later"))
    matched = found.isNotNull() & (found <= F.col("t") + width)
    timed_counts = nxt.join(later, ["user_id", "_bkt"], "left").groupBy("treatment").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(~matched, 1)).alias("u"))
    untimed = exposures.where(F.col("event_time").isNull()).groupBy("treatment").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.lit(1)).alias("u"))
    return timed_counts.unionByName(untimed).groupBy("treatment").agg(
        F.sum("n").alias("n_exposures"), F.sum("u").alias("n_unmatched")
    ).withColumn("unmatched_share", F.col("n_unmatched") / F.col("n_exposures"))


def with_global_position(df: DataFrame, block: int = 4096) -> DataFrame:
    """Add ``_pos``: 0-based arrival position (file order, then row order inside the file).

    Needs ``_file`` and ``_row`` (see the arrival-order reader).  File offsets
    come from a per-file count table, one row per file.
    """
    files = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    return df.join(offsets, "_file").withColumn("_pos", F.col("_off") + F.col("_row")).drop("_off")


def shortfall(log: DataFrame, block: int = 4096) -> DataFrame:
    """Rows with an event time and ``_short``: how far each is behind the largest earlier event time.

    The running maximum over arrival order is computed per block of positions
    (bounded window) plus the maximum of all earlier blocks (a small table).
    ``_short`` is NULL for the first row.
    """
    rows = with_global_position(log).where(F.col("event_time").isNotNull()) \
        .withColumn("_blk", F.floor(F.col("_pos") / block))
    blocks = rows.groupBy("_blk").agg(F.max("event_time").alias("_bmax"))
    wb = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select("_blk", F.max("_bmax").over(wb).alias("_prior"))
    wi = Window.partitionBy("_blk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    m = rows.join(prior, "_blk").withColumn("_in", F.max("event_time").over(wi))
    return m.withColumn("_short", F.greatest(F.col("_prior"), F.col("_in")) - F.col("event_time"))


def lateness(log: DataFrame, watermark_seconds: float = 600.0, block: int = 4096) -> DataFrame:
    """Rows arriving more than ``watermark_seconds`` behind the largest earlier event time.

    Returns n_rows, n_late, late_share, max_lateness_seconds.
    """
    short = F.col("_short")
    late = short > watermark_seconds
    return shortfall(log, block).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late, 1)).alias("n_late"),
        F.coalesce(F.max(F.when(late, short)), F.lit(0.0)).alias("max_lateness_seconds")) \
        .withColumn("late_share", safe_div(F.col("n_late").cast("double"), F.col("n_rows").cast("double")))


def watermark_recovery(log: DataFrame, base_seconds: float = 600.0,
                       candidates: tuple[float, ...] = (900.0, 1800.0, 3600.0, 5400.0, 7200.0),
                       block: int = 4096) -> DataFrame:
    """What longer watermarks would keep: per candidate, rows still dropped and rows recovered.

    A row is dropped by a watermark W when it arrives more than W behind the
    largest earlier event time.  One pass counts every candidate.  Columns:
    watermark_seconds, n_rows, n_late, late_share, n_recovered (rows dropped at
    ``base_seconds`` but kept at W), recovered_share (of the rows dropped at the base).
    """
    short = F.col("_short")
    marks = [float(base_seconds)] + [float(c) for c in candidates if c > base_seconds]
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count(F.when(short > w, 1)).alias(f"late{i}") for i, w in enumerate(marks)]
    wide = shortfall(log, block).agg(*aggs)
    base = F.col("late0")
    rows = [F.struct(F.lit(w).alias("watermark_seconds"), F.col("n_rows"), F.col(f"late{i}").alias("n_late"),
                     safe_div(F.col(f"late{i}").cast("double"), F.col("n_rows").cast("double")).alias("late_share"),
                     (base - F.col(f"late{i}")).alias("n_recovered"),
                     safe_div((base - F.col(f"late{i}")).cast("double"), base.cast("double")).alias("recovered_share"))
            for i, w in enumerate(marks)]
    return wide.select(F.inline(F.array(*rows)))


def merged_log(exposures: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Both logs as one time-ordered log: seq from 0, exposures before outcomes at equal times."""
    e = exposures.where(F.col("event_time").isNotNull()).select(
        F.lit("exposures").alias("topic"), "user_id", "event_time", F.lit(0).cast("long").alias("_prio"))
    o = outcomes.where(F.col("event_time").isNotNull()).select(
        F.lit("outcomes").alias("topic"), "user_id", "event_time", F.lit(1).cast("long").alias("_prio"))
    ranked = running_totals(e.unionByName(o), [], "event_time", descending=False, tiebreak=F.col("_prio"))
    return ranked.select((F.col("_pos") - 1).alias("seq"), "topic", "user_id", "event_time")


def validate_exposures(exposures: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Each exposure with ``valid`` and the first failing rule as ``reason`` (NULL when valid)."""
    any_null = F.lit(False)
    any_nonfinite = F.lit(False)
    for f in features:
        any_null = any_null | F.col(f).isNull()
        any_nonfinite = any_nonfinite | (F.col(f).isNotNull() & ~is_finite(F.col(f)))
    t = F.col("treatment")
    reason = (F.when(F.col("user_id").isNull(), F.lit("missing_user"))
              .when(F.col("event_time").isNull(), F.lit("null_event_time"))
              .when(t.isNull() | ~t.isin(0, 1), F.lit("bad_treatment"))
              .when(any_null, F.lit("null_feature"))
              .when(any_nonfinite, F.lit("nonfinite_feature")))
    return exposures.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def judged_checkpoints(blocks: DataFrame, keys: list[str], step: int, alpha: float = 0.05, tau: float = 0.05) -> DataFrame:
    """Judge the running effect after every full block, per group of ``keys``.

    ``blocks`` holds the sums n_t, n_c, y_t, y_c of blocks ``_blk`` (from 1) of
    ``step`` rows each; a group with less than one block is judged at its end.
    Gives a naive two-sided p-value and an always-valid (mixture SPRT)
    confidence sequence.  Checkpoints with an empty arm are left out.
    """
    w = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, 0)
    rows = F.col("n_t") + F.col("n_c")
    cum = blocks.select(*keys, "_blk", F.sum(rows).over(Window.partitionBy(*keys)).alias("_N"), F.sum(rows).over(w).alias("_rows"),
                        *[F.sum(k).over(w).alias(k) for k in ("n_t", "n_c", "y_t", "y_c")])
    keep = (F.col("_rows") == F.col("_blk") * step) | ((F.col("_N") < step) & (F.col("_rows") == F.col("_N")))
    pt = F.col("y_t") / F.col("n_t")
    pc = F.col("y_c") / F.col("n_c")
    v = F.greatest(pt * (1 - pt) / F.col("n_t") + pc * (1 - pc) / F.col("n_c"), F.lit(1e-12))
    kept = cum.where(keep & (F.col("n_t") > 0) & (F.col("n_c") > 0)).select(
        *keys, F.col("_rows").cast("long").alias("n"), (pt - pc).alias("ate"), v.alias("variance"))
    t2 = tau * tau
    var = F.col("variance")
    radius = F.sqrt(2 * var * (var + t2) / t2 * (F.lit(math.log(1 / alpha)) + 0.5 * F.log((var + t2) / var)))
    return kept.select(*keys, "n", "ate", "variance", two_sided_normal_p(F.col("ate") / F.sqrt(var)).alias("p_value"),
                       (F.col("ate") - radius).alias("cs_low"), (F.col("ate") + radius).alias("cs_high"))


def arm_sums(treatment: Column, visit: Column) -> list[Column]:
    """Rows and visits of both arms, as aggregates n_t, n_c, y_t, y_c."""
    return [F.count(F.when(treatment == 1, 1)).alias("n_t"), F.count(F.when(treatment == 0, 1)).alias("n_c"),
            F.coalesce(F.sum(F.when(treatment == 1, visit)), F.lit(0)).alias("y_t"),
            F.coalesce(F.sum(F.when(treatment == 0, visit)), F.lit(0)).alias("y_c")]


def sequential_paths(pairs: DataFrame, step: int = 500) -> DataFrame:
    """Running effect every ``step`` counted pairs in outcome-time order, judged by :func:`judged_checkpoints`.

    Pairs are ranked by outcome time, then exposure time, then user id, with the
    range-bucketed ranking; only the small table of blocks is ordered.
    """
    ranked = running_totals(counted(pairs), [], "outcome_time", descending=False,
                            tiebreak=[F.col("exposure_time"), F.col("user_id")])
    blocks = ranked.groupBy(F.ceil(F.col("_pos") / step).alias("_blk")).agg(*arm_sums(F.col("treatment"), F.col("visit")))
    return judged_checkpoints(blocks, [], step)


def placebo_alarms(users: DataFrame, runs: int = 200, share: float = 0.85, step: int = 500, seed: int = 42) -> DataFrame:
    """How many placebo experiments on real users raise a false alarm when every checkpoint is looked at.

    Each run deals the users anew by a hash of user, run and seed, with
    ``share`` of them treated, and leaves their visits alone, so there is no
    effect to find.  Users come by ``assigned_at``, then user_id.  All runs are
    dealt in one pass that leaves a few sums per run and block of ``step`` users.
    Returns one row for the naive test and one for the always-valid sequence.
    """
    ranked = running_totals(users.select("user_id", "visit", F.unix_micros("assigned_at").alias("_at")), [], "_at",
                            descending=False, tiebreak=F.col("user_id"))
    dealt = ranked.select("user_id", "visit", F.ceil(F.col("_pos") / step).alias("_blk"),
                          F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run"))
    draw = F.shiftrightunsigned(F.xxhash64("user_id", "run", F.lit(seed)), 11) / float(1 << 53)
    arm = F.when(draw < share, 1).otherwise(0)
    paths = judged_checkpoints(dealt.groupBy("run", "_blk").agg(*arm_sums(arm, F.col("visit"))), ["run"], step)
    alarms = paths.groupBy("run").agg(
        F.max((F.col("p_value") < 0.05).cast("int")).alias("naive"),
        F.max(((F.col("cs_low") > 0) | (F.col("cs_high") < 0)).cast("int")).alias("always_valid"))
    found = alarms.agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("naive", "always_valid")))
    return found.select(F.inline(F.array(*(F.struct(
        F.lit(m).alias("method"), F.lit(runs).cast("long").alias("n_runs"), F.col(m).alias("n_false_alarms"),
        (F.col(m) / runs).alias("false_alarm_rate")) for m in ("naive", "always_valid")))))


def sequential_summary(paths: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pair count, checkpoints, and the first checkpoint where the naive test and the
    always-valid sequence each exclude no effect."""
    n = counted(pairs).agg(F.count(F.lit(1)).alias("n_pairs")).withColumn("_one", F.lit(1))
    s = paths.agg(F.count(F.lit(1)).alias("n_checkpoints"),
                  F.min(F.when(F.col("p_value") < 0.05, F.col("n"))).alias("naive_first_n"),
                  F.min(F.when((F.col("cs_low") > 0) | (F.col("cs_high") < 0), F.col("n"))).alias("msprt_first_n")
                  ).withColumn("_one", F.lit(1))
    return n.join(s, "_one").select("n_pairs", "n_checkpoints", "naive_first_n", "msprt_first_n")

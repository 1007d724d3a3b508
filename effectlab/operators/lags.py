"""Exposure-to-outcome lag profile over all same-user pairs, without forming the pairs.

A user with n exposures and m outcomes has n*m pairs, so one very active user
makes a pairs join quadratic.  Every statistic here is instead a sum over
exposures of one count: how many outcomes of the exposure's user fall at or
before a query time x (``ot <= et + v`` means ``lag <= v``).

Those counts come from merging query times with outcome times in one sort per
(user, time range).  A user with more rows than ``HEAVY_ROWS`` is cut into time
ranges at approximate percentiles of its own times, so no task holds a whole
user; outcome totals of earlier ranges are added from a small per-range table.

Quantiles: candidate lags come from a bounded sample of pairs (each user gives
about ``sample_pairs`` pairs at most, all of them when it has fewer).  The exact
pair rank of every candidate is counted as above, and the value bracket around
each wanted rank is narrowed on the driver (a few numbers per arm) until a
stored lag within the rank tolerance is found.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HEAVY_ROWS = 200_000
RANGES = 64
BROADCAST_HEAVY_USERS = 100_000
LAG_PROBS = (0.5, 0.9, 0.99)
OVER_SECONDS = 3600.0


def heavy_bounds(times: DataFrame, rows_per_time: int = 1, heavy_rows: int = HEAVY_ROWS,
                 ranges: int = RANGES) -> tuple[DataFrame | None, int]:
    """Time-range boundaries for users whose (weighted) row count exceeds ``heavy_rows``.

    ``times`` holds (user_id, _x, _w): a time and the number of rows it stands
    for.  Returns ((user_id, _bounds) for heavy users or None when there are
    none, and the number of heavy users).  Boundaries are distinct approximate
    percentiles of the user's times.
    """
    counts = times.groupBy("user_id").agg(F.sum("_w").alias("_n"))
    heavy = counts.where(F.col("_n") * rows_per_time > heavy_rows).select("user_id")
    n_heavy = heavy.count()
    if n_heavy == 0:
        return None, 0
    if n_heavy <= BROADCAST_HEAVY_USERS:
        heavy = F.broadcast(heavy)
    probs = [i / ranges for i in range(1, ranges)]
    bounds = times.join(heavy, "user_id", "left_semi").groupBy("user_id").agg(
        F.array_distinct(F.array_sort(F.percentile_approx("_x", probs, 4 * ranges))).alias("_bounds"))
    return bounds, n_heavy


def _with_range(df: DataFrame, bounds: DataFrame | None, n_heavy_small: bool) -> DataFrame:
    if bounds is None:
        return df.withColumn("_rng", F.lit(0))
    b = F.broadcast(bounds) if n_heavy_small else bounds
    x = F.col("_x")
    rng = F.coalesce(F.size(F.filter("_bounds", lambda v: v < x)) * 2
                     + F.array_contains("_bounds", x).cast("int"), F.lit(0))
    return df.join(b, "user_id", "left").withColumn("_rng", rng).drop("_bounds")


def outcomes_before(queries: DataFrame, outcome_times: DataFrame, bounds: DataFrame | None = None,
                    small_bounds: bool = True) -> DataFrame:
    """Per query row: ``_cnt`` outcomes of its user with time <= ``_x`` (< when ``_strict``) and ``_last``, the latest.

    ``queries`` has user_id, _x (double), _strict (boolean) and any other
    columns, which are kept.  ``outcome_times`` has user_id, _x.  Rows at equal
    times order as strict queries, outcomes, then non-strict queries.
    """
    q = queries.withColumn("_tie", F.when(F.col("_strict"), F.lit(0)).otherwise(F.lit(2))) \
        .withColumn("_is_o", F.lit(0)).drop("_strict")
    o = outcome_times.select("user_id", "_x", F.lit(1).alias("_tie"), F.lit(1).alias("_is_o"))
    merged = _with_range(q.unionByName(o, allowMissingColumns=True), bounds, small_bounds)
    unit = ["user_id", "_rng"]
    inside = Window.partitionBy(*unit).orderBy("_x", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    o_time = F.when(F.col("_is_o") == 1, F.col("_x"))
    running = merged.withColumn("_cin", F.sum("_is_o").over(inside)).withColumn("_lin", F.max(o_time).over(inside))
    answered = running.where(F.col("_is_o") == 0)
    if bounds is None:
        return answered.select(*[c for c in answered.columns if c not in ("_cin", "_lin", "_tie", "_is_o", "_rng")],
                               F.col("_cin").alias("_cnt"), F.col("_lin").alias("_last"))
    totals = merged.groupBy(*unit).agg(F.sum("_is_o").alias("_rc"), F.max(o_time).alias("_rl"))
    before = Window.partitionBy("user_id").orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*unit, F.sum("_rc").over(before).alias("_oc"), F.max("_rl").over(before).alias("_ol"))
    out = answered.join(offsets.where(F.col("_oc").isNotNull()), unit, "left")
    keep = [c for c in answered.columns if c not in ("_cin", "_lin", "_tie", "_is_o", "_rng")]
    return out.select(*keep, (F.coalesce(F.col("_oc"), F.lit(0)) + F.col("_cin")).alias("_cnt"),
                      F.greatest(F.col("_ol"), F.col("_lin")).alias("_last"))


def _rank_window(n: int, p: float, rank_tol: float) -> tuple[int, int]:
    """Integer 0-based ranks accepted for quantile ``p`` of ``n`` values.

    When no rank is within tolerance (small groups) the rank is ceil(p*n)-1,
    the smallest value with at least a share p of values at or below it.
    """
    target, tol = p * (n - 1), rank_tol * n
    lo, hi = math.ceil(target - tol), math.floor(target + tol)
    if lo > hi:
        lo = hi = math.ceil(p * n) - 1
    return max(0, lo), min(n - 1, hi)


def lag_profile(exposures: DataFrame, outcomes: DataFrame, probs: tuple[float, ...] = LAG_PROBS,
                rank_tol: float = 0.001, sample_pairs: int = 4000, refine_points: int = 16,
                max_rounds: int = 80, seed: int = 7, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Delay from exposure to outcome over every same-user pair, per logged arm.

    Pairs are every exposure row with every outcome row of the same user, both
    times non-null, repeated rows pairing repeatedly; lag = outcome time minus
    exposure time in seconds.  Returns one row per treatment value (NULL its own
    group): n_pairs, share_negative (lag < 0) and share_over_hour (lag > 3600),
    both exact, and lag_p50/lag_p90/lag_p99: stored lags whose 0-based rank is
    within ``rank_tol * n_pairs`` of p*(n_pairs-1).  Users with more than
    ``heavy_rows`` (weighted) rows are cut into time ranges.
    """
    spark = exposures.sparkSession
    e = exposures.where(F.col("event_time").isNotNull()).select("user_id", F.col("event_time").alias("et"),
                                                                "treatment")
    o = outcomes.where(F.col("event_time").isNotNull()).select("user_id", F.col("event_time").alias("ot"))
    e.persist()
    o.persist()
    try:
        return _lag_profile(spark, e, o, probs, rank_tol, sample_pairs, refine_points, max_rounds, seed,
                            heavy_rows)
    finally:
        e.unpersist()
        o.unpersist()


def _lag_profile(spark, e, o, probs, rank_tol, sample_pairs, refine_points, max_rounds, seed,
                            heavy_rows):
    eu = e.groupBy("user_id", "treatment").agg(F.count(F.lit(1)).alias("ne"), F.min("et").alias("emin"),
                                               F.max("et").alias("emax"))
    ou = o.groupBy("user_id").agg(F.count(F.lit(1)).alias("no"), F.min("ot").alias("omin"), F.max("ot").alias("omax"))
    per_arm = eu.join(ou, "user_id").groupBy("treatment").agg(
        F.sum(F.col("ne") * F.col("no")).alias("n_pairs"),
        F.min(F.col("omin") - F.col("emax")).alias("min_lag"), F.max(F.col("omax") - F.col("emin")).alias("max_lag"))
    arms = {r["treatment"]: r.asDict() for r in per_arm.collect()}
    if not arms:
        return spark.createDataFrame([], "treatment bigint, n_pairs bigint, share_negative double, "
                                         "share_over_hour double, lag_p50 double, lag_p90 double, lag_p99 double")

    # Range cuts for very active users, from exposure and outcome times; a query
    # round asks up to ``per_exposure`` times per exposure.
    per_exposure = max(2, len(probs) * 11 + 2, len(probs) * (refine_points + 2))
    times = e.select("user_id", F.col("et").alias("_x"), F.lit(per_exposure).alias("_w")).unionByName(
        o.select("user_id", F.col("ot").alias("_x"), F.lit(1).alias("_w")))
    bounds, n_heavy = heavy_bounds(times, heavy_rows=heavy_rows)
    if bounds is not None:
        bounds = bounds.persist()
    o_times = o.select("user_id", F.col("ot").alias("_x"))

    def ask(query_rows: DataFrame) -> DataFrame:
        return outcomes_before(query_rows, o_times, bounds, n_heavy <= BROADCAST_HEAVY_USERS)

    # Exact shares: outcomes before each exposure, and at or before an hour
    # after it; summed over exposures the user's outcome total is n_pairs.
    share_q = e.select("user_id", "treatment", F.inline(F.array(
        F.struct(F.lit("neg").alias("_k"), F.col("et").alias("_x"), F.lit(True).alias("_strict")),
        F.struct(F.lit("hour").alias("_k"), (F.col("et") + OVER_SECONDS).alias("_x"), F.lit(False).alias("_strict")))))
    shares = ask(share_q).groupBy("treatment").agg(
        F.sum(F.when(F.col("_k") == "neg", F.col("_cnt"))).alias("n_neg"),
        F.sum(F.when(F.col("_k") == "hour", F.col("_cnt"))).alias("n_hour"))
    for r in shares.collect():
        a = arms.get(r["treatment"])
        if a is not None:
            a.update(n_neg=r["n_neg"] or 0, n_over=a["n_pairs"] - (r["n_hour"] or 0))

    # Round 0 candidates: quantiles of a bounded per-user sample of pairs.
    rate = F.least(F.lit(1.0), F.sqrt(F.lit(float(sample_pairs)) / (F.col("ne_all") * F.col("no"))))
    rates = e.groupBy("user_id").agg(F.count(F.lit(1)).alias("ne_all")).join(ou.select("user_id", "no"), "user_id") \
        .select("user_id", rate.alias("_rate"))
    es = e.join(rates, "user_id").where(F.rand(seed) < F.col("_rate")).select("user_id", "et", "treatment")
    os_ = o.join(rates, "user_id").where(F.rand(seed + 1) < F.col("_rate")).select("user_id", "ot")
    offsets = [0.0, -0.5, 0.5, -1.5, 1.5, -4.0, 4.0, -16.0, 16.0, -64.0, 64.0]
    sketch_ps = sorted({min(1.0, max(0.0, p + d * rank_tol)) for p in probs for d in offsets})
    sample = es.join(os_, "user_id").groupBy("treatment").agg(
        F.percentile_approx(F.col("ot") - F.col("et"), sketch_ps, 10000).alias("_q"))
    # A query point is (value, strict): strict counts lags < value, else lags <= value.
    cands = {t: {(a["min_lag"], False), (a["max_lag"], False)} for t, a in arms.items()}
    for r in sample.collect():
        cands[r["treatment"]].update((float(v), False) for v in r["_q"])

    state = {}
    for t, a in arms.items():
        for p in probs:
            state[(t, p)] = {"win": _rank_window(a["n_pairs"], p, rank_tol), "known": {}, "answer": None}
    for _ in range(max_rounds):
        table = [(t, float(v), bool(st)) for t, vs in cands.items() for v, st in vs]
        if not table:
            break
        cand_df = spark.createDataFrame(table, "treatment bigint, _v double, _strict boolean")
        q = e.join(F.broadcast(cand_df), e["treatment"].eqNullSafe(cand_df["treatment"])).select(
            "user_id", e["treatment"], "et", "_v", F.col("_strict").alias("_st"),
            (F.col("et") + F.col("_v")).alias("_x"), "_strict")
        counted = ask(q).groupBy("treatment", "_v", "_st").agg(
            F.sum("_cnt").alias("_c"), F.max(F.col("_last") - F.col("et")).alias("_m"))
        got = {}
        for r in counted.collect():
            got.setdefault(r["treatment"], {})[(r["_v"], r["_st"])] = (r["_c"], r["_m"])
        cands = {}
        for (t, p), s in state.items():
            if s["answer"] is not None:
                continue
            s["known"].update(got.get(t, {}))
            nxt = _step(s, refine_points)
            if nxt:
                cands.setdefault(t, set()).update(nxt)
        if all(s["answer"] is not None for s in state.values()):
            break
    if bounds is not None:
        bounds.unpersist()

    rows = []
    for t, a in arms.items():
        n = a["n_pairs"]
        qs = [state[(t, p)]["answer"] for p in probs]
        if any(v is None for v in qs):
            raise RuntimeError("lag quantile search did not converge")
        rows.append((t, n, a.get("n_neg", 0) / n, a.get("n_over", 0) / n, *[float(v) for v in qs]))
    names = [f"lag_p{round(p * 100)}" for p in probs]
    schema = "treatment bigint, n_pairs bigint, share_negative double, share_over_hour double, " + \
        ", ".join(f"{c} double" for c in names)
    return spark.createDataFrame(rows, schema)


def _point_order(key: tuple[float, bool]) -> tuple[float, int]:
    # "strictly below v" sorts just before "at or below v".
    return key[0], 0 if key[1] else 1


def _step(s: dict, points: int) -> set[tuple[float, bool]]:
    """Accept a stored lag inside the rank window, or return the next query points for this bracket.

    ``known`` maps (value, strict) to (pairs counted, largest lag counted).
    When the bracket can no longer be narrowed because times round at the
    scale of the gap, the largest lag at or below the upper end is taken.
    """
    lo, hi = s["win"]
    known = s["known"]
    for key in sorted(known, key=_point_order):
        c, m = known[key]
        if c >= 1 and lo <= c - 1 <= hi:
            s["answer"] = m
            return set()
    below = [k for k in known if known[k][0] - 1 < lo]
    above = [k for k in known if known[k][0] - 1 > hi]
    a = max(below, key=_point_order) if below else None
    if not above:
        top = max(v for v, _ in known)
        return {(top + max(1.0, abs(top)), False)}
    b = min(above, key=_point_order)
    m_b = known[b][1]
    # A tie run: the lags below m_b stop short of the window, so m_b covers it.
    if m_b is not None and (m_b, True) in known and known[(m_b, True)][0] <= hi:
        s["answer"] = m_b
        return set()
    start = a[0] if a is not None else (m_b if m_b is not None else b[0]) - 1.0
    nxt = set()
    if m_b is not None:
        nxt.add((m_b, True))
    if b[0] > start:
        nxt.update((float(x), False) for x in np.linspace(start, b[0], points + 2)[1:-1])
    nxt = {k for k in nxt if k not in known}
    if not nxt and m_b is not None:
        s["answer"] = m_b
    return nxt

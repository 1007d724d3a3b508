"""Ranking quality of targeting scores: Qini curves and areas, uplift at k, deciles, segments.

Input is a long table (keys..., user_id, treatment, outcome, score), one row per
scored user and strategy, scores non-null.  Curve points need only the totals
per distinct score, so rows are first collapsed by score (partial aggregation
absorbs any amount of ties) and the running sums run over distinct scores.
Row-level cuts (top k, deciles, budgets) use row positions from the
range-bucketed ranking with ties ordered by a hash of user_id, an order unrelated
to arm and outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from effectlab.functions.stats import safe_div
from effectlab.operators.ranking import exact_quantiles, range_of, running_totals

TIE_SEED = 7
SEGMENTS = ["persuadables", "sure_things", "lost_causes", "sleeping_dogs"]


def long_scores(sheet: DataFrame, strategies: list[str], splits: list[str] | None = None,
                keep_split: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """(strategy, [split,] [carry...,] user_id, treatment, outcome, score) with non-null scores."""
    rows = sheet if splits is None else sheet.where(F.col("split").isin(*splits))
    keep = (["split"] if keep_split else []) + list(carry)
    out = rows.select(*keep, "user_id", "treatment", "outcome", F.inline(F.array(*[
        F.struct(F.lit(s).alias("strategy"), F.col(s).alias("score")) for s in strategies])))
    return out.where(F.col("score").isNotNull() & ~F.isnan("score"))


def group_check(long: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., _n, _ok) where _ok raises an error for a group without both arms or both outcomes."""
    g = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("treatment") == 1, 1)).alias("_nt"),
        F.count(F.when(F.col("treatment") == 0, 1)).alias("_nc"),
        F.min("outcome").alias("_ymin"), F.max("outcome").alias("_ymax"))
    bad = (F.col("_nt") == 0) | (F.col("_nc") == 0) | (F.col("_ymin") == F.col("_ymax"))
    msg = F.concat(F.lit("cannot rank: a group lacks an arm or has a constant outcome: "),
                   F.concat_ws("/", *[F.col(k).cast("string") for k in keys]))
    return g.select(*keys, "_n", F.when(bad, F.raise_error(msg)).otherwise(F.lit(True)).alias("_ok"))


def _cell_sums(df: DataFrame) -> list[Column]:
    t, y = F.col("treatment"), F.col("outcome")
    return [F.count(F.lit(1)).alias("n"), F.count(F.when(t == 1, 1)).alias("n_t"),
            F.count(F.when(t == 0, 1)).alias("n_c"),
            F.coalesce(F.sum(F.when(t == 1, y)), F.lit(0)).alias("y_t"),
            F.coalesce(F.sum(F.when(t == 0, y)), F.lit(0)).alias("y_c")]


def _qini(nt: Column, nc: Column, yt: Column, yc: Column) -> Column:
    return F.when(nc > 0, yt - yc * nt.cast("double") / nc.cast("double")).otherwise(F.lit(0.0))


SUMS = ["n", "n_t", "n_c", "y_t", "y_c"]


def qini_points(long: DataFrame, keys: list[str], score: str = "score", many_groups: bool = False) -> DataFrame:
    """One row per distinct score (descending): point_index (from 1), cumulative sums, qini,
    and the previous point's n and qini (for areas)."""
    collapsed = long.groupBy(*keys, score).agg(*_cell_sums(long))
    run = running_totals(collapsed, keys, score, SUMS, descending=True, many_groups=many_groups)
    c = {s: F.col(f"cum_{s}") for s in SUMS}
    prev = {s: F.col(f"cum_{s}") - F.col(s) for s in SUMS}
    return run.select(*keys, F.col("_pos").alias("point_index"), c["n"].alias("cum_n"),
                      _qini(c["n_t"], c["n_c"], c["y_t"], c["y_c"]).alias("qini"),
                      prev["n"].alias("prev_n"),
                      _qini(prev["n_t"], prev["n_c"], prev["y_t"], prev["y_c"]).alias("prev_qini"))


def qini_curve(long: DataFrame, keys: list[str]) -> DataFrame:
    """Curve points (keys..., point_index, n, qini) with the origin as point 0."""
    check = group_check(long, keys)
    pts = qini_points(long, keys).select(*keys, "point_index", F.col("cum_n").alias("n"), "qini")
    origin = check.select(*keys, F.lit(0).cast("long").alias("point_index"), F.lit(0).cast("long").alias("n"),
                          F.when(F.col("_ok"), F.lit(0.0)).alias("qini"))
    return origin.unionByName(pts.withColumn("point_index", F.col("point_index").cast("long")))


def _area(points: DataFrame, keys: list[str]) -> DataFrame:
    return points.groupBy(*keys).agg(
        F.sum((F.col("cum_n") - F.col("prev_n")) * (F.col("qini") + F.col("prev_qini")) / 2.0).alias("auc"))


def qini_auc(long: DataFrame, keys: list[str], many_groups: bool = False) -> DataFrame:
    """Normalized Qini area: (auc - auc_random) / (auc_perfect - auc_random), with n_rows.

    Set ``many_groups`` where the data decide how many groups there are.
    """
    check = group_check(long, keys)
    auc = _area(qini_points(long, keys, many_groups=many_groups), keys)
    totals = long.groupBy(*keys).agg(*_cell_sums(long))
    rand = totals.select(*keys, (F.col("n") * _qini(F.col("n_t"), F.col("n_c"), F.col("y_t"), F.col("y_c"))
                                 / 2.0).alias("auc_random"))
    perfect_score = F.col("outcome") * F.col("treatment") - F.col("outcome") * (1 - F.col("treatment"))
    perfect = _area(qini_points(long.withColumn("_perfect", perfect_score.cast("double")), keys, "_perfect", many_groups), keys) \
        .withColumnRenamed("auc", "auc_perfect")
    out = check.join(auc, keys).join(rand, keys).join(perfect, keys)
    value = safe_div(F.col("auc") - F.col("auc_random"), F.col("auc_perfect") - F.col("auc_random"))
    return out.select(*keys, F.col("_n").alias("n_rows"), F.when(F.col("_ok"), value).alias("qini_auc"))


def ranked_rows(long: DataFrame, keys: list[str], both_arms: bool = True) -> DataFrame:
    """Rows with ``rank`` 1..N by score descending (ties by hash of user_id) and ``N``.

    With ``both_arms``, a group without an arm or with a constant outcome raises an error.
    """
    ranked = running_totals(long, keys, "score", descending=True,
                            tiebreak=F.xxhash64("user_id", F.lit(TIE_SEED)), split_ties=True)
    check = group_check(long, keys) if both_arms else long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n")).withColumn("_ok", F.lit(True))
    return ranked.join(F.broadcast(check), keys).select(
        "*", F.col("_pos").alias("rank"), F.when(F.col("_ok"), F.col("_n")).alias("N")).drop("_pos", "_n", "_ok")


def _rate_diff(yt: Column, nt: Column, yc: Column, nc: Column) -> Column:
    return safe_div(yt.cast("double"), nt.cast("double")) - safe_div(yc.cast("double"), nc.cast("double"))


def uplift_at_k(ranked: DataFrame, keys: list[str], ks=(0.1, 0.2, 0.3)) -> DataFrame:
    """Observed uplift among the top int(N*k) rows, for several k in one aggregation."""
    t, y = F.col("treatment"), F.col("outcome")
    aggs = [F.first("N").alias("N")]
    for i, k in enumerate(ks):
        top = F.col("rank") <= F.floor(F.col("N") * F.lit(float(k)))
        aggs += [F.count(F.when(top & (t == 1), 1)).alias(f"nt{i}"), F.count(F.when(top & (t == 0), 1)).alias(f"nc{i}"),
                 F.sum(F.when(top & (t == 1), y)).alias(f"yt{i}"), F.sum(F.when(top & (t == 0), y)).alias(f"yc{i}")]
    wide = ranked.groupBy(*keys).agg(*aggs)
    rows = [F.struct(F.lit(float(k)).alias("k"), F.floor(F.col("N") * F.lit(float(k))).cast("long").alias("n_top"),
                     _rate_diff(F.col(f"yt{i}"), F.col(f"nt{i}"), F.col(f"yc{i}"), F.col(f"nc{i}")).alias("uplift"))
            for i, k in enumerate(ks)]
    return wide.select(*keys, F.inline(F.array(*rows)))


def decile_table(ranked: DataFrame, keys: list[str], bins: int = 10) -> DataFrame:
    """decile = max(1, ceil((r - 1) * bins / (N - 1))), bin 1 holding the highest scores."""
    r, n = F.col("rank"), F.col("N")
    dec = F.when(n <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.floor(((r - 1) * bins + n - 2) / (n - 1)).cast("int")))
    t, y = F.col("treatment"), F.col("outcome")
    agg = ranked.withColumn("decile", dec.cast("int")).groupBy(*keys, "decile").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(t == 1, y.cast("double"))).alias("treated_rate"),
        F.avg(F.when(t == 0, y.cast("double"))).alias("control_rate"))
    grid = ranked.select(*keys).distinct().select(*keys, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("decile"))
    return (grid.join(agg, keys + ["decile"], "left")
            .select(*keys, "decile", F.coalesce("n", F.lit(0)).alias("n"), "treated_rate", "control_rate",
                    (F.col("treated_rate") - F.col("control_rate")).alias("uplift")))


def segment_table(long_uplift: DataFrame, keys: list[str], eps: float | None = None) -> DataFrame:
    """Persuadables, sleeping dogs, sure things and lost causes from uplift and response scores.

    ``long_uplift`` has (keys..., treatment, outcome, score, response).  Medians
    are exact (selection), eps = 0.5 * population stddev of the uplift score.
    """
    both = long_uplift.select(*keys, F.inline(F.array(
        F.struct(F.lit("u").alias("_which"), F.col("score").alias("_v")),
        F.struct(F.lit("r").alias("_which"), F.col("response").alias("_v")))))
    med = exact_quantiles(both, keys + ["_which"], "_v", [0.5]).groupBy(*keys).agg(
        F.max(F.when(F.col("_which") == "u", F.col("q"))).alias("_m"),
        F.max(F.when(F.col("_which") == "r", F.col("q"))).alias("_rm"))
    spread = long_uplift.groupBy(*keys).agg(F.stddev_pop("score").alias("_sd"), F.count(F.lit(1)).alias("_total"))
    e = F.col("_sd") * 0.5 if eps is None else F.lit(float(eps))
    seg = (F.when(F.col("score") > F.col("_m") + e, F.lit("persuadables"))
           .when(F.col("score") < F.col("_m") - e, F.lit("sleeping_dogs"))
           .when(F.col("response") >= F.col("_rm"), F.lit("sure_things"))
           .otherwise(F.lit("lost_causes")))
    t, y = F.col("treatment"), F.col("outcome").cast("double")
    tagged = long_uplift.join(med, keys).join(spread, keys).withColumn("segment", seg)
    agg = tagged.groupBy(*keys, "segment").agg(
        F.count(F.lit(1)).alias("n"), F.first("_total").alias("_total"),
        (F.avg(F.when(t == 1, y)) - F.avg(F.when(t == 0, y))).alias("observed_uplift"))
    grid = spread.select(*keys, "_total", F.explode(F.array(*[F.lit(s) for s in SEGMENTS])).alias("segment"))
    return (grid.join(agg.drop("_total"), keys + ["segment"], "left")
            .select(*keys, "segment", F.coalesce("n", F.lit(0)).alias("n"),
                    (F.coalesce("n", F.lit(0)) / F.col("_total")).alias("share"), "observed_uplift"))


def downsample_points(curve: DataFrame, keys: list[str], max_points: int = 200) -> DataFrame:
    """Keep all m points when m <= max_points, else those at indices floor(i*(m-1)/(max_points-1)).

    Membership is decided per point with integer arithmetic: the smallest i
    reaching index j is ceil(j*(max_points-1)/(m-1)); j is kept when that i lands on it.
    """
    j, m = F.col("point_index"), F.col("_m")
    steps = max_points - 1
    i = F.floor((j * steps + m - 2) / (m - 1))
    keep = (m <= max_points) | (F.floor(i * (m - 1) / steps) == j)
    sizes = curve.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    return curve.join(sizes, keys).where(keep).drop("_m")


def shared_grid(points: DataFrame, keys: list[str]) -> DataFrame:
    """Resample each (down-sampled) curve on the union of all curves' n values.

    Linear between a curve's neighbouring points, its end values outside them.
    The grid is at most (curves x kept points) values, so it is gathered into
    one array and attached to each curve; neighbours are found by filling
    forward and backward over each curve's short sorted list.
    """
    grid = points.agg(F.array_sort(F.collect_set("n")).alias("_grid"))
    grid_rows = (points.select(*keys).distinct().join(grid)
                 .select(*keys, F.explode("_grid").alias("n"), F.lit(None).cast("double").alias("qini"),
                         F.lit(0).alias("_is_point")))
    rows = points.select(*keys, "n", "qini", F.lit(1).alias("_is_point")).unionByName(grid_rows)
    order = Window.partitionBy(*keys).orderBy(F.col("n"), F.col("_is_point").desc())
    back = order.rowsBetween(Window.unboundedPreceding, 0)
    fwd = order.rowsBetween(0, Window.unboundedFollowing)
    pn = F.when(F.col("_is_point") == 1, F.col("n"))
    filled = rows.select(
        "*", F.last(pn, ignorenulls=True).over(back).alias("n0"), F.last("qini", ignorenulls=True).over(back).alias("q0"),
        F.first(pn, ignorenulls=True).over(fwd).alias("n1"), F.first("qini", ignorenulls=True).over(fwd).alias("q1"))
    interp = (F.when(F.col("n0").isNull(), F.col("q1")).when(F.col("n1").isNull(), F.col("q0"))
              .when(F.col("n1") == F.col("n0"), F.col("q0"))
              .otherwise(F.col("q0") + (F.col("q1") - F.col("q0")) * (F.col("n") - F.col("n0"))
                         / (F.col("n1") - F.col("n0"))))
    return filled.where(F.col("_is_point") == 0).select(*keys, "n", interp.alias("qini"))


def bootstrap_qini(wide: DataFrame, strategies: list[str], reference: str | None = "response_model",
                   n_boot: int = 200, seed: int = 42, alpha: float = 0.05, bins: int = 1000) -> DataFrame:
    """Paired Poisson-bootstrap percentile intervals of each strategy's normalized Qini AUC.

    ``wide`` has one row per user (user_id, treatment, outcome, one score
    column per strategy), all scores non-null.  Each user gets one Poisson(1)
    weight per resample from a hash of (user_id, resample, seed), shared by
    every strategy, so differences between strategies are paired.  Scores are
    bucketed at ``bins`` approximate quantiles per strategy (a boundary value is
    its own bucket, so heavy ties are kept whole); the weighted curve of a
    resample runs over at most about 2 * bins buckets, and the work per
    resample does not grow with the number of users beyond one weighted pass.
    The perfect curve (score = y*t - y*(1-t)) goes through the same path.
    Returns (strategy, ci_low, ci_high, diff_ci_low, diff_ci_high, n_boot).
    """
    from effectlab.operators.experiment import poisson1_weight, uniform_from_hash

    perfect = "_perfect"
    names = list(strategies) + [perfect]
    rows = wide.withColumn(perfect, (F.col("outcome") * F.col("treatment")
                                     - F.col("outcome") * (1 - F.col("treatment"))).cast("double"))
    long = rows.select("user_id", "treatment", "outcome", F.inline(F.array(*[
        F.struct(F.lit(s).alias("strategy"), F.col(s).cast("double").alias("score")) for s in names])))
    probs = [i / bins for i in range(1, bins)]
    bounds = long.groupBy("strategy").agg(
        F.array_distinct(F.array_sort(F.percentile_approx("score", probs, 10 * bins))).alias("_bounds"))
    tagged = long.join(bounds, "strategy").select("user_id", "strategy", "treatment", "outcome",
                                                  range_of(F.col("score"), F.col("_bounds"), bins).alias("bucket"))
    b = F.explode(F.sequence(F.lit(0), F.lit(n_boot - 1))).alias("b")
    w = poisson1_weight(uniform_from_hash(F.col("user_id"), F.col("b"), F.lit(seed))).cast("double")
    t, y = F.col("treatment"), F.col("outcome")
    weighted = tagged.select("*", b).withColumn("w", w).where(F.col("w") > 0)
    cells = weighted.groupBy("strategy", "b", "bucket").agg(
        F.sum("w").alias("n"), F.sum(F.when(t == 1, F.col("w"))).alias("n_t"),
        F.sum(F.when(t == 0, F.col("w"))).alias("n_c"), F.sum(F.when(t == 1, F.col("w") * y)).alias("y_t"),
        F.sum(F.when(t == 0, F.col("w") * y)).alias("y_c")).na.fill(0.0)
    order = Window.partitionBy("strategy", "b").orderBy(F.col("bucket").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    cum = cells.select("strategy", "b", *SUMS, *[F.sum(s).over(order).alias(f"c_{s}") for s in SUMS])
    q = _qini(F.col("c_n_t"), F.col("c_n_c"), F.col("c_y_t"), F.col("c_y_c"))
    qp = _qini(F.col("c_n_t") - F.col("n_t"), F.col("c_n_c") - F.col("n_c"),
               F.col("c_y_t") - F.col("y_t"), F.col("c_y_c") - F.col("y_c"))
    per = cum.groupBy("strategy", "b").agg(
        F.sum(F.col("n") * (q + qp) / 2.0).alias("auc"), F.sum("n").alias("N"), F.sum("n_t").alias("T"),
        F.sum("n_c").alias("C"), F.sum("y_t").alias("YT"), F.sum("y_c").alias("YC"),
        F.sum(F.col("y_t") + F.col("y_c")).alias("Y"))
    per = per.withColumn("rand", F.col("N") * _qini(F.col("T"), F.col("C"), F.col("YT"), F.col("YC")) / 2.0)
    ok = (F.col("T") > 0) & (F.col("C") > 0) & (F.col("Y") > 0) & (F.col("Y") < F.col("N"))
    per = per.where(ok)
    best = per.where(F.col("strategy") == perfect).select("b", F.col("auc").alias("perfect"))
    scores = per.where(F.col("strategy") != perfect).join(best, "b").select(
        "strategy", "b", safe_div(F.col("auc") - F.col("rand"), F.col("perfect") - F.col("rand")).alias("q"))
    if reference is not None:
        ref = scores.where(F.col("strategy") == reference).select("b", F.col("q").alias("q_ref"))
        scores = scores.join(ref, "b", "left").withColumn(
            "d", F.when(F.col("strategy") != reference, F.col("q") - F.col("q_ref")))
    else:
        scores = scores.withColumn("d", F.lit(None).cast("double"))
    lo, hi = alpha / 2, 1 - alpha / 2
    out = scores.groupBy("strategy").agg(
        F.percentile("q", F.lit(lo)).alias("ci_low"), F.percentile("q", F.lit(hi)).alias("ci_high"),
        F.percentile("d", F.lit(lo)).alias("diff_ci_low"), F.percentile("d", F.lit(hi)).alias("diff_ci_high"),
        F.count(F.lit(1)).cast("int").alias("n_boot"))
    names_df = wide.sparkSession.createDataFrame([(s,) for s in strategies], "strategy string")
    return names_df.join(out, "strategy", "left").withColumn(
        "n_boot", F.when(F.coalesce(F.col("n_boot"), F.lit(0)) == 0,
                         F.raise_error(F.lit("every bootstrap resample lacked an arm or an outcome class")))
        .otherwise(F.col("n_boot")))

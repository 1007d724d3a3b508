"""Ranking quality and targeting policy reports over the score sheet.

The score sheet holds, for held-out users, the arm, the observed visit and one
score per targeting strategy.  Reports are computed per strategy (and split)
on the long form (strategy, user, arm, outcome, score).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from effectlab.operators import curves as cv
from effectlab.operators import policy as pol
from effectlab.operators.ranking import exact_quantiles
from effectlab.session import scratch_dir
from effectlab.sources.documents import write_document
from effectlab.sources.tables import STRATEGIES, UPLIFT_STRATEGIES, read_table

TUNABLE = UPLIFT_STRATEGIES


def _sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_sheet")


def _long(spark, base_dir, splits, strategies=STRATEGIES, keep_split=True):
    return cv.long_scores(_sheet(spark, base_dir), strategies, splits, keep_split=keep_split)


def qini_curve(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """Cumulative incremental outcomes as more users are targeted, per strategy."""
    return cv.qini_curve(_long(spark, base_dir, [split], keep_split=False), ["strategy"])


def qini_auc(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """Normalized area under the Qini curve: 0 random, 1 perfect."""
    return cv.qini_auc(_long(spark, base_dir, [split], keep_split=False), ["strategy"])


def uplift_at_k(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """Observed uplift among the top 10, 20 and 30 percent by score."""
    ranked = cv.ranked_rows(_long(spark, base_dir, [split], keep_split=False), ["strategy"])
    return cv.uplift_at_k(ranked, ["strategy"])


def decile_table(spark: SparkSession, base_dir: str, split: str = "test", strategies: list[str] = STRATEGIES) -> DataFrame:
    """Treated rate, control rate and uplift per score decile."""
    ranked = cv.ranked_rows(_long(spark, base_dir, [split], strategies, keep_split=False), ["strategy"])
    return cv.decile_table(ranked, ["strategy"])


def _uplift_with_response(spark, base_dir, split="test", strategies=UPLIFT_STRATEGIES):
    sheet = _sheet(spark, base_dir).where(F.col("split") == split)
    long = sheet.select("user_id", "treatment", "outcome", F.col("response_model").alias("response"),
                        F.inline(F.array(*[F.struct(F.lit(s).alias("strategy"), F.col(s).alias("score"))
                                           for s in strategies])))
    return long.where(F.col("score").isNotNull() & ~F.isnan("score") & F.col("response").isNotNull())


def uplift_segments(spark: SparkSession, base_dir: str, split: str = "test",
                    strategies: list[str] = UPLIFT_STRATEGIES) -> DataFrame:
    """Persuadables, sleeping dogs, sure things and lost causes per uplift strategy."""
    return cv.segment_table(_uplift_with_response(spark, base_dir, split, strategies), ["strategy"])


def segment_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost saved and value forgone by not targeting sure things and sleeping dogs."""
    return pol.segment_savings(uplift_segments(spark, base_dir), ["strategy"])


def model_metric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qini AUC and uplift at 10/20/30 percent per strategy and split."""
    long = _long(spark, base_dir, ["val", "test"])
    keys = ["strategy", "split"]
    auc = cv.qini_auc(long, keys)
    at = cv.uplift_at_k(cv.ranked_rows(long, keys), keys).groupBy(*keys).agg(
        *[F.max(F.when(F.col("k") == k, F.col("uplift"))).alias(f"uplift_at_{int(round(k * 100))}")
          for k in (0.1, 0.2, 0.3)])
    return auc.join(at, keys, "left").select(*keys, "n_rows", "qini_auc", "uplift_at_10", "uplift_at_20",
                                             "uplift_at_30")


def qini_curve_downsampled(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """Qini curve cut to at most 200 evenly spaced points, ends kept."""
    return cv.downsample_points(qini_curve(spark, base_dir, split), ["strategy"])


def qini_curves_shared_grid(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """All down-sampled curves resampled on one shared grid of n values."""
    return cv.shared_grid(qini_curve_downsampled(spark, base_dir, split), ["strategy"])


def best_model_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank tunable strategies by validation Qini AUC; top two are tuning candidates, first is best."""
    auc = cv.qini_auc(_long(spark, base_dir, ["val"], TUNABLE, keep_split=False), ["strategy"])
    w = Window.orderBy(F.col("qini_auc").desc_nulls_last(), F.col("strategy").asc())
    ranked = auc.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("strategy", "qini_auc", "rank", (F.col("rank") <= 2).alias("candidate"),
                         (F.col("rank") == 1).alias("best"))


def budget_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected extra visits when targeting the top 5%, 10%, ..., 100% by score, per strategy and split."""
    keys = ["strategy", "split"]
    return pol.budget_curve(cv.ranked_rows(_long(spark, base_dir, ["val", "test"]), keys, both_arms=False), keys)


def business_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost, value of extra visits and profit per strategy, split and budget."""
    return pol.business_impact(budget_curve(spark, base_dir))


def operating_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most profitable budget per strategy and split."""
    return pol.operating_point(business_impact(spark, base_dir), ["strategy", "split"])


def targeting_policy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget chosen on validation profit, reported with the test curve's values at that budget."""
    return write_policy_report(spark, base_dir, scratch_dir(spark, "targeting_policy_report"))


def write_policy_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write every strategy's money curves to ``curves`` and the choices to the document ``policy``; return the choices."""
    business_impact(spark, base_dir).write.parquet(f"{out_dir}/curves")
    curves = spark.read.parquet(f"{out_dir}/curves")
    report = policy_report_from_impact(curves, STRATEGIES)
    points = {name: {} for name in STRATEGIES}
    for row in curves.orderBy("strategy", "split", "fraction").collect():
        points[row["strategy"]].setdefault(row["split"], []).append({c: row[c] for c in pol.IMPACT_COLS})
    chosen = {r["strategy"]: r.asDict() | {"curves": points[r["strategy"]]} for r in report.collect()}
    write_document(spark, {"cost_per_impression": pol.COST_PER_IMPRESSION, "value_per_outcome": pol.VALUE_PER_OUTCOME,
                           "strategies": chosen}, f"{out_dir}/policy")
    return report


def policy_report_from_impact(impact: DataFrame, strategies: list[str]) -> DataFrame:
    """Per strategy: the validation operating point's fraction, with the test curve's values there.

    Without validation rows the test curve's own best fraction is taken; without
    test rows the values are null.
    """
    cols = ["n_targeted", "uplift", "incremental_outcomes", "cost", "revenue", "profit"]
    points = pol.operating_point(impact, ["strategy", "split"]).groupBy("strategy").agg(
        *(F.max(F.when(F.col("split") == split, F.col("fraction"))).alias(name)
          for split, name in (("val", "_val_f"), ("test", "in_sample_fraction"))))
    names = impact.sparkSession.createDataFrame([(s,) for s in strategies], "strategy string")
    chosen = names.join(points, "strategy", "left").withColumn("selected_fraction", F.coalesce("_val_f", "in_sample_fraction"))
    test_curve = impact.where(F.col("split") == "test").select(
        "strategy", F.col("fraction").alias("selected_fraction"), *cols)
    return chosen.join(test_curve, ["strategy", "selected_fraction"], "left").select(
        "strategy", "selected_fraction", *cols, "in_sample_fraction")


def score_threshold_for_fraction(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """Score cut-off (linear-interpolated quantile at 1 - f) that targets the top share f."""
    fractions = [0.1, 0.2, 0.3, 0.5]
    long = _long(spark, base_dir, [split], keep_split=False)
    q = exact_quantiles(long, ["strategy"], "score", [1 - f for f in fractions])
    mapping = F.create_map(*[x for f in fractions for x in (F.lit(1 - f), F.lit(f))])
    return q.select("strategy", mapping[F.col("p")].alias("fraction"), F.col("q").alias("threshold"))


def approx_score_threshold(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate cut-offs for the top 10/20/30/50 percent in one pass over both splits."""
    fractions = [0.1, 0.2, 0.3, 0.5]
    long = _long(spark, base_dir, None, keep_split=False)
    agg = long.groupBy("strategy").agg(F.count(F.lit(1)).alias("n"),
                                       F.percentile_approx("score", [1 - f for f in fractions], accuracy).alias("_q"))
    return agg.select("strategy", F.inline(F.array(*[
        F.struct(F.lit(f).alias("fraction"), F.col("n"), F.col("_q")[i].alias("threshold"))
        for i, f in enumerate(fractions)])))


def budget_ask_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer each planner's budget request from the test budget curve, interpolated at its fraction."""
    asks = read_table(spark, base_dir, "budget_asks")
    best = best_model_selection(spark, base_dir).where("best").select(
        F.lit(1).alias("_one"), F.col("strategy").alias("_best"))
    norm = F.lower(F.trim(F.col("strategy")))
    known = F.array(*[F.lit(s) for s in STRATEGIES + ["uplift"]])
    status = (F.when(~F.array_contains(known, norm), F.lit("unknown_strategy"))
              .when(F.col("fraction").isNull() | (F.col("fraction") <= 0) | (F.col("fraction") > 1),
                    F.lit("bad_fraction")).otherwise(F.lit("ok")))
    a = (asks.withColumn("strategy", norm).withColumn("status", status).withColumn("_one", F.lit(1))
         .join(best, "_one", "left")
         .withColumn("_curve", F.when(F.col("strategy") == "uplift", F.col("_best")).otherwise(F.col("strategy"))))
    curve = budget_curve(spark, base_dir).where(F.col("split") == "test").select(
        F.col("strategy").alias("_curve"), "fraction", "n_targeted", "uplift", "incremental_outcomes")
    curve = pol.business_impact(curve, 1.0, 1.0)
    ok = a.where(F.col("status") == "ok").select("ask_id", "_curve", "fraction", "cost_per_impression",
                                                 "value_per_outcome")
    interp = pol.interpolate_budgets(ok, curve, ["_curve"])
    priced = interp.select(
        "ask_id", "n_targeted", "uplift", "incremental_outcomes",
        (F.col("cost") * F.col("cost_per_impression")).alias("cost"),
        (F.col("incremental_outcomes") * F.col("value_per_outcome")).alias("revenue"))
    priced = priced.withColumn("profit", F.col("revenue") - F.col("cost"))
    return a.join(priced, "ask_id", "left").select(
        "ask_id", "strategy", "status", "fraction", "n_targeted", "uplift", "incremental_outcomes", "cost",
        "revenue", "profit")


def bootstrap_qini_ci(spark: SparkSession, base_dir: str, split: str = "test", n_boot: int = 200,
                      seed: int = 42) -> DataFrame:
    """Paired bootstrap 95% intervals of each strategy's Qini AUC and of its difference from the response model."""
    sheet = _sheet(spark, base_dir).where(F.col("split") == split)
    point = cv.qini_auc(cv.long_scores(sheet, STRATEGIES, keep_split=False), ["strategy"])
    ref = point.where(F.col("strategy") == "response_model").select(F.col("qini_auc").alias("_ref"))
    point = point.join(ref.withColumn("_one", F.lit(1)), F.lit(1) == F.col("_one"), "left") \
        .withColumn("diff", F.when(F.col("strategy") != "response_model", F.col("qini_auc") - F.col("_ref")))
    complete_rows = sheet
    for s in STRATEGIES:
        complete_rows = complete_rows.where(F.col(s).isNotNull() & ~F.isnan(s))
    ci = cv.bootstrap_qini(complete_rows.select("user_id", "treatment", "outcome", *STRATEGIES), STRATEGIES,
                           n_boot=n_boot, seed=seed)
    return point.join(ci, "strategy", "left").select(
        "strategy", "qini_auc", "ci_low", "ci_high", "diff", "diff_ci_low", "diff_ci_high", "n_boot")


def qini_by_partner(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """Qini AUC of every strategy within each traffic partner, and whether the partner's best is the overall best.

    Partners whose held-out users lack an arm or have one outcome value cannot be
    ranked; they are reported with a NULL area and no rank.
    """
    from effectlab.plans.experiment import usable

    partners = usable(spark, base_dir).select("user_id", "partner_id")
    sheet = _sheet(spark, base_dir).where(F.col("split") == split)
    scored = sheet.join(partners, "user_id")
    long = cv.long_scores(scored, STRATEGIES, keep_split=False, carry=("partner_id",))
    keys = ["partner_id", "strategy"]
    groups = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("treatment") == 1, 1)).alias("_nt"), F.count(F.when(F.col("treatment") == 0, 1)).alias("_nc"),
        (F.min("outcome") < F.max("outcome")).alias("_varies"))
    rankable = (F.col("_nt") > 0) & (F.col("_nc") > 0) & F.col("_varies")
    ok_groups = groups.where(rankable).select(*keys)
    auc = cv.qini_auc(long.join(ok_groups, keys, "left_semi"), keys, many_groups=True).select(*keys, "qini_auc")
    per = groups.join(auc, keys, "left").select(*keys, "n_rows", "qini_auc")
    w = Window.partitionBy("partner_id").orderBy(F.col("qini_auc").desc_nulls_last(), F.col("strategy"))
    per = per.withColumn("rank", F.when(F.col("qini_auc").isNotNull(), F.row_number().over(w).cast("int")))
    overall = cv.qini_auc(_long(spark, base_dir, [split], keep_split=False), ["strategy"])
    top = overall.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("qini_auc").desc_nulls_last(), F.col("strategy")))).where(F.col("_r") == 1)
    # one row by construction, so broadcasting it is safe at any scale
    top = F.broadcast(top.select(F.lit(1).alias("_one"), F.col("strategy").alias("overall_best")))
    per = per.withColumn("_one", F.lit(1)).join(top, "_one", "left")
    best = F.col("rank") == 1
    return per.select("partner_id", "strategy", "n_rows", "qini_auc", "rank", best.alias("best"),
                      "overall_best", F.when(best, F.col("strategy") == F.col("overall_best")).alias("agrees"))

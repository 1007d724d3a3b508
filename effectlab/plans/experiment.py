"""Experiment reports over the raw export ``trial_users``.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators import experiment as ex
from effectlab.operators.cleaning import usable_rows, with_complete_features
from effectlab.operators.events import placebo_alarms
from effectlab.operators.subgroups import subgroup_effects
from effectlab.session import materialize, scratch_dir
from effectlab.sources.documents import write_document
from effectlab.sources.tables import FEATURES, read_table

OUTCOMES = ["visit", "conversion"]
DESIGN_TREATED_SHARE = 0.85
SRM_ALPHA = 0.01
SMD_LIMIT = 0.1


def usable(spark: SparkSession, base_dir: str) -> DataFrame:
    return usable_rows(read_table(spark, base_dir, "trial_users"))


def utc_date(ts_col: str) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / 86_400_000_000).cast("int"))


def srm_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do the arm counts match the 85/15 design? Chi-square test, gate at p <= 0.01."""
    return ex.srm(usable(spark, base_dir), expected=DESIGN_TREATED_SHARE, alpha=SRM_ALPHA)


def srm_by_partner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample-ratio test per traffic partner, to find partners that break the assignment."""
    return ex.srm(usable(spark, base_dir), by=["partner_id"], expected=DESIGN_TREATED_SHARE, alpha=SRM_ALPHA)


def srm_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample-ratio test per UTC assignment day."""
    rows = usable(spark, base_dir).where(F.col("assigned_at").isNotNull()) \
        .withColumn("assignment_date", utc_date("assigned_at"))
    return ex.srm(rows, by=["assignment_date"], expected=DESIGN_TREATED_SHARE, alpha=SRM_ALPHA)


def covariate_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardized mean difference of every feature between the arms."""
    return ex.covariate_balance(usable(spark, base_dir), FEATURES, threshold=SMD_LIMIT)


def ate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect on visit and conversion with relative lift and a normal 95% interval."""
    return ex.arm_effects(usable(spark, base_dir), OUTCOMES)


def bootstrap_ate_ci(spark: SparkSession, base_dir: str, n_boot: int = 200, seed: int = 42) -> DataFrame:
    """Percentile bootstrap 95% interval of the effect (seeded Poisson bootstrap)."""
    return ex.bootstrap_ate(usable(spark, base_dir), OUTCOMES, n_boot=n_boot, seed=seed)


def cuped_ate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect after removing the part of each outcome the twelve features predict."""
    rows = with_complete_features(usable(spark, base_dir))
    return ex.cuped_effects(rows, OUTCOMES, FEATURES)


def cuped_by_partner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance-reduced visit and conversion effects per traffic partner, with each partner's variance reduction.

    The adjustment coefficient is fitted once over all usable rows.
    """
    rows = with_complete_features(usable(spark, base_dir))
    return ex.cuped_effects(rows, OUTCOMES, FEATURES, by=["partner_id"])


def power_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum detectable effect at the actual sizes and the size the observed effect needs."""
    return ex.power_report(ex.arm_effects(usable(spark, base_dir), OUTCOMES))


def cace_iv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect on users actually shown the ad (Wald estimator)."""
    return ex.cace(usable(spark, base_dir), OUTCOMES)


def ab_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain verdict and headline per outcome."""
    return ex.verdict(ex.arm_effects(usable(spark, base_dir), OUTCOMES))


def ab_test_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole A/B analysis per outcome: effect, both intervals, adjusted effect, power and effect on the exposed."""
    return write_ab_analysis(spark, base_dir, scratch_dir(spark, "ab_test_analysis"))


def write_ab_analysis(spark: SparkSession, base_dir: str, out_dir: str, n_boot: int = 200, seed: int = 42) -> DataFrame:
    """Write the analysis to ``analysis`` and, with the adjustment's coefficients, to the document ``report``; return it.

    Usable rows are settled once and shared by all parts.  The job fails if
    exposure does not differ between the arms.
    """
    rows = materialize(usable(spark, base_dir).select("user_id", "treatment", "exposure", *OUTCOMES, *FEATURES), "usable")
    complete = with_complete_features(rows)
    fits = ex.linear_fits(complete, OUTCOMES, FEATURES)[()]
    effects = ex.arm_effects(rows, OUTCOMES)
    parts = [
        ex.bootstrap_ate(rows, OUTCOMES, n_boot=n_boot, seed=seed).select(
            "outcome", F.col("ci_low").alias("boot_ci_low"), F.col("ci_high").alias("boot_ci_high")),
        ex.cuped_effects(complete, OUTCOMES, FEATURES, fits=fits).select(
            "outcome", "variance_reduction_pct", *[F.col(c).alias(f"adjusted_{c}") for c in ("ate", "ci_low", "ci_high")]),
        ex.power_report(effects).select("outcome", "mde_abs", "n_required_per_group"),
        ex.cace(rows, ["visit"]).select("outcome", "cace"),
    ]
    report = effects.select("outcome", "n_treated", "n_control", "ate", "relative_lift", "ci_low", "ci_high")
    for part in parts:
        report = report.join(part, "outcome", "left")
    report.coalesce(1).write.parquet(f"{out_dir}/analysis")
    report = spark.read.parquet(f"{out_dir}/analysis")
    write_document(spark, {r["outcome"]: {**r.asDict(), "adjustment_coefficients": fits[r["outcome"]].coefficients}
                           for r in report.collect()}, f"{out_dir}/report")
    return report


def outcome_rates_by_arm(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.outcome_rates_by_arm(usable(spark, base_dir))


def effect_by_partner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit effect per traffic partner with a normal 95% interval."""
    eff = ex.arm_effects(usable(spark, base_dir), ["visit"], by=["partner_id"])
    return eff.select("partner_id", "n_treated", "n_control", "treated_mean", "control_mean",
                      "ate", "se", "ci_low", "ci_high")


def effect_overall_and_by_partner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline effect and its per-partner breakdown from one aggregation."""
    return ex.effect_with_total(usable(spark, base_dir), "partner_id")


def daily_ate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily and cumulative visit effect by UTC assignment date."""
    rows = usable(spark, base_dir)
    return ex.cumulative_effect_by(rows, utc_date("assigned_at"), "assignment_date")


# ---------------------------------------------------------------- profiles and data rules

def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution profile of each feature over the raw export, with missing and non-finite counts."""
    from effectlab.operators.profile import feature_summary as summary
    return summary(read_table(spark, base_dir, "trial_users"), FEATURES)


def approx_feature_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles of every feature in one pass, for monitoring at scale."""
    from effectlab.operators.profile import approx_deciles
    return approx_deciles(read_table(spark, base_dir, "trial_users"), FEATURES)


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation between every pair of features over usable rows."""
    from effectlab.operators.profile import feature_correlation as corr
    return corr(usable(spark, base_dir), FEATURES)


def trial_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows and users breaking each data rule; the rows go to a quarantine table."""
    return write_quality_report(spark, base_dir, scratch_dir(spark, "trial_quality_report"))


def write_quality_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write rows that break a rule, with all their ``reasons``, to ``quarantine``; return the counts per rule."""
    from effectlab.operators.profile import quality_flags, quality_report
    flagged = quality_flags(read_table(spark, base_dir, "trial_users"), FEATURES)
    flagged.where(F.size("reasons") > 0).write.parquet(f"{out_dir}/quarantine")
    return quality_report(flagged)


def subgroup_effect_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit effect in each quarter of every feature against all other users, corrected for the number of tests."""
    return subgroup_effects(usable(spark, base_dir), FEATURES)


def peeking_false_alarm_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """False alarms of 200 placebo experiments under the naive p-value and the always-valid sequence."""
    return placebo_alarms(usable(spark, base_dir).where("assigned_at is not null"))


def stratified_subsample(spark: SparkSession, base_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """A reproducible training subsample of n users keeping each arm-by-visit cell's share."""
    from effectlab.operators.split import stratified_subsample as subsample
    rows = subsample(usable(spark, base_dir), n, seed)
    return rows.select("user_id", "treatment", "visit", "conversion", *FEATURES)


def srm_by_partner_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample-ratio test per partner and UTC assignment day, to date when a partner's assignment broke."""
    rows = usable(spark, base_dir).where(F.col("assigned_at").isNotNull()) \
        .withColumn("assignment_date", utc_date("assigned_at"))
    return ex.srm(rows, by=["partner_id", "assignment_date"], expected=DESIGN_TREATED_SHARE, alpha=SRM_ALPHA)


def bootstrap_effect_by_partner(spark: SparkSession, base_dir: str, n_boot: int = 200,
                                seed: int = 42) -> DataFrame:
    """Paired Poisson-bootstrap 95% intervals of the visit and conversion effects per traffic partner.

    Small partners get intervals that do not lean on the normal approximation.
    """
    return ex.bootstrap_effects_by(usable(spark, base_dir), "partner_id", OUTCOMES, n_boot=n_boot, seed=seed)

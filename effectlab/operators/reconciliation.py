"""Do the event logs and the experiment export describe the same users?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.functions.stats import safe_div


def _has_other(name: str, stored: Column) -> Column:
    """Whether a log holds a value of ``name`` that differs from the stored one; null equals null alone."""
    low, high, known, rows = (F.col(f"{name}_{part}") for part in ("low", "high", "known", "rows"))
    return F.when(stored.isNull(), known > 0).otherwise((known < rows) | (low != stored) | (high != stored))


def user_checks(trial: DataFrame, exposures: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per user, an array ``checks`` of (check, hit) for every check that compares the user.

    The three tables are laid under one another and grouped once by user_id.  The
    partial sums keep a few numbers per user, however many log rows there are.
    """
    stored = [c for c in trial.columns if c != "user_id"]
    logged = {"treatment": exposures, "visit": outcomes, "conversion": outcomes}
    valid = F.col("treatment").isin(0, 1) & F.col("visit").isin(0, 1)
    parts = trial.select("user_id", F.lit("export").alias("table"), F.when(valid, F.struct(*stored)).alias("row"))
    for name, log in (("exposures", exposures), ("outcomes", outcomes)):
        fields = [F.col(c).cast("long").alias(f"log_{c}") for c, source in logged.items() if source is log]
        parts = parts.unionByName(log.select("user_id", F.lit(name).alias("table"), *fields), allowMissingColumns=True)
    measures = [f(F.col("row")).alias(n) for n, f in (("_low", F.min), ("_high", F.max))]
    measures += [F.count(F.when(F.col("table") == t, 1)).alias(t) for t in ("export", "exposures", "outcomes")]
    for c in logged:
        measures += [F.min(f"log_{c}").alias(f"{c}_low"), F.max(f"log_{c}").alias(f"{c}_high"), F.count(f"log_{c}").alias(f"{c}_known")]
    users = parts.groupBy("user_id").agg(*measures).withColumns(
        {"treatment_rows": F.col("exposures"), "visit_rows": F.col("outcomes"), "conversion_rows": F.col("outcomes")})

    usable = F.col("_low").isNotNull() & F.col("_low").eqNullSafe(F.col("_high"))
    shown, answered, exposure = F.col("exposures") > 0, F.col("outcomes") > 0, F.col("_low.exposure")
    rules = {
        "unknown_user": (shown | answered, F.col("export") == 0),
        "outcome_only": (answered, ~shown),
        "exposed_not_logged": (usable & (exposure == 1), ~shown),
        "logged_not_exposed": (usable & shown, exposure == 0),
        "arm_differs": (usable & shown, _has_other("treatment", F.col("_low.treatment"))),
        "visit_differs": (usable & answered, _has_other("visit", F.col("_low.visit"))),
        "conversion_differs": (usable & answered, _has_other("conversion", F.col("_low.conversion"))),
    }
    checks = F.array(*(F.when(compared, F.struct(F.lit(name).alias("check"), F.coalesce(hit, F.lit(False)).alias("hit")))
                       for name, (compared, hit) in rules.items()))
    return users.select("user_id", F.array_compact(checks).alias("checks"))


CHECKS = ["unknown_user", "outcome_only", "exposed_not_logged", "logged_not_exposed", "arm_differs", "visit_differs",
          "conversion_differs"]


def summary(checked: DataFrame) -> DataFrame:
    """One row per check: users compared, users that hit and their share (null if nobody is compared)."""
    counts = checked.select(F.inline("checks")).groupBy("check").agg(
        F.count("*").alias("n_compared"), F.count(F.when(F.col("hit"), 1)).alias("n_users"))
    names = checked.sparkSession.createDataFrame([(c,) for c in CHECKS], "check string")
    counts = names.join(counts, "check", "left").fillna(0, ["n_compared", "n_users"])
    return counts.withColumn("share", safe_div(F.col("n_users").cast("double"), F.col("n_compared").cast("double")))

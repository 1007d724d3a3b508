"""Usable experiment rows and the quarantine of the rest.

A usable row has treatment and visit in {0, 1}.  Exact repeats of a row count
once, and a user that still has several different rows is dropped, because its
arm or outcome is ambiguous.

Both rules are one aggregation keyed by ``user_id``: the minimum and maximum
of the whole row (as a struct) are equal exactly when all the user's rows are
identical.  The partial aggregate runs before the shuffle, so a user id that
holds a large share of the rows (a bot, a default id) is collapsed map-side and
never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.functions.stats import is_finite
from effectlab.sources.tables import FEATURES


def valid_arm_and_outcome(df: DataFrame) -> DataFrame:
    return df.where(F.col("treatment").isin(0, 1) & F.col("visit").isin(0, 1))


def usable_rows(trial: DataFrame) -> DataFrame:
    """One row per user whose valid rows are all identical; columns as in ``trial``."""
    cols = [c for c in trial.columns if c != "user_id"]
    row = F.struct(*[F.col(c) for c in cols])
    per_user = valid_arm_and_outcome(trial).groupBy("user_id").agg(
        F.min(row).alias("lo"), F.max(row).alias("hi"))
    return per_user.where(F.col("lo").eqNullSafe(F.col("hi"))).select("user_id", "lo.*")


def with_complete_features(df: DataFrame, features=FEATURES) -> DataFrame:
    """Rows whose features are all present and finite (model and regression inputs)."""
    cond = F.lit(True)
    for f in features:
        cond = cond & is_finite(F.col(f))
    return df.where(cond)


def quarantine_rows(trial: DataFrame) -> DataFrame:
    """Raw rows that do not enter the analysis, with the reason and their copy count.

    Reasons: ``invalid_arm_or_outcome`` (treatment or visit not in {0, 1}),
    ``conflicting_user`` (the user has several different valid rows) and
    ``repeated_row`` (extra exact copies of a kept row).  Identical rows are
    reported once with ``copies`` = how many times they occur (for
    ``repeated_row``: the redundant copies beyond the one kept), so the
    quarantine is built by aggregation, never by ranking rows of one user.
    """
    valid = F.coalesce(F.col("treatment").isin(0, 1) & F.col("visit").isin(0, 1), F.lit(False))
    cols = [c for c in trial.columns if c != "user_id"]
    row = F.struct(*[F.col(c) for c in cols])
    distinct_rows = trial.groupBy(*trial.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_user = trial.where(valid).groupBy("user_id").agg(
        F.min(row).eqNullSafe(F.max(row)).alias("_consistent"))
    tagged = distinct_rows.withColumn("_valid", valid).join(per_user, "user_id", "left")
    reason = (F.when(~F.col("_valid"), F.lit("invalid_arm_or_outcome"))
              .when(~F.col("_consistent"), F.lit("conflicting_user"))
              .when(F.col("copies") > 1, F.lit("repeated_row")))
    return (tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .withColumn("copies", F.when(F.col("reason") == "repeated_row", F.col("copies") - 1)
                        .otherwise(F.col("copies")))
            .drop("_valid", "_consistent"))

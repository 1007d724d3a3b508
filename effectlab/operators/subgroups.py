"""Effects in parts of the population, each against everybody else."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectlab.functions.stats import erfc, is_finite, safe_div
from effectlab.operators.profile import long_features
from effectlab.operators.ranking import running_totals

SUMS = ["n_t", "n_c", "y_t", "y_c"]


def _effect(n_t: Column, n_c: Column, y_t: Column, y_c: Column) -> tuple[Column, Column]:
    """Difference of arm means of a 0/1 outcome and its standard error, from counts and sums alone."""
    means, parts = [], []
    for n, y in ((n_t, y_t), (n_c, y_c)):
        mean = safe_div(y.cast("double"), n.cast("double"))
        means.append(mean)
        parts.append(safe_div(mean * (1 - mean), n.cast("double") - 1))
    return means[0] - means[1], F.sqrt(parts[0] + parts[1])


def subgroup_effects(users: DataFrame, features: list[str], parts: int = 4, alpha: float = 0.05) -> DataFrame:
    """Visit effect in each quarter of every feature, tested against the feature's other quarters.

    Users are first counted per distinct value, so equal values share a group
    and a very common one costs no more than others.  A group ends at the
    smallest value with at least its share of users at or below it.  Sums of
    "everyone else" are the feature's totals minus the group's own.  ``differs``
    holds ``alpha`` over all ``parts`` x features tests.
    """
    t, y = F.col("treatment"), F.col("visit")
    long = long_features(users, features, ["treatment", "visit"]).where(is_finite(F.col("x")))
    values = long.groupBy("feature", "x").agg(
        F.count("*").alias("n"), F.count(F.when(t == 1, 1)).alias("n_t"), F.count(F.when(t == 0, 1)).alias("n_c"),
        F.sum(F.when(t == 1, y).otherwise(0)).alias("y_t"), F.sum(F.when(t == 0, y).otherwise(0)).alias("y_c"))
    sizes = values.groupBy("feature").agg(F.sum("n").alias("_all"))
    below = F.col("cum_n") - F.col("n")
    group = sum((F.when(below * parts >= k * F.col("_all"), 1).otherwise(0) for k in range(1, parts)), F.lit(1))
    groups = running_totals(values, ["feature"], "x", ["n"], descending=False).join(sizes, "feature").groupBy(
        "feature", group.alias("grp")).agg(F.min("x").alias("low"), F.max("x").alias("high"), *(F.sum(s).alias(s) for s in SUMS))

    ate, se = _effect(*(F.col(s) for s in SUMS))
    feature = Window.partitionBy("feature")
    rest_ate, rest_se = _effect(*(F.sum(s).over(feature) - F.col(s) for s in SUMS))
    tested = groups.select("feature", "grp", "low", "high", F.col("n_t").alias("n_treated"), F.col("n_c").alias("n_control"),
                           ate.alias("ate"), se.alias("se"), rest_ate.alias("rest_ate"), rest_se.alias("_rest_se"))
    z = safe_div(F.col("ate") - F.col("rest_ate"), F.sqrt(F.col("se") ** 2 + F.col("_rest_se") ** 2))
    return tested.withColumn("p_value", erfc(F.abs(z) / math.sqrt(2))).withColumn(
        "differs", F.col("p_value") < alpha / (parts * len(features))).drop("_rest_se")

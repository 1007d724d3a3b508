"""The effect of a campaign whose users were not assigned at random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.learners.models import fit_strategy, written
from effectlab.operators.matching import matched_comparison

PROPENSITY_PARAMS = {"rounds": 20, "learning_rate": 0.2}


def observational_effect(users: DataFrame, trait: Column, outcome: str = "visit") -> DataFrame:
    """Match every treated user to the control user of nearest propensity and compare (see :func:`matched_comparison`).

    The propensity is the chance of treatment that boosted trees learn from the
    features of the same users, who all need finite ones.  ``trait`` shows whether
    matching made the groups alike.
    """
    arms = {r["treatment"] for r in users.select("treatment").distinct().collect()}
    if len(arms) == 2:
        scored = fit_strategy("response_model", users, PROPENSITY_PARAMS, outcome="treatment").score(users)
    else:
        scored = users.withColumn("score", F.lit(0.0))
    return matched_comparison(written(scored), outcome, trait)

"""Effects without randomization: every treated user against the control user most alike.

Alike means nearest in one number, the score.  Users are first counted per
distinct score, and a running number of the scores that controls hold tells
each treated score its neighbours on both sides.  So nearest controls are found
by two joins on that number, never by comparing users with one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.operators.ranking import running_totals
from effectlab.session import materialize


def nearest_controls(scored: DataFrame, values: list[str]) -> DataFrame:
    """Per distinct score of treated users: their number ``n`` and the mean ``values`` of the controls nearest to it.

    ``scored`` has treatment (1 or 0), a non-null score and the values.  Controls
    with the same score stand in for each other, so their mean is taken; of two
    scores equally near, the lower one counts.  Without controls the values are null.
    """
    t = F.col("treatment")
    scores = scored.groupBy("score").agg(F.count(F.when(t == 1, 1)).alias("n"), F.max(1 - t).alias("held"),
                                         *(F.avg(F.when(t == 0, F.col(v))).alias(v) for v in values))
    placed = materialize(running_totals(scores, [], "score", ["held"], descending=False), "scores")
    controls = placed.where("held = 1").select("cum_held", F.struct("score", *values).alias("control"))
    below = controls.withColumnRenamed("control", "lower")
    above = controls.select((F.col("cum_held") - 1).alias("cum_held"), F.col("control").alias("upper"))
    both = placed.where("n > 0").select("score", "n", "cum_held").join(below, "cum_held", "left").join(above, "cum_held", "left")
    is_lower = F.col("upper").isNull() | (F.col("score") - F.col("lower.score") <= F.col("upper.score") - F.col("score"))
    nearest = F.when(is_lower, F.col("lower")).otherwise(F.col("upper"))
    return both.select("score", "n", *(nearest[v].alias(v) for v in values))


def matched_comparison(scored: DataFrame, outcome: str, trait: Column) -> DataFrame:
    """One row: the effect as it seems and after matching, and how common a trait is in each group.

    Columns n_treated, n_control, naive_effect, matched_effect, treated_share,
    control_share and matched_share (of the matched controls).  What needs an
    empty arm is null.
    """
    t = F.col("treatment")
    rows = scored.select("treatment", "score", F.col(outcome).cast("double").alias("y"), trait.cast("double").alias("trait"))
    arms = rows.agg(F.count(F.when(t == 1, 1)).alias("n_treated"), F.count(F.when(t == 0, 1)).alias("n_control"),
                    *(F.avg(F.when(t == arm, F.col(v))).alias(f"{v}_{arm}") for v in ("y", "trait") for arm in (1, 0)))
    matches = nearest_controls(rows, ["y", "trait"]).agg(
        *((F.sum(F.col(v) * F.col("n")) / F.sum("n")).alias(f"{v}_matched") for v in ("y", "trait")))
    return arms.join(F.broadcast(matches)).select(
        "n_treated", "n_control", (F.col("y_1") - F.col("y_0")).alias("naive_effect"),
        (F.col("y_1") - F.col("y_matched")).alias("matched_effect"), F.col("trait_1").alias("treated_share"),
        F.col("trait_0").alias("control_share"), F.col("trait_matched").alias("matched_share"))

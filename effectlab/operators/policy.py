"""Budget-limited targeting policy: budget curves, money, operating points, savings, asks.

The budget curve needs only one distributed ranking: every ranked row is
assigned to the first budget that includes it, rows are aggregated per budget
(at most 20 groups per strategy), and the cumulative sums run over that tiny
table.  Everything after the curve works on tables of a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from effectlab.functions.stats import safe_div

# Budget grid: the top 5%, 10%, ..., 100% of users (values 0.05 .. 1.00, two decimals).
BUDGET_FRACTIONS = [round(0.05 * j, 2) for j in range(1, 21)]
COST_PER_IMPRESSION = 0.5
VALUE_PER_OUTCOME = 20.0


def _targets(fractions: list[float]) -> Column:
    """Per row, the array of n_targeted = max(round-half-even(f * N), 1) for every budget."""
    return F.array(*[F.greatest(F.bround(F.lit(float(f)) * F.col("N"), 0), F.lit(1.0)).cast("long")
                     for f in fractions])


def budget_curve(ranked: DataFrame, keys: list[str], fractions: list[float] = BUDGET_FRACTIONS) -> DataFrame:
    """(keys..., fraction, n_targeted, uplift, incremental_outcomes) from ranked rows (rank, N)."""
    t, y = F.col("treatment"), F.col("outcome")
    first_budget = F.size(F.filter(_targets(fractions), lambda k: k < F.col("rank"))) + 1
    per = ranked.withColumn("_j", first_budget).groupBy(*keys, "_j").agg(
        F.count(F.when(t == 1, 1)).alias("_nt"), F.count(F.when(t == 0, 1)).alias("_nc"),
        F.coalesce(F.sum(F.when(t == 1, y)), F.lit(0)).alias("_yt"),
        F.coalesce(F.sum(F.when(t == 0, y)), F.lit(0)).alias("_yc"))
    groups = ranked.groupBy(*keys).agg(F.first("N").alias("N"))
    grid = groups.select(*keys, F.posexplode(F.arrays_zip(
        F.array(*[F.lit(float(f)) for f in fractions]).alias("fraction"), _targets(fractions).alias("n_targeted"))))
    grid = grid.select(*keys, (F.col("pos") + 1).alias("_j"), F.col("col.fraction").alias("fraction"),
                       F.col("col.n_targeted").alias("n_targeted"))
    w = Window.partitionBy(*keys).orderBy("_j").rowsBetween(Window.unboundedPreceding, 0)
    cum = grid.join(per, keys + ["_j"], "left").select(
        *keys, "_j", "fraction", "n_targeted",
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).alias(c) for c in ("_nt", "_nc", "_yt", "_yc")])
    uplift = safe_div(F.col("_yt").cast("double"), F.col("_nt").cast("double")) \
        - safe_div(F.col("_yc").cast("double"), F.col("_nc").cast("double"))
    return cum.select(*keys, "fraction", "n_targeted", uplift.alias("uplift"),
                      (F.col("n_targeted") * uplift).alias("incremental_outcomes"))


def business_impact(curve: DataFrame, cost_per_impression: Column | float = COST_PER_IMPRESSION,
                    value_per_outcome: Column | float = VALUE_PER_OUTCOME) -> DataFrame:
    """cost = n * c, revenue = incremental * v, profit = revenue - cost (NULL uplift gives NULL money)."""
    c = cost_per_impression if isinstance(cost_per_impression, Column) else F.lit(float(cost_per_impression))
    v = value_per_outcome if isinstance(value_per_outcome, Column) else F.lit(float(value_per_outcome))
    cost = F.col("n_targeted") * c
    revenue = F.col("incremental_outcomes") * v
    return curve.withColumn("cost", cost.cast("double")).withColumn("revenue", revenue) \
        .withColumn("profit", F.col("revenue") - F.col("cost"))


IMPACT_COLS = ["fraction", "n_targeted", "uplift", "incremental_outcomes", "cost", "revenue", "profit"]


def operating_point(impact: DataFrame, keys: list[str]) -> DataFrame:
    """Row of largest profit per group (NULL profits skipped, ties to the smallest fraction).

    A group whose profits are all NULL gets a row of NULL values.
    """
    best = F.max_by(F.struct(*IMPACT_COLS),
                    F.struct(F.col("profit"), -F.col("fraction")))
    picked = impact.where(F.col("profit").isNotNull()).groupBy(*keys).agg(best.alias("_b"))
    groups = impact.select(*keys).distinct()
    return groups.join(picked, keys, "left").select(*keys, *[F.col(f"_b.{c}").alias(c) for c in IMPACT_COLS])


def segment_savings(segments: DataFrame, keys: list[str], cost: float = COST_PER_IMPRESSION,
                    value: float = VALUE_PER_OUTCOME) -> DataFrame:
    """Savings from not targeting sure things and sleeping dogs, plus a total row per group."""
    rows = segments.where(F.col("segment").isin("sure_things", "sleeping_dogs")).select(
        *keys, "segment", "n", F.coalesce(F.col("observed_uplift"), F.lit(0.0)).alias("observed_uplift"))
    rows = (rows.withColumn("impression_cost_saved", F.col("n") * cost)
            .withColumn("value_forgone", F.col("n") * F.col("observed_uplift") * value)
            .withColumn("net_saving", F.col("impression_cost_saved") - F.col("value_forgone")))
    total = rows.groupBy(*keys).agg(
        F.lit("do_not_target_total").alias("segment"), F.sum("n").alias("n"),
        F.lit(None).cast("double").alias("observed_uplift"),
        F.sum("impression_cost_saved").alias("impression_cost_saved"),
        F.sum("value_forgone").alias("value_forgone"), F.sum("net_saving").alias("net_saving"))
    return rows.unionByName(total)


ANCHORED = ["n_targeted", "incremental_outcomes", "cost", "revenue", "profit"]


def interpolate_budgets(asks: DataFrame, curves: DataFrame, keys: list[str]) -> DataFrame:
    """Linear interpolation of curve values at requested fractions (range join on the curve grid).

    ``asks`` has (ask_id, keys..., fraction); ``curves`` has (keys..., fraction,
    value columns).  Totals are anchored at (0, 0); ``uplift`` stays at its first
    grid value below the first point.  The curve side is a few rows per key.
    """
    w = Window.partitionBy(*keys).orderBy("fraction")
    seg = curves.select(*keys, F.col("fraction").alias("_f1"), F.lag("fraction").over(w).alias("_f0"),
                        *[F.col(c).alias(f"_b_{c}") for c in ANCHORED + ["uplift"]],
                        *[F.lag(c).over(w).alias(f"_a_{c}") for c in ANCHORED + ["uplift"]])
    f = F.col("fraction")
    joined = asks.join(seg, [asks[k] == seg[k] for k in keys]
                       + [f > F.coalesce(F.col("_f0"), F.lit(0.0)), f <= F.col("_f1")], "left")
    t = (f - F.coalesce(F.col("_f0"), F.lit(0.0))) / (F.col("_f1") - F.coalesce(F.col("_f0"), F.lit(0.0)))
    out = []
    for c in ANCHORED:
        a = F.when(F.col("_f0").isNull(), F.lit(0.0)).otherwise(F.col(f"_a_{c}").cast("double"))
        out.append((a + t * (F.col(f"_b_{c}").cast("double") - a)).alias(c))
    ua = F.when(F.col("_f0").isNull(), F.col("_b_uplift")).otherwise(F.col("_a_uplift"))
    out.append(F.when(F.col("_f0").isNull(), F.col("_b_uplift"))
               .otherwise(ua + t * (F.col("_b_uplift") - ua)).alias("uplift"))
    return joined.select(*[asks[c] for c in asks.columns], *out)

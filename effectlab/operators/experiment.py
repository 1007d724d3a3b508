"""Experiment statistics as single-pass aggregates.

Every estimator here reads its input once: arm counts, means and sample
variances come from conditional aggregates (``avg(when(t = 1, y))``), so the two
arms are never filtered into separate jobs.  Several outcomes are evaluated in
the same pass and turned into one row each with ``inline``.  Grouped variants
(per partner, per day) use the same expressions under ``groupBy``; partial
aggregation before the shuffle keeps a dominant partner or day cheap.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from effectlab.functions.stats import (Z_80, Z_975, chi2_sf_1dof, cohens_h, finite, safe_div)


def _T() -> Column:
    return F.col("treatment")


# ---------------------------------------------------------------- sample ratio

def srm(df: DataFrame, by: list[str] | None = None, expected: float = 0.85,
        alpha: float = 0.01) -> DataFrame:
    """Chi-square goodness-of-fit test of arm counts against the design share.

    Columns: [by...], n_total, n_treated, n_control, observed_treatment_rate,
    expected_treatment_rate, chi2, p_value, passed (p_value > alpha).
    """
    by = by or []
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count(F.when(_T() == 1, 1)).alias("n_treated"),
        F.count(F.when(_T() == 0, 1)).alias("n_control"),
    )
    e = F.lit(float(expected))
    n = F.col("n_total").cast("double")
    chi2 = (safe_div((F.col("n_treated") - e * n) ** 2, e * n)
            + safe_div((F.col("n_control") - (1 - e) * n) ** 2, (1 - e) * n))
    p = chi2_sf_1dof(F.col("chi2"))
    return (counts
            .withColumn("observed_treatment_rate", safe_div(F.col("n_treated").cast("double"), n))
            .withColumn("expected_treatment_rate", e)
            .withColumn("chi2", chi2)
            .withColumn("p_value", p)
            .withColumn("passed", F.coalesce(F.col("p_value") > alpha, F.lit(False))))


# ---------------------------------------------------------------- balance

def covariate_balance(df: DataFrame, features: list[str], threshold: float = 0.1) -> DataFrame:
    """Standardized mean difference per feature, non-finite values left out per feature.

    smd = |mean_t - mean_c| / sqrt((var_t + var_c) / 2) with sample variances;
    0 when the pooled deviation is 0; NULL when an arm has fewer than two values.
    """
    prepared = df.select(*[F.when(_T() == arm, finite(F.col(f))).alias(f"{f}__{tag}")
                           for f in features for arm, tag in ((1, "t"), (0, "c"))])
    aggs = []
    for f in features:
        for tag in ("t", "c"):
            xa = F.col(f"{f}__{tag}")
            aggs += [F.avg(xa).alias(f"{f}__m{tag}"), F.var_samp(xa).alias(f"{f}__v{tag}"),
                     F.count(xa).alias(f"{f}__n{tag}")]
    wide = prepared.agg(*aggs)
    rows = []
    for f in features:
        mt, mc = F.col(f"{f}__mt"), F.col(f"{f}__mc")
        vt, vc = F.col(f"{f}__vt"), F.col(f"{f}__vc")
        enough = (F.col(f"{f}__nt") >= 2) & (F.col(f"{f}__nc") >= 2)
        pooled = F.sqrt((vt + vc) / 2.0)
        smd = F.when(enough, F.when(pooled == 0, F.lit(0.0)).otherwise(F.abs(mt - mc) / pooled))
        rows.append(F.struct(F.lit(f).alias("feature"), mt.alias("mean_treated"),
                             mc.alias("mean_control"), smd.alias("smd")))
    out = wide.select(F.inline(F.array(*rows)))
    return out.withColumn("imbalanced", F.col("smd") >= threshold)


# ---------------------------------------------------------------- effects

def _arm_aggs(y: Column, name: str) -> list[Column]:
    yt, yc = F.when(_T() == 1, y), F.when(_T() == 0, y)
    return [F.count(yt).alias(f"{name}__nt"), F.count(yc).alias(f"{name}__nc"),
            F.avg(yt).alias(f"{name}__mt"), F.avg(yc).alias(f"{name}__mc"),
            F.var_samp(yt).alias(f"{name}__vt"), F.var_samp(yc).alias(f"{name}__vc")]


def _effect_struct(name: str, z: float = Z_975) -> Column:
    nt, nc = F.col(f"{name}__nt"), F.col(f"{name}__nc")
    mt, mc = F.col(f"{name}__mt"), F.col(f"{name}__mc")
    vt, vc = F.col(f"{name}__vt"), F.col(f"{name}__vc")
    ate = mt - mc
    se = F.sqrt(safe_div(vt, nt.cast("double")) + safe_div(vc, nc.cast("double")))
    return F.struct(
        F.lit(name).alias("outcome"), nt.alias("n_treated"), nc.alias("n_control"),
        mt.alias("treated_mean"), mc.alias("control_mean"), ate.alias("ate"),
        safe_div(ate, mc).alias("relative_lift"), se.alias("se"),
        (ate - z * se).alias("ci_low"), (ate + z * se).alias("ci_high"))


def arm_effects(df: DataFrame, outcomes: list[str], by: list[str] | None = None) -> DataFrame:
    """Difference of arm means with a normal-approximation 95% interval, one row per outcome.

    Rows with a NULL outcome are left out of that outcome only.  Columns:
    [by...], outcome, n_treated, n_control, treated_mean, control_mean, ate,
    relative_lift, se, ci_low, ci_high.
    """
    by = by or []
    aggs = [a for o in outcomes for a in _arm_aggs(F.col(o), o)]
    wide = df.groupBy(*by).agg(*aggs)
    return wide.select(*by, F.inline(F.array(*[_effect_struct(o) for o in outcomes])))


def effect_with_total(df: DataFrame, key: str, outcome: str = "visit") -> DataFrame:
    """Effect per ``key`` value plus an overall row, in one aggregation (ROLLUP).

    The overall row has ``level`` = 'overall' and a NULL key; the others 'partner'-style
    rows have ``level`` = the key's name without its ``_id`` suffix.
    """
    aggs = _arm_aggs(F.col(outcome), outcome) + [F.grouping(key).alias("_g")]
    wide = df.rollup(key).agg(*aggs)
    level = F.when(F.col("_g") == 1, F.lit("overall")).otherwise(F.lit(key.removesuffix("_id")))
    eff = _effect_struct(outcome)
    return wide.select(level.alias("level"), F.col(key), eff.alias("e")).select(
        "level", key, "e.n_treated", "e.n_control", "e.ate", "e.se", "e.ci_low", "e.ci_high")


def cumulative_effect_by(df: DataFrame, key: Column, key_name: str, outcome: str = "visit") -> DataFrame:
    """Per key value (e.g. a day) and cumulatively over ascending key values.

    The per-key aggregate is small (one row per key value); only that small
    table is ordered for the running sums.
    """
    y = F.col(outcome)
    daily = (df.withColumn(key_name, key).where(F.col(key_name).isNotNull()).groupBy(key_name).agg(
        F.count(F.when(_T() == 1, 1)).alias("day_treated"), F.count(F.when(_T() == 0, 1)).alias("day_control"),
        F.sum(F.when(_T() == 1, y)).alias("_yt"), F.sum(F.when(_T() == 0, y)).alias("_yc")))
    w = Window.orderBy(key_name).rowsBetween(Window.unboundedPreceding, 0)
    out = (daily
           .withColumn("cum_treated", F.sum("day_treated").over(w))
           .withColumn("cum_control", F.sum("day_control").over(w))
           .withColumn("_cyt", F.sum("_yt").over(w)).withColumn("_cyc", F.sum("_yc").over(w)))
    def rate(s: str, n: str) -> Column:
        return safe_div(F.col(s).cast("double"), F.col(n).cast("double"))

    return out.select(
        key_name, "day_treated", "day_control",
        (rate("_yt", "day_treated") - rate("_yc", "day_control")).alias("day_ate"),
        "cum_treated", "cum_control",
        (rate("_cyt", "cum_treated") - rate("_cyc", "cum_control")).alias("cum_ate"))


def outcome_rates_by_arm(df: DataFrame) -> DataFrame:
    return df.groupBy("treatment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("visit").cast("double")).alias("visit_rate"),
        F.avg(F.col("conversion").cast("double")).alias("conversion_rate"),
        F.avg(F.col("exposure").cast("double")).alias("exposure_rate"))


# ---------------------------------------------------------------- power, IV, verdict

def power_report(effects: DataFrame, z_alpha: float = Z_975, z_power: float = Z_80) -> DataFrame:
    """Minimum detectable effect (Cohen's h and absolute) and sample size needed, in closed form."""
    zs = z_alpha + z_power
    pc, pt = F.col("control_mean"), F.col("treated_mean")
    h = F.lit(zs) * F.sqrt(safe_div(F.lit(1.0), F.col("n_control").cast("double"))
                           + safe_div(F.lit(1.0), F.col("n_treated").cast("double")))
    obs = cohens_h(pt) - cohens_h(pc)
    return effects.select(
        "outcome", "n_treated", "n_control", h.alias("mde_cohens_h"),
        (F.pow(F.sin((cohens_h(pc) + h) / 2.0), 2) - pc).alias("mde_abs"),
        obs.alias("observed_cohens_h"),
        F.when(obs != 0, 2.0 * F.pow(F.lit(zs) / obs, 2)).alias("n_required_per_group"))


def cace(df: DataFrame, outcomes: list[str], exposure: str = "exposure") -> DataFrame:
    """Wald estimator: intention-to-treat effect over the exposure difference between arms.

    Rows with a NULL exposure are left out, and per outcome rows with a NULL
    outcome.  A zero first stage raises an error when the result is computed.
    """
    d = F.col(exposure)
    rows = df.where(d.isNotNull())
    aggs = []
    for o in outcomes:
        ok = F.col(o).isNotNull()
        aggs += [F.avg(F.when(ok & (_T() == 1), F.col(o))).alias(f"{o}__yt"),
                 F.avg(F.when(ok & (_T() == 0), F.col(o))).alias(f"{o}__yc"),
                 F.avg(F.when(ok & (_T() == 1), d)).alias(f"{o}__dt"),
                 F.avg(F.when(ok & (_T() == 0), d)).alias(f"{o}__dc")]
    wide = rows.agg(*aggs)
    structs = []
    for o in outcomes:
        itt_y = F.col(f"{o}__yt") - F.col(f"{o}__yc")
        itt_d = F.col(f"{o}__dt") - F.col(f"{o}__dc")
        value = F.when(itt_d == 0, F.raise_error(
            F.lit(f"first stage is zero for {o}: exposure does not differ between arms"))
        ).otherwise(itt_y / itt_d)
        structs.append(F.struct(F.lit(o).alias("outcome"), itt_y.alias("itt_outcome"),
                                itt_d.alias("itt_exposure"), value.cast("double").alias("cace")))
    return wide.select(F.inline(F.array(*structs)))


def _pct(x: Column, decimals: int) -> Column:
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f", x * 100.0)).otherwise(F.lit("nan"))


def verdict(effects: DataFrame) -> DataFrame:
    """Did the campaign work (the interval excludes 0), with a one-line headline."""
    worked = F.coalesce((F.col("ci_low") > 0) | (F.col("ci_high") < 0), F.lit(False))
    prefix = F.when(worked, F.lit("The campaign worked")).otherwise(F.lit("Inconclusive - the CI includes 0"))
    headline = F.concat(
        prefix, F.lit(": "), F.col("outcome"), F.lit(" rate "),
        F.when(F.col("ate").isNotNull(), F.format_string("%+.2f", F.col("ate") * 100.0)).otherwise(F.lit("nan")),
        F.lit("pp (95% CI "), _pct(F.col("ci_low"), 2), F.lit(" to "), _pct(F.col("ci_high"), 2),
        F.lit("pp), relative lift "), _pct(F.col("relative_lift"), 1), F.lit("%"))
    return effects.select("outcome", worked.alias("worked"), headline.alias("headline"),
                          "n_treated", "n_control")


# ---------------------------------------------------------------- CUPED

@dataclass(frozen=True)
class LinearFit:
    """Least-squares fit of one outcome: its mean, and each covariate's mean and coefficient."""

    intercept: float
    means: dict[str, float]
    coefficients: dict[str, float]

    def deviation(self) -> Column:
        """What the covariates add to the mean outcome; a covariate without a finite value counts as average."""
        total = F.lit(0.0)
        for c, theta in self.coefficients.items():
            total = total + F.lit(theta) * F.coalesce(finite(F.col(c)) - F.lit(self.means[c]), F.lit(0.0))
        return total


def linear_fits(df: DataFrame, outcomes: list[str], covariates: list[str], by: list[str] | None = None) -> dict[tuple, dict[str, LinearFit]]:
    """Fit every outcome on the covariates and an intercept, per group of ``by``: {group: {outcome: fit}}.

    The fit is solved from the covariance matrix, which Spark aggregates in one
    pass with numerically stable co-moment updates; only that small matrix
    reaches the driver.  Rows must have finite covariates.  Groups must be few.
    """
    by = by or []
    masked = df.select(*by, *[c for o in outcomes for c in (
        [F.when(F.col(o).isNotNull(), F.col(x)).alias(f"{o}__x__{x}") for x in covariates]
        + [F.col(o).cast("double").alias(f"{o}__y")])])
    aggs = []
    for o in outcomes:
        xs = {c: F.col(f"{o}__x__{c}") for c in covariates}
        y = F.col(f"{o}__y")
        aggs += [F.count(y).alias(f"{o}__n"), F.avg(y).alias(f"{o}__mean")]
        aggs += [F.avg(xs[c]).alias(f"{o}__mean__{c}") for c in covariates]
        for i, a in enumerate(covariates):
            for b in covariates[i:]:
                aggs.append(F.covar_samp(xs[a], xs[b]).alias(f"{o}__cov__{a}__{b}"))
            aggs.append(F.covar_samp(xs[a], y).alias(f"{o}__cxy__{a}"))

    def solved(moments: dict, o: str) -> LinearFit:
        k = len(covariates)
        cov, cxy = np.zeros((k, k)), np.zeros(k)
        for i, a in enumerate(covariates):
            cxy[i] = moments[f"{o}__cxy__{a}"] or 0.0
            for j in range(i, k):
                cov[i, j] = cov[j, i] = moments[f"{o}__cov__{a}__{covariates[j]}"] or 0.0
        theta = np.linalg.lstsq(cov, cxy, rcond=None)[0] if moments[f"{o}__n"] > 1 else np.zeros(k)
        return LinearFit(moments[f"{o}__mean"] or 0.0, {c: float(moments[f"{o}__mean__{c}"] or 0.0) for c in covariates},
                         {c: float(t) for c, t in zip(covariates, theta)})

    rows = [r.asDict() for r in masked.groupBy(*by).agg(*aggs).collect()]
    return {tuple(r[c] for c in by): {o: solved(r, o) for o in outcomes} for r in rows}


def cuped_effects(df: DataFrame, outcomes: list[str], covariates: list[str],
                  by: list[str] | None = None, fits: dict[str, LinearFit] | None = None) -> DataFrame:
    """Variance-reduced effects: outcome minus its centred linear prediction from covariates.

    The prediction is fitted over both arms (:func:`linear_fits`), unless
    ``fits`` brings it; the adjustment is a column expression in a second pass.
    Rows must already have finite covariates.  With ``by``, the fit stays the
    pooled one (a fixed coefficient keeps each group's adjusted effect unbiased)
    and the second pass is grouped.
    """
    by = by or []
    fits = fits or linear_fits(df, outcomes, covariates)[()]
    adjusted_cols = [(F.col(o).cast("double") - fits[o].deviation()).alias(f"{o}__adj") for o in outcomes]
    adj = df.select(*by, "treatment", *outcomes, *adjusted_cols)
    aggs2 = []
    for o in outcomes:
        aggs2 += [F.count(F.col(o)).alias(f"{o}__rows"), F.var_samp(F.col(o).cast("double")).alias(f"{o}__vb"),
                  F.var_samp(F.col(f"{o}__adj")).alias(f"{o}__va")]
        aggs2 += _arm_aggs(F.col(f"{o}__adj"), f"{o}__adj")
    wide = adj.groupBy(*by).agg(*aggs2)
    structs = []
    for o in outcomes:
        e = _effect_struct(f"{o}__adj")
        vb, va = F.col(f"{o}__vb"), F.col(f"{o}__va")
        structs.append(F.struct(
            F.lit(o).alias("outcome"), F.col(f"{o}__rows").alias("n_rows"), vb.alias("variance_before"),
            va.alias("variance_after"), (100.0 * (1.0 - safe_div(va, vb))).alias("variance_reduction_pct"),
            e["ate"].alias("ate"), e["se"].alias("se"), e["ci_low"].alias("ci_low"),
            e["ci_high"].alias("ci_high")))
    return wide.select(*by, F.inline(F.array(*structs)))


# ---------------------------------------------------------------- bootstrap

# Cumulative Poisson(1) probabilities P(W <= k), k = 0..17: inverse-CDF draw of a
# resampling weight from one uniform number.
_POISSON1_CDF = [sum(math.exp(-1.0) / math.factorial(j) for j in range(k + 1)) for k in range(18)]


def uniform_from_hash(*cols: Column) -> Column:
    """A deterministic uniform number in [0, 1) from the hash of the given columns."""
    h = F.xxhash64(*cols)
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def poisson1_weight(u: Column) -> Column:
    expr = F.lit(len(_POISSON1_CDF))
    for k in reversed(range(len(_POISSON1_CDF))):
        expr = F.when(u < _POISSON1_CDF[k], F.lit(k)).otherwise(expr)
    return expr


def _resampled_sums(n_boot: int, seed: int):
    """Pandas function over (outcome, treatment, y, n, cell) rows: each batch's weighted sums per outcome and resample."""
    import pandas as pd

    def run(batches):
        for cells in batches:
            draws = [np.random.default_rng([seed, cell]).poisson(n, n_boot) for cell, n in zip(cells["cell"], cells["n"])]
            weights = np.array(draws, dtype=float).reshape(len(cells), n_boot)
            for outcome, at in cells.groupby("outcome").indices.items():
                w, y, t = weights[at], cells["y"].to_numpy()[at], cells["treatment"].to_numpy()[at]
                yield pd.DataFrame({"outcome": outcome, "b": np.arange(n_boot), "st": w[t == 1].sum(0), "sc": w[t == 0].sum(0),
                                    "yt": y[t == 1] @ w[t == 1], "yc": y[t == 0] @ w[t == 0]})
    return run


def bootstrap_ate(df: DataFrame, outcomes: list[str], n_boot: int = 200, seed: int = 42,
                  alpha: float = 0.05) -> DataFrame:
    """Percentile bootstrap interval of the difference of arm means (Poisson bootstrap).

    Each row gets an independent Poisson(1) count per resample, which keeps the
    expected resample size equal to the input.  Rows are first counted in cells
    of equal arm and value, where the sum of n such counts is one Poisson(n)
    number.  Every cell draws by its own seed, so neither the layout nor the number of cells
    changes the way the interval is found.
    """
    long = df.select(_T(), F.inline(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).cast("double").alias("y")) for o in outcomes])))
    long = long.where(F.col("y").isNotNull() & _T().isin(0, 1))
    cells = long.groupBy("outcome", "treatment", "y").agg(F.count(F.lit(1)).alias("n"))
    y, n = F.col("y"), F.col("n")

    def mean(arm: int) -> Column:
        return F.sum(F.when(_T() == arm, y * n)) / F.sum(F.when(_T() == arm, n))

    point = cells.groupBy("outcome").agg((mean(1) - mean(0)).alias("ate"))
    seeded = cells.withColumn("cell", F.xxhash64("outcome", "treatment", "y").bitwiseAND(F.lit((1 << 63) - 1)))
    sums = seeded.mapInPandas(_resampled_sums(n_boot, seed), "outcome string, b long, st double, sc double, yt double, yc double")
    per = sums.groupBy("outcome", "b").agg(*(F.sum(c).alias(c) for c in ("st", "sc", "yt", "yc"))).where("st > 0 and sc > 0")
    est = F.col("yt") / F.col("st") - F.col("yc") / F.col("sc")
    ci = per.groupBy("outcome").agg(
        F.percentile(est, F.lit(alpha / 2)).alias("ci_low"), F.percentile(est, F.lit(1 - alpha / 2)).alias("ci_high"),
        F.count(F.lit(1)).cast("int").alias("n_boot"))
    names = df.sparkSession.createDataFrame(list(enumerate(outcomes)), "_o int, outcome string")
    return names.join(point, "outcome", "left").join(ci, "outcome", "left").orderBy("_o").select(
        "outcome", "ate", "ci_low", "ci_high", F.coalesce("n_boot", F.lit(0)).alias("n_boot"))


def _cell_bootstrap(n_boot: int, seed: int, alpha: float, key: str, outcomes: list[str]):
    """Pandas function over one group's (treatment, y per outcome, n) cells -> one row per outcome."""
    import pandas as pd

    def run(cells: pd.DataFrame) -> pd.DataFrame:
        kv = cells[key].iloc[0]
        entropy = [seed] + ([] if pd.isna(kv) else [int(kv) % (1 << 63)])
        rng = np.random.default_rng(entropy)
        # cells arrive in partition order; a fixed order gives every cell the same draws on any layout
        cells = cells.sort_values(["treatment", *outcomes], na_position="last", kind="mergesort")
        n = cells["n"].to_numpy(dtype=float)
        t = cells["treatment"].to_numpy()
        # one Poisson(n) draw per cell and resample, shared by every outcome: the intervals are paired
        w = rng.poisson(n, size=(n_boot, len(n))).astype(float)
        out = []
        for o in outcomes:
            y = cells[o].to_numpy(dtype=float)
            has = ~np.isnan(y)
            mt, mc = has & (t == 1), has & (t == 0)
            nt, nc = int(n[mt].sum()), int(n[mc].sum())
            ate = lo = hi = None
            kept = 0
            if nt > 0 and nc > 0:
                ate = float((n[mt] @ y[mt]) / nt - (n[mc] @ y[mc]) / nc)
                st, sc = w[:, mt].sum(axis=1), w[:, mc].sum(axis=1)
                ok = (st > 0) & (sc > 0)
                est = (w[:, mt] @ y[mt])[ok] / st[ok] - (w[:, mc] @ y[mc])[ok] / sc[ok]
                kept = int(len(est))
                if kept:
                    lo, hi = (float(v) for v in np.percentile(est, [100 * alpha / 2, 100 * (1 - alpha / 2)]))
            out.append((kv, o, nt, nc, ate, lo, hi, kept))
        return pd.DataFrame(out, columns=[key, "outcome", "n_treated", "n_control", "ate", "ci_low", "ci_high",
                                          "n_boot"])
    return run


def bootstrap_effects_by(df: DataFrame, key: str, outcomes: list[str], n_boot: int = 200, seed: int = 42,
                         alpha: float = 0.05) -> DataFrame:
    """Paired percentile bootstrap interval of each outcome's effect, per value of ``key``.

    Outcomes with few distinct values make few (key, arm, outcome values) cells,
    counted with a partial aggregate, so a dominant key costs one map-side combine.
    Each group's cells (a handful of rows whatever the group's size) then go to one
    pandas call that draws one Poisson(n) weight per cell and resample, seeded by
    the key, and uses the same weights for every outcome.
    """
    ys = [F.col(o).cast("double").alias(o) for o in outcomes]
    cells = (df.where(_T().isin(0, 1)).select(F.col(key), _T(), *ys)
             .groupBy(key, "treatment", *outcomes).agg(F.count(F.lit(1)).alias("n")))
    key_type = df.schema[key].dataType.simpleString()
    schema = (f"{key} {key_type}, outcome string, n_treated long, n_control long, ate double, "
              "ci_low double, ci_high double, n_boot int")
    order = F.array_position(F.array(*[F.lit(o) for o in outcomes]), F.col("outcome"))
    return (cells.groupBy(key).applyInPandas(_cell_bootstrap(n_boot, seed, alpha, key, outcomes), schema)
            .orderBy(F.col(key).asc_nulls_last(), order))

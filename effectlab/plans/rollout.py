"""Weekly retraining: a new version of the uplift model every Monday, judged on the week that follows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.learners.models import fit_strategy, written
from effectlab.learners.registry import ModelRegistry
from effectlab.learners.training import FIT_THREADS
from effectlab.operators import curves as cv
from effectlab.operators.cleaning import with_complete_features
from effectlab.plans.experiment import usable, utc_date
from effectlab.session import materialize, scratch_dir
from effectlab.sources.tables import FEATURES

MODEL = "visit_uplift"
PRODUCTION = "production"
STRATEGY = "t_learner"
PARAMS = {"rounds": 20, "learning_rate": 0.2}


def weekly_model_rollout(spark: SparkSession, base_dir: str) -> DataFrame:
    """One model version per week of the campaign but the first, with its ranking quality on that week's users."""
    return roll_out(with_complete_features(usable(spark, base_dir)), scratch_dir(spark, "weekly_model_rollout"))


def _both(a: dict, b: dict) -> dict:
    return {"n": a["n"] + b["n"], "arms": a["arms"] | b["arms"], "visits": a["visits"] | b["visits"]}


def _comparable(part: dict) -> bool:
    return len(part["arms"]) == len(part["visits"]) == 2


def roll_out(users: DataFrame, registry_dir: str, strategy: str = STRATEGY, params: dict | None = PARAMS) -> DataFrame:
    """Fit, register and judge one version per week; the alias ``production`` ends at the newest.

    A version learns from all earlier weeks (Monday to Sunday, UTC) and is judged
    by its Qini AUC over its own week's users, after it was loaded again from the
    registry.  Only features reach the loaded model.  Where earlier weeks lack an
    arm or a visit value nothing can be fitted: the version's number is kept and
    its quality is null, as it is where its own week lacks one.  Users without
    ``assigned_at`` are left out.
    """
    spark = users.sparkSession
    day = utc_date("assigned_at")
    rows = materialize(users.where(F.col("assigned_at").isNotNull()).select(
        "user_id", F.date_sub(day, F.weekday(day)).alias("week"), "treatment", F.col("visit").alias("outcome"), *FEATURES), "weeks")
    weeks = [{"week": r["week"], "n": r["n"], "arms": set(r["arms"]), "visits": set(r["visits"])} for r in rows.groupBy("week").agg(
        F.count("*").alias("n"), F.collect_set("treatment").alias("arms"), F.collect_set("outcome").alias("visits")).orderBy("week").collect()]
    steps = list(zip(accumulate(weeks, _both), weeks[1:]))

    def fit(step: tuple[dict, dict]):
        earlier, own = step
        return fit_strategy(strategy, rows.where(F.col("week") < own["week"]), params, outcome="outcome") if _comparable(earlier) else None

    with ThreadPoolExecutor(FIT_THREADS) as pool:
        models = list(pool.map(fit, steps))
    registry = ModelRegistry(spark, registry_dir)
    versions = []
    for model in models:
        versions.append(registry.register(MODEL, model))
        registry.point(MODEL, PRODUCTION, versions[-1])

    scored = []
    for version, model, (_, own) in zip(versions, models, steps):
        if model is not None and _comparable(own):
            loaded = registry.load(MODEL, PRODUCTION if version == versions[-1] else version)
            week = rows.where(F.col("week") == own["week"])
            scores = loaded.score(week.select("user_id", *FEATURES)).select("user_id", "score")
            scored.append(week.select("user_id", "treatment", "outcome").join(scores, "user_id").withColumn("version", F.lit(version)))
    quality = {}
    if scored:
        quality = {r["version"]: r["qini_auc"] for r in cv.qini_auc(written(reduce(DataFrame.union, scored)), ["version"]).collect()}
    return spark.createDataFrame(
        [(version, own["week"], earlier["n"], own["n"], quality.get(version), version == versions[-1])
         for version, (earlier, own) in zip(versions, steps)],
        "version int, week_start date, n_train long, n_eval long, qini_auc double, production boolean")

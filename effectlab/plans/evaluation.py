"""The comparison of all targeting strategies in one run, with its result document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.learners.training import rank_by_qini
from effectlab.plans import targeting
from effectlab.session import scratch_dir
from effectlab.sources.documents import write_document
from effectlab.sources.tables import STRATEGIES, UPLIFT_STRATEGIES

INTERVALS = ["ci_low", "ci_high", "diff", "diff_ci_low", "diff_ci_high"]
UPLIFTS = ["uplift_at_10", "uplift_at_20", "uplift_at_30"]


def model_evaluation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per strategy: ranking quality with intervals, uplift at the top, and whether it beats the response model."""
    return write_evaluation(spark, base_dir, f"{scratch_dir(spark, 'model_evaluation_report')}/evaluation")


def write_evaluation(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Compare the strategies, write the result document and return one row per strategy.

    The best strategy is chosen on the validation users alone.  The document also
    holds every strategy's Qini curve on the test users, and the best one's
    deciles and segments.  A strategy that can't be ranked in either split is an error.
    """
    found = {(r["strategy"], r["split"]): r for r in targeting.model_metric_summary(spark, base_dir).collect()}
    missing = [f"{name}/{split}" for name in STRATEGIES for split in ("val", "test") if (name, split) not in found]
    if missing:
        raise ValueError(f"cannot rank, no scored users: {', '.join(missing)}")
    intervals = {r["strategy"]: r for r in targeting.bootstrap_qini_ci(spark, base_dir).collect()}
    best = rank_by_qini({name: found[name, "val"]["qini_auc"] for name in UPLIFT_STRATEGIES})[0]

    rows = []
    for name in STRATEGIES:
        test, interval = found[name, "test"], intervals[name]
        lead = interval["diff_ci_low"]
        rows.append({"strategy": name, "val_qini_auc": found[name, "val"]["qini_auc"], "test_qini_auc": test["qini_auc"]}
                    | {c: interval[c] for c in INTERVALS} | {c: test[c] for c in UPLIFTS}
                    | {"best": name == best, "beats_response": None if lead is None else lead > 0})

    curves = {name: [] for name in STRATEGIES}
    for point in targeting.qini_curve_downsampled(spark, base_dir).orderBy("strategy", "point_index").collect():
        curves[point["strategy"]].append([point["n"], point["qini"]])
    deciles = targeting.decile_table(spark, base_dir, strategies=[best]).orderBy("decile")
    segments = targeting.uplift_segments(spark, base_dir, strategies=[best]).orderBy(F.desc("observed_uplift"), "segment")
    write_document(spark, {"best": best, "strategies": rows, "qini_curves": curves, "deciles": [r.asDict() for r in deciles.collect()],
                           "segments": [r.asDict() for r in segments.collect()]}, out_path)
    doubles = ", ".join(f"{c} double" for c in ("val_qini_auc", "test_qini_auc", *INTERVALS, *UPLIFTS))
    return spark.createDataFrame([tuple(row.values()) for row in rows],
                                 f"strategy string, {doubles}, best boolean, beats_response boolean")

"""The experiment ETL job: validate, gate, split and publish.

Steps, in order:

1. read the raw export with its declared schema;
2. keep usable rows (valid arm and visit, exact repeats once, conflicting users
   dropped) and materialize them once in the shared checkpoint folder so the
   gates and the split do not recompute the de-duplication;
3. sample-ratio gate (chi-square, p <= 0.01 fails) and covariate balance gate
   (any standardized mean difference >= 0.1 fails) - both before anything is
   published;
4. write the unusable rows to a quarantine table;
5. assign train/val/test within arm-by-visit cells by seeded content hash,
   write the table partitioned by split, and reconcile rows written with rows
   read;
6. write per-split metadata with the seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from effectlab.operators import experiment as ex
from effectlab.operators.cleaning import quarantine_rows, usable_rows
from effectlab.operators.split import split_summary, stratified_split
from effectlab.session import scratch_dir
from effectlab.sources.documents import write_document
from effectlab.sources.tables import FEATURES, SCHEMAS, read_csv_export, read_table

SEED = 42


class GateFailed(RuntimeError):
    """A randomization check failed; nothing was published."""


class ReconciliationFailed(RuntimeError):
    """The published table does not hold the rows that were read."""


def split_users(usable: DataFrame, seed: int = SEED) -> DataFrame:
    """The split label of every usable user (same rule as the published table)."""
    return stratified_split(usable, seed=seed)


def write_parquet_reconciled(df: DataFrame, path: str, partition_by: list[str] | None = None) -> dict:
    """Write ``df`` and check that the rows on disk equal the rows written.

    The written count is observed during the write itself (no extra pass);
    the read-back count uses Parquet metadata.
    """
    obs = Observation("rows_written")
    writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows_in = obs.get["n"]
    rows_out = df.sparkSession.read.parquet(path).count()
    if rows_in != rows_out:
        raise ReconciliationFailed(f"{path}: wrote {rows_in} rows, found {rows_out}")
    return {"rows_in": rows_in, "rows_out": rows_out}


def import_csv_export(spark: SparkSession, csv_dir: str, out_path: str, name: str = "trial_users") -> DataFrame:
    """Publish a table's CSV export as a typed Parquet table and return that table, read back.

    Fails with both counts if the published table doesn't hold the rows read.
    """
    write_parquet_reconciled(read_csv_export(spark, csv_dir, name), out_path)
    return spark.read.schema(SCHEMAS[name]).parquet(out_path)


def run_experiment_etl(spark: SparkSession, base_dir: str, out_dir: str, seed: int = SEED,
                       srm_alpha: float = 0.01, smd_limit: float = 0.1, expected_share: float = 0.85) -> dict:
    raw = read_table(spark, base_dir, "trial_users")
    usable = usable_rows(raw).checkpoint(eager=True)
    srm = ex.srm(usable, expected=expected_share, alpha=srm_alpha).collect()[0]
    if not srm["p_value"] > srm_alpha:
        raise GateFailed(f"sample ratio mismatch: p = {srm['p_value']:.3g} <= {srm_alpha}")
    bad = [r["feature"] for r in ex.covariate_balance(usable, FEATURES, smd_limit).collect()
           if r["smd"] is not None and r["smd"] >= smd_limit]
    if bad:
        raise GateFailed(f"covariates imbalanced (smd >= {smd_limit}): {', '.join(bad)}")
    quarantine_rows(raw).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    counts = write_parquet_reconciled(split_users(usable, seed), f"{out_dir}/splits", ["split"])
    summary = split_summary(spark.read.parquet(f"{out_dir}/splits")).collect()
    meta = {"seed": seed, "rows": counts, "srm_p_value": srm["p_value"],
            "splits": {r["split"]: {"n_rows": r["n_rows"], "treatment_rate": r["treatment_rate"],
                                    "outcome_rate": r["outcome_rate"]} for r in summary}}
    write_document(spark, meta, f"{out_dir}/meta")
    return meta


def experiment_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the ETL job into a fresh folder of the shared checkpoint root; return the split metadata."""
    out_dir = scratch_dir(spark, "experiment_etl")
    run_experiment_etl(spark, base_dir, out_dir)
    return split_summary(spark.read.parquet(f"{out_dir}/splits"))

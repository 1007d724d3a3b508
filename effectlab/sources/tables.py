"""Readers for the experiment tables, each with its declared schema.

Reading with a declared schema (instead of trusting the files) keeps the job
independent of how a producer typed its columns and fails fast when a column
is missing.  Every reader is lazy: filters and column selections applied later
are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = [f"f{i}" for i in range(12)]

TRIAL_USERS_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("partner_id", T.LongType()),
     T.StructField("assigned_at", T.TimestampType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField(c, T.IntegerType()) for c in ("treatment", "conversion", "visit", "exposure")]
)

EXPOSURE_LOG_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("event_time", T.DoubleType()),
     T.StructField("treatment", T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
)

OUTCOME_LOG_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("event_time", T.DoubleType()),
     T.StructField("visit", T.LongType()), T.StructField("conversion", T.LongType())]
)

BUS_MESSAGES_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
     T.StructField("value", T.StringType()), T.StructField("ingested_at", T.TimestampType())]
)

STRATEGIES = ["random", "response_model", "s_learner", "t_learner", "x_learner",
              "class_transformation", "causal_forest"]
UPLIFT_STRATEGIES = ["s_learner", "t_learner", "x_learner", "class_transformation", "causal_forest"]

SCORE_SHEET_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("split", T.StringType()),
     T.StructField("treatment", T.IntegerType()), T.StructField("outcome", T.IntegerType())]
    + [T.StructField(s, T.DoubleType()) for s in STRATEGIES]
)

DECISION_FEED_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("event_time", T.DoubleType()),
     T.StructField("uplift", T.DoubleType()), T.StructField("treat", T.BooleanType()),
     T.StructField("batch_id", T.LongType()), T.StructField("written_at", T.TimestampType())]
)

BUDGET_ASKS_SCHEMA = T.StructType(
    [T.StructField("ask_id", T.LongType()), T.StructField("strategy", T.StringType()),
     T.StructField("fraction", T.DoubleType()), T.StructField("cost_per_impression", T.DoubleType()),
     T.StructField("value_per_outcome", T.DoubleType()), T.StructField("asked_at", T.TimestampType())]
)

SCHEMAS = {
    "trial_users": TRIAL_USERS_SCHEMA,
    "exposure_log": EXPOSURE_LOG_SCHEMA,
    "outcome_log": OUTCOME_LOG_SCHEMA,
    "bus_messages": BUS_MESSAGES_SCHEMA,
    "score_sheet": SCORE_SHEET_SCHEMA,
    "decision_feed": DECISION_FEED_SCHEMA,
    "budget_asks": BUDGET_ASKS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_in_arrival_order(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a log with its arrival position: file order, then row order in the file.

    Adds ``_file`` and ``_row`` (0-based row index inside the file, from the
    Parquet reader's hidden metadata).  Turning these into one global position
    needs only one small per-file count table, never a single-partition sort.
    """
    df = read_table(spark, base_dir, name)
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


CSV_FORMAT = {"header": True, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC", "nullValue": "",
              "nanValue": "NaN", "positiveInf": "Infinity", "negativeInf": "-Infinity"}


def read_csv_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's CSV files with its declared schema.

    Every file starts with a header row whose names must be the declared ones.
    Times are UTC with microseconds, an empty field is null, and NaN, Infinity
    and -Infinity are themselves.  A row that doesn't fit the types is an error.
    """
    return spark.read.schema(SCHEMAS[name]).options(**CSV_FORMAT, enforceSchema=False, mode="FAILFAST").csv(folder)

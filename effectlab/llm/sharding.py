"""Sharding by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone.  When a
shard is appended, only the rows that move into it change their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectlab.llm.storage import materialize

MULTIPLIER = 2862933555777941757
ROWS_PER_BUCKET = 100_000


def jump_hash(key: Column, n_shards: int) -> Column:
    """Shard of a 64-bit key among ``n_shards``, as Lamping and Veach define it; a null key counts as 0.

    The generator works on unsigned 64-bit numbers, held here as decimals.  Each
    step jumps ahead by at least one shard, so ``n_shards`` steps always suffice.
    """
    wide = F.coalesce(key, F.lit(0)).cast("decimal(20,0)")
    unsigned = F.when(wide < 0, wide + F.expr("18446744073709551616BD")).otherwise(wide).cast("decimal(20,0)")
    start = F.struct(unsigned.alias("k"), F.lit(-1).cast("long").alias("b"), F.lit(0).cast("long").alias("j"))

    def step(acc: Column, _: Column) -> Column:
        k = F.expr(f"{MULTIPLIER}BD")
        mixed = ((acc["k"] * k + 1) % F.expr("18446744073709551616BD")).cast("decimal(20,0)")
        moved = F.transform(F.array(mixed), lambda m: F.struct(
            m.alias("k"), acc["j"].alias("b"),
            F.floor((acc["j"] + 1) * (F.lit(2147483648.0)
                    / (F.floor(m / F.lit(8589934592)).cast("double") + 1))).cast("long").alias("j")))[0]
        return F.when(acc["j"] < n_shards, moved).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(n_shards)), start, step, lambda acc: acc["b"].cast("int"))


def with_shard(df: DataFrame, n_shards: int, key: str = "doc_id", column: str = "shard") -> DataFrame:
    """Add the shard of every row; no shuffle."""
    return df.withColumn(column, jump_hash(F.col(key), n_shards))


def shard_manifest(docs: DataFrame, n_shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: size, checksum, shard, place in the shard, and the shard after one more is added.

    The size is the text's UTF-8 length plus one; a null text counts as empty.
    Places (``slot``) run from 0 without gaps in every shard.  They are numbered
    bucket by bucket, on top of the number of rows in earlier buckets, so no task
    orders a whole shard.  Equal rows are counted before they are shuffled and
    get consecutive places.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
                       F.crc32(body.cast("binary")).cast("long").alias("text_crc32"))
    counted = with_shard(rows.groupBy("doc_id", "size", "text_crc32").agg(F.count(F.lit(1)).alias("_n")), n_shards, "doc_id")
    counted = materialize(counted, "shards")
    n_buckets = counted.count() // ROWS_PER_BUCKET + 1
    counted = counted.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(n_buckets)))
    totals = counted.groupBy("shard", "_bucket").agg(F.sum("_n").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy("shard", "_bucket").orderBy("doc_id", "size", "text_crc32")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (counted.withColumn("_last", F.sum("_n").over(within)).join(offsets, ["shard", "_bucket"])
              .withColumn("_first", F.col("_offset") + F.col("_last") - F.col("_n"))
              .withColumn("grown_shard", jump_hash(F.col("doc_id"), n_shards + 1)))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        F.explode(F.sequence("_first", F.col("_first") + F.col("_n") - 1)).alias("slot"),
        "grown_shard")

"""Named corpus jobs over a table folder, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm import (
    conversation_tree, decontamination, exact_copies, license_notices, mixing, near_duplicates, pii, quality, repeats, sharding,
    url_rules, whitening,
)
from effectlab.llm.storage import materialize

N_SHARDS = 8
SHINGLE_WORDS = 3
SIMILAR_PERCENT = 85
PASSAGE_WORDS = 20
URL_RULES = [
    url_rules.Rule("allow", "org/"), url_rules.Rule("block", "example.org/es/"), url_rules.Rule("block", "example.org/en/1"),
    url_rules.Rule("allow", "com/fr/"), url_rules.Rule("block", "com/de/"),
]


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and the verdict of every document, with its host's record taken into account."""
    columns = ["doc_id", *quality.METRICS, "base_failed"]
    metrics = quality.document_metrics(documents(spark, sf_dir).select("doc_id", "text", "source")).drop("text")
    metrics = materialize(metrics, "quality")
    return quality.judge(metrics, quality.host_verdicts(metrics)).select(*columns, "kept", "host_rate")


def jump_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard among eight, its place there, and its shard among nine."""
    return sharding.shard_manifest(documents(spark, sf_dir), N_SHARDS)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.pii_report(documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the weighted mix of sources takes from every document."""
    mixed = mixing.mix_sources(documents(spark, sf_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the closeness of the overlap."""
    return decontamination.benchmark_overlaps(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates.near_duplicates(documents(spark, sf_dir), SHINGLE_WORDS, SIMILAR_PERCENT)


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words left of every document once passages of 20 words seen earlier in the corpus are gone."""
    cleaned = repeats.without_repeats(documents(spark, sf_dir), PASSAGE_WORDS)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block for every page's address, with the rule that decided it."""
    judged = url_rules.judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in every document, exact ones and those with typing errors."""
    return license_notices.notice_report(documents(spark, sf_dir))


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    return exact_copies.exact_copies(documents(spark, sf_dir))


def shared_openings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix tree of all conversations, with the characters saved by storing shared openings once."""
    return conversation_tree.conversation_tree(spark.read.parquet(f"{sf_dir}/conversations.parquet"))


def whitened_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the four leading components, scaled to unit variance."""
    return whitening.whitened_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), 4)

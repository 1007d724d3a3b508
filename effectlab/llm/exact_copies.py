"""Documents with equal texts, found by counting quotient filters.

A text's 64-bit fingerprint splits into a quotient, which says where it belongs
in the filter, and a remainder, which is stored there in order with a count.
Every partition builds its own filter; filters merge without loss because equal
quotients hold sorted remainders.  Only texts whose fingerprint was counted more
than once are read again and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.llm.storage import materialize

REMAINDER_BITS = np.uint64(48)
REMAINDER = np.uint64((1 << 48) - 1)
FILTER_SLOTS = 1 << 20


def _merged(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with the sum of their counts."""
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[:len(prints)])
    return prints[first], np.add.reduceat(counts, first) if len(first) else counts


def _runs(prints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """The filter's runs: each quotient with its remainders in order and their counts."""
    quotients, first = np.unique(prints >> REMAINDER_BITS, return_index=True)
    edges = pa.array(np.append(first, len(prints)), pa.int32())
    remainders = pa.ListArray.from_arrays(edges, pa.array((prints & REMAINDER).view(np.int64)))
    return pa.RecordBatch.from_arrays(
        [pa.array(quotients.astype(np.int32)), remainders, pa.ListArray.from_arrays(edges, pa.array(counts))],
        ["quotient", "remainders", "counts"])


def _build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's filter; one that is full goes out and a new one begins."""
    prints, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        new = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        prints, counts = _merged(np.append(prints, new), np.append(counts, np.ones(len(new), np.int64)))
        if len(prints) >= FILTER_SLOTS:
            yield _runs(prints, counts)
            prints, counts = prints[:0], counts[:0]
    if len(prints):
        yield _runs(prints, counts)


def _counted_twice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge runs that come in order of their quotients; give the fingerprints whose counts add up to more than one."""
    prints, counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def repeated(of: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(prints[of & (counts > 1)].view(np.int64))], ["fingerprint"])

    for batch in (b for b in batches if len(b)):
        quotients = batch.column(0).to_numpy().astype(np.uint64)
        sizes = batch.column(1).value_lengths().to_numpy()
        more = np.repeat(quotients, sizes) << REMAINDER_BITS | batch.column(1).flatten().to_numpy().view(np.uint64)
        prints, counts = _merged(np.append(prints, more), np.append(counts, batch.column(2).flatten().to_numpy()))
        complete = prints >> REMAINDER_BITS < quotients[-1]
        yield repeated(complete)
        prints, counts = prints[~complete], counts[~complete]
    yield repeated(np.ones(len(prints), bool))


def repeated_fingerprints(rows: DataFrame) -> DataFrame:
    """Values of the long column ``fingerprint`` that occur in more than one row."""
    runs = rows.select("fingerprint").mapInArrow(_build, "quotient int, remainders array<long>, counts array<long>")
    return runs.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(_counted_twice, "fingerprint long")


def one_space(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, keep_id, group_size, kept and text_sha256 for every row.

    Texts are equal when they are identical after :func:`one_space`, so a null
    text equals an empty one.  Exactly one row of a group is kept: the one with
    the smallest doc_id, null last.  Where that doc_id is repeated, one of its
    rows stays and the others go.  ``group_size`` counts rows.

    Texts leave their partition only if their fingerprint is repeated, and then
    once per partition and distinct text.
    """
    plain = docs.select(F.col(key).alias("doc_id"), one_space(F.col(text)).alias("text"))
    plain = plain.withColumn("fingerprint", F.xxhash64("text"))
    rows = materialize(plain.select("doc_id", "fingerprint", F.sha2("text", 256).alias("text_sha256"),
                                    F.monotonically_increasing_id().alias("_row")), "fingerprints")
    repeated = materialize(repeated_fingerprints(rows), "repeated")

    same = ["fingerprint", "text_sha256"]
    equal = plain.join(repeated, "fingerprint", "left_semi").groupBy("fingerprint", "text").agg(F.count("*").alias("group_size"))
    equal = equal.select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "group_size")
    first = rows.join(repeated, "fingerprint", "left_semi").groupBy(same).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first"))
    groups = materialize(equal.join(first, same), "groups")

    alone = F.col("group_size").isNull()
    return rows.join(groups, same, "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("_first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), (alone | (F.col("_row") == F.col("_first._row"))).alias("kept"),
        "text_sha256")

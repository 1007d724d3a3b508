"""The prefix tree of conversations: which openings they share, and what storing each only once saves.

Turns are told apart by two 64-bit hashes, so no text is shuffled.  A prefix is
known by its length and the exclusive-or of its turns' hashes, each taken with
its position; such sums can be formed piece by piece, so a very long
conversation is spread over many tasks like any other rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectlab.llm.storage import materialize
from effectlab.llm.tree_contraction import subtree_totals

FAMILY = 100
OPENINGS = 6
IDS_IN_A_ROW = 4096
PREFIX = ["depth", "k1", "k2"]


def _running(rows: DataFrame, order: str, **columns: tuple) -> DataFrame:
    """Add running totals within each conversation, whose rows lie in numbered pieces (``piece``).

    Each column is given as (aggregate function, column to gather).  A piece is
    added up by itself and then gets what the conversation's earlier pieces hold.
    """
    piece = ["conv_id", "piece"]
    sums = rows.groupBy(piece).agg(*(f(of).alias(name) for name, (f, of) in columns.items()))
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*piece, *(F.coalesce(f(name).over(earlier), F.lit(0)).alias(f"_{name}") for name, (f, _) in columns.items()))
    inside = Window.partitionBy(piece).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *(f(of).over(inside).alias(name) for name, (f, of) in columns.items())).join(sums, piece)
    for name, (f, _) in columns.items():
        both = F.col(name) + F.col(f"_{name}") if f is F.sum else F.col(name).bitwiseXOR(F.col(f"_{name}"))
        rows = rows.withColumn(name, both)
    return rows.drop(*(f"_{name}" for name in columns))


def _numbered_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its place in its conversation, the hashes of role and text, and the text's length."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.xxhash64(F.lit(1), role, text).alias("h1"),
        F.xxhash64(F.lit(2), role, text).alias("h2"), F.length(text).cast("long").alias("chars"),
        F.monotonically_increasing_id().alias("_row"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "h1", "h2", "_row"]
    spread = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    spread = materialize(spread.select("conv_id", "h1", "h2", "chars", F.spark_partition_id().alias("piece"),
                                       F.monotonically_increasing_id().alias("_at")), "turns")
    return _running(spread.withColumn("_one", F.lit(1)), "_at", place=(F.sum, "_one")).drop("_one", "_at")


def with_family_openings(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Let conversations branch off the first one of their hundred.

    Conversation c takes over the first h turns of conversation c - c % 100 and
    goes on with its own turns after its first h; h is the CRC-32 of c's decimal
    digits, modulo 6.  Returns the conversations (conv_id, n_turns) and the
    turns with their new places.
    """
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("n"))
    first = sizes.select(F.col("conv_id").alias("first_id"), F.col("n").alias("first_n")).where(F.col("first_id") % FAMILY == 0)
    own = sizes.select("conv_id", "n", (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("first_id"),
                       (F.crc32(F.col("conv_id").cast("string")) % OPENINGS).alias("h"))
    taken = F.least("h", F.coalesce("first_n", F.lit(0)))
    convs = materialize(own.join(first, "first_id", "left").select(
        "conv_id", "first_id", "h", taken.alias("taken"), (taken + F.greatest(F.col("n") - F.col("h"), F.lit(0))).alias("n_turns")),
        "conversations")
    openings = turns.where((F.col("conv_id") % FAMILY == 0) & (F.col("place") < OPENINGS)).withColumnRenamed("conv_id", "first_id")
    columns = ["conv_id", "piece", "h1", "h2", "chars", "place", "n_turns"]
    shared = openings.join(convs, "first_id").where("place <= taken").withColumn("piece", F.lit(-1)).select(columns)
    rest = turns.join(convs, "conv_id").where("place > h").withColumn("place", F.expr("place - h + taken")).select(columns)
    return convs.select("conv_id", "n_turns"), shared.union(rest)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per prefix of its comma-joined ids, fed in the order in which they come."""
    names = [*PREFIX, "ends_sha256"]
    at, digest = None, None
    for batch in batches:
        done = []
        for *prefix, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if prefix == at:
                digest.update(f",{ids}".encode())
                continue
            if at:
                done.append((*at, digest.hexdigest()))
            at, digest = prefix, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
    if at:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*at, digest.hexdigest())], names)


def _endings(prefixes: DataFrame) -> DataFrame:
    """A digest of the conversations that end at each prefix, by ascending id.

    Ids are first joined in rows of at most ``IDS_IN_A_ROW``, then every
    prefix's rows pass through its digest one after the other, never all at once.
    """
    span = F.floor(F.col("conv_id") / IDS_IN_A_ROW).alias("span")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    rows = prefixes.where("depth = n_turns").groupBy(*PREFIX, span).agg(ids.alias("ids"))
    rows = rows.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "span").select(*PREFIX, "ids")
    return rows.mapInArrow(_digests, "depth long, k1 long, k2 long, ends_sha256 string")


def prefix_tree(convs: DataFrame, turns: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (depth 0) down.

    Takes conversations (conv_id, n_turns) and their turns (conv_id, piece,
    place, h1, h2, chars, n_turns).  A node is named by its depth and smallest
    member.  ``n_leaves`` and ``saved_tokens`` cover its whole subtree, the
    latter counting characters of texts that need not be stored again.
    """

    def placed(column: str) -> Column:
        return F.xxhash64("place", column)

    hashed = turns.withColumn("z1", placed("h1")).withColumn("z2", placed("h2"))
    prefixes = _running(hashed, "place", k1=(F.bit_xor, "z1"), k2=(F.bit_xor, "z2")).select(
        "conv_id", F.col("place").alias("depth"), "k1", "k2", F.col("k1").bitwiseXOR(F.col("z1")).alias("up1"),
        F.col("k2").bitwiseXOR(F.col("z2")).alias("up2"), "chars", "n_turns")
    zero = F.lit(0).cast("long")
    top = convs.select("conv_id", zero.alias("depth"), zero.alias("k1"), zero.alias("k2"), zero.alias("up1"), zero.alias("up2"),
                       zero.alias("chars"), "n_turns")
    prefixes = materialize(prefixes.union(top), "prefixes")
    nodes = prefixes.groupBy(PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                         *(F.min(c).alias(c) for c in ("up1", "up2", "chars")))
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("up1"), F.col("k2").alias("up2"),
                           F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["depth", "up1", "up2"], "left").join(_endings(prefixes), PREFIX, "left")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = nodes.drop("up1", "up2", "k1", "k2").join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", zero))
    nodes = materialize(nodes, "nodes")
    totals = subtree_totals(nodes.select("id", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    return nodes.join(totals, "id").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """The prefix tree (see :func:`prefix_tree`) of conversations that branch off the first of their hundred.

    Turns are ordered by ``turn``, null first, and where that ties by role and
    by a hash of the text.  Null roles and texts count as empty; repeated rows
    are turns of their own.  Rows without conv_id are left out, and an empty
    table has no nodes.
    """
    convs, turns = with_family_openings(_numbered_turns(conversations))
    return prefix_tree(convs, turns)

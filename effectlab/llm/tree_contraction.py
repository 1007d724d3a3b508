"""Subtree totals of a large forest by parallel tree contraction.

Each round first rakes the leaves into their parents and then compresses chains:
a node with a single child is taken out and its child moves up.  Both halves of
a round take one join, so a chain of n nodes needs rounds in proportion to
log n.  Afterwards the rounds are gone through backwards and every node that was
taken out gets its total from the child it had then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.llm.storage import materialize


STATE = ["id", "parent", "children", "which"]


def _moved(state: DataFrame, moves: DataFrame, values: list[str]) -> DataFrame:
    """Apply moves to the nodes they name: children that leave or change, sums that arrive, a new parent above.

    A node's ``edge`` sums are what the nodes taken out between it and its parent
    add to the parent; ``over`` is the part from above the last one taken out.
    """
    moves = moves.groupBy("id").agg(
        F.sum("d_children").alias("d_children"), F.bit_xor("d_which").alias("d_which"), F.max("above").alias("above"),
        F.max("spliced").alias("spliced"), *(F.sum(d).alias(d) for v in values for d in (f"d_{v}", f"over_{v}")))
    return state.select(*STATE, *values, *(f"edge_{v}" for v in values)).join(moves, "id", "left")


def _rake(state: DataFrame, values: list[str]) -> DataFrame:
    """Take out the leaves; each adds its sums to its parent."""
    moves = state.where("children = 0 and parent is not null").select(
        F.col("parent").alias("id"), F.lit(-1).alias("d_children"), F.col("id").alias("d_which"),
        F.lit(None).cast("long").alias("above"), F.lit(None).cast("long").alias("spliced"),
        *((F.col(v) + F.col(f"edge_{v}")).alias(f"d_{v}") for v in values), *(F.lit(0).alias(f"over_{v}") for v in values))
    moved = _moved(state.where("children > 0"), moves, values)
    return moved.select(
        "id", "parent", (F.col("children") + F.coalesce("d_children", F.lit(0))).alias("children"),
        F.col("which").bitwiseXOR(F.coalesce("d_which", F.lit(0))).alias("which"),
        *((F.col(v) + F.coalesce(f"d_{v}", F.lit(0))).alias(v) for v in values), *(f"edge_{v}" for v in values))


def _compress(state: DataFrame, values: list[str], turn: int) -> DataFrame:
    """Take out nodes with one child that come before both neighbours in this turn's random order."""

    def rank(node: str) -> Column:
        return F.xxhash64(node, F.lit(turn))

    chosen = F.coalesce((F.col("children") == 1) & (rank("id") < rank("which")) & (rank("id") < rank("parent"))
                        & F.col("parent").isNotNull(), F.lit(False))
    out, nothing = state.where(chosen), F.lit(None).cast("long")
    below = out.select(F.col("which").alias("id"), F.lit(0).cast("long").alias("d_which"), F.col("parent").alias("above"),
                       F.col("id").alias("spliced"), *(F.col(v).alias(f"d_{v}") for v in values),
                       *(F.col(f"edge_{v}").alias(f"over_{v}") for v in values))
    above = out.select(F.col("parent").alias("id"), F.col("id").bitwiseXOR(F.col("which")).alias("d_which"),
                       nothing.alias("above"), nothing.alias("spliced"),
                       *(F.lit(0).cast("long").alias(f"{d}_{v}") for d in ("d", "over") for v in values))
    moves = below.union(above).withColumn("d_children", F.lit(0))
    return _moved(state.where(~chosen), moves, values).select(
        "id", F.coalesce("above", "parent").alias("parent"), "children",
        F.col("which").bitwiseXOR(F.coalesce("d_which", F.lit(0))).alias("which"), *values,
        *((F.col(f"edge_{v}") + F.coalesce(F.col(f"d_{v}") + F.col(f"over_{v}"), F.lit(0))).alias(f"edge_{v}") for v in values),
        "spliced", *(f"over_{v}" for v in values))


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Columns id and ``values``, each summed over the node and all nodes below it.

    ``nodes`` has a unique long ``id``, the ``parent``'s id (null for a root) and
    the ``values`` as longs; it is read more than once.  A node knows its
    children only by their number and the exclusive-or of their ids, which is
    the last child's id once a single one is left.
    """
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
        F.count("*").alias("children"), F.bit_xor("id").alias("which"))
    state = nodes.join(children, "id", "left").select(
        "id", "parent", F.coalesce("children", F.lit(0)).alias("children"), F.coalesce("which", F.lit(0)).alias("which"), *values,
        *(F.lit(0).cast("long").alias(f"edge_{v}") for v in values), F.lit(None).cast("long").alias("spliced"),
        *(F.lit(0).cast("long").alias(f"over_{v}") for v in values))
    states = []
    while True:
        state = materialize(state, "contracted")
        if state.isEmpty():
            break
        states.append(state)
        state = _compress(_rake(state, values), values, len(states))

    totals = None
    for state in reversed(states):
        raked = state.where("children = 0").select("id", *values)
        totals = raked if totals is None else totals.union(raked)
        below = totals.select("id", *(F.col(v).alias(f"d_{v}") for v in values))
        spliced = state.where("spliced is not null").join(below, "id").select(
            F.col("spliced").alias("id"), *((F.col(f"edge_{v}") - F.col(f"over_{v}") + F.col(f"d_{v}")).alias(v) for v in values))
        totals = totals.union(materialize(spliced, "expanded"))
    return totals if totals is not None else nodes.select("id", *values)

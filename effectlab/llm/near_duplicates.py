"""Near-duplicate documents by HyperMinHash.

The shingles of a document fall into 256 buckets.  Each bucket keeps its least
value as a number of leading zeros and ten bits of mantissa, 16 bits in all.
Eight registers in a row make a band, and bands overlap by half; documents that agree in a band are compared first by
their registers and then on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectlab.llm.components import connected_components
from effectlab.llm.storage import materialize
from effectlab.llm.words import chunks, mix, window_hashes, word_hashes

REGISTER_BITS = 8
REGISTERS = 1 << REGISTER_BITS
VALUE_BITS = 64 - REGISTER_BITS
MANTISSA_BITS = 10
CHANCE_MATCH = 2.0 ** -MANTISSA_BITS / 1.5
DEVIATIONS = 6
TURN_SALT = 40503
TURN_STEP = np.uint64(0x9E3779B97F4A7C15)

_BOUNDS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(VALUE_BITS)


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    edges, words = word_hashes(texts, lower=True)
    shingles = window_hashes(words, size)
    for start, end in zip(edges, edges[1:]):
        n = end - start
        yield np.unique(shingles[start:end - size + 1]) if n >= size else window_hashes(words[start:end], n) if n else shingles[:0]


def _least_per_bucket(hashes: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filled buckets and the register of each, taken from its least value in the first turn that reaches it."""
    buckets, values = hashes >> np.uint64(VALUE_BITS), hashes & np.uint64((1 << VALUE_BITS) - 1)
    order = np.lexsort((values, turns, buckets))
    filled, first = np.unique(buckets[order], return_index=True)
    chosen = order[first]
    mantissa, bits = np.frexp(values[chosen].astype(np.float64))
    kept = (VALUE_BITS - bits << MANTISSA_BITS) | ((mantissa * (2 << MANTISSA_BITS)).astype(np.int64) & (1 << MANTISSA_BITS) - 1)
    return filled.astype(np.int64), (kept ^ turns[chosen] * TURN_SALT & 0xFFFF).astype(np.uint16)


def _registers(shingles: np.ndarray) -> np.ndarray:
    """The registers, four to a 64-bit number.

    One pass fills most buckets of a long text.  The shingles are hashed anew,
    turn after turn, until the rest are filled too, so the registers of a short
    text are as independent as those of a long one.
    """
    at = np.searchsorted(shingles, _BOUNDS)
    least = shingles[np.minimum(at, len(shingles) - 1)]
    reached = np.flatnonzero((at < len(shingles)) & (least >> np.uint64(VALUE_BITS) == np.arange(REGISTERS, dtype=np.uint64)))
    registers, empty = np.zeros(REGISTERS, np.uint16), np.ones(REGISTERS, bool)
    registers[reached] = _least_per_bucket(least[reached], np.zeros(len(reached), np.int64))[1]
    empty[reached] = False
    turn = 1
    while empty.any():
        turns = np.repeat(np.arange(turn, turn + -(-4 * REGISTERS // len(shingles))), len(shingles))
        again = mix(np.resize(shingles, len(turns)) + turns.astype(np.uint64) * TURN_STEP)
        again, turns = (x[empty[again >> np.uint64(VALUE_BITS)]] for x in (again, turns))
        filled, found = _least_per_bucket(again, turns)
        registers[filled] = found
        empty[filled] = False
        turn += -(-4 * REGISTERS // len(shingles))
    return registers.view(np.int64)


def _sign(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in chunks(whole, 1)):
        sizes, sums, squares, registers = [], [], [], []
        for shingles in _shingle_sets(batch.column(1), size):
            sizes.append(len(shingles))
            sums.append(shingles.sum(dtype=np.uint64).astype(np.int64))
            squares.append((shingles * (shingles | np.uint64(1))).sum(dtype=np.uint64).astype(np.int64))
            registers.append(_registers(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(squares, pa.int64()),
             pa.array(registers, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "sum", "square", "registers"])


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Number of shingles, a fingerprint of their set and the registers for every document."""
    return docs.mapInArrow(lambda batches: _sign(batches, size),
                           "doc_id long, n_shingles long, sum long, square long, registers array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """The full shingle set of every document."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in chunks(whole, 1)):
            found = [s.view(np.int64) for s in _shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.mapInArrow(sets, "doc_id long, shingles array<long>")


def _equal_registers(a: Column, b: Column) -> Column:
    lanes = [F.expr(f"{0xFFFF << shift if shift < 48 else -(1 << 48)}L") for shift in (0, 16, 32, 48)]
    differ = F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))
    return F.aggregate(differ, F.lit(0), lambda n, x: n + sum(
        (F.when(x.bitwiseAND(lane) == 0, 1).otherwise(0) for lane in lanes), F.lit(0)))


def _least_share(percent: int) -> float:
    """Share of registers that agree, six standard deviations below what documents just similar enough would show."""
    share = percent / 100 + (1 - percent / 100) * CHANCE_MATCH
    return share - DEVIATIONS * (share * (1 - share) / REGISTERS) ** 0.5


def _confirmed(pairs: DataFrame, signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    Sizes that differ too much and register estimates more than six standard
    deviations too low rule a pair out before its sets are fetched.
    """
    near = pairs
    for end in ("a", "b"):
        near = near.join(signed.select(F.col("doc_id").alias(end), F.col("n_shingles").alias(f"n_{end}"),
                                       F.col("registers").alias(f"registers_{end}")), end)
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    share = _equal_registers(F.col("registers_a"), F.col("registers_b")) / F.lit(REGISTERS)
    near = near.where((100 * small >= percent * large) & (share >= _least_share(percent))).select("a", "b")
    full = near.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a")), "a")
    full = full.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b")), "b")
    shared = F.size(F.array_intersect("_a", "_b"))
    return full.withColumn("_shared", shared).where(
        100 * F.col("_shared") >= percent * (F.size("_a") + F.size("_b") - F.col("_shared"))).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, n_shingles, component_id and kept for every document.

    Documents are linked where their sets of ``size``-word shingles (A-Z in lower
    case) have a Jaccard similarity of ``percent`` or more; a component is what
    links connect, named by its smallest doc_id, and that document is kept.
    Texts without words are linked with nothing.  Rows that repeat a doc_id
    count as one document; a null doc_id takes part in no link.

    Equal sets are one class, and only the smallest document of a class is
    compared further.  In each band every document is compared with the smallest
    one.  Documents that share a cell and are still apart are matched by their
    rarest shingles, so no pairs are formed among documents already known to
    belong together, nor among those too far apart.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    signed = materialize(signatures(rows, size), "signatures")
    same = ["n_shingles", "sum", "square"]
    classes = signed.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("_first"))
    classes = materialize(classes, "classes")
    firsts = signed.join(classes.select(F.col("_first").alias("doc_id")), "doc_id", "left_semi")
    firsts = materialize(firsts.select("doc_id", "n_shingles", "registers"), "firsts")

    bands = F.transform("registers", lambda word, i: F.xxhash64(word, F.get("registers", (i + 1) % (REGISTERS // 4))))
    cells = firsts.select("doc_id", F.posexplode(bands).alias("_band", "_key"))
    crowded = cells.groupBy("_band", "_key").agg(F.min("doc_id").alias("_head"), F.count("*").alias("_n")).where("_n > 1")
    members = materialize(cells.join(crowded.drop("_n"), ["_band", "_key"]), "members")
    sets = materialize(shingle_sets(rows.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), size), "sets")

    tried = materialize(members.where("doc_id != _head").select(F.col("_head").alias("a"), F.col("doc_id").alias("b")).distinct(), "tried")
    links = materialize(_confirmed(tried, firsts, sets, percent), "confirmed")
    parts = connected_components(links, "a", "b")
    apart = _across_parts(members, parts, sets, percent).join(tried, ["a", "b"], "left_anti")
    more = materialize(_confirmed(apart, firsts, sets, percent), "confirmed")
    if not more.isEmpty():
        parts = connected_components(links.union(more), "a", "b")

    named = classes.join(parts, classes["_first"] == parts["node"], "left").select(
        *same, F.coalesce("component", "_first").alias("_component"))
    joined = signed.join(named, same, "left")
    component = F.coalesce("_component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _across_parts(members: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents that share a cell, lie in different parts and may still be similar enough.

    The shingles of these documents are put in one order, rare ones first.  Two
    similar documents then meet early: after the first shingle they share, both
    must have enough left for the overlap they need.  Copies of one text that were edited
    each in its own way begin with shingles of their own, so no pairs are formed
    among them.
    """
    cell = ["_band", "_key"]
    placed = members.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *cell, "doc_id", F.coalesce("component", "doc_id").alias("_part"))
    split = placed.groupBy(cell).agg(F.min("_part").alias("_least"), F.max("_part").alias("_most")).where("_least != _most")
    apart = materialize(placed.join(split.select(cell), cell, "left_semi").select("doc_id", "_part").distinct(), "apart")

    shingles = sets.join(apart, "doc_id").select("doc_id", "_part", F.size("shingles").alias("n"), F.explode("shingles").alias("s"))
    counts = shingles.groupBy("s").agg(F.count("*").alias("_docs"))
    rare_first = Window.partitionBy("doc_id").orderBy("_docs", "s")
    # Of n shingles, at least this many are shared with any document similar enough.
    needed = F.ceil(F.col("n") * percent / 100)
    early = shingles.join(counts, "s").withColumn("_before", F.row_number().over(rare_first) - 1).where(
        (F.col("_before") <= F.col("n") - needed) & (F.col("_docs") > 1))
    early = materialize(early.select("s", "doc_id", "_part", "n", (F.col("n") - F.col("_before")).alias("_left")), "early")
    other = early.select("s", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "_part", "n", "_left")))
    met = early.join(other, "s").where(
        (F.col("doc_id") < F.col("doc_id_b")) & (F.col("_part") != F.col("_part_b"))
        & ((100 + percent) * F.least("_left", "_left_b") >= percent * (F.col("n") + F.col("n_b"))))
    return met.select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates.

    The kept ids grow with the corpus, so they are never broadcast; texts move
    once and needn't be sorted.
    """
    kept = materialize(near_duplicates(docs, key=key, text=text).where("kept").select(F.col("doc_id").alias("_kept")).distinct(), "kept")
    return docs.join(kept.hint("shuffle_hash"), docs[key].eqNullSafe(kept["_kept"]), "left_semi")

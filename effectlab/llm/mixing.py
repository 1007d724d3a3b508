"""Mixing sources to target weights by balanced sampling with the cube method.

Every document starts with the expected number of copies its source needs.  Its
fractional part moves through the directions that change neither the number of
documents nor the number of words, until it is 0 or 1.  Blocks are settled on
their own; at most two documents of each stay open and meet in the next level.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
BLOCK = 4096
CLOSE = 1e-9


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, take the weights in turn and share
    1.5 times all words.  None gives more than twice its size; what it cannot
    give is shared again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left = TOTAL_SHARE * sum(sizes.values())
    while order:
        unit = left / sum(weight[s] for s in order)
        full = [s for s in order if weight[s] * unit > MAX_COPIES * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in order}
        for s in full:
            targets[s] = float(MAX_COPIES * sizes[s])
            left -= targets[s]
        order = [s for s in order if s not in targets]
    return targets


def _flight(sizes: list[int], chances: list[float], draw: random.Random, land: bool) -> list[float]:
    """Move the chances of a block until at most two lie between 0 and 1.

    Three documents leave one direction that keeps their number and their words.
    With ``land`` the last ones are rounded, and the words that this adds or loses
    are made up for by changing as few documents as fit, large ones first.
    """
    settled, open_units = list(chances), []
    for unit, chance in enumerate(chances):
        if 0 < chance < 1:
            open_units.append(unit)
        if len(open_units) < 3:
            continue
        i, j, k = open_units
        move = (sizes[j] - sizes[k], sizes[k] - sizes[i], sizes[i] - sizes[j])
        if not any(move):
            move = (1, -1, 0)
        ahead = min((1 - settled[u]) / m if m > 0 else settled[u] / -m for u, m in zip(open_units, move) if m)
        back = min(settled[u] / m if m > 0 else (1 - settled[u]) / -m for u, m in zip(open_units, move) if m)
        step = ahead if draw.random() * (ahead + back) < back else -back
        for u, m in zip(open_units, move):
            moved = settled[u] + step * m
            settled[u] = 0.0 if moved < CLOSE else 1.0 if moved > 1 - CLOSE else moved
        open_units = [u for u in open_units if 0 < settled[u] < 1]
    if land:
        for u in open_units:
            settled[u] = float(round(settled[u]))
        missing = sum(s * c for s, c in zip(sizes, chances)) - sum(s * c for s, c in zip(sizes, settled))
        for unit in sorted(range(len(sizes)), key=lambda u: -sizes[u]):
            change = -sizes[unit] if settled[unit] else sizes[unit]
            if abs(missing - change) < abs(missing):
                missing -= change
                settled[unit] = 1.0 - settled[unit]
    return settled


def _settle(units: DataFrame, level: int, land: bool, seed: int) -> DataFrame:
    """One level: settle every block; large documents go first so that small ones stay open."""

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        draw = random.Random(f"{seed}:{level}:{rows['source'].iloc[0]}:{rows['_block'].iloc[0]}")
        return rows.assign(chance=_flight(rows["size"].tolist(), rows["chance"].tolist(), draw, land))

    return units.groupBy("source", "_block").applyInPandas(block, units.schema)


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 7) -> DataFrame:
    """Copies of every document in the mix: doc_id, source, size, source_size, target and copies.

    The size is the number of words (runs of characters other than ASCII white
    space); a null text has none.  Documents without a source form one source.
    The result depends on the documents and the seed only.  The table of sources
    goes through the driver, as do the weights people give them.
    """
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    units = materialize(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), words.alias("size")), "sizes")
    totals = {r["source"]: r for r in units.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    if not totals:
        return units.select("*", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"), F.lit(0).cast("long").alias("copies"))
    targets = source_targets({s: r["size"] for s, r in totals.items()})
    plan = docs.sparkSession.createDataFrame(
        [(s, r["size"], r["n"], targets[s], targets[s] / r["size"] if r["size"] else 0.0) for s, r in totals.items()],
        "_source string, source_size long, _n long, target double, _ratio double")
    units = units.join(plan, units["source"].eqNullSafe(plan["_source"])).withColumn("_whole", F.floor("_ratio"))
    units = units.withColumn("chance", F.col("_ratio") - F.col("_whole"))
    columns = ["doc_id", "source", "size", "source_size", "target", "_whole", "chance"]
    parts, opened, level = [], units, 0
    largest = max(r["n"] for r in totals.values())
    while True:
        last = largest <= BLOCK
        blocks = F.lit(1) if last else F.ceil(F.col("_n") / (BLOCK * 0.75 * (BLOCK // 3) ** level))
        opened = opened.withColumn("_block", F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), blocks))
        settled = materialize(_settle(opened.select(*columns, "_n", "_block"), level, last, seed), "mix")
        if last:
            parts.append(settled.select(columns))
            break
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        parts.append(settled.where(~is_open).select(columns))
        opened = settled.where(is_open)
        largest = max((r["count"] for r in opened.groupBy("source").count().collect()), default=0)
        level += 1
    mixed = parts[0]
    for part in parts[1:]:
        mixed = mixed.union(part)
    return mixed.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("_whole") + F.col("chance")).cast("long").alias("copies"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Every document as often as the mix takes it, with its columns as they were.

    Rows that repeat an id are each taken as often as the one that is taken most.
    The table of copies grows with the corpus, so it is never broadcast; texts
    move once and needn't be sorted.
    """
    taken = mix_sources(docs, key, source, text).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    taken = materialize(taken.where("_copies > 0"), "copies")
    joined = docs.join(taken.hint("shuffle_hash"), docs[key].eqNullSafe(taken["_id"]))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*[docs[c] for c in docs.columns])

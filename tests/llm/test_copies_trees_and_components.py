"""Exact copies, the prefix tree of conversations and whitened embeddings against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from effectlab.llm import exact_copies
from effectlab.llm.conversation_tree import conversation_tree
from effectlab.llm.tree_contraction import subtree_totals
from effectlab.llm.whitening import whitened_embeddings


def plain_copies(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, ids[0], len(ids), n == 0, digest) for n, i in enumerate(ids)]
    return sorted(out, key=repr)


def test_copies_match_plain_grouping(spark, docs, texts):
    got = sorted((tuple(r) for r in exact_copies.exact_copies(docs).collect()), key=repr)
    assert got == plain_copies(list(texts.items()))


def test_one_row_of_repeated_ids_and_null_ids_stays(spark):
    rows = [(3, "a  b"), (3, "a b"), (3, "a b"), (9, "a\tb"), (None, "x"), (None, "x"), (4, None), (2, ""), (5, " "), (6, "y" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("mine")).repartition(4)
    assert sorted((tuple(r) for r in exact_copies.exact_copies(docs).collect()), key=repr) == plain_copies(rows)
    assert exact_copies.exact_copies(docs.where("false")).count() == 0


def test_texts_with_one_fingerprint_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_copies.F, "xxhash64", lambda *_: F.lit(7).cast("long"))
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, "c")]
    got = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in got), key=repr) == plain_copies(rows)


def test_full_filters_of_a_partition_merge_without_loss(spark, monkeypatch):
    numbers = spark.range(0, 6000, 1, 3).select(F.xxhash64(F.col("id") % 5000).alias("fingerprint"))
    expected = {r[0] for r in numbers.groupBy("fingerprint").count().where("count > 1").collect()}
    # Each of the three partitions sends several small filters.
    build = exact_copies._build
    numbers = numbers.mapInArrow(lambda batches: (run for b in batches for at in range(0, len(b), 100)
                                                  for run in build([b.slice(at, 100)])),
                                 "quotient int, remainders array<long>, counts array<long>")
    merged = numbers.repartition(3, "quotient").sortWithinPartitions("quotient").mapInArrow(
        exact_copies._counted_twice, "fingerprint long")
    assert sorted(r[0] for r in merged.collect()) == sorted(expected)


def plain_tree(turns: list[tuple]) -> dict[tuple[int, int], tuple]:
    talks = defaultdict(list)
    for conv, turn, role, text in turns:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(talk)] for c, talk in talks.items()}
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, talk in talks.items():
        h = zlib.crc32(str(c).encode()) % 6
        built = tuple(talks.get(c - c % 100, [])[:h] + talk[h:])
        ends[built].append(c)
        for d in range(len(built) + 1):
            members[built[:d]].append(c)
            if d:
                below[built[:d - 1]].add(built[:d])
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        parts = [totals[child] for child in below[node]]
        totals[node] = (sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts))
    return {(min(m), len(node)): (
        min(members[node[:-1]]) if node else None, len(m), len(below[node]), *totals[node],
        hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items()}


def _tree(frame) -> dict[tuple[int, int], tuple]:
    rows = conversation_tree(frame).collect()
    found = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_tree_matches_plain_walk(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/conversations.parquet")
    # Made-up turns: a popular opening, a conversation of 700 turns, one with nulls and repeats, one without its family's first.
    talk = [(200 + i, t, "user", f"common {t}") for i in range(150) for t in range(1 + i % 9)]
    talk += [(500, t, "assistant" if t % 2 else None, str(t % 5)) for t in range(700)]
    talk += [(777, None, "user", None), (777, 3, None, "x"), (777, 3, None, "x"), (777, 1, "user", "y"), (912, 0, "user", "z")]
    frame = stored.union(spark.createDataFrame(talk, stored.schema)).withColumn("depth", F.lit("mine")).repartition(7)
    assert _tree(frame) == plain_tree([tuple(r) for r in stored.collect()] + talk)


def test_tree_of_nothing(spark, sf0001):
    assert _tree(spark.read.parquet(f"{sf0001}/conversations.parquet").where("false")) == {}


@pytest.mark.parametrize("parents", [
    [None, *range(400)],
    [None, *(max(0, i - 3 - i % 7) for i in range(1, 300))],
    [None, None, 0, 1, 1, *[2] * 200],
], ids=["chain", "bushy", "two roots and a hub"])
def test_subtree_totals_match_plain_sums(spark, parents):
    expected = [[1, i * i] for i in range(len(parents))]
    for i in range(len(parents) - 1, 0, -1):
        if parents[i] is not None:
            expected[parents[i]] = [a + b for a, b in zip(expected[parents[i]], expected[i])]
    nodes = spark.createDataFrame([(i, p, 1, i * i) for i, p in enumerate(parents)], "id long, parent long, n long, v long")
    got = {r["id"]: [r["n"], r["v"]] for r in subtree_totals(nodes, ["n", "v"]).collect()}
    assert got == dict(enumerate(expected))


def check_whitened(rows: list, vectors: dict[int, list[float]]) -> None:
    x = {i: [math.floor(256 * c) for c in v] for i, v in vectors.items()}
    fit = np.array(sorted({tuple(v) for v in x.values()}), float)
    n, mean = len(fit), fit.mean(0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    values, axes = values[::-1], axes[:, ::-1]
    kept = min(4, int((values > 1e-9 * values.sum()).sum()))
    assert sorted((r["vec_id"], r["component"]) for r in rows) == sorted((i, k + 1) for i in x for k in range(kept))
    sums = [sum(int(v) for v in column) for column in fit.T]
    signs = {}
    for r in rows:
        k = r["component"] - 1
        place = (np.array(x[r["vec_id"]]) - mean) @ axes[:, k] / values[k] ** 0.5
        assert r["n"] == n and r["deviation"] == sum((n * a - s) ** 2 for a, s in zip(x[r["vec_id"]], sums))
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9) and r["identity_error"] < 1e-9
        if abs(place) > 1e-3:
            signs.setdefault(k, math.copysign(1, place * r["whitened"]))
        assert r["whitened"] == pytest.approx(place * signs.get(k, 1), abs=1e-7)


def test_whitened_embeddings_match_full_decomposition(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/embeddings.parquet").withColumn("component", F.lit("mine")).withColumn("x", F.lit(1))
    vectors = {r["vec_id"]: list(r["embedding"]) for r in stored.collect()}
    copies = stored.where("vec_id < 3").withColumn("vec_id", F.col("vec_id") + 10_000)
    check_whitened(whitened_embeddings(stored.union(copies)).collect(), vectors | {i + 10_000: vectors[i] for i in range(3)})


@pytest.mark.parametrize("dims", [1, 3, 30])
def test_vectors_of_low_rank_and_unusable_ones(spark, dims):
    good = {i: [((i * 7 + j * j) % 5) / 3 for j in range(dims)] for i in range(6)}
    bad = [None, [], [None] * dims, [math.nan] * dims, [math.inf] * dims, [0.5] * (dims - 1)]
    rows = [*good.items(), *((100 + i, v) for i, v in enumerate(bad))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    check_whitened(whitened_embeddings(frame).collect(), good)
    assert whitened_embeddings(frame.where("vec_id = 1")).count() == whitened_embeddings(frame.where("false")).count() == 0


def test_components_of_equal_variance_are_all_found(spark):
    vectors = [[s * (3.0 if k == j else 0.0) for k in range(20)] for j in range(20) for s in (-1, 1)]
    rows = whitened_embeddings(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert len(rows) == 160
    assert all(r["explained"] == pytest.approx(0.05) and r["identity_error"] < 1e-9 for r in rows)

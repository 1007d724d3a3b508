"""Benchmark items of a few words with as many words replaced as the rule allows.  All texts are made up."""

from __future__ import annotations

from itertools import combinations

from effectlab.llm import decontamination


def test_short_items_are_found_wherever_words_are_replaced(spark):
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in range(5, 13)]
    texts = [(n, "before " + " ".join("other" if k in gone else w for k, w in enumerate(text.split())) + " after")
             for n, text in items for gone in combinations(range(n), n // 5)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = decontamination.benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, n) for i, (n, _) in enumerate(texts)}

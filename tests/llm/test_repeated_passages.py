"""Repeated passages in corpora that are hard to tell apart.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from effectlab.llm import repeats
from tests.llm import plain

PHRASE = " ".join(f"w{i}" for i in range(19))


def cleaned(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted((r["doc_id"], r["n_removed"], r["text"]) for r in repeats.without_repeats(docs).collect())


def test_passages_that_agree_in_half_of_their_hash_stay(spark):
    rows = [(n, f"{PHRASE} n{n}") for n in (75422, 253358, 368576, 396992, 392, 186533)]
    assert cleaned(spark, rows) == sorted((i, 0, text) for i, text in rows)


def test_rows_that_share_an_id_keep_their_own_words(spark):
    clean, short, other = (" ".join(f"{letter}{i}" for i in range(n)) for letter, n in (("a", 30), ("b", 5), ("c", 35)))
    repeated = " ".join(f"r{i}" for i in range(25))
    for shared in (None, 7):
        rows = [(-3 if shared else None, repeated), (shared, clean), (shared, short), (shared, short), (9, repeated), (9, other)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = [(r["doc_id"], r["n_words"], r["n_removed"]) for r in repeats.without_repeats(docs).collect()]
        assert sorted(found, key=str) == sorted([(rows[0][0], 25, 0), (shared, 30, 0), (shared, 5, 0), (shared, 5, 0), (9, 25, 25), (9, 35, 0)], key=str)


def test_one_of_several_equal_rows_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text)] * 3 + [(4, text)] * 2, "doc_id long, text string").repartition(3)
    found = [(r["doc_id"], r["n_removed"]) for r in repeats.without_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, 0), (None, 40), (None, 40), (4, 40), (4, 40)], key=str)


def test_a_very_common_phrase_is_no_single_group(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLE", 1.0)
    monkeypatch.setattr(repeats, "COMMON", 50)
    draw = random.Random(3)
    middle = " ".join(f"w{i}" for i in range(18))
    texts = {i: f"{draw.randrange(40)} {draw.randrange(40)} {middle} {draw.randrange(40)} {draw.randrange(40)}" for i in range(600)}
    docs = spark.createDataFrame([(i, 0, t.encode()) for i, t in texts.items()], "id long, tie long, text binary").repartition(6)
    sizes = repeats.grouped_passages(docs, 20).groupBy(F.shiftright("spot", 32)).count()
    assert sizes.agg(F.max("count")).first()[0] < repeats.COMMON
    found = repeats.without_repeats(docs.withColumnRenamed("id", "doc_id")).withColumn("hash", F.sha2("text", 256)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["hash"]) for r in found} == plain.without_repeats(texts, 20)

"""Where bank accounts, licence notices and very long benchmark items are found."""

from __future__ import annotations

import random

import pytest

from effectlab.llm import decontamination, license_notices, pii


def spans_of(spark, texts: list[str], report) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["spans"] for r in report(docs).orderBy("doc_id").collect()]


def test_bank_accounts_end_at_their_countrys_length(spark):
    # Example account numbers from public documentation, one with a changed digit.
    spanish, british, norwegian = "ES91 2100 0418 4502 0005 1332", "GB82WEST12345698765432", "NO93 8601 1117 947"
    texts = [f"IBAN {spanish} BIC CAIXESBB", f"to {british}.", f"{norwegian} AND MORE", f"IBAN {spanish[:-1]}3 BIC", f"IBAN {british}7"]
    assert spans_of(spark, texts, pii.pii_report) == [f"iban:5:{5 + len(spanish)}", f"iban:3:{3 + len(british)}", f"iban:0:{len(norwegian)}", "", ""]


def test_numbers_like_social_security_need_a_word_nearby(spark):
    # Made-up numbers.
    assert spans_of(spark, ["my ssn: 123-45-6789", "part 123-45-6789"], pii.pii_report) == ["ssn:8:19", ""]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_notices_with_typing_errors_match_edit_distance(spark):
    # Made-up notices, deliberately corrupted by random edits.
    rng, phrases, texts = random.Random(5), license_notices.BASIC | license_notices.FURTHER, []
    for _ in range(20):
        for phrase in phrases:
            chars = list(phrase)
            for _ in range(rng.randrange(5)):
                at = rng.randrange(len(chars))
                chars[at:at + 1] = rng.choice([[], [chars[at], rng.choice("aeox")], [rng.choice("aeox")]])
            texts.append(" ".join(["some words", "".join(chars), "follow here"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in license_notices.notice_report(docs).collect():
        words = texts[row["doc_id"]].split()
        parts = [" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)]
        near = {label for phrase, label in phrases.items() if min(distance(p, phrase) for p in parts) <= len(phrase) // 10}
        assert row["labels"] == ",".join(sorted(near)), texts[row["doc_id"]]


def test_notices_are_reported_with_their_words(spark):
    texts = ["Under the MIT License, or CC BY-NC", "x under the mit licence y", "none"]
    assert spans_of(spark, texts, license_notices.notice_report) == ["mit:0:4,cc-by-nc:5:8", "mit:1:5", ""]


@pytest.mark.parametrize("replaced", [0, 7])
def test_a_very_long_benchmark_item_is_found(spark, replaced):
    words = [f"w{i * 7919 % 20_011}" for i in range(20_000)]
    part = [w if not replaced or i % replaced else "other" for i, w in enumerate(words[9_000:9_060])]
    docs = spark.createDataFrame([(1, " ".join(["before"] * 5 + part)), (2, "nothing of it " * 20), (3, " ".join(words[5:40]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words)), (7, "another item of the same number"), (None, None)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.benchmark_overlaps(docs, items).collect()}
    assert set(found) == {1, 3} and found[1]["first_word"] == 5 - 9_000 and found[3]["first_word"] == -5
    assert found[1]["equal_words"] == sum(w != "other" for w in part) and found[3]["equal_words"] == 35

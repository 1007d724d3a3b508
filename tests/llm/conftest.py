"""Documents for the corpus tests: the smallest table, with odd rows that the tests make up."""

from __future__ import annotations

import pytest

# Made-up texts: odd spacing, personal data with and without valid checksums, notices, addresses in strange places.
ODD_TEXTS = [
    None, "", " \n\t ", "word", "two words", "a b c", "A B C", "\u00a0x \u2003 y", "ab \x00 cd\x0b\x0cef", "😀 é 😀 mail a.b+c@x-y.co.uk, then 😀 a@b.c.@d.e",
    "ip 1.2.3.4.5.6.7.8 and 999.1.1.1 and 0001.2.3.4 and 1.2.3", "card 4111 1111 1111 1111 and 4111-1111-1111-1112 and 4111  1111 and 12 34567890123456789012345",
    "+49 (30) 1234-5678 and +1 and +12 and ++4930123456789", "GB82 WEST 1234 5698 7654 32 is an iban, 123-45-6789 an ssn",
    "Under the MIT License, under the mit license! CC BY-NC 4.0; Apache License, Version 2.0", "under the mit licence and apache licence versoin 2",
    "x\nx\nx\n\nx y\nx y", "# * $ % & | < >", "one two three four five " * 12, "z " * 30_000, "Same text again and again, said once more.", "Same text again and again, said once more.",
]


@pytest.fixture(scope="session")
def texts(spark, sf0001) -> dict[int, str | None]:
    stored = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    return stored | {10_000 + i: t for i, t in enumerate(ODD_TEXTS)} | {-5: stored[3]}


@pytest.fixture(scope="session")
def docs(spark, texts, tmp_path_factory):
    """The texts with sources and columns whose names the jobs also use."""
    rows = [(i, t, None if i % 7 == 0 else f"src{i % 5}", "mine", 1) for i, t in texts.items()]
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, size int").repartition(5).write.parquet(path)
    return spark.read.parquet(path)

"""Every corpus job against a plain version that looks at one document, or all pairs, at a time."""

from __future__ import annotations

import zlib

from effectlab.llm import license_notices, mixing, near_duplicates, pii, quality, queries, repeats, sharding, url_rules
from tests.llm import plain


def rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


def test_near_duplicates(docs, texts):
    for size, percent in ((3, 85), (5, 80)):
        got = rows(near_duplicates.near_duplicates(docs, size, percent), "doc_id", "n_shingles", "component_id", "kept")
        want = plain.near_duplicates(texts, size, percent)
        assert got == {i: (n, c, c == i) for i, (n, c) in want.items()}


def test_repeats(docs, texts):
    from pyspark.sql import functions as F

    for length in (20, 9):
        got = rows(repeats.without_repeats(docs, length).withColumn("hash", F.sha2("text", 256)), "doc_id", "n_words", "n_removed", "hash")
        assert got == plain.without_repeats(texts, length)


def test_exact_notices(docs, texts):
    got = rows(license_notices.notice_report(docs), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == {i: plain.exact_notices(t, license_notices.BASIC) for i, t in texts.items()}


def test_personal_data(docs, texts):
    got = rows(pii.pii_report(docs), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    want = {i: plain.personal_data(t) for i, t in texts.items()}
    assert got == {i: (*counts.values(), digest) for i, (counts, digest) in want.items()}


def test_quality_counts(docs, texts):
    got = rows(quality.document_metrics(docs), "doc_id", *quality.METRICS, "base_failed")
    assert got == {i: plain.quality_counts(t) for i, t in texts.items()}


def test_shards(docs, texts):
    found = sharding.shard_manifest(docs, 8).collect()
    for r in found:
        body = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 1, zlib.crc32(body))
        assert (r["shard"], r["grown_shard"]) == (plain.jump_hash(r["doc_id"], 8), plain.jump_hash(r["doc_id"], 9))
    for shard in range(8):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(found) == len(texts)


def test_source_mix(docs, texts):
    found = mixing.mix_sources(docs).collect()
    assert {r["doc_id"]: r["size"] for r in found} == {i: len(plain.WORD.findall(t or "")) for i, t in texts.items()}
    assert {r["copies"] for r in found} <= {0, 1, 2}
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 0.02 * own[0]["target"]
    assert abs(sum({r["source"]: r["target"] for r in found}.values()) - 1.5 * sum(r["size"] for r in found)) < 1e-3
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert {(r["doc_id"], r["copies"]) for r in found} == {(r["doc_id"], r["copies"]) for r in again}


def test_url_rules(spark, sf0001):
    # Made-up addresses in unusual forms.
    odd = [None, "", "no address", "://", "HTTP://A.ORG", "http://a.org/", "http://EXAMPLE.org/es/1?x=://b", "http://xexample.org/en/1",
           "http://example.org/en/12#a/b", "http://b.com?q=/de/", "http://b.com/de/", "http://b.com/de", "x://y.com/fr/\nz", "a://b.org//c://d"]
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url", "html")
    pages = pages.union(spark.createDataFrame([(10_000 + i, u, None) for i, u in enumerate(odd)], "page_id long, url string, html string"))
    urls = {r["page_id"]: r["url"] for r in pages.collect()}
    got = rows(url_rules.judge_urls(pages, queries.URL_RULES), "page_id", "host", "path", "rule", "verdict")
    assert len(got) == len(urls)
    for i, url in urls.items():
        host, path = plain.host_and_path(url)
        rule, verdict = plain.longest_rule(host, path, [(r.verdict, r.target) for r in queries.URL_RULES])
        assert got[i][:3] == (host, path, rule), url
        assert got[i][3] == verdict if rule else got[i][3] in ("allow", "block")

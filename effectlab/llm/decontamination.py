"""Benchmark decontamination by spaced-seed hashing.

Each mask reads five words and skips the ones between them, so a replaced word
spoils only the seeds that read it.  Short items have seeds of two or three words
in a row, one of which survives every allowed replacement.  Seeds of the benchmark and of the corpus
are joined; around each hit the two texts are laid side by side and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.llm.storage import materialize

MASKS = [(0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 1, 2, 5, 7)]
#: Mask for items of so many words, besides the others.
SHORT_MASKS = {(0, 1): (5, 5), (0, 1, 2): (6, 11)}
WORD = r"[\p{L}\p{N}]+"
OVERLAP = 13
PERCENT = 80
SEEDS_AT_ONCE = 1_000_000


def _word_hashes(text: str) -> Column:
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), 0)
    return F.transform(words, lambda w: F.xxhash64(w))


def _with_seeds(texts: DataFrame, text: str, words: str, short: list[tuple[int, ...]], own: bool = False) -> DataFrame:
    """Replace a text by its word hashes and the seeds at every word: columns ``words``, ``_seed`` and ``_at``.

    ``short`` are the masks for short items to use besides the others; with
    ``own``, only on texts of their length.

    The words are bound once before their places are visited.  The outer form of
    explode keeps Spark from deriving a filter that would compute them again.
    """

    def seeds(found: Column) -> Column:
        n = F.size(found)
        places = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))

        def masked(number: int, mask: tuple[int, ...]) -> Column:
            fits = n.between(*SHORT_MASKS[mask]) if own and mask in SHORT_MASKS else F.lit(True)
            return F.transform(places, lambda i: F.when(
                fits & (i + mask[-1] < n), F.xxhash64(F.lit(number), *[F.get(found, i + k) for k in mask])))

        return F.struct(found.alias("words"), F.concat(*[masked(*m) for m in enumerate(MASKS + short)]).alias("seeds"))

    bound = texts.withColumn("_both", F.transform(F.array(_word_hashes(text)), seeds)[0]).drop(text)
    placed = bound.select("*", F.posexplode_outer("_both.seeds").alias("_place", "_seed"))
    return placed.withColumns({words: F.col("_both.words"), "_at": F.col("_place") % F.greatest(F.size("_both.words"), F.lit(1))}).drop("_both", "_place")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark passage: one row per document and item with the closest overlap.

    Words are runs of letters and digits in lower case.  A document overlaps an
    item where, side by side, at least 80% of some 13 consecutive words agree
    (of all words, if the item is shorter).  Items under five words, null and
    empty texts never match; neither do pairs that share no seed.

    Seeds are broadcast in blocks of about a million, each of which meets all
    documents.  A seed carries no text, so a broadcast stays small however many
    items the benchmark has and however long they are; an item's words join only
    the places where one of its seeds was found.
    """
    items = benchmark.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("_text"))
    seeds = _with_seeds(items, "_text", "item", list(SHORT_MASKS), own=True).where("_seed is not null")
    seeds = materialize(seeds.select("item_id", F.xxhash64("item").alias("_item"), F.size("item").alias("_size"), "_seed", "_at").distinct(), "benchmark")
    short = list(SHORT_MASKS) if seeds.where(F.col("_size") <= max(most for _, most in SHORT_MASKS.values())).head(1) else []
    blocks = seeds.count() // SEEDS_AT_ONCE + 1
    placed = _with_seeds(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("_text")), "_text", "_doc", short)
    hits = None
    for block in range(blocks):
        part = seeds.where(F.pmod(F.xxhash64("_seed"), F.lit(blocks)) == block).withColumnRenamed("_at", "_item_at")
        start = F.col("_at") - F.col("_item_at")
        first = F.greatest(start, F.lit(0))
        beside = F.slice("_doc", first + 1, start + F.col("_size") - first)
        met = placed.join(F.broadcast(part), "_seed").select("doc_id", "item_id", "_item", start.alias("start"), beside.alias("_beside"))
        hits = met if hits is None else hits.union(met)
    words = materialize(items.select(_word_hashes("_text").alias("item")).select(F.xxhash64("item").alias("_item"), "item").distinct(), "items")
    same = F.transform("item", lambda word, i: F.coalesce(
        (F.get("_beside", i + F.least("start", F.lit(0))) == word).cast("int"), F.lit(0)))
    hits = hits.distinct().join(words, "_item").select("doc_id", "item_id", "start", same.alias("_same"))
    hits = materialize(hits, "hits")
    width = F.least(F.size("_same"), F.lit(OVERLAP))
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("_same") - width + 1), lambda first: F.aggregate(
        F.slice("_same", first, width), F.lit(0), lambda total, x: total + x)))
    scored = hits.select("doc_id", "item_id", "start", (best / width).alias("similarity"),
                         F.aggregate("_same", F.lit(0), lambda total, x: total + x).alias("equal_words"))
    closest = scored.where(100 * F.col("similarity") >= PERCENT).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", "equal_words", (-F.col("start")).alias("_before"))).alias("_best"))
    return closest.select("doc_id", "item_id", (-F.col("_best._before")).alias("first_word"),
                          F.col("_best.equal_words").alias("equal_words"), F.col("_best.similarity").alias("similarity"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with their columns as they were."""
    found = materialize(benchmark_overlaps(docs, benchmark, key, text).select(F.col("doc_id").alias("_leaked")).distinct(), "leaks")
    return docs.join(found, docs[key].eqNullSafe(found["_leaked"]), "left_anti")

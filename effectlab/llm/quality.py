"""Quality rules judged per document and per host.

Each document gets a handful of counts.  Hosts whose documents often break the
rules are recognised from their failure rate, shrunk towards the rate of all
hosts so that a host with few documents is not condemned by one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, from the array of window hashes.

    The starts of repeated windows are put in order; each one covers the words
    up to the next start, five at most.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(items: Column) -> Column:
        repeated = F.filter(items, lambda x, k: (x["h"] == F.get(items, k - 1)["h"])
                            | (x["h"] == F.get(items, k + 1)["h"]))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        steps = F.transform(F.array(starts), lambda s: F.transform(
            s, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)))))[0]
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    return F.transform(F.array(placed), covered)[0]


def document_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``METRICS``, ``base_failed``, ``garbled`` and ``rule_failed`` to every document.

    A word is a run of characters other than ASCII white space.  ``base_failed``
    marks documents under 10 words and those with over a fifth of their words in
    repeated five-word windows, ``garbled`` those with a symbol for every twenty
    characters.  ``rule_failed`` counts both, and documents with many repeated lines
    or words of odd length.  A null text counts as empty
    and fails.  Columns of these names in the input are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("_words", F.regexp_extract_all(body, F.lit(WORD), 0))
    n = F.size("_words")
    windows = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])))
    out = out.withColumn("_windows", windows)
    out = out.withColumn("n_repeat_words", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"), _repeated_words(F.col("_windows")))
        .otherwise(F.lit(0).cast("long")))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))
    out = out.withColumn("_lines", lines)
    out = out.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.char_length(F.regexp_replace(body, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    out = out.withColumn("base_failed", base)
    odd = (
        (10 * F.col("n_dup_lines") > 3 * F.size("_lines"))
        | (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))
    )
    garbled = 20 * F.col("n_symbols") > F.col("word_chars")
    return out.withColumns({
        "rule_failed": F.col("base_failed") | garbled | odd, "garbled": garbled,
    }).drop("_words", "_windows", "_lines")


def host_verdicts(metrics: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether the host is distrusted.

    The beta prior is fitted to the hosts' own rates by the method of moments.
    Documents without a host form one group.
    """
    hosts = materialize(metrics.groupBy(F.col(host).alias("_host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("rule_failed").cast("long")).alias("n_failed")), "hosts")
    rate = F.col("n_failed") / F.col("n_docs")
    fit = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"),
                    F.avg(1 / F.col("n_docs")).alias("noise")).first()
    mean = fit["mean"] or 0.0
    noise = mean * (1 - mean) * (fit["noise"] or 0.0)
    between = max((fit["spread"] or 0.0) - noise, 1e-6)
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1e6)
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("host_rate", shrunk).withColumn("host_distrusted", shrunk > max_rate)


def judge(metrics: DataFrame, hosts: DataFrame, host: str = "source") -> DataFrame:
    """Add ``host_rate`` and ``kept``: the host's verdict joined back to its documents.

    A document that fails a base rule or is garbled goes.  The milder rules alone remove a
    document only when its host is distrusted, so clean documents stay wherever
    they come from.
    """
    verdicts = hosts.select("_host", F.col("host_rate").alias("_rate"), F.col("host_distrusted").alias("_distrusted"))
    joined = metrics.join(verdicts, metrics[host].eqNullSafe(verdicts["_host"]), "left")
    kept = ~F.col("base_failed") & ~F.col("garbled") & ~(F.col("rule_failed") & F.col("_distrusted"))
    return joined.withColumn("host_rate", F.col("_rate")).withColumn("kept", kept).drop("_host", "_rate", "_distrusted")


def without_poor_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """The documents that the rules and their host's record let pass, with their columns as they were.

    A row goes if a row of its id and text was rejected.  The rejected ones grow with the corpus, so they are never
    broadcast; texts move once and needn't be sorted.
    """
    narrow = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"), F.col(host).alias("_from"))
    metrics = document_metrics(narrow, "_text").select(
        "_id", F.xxhash64("_text").alias("_hash"), "_from", "base_failed", "garbled", "rule_failed")
    metrics = materialize(metrics, "quality")
    poor = judge(metrics, host_verdicts(metrics, "_from"), "_from").where("not kept").select("_id", "_hash").distinct()
    poor = materialize(poor, "poor")
    return docs.join(poor.hint("shuffle_hash"), docs[key].eqNullSafe(poor["_id"]) & (F.xxhash64(docs[text]) == poor["_hash"]), "left_anti")

"""Removal of passages that repeat anywhere in a corpus.

Every suffix of the corpus belongs to a prefix group, named by the rarest-looking
eight words inside its first twenty.  Equal passages choose the same eight words,
so they meet in one group, and only one entry per choice is shuffled.  Inside a
group, the branches that are twenty words deep and hold several suffixes are the
repeats.  The passages of a very common prefix are grouped one by one instead, and
what repeats inside one piece of the corpus is settled there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.llm.words import chunks, mix, window_hashes, word_hashes

PREFIX = 8
NO_ID = np.iinfo(np.int64).min
SAMPLE = 1 / 16
COMMON = 500
#: ``spot`` holds the group in its upper and the start in its lower half; with ``id`` beside it, a row compresses better.
SUFFIXES = "spot long, id long, tie long, known int, passages binary"


def _half(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _suffixes(batches: Iterable[pa.RecordBatch], length: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per prefix: half its hash, the document, first suffix, and the 64-bit hashes of the consecutive passages it names.

    Prefixes only bring passages together, so two that share a group do no harm.
    Passages with a prefix in ``common`` each get a row, grouped by the passage.
    Where all passages of a row start earlier in the same piece of the corpus,
    the row only gives their number, as ``known``, and any group will do.
    """
    choices = length - PREFIX + 1
    for batch in (part for whole in batches for part in chunks(whole, 2)):
        ids, ties = (batch.column(i).to_numpy() for i in range(2))
        order = np.lexsort((ties, ids))
        ids, ties = ids[order], ties[order]
        own = np.concatenate([[True], (ids[1:] != ids[:-1]) | (ties[1:] != ties[:-1])])
        ids, ties = ids[own], ties[own]
        edges, words = word_hashes(batch.column(2).take(pa.array(order[own])))
        if len(words) < length:
            continue
        prefixes = window_hashes(words, PREFIX)
        passages = window_hashes(words, length)
        left = edges[np.repeat(np.arange(1, len(edges)), np.diff(edges))] - np.arange(len(words))
        starts = np.flatnonzero(left[:len(passages)] >= length)
        chosen = starts + np.lib.stride_tricks.sliding_window_view(prefixes, choices)[starts].argmin(axis=1)
        if not len(starts):
            continue
        group, hashes = _half(prefixes[chosen]), passages[starts]
        alone = np.isin(group, common)
        group[alone] = _half(hashes[alone])
        first = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | alone)
        new = np.zeros(len(starts), bool)
        new[np.unique(hashes, return_index=True)[1]] = True
        sent = np.repeat(np.logical_or.reduceat(new, first), np.diff(first, append=len(starts)))
        known = np.flatnonzero(~sent & (np.concatenate([[True], sent[:-1]]) | (np.diff(starts, prepend=-1) != 1)))
        n_known = np.add.reduceat((~sent).astype(np.int32), known) if len(known) else known
        first = first[sent[first]]
        at = np.concatenate([first, known])
        doc = np.searchsorted(edges, starts[at], side="right") - 1
        begins = np.cumsum(sent)[first] - 1
        offsets = np.concatenate([begins, np.full(len(known) + 1, sent.sum())]).astype(np.int32) * 8
        packed = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(hashes[sent])])
        counts = np.concatenate([np.zeros(len(first), np.int32), n_known.astype(np.int32)])
        groups = np.where(counts > 0, _half(mix((ids[doc] + starts[at]).view(np.uint64))), group[at])
        yield pa.RecordBatch.from_arrays(
            [pa.array((groups.astype(np.int64) << 32) + starts[at] - edges[doc]), pa.array(ids[doc]), pa.array(ties[doc]),
             pa.array(counts), packed], ["spot", "id", "tie", "known", "passages"])


def _runs(doc: np.ndarray, tie: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(tie), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["id", "tie", "first", "last"])


def _repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of passages that also start earlier, from rows in the order of prefix, document (id and tie) and start.

    Of a prefix that goes on in the next batch, only its distinct passages are remembered.
    """
    last, end, seen = None, None, np.empty(0, np.uint64)
    for batch in batches:
        spot, doc, tie, known = (batch.column(i).to_numpy() for i in range(4))
        prefix, start = spot >> 32, spot & 0xFFFFFFFF
        settled = known > 0
        if settled.any():
            yield _runs(doc[settled], tie[settled], start[settled], (start + known - 1)[settled])
            batch = batch.filter(pa.array(~settled))
            prefix, tie, doc, start = (column[~settled] for column in (prefix, tie, doc, start))
        if not batch.num_rows:
            continue
        packed = batch.column(4)
        bounds = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:packed.offset + len(packed) + 1] // 8
        hashes = np.frombuffer(packed.buffers()[2], np.uint64)[bounds[0]:bounds[-1]]
        counts = np.diff(bounds)
        same = [column[1:] == column[:-1] for column in (prefix, doc, tie, start)]
        again = np.concatenate([[(prefix[0], doc[0], tie[0], start[0]) == end], np.logical_and.reduce(same)])
        row = np.repeat(np.arange(len(prefix)), counts)
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        use = ~again[row]
        row, place, keys = row[use], place[use], hashes[use]
        distinct, at = np.unique(keys, return_index=True)
        repeated = np.ones(len(keys), bool)
        repeated[at] = np.isin(distinct, seen) if prefix[0] == last else False
        tail = keys[prefix[row] == prefix[-1]]
        seen = np.union1d(seen, tail) if prefix[-1] == last else np.unique(tail)
        last, end = prefix[-1], (prefix[-1], doc[-1], tie[-1], start[-1])
        row, place = row[repeated], place[repeated]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(place) != 1)])) if len(row) else np.empty(0, np.int64)
        ends = np.append(new[1:], len(row)) - 1 if len(row) else new
        yield _runs(doc[row[new]], tie[row[new]], place[new], place[ends])


def grouped_passages(docs: DataFrame, length: int) -> DataFrame:
    """Passages with the group (upper half of ``spot``) in which they meet their equals; a sample tells which prefixes are very common."""

    def suffixes(rows: DataFrame, common: np.ndarray) -> DataFrame:
        return rows.mapInArrow(lambda batches: _suffixes(batches, length, common), SUFFIXES)

    sizes = suffixes(docs.sample(SAMPLE, seed=1), np.empty(0, np.int32)).where("known = 0").groupBy(F.shiftright("spot", 32).alias("group")).count()
    return suffixes(docs, np.array([r["group"] for r in sizes.where(F.col("count") >= COMMON).collect()], np.int32))


def repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Runs of passages of ``length`` words that start earlier in the corpus: id, tie, first and last start.

    Takes the columns id, tie and text; id and tie order the documents, and rows that agree in both have the same text.
    """
    group = F.shiftright("spot", 32)
    ordered = grouped_passages(docs, length).repartition(group).sortWithinPartitions(group, "id", "tie", "spot")
    return ordered.mapInArrow(_repeats, "id long, tie long, first int, last int")


def _cut(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in chunks(whole, 1)):
        totals, removed, kept = [], [], []
        for text, runs, copy in zip(batch.column(1), batch.column(2), batch.column(3)):
            words = (text.as_py() or b"").split()
            totals.append(len(words))
            if copy.as_py() > 1 and len(words) >= length:
                words = []
            elif runs.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                first, last = (runs.values.field(i).to_numpy() for i in range(2))
                np.add.at(change, np.minimum(first, len(words)), 1)
                np.add.at(change, np.minimum(last + length, len(words)), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words).decode(errors="replace"))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame, length: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, n_words, n_removed and text: every document without the words of repeated passages.

    A word goes if any ``length`` consecutive words around it also start earlier,
    in a document with a smaller doc_id or earlier in the same one.  The kept
    words are joined by single spaces.  A null text is empty.  Documents without a
    doc_id come first.  Rows that share a doc_id, or have none, are ordered by a
    hash of their text; of those with the same text too, one counts as the first.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    rows = rows.withColumn("id", F.coalesce("doc_id", F.lit(int(NO_ID))))
    if rows.groupBy("id").count().where("count > 1").isEmpty():
        rows = rows.withColumn("tie", F.lit(0).cast("long"))
        numbered = rows.withColumn("copy", F.lit(1))
    else:
        rows = rows.withColumn("tie", F.xxhash64("text"))
        numbered = rows.withColumn("copy", F.row_number().over(Window.partitionBy("id", "tie").orderBy("id")))
    runs = repeated_passages(rows.select("id", "tie", "text"), length)
    runs = runs.groupBy("id", "tie").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    joined = numbered.join(runs, ["id", "tie"], "left").select("doc_id", "text", "runs", "copy")
    return joined.mapInArrow(lambda batches: _cut(batches, length), "doc_id long, n_words long, n_removed long, text string")

"""Short licence notices, found exactly and with a few typing errors.

A phrase with at most k errors holds at least one of k + 1 pieces unharmed.  The
pieces are searched exactly; only around them does the regex library match the
phrase with bounded errors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASIC = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
FURTHER = {"gnu general public license": "gpl", "mozilla public license": "mpl", "bsd 3 clause license": "bsd-3"}
CHARS_PER_ERROR = 10

_PLAIN = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_SPANS = "array<struct<label:string,word:long,end:long,errors:int,score:double>>"


class Notice:
    """One phrase with its label, its pieces and its pattern with errors."""

    def __init__(self, phrase: str, label: str) -> None:
        self.label, self.phrase = label, phrase
        self.errors = len(phrase) // CHARS_PER_ERROR
        size = -(-len(phrase) // (self.errors + 1))
        self.pieces = [(at, phrase[at:at + size].encode()) for at in range(0, len(phrase), size)]
        self.exact = f" {phrase} ".encode()
        self.pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(phrase)}){{e<={self.errors}}}(?= )")

    def places(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and number of errors of every place of the phrase in ``text``."""
        at = text.find(self.exact)
        while at >= 0:
            yield at + 1, at + len(self.exact) - 1, 0
            at = text.find(self.exact, at + 1)
        if not self.errors:
            return
        windows = set()
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                windows.add(max(at - offset - self.errors - 1, 0))
                at = text.find(piece, at + 1)
        done = -1
        for start in sorted(windows):
            near = text[start:start + len(self.phrase) + 3 * self.errors + 2].decode("latin-1")
            found = self.pattern.search(near)
            if found and start + found.start() > done and sum(found.fuzzy_counts):
                done = start + found.start()
                yield done, start + found.end(), sum(found.fuzzy_counts)


def _scan(batches: Iterable[pa.RecordBatch], notices: dict[str, str]) -> Iterator[pa.RecordBatch]:
    known = [Notice(*n) for n in notices.items()]
    for batch in batches:
        counts, spans = [], []
        for text in batch.column(1):
            words = (text.as_py() or b"").translate(_PLAIN).split()
            plain = b" " + b" ".join(words) + b" "
            found = []
            for notice in known:
                seen, word = 0, -1
                for at, end, errors in sorted(notice.places(plain)):
                    word += plain.count(b" ", seen, at)
                    seen = at
                    found.append({"label": notice.label, "word": word, "end": word + plain.count(b" ", at, end) + 1,
                                  "errors": errors, "score": 1 - errors / len(notice.phrase)})
            counts.append(len(words))
            spans.append(found)
        kind = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("end", pa.int64()), ("errors", pa.int32()), ("score", pa.float64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(spans, kind)], ["doc_id", "n_words", "notices"])


def find_notices(docs: DataFrame, notices: dict[str, str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, n_words and notices for every document.

    A notice has its label, its words (the first from 0, and the one after the last), errors and score.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case.  One error is allowed for every ten characters of a phrase.  A
    null text has no words.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(lambda batches: _scan(batches, notices), f"doc_id {kind}, n_words long, notices {_SPANS}")


def _labels(spans: str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.col(spans)["label"])), ",")


def notice_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Labels, places and a score for every document: 1 for an exact notice, less by its share of errors for others.

    ``spans`` lists every notice as ``label:first word:word after the last``, by place.
    """
    found = find_notices(docs, BASIC | FURTHER, key, text)
    basic = F.filter("notices", lambda s: (s["errors"] == 0) & s["label"].isin(list(BASIC.values())))
    found = found.withColumn("_basic", basic)
    return found.select(
        "doc_id", "n_words", F.size("_basic").cast("long").alias("n_base"),
        F.array_min("_basic.word").alias("first_word"), F.array_max("_basic.word").alias("last_word"),
        _labels("_basic").alias("base_labels"), _labels("notices").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
        F.array_join(F.transform(F.array_sort(F.transform("notices", lambda s: F.struct(s["word"], s["end"], s["label"]))),
                                 lambda s: F.concat_ws(":", s["label"], s["word"], s["end"])), ",").alias("spans"))

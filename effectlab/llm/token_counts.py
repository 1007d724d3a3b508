"""Token counts of the documents in flat token files.

A flat file holds nothing but token numbers of one width; an end-of-document
number closes every document.  Files are cut into blocks that are searched side
by side.  A running total over the blocks then tells each one which document it
begins in and where that document started, however many blocks it spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectlab.llm.storage import materialize

BLOCK_TOKENS = 4 << 20
BLOCKS_PER_TASK = 8


def open_store(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a file that Spark names by ``uri``."""
    scheme, colon, rest = uri.partition(":")
    names = {"s3a": "s3", "s3n": "s3"}
    return FileSystem.from_uri(f"{names.get(scheme, scheme)}://{'/' + rest.lstrip('/') if scheme == 'file' else rest[2:]}" if colon else uri)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Columns path and length of the files in ``folder``; their content is not read."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def _scan(batches: Iterable[pa.RecordBatch], separator: int, dtype: str, block_tokens: int) -> Iterator[pa.RecordBatch]:
    width = np.dtype(dtype).itemsize
    for batch in batches:
        for path, length, block in zip(*(column.to_pylist() for column in batch.columns)):
            first, total = block * block_tokens, length // width
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                tokens = np.frombuffer(file.read_at(min(block_tokens, total - first) * width, first * width), dtype)
            ends = first + np.flatnonzero(tokens == separator)
            if first + len(tokens) == total and tokens[-1] != separator:
                ends = np.append(ends, total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([total], pa.int64()), pa.array([block], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                ["path", "total", "block", "ends"])


def count_tokens(files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: path, position in the file from 0, start, n_tokens and closed.

    ``files`` has the columns path and length (see :func:`list_files`).  The
    separator is not counted.  Two separators in a row enclose an empty document.
    Tokens after the last separator are a document that is not closed.  An empty
    file has no documents, and bytes at the end that make no whole token are left
    out.  Files are read in blocks through the store their path names, so neither
    a file nor a document has to fit into memory.
    """
    width = np.dtype(dtype).itemsize
    n_blocks = F.ceil(F.floor(F.col("length") / width) / block_tokens)
    blocks = files.where(F.col("length") >= width).select("path", "length", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"))
    tasks = max(blocks.count() // BLOCKS_PER_TASK, files.sparkSession.sparkContext.defaultParallelism)
    scanned = materialize(blocks.repartition(tasks, "path", "block").mapInArrow(
        lambda batches: _scan(batches, separator, dtype, block_tokens), "path string, total long, block long, ends array<long>"), "separators")

    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select("path", "block", F.size("ends").alias("_n"), F.try_element_at("ends", F.lit(-1)).alias("_last")).select(
        "path", "block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"),
        F.coalesce(F.last("_last", ignorenulls=True).over(before), F.lit(-1)).alias("_before"))
    ends = scanned.where(F.size("ends") > 0).join(carried, ["path", "block"])
    start = F.coalesce(F.get("ends", F.col("_at") - 1), F.col("_before")) + 1
    return ends.select("*", F.posexplode("ends").alias("_at", "_end")).select(
        "path", (F.col("_earlier") + F.col("_at")).alias("position"), start.alias("start"),
        (F.col("_end") - start).alias("n_tokens"), (F.col("_end") < F.col("total")).alias("closed"))

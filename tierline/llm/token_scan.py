"""Count the tokens of each document in flat token files that have no index.

A token file is a run of unsigned 16-bit or 32-bit ids in which one id ends each document. Files are
read in blocks of fixed size, in parallel. Each block reports where its separators lie;
a running sum and maximum over the blocks' totals then tell where the document that a block
opens with began, and how many documents came before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.text import stored

BLOCK_TOKENS = 1 << 20


def _open(path: str):
    system, inside = fs.FileSystem.from_uri(path)
    return system.open_input_file(inside)


def count_document_tokens(spark: SparkSession, folder: str, separator: int, block_tokens: int = BLOCK_TOKENS,
                          token_bytes: int = 4) -> DataFrame:
    """``(file, document, start, n_tokens)`` for every document of the ``*.bin`` files in ``folder``.

    ``document`` counts from 0 in each file, ``start`` is the document's first token and
    ``n_tokens`` leaves the separator out, so an empty document has 0. Tokens after a file's
    last separator form one more document. Empty files and folders have none. A file whose
    size is no multiple of ``token_bytes`` (2 or 4) is refused.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select(
        F.col("path").alias("file"), F.when(F.col("length") % token_bytes != 0, F.raise_error(F.concat(
            F.lit(f"not a file of {8 * token_bytes}-bit tokens: "), "path"))).otherwise((F.col("length") / token_bytes).cast("long")).alias("tokens"))
    blocks = files.filter("tokens > 0").select("file", "tokens", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("first"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, tokens, first in zip(*(batch[c].to_pylist() for c in ("file", "tokens", "first"))):
                with _open(file) as source:
                    data = source.read_at(token_bytes * min(block_tokens, tokens - first), token_bytes * first)
                ends = first + np.flatnonzero(np.frombuffer(data, f"<u{token_bytes}") == separator)
                if first + len(data) // token_bytes == tokens and (not len(ends) or ends[-1] != tokens - 1):
                    ends = np.append(ends, tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([first], pa.int64()), pa.array([len(ends)], pa.int64()),
                     pa.array([ends[-1] if len(ends) else None], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                    ["file", "first", "documents", "last_end", "ends"])

    spread = blocks.repartition("file", "first")
    found = stored(spread.mapInArrow(scan, "file string, first long, documents long, last_end long, ends array<long>"),
                   "token_blocks")
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.select("file", "first", F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("documents_before"),
                          (F.coalesce(F.max("last_end").over(before), F.lit(-1)) + 1).alias("open_start"))
    placed = found.select("file", "first", "ends").join(starts, ["file", "first"])
    return placed.select("file", "documents_before", "open_start", "ends", F.posexplode("ends").alias("at", "end")).select(
        "file", (F.col("documents_before") + F.col("at")).alias("document"),
        F.when(F.col("at") == 0, F.col("open_start")).otherwise(F.expr("ends[at - 1] + 1")).alias("start"), "end").select(
        "file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"))

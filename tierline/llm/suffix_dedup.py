"""Remove byte strings that occur earlier in the corpus, with a partitioned suffix array.

Only suffixes that start inside a cell with a shared anchor can repeat. Splitters sampled
from the anchors' leading bytes deal the cells out by range, so that equal strings always
meet in one bucket. Each bucket sorts the suffixes of its cells by multikey quicksort, eight
bytes at a time, and suffixes that agree over the whole length end up next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierline.llm.repeats import INTERVALS, Windows, remove_repeats, scramble

STRING_BYTES = 100
BYTE_HASHES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: Suffixes sorted at a time, at about 200 bytes each; a group of equal anchors is never cut.
SORT_SUFFIXES = 200_000


def byte_hashes(data: bytes) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer(data, np.uint8)]


def equal_suffixes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the rows of ``keys``, and for each place in it the number of its group
    of equal rows. Each column only sorts the rows that the columns before it left equal;
    equal rows keep their order."""
    order = np.arange(len(keys))
    group = np.zeros(len(keys), np.int64)
    for column in keys.T:
        tied = np.zeros(len(keys), bool)
        same = group[1:] == group[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        at = np.flatnonzero(tied)
        if not len(at):
            break
        values = column[order[at]]
        by = np.lexsort((values, group[at]))
        order[at], values = order[at][by], values[by]
        new = np.zeros(len(keys), bool)
        new[at[1:]] = values[1:] != values[:-1]
        new[1:] |= group[1:] != group[:-1]
        group = np.cumsum(new)
    return order, group


def _repeated(rows: list[tuple]) -> pa.RecordBatch:
    """Windows of the cells (key, doc, start, windows, data) that an earlier cell holds too."""
    rows.sort(key=lambda row: row[1:3])
    counts = np.array([row[3] for row in rows])
    firsts = np.cumsum([0, *[len(row[4]) for row in rows]])[:-1]
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    text = np.frombuffer(b"".join(row[4] for row in rows) + bytes(8), np.uint8)
    at = np.repeat(firsts, counts) + inside
    eight = np.lib.stride_tricks.sliding_window_view(text, 8)
    columns = [*range(0, STRING_BYTES - 8, 8), STRING_BYTES - 8]
    keys = np.stack([np.ascontiguousarray(eight[at + c]).view(">u8").ravel().astype(np.uint64) for c in columns], axis=1)
    order, group = equal_suffixes(keys)
    later = np.sort(order[1:][group[1:] == group[:-1]])
    cell = np.repeat(np.arange(len(rows)), counts)[later]
    doc, start = (np.array([row[i] for row in rows], np.int64)[cell] for i in (1, 2))
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start + inside[later]), pa.array(np.ones(len(later), np.int64))],
                                      ["doc", "start", "windows"])


def _compare(cells: DataFrame) -> DataFrame:
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, suffixes = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if suffixes > SORT_SUFFIXES and row[0] != rows[-1][0]:
                    yield _repeated(rows)
                    rows, suffixes = [], 0
                rows.append(row)
                suffixes += row[3]
        if rows:
            yield _repeated(rows)

    return (cells.select("key", "doc", "start", "windows", "data").repartitionByRange("key")
            .sortWithinPartitions("key").mapInArrow(sort, INTERVALS))


BYTE_WINDOWS = Windows(length=STRING_BYTES, gram=24, within_document=True, split=bytes, hashes=lambda: byte_hashes,
                       join=bytes)


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, units, removed, spans, kept)``: bytes, removed bytes, removed runs and the kept bytes.

    A byte goes if a string of 100 bytes that covers it also starts earlier, in a document
    with a smaller id or before it in the same one. Null, empty and shorter texts stay whole.
    What is kept may begin or end inside a character.
    """
    return remove_repeats(docs, BYTE_WINDOWS, _compare, id_column, text_column)

"""Cells: the parts of a text that decide which of its windows can occur elsewhere.

Of each window of fixed length, the short gram with the smallest hash is its anchor, which
depends on the window's content only. Neighbouring windows with the same anchor form a
cell. Equal windows have equal anchors, so a window whose anchor gram is found in no other
cell occurs nowhere else, and cells with equal text hold equal windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.text import stored

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.ones(1 << bits, np.uint64)
    for done in range(bits):
        step = np.uint64(pow(base, 1 << done, 1 << 64))
        out[1 << done:2 << done] = out[:1 << done] * step
    return out


def scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


@dataclass
class Cells:
    """Cells of one text: hash of the anchor gram, hash of the cell's content, first window and number of windows."""

    gram: np.ndarray
    content: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def find_cells(units: np.ndarray, window: int, gram: int) -> Cells:
    """``units`` are 64-bit hashes of the text's words or bytes; short texts have no cells."""
    count = len(units) - window + 1
    if count < 1:
        none = np.empty(0, np.int64)
        return Cells(none, none, none, none)
    bits = max(len(units).bit_length(), 12)
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * _powers(BASE, bits)[:len(units)], out=sums[1:])
    back = _powers(INVERSE, bits)

    grams = scramble((sums[gram:] - sums[:-gram]) * back[:len(units) - gram + 1])
    # The smallest of the grams in each window, leftmost on ties: hash above, position below.
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, have = window - gram + 1, 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    size = np.diff(np.append(start, count))
    content = (sums[start + size + window - 1] - sums[start]) * back[start]
    shape = (anchor[start] - start) * (window + 1) + size
    return Cells(grams[anchor[start]].view(np.int64),
                 scramble(content + scramble(shape.astype(np.uint64))).view(np.int64), start, size)


#: Grams with more distinct cells than this are settled by hashes of single windows.
LARGE_GRAM = 256
#: Cells gathered in a task before copies among them are merged, at about 200 bytes each.
FLUSH_CELLS = 250_000
#: Documents handled at a time; with their results they are all that a task holds besides its input.
SLICE_DOCS = 250
UNIQUE, FEW, MANY = 0, 1, 2
INTERVALS = "doc long, start long, windows long"


@dataclass(frozen=True)
class Windows:
    """What a text consists of and which of its windows count as repeated.

    ``split`` cuts UTF-8 text into a sequence of units, ``hashes`` gives a function that
    hashes such a sequence, and ``join`` puts a part of it together again. A window is
    repeated if it also starts in an earlier document or, with ``within_document``, earlier
    in its own.
    """

    length: int
    gram: int
    within_document: bool
    split: Callable[[bytes], Sequence]
    hashes: Callable[[], Callable[[Sequence], np.ndarray]]
    join: Callable[[Sequence], bytes]


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_DOCS):
            yield batch.slice(at, SLICE_DOCS)


def _table(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _merge_cells(parts: list[np.ndarray]) -> pa.RecordBatch:
    """The first place of each distinct cell. Grams with very many cells are spread over
    salts, and a row that starts at -1 tells the cells of other tasks so. Empties ``parts``."""
    gram, content, doc, start = np.concatenate(parts, axis=1)
    parts.clear()
    order = np.lexsort((start, doc, content, gram))
    gram, content = gram[order], content[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (content[1:] != content[:-1])
    gram, content, order = gram[new], content[new], order[new]
    doc, start = doc[order], start[order]
    first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
    cells = np.diff(np.append(first, len(gram)))
    salt = np.where(np.repeat(cells > LARGE_GRAM, cells), 1 + content % 1021, 0)
    large = gram[first[cells > LARGE_GRAM]]
    zero = np.zeros(len(large), np.int64)
    return _table([np.append(gram, large), np.append(salt, zero), np.append(content, zero), np.append(doc, zero),
                   np.append(start, zero - 1)], ["gram", "salt", "content", "doc", "start"])


def _own_cells(texts: DataFrame, kind: Windows) -> DataFrame:
    """Per document, the cells that start nowhere earlier: 4 * first window + UNIQUE, FEW or
    MANY, by how many other cells share the anchor. ``texts`` are not compressed."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, parts, waiting = kind.hashes(), [], 0
        for batch in in_slices(batches):
            for doc, data in zip(batch["doc"].to_pylist(), batch["data"].to_pylist()):
                found = find_cells(hashes(kind.split(data or b"")), kind.length, kind.gram)
                parts.append(np.stack([found.gram, found.content, np.full(len(found.gram), doc, np.int64), found.start]))
                waiting += len(found.gram)
                if waiting > FLUSH_CELLS:
                    yield _merge_cells(parts)
                    waiting = 0
        if waiting:
            yield _merge_cells(parts)

    rows = texts.mapInArrow(cells, "gram long, salt long, content long, doc long, start long")
    group = Window.partitionBy("gram", "salt")
    firsts = (rows.repartition("gram", "salt").groupBy("gram", "salt", "content")
              .agg(F.min(F.struct("doc", "start")).alias("at"))
              .withColumn("cells", F.count(F.lit(1)).over(group)).withColumn("low", F.min("at.start").over(group)))
    state = (F.when((F.col("salt") != 0) | (F.col("low") < 0) | (F.col("cells") > LARGE_GRAM), MANY)
             .when(F.col("cells") > 1, FEW).otherwise(UNIQUE))
    return firsts.filter("at.start >= 0").groupBy(F.col("at.doc").alias("doc")).agg(
        F.collect_list(F.col("at.start") * 4 + state).alias("own"))


def _single_windows(parts: list[tuple]) -> pa.RecordBatch:
    prints, doc, places = (np.concatenate(column) for column in zip(*parts))
    count = len(places)
    return _table([np.full(count, MANY, np.int32), prints, doc, places, np.ones(count, np.int64), pa.nulls(count, pa.binary())],
                  ["state", "key", "doc", "start", "windows", "data"])


def _open_cells(texts: DataFrame, own: DataFrame, kind: Windows) -> DataFrame:
    """Rows of three kinds: runs of windows that repeat earlier ones (UNIQUE), cells to compare
    with few others, with their text (FEW), and single windows of the others (MANY). The
    latter's cells count as repeated too, but for windows that turn out to be the first."""
    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = kind.hashes()
        for batch in in_slices(batches):
            rows, single = [], []
            for doc, data, own in zip(batch["doc"].to_pylist(), batch["data"].to_pylist(), batch["own"]):
                parts = kind.split(zlib.decompress(data))
                units = hashes(parts)
                cells = find_cells(units, kind.length, kind.gram)
                if not len(cells.gram):
                    continue
                state = np.full(len(cells.gram), -1)
                if own.is_valid:
                    mine = own.values.to_numpy()
                    at = np.searchsorted(cells.start, mine >> 2)
                    state[at] = mine & 3
                    if not kind.within_document:  # all copies of an own cell in the same document are own
                        values, first = np.unique(cells.content[at], return_index=True)
                        near = np.minimum(np.searchsorted(values, cells.content), len(values) - 1)
                        state = np.where(values[near] == cells.content, state[at][first][near], state)
                ends = cells.start + cells.windows
                sure = (state < 0) | (state == MANY)
                edge = np.flatnonzero(np.diff(np.concatenate([[False], sure, [False]]).astype(np.int8)))
                rows += [(UNIQUE, 0, doc, cells.start[a], ends[b - 1] - cells.start[a], None)
                         for a, b in zip(edge[::2], edge[1::2])]
                rows += [(FEW, cells.gram[i], doc, cells.start[i], cells.windows[i],
                          kind.join(parts[cells.start[i]:ends[i] + kind.length - 1])) for i in np.flatnonzero(state == FEW)]
                many = np.flatnonzero(state == MANY)
                if len(many):
                    places = np.concatenate([np.arange(cells.start[i], ends[i]) for i in many])
                    single.append((window_prints(units, kind.length)[places], np.full(len(places), doc, np.int64), places))
            if single:
                yield _single_windows(single)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int32(), *[pa.int64()] * 4, pa.binary()))], ["state", "key", "doc", "start", "windows", "data"])

    return texts.join(own, "doc", "left").select("doc", "data", "own").mapInArrow(
        sort_out, "state int, key long, doc long, start long, windows long, data binary")


def window_prints(units: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each window."""
    bits = max(len(units).bit_length(), 12)
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * _powers(BASE, bits)[:len(units)], out=sums[1:])
    return scramble((sums[length:] - sums[:-length]) * _powers(INVERSE, bits)[:len(units) - length + 1]).view(np.int64)


def _covered(count: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``count`` places lie in one of the ranges."""
    change = np.bincount(starts, minlength=count + 1) - np.bincount(ends, minlength=count + 1)
    return np.cumsum(change[:count]) > 0


def compressed(texts: DataFrame) -> DataFrame:
    """(doc, data) with compressed data, null as empty; half the size to shuffle."""
    @F.arrow_udf("binary")
    def shrink(data: pa.Array) -> pa.Array:
        return pa.array((zlib.compress(text.as_py() or b"", 1) for text in data), pa.binary())

    return texts.select("doc", shrink("data").alias("data"))


def remove_repeats(docs: DataFrame, kind: Windows, compare: Callable[[DataFrame], DataFrame], id_column: str,
                   text_column: str) -> DataFrame:
    """``(id, units, removed, spans, kept)`` per row of ``docs``: number of units, of those that
    repeated windows cover, of the runs they form, and what is left as bytes.

    ``compare`` gets the cells that share their anchor with a few others, ``(key, doc, start,
    windows, data)`` with equal keys for equal anchors, and returns which windows repeat, as
    ``(doc, start, windows)``. Copies of a cell are merged before, and never compared.
    Rows that share an id count as one document; rows without an id stay whole.
    """
    plain = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("binary").alias("data"))
    texts, known = compressed(plain), plain.filter("doc IS NOT NULL")
    # Own cells come from plain texts, since compressing them first takes a second Python worker per task.
    cells = stored(_open_cells(compressed(known), _own_cells(known, kind), kind), "cells")
    first = (cells.filter(F.col("state") == MANY).groupBy("key").agg(F.min(F.struct("doc", "start")).alias("at"))
             .select("at.doc", "at.start", F.lit(0).cast("long").alias("windows")))
    repeated = (cells.filter(F.col("state") == UNIQUE).select("doc", "start", "windows").unionByName(first)
                .unionByName(compare(cells.filter(F.col("state") == FEW).drop("state"))))
    spans = repeated.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = kind.hashes()
        for batch in in_slices(batches):
            rows = []
            for doc, data, starts, windows in zip(batch["doc"].to_pylist(), batch["data"].to_pylist(),
                                                  batch["starts"], batch["windows"]):
                parts = kind.split(zlib.decompress(data))
                if not starts.is_valid:
                    rows.append((doc, len(parts), 0, 0, kind.join(parts)))
                    continue
                start, size = starts.values.to_numpy(), windows.values.to_numpy()
                again = _covered(len(parts) - kind.length + 1, start, start + size)
                own = start[size == 0]
                if len(own) and kind.within_document:
                    again[own] = False
                elif len(own):
                    prints = window_prints(hashes(parts), kind.length)
                    again &= ~np.isin(prints, prints[own])
                at = np.flatnonzero(again)
                gone = _covered(len(parts), at, at + kind.length)
                edge = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
                kept = [part for a, b in zip(edge[::2], edge[1::2]) for part in [parts[a:b]]]
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                whole = kind.join([u for part in kept for u in part]) if isinstance(parts, list) else b"".join(kept)
                rows.append((doc, len(parts), int(gone.sum()), runs, whole))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    *[pa.int64()] * 4, pa.binary()))], ["doc", "units", "removed", "spans", "kept"])

    return texts.join(spans, "doc", "left").select("doc", "data", "starts", "windows").mapInArrow(
        cut, "doc long, units long, removed long, spans long, kept binary").withColumnRenamed("doc", id_column)

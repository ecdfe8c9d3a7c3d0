"""Align the tokens of two tokenizers, and find which ids stand for each other.

Both tokenizers cut the same bytes. Where both end a token, the text falls into two parts that
are aligned on their own. The search divides a stretch at the common end nearest its middle,
found by bisection, and goes on with both halves; a stretch without a common end inside is a
group, whose tokens are linked with each other. All stretches of some documents are searched at
the same time.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from tierline.llm.text import stored
from tierline.llm.tokens import Tokens, encoder, shared_tokenizer

#: Characters of the documents that are aligned together.
PORTION = 1 << 19
#: Links of a group up to which they are listed one by one; larger groups repeat few ids.
SMALL_GROUP = 1 << 12
#: Linked pairs of ids in a block of neighbouring documents.
BLOCK_PAIRS = 1 << 20
#: Bits of a pair that hold its second id.
SECOND = 28


def default_piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The places in ``a_ends`` of all values that ``b_ends`` holds too. Both arrays rise;
    ``known`` are such places, the last one among them."""
    low, high, tries = np.concatenate([[0], known[:-1] + 1]), known, np.zeros(len(known), np.int64)
    found = [known]
    while len(low):
        # Ends inside a stretch are tried from the middle outwards; one without any left is a group.
        left = tries < high - low
        low, high, tries = low[left], high[left], tries[left]
        size = high - low
        at = low + (size // 2 + np.where(tries % 2, -(tries + 1) // 2, tries // 2)) % np.maximum(size, 1)
        hit = b_ends[np.searchsorted(b_ends, a_ends[at])] == a_ends[at]
        cut, miss = at[hit], ~hit
        found.append(cut)
        low, high, tries = (np.concatenate(x) for x in ((low[miss], low[hit], cut + 1), (high[miss], cut, high[hit]),
                                                       (tries[miss] + 1, np.zeros(2 * len(cut), np.int64))))
    return np.sort(np.concatenate(found))


class Aligner:
    def __init__(self, a_content: bytes, b_content: bytes):
        self.encode_a, a = Tokens(a_content).encode, encoder(a_content)
        self.b = SentencePieceProcessor(model_proto=b_content)
        ids = list(range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in zip(ids, self.b.id_to_piece(ids))]
        self.a_lengths = np.array([len(a.decode_single_token_bytes(i)) for i in range(a.n_vocab)])
        self.b_lengths = np.array(list(map(len, self.b_bytes)))
        # Each id followed by what may come after it: first all of one tokenizer, then the other's.
        self.shown = [f"{i}{after}" for size, end in ((a.n_vocab, "|"), (len(ids), ";")) for after in (",", end) for i in range(size)]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids by both tokenizers, or none if the piece model cannot spell the text; the
        byte-level tokenizer can spell every text."""
        b = self.b.encode(text) if text else []
        if b"".join([self.b_bytes[i] for i in b]) != f" {text or ''}".encode():
            return [], []
        return self.encode_a(" " + text), b

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """Per text: numbers of tokens on both sides, of groups and of links, the groups, the
        linked pairs of ids, and how often each is linked."""
        ids = [self.encode(text) for text in texts]
        sizes = [np.array([len(x[side]) for x in ids]) for side in (0, 1)]
        if not sizes[0].any():
            yield from [(0, 0, 0, 0, "", *[np.empty(0, np.int64)] * 2)] * len(texts)
            return
        a, b = (np.fromiter(chain.from_iterable(x[side] for x in ids), np.int64, sizes[side].sum()) for side in (0, 1))
        del ids
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        a_last, b_last = np.cumsum(sizes[0]), np.cumsum(sizes[1])
        a_cuts = common_ends(a_ends, b_ends, a_last[sizes[0] > 0] - 1) + 1
        b_cuts = np.searchsorted(b_ends, a_ends[a_cuts - 1]) + 1
        a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        group_ends = np.searchsorted(a_cuts, a_last, "right")
        links = np.concatenate([[0], np.cumsum(a_sizes * b_sizes)])

        # The groups as text: tokens of both sides in the order in which they are written.
        codes, a_vocabulary, b_vocabulary = np.empty(len(a) + len(b), np.int64), len(self.a_lengths), len(self.b_lengths)
        a_closes, b_closes = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_closes[a_cuts - 1] = b_closes[b_cuts - 1] = 1
        codes[np.arange(len(a)) + np.repeat(b_cuts - b_sizes, a_sizes)] = a + a_closes * a_vocabulary
        codes[np.arange(len(b)) + np.repeat(a_cuts, b_sizes)] = 2 * a_vocabulary + b + b_closes * b_vocabulary

        keys, times = self.pairs(a, b, a_cuts, b_cuts, a_sizes, b_sizes, np.searchsorted(group_ends, np.arange(len(a_cuts)), "right"))
        key_ends = np.searchsorted(keys >> 2 * SECOND, np.arange(len(texts)), "right")
        starts = [0] * 5
        for ends in zip(a_last, b_last, group_ends, links[group_ends], key_ends):
            n_a, n_b, n_groups, n_links, _ = (int(end - start) for end, start in zip(ends, starts))
            shown = "".join([self.shown[code] for code in codes[starts[0] + starts[1]:ends[0] + ends[1]].tolist()])
            own = slice(starts[4], ends[4])
            yield n_a, n_b, n_groups, n_links, shown[:-1], keys[own] & (1 << 2 * SECOND) - 1, times[own]
            starts = ends

    @staticmethod
    def pairs(a, b, a_cuts, b_cuts, a_sizes, b_sizes, texts) -> tuple[np.ndarray, np.ndarray]:
        """Each text's linked pairs, keyed by the text's number and both ids, and how often each occurs."""
        counts = np.where(a_sizes * b_sizes <= SMALL_GROUP, a_sizes * b_sizes, 0)
        group = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)
        x, y = np.divmod(inside, b_sizes[group])
        keys = [texts[group] << 2 * SECOND | a[(a_cuts - a_sizes)[group] + x] << SECOND | b[(b_cuts - b_sizes)[group] + y]]
        times = [np.ones(len(group), np.int64)]
        for g in np.flatnonzero(counts == 0).tolist():
            own = [Counter(ids[cuts[g] - sizes[g]:cuts[g]].tolist()).items() for ids, cuts, sizes in ((a, a_cuts, a_sizes), (b, b_cuts, b_sizes))]
            found = [(int(texts[g]) << 2 * SECOND | i << SECOND | j, n * m) for (i, n), (j, m) in product(*own)]
            keys.append(np.array([key for key, _ in found]))
            times.append(np.array([n for _, n in found]))
        keys, times = np.concatenate(keys), np.concatenate(times)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[first], np.add.reduceat(times[order], first)


def portions(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about ``PORTION`` characters; at most 128 rows, so that
    a row's number fits beside a pair of ids."""
    start = size = 0
    for at, text in enumerate(batch[column]):
        size += len(text.as_py() or "")
        if size >= PORTION or at - start == 127:
            yield batch.slice(start, at + 1 - start)
            start, size = at + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


ALIGNED = StructType([*[StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")], StructField("groups", StringType()),
                      *[StructField(c, ArrayType(LongType())) for c in ("pairs", "times")], StructField("block", LongType())])


def align_tokens(docs: DataFrame, text_column: str = "text", byte_tokenizer: str | None = None,
                 piece_model: str | None = None) -> DataFrame:
    """Every row of ``docs`` with a struct column ``aligned``: the number of tokens by the byte-level
    tokenizer (``n_a``) and by the piece model (``n_b``), of groups and of links, and the groups
    themselves, such as ``1,2|7;3|8,9``. ``pairs`` holds each pair of linked ids once, ``times``
    how often the text has it; neighbouring rows share a ``block``.

    Both tokenizers see the text after a space. Null and empty texts have no tokens, nor have
    texts that a tokenizer cannot spell, such as those with U+2581. A column ``aligned`` that
    ``docs`` already has is replaced.
    """
    context = docs.sparkSession.sparkContext
    a_content = shared_tokenizer(docs.sparkSession, byte_tokenizer)
    with open(piece_model or default_piece_model(), "rb") as file:
        b_content = context.broadcast(file.read())
    names = [field.name for field in ALIGNED]
    kept = [field for field in docs.schema if field.name != "aligned"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, room = Aligner(a_content.value, b_content.value), TaskContext.get().partitionId() << 32, BLOCK_PAIRS
        for batch in (portion for batch in batches for portion in portions(batch, text_column)):
            rows = []
            for row in aligner.align(batch[text_column].to_pylist()):
                rows.append((*row, block))
                room -= len(row[-1])
                if room < 0:
                    block, room = block + 1, BLOCK_PAIRS
            types = [*[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int64())] * 2, pa.int64()]
            made = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            yield pa.RecordBatch.from_arrays([*[batch[field.name] for field in kept], made], [*[field.name for field in kept], "aligned"])

    return docs.mapInArrow(align, StructType([*kept, StructField("aligned", ALIGNED)]))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Rate each row's links by how many rows of the whole table have the same pair of ids.

    Takes a table with the columns ``pairs``, ``times`` and ``block`` and replaces them by
    ``n_best`` (links whose pair is the most frequent of its first id, ties included) and
    ``count_sum`` (the frequencies of all links added up). Rows without links get zeros.

    Frequencies return to the rows block by block: a block needs each of its pairs once,
    however many of its rows have it.
    """
    aligned = stored(aligned, "aligned")
    wanted = stored(aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n")), "pairs")
    counts = wanted.groupBy("pair").agg(F.sum("n").alias("n"))
    first = F.shiftright("pair", SECOND)
    # One row for each id of the first tokenizer at most.
    highest = F.broadcast(counts.groupBy(first.alias("first")).agg(F.max("n").alias("highest")))
    rated = counts.join(highest, first == F.col("first")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    answers = wanted.select("block", "pair").join(rated, "pair")
    kept = [field for field in aligned.schema if field.name not in ("pairs", "times", "block")]

    def rate(rows: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["pair"].to_numpy())
        pair, n, best = (known[c].to_numpy()[order] for c in ("pair", "n", "best"))
        totals = [[], []]
        for pairs, times in zip(rows["pairs"].combine_chunks(), rows["times"].combine_chunks()):
            at, times = np.searchsorted(pair, pairs.values.to_numpy()), times.values.to_numpy()
            totals[0].append(int(times[best[at]].sum()))
            totals[1].append(int((times * n[at]).sum()))
        out = rows.select([field.name for field in kept])
        for name, total in zip(("n_best", "count_sum"), totals):
            out = out.append_column(name, pa.array(total, pa.int64()))
        return out

    kind = ", ".join([f"`{field.name}` {field.dataType.simpleString()}" for field in kept] + ["n_best long", "count_sum long"])
    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(rate, kind)

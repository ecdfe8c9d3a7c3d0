"""Pack tokenized documents into fixed-length training sequences.

Harmonic packing: a piece whose length lies in (capacity/(k+1), capacity/k] belongs to
class k, and a sequence of class k holds exactly k such pieces. No task needs to know
what another one packs, and each keeps at most one open sequence per class.

Documents are first cut into full sequences and then into halves, quarters and eighths
of one, which fill their classes without padding; only the last, short piece can leave
some. What is still open at a task's end is joined, and cut at powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tierline.llm.tokens import Tokens, shared_tokenizer

CAPACITY = 1024
END_OF_DOCUMENT = 0
BATCH_PIECES = 4096
PIECE_FIELDS = ("start", "length", "doc_tokens", "sequence_id", "offset")


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Whole sequences, then at most one half, quarter and eighth, then the rest."""
    whole, rest = divmod(tokens, capacity)
    lengths = [capacity] * whole
    for part in (capacity // 2, capacity // 4, capacity // 8):
        if part and rest >= part:
            lengths.append(part)
            rest -= part
    return lengths + [rest] * (rest > 0)


class Packer:
    """Fills sequences of one task. A piece is (document id, start, ids, tokens of the document)."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.packed: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, doc_tokens in pieces:
            self.packed.append((doc, start, len(ids), doc_tokens, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc, ids: np.ndarray) -> None:
        start = 0
        for length in cut_lengths(len(ids), self.capacity):
            count = self.capacity // length
            waiting = self.open.setdefault(count, [])
            waiting.append((doc, start, ids[start:start + length].copy(), len(ids)))
            start += length
            if len(waiting) == count:
                self.close(self.open.pop(count))

    def finish(self) -> None:
        pieces = [piece for count in sorted(self.open) for piece in self.open[count]]
        left = sum(len(piece[2]) for piece in pieces)
        self.open, pieces = {}, pieces[::-1]
        while left:
            room = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= room
            sequence = []
            while room:
                doc, start, ids, doc_tokens = pieces.pop()
                sequence.append((doc, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    pieces.append((doc, start + room, ids[room:], doc_tokens))
                room -= len(sequence[-1][2])
            self.close(sequence)


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY,
                   end: int = END_OF_DOCUMENT, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: document id, start (ids of its document before it), length,
    doc_tokens, sequence_id, offset in the sequence, and ``ids`` as little-endian unsigned
    32-bit numbers. ``capacity`` is a power of two.

    Each document ends with the id ``end``, so null and empty texts still take one place.
    Repeated rows are packed as often as they occur; other columns are left out. Needs no
    shuffle: each task packs the documents it reads.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    content = shared_tokenizer(docs.sparkSession, tokenizer)
    id_field = docs.select(id_column).schema[0]
    kind = StructType([id_field, *[StructField(c, LongType()) for c in PIECE_FIELDS], StructField("ids", BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = Tokens(content.value, added_tokens=True), Packer(capacity, TaskContext.get().partitionId() << 40)

        def packed() -> pa.RecordBatch:
            columns = list(zip(*packer.packed)) or [()] * 7
            packer.packed = []
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], kind.names)

        id_type = pa.int64()
        for batch in batches:
            id_type = batch[0].type
            for doc, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                packer.add(doc, tokens.ids(text, end))
                if len(packer.packed) >= BATCH_PIECES:
                    yield packed()
        packer.finish()
        if packer.packed:
            yield packed()

    return docs.select(id_column, text_column).mapInArrow(pack, kind)

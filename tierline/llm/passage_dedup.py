"""Remove passages that an earlier document already holds, with suffix automata.

A suffix automaton recognises every part of the texts it was built from. Streaming a text
through it gives, at each word, the length of the longest match that ends there; where the
match reaches the window length, the window is repeated. Documents are first reduced to the
cells that can match at all, and each shard of cells with a common anchor gets an automaton
of its own, so no text is streamed past references that share nothing with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tierline.llm.repeats import INTERVALS, Windows, remove_repeats
from tierline.llm.text import WordHashes

PASSAGE_WORDS = 50


class SuffixAutomaton:
    """Online automaton of all parts of the sequences added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, moves: dict, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word, target: int) -> int:
        """The state for the match that ends in ``state`` and goes on with ``word``, apart from longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: Iterable) -> None:
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            state, last = last, self._state(self.length[last] + 1, {}, 0)
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._split(state, word, self.next[state][word])

    def matches(self, words: Iterable) -> Iterator[int]:
        """At each word, the length of the longest match that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length


def _compare(cells: DataFrame) -> DataFrame:
    """Stream each cell through the automaton of the earlier documents' cells with its anchor."""
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for _, shard in groupby(rows, key=lambda row: row[0]):
            automaton, waiting, last = SuffixAutomaton(), [], None
            for _, doc, start, _, data in shard:
                words = data.split()
                if doc != last:
                    for earlier in waiting:
                        automaton.add(earlier)
                    waiting, last = [], doc
                waiting.append(words)
                found += [(doc, start + end - PASSAGE_WORDS + 1, 1)
                          for end, length in enumerate(automaton.matches(words)) if length >= PASSAGE_WORDS]
            if len(found) > 10_000:
                yield _intervals(found)
                found = []
        if found:
            yield _intervals(found)

    return (cells.select("key", "doc", "start", "windows", "data").repartition("key")
            .sortWithinPartitions("key", "doc", "start").mapInArrow(stream, INTERVALS))


def _intervals(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc", "start", "windows"])


WORD_WINDOWS = Windows(length=PASSAGE_WORDS, gram=8, within_document=False, split=bytes.split,
                       hashes=lambda: WordHashes().of, join=b" ".join)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, units, removed, spans, kept)``: words, removed words, removed runs, and the kept
    words joined by single spaces, as UTF-8.

    A word goes if a window of 50 words that covers it also starts in a document with a
    smaller id. Null, empty and shorter texts keep all their words.
    """
    return remove_repeats(docs, WORD_WINDOWS, _compare, id_column, text_column)

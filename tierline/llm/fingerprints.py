"""Fingerprints made of a text's most improbable stretches.

Every stretch of 16 bytes is rated by its entropy: the rarer that entropy is in the whole
corpus, the less likely the stretch occurs in two texts by chance. Among neighbouring
stretches the rarest wins, and those that win often become the text's features. Features go
into a chain of Bloom filters, a fixed number into each, so a long text fills many filters
evenly. Texts that share passages share features, and thereby bits, in some filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a feature; a shorter text is one feature.
WINDOW = 16
#: Neighbouring stretches that compete, and how many of its groups a feature wins.
RIVALS, MIN_WINS = 32, 8
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
#: Steps between the highest and the lowest entropy.
LEVELS = 1000
#: Bytes whose entropies are computed at a time, to stay in the processor's cache.
BLOCK = 1 << 16
#: Bytes of texts that are rated together.
GROUP_BYTES = 1 << 20

_N_LOG_N = np.round(2 ** 20 * np.append(0, np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1)))).astype(np.int64)
# What the n-th equal byte of a stretch adds to the sum of n log n over its bytes.
_ADDS = np.append(0, np.diff(_N_LOG_N))


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """0 (highest entropy) to ``LEVELS`` (a single repeated byte) for each stretch of ``data``.

    The sum of n log n over the byte counts n of a stretch follows from its neighbour's: the
    byte that leaves and the one that enters each change it by an amount that depends on how
    often the stretch holds them. Sums are integers, so equal stretches get equal levels.
    """
    levels = np.empty(max(0, len(data) - WINDOW + 1), np.uint16)
    for start in range(0, len(levels), BLOCK):
        part = data[start:start + BLOCK + WINDOW - 1]
        ahead, behind = np.ones(len(part), np.uint8), np.ones(len(part), np.uint8)
        for distance in range(1, WINDOW):
            same = part[distance:] == part[:-distance]
            ahead[:-distance] += same
            behind[distance:] += same
        entered, left = np.cumsum(_ADDS[behind]), np.cumsum(_ADDS[ahead])
        total = entered[WINDOW - 1:]
        total[1:] -= left[:len(total) - 1]
        levels[start:start + len(total)] = total * LEVELS // _N_LOG_N[WINDOW]
    return levels


def feature_starts(ranks: np.ndarray) -> np.ndarray:
    """Where the features of a text start, given the rank of each stretch, rarest first.

    Every group of ``RIVALS`` neighbours is won by its rarest stretch, of equals by the first.
    Groups may reach over the ends of the text, so that short texts have winners too.
    """
    wins = np.zeros(len(ranks), np.uint8)
    for start in range(0, len(ranks) + RIVALS - 1, BLOCK):
        low, high = start - RIVALS + 1, min(start + BLOCK, len(ranks) + RIVALS - 1)
        inside = ranks[max(0, low):high]
        best = np.full(high - low, np.iinfo(np.int64).max)
        best[max(0, -low):max(0, -low) + len(inside)] = inside.astype(np.int64) << 32 | np.arange(len(inside))
        width = 1
        while width < RIVALS:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        wins[max(0, low):high] += np.bincount(best & 0xFFFFFFFF, minlength=len(inside)).astype(np.uint8)
    return np.flatnonzero(wins >= MIN_WINS)


def bloom_chain(features: list[bytes]) -> bytes:
    """The filters' bits, one filter after the other."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, features), np.uint64, len(features))
    first = np.arange(len(features)) // FILTER_FEATURES * FILTER_BITS
    bits = np.zeros(-(-len(features) // FILTER_FEATURES) * FILTER_BITS, np.uint8)
    for i in range(HASHES):
        bits[first + (hashes >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = 1
    return np.packbits(bits).tobytes()


def joined(texts: list[str | None]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The texts as UTF-8 in groups of about ``GROUP_BYTES``, each with the entropy levels of the
    group's texts in one piece."""
    parts, size = [], 0
    for text in texts:
        parts.append((text or "").encode())
        size += len(parts[-1])
        if size >= GROUP_BYTES:
            yield parts, entropy_levels(np.frombuffer(b"".join(parts), np.uint8))
            parts, size = [], 0
    yield parts, entropy_levels(np.frombuffer(b"".join(parts), np.uint8))


def fingerprints(texts: list[str | None], ranks: np.ndarray) -> Iterator[bytes]:
    """The fingerprint of each text; null and empty texts have an empty one."""
    for parts, levels in joined(texts):
        start = 0
        for part in parts:
            if len(part) < WINDOW:
                yield bloom_chain([part] if part else [])
            else:
                chosen = feature_starts(ranks[levels[start:start + len(part) - WINDOW + 1]])
                yield bloom_chain([part[at:at + WINDOW] for at in chosen.tolist()])
            start += len(part)


def likeness(a: bytes, b: bytes) -> float:
    """0 (no more common bits than by chance) to 1 (every filter of one has its equal in the other).

    Each filter of the shorter chain counts by its best match in the other chain, weighted
    by its number of bits. An empty fingerprint is only like another empty one.
    """
    if a == b or not a or not b:
        return float(a == b)
    short, long = (np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in sorted((a, b), key=lambda x: (len(x), x)))
    sizes, others = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (short, long))
    total = 0.0
    for row, size in zip(short, sizes):
        common = np.bitwise_count(row & long).sum(1, dtype=np.int64)
        chance, most = size * others / FILTER_BITS, np.minimum(size, others)
        total += size * max(0.0, float(((common - chance) / np.maximum(most - chance, 1e-9)).max()))
    return min(1.0, total / float(sizes.sum()))


def fit_rarity(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """The rank of each entropy level, rarest first, counted over every stretch of every text.

    Only one count per level reaches the driver. Without any text, levels rank by entropy.
    Fingerprints compare if they were made with the same ranks.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS + 1, np.int64)
        for parts, levels in (group for batch in batches for group in joined(batch[0].to_pylist())):
            inside, start = np.ones(len(levels), bool), 0
            for part in parts[:-1]:
                start += len(part)
                inside[max(0, start - WINDOW + 1):start] = False
            counts += np.bincount(levels[inside], minlength=LEVELS + 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["level", "n"])

    rows = docs.select(text_column).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LEVELS + 1, np.int64)
    for row in rows:
        counts[row["level"]] = row["n"]
    ranks = np.empty(LEVELS + 1, np.uint16)
    ranks[np.argsort(counts, kind="stable")] = np.arange(LEVELS + 1)
    return ranks


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """The fingerprint of a text column as binary, 256 bytes for about every 160 features.
    Equal texts have equal fingerprints; null and empty texts have an empty one."""
    @F.arrow_udf("binary")
    def of_texts(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield pa.array(fingerprints(part.to_pylist(), ranks), pa.binary())

    return of_texts(text)


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints share, from 0 to 1; a null one counts as empty."""
    @F.arrow_udf("double")
    def compare(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in parts:
            yield pa.array([likeness(x or b"", y or b"") for x, y in zip(left.to_pylist(), right.to_pylist())], pa.float64())

    return compare(a, b)

"""SimHash near-duplicates, found through Golay-code fuzzy hashing.

A document's 64-bit fingerprint holds, per bit, the majority over the hashes of its word
shingles. Fingerprints that differ in at most two bits are linked, and linked documents
form groups.

Candidates come from keys rather than comparisons. The fingerprint is cut into segments
of 23, 23 and 18 bits, so two errors leave at least one segment intact. The (23, 12)
Golay code puts every 23-bit word within three errors of one codeword; all codewords
within four errors (one, or six) are a segment's fuzzy keys, and two segments that differ
in at most two bits always share one. A key joins an exact segment with a fuzzy key of
another one. Fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.components import connected_components
from tierline.llm.text import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Keys with more fingerprints than this are linked through neighbouring values instead.
LARGE_KEY = 64
GENERATOR = 0b101011100011  # of the (23, 12) Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint; texts without words get 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a signed long column ``fingerprint``."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(text, shingle_words) for text in texts.to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    return docs.withColumn("fingerprint", prints(F.col(text_column)))


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits by the generator, and per remainder the errors of up
    to four bits that explain it (padded by repeating the first)."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    upper = np.array([remainder(high << 11) for high in range(1 << 12)], np.int64)
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << bit for bit in bits)
            errors[remainder(error)].append(error)
    return upper, np.array([e + e[:1] * (6 - len(e)) for e in errors], np.int64)


def codeword_keys(segments: np.ndarray) -> np.ndarray:
    """Indices of all codewords within four errors of each 23-bit segment: six columns, with repeats."""
    upper, errors = golay_tables()
    return (segments[:, None] ^ errors[upper[segments >> 11] ^ (segments & 0x7FF)]) >> 11


def fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """18 keys per fingerprint, with repeats."""
    words = fingerprints.view(np.uint64)
    parts = [((words >> np.uint64(shift)) & np.uint64((1 << 23) - 1)).astype(np.int64) for shift in (0, 23, 46)]
    fuzzy = [codeword_keys(parts[0]), codeword_keys(parts[1])]
    return np.concatenate([(i << 40) | (exact[:, None] << 12) | code
                           for i, (exact, code) in enumerate(zip(parts, (fuzzy[1], fuzzy[0], fuzzy[0])))], axis=1)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect exactly the fingerprints within ``MAX_BITS`` of each other.

    ``prints`` has distinct values in ``fingerprint``. In a key with very many of them, each
    one stands for the 65 values within one bit instead: two fingerprints differ in at most
    two bits exactly if they share such a value, and no value has more than 65 of them.
    """
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(zero_copy_only=False)
            keys = np.sort(fuzzy_keys(own), axis=1)
            first = np.ones(keys.shape, bool)
            first[:, 1:] = keys[:, 1:] != keys[:, :-1]
            yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(np.repeat(own, first.sum(axis=1)))],
                                             ["key", "a"])

    keys = stored(prints.select("fingerprint").mapInArrow(expand, "key long, a long"), "fuzzy_keys")
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    sized = stored(keys.join(sizes, "key"), "shared_keys")
    small = sized.filter(F.col("n") <= LARGE_KEY).select("key", "a")
    close = small.join(small.withColumnRenamed("a", "b"), "key").filter(
        (F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)).select("a", "b")
    large = sized.filter(F.col("n") > LARGE_KEY).select("a").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    near = large.select("a", F.explode(F.transform(flips, lambda flip: flip.bitwiseXOR(F.col("a")))).alias("value"))
    lowest = near.groupBy("value").agg(F.min("a").alias("b"), F.max("a").alias("top")).filter("b < top")
    return close.unionByName(near.join(lowest, "value").select("a", "b"))


def _rooted_fingerprints(prints: DataFrame, id_column: str) -> DataFrame:
    """``(fingerprint, first_id, root, component_id)``: each fingerprint's own smallest id, the
    root that names its group, and the group's smallest id. Groups can share an id, never a root."""
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "fingerprints")
    roots = connected_components(link_fingerprints(nodes)).withColumnRenamed("node", "fingerprint")
    rooted = stored(nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "rooted")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "first_id", "root", "component_id")


def near_duplicate_groups(prints: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``(fingerprint, component_id)``: the smallest id among all documents that links reach.

    ``prints`` has one row per document with its ``fingerprint``. Copies meet as one
    fingerprint before anything is linked.
    """
    return _rooted_fingerprints(prints, id_column).select("fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of ``docs`` per group of near-duplicates: the one with the smallest id.

    Null and texts without words count as copies of each other. Ids may repeat or be null:
    every group keeps a row, one without an id only where the whole group has none.
    """
    prints = stored(with_fingerprint(docs.select(id_column, text_column), text_column, shingle_words)
                    .select(id_column, "fingerprint"), "fingerprints")
    # An id can stand in several groups, but with its fingerprint it names one.
    keep = stored(_rooted_fingerprints(prints, id_column).filter(F.col("first_id").eqNullSafe(F.col("component_id")))
                  .groupBy("root").agg(F.min("fingerprint").alias("kept_print"), F.min("component_id").alias("kept_id"))
                  .select("kept_id", "kept_print"), "kept")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    first = rows.join(keep.select("kept_id").distinct(), F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
    found = with_fingerprint(first, "text", shingle_words).select("row", "id", "fingerprint")
    kept = found.join(keep, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("fingerprint") == F.col("kept_print")), "left_semi")
    return kept.dropDuplicates(["id", "fingerprint"]).select("row.*")

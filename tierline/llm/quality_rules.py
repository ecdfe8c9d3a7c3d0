"""Quality rules: text statistics and a hashed n-gram likelihood ratio.

The ratio compares two multinomials over hashed one- and two-word n-grams, one fitted
on trusted documents and one on the whole corpus. A document's score is the mean log
ratio of its n-grams, so long and short texts compare. Half of the trusted documents fit
the target, the other half set the cut-off: the score that a fixed share of them reach.
Every document is judged against it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from tierline.llm.text import WordHashes

BUCKETS = 1 << 16
#: N-grams drawn from the corpus that are added to those of the trusted documents.
SMOOTHING = 1 << 16
SPACE, SYMBOLS = b"\x20\x09\x0a\x0b\x0c\x0d", b"#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class NgramRatio:
    """Log ratio of each n-gram bucket, and the mean ratio from which a document is kept."""

    log_ratio: np.ndarray
    threshold: float


def ngram_buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of all words and of all pairs of neighbouring words."""
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    return (np.concatenate([hashes, pairs ^ (pairs >> np.uint64(29))]) % np.uint64(BUCKETS)).astype(np.int64)


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a three-word window which the text holds more than once."""
    if len(hashes) < 4:
        return 0
    a, b, c = (hashes[i:len(hashes) - 2 + i] for i in range(3))
    windows = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F) + c
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(hashes), bool)
    at = np.concatenate([order[1:][same], order[:-1][same]])
    for i in range(3):
        repeated[at + i] = True
    return int(repeated.sum())


def text_statistics(text: str, data: bytes, hashes: np.ndarray) -> tuple[int, ...]:
    lines = [line for line in data.split(b"\n") if line.strip(SPACE)]
    return (len(hashes), len(text) - len(data) + len(data.translate(None, SPACE)),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(hashes))


def fit_ngram_ratio(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    max_trusted: int = 20_000, keep_trusted: float = 0.999) -> NgramRatio:
    """Fit both multinomials and the cut-off.

    ``trusted`` names good documents by id. At most ``max_trusted`` of them, chosen by a
    hash of the id, are used; the corpus side counts every document. Only one count per
    bucket and side and the scores of the second half reach the driver. Target counts are
    smoothed towards the corpus, so n-grams that the trusted documents lack count against a
    text by the same amount, however rare they are. With fewer than two trusted documents
    every ratio is zero and every document passes.
    """
    ids = (trusted.select(F.col(id_column).alias("id")).dropna().distinct()
           .orderBy(F.xxhash64("id"), "id").limit(max_trusted).toPandas()["id"].tolist())
    if len(ids) < 2:
        return NgramRatio(np.zeros(BUCKETS), 0.0)
    context = docs.sparkSession.sparkContext
    target_ids, held_out = context.broadcast(frozenset(ids[::2])), context.broadcast(frozenset(ids[1::2]))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("text IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, totals = WordHashes(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for i, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                buckets = ngram_buckets(cache.of(text.encode().split()))
                for side in (0, 1) if i in target_ids.value else (0,):
                    np.add.at(totals[side], buckets, 1)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])],
                                         ["bucket", "corpus", "target"])

    counted = (texts.mapInArrow(count, "bucket long, corpus long, target long").groupBy("bucket")
               .agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas())
    corpus, target = np.ones(BUCKETS), np.zeros(BUCKETS)
    corpus[counted["bucket"]] += counted["corpus"]
    corpus /= corpus.sum()
    target[counted["bucket"]] += counted["target"]
    target = (target + SMOOTHING * corpus) / (target.sum() + SMOOTHING)
    log_ratio = np.log(target / corpus)

    def of_trusted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for batch in batches:
            words = [t.encode().split() for i, t in zip(batch["id"].to_pylist(), batch["text"].to_pylist())
                     if i in held_out.value]
            yield pa.RecordBatch.from_arrays(
                [pa.array([float(log_ratio[ngram_buckets(cache.of(w))].mean()) for w in words if len(w) >= MIN_WORDS],
                          pa.float64())], ["score"])

    scores = texts.mapInArrow(of_trusted, "score double").toPandas()["score"]
    return NgramRatio(log_ratio, float(scores.quantile(1 - keep_trusted, "lower")) if len(scores) else -np.inf)


def judge_documents(docs: DataFrame, model: NgramRatio, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with a struct column ``quality``: the statistics, ``base_failed``
    (too short or mostly repeats), ``score`` (null without words) and ``kept``.

    Null and empty texts have no words and fail. Repeated rows are judged alike; other
    columns pass through unread.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model)
    kind = StructType([StructField(c, LongType()) for c in STATISTICS]
                      + [StructField("base_failed", BooleanType()), StructField("score", DoubleType()),
                         StructField("kept", BooleanType())])

    @F.arrow_udf(kind)
    def judge(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache, fitted = WordHashes(), weights.value
        for part in parts:
            rows = []
            for text in part.to_pylist():
                data = (text or "").encode()
                hashes = cache.of(data.split())
                numbers = text_statistics(text or "", data, hashes)
                failed = numbers[0] < MIN_WORDS or 100 * numbers[4] > MAX_REPEATED_PERCENT * numbers[0]
                score = float(fitted.log_ratio[ngram_buckets(hashes)].mean()) if len(hashes) else None
                rows.append((*numbers, failed, score, not failed and score >= fitted.threshold))
            columns = list(zip(*rows)) or [()] * len(kind)
            types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], kind.names)

    return docs.withColumn("quality", judge(F.col(text_column)))

"""Document fingerprints against plain versions, on rows made up for the tests."""

import random
from collections import Counter
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.llm import fingerprints as prints

WORDS = [f"w{i}" for i in range(3000)]


def test_entropy_levels_match_counting(monkeypatch):
    rng = random.Random(1)
    data = bytes(rng.choices(b"abcdefgh", k=900)) + b"a" * 60 + bytes(rng.choices(range(256), k=200))
    most = prints.WINDOW * log2(prints.WINDOW)
    for block in (1 << 16, 50):
        monkeypatch.setattr(prints, "BLOCK", block)
        levels = prints.entropy_levels(np.frombuffer(data, np.uint8))
        assert len(levels) == len(data) - prints.WINDOW + 1
        for at, level in enumerate(levels):
            total = sum(n * log2(n) for n in Counter(data[at:at + prints.WINDOW]).values())
            assert abs(level - total / most * prints.LEVELS) < 1.01
    assert len(prints.entropy_levels(np.frombuffer(b"short", np.uint8))) == 0


@pytest.mark.parametrize("block", [1 << 16, 50])
def test_features_win_enough_groups(block, monkeypatch):
    monkeypatch.setattr(prints, "BLOCK", block)
    rng = random.Random(2)
    for size in (1, 5, 40, 400):
        ranks = [rng.randrange(9) for _ in range(size)]
        wins = Counter()
        for first in range(1 - prints.RIVALS, size):
            group = range(max(0, first), min(size, first + prints.RIVALS))
            wins[min(group, key=lambda at: (ranks[at], at))] += 1
        expected = sorted(at for at, n in wins.items() if n >= prints.MIN_WINS)
        assert prints.feature_starts(np.array(ranks, np.uint16)).tolist() == expected


def test_fingerprints_tell_edited_from_other_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=n)) for n in [60] * 40 + [5000] * 5]
    pairs = [(i, text, text[:len(text) * 2 // 3] + " ".join(rng.choices(WORDS, k=20)), texts[i - 1]) for i, text in enumerate(texts)]
    odd = [(100, None, "", "a"), (101, "", None, texts[0]), (102, "tiny", "tiny", "tall"), (103, "a" * 300_000, "a" * 300_000, " " * 500)]
    docs = spark.createDataFrame(pairs + odd, "doc_id long, text string, edited string, other string")
    ranks = prints.fit_rarity(docs)
    made = docs.select("doc_id", *[prints.fingerprint(F.col(c), ranks).alias(c) for c in ("text", "edited", "other")])
    rows = {r.doc_id: r for r in made.select(
        "*", prints.fingerprint_likeness(F.col("text"), F.col("edited")).alias("near"),
        prints.fingerprint_likeness(F.col("text"), F.col("other")).alias("far")).collect()}
    for i in range(len(texts)):
        assert rows[i].near > 0.4 and rows[i].far < 0.3
        assert rows[i].other == rows[(i - 1) % len(texts)].text
    assert len(rows[44].text) > 5 * len(rows[0].text)
    assert (rows[100].near, rows[100].far, rows[101].near, rows[101].far) == (1, 0, 1, 0)
    assert rows[102].near == rows[103].near == 1 and rows[102].far < 0.5 and rows[103].far == 0
    none = docs.limit(0)
    assert none.select(prints.fingerprint(F.col("text"), prints.fit_rarity(none))).count() == 0


def test_likeness_is_symmetric():
    rng = random.Random(4)
    chains = [prints.bloom_chain([rng.randbytes(8) for _ in range(n)]) for n in (1, 100, 700, 900)]
    for a in chains:
        assert prints.likeness(a, a) == 1
        for b in chains:
            assert prints.likeness(a, b) == prints.likeness(b, a) <= 1

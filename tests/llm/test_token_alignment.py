"""Token alignment against a plain version, on texts made up for the tests."""

import random
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tierline.llm import token_alignment
from tierline.llm.token_alignment import align_tokens, common_ends, default_piece_model, rate_links
from tierline.llm.tokens import default_tokenizer, encoder, tokenizer_bytes


def test_search_finds_every_common_end():
    rng = random.Random(1)
    for _ in range(500):
        size = rng.randrange(1, 90)
        known = sorted({*rng.sample(range(1, size + 1), rng.randrange(0, 3) if size > 3 else 0), size})
        a, b = (sorted({*rng.sample(range(1, size + 1), rng.randrange(0, size)), *known}) for _ in range(2))
        found = common_ends(np.array(a), np.array(b), np.array([a.index(end) for end in known]))
        assert [a[i] for i in found] == sorted(set(a) & set(b))


def plain_links(texts):
    """Per text: ids of both sides, groups, and each linked pair with its number of links."""
    a_model, a_bytes = Tokenizer.from_file(default_tokenizer()), encoder(tokenizer_bytes()).decode_single_token_bytes
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=default_piece_model())
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        pieces = b_model.id_to_piece(b) if b else []
        spelled = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if b"".join(spelled) != f" {text or ''}".encode():
            yield [], [], [], Counter()
            continue
        a_ends, b_ends = list(accumulate(len(a_bytes(i)) for i in a)), list(accumulate(map(len, spelled)))
        groups, a_at, b_at, links = [], 0, 0, Counter()
        for end in sorted(set(a_ends) & set(b_ends)):
            a_to, b_to = bisect_right(a_ends, end), bisect_right(b_ends, end)
            groups.append((a[a_at:a_to], b[b_at:b_to]))
            links.update((x, y) for x in groups[-1][0] for y in groups[-1][1])
            a_at, b_at = a_to, b_to
        yield a, b, groups, links


@pytest.mark.parametrize("block_pairs, small_group", [(1 << 20, 1 << 12), (50, 1)])
def test_links_match_a_plain_version(spark, block_pairs, small_group, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", block_pairs)
    monkeypatch.setattr(token_alignment, "SMALL_GROUP", small_group)
    rng = random.Random(2)
    words = ["the", "Straße", "entanglement", "naïve", "日本語", "x1", "1234567", "don't", "\n\n", " ", "  ", "<|endoftext|>", "\t", "🙂", "=====", "\xa0"]
    texts = [rng.choice([" ", "", " "]).join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "  \n", "a▁b", "a", "a", "z" + "a" * 5000, " " * 70_000 + "\n" * 70_000 + "end ", texts[0], texts[0]]
    docs = spark.createDataFrame([(i, text, "n", 5) for i, text in enumerate(texts)], "doc_id long, text string, n_a string, n_best long")
    aligned = align_tokens(docs.repartition(3)).select("doc_id", "aligned.*")
    got = {r.doc_id: r for r in rate_links(aligned).collect()}
    expected = list(plain_links(texts))
    rows = Counter(pair for *_, links in expected for pair in links)
    highest = {}
    for (x, _), n in rows.items():
        highest[x] = max(n, highest.get(x, 0))
    assert len(got) == len(texts)
    for i, (a, b, groups, links) in enumerate(expected):
        r = got[i]
        assert r.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups), texts[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), links.total())
        assert r.count_sum == sum(n * rows[pair] for pair, n in links.items())
        assert r.n_best == sum(n for pair, n in links.items() if rows[pair] == highest[pair[0]])
    assert rate_links(align_tokens(docs.limit(0)).select("doc_id", "aligned.*")).count() == 0

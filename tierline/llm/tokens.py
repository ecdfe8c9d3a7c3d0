"""Byte-level BPE token ids from a public tokenizer file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache, partial

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Splits text into the pieces within which a byte-level BPE merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: ``tiktoken`` tracks back over white space and fails on runs of about a million characters.
LONG_SPACE = 50_000
LONG_RUN = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenizer_bytes(path: str | None = None) -> bytes:
    """The tokenizer file's content, small enough to send to every executor."""
    with open(path or default_tokenizer(), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(content: bytes) -> tiktoken.Encoding:
    """An encoder with the file's vocabulary, in which ids are merge ranks.

    The file writes each byte as one printable character: printable Latin-1 bytes as
    themselves, the others as the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    file = json.loads(content)
    added = {token["content"]: token["id"] for token in file["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def patient_encoder(content: bytes, added_tokens: bool) -> Tokenizer:
    """A slower encoder that gives the same ids and takes any text."""
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.encode_special_tokens = not added_tokens
    return tokenizer


class Tokens:
    """Turns texts into arrays of ids; made once per task from the file's content.

    With ``added_tokens``, a string of the file's added tokens in a text, such as
    ``<|endoftext|>``, becomes that token's id. Otherwise it is ordinary text, so that no text
    can hold an id that separates documents.
    """

    def __init__(self, content: bytes, added_tokens: bool = False):
        encoding = encoder(content)
        self.quick = partial(encoding.encode, allowed_special="all") if added_tokens else encoding.encode_ordinary
        self.content, self.added_tokens = content, added_tokens

    def encode(self, text: str) -> list[int]:
        if len(text) >= LONG_SPACE and LONG_RUN.search(text):
            return patient_encoder(self.content, self.added_tokens).encode(text, add_special_tokens=False).ids
        return self.quick(text)

    def ids(self, text: str | None, end: int) -> np.ndarray:
        """Ids of the text followed by ``end``; a null text is empty."""
        return np.array([*self.encode(text or ""), end], "<u4")


def shared_tokenizer(spark: SparkSession, path: str | None = None):
    return spark.sparkContext.broadcast(tokenizer_bytes(path))

"""URL filter: allow and block rules for hosts and path prefixes, the longest match wins.

Rules form a trie over reversed host labels followed by path segments, so that one walk
along a url meets every rule that fits it, from the most general to the most specific.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOST_AND_PATH = re.compile(r"([^/?#]*)([^?#]*)")
MAX_RULE_BYTES = 256 * 1024 * 1024
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters lower-cased) and path; both empty without ``://``."""
    host, path = HOST_AND_PATH.match((url or "").partition("://")[2]).groups()
    return host.translate(LOWER), path


class RuleTrie:
    """Each node maps a host label or a path segment to the next node. The key ``None``
    leads from a host to its paths; ``rules`` lists what ends at a node as (unfinished
    last segment, rule, verdict), longest first."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {}
        for rule, verdict in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(LOWER).split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(None, {})
            *segments, last = (slash + path).split("/")
            for segment in segments:
                node = node.setdefault(segment, {})
            ends = node.setdefault("/rules", [])
            ends.append((last, rule, verdict))
            ends.sort(key=lambda end: (-len(end[0]), end[2] != "block"))

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The rule with the longest host, then the longest path; block wins a tie."""
        found, node = (None, None), self.root
        if not host:
            return found
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            at = node.get(None)
            for segment in segments:
                if at is None:
                    break
                found = next(((rule, verdict) for last, rule, verdict in at.get("/rules", ())
                              if segment.startswith(last)), found)
                at = at.get(segment)
        return found


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url_column: str = "url",
                default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with a struct column ``judged``: host, path, rule, verdict.

    ``rules`` are pairs such as ``("example.com/news/", "block")``. A rule fits its host
    and all subdomains where the url's path starts with the rule's path. Urls that no rule
    fits, null and malformed ones included, get ``default``. The trie is sent to every
    executor, so rule sets over ``MAX_RULE_BYTES`` are refused.
    """
    rules = list(rules)
    if sum(len(rule) for rule, _ in rules) > MAX_RULE_BYTES:
        raise ValueError("too many rules for one broadcast; aggregate them by host first")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def judge(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            rows = []
            for url in part.to_pylist():
                host, path = split_url(url)
                rule, verdict = trie.value.match(host, path)
                rows.append((host, path, rule, verdict or default))
            yield pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in list(zip(*rows)) or [()] * 4],
                                             ["host", "path", "rule", "verdict"])

    return pages.withColumn("judged", judge(F.col(url_column)))

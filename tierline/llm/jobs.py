"""Corpus jobs over a folder of source tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.mixing import plan_copies
from tierline.llm.packing import pack_documents
from tierline.llm.passage_dedup import remove_repeated_passages
from tierline.llm.pii import BASE_KINDS, find_personal_data, fit_span_classifier
from tierline.llm.quality_rules import STATISTICS, fit_ngram_ratio, judge_documents
from tierline.llm.simhash import near_duplicate_groups, with_fingerprint
from tierline.llm.suffix_dedup import remove_repeated_strings
from tierline.llm.text import read_table, stored
from tierline.llm.token_alignment import align_tokens, rate_links
from tierline.llm.url_filter import filter_urls
from tierline.llm.vector_graph import build_index, search_index

NEIGHBOURS = 20
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def judged_quality(spark: SparkSession, sf_dir: str, docs: DataFrame) -> DataFrame:
    """``docs`` judged against the documents that people labelled good."""
    trusted = read_table(spark, sf_dir, "labels").filter("quality = 1 AND coalesce(toxic, 0) = 0")
    return judge_documents(docs, fit_ngram_ratio(docs, trusted))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are worth training on: statistics, score and verdict of each."""
    judged = judged_quality(spark, sf_dir, read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in STATISTICS], "quality.base_failed", "quality.kept",
                         "quality.score")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which crawled pages the host and path rules let in."""
    return filter_urls(read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "judged.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mixed corpus takes."""
    mix = plan_copies(read_table(spark, sf_dir, "documents").select("doc_id", "text", "source"))
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                      (F.col("mix.copies") * F.col("mix.size")).alias("taken"), "mix.copies")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return pack_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near-duplicates it belongs to."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    prints = stored(with_fingerprint(docs).select("doc_id", "fingerprint"), "fingerprints")
    return prints.join(near_duplicate_groups(prints), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data: counts by fixed format, and all spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    spans = find_personal_data(docs, fit_span_classifier(docs)).select("doc_id", "personal")
    base = F.filter("personal", lambda span: span["kind"].isin(*BASE_KINDS))

    def joined(items):
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("personal", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined("personal").alias("spans"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector, for checking what the corpus holds around it."""
    vectors = read_table(spark, sf_dir, "embeddings")
    index = build_index(vectors, copies=NEIGHBOURS + 1)
    return search_index(index, vectors.filter(F.col("vec_id") % 20 == 0), NEIGHBOURS)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id", F.col("units").alias("n_words"), F.col("removed").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier strings, and a digest of the rest."""
    return remove_repeated_strings(read_table(spark, sf_dir, "documents")).select(
        "doc_id", F.col("units").alias("n_bytes"), F.col("removed").alias("n_removed"), F.col("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def linked_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common its links are."""
    aligned = align_tokens(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    digest = F.when(F.col("aligned.n_a") > 0, F.sha2("aligned.groups", 256)).otherwise("")
    return rate_links(aligned.select("doc_id", *[f"aligned.{c}" for c in ("n_a", "n_b", "n_groups", "n_links")],
                                     digest.alias("groups_sha256"), "aligned.pairs", "aligned.times", "aligned.block"))

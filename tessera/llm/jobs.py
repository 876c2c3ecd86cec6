"""Runnable corpus jobs: ``run_<name>(spark, source_dir)`` reads a folder of ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    alignment, automaton, curve_shards, exact_dedup, fingerprints, licences, near_dedup, neighbours, packing, perspectives,
    source_divergence, toxicity, warc)
from tessera.llm.tokens import read_pieces, read_tokenizer
from tessera.plans.common import load


def run_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies of every document: the id that stays, the size of the group and the text's digest."""
    return exact_dedup.label_copies(load(spark, source_dir, "documents"))


def run_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document; the smallest id of each component is kept."""
    return near_dedup.find_components(load(spark, source_dir, "documents"))


def run_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token pieces placed in sequences of at most 2048 tokens."""
    return packing.pack_documents(load(spark, source_dir, "documents"), read_tokenizer("byte_bpe_50k.json"), end_id=1)


def held_out() -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, source_dir: str) -> toxicity.Model:
    """The classifier trained on the labelled documents that are not held out."""
    return toxicity.fit(docs, load(spark, source_dir, "labels").where(~held_out()))


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = load(spark, source_dir, "documents")
    found = toxicity.score(docs, toxicity_model(spark, docs, source_dir))
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def run_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, close in size, language and source."""
    text = F.coalesce("text", F.lit(""))
    rows = load(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), "lang", "source")
    return curve_shards.assign_shards(rows, ["size", "lang", "source"], 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def run_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    files = warc.write_archives(load(spark, source_dir, "pages"))
    return warc.read_archives(files, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that documents are, and licence notices that they carry."""
    return licences.find_licences(load(spark, source_dir, "documents"))


def run_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """All conversations, rendered for every participant with masks."""
    return perspectives.rotate(load(spark, source_dir, "conversations"))


def run_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents encoded by the automaton and decoded again, as digests."""
    return automaton.encode_documents(load(spark, source_dir, "documents"), read_tokenizer("word_bpe_49k.json"))


def run_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(load(spark, source_dir, "embeddings"))


def run_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of two tokenizers aligned in every document, and how well they agree with the corpus."""
    return alignment.align_documents(load(spark, source_dir, "documents"), read_tokenizer("byte_bpe_50k.json"),
                                     read_pieces("piece_bpe_32k.model"))


def run_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and its component of near-equal fingerprints."""
    return fingerprints.near_fingerprints(load(spark, source_dir, "documents"))


def run_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return source_divergence.divergence(load(spark, source_dir, "documents"))

"""Corpus jobs: each applies one operator to a whole table of ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.llm import alignment, collocations, decontamination, extraction, fingerprints, language, packing, quality, sharding, simhash, substrings, url_filter, warc
from armature.llm.tables import read_table


#: Sites whose pages are allowed or blocked whatever their address says.
SITE_RULES = [
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary, the word-level one by default, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Additive fingerprints of every document and of its edited text, with their likeness."""
    return fingerprints.edited_neighbours(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into sequences of at most 2048."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file(), 2048)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 3 regions of 2 racks of 4 shards, and its shard after one more is added."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    topology = sharding.even_topology(3, 2, 4)
    placed = sharding.assign_shards(docs, "doc_id", topology, sharding.with_new_region(topology, 24))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 400-byte strings that occur more than once."""
    return substrings.removal_digests(substrings.repeated_spans(read_table(spark, folder, "documents").select("doc_id", "text")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back through the merged index.

    The table has no capture times; each page counts as captured ``page_id`` seconds into 2024.
    """
    captured_at = F.timestamp_seconds(F.lit(1_704_067_200) + F.coalesce("page_id", F.lit(0)))
    index = warc.archive_pages(read_table(spark, folder, "pages"), captured_at)
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "key_range")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior odds of low quality and of toxicity of every document, with its source as host and its language there as path."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit(docs, read_table(spark, folder, "labels"))
    return quality.site_posteriors(docs, model, "source", "lang")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), language.prediction(language.fit(docs), docs).alias("p"))
    return found.select("doc_id", "held_out", "p.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract(read_table(spark, folder, "pages"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of two or three words in each language."""
    return collocations.collocations(read_table(spark, folder, "documents"), longest=3, at_least=10, share=50, top=2000)


def page_address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by which rule or which terms."""
    judged = read_table(spark, folder, "pages").select("page_id", url_filter.judge(F.col("url"), SITE_RULES).alias("v"))
    return judged.select("page_id", "v.host", "v.path", "v.rule", "v.verdict", "v.terms", "v.weight")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how usual their pairings are."""
    docs = read_table(spark, folder, "documents")
    return alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))

"""Prepare the documents table for training, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)`` and
returns a DataFrame: what it keeps of ``docs``, with the same columns, or, for
the last stage, the packed sequences.  ``run`` stores each stage's result and
feeds it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.llm import decontamination, language, packing, simhash, substrings
from armature.llm.queries import tokenizer_file
from armature.llm.tables import limit_batches, read_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language the classifier rejects: without letters, or too uncertain."""
    limit_batches(spark)
    return docs.where(~language.prediction(language.fit(docs), docs)["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; repeated rows count as copies."""
    limit_batches(spark)
    found = simhash.near_duplicates(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    kept = found.groupBy("group_key").agg(F.min(rank).alias("first")).select(
        F.coalesce("first.doc_id", F.lit(-(2**63))).alias("_id"), F.col("first.text_key").alias("_key")
    )
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce("doc_id", F.lit(-(2**63))).alias("_id"), F.xxhash64("text").alias("_key"))
    return keyed.join(kept, ["_id", "_key"], "left_semi").dropDuplicates(["_id", "_key"]).select("row.*")


def drop_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 400 bytes and passages of 50 words or more that occur more than once; documents with nothing left go."""
    limit_batches(spark)
    cut = substrings.remove_repeats(docs)
    return cut.where(F.length("text") > 0)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    limit_batches(spark)
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents' tokens into sequences of 2048.

    Workers of the earlier stages still hold memory, so few words are remembered.
    """
    limit_batches(spark)
    return packing.pack(docs, tokenizer_file(), 2048, remembered=300_000)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", drop_repeated_text),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

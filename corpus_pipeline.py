"""Prepare a collection of documents for training a language model, one stage after the other.

Each stage takes the documents that the stage before it left and returns them in the same columns, except for the last, which returns
their ids. ``run`` writes what each stage returns and reads it back for the next, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.llm import languages, mixing, near_duplicates, pieces, repeated_passages
from weekwise.llm.queries import default_model, read, saved


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told, and set it."""
    found = languages.identify(
        docs, languages.fit(docs, "doc_id"), saved, text=F.col("text"), declared=F.col("lang"), host=F.col("source"), suffix=F.lit("")
    )
    return found.where("language is not null").withColumn("lang", F.col("language")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    classes = near_duplicates.near_duplicates(docs, saved)
    copies = saved(classes.where("doc_id != class_id").select("doc_id").distinct(), "near_copies")
    return docs.join(copies, "doc_id", "left_anti")


def no_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that recur; other documents keep their texts as they are."""
    kept = repeated_passages.remove_repeats(docs, keep_spacing=True)
    changed = F.col("n_removed") > 0
    return kept.withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources, weighted 3, 1, 2 in turn, into 1.5 times as many words. A row is a stretch of a document, repeated as often as drawn."""
    sized = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0)).cast("long").alias("size")), "document_sizes")
    targets = mixing.source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), (3, 1, 2), 1.5, 2)
    drawn = mixing.mix_sources(sized, targets, 2)
    return mixing.stretches_of(docs, drawn).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    return pieces.encode(docs.select("doc_id", "text"), pieces.load(default_model())).select("doc_id", "pieces")


STAGES = [
    ("language ID", known_languages),
    ("n-gram Jaccard join", one_of_each),
    ("substring dedup", no_repeated_passages),
    ("mixing sources to target weights", mixed_sources),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), stage.__name__)
    return docs

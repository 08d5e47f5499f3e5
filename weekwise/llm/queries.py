"""Runnable tasks over the text tables; each has the signature ``task(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.llm import languages, mixing, near_duplicates, packing, repeated_passages, text_scores, top_scores, url_rules, whitening
from weekwise.llm import pieces as sentence_pieces
from weekwise.sources.tables import new_run_dir, table_path

#: URL rules: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and return it read back, so that later steps don't repeat it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector, against all others."""
    vectors = read(spark, data_dir, "embeddings")
    found = top_scores.top_scores(vectors, vectors.where("vec_id % 20 = 0"), 20, "vec_id", "embedding", scale=64)
    return found.withColumnRenamed("id", "vec_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near copies (Jaccard likeness of five-word n-grams of 0.8 or more) and number of links."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), saved)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 3, 1, 2 in turn and 1.5 times as long as the corpus, takes of each document."""
    sized = saved(
        read(spark, data_dir, "documents").select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0)).cast("long").alias("size")
        ),
        "document_sizes",
    )
    targets = mixing.source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), (3, 1, 2), 1.5, 2)
    taken = mixing.mix_sources(sized, targets, 2).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    given = targets.withColumnRenamed("source", "of")
    return (
        sized.join(given, F.col("source").eqNullSafe(F.col("of")))
        .join(taken, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 35 words or more that recur anywhere."""
    kept = repeated_passages.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a language model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return text_scores.score_texts(read(spark, data_dir, "documents"), held_out)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, its declared language and its address."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    host = url_rules.url_host(F.col("url"))
    found = languages.identify(
        pages,
        languages.fit(read(spark, data_dir, "documents"), "doc_id"),
        saved,
        text=F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " "),
        declared=F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1)),
        host=host,
        suffix=F.substring_index(host, ".", -1),
    )
    return found.select("page_id", "url", "language", "confidence")


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them gives its text back."""
    pieces = sentence_pieces.load(model or default_model())
    encoded = sentence_pieces.encode(read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")), pieces)
    decoded = sentence_pieces.decode(encoded, pieces)
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), (F.col("text") == F.col("decoded")).alias("restored"))


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The pieces of all documents that fill sequences of 2,048 tokens, with a checksum of each piece's ids."""
    definition = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()
    pieces = packing.pack(read(spark, data_dir, "documents"), definition)
    length = F.expr("octet_length(ids) div 4").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the 32 directions in which the vectors vary most, each scaled to variance 1; one row a vector and direction.

    ``deviation`` is the exact squared distance from the mean, times the squared number of vectors; null where it exceeds 64 bits.
    """
    whole = top_scores.whole_components(read(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("x")), "x", 64)
    moved = whole.withColumn("x", F.transform("x", lambda x: x + 1_000_000))
    vectors = saved(whitening.of_one_length(moved, "x"), "whole_vectors")
    model = whitening.fit(vectors, 32, "x")
    whitened = whitening.whiten(vectors, model, "x")
    error = whitening.identity_error(whitened, len(model.eigenvalues))
    exact = lambda column: column.cast("decimal(38,0)")
    distance = F.zip_with("x", F.array(*[F.lit(str(s)).cast("decimal(38,0)") for s in model.sums]), lambda x, s: exact(x * F.lit(model.n) - s))
    squared = F.aggregate(distance, exact(F.lit(0)), lambda total, d: exact(total + exact(d * d)))
    share = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues])
    rows = whitened.select("vec_id", squared.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(share, "at").cast("double").alias("explained"),
        F.lit(error).alias("identity_error"),
    )

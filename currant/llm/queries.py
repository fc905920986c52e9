"""The operators applied to whole tables of an intake folder.

Each function takes a SparkSession and the folder that holds ``documents``,
``embeddings``, ``pages``, ``benchmark``, ``labels`` and ``conversations``, and returns a table.
Vocabulary files come from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from currant.llm import chat, encoding, lexical, likelihood, mixing, neardup, quality, search, tokencounts, urlfilter, vectordup


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    encoded = encoding.encode(_read(spark, folder, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"), decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each participant, with that one as the assistant."""
    return chat.perspectives(_read(spark, folder, "conversations"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by host and path rules."""
    judged = urlfilter.judge(_read(spark, folder, "pages").select("page_id", "url"),
                             allowed=["org/", "com/fr/"], blocked=["example.org/es/", "example.org/en/1", "com/de/"])
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources takes from every document."""
    return mixing.mix(_read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counted = tokencounts.count_tokens(_read(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return neardup.near_duplicates(_read(spark, folder, "documents"), similarity=0.85)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings at a cosine of 0.9 or more."""
    return vectordup.near_vectors(_read(spark, folder, "embeddings"), cosine=0.9)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = _read(spark, folder, "embeddings")
    return search.nearest(embeddings, embeddings.where("vec_id % 20 = 0"), count=20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    documents = _read(spark, folder, "documents")
    scored = quality.score(documents, quality.fit(documents, _read(spark, folder, "labels")))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the documents themselves."""
    documents = _read(spark, folder, "documents")
    return likelihood.score(documents, likelihood.fit(documents))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return lexical.best_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))

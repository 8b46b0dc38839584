"""Jobs over a data-set folder: ``job(spark, folder) -> DataFrame``.

A folder holds the tables ``documents``, ``labels``, ``embeddings``, ``pages``
and ``benchmark``.  Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names on every machine.  Surrogates for
personal data depend on the secret in ``SURROGATE_KEY``; without it they follow
from a public default and can be linked to their originals by trial.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quibble.llm.chunked_bpe import decode_tokens, encode_texts
from quibble.llm.embedding_index import near_embeddings
from quibble.llm.hashing import prepare_texts
from quibble.llm.importance import importance_sample
from quibble.llm.language_mix import identify_languages, learn_languages
from quibble.llm.matrix_bpe import decode_words, encode_words
from quibble.llm.near_copies import near_copies
from quibble.llm.spaced_seeds import benchmark_overlaps
from quibble.llm.surrogates import replace_personal_data
from quibble.llm.tag_paths import extract_main_text
from quibble.llm.token_alignment import align_tokens
from quibble.llm.token_counts import count_tokens
from quibble.llm.whitening import whiten
from quibble.operators.joins import size_checked_broadcast
from quibble.sources.tables import read_table

CONTEXT_TOKENS = 2048


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    return os.environ.get("SURROGATE_KEY", "quibble")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 85 % of their three-word shingles, in
    groups that keep the smallest id."""
    prepare_texts(spark)
    return near_copies(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each document in bytes and word-BPE tokens, and whether it is
    longer than a context of ``CONTEXT_TOKENS``."""
    prepare_texts(spark)
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE tokens and of the text that
    they decode to."""
    prepare_texts(spark)
    path = tokenizer_path("byte_bpe_50k.json")
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
    return decode_tokens(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents that language models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; the models learn from the labelled documents
    that are not held out."""
    prepare_texts(spark)
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its length in characters."""
    prepare_texts(spark)
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def quality_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents, drawn to resemble those labelled as good."""
    prepare_texts(spark)
    docs = read_table(spark, folder, "documents")
    good = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    return importance_sample(docs, docs.join(size_checked_broadcast(good), "doc_id", "left_semi"))


def near_embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, in groups that keep the
    smallest id."""
    prepare_texts(spark)
    return near_embeddings(read_table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold text of a benchmark item."""
    prepare_texts(spark)
    found = benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.drop("row_key")


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    prepare_texts(spark)
    return replace_personal_data(read_table(spark, folder, "documents"), surrogate_key())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings along their 32 strongest components, scaled to unit variance."""
    prepare_texts(spark)
    return whiten(read_table(spark, folder, "embeddings"))


def document_word_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens in the vocabulary for many languages
    and of the bytes that they decode to."""
    prepare_texts(spark)
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = encode_words(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode_words(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level tokens of each document line up with its pieces in
    the vocabulary with byte fallback."""
    prepare_texts(spark)
    docs = read_table(spark, folder, "documents")
    return align_tokens(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))

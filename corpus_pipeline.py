"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the stage before kept and returns what it
keeps, with the columns of ``documents``; the last one returns the tokens.
Between stages the documents are written to the cluster's shared folder, so a
lost executor costs a few tasks and no stage runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quibble.llm.chunked_bpe import encode_texts
from quibble.llm.hashing import prepare_texts
from quibble.llm.jobs import surrogate_key, tokenizer_path
from quibble.llm.language_mix import identify_languages, learn_languages
from quibble.llm.near_copies import near_copies
from quibble.llm.spaced_seeds import benchmark_overlaps, row_key
from quibble.llm.surrogates import replace_personal_data
from quibble.operators.joins import size_checked_broadcast
from quibble.operators.staging import Staging
from quibble.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: NULL, empty or without letters."""
    prepare_texts(spark)
    found = identify_languages(docs, learn_languages(docs), returned=docs.columns)
    return found.where("lang_pred != 'und'").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the
    smallest id; of repeated rows one stays."""
    prepare_texts(spark)
    staging = Staging(spark, "kept-documents")
    keyed = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    groups = staging.write(near_copies(keyed, id_col="_row").select("_row", "kept"))
    dropped = staging.write(groups.where(~F.col("kept")).select("_row").distinct())
    repeated = staging.write(groups.where("kept").groupBy("_row").count().where("count > 1").select("_row"))
    without = lambda rows: keyed.join(size_checked_broadcast(rows), "_row", "left_anti")
    once = without(dropped.union(repeated))
    if not repeated.isEmpty():
        once = once.union(keyed.join(size_checked_broadcast(repeated), "_row", "left_semi").dropDuplicates(["_row"]))
    return once.select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold text of the benchmark."""
    prepare_texts(spark)
    overlaps = benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    leaked = Staging(spark, "leaked-documents").write(overlaps.select("row_key").distinct())
    key = row_key("doc_id", "text")
    return docs.join(size_checked_broadcast(leaked), key == leaked["row_key"], "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    prepare_texts(spark)
    return replace_personal_data(docs, surrogate_key()).withColumn("n_chars", F.char_length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of each document, and whether they decode to its text."""
    prepare_texts(spark)
    path = tokenizer_path("byte_bpe_50k.json")
    return encode_texts(docs, path, exact_col="exact").select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "exact",
    )


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", decontaminate),
    ("personal data", hide_personal_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data-set folder."""
    staging = Staging(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staging.write(stage(spark, docs, sf_dir))
    return docs

"""Queries that run the text operators with production settings on the ``documents`` and ``benchmark`` tables.

Texts and token ids are reported as digests, so that two runs over a corpus can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from laurelbeat.llm.decontamination import find_contamination
from laurelbeat.llm.language_id import fit_language_model, identify_languages
from laurelbeat.llm.line_dedup import deduplicate_lines
from laurelbeat.llm.passages import remove_repeated_passages
from laurelbeat.llm.quality import assess_quality, fit_references
from laurelbeat.llm.sentence_pieces import encode_and_decode
from laurelbeat.llm.sharding import record_size, write_shards
from laurelbeat.llm.simhash import near_duplicate_groups
from laurelbeat.llm.token_counts import count_section_tokens, split_sentences
from laurelbeat.llm.token_files import TokenFiles
from laurelbeat.sources.scratch import scratch_folder
from laurelbeat.sources.tables import table_path

END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 40

# Number of folds for language identification. One fold is held out from training.
LANGUAGE_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id`` and ``text``) that must be excluded from training data."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with benchmark passages, and which items they match."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return deduplicate_lines(read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's length, repetition, and distance from language references fitted on the corpus."""
    docs = read_documents(spark, data_dir)
    return assess_quality(docs, fit_references(docs))


def packed_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token files in ``out_dir`` (scratch space by default), and read them back."""
    path = out_dir or scratch_folder(spark, "tokens")
    TokenFiles.write(read_documents(spark, data_dir), path, END_OF_DOCUMENT_ID)
    tokenized_docs = TokenFiles.open(spark, path).documents()
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, with a per-sentence breakdown."""
    return count_section_tokens(
        read_documents(spark, data_dir), split_sentences(col("text"))
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 200 bytes or more that are duplicated in the corpus, and report per-document statistics."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again."""
    return encode_and_decode(read_documents(spark, data_dir)).select(
        "doc_id", "n_tokens", *round_trip_digests()
    )


def round_trip_digests() -> list[Column]:
    """Return SHA-256 digest columns for the ids and decoded text produced by :func:`encode_and_decode`."""
    return [
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def balanced_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as 40 size-balanced shards in ``out_dir`` (scratch space by default), and return the assignments."""
    sharded_docs = write_shards(
        read_documents(spark, data_dir),
        out_dir or scratch_folder(spark, "shards"),
        NUM_SHARDS,
    )
    return sharded_docs.select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents, then predict the language and per-language spans of every document."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS).eqNullSafe(0)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )

"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``. The data directory contains ``documents.parquet`` and
``benchmark.parquet``. Each stage consumes the previous stage's full output, and all but the last preserve the document
columns. The first stage drops null and empty texts; see each operator for how it handles edge cases when used alone.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from laurelbeat.llm.decontamination import remove_contamination
from laurelbeat.llm.documents import store
from laurelbeat.llm.line_dedup import drop_duplicate_lines
from laurelbeat.llm.quality import drop_low_quality, fit_references
from laurelbeat.llm.queries import read_benchmark, read_documents, round_trip_digests
from laurelbeat.llm.sentence_pieces import encode_and_decode
from laurelbeat.llm.simhash import drop_near_duplicates
from laurelbeat.session import build_session
from laurelbeat.sources.scratch import release


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or atypical of every language in the corpus."""
    return drop_low_quality(docs, fit_references(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first, and drop documents that lose all their words. Null texts are kept."""
    return drop_duplicate_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans matching benchmark items, and drop documents that lose all their words. Null texts are kept."""
    return remove_contamination(docs, read_benchmark(spark, sf_dir))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Encode each text as little-endian uint32 token ``ids``, with id and text digests. Null is treated as empty."""
    return encode_and_decode(docs).select(
        "doc_id", "n_tokens", *round_trip_digests(), "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="new folder that receives the token ids")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.out_dir)

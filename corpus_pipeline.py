"""From raw documents to a mixed and tokenized training corpus.

    python corpus_pipeline.py DATA_DIR OUTPUT

The data directory contains ``documents.parquet`` and ``labels.parquet``. Each stage is materialized as Parquet in
shared storage and read back by the next, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from claimspark.functions.sizes import quoted_col
from claimspark.llm import bpe
from claimspark.llm.mixing import mix_sources
from claimspark.llm.queries import (
    PASSAGE_WORDS,
    TRAINING_VOCABULARY,
    fit_quality_model,
    read_corpus,
    with_decoded_digest,
    with_id_digest,
)
from claimspark.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, drop_near_duplicates
from claimspark.llm.substring_dedup import remove_repeated_passages
from claimspark.session import build_session
from claimspark.sources.datasets import ensure_min_partitions
from claimspark.sources.workspace import snapshot


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including those with no text."""
    return fit_quality_model(docs, sf_dir).keep_good(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(
        ensure_min_partitions(docs), SHINGLE_WORDS, MAX_DISTANCE
    )


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, drop documents that lose all words and recompute ``n_chars``."""
    deduplicated_df = remove_repeated_passages(
        ensure_min_partitions(docs), PASSAGE_WORDS
    ).filter("n_removed = 0 OR n_removed < n_words")
    return deduplicated_df.withColumn("n_chars", length("text").cast("long")).select(
        *map(quoted_col, docs.columns)
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample so every source, including null, has an equal share of bytes. Upsampled rows keep their original id."""
    return mix_sources(docs).select(*map(quoted_col, docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, into ``tokens`` and add digests of the token ids and decoded text."""
    encoded_df = bpe.encode(
        ensure_min_partitions(docs.select("doc_id", "text", "lang", "source")),
        TRAINING_VOCABULARY,
    )
    # Decoding from storage verifies the written data and uses one Python worker per task instead of two.
    stored_df = snapshot(with_id_digest(encoded_df))
    return with_decoded_digest(stored_df.withColumn("tokens", col("token_ids")))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. The result is empty if any stage drops every document."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the tokenized corpus")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)

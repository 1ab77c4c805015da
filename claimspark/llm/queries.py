"""Predefined corpus queries over a data directory with ``documents``, ``labels`` and ``embeddings`` tables.

When an operator produces text or token ids, the query returns their digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from claimspark.llm import bpe
from claimspark.llm.columns import text_size, sanitize_text
from claimspark.llm.edit_fingerprints import cluster_by_edit_distance
from claimspark.llm.mixing import mix_sources
from claimspark.llm.quality import QUALITY_THRESHOLD, QualityModel
from claimspark.llm.sharding import write_shuffled_shards
from claimspark.llm.simhash import near_duplicate_components
from claimspark.llm.substring_dedup import remove_repeated_passages
from claimspark.llm.token_counts import with_budget_fit, with_prefix_counts
from claimspark.llm.vector_search import HashIndex
from claimspark.sources.datasets import get_table_path, ensure_min_partitions
from claimspark.sources.workspace import new_scratch_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TRAINING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
PASSAGE_WORDS = 20
SHARDS = 16
NEIGHBOURS = 5
QUERY_STRIDE = 50


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from the data directory without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, table))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_corpus(spark, data_dir).select("doc_id", "text"))


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out to evaluate the quality model."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality model on ``docs`` using the labels in ``data_dir``, excluding the held-out set."""
    return QualityModel.fit(
        docs, read_corpus(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def with_id_digest(encoded: DataFrame) -> DataFrame:
    """Replace ``token_bytes`` with the number of tokens and the SHA-256 of their ids."""
    summary_cols = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2("token_bytes", 256),
    }
    return encoded.withColumns(summary_cols).drop("token_bytes")


def with_decoded_digest(encoded: DataFrame) -> DataFrame:
    """Replace ``token_ids`` with the SHA-256 of the decoded text."""
    return (
        bpe.decode(encoded, TRAINING_VOCABULARY)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and the longest prefix that fits."""
    counts = with_budget_fit(
        with_prefix_counts(_texts(spark, data_dir), COUNTING_VOCABULARY), CONTEXT_TOKENS
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    n_bytes = (text_size() - 1).alias("n_bytes")
    return counts.select(
        "doc_id", n_bytes, "n_tokens", over_limit, "fit_chars", "fit_tokens"
    )


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of about the same size, with every source contributing an equal share of bytes."""
    return mix_sources(read_corpus(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeats of earlier passages, and the SHA-256 of the rest."""
    deduplicated = remove_repeated_passages(_texts(spark, data_dir), PASSAGE_WORDS)
    normalized_text = trim(regexp_replace(sanitize_text(), r"\s\s+|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def edit_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of near duplicates by edit distance."""
    return cluster_by_edit_distance(_texts(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, excluding self-matches."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return HashIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and number of low-quality lines."""
    scored = fit_quality_model(read_corpus(spark, data_dir), data_dir).score(
        _texts(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        size("line_scores").alias("n_lines"),
        size(F.filter("line_scores", lambda score: score < QUALITY_THRESHOLD)).alias(
            "n_bad_lines"
        ),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shuffled shards balanced by row count, and read back each document's shard and slot."""
    sharded_docs = write_shuffled_shards(
        read_corpus(spark, data_dir), new_scratch_path(spark, "shards"), SHARDS
    )
    return sharded_docs.select(
        "doc_id",
        text_size().alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return with_decoded_digest(
        with_id_digest(bpe.encode(_texts(spark, data_dir), TRAINING_VOCABULARY))
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near duplicates."""
    components = near_duplicate_components(_texts(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )

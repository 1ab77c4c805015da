"""Tests that shards are balanced, contain each row exactly once, and are shuffled deterministically."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import create_map, lit

from claimspark.llm import queries
from claimspark.llm.sharding import fisher_yates, write_shuffled_shards
from tests.helpers import collect_records, read_stored_records
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    sizes = list(map(len, slots))
    assert slots == [list(range(size)) for size in sizes]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_fisher_yates_permutations_are_uniformly_distributed():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert len(counts) == 24 and all(880 < count < 1120 for count in counts.values())


def test_shuffle_order_is_random_and_independent_of_partitioning(spark, tmp_path):
    docs = create_documents_df(spark, map(str, range(5003)))
    single_partition_rows, multi_partition_rows = (
        collect_records(
            write_shuffled_shards(
                docs.repartition(num_partitions), f"{tmp_path}/{num_partitions}", 7, 200
            ).orderBy("shard", "slot")
        )
        for num_partitions in (1, 5)
    )
    ids = [row["doc_id"] for row in single_partition_rows]
    assert single_partition_rows == multi_partition_rows and sorted(ids) == list(
        range(5003)
    )
    assert_shards_balanced_and_contiguous(single_partition_rows, 7)
    assert (
        abs(np.corrcoef(ids, range(5003))[0, 1]) < 0.05
        and abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.05
    )
    assert all(
        (np.diff(pq.read_table(file)["slot"]) > 0).all()
        for file in tmp_path.glob("1/*/*.parquet")
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shuffled_shards(docs, f"{tmp_path}/1", 7)


def test_handles_edge_case_and_duplicate_rows(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 400_000,
        *map(str, range(3000)),
        *["copy"] * 3000,
        None,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts)), "shard", "SLOT"
    )
    rows = collect_records(
        write_shuffled_shards(
            docs.withColumn("tags", create_map(lit(1), lit(2))), f"{tmp_path}/s", 4
        )
    )
    assert Counter(row["text"] for row in rows) == Counter(texts)
    assert all(
        650 < count < 850
        for count in Counter(
            row["shard"] for row in rows if row["text"] == "copy"
        ).values()
    )
    assert_shards_balanced_and_contiguous(rows, 4)
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    rows = collect_records(
        write_shuffled_shards(
            create_documents_df(spark, ["text"] * count), f"{tmp_path}/s", 16
        )
    )
    assert len(rows) == count
    assert_shards_balanced_and_contiguous(rows, 16)


def test_query_reads_back_every_document(spark, small_data_dir):
    rows = collect_records(queries.shuffled_shards(spark, small_data_dir))
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_stored_records(small_data_dir, "documents")
    }
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected
    assert_shards_balanced_and_contiguous(rows, 16)

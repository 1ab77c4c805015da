"""Tests for file I/O, tables, upserts and scratch storage."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType, StringType, StructType

from claimspark.operators.history import get_latest_records
from claimspark.sources.files import (
    MalformedCsvError,
    read_csv,
    read_files,
    scan_csv,
    write_partitioned,
    write_csv,
    write_json,
    write_parquet,
)
from claimspark.sources.merging import UpsertTable
from claimspark.sources.tables import overwrite_table, materialize, read_table_or_empty
from claimspark.sources.workspace import (
    create_scratch_database,
    new_scratch_path,
    get_checkpoint_dir,
)
from tests.helpers import (
    assert_rows_equal,
    create_df,
    read_json_lines,
    collect_sorted_tuples,
)

ID_TEXT_SCHEMA = StructType().add("id", LongType()).add("text", StringType())


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#hash",
        "вода",
        "x" * 9000,
    ]
    rows = [*enumerate(texts), (None, None)]
    write_csv(create_df(spark, rows, ID_TEXT_SCHEMA).coalesce(1), str(tmp_path))
    assert_rows_equal(
        read_csv(spark, str(tmp_path), ID_TEXT_SCHEMA, multiline=True), rows
    )


def test_malformed_csv_line_does_not_affect_other_rows(spark, tmp_path):
    # The malformed lines are synthetic test data.
    (tmp_path / "a.csv").write_text('id,text\n"1,a\n2,b\n3\n4,c,d\n5,e\n')
    malformed_rows = [(None, None, line) for line in ('"1,a', "3", "4,c,d")]
    assert_rows_equal(
        scan_csv(spark, str(tmp_path), ID_TEXT_SCHEMA),
        [(2, "b", None), (5, "e", None), *malformed_rows],
    )
    with pytest.raises(MalformedCsvError, match="has 3 records"):
        read_csv(spark, str(tmp_path), ID_TEXT_SCHEMA)


def test_large_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,text\n" + f'1,"{"x" * 1000}, ""y"""\n' * 10_000)
    df = read_csv(spark, str(tmp_path), ID_TEXT_SCHEMA)
    assert df.rdd.getNumPartitions() > 1
    assert collect_sorted_tuples(df.groupBy("id", "text").count()) == [
        (1, "x" * 1000 + ', "y"', 10_000)
    ]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('extra,text,id\n9,"",1\n9,b,oops\n')
    assert_rows_equal(
        read_csv(spark, str(tmp_path), ID_TEXT_SCHEMA), [(1, None), (None, "b")]
    )
    assert read_csv(spark, str(tmp_path)).dtypes[0] == ("extra", "int")


def test_csv_allows_missing_columns_only_if_optional(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\n")
    assert read_csv(
        spark, str(tmp_path), ID_TEXT_SCHEMA, optional=["text"]
    ).columns == ["id"]
    with pytest.raises(ValueError, match="lacks the columns text"):
        read_csv(spark, str(tmp_path), ID_TEXT_SCHEMA)


def test_format_is_inferred_from_file_names(spark, tmp_path):
    df = create_df(spark, [(1, "a")], ID_TEXT_SCHEMA)
    write_csv(df, str(tmp_path / "text"))
    write_parquet(df, str(tmp_path / "columns"))
    for path in (tmp_path / "text", tmp_path / "columns", *tmp_path.glob("*/part-*")):
        assert collect_sorted_tuples(read_files(spark, str(path), ID_TEXT_SCHEMA)) == [
            (1, "a")
        ]


def test_write_json_rounds_values_and_overwrites_existing_output(spark, tmp_path):
    write_json(spark.range(3), str(tmp_path))
    write_json(
        create_df(spark, [(0.123456, None)], "x double, y string"),
        str(tmp_path),
        decimals=4,
    )
    assert read_json_lines(tmp_path) == [{"x": 0.1235, "y": None}]


def test_write_partitioned_overwrites_all_partitions(spark, tmp_path):
    write_partitioned(
        create_df(spark, [(1, "a"), (2, "b")], ID_TEXT_SCHEMA), str(tmp_path), "text"
    )
    assert collect_sorted_tuples(
        write_partitioned(
            create_df(spark, [(3, "a")], ID_TEXT_SCHEMA), str(tmp_path), "text"
        )
    ) == [(3, "a")]


def test_table_is_globally_sorted_and_hot_key_is_split_across_files(
    spark, fixed_partitions
):
    ids_df = spark.range(0, 6000, numPartitions=8).select(
        when(col("id") % 2 == 0, 77).otherwise(-col("id"))
    )
    table_df = overwrite_table(
        ids_df.toDF("id"), f"{create_scratch_database(spark)}.ids", sort_by="id"
    )
    ids_per_file = [
        pq.read_table(path)["id"].to_pylist() for path in sorted(table_df.inputFiles())
    ]
    assert sum(ids_per_file, []) == sorted(sum(ids_per_file, []))
    assert max(map(len, ids_per_file)) < 2000


def test_overwrite_table_creates_database_and_replaces_orphaned_files(spark):
    overwrite_table(spark.range(5), "leftovers.ids")
    spark.sql("DROP TABLE leftovers.ids")
    assert overwrite_table(spark.range(2), "leftovers.ids").count() == 2


def test_materialize_builds_table_from_named_sources(spark):
    database = create_scratch_database(spark)
    overwrite_table(spark.range(4), f"{database}.ids")
    materialized_df = materialize(
        spark,
        "SELECT id FROM {raw} WHERE id > 1",
        {"raw": f"{database}.ids"},
        f"{database}.big",
        "id",
    )
    assert collect_sorted_tuples(materialized_df) == [(2,), (3,)]


def test_missing_table_reads_as_empty(spark):
    empty_df = read_table_or_empty(spark, "nowhere.nothing", ID_TEXT_SCHEMA)
    assert (empty_df.columns, empty_df.count()) == (["id", "text"], 0)


def _merge_by_max_text(stored, updates):
    return get_latest_records(stored.unionByName(updates), ["id"], ["text"])


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "t"), ID_TEXT_SCHEMA, col("id") % 2)
    table.merge(
        create_df(spark, [(1, "a"), (2, "a")], ID_TEXT_SCHEMA), _merge_by_max_text
    )
    unaffected_files = list((tmp_path / "t" / "shard=0").iterdir())
    table.merge(
        create_df(spark, [(1, "b"), (3, "a")], ID_TEXT_SCHEMA), _merge_by_max_text
    )
    table.merge(create_df(spark, [], ID_TEXT_SCHEMA), _merge_by_max_text)
    assert collect_sorted_tuples(table.read()) == [(1, "b"), (2, "a"), (3, "a")]
    assert list((tmp_path / "t" / "shard=0").iterdir()) == unaffected_files


def test_interrupted_merge_stays_readable_and_recovers_on_next_merge(
    spark, tmp_path, monkeypatch
):
    table = UpsertTable(spark, str(tmp_path / "t"), ID_TEXT_SCHEMA, col("id") % 2)
    table.merge(
        create_df(spark, [(1, "a"), (2, "a"), (5, "a")], ID_TEXT_SCHEMA),
        _merge_by_max_text,
    )

    def clear_partition_and_fail(self, rows):
        create_df(spark, [], ID_TEXT_SCHEMA).write.parquet(
            f"{self.path}/shard=1", mode="overwrite"
        )
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpsertTable, "_replace_partitions", clear_partition_and_fail)
        table.merge(create_df(spark, [(1, "b")], ID_TEXT_SCHEMA), _merge_by_max_text)
    assert collect_sorted_tuples(table.read()) == [(1, "b"), (2, "a"), (5, "a")]

    table.merge(create_df(spark, [(2, "c")], ID_TEXT_SCHEMA), _merge_by_max_text)
    assert collect_sorted_tuples(spark.read.parquet(table.path).drop("shard")) == [
        (1, "b"),
        (2, "c"),
        (5, "a"),
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_cluster_without_checkpoint_dir_raises_error():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)

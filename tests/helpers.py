"""Helpers for building test DataFrames and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from claimspark.sources.datasets import from_records

NAN = float("nan")
INF = float("inf")


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2024-01-01 00:00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def _as_records(rows: Iterable, schema: StructType) -> list[dict]:
    return [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]


def create_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return from_records(spark, _as_records(rows, schema), schema)


def write_input_file(path: Path, rows: Iterable, schema: StructType) -> str:
    """Write rows to a single Parquet file, simulating an upstream system."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(_as_records(rows, schema), to_arrow_schema(schema)), path
    )
    return str(path)


def read_stored_records(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table as dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_records(df)), key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        INF if math.isnan(value) else value for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order, within floating-point tolerance."""
    actual_rows = collect_sorted_tuples(df)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} / {expected_rows[:5]}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right), f"{left} != {right}"
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        ), f"{left} != {right}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result for ``sql``."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, (row.values() for row in expected.to_pylist()), tolerance)


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_near_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    """Assert that the estimate's rank in ``values`` is within ``rank_error``, plus one row, of the target quantile."""
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )


def read_json_lines(directory: Path) -> list[dict]:
    """Read all records from the JSON Lines files in a directory."""
    return [
        json.loads(line)
        for part_file in sorted(directory.glob("*.json"))
        for line in part_file.read_text().splitlines()
    ]


def pairwise_auc(pairs: list[tuple[int, float]]) -> float | None:
    """Compute ROC AUC from (label, probability) pairs by comparing every positive with every negative."""
    positives, negatives = (
        np.array([score for label, score in pairs if label == target_label])
        for target_label in (1, 0)
    )
    return (
        float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)
        if len(positives) and len(negatives)
        else None
    )

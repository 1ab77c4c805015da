"""Helpers for collecting a bounded number of rows to the driver."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimspark.functions.draws import DEFAULT_SEED


def fetch_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df``, or return None if it exceeds ``max_rows``. Fetches at most ``max_rows + 1`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def fetch_sample(
    df: DataFrame, sample_size: int, total_rows: int, seed: int = DEFAULT_SEED
) -> pa.Table:
    """Collect ``sample_size`` random rows, in random order, from a DataFrame with ``total_rows`` rows."""
    # Oversample by several standard deviations so that getting too few rows is extremely unlikely.
    sample = df.sample(
        min(1.0, (sample_size + 8 * math.sqrt(sample_size) + 32) / max(total_rows, 1)),
        seed,
    ).toArrow()
    return sample.take(
        np.random.default_rng(seed).permutation(sample.num_rows)[:sample_size]
    )

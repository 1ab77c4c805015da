"""Preparation of labelled claims for model training."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from claimspark.concurrency import run_concurrently
from claimspark.functions.draws import DEFAULT_SEED
from claimspark.models.features import FeatureSpace
from claimspark.operators.sampling import apportion, class_sizes, mark_quotas
from claimspark.schemas import FEATURES, LABEL
from claimspark.sources.workspace import checkpoint

MAX_FIT_ROWS = 100_000
NUM_SHARDS = 4
BLOCK_ROWS = 20_000

# Use a different seed from the train/test split so that the sample is not correlated with it.
_SAMPLE_SEED = DEFAULT_SEED + 1


@dataclass(frozen=True)
class TrainingSet:
    """A size-limited set of scaled ``inputs`` and labels, with the feature space fitted on all training claims.

    Rows are hash-partitioned into shards, sorted by key and checkpointed. Sampling inside a learner is therefore
    deterministic across clusters and after executor failures.
    """

    space: FeatureSpace
    rows: DataFrame
    class_sizes: Mapping[int, int]
    shards: int

    @classmethod
    def prepare(
        cls,
        claims: DataFrame,
        features: Sequence[str] = FEATURES,
        key: str = "claim_id",
        max_fit_rows: int = MAX_FIT_ROWS,
        shards: int = NUM_SHARDS,
    ) -> "TrainingSet":
        """Encode and scale claims, which must not contain nulls or NaNs.

        The encoder and scaler are fitted on all claims. If there are more than ``max_fit_rows``, the learners get a
        reproducible stratified sample of that size.
        """
        sizes, space = run_concurrently(
            claims.sparkSession,
            lambda: class_sizes(claims),
            lambda: FeatureSpace.fit(claims, features),
        )
        if not sizes:
            raise ValueError("There are no complete labelled claims to train on")
        if sum(sizes.values()) > max_fit_rows:
            sizes = {
                label: quota
                for label, quota in apportion(max_fit_rows, sizes).items()
                if quota
            }
            claims = mark_quotas(claims, key, LABEL, sizes, _SAMPLE_SEED).filter(
                "sampled"
            )
        rows = space.standardize(claims).select(
            col(key).alias("key"), array(space.names).alias("inputs"), LABEL
        )
        return cls(
            space,
            checkpoint(rows.repartition(shards, "key").sortWithinPartitions("key")),
            sizes,
            shards,
        )

    @property
    def size(self) -> int:
        return sum(self.class_sizes.values())

    @cached_property
    def blocks(self) -> RDD:
        """An RDD of (block id, (input matrix, labels)), each with up to about ``BLOCK_ROWS`` rows sorted by key.

        Block assignment depends only on the keys, so per-block sampling is deterministic across clusters.
        """
        num_blocks = math.ceil(self.size / BLOCK_ROWS)
        grouped = self.rows.groupBy(
            pmod(xxhash64("key"), lit(num_blocks)).alias("block")
        )
        aggregated = grouped.agg(
            sort_array(collect_list(struct("key", "inputs", LABEL))).alias("rows")
        )
        block_rows = aggregated.select("block", "rows.inputs", f"rows.{LABEL}").rdd
        blocks = block_rows.map(
            lambda block: (
                block[0],
                (np.array(block[1], float), np.array(block[2], int)),
            )
        )
        return blocks.partitionBy(
            min(num_blocks, block_rows.context.defaultParallelism), int
        )

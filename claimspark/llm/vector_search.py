"""Cosine nearest-neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A learned rotation maps each vector to a 64-bit code, and each index shard keeps one hash table per code substring.
If two codes differ in at most r bits, one of their m substrings differs in at most r // m, so probing those few
buckets retrieves every code within the radius. Candidates are then reranked by exact cosine similarity.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from claimspark.arrays import get_row_slices, to_matrix
from claimspark.functions.draws import DEFAULT_SEED, RandomColumnGenerator
from claimspark.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    rank_in_run,
    run_starts,
)
from claimspark.operators.ordering import top_k_per_group
from claimspark.sources.workspace import snapshot_with_metrics, snapshot

CODE_BITS = 64
BLOCK_NUMBERS = 2**22

_MIN_SHARDS = 4
_ROTATION_STEPS = 30
_WORKING_CELLS = 2**21
_ANGLE_STEPS = 512


def learn_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """Learn a rotation that minimizes the binary quantization error of unit vectors (Gong and Lazebnik, 2011).

    The vectors are not centred, as that would change the angles that the codes approximate.
    """
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    target = np.random.default_rng(seed).standard_normal((sample.shape[1], CODE_BITS))
    for _ in range(_ROTATION_STEPS):
        left, _, right = np.linalg.svd(target, full_matrices=False)
        rotation = left @ right
        target = rotation + unit_vectors.T @ np.sign(unit_vectors @ rotation)
    return rotation


def _radius_by_angle(recall: float) -> np.ndarray:
    """For angles from 0 to pi, return the Hamming radius that contains a vector's code with probability ``recall``."""
    flips = np.arange(CODE_BITS + 1)
    flip_prob = np.linspace(0, 1, _ANGLE_STEPS + 1)[:, None]
    binomial_coeffs = np.array([math.comb(CODE_BITS, count) for count in flips], float)
    cdf = (
        binomial_coeffs * flip_prob**flips * (1 - flip_prob) ** (CODE_BITS - flips)
    ).cumsum(axis=1)
    return np.minimum((cdf < recall).sum(axis=1), CODE_BITS)


class SubstringTables:
    """Hash tables that index binary codes by each substring. Substrings are sized for about one code per bucket."""

    def __init__(self, codes: np.ndarray):
        num_tables = math.ceil(CODE_BITS / min(max(len(codes).bit_length(), 8), 16))
        bit_offsets = [
            table_idx * CODE_BITS // num_tables for table_idx in range(num_tables + 1)
        ]
        self.codes = codes
        self.fields = [(low, 2 ** (high - low)) for low, high in pairwise(bit_offsets)]
        keys = [self._substring(codes, table_idx) for table_idx in range(num_tables)]
        self.rows = [np.argsort(key, kind="stable") for key in keys]
        self.starts = [
            lengths_to_offsets(np.bincount(key, minlength=size))
            for key, (_, size) in zip(keys, self.fields)
        ]

    def _substring(self, codes: np.ndarray, table_idx: int) -> np.ndarray:
        shift, size = self.fields[table_idx]
        return (codes >> shift & size - 1).astype(np.int64)

    def probe(
        self, queries: np.ndarray, step: int, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) index pairs within the queries' ``radii`` that are first found at this step.

        Steps probe the tables round-robin, flipping one more bit in each round. By the pigeonhole principle, steps
        0 to r together find all codes within r bits.
        """
        num_tables = len(self.fields)
        flips, table_idx = divmod(step, num_tables)
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(self.fields[table_idx][1])) == flips
        )
        buckets = self._substring(queries, table_idx)[:, None] ^ masks
        starts = self.starts[table_idx][buckets]
        sizes = self.starts[table_idx][buckets + 1] - starts
        query_idx = np.repeat(np.arange(len(queries)), sizes.sum(axis=1))
        rows = self.rows[table_idx][concat_ranges(starts.ravel(), sizes.ravel())]
        diff_bits = queries[query_idx] ^ self.codes[rows]
        in_radius = np.flatnonzero(np.bitwise_count(diff_bits) <= radii[query_idx])
        match_steps = [
            num_tables * np.bitwise_count(self._substring(diff_bits[in_radius], i)) + i
            for i in range(num_tables)
        ]
        new_matches = in_radius[np.min(match_steps, axis=0) == step]
        return query_idx[new_matches], rows[new_matches]


@dataclass(frozen=True)
class _Block:
    """The vectors processed by one task, sorted by id."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, max_copies: float = math.inf) -> "_Block":
        """Build a block deduplicated by id, keeping the ``max_copies`` smallest ids for each distinct vector."""
        ids = table["vec_id"].to_numpy()
        vectors = np.ascontiguousarray(to_matrix(table["vector"]))
        _, group_ids = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
        )
        by_id = np.lexsort((group_ids, ids))
        by_id = by_id[run_starts(ids[by_id])]
        by_group = np.argsort(group_ids[by_id], kind="stable")
        block = cls(
            ids,
            vectors,
            np.sqrt((vectors * vectors).sum(axis=1)),
            table["code"].to_numpy().view(np.uint64),
        )
        return block[
            by_id[
                np.sort(by_group[rank_in_run(group_ids[by_id][by_group]) < max_copies])
            ]
        ]

    def __getitem__(self, rows: np.ndarray | slice) -> "_Block":
        return _Block(
            self.ids[rows], self.vectors[rows], self.norms[rows], self.codes[rows]
        )


class _TopKCandidates:
    """The running top ``k`` rows of a shard for each query in a block."""

    def __init__(self, queries: _Block, shard: _Block, k: int, skip_own: bool):
        self.queries = queries
        self.shard = shard
        self.k = k
        self.skip_own = skip_own
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.rows = np.zeros(self.scores.shape, np.int64)

    def rerank(self, query_idx: np.ndarray, rows: np.ndarray) -> None:
        """Compute the exact cosine similarity of new (query, row) pairs and keep the top ``k`` per query."""
        scores = np.empty(len(rows))
        for chunk in get_row_slices(
            len(rows), 8 * self.shard.vectors.shape[1], _WORKING_CELLS
        ):
            scores[chunk] = (
                self.queries.vectors[query_idx[chunk]] * self.shard.vectors[rows[chunk]]
            ).sum(axis=1)
        scores /= self.queries.norms[query_idx] * self.shard.norms[rows]
        eligible = scores >= self.scores[query_idx, -1]
        if self.skip_own:
            eligible &= self.queries.ids[query_idx] != self.shard.ids[rows]
        query_idx = np.concatenate(
            [np.arange(len(self.scores)).repeat(self.k), query_idx[eligible]]
        )
        rows = np.append(self.rows, rows[eligible])
        scores = np.append(self.scores, scores[eligible])
        order = np.lexsort((rows, -scores, query_idx))
        top_k = order[rank_in_run(query_idx[order]) < self.k].reshape(-1, self.k)
        self.rows, self.scores = rows[top_k], scores[top_k]

    def hits(self) -> list[np.ndarray]:
        """Return the query ids, vector ids and cosine similarities of the current candidates."""
        found = np.isfinite(self.scores)
        return [
            self.queries.ids[found.nonzero()[0]],
            self.shard.ids[self.rows[found]],
            self.scores[found],
        ]


def _make_index_search(
    radius_by_angle: np.ndarray, shard: _Block
) -> Callable[[_TopKCandidates], None]:
    tables = SubstringTables(shard.codes)

    def update_top_k(top_k: _TopKCandidates) -> None:
        for step in range(CODE_BITS + 1):
            angles = np.arccos(np.clip(top_k.scores[:, -1], -1, 1))
            radii = radius_by_angle[np.ceil(angles / np.pi * _ANGLE_STEPS).astype(int)]
            active_queries = np.flatnonzero(radii >= step)
            if not len(active_queries):
                return
            query_idx, rows = tables.probe(
                top_k.queries.codes[active_queries], step, radii[active_queries]
            )
            top_k.rerank(active_queries[query_idx], rows)

    return update_top_k


def _make_brute_force_search(shard: _Block) -> Callable[[_TopKCandidates], None]:
    unit_vectors = shard.vectors / shard.norms[:, None]

    def update_top_k(top_k: _TopKCandidates) -> None:
        scores = (top_k.queries.vectors / top_k.queries.norms[:, None]) @ unit_vectors.T
        limit = min(top_k.k + 1, len(unit_vectors))
        # The tolerance covers rounding error in the matrix product, which could otherwise break ties.
        top_k.rerank(
            *np.nonzero(
                scores >= np.partition(scores, -limit, axis=1)[:, [-limit]] - 1e-9
            )
        )

    return update_top_k


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    rows = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), col("embedding").alias("vector")
    )
    return rows.filter(
        isnotnull("vec_id")
        & squared_norm.between(math.ulp(0), np.finfo(float).max.item())
    )


def _with_binary_code(vectors: DataFrame, rotation: np.ndarray) -> DataFrame:
    @arrow_udf("long")
    def binary_code(column: pa.Array) -> pa.Array:
        return pa.array(
            np.packbits(to_matrix(column) @ rotation > 0, axis=1).view(np.int64).ravel()
        )

    return vectors.filter(array_size("vector") == len(rotation)).withColumn(
        "code", binary_code("vector")
    )


@dataclass(frozen=True)
class HashIndex:
    """A binary-code index over a table with ``vec_id`` and ``embedding`` columns.

    Rows with a null id are dropped, as are vectors that are null, zero, contain a null or non-finite value, or differ
    from the most common length. Rows are deduplicated by id. The same rules apply to queries. Other columns are
    ignored, and a search returns no results if the index or the query set is empty.
    """

    coded: DataFrame
    size: int
    rotation: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, max_fit_numbers: int = 2**20, seed: int = DEFAULT_SEED
    ) -> "HashIndex":
        """Index all valid rows, learning the rotation from a sample of up to ``max_fit_numbers`` vector elements."""
        valid = _filter_valid_vectors(vectors)
        length_counts = valid.groupBy(array_size("vector").alias("length")).count()
        dimensions, size = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        sample_size = max(1, max_fit_numbers // dimensions)
        sample_key = RandomColumnGenerator("vec_id", seed).uniform("rotation")
        sampled = valid.filter(
            (array_size("vector") == dimensions) & (sample_key * size < 2 * sample_size)
        )
        sample = to_matrix(
            sampled.orderBy(sample_key, "vector").limit(sample_size).toArrow()["vector"]
        )
        rotation = learn_rotation(sample.reshape(-1, dimensions), seed)
        return cls(snapshot(_with_binary_code(valid, rotation)), size, rotation)

    def _search(
        self, queries: DataFrame, k: int, skip_own: bool, make_search: Callable
    ) -> DataFrame:
        """Search each shard for each query block. Both are hash-partitioned by id to avoid skew from equal vectors."""
        if k < 1:
            raise ValueError("k must be at least 1")
        queries, metrics = snapshot_with_metrics(
            _with_binary_code(_filter_valid_vectors(queries), self.rotation),
            rows=F.count("*"),
        )
        block_rows = max(1, BLOCK_NUMBERS // len(self.rotation))
        num_shards = max(_MIN_SHARDS, math.ceil(self.size / block_rows))
        num_blocks = metrics["rows"] // block_rows + 1

        def hash_to_bucket(num_buckets: int) -> Column:
            return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")

        def explode_buckets(num_buckets: int) -> Column:
            return explode(sequence(lit(0), lit(num_buckets - 1)))

        def search_shard(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
            schema = pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            )
            if not query_table.num_rows or not index_table.num_rows:
                return schema.empty_table()
            block = _Block.of(query_table)
            shard = _Block.of(index_table, k + 1)
            hits = []
            update_top_k = make_search(shard)
            for chunk in get_row_slices(
                len(block.ids), len(shard.ids) + k + 2**8, _WORKING_CELLS
            ):
                top_k = _TopKCandidates(block[chunk], shard, k, skip_own)
                update_top_k(top_k)
                hits.append(pa.record_batch(top_k.hits(), schema))
            return pa.Table.from_batches(hits)

        query_df = queries.select(
            explode_buckets(num_shards).alias("shard"),
            hash_to_bucket(num_blocks).alias("block"),
            "*",
        )
        index_df = self.coded.select(
            hash_to_bucket(num_shards).alias("shard"),
            explode_buckets(num_blocks).alias("block"),
            "*",
        )
        cogrouped = query_df.groupBy("shard", "block").cogroup(
            index_df.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        ranked = top_k_per_group(
            hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        recall: float = 0.95,
        skip_own: bool = True,
    ) -> DataFrame:
        """Return the approximate top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

        A query's radius grows until a vector as close as its k-th best would fall within it with probability
        ``recall``, so close neighbours end the search early. Ties go to the smaller id. A query gets fewer than ``k``
        hits only if there are fewer rows. ``skip_own`` excludes the row with the same id as the query.
        """
        return self._search(
            queries, k, skip_own, partial(_make_index_search, _radius_by_angle(recall))
        )

    def measure_recall(
        self,
        queries: DataFrame,
        k: int = 5,
        recall: float = 0.95,
        skip_own: bool = True,
    ) -> float:
        """Return the recall@k of ``search`` against brute-force ground truth, or 1 if there are no true neighbours."""
        join_keys = ["query_id", "vec_id"]
        ground_truth = self._search(
            queries, k, skip_own, _make_brute_force_search
        ).select(join_keys)
        joined = ground_truth.join(
            self.search(queries, k, recall, skip_own), join_keys, "left"
        )
        return joined.agg(
            coalesce(try_divide(F.count("rank"), F.count("*")), lit(1.0))
        ).first()[0]

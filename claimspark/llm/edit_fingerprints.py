"""Edit-to-Hamming distance fingerprints and near-duplicate detection.

Implements the CGK embedding of Chakraborty, Goldenberg and Koucký (2016). At each step, a random walk emits its
current character, and a random bit that depends only on the step and that character decides whether it advances. All
texts share the random bits, so two walks misaligned by an insertion tend to resynchronize and then emit the same
output. A fingerprint samples the output of several walks.

Walks from the first character stay misaligned after a long insertion or many small edits. The search therefore restarts
them at content-defined anchors. The hashed output of each short walk is a locality-sensitive hashing (LSH) band.
Matching bands produce candidate pairs, which are verified with the exact edit distance.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from claimspark.arrays import to_arrays, to_matrix
from claimspark.functions.draws import DEFAULT_SEED
from claimspark.llm.columns import sanitize_text
from claimspark.llm.edit_distance import is_within_edit_distance
from claimspark.llm.groups import connected_components, with_group_minimum
from claimspark.llm.ragged import (
    code_points,
    iter_indices_by_position,
    lengths_to_offsets,
    concat_ranges,
    rank_in_run,
    slices_by_bytes,
    slices_by_size,
)
from claimspark.llm.sharing import share
from claimspark.operators.joins import block_count, lookup_join
from claimspark.operators.ordering import top_k_per_group
from claimspark.sources.workspace import snapshot_with_metrics, snapshot

_ALPHABET_SIZE = 256
_RANDOM_BIT_PERIOD = 2**12
_POSITIONS_PER_SAMPLE = 48
_SLICE_BYTES = 20 * 2**20

_ANCHORS = 256
_ANCHORED_WALKS = 64
# Each anchor contributes a 4-bit hash to the signature, packed 16 per 64-bit word.
_SIGNATURE_WORDS = _ANCHORS // 16
_LOW_32_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NIBBLE_LSB_MASK = np.int64(int("1" * 16, 16))

TILE_ROWS = 4_096
_BUCKET_ROWS = 2**16
_PAIR_BATCH_SIZE = 2**12
_BLOCK_CHARACTERS = 2**23
_BLOCK_COLUMNS = 4
# The node ids of two texts, larger id first, and the length of the longer text.
_PAIR_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "length": pa.int32()}
)


class _Scale(NamedTuple):
    """Anchor width and walk length for pairs whose shorter text has at least ``min_length`` characters."""

    min_length: int
    width: int
    steps: int


def _build_scales(max_edit_ratio: float) -> list[_Scale]:
    """Choose anchor and walk sizes short enough to fit between edits but long enough to distinguish long texts."""
    shrink_factor = 0.1 / max(max_edit_ratio, 0.1)
    sizes = [(0, 2, 4), (32, 4, 14), (128, 6, 22), (512, 8, 32), (8192, 12, 36)]
    return [
        _Scale(length, max(1, int(width * shrink_factor)), int(steps * shrink_factor))
        for length, width, steps in sizes
    ]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 31)) * _HASH_MULTIPLIER
    return (values ^ (values >> 29)) * _HASH_MULTIPLIER


def _encode_symbols(text: str) -> np.ndarray:
    """Encode each character as one byte, keeping Latin-1 code points and hashing the rest."""
    points = code_points(text)
    return (points + (points >> 8) * 167).astype(np.uint8)


@dataclass(frozen=True)
class EditEmbedding:
    """CGK embedding settings and shared random tables. Fingerprints are only comparable under identical settings."""

    walks: int = 4
    bands_per_walk: int = 12
    samples_per_band: int = 6
    seed: int = DEFAULT_SEED

    @cached_property
    def _stays(self) -> np.ndarray:
        """Number of steps a walk spends on a character, indexed by arrival step, walk and symbol."""
        advances = np.random.default_rng([self.seed, 0]).integers(
            0, 2, (_RANDOM_BIT_PERIOD, self.walks * _ALPHABET_SIZE), bool
        )
        dwell_steps = np.ones(advances.shape, np.uint8)
        for step in reversed(range(_RANDOM_BIT_PERIOD - 1)):
            dwell_steps[step] += dwell_steps[step + 1] * ~advances[step]
        return dwell_steps

    @cached_property
    def _spots(self) -> tuple[np.ndarray, np.ndarray]:
        """Ascending candidate output positions for each walk and sample, with a random byte mask per position.

        A sample reads the last of its positions that the walk reaches, as in reservoir sampling of size one. It is
        thus uniform over the output for any text length, and texts of similar length usually sample the same position.
        """
        rng = np.random.default_rng([self.seed, 1])
        positions = np.zeros(
            (
                _POSITIONS_PER_SAMPLE,
                self.walks * self.bands_per_walk * self.samples_per_band,
            )
        )
        for i in range(1, _POSITIONS_PER_SAMPLE):
            positions[i] = np.floor(
                (positions[i - 1] + 1) / (1 - rng.random(positions.shape[1]))
            )
        return np.minimum(positions, 2**32 - 1).astype(np.uint32), rng.integers(
            0, _ALPHABET_SIZE, positions.shape, np.uint8
        )

    def _walk(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count how many times each walk emits each character of the concatenated texts."""
        dwell_table = self._stays.ravel()
        stride = np.int64(self._stays.shape[1])
        table_offsets = np.tile(np.arange(self.walks) * _ALPHABET_SIZE, len(lengths))
        emit_counts = np.empty(len(symbols), f"V{self.walks}")
        for indices in iter_indices_by_position(lengths):
            active_offsets = table_offsets[: len(indices) * self.walks]
            dwell_steps = dwell_table.take(
                active_offsets + symbols.take(indices).repeat(self.walks)
            )
            emit_counts[indices] = dwell_steps.view(emit_counts.dtype)
            active_offsets += dwell_steps * stride
            # Wrap around to reuse the random bits. No dwell extends past the end of their period.
            active_offsets[active_offsets >= len(dwell_table)] -= len(dwell_table)
        return emit_counts.view(np.uint8).reshape(-1, self.walks)

    def _sample(self, symbols: np.ndarray, emit_counts: np.ndarray) -> np.ndarray:
        positions, masks = self._spots
        if not len(symbols):
            return np.zeros(positions.shape[1], np.uint8)
        ends = np.ascontiguousarray(emit_counts.T).cumsum(axis=1, dtype=np.uint32)
        n_reached = (
            positions < ends[:, -1].repeat(positions.shape[1] // self.walks)
        ).sum(axis=0, dtype=np.uint8)
        selected = n_reached - 1, np.arange(positions.shape[1])
        indices = [
            walk.searchsorted(steps, "right")
            for walk, steps in zip(ends, positions[selected].reshape(self.walks, -1))
        ]
        return symbols[np.concatenate(indices)] ^ masks[selected]

    def fingerprints(self, texts: pa.Array) -> list[str]:
        """Return each text's fingerprint, with two hex digits per sample. Texts must be non-null."""
        results = []
        for chunk in slices_by_bytes(texts, _SLICE_BYTES):
            encoded_texts = [_encode_symbols(text.as_py()) for text in texts[chunk]]
            lengths = np.array([len(symbols) for symbols in encoded_texts])
            emit_counts = np.split(
                self._walk(np.concatenate(encoded_texts), lengths),
                lengths_to_offsets(lengths)[1:-1],
            )
            results += [
                self._sample(*args).tobytes().hex()
                for args in zip(encoded_texts, emit_counts)
            ]
        return results

    def _anchors(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Select as anchors the shingles of ``width`` symbols whose hashes follow fixed points on a hash ring.

        Each anchor holds its hash in the high 32 bits and its position in the low 32. Two texts share an anchor with
        probability equal to the Jaccard similarity of their shingles. Repeated shingles count separately.
        """
        positions = np.arange(len(symbols) - width + 1, dtype=np.uint64)
        hashes = np.full(len(positions), self.seed, np.uint64)
        for offset in range(width):
            hashes = (
                hashes + symbols[offset : offset + len(positions)]
            ) * _HASH_MULTIPLIER
        shingles = np.sort(_mixed(hashes) & ~_LOW_32_MASK | positions)
        hashes = shingles & ~_LOW_32_MASK
        positions = shingles & _LOW_32_MASK
        shingles = np.sort(
            _mixed(hashes | rank_in_run(hashes).astype(np.uint64)) & ~_LOW_32_MASK
            | positions
        )
        return shingles.take(
            shingles.searchsorted(
                np.arange(_ANCHORS, dtype=np.uint64) * (2**64 // _ANCHORS)
            ),
            mode="wrap",
        )

    def sketches(self, texts: pa.Array, scale: _Scale) -> np.ndarray:
        """Return each text's packed anchor signature followed by one band per anchored walk. Texts must be non-null."""
        padding = "\0" * scale.width
        encoded_texts = [
            _encode_symbols(padding[1:] + text.as_py() + padding) for text in texts
        ]
        anchors = np.array(
            [self._anchors(symbols, scale.width) for symbols in encoded_texts]
        )
        symbols, offsets = (
            np.concatenate(encoded_texts),
            lengths_to_offsets(np.array([len(symbols) for symbols in encoded_texts]))[
                :, None
            ],
        )

        starts = anchors[:, :: _ANCHORS // _ANCHORED_WALKS]
        walk_ids = np.arange(_ANCHORED_WALKS)
        positions = offsets[:-1] + (starts & _LOW_32_MASK).astype(np.int64)
        table_offsets = walk_ids % self.walks * _ALPHABET_SIZE
        bands = _mixed(
            starts & ~_LOW_32_MASK
            | (scale.min_length * _ANCHORED_WALKS + walk_ids).astype(np.uint64)
        )
        for dwell_steps in self._stays[: scale.steps]:
            emitted = symbols[positions]
            bands = _mixed(bands + emitted)
            positions = np.minimum(
                positions + (dwell_steps[table_offsets + emitted] == 1), offsets[1:] - 1
            )

        nibbles = (anchors >> 32).astype(np.uint8) & 15
        return np.hstack(
            [
                (nibbles[:, ::2] << 4 | nibbles[:, 1::2]).view("<i8"),
                bands.view(np.int64),
            ]
        )


def edit_fingerprint(
    text: Column, embedding: EditEmbedding = EditEmbedding()
) -> Column:
    """Return a fixed-length hex fingerprint sampled from the entire text. Null is treated as an empty string.

    The result depends only on the text and the settings, so identical texts have identical fingerprints.
    """
    shared_embedding = share(SparkSession.active(), embedding)

    @arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(shared_embedding.value.fingerprints(texts), pa.string())

    return fingerprint(coalesce(make_valid_utf8(text), lit("")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints: 1 for identical texts, near 0 for unrelated ones.

    This estimates one minus the normalized Hamming distance of the embedded texts, and is null if either input is null.
    """

    def match_ratio(pair: Column) -> Column:
        positions = sequence(lit(1), octet_length(pair[0]))
        matches = F.filter(
            positions,
            lambda pos: substring(pair[0], pos, 1) == substring(pair[1], pos, 1),
        )
        return when(isnotnull(pair[1]), array_size(matches) / octet_length(pair[0]))

    # Pass the pair as a lambda argument so it is decoded once instead of once per sample.
    return transform(array(array(unhex(left), unhex(right))), match_ratio)[0]


def _compute_sketches(
    texts: DataFrame, max_edit_ratio: float, embedding: EditEmbedding
) -> DataFrame:
    """Compute each text's signature (``marks``) and ``bands`` at its ``scale`` and any a shorter duplicate can have."""
    shared_embedding = share(texts.sparkSession, embedding)
    scales = _build_scales(max_edit_ratio)

    @arrow_udf("array<long>")
    def sketch(values: pa.Array, scale_ids: pa.Array) -> pa.Array:
        sketches = np.empty((len(values), _SIGNATURE_WORDS + _ANCHORED_WALKS), np.int64)
        for scale_id in np.unique(scale_ids.to_numpy()):
            row_indices = np.flatnonzero(scale_ids.to_numpy() == scale_id)
            scale_texts = values.take(row_indices)
            for chunk in slices_by_bytes(scale_texts, _SLICE_BYTES):
                sketches[row_indices[chunk]] = shared_embedding.value.sketches(
                    scale_texts[chunk], scales[scale_id]
                )
        return to_arrays(sketches)

    def get_scale_id(length: Column) -> Column:
        return sum((length >= scale.min_length).cast("int") for scale in scales[1:])

    required_scales = sequence(
        get_scale_id(floor((1 - max_edit_ratio) * col("length"))),
        get_scale_id(col("length")),
    )
    sketched = texts.withColumn("scale", explode(required_scales)).withColumn(
        "sketch", sketch("text", "scale")
    )
    signature = F.slice("sketch", 1, _SIGNATURE_WORDS)
    bands = F.slice("sketch", _SIGNATURE_WORDS + 1, _ANCHORED_WALKS)
    return sketched.select(
        "node", "scale", "length", signature.alias("marks"), bands.alias("bands")
    )


def _has_enough_shared_anchors(
    signatures: np.ndarray,
    other_signatures: np.ndarray,
    scale_ids: np.ndarray,
    max_edit_ratio: float,
) -> np.ndarray:
    """Flag pairs that share at least half the anchors expected after the maximum number of scattered edits.

    A single shared line can cause a band collision. This filters out such false positives before fetching their texts.
    """
    intact_prob = np.array(
        [(1 - max_edit_ratio) ** scale.width for scale in _build_scales(max_edit_ratio)]
    )
    # The 4-bit hashes of different anchors collide with probability 1/16.
    max_mismatches = _ANCHORS * (1 - intact_prob / (2 - intact_prob) / 2) * 15 / 16
    mismatch_bits = signatures ^ other_signatures
    mismatch_bits |= mismatch_bits >> 1
    mismatch_bits |= mismatch_bits >> 2
    mismatch_bits &= _NIBBLE_LSB_MASK
    return (
        np.bitwise_count(mismatch_bits).sum(axis=1, dtype=np.uint16)
        <= max_mismatches[scale_ids]
    )


def _filter_candidate_pairs(pairs: DataFrame, max_edit_ratio: float) -> DataFrame:
    """Return the pairs with similar lengths and enough shared anchors, as ``_PAIR_SCHEMA`` rows."""

    @arrow_udf("boolean")
    def has_shared_anchors(
        signatures: pa.Array, other_signatures: pa.Array, scale_ids: pa.Array
    ) -> pa.Array:
        matrices = (
            to_matrix(side, np.int64) for side in (signatures, other_signatures)
        )
        return pa.array(
            _has_enough_shared_anchors(*matrices, scale_ids.to_numpy(), max_edit_ratio)
        )

    max_length = greatest("length", "other_length")
    similar_length_pairs = pairs.filter(
        F.abs(col("length") - col("other_length")) <= ceil(max_edit_ratio * max_length)
    )
    candidates = similar_length_pairs.filter(
        has_shared_anchors("marks", "other_marks", "scale")
    )
    return candidates.select(
        greatest("node", "other"), least("node", "other"), max_length
    ).toDF(*_PAIR_SCHEMA.names)


def _find_tile_candidates(tile: pa.Table, max_edit_ratio: float) -> pa.Table:
    """Find the member-outlier pairs in each band of a tile that meet the ``_filter_candidate_pairs`` criteria.

    After sorting by length, each member's candidates are a contiguous range of outliers, so no other pairs are built.
    """
    tile = tile.sort_by([("band", "ascending"), ("length", "ascending")])
    columns = (
        "band",
        "node",
        "root",
        "length",
        "scale",
        "in_main",
        "as_member",
        "as_stray",
    )
    band, node, root, length, scale, in_main, *role_masks = (
        tile[name].to_numpy() for name in columns
    )
    signatures, (members, outliers) = to_matrix(tile["marks"], np.int64), map(
        np.flatnonzero, role_masks
    )
    sort_key = (np.unique(band, return_inverse=True)[1] << 32) + length
    min_match_key = sort_key - np.minimum(
        np.ceil(max_edit_ratio * length).astype(np.int64), length
    )
    starts = sort_key[outliers].searchsorted(min_match_key[members])
    pair_counts = (
        min_match_key[outliers].searchsorted(sort_key[members], "right") - starts
    )

    pair_batches = [np.empty((2, 0), np.intp)]
    for chunk in slices_by_size(pair_counts, _PAIR_BATCH_SIZE):
        left = members[chunk].repeat(pair_counts[chunk])
        right = outliers[concat_ranges(starts[chunk], pair_counts[chunk])]
        cross_class = np.flatnonzero(in_main[left] | (root[left] < root[right]))
        pairs = np.array([left[cross_class], right[cross_class]])
        pair_batches.append(
            pairs[
                :,
                _has_enough_shared_anchors(
                    *signatures.take(pairs, axis=0), scale[pairs[0]], max_edit_ratio
                ),
            ]
        )
    pairs = np.hstack(pair_batches)
    candidates = pa.table(
        [node[pairs].max(axis=0), node[pairs].min(axis=0), length[pairs].max(axis=0)],
        schema=_PAIR_SCHEMA,
    )
    return candidates.group_by(_PAIR_SCHEMA.names, use_threads=False).aggregate([])


def _assign_tiles(band_members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Replicate the members of multi-class bands so that each member-outlier pair in a band shares one ``tile``.

    Outliers (``as_stray``) are outside the band's largest class. Each side of a tile has at most about ``TILE_ROWS``
    rows per band.
    """
    sizes = band_members.groupBy("band", "root").count().groupBy("band")
    sizes = sizes.agg(
        F.max(struct("count", "root")).alias("main"), F.sum("count").alias("members")
    )
    multi_class_bands = sizes.filter("members > main.count").selectExpr(
        "band",
        "main.root AS main_root",
        f"ceil(members / {TILE_ROWS}) AS height",
        f"ceil((members - main.count) / {TILE_ROWS}) AS width",
    )
    multi_class_members = lookup_join(band_members, multi_class_bands, ["band"]).join(
        sketches, ["node", "scale"]
    )
    height = col("height")
    width = col("width")
    tile = col("tile")
    in_main = col("root") == col("main_root")
    row, column = (pmod(F.hash("node"), n_parts) for n_parts in (height, width))
    row_tiles = sequence(row * width, (row + 1) * width - 1)
    column_tiles = sequence(column, height * width - 1, width)
    tiled = multi_class_members.withColumn(
        "tile",
        explode(
            when(in_main, row_tiles).otherwise(array_union(row_tiles, column_tiles))
        ),
    )
    roles = {
        "as_member": floor(tile / width) == row,
        "as_stray": ~in_main & (tile % width == column),
    }
    return tiled.withColumns({"in_main": in_main, **roles}).drop(
        "main_root", "height", "width"
    )


def _find_cross_class_candidates(
    band_members: DataFrame, sketches: DataFrame, max_edit_ratio: float
) -> DataFrame:
    """Find candidate pairs across the classes of each band. Small bands are bucketed to avoid a UDF call per band."""
    n_partitions = int(
        band_members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_buckets = max(
        block_count(band_members.sparkSession),
        math.ceil(band_members.count() / _BUCKET_ROWS),
    )
    tiles = _assign_tiles(band_members, sketches).withColumn(
        "bucket", pmod(xxhash64("band"), lit(n_buckets))
    )

    def find_candidates(tile: pa.Table) -> pa.Table:
        return _find_tile_candidates(tile, max_edit_ratio)

    # Set the partition count explicitly: AQE would coalesce tiles by byte size, which understates their compute cost.
    grouped = tiles.repartition(n_partitions, "bucket", "tile").groupBy(
        "bucket", "tile"
    )
    return grouped.applyInArrow(find_candidates, "node long, other long, length int")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, max_edit_ratio: float
) -> DataFrame:
    """Return the pairs (``node``, ``other``) whose texts are within the edit distance threshold.

    Pairs are verified in blocks. A text is shuffled once to each block that needs it, however many pairs reference it.
    """

    def verify_block(block_pairs: pa.Table, block_texts: pa.Table) -> pa.Table:
        text_by_node = dict(
            zip(block_texts["node"].to_pylist(), block_texts["text"].to_pylist())
        )
        rows = zip(
            *(block_pairs[name].to_pylist() for name in ("node", "other", "allowed"))
        )
        is_match = [
            is_within_edit_distance(text_by_node[node], text_by_node[other], limit)
            for node, other, limit in rows
        ]
        return block_pairs.select(["node", "other"]).filter(
            pa.array(is_match, pa.bool_())
        )

    pairs, metrics = snapshot_with_metrics(pairs.distinct(), characters=F.sum("length"))
    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(
        2 * block_count(pairs.sparkSession),
        (metrics["characters"] or 0) / _BLOCK_CHARACTERS,
    )
    block_row = pmod(F.hash("node"), lit(math.ceil(n_blocks / _BLOCK_COLUMNS)))
    block_id = block_row * _BLOCK_COLUMNS + pmod(F.hash("other"), lit(_BLOCK_COLUMNS))
    endpoints = pairs.withColumn("block", block_id).select(
        "block", explode(array("node", "other")).alias("node")
    )
    blocks_by_node = endpoints.groupBy("node").agg(collect_set("block").alias("blocks"))
    texts_by_block = lookup_join(texts, blocks_by_node, ["node"]).selectExpr(
        "node", "text", "explode(blocks) AS block"
    )
    max_edits = expr(f"CAST({float(max_edit_ratio)} * length AS INT)")
    pairs_by_block = pairs.select(
        "node", "other", block_id.alias("block"), max_edits.alias("allowed")
    )
    # Pairs are small but expensive to verify, so Spark would otherwise run all the comparisons in a few tasks.
    pairs_by_block, texts_by_block = (
        side.repartition(n_partitions, "block").groupBy("block")
        for side in (pairs_by_block, texts_by_block)
    )
    return snapshot(
        pairs_by_block.cogroup(texts_by_block).applyInArrow(
            verify_block, "node long, other long"
        )
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edit_ratio: float = 0.1,
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component of near duplicates.

    Two texts match if a walk from a shared anchor emits the same output in both, they share enough other anchors, and
    their edit distance is at most ``max_edit_ratio`` times the longer length. There are no false positives. False
    negatives are rare, unless the edits are near the limit and so evenly spaced that few walks fit between them.

    Exact duplicates are compared only once. A band's members are first checked against one representative, which is
    enough for a group of near duplicates. Only those left outside the band's largest class are checked against the
    rest. Null and empty texts form one class, duplicate rows are preserved, and a class with only null ids has a null
    ``class_id``.
    """
    hashed_docs = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    deduplicated = top_k_per_group(
        hashed_docs, ["digest"], [asc_nulls_last("doc_id")], 1, "copy"
    ).drop("copy")
    texts = snapshot(
        deduplicated.withColumns(
            {"node": monotonically_increasing_id(), "length": F.length("text")}
        )
    )
    sketches = snapshot(_compute_sketches(texts, max_edit_ratio, embedding))
    signatures = sketches.drop("bands")
    other_aliases = ["node AS other", "length AS other_length", "marks AS other_marks"]

    members = sketches.selectExpr("node", "scale", "explode(bands) AS band")
    bands = members.groupBy("band").agg(
        F.min("node").alias("other"), count("*").alias("members")
    )
    representatives = bands.filter("members > 1").drop("members")
    non_representatives = snapshot(
        lookup_join(members, representatives, ["band"]).filter("node != other")
    )
    initial_pairs = lookup_join(
        snapshot(non_representatives.drop("band").distinct()),
        signatures,
        ["node", "scale"],
    )
    initial_pairs = lookup_join(
        initial_pairs,
        signatures.selectExpr("scale", *other_aliases),
        ["other", "scale"],
    )
    roots = connected_components(
        _verify_pairs(
            _filter_candidate_pairs(initial_pairs, max_edit_ratio),
            texts,
            max_edit_ratio,
        )
    )

    members_with_root = snapshot(_with_root(non_representatives.drop("other"), roots))
    cross_class_pairs = _find_cross_class_candidates(
        members_with_root, signatures, max_edit_ratio
    )
    roots = connected_components(
        roots.union(_verify_pairs(cross_class_pairs, texts, max_edit_ratio))
    )

    docs_with_root = _with_root(texts.select("node", "digest", "doc_id"), roots)
    classes = with_group_minimum(docs_with_root, "root", "doc_id", "class_id")
    return lookup_join(
        hashed_docs.drop("text"), classes.select("digest", "class_id"), ["digest"]
    ).drop("digest")

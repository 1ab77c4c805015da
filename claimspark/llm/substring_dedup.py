"""Substring deduplication: remove passages that occur earlier in the corpus, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences give every residue modulo its period. For any
alignment of two copies of a passage, some offset within the first period therefore falls on a cover position in both.
Only the short word n-grams at those positions, the anchors, are hashed and shuffled for the whole corpus. Each
duplicate anchor is expanded to the windows that contain it, and those windows determine what is removed. Occurrences
are never compared pairwise, so a passage shared by a third of all documents costs no more than any other text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, struct, when
from pyspark.sql.types import StructType

from claimspark.llm.columns import pack_columns
from claimspark.llm.ragged import (
    concat_ranges,
    rank_in_run,
    run_starts,
    slices_by_bytes,
)
from claimspark.llm.sharing import enable_worker_idle_timeout

REMOVAL_COLUMNS = ("n_words", "n_removed", "removed_spans")

# Perfect difference sets (Singer, 1938), keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

# Shorter anchors would produce frequent chance matches in ordinary prose.
_MIN_ANCHOR_WORDS = 8
# Anchors only select candidate windows, so their hashes can be short: collisions affect run time, not correctness.
_ANCHOR_BITS = 48
_TAG_MASK = 2**24 - 1
# With ten trillion distinct windows, the probability of any hash collision is below 0.1%.
_WINDOW_BITS = 96
_SLICE_BYTES = 4 * 2**20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor sampling parameters that guarantee any two equal windows share an anchor at the same offset."""

    window: int

    @property
    def period(self) -> int:
        """The longest period for which every window contains a full anchor."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(1, self.window - _MIN_ANCHOR_WORDS + 1)
        )

    @property
    def anchor_words(self) -> int:
        """The anchor length in words."""
        return self.window - self.period + 1


class _WordHashes:
    """The concatenated 128-bit word hashes and the anchors for a batch of documents."""

    def __init__(self, docs: pa.RecordBatch, anchoring: AnchorScheme):
        digests = [
            b"".join(map(xxhash.xxh3_128_digest, text.split()))
            for text in docs["text"].to_pylist()
        ]
        word_counts = np.array([len(digest) // 16 for digest in digests])
        self.halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T
        self.row = np.repeat(np.arange(len(word_counts)), word_counts)
        self.position = concat_ranges(np.zeros_like(word_counts), word_counts)
        self.remaining = word_counts[self.row] - self.position
        cover_mask = np.isin(
            np.arange(anchoring.period), DIFFERENCE_COVERS[anchoring.period]
        )
        self.anchored = np.flatnonzero(
            cover_mask[self.position % anchoring.period]
            & (self.remaining >= anchoring.anchor_words)
        )
        self.anchors = (
            self.hash(self.anchored, anchoring.anchor_words, 0) >> (64 - _ANCHOR_BITS)
        ).view(np.int64)

    def hash(self, starts: np.ndarray, length: int, half: int) -> np.ndarray:
        """Compute one 64-bit half of the hash of the ``length`` words at each start index."""
        state = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            state ^= (state >> 29) ^ self.halves[half, offset:][starts]
            state *= _GOLDEN_RATIO
        return state


def _iter_distinct_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield small batches, each deduplicated and sorted by id, skipping rows with a null id or text.

    Adds ``version``, a text hash that distinguishes different texts with the same id.
    """
    for batch in batches:
        if batch["doc_id"].null_count or batch["text"].null_count:
            batch = batch.filter(
                pc.and_(batch["doc_id"].is_valid(), batch["text"].is_valid())
            )
        for row_slice in slices_by_bytes(batch["text"], _SLICE_BYTES):
            docs = batch[row_slice]
            text_hashes = np.array(
                [xxhash.xxh32_intdigest(text.as_buffer()) for text in docs["text"]]
            )
            _, distinct_indices = np.unique(
                np.column_stack([docs["doc_id"], text_hashes]),
                axis=0,
                return_index=True,
            )
            yield docs.append_column("version", pa.array(text_hashes)).take(
                distinct_indices
            )


def _emit_anchor_rows(
    anchoring: AnchorScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct anchors, flagged ``settled`` if already seen in two documents of the batch."""
    for docs in _iter_distinct_documents(batches):
        words = _WordHashes(docs, anchoring)
        order = np.argsort(words.anchors, kind="stable")
        anchors = words.anchors[order]
        doc_ids = docs["doc_id"].to_numpy()[words.row[words.anchored[order]]]
        distinct = run_starts(anchors, doc_ids)
        anchors = anchors[distinct]
        doc_ids = doc_ids[distinct]
        rows = pa.record_batch(
            {"anchor": anchors, "doc_id": doc_ids, "settled": rank_in_run(anchors) >= 2}
        )
        # Restore document order so that adjacent rows are similar and the shuffle data compresses well.
        yield rows.take(np.argsort(order[distinct]))


def _extend_anchors(
    words: _WordHashes, shared_tags: pa.ListArray, anchoring: AnchorScheme
) -> np.ndarray:
    """Return the start indices of all windows containing an anchor that is duplicated within or across documents."""
    keys = words.row[words.anchored] << 32 | words.anchors & _TAG_MASK
    shared_keys = (
        pc.list_parent_indices(shared_tags).to_numpy() << 32
        | shared_tags.flatten().to_numpy()
    )
    _, inverse, counts = np.unique(
        np.concatenate([keys, shared_keys]), return_inverse=True, return_counts=True
    )
    duplicate_starts = words.anchored[counts[inverse[: len(keys)]] > 1]
    is_candidate = np.zeros(len(words.row), bool)
    for offset in range(anchoring.period):
        is_candidate[
            duplicate_starts[words.position[duplicate_starts] >= offset] - offset
        ] = True
    return np.flatnonzero(is_candidate & (words.remaining >= anchoring.window))


def _emit_window_rows(
    anchoring: AnchorScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hashed candidate windows around duplicate anchors.

    Windows that duplicate an earlier window in the same batch are flagged ``settled``. They need no hash, and
    consecutive ones are merged into a single row.
    """
    for docs in _iter_distinct_documents(batches):
        words, doc_ids = _WordHashes(docs, anchoring), docs["doc_id"].to_numpy()
        starts = _extend_anchors(words, docs["tags"], anchoring)
        high, low = (
            words.hash(starts, anchoring.window, half).view(np.int64) for half in (0, 1)
        )
        low &= -1 << 128 - _WINDOW_BITS
        order = np.lexsort((low, high))
        rows = words.row[starts[order]]
        hashes = (high[order], low[order])
        is_duplicate = np.empty(len(order), bool)
        first_rows = rows[np.arange(len(rows)) - rank_in_run(*hashes)]
        is_duplicate[order] = (doc_ids[rows] > doc_ids[first_rows]) | ~run_starts(
            *hashes, rows
        )

        duplicates = starts[is_duplicate]
        run_offsets = np.flatnonzero(
            run_starts(duplicates - np.arange(len(duplicates)), words.row[duplicates])
        )
        ones = np.ones(len(starts) - len(duplicates), np.int64)
        zeros = np.zeros(len(run_offsets), np.int64)
        starts = np.concatenate([starts[~is_duplicate], duplicates[run_offsets]])
        yield pa.record_batch(
            {
                "low": np.concatenate([low[~is_duplicate], zeros]),
                "high": np.concatenate([high[~is_duplicate], zeros]),
                "start": words.position[starts],
                "words": np.concatenate(
                    [ones, np.diff(run_offsets, append=len(duplicates))]
                )
                + anchoring.window
                - 1,
                "version": docs["version"].take(words.row[starts]),
                "doc_id": doc_ids[words.row[starts]],
                "settled": np.arange(len(starts)) >= len(ones),
            }
        )


def _salted_hash_window(*hash_columns: str) -> WindowSpec:
    """Return a window spec partitioned by hash, salting ``settled`` rows with ``doc_id`` to limit skew on hot keys."""
    return Window.partitionBy(*hash_columns, when(col("settled"), col("doc_id")))


def _find_shared_anchors(docs: DataFrame, anchoring: AnchorScheme) -> DataFrame:
    """For each ``doc_id``, collect the ``tags`` (truncated hashes) of anchors that also occur in other documents."""
    anchors = docs.select("doc_id", "text").mapInArrow(
        partial(_emit_anchor_rows, anchoring),
        "anchor long, doc_id long, settled boolean",
    )
    shared = anchors.withColumn(
        "holders", count("*").over(_salted_hash_window("anchor"))
    ).filter("settled OR holders > 1")
    tags = shared.select(
        col("anchor").bitwiseAND(_TAG_MASK).cast("int").alias("tag"), "doc_id"
    )
    return (
        tags.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_set("tag").alias("tags"))
    )


def _find_repeated_windows(docs: DataFrame, anchoring: AnchorScheme) -> DataFrame:
    """For each ``doc_id``, collect ``repeats``: the word spans that also occur earlier in the corpus."""
    windows = docs.join(
        _find_shared_anchors(docs, anchoring).hint("merge"), "doc_id", "left"
    ).mapInArrow(
        partial(_emit_window_rows, anchoring),
        "low long, high long, start long, words long, version long, doc_id long, settled boolean",
    )
    with_first_id = windows.withColumn(
        "first_id", F.min("doc_id").over(_salted_hash_window("high", "low"))
    )
    duplicates = with_first_id.filter("settled OR doc_id > first_id").select(
        "start", "words", "version", "doc_id"
    )
    repeats = collect_set(struct("version", "start", "words")).alias("repeats")
    return duplicates.repartition("doc_id").groupBy("doc_id").agg(repeats)


def _merge_spans(repeats: pa.StructArray, text: bytes) -> np.ndarray:
    """Merge the repeated spans of ``text`` into disjoint (start, end) word ranges, with the end exclusive."""
    text_hashes, starts, lengths = (field.to_numpy() for field in repeats.flatten())
    matches_text = text_hashes == xxhash.xxh32_intdigest(text)
    starts, ends = np.sort(starts[matches_text]), np.sort(
        (starts + lengths)[matches_text]
    )
    gap_indices = np.flatnonzero(starts[1:] > ends[:-1])
    return np.column_stack(
        [
            np.append(starts[:1], starts[gap_indices + 1]),
            np.append(ends[gap_indices], ends[-1:]),
        ]
    )


def _remove_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove word spans, keeping the whitespace before or after each interior span, whichever has more newlines."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    parts, cursor = [], 0
    for start, end in spans:
        if start > 0:
            parts.append(text[cursor : word_ends[start - 1]])
        cursor = word_starts[end] if end < len(word_starts) else len(text)
        if start > 0 and end < len(word_starts):
            separators = (
                text[word_ends[start - 1] : word_starts[start]],
                text[word_ends[end - 1] : cursor],
            )
            parts.append(max(separators, key=lambda separator: separator.count(b"\n")))
    return b"".join([*parts, text[cursor:]])


def _remove_repeats(
    text: bytes | None, repeats: pa.StructArray | None
) -> tuple[bytes | None, int, list[tuple]]:
    if not text or repeats is None:
        return text, len((text or b"").split()), []
    spans = _merge_spans(repeats, text)
    return (
        _remove_spans(text, spans),
        len(text.split()),
        list(map(tuple, spans.tolist())),
    )


def _remove_repeats_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    result_type = pa.struct(
        {"text": pa.binary(), "n_words": pa.int64(), "removed_spans": spans_type}
    )
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"].fill_null(b""), _SLICE_BYTES):
            docs = batch[row_slice]
            results = [
                _remove_repeats(text.as_py(), repeats.values)
                for text, repeats in zip(docs["text"], docs["repeats"])
            ]
            yield pa.record_batch(
                {"row": docs["row"], "cut": pa.array(results, result_type)}
            )


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every word covered by a ``window``-word sequence that also starts earlier in the corpus.

    Words are split on ASCII whitespace and matched exactly using 96-bit hashes. "Earlier" means in a document with a
    smaller ``doc_id``, or at a lower position in the same text. Windows are matched against the original input, before
    any removal. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (0-based word positions, end exclusive),
    replacing existing columns with those names. Line breaks in the remaining text are preserved.

    No rows are dropped. Null texts, texts with no repeats, texts shorter than a window and rows with a null id are
    unchanged; a fully removed text becomes an empty string. Rows with the same id are not deduplicated against each
    other, so duplicate rows get the same result. Texts of any length are processed in full, and empty input produces
    empty output.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    enable_worker_idle_timeout(docs.sparkSession)
    rows = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("binary").alias("text"),
        pack_columns(docs, ["text"]),
    )
    result_ddl = (
        "text binary, n_words long, removed_spans array<struct<start long, end long>>"
    )
    schema = StructType([rows.schema["row"]]).add("cut", StructType.fromDDL(result_ddl))
    # Both joins use the same columns and join key, so Spark shuffles the texts only once.
    joined = rows.join(
        _find_repeated_windows(rows, AnchorScheme(window)).hint("merge"),
        "doc_id",
        "left",
    )
    columns = [
        (
            col("cut.text").cast("string")
            if name.lower() == "text"
            else col("row")[name]
        ).alias(name)
        for name in docs.columns
        if name.lower() not in REMOVAL_COLUMNS
    ]
    n_removed = expr(
        "aggregate(cut.removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
    )
    return joined.mapInArrow(_remove_repeats_from_batches, schema).select(
        *columns, "cut.n_words", n_removed, "cut.removed_spans"
    )

"""Line-level document quality scoring with a conditional random field (CRF).

Each non-blank line is classified as good or bad from its own surface features and those of neighbouring lines. A
document's quality is the expected fraction of its characters in good lines. The features use no word lists, so they
generalize across languages that separate words with spaces.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast

from claimspark.arrays import to_arrays, to_matrix
from claimspark.functions.draws import DEFAULT_SEED, RandomColumnGenerator
from claimspark.llm.chain_crf import ChainCrf
from claimspark.llm.columns import sanitize_text
from claimspark.llm.ragged import (
    code_points,
    lengths_to_offsets,
    concat_ranges,
    slices_by_bytes,
)

QUALITY_THRESHOLD = 0.5

LINE_FEATURES = (
    "log_length",
    "log_word_length",
    "capitals",
    "digits",
    "stops",
    "exclamations",
    "symbols",
    "words_after_symbol",
    "capitalized_words",
    "stuttered_words",
    "repeated_words",
    "starts_with_capital",
    "ends_with_stop",
    "repeats_earlier_line",
)

# Each character maps to one shape code, looked up by the character itself or else by its Unicode category.
_SHAPE_OF_CHARACTER = {"\n": "\n", **dict.fromkeys(".,;:?。，", "."), "!": "!"}
_SHAPE_OF_CATEGORY = {"Lu": "A", "Lt": "A", "L": "a", "M": "a", "N": "0"}
_CHAIN_LINES = 16
_SLICE_BYTES = 4 * 2**20


def _get_character_shape(character: str) -> str:
    category = unicodedata.category(character)
    category_shape = _SHAPE_OF_CATEGORY.get(category) or _SHAPE_OF_CATEGORY.get(
        category[0], "#"
    )
    return _SHAPE_OF_CHARACTER.get(
        character, " " if character.isspace() else category_shape
    )


class LineFeatureExtractor:
    """Splits texts into lines and extracts features from each line."""

    @cached_property
    def _marks(self) -> np.ndarray:
        """Shape codes for the Basic Multilingual Plane. Higher code points are clipped to the last entry, a symbol."""
        return np.frombuffer(
            "".join(
                _get_character_shape(chr(point)) for point in range(2**16)
            ).encode(),
            np.uint8,
        )

    def _tally(self, text: str) -> Iterator[tuple]:
        seen = set()
        shapes = self._marks.take(code_points(text), mode="clip").tobytes().split(b"\n")
        for line, shape in zip(text.split("\n"), map(bytes.strip, shapes)):
            if words := line.split():
                char_counts = map(shape.count, b"A0.!#")
                adjacent_repeats = sum(map(eq, words, words[1:]))
                word_counts = (
                    shape.count(b"# "),
                    shape.count(b" A"),
                    adjacent_repeats,
                    len(words) - len(set(words)),
                )
                yield len(shape), len(words), *char_counts, *word_counts, shape[
                    :1
                ] == b"A", shape[-1:] == b".", line in seen
                seen.add(line)

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``LINE_FEATURES`` and length of each non-blank line, and the number of such lines per text."""
        line_stats = [list(self._tally(text.as_py())) for text in texts]
        counts = np.array(
            [line for lines in line_stats for line in lines], float
        ).reshape(-1, len(LINE_FEATURES))
        length, n_words, char_counts, word_counts, flags = np.split(
            counts, [1, 2, 7, 11], axis=1
        )
        features = np.hstack(
            [
                np.log(length),
                np.log(length / n_words),
                char_counts / length,
                word_counts / n_words,
                flags,
            ]
        )
        return (
            features,
            length.ravel(),
            np.array([len(lines) for lines in line_stats], np.int64),
        )


def _extract_labelled_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    extractor = LineFeatureExtractor()
    for batch in batches:
        for chunk in slices_by_bytes(batch["text"], _SLICE_BYTES):
            features, _, line_counts = extractor.measure(batch["text"][chunk])
            line_labels = (
                batch[chunk]
                .select(["draw", "label"])
                .take(np.repeat(np.arange(len(line_counts)), line_counts))
            )
            numbered_lines = line_labels.append_column(
                "line_no",
                pa.array(concat_ranges(np.zeros_like(line_counts), line_counts)),
            )
            yield numbered_lines.append_column("features", to_arrays(features))


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF and its feature standardization parameters."""

    crf: ChainCrf
    center: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_fit_docs: int = 8000,
        max_fit_lines: int = 200_000,
        penalty: float = 1e-4,
        seed: int = DEFAULT_SEED,
    ) -> "QualityModel":
        """Train on the documents that ``labels`` (``doc_id``, ``quality``) marks as good (1) or bad (0).

        Training uses a reproducible random sample of at most ``max_fit_docs`` documents and ``max_fit_lines`` lines.
        Lines inherit their document's label. Documents are concatenated in random order and split into chains, so
        that the CRF also sees transitions between good and bad spans and learns to distinguish them within one text.

        Other labels, including null, are ignored, and a document with conflicting labels is treated as bad. With no
        labelled lines, the model scores every line 0.5.
        """
        sample_key = RandomColumnGenerator("doc_id", seed).bits("quality").alias("draw")
        valid_labels = (
            labels.select("doc_id", "quality")
            .filter("quality IN (0, 1)")
            .join(docs.select("doc_id"), "doc_id", "semi")
        )
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.min("quality").cast("double").alias("label")
        )
        sampled_labels = broadcast(
            doc_labels.select("*", sample_key).orderBy("draw").limit(max_fit_docs)
        )
        texts = (
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .select("draw", "label", sanitize_text().alias("text"))
        )
        lines = texts.mapInArrow(
            _extract_labelled_lines,
            "draw long, label double, line_no long, features array<double>",
        )
        sample = (
            lines.orderBy("draw", "line_no", "features").limit(max_fit_lines).toArrow()
        )

        features = to_matrix(sample["features"]).reshape(-1, len(LINE_FEATURES))
        scaling_input = features if len(features) else np.zeros((1, len(LINE_FEATURES)))
        # Floor the standard deviation so a feature that is nearly constant in the sample cannot dominate at inference.
        mean = scaling_input.mean(axis=0)
        std = np.maximum(scaling_input.std(axis=0), 0.02)
        chain_lengths = np.bincount(np.arange(len(features)) // _CHAIN_LINES)
        crf = ChainCrf.fit(
            (features - mean) / std, chain_lengths, sample["label"].to_numpy(), penalty
        )
        return cls(crf, mean, std)

    def _judge(
        self, extractor: LineFeatureExtractor, texts: pa.Array
    ) -> pa.StructArray:
        features, lengths, line_counts = extractor.measure(texts)
        good_probs = self.crf.marginals(
            (features - self.center) / self.spread, line_counts
        )
        doc_indices = np.repeat(np.arange(len(line_counts)), line_counts)
        doc_lengths = np.maximum(np.bincount(doc_indices, lengths, len(line_counts)), 1)
        scores = (
            np.bincount(doc_indices, good_probs * lengths, len(line_counts))
            / doc_lengths
        )
        line_scores = pa.ListArray.from_arrays(
            lengths_to_offsets(line_counts).astype(np.int32), good_probs
        )
        return pa.StructArray.from_arrays(
            [scores, line_scores], ["score", "line_scores"]
        )

    def _judgement(self) -> Column:
        @arrow_udf("score double, line_scores array<double>")
        def score_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = LineFeatureExtractor()
            for texts in batches:
                chunks = slices_by_bytes(texts, _SLICE_BYTES)
                yield pa.concat_arrays(
                    [self._judge(extractor, texts[chunk]) for chunk in chunks]
                )

        return score_lines(sanitize_text())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``line_scores``, the probability that each non-blank line is good.

        The score is the length-weighted mean of the line scores over the whole text. It depends only on the text, so
        duplicate rows get the same score. Null, empty and blank texts have no good lines and score 0. Existing columns
        with the same names are replaced. No shuffle is required.
        """
        prediction = self._judgement()
        return docs.withColumns(
            {name: prediction[name] for name in ("score", "line_scores")}
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        return docs.filter(self._judgement()["score"] >= threshold)

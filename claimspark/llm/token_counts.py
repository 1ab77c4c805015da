"""Exact token counts for every prefix of a text, for truncation and token budgeting without re-encoding.

Truncating a text changes its final tokens, so a prefix's count cannot be derived from the full text's tokens, and it
may even decrease as the prefix grows. ``with_prefix_counts`` computes and stores all counts in one pass. The other
functions read only the stored counts and need no vocabulary.
"""

import re
from array import array
from functools import cached_property, lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, substring
from tokenizers.pre_tokenizers import ByteLevel

from claimspark.llm.columns import sanitize_text
from claimspark.llm.sharing import share
from claimspark.llm.vocabulary import LATIN_LETTERS, SPACES, Vocabulary, byte_alphabet

TOKEN_STEPS_COLUMN = "token_steps"

_NUM_BYTE_TOKENS = 256
_PAIR_CACHE_SIZE = 2**17
_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_LENGTH = 32

_SINGLE_PIECE_PATTERN = re.compile(f" ?[{LATIN_LETTERS}]+")
_LEADING_SPACES = re.compile(f"[{SPACES}]*")
# Each is a single pre-token, but splits into an apostrophe and a letter when its last letter is truncated.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


class _BpeMerges:
    """A byte-level BPE merge table. Token ids follow merge rank: byte tokens first, then one token per merge."""

    def __init__(self, merges: list):
        token_ids = byte_alphabet()
        self.merged = {}
        self.right_part = [0] * _NUM_BYTE_TOKENS
        self.length = [1] * _NUM_BYTE_TOKENS
        for token, merge in enumerate(merges, _NUM_BYTE_TOKENS):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    "Prefix counts need every token to be merged once, from tokens made before it"
                )
            self.merged[token_ids[left], token_ids[right]] = token_ids[left + right] = (
                token
            )
            self.right_part.append(token_ids[right])
            self.length.append(len(left + right))

    def _merge_leftwards(self, left_token: int, token: int) -> int | None:
        """Return the token that ``token`` merges into when appended to a text ending in ``left_token``, if any.

        Before ``left_token`` was formed, ``token`` was adjacent to its right child, and before that to that child's
        right child. It merges with the earliest of these whose merge with ``token`` ranks before the merge into its
        own parent.
        """
        best_merge, parent_rank = None, len(self.length)
        while True:
            merged = self.merged.get((left_token, token), parent_rank)
            if merged < parent_rank:
                best_merge = merged
            if left_token < _NUM_BYTE_TOKENS:
                return best_merge
            parent_rank = left_token
            left_token = self.right_part[left_token]

    @cached_property
    def _grow(self):
        return lru_cache(_PAIR_CACHE_SIZE)(self._merge_leftwards)

    def prefix_counts(self, piece: str) -> list[int]:
        """Return the token counts of ``piece[:0]``, ``piece[:1]`` and so on, using dynamic programming over its bytes.

        Dropping the last token of an encoding gives the encoding of a shorter prefix, so it is enough to derive each
        prefix's last token from those of the shorter prefixes.
        """
        data = piece.encode()
        merge_left = self._grow
        token_lengths = self.length
        last_tokens, counts = [0], [0]
        for end, token in enumerate(data, 1):
            start = end - 1
            while start and (merged := merge_left(last_tokens[start], token)):
                token, start = merged, end - token_lengths[merged]
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        if len(data) == len(piece):
            return counts
        return [
            counts[end]
            for end in accumulate(map(len, map(str.encode, piece)), initial=0)
        ]


class _TokenDeltaCache(dict):
    """A bounded cache that maps each word to its per-character token count deltas, computed on demand."""

    def __init__(self, vocabulary: Vocabulary):
        spec = vocabulary.spec
        unsupported_options = (
            "ignore_merges",
            "end_of_word_suffix",
            "continuing_subword_prefix",
        )
        if not vocabulary.keeps_spaces or any(
            map(spec["model"].get, unsupported_options)
        ):
            raise ValueError("Prefix counts need a plain byte-level BPE vocabulary")
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.merges = _BpeMerges(spec["model"]["merges"])
        self.splitter = ByteLevel(add_prefix_space=False)

    def _ordinary_counts(self, word: str) -> list[int]:
        counts = [0]
        for _, (start, end) in self.splitter.pre_tokenize_str(word):
            piece_counts = self.merges.prefix_counts(word[start:end])
            if word[start:end] in _LONG_CONTRACTIONS:
                piece_counts[2] = 2
            counts += [counts[start] + count for count in piece_counts[1:]]
        # The pre-tokenizer splits off the last whitespace character when more text follows, but trailing whitespace
        # is a single pre-token.
        spaces = _LEADING_SPACES.match(word).group()
        counts[: len(spaces) + 1] = self.merges.prefix_counts(spaces)
        return counts

    def _counts(self, word: str) -> list[int]:
        if _SINGLE_PIECE_PATTERN.fullmatch(word):
            return self.merges.prefix_counts(word)
        counts, offset = [0], 0
        # An incomplete special token is tokenized as ordinary text.
        for match in self.special.finditer(word):
            counts += [
                counts[offset] + count
                for count in self._ordinary_counts(word[offset : match.end() - 1])[1:]
            ]
            counts.append(counts[match.start()] + 1)
            offset = match.end()
        return counts + [
            counts[offset] + count for count in self._ordinary_counts(word[offset:])[1:]
        ]

    def __missing__(self, word: str) -> bytes:
        counts = self._counts(word)
        deltas = array("h", map(sub, counts[1:], counts)).tobytes()
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = deltas
        return deltas


def with_prefix_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_steps``: one 16-bit token count delta per character of ``text``.

    The sum of the first n deltas is the number of tokens that the ``tokenizers`` library produces for the first n
    characters, without adding special tokens. A special token's string inside a text counts as one token. A null or
    empty text has no deltas. Each row is processed independently and in full, regardless of length, with no shuffle.
    """
    vocabulary = Vocabulary.load(tokenizer_file)
    word_pattern = re.compile(vocabulary.word_pattern)
    broadcast_cache = share(docs.sparkSession, _TokenDeltaCache(vocabulary))

    @arrow_udf("binary")
    def compute_token_deltas(texts: pa.Array) -> pa.Array:
        get_deltas = broadcast_cache.value.__getitem__
        return pa.array(
            [
                b"".join(map(get_deltas, word_pattern.findall(text.as_py())))
                for text in texts
            ],
            pa.binary(),
        )

    return docs.withColumn(TOKEN_STEPS_COLUMN, compute_token_deltas(sanitize_text()))


def prefix_counts(deltas: bytes | None) -> np.ndarray:
    """Decode a ``token_steps`` value into the token counts of the first 0, 1, 2, ... characters."""
    return np.cumulative_sum(
        np.frombuffer(deltas or b"", np.int16), dtype=np.int64, include_initial=True
    )


def count_prefix_tokens(n_chars: Column | int) -> Column:
    """Count the tokens in the first ``n_chars`` characters, or in the full text if that is null or past the end."""

    @arrow_udf("long")
    def count_prefix(token_deltas: pa.Array, lengths: pa.Array) -> pa.Array:
        ends = [
            None if length is None else max(length, 0) + 1
            for length in lengths.to_pylist()
        ]
        return pa.array(
            [
                prefix_counts(deltas.as_py())[:end][-1]
                for deltas, end in zip(token_deltas, ends)
            ],
            pa.int64(),
        )

    return count_prefix(TOKEN_STEPS_COLUMN, lit(n_chars))


def with_budget_fit(counted_docs: DataFrame, budget: Column | int) -> DataFrame:
    """Add ``n_tokens``, plus ``fit_chars`` and ``fit_tokens`` for the longest prefix of at most ``budget`` tokens.

    The budget may vary by row. A null budget means no limit, and a negative budget is treated as 0.
    """
    field_names = ("n_tokens", "fit_chars", "fit_tokens")

    @arrow_udf(", ".join(f"{name} long" for name in field_names))
    def fit_budget(token_deltas: pa.Array, budgets: pa.Array) -> pa.Array:
        results = np.zeros((len(field_names), len(token_deltas)), np.int64)
        for row, (deltas, limit) in enumerate(zip(token_deltas, budgets.to_pylist())):
            counts = prefix_counts(deltas.as_py())
            n_chars = (
                len(counts) - 1
                if limit is None
                else np.flatnonzero(counts <= max(limit, 0))[-1]
            )
            results[:, row] = counts[-1], n_chars, counts[n_chars]
        return pa.StructArray.from_arrays(list(results), field_names)

    budget_fit = fit_budget(TOKEN_STEPS_COLUMN, lit(budget))
    return counted_docs.withColumns({name: budget_fit[name] for name in field_names})


def truncate_to_budget(counted_docs: DataFrame, budget: Column | int) -> DataFrame:
    """Apply ``with_budget_fit`` and truncate ``text`` and ``token_steps`` to fit the budget. Null texts stay null."""
    n_chars = col("fit_chars").cast("int")
    truncated = {
        "text": substring("text", 1, n_chars),
        TOKEN_STEPS_COLUMN: substring(TOKEN_STEPS_COLUMN, 1, 2 * n_chars),
    }
    return with_budget_fit(counted_docs, budget).withColumns(truncated)

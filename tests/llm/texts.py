"""Synthetic texts for the corpus tests, including deliberately malformed ones."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

SYLLABLES = "ka lo mi ren tu sha ve or an de is po el un é ü".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "word",
    "we'll say they're WE'VE it's o'clock ''ll 'l",
    "two  spaces,   three\n\n\nlines \n and trailing   ",
    "a<|endoftext|>b  <|endoftext|> <|endoftext <|startoftext|>!<|ENDOFTEXT|><|endoftext|><|endoftext|>",
    "ΟΔΥΣΣΕΥΣ İ. ǅ ß cafe\N{COMBINING ACUTE ACCENT}. a<\N{COMBINING LONG SOLIDUS OVERLAY}b µ! ª.",
    "日本語のテキスト。 🙂👍🏽 ٣٤ ½ 12345 \x00\x1c\x1f\x7f",
    "no\N{NO-BREAK SPACE}break\x85next\N{LINE SEPARATOR} \N{IDEOGRAPHIC SPACE}x\N{MONGOLIAN VOWEL SEPARATOR} y",
    "a" * 70 + "-" * 70 + "0" * 40,
]

# Column names that conflict with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "copies",
    "identity",
    "draw",
    "bucket",
    "size",
    "at",
    "id",
    "ids",
    "position",
    "a.b",
)


def generate_prose(seed: int, words: int) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng, parts = random.Random(seed), []
    for i in range(words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        suffix = (
            "."
            if i == words - 1
            else rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 8, 4])[0]
        )
        parts.append(
            (word.capitalize() if not parts or "." in parts[-1] else word) + suffix
        )
    return "".join(parts)


def generate_fuzz_texts(count: int, num_fragments: int) -> list[str]:
    """Generate random strings from fragments that tokenizers treat specially."""
    fragments = [
        *"aeslrvt'.!<|>0 \n\té日🙂",
        "  ",
        "'ll",
        "'re",
        "<|endoftext|>",
        " the",
        "\xa0",
        "İ",
    ]
    rng = random.Random(count)
    return [
        "".join(
            rng.choices([*fragments, "\N{COMBINING ACUTE ACCENT}"], k=num_fragments)
        )
        for _ in range(count)
    ]


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, numbered from 0 unless ``ids`` is given."""
    return create_df(
        spark,
        enumerate(texts) if ids is None else zip(ids, texts),
        "doc_id long, text string",
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``output_columns``, each with its own name as a literal value."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns))
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    """Assert that ``rows`` is non-empty and all ``CONFLICTING_COLUMNS`` values are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )

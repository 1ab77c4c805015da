"""BPE vocabularies in the ``tokenizers`` JSON format, and patterns for safely splitting text into words."""

import json
import os
import re
import string
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Regex character classes that behave the same in Java and Python. The first is Unicode's White_Space property.
SPACES = r"\t\n\x0b\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = "".join("\\" + char for char in string.punctuation)

# The split pattern and normalizers of vocabularies that use end-of-word markers and drop whitespace.
_WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of a byte-level vocabulary.

    Visible Latin-1 characters map to their own byte values. The remaining bytes use characters starting at U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    visible = {chr(byte): byte for byte in range(256) if byte not in remapped_bytes}
    return visible | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped_bytes)
    }


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _is_single_word_token(added: dict) -> bool:
    has_match_options = any(
        added[option] for option in ("single_word", "lstrip", "rstrip", "normalized")
    )
    return (
        not has_match_options
        and re.fullmatch(f"[{_PUNCTUATION}][^{SPACES}]*", added["content"]) is not None
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition: byte-level BPE, which preserves whitespace, or end-of-word BPE, which drops it."""

    source: str
    keeps_spaces: bool

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file, resolving relative paths against the ``TOKENIZER_DIR`` environment variable.

        Raises ``ValueError`` if splitting text with ``word_pattern`` could change the tokenizer's output.
        """
        source = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_text(
            encoding="utf-8"
        )
        spec = json.loads(source)
        normalizers = _get_component_steps(spec["normalizer"], "normalizers")
        splitter, *extra_steps = _get_component_steps(
            spec["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        is_byte_level = bool(
            splitter.get("use_regex")
            and not (splitter["add_prefix_space"] or extra_steps or normalizers)
        )
        is_end_of_word = (
            splitter.get("pattern") == {"Regex": _WORD_END_SPLIT}
            and (splitter["behavior"], splitter["invert"]) == ("Removed", True)
            and all(step in _WORD_END_NORMALIZERS for step in normalizers)
        )
        is_plain_bpe = spec["model"]["type"] == "BPE" and not spec["model"]["dropout"]
        if not (
            is_plain_bpe
            and (is_byte_level or is_end_of_word)
            and all(map(_is_single_word_token, spec["added_tokens"]))
        ):
            raise ValueError(
                f"{path} is not a BPE vocabulary whose texts can be encoded word by word"
            )
        return cls(source, is_byte_level)

    @property
    def spec(self) -> dict:
        """The parsed tokenizer JSON."""
        return json.loads(self.source)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The ``Tokenizer`` instance, built lazily once per process."""
        tokenizer = Tokenizer.from_str(self.source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def word_pattern(self) -> str:
        """A regex matching words whose concatenated tokens equal the tokens of the full text.

        A word ends before whitespace, or between Latin letters and ASCII punctuation. No token or
        normalization spans either boundary, in any version of Unicode.
        """
        latin_word = f"[{LATIN_LETTERS}]++(?=[ {_PUNCTUATION}])"
        if self.keeps_spaces:
            return f"[{SPACES}]*+(?:{latin_word}|[^{SPACES}]++)|[{SPACES}]++"
        return rf"{latin_word}|[^ \t\n\r]++"

"""Text corpus preprocessing for language-model training.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise, null text
is treated as empty, texts are never truncated, empty input produces an empty result, and other columns pass through,
except that an output column replaces an input column of the same name.

Nothing outside this subpackage imports it.
"""

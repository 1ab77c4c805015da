"""Strict parsing of individual CSV lines.

``from_csv`` silently repairs malformed quoting and pads short lines, and requires one schema for all rows.
These expressions let callers detect both problems and parse each line using the header of its source file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_NUMBER_PATTERNS = {
    LongType(): r"\A-?[0-9]++\z",
    DoubleType(): r"\A-?[0-9]++(?:\.[0-9]++)?\z",
}


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, transform(fields, _unquote)
    )


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, or return null. Numbers must be plain digits with no surrounding whitespace."""
    value = text.try_cast(data_type)
    return (
        when(text.rlike(_NUMBER_PATTERNS[data_type]), value)
        if data_type in _NUMBER_PATTERNS
        else value
    )

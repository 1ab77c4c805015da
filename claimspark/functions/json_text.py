"""Strict parsing of JSON request bodies."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_END_SENTINEL = "_end_of_body"


def parse_object(body: Column, keys: Sequence[str]) -> Column:
    """Parse ``keys`` into a struct of strings, or return null unless ``body`` is exactly one JSON object.

    ``from_json`` ignores content after the first value. To detect it, the body is wrapped in an array followed by a
    sentinel containing the body's hash. The sentinel is the second element only if there is no trailing content.
    """
    body_hash = xxhash64(body).cast("string")
    wrapped = concat(
        lit('{"items":['), body, lit(f',{{"{_END_SENTINEL}":"'), body_hash, lit('"}]}')
    )
    item_schema = StructType(
        [StructField(key, StringType()) for key in (*keys, _END_SENTINEL)]
    )
    schema = (
        StructType().add("items", ArrayType(item_schema)).add("broken", StringType())
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        payload, sentinel = (get(parsed["items"], index) for index in (0, 1))
        return when(
            parsed["broken"].isNull() & (sentinel[_END_SENTINEL] == body_hash), payload
        )

    # Transforming a single-element array binds the result to a lambda variable, so the JSON is parsed only once.
    return transform(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_if_valid
    )[0]


def parse_finite_number(text: Column) -> Column:
    """Parse a JSON number as a double, or return null on invalid syntax or overflow."""
    value = text.try_cast("double")
    return when(text.rlike(_JSON_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)

"""Convert boolean conditions to arrays of flag names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, when


def collect_flag_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, in order. Unlike ``array_compact``, this supports codegen."""
    return array_remove(
        array([when(cond, name).otherwise("") for name, cond in conditions.items()]), ""
    )

"""Deduplication of rows that were delivered more than once."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp


def drop_duplicate_deliveries(
    df: DataFrame, key: Sequence[str], state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by ``key``. Rows with the same key must be identical.

    By default, streaming state is retained indefinitely, so duplicates are detected however late they arrive. There
    are two ways to bound it. With ``state_ttl``, such as "7 days", a key expires that long after arrival: no rows
    are lost, but later duplicates pass through. With a watermark on a timestamp in ``key``, late rows are dropped.
    """
    if not df.isStreaming:
        return df.dropDuplicates(list(key))
    locally_deduplicated = _deduplicate_arrow_batches(df, list(key))
    if state_ttl is None:
        return locally_deduplicated.dropDuplicates(list(key))
    watermarked = locally_deduplicated.withColumn(
        "_arrived", current_timestamp()
    ).withWatermark("_arrived", state_ttl)
    return watermarked.dropDuplicatesWithinWatermark(list(key)).drop("_arrived")


def _deduplicate_arrow_batches(stream: DataFrame, key: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Spark deduplicates map-side for batch queries but not for streams, where a row stuck in a retry loop would
    otherwise cause skew by sending all its duplicates to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_occurrences = keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_occurrences["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate, stream.schema)

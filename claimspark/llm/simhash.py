"""Near-duplicate document detection using SimHash (Charikar, 2002) and exact vantage-point tree search."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)

from claimspark.arrays import get_row_slices
from claimspark.llm.columns import pack_columns
from claimspark.llm.groups import connected_components, with_group_minimum
from claimspark.llm.vantage_trees import BITS, SHARD_SIZE, find_hamming_links
from claimspark.operators.joins import salt_from_key
from claimspark.operators.ordering import top_k_per_group
from claimspark.sources.workspace import snapshot

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_WORKING_BITS = 2**24


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for row_slice in get_row_slices(len(hashes), BITS, _WORKING_BITS):
        bit_counts += (
            np.unpackbits(hashes[row_slice].view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of ``text`` as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicate shingles. Words are
    split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle. Returns 0 if the text is null or has no words.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _simhash(value.as_py() or b"", shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return compute_fingerprints(text.cast("binary"))


def _with_root(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Add ``root``, the connected component's representative fingerprint. Input fingerprints must be distinct."""
    fingerprints = snapshot(fingerprints)
    roots = connected_components(
        find_hamming_links(fingerprints, max_distance, shard_size)
    )
    joined = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. The search is exact and runs once
    per distinct fingerprint. Null, empty and blank texts have fingerprint 0, which gets no special handling. Duplicate
    rows are preserved, and rows that share an id are fingerprinted independently. ``component_id`` is null if every id
    in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = snapshot(
        docs.select("doc_id", simhash(col("text"), shingle_words).alias("fingerprint"))
    )
    salted = fingerprints.withColumn("salt", salt_from_key("doc_id"))
    distinct = salted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), collect_set("salt").alias("salts")
    )
    labeled = with_group_minimum(
        _with_root(distinct, max_distance, shard_size),
        "root",
        "first_id",
        "component_id",
    )
    components = labeled.select(
        "fingerprint", explode("salts").alias("salt"), "component_id"
    )
    return salted.join(components, ["fingerprint", "salt"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per component (see ``near_duplicate_components``), with its columns unchanged.

    The row with the smallest id is kept, with null ids ordered last. Exact duplicates collapse to one row.
    """
    key_exprs = {
        "no_id": isnull("doc_id"),
        "id": coalesce("doc_id", lit(0)),
        "text_hash": xxhash64("text"),
    }
    keys = [expr.alias(name) for name, expr in key_exprs.items()]
    fingerprints = docs.select(
        struct(*keys).alias("identity"),
        simhash(col("text"), shingle_words).alias("fingerprint"),
    )
    min_key = F.min("identity").alias("identity")
    canonical_keys = (
        _with_root(
            fingerprints.groupBy("fingerprint").agg(min_key), max_distance, shard_size
        )
        .groupBy("root")
        .agg(min_key)
    )
    rows = docs.select(
        *keys,
        pack_columns(docs),
        pack_columns(docs, ["text"]).cast("string").alias("rest")
    )
    # The deduplication and the join use the same keys, so the texts are shuffled only once.
    distinct_rows = top_k_per_group(rows, list(key_exprs), ["rest"], 1, "copy")
    return distinct_rows.join(
        canonical_keys.select("identity.*"), list(key_exprs)
    ).select("row.*")

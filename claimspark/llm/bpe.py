"""BPE encoding with a lookup table of distinct words, and decoding with a lookup table of token pieces.

Spark splits the texts into words, each distinct word is encoded once, and its ids are joined back by position. Word
frequencies are extremely skewed, so the table has two parts. A bounded number of common words is broadcast for a
map-side join. The remaining words, none of which can be a hot key, go through a shuffle join. Each document is
shuffled as a packed sequence of word ranks (the ``outline`` column), which takes about two bytes per word.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    explode_outer,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimspark.functions.draws import DEFAULT_SEED
from claimspark.functions.sizes import quoted_col
from claimspark.llm.columns import pack_columns, sanitize_text
from claimspark.llm.ragged import code_points, lengths_to_offsets, slices_by_bytes
from claimspark.llm.sharing import (
    enable_worker_idle_timeout,
    share,
    limit_arrow_batch_size,
)
from claimspark.llm.vocabulary import Vocabulary, byte_alphabet

TOKEN_COLUMNS = ("token_ids", "token_bytes")
MAX_COMMON_WORDS = 2**19

_MAX_COMMON_WORD_BYTES = 32
_SAMPLE_FRACTION = 0.2
_MAX_SAMPLED_DOCS = 50_000
_SLICE_BYTES = 2**19
_RARE_WORD_RANK = 0
_TEXT_KEY = ["text_hash", "id"]


def _with_word_ids(words: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Add the token ``ids`` of each ``word``, encoding every distinct word once.

    This acts as a sort-merge join with the table of distinct words, where each task builds its partition of that table
    on the fly. The words are thus shuffled once, instead of once for the table and twice for the join.
    """

    @arrow_udf("array<int>")
    def encode_sorted_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = vocabulary.value.tokenizer
        # The input is sorted, so one cache entry is enough for a word whose rows span a batch boundary.
        encode_word = lru_cache(1)(
            lambda word: tokenizer.encode(word, add_special_tokens=False).ids
        )
        for dict_array in map(pc.dictionary_encode, batches):
            ids_lookup = pa.array(
                list(map(encode_word, dict_array.dictionary.to_pylist())),
                pa.list_(pa.int32()),
            )
            yield ids_lookup.take(dict_array.indices)

    return (
        words.repartition("word")
        .sortWithinPartitions("word")
        .withColumn("ids", encode_sorted_words("word"))
    )


def _build_common_word_table(
    texts_df: DataFrame, words: Column, vocabulary: Broadcast, limit: int
) -> pa.Table:
    """Build the lookup table of the most frequent short words, in descending order of frequency.

    Frequencies come from a sample of 20% of the documents, capped at about 50,000. The sample only determines which
    join supplies a word's ids, and does not affect the result.
    """
    sample_df = texts_df.sample(
        min(_SAMPLE_FRACTION, _MAX_SAMPLED_DOCS / max(texts_df.count(), 1)),
        DEFAULT_SEED,
    )
    words_df = sample_df.select(explode(words).alias("word")).filter(
        octet_length("word") <= _MAX_COMMON_WORD_BYTES
    )
    top_words_df = (
        words_df.groupBy("word")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), "word")
        .limit(limit)
    )
    table = _with_word_ids(top_words_df, vocabulary).toArrow()
    return (
        table.sort_by([("count", "descending")])
        .select(["word", "ids"])
        .combine_chunks()
    )


def _pack_ranks(ranks: np.ndarray) -> bytes:
    """Pack ranks using UTF-8 as a variable-length integer encoding, so the most frequent words take a single byte."""
    return (
        ranks.astype("<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
        .encode("utf-8", "surrogatepass")
    )


def _unpack_ranks(packed_ranks: bytes) -> np.ndarray:
    return code_points(packed_ranks.decode("utf-8", "surrogatepass"))


def _match_common_words(words: Column, common: Broadcast) -> Column:
    """Return a struct of ``outline`` (each word's packed rank in ``common``) and ``rare`` (other words, in order)."""

    @arrow_udf("outline binary, rare array<string>")
    def match_common(word_lists: pa.Array) -> pa.Array:
        flat_words = word_lists.flatten()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        indices = (
            pc.index_in(flat_words, common.value["word"])
            .fill_null(_RARE_WORD_RANK - 1)
            .to_numpy()
        )
        rare_idx = np.flatnonzero(indices < 0)
        packed_ranks = pa.array(
            [_pack_ranks(indices[start:end] + 1) for start, end in pairwise(offsets)],
            pa.binary(),
        )
        rare_words = pa.ListArray.from_arrays(
            rare_idx.searchsorted(offsets).astype(np.int32), flat_words.take(rare_idx)
        )
        return pa.StructArray.from_arrays(
            [packed_ranks, rare_words], ["outline", "rare"]
        )

    return match_common(words)


def _encode_rare_words(matched_df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Collect the token ids of each text's rare words into ``rare_ids``, ordered by position."""
    # An inner explode would make Spark evaluate the matching UDF twice, once just to filter out empty arrays.
    words_df = matched_df.select(
        posexplode_outer("match.rare").alias("position", "word"), *_TEXT_KEY
    )
    encoded_df = (
        _with_word_ids(words_df.filter("word IS NOT NULL"), vocabulary)
        .drop("word")
        .repartition(*_TEXT_KEY)
    )
    sorted_by_position = sort_array(collect_set(struct("position", "ids")))
    return encoded_df.groupBy(*_TEXT_KEY).agg(
        sorted_by_position["ids"].alias("rare_ids")
    )


def _assemble_token_ids(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ids_type = pa.list_(pa.int32())
    common_ids = common.value["ids"].combine_chunks().cast(ids_type)
    for batch in batches:
        for row_slice in slices_by_bytes(batch["outline"], _SLICE_BYTES):
            docs = batch[row_slice]
            ranks = [
                _unpack_ranks(packed_ranks)
                for packed_ranks in docs["outline"].to_pylist()
            ]
            indices = np.concatenate(ranks).astype(np.int64) - 1
            rare_ids = docs["rare_ids"].flatten().cast(ids_type)
            indices[indices < 0] = len(common_ids) + np.arange(len(rare_ids))
            word_ids = pa.concat_arrays([common_ids, rare_ids]).take(indices)
            ids, offsets = (
                word_ids.flatten(),
                word_ids.offsets.to_numpy()[lengths_to_offsets(list(map(len, ranks)))],
            )
            ids_uint32 = ids.to_numpy().astype("<u4")
            token_bytes = pa.array(
                [ids_uint32[start:end].tobytes() for start, end in pairwise(offsets)],
                pa.binary(),
            )
            columns = [docs["row"], pa.ListArray.from_arrays(offsets, ids), token_bytes]
            yield pa.record_batch(columns, ["row", *TOKEN_COLUMNS])


def encode(
    docs: DataFrame, tokenizer_file: str, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``token_bytes`` (the same ids as little-endian 32-bit integers).

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding. A special token's
    string inside a text is encoded as that token. At most ``max_common_words`` words of up to 32 bytes are broadcast.

    Returns one row per input row, even if its ``doc_id`` is null or duplicated. A null or empty text has no tokens,
    texts of any length are encoded in full, and output columns replace input columns of the same name.
    """
    sc = docs.sparkSession.sparkContext
    vocabulary = Vocabulary.load(tokenizer_file)
    limit_arrow_batch_size(docs.sparkSession)
    enable_worker_idle_timeout(docs.sparkSession)
    vocab_bc = share(docs.sparkSession, vocabulary)
    texts_df = docs.select(
        pack_columns(docs, ["text", *TOKEN_COLUMNS]),
        sanitize_text().alias("text"),
        xxhash64("text").alias("text_hash"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
    )
    words = regexp_extract_all("text", lit(vocabulary.word_pattern), 0)
    common = sc.broadcast(
        _build_common_word_table(
            texts_df, words, vocab_bc, min(max_common_words, MAX_COMMON_WORDS)
        )
    )
    matched_df = texts_df.withColumn("match", _match_common_words(words, common))
    ranks_df = matched_df.select(*_TEXT_KEY, "row", "match.outline")
    joined_df = ranks_df.join(
        _encode_rare_words(matched_df, vocab_bc).hint("merge"), _TEXT_KEY, "left"
    ).drop(*_TEXT_KEY)
    schema = StructType(
        [
            texts_df.schema["row"],
            *StructType.fromDDL("token_ids array<int>, token_bytes binary"),
        ]
    )
    return joined_df.mapInArrow(partial(_assemble_token_ids, common), schema).select(
        "row.*", *TOKEN_COLUMNS
    )


def _build_piece_table(
    spark: SparkSession, vocabulary: Vocabulary
) -> tuple[DataFrame, bytes]:
    """Return the lookup table from ``token_id`` to ``piece``, and the separator that prefixes each piece."""
    tokens = vocabulary.tokenizer.get_vocab()
    decoder = vocabulary.spec["decoder"]
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"The decoder {decoder['type']} is not supported")
    alphabet, separator = (byte_alphabet(), b"") if decoder else ({}, b" ")

    def to_piece(token: str) -> bytes:
        return separator + (
            bytes(map(alphabet.get, token))
            if alphabet.keys() >= set(token)
            else token.encode()
        )

    table = pa.table(
        {
            "token_id": pa.array(tokens.values(), pa.int32()),
            "piece": list(map(to_piece, tokens)),
        }
    )
    return spark.createDataFrame(table), separator


def _lay_out_pieces(
    separator: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reassemble texts from their token pieces.

    Each text has one input row per distinct id, in order of first occurrence, followed by a sentinel row that holds
    its ``ids`` and passthrough columns.
    """
    pending_pieces = []
    for batch in batches:
        pieces = batch["piece"]
        sentinel_idx = np.flatnonzero(batch["ids"].is_valid())
        sentinel_rows = batch.take(sentinel_idx)
        offsets = [0, *(sentinel_idx + 1)]
        texts = []
        for ids, (start, end) in zip(sentinel_rows["ids"], pairwise(offsets)):
            indices = ids.values.drop_null().dictionary_encode().indices
            ordered = pa.concat_arrays([*pending_pieces, pieces[start:end]]).take(
                indices
            )
            text_bytes = pc.binary_join(
                pa.ListArray.from_arrays([0, len(indices)], ordered), pa.scalar(b"")
            )[0].as_py()
            texts.append(text_bytes.removeprefix(separator).decode(errors="replace"))
            pending_pieces = []
        pending_pieces.append(pieces[offsets[-1] :])
        if texts:
            yield sentinel_rows.drop_columns(["piece", "ids"]).append_column(
                "text", pa.array(texts, pa.string())
            )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``token_ids`` with the ``text`` that the ``tokenizers`` library decodes, special tokens included.

    Each text's distinct ids are joined to the vocabulary. The broadcast join preserves row order, so the pieces are
    reassembled by position without a shuffle. Null and unknown ids are skipped, and a row without ids decodes to an
    empty string. Returns one row per input row, with ``text`` as the last column, replacing any existing one. A
    byte-level vocabulary restores the original text; one without a decoder separates pieces with spaces.
    """
    enable_worker_idle_timeout(encoded_df.sparkSession)
    pieces_df, separator = _build_piece_table(
        encoded_df.sparkSession, Vocabulary.load(tokenizer_file)
    )
    passthrough_cols = encoded_df.drop("token_ids", "text").columns
    aliases = [f"other_{i}" for i in range(len(passthrough_cols))]
    ids = coalesce("token_ids", array())
    docs = encoded_df.select(
        *(
            quoted_col(name).alias(alias)
            for name, alias in zip(passthrough_cols, aliases)
        ),
        ids.alias("ids"),
        # Append a null sentinel to mark the end of each text, even one without tokens.
        concat(array_except(ids, array(lit(None))), array(lit(None))).alias("wanted"),
    )
    tokens_df = docs.select(*aliases, "ids", explode_outer("wanted").alias("token_id"))
    # Avoid packing the columns into a struct: Spark checks the Arrow batch size after every row, which is slow
    # for structs.
    joined_df = tokens_df.join(broadcast(pieces_df), "token_id", "left").select(
        *(
            when(isnull("token_id"), col(name)).alias(name)
            for name in [*aliases, "ids"]
        ),
        coalesce("piece", lit(b"")).alias("piece"),
    )
    schema = StructType([joined_df.schema[name] for name in aliases]).add(
        "text", "string"
    )
    return joined_df.mapInArrow(partial(_lay_out_pieces, separator), schema).toDF(
        *passthrough_cols, "text"
    )

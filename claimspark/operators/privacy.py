"""PII removal and masking. Every operator works row by row and supports streaming DataFrames.

Salts and secrets appear as literals in the query plan. If plans are logged, redact them with
``spark.sql.redaction.string.regex``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    log1p,
    nanvl,
    sha2,
    signum,
    substring,
    when,
)

DIRECT_IDENTIFIERS = ("customer_name", "email")
MASK_LENGTH = 10

_NOISE_HEX_DIGITS = 13


def drop_identifiers(
    df: DataFrame, columns: Sequence[str] = DIRECT_IDENTIFIERS
) -> DataFrame:
    """Drop direct identifier columns. Missing columns are ignored."""
    return df.drop(*columns)


def pseudonymize(df: DataFrame, salt: str, column: str = "ip_address") -> DataFrame:
    """Replace ``column`` with ``<column>_hash``, the SHA-256 of its value followed by the salt.

    Null and empty values map to null, so that unrelated people do not share a pseudonym.
    """
    if not salt:
        raise ValueError(
            "A salt is required: unsalted addresses can be recovered by trying them all."
        )
    value = col(column).cast("string")
    pseudonym = when(value != "", sha2(concat(value, lit(salt)), 256))
    return df.withColumn(f"{column}_hash", pseudonym).drop(column)


def _keyed_uniform(key: str, secret: str) -> Column:
    """Hash ``key`` to a uniform value in (0, 1). The hash is cryptographic, so known values do not reveal others."""
    digest = sha2(concat(lit(f"{secret}:"), col(key).cast("string")), 256)
    hash_value = conv(substring(digest, 1, _NOISE_HEX_DIGITS), 16, 10).cast("long")
    return (hash_value + 0.5) / 16.0**_NOISE_HEX_DIGITS


def laplace_noise(
    df: DataFrame,
    column: str,
    key: str,
    secret: str,
    epsilon: float = 1.0,
    sensitivity: float = 1.0,
) -> DataFrame:
    """Add Laplace noise of scale ``sensitivity / epsilon`` to ``column``. Null and NaN map to null.

    The noise is deterministic given the secret and the row's ``key``, so it cannot be averaged out over repeated
    releases. It offers little privacy unless ``sensitivity`` is about as large as the values themselves.
    """
    if not secret or epsilon <= 0 or sensitivity <= 0:
        raise ValueError(
            "Noise needs a secret, and an epsilon and a sensitivity above 0."
        )
    centered = _keyed_uniform(key, secret) - 0.5
    noise = -(sensitivity / epsilon) * signum(centered) * log1p(-2 * F.abs(centered))
    return df.withColumn(column, nanvl(col(column) + noise, lit(None)))


def anonymize(
    df: DataFrame,
    salt: str,
    secret: str,
    epsilon: float = 1.0,
    sensitivity: float = 1.0,
    key: str = "record_id",
) -> DataFrame:
    """Anonymize claimants for sharing: drop names and emails, pseudonymize IP addresses and add noise to amounts."""
    return laplace_noise(
        pseudonymize(drop_identifiers(df), salt),
        "claim_amount",
        key,
        secret,
        epsilon,
        sensitivity,
    )


def mask_text(df: DataFrame, column: str, length: int = MASK_LENGTH) -> DataFrame:
    """Replace free text with ``masked_text``, the first ``length`` hex digits of the full text's SHA-256."""
    return df.withColumn("masked_text", substring(sha2(column, 256), 1, length)).drop(
        column
    )

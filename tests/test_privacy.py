"""Tests for anonymization. All names, addresses, salts and secrets are synthetic."""

import hashlib
import math

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit

from claimspark.jobs.governance import anonymize_file
from claimspark.operators.privacy import laplace_noise, mask_text, pseudonymize
from claimspark.schemas import CLAIMANTS
from claimspark.sources.files import MalformedCsvError
from tests.helpers import NAN, assert_rows_equal, create_df, collect_sorted_tuples


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_pseudonymize_preserves_whitespace_and_skips_missing_addresses(spark):
    addresses_df = create_df(
        spark, [("192.0.2.1",), (" 192.0.2.1",), ("",), (None,)], "ip_address string"
    )
    expected = [(sha256("192.0.2.1sel"),), (sha256(" 192.0.2.1sel"),), (None,), (None,)]
    assert_rows_equal(pseudonymize(addresses_df, "sel"), expected)


def test_salt_and_secret_are_required(spark):
    with pytest.raises(ValueError, match="salt"):
        pseudonymize(spark.range(1), "", "id")
    with pytest.raises(ValueError, match="secret"):
        laplace_noise(spark.range(1), "id", "id", "")


def sample_laplace_noise(spark, secret, partitions=4, **noise_options):
    zeros_df = spark.range(0, 20_000, numPartitions=partitions).withColumn(
        "x", lit(0.0)
    )
    return (
        laplace_noise(zeros_df, "x", "id", secret, **noise_options)
        .toArrow()["x"]
        .to_numpy()
    )


def test_noise_follows_laplace_distribution_with_given_scale(spark):
    samples = sample_laplace_noise(spark, "hush", epsilon=0.5, sensitivity=3.0) / 6
    assert abs(samples.mean()) < 7 / math.sqrt(len(samples))
    assert abs(np.abs(samples).mean() - 1) < 5 / math.sqrt(len(samples))
    assert samples.var() == pytest.approx(2, rel=0.06)


def test_noise_depends_on_secret_but_not_partitioning(spark):
    samples = sample_laplace_noise(spark, "hush")
    assert (sample_laplace_noise(spark, "hush", partitions=7) == samples).all()
    assert abs(np.corrcoef(samples, sample_laplace_noise(spark, "hush!"))[0, 1]) < 0.03


def test_laplace_noise_returns_null_for_missing_amounts(spark):
    amounts_df = create_df(spark, [(1, NAN), (2, None)], "id int, x double")
    assert collect_sorted_tuples(laplace_noise(amounts_df, "x", "id", "hush")) == [
        (1, None),
        (2, None),
    ]


def test_mask_text_hashes_entire_value(spark):
    texts = ["abc", "", "é" * 20_000, "é" * 20_000 + "!"]
    masked_df = mask_text(create_df(spark, zip([*texts, None]), "text string"), "text")
    assert_rows_equal(masked_df, [*((sha256(text)[:10],) for text in texts), (None,)])


def test_anonymized_output_has_no_pii_when_input_column_is_missing(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "record_id,customer_name,ip_address,claim_amount,insurance_type,region,fraud_reported\n"
        '1,"Example, Pat",192.0.2.1,100.0,Auto,"",0\n'
    )
    row = anonymize_file(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), "sel", "hush"
    ).first()
    assert 0 < abs(row.claim_amount - 100) < 40 and row.region is None
    output_text = "".join(
        part_file.read_text() for part_file in (tmp_path / "out").glob("*.csv")
    )
    assert sha256("192.0.2.1sel") in output_text
    assert not [
        term
        for term in ("customer_name", "Example", "192.0.2.1", "sel", "hush")
        if term in output_text
    ]


@pytest.mark.parametrize(
    ("multiline", "faulty", "error"),
    [
        (False, [2], MalformedCsvError),
        (True, [2], MalformedCsvError),
        (True, [2, 4], Py4JJavaError),
    ],
)
def test_unclosed_quotes_fail_anonymization_without_writing_output(
    spark, tmp_path, multiline, faulty, error
):
    regions = {
        record_id: '"North' if record_id in faulty else "North"
        for record_id in range(1, 6)
    }
    lines = [
        f"{record_id},Pat Example,pat@example.com,192.0.2.{record_id},100.0,Auto,{region},0"
        for record_id, region in regions.items()
    ]
    (tmp_path / "in.csv").write_text("\n".join([",".join(CLAIMANTS.names), *lines]))
    with pytest.raises(error):
        anonymize_file(
            spark,
            str(tmp_path / "in.csv"),
            str(tmp_path / "out"),
            "sel",
            "hush",
            multiline=multiline,
        )
    assert not (tmp_path / "out").exists()

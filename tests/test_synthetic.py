"""Tests that synthetic data is deterministic and follows the expected distributions."""

import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest

from claimspark.jobs.synthetic import write_claims_extract, write_training_set
from claimspark.plans.claims import generate_claims_dataset
from claimspark.schemas import FRAUD_CLAIMS, INSURANCE_TYPES, STATUSES
from claimspark.sources.files import read_csv
from claimspark.sources.synthetic import EXTRACT_REGIONS, generate_claims
from tests.helpers import read_stored_records, collect_sorted_tuples

NUM_ROWS = 20_000


def assert_cumulative_probability(values, upper_bound, probability):
    assert (values <= upper_bound).mean() == pytest.approx(
        probability, abs=3 / math.sqrt(len(values))
    )


def test_claims_extract_matches_expected_distributions(spark, tmp_path):
    claims_pdf = (
        write_claims_extract(spark, NUM_ROWS, str(tmp_path)).toArrow().to_pandas()
    )
    assert sorted(claims_pdf.claim_id) == list(range(1, NUM_ROWS + 1))
    assert not claims_pdf.isna().any(axis=None)
    assert claims_pdf.customer_id.between(1000, 9999).all()
    assert (claims_pdf.claim_date.min(), claims_pdf.claim_date.max()) == (
        date(2020, 1, 1),
        date(2024, 12, 31),
    )
    assert (claims_pdf.claim_amount.round(2) == claims_pdf.claim_amount).all()
    for upper_bound, probability in (
        (99.99, 0),
        (2550, 0.4),
        (5000, 0.8),
        (25_000, 0.95),
        (100_000, 1),
    ):
        assert_cumulative_probability(claims_pdf.claim_amount, upper_bound, probability)
    for column, values in (
        ("insurance_type", INSURANCE_TYPES),
        ("region", EXTRACT_REGIONS),
        ("status", STATUSES),
    ):
        for rank, value in enumerate(sorted(values), 1):
            assert_cumulative_probability(claims_pdf[column], value, rank / len(values))
    assert read_csv(spark, str(tmp_path)).count() == NUM_ROWS


def test_training_set_matches_expected_distributions(spark, tmp_path):
    claims_pdf = (
        write_training_set(spark, NUM_ROWS, str(tmp_path)).toArrow().to_pandas()
    )
    assert claims_pdf.claim_id.min() == 1000
    assert claims_pdf.fraud_reported.sum() == 0.15 * NUM_ROWS
    assert (
        claims_pdf.fraud_reported
        == (claims_pdf.risk_score >= claims_pdf.risk_score.quantile(0.85))
    ).all()
    assert np.allclose(
        claims_pdf.claim_amount, claims_pdf.injury_claim + claims_pdf.vehicle_claim
    )
    assert_cumulative_probability(claims_pdf.age, 49, NormalDist(40, 12).cdf(50))
    assert_cumulative_probability(
        claims_pdf.policy_annual_premium, 900, NormalDist(1200, 300).cdf(900)
    )
    assert_cumulative_probability(
        claims_pdf.injury_claim, 0, NormalDist(5000, 10_000).cdf(0)
    )
    assert_cumulative_probability(
        claims_pdf.vehicle_claim, 30_000, NormalDist(15_000, 20_000).cdf(30_000)
    )
    assert_cumulative_probability(
        claims_pdf.num_previous_claims, 1, 1.5 * math.exp(-0.5)
    )
    assert_cumulative_probability(claims_pdf.police_report_filed, 0, 0.7)
    assert_cumulative_probability(claims_pdf.witnesses, 2, 0.75)

    features_pdf = claims_pdf[
        [
            "age",
            "months_as_customer",
            "policy_annual_premium",
            "witnesses",
            "injury_claim",
            "vehicle_claim",
        ]
    ]
    assert np.abs(features_pdf.corr().to_numpy() - np.eye(6)).max() < 0.03
    assert read_csv(spark, str(tmp_path)).columns == FRAUD_CLAIMS.names


def test_generated_rows_depend_only_on_id_and_seed(spark):
    baseline_rows = collect_sorted_tuples(generate_claims(spark, 50))
    assert (
        collect_sorted_tuples(generate_claims(spark, 999).where("claim_id <= 50"))
        == baseline_rows
    )
    assert collect_sorted_tuples(generate_claims(spark, 50, seed=7)) != baseline_rows


def test_generated_dataset_matches_claims_table_row_count(spark, small_data_dir):
    assert generate_claims_dataset(spark, small_data_dir).count() == len(
        read_stored_records(small_data_dir, "claims")
    )

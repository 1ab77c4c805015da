"""Jobs that prepare training data for external tools. Each job overwrites its previous output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from claimspark.concurrency import map_concurrently
from claimspark.functions.draws import DEFAULT_SEED
from claimspark.models.features import FeatureSpace
from claimspark.models.store import save_feature_space
from claimspark.operators.encoding import build_category_codes, label_encode
from claimspark.operators.sampling import TEST_SHARE, split_train_test
from claimspark.schemas import CATEGORY_COLUMNS, FEATURES, FRAUD_CLAIMS, LABEL
from claimspark.sources.files import read_files, write_partitioned, write_parquet


def _encode_and_save_mappings(claims_df: DataFrame, output: str) -> DataFrame:
    def save_mapping(column: str) -> tuple[str, DataFrame]:
        return column, write_parquet(
            build_category_codes(claims_df, column), f"{output}/{column}_codes"
        )

    return label_encode(
        claims_df,
        dict(map_concurrently(claims_df.sparkSession, save_mapping, CATEGORY_COLUMNS)),
    )


def encode_claims(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Label-encode insurance type and region, save the mappings and return the codes for each claim."""
    claims_df = read_files(spark, source, FRAUD_CLAIMS).select(
        "claim_id", *CATEGORY_COLUMNS
    )
    return _encode_and_save_mappings(claims_df, output).drop(*CATEGORY_COLUMNS)


def standardize_claims(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Return standardized features for complete claims, saving the category mappings, means and standard deviations."""
    encoded_df = _encode_and_save_mappings(
        read_files(spark, source, FRAUD_CLAIMS).dropna(), output
    )
    feature_space = FeatureSpace.fit(encoded_df)
    save_feature_space(spark, feature_space, output)
    return feature_space.standardize(encoded_df).select("claim_id", *FEATURES, LABEL)


def split_claims(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    stratify: bool = True,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split labelled claims into ``output/split=train`` and ``output/split=test`` and return all rows."""
    labelled_df = read_files(spark, source, FRAUD_CLAIMS).filter(isnotnull(LABEL))
    split_df = split_train_test(
        labelled_df,
        stratify=LABEL if stratify else None,
        test_share=test_share,
        seed=seed,
    )
    return write_partitioned(split_df, output, "split")

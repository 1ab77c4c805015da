"""Feature encoding and scaling that convert claims to model inputs. Each model stores its own encoder and scaler."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    count_if,
    lit,
    octet_length,
    when,
)

from claimspark.operators.encoding import CODE_SUFFIX, build_category_codes
from claimspark.operators.fetching import fetch_if_small
from claimspark.operators.joins import lookup_join
from claimspark.schemas import FEATURES, MODEL_CODES, MODEL_FEATURES
from claimspark.sources.datasets import from_records
from claimspark.sources.workspace import snapshot_with_metrics

MAX_FEATURES = 1_000

# Small category sets are inlined in the query plan. Larger ones get the same codes from a lookup table.
_MAX_INLINE_CATEGORIES = 256
_MAX_INLINE_CATEGORY_BYTES = 2**14


@dataclass(frozen=True)
class Feature:
    """A model input and its scaling parameters. The input is a column's value or its index in the sorted categories.

    Categories are either inlined in ``categories`` or stored in the feature space's lookup table, with their count in
    ``tabled_categories``. With ``spare_code``, unseen categories share the next code; otherwise they cannot be scored.
    """

    feature: str
    source_column: str
    categories: Sequence[str] = ()
    center: float = 0.0
    spread: float = 1.0
    spare_code: bool = False
    tabled_categories: int = 0

    @property
    def code_column(self) -> str:
        """The name of the temporary column that holds the code from the lookup table."""
        return f"_code_of_{self.feature}"

    @cached_property
    def value(self) -> Column:
        """The column expression for the unscaled feature value."""
        source = col(self.source_column)
        if self.tabled_categories:
            unseen_code = self.tabled_categories if self.spare_code else None
            return when(
                source.isNotNull(), coalesce(self.code_column, lit(unseen_code))
            ).cast("double")
        if not (self.categories or self.spare_code):
            return source.cast("double")
        position = array_position(
            lit(list(self.categories)).cast("array<string>"), source
        )
        return when(
            position == 0, len(self.categories) if self.spare_code else None
        ).otherwise(position - 1.0)


def _fit_category_encodings(
    claims: DataFrame, sources: dict[str, str]
) -> tuple[dict[str, dict], DataFrame | None]:
    """Return the ``Feature`` encoding arguments for each categorical feature, and the lookup table if one is needed."""
    if not sources:
        return {}, None
    values = claims.unpivot([], list(sources.values()), "column", "value").distinct()
    inline_value = when(
        octet_length("value") <= _MAX_INLINE_CATEGORY_BYTES, col("value")
    )
    collected = fetch_if_small(
        values.withColumn("value", inline_value), _MAX_INLINE_CATEGORIES
    )
    if collected is not None and not collected["value"].null_count:
        rows = collected.sort_by("value").to_pylist()
        by_feature = {
            name: [row["value"] for row in rows if row["column"] == source]
            for name, source in sources.items()
        }
        return {
            name: {"categories": categories} for name, categories in by_feature.items()
        }, None
    tables = [
        build_category_codes(claims, source).select(lit(name), "*")
        for name, source in sources.items()
    ]
    count_exprs = {name: count_if(col("feature") == name) for name in sources}
    codes, cardinalities = snapshot_with_metrics(
        reduce(DataFrame.union, tables).toDF(*MODEL_CODES.names), **count_exprs
    )
    return {
        name: {"tabled_categories": cardinality}
        for name, cardinality in cardinalities.items()
    }, codes


@dataclass(frozen=True)
class FeatureSpace:
    """A model's ordered features, and the ``codes`` lookup table for those with too many categories to inline."""

    features: Sequence[Feature]
    codes: DataFrame | None = None

    @classmethod
    def fit(cls, claims: DataFrame, names: Sequence[str] = FEATURES) -> "FeatureSpace":
        """Fit sorted category codes, means and population standard deviations on claims without nulls or NaNs.

        If a name ends in "_encoded" and is not already a column, the column without that suffix is ordinal-encoded.
        """
        sources = {
            name: name if name in claims.columns else name.removesuffix(CODE_SUFFIX)
            for name in names
        }
        encodings, codes = _fit_category_encodings(
            claims, {name: source for name, source in sources.items() if source != name}
        )
        unscaled = [
            Feature(
                name,
                sources[name],
                spare_code=name in encodings,
                **encodings.get(name, {}),
            )
            for name in names
        ]
        values = cls(unscaled, codes)._with_columns(
            claims, {f.feature: f.value for f in unscaled}
        )
        stats = values.selectExpr(
            [f"array(avg({name}), stddev_pop({name}), min({name}))" for name in names]
        ).first()
        # A constant feature is centered on its value, not its computed mean, so that it scales to exactly 0.
        scaled = [
            (
                replace(feature, center=mean, spread=stddev)
                if stddev
                else replace(feature, center=min_value or 0.0)
            )
            for feature, (mean, stddev, min_value) in zip(unscaled, stats)
        ]
        return cls(scaled, codes)

    @classmethod
    def from_table(
        cls, table: DataFrame, codes: DataFrame | None = None
    ) -> "FeatureSpace":
        """Deserialize a feature space from the output of ``to_table``."""
        rows = fetch_if_small(table, MAX_FEATURES)
        if rows is None:
            raise ValueError(f"A model may have at most {MAX_FEATURES} features")
        sorted_rows = rows.sort_by("feature_no").drop_columns("feature_no")
        return cls([Feature(**row) for row in sorted_rows.to_pylist()], codes)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the features to a DataFrame with one row per feature."""
        rows = [
            {"feature_no": index, **asdict(feature)}
            for index, feature in enumerate(self.features)
        ]
        return from_records(spark, rows, MODEL_FEATURES).coalesce(1)

    @property
    def names(self) -> list[str]:
        return [feature.feature for feature in self.features]

    def _with_columns(self, claims: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Add columns derived from feature values, joining category codes from the lookup table where needed."""
        lookup_features = [
            feature for feature in self.features if feature.tabled_categories
        ]
        for feature in lookup_features:
            lookup = self.codes.filter(col("feature") == feature.feature).drop(
                "feature"
            )
            lookup = lookup.toDF(feature.source_column, feature.code_column)
            claims = lookup_join(
                claims, lookup, [feature.source_column], "left"
            ).select(*claims.columns, lookup.columns[1])
        result = claims.withColumns(columns)
        return (
            result.drop(*(feature.code_column for feature in lookup_features))
            if lookup_features
            else result
        )

    def with_inputs(self, claims: DataFrame, output_col: str = "inputs") -> DataFrame:
        """Add an array column of unscaled inputs. A claim is scorable if none of its inputs is null or NaN."""
        return self._with_columns(
            claims, {output_col: array([feature.value for feature in self.features])}
        )

    @property
    def scaler(self) -> tuple[np.ndarray, np.ndarray]:
        """The per-feature centers and scales used for standardization."""
        centers, scales = zip(
            *((feature.center, feature.spread) for feature in self.features)
        )
        return np.array(centers), np.array(scales)

    def scorable(self, claims: DataFrame) -> DataFrame:
        """Return the claims that can be scored, with their unscaled ``inputs`` added."""
        # array_contains returns null, not false, for an array containing a null, so those rows are dropped too.
        return self.with_inputs(claims).filter(~array_contains("inputs", float("nan")))

    def standardize(self, claims: DataFrame) -> DataFrame:
        """Add each standardized input as a column named after its feature."""
        return self._with_columns(
            claims, {f.feature: (f.value - f.center) / f.spread for f in self.features}
        )

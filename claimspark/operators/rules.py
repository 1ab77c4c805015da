"""Data quality rules and validation suites for claims."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import col

from claimspark.schemas import AMOUNT_BANDS, INSURANCE_TYPES, STATUSES


@dataclass(frozen=True)
class NotNull:
    """Require non-null values."""

    name: ClassVar[str] = "not_null"
    column: str

    def broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Between:
    """Require values between ``low`` and ``high``, inclusive. Nulls pass."""

    name: ClassVar[str] = "between"
    column: str
    low: float = float("-inf")
    high: float = float("inf")

    def broken(self) -> Column:
        return ~col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class InSet:
    """Require an exact match with one of ``values``. Nulls pass."""

    name: ClassVar[str] = "in_set"
    column: str
    values: Sequence[str]

    def broken(self) -> Column:
        return ~col(self.column).isin(*self.values)


class AcceptedValues(InSet):
    """Alias of ``InSet`` with the rule name used in warehouse test reports."""

    name = "accepted_values"


@dataclass(frozen=True)
class Unique:
    """Require unique values. Violations are counted per duplicated value, not per row. Nulls pass."""

    name: ClassVar[str] = "unique"
    column: str


RowRule = NotNull | Between | InSet
Rule = RowRule | Unique

_RULES_BY_NAME = {
    rule_cls.name: rule_cls
    for rule_cls in (NotNull, Between, InSet, AcceptedValues, Unique)
}

# Maps Great Expectations expectation types and kwargs to rule and argument names.
_EXPECTATION_RULE_NAMES = {
    "expect_column_values_to_not_be_null": NotNull.name,
    "expect_column_values_to_be_between": Between.name,
    "expect_column_values_to_be_in_set": InSet.name,
    "expect_column_values_to_be_unique": Unique.name,
    "min_value": "low",
    "max_value": "high",
    "value_set": "values",
}

# Rules that the daily job applies to the claims extract.
JOB_SUITE = (
    *map(
        NotNull, ("claim_id", "customer_id", "policy_id", "claim_date", "claim_amount")
    ),
    Between("claim_amount", 0.01, 1_000_000),
    InSet("status", STATUSES),
    InSet("insurance_type", INSURANCE_TYPES),
)

# Rules for the warehouse's raw source table and cleaned table.
SOURCE_SUITE = (
    *map(
        NotNull,
        (
            "claim_id",
            "customer_id",
            "policy_id",
            "claim_date",
            "claim_amount",
            "region",
        ),
    ),
    Unique("claim_id"),
    AcceptedValues("status", STATUSES),
    AcceptedValues("insurance_type", INSURANCE_TYPES),
)
TRANSFORMED_SUITE = (
    *map(NotNull, ("claim_id", "region", "claim_amount", "claim_year", "claim_month")),
    Unique("claim_id"),
    AcceptedValues("amount_category", AMOUNT_BANDS),
)


def _from_expectation(expectation: dict) -> dict:
    expectation_type = expectation["expectation_type"]
    kwargs = {
        _EXPECTATION_RULE_NAMES.get(name, name): value
        for name, value in expectation["kwargs"].items()
    }
    return {
        "rule": _EXPECTATION_RULE_NAMES.get(expectation_type, expectation_type),
        **kwargs,
    }


def suite_from_json(suite_json: str) -> list[Rule]:
    """Parse rules from a JSON list of objects, each with a ``rule`` name and that rule's arguments.

    Also accepts an exported Great Expectations suite, provided it uses only supported expectation types.
    """
    rule_configs = json.loads(suite_json)
    if isinstance(rule_configs, dict):
        rule_configs = map(_from_expectation, rule_configs["expectations"])
    rules = []
    for config in rule_configs:
        name = config.pop("rule")
        if name not in _RULES_BY_NAME:
            raise ValueError(
                f"Unknown rule {name!r}; choose from {', '.join(_RULES_BY_NAME)}"
            )
        rules.append(_RULES_BY_NAME[name](**config))
    return rules


def load_stored_suite() -> list[Rule]:
    """Load the bundled suite, which is stored as JSON so data stewards can edit it without code changes."""
    return suite_from_json(
        resources.files(__package__).joinpath("stored_suite.json").read_text("utf-8")
    )

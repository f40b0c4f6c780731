"""Row-level contract features, under the two sets of business rules.

* The *extract rules* feed the contract view. Months have 30.44 days, tenure is rounded, missing
  numeric values default to 0 and the city is trimmed before matching.
* The *model rules* feed training and scoring. Months have 30 days, missing numeric values stay null,
  the city must match exactly, and a cancellation request takes precedence over a cancellation.

None of these transformations shuffle, so they also work on streaming DataFrames.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from retentia import vocabulary as words
from retentia.functions.dates import elapsed_days, timestamp_literal
from retentia.functions.numbers import null_to_zero, round_half_even
from retentia.functions.text import (
    extract_first_number,
    equals_any_trimmed,
    null_to_label,
)

EXTRACT_RULES, MODEL_RULES = "extract", "model"

EXTRACT_MONTH_DAYS = 30.44
MODEL_MONTH_DAYS = 30
MAX_LOW_SUPPORT_TICKETS = 2

BAND_COLUMNS = ("value_band", "tenure_band", "speed_band", "due_day_band")

# The contract columns that features are derived from.
FEATURE_INPUTS = (
    "contract_id",
    "contract_value",
    "creation_date",
    "cancellation_date",
    "city",
    "speed",
    "due_day",
    "client_type",
    "product_type",
    "product_channel",
)


def with_extract_features(contracts: DataFrame, as_of: datetime) -> DataFrame:
    """Add tenure, speed, region, client type and the four band columns using the extract rules."""
    tenure = (
        elapsed_days(col("creation_date"), timestamp_literal(as_of))
        / EXTRACT_MONTH_DAYS
    )
    features_df = contracts.withColumns(
        {
            "tenure_months": round_half_even(null_to_zero(tenure), 1),
            "speed_number": null_to_zero(extract_first_number("speed")),
            "region": _region_label(
                equals_any_trimmed(col("city"), words.CAPITAL_SPELLINGS)
            ),
            "client_type": null_to_label("client_type", words.UNKNOWN_CLIENT_TYPE),
        }
    )
    bands = {
        "tenure_band": _tenure_band(words.MISSING_BAND),
        **_plan_bands(words.MISSING_BAND),
    }
    return features_df.withColumns({name: bands[name] for name in BAND_COLUMNS})


def with_model_features(contracts: DataFrame, as_of: datetime) -> DataFrame:
    """Add the segment features using the model rules. ``contracts`` must include all-time history columns."""
    return with_history_features(
        with_plan_features(contracts), timestamp_literal(as_of)
    )


def with_plan_features(contracts: DataFrame) -> DataFrame:
    """Add the time-invariant model features, which describe the plan that was sold."""
    return contracts.withColumn(
        "speed_number", extract_first_number("speed")
    ).withColumns(
        {
            **_plan_bands(words.UNKNOWN_FEATURE),
            "region": _region_label(col("city").isin(*words.CAPITAL_SPELLINGS)),
            "client_type": null_to_label("client_type", words.UNKNOWN_CLIENT_TYPE),
            "product_type": null_to_label("product_type", words.UNKNOWN_FEATURE),
            "product_channel": null_to_label("product_channel", words.UNKNOWN_FEATURE),
        }
    )


def with_history_features(contracts: DataFrame, as_of: Column) -> DataFrame:
    """Add the time-varying model features: tenure at ``as_of``, support profile and churn status."""
    return contracts.withColumn(
        "tenure_months", model_tenure_months(as_of)
    ).withColumns(
        {
            "tenure_band": _tenure_band(words.UNKNOWN_FEATURE),
            "support_profile": support_profile(),
            "churn_status": model_churn_status(),
        }
    )


def model_tenure_months(as_of: Column) -> Column:
    """Return the unrounded number of 30-day months from contract creation to ``as_of``."""
    return elapsed_days(col("creation_date"), as_of) / MODEL_MONTH_DAYS


def model_churn_status() -> Column:
    """Derive churn status from the contract's ``cancellation_date`` (the request date) and ``cancelled_flag``."""
    return (
        when(isnotnull("cancellation_date"), words.REQUESTED)
        .when(col("cancelled_flag") == 1, words.CANCELLED)
        .otherwise(words.ACTIVE)
    )


def support_profile() -> Column:
    """Derive the support profile from ``total_tickets`` and ``negative_tickets``."""
    return (
        when(col("total_tickets") == 0, words.NO_SUPPORT)
        .when(col("negative_tickets") > MAX_LOW_SUPPORT_TICKETS, words.TROUBLED)
        .otherwise(words.SOME_SUPPORT)
    )


def has_churned() -> Column:
    """Return whether the contract is cancelled or has a cancellation request."""
    return col("churn_status") != words.ACTIVE


def _region_label(in_capital: Column) -> Column:
    return when(in_capital, words.CAPITAL).otherwise(words.INTERIOR)


def _tenure_band(default_label: str) -> Column:
    return words.TENURE_BANDS.label(col("tenure_months"), default_label)


def _plan_bands(default_label: str) -> dict[str, Column]:
    return {
        "value_band": words.VALUE_BANDS.label(col("contract_value"), default_label),
        "speed_band": words.SPEED_BANDS.label(col("speed_number"), default_label),
        "due_day_band": words.DUE_DAY_BANDS.label(
            coalesce("due_day", lit(words.DEFAULT_DUE_DAY)), default_label
        ),
    }

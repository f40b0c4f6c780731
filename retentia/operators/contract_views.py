"""Contracts joined with their support and cancellation history.

History is aggregated to one row per contract before the join, so the wide contract rows are
shuffled at most once, and duplicate contract rows are preserved without fan-out.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, struct

from retentia import vocabulary as words
from retentia.functions.columns import get_columns_by_type, quoted
from retentia.functions.numbers import nan_to_null, percent, window_total
from retentia.operators import rollups
from retentia.operators.features import (
    BAND_COLUMNS,
    model_churn_status,
    with_extract_features,
    with_model_features,
)
from retentia.operators.joins import fan_out_join, salted_join
from retentia.settings import SUPPORT_MONTHS

# Contract view defaults for contracts with no recent tickets or no cancellations.
VIEW_DEFAULTS = {
    **dict.fromkeys(rollups.TICKET_COUNT_COLUMNS, 0),
    **dict.fromkeys(("mean_resolution_days", "resolution_rate", "negative_rate"), 0.0),
    "support_profile": words.NO_SUPPORT,
    "is_cancelled": False,
    "is_requested": False,
    "churn_status": words.ACTIVE,
}

# Defaults for the lifetime history used in training and scoring.
LIFETIME_DEFAULTS = dict.fromkeys(
    (*rollups.TICKET_COUNT_COLUMNS, "had_ticket", "cancelled_flag"), 0
)

TRAINING_BASE_COLUMNS = (
    "contract_id",
    "customer_name",
    "customer_doc",
    "contract_status",
    "contract_type",
    "contract_value",
    "city",
    "neighborhood",
    "final_product",
    "speed",
    "product_type",
    "product_channel",
    "contract_amount",
    "due_day",
    "cancellation_reason",
    "churn_type",
    "client_type",
    "creation_date",
    "installation_date",
    "cancellation_date",
    "end_date",
)

# Features that the extract rules and the model rules define differently.
DUAL_DEFINITION_FEATURES = (*BAND_COLUMNS, "region", "support_profile", "churn_status")


def filter_valid_contracts(contracts: DataFrame) -> DataFrame:
    """Drop rows with a null ``contract_id`` and replace NaN with null in double columns."""
    double_cols = get_columns_by_type(contracts, "double")
    return rollups.drop_null_contract_ids(contracts).withColumns(
        {name: nan_to_null(quoted(name)) for name in double_cols}
    )


def contract_view(
    contracts: DataFrame,
    tickets: DataFrame,
    cancellations: DataFrame,
    as_of: datetime,
    ticket_months: int = SUPPORT_MONTHS,
) -> DataFrame:
    """Enrich valid contract rows with recent ticket metrics, cancellation status and extract features."""
    history_df = rollups.aggregate_recent_history(
        tickets, cancellations, as_of, ticket_months
    )
    joined_df = salted_join(
        filter_valid_contracts(contracts), history_df, ["contract_id"]
    )
    return with_extract_features(joined_df.fillna(VIEW_DEFAULTS), as_of)


def build_scoring_base(
    contracts: DataFrame, tickets: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Enrich valid contract rows with lifetime ticket counts and an ever-cancelled flag."""
    history_df = rollups.aggregate_lifetime_history(tickets, cancellations)
    return salted_join(
        filter_valid_contracts(contracts), history_df, ["contract_id"]
    ).fillna(LIFETIME_DEFAULTS)


def model_view(
    contracts: DataFrame, tickets: DataFrame, cancellations: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the segment features to the result of ``build_scoring_base``. Spark prunes columns a job does not use."""
    return with_model_features(
        build_scoring_base(contracts, tickets, cancellations), as_of
    )


def with_churn_outcome(contracts: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Add ``churned`` to valid contract rows using the model rules, for jobs that do not need tickets."""
    flags_df = rollups.select_cancellation_records(cancellations).select(
        "contract_id", "cancelled_flag"
    )
    joined_df = salted_join(
        filter_valid_contracts(contracts),
        flags_df.filter("cancelled_flag = 1").distinct(),
        ["contract_id"],
    )
    return joined_df.withColumn("churned", model_churn_status() != words.ACTIVE)


def build_training_base(
    contracts: DataFrame, tickets: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Join contracts with lifetime ticket counts and cancellation records.

    Each contract row appears once per cancellation record, or once if it has none.
    """
    base_df = filter_valid_contracts(contracts).select(*TRAINING_BASE_COLUMNS)
    ticket_counts_df = rollups.ticket_counts(tickets)
    cancellations_df = rollups.select_cancellation_records(cancellations)
    return fan_out_join(
        base_df, cancellations_df, ticket_counts_df, "contract_id"
    ).fillna(LIFETIME_DEFAULTS)


def count_definition_mismatches(
    contracts: DataFrame, tickets: DataFrame, cancellations: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the rows where the extract and model rules disagree, per feature and pair of values.

    Both histories are attached in one join and the rule sets are applied in sequence, so the
    compared values always come from the same row.
    """
    lifetime_df = rollups.aggregate_lifetime_history(tickets, cancellations).select(
        "contract_id", struct("*").alias("lifetime")
    )
    history_df = rollups.aggregate_recent_history(tickets, cancellations, as_of).join(
        lifetime_df, "contract_id", "full"
    )
    joined_df = salted_join(
        filter_valid_contracts(contracts), history_df, ["contract_id"]
    ).fillna(VIEW_DEFAULTS)

    extract_df = with_extract_features(joined_df, as_of).replace(
        words.MISSING_BAND, words.UNKNOWN_FEATURE, BAND_COLUMNS
    )
    model_input_df = (
        extract_df.withColumn("extracted", struct(*DUAL_DEFINITION_FEATURES))
        .withColumns({name: col("lifetime")[name] for name in LIFETIME_DEFAULTS})
        .fillna(LIFETIME_DEFAULTS)
    )
    pairs_df = with_model_features(model_input_df, as_of).select(
        inline(array(*map(_comparison_struct, DUAL_DEFINITION_FEATURES)))
    )
    counts_df = pairs_df.groupBy(pairs_df.columns).agg(count("*").alias("contracts"))
    shares_df = counts_df.withColumn(
        "share_pct", percent("contracts", window_total("contracts", "feature"))
    )
    return shares_df.filter("extract_value != model_value")


def _comparison_struct(feature: str) -> Column:
    return expr(
        f"struct('{feature}' AS feature, extracted.{feature} AS extract_value, {feature} AS model_value)"
    )

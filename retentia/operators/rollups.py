"""Aggregate tickets and cancellations to one row per contract.

Every metric supports partial aggregation, so even a skewed contract with a third of all tickets is
combined map-side and shuffles only one row per task.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    try_divide,
    upper,
    when,
)

from retentia import vocabulary as words
from retentia.functions.dates import elapsed_days, period_start
from retentia.functions.numbers import null_to_zero, round_half_even
from retentia.functions.text import contains_any
from retentia.operators.features import support_profile
from retentia.settings import SUPPORT_MONTHS

TICKET_COUNT_COLUMNS = ("total_tickets", "negative_tickets", "resolved_tickets")


def drop_null_contract_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``contract_id``."""
    return df.filter("contract_id IS NOT NULL")


def is_recent(as_of: datetime, months: int = SUPPORT_MONTHS) -> Column:
    """Check whether a ticket was loaded within the ``months`` calendar months before ``as_of``, or later."""
    return col("last_update") >= period_start(as_of, months)


def is_negative() -> Column:
    """Check whether the ticket type contains a keyword from the full negative list (case-insensitive)."""
    return contains_any(lower("ticket_type"), words.NEGATIVE_KEYWORDS)


def is_strictly_negative() -> Column:
    """Check whether the ticket type contains a negative keyword used in training and scoring (case-sensitive)."""
    return contains_any(col("ticket_type"), words.STRICT_NEGATIVE_KEYWORDS)


def is_resolved() -> Column:
    """Check whether a ticket has a resolved status (case-insensitive)."""
    return upper("status").isin(*words.RESOLVED_STATUSES)


def aggregate_recent_tickets(
    tickets_df: DataFrame, as_of: datetime, months: int = SUPPORT_MONTHS
) -> DataFrame:
    """Aggregate recent tickets per contract into counts, rates, mean resolution time and a support profile."""
    recent_df = drop_null_contract_ids(tickets_df).filter(is_recent(as_of, months))
    resolution_days = elapsed_days(col("opening_date"), col("closing_date"))
    aggregated_df = recent_df.groupBy("contract_id").agg(
        count("ticket_id").alias("total_tickets"),
        count_if(is_negative()).alias("negative_tickets"),
        count_if(is_resolved()).alias("resolved_tickets"),
        count("opening_date").alias("opened_tickets"),
        round_half_even(avg(resolution_days), 2).alias("mean_resolution_days"),
    )
    return aggregated_df.withColumns(
        {
            "resolution_rate": _ticket_rate("resolved_tickets"),
            "negative_rate": _ticket_rate("negative_tickets"),
            "support_profile": support_profile(),
        }
    )


def ticket_counts(tickets_df: DataFrame) -> DataFrame:
    """Count lifetime tickets per contract using the strict matching rules. Supports streaming input."""
    return (
        _select_ticket_flags(tickets_df)
        .groupBy("contract_id")
        .agg(*_ticket_count_aggregates())
    )


def aggregate_cancellations(cancellations_df: DataFrame) -> DataFrame:
    """Return each contract's first request and cancellation dates, earliest non-null reason and churn status."""
    first_request_date = F.min("request_date")
    first_cancellation_date = F.min("contract_cancellation_date")
    is_requested = first_request_date.isNotNull()
    is_cancelled = first_cancellation_date.isNotNull()
    churn_status = (
        when(is_cancelled, words.CANCELLED)
        .when(is_requested, words.REQUESTED)
        .otherwise(words.ACTIVE)
    )
    return (
        drop_null_contract_ids(cancellations_df)
        .groupBy("contract_id")
        .agg(
            is_cancelled.alias("is_cancelled"),
            is_requested.alias("is_requested"),
            _earliest_non_null("cancellation_reason").alias("request_reason"),
            _earliest_non_null("request_channel").alias("request_channel"),
            _earliest_non_null("request_status").alias("request_status"),
            first_request_date.alias("first_request_date"),
            first_cancellation_date.alias("first_cancellation_date"),
            churn_status.alias("churn_status"),
        )
    )


def select_cancellation_records(cancellations_df: DataFrame) -> DataFrame:
    """Select each record's reason, channel and status, with ``cancelled_flag`` set to 1 if it has a cancellation date."""
    return drop_null_contract_ids(cancellations_df).selectExpr(
        "contract_id",
        "cancellation_reason AS request_reason",
        "request_channel",
        "request_status",
        "int(contract_cancellation_date IS NOT NULL) AS cancelled_flag",
    )


def aggregate_recent_history(
    tickets_df: DataFrame,
    cancellations_df: DataFrame,
    as_of: datetime,
    months: int = SUPPORT_MONTHS,
) -> DataFrame:
    """Full outer join ``aggregate_recent_tickets`` with ``aggregate_cancellations``.

    Both sides are already partitioned by contract, so the join adds no shuffle.
    """
    return aggregate_recent_tickets(tickets_df, as_of, months).join(
        aggregate_cancellations(cancellations_df), "contract_id", "full"
    )


def aggregate_lifetime_history(
    tickets_df: DataFrame, cancellations_df: DataFrame
) -> DataFrame:
    """Compute ``ticket_counts`` and the maximum ``cancelled_flag`` per contract in a single shuffle of both tables."""
    flags_df = _select_ticket_flags(tickets_df).unionByName(
        select_cancellation_records(cancellations_df), allowMissingColumns=True
    )
    return flags_df.groupBy("contract_id").agg(
        *_ticket_count_aggregates(), F.max("cancelled_flag").alias("cancelled_flag")
    )


def _ticket_rate(count_col: str) -> Column:
    return round_half_even(null_to_zero(try_divide(count_col, "total_tickets")), 2)


def _select_ticket_flags(tickets_df: DataFrame) -> DataFrame:
    return drop_null_contract_ids(tickets_df).select(
        "contract_id",
        lit(True).alias("total_tickets"),
        is_strictly_negative().alias("negative_tickets"),
        (col("status") == words.STRICT_RESOLVED_STATUS).alias("resolved_tickets"),
        expr("int(opening_date IS NOT NULL) AS had_ticket"),
    )


def _ticket_count_aggregates() -> list[Column]:
    return [
        *(count_if(name).alias(name) for name in TICKET_COUNT_COLUMNS),
        F.max("had_ticket").alias("had_ticket"),
    ]


def _earliest_non_null(col_name: str) -> Column:
    """Return the first non-null value by ``request_date`` (null dates last), breaking ties lexicographically."""
    sort_key_sql = f"IF({col_name} IS NULL, NULL, struct(request_date IS NULL, request_date, {col_name}))"
    return expr(f"min({sort_key_sql}).{col_name}")

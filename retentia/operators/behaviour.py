"""Categorical features for customer contact, payment and billing behaviour."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    least,
    lit,
    trunc,
    try_divide,
    when,
)

from retentia.functions.bands import Bands
from retentia.functions.dates import elapsed_seconds, period_start, timestamp_literal
from retentia.functions.numbers import parse_number
from retentia.functions.text import normalize_text
from retentia.operators.joins import split_by_hot_keys, union_tables
from retentia.operators.rollups import drop_null_contract_ids
from retentia.runtime import get_shuffle_partitions
from retentia.settings import SUPPORT_MONTHS
from retentia.vocabulary import MISSING, VALUE_TIERS

# Inclusive upper bounds on the number of contacts and late invoices over twelve months.
CONTACT_PATTERNS = Bands(
    {"sem_contato": 0, "eventual": 2, "frequente": 6}, "intensivo", from_zero=True
)
PAYMENT_PROFILES = Bands(
    {"pontual": 0, "atraso_ocasional": 2, "atraso_frequente": 5},
    "inadimplente",
    from_zero=True,
)
MAX_LATE_INVOICES = 12

# Relative change from the fee at signing above which the fee counts as growing or declining.
MIN_FEE_CHANGE = 0.05


def contact_pattern(
    contracts: DataFrame,
    tickets: DataFrame,
    as_of: datetime,
    months: int = SUPPORT_MONTHS,
) -> DataFrame:
    """Compute each contract's distinct contact count, active months and shortest gap within the period.

    Contacts are shuffled once, by contract. To handle skew, hot contracts are first pre-aggregated by
    minute, which spreads them across tasks and limits their window input to one row per minute.
    """
    start = period_start(as_of, months)
    opened_at = col("opening_date")
    contact_times = (
        drop_null_contract_ids(tickets)
        .filter((opened_at >= start) & (opened_at < timestamp_literal(as_of)))
        .select("contract_id", opened_at)
    )
    hot_df, non_hot_df = split_by_hot_keys(contact_times, "contract_id")
    # Unaggregated contacts carry only their timestamp, as ``first``; other metrics are filled in after the shuffle.
    intervals = union_tables(
        [
            non_hot_df.withColumnRenamed("opening_date", "first"),
            _contacts_per_minute(hot_df, start),
        ]
    )
    # Fix the partition count: these rows compress so well that size-based coalescing would give each task more to sort.
    repartitioned = intervals.repartition(
        get_shuffle_partitions(tickets.sparkSession), "contract_id"
    )
    window = Window.partitionBy("contract_id").orderBy("first")
    with_previous = repartitioned.withColumn(
        "before", coalesce(lag("last").over(window), lag("first").over(window))
    )
    with_gaps = with_previous.filter("before IS DISTINCT FROM first").withColumns(
        {
            "contacts": coalesce("contacts", lit(1)),
            "gap": least("gap", elapsed_seconds(col("before"), col("first"))),
            "opens_month": ~trunc("first", "month").eqNullSafe(
                trunc("before", "month")
            ),
        }
    )
    metrics = with_gaps.groupBy("contract_id").agg(
        F.sum("contacts").alias("contacts"),
        count_if("opens_month").alias("active_months"),
        (F.min("gap") / 3600).alias("shortest_gap_hours"),
    )
    contract_ids = drop_null_contract_ids(contracts).select("contract_id").distinct()
    joined = contract_ids.join(metrics, "contract_id", "left").fillna(
        0, ["contacts", "active_months"]
    )
    return joined.withColumn("contact_pattern", CONTACT_PATTERNS.label(col("contacts")))


def payment_profile(customers: DataFrame) -> DataFrame:
    """Return the maximum valid ``late_invoices`` value and the resulting payment profile per ``customer_id``."""
    parsed = customers.filter("customer_id IS NOT NULL").withColumn(
        "late", parse_number(col("late_invoices"))
    )
    valid_late_count = when(col("late").between(0, MAX_LATE_INVOICES), col("late"))
    per_customer = parsed.groupBy("customer_id").agg(
        F.max(valid_late_count).alias("late_invoices")
    )
    return per_customer.withColumn(
        "payment_profile", PAYMENT_PROFILES.label(col("late_invoices"), MISSING)
    )


def billing_categories(contracts: DataFrame) -> DataFrame:
    """Derive the billing categories of each valid contract row as of its load date. Supports streaming input.

    No invoice data is required: arrears are inferred from suspensions and involuntary cancellations,
    disputes from price-related requests and negative fees, and the trend from the current fee relative
    to the fee at signing. Rows with arrears or a dispute are flagged as critical.
    """
    status = normalize_text("contract_status")
    reason = normalize_text("cancellation_reason")
    fee = col("contract_value")
    initial_fee = col("contract_amount")
    has_defaulted = reason.startswith("inadimpl") | normalize_text(
        "churn_type"
    ).startswith("involunt")
    payment_status = (
        when(has_defaulted, "inadimplente")
        .when(status == "suspenso", "em_atraso")
        .when(status == "cancelado", "encerrado")
        .when((status == "ativo") & (fee > 0), "em_dia")
        .when(status.isNotNull(), "sem_cobrança")
    )
    arrears = when(has_defaulted, "desligado").when(status == "suspenso", "suspenso")
    dispute = when(reason.startswith("preco"), "preço").when(fee < 0, "estorno")
    fee_change = when((fee > 0) & (initial_fee > 0), try_divide(fee, initial_fee) - 1)
    trend = (
        when(fee_change > MIN_FEE_CHANGE, "crescimento")
        .when(fee_change < -MIN_FEE_CHANGE, "declínio")
        .when(fee_change.isNotNull(), "estabilidade")
    )
    return contracts.select(
        "contract_id",
        col("last_update").cast("date").alias("billing_day"),
        "last_update",
        VALUE_TIERS.label(fee, MISSING).alias("value_tier"),
        payment_status.otherwise(MISSING).alias("payment_status"),
        dispute.otherwise("sem_contestação").alias("dispute"),
        arrears.otherwise("sem_atraso").alias("arrears"),
        trend.otherwise(MISSING).alias("financial_trend"),
        coalesce(arrears, dispute).isNotNull().alias("is_critical"),
    )


def _contacts_per_minute(contact_times: DataFrame, start: Column) -> DataFrame:
    opened_at = col("opening_date")
    contacts = contact_times.distinct()
    previous_opened_at = lag(opened_at).over(
        Window.partitionBy("contract_id", "minute").orderBy(opened_at)
    )
    return (
        contacts.withColumn("minute", floor(elapsed_seconds(start, opened_at) / 60))
        .withColumn("gap", elapsed_seconds(previous_opened_at, opened_at))
        .groupBy("contract_id", "minute")
        .agg(
            count("*").alias("contacts"),
            F.min("gap").alias("gap"),
            F.min(opened_at).alias("first"),
            F.max(opened_at).alias("last"),
        )
    )

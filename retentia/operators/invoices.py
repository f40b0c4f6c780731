"""Invoice payment behaviour per contract."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from retentia.functions.bands import Bands, first_matching_label
from retentia.functions.text import normalize_text
from retentia.operators.behaviour import MIN_FEE_CHANGE
from retentia.operators.merging import max_by_key
from retentia.operators.rollups import drop_null_contract_ids
from retentia.vocabulary import MISSING

# Inclusive upper bounds for the share of late invoices, and for the days overdue of the oldest open invoice.
PAYMENT_HABIT_BANDS = Bands(
    {"pontual": 0, "atraso_ocasional": 0.25, "atraso_frequente": 0.5},
    "crônico",
    from_zero=True,
)
ARREARS_BANDS = Bands(
    {"sem_atraso": 0, "até_30_dias": 30, "até_90_dias": 90},
    "inadimplente",
    from_zero=True,
)

TREND_DAYS = 90


def get_due_invoices(invoices: DataFrame, today: date) -> DataFrame:
    """Deduplicate invoices to their latest version, then keep those with a contract and a positive amount due before ``today``."""
    latest_invoices = drop_null_contract_ids(max_by_key("invoice_id")(invoices))
    return latest_invoices.filter((col("amount_cents") > 0) & (col("due_date") < today))


def prune_early_loads(invoices: DataFrame, start: date, end: date) -> DataFrame:
    """Drop invoice versions loaded before every version due in ``[start, end)``, as they cannot supersede those.

    Any version may supersede one with a null ``last_update``, so nothing is dropped if such a
    version is due in the range.
    """
    due_invoices = invoices.filter((col("due_date") >= start) & (col("due_date") < end))
    min_last_update, null_count = due_invoices.selectExpr(
        "string(min(last_update))", "count_if(last_update IS NULL)"
    ).first()
    return (
        invoices
        if null_count
        else invoices.filter(
            col("last_update") >= lit(min_last_update).cast("timestamp_ntz")
        )
    )


def is_late() -> Column:
    """Return whether an invoice was not paid by its due date."""
    return isnull("payment_date") | (col("payment_date") > col("due_date"))


def classify_payment_behaviour(invoices: DataFrame, today: date) -> DataFrame:
    """Compute the payment habit, arrears, latest dispute and billing trend of each contract with due invoices.

    The trend compares the mean invoice amount of the last 90 days with the mean of earlier invoices.
    """
    due_date = col("due_date")
    amount = col("amount_cents")
    is_open = isnull("payment_date") | (col("payment_date") >= today)
    is_recent = due_date >= today - timedelta(TREND_DAYS)
    dispute_type = coalesce(
        nullif(normalize_text("dispute_type"), lit("")), lit(MISSING)
    ).alias("kind")
    dispute = when(
        isnotnull("dispute_date") | isnotnull("dispute_type"),
        struct(due_date, dispute_type),
    )
    metrics = (
        get_due_invoices(invoices, today)
        .groupBy("contract_id")
        .agg(
            count("*").alias("invoices"),
            count_if(is_late()).alias("late_invoices"),
            F.sum(when(is_open, amount).otherwise(0)).alias("overdue_cents"),
            F.max(when(is_open, datediff(lit(today), due_date)).otherwise(0)).alias(
                "days_overdue"
            ),
            (avg(when(is_recent, amount)) / avg(when(~is_recent, amount)) - 1).alias(
                "bill_change"
            ),
            coalesce(F.max(dispute)["kind"], lit("sem_contestação")).alias("dispute"),
        )
    )
    bill_change = col("bill_change")
    trend_rules = {
        "crescimento": bill_change > MIN_FEE_CHANGE,
        "declínio": bill_change < -MIN_FEE_CHANGE,
        "estabilidade": bill_change.isNotNull(),
    }
    return metrics.withColumns(
        {
            "payment_habit": PAYMENT_HABIT_BANDS.label(
                col("late_invoices") / col("invoices")
            ),
            "arrears": ARREARS_BANDS.label(col("days_overdue")),
            "financial_trend": first_matching_label(trend_rules, MISSING),
        }
    )

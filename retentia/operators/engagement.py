"""Customer engagement categories derived from contracts and recent tickets."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lower,
    trim,
    when,
)

from retentia.functions.bands import Bands
from retentia.functions.dates import elapsed_days
from retentia.functions.numbers import sum_columns
from retentia.functions.text import contains_any, extract_first_number
from retentia.operators.joins import hot_keys, broadcast_or_salted_join, salted_join
from retentia.operators.rollups import (
    is_negative,
    is_recent,
    is_resolved,
    drop_null_contract_ids,
)
from retentia.runtime import materialize
from retentia.vocabulary import MESH_KEYWORDS, VIDEO_A_KEYWORDS, VIDEO_B_KEYWORDS

DIGITAL_CHANNELS = ("chat", "aplicativo", "e-mail", "site")
ESCALATION_CHANNEL = "ouvidoria"
FAST_PLAN_MBPS = 500
GIGABIT_SPEED_PATTERN = "(?i)[0-9] *g"
EARLY_ADOPTION_DAYS = 90

SATISFACTION_SQL = """
    CASE WHEN complaints > 4 * contracts OR open_complaints > 0 AND escalations > 0 THEN 'crítica'
         WHEN complaints > 2 * contracts OR open_complaints >= contracts THEN 'baixa'
         WHEN complaints > 0 THEN 'média'
         ELSE 'alta' END
"""
PROMOTION_RESPONSE_SQL = """
    CASE WHEN promoted_contracts = 0 THEN 'nunca_adere'
         WHEN early_contracts > 0 THEN 'early_adopter'
         WHEN promoted_contracts = contracts THEN 'aderente'
         ELSE 'seletivo' END
"""

# Inclusive upper bounds for the share of digital tickets and for the mean novelty score per contract.
DIGITAL_USAGE_BANDS = Bands(
    {"não_usa": 0, "básico": 1 / 3, "moderado": 2 / 3}, "avançado", from_zero=True
)
INNOVATION_BANDS = Bands(
    {"conservador": 0, "moderado": 0.5}, "inovador", from_zero=True
)


def classify_engagement(
    contracts: DataFrame, tickets: DataFrame, as_of: datetime
) -> DataFrame:
    """Classify each customer by satisfaction, digital usage, promotion response and product adoption.

    Customers are identified by tax ID; a contract without one is treated as its own customer.
    Duplicate contract rows count once per customer.

    * ``satisfaction`` decreases with recent complaints per contract, and is lowest for a customer
      with both an open complaint and an escalation.
    * ``digital_use`` is based on the share of recent tickets opened through a digital channel.
    * ``promotion_response`` is based on the share of contracts on a promotion; an early adopter
      signed within 90 days of the promotion's first contract.
    * ``innovation`` scores each contract 0.5 for an add-on product and 0.5 for a fast plan.
    """
    valid_df = drop_null_contract_ids(contracts)
    ticket_stats_df = _aggregate_recent_tickets(tickets, as_of)
    joined_df = salted_join(
        _aggregate_customer_contracts(valid_df),
        ticket_stats_df,
        ["contract_id"],
        hot=hot_keys(valid_df, "contract_id"),
    ).fillna(0)
    metric_cols = [
        name for name in joined_df.columns if name not in ("customer_id", "contract_id")
    ]
    customers_df = joined_df.groupBy("customer_id").agg(
        count("*").alias("contracts"), *sum_columns(*metric_cols)
    )
    return customers_df.withColumns(
        {
            "satisfaction": expr(SATISFACTION_SQL),
            "digital_use": DIGITAL_USAGE_BANDS.label(
                expr("digital_tickets / greatest(tickets, 1)")
            ),
            "promotion_response": expr(PROMOTION_RESPONSE_SQL),
            "innovation": INNOVATION_BANDS.label(expr("novelty / contracts")),
        }
    ).drop("early_contracts", "novelty")


def _aggregate_recent_tickets(tickets: DataFrame, as_of: datetime) -> DataFrame:
    channel = lower(trim("origin"))
    return (
        drop_null_contract_ids(tickets)
        .filter(is_recent(as_of))
        .groupBy("contract_id")
        .agg(
            count("*").alias("tickets"),
            count_if(is_negative()).alias("complaints"),
            count_if(is_negative() & ~is_resolved().eqNullSafe(True)).alias(
                "open_complaints"
            ),
            count_if(channel == ESCALATION_CHANNEL).alias("escalations"),
            count_if(channel.isin(*DIGITAL_CHANNELS)).alias("digital_tickets"),
        )
    )


def _aggregate_customer_contracts(contracts: DataFrame) -> DataFrame:
    """Return one row per customer and contract, with promotion flags and a novelty score."""
    launch_dates_df = materialize(
        contracts.groupBy("current_promotion").agg(
            F.min("creation_date").alias("launched")
        )
    )
    is_early = elapsed_days(col("launched"), col("creation_date")) < EARLY_ADOPTION_DAYS
    has_addon = contains_any(
        lower("final_product"), (*MESH_KEYWORDS, *VIDEO_A_KEYWORDS, *VIDEO_B_KEYWORDS)
    )
    is_fast = (extract_first_number("speed") > FAST_PLAN_MBPS) | col("speed").rlike(
        GIGABIT_SPEED_PATTERN
    )
    return (
        broadcast_or_salted_join(contracts, launch_dates_df, ["current_promotion"])
        .groupBy(
            expr("coalesce(customer_doc, 'contract ' || contract_id) AS customer_id"),
            "contract_id",
        )
        .agg(
            _any_flag(isnotnull("current_promotion")).alias("promoted_contracts"),
            _any_flag(is_early).alias("early_contracts"),
            ((_any_flag(has_addon) + _any_flag(is_fast)) / 2).alias("novelty"),
        )
    )


def _any_flag(condition: Column) -> Column:
    return F.max(when(condition, 1).otherwise(0))

"""Uplift and ROI of past retention campaigns, measured against their control groups."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from retentia.functions.dates import timestamp_literal
from retentia.functions.numbers import is_finite, percent, sum_columns
from retentia.functions.text import normalize_text
from retentia.operators.rollups import drop_null_contract_ids

RETENTION_CAMPAIGN_TYPE = "retencao"


def campaign_members(
    contacts: DataFrame, cancellations: DataFrame, as_of: datetime, follow_up: timedelta
) -> DataFrame:
    """Return one row per retention campaign and contract, with ``is_control``, ``cost`` and ``is_lost``.

    A contract is excluded if it is in both the treatment and control groups or in neither, was
    cancelled before its first contact, or has not yet completed the ``follow_up`` period.
    """
    cost = when(is_finite("cost") & (col("cost") > 0), col("cost")).otherwise(0)
    members_df = (
        drop_null_contract_ids(contacts)
        .filter(
            (normalize_text("campaign_type") == RETENTION_CAMPAIGN_TYPE)
            & (normalize_text("campaign") != "")
        )
        .distinct()
        .groupBy(normalize_text("campaign").alias("campaign"), "contract_id")
        .agg(
            when(F.min("is_control") == F.max("is_control"), F.min("is_control")).alias(
                "is_control"
            ),
            F.min("contact_date").alias("contacted"),
            F.sum(cost).alias("cost"),
        )
    )
    end_dates_df = cancellations.groupBy("contract_id").agg(
        F.min("contract_cancellation_date").alias("ended")
    )
    follow_up_end = col("contacted") + lit(follow_up)
    observed_df = members_df.filter(
        isnotnull("is_control") & (follow_up_end <= timestamp_literal(as_of))
    )
    eligible_df = observed_df.join(end_dates_df, "contract_id", "left").filter(
        "ended IS NULL OR ended >= contacted"
    )
    return eligible_df.withColumn(
        "is_lost", (col("ended") < follow_up_end).eqNullSafe(True)
    )


def measured_campaign_roi(members_df: DataFrame, horizon_months: int) -> DataFrame:
    """Compute incremental retained contracts and campaign ROI per cluster.

    Each campaign's treatment group is compared with its own control group in the same cluster, and
    is excluded where it has none. A retained contract is valued at the treatment group's mean fee
    over ``horizon_months``.
    """
    campaign_stats_df = members_df.groupBy("cluster_id", "campaign").agg(
        expr("count_if(NOT is_control) AS contacted"),
        expr("count_if(is_control) AS controls"),
        expr("count_if(is_lost AND NOT is_control) AS contacted_lost"),
        expr("count_if(is_lost AND is_control) AS controls_lost"),
        expr("sum(cost) AS campaign_cost"),
        expr("coalesce(avg(IF(is_control, NULL, contract_value)), 0) AS fee"),
    )
    contracts_saved = expr("contacted * controls_lost / controls - contacted_lost")
    cluster_stats_df = (
        campaign_stats_df.filter("contacted > 0 AND controls > 0")
        .groupBy("cluster_id")
        .agg(
            *sum_columns(
                "contacted",
                "controls",
                "contacted_lost",
                "controls_lost",
                "campaign_cost",
            ),
            F.sum(contracts_saved).alias("contracts_saved"),
            (F.sum(contracts_saved * col("fee")) * horizon_months).alias(
                "retained_revenue"
            ),
        )
    )
    return cluster_stats_df.withColumn(
        "roi_pct", percent(expr("retained_revenue - campaign_cost"), "campaign_cost")
    )

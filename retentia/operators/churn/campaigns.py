"""Risk tiers, retention campaigns and expected ROI derived from churn probabilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from retentia.functions.bands import first_matching_label
from retentia.functions.numbers import null_to_zero, percent
from retentia.operators.cluster_reports import with_personas
from retentia.settings import CampaignTerms, RiskCutoffs
from retentia.vocabulary import HIGH_RISK, LOW_RISK, MEDIUM_RISK

RISK_TIERS = (HIGH_RISK, MEDIUM_RISK, LOW_RISK)


def risk_tier(probability: Column, cutoffs: RiskCutoffs) -> Column:
    """Map a churn probability to its risk tier, or to null if the probability is null."""
    lower_bounds = {
        HIGH_RISK: cutoffs.high_risk,
        MEDIUM_RISK: cutoffs.medium_risk,
        LOW_RISK: 0,
    }
    return first_matching_label(
        {tier: probability >= cutoff for tier, cutoff in lower_bounds.items()}
    )


def campaign_groups(scores: DataFrame, personas: DataFrame) -> DataFrame:
    """Aggregate contract count, monthly fees and value at risk per cluster and risk tier, including empty tiers."""
    fee = null_to_zero("contract_value")

    def aggregate_tier(tier: str) -> Column:
        in_tier = col("risk_tier") == tier
        return struct(
            lit(tier).alias("risk_tier"),
            count_if(in_tier).alias("contracts"),
            F.sum(when(in_tier, fee).otherwise(0)).alias("monthly_value"),
            F.sum(when(in_tier, fee * col("churn_probability")).otherwise(0)).alias(
                "value_at_risk"
            ),
        )

    clusters = scores.groupBy("cluster_id").agg(
        count("*").alias("cluster_contracts"),
        F.sum(fee).alias("cluster_value"),
        array(*map(aggregate_tier, RISK_TIERS)).alias("tiers"),
    )
    return with_personas(clusters.select("*", inline("tiers")), personas).select(
        "cluster_id",
        "risk_tier",
        "recommended_action",
        "cluster_contracts",
        "cluster_value",
        "contracts",
        "monthly_value",
        "value_at_risk",
    )


def expected_campaign_roi(
    groups: DataFrame, personas: DataFrame, terms: CampaignTerms
) -> DataFrame:
    """Estimate, per cluster, the cost and return of a retention offer to medium- and high-risk contracts."""

    def sum_targeted(col_name: str) -> Column:
        return F.sum(when(col("risk_tier") != LOW_RISK, col(col_name)))

    saved_value = sum_targeted("value_at_risk") * terms.save_rate
    discounted_value = (
        sum_targeted("monthly_value") - sum_targeted("value_at_risk") + saved_value
    )
    cost = sum_targeted("contracts") * terms.contact_cost + discounted_value * (
        terms.discount * terms.discount_months
    )
    revenue = saved_value * terms.horizon_months
    metrics = groups.groupBy(
        "cluster_id", col("cluster_contracts").alias("active_contracts")
    ).agg(
        sum_targeted("contracts").alias("targeted_contracts"),
        sum_targeted("value_at_risk").alias("value_at_risk"),
        cost.alias("campaign_cost"),
        revenue.alias("retained_revenue"),
        (revenue - cost).alias("net_return"),
        percent(revenue - cost, cost).alias("roi_pct"),
    )
    return with_personas(metrics, personas).select(
        "cluster_id", "persona", "recommended_action", *metrics.columns[1:]
    )

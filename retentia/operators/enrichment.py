"""Heuristic estimates of attributes missing from the sources: age, add-ons, loyalty, credit, income.

These are estimates for analysis, not facts about a customer. Each rule skips terms whose input
column is missing, so tables with a partial schema can be enriched too.
"""

import logging
import operator
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    rint,
    try_divide,
    when,
)

from retentia import vocabulary as words
from retentia.functions.numbers import (
    clip,
    nan_to_null,
    null_to_zero,
    parse_number,
    percent,
    round_half_even,
)
from retentia.functions.text import contains_any
from retentia.operators.distribution import quantile, value_distribution

DAYS_PER_YEAR = 365.25
DEFAULT_AGE = 35
VALID_AGE_RANGE = (15, 100)
LONG_TENURE_MONTHS = 24

BASE_CREDIT_SCORE = 650
CREDIT_SCORE_RANGE = (300, 950)

# Typical income, in multiples of the minimum wage.
CAPITAL_INCOME = 3.2
INTERIOR_INCOME = 2.1
DEFAULT_INCOME = 2.5

# Schema of the analysis table: column name to data type.
ANALYSIS_COLUMNS = {
    "contract_id": "string",
    "age": "bigint",
    "region": "string",
    "billing_method": "string",
    **dict.fromkeys(words.ADDON_FLAGS, "string"),
    "loyal": "string",
    "speed_number": "double",
    "credit_score": "bigint",
    "income": "double",
    "total_tickets": "bigint",
    "negative_tickets": "bigint",
    "contract_value": "double",
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeeStatistics:
    """Fee statistics across all contracts. Precomputing them makes enrichment a row-level operation."""

    median: float | None = None
    p70: float | None = None
    minimum: float | None = None
    maximum: float | None = None


def compute_fee_statistics(contracts: DataFrame) -> FeeStatistics:
    """Compute the exact median, 70th percentile, minimum and maximum of ``contract_value``."""
    fee_distribution = value_distribution(
        contracts.select(_fee_column(contracts).alias("fee")), [], "fee"
    )
    return FeeStatistics(
        *fee_distribution.agg(
            quantile(0.5), quantile(0.7), F.min("value"), F.max("value")
        ).first()
    )


def enrich(
    contracts: DataFrame, as_of: datetime, fee_stats: FeeStatistics
) -> DataFrame:
    """Add all estimated columns to the contract view."""
    enriched = with_loyalty_and_billing(
        with_addon_flags(with_age(contracts, as_of)), fee_stats
    )
    return enriched.withColumns(
        {
            "credit_score": _estimate_credit_score(enriched, fee_stats),
            "income": _estimate_income(enriched),
        }
    )


def with_age(contracts: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``age`` from ``birth_date``, or estimate it from the fee if that column is missing."""
    if "birth_date" in contracts.columns:
        age = rint(
            datediff(lit(as_of.date().isoformat()), col("birth_date").try_cast("date"))
            / DAYS_PER_YEAR
        )
    else:
        age = when(_fee_column(contracts) > 150, 45).when(
            _fee_column(contracts) < 100, 28
        )
    return contracts.withColumn("age", coalesce(age, lit(DEFAULT_AGE)).cast("bigint"))


def with_addon_flags(contracts: DataFrame) -> DataFrame:
    """Add a yes/no flag for each add-on service, inferred from the product name, fee and tenure."""
    fee = _fee_column(contracts)
    product = lower(_column_or_null(contracts, "final_product", "string"))
    tenure = _column_or_null(contracts, "tenure_months", "double")
    addon_rules = {
        "mesh_1": contains_any(product, words.MESH_KEYWORDS),
        "club": fee > 120,
        "video_a": (fee > 140) | contains_any(product, words.VIDEO_A_KEYWORDS),
        "video_b": (fee > 110) | contains_any(product, words.VIDEO_B_KEYWORDS),
        "insurance": (fee > 130) & (tenure > LONG_TENURE_MONTHS),
    }
    return contracts.withColumns(
        {flag: _yes_no(addon_rules.get(flag, lit(False))) for flag in words.ADDON_FLAGS}
    )


def with_loyalty_and_billing(
    contracts: DataFrame, fee_stats: FeeStatistics
) -> DataFrame:
    """Add ``loyal`` and the estimated ``billing_method``.

    A loyal contract is active, with long tenure, at most one negative ticket and a fee at or above the median.
    """
    fee = _fee_column(contracts)
    criteria = {
        "tenure_months": col("tenure_months") > LONG_TENURE_MONTHS,
        "churn_status": col("churn_status") == words.ACTIVE,
        "negative_tickets": col("negative_tickets") <= 1,
        "contract_value": fee >= fee_stats.median,
    }
    is_loyal = reduce(
        operator.and_, _terms_for_existing_columns(contracts, criteria), lit(True)
    )
    has_no_complaints = _column_or_null(contracts, "negative_tickets", "bigint") == 0
    uses_direct_debit = (
        (fee > fee_stats.p70)
        | is_loyal
        | (has_no_complaints & (fee > fee_stats.median))
    )
    billing_method = when(uses_direct_debit, words.DIRECT_DEBIT).otherwise(
        words.BANK_SLIP
    )
    return contracts.withColumns(
        {"loyal": _yes_no(is_loyal), "billing_method": billing_method}
    )


def filter_valid_rows(contracts: DataFrame) -> DataFrame:
    """Keep rows with a plausible age, a positive fee and a non-null contract ID."""
    return contracts.filter(reduce(operator.and_, _validity_checks(contracts).values()))


def validity_funnel(contracts: DataFrame) -> DataFrame:
    """Count the rows remaining after each check in ``filter_valid_rows``, in a single pass."""
    checks = {"input": lit(True), **_validity_checks(contracts)}
    remaining_counts = array(*map(count_if, accumulate(checks.values(), operator.and_)))
    steps = contracts.agg(remaining_counts.alias("kept")).select(
        "kept", posexplode(lit(list(checks)))
    )
    return steps.select(
        expr("pos AS step_number"),
        expr("col AS step_name"),
        expr("kept[pos] AS rows_kept"),
        expr("kept[greatest(pos - 1, 0)] - kept[pos] AS rows_removed"),
        percent(expr("kept[pos]"), expr("kept[0]")).alias("kept_pct"),
    )


def select_analysis_columns(contracts: DataFrame) -> DataFrame:
    """Select and cast the available analysis columns. Missing or unparseable numbers become 0."""
    source_types = dict(contracts.dtypes)
    if missing_columns := [
        name for name in ANALYSIS_COLUMNS if name not in source_types
    ]:
        logger.warning(
            "Going on without the analysis columns %s.", ", ".join(missing_columns)
        )

    def cast_column(name: str, data_type: str) -> Column:
        if data_type == "string":
            return col(name).cast(data_type)
        number = (
            parse_number(col(name))
            if source_types[name] == "string"
            else nan_to_null(name)
        )
        return null_to_zero(number.try_cast(data_type)).alias(name)

    return contracts.select(
        *(
            cast_column(name, data_type)
            for name, data_type in ANALYSIS_COLUMNS.items()
            if name in source_types
        )
    )


def _estimate_credit_score(contracts: DataFrame, fee_stats: FeeStatistics) -> Column:
    fee_range = lit(fee_stats.maximum).cast("double") - fee_stats.minimum
    status = col("churn_status")
    adjustments = {
        "contract_value": try_divide(
            _fee_column(contracts) - fee_stats.minimum, fee_range
        )
        * 200,
        "tenure_months": least(null_to_zero("tenure_months") * 2, lit(100)),
        "negative_tickets": col("negative_tickets") * -50,
        "churn_status": when(status == words.REQUESTED, -100).when(
            status == words.CANCELLED, -200
        ),
        "loyal": when(col("loyal") == words.YES, 50),
    }
    score = sum(
        (
            null_to_zero(nan_to_null(term))
            for term in _terms_for_existing_columns(contracts, adjustments)
        ),
        lit(BASE_CREDIT_SCORE),
    )
    return rint(clip(score, *CREDIT_SCORE_RANGE)).cast("bigint")


def _estimate_income(contracts: DataFrame) -> Column:
    region = _column_or_null(contracts, "region", "string")
    base_income = when(region == words.CAPITAL, CAPITAL_INCOME).when(
        region == words.INTERIOR, INTERIOR_INCOME
    )
    fee_factor = (
        clip(1 + (_fee_column(contracts) - 100) / 1000, 0.5, 5)
        if "contract_value" in contracts.columns
        else 1
    )
    return round_half_even(base_income.otherwise(DEFAULT_INCOME) * fee_factor, 1)


def _validity_checks(contracts: DataFrame) -> dict[str, Column]:
    checks = {
        "age": ("age", col("age").between(*VALID_AGE_RANGE)),
        "value": ("contract_value", _fee_column(contracts) > 0),
        "key": ("contract_id", isnotnull("contract_id")),
    }
    return {
        step: check if name in contracts.columns else lit(True)
        for step, (name, check) in checks.items()
    }


def _terms_for_existing_columns(
    df: DataFrame, terms_by_column: Mapping[str, Column]
) -> list[Column]:
    return [term for name, term in terms_by_column.items() if name in df.columns]


def _column_or_null(df: DataFrame, name: str, data_type: str) -> Column:
    return (col(name) if name in df.columns else lit(None)).try_cast(data_type)


def _fee_column(df: DataFrame) -> Column:
    return nan_to_null(_column_or_null(df, "contract_value", "double"))


def _yes_no(condition: Column) -> Column:
    return when(condition, words.YES).otherwise(words.NO)

"""Jobs that classify customer behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from retentia.functions.dates import timestamp_literal
from retentia.operators import behaviour, invoices, usage
from retentia.operators.engagement import classify_engagement
from retentia.settings import SUPPORT_MONTHS, USAGE_MONTHS
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.schemas import CUSTOMER_FILE_COLUMNS


def contact_pattern(
    spark: SparkSession, inputs: InputsLike, *, months: int = SUPPORT_MONTHS
) -> DataFrame:
    """Classify each contract's support contact frequency over the last ``months`` months."""
    catalog = Catalog(spark, inputs)
    return behaviour.contact_pattern(
        catalog.table("contracts"), catalog.table("tickets"), catalog.as_of, months
    )


def payment_profile(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Classify each customer's payment behaviour from the late invoices in the customer extract."""
    return behaviour.payment_profile(
        Catalog(spark, inputs).table("customer_extract").toDF(*CUSTOMER_FILE_COLUMNS)
    )


def invoice_payment_categories(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Classify each contract's payment behaviour, arrears, disputes and billing trend from its invoices."""
    catalog = Catalog(spark, inputs)
    return invoices.classify_payment_behaviour(
        catalog.table("invoices"), catalog.as_of.date()
    )


def engagement_categories(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Classify each customer's satisfaction, digital usage, promotion response and openness to new products."""
    catalog = Catalog(spark, inputs)
    return classify_engagement(
        catalog.table("contracts"), catalog.table("tickets"), catalog.as_of
    )


def usage_time_of_day(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Classify each subscriber by peak network usage time slot."""
    return usage.classify_time_of_day(Catalog(spark, inputs).table("events"))


def usage_trend(
    spark: SparkSession, inputs: InputsLike, *, months: int = USAGE_MONTHS
) -> DataFrame:
    """Classify each subscriber's daily usage trend as increasing, decreasing, stable or irregular."""
    return usage.trend(
        usage.daily_usage(Catalog(spark, inputs).table("events"), months)
    )


def usage_change(
    spark: SparkSession, inputs: InputsLike, *, months: int = USAGE_MONTHS
) -> DataFrame:
    """Classify each subscriber's usage change as abrupt (with its change date), gradual or none."""
    return usage.detect_usage_change(
        usage.daily_usage(Catalog(spark, inputs).table("events"), months)
    )


def line_usage_change(
    spark: SparkSession, inputs: InputsLike, *, months: int = USAGE_MONTHS
) -> DataFrame:
    """Classify the change in each contract's metered data usage as abrupt (with its change date), gradual or none."""
    catalog = Catalog(spark, inputs)
    history_df = usage.clean_metered_records(catalog.table("usage_records")).filter(
        col("started_at") < timestamp_literal(catalog.as_of)
    )
    records_df = history_df.selectExpr(
        "contract_id AS user_id", "started_at AS ts", "double(megabytes) AS value"
    )
    return usage.detect_usage_change(
        usage.daily_usage(records_df, months)
    ).withColumnRenamed("user_id", "contract_id")

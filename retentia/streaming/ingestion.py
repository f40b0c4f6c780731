"""Streaming jobs that maintain daily support, usage and billing categories."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_date

from retentia.operators import usage
from retentia.operators.behaviour import billing_categories
from retentia.operators.contract_views import filter_valid_contracts
from retentia.operators.merging import max_by_key, sum_by_key
from retentia.operators.selection import rows_with_keys
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.incremental_table import IncrementalTable
from retentia.sources.outputs import get_resumable_outputs
from retentia.streaming.runner import Streams
from retentia.vocabulary import MISSING

TICKET_DIMENSIONS = ("ticket_type", "origin", "status")
DAILY_INTERVAL = "24 hours"


def stream_ticket_daily_counts(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    interval: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of incoming tickets by type, channel and status."""
    tickets_df = (
        Catalog(spark, inputs).stream("tickets").filter("opening_date IS NOT NULL")
    )
    dimensions_df = tickets_df.select(
        col("opening_date").cast("date").alias("opening_day"), *TICKET_DIMENSIONS
    ).fillna(MISSING)
    unpivoted_df = dimensions_df.unpivot(
        "opening_day", None, "dimension", "category"
    ).withColumn("tickets", expr("1L"))
    with Streams(
        get_resumable_outputs(spark, "stream_ticket_daily_counts", output_dir, interval)
    ) as streams:
        read_counts = streams.fold(
            "ticket_daily_counts",
            unpivoted_df,
            sum_by_key("opening_day", "dimension", "category"),
            interval,
        )
    return read_counts()


def stream_daily_usage(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    interval: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Maintain each subscriber's daily usage, dominant event type and usage level in ``daily_usage``.

    A late record can change the dominant event type, so totals per type are also stored. Each
    micro-batch upserts only the affected (day, subscriber) rows.
    """
    outputs = get_resumable_outputs(spark, "stream_daily_usage", output_dir, interval)
    amounts_df = usage.select_usage_amounts(Catalog(spark, inputs).stream("events"))
    key_cols = ("usage_day", "user_id")
    # The daily record count only increases and is compared first, so the maximum row per key is the latest.
    schema = usage.classify_daily_usage(amounts_df).schema
    keep_latest = max_by_key("user_id", "usage_day")
    daily_table = IncrementalTable(
        spark, outputs.path("daily_usage"), schema, keep_latest, key_cols
    )

    def upsert_daily_usage(
        totals_table: IncrementalTable, batch: DataFrame, batch_id: int
    ) -> None:
        key_filter = partial(
            rows_with_keys,
            keys=batch.select(*key_cols).distinct(),
            position=unix_date("usage_day"),
        )
        daily_table.apply(
            usage.classify_daily_usage(totals_table.read(batch_id + 1, key_filter)),
            batch_id,
        )

    with Streams(outputs) as streams:
        sum_by_type = sum_by_key("user_id", "usage_day", "event_type")
        streams.fold(
            "usage_by_kind",
            amounts_df,
            sum_by_type,
            interval,
            sorted_by=key_cols,
            then=upsert_daily_usage,
        )
    return daily_table.read()


def billing_daily_categories(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    interval: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Maintain billing categories per contract and load date, using the latest row for each date.

    Arrears and disputes are also appended to ``critical_billing_events``. When ``interval`` is set,
    those events are written on every trigger, while the daily table processes the full backlog once a day.
    """
    catalog = Catalog(spark, inputs)
    events_df, daily_df = (
        billing_categories(
            filter_valid_contracts(catalog.stream("contracts", read_full_backlog))
        )
        for read_full_backlog in (False, bool(interval))
    )
    with Streams(
        get_resumable_outputs(spark, "billing_daily_categories", output_dir, interval)
    ) as streams:
        streams.append(
            "critical_billing_events", events_df.filter("is_critical"), interval
        )
        read_daily = streams.fold(
            "billing_daily",
            daily_df,
            max_by_key("contract_id", "billing_day"),
            interval and DAILY_INTERVAL,
        )
    return read_daily()

"""Streaming jobs that monitor scoring requests against the active model, deduplicating redelivered requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from retentia.operators.cluster_composition import proposed_modes
from retentia.operators.drift import daily_mix_drift
from retentia.operators.frequencies import value_counts
from retentia.operators.merging import sum_by_key
from retentia.operators.requests import score_requests
from retentia.plans.segmentation import Segmentation
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.model_store import load_current_model
from retentia.sources.outputs import get_resumable_outputs, versioned_name
from retentia.streaming.runner import Streams


def stream_cluster_drift(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    interval: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Maintain the daily segment distribution of requests in ``daily_mix``, flagging drift from the customer base."""
    segmentation = Segmentation(spark, inputs)
    model = segmentation.model
    baseline_sizes = dict.fromkeys(model.cluster_ids, 0)
    baseline_sizes.update(
        segmentation.contracts().groupBy("cluster_id").count().collect()
    )

    def to_request_counts(requests_df: DataFrame) -> DataFrame:
        valid_df = score_requests(requests_df, model).filter("is_valid")
        return valid_df.selectExpr(
            "date(received_at) AS request_day", "cluster_id", "1L AS requests"
        )

    with Streams(
        get_resumable_outputs(spark, "stream_cluster_drift", output_dir, interval)
    ) as streams:
        read_daily_mix = streams.fold(
            versioned_name("daily_mix", model.version),
            segmentation.catalog.stream("score_requests"),
            sum_by_key("request_day", "cluster_id"),
            interval,
            once_per="request_id",
            step=to_request_counts,
            summary=partial(daily_mix_drift, base_sizes=baseline_sizes),
        )
    return read_daily_mix()


def stream_incremental_modes(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    interval: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Maintain candidate cluster modes in ``proposed_modes``, based on category counts from incoming requests.

    Counts are accumulated incrementally, so past requests are never reprocessed. The active model is not modified.
    """
    catalog = Catalog(spark, inputs)
    model = load_current_model(catalog)

    def count_categories(requests_df: DataFrame) -> DataFrame:
        counts_df = value_counts(
            score_requests(requests_df, model), model.features, ["cluster_id"]
        )
        return counts_df.filter("category IS NOT NULL").withColumnsRenamed(
            {"column_name": "feature", "weight": "votes"}
        )

    with Streams(
        get_resumable_outputs(spark, "stream_incremental_modes", output_dir, interval)
    ) as streams:
        read_proposed_modes = streams.fold(
            versioned_name("proposed_modes", model.version),
            catalog.stream("score_requests"),
            sum_by_key("cluster_id", "feature", "category"),
            interval,
            once_per="request_id",
            step=count_categories,
            summary=partial(proposed_modes, model=model),
        )
    return read_proposed_modes()

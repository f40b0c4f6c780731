"""Jobs that persist features as CSV, as monthly snapshots and as an incrementally upserted table."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, unix_date, when

from retentia.functions.dates import month_starts
from retentia.operators.contract_views import filter_valid_contracts
from retentia.operators.features import with_plan_features
from retentia.operators.history import ContractTimeline
from retentia.operators.merging import max_by_key
from retentia.plans.segmentation import build_model_rows
from retentia.runtime import run_concurrently
from retentia.settings import SNAPSHOT_MONTHS, require
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.csv_tables import load_csv
from retentia.sources.incremental_table import IncrementalTable
from retentia.sources.outputs import get_job_outputs, get_resumable_outputs
from retentia.sources.snapshot_store import SnapshotStore
from retentia.vocabulary import SEGMENT_FEATURES

# Columns of the current-features table. Deduplication compares them in this order and keeps each contract's greatest row.
CURRENT_FEATURES = (
    "last_update",
    "contract_value",
    "value_band",
    "region",
    "speed_band",
    "client_type",
    "due_day_band",
    "product_type",
    "product_channel",
)


def feature_store_roundtrip(
    spark: SparkSession, inputs: InputsLike, *, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table as CSV, overwriting any previous output, then read it back and return it."""
    outputs = get_job_outputs(spark, inputs, "feature_store_roundtrip", output_dir)
    detail_columns = (
        "contract_id",
        "trade_name",
        "creation_date",
        "contract_value",
        "tenure_months",
        "total_tickets",
    )
    outputs.csv(
        "features",
        build_model_rows(Catalog(spark, inputs)).select(
            *detail_columns, *SEGMENT_FEATURES
        ),
    )
    return load_csv(spark, outputs.path("features"))


def feature_snapshots(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    months: int = SNAPSHOT_MONTHS,
    output_dir: str | None = None
) -> DataFrame:
    """Write point-in-time snapshots of the segment features for the first day of each of the last ``months`` months.

    Other snapshots are preserved. To backfill a single month, run as of that month with ``months=1``.
    """
    catalog = Catalog(spark, inputs)
    snapshot_dates = month_starts(catalog.as_of, months)
    outputs = get_job_outputs(spark, inputs, "feature_snapshots", output_dir)
    snapshot_store = SnapshotStore(spark, outputs.path("feature_snapshots"))
    snapshots = ContractTimeline(
        *catalog.sources(), snapshot_dates
    ).separate_snapshots()
    run_concurrently(
        spark,
        (
            partial(snapshot_store.save, snapshot_date, df)
            for snapshot_date, df in snapshots.items()
        ),
    )
    return snapshot_store.load(*snapshot_dates)


def feature_store_upsert(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    loads: int = 3,
    output_dir: str | None = None
) -> DataFrame:
    """Upsert the contract rows into the current-features table and return the table.

    Rows are split into ``loads`` batches of whole days, each committed separately, with undated rows in
    the last batch. The latest row per contract is kept regardless of arrival order, so reruns are idempotent.
    """
    require(loads >= 1, "loads must be at least 1.")
    contracts = filter_valid_contracts(Catalog(spark, inputs).table("contracts"))
    updates = with_plan_features(contracts).select("contract_id", *CURRENT_FEATURES)
    outputs = get_resumable_outputs(spark, "feature_store_upsert", output_dir)
    path = outputs.path("current_features")
    table = IncrementalTable(spark, path, updates.schema, max_by_key("contract_id"))
    first_load_id = table.next_load()
    batch_number = _load_batch_number(contracts, loads)
    for batch in range(loads):
        table.apply(updates.filter(batch_number == batch), first_load_id + batch)
    return table.read()


def _load_batch_number(contracts: DataFrame, loads: int) -> Column:
    """Return each row's batch number, splitting ``last_update`` into date ranges with roughly equal row counts."""
    day = unix_date(col("last_update").cast("date"))
    cutoffs = (
        contracts.agg(
            percentile_approx(day, [(batch + 1) / loads for batch in range(loads)])
        ).first()[0]
        or []
    )
    return coalesce(
        *(when(day <= cutoff, batch) for batch, cutoff in enumerate(cutoffs)),
        lit(loads - 1)
    )

"""Behaviour drift monitoring per segment and period."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, get, lit, try_divide

from retentia.functions.columns import nested_literal
from retentia.functions.dates import timestamp_literal
from retentia.functions.numbers import sum_columns
from retentia.operators.invoices import get_due_invoices, is_late, prune_early_loads
from retentia.operators.joins import (
    hot_keys,
    salted_join,
    split_by_hot_keys,
    union_tables,
)
from retentia.operators.rollups import is_negative, drop_null_contract_ids
from retentia.operators.usage import clean_metered_records
from retentia.runtime import get_shuffle_partitions

PERIOD_DAYS = 30
MAX_RELATIVE_CHANGE = 0.1


def find_skewed_contract_ids(
    usage_records: DataFrame,
    invoices: DataFrame,
    tickets: DataFrame,
    start: date,
    end: date,
) -> list:
    """Return the contract ids with too many rows in ``[start, end)`` for a single task, most frequent first."""
    sources = {
        "started_at": usage_records,
        "due_date": invoices,
        "opening_date": tickets,
    }
    ids = union_tables(
        _filter_time_range(df, time_col, start, end).select("contract_id")
        for time_col, df in sources.items()
    )
    return hot_keys(drop_null_contract_ids(ids), "contract_id")


def observations(
    usage_records: DataFrame,
    invoices: DataFrame,
    tickets: DataFrame,
    start: date,
    end: date,
    hot: Sequence | None = None,
) -> dict[str, DataFrame]:
    """Return each measure's observations in ``[start, end)``, with ``contract_id``, ``day`` and ``value`` columns.

    ``hot`` accepts precomputed hot keys from ``find_skewed_contract_ids``. It does not affect the results.
    """

    def filter_and_add_day(df: DataFrame, time_col: str) -> DataFrame:
        return _filter_time_range(df, time_col, start, end).withColumn(
            "day", col(time_col).cast("date")
        )

    due_invoices = get_due_invoices(
        prune_early_loads(invoices, start, end).drop("dispute_date", "dispute_type"),
        end,
    )
    is_complaint = is_negative().eqNullSafe(True)
    return {
        "daily_usage": _daily_megabytes(
            _filter_time_range(usage_records, "started_at", start, end), start, hot
        ),
        "late_payment": filter_and_add_day(due_invoices, "due_date").withColumn(
            "value", is_late().cast("double")
        ),
        "negative_contact": filter_and_add_day(tickets, "opening_date").withColumn(
            "value", is_complaint.cast("double")
        ),
    }


def behaviour_by_period(
    measures: Mapping[str, DataFrame],
    segments: DataFrame,
    start: date,
    hot: Sequence | None = None,
) -> DataFrame:
    """Compute the mean, baseline and drift alert per cluster, period and measure.

    The baseline is the mean over all earlier periods. ``segments`` must have one ``cluster_id`` per
    ``contract_id``. Daily usage is pre-aggregated by contract and period before the join. The other
    measures have too few rows per contract and period to justify that shuffle, so they are joined
    directly, with ``hot`` contracts salted across tasks.
    """
    period_start = _period_start("day", start)
    measure_names = list(measures)
    sum_exprs = sum_columns("observations", "total")

    def prepare_measure(name: str, df: DataFrame) -> DataFrame:
        partials = df.select(
            "contract_id",
            period_start,
            expr("1L AS observations"),
            col("value").alias("total"),
        )
        if name == "daily_usage":
            partials = partials.groupBy("contract_id", "period_start").agg(*sum_exprs)
        return partials.withColumn("measure", lit(measure_names.index(name)))

    combined = union_tables(prepare_measure(name, df) for name, df in measures.items())
    if hot is not None and not hot:
        # Without salting, the join runs in the stage that builds the segments; coalesced partitions would need more memory.
        combined = combined.repartition(
            get_shuffle_partitions(segments.sparkSession), "contract_id"
        )
    group_cols = ("cluster_id", "period_start", "measure")
    totals = (
        salted_join(combined, segments, ["contract_id"], "inner", hot)
        .groupBy(*group_cols)
        .agg(*sum_exprs)
    )
    period_totals = totals.withColumn(
        "measure", get(nested_literal(measure_names, "array<string>"), "measure")
    )

    period_window = Window.partitionBy("cluster_id", "measure").orderBy("period_start")
    baseline_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
    baseline = F.sum("total").over(baseline_window) / F.sum("observations").over(
        baseline_window
    )
    mean = col("total") / col("observations")
    relative_change = try_divide("mean_value", "baseline") - 1
    means = period_totals.select(
        *group_cols,
        "observations",
        mean.alias("mean_value"),
        baseline.alias("baseline")
    )
    is_alert = (F.round(F.abs(relative_change), 9) > MAX_RELATIVE_CHANGE).eqNullSafe(
        True
    )
    return means.withColumns({"relative_change": relative_change, "alert": is_alert})


def _filter_time_range(
    df: DataFrame, time_col: str, start: date, end: date
) -> DataFrame:
    return df.filter(
        (col(time_col) >= timestamp_literal(start))
        & (col(time_col) < timestamp_literal(end))
    )


def _period_start(time_col: str, start: date) -> Column:
    days_since_start = datediff(time_col, lit(start))
    return date_add(
        lit(start), days_since_start - days_since_start % PERIOD_DAYS
    ).alias("period_start")


def _daily_megabytes(
    records: DataFrame, start: date, hot: Sequence | None
) -> DataFrame:
    """Sum the megabytes of metered records per ``contract_id`` and ``day`` into ``value``.

    Deduplication and aggregation share one shuffle by contract and period. Each task performs both
    steps, so the partition count is doubled. Hot contracts are shuffled separately for each step.
    """
    partition_cols = ("contract_id", "period_start")
    hot_df, non_hot_df = split_by_hot_keys(
        records.select(_period_start("started_at", start), "*"), "contract_id", hot
    )
    repartitioned = non_hot_df.repartition(
        2 * get_shuffle_partitions(records.sparkSession), *partition_cols
    )
    day = col("started_at").cast("date").alias("day")
    total = expr("sum(double(megabytes)) AS value")
    daily = union_tables(
        clean_metered_records(df).groupBy(*partition_cols, day).agg(total)
        for df in (repartitioned, hot_df)
    )
    return daily.drop("period_start")

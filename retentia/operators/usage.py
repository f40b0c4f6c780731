"""Classify network usage from records with ``user_id``, ``ts``, ``event_type`` and ``value`` columns."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from retentia.functions.bands import first_matching_label
from retentia.functions.dates import subtract_months, timestamp_literal
from retentia.functions.numbers import is_finite, null_to_zero, sum_columns
from retentia.functions.text import null_to_label
from retentia.operators.ordering import most_frequent
from retentia.settings import USAGE_MONTHS, require
from retentia.vocabulary import MISSING

# Maps each time slot label to its count column and SQL predicate. Monday is weekday 0.
USAGE_SLOTS = {
    "matutino": ("morning_records", "weekday < 5 AND hour BETWEEN 6 AND 11"),
    "vespertino": ("afternoon_records", "weekday < 5 AND hour BETWEEN 12 AND 17"),
    "noturno": ("night_records", "weekday < 5 AND hour NOT BETWEEN 6 AND 17"),
    "fim_semana": ("weekend_records", "weekday >= 5"),
}

# A trend or step change is significant only if it exceeds this fraction of mean daily usage.
MIN_RELATIVE_CHANGE = 0.25
# Minimum R-squared on daily usage for a linear fit to count as a trend, and for a linear or step
# fit to count as a behaviour change.
MIN_TREND_FIT, MIN_CHANGE_FIT = 0.1, 0.3

# Inclusive lower bounds of the medium and high daily usage levels.
MEDIUM_USAGE, HIGH_USAGE = 50, 200


@dataclass(frozen=True)
class DailyUsage:
    """Sparse time series of ``usage`` per user and ``day`` (zero-based from ``start``), spanning ``days`` days.

    Days without records have no row and are treated as zero usage. They contribute nothing to the sums
    used for the linear and step fits, and jumps to or from them are derived from the adjacent row.
    """

    rows: DataFrame
    start: date
    days: int

    def line_figures(self) -> list[Column]:
        """Return per-user aggregate expressions for the mean, variance, least-squares slope and explained variance."""
        day, usage = col("day"), col("usage")
        day_variance = (self.days**2 - 1) / 12
        mean = F.sum(usage) / self.days
        slope = try_divide(
            F.sum((day - (self.days - 1) / 2) * usage), lit(self.days * day_variance)
        )
        return [
            mean.alias("mean_daily"),
            (F.sum(usage**2) / self.days - mean**2).alias("variance"),
            slope.alias("slope"),
            (slope**2 * day_variance).alias("line_variance"),
        ]


def clean_metered_records(usage_records: DataFrame) -> DataFrame:
    """Return deduplicated metered records that have a contract ID, a start time and non-negative megabytes."""
    return usage_records.filter(
        "contract_id IS NOT NULL AND started_at IS NOT NULL AND megabytes >= 0"
    ).distinct()


def classify_time_of_day(records: DataFrame) -> DataFrame:
    """Count each user's records per time slot and label the busiest slot, breaking ties by ``USAGE_SLOTS`` order."""
    time_parts_df = _drop_null_user_or_timestamp(records).selectExpr(
        "user_id", "weekday(ts) AS weekday", "hour(ts) AS hour"
    )
    counts = [
        expr(f"count_if({predicate}) AS {count_col}")
        for count_col, predicate in USAGE_SLOTS.values()
    ]
    max_count = greatest(*(count_col for count_col, _ in USAGE_SLOTS.values()))
    slot = first_matching_label(
        {
            label: col(count_col) == max_count
            for label, (count_col, _) in USAGE_SLOTS.items()
        }
    )
    return time_parts_df.groupBy("user_id").agg(*counts).withColumn("usage_slot", slot)


def daily_usage(records: DataFrame, months: int = USAGE_MONTHS) -> DailyUsage:
    """Sum finite values per user and day over the last ``months`` months of data, from the first day with records."""
    require(months >= 1, "months must be at least 1.")
    valid_df = (
        _drop_null_user_or_timestamp(records)
        .filter(is_finite("value"))
        .withColumn("date", col("ts").cast("date"))
    )
    recent_dates = [
        row["date"]
        for row in valid_df.select("date")
        .distinct()
        .orderBy(desc("date"))
        .take(31 * months)
    ]
    end = max(recent_dates, default=date.max)
    start = min(
        (day for day in recent_dates if day > subtract_months(end, months)), default=end
    )
    daily_df = (
        valid_df.filter(col("ts") >= timestamp_literal(start))
        .groupBy("user_id", datediff("date", timestamp_literal(start)).alias("day"))
        .agg(F.sum("value").alias("usage"))
    )
    return DailyUsage(daily_df, start, (end - start).days + 1)


def trend(daily: DailyUsage) -> DataFrame:
    """Return each user's mean daily usage, slope, largest day-over-day change and trend label.

    Usage with no significant trend is irregular if its standard deviation exceeds its mean, and stable otherwise.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    day, usage = col("day"), col("usage")
    previous_usage = when(
        lag(day).over(user_window) == day - 1, lag(usage).over(user_window)
    ).when(day > 0, 0)
    is_next_day_missing = ~lead(day).over(user_window).eqNullSafe(day + 1) & (
        day < daily.days - 1
    )
    jumps_df = daily.rows.withColumn(
        "jump",
        greatest(
            F.abs(usage - previous_usage), when(is_next_day_missing, F.abs(usage))
        ),
    )
    stats_df = jumps_df.groupBy("user_id").agg(
        *daily.line_figures(), F.max("jump").alias("largest_jump")
    )

    slope = when(col("largest_jump") == 0, 0).otherwise(col("slope"))
    has_trend = _is_significant_change(
        slope * (daily.days - 1), "line_variance", MIN_TREND_FIT
    )
    label_conditions = {
        "crescente": has_trend & (slope > 0),
        "decrescente": has_trend & (slope < 0),
        "irregular": col("variance") > col("mean_daily") ** 2,
    }
    label = first_matching_label(label_conditions, "estável")
    return stats_df.select(
        "user_id",
        "mean_daily",
        slope.alias("slope"),
        "largest_jump",
        label.alias("trend"),
    )


def detect_usage_change(daily: DailyUsage) -> DataFrame:
    """Classify each user's usage change as abrupt, gradual or none.

    Finds the single change point whose before and after means best fit each user's series. A significant
    step is abrupt if it explains more variance than a linear fit; ``change_date`` is then the first day
    at the new level.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    cumulative_df = daily.rows.withColumns(
        {
            "so_far": F.sum("usage").over(user_window),
            "total": F.sum("usage").over(Window.partitionBy("user_id")),
        }
    )
    # The optimal change point is always adjacent to a day with records, so only those splits are evaluated.
    day, running_total = col("day"), col("so_far")
    candidate = greatest(
        _change_point_candidate(day, running_total - col("usage"), daily.days),
        _change_point_candidate(day + 1, running_total, daily.days),
    )
    stats_df = (
        cumulative_df.groupBy("user_id")
        .agg(*daily.line_figures(), F.max(candidate).alias("best"))
        .select("*", "best.*")
    )

    is_step = _is_significant_change(
        col("mean_after") - col("mean_before"), "step_variance", MIN_CHANGE_FIT
    )
    is_abrupt = is_step & (col("step_variance") > col("line_variance"))
    is_gradual = _is_significant_change(
        col("slope") * (daily.days - 1), "line_variance", MIN_CHANGE_FIT
    )
    return stats_df.select(
        "user_id",
        "mean_before",
        "mean_after",
        when(is_abrupt, date_add(timestamp_literal(daily.start), "split_day")).alias(
            "change_date"
        ),
        first_matching_label(
            {"abrupta": is_abrupt, "gradual": is_gradual}, "sem_mudança"
        ).alias("usage_change"),
    )


def select_usage_amounts(records: DataFrame) -> DataFrame:
    """Project each record to a count and a usage amount, ready to aggregate by user, day and event type."""
    return _drop_null_user_or_timestamp(records).select(
        "user_id",
        col("ts").cast("date").alias("usage_day"),
        null_to_label("event_type", MISSING).alias("event_type"),
        expr("1L AS records"),
        null_to_zero(when(is_finite("value"), col("value"))).alias("total_usage"),
    )


def classify_daily_usage(amounts: DataFrame) -> DataFrame:
    """Return the totals, most frequent event type and usage level for each user and day.

    Expects the output of ``select_usage_amounts`` summed by user, day and event type.
    """
    main_type = most_frequent("event_type", "records").alias("main_type")
    daily_df = amounts.groupBy("user_id", "usage_day").agg(
        *sum_columns("records", "total_usage"), main_type
    )
    total = col("total_usage")
    level = first_matching_label(
        {"alto": total >= HIGH_USAGE, "médio": total >= MEDIUM_USAGE}, "baixo"
    )
    return daily_df.withColumn("usage_level", level)


def _drop_null_user_or_timestamp(records: DataFrame) -> DataFrame:
    return records.filter("user_id IS NOT NULL AND ts IS NOT NULL")


def _is_significant_change(
    delta: Column, explained_variance_col: str, min_r2: float
) -> Column:
    return (F.abs(delta) > MIN_RELATIVE_CHANGE * F.abs("mean_daily")) & (
        col(explained_variance_col) >= min_r2 * col("variance")
    )


def _change_point_candidate(day: Column, usage_before: Column, num_days: int) -> Column:
    """Return a struct describing a step change that starts on ``day``.

    Explained variance is the first field so that candidates sort by it. It is null if either side is empty.
    """
    mean_before = try_divide(usage_before, day)
    mean_after = try_divide(col("total") - usage_before, num_days - day)
    explained_variance = (
        (mean_after - mean_before) ** 2 * day * (num_days - day) / num_days**2
    )
    return struct(
        explained_variance.alias("step_variance"),
        day.alias("split_day"),
        mean_before.alias("mean_before"),
        mean_after.alias("mean_after"),
    )

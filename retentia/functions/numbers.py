"""Null-preserving numeric expressions that never raise under ANSI mode."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    crc32,
    lit,
    nanvl,
    pmod,
    rint,
    try_divide,
    when,
    xxhash64,
)

# A plain cast would also accept "NaN", "Infinity" and Java suffixes such as "1d".
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def round_half_even(value: Column, digits: int) -> Column:
    """Scale, round half to even and scale back to match NumPy. ``bround`` rounds the decimal representation."""
    return rint(value * 10**digits) / 10**digits


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator) * 100


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def window_total(value: Column | str, *partition_cols: str) -> Column:
    """Return the window sum of ``value``, optionally partitioned by ``partition_cols``.

    Each window partition is processed by a single task, so use this only on small aggregates (one row
    per cluster, band or month), never on tables that grow with the input.
    """
    return F.sum(value).over(Window.partitionBy(*partition_cols))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding spaces. Invalid input gives null."""
    text = text.cast("string")
    return when(text.rlike(NUMBER_PATTERN), text).cast("double")


def hashed_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic pseudorandom number in the open interval (0, 1), hashed from ``seed`` and ``keys``.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return (pmod(xxhash64(lit(seed), *keys), lit(2**52)) + 0.5) / 2**52


def contract_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``contract_id``, so that all rows of a contract are in the same fold."""
    return (crc32("contract_id") % num_folds).cast("int")

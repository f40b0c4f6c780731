"""Bucketing of numeric values and conditions into ordered labels."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import isnan, isnull, when


@dataclass(frozen=True)
class Bands:
    """Labelled numeric ranges, defined by inclusive upper bounds in ascending order.

    The first band has a lower bound of 0, which is exclusive unless ``from_zero`` is set. ``beyond`` is
    the label for values above the last upper bound.
    """

    upper_edges: Mapping[str, float]
    beyond: str | None = None
    from_zero: bool = False

    @property
    def labels(self) -> tuple[str, ...]:
        """All labels in ascending band order."""
        return (
            (*self.upper_edges, self.beyond) if self.beyond else tuple(self.upper_edges)
        )

    def label(self, value: Column, default: str | None = None) -> Column:
        """Return the band label for ``value``, or ``default`` for null, NaN and out-of-range values."""
        is_below_range = value < 0 if self.from_zero else value <= 0
        band = when(isnull(value) | isnan(value) | is_below_range, default)
        for name, upper_bound in self.upper_edges.items():
            band = band.when(value <= upper_bound, name)
        return band.otherwise(self.beyond or default)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)

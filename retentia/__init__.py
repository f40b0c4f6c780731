"""Customer segmentation and churn analytics for subscription businesses, on Apache Spark."""

from retentia.sources.catalog import Inputs, TableLocation

__all__ = ["Inputs", "TableLocation"]
__version__ = "0.1.0"

"""Jobs that build the dashboard's chart data from segment export files.

Files are read from ``export_dir`` if it is given, and otherwise from the ``segment_exports`` table.
"""

from pyspark.sql import DataFrame, SparkSession

from retentia.operators import summaries
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.segment_exports import read_export_files, parse_exports


def read_segment_export(
    spark: SparkSession, inputs: InputsLike, *, export_dir: str | None = None
) -> DataFrame:
    """Parse the export files into a single typed table."""
    files_df = (
        read_export_files(spark, export_dir)
        if export_dir
        else Catalog(spark, inputs).table("segment_exports")
    )
    return parse_exports(files_df)


def segment_category_counts(
    spark: SparkSession, inputs: InputsLike, *, export_dir: str | None = None
) -> DataFrame:
    """Count customers by segment and loyalty status."""
    return summaries.count_category_pairs(
        read_segment_export(spark, inputs, export_dir=export_dir), "segment", "loyal"
    )


def segment_box_stats(
    spark: SparkSession, inputs: InputsLike, *, export_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics for customer age per segment."""
    return summaries.compute_box_plot_stats(
        read_segment_export(spark, inputs, export_dir=export_dir), "segment", "age"
    )

"""Parse and score online requests whose ``body`` is JSON of the form ``{"data": {feature: value}}``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from retentia.functions.columns import with_pushdown_barrier, quoted
from retentia.functions.kernels import parse_request_features
from retentia.operators.kmodes.model import SegmentModel, assign


def parse_requests(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace ``body`` with ``is_valid`` and one column per feature, null unless the request has a string value for it.

    Validation is strict. Spark's built-in JSON functions either accept trailing text and coerce
    numbers to strings, or reject duplicate keys, so the bodies are parsed in an Arrow UDF.
    """
    feature_names = list(features)

    @arrow_udf("array<string>")
    def extract_feature_values(bodies: pa.Array) -> pa.Array:
        return pa.array(
            parse_request_features(bodies.to_pylist(), feature_names),
            pa.list_(pa.string()),
        )

    parsed_df = requests_df.withColumn(
        "_values",
        with_pushdown_barrier(extract_feature_values(col("body").cast("binary"))),
    )
    return parsed_df.selectExpr(
        *(quoted(name) for name in requests_df.columns if name != "body"),
        "_values IS NOT NULL AS is_valid",
        *(
            f"_values[{index}] AS {quoted(name)}"
            for index, name in enumerate(feature_names)
        ),
    )


def score_requests(requests_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Parse requests and add the nearest ``cluster_id`` and its ``distance``, both null for invalid requests."""
    assigned_df = assign(parse_requests(requests_df, model.features), model)
    return assigned_df.withColumns(
        {name: when(col("is_valid"), col(name)) for name in ("cluster_id", "distance")}
    )

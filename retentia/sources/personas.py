"""Persona lookup table with each cluster's name, churn risk and recommended action."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from retentia.operators.kmodes.model import SegmentModel
from retentia.runtime import create_local_dataframe
from retentia.sources.catalog import Catalog
from retentia.sources.schemas import SCHEMAS

logger = logging.getLogger(__name__)


def load_personas(
    catalog: Catalog, model: SegmentModel, described: bool = False
) -> DataFrame:
    """Load the personas for the model's clusters, including ``description`` if ``described`` is set.

    The result may be empty. It has at most one row per cluster, so it is safe to broadcast.
    """
    if "personas" in catalog.inputs.tables or catalog.exists("personas"):
        personas_df = catalog.table("personas")
    else:
        logger.warning(
            "There is no personas table, so clusters go by their numbers and have no risk."
        )
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in SCHEMAS["personas"].items()
        )
        personas_df = create_local_dataframe(catalog.spark, [], schema)
    if not described:
        personas_df = personas_df.drop("description")
    elif "description" not in personas_df.columns:
        personas_df = personas_df.withColumn("description", lit(None).cast("string"))
    return broadcast(personas_df.filter(col("cluster_id").isin(*model.cluster_ids)))

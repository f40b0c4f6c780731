"""Jobs that label contracts with their segment, persona, risk and recommended action."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from retentia.functions.dates import timestamp_literal
from retentia.operators import cluster_reports, selection
from retentia.operators.contract_views import filter_valid_contracts
from retentia.operators.encoding import CODE_SUFFIX, CategoryDictionary
from retentia.operators.features import FEATURE_INPUTS
from retentia.operators.kmodes.model import (
    SegmentModel,
    cast_to_categories,
    assign,
    assign_under_each,
)
from retentia.operators.ordering import top_n_per_group
from retentia.plans.segmentation import VIEW_BUILDERS, Segmentation, build_model_rows
from retentia.plans.training import train_configured_model
from retentia.runtime import store
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.model_store import ModelRegistry
from retentia.sources.outputs import get_job_outputs, versioned_name
from retentia.sources.personas import load_personas
from retentia.vocabulary import HIGH_RISK

LABEL_COLUMNS = ("cluster_id", "persona", "risk", "recommended_action")
AD_HOC_LIST = "request"

logger = logging.getLogger(__name__)


def batch_score(
    spark: SparkSession, inputs: InputsLike, *, output_dir: str | None = None
) -> DataFrame:
    """Score all contracts with the model version in ``inputs`` (the latest by default) and write the predictions.

    Output is keyed by model version and as-of time, so a rerun overwrites only its own predictions.
    """
    segmentation = Segmentation(spark, inputs)
    version = segmentation.model.version
    as_of = segmentation.catalog.as_of
    predictions = segmentation.scored().select(
        "contract_id",
        lit(version).cast("string").alias("model_version"),
        *LABEL_COLUMNS,
        timestamp_literal(as_of).alias("predicted_at"),
    )
    if version is None:
        logger.warning("No segment model is stored, so no contract was scored.")
        return predictions
    outputs = get_job_outputs(spark, inputs, "batch_score", output_dir)
    return outputs.table(
        versioned_name(f"predictions/{as_of:%Y%m%d_%H%M%S}", version), predictions
    )


def score_customers(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    contract_ids: Sequence[str] = (),
    documents: Sequence[str] = (),
    limit: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the contracts matching the given contract IDs and tax IDs, or those in the stored key lists.

    An empty list applies no filter. ``limit`` keeps only the first contracts by ID; 0 keeps all. The
    stored key lists are used only if none of these three arguments is given. Counts by cluster and
    risk are reported, and the results are written as CSV if ``output_dir`` is set.
    """
    segmentation = Segmentation(spark, inputs, model_required=True)
    catalog = segmentation.catalog
    model = segmentation.model
    outputs = get_job_outputs(spark, inputs, "score_customers", output_dir)
    contracts, *histories = catalog.sources()
    required_columns = {
        "customer_name",
        "customer_doc",
        *FEATURE_INPUTS,
        *model.features,
    }
    contracts = filter_valid_contracts(
        contracts.select(
            [name for name in contracts.columns if name in required_columns]
        )
    )
    if contract_ids or documents or limit is not None:
        matched = selection.get_first_rows(
            selection.filter_by_ids_and_documents(contracts, contract_ids, documents),
            limit,
        )
        selected = matched.withColumn("list_name", lit(AD_HOC_LIST))
    else:
        selected = selection.filter_by_key_lists(contracts, catalog.table("key_lists"))
    selected = store(selected)

    view = VIEW_BUILDERS[model.rules](
        selected, *selection.prefilter_histories(selected, *histories), catalog.as_of
    )
    scored = cluster_reports.with_personas(
        segmentation.place(view), segmentation.personas
    )
    results = store(
        scored.select(
            "list_name",
            "contract_id",
            "customer_name",
            "contract_value",
            *LABEL_COLUMNS,
        )
    )
    outputs.report("prediction_summary", cluster_reports.prediction_summary(results))
    if output_dir:
        outputs.csv("scored_customers", results)
    return results


def score_configured_model(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    contract_ids: Sequence[str] = (),
    limit: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the contract view using a model from ``train_configured_model`` and its stored category dictionary.

    The model version in ``inputs`` is loaded from ``inputs.model_dir``; if that is not set, a model is
    trained and published first. An empty ``contract_ids`` selects all contracts, and ``limit`` keeps
    only the first by ID. Categories missing from the dictionary count as a mismatch against every mode.
    """
    resolved_inputs = Catalog(spark, inputs).inputs
    if resolved_inputs.model_dir is None:
        outputs = get_job_outputs(spark, inputs, "score_configured_model", output_dir)
        train_configured_model(spark, inputs, output_dir=outputs.folder)
        resolved_inputs = replace(
            resolved_inputs, model_dir=outputs.path("models"), model_version=None
        )
    segmentation = Segmentation(spark, resolved_inputs, model_required=True)
    catalog = segmentation.catalog
    model = segmentation.model
    dictionary = ModelRegistry(spark, resolved_inputs.model_dir).dictionary(
        model.version
    )

    contracts, *histories = catalog.sources()
    if contract_ids or limit:
        matched = selection.filter_by_ids_and_documents(
            filter_valid_contracts(contracts), contract_ids, ()
        )
        contracts = store(selection.get_first_rows(matched, limit))
        histories = selection.prefilter_histories(contracts, *histories)
    view = VIEW_BUILDERS[model.rules](contracts, *histories, catalog.as_of)
    model = model.restricted_to(view.columns)
    assignments = _assign_by_codes(
        cast_to_categories(view, model.features), model, dictionary
    )
    return cluster_reports.with_personas(
        assignments, load_personas(catalog, model, described=True)
    ).select(
        "contract_id",
        *model.features,
        "cluster_id",
        "distance",
        "persona",
        "description",
        "risk",
        "recommended_action",
        timestamp_literal(catalog.as_of).alias("predicted_at"),
    )


def kmodes_assign(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Assign every contract to its nearest mode for each stored model version."""
    segmentation = Segmentation(spark, inputs)
    df = cast_to_categories(
        build_model_rows(segmentation.catalog, segmentation.model.rules),
        segmentation.model.features,
    )
    columns = ("contract_id", "model_version", "cluster_id", "distance")
    return segmentation.over_all_versions(
        lambda models: assign_under_each(df, models).select(*columns)
    )


def prediction_summary(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Count the scored contracts by cluster and by risk."""
    return cluster_reports.prediction_summary(Segmentation(spark, inputs).scored())


def high_risk_contracts(
    spark: SparkSession, inputs: InputsLike, *, shown: int = 10
) -> DataFrame:
    """Count the contracts in high-risk segments and list the first ``shown`` by ID."""
    scored = Segmentation(spark, inputs).scored().filter(col("risk") == HIGH_RISK)
    high_risk = store(
        scored.select("contract_id", "customer_name", "cluster_id", "persona")
    )
    preview = top_n_per_group(
        high_risk,
        [],
        ["contract_id", asc_nulls_last("customer_name"), "cluster_id"],
        shown,
    )
    total = lit(high_risk.count()).cast("bigint")
    return preview.select(
        col("place").alias("row_rank"),
        *high_risk.columns,
        total.alias("high_risk_total"),
    )


def _assign_by_codes(
    df: DataFrame, model: SegmentModel, dictionary: CategoryDictionary
) -> DataFrame:
    """Encode both the rows and the model's modes with ``dictionary``, then assign each row to its nearest mode."""
    code_columns = tuple(name + CODE_SUFFIX for name in model.features)

    def encode(table: DataFrame) -> DataFrame:
        return cast_to_categories(
            dictionary.encode(table, unseen_as_null=False), code_columns
        )

    modes = sorted(
        encode(model.to_table(df.sparkSession))
        .select("cluster_id", *code_columns)
        .collect()
    )
    return assign(
        encode(df),
        replace(
            model, features=code_columns, modes=tuple(tuple(mode[1:]) for mode in modes)
        ),
    )

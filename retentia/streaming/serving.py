"""Streaming jobs that score online requests and rescore contracts as new tickets arrive."""

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from retentia.errors import SourceError
from retentia.operators import rollups
from retentia.operators.churn.campaigns import risk_tier
from retentia.operators.cluster_reports import with_personas
from retentia.operators.contract_views import model_view
from retentia.operators.features import support_profile
from retentia.operators.joins import union_tables
from retentia.operators.kmodes.fitting import fit, materialize_combinations
from retentia.operators.merging import max_by_key, sum_by_key
from retentia.operators.requests import score_requests
from retentia.plans.churn import DEFAULT_RISK_CUTOFFS, ChurnModel
from retentia.plans.scoring import batch_score
from retentia.plans.segmentation import Segmentation, build_model_rows
from retentia.plans.training import REPRODUCIBLE_FIT_SETTINGS
from retentia.runtime import run_concurrently
from retentia.settings import KModesSettings, RiskCutoffs
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.keyed_table import BucketedTable
from retentia.sources.model_store import ModelRegistry, load_current_model
from retentia.sources.outputs import (
    OutputStore,
    get_job_outputs,
    get_resumable_outputs,
    versioned_name,
)
from retentia.streaming.runner import Streams
from retentia.vocabulary import SEGMENT_FEATURES

RESPONSE_COLUMNS = ("request_id", "received_at", "is_valid", "cluster_id")

# Column order matters: total_tickets only increases and is compared early, so the max row is the latest.
RESCORED_COLUMNS = (
    "contract_id",
    "total_tickets",
    "negative_tickets",
    "support_profile",
    "initial_cluster",
    "cluster_id",
    "risk",
)


def stream_score(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign each incoming request to a cluster, using the model loaded at startup.

    Responses are appended to the ``answers`` table along with the model version. Invalid requests
    get a response flagged as invalid.
    """
    catalog = Catalog(spark, inputs)
    model = load_current_model(catalog, required=True)
    scored = score_requests(catalog.stream("score_requests"), model)
    responses = scored.select(
        *RESPONSE_COLUMNS, "distance", lit(model.version).alias("model_version")
    )
    with Streams(
        get_resumable_outputs(spark, "stream_score", output_dir, interval)
    ) as streams:
        read_responses = streams.append("answers", responses, interval)
    return read_responses().drop("model_version")


def stream_churn_score(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    cutoffs: RiskCutoffs = DEFAULT_RISK_CUTOFFS,
    classifier_dir: str | None = None,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each incoming request's segment, churn probability and risk tier to ``churn_answers``.

    Results match ``churn_risk_score`` for a contract with the same features. The classifiers are
    trained first unless ``classifier_dir`` points to saved ones.
    """
    segmentation = Segmentation(spark, inputs, model_required=True)
    outputs = get_resumable_outputs(spark, "stream_churn_score", output_dir, interval)
    model = ChurnModel(segmentation, classifier_dir, outputs)
    predictions = model.classifiers.predict(
        score_requests(segmentation.catalog.stream("score_requests"), model.segments)
    )
    probability = when(col("is_valid"), col("churn_probability"))
    responses = predictions.select(
        *RESPONSE_COLUMNS,
        probability.alias("churn_probability"),
        risk_tier(probability, cutoffs).alias("risk_tier"),
    )
    with Streams(outputs) as streams:
        read_responses = streams.append("churn_answers", responses, interval)
    return read_responses()


def stream_rescore_contracts(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the support profile, segment and risk of each contract that receives a new ticket.

    Ticket counts are kept in Spark's state store, one entry per contract. The other contract features
    are snapshotted by id on the first run for a model version and are not refreshed afterwards.
    """
    segmentation = Segmentation(spark, inputs)
    job_outputs = get_resumable_outputs(
        spark, "stream_rescore_contracts", output_dir, interval
    )
    outputs = OutputStore(
        spark, job_outputs.path(versioned_name("rescoring", segmentation.model.version))
    )
    snapshot = BucketedTable(
        spark,
        outputs.path("contracts_by_id"),
        "contract_id",
        lambda: _build_initial_contract_state(segmentation),
    )

    def rescore(batch_counts: DataFrame) -> DataFrame:
        assigned = segmentation.place(
            snapshot.join(batch_counts).withColumn("support_profile", support_profile())
        )
        return with_personas(assigned, segmentation.personas).select(
            "contract_row", *RESCORED_COLUMNS
        )

    ticket_counts = rollups.ticket_counts(segmentation.catalog.stream("tickets"))
    with Streams(outputs) as streams:
        read_rescored = streams.fold(
            "rescored_contracts",
            ticket_counts,
            max_by_key("contract_row"),
            interval,
            step=rescore,
        )
    return read_rescored().drop("contract_row")


def retrain_and_serve(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    settings: KModesSettings = REPRODUCIBLE_FIT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and publish a model, then reload it from storage to score all contracts and the request stream.

    Returns one row per cluster with its training size and its batch and stream scoring totals.
    """
    catalog = Catalog(spark, inputs)
    outputs = get_job_outputs(spark, inputs, "retrain_and_serve", output_dir)
    trained = fit(
        materialize_combinations(build_model_rows(catalog), SEGMENT_FEATURES),
        SEGMENT_FEATURES,
        settings,
    ).final
    if not trained.model.modes:
        raise SourceError("There are no contracts with an id to train on.")
    version = ModelRegistry(spark, outputs.path("models")).publish(
        trained.model, asdict(settings)
    )

    serving_inputs = replace(
        catalog.inputs, model_dir=outputs.path("models"), model_version=version
    )
    jobs = [
        partial(batch_score, spark, serving_inputs, output_dir=outputs.folder),
        partial(
            stream_score,
            spark,
            serving_inputs,
            output_dir=outputs.path(versioned_name("serving", version)),
        ),
    ]
    predictions, responses = run_concurrently(spark, jobs)
    metric_dfs = [
        trained.model.to_table(spark, {"trained_contracts bigint": trained.sizes}).drop(
            *SEGMENT_FEATURES
        ),
        predictions.selectExpr("cluster_id", "1L AS scored_contracts"),
        responses.filter("is_valid").selectExpr(
            "cluster_id", "1L AS requests", "distance AS request_cost"
        ),
    ]
    return sum_by_key("cluster_id")(union_tables(metric_dfs)).fillna(0)


def _build_initial_contract_state(segmentation: Segmentation) -> DataFrame:
    contracts, tickets, cancellations = segmentation.catalog.sources()
    baseline = model_view(
        contracts, tickets.filter("false"), cancellations, segmentation.catalog.as_of
    )
    return segmentation.place(baseline).select(
        monotonically_increasing_id().alias("contract_row"),
        "contract_id",
        col("cluster_id").alias("initial_cluster"),
        *segmentation.standard_model().features,
    )

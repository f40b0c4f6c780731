"""Jobs that predict churn and plan retention campaigns.

Segment assignment excludes churn status to avoid target leakage. One fifth of the contracts is
held out from all training. Jobs train new classifiers unless ``classifier_dir`` points to saved
ones, such as the ``churn_classifiers`` directory in an earlier run's output.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from retentia.errors import ModelError
from retentia.operators.churn import campaigns, uplift
from retentia.operators.churn.metrics import classification_metrics
from retentia.operators.churn.predictors import CHURN_FEATURES, build_labelled_rows
from retentia.operators.churn.segment_classifiers import fit_segment_classifiers
from retentia.operators.churn.selection import (
    SEARCH_SPACE,
    SearchSpace,
    compare_classifiers,
)
from retentia.operators.cluster_reports import deduplicate_by_contract, with_personas
from retentia.operators.kmodes.model import assign
from retentia.plans.segmentation import Segmentation, build_model_rows
from retentia.runtime import store
from retentia.settings import CHURN_ALGORITHMS, CampaignTerms, RiskCutoffs
from retentia.sources import classifier_store
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.outputs import OutputStore, get_job_outputs

DEFAULT_RISK_CUTOFFS = RiskCutoffs()
DEFAULT_CAMPAIGN_TERMS = CampaignTerms()

CHOSEN_CLASSIFIER = "chosen_classifier"


class ChurnModel:
    """The current segment model (``segments``), excluding churn status, and its ``classifiers`` loaded from storage."""

    def __init__(
        self,
        segmentation: Segmentation,
        classifier_dir: str | None,
        outputs: OutputStore,
    ):
        self._catalog = segmentation.catalog
        self._stored_contracts: DataFrame | None = None
        self.segments = segmentation.standard_model().restricted_to(CHURN_FEATURES)
        model_dir = classifier_dir or self._train(outputs)
        self.classifiers = classifier_store.load_segment_classifiers(
            self._catalog.spark, model_dir
        )
        if self.classifiers.segment_version != self.segments.version:
            raise ModelError(
                f"The classifiers in {model_dir} belong to segment model {self.classifiers.segment_version}."
            )

    def predictions(self) -> DataFrame:
        """Return every contract row with its segment, churn label and churn probability."""
        return self.classifiers.predict(self._stored_contracts or self._contracts())

    def _contracts(self) -> DataFrame:
        return assign(
            build_labelled_rows(build_model_rows(self._catalog)), self.segments
        )

    def _train(self, outputs: OutputStore) -> str:
        """Train and save the classifiers, and return their directory."""
        self._stored_contracts, model_dir = store(self._contracts()), outputs.path(
            "churn_classifiers"
        )
        fitted = fit_segment_classifiers(self._stored_contracts.filter("NOT held_out"))
        classifiers = replace(fitted, segment_version=self.segments.version)
        classifier_store.save_segment_classifiers(outputs.spark, classifiers, model_dir)
        return model_dir


def churn_models_by_cluster(
    spark: SparkSession, inputs: InputsLike, *, output_dir: str | None = None
) -> DataFrame:
    """Train and save a churn classifier per segment, and return predictions for the holdout set."""
    outputs = get_job_outputs(spark, inputs, "churn_models_by_cluster", output_dir)
    predictions_df = (
        ChurnModel(Segmentation(spark, inputs), None, outputs)
        .predictions()
        .filter("held_out")
    )
    return predictions_df.select(
        "contract_id", "cluster_id", "model_scope", "churned", "churn_probability"
    )


def churn_model_monitor(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    cutoffs: RiskCutoffs = DEFAULT_RISK_CUTOFFS,
    classifier_dir: str | None = None,
) -> DataFrame:
    """Evaluate each segment's classifier on the holdout set and flag those below the quality threshold."""
    outputs = get_job_outputs(spark, inputs, "churn_model_monitor", None)
    predictions_df = (
        ChurnModel(Segmentation(spark, inputs), classifier_dir, outputs)
        .predictions()
        .filter("held_out")
    )
    return classification_metrics(predictions_df, ["cluster_id"], cutoffs.medium_risk)


def churn_model_selection(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    algorithms: Sequence[str] = CHURN_ALGORITHMS,
    search_space: SearchSpace = SEARCH_SPACE,
    predictors: Sequence[str] = CHURN_FEATURES,
    cutoffs: RiskCutoffs = DEFAULT_RISK_CUTOFFS,
    seed: int = 42,
    output_dir: str | None = None,
) -> DataFrame:
    """Cross-validate and test each churn algorithm, and save the best classifier with its hyperparameters.

    ``search_space`` overrides the hyperparameter grid for the algorithms it lists. ``predictors`` may also
    include the six numeric measures that the features are derived from, but nearly every row then has a
    unique predictor combination, so grouping barely reduces the training data.
    """
    labelled_df = build_labelled_rows(build_model_rows(Catalog(spark, inputs)))
    param_grids = {
        name: search_space.get(name, SEARCH_SPACE.get(name, ())) for name in algorithms
    }
    report_df, best_classifier = compare_classifiers(
        labelled_df, param_grids, predictors, cutoffs.medium_risk, seed
    )
    if best_classifier:
        outputs = get_job_outputs(spark, inputs, "churn_model_selection", output_dir)
        classifier_store.save_tuned_classifier(
            spark, best_classifier, outputs.path(CHOSEN_CLASSIFIER)
        )
    return report_df


def serve_chosen_classifier(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    cutoffs: RiskCutoffs = DEFAULT_RISK_CUTOFFS,
    classifier_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict every contract's churn probability and risk tier with the classifier saved by model selection.

    ``classifier_dir`` is the ``chosen_classifier`` directory of an earlier run. If omitted, model selection runs first.
    """
    outputs = get_job_outputs(spark, inputs, "serve_chosen_classifier", output_dir)
    if classifier_dir is None:
        if (
            churn_model_selection(
                spark, inputs, cutoffs=cutoffs, output_dir=outputs.folder
            )
            .filter("chosen")
            .isEmpty()
        ):
            raise ModelError(
                "No churn classifier was chosen, as there are too few contracts of each outcome."
            )
    classifier = classifier_store.load_tuned_classifier(
        spark, classifier_dir or outputs.path(CHOSEN_CLASSIFIER)
    )
    scores_df = classifier.predict(
        build_labelled_rows(build_model_rows(Catalog(spark, inputs)))
    ).select(
        "contract_id",
        "held_out",
        "churned",
        lit(classifier.algorithm).alias("algorithm"),
        "churn_probability",
        campaigns.risk_tier(col("churn_probability"), cutoffs).alias("risk_tier"),
    )
    return outputs.table("chosen_predictions", scores_df)


def churn_risk_score(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    cutoffs: RiskCutoffs = DEFAULT_RISK_CUTOFFS,
    classifier_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every active contract with its segment, churn probability and risk tier, and write the scores."""
    outputs = get_job_outputs(spark, inputs, "churn_risk_score", output_dir)
    return _write_risk_scores(
        Segmentation(spark, inputs), cutoffs, classifier_dir, outputs
    )


def retention_campaign_groups(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    cutoffs: RiskCutoffs = DEFAULT_RISK_CUTOFFS,
    classifier_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report revenue at risk by segment and risk tier, and write each group's active contracts as a partition."""
    segmentation = Segmentation(spark, inputs)
    outputs = get_job_outputs(spark, inputs, "retention_campaign_groups", output_dir)
    scores_df = _write_risk_scores(segmentation, cutoffs, classifier_dir, outputs)
    outputs.table("campaign_lists", scores_df, partition_by=("cluster_id", "risk_tier"))
    return campaigns.campaign_groups(scores_df, segmentation.personas)


def campaign_return_by_cluster(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    terms: CampaignTerms = DEFAULT_CAMPAIGN_TERMS,
    cutoffs: RiskCutoffs = DEFAULT_RISK_CUTOFFS,
    classifier_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the ROI of a retention offer to each segment's at-risk contracts, under the given ``terms``."""
    segmentation = Segmentation(spark, inputs)
    outputs = get_job_outputs(spark, inputs, "campaign_return_by_cluster", output_dir)
    scores_df = _write_risk_scores(segmentation, cutoffs, classifier_dir, outputs)
    groups_df = campaigns.campaign_groups(scores_df, segmentation.personas)
    return campaigns.expected_campaign_roi(groups_df, segmentation.personas, terms)


def campaign_uplift_by_cluster(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    follow_up_days: int = 90,
    horizon_months: int = DEFAULT_CAMPAIGN_TERMS.horizon_months,
) -> DataFrame:
    """Measure each segment's ROI on past retention campaigns, based on churn within ``follow_up_days`` of a contact.

    Segment assignment excludes churn status, which would otherwise leak the measured outcome into the segments.
    """
    segmentation = Segmentation(spark, inputs)
    catalog = segmentation.catalog
    segment_model = segmentation.standard_model().restricted_to(CHURN_FEATURES)
    contacts_df = catalog.table("campaigns")
    cancellations_df = catalog.table("cancellations")
    members_df = uplift.campaign_members(
        contacts_df, cancellations_df, catalog.as_of, timedelta(follow_up_days)
    )
    contracts_df = deduplicate_by_contract(
        assign(build_model_rows(catalog), segment_model)
    )
    return uplift.measured_campaign_roi(
        members_df.join(contracts_df, "contract_id"), horizon_months
    )


def _write_risk_scores(
    segmentation: Segmentation,
    cutoffs: RiskCutoffs,
    classifier_dir: str | None,
    outputs: OutputStore,
) -> DataFrame:
    active_df = (
        ChurnModel(segmentation, classifier_dir, outputs)
        .predictions()
        .filter("NOT churned")
    )
    scores_df = with_personas(active_df, segmentation.personas).select(
        "contract_id",
        "cluster_id",
        "persona",
        "contract_value",
        "churn_probability",
        campaigns.risk_tier(col("churn_probability"), cutoffs).alias("risk_tier"),
    )
    return outputs.table("churn_predictions", scores_df)

"""Tests for churn classifier holdout performance and the reports built on predicted probabilities."""

import json
import random
import zlib
from bisect import bisect_right
from collections import Counter
from dataclasses import replace

import pytest

from retentia import Inputs, TableLocation
from retentia.errors import ModelError, SettingsError
from retentia.operators.churn import campaigns
from retentia.operators.churn.metrics import classification_metrics
from retentia.operators.churn.predictors import CHURN_FEATURES
from retentia.operators.churn.segment_classifiers import fit_segment_classifiers
from retentia.plans import churn
from retentia.runtime import create_local_dataframe
from retentia.settings import CampaignTerms, RiskCutoffs
from retentia.sources.catalog import Catalog
from retentia.sources.classifier_store import (
    load_segment_classifiers,
    load_tuned_classifier,
)
from retentia.sources.model_store import load_current_model
from retentia.streaming import serving
from retentia.vocabulary import SEGMENT_MEASURES
from tests import brute_force, made_up
from tests.comparing import assert_rows_equal, run_statement_as_dicts

EXAMPLES_SCHEMA = ", ".join(
    [
        "cluster_id bigint",
        "churned boolean",
        *(f"{name} string" for name in CHURN_FEATURES),
    ]
)


def is_held_out(contract_id):
    return zlib.crc32(contract_id.encode()) % 5 == 0


def example(cluster_id, churned, band):
    return (cluster_id, churned, band, *["same"] * (len(CHURN_FEATURES) - 1))


@pytest.fixture(scope="module")
def trained(spark, medium, tmp_path_factory):
    """Train the classifiers and return the holdout predictions and the classifier directory."""
    output_dir = tmp_path_factory.mktemp("churn")
    return (
        churn.churn_models_by_cluster(spark, medium, output_dir=output_dir).collect(),
        f"{output_dir}/churn_classifiers",
    )


def test_holdout_predictions_use_expected_model_and_meet_min_auc(
    spark, medium, trained
):
    model = load_current_model(Catalog(spark, medium)).restricted_to(CHURN_FEATURES)
    rows = [
        (
            row["contract_id"],
            model.cluster_ids[
                brute_force.find_nearest_mode(
                    [row[name] for name in CHURN_FEATURES], model.modes
                )
            ],
            row["churn_status"] != "ativo",
        )
        for row in run_statement_as_dicts("clustering_features", medium)
    ]
    train_counts = Counter(
        (cluster, churned)
        for contract_id, cluster, churned in rows
        if not is_held_out(contract_id)
    )
    clusters_with_classifier = {
        cluster
        for cluster, _ in train_counts
        if train_counts[cluster, True] * train_counts[cluster, False]
        and train_counts[cluster, True] + train_counts[cluster, False] >= 100
    }
    expected = [
        (
            contract_id,
            cluster,
            "cluster" if cluster in clusters_with_classifier else "global",
            churned,
        )
        for contract_id, cluster, churned in rows
    ]
    assert_rows_equal(
        [row[:4] for row in trained[0]],
        [row for row in expected if is_held_out(row[0])],
    )
    assert brute_force.area_under_curve(trained[0]) >= 0.7


def test_training_is_independent_of_holdout_labels_and_row_order(
    spark, awkward, tmp_path
):
    tables = made_up.make_edge_case_tables()
    tables["contracts"] = [
        (
            {**row, "cancellation_date": made_up.YEAR_AGO}
            if is_held_out(row.get("contract_id") or "")
            else row
        )
        for row in reversed(tables["contracts"])
    ]
    classifiers = []
    for data_dir in (awkward, made_up.write_tables(tmp_path / "changed", tables)):
        churn.churn_models_by_cluster(spark, data_dir, output_dir=tmp_path)
        classifiers.append(
            load_segment_classifiers(spark, f"{tmp_path}/churn_classifiers")
        )
    assert classifiers[0] == classifiers[1]


def test_segment_classifiers_learn_opposite_patterns_and_score_unseen_values(spark):
    rng = random.Random(2)
    rows = [
        example(cluster, (band == "ab"[cluster]) == (rng.random() < 0.9), band)
        for cluster in (0, 1)
        for band in "ab" * 1500
    ]
    classifiers = fit_segment_classifiers(
        create_local_dataframe(
            spark, [*rows, *[example(2, False, "a")] * 150], EXAMPLES_SCHEMA
        )
    )
    assert list(classifiers.own) == [0, 1]
    test_rows = [
        example(0, None, "a"),
        example(1, None, "a"),
        example(0, None, "new"),
        example(9, None, None),
    ]
    predictions = classifiers.predict(
        create_local_dataframe(spark, test_rows, EXAMPLES_SCHEMA)
    ).collect()
    assert [row.model_scope for row in predictions] == [
        "cluster",
        "cluster",
        "cluster",
        "global",
    ]
    assert (
        predictions[0].churn_probability > 0.7
        and predictions[1].churn_probability < 0.3
    )
    assert all(0 < row.churn_probability < 1 for row in predictions)


@pytest.mark.parametrize(("categories", "rows_each"), [(60, 2_000), (5_000, 24)])
def test_every_category_gets_a_weight(spark, categories, rows_each):
    # Only categories outside the 20 most frequent are predictive of churn.
    bands_df = spark.range((categories + 20) * rows_each).selectExpr(
        f"id div {rows_each} % {categories} AS band", "id"
    )
    train_df = bands_df.selectExpr(
        "id % 2 AS cluster_id",
        "pmod(hash(id), 10) < IF(band < 20, 5, 1 + band % 2 * 8) AS churned",
        f"string(band) AS {CHURN_FEATURES[0]}",
        *(f"'same' AS {name}" for name in CHURN_FEATURES[1:]),
    )
    classifiers = fit_segment_classifiers(train_df)
    assert len(classifiers.fallback.weights[CHURN_FEATURES[0]]) == categories
    assert (
        classification_metrics(classifiers.predict(train_df), [], 0.4).first().auc > 0.8
    )


def test_monitor_metrics_match_brute_force(spark, medium, trained, as_if_large):
    expected = []
    for cluster in {row.cluster_id for row in trained[0]}:
        rows = [row for row in trained[0] if row.cluster_id == cluster]
        flagged_labels = [row.churned for row in rows if row.churn_probability >= 0.4]
        positives, true_positives, auc = (
            sum(row.churned for row in rows),
            sum(flagged_labels),
            brute_force.area_under_curve(rows),
        )
        precision, recall = (
            true_positives / len(flagged_labels) if flagged_labels else None
        ), (true_positives / positives if positives else None)
        degraded = any(
            metric is not None and metric < threshold
            for metric, threshold in [(auc, 0.7), (precision, 0.6), (recall, 0.6)]
        )
        expected.append(
            (
                cluster,
                len(rows),
                positives,
                auc,
                len(flagged_labels),
                true_positives,
                precision,
                recall,
                degraded,
            )
        )
    assert_rows_equal(
        churn.churn_model_monitor(spark, medium, classifier_dir=trained[1]), expected
    )


@pytest.fixture(scope="module")
def risk_scores(spark, medium):
    """Return risk scores from a separate run that trains its own classifiers."""
    return churn.churn_risk_score(spark, medium).collect()


def test_risk_scores_cover_active_contracts_and_match_holdout_predictions(
    medium, trained, risk_scores
):
    active_rows = [
        row
        for row in run_statement_as_dicts("clustering_features", medium)
        if row["churn_status"] == "ativo"
    ]
    assert len(risk_scores) == len(active_rows)
    holdout_scores = sorted(
        (row.contract_id, row.churn_probability)
        for row in risk_scores
        if is_held_out(row.contract_id)
    )
    assert holdout_scores == sorted(
        (row.contract_id, row.churn_probability)
        for row in trained[0]
        if not row.churned
    )
    for row in risk_scores:
        assert (
            row.risk_tier
            == ("BAIXO", "MÉDIO", "ALTO")[
                bisect_right([0.4, 0.7], row.churn_probability)
            ]
        )


def test_campaign_groups_aggregate_risk_scores(
    spark, medium, trained, risk_scores, tmp_path
):
    def sum_fees(rows):
        return sum(row.contract_value or 0 for row in rows)

    groups = churn.retention_campaign_groups(
        spark, medium, classifier_dir=trained[1], output_dir=tmp_path
    ).collect()
    assert len(groups) == 3 * len({row.cluster_id for row in risk_scores})
    for group in groups:
        cluster_rows = [
            row for row in risk_scores if row.cluster_id == group.cluster_id
        ]
        tier_rows = [row for row in cluster_rows if row.risk_tier == group.risk_tier]
        revenue_at_risk = sum(
            sum_fees([row]) * row.churn_probability for row in tier_rows
        )
        assert group[3:] == pytest.approx(
            (
                len(cluster_rows),
                sum_fees(cluster_rows),
                len(tier_rows),
                sum_fees(tier_rows),
                revenue_at_risk,
            )
        )
    counts_df = (
        spark.read.parquet(f"{tmp_path}/campaign_lists")
        .groupBy("cluster_id", "risk_tier")
        .count()
    )
    assert_rows_equal(
        counts_df,
        [
            (group.cluster_id, group.risk_tier, group.contracts)
            for group in groups
            if group.contracts
        ],
    )


def test_rejects_classifiers_from_different_segment_model(spark, awkward, trained):
    with pytest.raises(ModelError, match="belong to segment model"):
        churn.churn_risk_score(spark, awkward, classifier_dir=trained[1])


def test_streaming_scores_match_batch_predictions(spark, medium, trained, tmp_path):
    contracts = [
        row
        for row in run_statement_as_dicts("clustering_features", medium)
        if is_held_out(row["contract_id"])
    ]
    bodies = [*(json.dumps({"data": row}) for row in contracts), "ping"]
    requests = [
        {"request_id": n, "received_at": made_up.YEAR_AGO, "body": body}
        for n, body in enumerate(bodies)
    ]
    model_tables = {"segment_modes": TableLocation(f"{medium}/segment_modes.parquet")}
    inputs = Inputs(
        made_up.write_tables(tmp_path, {"score_requests": requests}),
        tables=model_tables,
    )

    *responses, invalid_response = sorted(
        serving.stream_churn_score(spark, inputs, classifier_dir=trained[1]).collect()
    )
    assert invalid_response[2:] == (False, None, None, None)
    actual = [
        (row["contract_id"], response.cluster_id, response.churn_probability)
        for row, response in zip(contracts, responses)
    ]
    assert_rows_equal(
        actual,
        [
            (row.contract_id, row.cluster_id, row.churn_probability)
            for row in trained[0]
        ],
    )


def test_campaign_roi_matches_hand_computed_values(spark):
    rows = [
        (0, 100.0, 0.8, "ALTO"),
        (0, 200.0, 0.5, "MÉDIO"),
        (0, 900.0, 0.1, "BAIXO"),
        (3, 50.0, 0.1, "BAIXO"),
    ]
    scores_df = create_local_dataframe(
        spark,
        rows,
        "cluster_id bigint, contract_value double, churn_probability double, risk_tier string",
    )
    personas_df = made_up.make_dataframe(
        spark, "personas", *made_up.make_edge_case_tables()["personas"]
    )
    terms = CampaignTerms(
        contact_cost=10,
        save_rate=0.5,
        horizon_months=10,
        discount=0.1,
        discount_months=2,
    )
    expected = [
        (0, "Persona 0", "Action 0", 3, 2, 180.0, 62.0, 900.0, 838.0, 83800 / 62),
        (3, "Cluster 3", None, 1, 0, 0.0, 0.0, 0.0, 0.0, None),
    ]
    assert_rows_equal(
        campaigns.expected_campaign_roi(
            campaigns.campaign_groups(scores_df, personas_df), personas_df, terms
        ),
        expected,
    )


def test_model_selection_saves_the_evaluated_classifier(spark, medium, tmp_path):
    report = churn.churn_model_selection(spark, medium, output_dir=tmp_path).collect()
    (chosen,) = [row for row in report if row.chosen]
    assert (
        len(report) == 3
        and chosen.cv_auc == max(row.cv_auc for row in report)
        and chosen.test_auc >= 0.7
    )

    scored_df = churn.serve_chosen_classifier(
        spark, medium, classifier_dir=f"{tmp_path}/chosen_classifier"
    )
    predictions = scored_df.filter("held_out").collect()
    assert (predictions[0].algorithm, len(predictions)) == (
        chosen.algorithm,
        chosen.test_rows,
    )
    assert brute_force.area_under_curve(predictions) == pytest.approx(chosen.test_auc)


@pytest.mark.parametrize(
    ("algorithm", "settings"),
    [
        ("gradient_boosting", {"maxIter": 90}),
        ("random_forest", {"numTrees": 3}),
        ("logistic_regression", {}),
    ],
)
def test_serves_each_algorithm_with_custom_hyperparameters_and_predictors(
    spark, awkward, tmp_path, algorithm, settings
):
    options = {
        "search_space": {algorithm: [settings]},
        "predictors": ["region", *SEGMENT_MEASURES],
    }
    churn.churn_model_selection(
        spark, awkward, algorithms=[algorithm], output_dir=tmp_path, **options
    )
    classifier = load_tuned_classifier(spark, f"{tmp_path}/chosen_classifier")
    assert (
        classifier.settings.keys() == settings.keys()
        and classifier.settings.get("maxIter", 0) < 90
    )
    predictions = churn.serve_chosen_classifier(
        spark, awkward, classifier_dir=f"{tmp_path}/chosen_classifier"
    ).collect()
    assert len(predictions) == len(
        run_statement_as_dicts("clustering_features", awkward)
    )
    assert all(
        0 <= row.churn_probability <= 1 and row.algorithm == algorithm
        for row in predictions
    )


def test_rejects_invalid_settings(spark, small):
    with pytest.raises(SettingsError, match="perceptron"):
        churn.churn_model_selection(spark, small, algorithms=["perceptron"])
    with pytest.raises(SettingsError, match="churn_status"):
        churn.churn_model_selection(spark, small, predictors=["churn_status"])
    with pytest.raises(SettingsError, match="at most 50"):
        churn.churn_model_selection(
            spark, small, search_space={"random_forest": [{}] * 50}
        )
    with pytest.raises(ModelError, match="No churn classifier"):
        churn.serve_chosen_classifier(spark, small, classifier_dir=small)
    for overrides in ({"medium_risk": 0.8}, {"medium_risk": -0.1}, {"high_risk": 1.1}):
        with pytest.raises(SettingsError):
            replace(RiskCutoffs(), **overrides)
    with pytest.raises(SettingsError):
        CampaignTerms(save_rate=2)

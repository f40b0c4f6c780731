"""Test k-modes against a brute-force reference implementation."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.ml import Pipeline, PipelineModel

from retentia import Inputs
from retentia.errors import SettingsError
from retentia.operators.kmodes import seeding
from retentia.operators.kmodes.estimator import KModes
from retentia.operators.kmodes.fitting import fit, fit_modes, materialize_combinations
from retentia.operators.kmodes.model import SegmentModel, assign
from retentia.plans import scoring, training
from retentia.runtime import create_local_dataframe
from retentia.settings import KModesSettings
from retentia.sources.catalog import Catalog
from retentia.sources.csv_tables import load_csv
from retentia.sources.model_store import ModelRegistry, load_current_model
from retentia.vocabulary import CONTRACT_CATEGORIES, SEGMENT_FEATURES
from tests import brute_force
from tests.comparing import assert_rows_equal, run_statement, run_statement_as_dicts


def load_feature_rows(data_dir):
    return [row[1:11] for row in run_statement("clustering_features", data_dir)[1]]


def make_feature_table(spark, rows):
    features = [f"f{i}" for i in range(len(rows[0]))]
    return (
        create_local_dataframe(
            spark, rows, ", ".join(f"{name} string" for name in features)
        ),
        features,
    )


@pytest.mark.parametrize(
    ("width", "clusters"), [(1, 2), (3, 40), (10, 15), (10, 16), (16, 50)]
)
def test_assigns_nearest_mode_for_any_feature_count(spark, width, clusters):
    rng = random.Random(width)
    modes = [tuple(rng.choice("abc") for _ in range(width)) for _ in range(clusters)]
    rows = [
        *modes,
        *(
            tuple(rng.choice(["a", "b", "c", "unseen", None]) for _ in range(width))
            for _ in range(100)
        ),
    ]
    df, features = make_feature_table(spark, rows)
    labels = [brute_force.find_nearest_mode(row, modes) for row in rows]
    expected = [
        (*row, label, brute_force.hamming_distance(row, modes[label]))
        for row, label in zip(rows, labels)
    ]
    assert_rows_equal(assign(df, SegmentModel.numbered(features, modes)), expected)


@pytest.mark.parametrize("shortlist_size", [2, 40, 1000])
def test_cao_init_is_independent_of_shortlist_size(
    spark, awkward, monkeypatch, shortlist_size
):
    monkeypatch.setattr(seeding, "SHORTLIST_SIZE", shortlist_size)
    seeds = brute_force.cao(load_feature_rows(awkward), 10)
    expected = [
        (cluster, *mode, *metrics) for cluster, (mode, *metrics) in enumerate(seeds)
    ]
    assert_rows_equal(training.kmodes_init_cao(spark, awkward), expected)


def test_cao_fit_matches_brute_force(spark, awkward, as_if_large):
    rows = load_feature_rows(awkward)
    modes, iterations = brute_force.fit_cao(rows, 10)
    metrics = brute_force.compute_sizes_and_costs(rows, modes)
    expected = [
        (cluster, *modes[cluster], *metrics[cluster], iterations)
        for cluster in range(10)
    ]
    assert_rows_equal(training.kmodes_fit_cao(spark, awkward), expected)


def test_fit_reports_metrics_for_final_modes_at_max_iterations(spark, small):
    rows = load_feature_rows(small)
    df, features = make_feature_table(spark, rows)
    initial_modes = [*sorted(set(rows))[:4], ("nobody",) * 10]
    result = fit_modes(
        materialize_combinations(df, features),
        {0: SegmentModel.numbered(features, initial_modes)},
        1,
    )[0]
    modes, _ = brute_force.fit_kmodes(rows, initial_modes, 1)
    assert (list(result.final.model.modes), result.iterations) == (modes, 1)
    assert modes[:4] != initial_modes[:4] and modes[4] == initial_modes[4]
    assert list(
        zip(result.final.sizes, result.final.costs)
    ) == brute_force.compute_sizes_and_costs(rows, modes)


def test_huang_init_selects_nearest_unused_combinations(spark, awkward, as_if_large):
    result = {
        (row.cluster_id, row.feature): row
        for row in training.kmodes_init_huang(spark, awkward).collect()
    }
    unused_rows = set(load_feature_rows(awkward))
    for cluster in range(10):
        sampled_mode, initial_mode = zip(
            *(result[cluster, feature][2:] for feature in SEGMENT_FEATURES)
        )
        assert brute_force.hamming_distance(sampled_mode, initial_mode) == min(
            brute_force.hamming_distance(sampled_mode, row) for row in unused_rows
        )
        unused_rows.remove(initial_mode)


def test_huang_init_samples_values_independently_by_frequency(spark):
    df, features = make_feature_table(
        spark, [("common", "common")] * 80 + [("rare", "rare")] * 20
    )
    initializations = seeding.init_huang_modes(
        materialize_combinations(df, features), features, clusters=1, starts=500, seed=1
    )
    sample_counts = Counter(init.drawn.modes[0] for init in initializations)
    assert sample_counts["common", "common"] / 500 == pytest.approx(0.64, abs=0.07)
    assert sample_counts["common", "rare"] / 500 == pytest.approx(0.16, abs=0.05)


@pytest.mark.parametrize("init", ["huang", "cao"])
def test_uses_distinct_rows_as_modes_when_fewer_than_k(spark, init):
    rows = [("a", "x"), ("a", "x"), ("a", None), ("b", "y")]
    df, features = make_feature_table(spark, rows)
    result = fit(
        materialize_combinations(df, features), features, KModesSettings(init=init)
    ).final
    assert sorted(result.model.modes) == [("a", "MISSING"), ("a", "x"), ("b", "y")]
    assert result.cost == 0


def test_training_converges_publishes_and_ignores_row_order(spark, small, tmp_path):
    clustered_rows = training.train_segments(
        spark, small, output_dir=tmp_path
    ).collect()
    model = ModelRegistry(spark, tmp_path / "models").load()
    rows = load_feature_rows(small)
    assert brute_force.update_modes(rows, model.modes) == list(model.modes)
    assert sorted(row[1:11] for row in clustered_rows) == sorted(rows)
    assert all(
        row.cluster_id == brute_force.find_nearest_mode(row[1:11], model.modes)
        for row in clustered_rows
    )
    assert load_csv(spark, f"{tmp_path}/clustered_contracts").count() == len(rows)
    assert (
        len((tmp_path / "reports" / "trained_clusters.csv").read_text().splitlines())
        == 11
    )

    reordered_df = (
        make_feature_table(spark, rows[::-1])[0].toDF(*SEGMENT_FEATURES).repartition(5)
    )
    refit_result = fit(
        materialize_combinations(reordered_df, SEGMENT_FEATURES),
        SEGMENT_FEATURES,
        KModesSettings(),
    )
    assert refit_result.final.model.modes == model.modes


def test_configured_training_publishes_model_usable_for_scoring(
    spark, awkward, tmp_path
):
    result = sorted(
        training.train_configured_model(spark, awkward, output_dir=tmp_path).collect()
    )
    view_records = run_statement_as_dicts("contract_360", awkward)
    rows = [
        tuple(
            "MISSING" if record[name] is None else record[name]
            for name in CONTRACT_CATEGORIES
        )
        for record in view_records
    ]
    modes = [row[1:9] for row in result]
    assert len(modes) == 7 and brute_force.update_modes(rows, modes) == modes
    assert [row[9:] for row in result] == brute_force.compute_sizes_and_costs(
        rows, modes
    )

    registry = ModelRegistry(spark, tmp_path / "models")
    assert registry.settings()["starts"] == 10
    snapshot_df = load_csv(spark, f"{tmp_path}/raw_extract")
    assert_rows_equal(snapshot_df, [record.values() for record in view_records])
    codes_df = (
        registry.dictionary()
        .encode(snapshot_df)
        .select([f"{name}_code" for name in CONTRACT_CATEGORIES])
    )
    assert min(map(min, codes_df.collect())) == 0
    scored_df = scoring.batch_score(
        spark, Inputs(awkward, model_dir=f"{tmp_path}/models")
    )
    assert_rows_equal(
        scored_df.groupBy("cluster_id").count(),
        [(row.cluster_id, row.contracts) for row in result],
    )


def test_warm_start_preserves_cluster_ids(spark, awkward, tmp_path):
    initial_model = load_current_model(Catalog(spark, awkward))
    rows = load_feature_rows(awkward)
    modes, _ = brute_force.fit_kmodes(rows, list(initial_model.modes))
    metrics_before = brute_force.compute_sizes_and_costs(rows, initial_model.modes)
    metrics_after = brute_force.compute_sizes_and_costs(rows, modes)
    expected = [
        (
            cluster,
            *modes[i],
            brute_force.hamming_distance(modes[i], initial_model.modes[i]),
            *metrics_before[i],
            *metrics_after[i],
        )
        for i, cluster in enumerate((0, 2, 5, 9, 40))
    ]
    assert_rows_equal(
        training.kmodes_warm_start(spark, awkward, output_dir=tmp_path), expected
    )
    registry = ModelRegistry(spark, tmp_path / "models")
    previous_model, published_model = map(registry.load, registry.versions())
    assert previous_model == initial_model and (
        published_model.cluster_ids,
        published_model.modes,
    ) == (initial_model.cluster_ids, tuple(modes))


def test_choose_k_selects_highest_silhouette(spark, small):
    rows, metrics = load_feature_rows(small), []
    distances = brute_force.mismatch_distances(rows)
    for k in range(3, 16):
        modes, _ = brute_force.fit_cao(rows, k)
        silhouettes = brute_force.compute_silhouettes(
            distances, [brute_force.find_nearest_mode(row, modes) for row in rows]
        )
        cost = sum(cost for _, cost in brute_force.compute_sizes_and_costs(rows, modes))
        metrics.append((k, cost, len(silhouettes), silhouettes[0][3]))
    best = max(metrics, key=lambda row: row[3])
    assert_rows_equal(
        training.kmodes_choose_k(spark, small),
        [(*row, row[3] >= 0.3, row is best) for row in metrics],
    )


def test_cross_validated_stability(spark, awkward):
    rows_with_fold = [
        (zlib.crc32(row[0].encode()) % 5, row[1:11])
        for row in run_statement("clustering_features", awkward)[1]
    ]
    full_data_modes, _ = brute_force.fit_cao([row for _, row in rows_with_fold], 10)
    expected = []
    for fold in range(5):
        train, test = [row for row_fold, row in rows_with_fold if row_fold != fold], [
            row for row_fold, row in rows_with_fold if row_fold == fold
        ]
        modes, _ = brute_force.fit_cao(train, 10)
        ari = brute_force.adjusted_rand(
            *(
                [brute_force.find_nearest_mode(row, model_modes) for row in test]
                for model_modes in (modes, full_data_modes)
            )
        )
        cost = sum(cost for _, cost in brute_force.compute_sizes_and_costs(test, modes))
        expected.append((fold, len(train), len(test), cost, ari, ari > 0.9))
    assert_rows_equal(training.kmodes_cv_stability(spark, awkward), expected)


def test_estimator_recovers_true_clusters_after_pipeline_save_and_load(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        (
            cluster,
            *(rng.randrange(9) if i == noise_index else cluster for i in range(4)),
        )
        for cluster in range(3)
        for noise_index in range(30)
    ]
    df = create_local_dataframe(
        spark, rows, "planted int, `a.b` int, weight int, distance int, cluster_id int"
    )
    pipeline = Pipeline(
        stages=[KModes(inputCols=df.columns[1:], k=3, initMode="Cao")]
    ).fit(df)
    pipeline.save(str(tmp_path / "pipeline"))
    predictions_df = PipelineModel.load(str(tmp_path / "pipeline")).transform(df)
    assert predictions_df.columns == [*df.columns, "prediction"]
    assert sorted(
        row["count"]
        for row in predictions_df.groupBy("planted", "prediction").count().collect()
    ) == [30, 30, 30]
    assert sorted(pipeline.stages[0].segment_model().modes) == [
        (cluster,) * 4 for cluster in "012"
    ]


@pytest.mark.parametrize(
    "settings",
    [{"clusters": 0}, {"init": "random"}, {"starts": 0}, {"max_iterations": 0}],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(SettingsError):
        KModesSettings(**settings)

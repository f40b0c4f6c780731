"""Test silhouette, label agreement and drift metrics against brute-force reference implementations."""

import random
from math import comb

import pytest

from retentia.errors import ModelError
from retentia.functions.kernels import ks_p_value
from retentia.operators import drift, silhouette
from retentia.operators.agreement import label_agreement
from retentia.plans import evaluation, monitoring
from retentia.runtime import create_local_dataframe
from tests import brute_force, made_up
from tests.comparing import assert_rows_equal, run_statement, run_statement_as_dicts
from tests.made_up import YEAR_AGO

POINTS_SCHEMA = "a string, b string, c string, cluster_id bigint, weight bigint"
SILHOUETTE_METHODS = [
    silhouette.mismatch_silhouette,
    silhouette.euclidean_silhouette,
    silhouette.estimate_euclidean_silhouette,
]


def compute_exact_silhouettes(data_dir, distance_fn):
    scored_rows = run_statement_as_dicts("scored_rows", data_dir)
    return brute_force.compute_silhouettes(
        distance_fn([row["row_values"] for row in scored_rows]),
        [row["cluster_id"] for row in scored_rows],
    )


def expected_ks_result(timestamped_values):
    valid_values = [
        (ts, value)
        for ts, value in timestamped_values
        if ts and value is not None and value == value
    ]
    baseline, recent = (
        [value for ts, value in valid_values if (ts >= YEAR_AGO) == is_recent]
        for is_recent in (False, True)
    )
    if not (baseline and recent):
        return len(baseline), len(recent), None, None, None
    statistic, p_value = brute_force.ks_test(baseline, recent)
    return len(baseline), len(recent), statistic, round(p_value, 6), p_value < 0.05


def test_mismatch_silhouette(spark, awkward, as_if_large):
    assert_rows_equal(
        evaluation.silhouette_mismatch(spark, awkward),
        compute_exact_silhouettes(awkward, brute_force.mismatch_distances),
    )


def test_euclidean_silhouette_across_multiple_blocks(
    spark, awkward, as_if_large, monkeypatch
):
    monkeypatch.setattr(silhouette, "BLOCK_SIZE", 100)
    assert_rows_equal(
        evaluation.silhouette_euclidean(spark, awkward),
        compute_exact_silhouettes(awkward, brute_force.euclidean_distances),
    )


def test_silhouette_estimate_from_small_sample_is_within_tolerance(
    spark, medium, monkeypatch
):
    monkeypatch.setattr(silhouette, "SAMPLED_ROWS", 700)
    monkeypatch.setattr(silhouette, "MIN_SAMPLED_ROWS_PER_CLUSTER", 100)
    estimates = sorted(evaluation.silhouette_estimate(spark, medium).collect())
    for estimate, exact in zip(
        estimates,
        compute_exact_silhouettes(medium, brute_force.euclidean_distances),
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate.cluster_silhouette == pytest.approx(exact[2], abs=0.05)
        assert 1e-9 < abs(estimate.overall_silhouette - exact[3]) < 0.02


@pytest.mark.parametrize("method", SILHOUETTE_METHODS)
def test_silhouette_is_null_for_single_cluster(spark, method):
    points_df = create_local_dataframe(
        spark, [("0", "0", "0", 4, 2), ("0", "0", "1", 4, 1)], POINTS_SCHEMA
    )
    assert_rows_equal(method(points_df, ["a", "b", "c"]), [(4, 3, None, None)])


@pytest.mark.parametrize("method", SILHOUETTE_METHODS)
def test_silhouette_is_zero_for_singleton_and_one_for_identical_rows(spark, method):
    points_df = create_local_dataframe(
        spark, [("0", "0", "0", 0, 3), ("1", "1", "1", 7, 1)], POINTS_SCHEMA
    )
    assert_rows_equal(
        method(points_df, ["a", "b", "c"]), [(0, 3, 1.0, 0.75), (7, 1, 0.0, 0.75)]
    )


def test_adjusted_rand_is_invariant_to_relabeling_and_handles_large_counts(spark):
    labelings = {
        "renumbered": [1, 1, 0, 0],
        "split": [0, 0, 1, 2],
        "crossed": [0, 1, 0, 1],
    }
    rows = [
        (name, old, new, 1)
        for name, labels in labelings.items()
        for old, new in zip([0, 0, 1, 1], labels)
    ]
    rows += [
        ("one row", 0, 1, 1),
        ("one cluster", 0, 0, 10**12 + 1),
        ("huge", 0, 0, 10**12),
        ("huge", 1, 2, 10**12),
    ]
    result = label_agreement(
        create_local_dataframe(spark, rows, "name string, a int, b int, n bigint"),
        "a",
        "b",
        ["name"],
        "n",
    )
    expected = [
        ("renumbered", 4, 1.0, 0.0),
        ("split", 4, 4 / 7, 75.0),
        ("crossed", 4, -0.5, 50.0),
        ("one row", 1, 1.0, 0.0),
    ]
    assert_rows_equal(
        result,
        [
            *expected,
            ("one cluster", 10**12 + 1, 1.0, 100.0),
            ("huge", 2 * 10**12, 1.0, 50.0),
        ],
    )


def test_evaluation_rates_model_and_writes_reports(spark, small, tmp_path):
    report_df = evaluation.evaluation_report(spark, small, output_dir=tmp_path)
    silhouettes = compute_exact_silhouettes(small, brute_force.euclidean_distances)
    _, version, contract_count, ari, consistency = max(
        run_statement("model_agreement", small)[1]
    )
    quality = (
        "BOA"
        if silhouettes[0][3] > 0.3
        else "MODERADA" if silhouettes[0][3] > 0.1 else "BAIXA"
    )
    stability = (
        "ALTA" if consistency > 90 else "MODERADA" if consistency > 70 else "BAIXA"
    )
    assert_rows_equal(
        report_df,
        [
            (
                version,
                contract_count,
                len(silhouettes),
                silhouettes[0][3],
                ari,
                consistency,
                quality,
                stability,
            )
        ],
    )

    reports_dir = tmp_path / "reports"
    for name in (
        "cluster_comparison",
        "value_by_cluster",
        "churn_by_cluster",
        "region_by_cluster",
    ):
        assert (
            len((reports_dir / f"{name}.csv").read_text().splitlines())
            == len(silhouettes) + 1
        )
    assert len((reports_dir / "top_clusters.csv").read_text().splitlines()) == 7
    assert (reports_dir / "cluster_profiles.txt").read_text().count(
        "tickets per contract"
    ) == len(silhouettes)


def test_evaluation_requires_segment_model(spark, tmp_path):
    with pytest.raises(ModelError, match="No segment model"):
        evaluation.evaluation_report(
            spark, made_up.write_tables(tmp_path, {"segment_modes": []})
        )


def test_ks_drift_per_measure(spark, awkward, as_if_large):
    contracts, tickets = (
        made_up.make_arrow_table(
            name, made_up.make_edge_case_tables()[name]
        ).to_pylist()
        for name in ("contracts", "tickets")
    )
    ticket_intervals = [
        (row["opening_date"], row["closing_date"])
        for row in tickets
        if row["opening_date"]
    ]
    samples = {
        "contract_value": [
            (row["creation_date"], row["contract_value"]) for row in contracts
        ],
        "due_day": [(row["creation_date"], row["due_day"]) for row in contracts],
        "resolution_seconds": [
            (start, end - start) for start, end in ticket_intervals if end
        ],
        "opening_minute": [
            (start, 60 * start.hour + start.minute) for start, _ in ticket_intervals
        ],
    }
    assert_rows_equal(
        monitoring.ks_drift(spark, awkward),
        [(name, *expected_ks_result(sample)) for name, sample in samples.items()],
    )


def test_ks_drift_per_cluster(spark, small):
    scored_rows = run_statement_as_dicts("scored_rows", small)
    expected = [
        (
            cluster,
            *expected_ks_result(
                (row["creation_date"], row["contract_value"])
                for row in scored_rows
                if row["cluster_id"] == cluster
            ),
        )
        for cluster in {row["cluster_id"] for row in scored_rows}
    ]
    assert_rows_equal(monitoring.ks_drift_by_cluster(spark, small), expected)


def test_ks_test_on_disjoint_identical_and_empty_samples(spark):
    rows = [("apart", value > 5, value) for value in range(1, 11)]
    rows += [
        ("equal", is_new, value) for is_new in (False, True) for value in (1, 2)
    ] + [("one side", True, 1)]
    result = drift.ks_test(
        create_local_dataframe(
            spark, rows, "name string, is_new boolean, value double"
        ),
        ["name"],
    )
    expected = [
        ("apart", 5, 5, 1.0, 0.007937, True),
        ("equal", 2, 2, 0.0, 1.0, False),
        ("one side", 0, 1, None, None, None),
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("seed", range(20))
def test_exact_p_values_are_symmetric_and_match_brute_force(seed):
    rng = random.Random(seed)
    sample_a, sample_b = (
        [rng.gauss(shift, 1) for _ in range(rng.randint(1, 60))] for shift in (0, 0.4)
    )
    statistic, p_value = brute_force.ks_test(sample_a, sample_b)
    assert ks_p_value(statistic, len(sample_a), len(sample_b)) == pytest.approx(
        p_value, abs=1e-12
    )
    assert ks_p_value(statistic, len(sample_b), len(sample_a)) == pytest.approx(
        p_value, abs=1e-12
    )


def test_p_value_at_significance_threshold_is_exact():
    assert ks_p_value(1.0, 1, 39) == 0.05


@pytest.mark.parametrize("steps", [50, 200, 400, 560, 3000])
def test_exact_p_value_at_max_sample_size_matches_closed_form(steps):
    n = 10_000
    crossing_paths = sum(
        (-1) ** (k + 1) * comb(2 * n, n - k * steps) for k in range(1, n // steps + 1)
    )
    assert ks_p_value(steps / n, n, n) == pytest.approx(
        2 * crossing_paths / comb(2 * n, n), abs=2e-12
    )


def test_large_samples_use_asymptotic_distribution():
    assert ks_p_value(1.3580986 / 100, 20_000, 20_000) == pytest.approx(0.05, abs=1e-6)
    assert ks_p_value(0.5 / 100, 20_000, 20_000) == pytest.approx(0.963945, abs=1e-6)
    assert ks_p_value(1e-9, 20_000, 20_000) == 1

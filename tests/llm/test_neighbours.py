"""Tests for the approximate nearest-neighbour index, using brute-force search as the reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from retentia.errors import SettingsError
from retentia.llm.centroids import fit_centroids, l2_normalize
from retentia.llm.neighbours import IndexSettings, build_index
from retentia.runtime import create_local_dataframe


def embeddings(spark, rows):
    df = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)
    conflicting_columns = (
        "list",
        "lists",
        "page",
        "score",
        "lot",
        "hash",
        "is_outranked",
    )
    return df.withColumns(dict.fromkeys(conflicting_columns, lit(None).cast("string")))


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    rng = np.random.default_rng(0)
    sample = l2_normalize(rng.normal(size=(12_000, 12)))
    sample[:4_000] = l2_normalize(sample[0] + 0.02 * rng.normal(size=(4_000, 12)))
    graph = fit_centroids(sample, 300)
    assignments = graph.lists_for(sample, replicas=4, ratio=1.2)
    assert (
        np.bincount(assignments[:, 0]).max() < 3 * 40
        and 1 < (assignments >= 0).sum(axis=1).mean() < 4
    )
    nearest_centroids = [graph.search(vector, 1)[0][0] for vector in sample[::40]]
    assert np.mean(nearest_centroids == assignments[::40, 0]) > 0.95


@pytest.mark.parametrize("clusters", [1, 40])
def test_search_recall_scores_and_ranking(spark, clusters):
    rng = np.random.default_rng(clusters)
    centres = 3 * rng.normal(size=(clusters, 24)) * (clusters > 1)
    vectors = (
        centres[rng.integers(clusters, size=5_000)] + rng.normal(size=(5_000, 24))
    ).astype(np.float32)
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(
        embeddings_df, IndexSettings(list_size=40, sample_rows=3_000, tile_rows=64)
    )
    results = (
        index.search(embeddings_df.filter("vec_id % 25 = 0"))
        .orderBy("query_id", "rank")
        .collect()
    )

    unit_vectors = l2_normalize(vectors.astype(float))
    cosines = unit_vectors[::25] @ unit_vectors.T
    cosines[np.arange(200), np.arange(0, 5_000, 25)] = -2
    ground_truth = {
        (25 * i, vec_id)
        for i, similarities in enumerate(cosines)
        for vec_id in np.argsort(-similarities)[:5]
    }
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.92 * len(ground_truth)
    assert [row["rank"] for row in results] == [1, 2, 3, 4, 5] * 200
    scores = np.array([row.score for row in results])
    assert np.allclose(
        scores,
        [cosines[row.query_id // 25, row.vec_id] for row in results],
        rtol=0,
        atol=1e-12,
    )
    assert (np.diff(scores.reshape(-1, 5)) <= 0).all()
    assert (
        index.postings.count() == 5_000
        and index.probes < len(index.graph.centroids) / 2
    )


def test_duplicate_vectors_break_ties_by_lowest_id(spark):
    vectors = np.random.default_rng(0).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    result_df = build_index(
        embeddings_df, IndexSettings(list_size=30, tile_rows=50)
    ).search(embeddings_df.filter("vec_id = 6"))
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [
        0,
        3,
        9,
        12,
        15,
    ]


@pytest.mark.usefixtures("as_if_large")
def test_large_duplicate_group_is_fully_indexed_but_only_lowest_ids_are_candidates(
    spark,
):
    vectors = np.random.default_rng(0).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, IndexSettings(list_size=30))
    candidates_df = index.postings.filter("NOT is_outranked AND vec_id % 3 = 0")
    assert index.postings.count() == 900 and {
        row.vec_id for row in candidates_df.collect()
    } == set(range(0, 18, 3))
    result_df = (
        index.search(embeddings_df.filter("vec_id % 3 = 0"))
        .orderBy("query_id", "rank")
        .select("query_id", "vec_id")
    )
    assert result_df.collect() == [
        (query_id, vec_id)
        for query_id in range(0, 900, 3)
        for vec_id in [n for n in range(0, 900, 3) if n != query_id][:5]
    ]


def test_search_returns_k_neighbours_with_singleton_posting_lists(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [np.tile(rng.normal(size=8), (1_000, 1)), rng.normal(size=(30, 8))]
    )
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(
        embeddings_df, IndexSettings(neighbours=40, list_size=16, target_recall=0)
    )
    assert index.search(embeddings_df.filter("vec_id >= 1000")).count() == 30 * 40


def test_recall_is_measured_against_brute_force(spark):
    vectors = np.random.default_rng(0).normal(size=(2_000, 24)).astype(np.float32)
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, IndexSettings(list_size=16, target_recall=0))
    queries_df = embeddings_df.filter("vec_id < 40")
    unit_vectors = l2_normalize(vectors.astype(float))
    ground_truth = {
        (query_id, vec_id)
        for query_id, similarities in enumerate(unit_vectors[:40] @ unit_vectors.T)
        for vec_id in np.argsort(-similarities)[1:6]
    }
    retrieved = {
        (row.query_id, row.vec_id) for row in index.search(queries_df).collect()
    }
    assert (
        index.recall(queries_df)
        == len(ground_truth & retrieved) / len(ground_truth)
        < 1
    )
    assert index.recall(queries_df.limit(0)) == 1


@pytest.mark.parametrize(
    "wrong", [{"neighbours": 0}, {"replica_ratio": 0.9}, {"target_recall": 1.1}]
)
def test_rejects_out_of_range_settings(wrong):
    with pytest.raises(SettingsError):
        IndexSettings(**wrong)


def test_ignores_invalid_rows(spark):
    valid_rows = [(0, [1, 0]), (0, [1, 0]), (1, [2, 2]), (2, [0, 3]), (2, [-1, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 0, 0],
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=3), (None, [1, 0])]
    )
    results = (
        build_index(embeddings_df)
        .search(embeddings_df)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [(row.query_id, row.vec_id) for row in results] == [
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 2),
        (2, 1),
        (2, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1, 2])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        build_index(embeddings(spark, rows)).search(embeddings(spark, rows)).count()
        == 0
    )

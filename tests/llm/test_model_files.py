"""Tests that saved and reloaded models produce the same results as the originals."""

import math

import numpy as np
import pytest

from retentia.errors import ModelError, SettingsError
from retentia.llm import model_files
from retentia.llm.neighbours import IndexSettings, build_index
from retentia.llm.quality import QualityModel, QualitySettings, score_quality
from retentia.llm.toxicity import SEED_LEXICON, Lexicon
from retentia.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows


def test_lexicon_round_trip_preserves_term_order(spark, tmp_path):
    # The terms are synthetic test data.
    lexicon = Lexicon({"zörb*": 1 / 3, "a blip": 2.0}, ("zörbing",), -4.25)
    model_files.save_lexicon(spark, lexicon, f"{tmp_path}/lexicon")
    loaded = model_files.load_lexicon(spark, f"{tmp_path}/lexicon")
    assert loaded == lexicon and list(loaded.weights) == list(lexicon.weights)


def test_quality_model_round_trip_preserves_scores(spark, tmp_path):
    rng = np.random.default_rng(0)
    settings = QualitySettings(bucket_bits=6, dimensions=3, gram_lengths=(3, 5))
    model = QualityModel(
        rng.random((64, 3), np.float32), rng.random((4, 2), np.float32), settings
    )
    model_files.save_quality_model(spark, model, f"{tmp_path}/model")
    loaded = model_files.load_quality_model(spark, f"{tmp_path}/model")
    input_df = documents(spark, EDGE_CASE_ROWS)
    assert loaded.settings == settings
    assert sort_rows(score_quality(input_df, loaded).collect()) == sort_rows(
        score_quality(input_df, model).collect()
    )


def test_unpruned_index_round_trip_preserves_search_results(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(30, 4)).tolist()
    embeddings_df = create_local_dataframe(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    index = build_index(embeddings_df, IndexSettings(neighbours=2))
    model_files.save_index(spark, index, f"{tmp_path}/index")
    loaded = model_files.load_index(spark, f"{tmp_path}/index")
    assert (loaded.probes, loaded.prune_ratio, loaded.settings) == (
        index.probes,
        math.inf,
        index.settings,
    )
    assert sorted(loaded.search(embeddings_df).collect()) == sorted(
        index.search(embeddings_df).collect()
    )


def test_rejects_overwrite_and_loading_wrong_or_missing_model(spark, tmp_path):
    model_files.save_lexicon(spark, SEED_LEXICON, f"{tmp_path}/lexicon")
    with pytest.raises(SettingsError, match="exists already"):
        model_files.save_lexicon(spark, Lexicon({}), f"{tmp_path}/lexicon")
    assert model_files.load_lexicon(spark, f"{tmp_path}/lexicon") == SEED_LEXICON
    for dir_name in ("lexicon", "missing"):
        with pytest.raises(ModelError, match="no complete vector index"):
            model_files.load_index(spark, f"{tmp_path}/{dir_name}")

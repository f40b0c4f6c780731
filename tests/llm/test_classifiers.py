"""Tests for toxicity and quality scoring. All texts and insults are synthetic test data."""

import random

import numpy as np
import pytest

from retentia.llm.labelled import sample_labelled_texts
from retentia.llm.lexicon import Matcher, folded_words
from retentia.llm.quality import (
    QUALITY_THRESHOLD,
    QualitySettings,
    fit_quality_model,
    score_quality,
)
from retentia.llm.subwords import hashed_features
from retentia.llm.toxicity import (
    SEED_LEXICON,
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)
from retentia.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, label int")


def match_seed_lexicon(text: str) -> list[str]:
    return [
        list(SEED_LEXICON.weights)[term_index]
        for term_index in SEED_LEXICON.matcher().hits(folded_words(text))
    ]


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!You idiot, idiot!!", ["idiot"] * 3),
        (
            "1d10t, 1oser, $tup!d m0r0n, tr@sh$$$",
            ["idiot", "loser", "stupid", "moron", "trash"],
        ),
        (
            "ѕсum ｉｄｉｏｔ 𝐥𝐨𝐬𝐞𝐫 mo​ron ΤRΑSΗ",
            ["scum", "idiot", "loser", "moron", "trash"],
        ),
        ("an oxymoron, a closer look at 10537, ioser, ldlot", []),
        ("take out the trash can, you trash", ["trash"]),
        ("an idiot-proof\ngarbage  collector", []),
        ("shut\n up", ["shut up"]),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, terms):
    assert match_seed_lexicon(text) == terms


def test_stem_requires_suffix_and_longest_match_wins():
    assert Matcher(["zor*", "zorba"], []).hits(["zor", "zorx", "zorba", "azorx"]) == [
        0,
        1,
    ]
    assert Matcher([], []).hits(["anything"]) == []


def test_toxicity_is_length_normalized_and_scans_full_text(spark):
    insults = " idiot moron scum"
    rows = [
        *EDGE_CASE_ROWS,
        (20, insults),
        (21, generate_text(0, 5_000) + insults),
        (22, generate_text(0, 5_000) + insults * 30),
    ]
    docs_df = documents(spark, rows)
    scored = (
        score_toxicity(docs_df.withColumnRenamed("key", "toxicity"))
        .select("doc_id", "toxicity.score")
        .collect()
    )
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    assert {doc_id for doc_id, score in scored if score >= TOXICITY_THRESHOLD} == {
        20,
        22,
    }
    assert sort_rows(drop_toxic(docs_df).collect()) == sort_rows(
        row for row in docs_df.collect() if row.doc_id not in (20, 22)
    )


def test_fit_lexicon_learns_new_stems_and_downweights_benign_seed_terms(spark):
    rng = random.Random(0)

    def make_text(doc_id: int) -> str:
        toxic_words = (
            [f"zorb{generate_text(rng.randrange(10**6), 1)}" for _ in range(4)]
            if doc_id % 8 == 0
            else []
        )
        return " ".join(
            [generate_text(doc_id, 100), *toxic_words, "clown " * 4 * (doc_id % 3 == 0)]
        )

    docs_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(600)])
    lexicon = fit_lexicon(
        docs_df,
        labels(spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]),
    )
    clean_ids = {
        row.doc_id
        for row in drop_toxic(docs_df, lexicon).filter("doc_id >= 400").collect()
    }
    assert clean_ids == {doc_id for doc_id in range(400, 600) if doc_id % 8}


def test_benign_word_with_toxic_stem_becomes_exception(spark):
    def make_text(doc_id: int) -> str:
        toxic_words = (
            [f"zorb{generate_text(1_000 + 4 * doc_id + n, 1)}" for n in range(4)]
            if doc_id % 8 == 0
            else []
        )
        return " ".join(
            [
                generate_text(doc_id, 100),
                *toxic_words,
                "zorbing " * 5 * (doc_id % 40 == 1),
            ]
        )

    docs_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(600)])
    lexicon = fit_lexicon(
        docs_df,
        labels(spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]),
    )
    clean_ids = {
        row.doc_id
        for row in drop_toxic(docs_df, lexicon).filter("doc_id >= 400").collect()
    }
    assert set(lexicon.exceptions) - set(SEED_LEXICON.exceptions) == {"zorbing"}
    assert clean_ids == {doc_id for doc_id in range(400, 600) if doc_id % 8}


def test_fit_lexicon_is_robust_to_label_noise(spark):
    def make_text(doc_id: int) -> str:
        return generate_text(doc_id, 150) + " idiot" * (
            300 if doc_id in (1, 2, 3) else 3 * (doc_id % 8 == 0)
        )

    docs_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(600)])
    lexicon = fit_lexicon(
        docs_df,
        labels(spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]),
    )
    clean_ids = {
        row.doc_id
        for row in drop_toxic(docs_df, lexicon).filter("doc_id >= 400").collect()
    }
    assert clean_ids == {doc_id for doc_id in range(400, 600) if doc_id % 8}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_falls_back_to_defaults_without_valid_labels(spark, rows):
    docs_df = documents(spark, rows)
    invalid_labels = labels(spark, [(1, None), (2, 7), (None, 1), (999, 1)])
    assert fit_lexicon(docs_df, invalid_labels) == SEED_LEXICON
    scored = score_quality(
        docs_df, fit_quality_model(docs_df, invalid_labels)
    ).collect()
    assert [row.score for row in scored] == [0.5] * len(rows)


def test_training_handles_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(10)] + [(2, 1)])
    toxicity = score_toxicity(docs_df, fit_lexicon(docs_df, labels_df)).select(
        "toxicity.score"
    )
    quality = score_quality(
        docs_df,
        fit_quality_model(docs_df, labels_df, QualitySettings(steps_per_pass=200)),
    ).select("score")
    assert toxicity.union(quality).filter("score BETWEEN 0 AND 1").count() == 2 * len(
        EDGE_CASE_ROWS
    )


def test_sample_respects_size_limit(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(100)]
    )
    assert (
        sample_labelled_texts(
            docs_df, labels(spark, [(doc_id, 1) for doc_id in range(1_000)]), 30
        ).count()
        == 30
    )


def test_hashed_features_are_independent_of_batching():
    texts = ["One two  two", "", "é", " ", "three one"]
    batch_features = list(hashed_features(texts, 20, (2, 3, 5)))
    assert [np.diff(offsets).tolist() for _, offsets in batch_features] == [
        [3, 0, 1, 0, 2],
        [2, 0, 0, 0, 1],
        [12, 0, 2, 0, 10],
        [9, 0, 1, 0, 8],
        [3, 0, 0, 0, 4],
    ]
    for i, text in enumerate(texts):
        for (buckets, offsets), unbatched in zip(
            batch_features, hashed_features([text], 20, (2, 3, 5)), strict=True
        ):
            assert (
                buckets[offsets[i] : offsets[i + 1]].tolist()
                == unbatched.buckets.tolist()
            )


def test_quality_model_generalizes_and_is_independent_of_partitioning(spark):
    def make_text(doc_id: int) -> str:
        words = generate_text(doc_id, 20 + doc_id % 50).split()
        low_quality_texts = [
            " | ".join(words),
            " ".join(word for word in words[:8] for _ in range(6)),
            "### ".join(words),
        ]
        return low_quality_texts[doc_id % 10] if doc_id % 10 < 3 else " ".join(words)

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(2_000)]
    train_labels = labels(
        spark, [(doc_id, int(doc_id % 10 >= 3)) for doc_id in range(1_500)]
    )
    model, repartitioned_model = (
        fit_quality_model(documents(spark, rows, partitions), train_labels)
        for partitions in (2, 5)
    )
    assert np.array_equal(model.embeddings, repartitioned_model.embeddings)
    held_out = score_quality(documents(spark, rows[1_500:]), model).collect()
    assert (
        np.mean(
            [
                (score >= QUALITY_THRESHOLD) == (doc_id % 10 >= 3)
                for doc_id, score in held_out
            ]
        )
        > 0.98
    )

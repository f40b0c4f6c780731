"""Tests that the Jaccard join matches a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from retentia.llm import jaccard, shingles
from retentia.llm.components import connected_components
from retentia.llm.jaccard import JaccardJoin, JaccardSettings, drop_near_duplicates
from retentia.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_jaccard(
    rows: list[tuple], settings: JaccardSettings
) -> tuple[list[tuple], set[tuple]]:
    """Return the expected duplicate classes and the links between the lowest-ID documents of distinct shingle sets."""
    texts = dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    shingle_sets = {
        doc_id: shingle_set(text, settings.width) for doc_id, text in texts.items()
    }
    min_id_by_set = {
        doc_shingles: doc_id for doc_id, doc_shingles in reversed(shingle_sets.items())
    }
    component, links = {doc_id: doc_id for doc_id in shingle_sets}, set()
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= settings.percent * (
            len(left_set) + len(right_set) - overlap
        ):
            low, high = sorted((component[left_id], component[right_id]))
            if low != high:
                component = {
                    doc_id: low if label == high else label
                    for doc_id, label in component.items()
                }
            if (min_id_by_set[left_set], min_id_by_set[right_set]) == (
                left_id,
                right_id,
            ):
                links.add((right_id, left_id, overlap))
    return (
        sort_rows(
            (doc_id, len(shingle_sets[doc_id]), component[doc_id])
            for doc_id in shingle_sets
        ),
        links,
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], [f"w{rng.randrange(10**6)}"], ["same", words[i]]]
        )
    return " ".join(words)


def make_near_duplicate_rows() -> list[tuple]:
    """Build document rows for near-duplicate detection.

    Covers edit chains, variants whose original is absent, a shared passage, exact duplicates and pairs at the
    similarity threshold.
    """
    rng, texts = random.Random(1), []
    for seed in range(6):
        texts.append(generate_text(seed, 60 + 30 * seed))
        for _ in range(12):
            texts.append(apply_random_edits(texts[-1], rng.randint(1, 3), rng))
        texts += [
            apply_random_edits(generate_text(50 + seed, 100), rng.randint(1, 4), rng)
            for _ in range(40)
        ]
    texts += [f"{generate_text(200 + n, n)} {generate_text(99, 80)}" for n in range(40)]
    texts += [generate_text(300, num_words) for num_words in (12, 14, 84, 104, 130)] + [
        "Few Words",
        "few\twords",
        "few words too",
    ]
    texts += [texts[0].upper(), *[texts[20]] * 30, "ÉA", "éa"]
    rng.shuffle(texts)
    return [
        *EDGE_CASE_ROWS,
        (9, "the greater text of a repeated id"),
        *enumerate(texts, start=10),
    ]


@pytest.mark.parametrize(
    "settings", [JaccardSettings(), JaccardSettings(width=2, percent=50, fragments=1)]
)
def test_classes_and_links_match_brute_force(spark, settings):
    join, (expected_classes, expected_links) = JaccardJoin(
        documents(spark, make_near_duplicate_rows()), settings
    ), brute_force_jaccard(make_near_duplicate_rows(), settings)
    assert sort_rows(join.classes().collect()) == expected_classes
    assert {
        tuple(row)
        for row in join.links().select("doc_id", "other_id", "overlap").collect()
    } == expected_links


def test_link_counts_include_exact_duplicates_on_both_sides(spark):
    texts = dict(
        sorted(
            (doc_id, text or "")
            for doc_id, text in make_near_duplicate_rows()
            if doc_id is not None
        )
    )
    shingle_sets = {doc_id: shingle_set(text, 5) for doc_id, text in texts.items()}
    expected = dict.fromkeys(shingle_sets, 0)
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= 80 * (len(left_set) + len(right_set) - overlap):
            expected[left_id] += 1
            expected[right_id] += 1
    assert sorted(
        JaccardJoin(documents(spark, make_near_duplicate_rows()))
        .link_counts()
        .collect()
    ) == sorted(expected.items())


@pytest.mark.usefixtures("as_if_large")
def test_salting_and_tiling_preserve_results(spark, monkeypatch):
    monkeypatch.setattr(shingles, "HOT_SAMPLE", 0.2)
    monkeypatch.setattr(shingles, "SHINGLES_PER_TASK", 10_000)
    monkeypatch.setattr(jaccard, "DOCUMENTS_PER_TILE", 5)
    actual = (
        JaccardJoin(documents(spark, make_near_duplicate_rows())).classes().collect()
    )
    assert (
        sort_rows(actual)
        == brute_force_jaccard(make_near_duplicate_rows(), JaccardSettings())[0]
    )


def test_deduplicates_large_cluster_without_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, candidates_df):
        candidate_counts.append(candidates_df.toDF("one", "another").distinct().count())
        return original_verify(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    input_df = documents(
        spark,
        [
            (None, "no id"),
            *(
                (n, apply_random_edits(generate_text(0, 200), 1, rng))
                for n in range(2_000)
            ),
        ],
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes and {
        row.doc_id for row in deduplicated_df.collect()
    } == {None, 0}
    assert sum(candidate_counts) < 20 * 2_000


def test_long_chain_forms_single_component(spark):
    ids = random.Random(3).sample(range(200), 200)
    edges_df = create_local_dataframe(
        spark, [*zip(ids, ids[1:]), (500, 501), (600, 600)], "one long, another long"
    )
    assert dict(connected_components(edges_df).collect()) == {
        **dict.fromkeys(range(1, 200), 0),
        501: 500,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_produces_no_links(spark, rows):
    actual = JaccardJoin(documents(spark, rows)).classes().collect()
    assert sort_rows(actual) == [(doc_id, 0, doc_id) for doc_id, _ in rows]

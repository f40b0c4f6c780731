"""Tests that fuse filters have no false negatives and that exact deduplication matches grouping by text."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from retentia.llm import exact_dedup
from retentia.llm.exact_dedup import (
    Snapshot,
    deduplicate,
    drop_exact_duplicates,
    ingest_batch,
    prefilter_keys,
)
from retentia.llm.fuse_filter import build_filter
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text

ROWS = [
    *(row for row in EDGE_CASE_ROWS if row[0] is not None),
    *enumerate(
        [
            "a b",
            "a\t\n b",
            "a b ",
            "a b",
            "A b",
            " ",
            "a  b\n",
            generate_text(7, 30_000),
        ],
        start=10,
    ),
    *(
        (100 + n, "a third of all rows" if n % 3 == 0 else generate_text(n % 70, 5))
        for n in range(200)
    ),
]


def deduplicate_with_duckdb(rows: list[tuple]) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(
            "documents",
            pa.table(list(map(list, zip(*rows, strict=True))), ["doc_id", "text"]),
        )
        return sort_rows(connection.sql(exact_dedup.EQUAL_TEXTS_SQL).fetchall())


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1_000, 11_500, 300_000])
def test_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(2**60, size=size + 100_000), [size]
    )
    fuse_filter = build_filter(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() < 1.5 / 256
    assert size < 100_000 or len(fuse_filter.slots) < 1.2 * size


@pytest.mark.parametrize("batches", [1, 3])
def test_batched_deduplication_matches_duckdb(spark, batches):
    assert sort_rows(
        deduplicate(documents(spark, ROWS), batches).collect()
    ) == deduplicate_with_duckdb(ROWS)


@pytest.mark.usefixtures("as_if_large")
def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEY_DIGITS", 1)
    assert sort_rows(
        deduplicate(documents(spark, ROWS)).collect()
    ) == deduplicate_with_duckdb(ROWS)


def test_deduplicates_new_batch_against_saved_snapshot(spark, tmp_path):
    existing_df = documents(spark, [(50, "old text"), (51, "old  text"), (52, "other")])
    ingest_batch(existing_df, [], str(tmp_path))
    snapshot = Snapshot(str(tmp_path), existing_df)
    result_df = ingest_batch(
        documents(spark, [(1, "old\ntext"), (2, "new"), (3, "new"), (4, "lone")]),
        [snapshot],
    )
    assert dict(result_df.select("doc_id", "keep_id").collect()) == {
        1: 50,
        2: 2,
        3: 2,
        4: 4,
    }
    assert sorted(row.doc_id for row in snapshot.buckets().collect()) == [50, 52]
    assert prefilter_keys(spark.range(10_000).toDF("key"), snapshot).count() < 100


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, None),
        (4, ""),
        (5, "c"),
        (None, "a"),
        (None, "a"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, "a"), (2, "b"), (3, None), (5, "c"), (None, "a"), (None, "a")]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_many_duplicate_texts_sharing_one_id(spark):
    rows = [
        *((7, f"text {n % 100}") for n in range(300)),
        *((n, f"text {n}") for n in range(5, 200)),
    ]
    expected = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    deduplicated_df = drop_exact_duplicates(documents(spark, rows), batches=1)
    assert sort_rows(deduplicated_df.select("text", "doc_id").collect()) == sort_rows(
        expected.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate(documents(spark, [])).count() == 0

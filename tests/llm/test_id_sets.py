"""Tests that ``IdSet`` filters rows like a Python set, without shuffling the documents."""

import pytest
from pyspark.sql.functions import col

from retentia.llm.id_sets import IdSet
from retentia.operators.joins import is_broadcastable
from retentia.runtime import create_local_dataframe
from tests.llm.corpus import documents, sort_rows

IDS = [*range(-130, 130), 63, 63, -(2**63), 2**63 - 1, 2**40, None]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "chosen", [[], [*IDS[::3], -64, -1, 0, 63, 63, -(2**63), 2**63 - 1, 2**41, None]]
)
def test_members_and_others_split_rows_by_membership(spark, chosen):
    docs_df = documents(spark, [(doc_id, str(doc_id)) for doc_id in IDS])
    id_set = IdSet(
        create_local_dataframe(spark, [(doc_id,) for doc_id in chosen], "doc_id long")
    )
    rows = docs_df.collect()
    expected_ids = set(chosen) - {None}
    assert sort_rows(id_set.members(docs_df).collect()) == sort_rows(
        row for row in rows if row.doc_id in expected_ids
    )
    assert sort_rows(id_set.others(docs_df).collect()) == sort_rows(
        row for row in rows if row.doc_id not in expected_ids
    )


def test_avoids_shuffle_when_ids_exceed_broadcast_threshold(spark):
    docs_df = spark.range(6_000_000).select(col("id").alias("doc_id"))
    ids_df = docs_df.filter("doc_id % 3 = 0")
    unmatched_df = IdSet(ids_df).others(docs_df)
    assert not is_broadcastable(ids_df) and unmatched_df.count() == 4_000_000
    assert (
        "hashpartitioning"
        not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )

"""Tests for model selection, customer filtering and the outputs written by scoring jobs."""

from itertools import combinations

import pytest

from retentia import Inputs, TableLocation
from retentia.errors import ModelError
from retentia.operators import selection
from retentia.operators.kmodes.model import SegmentModel
from retentia.plans import evaluation, scoring
from retentia.runtime import get_shared_scratch_dir
from retentia.sources.csv_tables import load_csv
from retentia.sources.model_store import ModelRegistry
from retentia.sources.outputs import get_output_root
from retentia.vocabulary import SEGMENT_FEATURES
from tests import made_up
from tests.comparing import assert_rows_equal, run_statement_as_dicts


def test_batch_score_uses_pinned_version_and_is_idempotent(spark, awkward, tmp_path):
    inputs = Inputs(awkward, model_version="20240101_000000")
    for _ in range(2):
        scoring.batch_score(spark, inputs, output_dir=tmp_path)
    predictions_df = spark.read.parquet(f"{tmp_path}/predictions/*/*").select(
        "contract_id", "cluster_id"
    )
    expected_rows = [
        row
        for row in run_statement_as_dicts("kmodes_assign", awkward)
        if row["model_version"] == inputs.model_version
    ]
    assert_rows_equal(
        predictions_df,
        [(row["contract_id"], row["cluster_id"]) for row in expected_rows],
    )


def test_missing_or_incompatible_model_raises(spark, awkward, tmp_path):
    with pytest.raises(ModelError, match="19990101_000000"):
        scoring.batch_score(spark, Inputs(awkward, model_version="19990101_000000"))
    ModelRegistry(spark, tmp_path).publish(
        SegmentModel.numbered(["shoe_size"], [["40"]]), {}
    )
    with pytest.raises(ModelError, match="shoe_size"):
        scoring.batch_score(spark, Inputs(awkward, model_dir=str(tmp_path)))


def test_without_model_batch_score_is_empty_and_score_customers_raises(
    spark, awkward, tmp_path
):
    made_up.write_tables(tmp_path, {"segment_modes": []})
    inputs = Inputs(
        awkward,
        tables={"segment_modes": TableLocation(f"{tmp_path}/segment_modes.parquet")},
    )
    assert (
        scoring.batch_score(spark, inputs).isEmpty()
        and scoring.kmodes_assign(spark, inputs).isEmpty()
    )
    with pytest.raises(ModelError, match="No segment model"):
        scoring.score_customers(spark, inputs)


@pytest.mark.parametrize("inline_values", [0, 1000])
def test_customers_must_match_both_contract_id_and_document_filters(
    spark, awkward, tmp_path, monkeypatch, inline_values
):
    monkeypatch.setattr(selection, "MAX_INLINE_VALUES", inline_values)
    ids = [made_up.SKEWED_CONTRACT_ID] * 2 + ["0000000011", "it's"]
    documents = [f"doc-{i}" for i in range(20)]
    result = scoring.score_customers(
        spark, awkward, contract_ids=ids, documents=documents, output_dir=tmp_path
    )
    expected_rows = [
        row
        for row in run_statement_as_dicts("scored_rows", awkward)
        if row["contract_id"] in ids and row["customer_doc"] in documents
    ]
    assert expected_rows
    assert_rows_equal(
        load_csv(spark, f"{tmp_path}/scored_customers"),
        [("request", *map(row.get, result.columns[1:])) for row in expected_rows],
    )
    assert (tmp_path / "reports" / "prediction_summary.csv").exists()


def test_limit_without_filters_scores_first_contracts_even_without_personas(
    spark, tmp_path
):
    tables = made_up.make_edge_case_tables()
    del tables["personas"], tables["key_lists"]
    scored_rows = scoring.score_customers(
        spark, made_up.write_tables(tmp_path, tables), limit=20
    ).collect()
    ids = [
        row["contract_id"]
        for row in tables["contracts"]
        if row.get("contract_id") is not None
    ]
    assert sorted(row.contract_id for row in scored_rows) == sorted(ids)[:20]
    assert all(
        (row.persona, row.risk) == (f"Cluster {row.cluster_id}", "N/A")
        for row in scored_rows
    )


def test_reruns_without_output_dir_share_one_directory_outside_scratch(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, made_up.make_edge_case_tables())
    files = [
        file
        for _ in range(2)
        for file in scoring.batch_score(spark, data_dir).inputFiles()
    ]
    assert len({file.rpartition("/")[0] for file in files}) == 1
    assert (
        get_output_root(spark) in files[0]
        and get_shared_scratch_dir(spark) not in files[0]
    )


def test_scoring_and_evaluation_handle_many_model_versions(spark, tmp_path):
    versions = [f"2025_{i:04d}" for i in range(26)]
    modes = [
        {
            **dict.fromkeys(SEGMENT_FEATURES, "other"),
            "model_version": version,
            "cluster_id": cluster_id,
        }
        | {"product_type": str((cluster_id + offset) % 400)}
        for offset, version in enumerate(versions)
        for cluster_id in range(400)
    ]
    contracts = [
        {"contract_id": str(i), "product_type": str(100 + i % 2)} for i in range(4)
    ]
    tables = {
        "contracts": contracts,
        "tickets": [],
        "cancellations": [],
        "segment_modes": modes,
    }
    data_dir = made_up.write_tables(tmp_path, tables)

    assignments = (
        scoring.kmodes_assign(spark, data_dir)
        .filter("contract_id = '0'")
        .select("model_version", "cluster_id")
    )
    assert_rows_equal(assignments, zip(versions, range(100, 0, -1)))
    agreements = evaluation.model_agreement(spark, data_dir)
    assert_rows_equal(
        agreements, [(*pair, 4, 1.0, 0.0) for pair in combinations(versions, 2)]
    )
    assert evaluation.unclassifiable_rate(spark, data_dir).filter(
        "used_clusters = 2"
    ).count() == len(versions)
    assert (
        evaluation.evaluation_report(spark, data_dir).first()["model_version"]
        == versions[-1]
    )

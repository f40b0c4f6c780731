"""Tests for jobs that load artifacts persisted by upstream jobs: dictionaries, models and clustered rows."""

from collections import Counter
from dataclasses import replace

import pytest

from retentia import Inputs, TableLocation
from retentia.errors import ModelError, SourceError
from retentia.plans import encoding, evaluation, scoring, training
from retentia.settings import KModesSettings
from tests import made_up
from tests.comparing import assert_rows_equal

FAST_FIT_SETTINGS = KModesSettings(clusters=4, starts=1)


def test_stored_dictionary_encodes_and_decodes_custom_table(spark, tmp_path):
    contracts = [
        {"city": "b", "due_day": 20, "speed": "1"},
        {"city": "a", "due_day": 5},
    ]
    data_dir = made_up.write_tables(tmp_path, {"contracts": contracts})
    dictionary_dir = f"{tmp_path}/dictionary"
    encoding.category_dictionary(
        spark,
        data_dir,
        columns=["city", "due_day", "speed"],
        encoding="codes",
        output_dir=tmp_path,
    )
    custom_df = spark.createDataFrame(
        [("x", "b", 5), ("y", "new", None)], "note string, city string, due_day int"
    )
    custom_df.write.parquet(f"{data_dir}/own.parquet")

    encoded_df = encoding.encode_table(
        spark, data_dir, table="own", dictionary_dir=dictionary_dir
    )
    assert_rows_equal(
        encoded_df.select("note", "city_code", "due_day_code"),
        [("x", 1, 0), ("y", -1, -1)],
    )
    encoded_df.write.parquet(f"{data_dir}/coded.parquet")
    decoded_df = encoding.decode_table(
        spark,
        data_dir,
        table="coded",
        dictionary_dir=dictionary_dir,
        columns=["due_day"],
    )
    assert decoded_df.dtypes == [
        ("note", "string"),
        ("city_code", "bigint"),
        ("due_day", "int"),
    ]
    assert_rows_equal(decoded_df, [("x", 1, 5), ("y", -1, None)])
    with pytest.raises(ModelError, match="No dictionary"):
        encoding.encode_table(
            spark, data_dir, table="own", dictionary_dir=f"{tmp_path}/nowhere"
        )


def test_configured_model_scoring_is_consistent_with_training(spark, awkward, tmp_path):
    clusters_df = training.train_configured_model(
        spark, awkward, settings=FAST_FIT_SETTINGS, output_dir=tmp_path
    )
    inputs = Inputs(awkward, model_dir=f"{tmp_path}/models")
    scored_rows = scoring.score_configured_model(spark, inputs).collect()
    for cluster in clusters_df.collect():
        distances = [
            row.distance for row in scored_rows if row.cluster_id == cluster.cluster_id
        ]
        assert (len(distances), sum(distances)) == (cluster.contracts, cluster.cost)
    labels = {(row.cluster_id, row.persona, row.description) for row in scored_rows}
    assert {(0, "Persona 0", "Description 0"), (3, "Cluster 3", None)} <= labels

    unseen_contracts = [
        {"contract_id": key, **dict.fromkeys(clusters_df.columns[1:-2], "never seen")}
        for key in "21"
    ]
    made_up.write_tables(tmp_path, {"contracts": unseen_contracts})
    inputs = replace(
        inputs, tables={"contracts": TableLocation(f"{tmp_path}/contracts.parquet")}
    )
    limited_df = scoring.score_configured_model(spark, inputs, limit=1)
    assert_rows_equal(
        limited_df.select("contract_id", "cluster_id", "distance"), [("1", 0, 8)]
    )
    with pytest.raises(ModelError, match="No model"):
        scoring.score_configured_model(
            spark, replace(inputs, model_dir=f"{tmp_path}/nowhere")
        )


def test_stored_label_check_runs_without_source_tables(spark, awkward, tmp_path):
    rows = training.train_segments(
        spark, awkward, settings=FAST_FIT_SETTINGS, output_dir=tmp_path
    ).collect()
    mode = {**rows[0].asDict(), "model_version": "1", "cluster_id": 2}
    inputs = Inputs(
        made_up.write_tables(tmp_path, {"segment_modes": [mode]}),
        model_dir=f"{tmp_path}/models",
    )

    result = evaluation.stored_label_check(
        spark, inputs, clustered_dir=f"{tmp_path}/clustered_contracts"
    )
    unchanged_count = Counter(row.cluster_id for row in rows)[2]
    cost = sum(
        value != mode_value
        for row in rows
        for value, mode_value in zip(row[1:11], rows[0][1:11])
    )
    expected = [
        (
            "trained",
            len(rows),
            0,
            sum(row.distance for row in rows),
            1.0,
            100.0,
            "ALTA",
        ),
        (
            "served",
            len(rows),
            len(rows) - unchanged_count,
            cost,
            0.0,
            100 * unchanged_count / len(rows),
            "BAIXA",
        ),
    ]
    assert_rows_equal(result, expected)
    with pytest.raises(SourceError, match="No CSV table"):
        evaluation.stored_label_check(
            spark, inputs, clustered_dir=f"{tmp_path}/nowhere"
        )

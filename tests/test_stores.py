"""Tests for storage round trips, idempotent writes and recovery from interrupted runs."""

import random
from dataclasses import replace
from datetime import date, datetime

import pytest

from retentia import Inputs
from retentia.errors import ModelError, SettingsError, SourceError
from retentia.operators.kmodes.model import SegmentModel
from retentia.operators.merging import sum_by_key
from retentia.plans import feature_store, reporting
from retentia.plans.features import clustering_features
from retentia.runtime import create_local_dataframe
from retentia.sources import incremental_table
from retentia.sources.csv_tables import load_csv, save_csv
from retentia.sources.model_store import ModelRegistry
from retentia.sources.snapshot_store import SnapshotStore
from tests import made_up
from tests.comparing import assert_matches_statement, assert_rows_equal

# Synthetic strings that are known to break CSV round trips.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "\\N",
    "\\\\N",
    '""',
    '"',
    "#x",
    "007",
    "\r",
    "\n",
    "\r\n",
    "\ufeffa",
    "a\0",
    "text",
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(1)
    strings = EDGE_CASE_STRINGS + [
        "".join(rng.choices('aN,"\\\r\n\t é\U0001f4e1', k=rng.randrange(8)))
        for _ in range(2000)
    ]
    doubles = [None, 0.1 + 0.2, -0.0, 1e308, 5e-324, float("inf"), float("nan")]
    timestamps = [
        None,
        datetime(1500, 2, 28, 1, 2, 3, 4),
        datetime(2025, 3, 9, 2, 30, 0, 999_999),
    ]
    rows = [
        (text, rng.choice(doubles), rng.choice(timestamps), 2**62, rng.choice(strings))
        for text in strings
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "text string, `a, b` double, moment timestamp_ntz, whole bigint, last string",
    )
    save_csv(df.limit(3), f"{tmp_path}/t")
    save_csv(df, f"{tmp_path}/t")
    loaded_df = load_csv(spark, f"{tmp_path}/t")
    assert loaded_df.dtypes == df.dtypes
    assert sorted(repr(tuple(row)) for row in loaded_df.collect()) == sorted(
        map(repr, rows)
    )


def test_single_column_csv_preserves_empty_rows(spark, tmp_path):
    save_csv(
        create_local_dataframe(spark, zip(EDGE_CASE_STRINGS), "text string"),
        f"{tmp_path}/t",
    )
    assert_rows_equal(load_csv(spark, f"{tmp_path}/t"), zip(EDGE_CASE_STRINGS))


def test_load_csv_infers_schema_for_external_files(spark, tmp_path):
    (tmp_path / "t.csv").write_text('n,note\n1,"a ""b"""\n')
    assert_rows_equal(load_csv(spark, f"{tmp_path}/t.csv"), [(1, 'a "b"')])
    with pytest.raises(SourceError):
        load_csv(spark, f"{tmp_path}/nowhere")


def test_save_csv_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(SettingsError, match="Refusing to replace"):
        save_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_registry_retains_published_versions_and_ignores_incomplete_ones(
    spark, tmp_path
):
    registry = ModelRegistry(spark, tmp_path)
    with pytest.raises(ModelError, match="No model"):
        registry.load()
    v1, v2 = (
        registry.publish(SegmentModel.numbered(["a"], [[value]]), {"seed": 1})
        for value in "xy"
    )
    (tmp_path / "99990101_000000" / "modes").mkdir(parents=True)
    assert registry.versions() == [v1, v2]
    assert (registry.load().modes, registry.load(v1).modes) == ((("y",),), (("x",),))
    with pytest.raises(ModelError, match="99990101_000000"):
        registry.load("99990101_000000")


def test_registry_prevents_path_traversal_in_version_name(spark, tmp_path):
    registry = ModelRegistry(spark, tmp_path / "models")
    model = SegmentModel(("a",), (0,), (("x",),), "../v 1:2")
    registry.adopt(model)
    assert registry.load() == model and [
        entry.name for entry in tmp_path.iterdir()
    ] == ["models"]


def test_loads_apply_exactly_once_across_compaction_replays_and_crashes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental_table, "LOADS_PER_MERGE", 2)
    load_dfs = [
        create_local_dataframe(
            spark, [("all", 10**load_id), (str(load_id), 1)], "key string, n bigint"
        )
        for load_id in range(7)
    ]
    table = incremental_table.IncrementalTable(
        spark, tmp_path, load_dfs[0].schema, sum_by_key("key")
    )
    assert table.read().count() == 0
    load_dfs[6].write.parquet(f"{tmp_path}/load-{2:012d}")
    for load_id, load_df in enumerate(load_dfs):
        assert table.next_load() == load_id
        table.apply(load_df, load_id)
        table.apply(load_df, load_id)
    assert_rows_equal(
        table.read(), [("all", 1_111_111), *((str(load_id), 1) for load_id in range(7))]
    )
    assert_rows_equal(table.read(before_load=3).filter("key = 'all'"), [("all", 111)])
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 3
    assert [folder[-1] for folder in table.superseded_folders()] == ["0", "1", "2", "4"]
    with pytest.raises(SourceError, match="load 8 is missing"):
        table.apply(load_dfs[0], 9)


def test_upsert_handles_late_and_duplicate_rows(spark, awkward, tmp_path):
    contracts = made_up.make_edge_case_tables()["contracts"]
    for name, batch in {
        "first": contracts[100:],
        "late_and_repeated": contracts[:200],
    }.items():
        data_dir = made_up.write_tables(tmp_path / name, {"contracts": batch})
        stored_df = feature_store.feature_store_upsert(
            spark, data_dir, loads=4, output_dir=tmp_path / "store"
        )
    assert_matches_statement(stored_df, "feature_store_upsert", awkward)


def test_snapshot_rebuild_overwrites_only_target_date(spark, small, empty, tmp_path):
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    row_counts = dict(
        feature_store.feature_snapshots(spark, small, output_dir=tmp_path)
        .groupBy("snapshot_date")
        .count()
        .collect()
    )
    store = SnapshotStore(spark, tmp_path / "feature_snapshots")
    for data_dir, expected_count in ((small, row_counts[march]), (empty, 0)):
        feature_store.feature_snapshots(
            spark,
            Inputs(data_dir, datetime(2025, 3, 15)),
            months=1,
            output_dir=tmp_path,
        )
        assert (store.load(march).count(), store.load(april).count()) == (
            expected_count,
            row_counts[april],
        )
    with pytest.raises(SourceError):
        store.load(date(2020, 1, 1))


def test_feature_cache_is_keyed_by_sources_and_as_of_time(
    spark, awkward, empty, tmp_path
):
    data_dir = made_up.write_tables(tmp_path / "data", made_up.make_edge_case_tables())
    cache_dir = tmp_path / "features"
    inputs = Inputs(data_dir, feature_dir=str(cache_dir))
    row_count = clustering_features(spark, inputs).count()
    assert_matches_statement(
        reporting.cluster_profile(spark, inputs), "cluster_profile", awkward
    )
    assert len(list(cache_dir.glob("model_view*"))) == 1

    clustering_features(spark, replace(inputs, as_of=datetime(2025, 1, 1)))
    assert len(list(cache_dir.glob("model_view*"))) == 2
    assert clustering_features(spark, replace(inputs, folder=empty)).isEmpty()
    made_up.write_tables(tmp_path / "data", {"contracts": [{"contract_id": "new"}]})
    assert clustering_features(spark, inputs).count() == row_count + 1

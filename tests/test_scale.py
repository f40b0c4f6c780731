"""Scalability tests: hot key salting, partitioning of large groups, scan pruning and shared storage."""

import random
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from threading import Event
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, substring

from retentia import Inputs, TableLocation
from retentia.errors import RetentiaError, SettingsError
from retentia.operators import distribution, joins, profiling, selection
from retentia.operators.contract_views import build_training_base
from retentia.operators.encoding import fit_dictionary
from retentia.operators.joins import salted_join
from retentia.operators.ordering import with_running_totals, top_n_per_group, with_rank
from retentia.operators.target_encoding import compute_leave_contract_out_rates
from retentia.plans import encoding, reporting, scoring
from retentia.plans.features import clustering_features
from retentia.plans.segmentation import Segmentation
from retentia.runtime import (
    collect_bounded,
    create_local_dataframe,
    session_settings,
    get_shared_scratch_dir,
)
from retentia.sources import keyed_table
from tests import made_up
from tests.comparing import assert_matches_statement, assert_rows_equal
from tests.sessions import FORCE_SHUFFLE_CONF

SKEW_JOIN_DISABLED_CONF = {
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}
SKEW_JOIN_ENABLED_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df):
    partition_sizes = [
        row["count"]
        for row in df.checkpoint().groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(90_000, numPartitions=40).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS key", "md5(string(id)) AS payload"
    )


@pytest.mark.parametrize(
    ("hot", "settings"),
    [(None, SKEW_JOIN_DISABLED_CONF), (["1"], SKEW_JOIN_ENABLED_CONF)],
)
def test_hot_key_is_salted_or_split_by_aqe_when_other_keys_are_salted(
    spark, skewed, as_if_large, hot, settings
):
    with session_settings(spark, settings):
        joined_df = salted_join(
            skewed,
            skewed.groupBy("key").agg(count("*").alias("copies")),
            ["key"],
            hot=hot,
        )
        assert largest_task_share(joined_df) < 0.1
        assert_rows_equal(
            joined_df.groupBy("copies").count(), [(1, 60_000), (30_000, 30_000)]
        )


@pytest.mark.parametrize("hot_table", ["contracts", "cancellations"])
def test_many_to_many_join_handles_skew_on_either_side(
    spark, skewed, as_if_large, hot_table
):
    def make_table(name):
        ids = (
            skewed.select("key")
            if name == hot_table
            else spark.range(90_000).selectExpr("string(id)")
        )
        return ids.toDF("contract_id").to(made_up.make_dataframe(spark, name).schema)

    with session_settings(spark, SKEW_JOIN_DISABLED_CONF):
        assert (
            largest_task_share(
                build_training_base(
                    *map(make_table, ("contracts", "tickets", "cancellations"))
                )
            )
            < 0.1
        )


def test_key_skewed_only_by_join_fan_out_is_split(spark):
    def make_table(name):
        ids = spark.range(50_000, numPartitions=4).selectExpr(
            "string(IF(id < 2000, 0, id)) AS contract_id"
        )
        return ids.to(made_up.make_dataframe(spark, name).schema)

    with session_settings(spark, {**SKEW_JOIN_DISABLED_CONF, **FORCE_SHUFFLE_CONF}):
        joined_df = build_training_base(
            *map(make_table, ("contracts", "tickets", "cancellations"))
        ).select("total_tickets")
        assert largest_task_share(joined_df) < 0.1
        assert_rows_equal(
            joined_df.groupBy("total_tickets").count(),
            [(1, 48_000), (2_000, 4_000_000)],
        )


def test_many_hot_keys_are_salted_with_limited_replication(spark, as_if_large):
    left_df = spark.range(90_000, numPartitions=40).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key"
    )
    right_df = spark.range(1_000).toDF("key")
    with session_settings(
        spark, {**SKEW_JOIN_DISABLED_CONF, "spark.sql.shuffle.partitions": "100"}
    ):
        hot_keys = joins.hot_keys(left_df, "key")
        assert (
            len(hot_keys) == 400
            and joins._with_salt(left_df, right_df, col("key"), hot_keys)[1].count()
            < 7_000
        )
        assert largest_task_share(salted_join(left_df, right_df, ["key"])) < 0.06


def test_frequent_category_does_not_replicate_per_contract_counts(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    df = spark.range(60_000).selectExpr(
        "string(id div 2) AS contract_id", "id < 6000 AS churned", "'same' AS city"
    )
    rates = compute_leave_contract_out_rates(df, ["city"])
    assert "_salt" not in get_executed_plan(rates)
    assert_rows_equal(
        rates.select("churned", "city_rate").distinct(),
        [(True, 5_998 / 59_998), (False, 6_000 / 59_998)],
    )


def test_large_limit_is_distributed_across_tasks(spark, as_if_large):
    df = spark.range(60_000).selectExpr(
        "lpad(id div 7, 9, '0') AS contract_id", "double(id) AS contract_value"
    )
    limited_df = selection.get_first_rows(df, 25_000)
    assert limited_df.selectExpr("count(*)", "max(contract_value)").first() == (
        25_000,
        24_999,
    )
    assert largest_task_share(limited_df) < 0.3


def test_many_key_lists_can_each_select_all_contracts(spark):
    contracts = made_up.make_dataframe(
        spark, "contracts", {"contract_id": "1"}, {"contract_id": "2"}
    )
    key_lists = spark.range(1_500).selectExpr(
        "string(id) AS list_name", "'email' AS kind", "'x' AS entry"
    )
    assert (
        selection.filter_by_key_lists(contracts, key_lists)
        .select("list_name", "contract_id")
        .distinct()
        .count()
        == 3_000
    )


def test_bucketed_contracts_are_not_shuffled(spark, small, tmp_path):
    contracts = spark.read.parquet(f"{small}/contracts.parquet")
    contracts.write.bucketBy(8, "contract_id").saveAsTable(
        "bucketed_contracts", path=f"{tmp_path}/contracts"
    )
    inputs = Inputs(
        small, tables={"contracts": TableLocation(table="bucketed_contracts")}
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features_df = clustering_features(spark, inputs)
        assert get_executed_plan(features_df).count("Exchange") == 1
        assert_matches_statement(features_df, "clustering_features", small)


def test_ranking_splits_single_group_and_ties_across_partitions(
    spark, skewed, as_if_large
):
    ranked_df = with_rank(
        skewed.withColumn("group", lit(1)), ["group"], ["key"], "place"
    )
    rows = sorted((row.place, row.key) for row in ranked_df.collect())
    assert rows == list(enumerate(sorted(key for _, key in rows), start=1))
    assert "SinglePartition" not in get_executed_plan(ranked_df)
    assert largest_task_share(ranked_df) < 0.2


@pytest.mark.parametrize("partitions", [1, 5])
def test_running_totals_and_quantiles_match_in_memory_reference(
    spark, as_if_large, partitions
):
    rng = random.Random(4)
    groups = {
        "big": [round(rng.gauss(0, 9), 1) for _ in range(901)],
        "pair": [1.0, 4.0],
        "flat": [2.5] * 40,
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_local_dataframe(spark, rows, "name string, x double").repartition(
        partitions
    )
    expected = [
        (name, *pair, sum(values))
        for name, values in groups.items()
        for pair in zip(sorted(values), accumulate(sorted(values)))
    ]
    assert_rows_equal(with_running_totals(df, ["name"], ["x"], ["x"]), expected)

    df_with_nulls = df.union(
        create_local_dataframe(spark, [("big", None), ("none", None)], df.schema)
    )
    agg_exprs = [
        *map(distribution.quantile, (0.0, 0.25, 0.7, 1.0)),
        distribution.mean(),
        distribution.standard_deviation(),
    ]
    stats_df = (
        distribution.value_distribution(df_with_nulls, ["name"], "x")
        .groupBy("name")
        .agg(*agg_exprs)
    )
    expected = [
        (
            name,
            *np.quantile(values, [0, 0.25, 0.7, 1]),
            np.mean(values),
            np.std(values, ddof=1),
        )
        for name, values in groups.items()
    ]
    assert_rows_equal(stats_df, [*expected, ("none", *[None] * 6)])


def test_only_rows_with_matching_hashes_are_compared_in_full(spark):
    # Hashing skips nulls, so the last two rows collide without being duplicates.
    rows = [*((str(i), *"abcdef") for i in (1, 1, 1, *range(2, 50))), [None] * 7]
    rows += [("x", *[None] * 6), (*[None] * 6, "x")]
    df = create_local_dataframe(
        spark, rows, ", ".join(f"column_{i} string" for i in range(7))
    )
    assert profiling._find_duplicate_candidates(df)[0].count() == 6
    assert profiling.row_checks(df).first()[:3] == (54, 2, 1)


def count_scanned_rows(spark, action):
    """Run ``action`` and return its result and the number of records its stages read from files and caches."""
    sc = spark.sparkContext
    job_group = str(uuid.uuid4())
    sc.setJobGroup(job_group, "measured")
    result = action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return result, sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def test_outlier_key_does_not_scan_entire_key_range(spark, tmp_path):
    spark.range(100_000, numPartitions=50).write.parquet(f"{tmp_path}/seen")
    stored_df = spark.read.parquet(f"{tmp_path}/seen")
    keys_df = create_local_dataframe(spark, zip([5, 99_990, 100_003]), "id long")
    matches, scan_count = count_scanned_rows(
        spark, selection.rows_with_keys(stored_df, keys_df, col("id")).collect
    )
    assert sorted(row.id for row in matches) == [5, 99_990] and 0 < scan_count < 5_000


def test_bucketed_table_reads_only_buckets_of_requested_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "ROWS_PER_BUCKET", 2_000)
    df = spark.range(100_000).selectExpr("string(id) AS key", "id")
    table = keyed_table.BucketedTable(spark, f"{tmp_path}/base", "key", lambda: df)
    matches, scan_count = count_scanned_rows(
        spark,
        table.join(
            create_local_dataframe(spark, zip(["7", "77777", "x"]), "key string")
        ).collect,
    )
    assert sorted(row.id for row in matches) == [7, 77_777] and 0 < scan_count < 7_000


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(top_n_per_group(skewed, ["key"], ["payload"], 3)),
    )


def test_dictionary_is_broadcast_only_below_size_threshold(
    spark, skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr("retentia.operators.joins.MAX_BROADCAST_BYTES", 10_000)
    df = skewed.withColumn("kind", substring("payload", 1, 1))
    plan = get_executed_plan(fit_dictionary(df, ["kind", "key"]).encode(df))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (1, 1)


def test_scoring_stays_in_jvm_with_column_pruning_and_filter_pushdown(spark, small):
    plan = get_executed_plan(
        Segmentation(spark, small).scored().select("contract_id", "risk")
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    assert "ReadSchema: struct<contract_id:string,ticket_type:string>" in plan
    assert plan.count("PushedFilters: [IsNotNull(contract_id)") == 3


@pytest.mark.parametrize(
    "job", [encoding.ordinal_encode, encoding.target_encode, scoring.score_customers]
)
def test_contract_rows_are_materialized_as_parquet_between_passes(spark, small, job):
    assert "FileScan parquet" in get_executed_plan(
        job(spark, small).select("contract_id")
    )


def test_results_are_correct_after_shuffle_output_loss(spark, awkward, as_if_large):
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output_periodically():
        while not stop_event.wait(1):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output_periodically)
        try:
            assert_matches_statement(
                reporting.cluster_profile(spark, awkward), "cluster_profile", awkward
            )
            assert_matches_statement(
                reporting.cluster_traits(spark, awkward), "cluster_traits", awkward
            )
        finally:
            stop_event.set()
    future.result()


def test_non_local_master_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_scratch_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(RetentiaError, match="at most 3"):
        collect_bounded(spark.range(4), 3, "modes")

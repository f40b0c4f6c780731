"""Tests for operator shuffle volume and the correctness of shuffle optimizations. All data is synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import count, count_distinct, expr, spark_partition_id
from pyspark.sql.types import StructType

from retentia.operators import behaviour, behaviour_drift, joins, silhouette
from retentia.runtime import create_local_dataframe, session_settings
from retentia.settings import REPORT_DATE
from retentia.sources.schemas import SCHEMAS
from retentia.vocabulary import UNKNOWN_LABEL
from tests import brute_force, made_up
from tests.comparing import assert_rows_equal
from tests.made_up import ONE_MICROSECOND, YEAR_AGO
from tests.sessions import FORCE_SHUFFLE_CONF

START, END = date(2025, 3, 26), date(2025, 9, 22)
DAY = timedelta(1)
NOON = datetime(2025, 4, 1, 12)


@pytest.fixture(params=[[], ["1", None]], ids=["no hot key", "hot keys"])
def any_hot_keys(request, monkeypatch):
    monkeypatch.setattr(joins, "hot_keys", lambda *_: request.param)


def count_shuffle_records(df):
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_records_written(node):
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    with session_settings(
        df.sparkSession, {**FORCE_SHUFFLE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_records_written(replanned_df._jdf.queryExecution().executedPlan())


def get_table_schema(name):
    return StructType.fromDDL(
        ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())
    )


def generate_table(spark, name, num_rows, *columns):
    return (
        spark.range(num_rows, numPartitions=8)
        .selectExpr(*columns)
        .to(get_table_schema(name))
    )


def table_from_rows(spark, name, columns="", *rows):
    return made_up.make_dataframe(
        spark, name, *(dict(zip(columns.split(), row)) for row in rows)
    ).to(get_table_schema(name))


def make_behaviour_sources(spark, **overrides):
    return [
        overrides.get(name, table_from_rows(spark, name))
        for name in ("usage_records", "invoices", "tickets")
    ]


def compute_observations(spark, measure, **overrides):
    measures = behaviour_drift.observations(
        *make_behaviour_sources(spark, **overrides), START, END
    )
    return measures[measure].select("contract_id", "day", "value")


def test_invoices_due_before_start_date_are_not_shuffled(spark):
    due_date_expr = "DATE '2025-09-21' - int(id)"
    columns = (
        "id + 1 AS invoice_id",
        "'1' AS contract_id",
        "9 AS amount_cents",
        f"{due_date_expr} AS due_date",
    )
    invoices = generate_table(
        spark,
        "invoices",
        1_000,
        *columns,
        f"to_timestamp_ntz({due_date_expr}) AS last_update",
    )
    assert (
        count_shuffle_records(
            compute_observations(spark, "late_payment", invoices=invoices)
        )
        == 180
    )


@pytest.mark.parametrize(
    "undated", [[], [(7, None, "replaced", 9, START), (8, None, "undated", 9, START)]]
)
def test_latest_invoice_version_is_used_regardless_of_due_date(spark, undated):
    versions = [
        (1, NOON, "moved out", 9, START),
        (1, NOON + ONE_MICROSECOND, "moved out", 9, START - DAY),
        (2, NOON - ONE_MICROSECOND, "moved in", 9, START - DAY),
        (2, NOON, "moved in", 9, START),
        (3, NOON, "emptied", 9, START),
        (3, NOON + DAY),
        (4, NOON, "tied", 9, START),
        (4, NOON, "tied", 10, END),
        (5, None, "dated later", 9, END),
        (5, NOON, "dated later", 9, START),
        (None, NOON - DAY, "no id", 9, None),
        (None, NOON, "no id", 9, START),
        (7, NOON - 900 * DAY, "replaced", 9, START - DAY),
    ]
    columns = "invoice_id last_update contract_id amount_cents due_date"
    late_payments = compute_observations(
        spark,
        "late_payment",
        invoices=table_from_rows(spark, "invoices", columns, *versions, *undated),
    )
    expected_ids = [
        "moved in",
        "dated later",
        "no id",
        *(["undated"] if undated else []),
    ]
    assert_rows_equal(
        late_payments, [(contract_id, START, 1.0) for contract_id in expected_ids]
    )


def test_no_late_payments_when_no_invoice_is_due(spark):
    columns = "invoice_id last_update contract_id amount_cents due_date"
    invoices = table_from_rows(
        spark, "invoices", columns, (1, NOON, "1", 9, END), (2, None, "1", 9, None)
    )
    assert_rows_equal(
        compute_observations(spark, "late_payment", invoices=invoices), []
    )


def generate_per_minute_usage(spark, contract_id_expr):
    started_at_expr = (
        "TIMESTAMP_NTZ '2025-04-01' + make_dt_interval(0, 0, int(id)) AS started_at"
    )
    columns = (
        "id + 1 AS record_id",
        f"{contract_id_expr} AS contract_id",
        started_at_expr,
        "1 AS megabytes",
    )
    return generate_table(spark, "usage_records", 60_000, *columns)


def test_usage_records_are_shuffled_once(spark):
    assert (
        count_shuffle_records(
            compute_observations(
                spark,
                "daily_usage",
                usage_records=generate_per_minute_usage(spark, "id % 500"),
            )
        )
        == 60_000
    )


def test_skewed_contract_usage_is_distributed_across_tasks(spark, as_if_large):
    daily_usage = compute_observations(
        spark,
        "daily_usage",
        usage_records=generate_per_minute_usage(spark, "IF(id % 3 = 0, 0, id)"),
    )
    rows = (
        daily_usage.withColumn("task", spark_partition_id())
        .filter("contract_id = '0'")
        .collect()
    )
    assert (
        len({row.task for row in rows}) > 4 and sum(row.value for row in rows) == 20_000
    )


def test_contract_periods_are_distributed_across_tasks(spark):
    records = [(period, "1", NOON + 30 * period * DAY, 1) for period in range(6)]
    usage = table_from_rows(
        spark, "usage_records", "record_id contract_id started_at megabytes", *records
    )
    assert (
        len(
            set(
                compute_observations(spark, "daily_usage", usage_records=usage)
                .select(spark_partition_id())
                .collect()
            )
        )
        > 1
    )


def test_usage_deduplication_drops_only_exact_duplicates(spark, any_hot_keys):
    records = [
        *[(1, "1", NOON, 1), (None, "1", NOON, 2), (1, "", NOON, 0)] * 2,
        (1, "1", NOON, 4),
        (1, "1", NOON + ONE_MICROSECOND, 4),
        (2, "1", NOON + DAY, 8),
        (3, "1", NOON + DAY, 8),
        (4, None, NOON, 1),
        (5, "1", None, 1),
        (6, "2", NOON, None),
        (7, "2", NOON, -1),
    ]
    usage = table_from_rows(
        spark, "usage_records", "record_id contract_id started_at megabytes", *records
    )
    expected = [
        ("1", NOON.date(), 11.0),
        ("1", NOON.date() + DAY, 16.0),
        ("", NOON.date(), 0.0),
    ]
    assert_rows_equal(
        compute_observations(spark, "daily_usage", usage_records=usage), expected
    )


def test_sparse_observations_are_shuffled_only_for_join(spark):
    tickets = generate_table(
        spark,
        "tickets",
        5_000,
        "id + 1 AS contract_id",
        f"TIMESTAMP_NTZ '{NOON}' AS opening_date",
    )
    measures = {
        "negative_contact": compute_observations(
            spark, "negative_contact", tickets=tickets
        )
    }
    segments = create_local_dataframe(
        spark, [("1", 0)], "contract_id string, cluster_id bigint"
    )
    assert (
        count_shuffle_records(
            behaviour_drift.behaviour_by_period(measures, segments, START)
        )
        < 5_100
    )


def test_unsalted_join_partitions_are_not_coalesced(spark):
    measures = {
        "late_payment": create_local_dataframe(
            spark, [("1", START, 1.0)], "contract_id string, day date, value double"
        )
    }
    segments = create_local_dataframe(
        spark, [("1", 0)], "contract_id string, cluster_id bigint"
    )
    stats_df = behaviour_drift.behaviour_by_period(measures, segments, START, hot=[])
    assert (
        "REPARTITION_BY_NUM" in stats_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(stats_df, [(0, START, "late_payment", 1, 1.0, None, None, False)])


def test_skewed_contracts_are_detected_in_any_source_within_date_range(spark):
    def make_skewed_table(name, contract_id, time_expr):
        return generate_table(
            spark,
            name,
            60_000,
            f"IF(id % 2 = 0, '{contract_id}', NULL) AS contract_id",
            time_expr,
        )

    usage = make_skewed_table(
        "usage_records", "uses", f"TIMESTAMP_NTZ '{NOON}' AS started_at"
    )
    invoices = make_skewed_table("invoices", "owes", f"DATE '{START}' AS due_date")
    earlier_invoices = make_skewed_table(
        "invoices", "owed", f"DATE '{START - DAY}' AS due_date"
    )
    tickets = make_skewed_table(
        "tickets", "calls", f"TIMESTAMP_NTZ '{NOON}' AS opening_date"
    )
    skewed_ids = behaviour_drift.find_skewed_contract_ids(
        usage, invoices.union(earlier_invoices), tickets, START, END
    )
    assert sorted(skewed_ids) == ["calls", "owes", "uses"]


def test_counts_duplicate_observations_and_excludes_unmatched_contracts(
    spark, any_hot_keys, as_if_large
):
    rows = [
        *[("1", START, 1.0)] * 3,
        ("2", START + DAY, 0.0),
        ("1 ", START, 9.0),
        (None, START, 9.0),
    ]
    df = create_local_dataframe(
        spark, rows, "contract_id string, day date, value double"
    )
    measures = dict.fromkeys(("daily_usage", "negative_contact"), df)
    segments = create_local_dataframe(
        spark,
        [("1", 4), ("2", 4), ("3", 5), (None, 6)],
        "contract_id string, cluster_id bigint",
    )
    expected = [(4, START, measure, 4, 0.75, None, None, False) for measure in measures]
    assert_rows_equal(
        behaviour_drift.behaviour_by_period(measures, segments, START), expected
    )


def generate_encoded_points(spark, num_rows, cluster_id_expr):
    codes_expr = "array(id % 10, id div 10 % 10, id div 100) AS codes"
    return spark.range(num_rows).selectExpr(
        f"0 AS {silhouette.RUN_COLUMN}",
        codes_expr,
        f"{cluster_id_expr} AS cluster_id",
        "1 AS weight",
    )


def test_tiles_span_few_clusters_and_stay_balanced_under_cluster_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(silhouette, "BLOCK_SIZE", 500)
    points = generate_encoded_points(spark, 2_000, "IF(id < 1200, 5, id % 12)")
    members = silhouette._partition_into_tiles(points.limit(1), points).filter(
        "NOT is_anchor"
    )
    _, tile_sizes, cluster_counts = zip(
        *members.groupBy("tile").agg(count("*"), count_distinct("cluster_id")).collect()
    )
    assert len(tile_sizes) == 4 and sum(tile_sizes) == 2_000 and max(tile_sizes) < 600
    assert sum(cluster_counts) <= 12 + 3


def test_silhouette_handles_split_clusters_singletons_and_nulls(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "BLOCK_SIZE", 60)
    points = [(f"{i:03d}", 10**12 if i % 8 else -3, 1 + i % 2) for i in range(140)]
    points += [(None, 7, 1), ("000", 8, 2), ("", 8, 1)]
    rows = [
        ([UNKNOWN_LABEL if value is None else value], cluster_id)
        for value, cluster_id, weight in points
        for _ in range(weight)
    ]
    values, cluster_ids = zip(*rows)
    df = create_local_dataframe(
        spark, points, "value string, cluster_id bigint, weight bigint"
    )
    expected = brute_force.compute_silhouettes(
        brute_force.euclidean_distances(values), cluster_ids
    )
    assert_rows_equal(silhouette.euclidean_silhouette(df, ["value"]), expected)
    assert_rows_equal(silhouette.euclidean_silhouette(df.limit(0), ["value"]), [])


@pytest.mark.parametrize(
    ("largest", "kind"),
    [(127, "tinyint"), (128, "smallint"), (2**15, "int"), (2**31, "bigint")],
)
def test_tile_codes_are_downcast_to_narrowest_integer_type(spark, largest, kind):
    points = generate_encoded_points(spark, 1, "0").withColumn(
        "codes", expr(f"array(0L, {largest}L)")
    )
    codes = silhouette._partition_into_tiles(points, points).select("codes")
    assert codes.dtypes == [("codes", f"array<{kind}>")]
    assert_rows_equal(codes, [([0, largest],)] * 2)


def contact_pattern_for_per_second_tickets(spark, contract_id_expr):
    opening_date_expr = (
        f"TIMESTAMP_NTZ '{NOON}' + make_dt_interval(0, 0, 0, id) AS opening_date"
    )
    tickets = generate_table(
        spark,
        "tickets",
        60_000,
        f"{contract_id_expr} AS contract_id",
        opening_date_expr,
    )
    return behaviour.contact_pattern(
        table_from_rows(spark, "contracts", "contract_id", "1"), tickets, REPORT_DATE
    )


def test_contacts_are_shuffled_once(spark):
    assert (
        count_shuffle_records(contact_pattern_for_per_second_tickets(spark, "id % 500"))
        == 60_000 + 1
    )


def test_skewed_contract_contacts_are_preaggregated_by_minute(spark):
    patterns = contact_pattern_for_per_second_tickets(spark, "1")
    distributed_records = 2 * 60_000
    minute_records = 1_000
    assert count_shuffle_records(patterns) == distributed_records + minute_records + 1
    assert_rows_equal(patterns, [("1", 60_000, 1, 1 / 3600, "intensivo")])


def test_duplicate_and_edge_case_contacts_match_with_and_without_hot_keys(
    spark, any_hot_keys
):
    may_first = datetime(2025, 5, 1)
    one_second = timedelta(seconds=1)
    timestamps = [
        may_first - 36 * one_second,
        may_first,
        may_first + 18 * one_second,
        YEAR_AGO,
        REPORT_DATE - ONE_MICROSECOND,
        REPORT_DATE,
        None,
    ] * 2
    rows = [
        (contract_id, timestamp)
        for contract_id in ("1", "2", "unknown", None)
        for timestamp in timestamps
    ]
    rows += [
        ("", NOON),
        ("", NOON),
        ("3", None),
        ("4", may_first - one_second),
        ("4", may_first),
    ]
    tickets = table_from_rows(spark, "tickets", "contract_id opening_date", *rows)
    contracts = table_from_rows(
        spark, "contracts", "contract_id", "1", "1", "2", "3", "4", [""], [None]
    )
    expected = [
        ("1", 5, 4, 0.005, "frequente"),
        ("2", 5, 4, 0.005, "frequente"),
        ("3", 0, 0, None, "sem_contato"),
        ("4", 2, 2, 1 / 3600, "eventual"),
        ("", 1, 1, None, "eventual"),
    ]
    assert_rows_equal(
        behaviour.contact_pattern(contracts, tickets, REPORT_DATE), expected
    )
    expected_without_tickets = [
        (contract_id, 0, 0, None, "sem_contato") for contract_id, *_ in expected
    ]
    assert_rows_equal(
        behaviour.contact_pattern(contracts, tickets.limit(0), REPORT_DATE),
        expected_without_tickets,
    )

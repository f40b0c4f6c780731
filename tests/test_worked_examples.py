"""Job tests on small synthetic inputs with hand-computed results, covering ties, nulls and period boundaries."""

import json
from datetime import date, datetime, timedelta

import pytest

from retentia.plans import (
    behaviour,
    churn,
    evaluation,
    extraction,
    monitoring,
    reporting,
)
from retentia.settings import REPORT_DATE
from retentia.sources.schemas import SCHEMAS
from retentia.vocabulary import SEGMENT_FEATURES
from tests import made_up
from tests.comparing import assert_rows_equal
from tests.made_up import NAN, ONE_MICROSECOND, YEAR_AGO


def days_ago(days: float) -> datetime:
    return REPORT_DATE - timedelta(days)


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def modes(*mode_overrides: dict) -> list[dict]:
    """Build one mode row per cluster, filling unspecified features with a placeholder that never matches."""
    defaults = dict.fromkeys(SEGMENT_FEATURES, "?")
    return [
        {"model_version": "1", "cluster_id": cluster_id, **defaults, **overrides}
        for cluster_id, overrides in enumerate(mode_overrides)
    ]


PRODUCT_TYPE_MODES = modes({"product_type": "a"}, {"product_type": "b"})


@pytest.fixture
def tables(tmp_path):
    return lambda **rows_by_table: made_up.write_tables(
        tmp_path, {name: rows_by_table.get(name, []) for name in SCHEMAS}
    )


def test_cancellation_rollup_selects_first_non_null_value_per_column(spark, tables):
    cancellations = records(
        "contract_id request_date contract_cancellation_date cancellation_reason request_channel request_status",
        ("1", None, days_ago(2), "A undated", "Chat", "Pendente"),
        ("1", days_ago(9), None, "b", None, None),
        ("1", days_ago(9), days_ago(1), "Z", None, None),
        ("1", days_ago(5), None, "A later", "", None),
        ("1 ", days_ago(3)),
        ("2",),
        (None, days_ago(1)),
    )
    expected = [
        ("1", True, True, "Z", "", "Pendente", days_ago(9), days_ago(2), "cancelado"),
        ("1 ", False, True, None, None, None, days_ago(3), None, "solicitou_cancel"),
        ("2", False, False, None, None, None, None, None, "ativo"),
    ]
    assert_rows_equal(
        extraction.cancellation_rollup(spark, tables(cancellations=cancellations)),
        expected,
    )


def test_profiles_ignore_nulls_and_formatted_values_round_half_to_even(spark, tables):
    contracts = records(
        "contract_id product_type contract_value city creation_date speed cancellation_date",
        ("1", "a", 10.0, "Curitiba", days_ago(30), "100 Mbps", YEAR_AGO),
        ("2", "a", 20.0, "CURITIBA", days_ago(105.5), "300"),
        ("3", "a", 40.0, "Londrina"),
        ("4", "a", 130.5),
        ("5", "b", NAN),
    )
    personas = records("cluster_id persona risk", (0, "Steady", "BAIXO"))
    data_dir = tables(
        contracts=contracts,
        tickets=[{"contract_id": "1"}],
        segment_modes=PRODUCT_TYPE_MODES,
        personas=personas,
    )
    expected_profiles = [
        (0, 4, 80.0, 50.125, 30.0, 2.25, 25.0, 0.25, "curitiba", 200.0, 795.25, "Alto"),
        (1, 1, 20.0, None, None, None, 0.0, 0.0, "interior", None, None, None),
    ]
    assert_rows_equal(reporting.cluster_profile(spark, data_dir), expected_profiles)
    expected_comparison = [
        (
            0,
            "Steady",
            "BAIXO",
            4,
            "80.0%",
            "R$ 50.12",
            "2.2",
            "25.0%",
            "0.2",
            "curitiba",
        ),
        (1, "Cluster 1", "N/A", 1, "20.0%", None, None, "0.0%", "0.0", "interior"),
    ]
    assert_rows_equal(
        reporting.cluster_comparison(spark, data_dir), expected_comparison
    )


def test_cancellation_request_on_month_boundary_counts_from_next_snapshot(
    spark, tables
):
    august = date(2025, 8, 1)
    september = date(2025, 9, 1)
    contracts = records(
        "contract_id creation_date cancellation_date",
        ("1", YEAR_AGO),
        ("1", YEAR_AGO, datetime(2025, 8, 1)),
        ("2", YEAR_AGO, datetime(2025, 9, 1)),
        ("3", datetime(2025, 8, 1)),
        ("4", None),
    )
    status_modes = modes(
        {"churn_status": "ativo"}, {"churn_status": "solicitou_cancel"}
    )
    data_dir = tables(contracts=contracts, segment_modes=status_modes)
    expected_evolution = [
        (august, 0, 3, 100.0, 0.0, None, 0.0, False),
        (august, 1, 0, 0.0, None, None, 0.0, False),
        (september, 0, 3, 75.0, 0.0, 0, 0.25, True),
        (september, 1, 1, 25.0, 100.0, 1, 0.25, True),
    ]
    assert_rows_equal(
        monitoring.cluster_evolution(spark, data_dir, months=2), expected_evolution
    )
    expected_migration = [(september, 0, 0, 2, 200 / 3), (september, 0, 1, 1, 100 / 3)]
    assert_rows_equal(
        monitoring.cluster_migration(spark, data_dir, months=2), expected_migration
    )


def test_contact_pattern_counts_distinct_timestamps_in_trailing_year(spark, tables):
    timestamps = [
        YEAR_AGO - ONE_MICROSECOND,
        YEAR_AGO,
        YEAR_AGO,
        YEAR_AGO + timedelta(minutes=90),
        days_ago(1),
        REPORT_DATE,
        None,
    ]
    tickets = records(
        "contract_id opening_date",
        *(("1", ts) for ts in timestamps),
        ("2", YEAR_AGO),
        ("9", YEAR_AGO),
    )
    data_dir = tables(
        contracts=records("contract_id", "1", "1", "2", "3", [None]), tickets=tickets
    )
    expected = [
        ("1", 3, 2, 1.5, "frequente"),
        ("2", 1, 1, None, "eventual"),
        ("3", 0, 0, None, "sem_contato"),
    ]
    assert_rows_equal(behaviour.contact_pattern(spark, data_dir), expected)


def test_category_drift_counts_each_valid_request_once(spark, tables):
    regions = ["curitiba", "curitiba", "interior", "Interior", 7]
    requests = [
        (request_id, YEAR_AGO, json.dumps({"data": {"region": region}}))
        for request_id, region in enumerate(regions)
    ]
    data_dir = tables(
        contracts=records(
            "contract_id city", ("1", "Curitiba"), ("2",), ("2",), ("3", "Lapa")
        ),
        score_requests=records(
            "request_id received_at body", *requests, requests[0], (9, YEAR_AGO, "{")
        ),
    )
    drift_df = monitoring.category_drift(spark, data_dir).filter(
        "feature IN ('region', 'client_type')"
    )
    assert_rows_equal(
        drift_df,
        [
            ("region", 4, 4, 0.5, True, 75.0, False),
            ("client_type", 4, 0, None, None, None, None),
        ],
    )


def test_frequency_distance_breaks_ties_by_matched_value_frequency(spark, tables):
    contracts = records("contract_id product_type product_channel", "1ay", "2cc", "3cy")
    segment_modes = modes({"product_type": "a"}, {"product_channel": "y"}, {})
    reassignments_df = evaluation.kmodes_frequency_distance(
        spark, tables(contracts=contracts, segment_modes=segment_modes)
    )
    assert_rows_equal(
        reassignments_df, [(0, 1, 1, 9.0), (0, 0, 1, 10.0), (1, 1, 1, 9.0)]
    )


def test_behaviour_alerts_use_all_prior_periods_as_baseline(spark, tables):
    first_period = date(2025, 3, 26)
    second_period = date(2025, 4, 25)
    last_period = date(2025, 8, 23)
    usage = [
        (1, "1", days_ago(180), 60),
        (2, "1", days_ago(179.5), 40),
        (3, "1", days_ago(150), 110),
    ]
    usage += [
        usage[0],
        (4, "1", days_ago(1), 21),
        (5, "1", REPORT_DATE, 9),
        (6, "1", days_ago(2), -1),
    ]
    invoices = [
        (1, days_ago(9), "1", 100, first_period),
        (1, days_ago(8), "1", 100, first_period, first_period),
    ]
    invoices += [
        (2, YEAR_AGO, "1", 100, second_period),
        (3, YEAR_AGO, "1", -100, second_period),
        (4, YEAR_AGO, "1 ", 100, second_period),
    ]
    data_dir = tables(
        contracts=records("contract_id product_type", "1b", "1a"),
        segment_modes=PRODUCT_TYPE_MODES,
        usage_records=records("record_id contract_id started_at megabytes", *usage),
        invoices=records(
            "invoice_id last_update contract_id amount_cents due_date payment_date",
            *invoices,
        ),
        tickets=records(
            "contract_id opening_date ticket_type",
            ("1", days_ago(3), "FALHA"),
            ("1", days_ago(3)),
        ),
    )
    expected = [
        (0, first_period, "daily_usage", 1, 100.0, None, None, False),
        (0, second_period, "daily_usage", 1, 110.0, 100.0, 0.1, False),
        (0, last_period, "daily_usage", 1, 21.0, 105.0, -0.8, True),
        (0, first_period, "late_payment", 1, 0.0, None, None, False),
        (0, second_period, "late_payment", 1, 1.0, 0.0, None, False),
        (0, last_period, "negative_contact", 2, 0.5, None, None, False),
    ]
    assert_rows_equal(monitoring.segment_behaviour_alerts(spark, data_dir), expected)


def test_payment_categories_use_latest_record_per_invoice(spark, tables):
    old_due_date, recent_due_date, today = (
        days_ago(days).date() for days in (120, 31, 0)
    )
    invoices = records(
        "invoice_id last_update contract_id amount_cents due_date payment_date dispute_type",
        (1, days_ago(119), "1", 5_000, old_due_date),
        (
            1,
            days_ago(100),
            "1",
            10_000,
            old_due_date,
            old_due_date,
            "Cobrança\tindevida",
        ),
        (2, days_ago(1), "1", 12_000, recent_due_date),
        (3, days_ago(1), "1", 12_000, today),
        (4, days_ago(1), "2", 100, recent_due_date, recent_due_date),
    )
    expected = [
        (
            "1",
            2,
            1,
            12_000,
            31,
            0.2,
            "cobranca indevida",
            "atraso_frequente",
            "até_90_dias",
            "crescimento",
        ),
        ("2", 1, 0, 0, 0, None, "sem_contestação", "pontual", "sem_atraso", "MISSING"),
    ]
    assert_rows_equal(
        behaviour.invoice_payment_categories(spark, tables(invoices=invoices)), expected
    )


def test_usage_change_point_ignores_duplicate_and_future_records(spark, tables):
    usage = [
        (day, "1", days_ago(day), 300 if day <= 10 else 100) for day in range(-5, 41)
    ]
    data_dir = tables(
        usage_records=records(
            "record_id contract_id started_at megabytes", *usage, *usage[::2]
        )
    )
    assert_rows_equal(
        behaviour.line_usage_change(spark, data_dir),
        [("1", 100.0, 300.0, days_ago(10).date(), "abrupta")],
    )


def test_uplift_is_measured_against_campaign_control_group(spark, tables):
    # Contract 7 is in both treatment and control, 8 churned before contact, and 9 was contacted too recently.
    assignments = [
        *((contract_id, False, 200) for contract_id in "123478"),
        *((contract_id, True, 200) for contract_id in "567"),
        ("9", False, 89),
    ]
    contacts = [
        (
            contact_id,
            contract_id,
            "Fica",
            "retencao",
            days_ago(days),
            is_control,
            0.0 if is_control else 25.0,
        )
        for contact_id, (contract_id, is_control, days) in enumerate(assignments)
    ]
    cancellations = [
        ("1", days_ago(150)),
        ("2", days_ago(110)),
        ("5", days_ago(111)),
        ("8", days_ago(201)),
    ]
    data_dir = tables(
        contracts=records(
            "contract_id contract_value",
            *((contract_id, 50.0) for contract_id in "123456789"),
        ),
        cancellations=records("contract_id contract_cancellation_date", *cancellations),
        campaigns=records(" ".join(SCHEMAS["campaigns"]), *contacts, contacts[0]),
        segment_modes=PRODUCT_TYPE_MODES,
    )
    assert_rows_equal(
        churn.campaign_uplift_by_cluster(spark, data_dir),
        [(0, 4, 2, 1, 1, 100.0, 1.0, 600.0, 500.0)],
    )

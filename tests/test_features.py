"""Tests for feature rules on boundary values and tables with missing columns."""

import random
from datetime import date, datetime, timedelta
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import col

from retentia import Inputs, TableLocation
from retentia.functions.dates import month_starts, subtract_months
from retentia.operators import enrichment, usage
from retentia.operators.contract_views import contract_view, model_view
from retentia.operators.engagement import classify_engagement
from retentia.plans import behaviour, extraction, features
from retentia.runtime import create_local_dataframe
from retentia.settings import REPORT_DATE
from retentia.vocabulary import VALUE_BANDS, VALUE_TIERS
from tests.comparing import assert_rows_equal, run_statement
from tests.made_up import NAN, YEAR_AGO, make_dataframe, write_tables

VIEW_SCHEMA = """contract_id string, contract_value double, tenure_months double, region string, birth_date string,
    final_product string, churn_status string, negative_tickets bigint"""


def test_band_upper_bounds_are_inclusive(spark):
    fees_df = create_local_dataframe(
        spark, zip([None, NAN, -1, 0, 100, 105, 105.01, 155, 1e9]), "fee double"
    )
    labels = fees_df.select(
        VALUE_BANDS.label(col("fee"), "-"), VALUE_TIERS.label(col("fee"), "-")
    ).collect()
    bands, tiers = zip(*labels)
    assert bands == (
        "-",
        "-",
        "-",
        "-",
        "muito_baixo",
        "muito_baixo",
        "baixo",
        "alto",
        "muito_alto",
    )
    assert tiers == (
        "-",
        "-",
        "-",
        "baixo_valor",
        "baixo_valor",
        "medio_valor",
        "medio_valor",
        "medio_valor",
        "premium",
    )


def test_calendar_month_arithmetic():
    assert subtract_months(date(2024, 8, 31), 6) == date(2024, 2, 29)
    assert month_starts(datetime(2025, 1, 31), 2) == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]


def test_contract_view_and_model_view_apply_different_rules(spark):
    contract = {
        "contract_id": "1",
        "city": " Curitiba ",
        "speed": "fibra",
        "cancellation_date": YEAR_AGO,
    }
    ticket = {
        "contract_id": "1",
        "ticket_id": "t",
        "ticket_type": "Reclamação",
        "status": "resolvido",
        "last_update": YEAR_AGO,
    }
    cancellation = {
        "contract_id": "1",
        "request_date": YEAR_AGO,
        "contract_cancellation_date": REPORT_DATE,
    }
    records = {"contracts": contract, "tickets": ticket, "cancellations": cancellation}
    source_dfs = [
        make_dataframe(spark, name, record) for name, record in records.items()
    ]
    columns = [
        "region",
        "speed_number",
        "tenure_months",
        "value_band",
        "negative_tickets",
        "resolved_tickets",
        "churn_status",
    ]
    assert_rows_equal(
        contract_view(*source_dfs, REPORT_DATE).select(columns),
        [("curitiba", 0.0, 0.0, "nan", 1, 1, "cancelado")],
    )
    expected_model_rows = [
        ("interior", None, None, "desconhecido", 0, 0, "solicitou_cancel")
    ]
    assert_rows_equal(
        model_view(*source_dfs, REPORT_DATE).select(columns), expected_model_rows
    )


def test_limit_applies_to_contracts_without_truncating_history(
    spark, small, as_if_large
):
    view_rows = sorted(run_statement("contract_360", small)[1], key=lambda row: row[0])
    limit = next(
        i for i in range(5, len(view_rows)) if view_rows[i][0] != view_rows[i - 1][0]
    )
    assert_rows_equal(
        extraction.contract_360(spark, small, limit=limit), view_rows[:limit]
    )
    all_contracts = sorted(extraction.first_contracts(spark, small, limit=0).collect())
    assert [row[:2] for row in all_contracts] == [
        (row_number, row[0]) for row_number, row in enumerate(view_rows, start=1)
    ]


def test_enrichment_matches_hand_computed_values(spark):
    rows = [
        (
            "1",
            90.0,
            10.0,
            "interior",
            "2000-09-22",
            "Casa Wireless",
            "solicitou_cancel",
            1,
        ),
        ("2", 135.0, 30.0, "curitiba", "not a date", None, "ativo", 1),
        ("3", 190.0, 70.0, "elsewhere", "1960-01-01", "Fibra", "ativo", 2),
    ]
    view_df = create_local_dataframe(spark, rows, VIEW_SCHEMA)
    fee_stats = enrichment.compute_fee_statistics(view_df)
    assert fee_stats == enrichment.FeeStatistics(
        135.0, pytest.approx(157.0), 90.0, 190.0
    )
    columns = [
        "age",
        "mesh_1",
        "video_a",
        "insurance",
        "loyal",
        "billing_method",
        "credit_score",
        "income",
    ]
    expected = [
        (25, "Sim", "Não", "Não", "Não", "Boleto", 520, 2.1),
        (35, "Não", "Não", "Sim", "Sim", "Débito Automático", 800, 3.3),
        (66, "Não", "Sim", "Sim", "Não", "Débito Automático", 850, 2.7),
    ]
    assert_rows_equal(
        enrichment.enrich(view_df, REPORT_DATE, fee_stats).select(columns), expected
    )


def test_enrichment_tolerates_missing_columns(spark, caplog):
    view_df = create_local_dataframe(
        spark, [("1", "fast"), ("2", " 300")], "contract_id string, speed_number string"
    )
    enriched_df = enrichment.filter_valid_rows(
        enrichment.enrich(
            view_df, REPORT_DATE, enrichment.compute_fee_statistics(view_df)
        )
    )
    result = enrichment.select_analysis_columns(enriched_df).select(
        "age", "speed_number", "credit_score", "income"
    )
    assert_rows_equal(result, [(35, 0.0, 700, 2.5), (35, 300.0, 700, 2.5)])
    assert "region, total_tickets, negative_tickets, contract_value" in caplog.text


def test_age_is_imputed_from_fee_when_birth_date_column_is_missing(spark, small):
    contracts_location = TableLocation(
        f"{small}/contracts.parquet", columns={"birth_date": "withheld"}
    )
    enriched_rows = features.enriched_features(
        spark, Inputs(small, tables={"contracts": contracts_location})
    ).collect()
    assert {row.age for row in enriched_rows} == {28, 35, 45}
    assert all(
        row.age
        == (45 if row.contract_value > 150 else 28 if row.contract_value < 100 else 35)
        for row in enriched_rows
    )


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        (9, ["estável", "crescente", "decrescente", "irregular"]),
        (1, ["estável", "estável", "estável", "estável"]),
    ],
)
def test_usage_trends(spark, days, expected):
    usage_series = [[0.1] * 9, range(9), range(9, 0, -1), [0, 0, 0, 0, 90, 0, 0, 0, 0]]
    events = [
        {"user_id": user_id, "ts": YEAR_AGO + timedelta(day), "value": series[day]}
        for user_id, series in enumerate(usage_series)
        for day in range(days)
    ]
    result = sorted(
        usage.trend(
            usage.daily_usage(make_dataframe(spark, "events", *events))
        ).collect()
    )
    assert [row.trend for row in result] == expected
    assert result[0][2:4] == ((0.0, 0.0) if days > 1 else (None, None))


def test_usage_change_points_match_exhaustive_search(spark, tmp_path):
    rng = random.Random(6)
    usage_series = [[5] * 20 + [0] * 10, list(range(30)), [3.1] * 30, [1, 9] * 15]
    usage_series += [
        [rng.random() * rng.choice([0, 0, 1, 9]) for _ in range(30)] for _ in range(30)
    ]
    events = [
        {"user_id": user_id, "ts": YEAR_AGO + timedelta(day), "value": value}
        for user_id, series in enumerate(usage_series)
        for day, value in enumerate(series)
        if value
    ]
    result = sorted(
        behaviour.usage_change(
            spark, write_tables(tmp_path, {"events": [*events, {}]})
        ).collect()
    )
    assert [row.usage_change for row in result[:4]] == [
        "abrupta",
        "gradual",
        "sem_mudança",
        "sem_mudança",
    ]
    assert result[0][1:4] == (5.0, 0.0, YEAR_AGO.date() + timedelta(20))
    for row, series in zip(result[4:], usage_series[4:], strict=True):
        best_split = min(
            range(1, 30),
            key=lambda day: pvariance(series[:day]) * day
            + pvariance(series[day:]) * (30 - day),
        )
        assert row[1:3] == pytest.approx(
            (fmean(series[:best_split]), fmean(series[best_split:]))
        )


def test_engagement_deduplicates_contracts_per_customer(spark):
    engaged_contract = {
        "contract_id": "1",
        "customer_doc": "keen",
        "final_product": "Mesh",
        "speed": "1 Gbps",
    }
    contracts = [
        *[{**engaged_contract, "current_promotion": "P", "creation_date": YEAR_AGO}]
        * 2,
        {
            "contract_id": "2",
            "customer_doc": "upset",
            "current_promotion": "P",
            "creation_date": REPORT_DATE,
        },
        {"contract_id": "3", "customer_doc": "upset", "speed": "600 Mega"},
        {"contract_id": "4"},
    ]
    ticket_rows = [
        ("1", "elogio", "Chat"),
        ("2", "Falha", "Ouvidoria"),
        ("3", None, "chat"),
    ]
    tickets = [
        dict(
            zip(("contract_id", "ticket_type", "origin"), row), last_update=REPORT_DATE
        )
        for row in ticket_rows
    ]
    result = classify_engagement(
        make_dataframe(spark, "contracts", *contracts),
        make_dataframe(spark, "tickets", *tickets),
        REPORT_DATE,
    )
    expected = [
        ("keen", 1, 1, "alta", "avançado", "early_adopter", "inovador"),
        ("upset", 2, 2, "crítica", "moderado", "seletivo", "moderado"),
        ("contract 4", 1, 0, "alta", "não_usa", "nunca_adere", "conservador"),
    ]
    assert_rows_equal(
        result.select("customer_id", "contracts", "tickets", *result.columns[-4:]),
        expected,
    )

"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts and crashes."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from retentia import Inputs, TableLocation
from retentia.cli import discover_jobs
from retentia.errors import SettingsError
from retentia.operators.behaviour import billing_categories
from retentia.operators.requests import parse_requests
from retentia.runtime import create_local_dataframe
from retentia.sources.incremental_table import IncrementalTable
from retentia.streaming import ingestion, monitoring, serving
from tests import brute_force, made_up
from tests.comparing import (
    assert_matches_statement,
    assert_rows_equal,
    run_statement,
    run_statement_as_dicts,
)
from tests.made_up import YEAR_AGO

STREAMED_TABLES = {
    "stream_score": "score_requests",
    "stream_cluster_drift": "score_requests",
    "stream_incremental_modes": "score_requests",
    "stream_ticket_daily_counts": "tickets",
    "stream_rescore_contracts": "tickets",
    "stream_daily_usage": "events",
}


def make_single_file_batch_inputs(data_dir, table, landing_dir):
    return Inputs(
        data_dir,
        tables={
            table: TableLocation(
                f"{landing_dir}/{table}.parquet", options={"maxFilesPerTrigger": "1"}
            )
        },
    )


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_restarted_stream_resumes_from_checkpoint(
    spark, awkward, tmp_path, name, table
):
    rows = made_up.make_edge_case_tables()[table]
    inputs = make_single_file_batch_inputs(awkward, table, tmp_path)
    for new_rows, num_files in (([], 0), (rows[1::2], 2), (rows[::2], 1)):
        made_up.write_tables(tmp_path, {table: new_rows}, num_files)
        result_df = discover_jobs()[name](spark, inputs, output_dir=tmp_path / "output")
    assert_matches_statement(result_df, name, awkward)


@pytest.mark.parametrize(
    "name",
    [
        "stream_ticket_daily_counts",
        "stream_rescore_contracts",
        "stream_incremental_modes",
    ],
)
def test_crash_after_write_does_not_double_count_batch(
    spark, awkward, tmp_path, monkeypatch, name
):
    inputs = make_single_file_batch_inputs(awkward, STREAMED_TABLES[name], awkward)
    original_apply = IncrementalTable.apply

    def apply_then_crash(table, changes, load):
        original_apply(table, changes, load)
        assert load != 1, "made-up crash"

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(IncrementalTable, "apply", apply_then_crash)
        discover_jobs()[name](spark, inputs, output_dir=tmp_path)
    assert_matches_statement(
        discover_jobs()[name](spark, inputs, output_dir=tmp_path), name, awkward
    )


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    for mtime in (time.time(), 1):
        data_dir = made_up.write_tables(
            tmp_path, {"tickets": [{"opening_date": YEAR_AGO}]}
        )
        os.utime(max((tmp_path / "tickets.parquet").iterdir()), (mtime, mtime))
        counts_df = ingestion.stream_ticket_daily_counts(
            spark, data_dir, output_dir=tmp_path / "output"
        )
    assert [row.tickets for row in counts_df.collect()] == [2, 2, 2]


def run_until_first_batch(spark, job, inputs, table_path):
    """Run ``job`` until its first batch commits, read ``table_path``, then stop it and return ``(rows, job result)``."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, inputs, interval="1 second", output_dir=table_path.parent
        )
        while not (future.done() or any(table_path.glob("*/_COMMITTED"))):
            time.sleep(0.1)
        rows = IncrementalTable.open(spark, table_path).read().collect()
        for query in spark.streams.active:
            query.stop()
    return rows, future.result()


@pytest.mark.parametrize("table", ["ticket_daily_counts", "daily_usage"])
def test_output_is_readable_while_stream_is_active(spark, awkward, tmp_path, table):
    stored_rows, result_df = run_until_first_batch(
        spark, discover_jobs()[f"stream_{table}"], awkward, tmp_path / table
    )
    assert_matches_statement(result_df, f"stream_{table}", awkward)
    assert_rows_equal(result_df, stored_rows)


def test_daily_billing_run_drains_backlog_beyond_max_files_per_trigger(spark, tmp_path):
    contracts = [{"contract_id": str(i), "last_update": YEAR_AGO} for i in range(3)]
    inputs = make_single_file_batch_inputs(
        None,
        "contracts",
        made_up.write_tables(tmp_path, {"contracts": contracts}, files=3),
    )
    table_path = tmp_path / "output" / "billing_daily"
    assert (
        len(
            run_until_first_batch(
                spark, ingestion.billing_daily_categories, inputs, table_path
            )[0]
        )
        == 3
    )


def test_long_running_job_requires_output_dir(spark, awkward):
    with pytest.raises(SettingsError, match="output_dir"):
        serving.stream_score(spark, awkward, interval="1 second")


def test_previous_summary_remains_readable_after_next_write(spark, awkward, tmp_path):
    requests = made_up.make_edge_case_tables()["score_requests"]
    snapshots = []
    inputs = make_single_file_batch_inputs(awkward, "score_requests", tmp_path)
    for new_rows in (requests[:50], requests[50:]):
        made_up.write_tables(tmp_path, {"score_requests": new_rows})
        result_rows = monitoring.stream_incremental_modes(
            spark, inputs, output_dir=tmp_path / "output"
        ).collect()
        (summary_path,) = tmp_path.glob("output/proposed_modes/*/summary")
        snapshots.append(
            (IncrementalTable.open(spark, summary_path).read(), result_rows)
        )
    for snapshot_df, result_rows in snapshots:
        assert_rows_equal(snapshot_df, result_rows)


def test_critical_billing_detection_ignores_case_accents_and_whitespace(spark):
    # Synthetic spelling variants.
    reasons = (
        {"cancellation_reason": text}
        for text in ("preco alto", "PREC\u0327O alto", "\u00a0Inadimplência")
    )
    contracts_df = made_up.make_dataframe(
        spark, "contracts", *reasons, {"contract_status": "Suspenso\t"}
    )
    assert [row.is_critical for row in billing_categories(contracts_df).collect()] == [
        True
    ] * 4


def test_parse_requests_flags_malformed_bodies_and_ignores_non_string_values(spark):
    # Synthetic request bodies, most of them deliberately malformed.
    valid_bodies = {
        ' {"data": {}}\n': None,
        '{"data": {"region": "a", "region": "b"}}': "b",
        '{"data": {"region": "a", "region": 5}}': None,
        '{"data": [], "d\\u0061ta": {"region": "R\\u00e1dio"}}': "Rádio",
        '{"data": {"REGION": "a", "deep": {"region": "a"}}, "region": "a"}': None,
        '{"data": {"region": ""}, "n": ' + "9" * 5000 + "}": "",
        '{"data": {"region": "\\ud800"}}': "\ufffd",
    }
    invalid_bodies = [
        None,
        "",
        "null",
        '{"data": {}} {}',
        '{"data": {},}',
        "{'data': {}}",
        '{"data": {"a": NaN}}',
        "[" * 100_000,
    ]
    invalid_bodies += [
        '{"data": "{}"}',
        '{"data": {}, "data": null}',
        '{"Data": {}}',
        '{"data": {"region": "a\tb"}}',
    ]
    requests_df = create_local_dataframe(
        spark, enumerate([*valid_bodies, *invalid_bodies]), "n int, body string"
    )
    expected = [(True, value) for value in valid_bodies.values()] + [
        (False, None)
    ] * len(invalid_bodies)
    assert_rows_equal(
        parse_requests(requests_df, ["region"]),
        [(n, *fields) for n, fields in enumerate(expected)],
    )


def test_retrain_and_serve_uses_stored_model_for_batch_and_stream(
    spark, awkward, tmp_path
):
    feature_rows = [
        row[1:11] for row in run_statement("clustering_features", awkward)[1]
    ]
    requests = [
        row["row_values"]
        for row in run_statement_as_dicts("parsed_requests", awkward)
        if row["is_valid"]
    ]
    modes, _ = brute_force.fit_cao(feature_rows, 10)
    cluster_stats = zip(
        brute_force.compute_sizes_and_costs(feature_rows, modes),
        brute_force.compute_sizes_and_costs(requests, modes),
    )
    expected = [
        (cluster_id, size, size, *request_stats)
        for cluster_id, ((size, _), request_stats) in enumerate(cluster_stats)
    ]
    assert_rows_equal(
        serving.retrain_and_serve(spark, awkward, output_dir=tmp_path), expected
    )


def test_billing_keeps_latest_state_per_day_and_all_critical_events(spark, tmp_path):
    def make_contract(hours, status, fee, **extra_fields):
        updated_at = YEAR_AGO + timedelta(hours=hours)
        return dict(
            contract_id="1",
            last_update=updated_at,
            contract_status=status,
            contract_value=fee,
            contract_amount=100.0,
            **extra_fields,
        )

    first_batch = [
        make_contract(9, "ATIVO", 120.0),
        make_contract(30, "Cancelado", 80.0, churn_type="Involuntário"),
        {},
    ]
    late_batch = [
        make_contract(3, "Suspenso", 100.0),
        make_contract(50, "Ativo", 101.0, cancellation_reason="PREÇO ALTO "),
    ]
    for batch in (first_batch, late_batch):
        data_dir = made_up.write_tables(tmp_path, {"contracts": batch})
        daily_df = ingestion.billing_daily_categories(
            spark, data_dir, output_dir=tmp_path / "output"
        )
    expected = [
        (
            "medio_valor",
            "em_dia",
            "sem_contestação",
            "sem_atraso",
            "crescimento",
            False,
        ),
        (
            "baixo_valor",
            "inadimplente",
            "sem_contestação",
            "desligado",
            "declínio",
            True,
        ),
        ("medio_valor", "em_dia", "preço", "sem_atraso", "estabilidade", True),
    ]
    assert [row[3:] for row in sorted(daily_df.collect())] == expected
    events = spark.read.parquet(f"{tmp_path}/output/critical_billing_events").collect()
    assert Counter(event.arrears for event in events) == {
        "suspenso": 1,
        "desligado": 1,
        "sem_atraso": 1,
    }

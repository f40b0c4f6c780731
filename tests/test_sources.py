"""Tests for reading and auditing tables from files, the Spark catalog and JDBC sources."""

import csv
import io
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from retentia import Inputs, TableLocation
from retentia.errors import SourceError
from retentia.plans import auditing, dashboard, extraction
from retentia.sources.catalog import Catalog
from retentia.sources.segment_exports import EXPORT_FIELDS
from retentia.sources.segment_exports import parse_exports
from tests import made_up
from tests.comparing import assert_matches_statement, assert_rows_equal
from tests.made_up import make_export_bytes

EVENT_HEADERS = {
    "hora": "ts",
    "Quem usou": "user_id",
    "tipo.uso": "event_type",
    "valor": "value",
}
EXPORT_HEADER = "registro|Nome_Cluster.x|idade|cliente_fidelizado|nota livre"


def test_source_columns_are_renamed_and_cast_to_schema(spark, tmp_path):
    (tmp_path / "uso.csv").write_text(
        ",".join(EVENT_HEADERS) + "\n2025-01-02 03:04:05,7,voz,1.5\nnever,x,,\n"
    )
    location = TableLocation(
        f"{tmp_path}/uso.csv",
        format="csv",
        options={"header": "true"},
        columns=EVENT_HEADERS,
    )
    events = Catalog(spark, Inputs(tables={"events": location})).table("events")
    assert_rows_equal(
        events,
        [(datetime(2025, 1, 2, 3, 4, 5), 7, "voz", 1.5), (None, None, None, None)],
    )


def test_jdbc_table_is_read_in_partitions(spark, tmp_path):
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    jdbc_options = {"url": "jdbc:derby:memory:sources;create=true"}
    personas = made_up.make_dataframe(
        spark, "personas", *made_up.make_edge_case_tables()["personas"]
    )
    personas.withColumnRenamed("risk", "Grau de risco").write.save(
        format="jdbc", dbtable="perfis", **jdbc_options
    )

    partition_options = {
        "partitionColumn": "cluster_id",
        "lowerBound": "0",
        "upperBound": "9",
        "numPartitions": "3",
    }
    tables = {
        "personas": TableLocation(
            format="jdbc",
            options={**jdbc_options, **partition_options, "dbtable": "perfis"},
            columns={"Grau de risco": "risk"},
        ),
        "tickets": TableLocation(
            format="jdbc", options={**jdbc_options, "dbtable": "nowhere"}
        ),
    }
    catalog = Catalog(spark, Inputs(tables=tables))
    assert catalog.table("personas").rdd.getNumPartitions() == 3
    assert_rows_equal(catalog.table("personas"), personas.collect())
    assert not catalog.exists("tickets")


def test_reads_table_from_session_catalog(spark, small):
    spark.read.parquet(f"{small}/tickets.parquet").createOrReplaceTempView(
        "support_contacts"
    )
    inputs = Inputs(tables={"tickets": TableLocation(table="support_contacts")})
    assert_matches_statement(
        extraction.ticket_counts(spark, inputs), "ticket_counts", small
    )


def test_error_names_missing_table_or_column(spark, small, tmp_path):
    with pytest.raises(SourceError, match="Table contracts is missing"):
        extraction.extract_sources(spark, tmp_path)
    renamed_location = TableLocation(
        f"{small}/tickets.parquet", columns={"status": "situation"}
    )
    with pytest.raises(SourceError, match="Table tickets lacks the columns status"):
        extraction.extract_sources(
            spark, Inputs(small, tables={"tickets": renamed_location})
        )


def test_extracts_are_overwritten_and_readable_by_downstream_jobs(
    spark, small, tmp_path
):
    long_window_rows = extraction.extract_sources(
        spark, small, ticket_months=24, output_dir=tmp_path
    ).collect()
    default_window_df = extraction.extract_sources(spark, small, output_dir=tmp_path)
    assert_matches_statement(default_window_df, "extract_sources", small)
    assert sum(row.old_rows for row in long_window_rows) < sum(
        row.old_rows for row in default_window_df.collect()
    )
    assert_matches_statement(
        extraction.contract_360(spark, tmp_path / "extracts"), "contract_360", small
    )


def test_audit_detects_non_nullable_columns(spark, tmp_path):
    schema = pa.schema(
        [pa.field("contract_id", pa.string(), nullable=False), ("due", pa.date32())]
    )
    pq.write_table(
        pa.Table.from_pylist([{"contract_id": "1"}], schema),
        tmp_path / "invoices.parquet",
    )
    audit = auditing.source_audit(
        spark,
        tmp_path,
        expected={"invoices": ["contract_id", "Due"], "notes": ["text"]},
    )
    expected = [
        ("invoices", "contract_id", "present", 1, 1, "string", False),
        ("invoices", "due", "present", 1, 2, "date", True),
        ("invoices", "Due", "missing_column", 1, None, None, None),
        ("notes", "text", "missing_table", None, None, None, None),
    ]
    assert_rows_equal(audit, expected)


def test_sql_parameters_are_bound_as_literals(spark, small):
    # Synthetic SQL injection attempt.
    payload = "x' OR '1'='1 \\' {contracts} --"
    query = "WITH own AS (SELECT * FROM Contracts WHERE city = :city) SELECT count(*), :city, '{}' FROM own; "
    assert_rows_equal(
        extraction.sql_source(spark, small, query=query, parameters={"city": payload}),
        [(0, payload, "{}")],
    )
    assert not spark.catalog.tableExists("contracts")


@pytest.mark.parametrize(
    "ending", ["", " -- it's all;", "; -- all", ";\n/* a; */ ;\n", " /* b */; /* c */"]
)
def test_query_supports_trailing_comments_and_any_configured_table(
    spark, small, ending
):
    inputs = Inputs(tables={"own labels": TableLocation(f"{small}/personas.parquet")})
    query = f"SELECT count(*), '; --' FROM `own labels`{ending}"
    assert_rows_equal(extraction.sql_source(spark, inputs, query=query), [(10, "; --")])


def test_corrupt_export_file_preserves_valid_characters(spark):
    # Synthetic corruption: a file truncated mid-character, and a lone surrogate.
    valid_bytes = make_export_bytes(
        [EXPORT_HEADER, "1|a\U0001f4e1|30|Sim", "2|b\U0001f4e1"]
    )
    corrupt_contents = [
        valid_bytes[:-1],
        valid_bytes[:-2],
        valid_bytes.replace(b"\xe1\xdc", b"", 1),
    ]
    files = made_up.make_dataframe(
        spark,
        "segment_exports",
        *({"file_bytes": content} for content in corrupt_contents),
    )
    segments = [row.segment for row in parse_exports(files).collect()]
    assert segments == [
        "a\U0001f4e1",
        "b\ufffd\ufffd",
        "a\U0001f4e1",
        "b\ufffd",
        "a\ufffd",
        "b\U0001f4e1",
    ]


@pytest.mark.parametrize("parameters", [None, {"other": 1}])
def test_error_names_unbound_sql_parameter(spark, small, parameters):
    with pytest.raises(SourceError, match="city"):
        extraction.sql_source(
            spark,
            small,
            query="SELECT * FROM contracts WHERE city = :city",
            parameters=parameters,
        )


def test_reads_export_files_from_directory(spark, tmp_path):
    files = {
        "marked": make_export_bytes(
            [
                EXPORT_HEADER,
                "",
                '1|"a|b ""c""\r\nd"|+30.5|Sim|"x\ny"',
                "2|NA|",
                ' 3|5" tv|1e2| sim',
                "",
            ],
            start="\ufeff",
        ),
        "reordered": make_export_bytes(
            ["", 'idade|"registro"', "-4|7|extra", '"41"|""', " 5|8", "|"],
            line_end="\n",
        ),
        "header_only": make_export_bytes([EXPORT_HEADER, ""]),
        "long": make_export_bytes(
            [EXPORT_HEADER, '9|Novo|1|Não|"' + 'a""|\r\n' * 50_000 + '"', "10"]
        ),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        ("marked", "1", 'a|b "c"\r\nd', 30.5, "Sim"),
        ("marked", "2", None, None, None),
        ("marked", " 3", '5" tv', None, " sim"),
        ("reordered", "7", None, -4.0, None),
        ("reordered", None, None, 41.0, None),
        ("reordered", "8", None, None, None),
        ("reordered", None, None, None, None),
        ("long", "9", "Novo", 1.0, "Não"),
        ("long", "10", None, None, None),
    ]
    assert_rows_equal(
        dashboard.read_segment_export(spark, Inputs(), export_dir=str(tmp_path)),
        expected,
    )


def test_random_text_round_trips_through_export_file(spark, tmp_path):
    rng = random.Random(5)
    records = [
        [
            "".join(rng.choices('a"|\r\n é\U0001f4e1\\', k=rng.randrange(6)))
            for _ in range(4)
        ]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|").writerows([EXPORT_FIELDS.values(), *records])
    data_dir = made_up.write_tables(
        tmp_path,
        {
            "segment_exports": [
                {"file_name": "f", "file_bytes": make_export_bytes([buffer.getvalue()])}
            ]
        },
    )
    expected = [
        ("f", record_id or None, segment or None, None, loyal or None)
        for record_id, segment, _, loyal in records
    ]
    assert_rows_equal(dashboard.read_segment_export(spark, data_dir), expected)


def test_parsed_sample_exports_match_csv_module(spark, medium):
    expected = []
    for file in pq.read_table(f"{medium}/segment_exports.parquet").to_pylist():
        text = file["file_bytes"].decode("utf-16-le").removeprefix("\ufeff")
        for record in csv.DictReader(io.StringIO(text, newline=""), delimiter="|"):
            record_id, segment, age, loyal = (
                None if record[header] in ("", "NA") else record[header]
                for header in EXPORT_FIELDS.values()
            )
            is_numeric = age and all(
                part.isascii() and part.isdigit()
                for part in age.lstrip("+-").split(".", 1)
            )
            expected.append(
                (
                    file["file_name"],
                    record_id,
                    segment,
                    float(age) if is_numeric else None,
                    loyal,
                )
            )
    assert_rows_equal(dashboard.read_segment_export(spark, medium), expected)


def test_dashboard_box_stats_and_category_counts(spark, tmp_path, as_if_large):
    ages_by_segment = {
        "wide": [*range(1, 9), 100],
        "lone": [7],
        "lopsided": [0, 40, 40, 40],
        "NA": [1],
        "ageless": ["x"],
    }
    lines = [
        f"r|{segment}|{age}|{'Sim' if age != 40 else 'sim'}"
        for segment, ages in ages_by_segment.items()
        for age in ages
    ]
    file = {
        "file_name": "f",
        "file_bytes": make_export_bytes([EXPORT_HEADER, *lines, "r|lone||NA"]),
    }
    data_dir = made_up.write_tables(tmp_path, {"segment_exports": [file]})
    expected_box_stats = [
        ("wide", 9, 3.0, 5.0, 7.0, 1.0, 8.0, 1),
        ("lone", 1, 7.0, 7.0, 7.0, 7.0, 7.0, 0),
        ("lopsided", 4, 30.0, 40.0, 40.0, 30.0, 40.0, 1),
    ]
    assert_rows_equal(dashboard.segment_box_stats(spark, data_dir), expected_box_stats)
    expected_counts = [
        ("wide", "Sim", 9),
        ("lone", "Sim", 1),
        ("lopsided", "Sim", 1),
        ("lopsided", "sim", 3),
        ("ageless", "Sim", 1),
    ]
    assert_rows_equal(
        dashboard.segment_category_counts(spark, data_dir), expected_counts
    )

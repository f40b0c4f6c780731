"""Builders for small test tables. All names, IDs, tax numbers and malformed strings are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from retentia.settings import REPORT_DATE
from retentia.sources.schemas import SCHEMAS
from retentia.vocabulary import CATEGORY_ORDERS, SEGMENT_FEATURES

NAN = float("nan")
YEAR_AGO = REPORT_DATE.replace(year=REPORT_DATE.year - 1)
ONE_MICROSECOND = timedelta(microseconds=1)
SKEWED_CONTRACT_ID = "0000000007"

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_STORED_SCHEMAS = {
    **SCHEMAS,
    "contracts": {
        **SCHEMAS["contracts"],
        "original_installation_date": "timestamp_ntz",
    },
}

FEATURE_VALUES = {
    **CATEGORY_ORDERS,
    "client_type": ("PF", "PJ", "pf", "PJ ", "indefinido"),
    "product_type": (
        "Fibra",
        "Rádio",
        "Ra\u0301dio",
        'it\'s \\ "odd"',
        "\U0001f4e1",
        "Ｆ",
    ),
    "product_channel": ("Loja", "loja", "", "Site", "desconhecido"),
}


def make_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from ``records`` using the input table's stored schema. Missing columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in _STORED_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark: SparkSession, table_name: str, *records: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, list(records)).select(list(SCHEMAS[table_name]))
    )


def write_tables(base_dir: Path, tables: dict[str, list[dict]], files: int = 1) -> str:
    """Append each table's records under ``base_dir``, split across ``files`` Parquet files."""
    for table_name, records in tables.items():
        table_dir = base_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            pq.write_table(
                make_arrow_table(table_name, records[part::files]),
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
            )
    return str(base_dir)


def make_export_bytes(
    lines: list[str], line_end: str = "\r\n", start: str = ""
) -> bytes:
    return (start + line_end.join(lines)).encode("utf-16-le")


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all input tables with nulls, duplicates, boundary values and key skew.

    A single contract ID accounts for about a third of the rows.
    """
    rng = random.Random(7)
    contract_ids = [f"{i:010d}" for i in range(140)]
    customer_docs = [f"doc-{i}" for i in range(60)]

    def random_contract_id() -> str | None:
        return (
            SKEWED_CONTRACT_ID
            if rng.random() < 1 / 3
            else rng.choice([*contract_ids, None, None, "", "0000000001 "])
        )

    def random_timestamp(max_days_ago: int) -> datetime | None:
        edge_cases = [
            None,
            None,
            REPORT_DATE,
            REPORT_DATE - ONE_MICROSECOND,
            YEAR_AGO,
            YEAR_AGO - ONE_MICROSECOND,
            datetime(2025, 3, 1),
        ]
        if rng.random() < 0.15:
            return rng.choice(
                [
                    *edge_cases,
                    REPORT_DATE - timedelta(days=300),
                    datetime(2025, 3, 9, 2, 30),
                ]
            )
        return REPORT_DATE - timedelta(days=rng.uniform(-20, max_days_ago))

    def sample_fields(**choices: list) -> dict:
        return {name: rng.choice([*values, None]) for name, values in choices.items()}

    def add_duplicates_and_null_rows(records: list[dict]) -> list[dict]:
        records = [*records, *rng.sample(records, len(records) // 10), {}, {}]
        return rng.sample(records, len(records))

    def make_contract() -> dict:
        return {
            "contract_id": random_contract_id(),
            "creation_date": random_timestamp(2600),
            "cancellation_date": random_timestamp(500) if rng.random() < 0.2 else None,
            **sample_fields(
                account=[f"A{i}" for i in range(200)],
                customer_name=["Cliente Um", "Cliente Dois", "cliente um"],
                customer_doc=customer_docs,
                contract_status=["Ativo", "ATIVO", "Suspenso", "Cancelado"],
                contract_type=[
                    "Anual",
                    "anual ",
                    "ANUAL",
                    "MISSING",
                    "UNKNOWN",
                    "outros",
                ],
                cancellation_reason=[
                    "Preço alto",
                    "PREC\u0327O\u00a0 ALTO\t",
                    "preco alto",
                    "Inadimplência",
                    " ",
                ],
                client_type=FEATURE_VALUES["client_type"],
                business_sector=[f"setor {i}" for i in range(150)],
                contract_value=[
                    NAN,
                    0.0,
                    -9.5,
                    99.5,
                    100.0,
                    105.0,
                    105.25,
                    120.0,
                    135.0,
                    155.0,
                    155.5,
                    1000.0,
                    4096.0,
                ],
                contract_amount=[NAN, 100.0, 120.0],
                city=[
                    "Curitiba",
                    "CURITIBA",
                    " Curitiba\t",
                    "\u00a0curitiba\n",
                    "CuRiTiBa",
                    "Serra d'Ouvel",
                    "",
                ],
                neighborhood=[f"Bairro {i}" for i in range(120)],
                final_product=["Casa WI-FI", "Premium Plus", "Básico", "Máx"],
                speed=[
                    "100 Mbps",
                    "101MB",
                    "1 Gbps",
                    "fibra",
                    "0",
                    "até 700/350",
                    "٣٠٠",
                    "900",
                    "300",
                    "",
                ],
                product_type=FEATURE_VALUES["product_type"],
                product_channel=FEATURE_VALUES["product_channel"],
                due_day=[-1, 0, 1, 5, 10, 11, 20, 31, 32],
                current_promotion=["Promo A", "promo a", ""],
                trade_name=[
                    "",
                    "NA",
                    "\\N",
                    ' a,"b" \\',
                    "two\nlines\r\nthree\r",
                    "x" * 5000,
                ],
                birth_date=[
                    date(1890, 1, 1),
                    date(1925, 3, 23),
                    date(1985, 5, 15),
                    date(2011, 3, 24),
                    date(2030, 1, 1),
                ],
                last_update=[REPORT_DATE - timedelta(days=days) for days in range(5)],
            ),
        }

    def make_ticket() -> dict:
        opened_at = random_timestamp(700)
        return {
            "contract_id": random_contract_id() if rng.random() < 0.97 else "unknown",
            "opening_date": opened_at,
            "last_update": random_timestamp(600),
            **sample_fields(
                ticket_id=["T1", "T2", "T3"],
                ticket_type=[
                    "reclamacao / problema",
                    "RECLAMAÇÃO",
                    "Reclamac\u0327a\u0303o",
                    "problema",
                    "FALHA",
                    "elogio",
                ],
                origin=["Chat", "chat", "Telefone", "Ouvidoria", "MISSING"],
                status=[
                    "Fechado",
                    "fechado",
                    "Fechado ",
                    "Concluído",
                    "Concluido",
                    "Aberto",
                ],
                closing_date=[
                    (opened_at or YEAR_AGO) + offset
                    for offset in (
                        -ONE_MICROSECOND,
                        timedelta(1) - ONE_MICROSECOND,
                        timedelta(1),
                        timedelta(9),
                    )
                ],
            ),
        }

    def make_cancellation() -> dict:
        return {
            "contract_id": random_contract_id() if rng.random() < 0.9 else "unknown",
            "contract_cancellation_date": (
                random_timestamp(500) if rng.random() < 0.4 else None
            ),
            **sample_fields(
                request_date=[YEAR_AGO, REPORT_DATE],
                cancellation_reason=["", "Preço", "preço", "Área"],
                request_channel=["Chat", "Loja"],
                request_status=["Pendente", "Executada"],
            ),
        }

    def make_customer() -> dict:
        numeric_strings = [
            "0",
            "3",
            "12",
            " 44 ",
            "1.2e2",
            "+79.5",
            ".5",
            "7.",
            "-1",
            "20000",
            "x",
            "NaN",
            "1d",
            "89,90",
            "",
            "5\n",
        ]
        return sample_fields(
            cliente_id=contract_ids,
            idade=numeric_strings,
            valor_mensalidade=numeric_strings[:6],
            tempo_base_meses=numeric_strings,
            faturas_atraso_12m=numeric_strings,
        )

    def make_event() -> dict:
        values = [NAN, float("inf"), 0.0, -2.5, 1.25, 64.0, 256.0]
        return {
            "ts": random_timestamp(230),
            **sample_fields(
                user_id=[1, 1, 1, 2, 3, 4],
                event_type=["voz", "Voz", "MISSING"],
                value=values,
            ),
        }

    def make_score_request(request_id: int) -> dict:
        data = sample_fields(
            **{
                feature: [*FEATURE_VALUES[feature], "new", 5]
                for feature in rng.sample(SEGMENT_FEATURES, 9)
            }
        )
        body = json.dumps(
            {"data": data, "extra": {"data": [1]}}, ensure_ascii=request_id % 2 == 0
        )
        edge_case_bodies = [
            None,
            "",
            "ping",
            body[:-1],
            body + " x",
            '{"data": []}',
            '{"data": {}}',
            f"[{body}]",
        ]
        received_at = REPORT_DATE - timedelta(hours=rng.randrange(100))
        return {
            "request_id": request_id,
            "received_at": received_at,
            "body": rng.choice(edge_case_bodies) if request_id % 5 == 0 else body,
        }

    def random_date(max_days_ago: int) -> date | None:
        return (timestamp := random_timestamp(max_days_ago)) and timestamp.date()

    def make_invoice(row_index: int) -> dict:
        return {
            "invoice_id": row_index // 2,
            "last_update": YEAR_AGO + timedelta(days=row_index % 2),
            "contract_id": random_contract_id(),
            "due_date": random_date(230),
            "payment_date": random_date(230),
            **sample_fields(
                amount_cents=[-500, 0, 9_990, 12_000, 15_000],
                dispute_type=["Multa", "MULTA\t", ""],
            ),
        }

    def make_campaign_contact(contact_id: int) -> dict:
        campaign_fields = sample_fields(
            campaign=["Fica", "FICA", ""],
            campaign_type=["retencao", "RETENCAO", "promocao"],
        )
        treatment_fields = sample_fields(
            is_control=[True, False, False], cost=[NAN, -1.0, 0.0, 40.0]
        )
        return {
            "contact_id": contact_id,
            "contract_id": random_contract_id(),
            "contact_date": random_timestamp(400),
            **campaign_fields,
            **treatment_fields,
        }

    def make_usage_record(record_id: int) -> dict:
        usage_fields = sample_fields(megabytes=[-1, 0, 10, 4_000])
        return {
            "record_id": record_id,
            "contract_id": random_contract_id(),
            "started_at": random_timestamp(200),
            **usage_fields,
        }

    def add_redeliveries(records: list[dict]) -> list[dict]:
        return [*records, *records[::9]]

    requests = [make_score_request(i) for i in range(200)]
    key_lists = [
        ("both", "contract", contract_ids[:90]),
        ("both", "document", customer_docs[:30]),
        ("ids", "contract", [*contract_ids[5:20], "", "?"]),
    ]
    key_lists += [
        ("ids", "email", ["x"]),
        ("docs", "document", customer_docs[:9] * 2),
        ("none", "contract", ["' OR 1=1 --"]),
    ]
    key_lists += [("everyone", "email", ["x"])]
    header = "registro|Nome_Cluster.x|idade|cliente_fidelizado"
    return {
        "contracts": add_duplicates_and_null_rows(
            [make_contract() for _ in range(330)]
        ),
        "tickets": add_duplicates_and_null_rows([make_ticket() for _ in range(700)]),
        "cancellations": add_duplicates_and_null_rows(
            [make_cancellation() for _ in range(90)]
        ),
        "customer_extract": add_duplicates_and_null_rows(
            [make_customer() for _ in range(150)]
        ),
        "events": add_duplicates_and_null_rows([make_event() for _ in range(400)]),
        "score_requests": [*requests, *rng.sample(requests, 40)],
        "key_lists": [
            {"list_name": name, "kind": kind, "entry": entry}
            for name, kind, entries in key_lists
            for entry in entries
        ],
        "segment_exports": [
            {
                "file_name": "a",
                "file_bytes": make_export_bytes(
                    [header, "1|Novo|30|Sim", "2|Novo|NA|"]
                ),
            }
        ],
        "segment_modes": [
            {
                "model_version": version,
                "cluster_id": cluster_id,
                **{name: rng.choice(FEATURE_VALUES[name]) for name in SEGMENT_FEATURES},
            }
            for version, cluster_ids in [
                ("20240101_000000", range(33)),
                ("20250101_000000", [9, 2, 40, 0, 5]),
                ("20240601_000000", [3]),
            ]
            for cluster_id in cluster_ids
        ],
        "personas": [
            {
                "cluster_id": cluster_id,
                "persona": f"Persona {cluster_id}",
                "description": f"Description {cluster_id}",
                "risk": risk,
                "recommended_action": f"Action {cluster_id}",
            }
            for cluster_id, risk in [
                (0, "ALTO"),
                (1, "BAIXO"),
                (2, "MÉDIO-ALTO"),
                (5, "ALTO"),
                (9, "BAIXO"),
            ]
        ],
        "invoices": add_redeliveries([make_invoice(i) for i in range(600)]),
        "campaigns": add_redeliveries([make_campaign_contact(i) for i in range(300)]),
        "usage_records": add_redeliveries([make_usage_record(i) for i in range(500)]),
    }

"""Input table schemas, mapping canonical column names to Spark types."""

from retentia.vocabulary import SEGMENT_FEATURES

STRING_TYPE = "string"
TIMESTAMP_TYPE = "timestamp_ntz"

CONTRACTS_SCHEMA = {
    "contract_id": STRING_TYPE,
    "account": STRING_TYPE,
    "customer_name": STRING_TYPE,
    "customer_doc": STRING_TYPE,
    "contract_status": STRING_TYPE,
    "contract_type": STRING_TYPE,
    "creation_date": TIMESTAMP_TYPE,
    "installation_date": TIMESTAMP_TYPE,
    "cancellation_date": TIMESTAMP_TYPE,
    "end_date": TIMESTAMP_TYPE,
    "end_date_adjusted": TIMESTAMP_TYPE,
    "cancellation_reason": STRING_TYPE,
    "churn_type": STRING_TYPE,
    "client_type": STRING_TYPE,
    "business_sector": STRING_TYPE,
    "contract_value": "double",
    "city": STRING_TYPE,
    "neighborhood": STRING_TYPE,
    "zip_code": STRING_TYPE,
    "final_product": STRING_TYPE,
    "is_mandatory": STRING_TYPE,
    "speed": STRING_TYPE,
    "product_type": STRING_TYPE,
    "product_channel": STRING_TYPE,
    "contract_amount": "double",
    "due_day": "int",
    "current_promotion": STRING_TYPE,
    "trade_name": STRING_TYPE,
    "phone_ddd": STRING_TYPE,
    "email": STRING_TYPE,
    "birth_date": "date",
    "last_update_date": TIMESTAMP_TYPE,
    "origin": STRING_TYPE,
    "seller_id": STRING_TYPE,
    "seller": STRING_TYPE,
    "last_update": TIMESTAMP_TYPE,
}

TICKETS_SCHEMA = {
    "ticket_id": STRING_TYPE,
    "contract_id": STRING_TYPE,
    "customer_name": STRING_TYPE,
    "customer_doc": STRING_TYPE,
    "ticket_type": STRING_TYPE,
    "origin": STRING_TYPE,
    "status": STRING_TYPE,
    "opening_date": TIMESTAMP_TYPE,
    "closing_date": TIMESTAMP_TYPE,
    "description": STRING_TYPE,
    "attendant": STRING_TYPE,
    "last_update": TIMESTAMP_TYPE,
}

CANCELLATIONS_SCHEMA = {
    "contract_id": STRING_TYPE,
    "customer_name": STRING_TYPE,
    "customer_doc": STRING_TYPE,
    "strategic": STRING_TYPE,
    "person_type": STRING_TYPE,
    "contract_type": STRING_TYPE,
    "contract_status": STRING_TYPE,
    "request_status": STRING_TYPE,
    "request_date": TIMESTAMP_TYPE,
    "request_channel": STRING_TYPE,
    "request_login": STRING_TYPE,
    "cancellation_reason": STRING_TYPE,
    "requires_documentation": STRING_TYPE,
    "documentation_received": STRING_TYPE,
    "work_order": STRING_TYPE,
    "critical_date": TIMESTAMP_TYPE,
    "request_cancellation_date": TIMESTAMP_TYPE,
    "removal_date": TIMESTAMP_TYPE,
    "cancellation_login": STRING_TYPE,
    "cancellation_person": STRING_TYPE,
    "contract_cancellation_date": TIMESTAMP_TYPE,
    "execution_date": TIMESTAMP_TYPE,
    "last_update": TIMESTAMP_TYPE,
}

# Each row is a snapshot of an invoice at load time.
INVOICES_SCHEMA = {
    "invoice_id": "bigint",
    "last_update": TIMESTAMP_TYPE,
    "contract_id": STRING_TYPE,
    "amount_cents": "bigint",
    "due_date": "date",
    "payment_date": "date",
    "dispute_date": "date",
    "dispute_type": STRING_TYPE,
}

CAMPAIGNS_SCHEMA = {
    "contact_id": "bigint",
    "contract_id": STRING_TYPE,
    "campaign": STRING_TYPE,
    "campaign_type": STRING_TYPE,
    "contact_date": TIMESTAMP_TYPE,
    "is_control": "boolean",
    "cost": "double",
}

# Maps canonical column names to headers in the customer flat file, where every column is a string.
CUSTOMER_FILE_COLUMNS = {
    "customer_id": "cliente_id",
    "age": "idade",
    "monthly_fee": "valor_mensalidade",
    "tenure_months": "tempo_base_meses",
    "late_invoices": "faturas_atraso_12m",
}

SCHEMAS = {
    "contracts": CONTRACTS_SCHEMA,
    "tickets": TICKETS_SCHEMA,
    "cancellations": CANCELLATIONS_SCHEMA,
    "invoices": INVOICES_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
    "usage_records": {
        "record_id": "bigint",
        "contract_id": STRING_TYPE,
        "started_at": TIMESTAMP_TYPE,
        "megabytes": "bigint",
    },
    "customer_extract": dict.fromkeys(CUSTOMER_FILE_COLUMNS.values(), STRING_TYPE),
    "events": {
        "ts": TIMESTAMP_TYPE,
        "user_id": "bigint",
        "event_type": STRING_TYPE,
        "value": "double",
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": TIMESTAMP_TYPE,
        "body": STRING_TYPE,
    },
    "segment_exports": {"file_name": STRING_TYPE, "file_bytes": "binary"},
    "key_lists": {"list_name": STRING_TYPE, "kind": STRING_TYPE, "entry": STRING_TYPE},
    "segment_modes": {
        "model_version": STRING_TYPE,
        "cluster_id": "bigint",
        **dict.fromkeys(SEGMENT_FEATURES, STRING_TYPE),
    },
    "personas": {
        "cluster_id": "bigint",
        **dict.fromkeys(
            ("persona", "description", "risk", "recommended_action"), STRING_TYPE
        ),
    },
}

# Columns that may be missing from a source; the jobs that use them have a fallback.
OPTIONAL_COLUMNS = {"contracts": {"birth_date"}, "personas": {"description"}}

# The operational tables that everything else is derived from.
SOURCE_TABLES = ("contracts", "tickets", "cancellations")

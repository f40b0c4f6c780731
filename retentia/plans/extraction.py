"""Jobs that extract the source tables and join them per contract."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from retentia.functions.dates import subtract_months
from retentia.operators import contract_views, quality, rollups, selection, summaries
from retentia.operators.features import EXTRACT_RULES, FEATURE_INPUTS
from retentia.operators.joins import combine_summaries, union_tables
from retentia.operators.ordering import with_rank
from retentia.plans.segmentation import build_model_rows
from retentia.runtime import run_concurrently, materialize, store
from retentia.settings import SUPPORT_MONTHS
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.outputs import OutputStore, get_job_outputs
from retentia.sources.schemas import CUSTOMER_FILE_COLUMNS, SOURCE_TABLES
from retentia.sources.sql import run_query

CUSTOMER_COLUMN_TYPES = {
    "customer_id": "string",
    **dict.fromkeys(("age", "monthly_fee", "tenure_months", "late_invoices"), "double"),
}

# Pre-aggregate tickets per contract so that contracts with many tickets do not skew the join.
MONTHLY_CITY_TICKETS_SQL = """
    WITH per_contract AS (
        SELECT contract_id, trunc(opening_date, 'month') AS opening_month, count(*) AS opened
        FROM tickets
        WHERE opening_date >= :since
        GROUP BY ALL
    )
    SELECT opening_month, sum(opened) AS tickets, count(*) AS contracts
    FROM per_contract
    WHERE contract_id IN (SELECT contract_id FROM contracts WHERE city = :city)
    GROUP BY opening_month
"""
DEFAULT_CITY = "Serra d'Ouvel"


def extract_sources(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    ticket_months: int = SUPPORT_MONTHS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each source table without null-key rows or old tickets, and return row counts for reconciliation.

    Tickets are retained from ``ticket_months`` months before the as-of time. Each run overwrites the
    previous extracts, and the ``extracts`` directory can be used as input to downstream jobs.
    """
    catalog = Catalog(spark, inputs)
    outputs = get_job_outputs(spark, inputs, "extract_sources", output_dir)
    sources = dict(zip(SOURCE_TABLES, catalog.sources()))
    filters = {
        "tickets": rollups.is_recent(catalog.as_of, ticket_months).eqNullSafe(True)
    }
    tasks = (
        partial(_write_extract, outputs, name, df, filters.get(name, lit(True)))
        for name, df in sources.items()
    )
    return union_tables(run_concurrently(spark, tasks))


def contract_360(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    limit: int | None = None,
    ticket_months: int = SUPPORT_MONTHS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the denormalized contract view at the as-of time, and write a CSV snapshot and a summary report.

    ``limit`` keeps only the first contracts by ID, each with its full history.
    """
    catalog = Catalog(spark, inputs)
    outputs = get_job_outputs(spark, inputs, "contract_360", output_dir)
    view = store(
        contract_views.contract_view(
            *_limit_sources(*catalog.sources(), limit), catalog.as_of, ticket_months
        )
    )
    write_snapshot = partial(outputs.csv, "contract_360", view)
    run_concurrently(
        spark,
        [
            write_snapshot,
            lambda: outputs.report("dataset_summary", summaries.dataset_summary(view)),
        ],
    )
    return view


def first_contracts(
    spark: SparkSession, inputs: InputsLike, *, limit: int | None = 100
) -> DataFrame:
    """Preview the first ``limit`` rows of the contract view by ID, with row numbers. 0 or None returns all rows."""
    columns = [
        "contract_id",
        "contract_value",
        "total_tickets",
        "negative_tickets",
        "support_profile",
        "churn_status",
    ]
    catalog = Catalog(spark, inputs)
    contracts, tickets, cancellations = catalog.sources()
    sources = _limit_sources(
        contracts.select(*FEATURE_INPUTS), tickets, cancellations, limit
    )
    view = contract_views.contract_view(*sources, catalog.as_of).select(columns)
    ranked = with_rank(view, [], selection.preview_order(), "row_rank")
    return ranked.select(col("row_rank").cast("int"), *columns)


def dataset_summary(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Summarize the contract view overall, by region and by churn status."""
    return summaries.dataset_summary(
        build_model_rows(Catalog(spark, inputs), EXTRACT_RULES)
    )


def ticket_rollup(
    spark: SparkSession, inputs: InputsLike, *, ticket_months: int = SUPPORT_MONTHS
) -> DataFrame:
    """Aggregate recent tickets per contract into counts, rates, resolution time and a support profile."""
    catalog = Catalog(spark, inputs)
    return rollups.aggregate_recent_tickets(
        catalog.table("tickets"), catalog.as_of, ticket_months
    )


def ticket_counts(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Count all-time tickets per contract, using the strict rules applied in training and scoring."""
    return rollups.ticket_counts(Catalog(spark, inputs).table("tickets"))


def cancellation_rollup(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Aggregate cancellation requests per contract into churn status, earliest dates and first reason."""
    return rollups.aggregate_cancellations(
        Catalog(spark, inputs).table("cancellations")
    )


def training_base(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return contracts with their all-time ticket counts, repeated for each cancellation record."""
    return contract_views.build_training_base(*Catalog(spark, inputs).sources())


def scoring_base(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return each contract row once, with the ticket counts and cancellation flag used for scoring."""
    base = contract_views.build_scoring_base(*Catalog(spark, inputs).sources())
    return base.select(
        *contract_views.TRAINING_BASE_COLUMNS,
        *rollups.TICKET_COUNT_COLUMNS,
        "had_ticket",
        "cancelled_flag",
    )


def sql_source(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    query: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query with named (``:name``) parameters against the input tables.

    The default query counts monthly tickets for the ``city`` parameter, starting from ``since``.
    """
    catalog = Catalog(spark, inputs)
    if query is None:
        defaults = {
            "city": DEFAULT_CITY,
            "since": subtract_months(catalog.as_of, SUPPORT_MONTHS),
        }
        return run_query(
            catalog, MONTHLY_CITY_TICKETS_SQL, {**defaults, **(parameters or {})}
        )
    return run_query(catalog, query, parameters)


def customer_extract_load(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    mapping: Mapping[str, str] = CUSTOMER_FILE_COLUMNS,
) -> DataFrame:
    """Load the customer flat file and parse its numeric columns. ``mapping`` maps canonical names to file headers."""
    return quality.select_typed_columns(
        Catalog(spark, inputs).stored("customer_extract"),
        mapping,
        CUSTOMER_COLUMN_TYPES,
    )


def _write_extract(
    outputs: OutputStore, name: str, rows: DataFrame, wanted: Column
) -> DataFrame:
    extract = outputs.table(
        f"extracts/{name}.parquet", rollups.drop_null_contract_ids(rows).filter(wanted)
    )
    read_stats = rows.select(
        lit(name).alias("source_table"),
        count("*").alias("rows_read"),
        count_if(isnull("contract_id")).alias("null_key_rows"),
        count_if(isnotnull("contract_id") & ~wanted).alias("old_rows"),
    )
    write_stats = extract.selectExpr(
        "count(*) AS rows_written",
        f"{len(extract.columns)} AS column_count",
        "count(DISTINCT contract_id) AS distinct_contracts",
    )
    return combine_summaries(read_stats, write_stats)


def _limit_sources(
    contracts: DataFrame,
    tickets: DataFrame,
    cancellations: DataFrame,
    limit: int | None,
) -> list[DataFrame]:
    """Filter the source tables to the first ``limit`` contracts and their full history."""
    if not limit:
        return [contracts, tickets, cancellations]
    limited_contracts = materialize(
        selection.get_first_rows(
            contract_views.filter_valid_contracts(contracts), limit
        )
    )
    return [
        limited_contracts,
        *selection.prefilter_histories(limited_contracts, tickets, cancellations),
    ]

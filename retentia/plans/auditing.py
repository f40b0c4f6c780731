"""Jobs that validate and profile the source tables before downstream processing."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from retentia.functions.dates import timestamp_literal
from retentia.operators import contract_views, enrichment, profiling, quality
from retentia.operators.features import model_tenure_months
from retentia.operators.joins import union_tables
from retentia.operators.quality import CUSTOMER_RULES, ColumnRules
from retentia.runtime import run_concurrently, create_local_dataframe, materialize
from retentia.sources.audit import audit_tables, summarize_audit
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.outputs import get_job_outputs
from retentia.sources.schemas import SCHEMAS, SOURCE_TABLES
from retentia.vocabulary import CONTRACT_CATEGORIES, TICKET_CATEGORIES

RAW_TABLES = (*SOURCE_TABLES, "customer_extract")

# Tables expected in a complete deployment, and the columns that its configuration depends on.
EXPECTED_COLUMNS = {
    "contracts": ("contract_id", *CONTRACT_CATEGORIES),
    "tickets": ("contract_id", *TICKET_CATEGORIES),
    "cancellations": ("contract_id",),
    "invoices": ("contract_id",),
}

# Percentiles used to derive the band boundaries and loyalty thresholds.
BAND_PERCENTILES = (20, 40, 50, 60, 70, 80)

_SCORE_SCHEMA = """total_rows bigint, critical_issues bigint, warnings bigint, duplicate_rows bigint,
    empty_rows bigint, quality_score double, grade string, ready boolean"""


def setup_check(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    rules: ColumnRules = CUSTOMER_RULES,
    output_dir: str | None = None
) -> DataFrame:
    """Check that the source tables exist, score the customer extract's quality and report training readiness.

    Also reports the status of each source and the data quality issues that determine the score. If a table
    is missing, the quality metrics are null and ``ready`` is false.
    """
    catalog = Catalog(spark, inputs)
    outputs = get_job_outputs(spark, inputs, "setup_check", output_dir)
    audit_df = audit_tables(catalog, {name: list(SCHEMAS[name]) for name in RAW_TABLES})
    sources = outputs.report("sources", summarize_audit(audit_df))
    if all(source["found"] for source in sources):
        customers_df = catalog.stored("customer_extract")
        issues_df = materialize(quality.find_issues(customers_df, rules))
        outputs.report("quality_issues", issues_df)
        score_df = quality.quality_score(customers_df, issues_df)
    else:
        score_df = create_local_dataframe(
            spark, [(None, None, None, None, None, None, None, False)], _SCORE_SCHEMA
        )
    source_row_count = sum(
        source["row_count"] or 0
        for source in sources
        if source["table_name"] in SOURCE_TABLES
    )
    return score_df.select(
        lit(source_row_count).cast("bigint").alias("source_rows"), "*"
    )


def source_audit(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    expected: Mapping[str, Sequence[str]] = EXPECTED_COLUMNS
) -> DataFrame:
    """List the present and missing columns of each expected table. Missing tables are reported without raising."""
    return audit_tables(Catalog(spark, inputs), expected)


def join_key_audit(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Count missing, duplicate and orphaned contract IDs in each source, and report the most frequent key."""
    catalog = Catalog(spark, inputs)
    return profiling.audit_join_keys(
        dict(zip(SOURCE_TABLES, catalog.sources())), "contract_id"
    )


def dq_rule_checks(
    spark: SparkSession, inputs: InputsLike, *, rules: ColumnRules = CUSTOMER_RULES
) -> DataFrame:
    """Count the missing, duplicate, non-numeric and out-of-range values in the customer extract."""
    return quality.run_rule_checks(
        Catalog(spark, inputs).stored("customer_extract"), rules
    )


def dq_issues(
    spark: SparkSession, inputs: InputsLike, *, rules: ColumnRules = CUSTOMER_RULES
) -> DataFrame:
    """List the critical issues and warnings that the data quality rules find in the customer extract."""
    return quality.find_issues(Catalog(spark, inputs).stored("customer_extract"), rules)


def dq_column_stats(
    spark: SparkSession, inputs: InputsLike, *, rules: ColumnRules = CUSTOMER_RULES
) -> DataFrame:
    """Compute summary statistics over the parseable values in each numeric column of the customer extract."""
    return quality.compute_column_statistics(
        Catalog(spark, inputs).stored("customer_extract"), rules
    )


def dq_row_checks(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Count duplicate rows, all-null rows and columns by type in every raw table."""
    return _profile_tables(Catalog(spark, inputs), RAW_TABLES, profiling.row_checks)


def dq_null_audit(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Count the missing values in every column of the source tables."""
    return _profile_tables(Catalog(spark, inputs), SOURCE_TABLES, profiling.null_audit)


def valid_row_funnel(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Count the raw contract rows remaining after each validity filter."""
    catalog = Catalog(spark, inputs)
    return enrichment.validity_funnel(
        enrichment.with_age(catalog.table("contracts"), catalog.as_of)
    )


def feature_definition_gaps(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Count mismatches between the extract and model feature definitions for the same contracts."""
    catalog = Catalog(spark, inputs)
    return contract_views.count_definition_mismatches(*catalog.sources(), catalog.as_of)


def detect_categoricals(
    spark: SparkSession, inputs: InputsLike, *, table: str = "contracts"
) -> DataFrame:
    """Find the low-cardinality columns that can be treated as categorical."""
    return profiling.detect_categoricals(Catalog(spark, inputs).stored(table))


def categorical_summary(
    spark: SparkSession, inputs: InputsLike, *, table: str = "contracts"
) -> DataFrame:
    """Profile every string column: distinct count, null count and the three most frequent values."""
    return profiling.summarize_categoricals(Catalog(spark, inputs).stored(table))


def approx_column_cardinality(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Estimate the cardinality of every string column in the source tables, scanning each table once."""
    return _profile_tables(
        Catalog(spark, inputs), SOURCE_TABLES, profiling.estimate_cardinalities
    )


def approx_value_quantiles(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Estimate the contract value and tenure percentiles used for band boundaries, in a single scan."""
    catalog = Catalog(spark, inputs)
    contracts_df = contract_views.filter_valid_contracts(catalog.table("contracts"))
    measures_df = contracts_df.select(
        "contract_value",
        model_tenure_months(timestamp_literal(catalog.as_of)).alias("tenure_months"),
    )
    return profiling.estimate_percentiles(measures_df, BAND_PERCENTILES)


def _profile_tables(
    catalog: Catalog,
    table_names: Sequence[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    catalog.open_all(table_names)
    profiles = run_concurrently(
        catalog.spark,
        (partial(profile_fn, catalog.stored(name)) for name in table_names),
    )
    return union_tables(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in zip(table_names, profiles)
    )

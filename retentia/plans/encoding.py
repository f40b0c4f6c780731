"""Jobs that encode and decode categorical columns."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

from retentia.functions.dates import period_start
from retentia.operators import normalization
from retentia.operators.contract_views import with_churn_outcome
from retentia.operators.encoding import CODE_SUFFIX, CategoryDictionary, fit_dictionary
from retentia.operators.rollups import drop_null_contract_ids
from retentia.operators.target_encoding import compute_leave_contract_out_rates
from retentia.plans.features import enriched_features
from retentia.plans.segmentation import build_model_rows
from retentia.runtime import run_concurrently, materialize, store
from retentia.settings import RECENT_MONTHS
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.model_store import load_dictionary, save_dictionary
from retentia.sources.outputs import get_job_outputs
from retentia.vocabulary import CATEGORY_ORDERS, CONTRACT_CATEGORIES, SEGMENT_FEATURES

# Output column name for each encoding when the encodings are compared side by side.
CODE_COLUMNS = {
    "label": "label_code",
    "ordinal": "ordinal_code",
    "codes": "natural_code",
}


def category_dictionary(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    columns: Sequence[str] | None = None,
    encoding: str = "label",
    output_dir: str | None = None,
) -> DataFrame:
    """Fit an encoding dictionary for ``columns`` (default: all categorical columns) and save it for later jobs."""
    dictionary = fit_dictionary(
        Catalog(spark, inputs).stored("contracts"), columns, encoding
    )
    outputs = get_job_outputs(spark, inputs, "category_dictionary", output_dir)
    return _save_and_reload_dictionary(dictionary, outputs.path("dictionary")).entries


def encode_table(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    table: str,
    dictionary_dir: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Encode a table with a saved dictionary, replacing each of ``columns`` (default: all) with ``<column>_code``.

    Columns missing from either the table or the dictionary are skipped. The dictionary is not refitted.
    """
    dictionary = load_dictionary(spark, dictionary_dir).restricted_to(columns)
    return dictionary.encode(Catalog(spark, inputs).stored(table)).drop(
        *dictionary.source_types
    )


def decode_table(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    table: str,
    dictionary_dir: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Decode ``columns`` (default: all) of an ``encode_table`` result back to their original values and types."""
    dictionary = load_dictionary(spark, dictionary_dir).restricted_to(columns)
    decoded_df = dictionary.decode(Catalog(spark, inputs).stored(table))
    return decoded_df.drop(*(name + CODE_SUFFIX for name in dictionary.source_types))


def apply_stored_dictionary(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    columns: Sequence[str] = (
        "contract_type",
        "contract_status",
        "cancellation_reason",
    ),
    dictionary_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Encode cancellations with the dictionary fitted on contracts, and return each code with its decoded value.

    The dictionary is fitted and saved first unless ``dictionary_dir`` is given. Columns with no
    dictionary entries keep their values and get null codes.
    """
    outputs = get_job_outputs(spark, inputs, "apply_stored_dictionary", output_dir)
    if dictionary_dir is None:
        category_dictionary(spark, inputs, output_dir=outputs.folder)
    full_dictionary = load_dictionary(
        spark, dictionary_dir or outputs.path("dictionary")
    )
    matched_columns = (
        full_dictionary.entries.select("column_name")
        .filter(col("column_name").isin(*columns))
        .distinct()
        .collect()
    )
    dictionary = full_dictionary.restricted_to(
        [row["column_name"] for row in matched_columns]
    )

    df = Catalog(spark, inputs).table("cancellations")
    if dictionary.source_types:
        df = dictionary.decode(dictionary.encode(df).drop(*dictionary.source_types))
    code_columns = [name + CODE_SUFFIX for name in columns]
    null_codes = {
        name: lit(None).cast("bigint")
        for name in code_columns
        if name not in df.columns
    }
    return df.withColumns(null_codes).select(
        "contract_id", "request_date", *code_columns, *columns
    )


def label_encode(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    columns: Sequence[str] = CONTRACT_CATEGORIES,
) -> DataFrame:
    """Label-encode categorical contract columns, assigning codes in alphabetical order."""
    return _encode_columns(_contracts(Catalog(spark, inputs)), columns, "label")


def ordinal_encode(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Ordinal-encode the segment features in their business-defined order, so that codes are comparable."""
    features_df = build_model_rows(Catalog(spark, inputs)).select(
        "contract_id", *SEGMENT_FEATURES
    )
    return _encode_columns(store(features_df), SEGMENT_FEATURES, "ordinal")


def category_codes(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    columns: Sequence[str] = ("due_day", "birth_date", "city", "speed", "account"),
) -> DataFrame:
    """Encode columns of any type in their natural sort order, with -1 for missing values."""
    return _encode_columns(_contracts(Catalog(spark, inputs)), columns, "codes")


def encode_new_data(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    columns: Sequence[str] = ("city", "neighborhood", "current_promotion"),
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a dictionary per encoding on contracts over a year old, and apply each to the other contracts."""
    catalog = Catalog(spark, inputs)
    outputs = get_job_outputs(spark, inputs, "encode_new_data", output_dir)
    contracts_df = _contracts(catalog).select("contract_id", "creation_date", *columns)
    is_historical = _is_before_recent_period(catalog)
    train_df = materialize(
        contracts_df.filter(is_historical).select(*columns).distinct()
    )

    def fit_and_save(encoding: str) -> CategoryDictionary:
        return _save_and_reload_dictionary(
            fit_dictionary(train_df, columns, encoding),
            outputs.path(f"dictionary_{encoding}"),
        )

    encoded_df = contracts_df.filter(~is_historical)
    for dictionary in run_concurrently(
        spark, (partial(fit_and_save, encoding) for encoding in CODE_COLUMNS)
    ):
        encoded_df = dictionary.encode(encoded_df, f"_{dictionary.encoding}")

    def build_codes_struct(name: str) -> Column:
        codes = (
            col(f"{name}_{encoding}").alias(output_col)
            for encoding, output_col in CODE_COLUMNS.items()
        )
        return struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("category"),
            *codes,
        )

    return encoded_df.select(
        "contract_id", inline(array(*map(build_codes_struct, columns)))
    )


def encode_enriched_features(
    spark: SparkSession, inputs: InputsLike, *, output_dir: str | None = None
) -> DataFrame:
    """Extract, enrich and ordinal-encode the contracts into a numeric table, and save its dictionary."""
    outputs = get_job_outputs(spark, inputs, "encode_enriched_features", output_dir)
    enriched_df = enriched_features(spark, inputs, output_dir=outputs.folder)
    fitted = fit_dictionary(enriched_df, list(CATEGORY_ORDERS), "ordinal")
    dictionary = _save_and_reload_dictionary(
        fitted, outputs.path("enriched_dictionary")
    )
    output_columns = (
        name + CODE_SUFFIX if name in dictionary.source_types else name
        for name in enriched_df.columns
    )
    return dictionary.encode(enriched_df).select(*output_columns)


def normalize_categories(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    columns: Sequence[str] = CONTRACT_CATEGORIES,
    max_categories: int = normalization.MAX_CATEGORIES,
    min_rows: int = normalization.MIN_CATEGORY_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the contracts with standardized category values and rare categories merged, and return the distribution."""
    contracts_df = _contracts(Catalog(spark, inputs))
    category_mapping = normalization.fit_category_mapping(
        contracts_df, columns, max_categories, min_rows
    )
    outputs = get_job_outputs(spark, inputs, "normalize_categories", output_dir)
    outputs.table(
        "standardized_contracts",
        normalization.standardize_categories(contracts_df, category_mapping, columns),
    )
    return normalization.compute_category_distribution(category_mapping)


def target_encode(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    columns: Sequence[str] = (
        "city",
        "contract_type",
        "business_sector",
        "product_channel",
    ),
) -> DataFrame:
    """Target-encode each category as the churn rate of the other contracts in it (leave-one-out)."""
    catalog = Catalog(spark, inputs)
    labelled_df = with_churn_outcome(
        catalog.table("contracts"), catalog.table("cancellations")
    )
    return compute_leave_contract_out_rates(labelled_df, columns)


def _contracts(catalog: Catalog) -> DataFrame:
    return drop_null_contract_ids(catalog.table("contracts"))


def _is_before_recent_period(catalog: Catalog) -> Column:
    return isnotnull("creation_date") & (
        col("creation_date") < period_start(catalog.as_of, RECENT_MONTHS)
    )


def _encode_columns(df: DataFrame, columns: Sequence[str], encoding: str) -> DataFrame:
    dictionary = fit_dictionary(df, columns, encoding)
    return dictionary.encode(df.select("contract_id", *dictionary.source_types)).drop(
        *dictionary.source_types
    )


def _save_and_reload_dictionary(
    dictionary: CategoryDictionary, path: str
) -> CategoryDictionary:
    save_dictionary(dictionary, path)
    return load_dictionary(dictionary.entries.sparkSession, path)

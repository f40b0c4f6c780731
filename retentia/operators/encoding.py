"""Category dictionaries for encoding categorical columns as integers and decoding them.

A dictionary is stored as a DataFrame, built with a distributed ranking and applied with joins, so
it supports high-cardinality columns with as many categories as rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    try_element_at,
    when,
)

from retentia.errors import ModelError
from retentia.functions.columns import column, nested_literal
from retentia.functions.numbers import nan_to_null
from retentia.operators.frequencies import value_counts
from retentia.operators.joins import join_column_lookups
from retentia.operators.ordering import with_rank
from retentia.operators.profiling import get_categorical_columns
from retentia.runtime import create_local_dataframe, materialize
from retentia.settings import require
from retentia.vocabulary import CATEGORY_ORDERS, UNKNOWN_LABEL

ENCODINGS = ("label", "ordinal", "codes")
ENTRY_SCHEMA = "column_name string, category string, code bigint, source_type string, encoding_type string"
CODE_SUFFIX = "_code"
MISSING_CODE = -1


@dataclass(frozen=True)
class CategoryDictionary:
    """A fitted mapping from categories to integer codes.

    ``entries`` has one row per column and category, with the category cast to string.
    ``null_label`` is the category that represents null, if the encoding has one.
    """

    entries: DataFrame
    source_types: Mapping[str, str]
    encoding: str
    null_label: str | None

    def restricted_to(self, columns: Sequence[str] | None) -> "CategoryDictionary":
        """Return a copy limited to the fitted columns in ``columns``. None keeps all of them."""
        selected_types = {
            name: dtype
            for name, dtype in self.source_types.items()
            if columns is None or name in columns
        }
        return replace(self, source_types=selected_types)

    def encode(
        self, rows: DataFrame, suffix: str = CODE_SUFFIX, unseen_as_null: bool = True
    ) -> DataFrame:
        """Add ``<column><suffix>`` for every fitted column in ``rows``.

        Unseen values are encoded as -1. With label encoding and ``unseen_as_null``, they get the
        null category's code instead, if one was fitted.
        """
        fitted_cols = self._fitted_among(rows.columns)
        join_keys = {
            name: _category(name, self.source_types[name], self.null_label)
            for name in fitted_cols
        }
        encoded_df = join_column_lookups(
            rows,
            self.entries.select("column_name", "category", "code"),
            join_keys,
            suffix,
        )
        fallbacks = (
            self._null_codes() if self.encoding == "label" and unseen_as_null else {}
        )
        return encoded_df.withColumns(
            {
                name
                + suffix: coalesce(
                    column(name + suffix), lit(fallbacks.get(name, MISSING_CODE))
                )
                for name in fitted_cols
            }
        )

    def decode(self, rows: DataFrame, suffix: str = CODE_SUFFIX) -> DataFrame:
        """Decode every ``<column><suffix>`` into ``<column>`` with its original type. Unknown codes become null."""
        fitted_cols = self._fitted_among(
            [
                name.removesuffix(suffix)
                for name in rows.columns
                if name.endswith(suffix)
            ]
        )
        lookup_df = self.entries.selectExpr(
            "column_name", "code AS category", "category AS value"
        )
        decoded_df = join_column_lookups(
            rows.drop(*fitted_cols),
            lookup_df,
            {name: column(name + suffix) for name in fitted_cols},
            "",
        )
        return decoded_df.withColumns(
            {
                name: column(name).try_cast(self.source_types[name])
                for name in fitted_cols
            }
        )

    def _fitted_among(self, columns: Sequence[str]) -> list[str]:
        if not self.source_types and self.entries.isEmpty():
            raise ModelError("No column was fitted, so there are no codes to apply.")
        return [name for name in self.source_types if name in columns]

    def _null_codes(self) -> dict[str, int]:
        return dict(
            self.entries.filter(col("category") == self.null_label)
            .select("column_name", "code")
            .collect()
        )


def fit_dictionary(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    encoding: str = "label",
    orders: Mapping[str, Sequence[str]] = CATEGORY_ORDERS,
    null_label: str = UNKNOWN_LABEL,
) -> CategoryDictionary:
    """Assign consecutive integer codes, starting at 0, to the categories of each column.

    * ``label``: code-point order, with null treated as the category ``null_label``.
    * ``ordinal``: the categories in ``orders`` first, even if absent from the data, then the rest as in ``label``.
    * ``codes``: the natural order of the column's type; null gets no code.

    If ``columns`` is None, categorical columns are detected automatically. Missing columns are skipped.
    """
    require(
        encoding in ENCODINGS, f"encoding must be one of {ENCODINGS}, not {encoding!r}."
    )
    dtypes = dict(rows.dtypes)
    requested_cols = get_categorical_columns(rows) if columns is None else columns
    source_types = {name: dtypes[name] for name in requested_cols if name in dtypes}

    null_category = None if encoding == "codes" else null_label
    strings_df = rows.select(
        *(
            _category(name, dtype, null_category).alias(name)
            for name, dtype in source_types.items()
        )
    )
    categories_df = (
        value_counts(strings_df, list(source_types))
        .filter("category IS NOT NULL")
        .drop("weight")
    )
    sort_keys: list[Column] = []
    if encoding == "ordinal":
        categories_df = _with_declared_order(
            categories_df, {name: orders.get(name, ()) for name in source_types}
        )
        sort_keys = [asc_nulls_last("declared_place")]
    elif encoding == "codes":
        sort_keys = [
            when(col("column_name") == name, col("category")).try_cast(dtype)
            for name, dtype in source_types.items()
            if dtype != "string"
        ]

    entries_df = with_rank(
        categories_df, ["column_name"], [*sort_keys, "category"], "place"
    ).select(
        "column_name",
        "category",
        expr("place - 1 AS code"),
        try_element_at(
            nested_literal(source_types, "map<string,string>"), "column_name"
        ).alias("source_type"),
        lit(encoding).alias("encoding_type"),
    )
    return CategoryDictionary(
        materialize(entries_df), source_types, encoding, null_category
    )


def _category(name: str, source_type: str, null_label: str | None) -> Column:
    value = (
        nan_to_null(column(name))
        if source_type in ("float", "double")
        else column(name)
    )
    return coalesce(value.cast("string"), lit(null_label))


def _with_declared_order(
    categories_df: DataFrame, orders: Mapping[str, Sequence[str]]
) -> DataFrame:
    ranks = [
        (name, category, rank)
        for name, order in orders.items()
        for rank, category in enumerate(order)
    ]
    declared_df = create_local_dataframe(
        categories_df.sparkSession,
        ranks,
        "column_name string, category string, declared_place int",
    )
    combined_df = categories_df.unionByName(declared_df, allowMissingColumns=True)
    return combined_df.groupBy("column_name", "category").agg(
        F.min("declared_place").alias("declared_place")
    )

"""Tests for category dictionaries, normalization and target encoding on small tables."""

from datetime import date, datetime

import pytest

from retentia.errors import ModelError, SettingsError
from retentia.operators import normalization
from retentia.operators.encoding import fit_dictionary
from retentia.operators.profiling import get_categorical_columns
from retentia.operators.target_encoding import compute_leave_contract_out_rates
from retentia.plans import encoding
from retentia.runtime import create_local_dataframe
from retentia.sources.model_store import load_dictionary, save_dictionary
from tests.comparing import assert_rows_equal, run_statement


def test_encoding_uses_native_sort_order_and_round_trips_each_type(spark, tmp_path):
    rows = [
        (
            10,
            -2.5,
            True,
            date(2020, 1, 2),
            datetime(2020, 1, 1, 0, 0, 0, 1),
            "\U0001f4e1",
        ),
        (5, -10.0, False, date(1999, 1, 1), datetime(2020, 1, 1), "Ｆ"),
        (None,) * 6,
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "n int, x double, flag boolean, day date, moment timestamp_ntz, `a.b c` string",
    )
    save_dictionary(
        fit_dictionary(df, [*df.columns, "absent"], "codes"), f"{tmp_path}/d"
    )
    dictionary = load_dictionary(spark, f"{tmp_path}/d")
    encoded_df = dictionary.encode(df).drop(*df.columns)
    assert_rows_equal(encoded_df, [(1,) * 6, (0,) * 6, (-1,) * 6])
    decoded_df = dictionary.decode(encoded_df).drop(*encoded_df.columns)
    assert decoded_df.dtypes == df.dtypes
    assert_rows_equal(decoded_df, rows)


@pytest.mark.parametrize(
    ("method", "codes"),
    [
        ("label", [2, 1, 0, 0, 0]),
        ("ordinal", [1, 3, 2, 0, -1]),
        ("codes", [1, 0, -1, -1, -1]),
    ],
)
def test_encodes_unseen_and_missing_values(spark, method, codes):
    values = ["curitiba", "coast", None, "interior", "new"]
    dictionary = fit_dictionary(
        create_local_dataframe(spark, zip(values[:3]), "region string"),
        ["region"],
        method,
    )
    assert_rows_equal(
        dictionary.encode(create_local_dataframe(spark, zip(values), "region string")),
        zip(values, codes),
    )


def test_rejects_unknown_method_and_unfitted_dictionary(spark, tmp_path):
    df = create_local_dataframe(spark, [("a",)], "city string")
    with pytest.raises(SettingsError, match="one_hot"):
        fit_dictionary(df, ["city"], "one_hot")
    with pytest.raises(ModelError):
        fit_dictionary(df, ["absent"]).encode(df)
    with pytest.raises(ModelError):
        load_dictionary(spark, str(tmp_path))


def test_booleans_and_low_cardinality_strings_are_categorical(spark):
    df = spark.range(210).selectExpr(
        "id",
        "id > 3 AS flag",
        "string(id % 20) AS repetitive",
        "string(id % 21) AS varied",
    )
    assert get_categorical_columns(df) == ["flag", "repetitive"]


def test_saved_dictionary_decodes_enriched_features(spark, small, tmp_path):
    encoded_df = encoding.encode_enriched_features(spark, small, output_dir=tmp_path)
    columns, rows = run_statement("enriched_features", small)
    assert_rows_equal(
        load_dictionary(spark, f"{tmp_path}/enriched_dictionary")
        .decode(encoded_df)
        .select(columns),
        rows,
    )


def test_normalizes_spellings_and_groups_rare_categories(spark):
    cities = [
        "São José",
        " SAO  JOSE\t",
        "São Jose",
        "b",
        "B",
        "a",
        "A",
        "rare",
        " ",
        None,
    ]
    df = create_local_dataframe(spark, enumerate(cities), "n int, city string")
    mapping = normalization.fit_category_mapping(
        df, ["city"], max_categories=2, min_rows=2
    )
    expected = ["sao jose"] * 3 + [
        "outros",
        "outros",
        "a",
        "a",
        "outros",
        "MISSING",
        "MISSING",
    ]
    assert_rows_equal(
        normalization.standardize_categories(df, mapping, ["city"]), enumerate(expected)
    )


def test_target_encoding_excludes_labels_from_same_contract(spark):
    schema = "contract_id string, churned boolean, city string"
    rows = [
        ("1", True, "a"),
        ("1", False, "a"),
        ("1", True, "own"),
        ("2", False, "a"),
        ("3", True, None),
        ("4", True, "MISSING"),
    ]
    expected_rates = [0.0, 0.0, 2 / 3, 0.5, 1.0, 1.0]
    result = compute_leave_contract_out_rates(
        create_local_dataframe(spark, rows, schema), ["city"]
    )
    assert_rows_equal(
        result, [(*row[:2], rate) for row, rate in zip(rows, expected_rates)]
    )
    assert_rows_equal(
        compute_leave_contract_out_rates(
            create_local_dataframe(spark, rows[:1], schema), ["city"]
        ),
        [("1", True, None)],
    )

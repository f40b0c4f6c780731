"""Tests for custom data quality rules, the setup check and approximate column statistics."""

from retentia import Inputs, TableLocation
from retentia.operators import quality
from retentia.operators.quality import ColumnRule
from retentia.plans import auditing, extraction
from retentia.runtime import create_local_dataframe
from tests.comparing import assert_rows_equal, run_statement_as_dicts
from tests.made_up import NAN


def test_custom_rule_violations_lower_quality_score(spark):
    df = create_local_dataframe(
        spark,
        [("a", 17.0), ("a", 30.0), ("b", 101.0), ("c", NAN), ("d", 18.0)],
        "id string, age double",
    )
    rules = {
        "id": ColumnRule(unique=True),
        "age": ColumnRule(numeric=True, minimum=18),
        "email": ColumnRule(),
        "nickname": ColumnRule(required=False),
    }
    issues = quality.find_issues(df, rules)
    expected = [
        ("id", "duplicates", "critical", 1),
        ("age", "missing", "critical", 1),
        ("age", "below_min", "warning", 1),
    ]
    assert_rows_equal(issues, [*expected, ("email", "absent_column", "critical", None)])
    assert_rows_equal(
        quality.quality_score(df, issues), [(5, 3, 1, 0, 0, 52.0, "Regular", False)]
    )


def test_exactly_ten_percent_missing_is_only_a_warning(spark):
    df = spark.range(10).selectExpr("nullif(id, 0) AS id", "1 AS other")
    assert_rows_equal(
        quality.quality_score(df, quality.find_issues(df, {"id": ColumnRule()})),
        [(10, 0, 1, 0, 0, 97.0, "Excelente", True)],
    )


def test_setup_skips_quality_check_when_source_is_missing(spark, small, tmp_path):
    tables = {
        "tickets": TableLocation(f"{tmp_path}/nowhere"),
        "contracts": TableLocation(
            f"{small}/contracts.parquet", columns={"city": "town"}
        ),
    }
    result = auditing.setup_check(
        spark, Inputs(small, tables=tables), output_dir=tmp_path
    )
    assert result.dtypes == auditing.setup_check(spark, small).dtypes
    assert_rows_equal(result.select("quality_score", "ready"), [(None, False)])
    report = (tmp_path / "reports" / "sources.csv").read_text()
    assert "tickets,False,,\n" in report and ",city\n" in report


def test_unmapped_columns_are_omitted(spark, small):
    loaded_df = extraction.customer_extract_load(
        spark, small, mapping={"age": "idade", "customer_id": "cliente_id"}
    )
    assert loaded_df.dtypes == [
        ("customer_id", "string"),
        ("age", "double"),
        ("defaulted_fields", "int"),
    ]


def test_approx_cardinalities_are_within_five_percent(spark, medium, awkward):
    for data_dir in (medium, awkward):
        exact_by_column = {
            (row["table_name"], row["column_name"]): row
            for row in run_statement_as_dicts("exact_column_cardinality", data_dir)
        }
        for row in auditing.approx_column_cardinality(spark, data_dir).collect():
            expected = exact_by_column.pop(row[:2])
            assert (row.total_rows, row.non_null_rows) == (
                expected["total_rows"],
                expected["non_null_rows"],
            )
            assert (
                abs(row.distinct_estimate - expected["distinct_values"])
                <= 0.05 * expected["distinct_values"]
            )
        assert not exact_by_column


def test_approx_percentiles_are_within_rank_error_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    contracts = run_statement_as_dicts("clustering_features", data_dir)
    estimates = auditing.approx_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == 12
    for metric, percentile, count, estimate in estimates:
        values = [row[metric] for row in contracts if row[metric] is not None]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 0.1) / 100 * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 0.1) / 100 * count - 1
        )

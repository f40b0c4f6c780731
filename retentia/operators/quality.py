"""Data quality rules, issue detection and quality scoring."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from retentia.functions.bands import first_matching_label
from retentia.functions.columns import column, get_columns_by_type, quoted
from retentia.functions.numbers import (
    nan_to_null,
    null_to_zero,
    parse_number,
    percent,
    round_half_even,
)
from retentia.operators.distribution import (
    mean,
    quantile,
    standard_deviation,
    value_distribution,
)
from retentia.operators.frequencies import (
    unpivot_values,
    value_counts,
    with_placeholder_rows,
)
from retentia.operators.joins import combine_summaries
from retentia.operators.profiling import row_checks
from retentia.runtime import create_local_dataframe

CRITICAL, WARNING = "critical", "warning"
CRITICAL_MISSING_PCT = 10

# Points deducted from a score of 100: a fixed penalty per issue, and capped penalties for duplicate and empty rows.
CRITICAL_PENALTY, WARNING_PENALTY = 15, 3
MAX_DUPLICATE_PENALTY, MAX_EMPTY_PENALTY = 10, 5

# Minimum score for each grade (best grade first), and minimum score for data to be ready for training.
GRADE_THRESHOLDS = {"Excelente": 90, "Boa": 75, "Regular": 50, "Problemática": 0}
MIN_READY_SCORE = 75


@dataclass(frozen=True)
class ColumnRule:
    """Validation constraints for one column. Bounds are inclusive and apply only to numeric columns."""

    required: bool = True
    unique: bool = False
    numeric: bool = False
    minimum: float | None = None
    maximum: float | None = None


ColumnRules = Mapping[str, ColumnRule]

# Validation rules for the flat customer file, keyed by source column name.
CUSTOMER_RULES = {
    "cliente_id": ColumnRule(unique=True),
    "idade": ColumnRule(numeric=True, minimum=18, maximum=100),
    "valor_mensalidade": ColumnRule(numeric=True, minimum=0, maximum=10_000),
    "tempo_base_meses": ColumnRule(numeric=True, minimum=0, maximum=600),
    "faturas_atraso_12m": ColumnRule(
        required=False, numeric=True, minimum=0, maximum=12
    ),
}

_NUMERIC_CHECKS = {
    "not_numeric": "category IS NOT NULL AND number IS NULL",
    "below_min": "number < minimum",
    "above_max": "number > maximum",
}


def run_rule_checks(df: DataFrame, rules: ColumnRules) -> DataFrame:
    """Count missing, duplicate, non-numeric and out-of-range values for each column that has a rule."""
    missing_pct = null_to_zero(percent("missing_count", "total_rows")).alias(
        "missing_pct"
    )
    violations_df = _count_rule_violations(df, rules).filter("present")
    return violations_df.select(
        "column_name", "missing_count", missing_pct, "duplicates", *_NUMERIC_CHECKS
    )


def find_issues(df: DataFrame, rules: ColumnRules) -> DataFrame:
    """Return one row per column and failed check. An absent required column is a critical issue."""
    exceeds_missing_threshold = 100 * F.col(
        "missing_count"
    ) > CRITICAL_MISSING_PCT * F.col("total_rows")
    candidate_issues = [
        _issue_struct(
            "missing",
            exceeds_missing_threshold,
            when(F.col("required"), F.col("missing_count")),
        ),
        _issue_struct("duplicates", lit(True), F.col("duplicates")),
        *(_issue_struct(check, lit(False), F.col(check)) for check in _NUMERIC_CHECKS),
        _issue_struct("absent_column", lit(True), lit(None).cast("bigint")),
    ]
    return (
        _count_rule_violations(df, rules)
        .select("*", inline(array(*candidate_issues)))
        .filter(
            "affected_rows > 0 OR (issue = 'absent_column' AND required AND NOT present)"
        )
        .select("column_name", "issue", "severity", "affected_rows")
    )


def compute_column_statistics(df: DataFrame, rules: ColumnRules) -> DataFrame:
    """Compute count, mean, median, standard deviation, min and max of each numeric rule column's parseable values."""
    numeric_columns = [
        name for name, rule in rules.items() if rule.numeric and name in df.columns
    ]
    parsed_df = with_placeholder_rows(
        value_counts(df, numeric_columns), numeric_columns
    ).withColumn("number", parse_number(F.col("category")))
    stats = {
        "mean_value": mean(),
        "median_value": quantile(0.5),
        "std_value": standard_deviation(),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
    }
    rounded_stats = (
        round_half_even(stat, 2).alias(name) for name, stat in stats.items()
    )
    return (
        value_distribution(parsed_df, ["column_name"], "number", weight="weight")
        .groupBy("column_name")
        .agg(F.sum("weight").alias("numeric_count"), *rounded_stats)
    )


def quality_score(df: DataFrame, issues_df: DataFrame) -> DataFrame:
    """Return one row with the 0-100 quality score for ``df`` and its issues, the grade and a ``ready`` flag."""
    severity_counts_df = issues_df.selectExpr(
        f"count_if(severity = '{CRITICAL}') AS critical_issues",
        f"count_if(severity = '{WARNING}') AS warnings",
    )
    metrics_df = combine_summaries(row_checks(df), severity_counts_df)
    raw_score = (
        expr(
            f"100 - {CRITICAL_PENALTY} * critical_issues - {WARNING_PENALTY} * warnings"
        )
        - _capped_pct_penalty("duplicate_rows", MAX_DUPLICATE_PENALTY)
        - _capped_pct_penalty("empty_rows", MAX_EMPTY_PENALTY)
    )
    score = greatest(round_half_even(raw_score, 1), lit(0.0)).alias("quality_score")
    scored_df = metrics_df.select(
        "total_rows",
        "critical_issues",
        "warnings",
        "duplicate_rows",
        "empty_rows",
        score,
    )
    grade = first_matching_label(
        {
            name: F.col("quality_score") >= min_score
            for name, min_score in GRADE_THRESHOLDS.items()
        }
    )
    return scored_df.withColumns(
        {"grade": grade, "ready": F.col("quality_score") >= MIN_READY_SCORE}
    )


def select_typed_columns(
    df: DataFrame, column_mapping: Mapping[str, str], column_types: Mapping[str, str]
) -> DataFrame:
    """Select string columns under their canonical names and parse the numeric ones.

    ``column_types`` maps each canonical name to ``string`` or ``double``; ``column_mapping`` maps it to
    its source column, and unmapped names are skipped. Null or unparseable numbers default to 0 and
    are counted in ``defaulted_fields``.
    """
    source_columns = {
        name: column(column_mapping[name])
        for name in column_types
        if name in column_mapping
    }
    numeric_columns = [
        name for name in source_columns if column_types[name] != "string"
    ]
    parsed_df = df.select(
        *(
            (parse_number(col) if name in numeric_columns else col).alias(name)
            for name, col in source_columns.items()
        )
    )
    defaulted_count_sql = " + ".join(
        ["0", *(f"int({quoted(name)} IS NULL)" for name in numeric_columns)]
    )
    zero_filled_columns = {name: null_to_zero(column(name)) for name in numeric_columns}
    return parsed_df.withColumn(
        "defaulted_fields", expr(defaulted_count_sql)
    ).withColumns(zero_filled_columns)


def _count_rule_violations(df: DataFrame, rules: ColumnRules) -> DataFrame:
    """Return one row of violation counts per rule. Values are shuffled only for columns that must be unique."""
    rule_rows = [
        (
            name,
            name in df.columns,
            rule.required,
            rule.unique,
            rule.numeric,
            rule.minimum,
            rule.maximum,
        )
        for name, rule in rules.items()
    ]
    flags_ddl = (
        "present boolean, required boolean, is_unique boolean, is_numeric boolean"
    )
    rules_df = create_local_dataframe(
        df.sparkSession,
        rule_rows,
        f"column_name string, {flags_ddl}, minimum double, maximum double",
    )

    float_columns = get_columns_by_type(df, "float", "double")
    cleaned_df = df.withColumns(
        {name: nan_to_null(quoted(name)) for name in float_columns}
    )
    present_columns = [name for name in rules if name in df.columns]
    grouped_df = value_counts(
        cleaned_df, [name for name in present_columns if rules[name].unique]
    )
    ungrouped_df = unpivot_values(
        cleaned_df, [name for name in present_columns if not rules[name].unique]
    )
    counts_df = with_placeholder_rows(grouped_df.unionByName(ungrouped_df), list(rules))
    numeric_check_counts = (
        expr(
            f"IF(is_numeric, sum(IF({failure_condition}, weight, 0)), NULL) AS {check}"
        )
        for check, failure_condition in _NUMERIC_CHECKS.items()
    )
    return (
        counts_df.join(broadcast(rules_df), "column_name")
        .withColumn(
            "number", when(F.col("is_numeric"), parse_number(F.col("category")))
        )
        .groupBy("column_name", "present", "required", "is_unique", "is_numeric")
        .agg(
            expr("sum(weight) AS total_rows"),
            expr("sum(IF(category IS NULL, weight, 0)) AS missing_count"),
            expr("IF(is_unique, sum(greatest(weight - 1, 0)), NULL) AS duplicates"),
            *numeric_check_counts,
        )
    )


def _issue_struct(name: str, is_critical: Column, affected_rows: Column) -> Column:
    severity = when(is_critical, CRITICAL).otherwise(WARNING)
    return struct(
        lit(name).alias("issue"),
        severity.alias("severity"),
        affected_rows.alias("affected_rows"),
    )


def _capped_pct_penalty(count_col: str, max_penalty: int) -> Column:
    return least(null_to_zero(percent(count_col, "total_rows")), lit(max_penalty))

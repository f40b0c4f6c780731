"""Tests that pseudonymization is format-preserving and consistent across records. All PII here is synthetic."""

import ipaddress
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, lit

from retentia.llm.feistel import feistel_permute
from retentia.llm.pseudonyms import DATE_RADICES, MIN_DATE, pseudonymize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows


def passes_luhn(value: str) -> bool:
    digits = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(re.findall(r"\d", value)))
    ]
    return sum(digit // 10 + digit % 10 for digit in digits) % 10 == 0


def passes_modulo_97(value: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


VALID_IDENTIFIERS = {
    "4111111111111111": ("card", passes_luhn),
    "5555-5555-5555-4444": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "DE89370400440532013000": ("iban", passes_modulo_97),
    "GB82 WEST 1234 5698 7654 32": ("iban", passes_modulo_97),
    "203.0.113.25": ("ip_address", ipaddress.ip_address),
    "123-45-6789": (
        "social_security",
        lambda value: re.match(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)", value),
    ),
    "2024-02-29": ("date", date.fromisoformat),
    "31.12.1999": ("date", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    "12/31/1999": ("date", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    "+1 (202) 555-0143": ("phone", lambda value: value.startswith("+1 (2")),
    "202.555.0143": ("phone", bool),
    "+44 20 7946 0958": ("phone", lambda value: value.startswith("+44 ")),
    "No.Body+42@mail.example.com": (
        "email",
        lambda value: value.endswith("@mail.example.com"),
    ),
}
INVALID_IDENTIFIERS = [
    *(
        "4111111111111112",
        "DE89370400440532013001",
        "256.1.1.1",
        "1.02.3.4",
        "1.2.3.4.5",
        "666-45-6789",
    ),
    *(
        "123-00-6789",
        "2023-02-29",
        "1850-01-01",
        "13/13/2000",
        "0000-00-00",
        "x4111111111111111",
        "4.0.",
        "a@b",
    ),
]


def replaced(spark, texts: list[str], key: str = "a key") -> list:
    return (
        pseudonymize(documents(spark, list(enumerate(texts))), key, "kinds")
        .orderBy("doc_id")
        .collect()
    )


def shape(text: str) -> str:
    return re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.mark.parametrize("radices", [(7, 1, 13), (10, 10, 10)])
def test_feistel_network_is_a_permutation(spark, radices):
    first, second, third = radices
    symbols = expr(
        f"array(id % {first}, id div {first} % {second}, id div {first * second})"
    )
    permuted_df = spark.range(first * second * third).select(
        symbols, feistel_permute(symbols, lit(list(radices)), lit("k"))
    )
    pairs = permuted_df.collect()
    assert sorted(permuted for _, permuted in pairs) == sorted(
        original for original, _ in pairs
    )
    assert sum(original == permuted for original, permuted in pairs) < 8


def test_date_range_size_equals_product_of_radices():
    assert (date(2100, 1, 1) - MIN_DATE).days == DATE_RADICES[0] * DATE_RADICES[1]


def test_replaces_only_valid_identifiers_and_preserves_format(spark):
    rows = replaced(
        spark,
        [f"é😀 {value}, ok" for value in (*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS)],
    )
    for row, (value, (pii_type, is_valid)) in zip(rows, VALID_IDENTIFIERS.items()):
        pseudonym = row.text.removeprefix("é😀 ").removesuffix(", ok")
        assert (
            (row.kinds, shape(pseudonym)) == ([pii_type], shape(value))
            and pseudonym != value
            and is_valid(pseudonym)
        )
    assert [(row.text, row.kinds) for row in rows[len(VALID_IDENTIFIERS) :]] == [
        (f"é😀 {value}, ok", []) for value in INVALID_IDENTIFIERS
    ]


def test_pseudonyms_are_consistent_per_key_and_differ_across_keys(spark):
    texts = [
        " ".join(VALID_IDENTIFIERS),
        "4111 1111 1111 1111",
        "29/02/2024",
        *VALID_IDENTIFIERS,
    ]
    combined_text, card_text, date_text, *pseudonyms = (
        row.text for row in replaced(spark, texts)
    )
    assert combined_text == " ".join(pseudonyms)
    assert (
        card_text.replace(" ", "") in pseudonyms
        and f"{datetime.strptime(date_text, '%d/%m/%Y'):%Y-%m-%d}" in pseudonyms
    )
    assert not set(pseudonyms) & {
        row.text for row in replaced(spark, list(VALID_IDENTIFIERS), "another key")
    }


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (20, "1" * 50_000), (21, "a." * 20_000 + "@")], []]
)
def test_rows_without_pii_are_unchanged_and_plan_has_no_python_udfs(spark, rows):
    input_df = documents(spark, rows)
    result_df = pseudonymize(input_df, "a key")
    assert result_df.dtypes == input_df.dtypes and sort_rows(
        result_df.collect()
    ) == sort_rows(input_df.collect())
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()

"""Format-preserving pseudonymization of PII using only built-in Spark functions.

Each value is validated (by checksum, range or date parsing) and then permuted within the valid values
of its format. The mapping is deterministic and collision-free across documents, so it preserves
referential integrity without a lookup table or a shuffle.
"""

import string
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    floor,
    forall,
    format_string,
    get,
    left,
    length,
    lit,
    pmod,
    position,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_to_timestamp,
    when,
    zip_with,
)

from retentia.errors import SettingsError
from retentia.llm.feistel import feistel_permute

# Dates are permuted within 1900 to 2099, a range of 17 * 4,297 days.
MIN_DATE = date(1900, 1, 1)
DATE_RADICES = (17, 4297)
# The first format that parses a date is used, so ambiguous dates are treated as day-first.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy")

# Valid SSN area numbers range from 1 to 899, excluding this one.
UNUSED_SSN_AREA = 666

_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase


class PiiFormat(NamedTuple):
    """The regex for a PII type and its keyed pseudonymization function, which returns null for invalid values."""

    pattern: str
    pseudonym: Callable[[Column, Column], Column]


def pseudonymize(
    documents: DataFrame, key: str, kinds_column: str | None = None
) -> DataFrame:
    """Pseudonymize valid ``PII_FORMATS`` matches in ``text``, optionally listing their PII types in ``kinds_column``.

    Text length, other columns and all rows, including duplicates, are preserved. A null text stays
    null and has no PII types. Anyone with ``key`` can reverse the permutation, and the key appears in
    the query plan, so protect event logs as carefully as the key itself.
    """
    if not key:
        raise SettingsError("Pseudonyms need a key.")
    alternatives = "|".join(pii_format.pattern for pii_format in PII_FORMATS.values())
    # A match must not be part of a longer word or number. The first lookahead skips plain words quickly.
    pattern = lit(
        rf"(?<![\w%+])(?![a-zA-Z]*+\x20)(?<!\d[./-])(?:{alternatives})(?!\w|[./-]\d)"
    )
    replacements = transform(
        regexp_extract_all("text", pattern, 0),
        lambda value: _pseudonymize_value(value, key),
    )
    segments = split("text", pattern)
    new_text = array_join(
        zip_with(
            segments,
            replacements["value"],
            lambda segment, value: concat_ws("", segment, value),
        ),
        "",
    )
    may_contain_pii = col("text").rlike("[0-9@]")
    columns = {"text": when(may_contain_pii, new_text).otherwise(col("text"))}
    if kinds_column:
        columns[kinds_column] = when(
            may_contain_pii, array_compact(replacements["kind"])
        ).otherwise(array())
    return documents.withColumns(columns)


def _pseudonymize_value(value: Column, key: str) -> Column:
    """Return a (``kind``, ``value``) struct from the first valid format, or a null kind and the original value."""

    def try_format(kind: str, pii_format: PiiFormat) -> Column:
        pseudonym = when(
            value.rlike(f"^(?:{pii_format.pattern})$"),
            pii_format.pseudonym(value, lit(f"{key}|{kind}")),
        )
        return _let(
            pseudonym,
            lambda new_value: when(
                new_value.isNotNull(), build_result(kind, new_value)
            ),
        )

    def build_result(kind: str | None, new_value: Column) -> Column:
        return struct(lit(kind).cast("string").alias("kind"), new_value.alias("value"))

    return coalesce(
        *(try_format(kind, pii_format) for kind, pii_format in PII_FORMATS.items()),
        build_result(None, value),
    )


def _card(value: Column, key: Column) -> Column:
    """Pseudonymize a Luhn-valid card number, keeping the first (network) digit and recomputing the check digit."""

    def pseudonymize_digits(digits: Column) -> Column:
        permuted = _permute_digits(F.slice(digits, 2, size(digits) - 2), key)
        new_digits = _let(
            concat(F.slice(digits, 1, 1), permuted),
            lambda payload: array_append(payload, _luhn_check_digit(payload)),
        )
        is_valid = _luhn_check_digit(
            F.slice(digits, 1, size(digits) - 1)
        ) == element_at(digits, -1)
        return when(is_valid, _replace_digits(value, new_digits))

    return _let(_extract_digits(value), pseudonymize_digits)


def _pseudonymize_iban(value: Column, key: Column) -> Column:
    """Pseudonymize a mod-97-valid IBAN, keeping the country code and letters and recomputing the check digits."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def build_iban(bban: Column) -> Column:
        symbols = regexp_extract_all(concat(bban, country, lit("00")), lit(r"\w"), 0)
        values = transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int"))
        remainder = aggregate(
            values,
            lit(0),
            lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97,
        )
        return format_string("%s%02d%s", country, 98 - remainder, bban)

    new_account = _replace_digits(
        account,
        _let(_extract_digits(account), lambda digits: _permute_digits(digits, key)),
    )
    return when(build_iban(account) == value, _let(new_account, build_iban))


def _pseudonymize_phone(value: Column, key: Column) -> Column:
    """Permute the last nine digits of a 10- to 15-digit phone number, ignoring spacing and keeping the country code."""

    def pseudonymize_digits(digits: Column) -> Column:
        new_digits = concat(
            F.slice(digits, 1, size(digits) - 9),
            _permute_digits(F.slice(digits, -9, 9), key),
        )
        return when(size(digits).between(10, 15), _replace_digits(value, new_digits))

    return _let(_extract_digits(value), pseudonymize_digits)


def _pseudonymize_ssn(value: Column, key: Column) -> Column:
    """Pseudonymize an SSN that has a valid area number and nonzero group and serial numbers."""
    area, group, serial = (split(value, "-")[i].cast("long") for i in range(3))
    is_valid = (
        area.between(1, 899) & (area != UNUSED_SSN_AREA) & (group > 0) & (serial > 0)
    )
    symbols = array(
        area - 1 - (area > UNUSED_SSN_AREA).cast("int"), group - 1, serial - 1
    )

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= UNUSED_SSN_AREA).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return when(
        is_valid, _let(feistel_permute(symbols, lit([898, 99, 9999]), key), format_ssn)
    )


def _pseudonymize_ip_address(value: Column, key: Column) -> Column:
    """Pseudonymize a valid IPv4 address without leading zeros, preserving the number of digits in each octet."""

    def lower_bound(octet: Column) -> Column:
        return element_at(lit([0, 10, 100]), length(octet))

    octets = split(value, r"\.")
    symbols = transform(octets, lambda octet: octet.cast("long") - lower_bound(octet))
    radices = transform(
        octets, lambda octet: element_at(lit([10, 90, 156]), length(octet))
    )
    permuted = _let(
        radices, lambda bound_radices: feistel_permute(symbols, bound_radices, key)
    )
    new_address = array_join(
        zip_with(
            permuted,
            octets,
            lambda symbol, octet: (symbol + lower_bound(octet)).cast("string"),
        ),
        ".",
    )
    return when(
        forall(
            octets, lambda octet: octet.cast("int").between(lower_bound(octet), 255)
        ),
        new_address,
    )


def _pseudonymize_date(value: Column, key: Column) -> Column:
    """Pseudonymize a valid date from 1900 to 2099. A date maps to the same new date in every format.

    As with real dates, a month-first result can be indistinguishable from a different day-first date.
    """
    high_radix, low_radix = DATE_RADICES

    def permute_date(date_format: Column) -> Column:
        day_offset = datediff(try_to_timestamp(value, date_format), lit(MIN_DATE))
        permuted = feistel_permute(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit(list(DATE_RADICES)),
            key,
        )
        new_date = date_add(
            lit(MIN_DATE),
            _let(permuted, lambda pair: (pair[0] * low_radix + pair[1]).cast("int")),
        )
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            call_function("date_format", new_date, date_format),
        )

    matching_formats = F.filter(
        lit(list(DATE_FORMATS)),
        lambda date_format: try_to_timestamp(value, date_format).isNotNull(),
    )
    return _let(get(matching_formats, 0), permute_date)


def _pseudonymize_email(value: Column, key: Column) -> Column:
    """Permute the local part, preserving character classes (digit, uppercase, lowercase), punctuation and domain."""

    def class_offset(code: Column) -> Column:
        return when(code < 0, code).when(code < 10, 0).when(code < 36, 10).otherwise(36)

    def radix(code: Column) -> Column:
        return when(code < 0, 1).when(code < 10, 10).otherwise(26)

    def decode_character(original: Column, code: Column) -> Column:
        return when(code < 0, original).otherwise(
            substr(lit(_ALPHABET), code.cast("int") + 1, lit(1))
        )

    characters = split(substring_index(value, "@", 1), "")
    codes = transform(
        characters, lambda character: position(character, lit(_ALPHABET)) - 1
    )
    symbols = transform(codes, lambda code: code - class_offset(code))
    permuted = _let(
        transform(codes, radix), lambda radices: feistel_permute(symbols, radices, key)
    )
    local_part = zip_with(
        characters,
        zip_with(permuted, codes, lambda symbol, code: symbol + class_offset(code)),
        decode_character,
    )
    return concat_ws("@", array_join(local_part, ""), substring_index(value, "@", -1))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark has no subexpression elimination in array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<long>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return array_join(
        zip_with(
            split(value, r"\d"),
            digits,
            lambda segment, digit: concat_ws("", segment, digit),
        ),
        "",
    )


def _permute_digits(digits: Column, key: Column) -> Column:
    return feistel_permute(digits, array_repeat(lit(10), size(digits)), key)


def _luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit. From the right, every other digit is doubled and reduced to its digit sum."""
    doubled_digit_sums = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(payload),
        lambda digit, i: when(
            i % 2 == 0, get(doubled_digit_sums, digit.cast("int"))
        ).otherwise(digit),
    )
    return pmod(
        -aggregate(terms, lit(0).cast("long"), lambda total, term: total + term), 10
    )


PII_FORMATS = {
    "email": PiiFormat(
        r"\w[\w.%+-]{0,63}+@[A-Za-z0-9][A-Za-z0-9.-]{0,250}\.[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20\d{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": PiiFormat(
        r"\d{13,19}|\d{4}(?:[\x20-]\d{4}){3}|\d{4}[\x20-]\d{6}[\x20-]\d{5}", _card
    ),
    "ip_address": PiiFormat(r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    "social_security": PiiFormat(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "date": PiiFormat(
        r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}", _pseudonymize_date
    ),
    "phone": PiiFormat(
        r"(?:\+?1[\x20.-]?)?(?:\(\d{3}\)\x20?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+1(?:[\x20()-]{0,2}\d){10}"
        r"|\+[2-9](?:[\x20()-]{0,2}\d){9,14}",
        _pseudonymize_phone,
    ),
}

"""Column expressions for matching, extracting and formatting text."""

import operator
import re
import unicodedata
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    translate,
    trim,
    when,
)

from retentia.functions.numbers import round_half_even

# Lowercase accented Latin letters and their unaccented equivalents.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x180))
    if not unicodedata.is_normalized("NFD", letter)
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether ``text`` contains any of ``keywords``, or null for null input."""
    return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))


def equals_any_trimmed(text: Column, values: Iterable[str]) -> Column:
    """Return whether ``text`` equals any of ``values``, ignoring leading and trailing Unicode whitespace."""
    alternatives = "|".join(map(re.escape, values))
    return text.rlike(
        rf"\A\p{{IsWhite_Space}}*(?:{alternatives})\p{{IsWhite_Space}}*\z"
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase ``text``, strip accents (precomposed or combining), and trim and collapse whitespace."""
    unaccented = translate(
        regexp_replace(lower(text), r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )
    return trim(regexp_replace(unaccented, r"\p{IsWhite_Space}+", " "))


def extract_first_number(text: Column | str) -> Column:
    """Extract the first run of ASCII digits as a double, ignoring any unit suffix. Return null if there is none."""
    return regexp_substr(text, lit("[0-9]+")).cast("double")


def null_to_label(text: Column | str, label: str) -> Column:
    """Replace null with ``label``."""
    return coalesce(text, lit(label))


def format_fixed_point(
    value: Column, digits: int, prefix: str = "", suffix: str = ""
) -> Column:
    """Format ``value`` to ``digits`` decimal places with a locale-independent decimal point, preserving nulls."""
    formatted = format_string(
        f"%s%.{digits}f%s", lit(prefix), round_half_even(value, digits), lit(suffix)
    )
    return when(value.isNotNull(), formatted)

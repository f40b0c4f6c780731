"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    get,
    lit,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

FEISTEL_ROUNDS = 10


def feistel_permute(symbols: Column, radices: Column, key: Column) -> Column:
    """Apply the permutation for ``key`` to an array of ``symbols``, each less than its entry in ``radices``.

    Uses an alternating Feistel network whose halves are the even and odd positions. Each round adds a
    keyed SHA-256 of one half to the other, element-wise and modulo the radix. Every round is invertible,
    so the mapping is a bijection on exactly the given radices and needs no cycle walking.
    """

    def apply_round(state: Column, round_number: Column) -> Column:
        other_half = F.filter(
            state, lambda _, position: (position + round_number) % 2 == 1
        ).cast("string")

        def shift_symbol(symbol: Column, position: Column) -> Column:
            digest = sha2(
                concat_ws(
                    "|", key, round_number, position, radices.cast("string"), other_half
                ),
                256,
            )
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            return when(
                (position + round_number) % 2 == 0,
                (symbol + shift) % get(radices, position),
            ).otherwise(symbol)

        return transform(state, shift_symbol)

    return aggregate(
        sequence(lit(1), lit(FEISTEL_ROUNDS)), symbols.cast("array<long>"), apply_round
    )

"""Filter documents by a table of ids, avoiding a shuffle of their text where possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, struct

from retentia.functions.columns import column
from retentia.operators.joins import broadcast_or_salted_join
from retentia.runtime import store

_WORD_INDEX_EXPR = "shiftright(bigint(doc_id), 6) AS word"
_BIT_MASK_EXPR = "shiftleft(1L, int(bigint(doc_id) & 63)) AS bit"


class IdSet:
    """A set of ``doc_id`` values, stored as a sparse bitmap with 64 consecutive ids per row.

    Sequentially assigned ids pack into few rows regardless of how many are selected, so the set stays
    small enough to broadcast for much larger corpora than a plain id list would. If it is too large to
    broadcast, filtering shuffles the rows once. Null is never a member.
    """

    def __init__(self, ids: DataFrame):
        bit_masks = ids.filter(col("doc_id").isNotNull()).selectExpr(
            _WORD_INDEX_EXPR, _BIT_MASK_EXPR
        )
        self._words = store(bit_masks.groupBy("word").agg(bit_or("bit").alias("bits")))

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``doc_id`` is in the set, with all columns."""
        return self._beside_bits(df).filter("(bits & bit) != 0").select("row.*")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``doc_id`` is not in the set, with all columns."""
        return (
            self._beside_bits(df).filter("coalesce(bits & bit, 0) = 0").select("row.*")
        )

    def _beside_bits(self, df: DataFrame) -> DataFrame:
        keyed = df.select(
            expr(_WORD_INDEX_EXPR),
            expr(_BIT_MASK_EXPR),
            struct(*map(column, df.columns)).alias("row"),
        )
        return broadcast_or_salted_join(keyed, self._words, ["word"])

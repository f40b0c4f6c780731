"""Synthetic corpora and shared test helpers."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from retentia.runtime import create_local_dataframe

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row",
    "key",
    "count",
    "size",
    "start",
    "length",
    "score",
    "label",
    "kept",
    "keep_id",
    "a.b",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a deterministic text of synthetic words."""
    rng = random.Random(seed)
    syllables = ["ka", "to", "mi", "ne", "su", "ra", "vé", "do", "pu", "ge"]
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "It's  two  blanks,\n\n a\ttab. And a last blank "),
    (5, "naïve ΟΔΟΣ 😀 日本語  x   y 　z a ́b \x00 \x85 İ\x1c."),
    (6, "a spelled <|endoftext|> token, 12345 and 'll 's"),
    (7, generate_text(7, 30_000)),
    (8, "x" * 20_000),
    (9, "a repeated row"),
    (9, "a repeated row"),
    (-3, "ends in blanks  "),
    (None, "a row without an id"),
]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus null columns that expose column name collisions."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit(None).cast("string")))


def encode_with_tokenizers(
    tokenizer_json: bytes, texts: list[str | None], end_id: int
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append ``end_id``."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)

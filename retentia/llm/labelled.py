"""Fold assignment and bounded sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from retentia.llm.batches import text_or_empty
from retentia.runtime import store


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` ids, sampled by hash from ``labels`` (``doc_id``, ``label``).

    Labels other than 0 and 1 are ignored. Duplicate texts are collapsed into one row,
    labelled 1 if any of the duplicates is.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = documents.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    return store(texts.groupBy("text").agg(F.max("label").alias("label")))

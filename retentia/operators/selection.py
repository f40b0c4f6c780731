"""Select subsets of contracts and filter their history tables to match."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_or,
    broadcast,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from retentia.operators.joins import (
    is_broadcastable,
    broadcast_or_salted_join,
    union_tables,
)
from retentia.operators.ordering import with_running_totals, with_rank
from retentia.runtime import (
    create_local_dataframe,
    materialize,
    get_shuffle_partitions,
    store,
)

CONTRACT_KIND = "contract"
DOCUMENT_KIND = "document"

# Lists up to this size are inlined in an IN filter, which allows predicate pushdown and data skipping.
MAX_INLINE_VALUES = 1_000

# Limits up to this size are applied in a single task. Larger limits use distributed ranking.
MAX_SINGLE_PARTITION_ROWS = 10_000

NUM_KEY_RANGES = 32


def preview_order() -> list[Column]:
    """Return the preview sort order: contract ID, then contract value with nulls last."""
    return [asc("contract_id"), asc_nulls_last("contract_value")]


def get_first_rows(contracts: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows in preview order, or all rows if ``limit`` is 0 or None."""
    if not limit:
        return contracts
    if limit <= MAX_SINGLE_PARTITION_ROWS:
        return contracts.orderBy(*preview_order()).limit(limit)
    # Find the cutoff from the ID column alone, so full rows are sorted only up to that ID.
    running_counts_df = with_running_totals(
        contracts.groupBy("contract_id").count(), [], ["contract_id"], ["count"]
    )
    cutoff_id = (
        running_counts_df.filter(col("count_through") - col("count") < limit)
        .agg(F.max("contract_id"))
        .first()[0]
    )
    ranked_df = with_rank(
        contracts.filter(col("contract_id") <= lit(cutoff_id)),
        [],
        preview_order(),
        "_rank",
    )
    return ranked_df.filter(col("_rank") <= limit).drop("_rank")


def filter_by_ids_and_documents(
    contracts: DataFrame, contract_ids: Sequence[str], documents: Sequence[str]
) -> DataFrame:
    """Return rows that match both ``contract_ids`` and ``documents``. An empty list applies no filter."""
    for key, values in (("contract_id", contract_ids), ("customer_doc", documents)):
        if len(values) > MAX_INLINE_VALUES:
            values_df = create_local_dataframe(
                contracts.sparkSession, zip(values), f"{key} string"
            )
            contracts = contracts.join(values_df, key, "left_semi")
        elif values:
            contracts = contracts.filter(col(key).isin(*values))
    return contracts


def filter_by_key_lists(contracts: DataFrame, key_lists: DataFrame) -> DataFrame:
    """For each ``list_name``, return the contract rows that match both its contract and document entries.

    A list with no entries of one kind is not filtered on that kind. Each list is first matched with
    an equi-join on one of its key columns; only a list with neither kind selects all contracts.
    """
    is_id = col("kind") == CONTRACT_KIND
    is_document = col("kind") == DOCUMENT_KIND
    kind_flags = [
        bool_or(is_id).alias("has_ids"),
        bool_or(is_document).alias("has_documents"),
    ]
    lists_df = materialize(key_lists.groupBy("list_name").agg(*kind_flags))
    entries_df = materialize(
        broadcast_or_salted_join(key_lists.distinct(), lists_df, ["list_name"])
    )
    ids_df = entries_df.filter(is_id).selectExpr(
        "list_name", "entry AS contract_id", "has_documents"
    )
    documents_df = entries_df.filter(is_document).selectExpr(
        "list_name", "entry AS customer_doc", "has_ids"
    )

    id_matches_df = store(
        broadcast_or_salted_join(contracts, ids_df, ["contract_id"], "inner")
    )
    matched_dfs = [
        broadcast_or_salted_join(
            id_matches_df, documents_df, ["customer_doc", "list_name"]
        ).filter("has_ids OR NOT has_documents"),
        broadcast_or_salted_join(
            contracts, documents_df.filter("NOT has_ids"), ["customer_doc"], "inner"
        ),
    ]
    unfiltered_lists_df = lists_df.filter("NOT (has_ids OR has_documents)").select(
        "list_name"
    )
    if not unfiltered_lists_df.isEmpty():
        matched_dfs.append(_replicate_per_list(contracts, unfiltered_lists_df))
    return union_tables(matched_dfs).drop("has_ids", "has_documents")


def prefilter_histories(
    selected_df: DataFrame, *history_dfs: DataFrame
) -> list[DataFrame]:
    """Filter history tables to the selected contracts during the scan, using a broadcast semi join.

    If the selection is too large to broadcast, the tables are returned unfiltered and the
    downstream join drops the other contracts.
    """
    ids_df = selected_df.select("contract_id")
    if not is_broadcastable(ids_df):
        return list(history_dfs)
    return [
        history_df.join(broadcast(ids_df), "contract_id", "left_semi")
        for history_df in history_dfs
    ]


def rows_with_keys(stored: DataFrame, keys: DataFrame, position: Column) -> DataFrame:
    """Semi join ``stored`` to ``keys`` on all key columns, using range filters for data skipping.

    ``stored`` must be sorted by the first key column, and ``position`` is that column as a number.
    The key range is split into equal-width buckets and only the min-max range of each is read, so
    one old key among recent ones does not force a scan of everything in between.
    """
    sort_key = col(keys.columns[0])
    min_position, max_position = keys.agg(F.min(position), F.max(position)).first()
    bucket = floor(
        (position.cast("double") - lit(min_position))
        * NUM_KEY_RANGES
        / float((max_position or 0) - (min_position or 0) + 1)
    )
    key_ranges = keys.groupBy(bucket).agg(F.min(sort_key), F.max(sort_key)).collect()
    in_key_range = reduce(
        operator.or_,
        (sort_key.between(lower, upper) for _, lower, upper in key_ranges),
        lit(False),
    )
    return broadcast_or_salted_join(
        stored.filter(in_key_range), keys, keys.columns, "left_semi"
    ).select(stored.columns)


def _replicate_per_list(contracts: DataFrame, lists_df: DataFrame) -> DataFrame:
    """Cross join contracts with ``lists_df`` by salting the contracts and replicating the list names per salt value."""
    num_salts = get_shuffle_partitions(contracts.sparkSession)
    salted_df = contracts.withColumn(
        "_share", pmod(F.hash("contract_id", spark_partition_id()), lit(num_salts))
    )
    replicated_df = lists_df.withColumn(
        "_share", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, "_share").drop("_share")

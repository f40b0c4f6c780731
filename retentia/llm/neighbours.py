"""Approximate nearest neighbour search by cosine similarity over balanced posting lists (Chen et al., SPANN, 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are replicated
to a few more lists. A query searches a graph for nearby centroids, prunes those beyond a multiple of
the nearest centroid's distance, and is scored exactly against the vectors in the remaining lists.

Inputs need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id is null
or its vector is null, is all zeros, differs from the most common dimension, or has a null or non-finite
value. Duplicate ids are deduplicated by keeping the lexicographically largest vector. Ties are broken
by the smaller id, and empty input produces empty output.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from retentia.errors import SettingsError
from retentia.llm.batches import lengths_to_offsets, ship_library
from retentia.llm.centroids import CentroidGraph, fit_centroids, l2_normalize
from retentia.operators.joins import broadcast_or_salted_join
from retentia.operators.ordering import top_n_per_group
from retentia.runtime import store

_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_MIN_SAMPLES_PER_LIST = 16


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a vector index.

    Centroids are fitted on at most ``sample_rows`` vectors, with about one centroid per ``list_size``
    input rows. A vector is replicated to up to ``replicas`` lists within ``replica_ratio`` times its
    nearest centroid distance. Search parameters are tuned to reach ``target_recall`` on the top
    ``neighbours`` results of ``tuning_queries`` rows, using brute-force search as ground truth.
    Each tile compares about ``tile_rows`` queries with as many vectors.
    """

    neighbours: int = 5
    target_recall: float = 0.97
    list_size: int = 128
    replicas: int = 4
    replica_ratio: float = 1.2
    sample_rows: int = 131_072
    tuning_queries: int = 256
    tile_rows: int = 1_024

    def __post_init__(self) -> None:
        counts = (
            self.neighbours,
            self.list_size,
            self.replicas,
            self.sample_rows,
            self.tuning_queries,
            self.tile_rows,
        )
        if min(*counts, self.replica_ratio) < 1 or not 0 <= self.target_recall <= 1:
            raise SettingsError(
                "target_recall must be from 0 to 1, and every other setting of an index at least 1."
            )

    @property
    def contenders(self) -> int:
        """Number of candidates needed for a full top-k result, since one may be the query itself."""
        return self.neighbours + 1


@dataclass(frozen=True)
class VectorIndex:
    """A posting-list index for approximate nearest neighbour search.

    ``postings`` holds each vector and its assigned ``lists``. A search probes up to ``probes`` lists
    within ``prune_ratio`` times the nearest centroid distance.

    A posting is flagged ``is_outranked`` if enough duplicates of its vector have smaller ids to fill any
    top-k result. Skipping these does not change results and keeps the cost linear in the number of duplicates.
    """

    postings: DataFrame
    graph: CentroidGraph
    probes: int
    prune_ratio: float
    settings: IndexSettings

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

        A query never matches its own id. Each list has at least one vector of its own, and a query probes
        enough lists for a full top-k result. To handle skew, a large list is split into pages and its
        queries into blocks, and each (block, page) tile is scored separately.
        """
        ship_library(queries.sparkSession)
        routed_queries = store(
            _clean_vectors(queries, self.graph.centroids.shape[1]).withColumn(
                "lists", self._probed_lists()
            )
        )
        candidates = self.postings.filter("NOT is_outranked").drop("is_outranked")
        exploded_queries, exploded_postings = (
            df.withColumn("list", explode("lists")).drop("lists")
            for df in (routed_queries, candidates)
        )
        n_buckets = ceil(count("*") / self.settings.tile_rows)
        k = self.settings.neighbours
        block_counts = exploded_queries.groupBy("list").agg(n_buckets.alias("block"))
        page_counts = exploded_postings.groupBy("list").agg(n_buckets.alias("page"))
        # Safe to broadcast: one row per list, and the sample size bounds the number of lists.
        bucket_counts = broadcast(store(block_counts.join(page_counts, "list")))

        def group_by_tile(
            df: DataFrame, salt_col: str, replicate_col: str
        ) -> GroupedData:
            salted = df.join(bucket_counts, "list").withColumn(
                salt_col, pmod(xxhash64("vec_id"), salt_col) + 1
            )
            return salted.withColumn(
                replicate_col, explode(sequence(lit(1), replicate_col))
            ).groupBy("list", "block", "page")

        tiles = group_by_tile(exploded_queries, "block", "page").cogroup(
            group_by_tile(exploded_postings, "page", "block")
        )
        return _rank_neighbours(
            tiles.applyInArrow(
                lambda block, page: _top_k_candidates(block, page, k),
                _SEARCH_RESULT_SCHEMA,
            ).distinct(),
            k,
        )

    def recall(self, queries: DataFrame, sample_rows: int = 256) -> float:
        """Estimate recall@k on up to ``sample_rows`` of ``queries``. Return 1 if there are no true neighbours.

        Ground truth comes from a brute-force search over all postings.
        """
        ship_library(queries.sparkSession)
        valid_queries = store(_clean_vectors(queries, self.graph.centroids.shape[1]))
        sampled_queries = _sample_vectors(
            valid_queries, valid_queries.count(), sample_rows
        )
        ground_truth = _brute_force_knn(
            self.postings, sampled_queries, self.settings.neighbours
        )
        retrieved = self.search(
            valid_queries.filter(
                col("vec_id").isin(sampled_queries["vec_id"].to_pylist())
            )
        )
        true_pairs, retrieved_pairs = (
            set(df.select("query_id", "vec_id").collect())
            for df in (ground_truth, retrieved)
        )
        return (
            len(true_pairs & retrieved_pairs) / len(true_pairs) if true_pairs else 1.0
        )

    def _probed_lists(self) -> Column:
        broadcast_graph = self.postings.sparkSession.sparkContext.broadcast(self.graph)
        min_probes = self.settings.contenders
        max_probes = self.probes
        prune_ratio = self.prune_ratio

        def select_lists(query: np.ndarray) -> np.ndarray:
            list_ids, distances = broadcast_graph.value.search(query, max_probes)
            return list_ids[
                : max(
                    np.count_nonzero(distances <= prune_ratio * distances[0]),
                    min_probes,
                )
            ]

        @arrow_udf("array<long>")
        def select_lists_udf(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                [select_lists(query) for query in l2_normalize(_to_matrix(embeddings))],
                pa.list_(pa.int64()),
            )

        return select_lists_udf("embedding")


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index all valid rows of ``embeddings``. Only the bounded sample and tuning rows are collected to the driver."""
    spark = embeddings.sparkSession
    ship_library(spark)
    length_counts = (
        embeddings.groupBy(size("embedding").alias("length"))
        .count()
        .filter("length > 0")
    )
    dimensions = next(
        (
            row["length"]
            for row in length_counts.orderBy(desc("count"), "length").take(1)
        ),
        1,
    )
    vectors = store(_clean_vectors(embeddings, dimensions))
    n_vectors = vectors.count()
    sample = _sample_vectors(vectors, n_vectors, settings.sample_rows)
    n_lists = max(
        min(
            math.ceil(n_vectors / settings.list_size),
            len(sample) // _MIN_SAMPLES_PER_LIST,
        ),
        1,
    )
    graph = fit_centroids(
        l2_normalize(
            _to_matrix(sample["embedding"]) if n_vectors else np.ones((1, dimensions))
        ),
        n_lists,
    )
    broadcast_graph = spark.sparkContext.broadcast(graph)

    @arrow_udf("array<long>")
    def assign_lists_udf(batch: pa.Array) -> pa.Array:
        list_ids = broadcast_graph.value.lists_for(
            l2_normalize(_to_matrix(batch)), settings.replicas, settings.replica_ratio
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets((list_ids >= 0).sum(axis=1)), list_ids[list_ids >= 0]
        )

    probes, prune_ratio = _tune_search_params(
        vectors, sample[: settings.tuning_queries], graph, settings
    )
    postings = _with_outranked_flag(vectors, settings.contenders).withColumn(
        "lists", assign_lists_udf("embedding")
    )
    return VectorIndex(store(postings), graph, probes, prune_ratio, settings)


def _clean_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_valid = (
        col("vec_id").isNotNull()
        & (size("embedding") == dimensions)
        & (squared_norm > 0)
        & (squared_norm < math.inf)
    )
    valid_df = df.filter(is_valid).select(col("vec_id").cast("long"), "embedding")
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _with_outranked_flag(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Add ``is_outranked``, which flags duplicates of a vector beyond the ``max_copies`` smallest ids.

    Only vectors with a frequent hash are ranked, and each task emits only its local top rows.
    """
    hashed = vectors.withColumn("hash", xxhash64("embedding"))
    dedup_keys = ["hash", "embedding"]
    frequent_hashes = store(
        hashed.groupBy("hash").count().filter(col("count") > max_copies).select("hash")
    )
    duplicate_candidates = broadcast_or_salted_join(
        hashed, frequent_hashes, ["hash"], "left_semi"
    )
    cutoffs = top_n_per_group(
        duplicate_candidates, dedup_keys, ["vec_id"], max_copies
    ).filter(col("place") == max_copies)
    with_cutoff = broadcast_or_salted_join(
        hashed,
        store(cutoffs.select(*dedup_keys, col("vec_id").alias("last_id"))),
        dedup_keys,
    )
    return with_cutoff.selectExpr(
        "vec_id", "embedding", "coalesce(vec_id > last_id, false) AS is_outranked"
    )


def _sample_vectors(vectors: DataFrame, n_vectors: int, max_rows: int) -> pa.Table:
    """Collect a deterministic hash-based sample of at most ``max_rows`` rows, filtering on the executors first."""
    hash_bucket = pmod(xxhash64("vec_id"), lit(max(n_vectors, 1))).alias("lot")
    sample = vectors.select("*", hash_bucket).filter(col("lot") < max_rows).toArrow()
    return sample.sort_by([("lot", "ascending"), ("vec_id", "ascending")])[:max_rows]


def _tune_search_params(
    vectors: DataFrame, queries: pa.Table, graph: CentroidGraph, settings: IndexSettings
) -> tuple[int, float]:
    """Return the probe count and prune ratio, giving each half of the allowed recall loss."""
    if len(graph.centroids) <= settings.contenders:
        return settings.contenders, math.inf
    # take() copies the rows, so the rest of the sample is not serialized along with the slice.
    tuning_queries = queries.take(np.arange(len(queries)))
    true_neighbours = vectors.join(
        broadcast(_brute_force_knn(vectors, tuning_queries, settings.neighbours)),
        "vec_id",
    ).toArrow()
    list_assignments = graph.lists_for(
        l2_normalize(_to_matrix(true_neighbours["embedding"])),
        settings.replicas,
        settings.replica_ratio,
    )
    probe_ranks, distance_ratios = [], []
    for query_id, query in zip(
        tuning_queries["vec_id"].to_numpy(),
        l2_normalize(_to_matrix(tuning_queries["embedding"])),
        strict=True,
    ):
        list_ids, distances = graph.search(query, len(graph.centroids))
        for neighbour_lists in list_assignments[
            true_neighbours["query_id"].to_numpy() == query_id
        ]:
            probe_ranks.append(np.isin(list_ids, neighbour_lists).argmax())
            distance_ratios.append(distances[probe_ranks[-1]] / distances[0])
    rank_cutoff, prune_ratio = np.quantile(
        [probe_ranks, distance_ratios],
        (1 + settings.target_recall) / 2,
        axis=1,
        method="higher",
    )
    return max(int(rank_cutoff) + 1, settings.contenders), float(prune_ratio)


def _brute_force_knn(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact ``k`` nearest neighbours. ``queries`` is shipped in the task closure, so it must be small."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_candidates(queries, pa.table(batch), k).to_batches()

    return _rank_neighbours(
        vectors.select("vec_id", "embedding").mapInArrow(
            search_partition, _SEARCH_RESULT_SCHEMA
        ),
        k,
    )


def _top_k_candidates(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates for each query by cosine similarity.

    Candidates are selected with a matrix product over deduplicated vectors, so duplicates tie exactly.
    Scores are then recomputed per pair so that they are identical across tiles.
    """
    if not len(queries) or not len(candidates):
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["embedding"])
    candidate_matrix = _to_matrix(candidates["embedding"])
    unique_vectors, inverse_idx = np.unique(
        candidate_matrix.view(f"V{candidate_matrix[0].nbytes}").ravel(),
        return_inverse=True,
    )
    similarities = (
        l2_normalize(query_matrix)
        @ l2_normalize(
            unique_vectors.view(np.float64).reshape(len(unique_vectors), -1)
        ).T
    )[:, inverse_idx]
    similarities[query_ids[:, None] == vec_ids] = -np.inf

    row_idx = np.arange(len(query_matrix))
    top_pairs = []
    for _ in range(k):
        best_idx = similarities.argmax(axis=1)
        top_pairs.append(
            np.stack([row_idx, best_idx])[
                :, np.isfinite(similarities[row_idx, best_idx])
            ]
        )
        similarities[row_idx, best_idx] = -np.inf
    query_idx, candidate_idx = np.hstack(top_pairs)
    norms = np.linalg.norm(query_matrix[query_idx], axis=1) * np.linalg.norm(
        candidate_matrix[candidate_idx], axis=1
    )
    scores = (query_matrix[query_idx] * candidate_matrix[candidate_idx]).sum(
        axis=1
    ) / norms
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[candidate_idx],
            "score": scores,
        }
    )


def _rank_neighbours(scored_pairs: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(scored_pairs, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(len(combined), -1)

"""Silhouette scores (Rousseeuw 1987) for weighted feature combinations with cluster labels.

``points`` always has the feature columns, ``cluster_id`` and ``weight``, with one row per distinct
combination and cluster. Each function sums the distances from a point to each cluster and returns
one row per cluster: ``contracts``, ``cluster_silhouette`` and ``overall_silhouette``. Both scores
are null when there are fewer than two clusters.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, expr, get, lit
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from retentia.functions.columns import column, nested_literal, quoted
from retentia.functions.kernels import weighted_distance_sums
from retentia.functions.numbers import hashed_uniform, window_total
from retentia.operators.encoding import fit_dictionary
from retentia.operators.frequencies import value_counts
from retentia.operators.joins import join_column_lookups
from retentia.operators.kmodes.model import RUN_COLUMN, to_run_indexed_list
from retentia.runtime import materialize

# Each task compares one block of points with another. The block size is reduced only to use idle cores.
BLOCK_SIZE, MIN_BLOCK_SIZE = 25_000, 2_000

# Target sample size for estimates, and the minimum per cluster. Silhouette scores lie in [-1, 1],
# so the standard error is at most 0.007 overall and 0.02 per cluster.
SAMPLED_ROWS = 20_000
MIN_SAMPLED_ROWS_PER_CLUSTER = 2_500

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}

ClusterSizes = Mapping[int, Mapping[int, int]]


def mismatch_silhouette(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact silhouette scores in linear time using Hamming distance (number of differing features).

    A point's total distance to a cluster is derived from how many of the cluster's rows match each
    of its feature values. If a run column is present, each run is scored independently.
    """
    if RUN_COLUMN not in points.columns:
        return mismatch_silhouette(
            points.withColumn(RUN_COLUMN, lit(0)), features
        ).drop(RUN_COLUMN)
    counts_df = materialize(
        value_counts(points, features, [RUN_COLUMN, "cluster_id"], "weight")
    )
    sizes = _collect_cluster_sizes(counts_df.filter(col("column_name") == features[0]))
    category_counts_df = counts_df.groupBy(RUN_COLUMN, "column_name", "category").agg(
        expr(
            "map_from_entries(collect_list(struct(cluster_id, weight))) AS per_cluster"
        )
    )
    match_counts_df = _with_cluster_arrays(category_counts_df, sizes).selectExpr(
        RUN_COLUMN,
        "column_name",
        "category",
        "transform(_ids, id -> coalesce(per_cluster[id], 0)) AS sharing",
    )
    joined_df = join_column_lookups(
        points,
        materialize(match_counts_df),
        {name: column(name) for name in features},
        "_sharing",
        [RUN_COLUMN],
    )
    match_count_sql = " + ".join(f"{quoted(name + '_sharing')}[i]" for name in features)
    distance_sums = expr(
        f"transform(_sizes, (members, i) -> {len(features)} * members - ({match_count_sql}))"
    )
    distance_sums_df = _with_cluster_arrays(joined_df, sizes).select(
        RUN_COLUMN, "cluster_id", "weight", distance_sums.alias("sums")
    )
    return _compute_silhouettes(distance_sums_df, sizes)


def euclidean_silhouette(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact silhouette scores using Euclidean distance on alphabetically label-encoded features.

    The cost is quadratic in the number of distinct combinations, not the number of rows. Beyond a
    few million combinations, use ``estimate_euclidean_silhouette``.
    """
    encoded_df = _encode_points(points, features)
    sizes = _collect_cluster_sizes(encoded_df)
    return _compute_silhouettes(
        _sum_euclidean_distances(encoded_df, encoded_df, list(sizes[0])), sizes
    ).drop(RUN_COLUMN)


def estimate_euclidean_silhouette(
    points: DataFrame, features: Sequence[str], seed: int = 42
) -> DataFrame:
    """Estimate ``euclidean_silhouette`` in linear time from the exact scores of a stratified sample.

    Each cluster is sampled by hash with probability proportional to weight, and every sampled point
    is compared with all points. Small clusters are included in full, so their scores are exact.
    """
    encoded_df = _encode_points(points, features)
    sizes = _collect_cluster_sizes(encoded_df)
    sample_rate_sql = f"greatest({SAMPLED_ROWS} / {max(1, sum(sizes[0].values()))}, {MIN_SAMPLED_ROWS_PER_CLUSTER} / _sizes[_own])"
    probabilities_df = _with_own_cluster_index(encoded_df, sizes).withColumn(
        "chance", expr(f"least(1, weight * {sample_rate_sql})")
    )
    sample_df = probabilities_df.filter(hashed_uniform(seed, "codes") < col("chance"))
    anchors_df = sample_df.selectExpr(
        "codes", "cluster_id", "weight / chance AS weight"
    )
    return _compute_silhouettes(
        _sum_euclidean_distances(anchors_df, encoded_df, list(sizes[0])), sizes
    ).drop(RUN_COLUMN)


def _encode_points(points: DataFrame, features: Sequence[str]) -> DataFrame:
    encoded_df = fit_dictionary(points, features, "label").encode(points)
    codes = array(*(quoted(f"{feature}_code") for feature in features))
    return materialize(
        encoded_df.select(
            lit(0).alias(RUN_COLUMN), codes.alias("codes"), "cluster_id", "weight"
        )
    )


def _sum_euclidean_distances(
    anchors_df: DataFrame, points: DataFrame, cluster_ids: Sequence[int]
) -> DataFrame:
    """Sum the weighted distances from each anchor (a point being scored) to the points of each cluster.

    Each task processes one tile of the distance matrix and returns one row per anchor, so point
    pairs are never materialized as rows.
    """

    def sum_tile_distances(tile: pa.Table) -> pa.Table:
        codes = (
            tile["codes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
            .astype(float)
        )
        is_anchor, labels, weights = (
            tile[name].to_numpy() for name in ("is_anchor", "cluster_id", "weight")
        )
        cluster_masks = [
            ~is_anchor & (labels == cluster_id) for cluster_id in cluster_ids
        ]
        sums = np.column_stack(
            [
                weighted_distance_sums(codes[is_anchor], codes[mask], weights[mask])
                for mask in cluster_masks
            ]
        )
        offsets = np.arange(len(sums) + 1, dtype=np.int32) * len(cluster_ids)
        anchor_table = tile.filter(tile["is_anchor"]).select(keys)
        return anchor_table.append_column(
            "sums", pa.ListArray.from_arrays(offsets, sums.ravel())
        )

    keys = ["codes", "cluster_id", "weight"]
    tiles_df = _partition_into_tiles(anchors_df, points)
    schema = StructType(
        [
            *(tiles_df.schema[key] for key in keys),
            StructField("sums", ArrayType(DoubleType())),
        ]
    )
    totals = array(
        *(F.sum(get("sums", index)) for index in range(len(cluster_ids)))
    ).cast("array<double>")
    partial_sums_df = tiles_df.groupBy("tile").applyInArrow(sum_tile_distances, schema)
    return (
        partial_sums_df.groupBy(*keys)
        .agg(totals.alias("sums"))
        .withColumn(RUN_COLUMN, lit(0))
    )


def _partition_into_tiles(anchors_df: DataFrame, points: DataFrame) -> DataFrame:
    """Split anchors and points into blocks and put each ``tile`` (anchor block, point block) in its own partition."""
    num_anchors = anchors_df.count()
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    point_counts = dict(sorted(points.groupBy("cluster_id").count().collect()))
    num_point_blocks = max(1, math.ceil(sum(point_counts.values()) / BLOCK_SIZE))
    blocks_for_parallelism = min(
        num_cores // num_point_blocks, num_anchors // MIN_BLOCK_SIZE
    )
    num_anchor_blocks = max(
        1, math.ceil(num_anchors / BLOCK_SIZE), blocks_for_parallelism
    )
    num_tiles = num_anchor_blocks * num_point_blocks
    code_type = _narrowest_code_type(points)

    def replicate_to_tiles(
        df: DataFrame, is_anchor: bool, tile_ids_sql: str
    ) -> DataFrame:
        select_exprs = (
            f"CAST(codes AS array<{code_type}>) AS codes",
            "cluster_id",
            "double(weight) AS weight",
        )
        return df.selectExpr(
            *select_exprs,
            f"{is_anchor} AS is_anchor",
            f"explode({tile_ids_sql}) AS tile",
        )

    first_tile_sql = f"pmod(hash(codes), {num_anchor_blocks}) * {num_point_blocks}"
    anchor_tiles_df = replicate_to_tiles(
        anchors_df,
        True,
        f"sequence({first_tile_sql}, {first_tile_sql} + {num_point_blocks - 1})",
    )
    point_blocks_df = _with_block_id(points, point_counts, num_point_blocks)
    point_tiles_df = replicate_to_tiles(
        point_blocks_df, False, f"sequence(block, {num_tiles - 1}, {num_point_blocks})"
    )
    return anchor_tiles_df.unionByName(point_tiles_df).repartitionById(
        num_tiles, "tile"
    )


def _narrowest_code_type(points: DataFrame) -> str:
    """Return the smallest integer type that fits every code, since codes are most of the data copied to each tile."""
    max_code = points.agg(F.max(array_max("codes"))).first()[0] or 0
    return next(
        name for name, bits in _INTEGER_BITS.items() if max_code.bit_length() < bits
    )


def _with_block_id(
    points: DataFrame, point_counts: Mapping[int, int], num_blocks: int
) -> DataFrame:
    """Range-partition points by cluster into ``num_blocks`` similarly sized blocks, using per-cluster ``point_counts``.

    Each block then holds few clusters, so most of the sums its tiles return are zeros, which compress
    well in the shuffle. A large cluster is distributed across several blocks by hash.
    """
    offsets = nested_literal(
        list(accumulate(point_counts.values(), initial=0)), "array<bigint>"
    )
    position = get(offsets, "_own") + expr("pmod(xxhash64(codes), _sizes[_own])")
    positioned_df = _with_own_cluster_index(points, {0: point_counts}).withColumn(
        "place", position
    )
    return positioned_df.withColumn(
        "block",
        expr(f"int(place * {num_blocks} div {max(1, sum(point_counts.values()))})"),
    )


def _collect_cluster_sizes(df: DataFrame) -> ClusterSizes:
    sizes = defaultdict(dict)
    for run, cluster_id, size in sorted(
        df.groupBy(RUN_COLUMN, "cluster_id").sum("weight").collect()
    ):
        sizes[run][cluster_id] = size
    return sizes


def _with_cluster_arrays(df: DataFrame, sizes: ClusterSizes) -> DataFrame:
    """Add arrays of the run's cluster IDs and sizes, in the same order as the distance sum arrays."""
    arrays = {
        "_ids": {run: list(run_sizes) for run, run_sizes in sizes.items()},
        "_sizes": {run: list(run_sizes.values()) for run, run_sizes in sizes.items()},
    }
    return df.withColumns(
        {
            name: get(
                nested_literal(to_run_indexed_list(values), "array<array<bigint>>"),
                RUN_COLUMN,
            )
            for name, values in arrays.items()
        }
    )


def _with_own_cluster_index(df: DataFrame, sizes: ClusterSizes) -> DataFrame:
    return _with_cluster_arrays(df, sizes).withColumn(
        "_own", expr("int(array_position(_ids, cluster_id)) - 1")
    )


def _compute_silhouettes(distance_sums_df: DataFrame, sizes: ClusterSizes) -> DataFrame:
    mean_distances_df = _with_own_cluster_index(distance_sums_df, sizes).selectExpr(
        RUN_COLUMN,
        "cluster_id",
        "weight",
        "_sizes[_own] AS contracts",
        "try_divide(sums[_own], _sizes[_own] - 1) AS within",
        "array_min(transform(sums, (total, i) -> IF(i = _own, NULL, total / _sizes[i]))) AS nearest",
    )
    score_sql = "IF(nearest IS NULL, NULL, coalesce(try_divide(nearest - within, greatest(within, nearest)), 0))"
    cluster_scores_df = mean_distances_df.groupBy(
        RUN_COLUMN, "cluster_id", "contracts"
    ).agg(expr(f"sum(weight * {score_sql}) / sum(weight) AS cluster_silhouette"))
    overall_score = window_total(
        expr("contracts * cluster_silhouette"), RUN_COLUMN
    ) / window_total("contracts", RUN_COLUMN)
    return cluster_scores_df.withColumn("overall_silhouette", overall_score)

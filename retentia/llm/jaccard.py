"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning (Rong et al., 2017).

Shingles are sorted in a global order that is range-partitioned into fragments, and each document is split
into one segment per fragment. The overlap of a pair is computed per fragment and then summed.

Candidate pairs come from filters with no false negatives: similar sets must share one of their rarest shingles
(prefix filter), have enough shingles after it (positional filter), and have close parity bitmaps (bitmap filter).
"""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    max_by,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from retentia.errors import SettingsError
from retentia.llm.batches import select_id_and_text
from retentia.llm.components import connected_components
from retentia.llm.id_sets import IdSet
from retentia.llm.shingles import PARITY_WORDS, compute_set_digests, find_shared_grams
from retentia.operators.joins import broadcast_or_salted_join, salted_join
from retentia.runtime import store

DOCUMENTS_PER_TILE = 1_000


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings. Sets of ``width``-word shingles match if their Jaccard similarity is at least ``percent`` / 100."""

    width: int = 5
    percent: int = 80
    fragments: int = 8

    def __post_init__(self) -> None:
        if min(self.width, self.percent, self.fragments) < 1 or self.percent > 100:
            raise SettingsError(
                "width and fragments must be positive, and percent must be from 1 to 100."
            )


class JaccardJoin:
    """A similarity self-join of ``documents``. Identical shingle sets are represented by their smallest ``doc_id``.

    Null or blank text has an empty set and matches nothing, and texts are never truncated.
    Rows that share an id are deduplicated to the lexicographically greatest text, and rows with a null id
    are excluded. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self, documents: DataFrame, settings: JaccardSettings = JaccardSettings()
    ):
        self._percent = settings.percent
        texts = _deduplicate_by_id(documents)
        self.members = _with_representatives(
            store(compute_set_digests(texts, settings.width))
        )
        duplicate_ids = IdSet(self.members.filter("doc_id != representative"))
        representatives = self.members.filter(
            "doc_id = representative AND n_shingles > 0"
        )
        representatives = representatives.withColumn(
            "least_shared", self._least_overlap()
        )
        self._sets = find_shared_grams(
            texts, duplicate_ids, representatives, settings.width
        )
        self._segments = store(_split_into_fragments(self._sets, settings.fragments))

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives: ``doc_id``, the smaller ``other_id``, ``overlap`` and ``similarity``.

        A cluster of n near-duplicates produces O(n^2) pairs. ``classes`` avoids enumerating them.
        """
        prefixes = self._prefixes().withColumns(
            {"component_id": col("doc_id"), "is_outsider": lit(True)}
        )
        return self._verified(self._open_pairs(prefixes))

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of other documents it matches, for each document.

        Documents with identical sets are counted without being paired. Otherwise the cost is the same as ``links``.
        """
        group_sizes = store(
            self.members.filter("n_shingles > 0").groupBy("representative").count()
        )
        directed_edges = store(
            self.links().selectExpr(
                "stack(2, doc_id, other_id, other_id, doc_id) AS (own, representative)"
            )
        )
        neighbour_counts = broadcast_or_salted_join(
            directed_edges, group_sizes, ["representative"]
        ).select("own", "count")
        totals = (
            neighbour_counts.union(
                group_sizes.selectExpr("representative", "count - 1")
            )
            .groupBy("own")
            .agg(F.sum("count"))
        )
        with_counts = broadcast_or_salted_join(
            self.members,
            store(totals.toDF("representative", "n_links")),
            ["representative"],
        )
        return with_counts.selectExpr("doc_id", "coalesce(n_links, 0) AS n_links")

    def classes(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        The first pass compares documents that share a rare shingle with a single hub document, which
        connects a cluster of near-duplicates in linear time. The second pass compares all remaining
        candidates from different components. Only pairs that are already connected are skipped.
        """
        prefixes = self._prefixes()
        centrality = struct(col("largest_partner") / col("n_shingles"), "doc_id")
        hub = max_by(
            struct("doc_id", "n_shingles", "largest_partner"), centrality
        ).alias("other")
        hubs = (
            prefixes.groupBy("gram")
            .agg(hub, count("*").alias("sharers"))
            .filter("sharers > 1")
            .drop("sharers")
        )
        prefixes_with_hub = store(salted_join(prefixes, store(hubs), ["gram"], "inner"))
        hub_pairs = (
            prefixes_with_hub.filter(_passes_length_filter())
            .filter("doc_id != other.doc_id")
            .select("doc_id", "other.doc_id")
        )
        hub_components = connected_components(
            self._verified(hub_pairs).select("doc_id", "other_id")
        )

        labelled = _with_component_id(
            prefixes_with_hub.withColumn("hub_id", col("other.doc_id")),
            "hub_id",
            hub_components,
            "hub_component",
        )
        labelled = _with_component_id(
            labelled, "doc_id", hub_components, "component_id"
        )
        labelled = labelled.selectExpr(
            *prefixes.columns,
            "component_id",
            "component_id != hub_component AS is_outsider",
        )
        cross_edges = _with_component_id(
            self._verified(self._open_pairs(store(labelled))),
            "doc_id",
            hub_components,
            "one",
        )
        merged_components = connected_components(
            _with_component_id(
                cross_edges, "other_id", hub_components, "another"
            ).select("one", "another")
        )

        labelled_members = _with_component_id(
            self.members, "representative", hub_components, "star"
        )
        return _with_component_id(
            labelled_members, "star", merged_components, "component_id"
        ).select("doc_id", "n_shingles", "component_id")

    def _least_overlap(self) -> Column:
        return expr(f"(n_shingles * {self._percent} + 99) div 100")

    def _prefixes(self) -> DataFrame:
        """Return each document's prefix grams, with the largest set size it can match if that is the first shared gram."""
        prefix = F.slice(
            "grams", 1, (size("grams") - self._least_overlap() + 1).cast("int")
        )
        postings = self._sets.select(
            "doc_id", "n_shingles", size("grams").alias("shared"), posexplode(prefix)
        )
        largest_partner = f"bigint(shared - pos) * {100 + self._percent} div {self._percent} - n_shingles"
        return postings.selectExpr(
            "col AS gram",
            "doc_id",
            "n_shingles",
            f"{largest_partner} AS largest_partner",
        )

    def _open_pairs(self, prefixes: DataFrame) -> DataFrame:
        """Generate candidate pairs with a tiled join of ``is_outsider`` rows to other components' documents on ``gram``."""
        gram_stats = prefixes.groupBy("gram").agg(
            ceil(count("*") / DOCUMENTS_PER_TILE).alias("tiles"),
            F.min("n_shingles").alias("smallest"),
            F.max("is_outsider").alias("is_open"),
        )
        bitmaps = self._sets.selectExpr(
            "doc_id", "n_shingles - size(grams) AS unshared", "parities"
        )
        postings = salted_join(
            prefixes,
            store(gram_stats.filter("is_open").drop("is_open")),
            ["gram"],
            "inner",
        )
        candidates = store(
            postings.filter("largest_partner >= smallest")
            .drop("smallest")
            .join(bitmaps, "doc_id")
        )

        probe_side = candidates.filter("is_outsider").withColumn(
            "tile", explode(sequence(lit(1), "tiles"))
        )
        tile_id = pmod(xxhash64("doc_id"), "tiles") + 1
        index_side = candidates.select(
            "gram", tile_id.alias("tile"), struct(*candidates.columns).alias("other")
        )
        hamming_distances = (
            expr(f"bit_count(parities[{word}] ^ other.parities[{word}])")
            for word in range(PARITY_WORDS)
        )
        min_difference = reduce(
            operator.add, hamming_distances, expr("unshared + other.unshared")
        )
        max_scaled_difference = (100 - self._percent) * expr(
            "n_shingles + other.n_shingles"
        )
        return (
            probe_side.join(index_side, ["gram", "tile"])
            .filter("if(other.is_outsider, component_id > other.component_id, true)")
            .filter(
                _passes_length_filter()
                & ((100 + self._percent) * min_difference <= max_scaled_difference)
            )
            .select("doc_id", "other.doc_id")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the pairs whose summed per-fragment overlap meets the threshold. The join is salted to handle hub skew."""
        pairs = store(candidates.toDF("doc_id", "other_id").distinct())
        left_segments = pairs.join(self._segments, "doc_id")
        right_segments = self._segments.toDF(
            "other_id", "other_shingles", "fragment", "other_grams"
        )
        segment_pairs = salted_join(
            left_segments, right_segments, ["other_id", "fragment"], "inner"
        )
        overlaps = segment_pairs.groupBy(
            "doc_id", "other_id", expr("n_shingles + other_shingles AS both")
        ).agg(F.sum(size(array_intersect("grams", "other_grams"))).alias("overlap"))
        return overlaps.filter(
            f"100 * overlap >= {self._percent} * (both - overlap)"
        ).selectExpr(
            "doc_id", "other_id", "overlap", "overlap / (both - overlap) AS similarity"
        )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the rows with the smallest id in each component, with all columns. Rows with a null id or no words are kept."""
    return IdSet(
        JaccardJoin(documents, settings).classes().filter("doc_id != component_id")
    ).others(documents)


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    texts = select_id_and_text(documents).filter(col("doc_id").isNotNull())
    duplicate_ids = store(
        texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return texts
    deduplicated = (
        broadcast_or_salted_join(texts, duplicate_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text"))
    )
    return broadcast_or_salted_join(
        texts, duplicate_ids, ["doc_id"], "left_anti"
    ).union(deduplicated)


def _with_representatives(set_digests: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``representative``, the smallest id with the same non-empty set, or its own id."""
    non_empty = set_digests.filter("n_shingles > 0")
    groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    matched = broadcast_or_salted_join(
        set_digests, store(groups.filter("n > 1").drop("n")), ["digest"]
    )
    return store(
        matched.select(
            "doc_id", "n_shingles", coalesce("first", "doc_id").alias("representative")
        )
    )


def _split_into_fragments(shingle_sets: DataFrame, fragments: int) -> DataFrame:
    """Split each document's grams by ``fragment``. Boundaries are quantiles of a sample of one gram per document."""
    sampled_gram = get("grams", pmod(F.hash("doc_id"), size("grams")))
    quantiles = shingle_sets.agg(
        percentile_approx(sampled_gram, [i / fragments for i in range(fragments)])
    ).first()[0]
    boundaries = [0, *sorted(set((quantiles or [])[1:])), 2**63 - 1]

    def grams_in_range(low: int, high: int) -> Column:
        return F.filter("grams", lambda gram: (gram > low) & (gram <= high))

    segments = posexplode(
        array(*(grams_in_range(low, high) for low, high in pairwise(boundaries)))
    )
    return shingle_sets.select(
        "doc_id", "n_shingles", segments.alias("fragment", "grams")
    ).filter(size("grams") > 0)


def _passes_length_filter() -> Column:
    return expr(
        "n_shingles <= other.largest_partner AND other.n_shingles <= largest_partner"
    )


def _with_component_id(
    df: DataFrame, key: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component of the id in column ``key``, defaulting to the id itself."""
    return broadcast_or_salted_join(
        df, components.toDF(key, output_col), [key]
    ).withColumn(output_col, coalesce(output_col, key))

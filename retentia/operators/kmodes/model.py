"""The k-modes model and nearest-mode cluster assignment, without shuffles or Python UDFs."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, get, lit

from retentia.errors import ModelError
from retentia.functions.columns import with_pushdown_barrier, nested_literal, quoted
from retentia.operators.features import MODEL_RULES
from retentia.runtime import create_local_dataframe
from retentia.vocabulary import MISSING

# Identifies the model when several (restarts, folds or versions) are applied in a single pass.
RUN_COLUMN = "_run"
DISTANCES_COLUMN = "_distances"

Mode = tuple[str, ...]


@dataclass(frozen=True)
class SegmentModel:
    """A k-modes model with one mode per cluster, sorted by cluster id. Each mode has one value per feature.

    ``rules`` names the rule set used to derive the features, so that scoring can apply the same rules.
    """

    features: tuple[str, ...]
    cluster_ids: tuple[int, ...] = ()
    modes: tuple[Mode, ...] = ()
    version: str | None = None
    rules: str = MODEL_RULES

    @classmethod
    def numbered(
        cls, features: Sequence[str], modes: Iterable[Sequence[str]]
    ) -> "SegmentModel":
        """Create a model with sequential cluster ids, starting at 0, in the order of ``modes``."""
        modes = tuple(map(tuple, modes))
        return cls(tuple(features), tuple(range(len(modes))), modes)

    def restricted_to(self, features: Iterable[str]) -> "SegmentModel":
        """Return a copy with the same clusters, keeping only the model features listed in ``features``."""
        requested = set(features)
        indices = [i for i, feature in enumerate(self.features) if feature in requested]
        if not indices:
            raise ModelError(
                f"The input has none of the model's features: {', '.join(self.features)}."
            )
        modes = tuple(tuple(mode[i] for i in indices) for mode in self.modes)
        return replace(
            self, features=tuple(self.features[i] for i in indices), modes=modes
        )

    def to_table(
        self, spark: SparkSession, metrics: Mapping[str, Sequence] | None = None
    ) -> DataFrame:
        """Return one row per cluster. ``metrics`` maps extra column definitions (``"name type"``) to their values."""
        metrics = metrics or {}
        schema = [
            "cluster_id bigint",
            *(f"{quoted(feature)} string" for feature in self.features),
            *metrics,
        ]
        rows = zip(self.cluster_ids, self.modes, *metrics.values(), strict=True)
        return create_local_dataframe(
            spark,
            ((cluster_id, *mode, *rest) for cluster_id, mode, *rest in rows),
            ", ".join(schema),
        )

    def to_long_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster and feature, with the mode's value in ``stored_value``."""
        clusters = zip(self.cluster_ids, self.modes)
        rows = [
            (cluster_id, *entry)
            for cluster_id, mode in clusters
            for entry in zip(self.features, mode)
        ]
        return create_local_dataframe(
            spark, rows, "cluster_id bigint, feature string, stored_value string"
        )


def cast_to_categories(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast ``features`` to strings and replace nulls with the ``MISSING`` category."""
    return rows.withColumns(
        {
            name: expr(f"coalesce(string({quoted(name)}), '{MISSING}')")
            for name in features
        }
    )


def assign(rows: DataFrame, model: SegmentModel) -> DataFrame:
    """Add the ``cluster_id`` and Hamming ``distance`` of the nearest mode, breaking ties by lowest id.

    Null and unseen values mismatch every mode. The result is empty if the model has no modes.
    """
    assigned_df = with_nearest_cluster(rows, {0: model}).drop(
        RUN_COLUMN, DISTANCES_COLUMN
    )
    return assigned_df if model.modes else assigned_df.filter("false")


def assign_under_each(rows: DataFrame, models: Sequence[SegmentModel]) -> DataFrame:
    """Assign clusters for all ``models`` in a single pass, returning each row once per ``model_version``."""
    version = get(
        nested_literal([model.version for model in models], "array<string>"), RUN_COLUMN
    )
    assigned_df = with_nearest_cluster(rows, dict(enumerate(models))).withColumn(
        "model_version", version
    )
    return assigned_df.filter("model_version IS NOT NULL").drop(
        RUN_COLUMN, DISTANCES_COLUMN
    )


def with_nearest_cluster(
    rows: DataFrame, models: Mapping[int, SegmentModel]
) -> DataFrame:
    """Apply ``with_distances`` and add the ``cluster_id`` and ``distance`` of the nearest mode."""
    cluster_ids = nested_literal(
        to_run_indexed_list({run: model.cluster_ids for run, model in models.items()}),
        "array<array<bigint>>",
    )
    min_distance = f"array_min({DISTANCES_COLUMN})"
    nearest_id = get(
        get(cluster_ids, RUN_COLUMN),
        expr(f"int(array_position({DISTANCES_COLUMN}, {min_distance})) - 1"),
    )
    return with_distances(rows, models).withColumns(
        {"cluster_id": nearest_id, "distance": expr(f"int({min_distance})")}
    )


def with_distances(rows: DataFrame, models: Mapping[int, SegmentModel]) -> DataFrame:
    """Return each row once per run in ``models``, with an array of Hamming distances to that run's modes.

    Comparing every feature with every mode would generate more code than the JVM can compile. Instead,
    each value is looked up once to get a bit-packed word with one counter per mode, set to 1 where
    the mode has a different value. Summing these words counts the mismatches for many modes at once.
    For the modes (a, x) and (b, x) and the row (a, y), the lookups give [0, 1] and [1, 1], whose sum
    [1, 2] holds both distances. With ten features, a 64-bit word fits fifteen modes.
    """
    features = next(iter(models.values())).features
    modes_by_run = to_run_indexed_list(
        {run: model.modes for run, model in models.items()}
    )
    counter_bits = len(features).bit_length()
    shifts = range(0, 64 - counter_bits, counter_bits)
    chunks_by_run = [
        [
            modes[start : start + len(shifts)]
            for start in range(0, len(modes), len(shifts))
        ]
        for modes in modes_by_run
    ]
    counters = [
        [_pack_mismatch_counters(chunk, shifts) for chunk in chunks]
        for chunks in chunks_by_run
    ]

    def build_sum_sql(maps_sql: str) -> str:
        all_mismatches = sum(1 << shift for shift in shifts)
        return " + ".join(
            f"coalesce(get({maps_sql}, {i})[{quoted(name)}], {all_mismatches})"
            for i, name in enumerate(features)
        )

    def build_unpack_sql(word_sql: str) -> str:
        return (
            "array("
            + ", ".join(
                f"shiftright({word_sql}, {shift}) & {2**counter_bits - 1}"
                for shift in shifts
            )
            + ")"
        )

    if all(len(chunks) <= 1 for chunks in chunks_by_run):
        words_sql = build_sum_sql(f"get(_counters[{RUN_COLUMN}], 0)")
        distances_sql = build_unpack_sql("_words")
    else:
        words_sql = (
            f"transform(_counters[{RUN_COLUMN}], _maps -> {build_sum_sql('_maps')})"
        )
        distances_sql = (
            f"flatten(transform(_words, _word -> {build_unpack_sql('_word')}))"
        )
    run_distances_sql = f"slice({distances_sql}, 1, array({', '.join(str(len(modes)) for modes in modes_by_run)})[{RUN_COLUMN}])"
    return (
        replicate_per_run(rows, models)
        .withColumn(
            "_counters",
            nested_literal(counters, "array<array<array<map<string,bigint>>>>"),
        )
        .withColumn("_words", expr(words_sql))
        .withColumn(DISTANCES_COLUMN, with_pushdown_barrier(expr(run_distances_sql)))
        .drop("_counters", "_words")
    )


def replicate_per_run(rows: DataFrame, runs: Iterable[int]) -> DataFrame:
    """Replicate each row once per run, or filter to ``runs`` if the run column already exists."""
    runs = list(runs)
    if RUN_COLUMN in rows.columns:
        return rows.filter(col(RUN_COLUMN).isin(runs))
    return rows.withColumn(
        RUN_COLUMN,
        lit(runs[0]) if len(runs) == 1 else explode(nested_literal(runs, "array<int>")),
    )


def to_run_indexed_list(values_by_run: Mapping[int, Sequence]) -> list[Sequence]:
    """Convert ``values_by_run`` to a list indexed by run, filling gaps with empty tuples."""
    return [
        values_by_run.get(run, ()) for run in range(max(values_by_run, default=0) + 1)
    ]


def _pack_mismatch_counters(
    modes: Sequence[Mode], shifts: range
) -> list[dict[str, int]]:
    """For each feature, map each mode value to a packed word whose counters are 0 for matching modes and 1 otherwise."""
    return [
        {
            value: sum(
                1 << shift
                for shift, mode_value in zip_longest(shifts, values)
                if mode_value != value
            )
            for value in values
        }
        for values in zip(*modes)
    ]

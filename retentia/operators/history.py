"""Point-in-time features and segments.

History for all snapshot dates is computed in one aggregation and joined once. Each contract row is
then exploded into its snapshot dates within its partition, so tracking it from month to month needs
neither a row ID nor a shuffle.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    lag,
    struct,
)

from retentia import vocabulary as words
from retentia.functions.columns import with_pushdown_barrier, nested_literal
from retentia.functions.numbers import percent, window_total
from retentia.functions.text import null_to_label
from retentia.operators.cluster_reports import fill_missing_clusters
from retentia.operators.contract_views import filter_valid_contracts
from retentia.operators.features import (
    has_churned,
    with_history_features,
    with_plan_features,
)
from retentia.operators.joins import salted_join, union_tables
from retentia.operators.kmodes.model import SegmentModel, assign
from retentia.operators.rollups import is_strictly_negative, drop_null_contract_ids
from retentia.runtime import store
from retentia.settings import MAX_MIX_SHIFT, require

TIME_VARYING_FEATURES = ("tenure_band", "support_profile", "churn_status")


class ContractTimeline:
    """Contracts joined with the history needed to compute their features as of midnight on each snapshot date."""

    def __init__(
        self,
        contracts: DataFrame,
        tickets: DataFrame,
        cancellations: DataFrame,
        dates: Sequence[date],
    ):
        require(bool(dates), "A timeline needs at least one snapshot date.")
        self._dates = sorted(dates)
        cutoffs = [f"TIMESTAMP_NTZ '{day}'" for day in self._dates]
        self._moment = f"array({', '.join(cutoffs)})[step]"
        events = union_tables(
            [
                drop_null_contract_ids(tickets).select(
                    "contract_id",
                    "opening_date",
                    is_strictly_negative().alias("is_negative"),
                ),
                drop_null_contract_ids(cancellations).select(
                    "contract_id", "contract_cancellation_date"
                ),
            ]
        )
        negative_count_exprs = (
            f"count_if(is_negative AND opening_date < {cutoff})" for cutoff in cutoffs
        )
        history = events.groupBy("contract_id").agg(
            F.min("opening_date").alias("first_ticket_at"),
            F.min("contract_cancellation_date").alias("cancelled_at"),
            expr(f"array({', '.join(negative_count_exprs)}) AS negatives_by_step"),
        )
        joined = salted_join(
            filter_valid_contracts(contracts), history, ["contract_id"]
        )
        self._contracts = with_plan_features(joined).withColumnRenamed(
            "cancellation_date", "requested_at"
        )

    def snapshots(self) -> DataFrame:
        """Return point-in-time features for each ``snapshot_date`` and each contract row created before it."""
        return self._restated(self._contracts, range(len(self._dates)))

    def separate_snapshots(self) -> dict[date, DataFrame]:
        """Return ``snapshots`` as one DataFrame per date. The joins run once and are shared by all dates."""
        history_columns = (
            "creation_date",
            "requested_at",
            "first_ticket_at",
            "cancelled_at",
            "negatives_by_step",
        )
        static_features = (
            name for name in words.SEGMENT_FEATURES if name not in TIME_VARYING_FEATURES
        )
        materialized = store(
            self._contracts.select("contract_id", *history_columns, *static_features)
        )
        return {
            day: self._restated(materialized, [step])
            for step, day in enumerate(self._dates)
        }

    def transitions(self, model: SegmentModel, only_changes: bool = False) -> DataFrame:
        """Return ``from_cluster`` and ``to_cluster`` for each contract row and pair of consecutive snapshots.

        ``only_changes`` filters out pairs in which no feature changed. These are the vast majority
        and never involve a change of cluster.
        """
        varying_features = struct(*TIME_VARYING_FEATURES)
        previous_df = self._restated(self._contracts, range(len(self._dates) - 1))
        current_df = self._with_features_at_step(
            previous_df.withColumns(
                {"before": varying_features, "step": col("step") + 1}
            )
        )
        pairs = current_df.withColumn(
            "states",
            with_pushdown_barrier(struct("before", varying_features.alias("after"))),
        )
        if only_changes:
            pairs = pairs.filter("states.before != states.after")
        for state, cluster_column in (
            ("before", "from_cluster"),
            ("after", "to_cluster"),
        ):
            state_df = pairs.withColumns(
                {name: col("states")[state][name] for name in TIME_VARYING_FEATURES}
            )
            pairs = assign(state_df, model).withColumnRenamed(
                "cluster_id", cluster_column
            )
        return pairs

    def _restated(self, contracts: DataFrame, steps: Iterable[int]) -> DataFrame:
        exploded = contracts.withColumn(
            "step", explode(nested_literal(list(steps), "array<int>"))
        )
        return self._with_features_at_step(
            exploded.filter(f"creation_date < {self._moment}")
        )

    def _with_features_at_step(self, df: DataFrame) -> DataFrame:
        # The support profile only checks whether total_tickets is zero, so a 0/1 flag from the first ticket is enough.
        snapshot_exprs = {
            "snapshot_date": f"date({self._moment})",
            "total_tickets": f"IF(first_ticket_at < {self._moment}, 1, 0)",
            "negative_tickets": "coalesce(negatives_by_step[step], 0)",
            "cancellation_date": f"IF(requested_at < {self._moment}, requested_at, NULL)",
            "cancelled_flag": f"IF(cancelled_at < {self._moment}, 1, 0)",
        }
        snapshot_df = df.withColumns(
            {name: expr(sql) for name, sql in snapshot_exprs.items()}
        )
        return with_history_features(snapshot_df, expr(self._moment))


def compute_cluster_evolution(snapshots: DataFrame, model: SegmentModel) -> DataFrame:
    """Compute each cluster's size and churn rate per snapshot, and the mix shift since the first snapshot."""
    counts = (
        assign(snapshots, model)
        .groupBy("snapshot_date", "cluster_id")
        .agg(count("*").alias("contracts"), count_if(has_churned()).alias("churned"))
    )
    filled_counts = fill_missing_clusters(counts, "snapshot_date", model.cluster_ids)
    cluster_window = Window.partitionBy("cluster_id").orderBy("snapshot_date")
    shares = filled_counts.withColumn(
        "fraction", col("contracts") / window_total("contracts", "snapshot_date")
    )
    share_shifts = shares.withColumn(
        "moved", F.abs(col("fraction") - first("fraction").over(cluster_window))
    )
    report = share_shifts.select(
        "snapshot_date",
        "cluster_id",
        "contracts",
        expr("fraction * 100 AS share_pct"),
        percent("churned", "contracts").alias("churn_pct"),
        (col("contracts") - lag("contracts").over(cluster_window)).alias("net_change"),
        (window_total("moved", "snapshot_date") / 2).alias("mix_shift"),
    )
    return report.withColumn("needs_reclustering", col("mix_shift") > MAX_MIX_SHIFT)


def compute_migration_matrix(transitions: DataFrame) -> DataFrame:
    """Count contracts by snapshot, source cluster and target cluster, with their share of the source cluster."""
    counts = transitions.groupBy("snapshot_date", "from_cluster", "to_cluster").agg(
        count("*").alias("contracts")
    )
    source_total = window_total("contracts", "snapshot_date", "from_cluster")
    return counts.withColumn("share_pct", percent("contracts", source_total))


def filter_high_risk_transitions(
    transitions: DataFrame, personas: DataFrame
) -> DataFrame:
    """Keep transitions into a high-risk cluster from a cluster that is not high risk."""
    high_risk = personas.filter(col("risk") == words.HIGH_RISK)
    target_clusters = high_risk.selectExpr(
        "cluster_id AS to_cluster", "recommended_action"
    )
    source_clusters = personas.selectExpr(
        "cluster_id AS from_cluster", "risk AS from_risk"
    )
    joined = transitions.join(target_clusters, "to_cluster").join(
        source_clusters, "from_cluster", "left"
    )
    return joined.select(
        "snapshot_date",
        "contract_id",
        "from_cluster",
        "to_cluster",
        null_to_label("from_risk", words.NOT_AVAILABLE).alias("from_risk"),
        "churn_status",
        "recommended_action",
    ).filter(col("from_risk") != words.HIGH_RISK)

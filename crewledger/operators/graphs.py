"""Hierarchy and graph traversal to any depth using iterative joins.

Each iteration is checkpointed to shared storage, which truncates the query plan and survives
executor loss. Many nodes quickly converge on a few join keys, so joins are salted to handle skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.operators.frames import union_all
from crewledger.operators.joins import join_salted
from crewledger.runtime import freeze


def find_roots(hierarchy_df: DataFrame) -> DataFrame:
    """Add the ``root`` and ``depth`` of every ``node`` by following its ``parent`` pointers.

    Every parent must also be a node, and roots have a null parent. Both results are null for nodes
    in or leading into a cycle. Uses pointer doubling, so 1,000 levels take 10 iterations. Only
    non-leaf nodes are iterated over; a final join resolves the leaves. ``hierarchy_df`` should be
    checkpointed with ``freeze``.
    """
    reached_root = F.col("arrived")
    is_root = F.col("parent").isNull()

    def double_pointers(state_df: DataFrame, _stride: int) -> DataFrame:
        ancestors_df = state_df.toDF("ancestor", "_next", "_further", "_arrives")
        advanced_df = join_salted(
            state_df.filter(~reached_root), ancestors_df, ["ancestor"], "inner", "node"
        )
        return state_df.filter(reached_root).union(
            advanced_df.select(
                "node", "_next", F.col("steps") + F.col("_further"), "_arrives"
            )
        )

    parents_df = hierarchy_df.select(F.col("parent").alias("node")).distinct()
    initial_df = hierarchy_df.join(parents_df, "node", "left_semi").select(
        "node",
        F.coalesce("parent", "node").alias("ancestor"),
        (~is_root).cast("long").alias("steps"),
        is_root.alias("arrived"),
    )
    resolved_df = _run_pointer_doubling(
        initial_df, double_pointers, ~reached_root
    ).filter(reached_root)
    return join_salted(
        hierarchy_df, resolved_df.withColumnRenamed("node", "parent"), ["parent"]
    ).select(
        *hierarchy_df.columns,
        F.when(is_root, F.col("node")).otherwise(F.col("ancestor")).alias("root"),
        F.when(is_root, 0).otherwise(F.col("steps") + 1).cast("int").alias("depth"),
    )


def roll_up(hierarchy_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over the subtree rooted at each ``node`` and compute its ``height``.

    ``hierarchy_df`` is as for ``find_roots``. Nodes in or leading into a cycle are excluded. After
    iteration k, a node holds the sums for the top 2**k levels of its subtree and propagates them to
    its ancestor 2**k levels up. This keeps one row per node and avoids materializing
    ancestor-descendant pairs.
    """
    has_parent = F.col("parent").isNotNull()

    def double_pointers(state_df: DataFrame, stride: int) -> DataFrame:
        active_df = state_df.filter(has_parent)
        ancestors_df = state_df.select(
            F.col("node").alias("parent"), F.col("parent").alias("_next")
        )
        pointers_df = join_salted(
            active_df, ancestors_df, ["parent"], "inner", "node"
        ).select("node", "_next")
        contributions_df = active_df.select(
            F.col("parent").alias("node"),
            (F.col("height") + stride).alias("height"),
            *measures,
        )
        totals_df = (
            state_df.drop("parent")
            .unionByName(contributions_df)
            .groupBy("node")
            .agg(
                F.max("height").alias("height"),
                *(F.sum(name).alias(name) for name in measures),
            )
        )
        return totals_df.join(pointers_df.toDF("node", "parent"), "node", "left")

    initial_df = hierarchy_df.select(
        "node", "parent", F.lit(0).cast("long").alias("height"), *measures
    )
    aggregated_df = _run_pointer_doubling(
        initial_df, double_pointers, has_parent
    ).filter(~has_parent)
    return aggregated_df.select("node", F.col("height").cast("int"), *measures)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with the smallest node of its ``component``.

    ``edges_df`` has two node columns. Each iteration links every node to its smallest neighbour,
    if that is smaller than the node itself, and contracts each resulting tree to its root. This at
    least halves the node count every two iterations, regardless of path length.
    """
    edges_df = freeze(_distinct_edges(edges_df))
    labels_df = None
    while not edges_df.isEmpty():
        endpoints_df = edges_df.select("high", "low").union(
            edges_df.select("low", F.lit(None))
        )
        hierarchy_df = endpoints_df.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        roots_df = freeze(find_roots(freeze(hierarchy_df)).select("node", "root"))
        labels_df = (
            roots_df
            if labels_df is None
            else freeze(_relabel(labels_df, "root", roots_df))
        )
        edges_df = freeze(
            _distinct_edges(
                _relabel(_relabel(edges_df, "high", roots_df), "low", roots_df)
            )
        )
    return (edges_df if labels_df is None else labels_df).toDF("node", "component")


def find_nearest_source(
    sources_df: DataFrame, edges_df: DataFrame, group_key: str
) -> DataFrame:
    """Return the nearest ``source`` and ``hops`` for each reachable ``node``, per ``group_key``.

    ``sources_df`` has a node and a group key. Edges are directed from ``tail`` to ``head`` and may
    form cycles. Ties go to the smallest source. The breadth-first search covers only nodes with
    outgoing edges and checkpoints only each new frontier; a final join resolves the sink nodes,
    which are usually the majority.
    """
    edges_df = freeze(edges_df.select("tail", "head"))
    initial_df = freeze(
        sources_df.select(
            "node", group_key, F.lit(0).alias("hops"), F.col("node").alias("source")
        )
    )
    tails_df = edges_df.select("tail").distinct()
    internal_edges_df = freeze(
        join_salted(edges_df, tails_df.toDF("head"), ["head"], "left_semi")
    )

    def expand_frontier(frontier_df: DataFrame, out_edges_df: DataFrame) -> DataFrame:
        joined_df = join_salted(
            out_edges_df,
            frontier_df.withColumnRenamed("node", "tail"),
            ["tail"],
            "inner",
        )
        return joined_df.select("head", group_key, F.col("hops") + 1, "source").toDF(
            *initial_df.columns
        )

    def keep_nearest(paths_df: DataFrame) -> DataFrame:
        nearest = F.min(F.struct("hops", "source")).alias("_best")
        return (
            paths_df.groupBy("node", group_key)
            .agg(nearest)
            .select("node", group_key, "_best.*")
        )

    frontiers = [
        freeze(
            keep_nearest(initial_df.join(tails_df.toDF("node"), "node", "left_semi"))
        )
    ]
    while not frontiers[-1].isEmpty():
        candidates_df = keep_nearest(expand_frontier(frontiers[-1], internal_edges_df))
        frontiers.append(
            freeze(
                candidates_df.join(
                    union_all(frontiers), ["node", group_key], "left_anti"
                )
            )
        )
    return keep_nearest(
        initial_df.union(expand_frontier(union_all(frontiers), edges_df))
    )


def propagate_periods(
    periods_df: DataFrame, edges_df: DataFrame, group_key: str
) -> DataFrame:
    """Propagate validity periods along time-bounded edges, which may form cycles.

    ``periods_df`` has a ``node`` and a group key, and ``edges_df`` has a ``tail`` and a ``head``.
    Both are valid from ``since`` (inclusive) to ``until`` (exclusive). Returns, in the same form as
    ``periods_df``, the periods in which a node is reachable from a source node over one or more
    edges. These periods may overlap. Only nodes with outgoing edges are iterated over, and each
    iteration checkpoints only the periods not contained in one already found.
    """
    edges_df = freeze(edges_df.select("tail", "head", "since", "until"))
    tails_df = edges_df.select("tail").distinct()
    internal_edges_df = freeze(
        join_salted(edges_df, tails_df.toDF("head"), ["head"], "left_semi")
    )
    columns = ["node", group_key, "since", "until"]

    def expand_frontier(frontier_df: DataFrame, out_edges_df: DataFrame) -> DataFrame:
        tail_periods_df = frontier_df.toDF("tail", group_key, "_since", "_until")
        return (
            join_salted(out_edges_df, tail_periods_df, ["tail"], "inner")
            .withColumns(
                {"node": F.col("head"), "since": F.greatest("since", "_since")}
            )
            .groupBy("node", group_key, "since")
            .agg(F.max(F.least("until", "_until")).alias("until"))
            .filter(F.col("since") < F.col("until"))
        )

    keys_match = (F.col("node") == F.col("_node")) & (
        F.col(group_key) == F.col("_topic")
    )
    is_contained = keys_match & F.expr("_since <= since AND until <= _until")
    initial_df = join_salted(periods_df, tails_df.toDF("node"), ["node"], "left_semi")
    frontiers = [freeze(initial_df.select(columns))]
    while not frontiers[-1].isEmpty():
        visited_df = union_all(frontiers).toDF("_node", "_topic", "_since", "_until")
        frontiers.append(
            freeze(
                expand_frontier(frontiers[-1], internal_edges_df).join(
                    visited_df, is_contained, "left_anti"
                )
            )
        )
    return expand_frontier(union_all(frontiers), edges_df)


def _run_pointer_doubling(
    state_df: DataFrame,
    step_fn: Callable[[DataFrame, int], DataFrame],
    is_active: Column,
) -> DataFrame:
    """Apply ``step_fn`` with strides 1, 2, 4, ... until the active node count is zero or unchanged.

    Every unresolved acyclic path resolves at least one node per iteration, so an unchanged count
    means that all remaining nodes are in or lead into a cycle.
    """
    state_df = freeze(state_df)
    stride = 1
    previous_count = None
    while (active_count := state_df.filter(is_active).count()) not in (
        0,
        previous_count,
    ):
        state_df = freeze(step_fn(state_df, stride))
        stride = 2 * stride
        previous_count = active_count
    return state_df


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    low = F.least(*edges_df.columns)
    high = F.greatest(*edges_df.columns)
    return (
        edges_df.filter(low != high)
        .select(low.alias("low"), high.alias("high"))
        .distinct()
    )


def _relabel(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    joined_df = join_salted(df, roots_df.toDF(column, "_root"), [column])
    return joined_df.withColumn(column, F.coalesce("_root", column)).select(*df.columns)

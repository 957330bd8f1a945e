"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
Edges of high-degree nodes (hubs) are salted in joins and aggregated map-side to avoid task skew.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import count, cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from rungwise.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from rungwise.sources.scratch import checkpoint, materialize_to_parquet

_MATERIALIZE_INTERVAL = 8


def _truncate_lineage(state: DataFrame, iteration: int) -> DataFrame:
    """Truncate the lineage of the loop state.

    A checkpoint inherits the planner's size estimate, which every self-join squares. Periodically
    writing to Parquet resets the estimate before computing it takes longer than the job itself.
    """
    return (
        checkpoint(state)
        if iteration % _MATERIALIZE_INTERVAL
        else materialize_to_parquet(state)
    )


def iterate(
    state: DataFrame, step: Callable[..., DataFrame], inputs: Iterable
) -> DataFrame:
    """Apply ``step(state, input)`` once per input, checkpointing each result."""
    for iteration, value in enumerate(inputs, 1):
        state = _truncate_lineage(step(state, value), iteration)
    return state


class NodeJoin:
    """Joins node values onto edges, choosing the join strategy once for all iterations.

    ``endpoints`` are the two node id columns of ``edges``; the first column of ``nodes`` is the id.
    Nodes are broadcast if small enough; otherwise hot keys at each endpoint are salted. With
    ``may_broadcast=False``, nodes never pass through the driver and the per-edge cost of an
    iteration is independent of graph size.
    """

    def __init__(
        self,
        edges: DataFrame,
        endpoints: Sequence[str],
        nodes: DataFrame,
        may_broadcast: bool = True,
    ):
        self._ends = endpoints
        self._may_broadcast = may_broadcast
        self._broadcast = may_broadcast and fits_broadcast(nodes)
        self._hubs = (
            {}
            if self._broadcast
            else {c: find_hot_keys(edges.select(c)) for c in endpoints}
        )

    def at(
        self, endpoint: str, edges: DataFrame, nodes: DataFrame, value_col: str
    ) -> DataFrame:
        """Inner join edges to nodes on ``endpoint``, adding ``<endpoint>_<value_col>``."""
        values = nodes.select(nodes.columns[0], value_col).toDF(
            endpoint, f"{endpoint}_{value_col}"
        )
        if self._broadcast:
            return edges.join(broadcast(values), endpoint)
        if not self._may_broadcast:
            values = values.hint("shuffle_hash")
        return salted_join(edges, values, [endpoint], self._hubs[endpoint], self._ends)

    def at_both_ends(
        self, edges: DataFrame, nodes: DataFrame, value_col: str
    ) -> DataFrame:
        """Inner join edges to nodes on both endpoints, adding each endpoint's value."""
        for endpoint in self._ends:
            edges = self.at(endpoint, edges, nodes, value_col)
        return edges


def with_endpoint_values(
    edges: DataFrame, nodes: DataFrame, value_col: str
) -> DataFrame:
    """Inner join edges ``a``-``b`` to nodes, adding ``a_<value_col>`` and ``b_<value_col>``."""
    nodes = nodes.select(nodes.columns[0], value_col)
    return NodeJoin(edges, ["a", "b"], nodes).at_both_ends(edges, nodes, value_col)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge ``a``-``b`` into two directed (node, neighbour) rows."""
    endpoints = stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    return edges.select(*edges.drop("a", "b").columns, endpoints)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` per ``node``, given materialized undirected edges ``a``-``b``.

    Each iteration labels every node with the lowest-hash node among itself and its neighbours, then
    contracts nodes that share a label. The hash order is independent of the topology, so even a
    long chain shrinks by a constant factor per iteration. See Bögeholz, Brand and Todor,
    "In-database connected component analysis" (2020).
    """

    def hash_key(endpoint: str) -> Column:
        return struct(xxhash64(endpoint).alias("place"), col(endpoint).alias("name"))

    label = F.min(least(hash_key("node"), hash_key("neighbour")))["name"].alias("label")
    contractions = []
    for iteration in count(1):
        contractions.append(
            checkpoint(symmetrize_edges(edges).groupBy("node").agg(label))
        )
        contracted_edges = with_endpoint_values(
            edges, contractions[-1], "label"
        ).select(
            least("a_label", "b_label").alias("a"),
            greatest("a_label", "b_label").alias("b"),
        )
        edges = _truncate_lineage(
            contracted_edges.where("a <> b").distinct(), iteration
        )
        if edges.isEmpty():
            break

    def resolve_labels(coarse: DataFrame, fine: DataFrame) -> DataFrame:
        joined = lookup_join(
            fine, coarse.toDF("label", "merged_into"), ["label"], "left", ["node"]
        )
        return checkpoint(
            joined.select("node", coalesce("merged_into", "label").alias("label"))
        )

    return reduce(resolve_labels, reversed(contractions))


def propagate_labels(edges: DataFrame, num_iterations: int) -> DataFrame:
    """Return a community ``label`` per ``node`` using weighted label propagation.

    ``edges`` must be materialized and include both directions, with the ``weight`` of each
    ``neighbour`` for the node. A node takes the label with the highest total weight among its
    neighbours, breaking ties by smallest label. Synchronous updates could oscillate indefinitely,
    so iterations alternate between only decreasing and only increasing labels.
    """
    initial_labels = checkpoint(
        edges.select("node", col("node").alias("label")).distinct()
    )
    node_join = NodeJoin(edges, ["node", "neighbour"], initial_labels)

    def step(labels: DataFrame, select_label: Callable[..., Column]) -> DataFrame:
        top_labels = (
            node_join.at("neighbour", edges, labels, "label")
            .groupBy("node", "neighbour_label")
            .agg((-F.sum("weight")).alias("lack"))
            .groupBy("node")
            .agg(
                F.min(struct("lack", "neighbour_label"))["neighbour_label"].alias(
                    "favourite"
                )
            )
        )
        new_label = select_label("label", "favourite").alias("label")
        return labels.join(top_labels, "node").select("node", new_label)

    return iterate(
        initial_labels, step, islice(cycle([least, greatest]), num_iterations)
    )


def shortest_paths(edges: DataFrame, start: str) -> DataFrame:
    """Run a breadth-first search over materialized edges from ``source`` to ``target``.

    Returns one row per reachable ``node``, with its distance in ``hops`` and smallest predecessor
    in ``via``. Each iteration joins only the current frontier to the edges.
    """
    visited = frontier = edges.sparkSession.range(1, numPartitions=1).select(
        lit(start).alias("node"),
        lit(0).alias("hops"),
        lit(None).cast("string").alias("via"),
    )
    for hops in count(1):
        sources = frontier.select(col("node").alias("source"))
        frontier = checkpoint(
            lookup_join(edges, sources, ["source"], "semi", ["target"])
            .groupBy(col("target").alias("node"))
            .agg(F.min("source").alias("via"))
            .join(visited, "node", "anti")
        )
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier.withColumn("hops", lit(hops)))
        if hops % _MATERIALIZE_INTERVAL == 0:
            visited = materialize_to_parquet(visited.hint("rebalance"))

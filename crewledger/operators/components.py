"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from crewledger.operators.joins import Lookup, lookup
from crewledger.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` in the undirected edges (``node``, ``other``).

    A component is identified by one of its nodes. Each iteration merges every node into the
    lowest-hashing of itself and its neighbours. That shrinks the graph by a constant factor on
    average, so even a long chain takes O(log n) iterations, and no adjacency list is collected.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges)
    while not mappings or not edges.isEmpty():
        representatives = Lookup(
            _choose_representatives(edges, seed=len(mappings)), ["node"]
        )
        mappings.append(representatives.table)
        previous_edges = edges
        edges = materialize(_contract_edges(edges, representatives))
        release(previous_edges)

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = components.toDF("leader", "final")
        joined = lookup(mapping, resolved, ["leader"])
        components = joined.select("node", coalesce("final", "leader").alias("leader"))
    return components.toDF("node", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def priority(candidate: Column) -> Column:
        return xxhash64(candidate, lit(seed))

    node, other = col("node"), col("other")
    min_end = when(priority(node) < priority(other), node).otherwise(other)
    candidates = edges.select(
        explode(array(node, other)).alias("node"), min_end.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", priority(col("offer"))).alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: Lookup) -> DataFrame:
    src_mapped = (
        representatives.onto(edges).select("other", "leader").toDF("node", "other")
    )
    dst_nodes = edges.select(col("other").alias("node"))
    mapped = (
        representatives.onto(src_mapped, size_by=dst_nodes)
        .drop("node")
        .toDF("node", "other")
    )
    without_self_loops = mapped.filter(col("node") != col("other"))
    ordered = without_self_loops.select(
        least("node", "other"), greatest("node", "other")
    )
    return ordered.toDF("node", "other").distinct()

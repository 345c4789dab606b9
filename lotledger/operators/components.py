"""Distributed connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.joins import skew_aware_join
from lotledger.workspace import materialize

# Number of initial iterations that contract by minimum node ID. These resolve stars and cliques, which account for
# most components.
_ORDERED_ITERATIONS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node linked to another node by the undirected ``edges`` ``(a, b)``.

    A component's ID is its minimum node ID. Each iteration maps every node to the minimum of itself and its neighbors,
    then contracts each group into one node. Later iterations compare node hashes instead (Bögeholz, Brand and Todor,
    2020), which shrinks any graph by a constant factor, so even a long chain takes O(log n) iterations. Every iteration
    is materialized, which truncates the query plan and lets the job survive executor loss.
    """
    edges = _deduplicate_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_contract_edges(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, mapping, "a"), mapping, "b")
        )

    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(_relabel_nodes(mapping, components, "component"))
    if len(mappings) >= _ORDERED_ITERATIONS:
        min_nodes = (
            components.groupBy("component").agg(F.min("node")).toDF("node", "component")
        )
        components = materialize(
            _relabel_nodes(components, materialize(min_nodes), "component")
        )
    return components.select("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate undirected edges, and materialize the result."""
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    node = F.explode(F.array("a", "b")).alias("node")
    if seed < _ORDERED_ITERATIONS:
        return (
            edges.select(node, "a").groupBy("node").agg(F.min("a").alias("component"))
        )
    hash_a = F.xxhash64("a", F.lit(seed))
    hash_b = F.xxhash64("b", F.lit(seed))
    endpoints = edges.select(
        node,
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("winner"),
        F.least(hash_a, hash_b).alias("hash"),
    )
    return endpoints.groupBy("node").agg(F.min_by("winner", "hash").alias("component"))


def _relabel_nodes(table: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its component ID from ``mapping``. Unmapped nodes are unchanged."""
    labels = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    return (
        skew_aware_join(table, labels, [column], "left")
        .withColumn(column, F.coalesce("_name", column))
        .drop("_name")
    )

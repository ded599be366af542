"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.operators.joins import lookup_join, salted_join
from aulario.operators.skew import get_hot_key_threshold
from aulario.storage import materialize


def star_edges(memberships: DataFrame, group: Sequence[str], node: str) -> DataFrame:
    """Build an edge from every member ``a`` to the smallest member ``b`` in each group of two or more.

    A star graph connects the same nodes as all pairs would, with one edge per member. Other columns are preserved.
    """
    centres = (
        memberships.groupBy(*group)
        .agg(F.min(node).alias("b"), F.count("*").alias("members"))
        .where(F.col("members") > 1)
        .drop("members")
    )
    return lookup_join(memberships, centres, group, split_by=node).withColumnRenamed(
        node, "a"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another by an edge (``a``, ``b``).

    A component is labelled with one of its node IDs. In each iteration, every node takes the label with
    the lowest hash among itself and its neighbours, and nodes with the same label merge. The graph shrinks
    by a constant factor in expectation, so even a long chain needs a logarithmic number of iterations, and
    fully contracted components drop out immediately. Once the edge count is within the hot key threshold,
    union-find finishes in a single task, since further iterations would be dominated by overhead.
    """
    remaining_edges = _deduplicate_edges(edges)
    label_mappings = []
    while remaining_edges.count() > get_hot_key_threshold(edges.sparkSession):
        label_mappings.append(
            materialize(
                _find_min_hash_neighbours(remaining_edges, seed=len(label_mappings))
            )
        )
        relabelled_edges = remaining_edges.withColumn("_edge", F.xxhash64("a", "b"))
        for endpoint in "ab":
            relabelled_edges = _rename(
                relabelled_edges, endpoint, label_mappings[-1], split_by="_edge"
            )
        remaining_edges = _deduplicate_edges(relabelled_edges)
    components = materialize(_union_find_components(remaining_edges))
    for label_mapping in reversed(label_mappings):
        components = _rename(label_mapping, "component", components, split_by="node")
    return components


def _union_find_components(edges: DataFrame) -> DataFrame:
    """Compute ``node`` and ``component`` for a bounded number of edges using union-find."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent, schema = {}, None

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            schema = batch.schema
            for endpoints in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted(map(find_root, endpoints))
                parent[max_root] = min_root
        if parent:
            yield pa.record_batch(
                [list(parent), list(map(find_root, parent))], schema=schema
            )

    return (
        edges.coalesce(1).mapInArrow(union_find, edges.schema).toDF("node", "component")
    )


def _rename(
    df: DataFrame, column: str, label_mapping: DataFrame, split_by: str
) -> DataFrame:
    """Relabel the nodes in ``column`` using ``label_mapping``, leaving unmapped nodes unchanged."""
    joined_df = salted_join(
        df, label_mapping.toDF(column, "_new"), [column], "left", split_left_by=split_by
    )
    return joined_df.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and materialize the result to truncate the lineage."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    canonical_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("name"))
        for endpoint in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_endpoints).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["name"].alias("component"))
    )

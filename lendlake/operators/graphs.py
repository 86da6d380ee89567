"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.joins import lookup_join
from lendlake.sources.scratch import materialize, materialized

_MAX_IN_MEMORY_EDGES = 1_000_000
_MAX_BROADCAST_KEYS = 1_000_000


def find_paths_to_roots(nodes: DataFrame) -> DataFrame:
    """Compute the ``root``, ``depth`` and root-to-node ``path_weight`` of each ``node`` in a forest.

    The input has ``node`` (unique), ``parent`` and ``weight`` columns. A node is a root if its parent is null or
    not in the input. Nodes that are in a cycle or descend from one have no root and are dropped.

    Uses pointer doubling: each iteration extends a node's path to an ancestor with that ancestor's own path.
    """
    paths = nodes.select(
        "node",
        F.col("parent").alias("next"),
        F.col("node").alias("root"),
        F.lit(0).cast("long").alias("depth"),
        F.col("weight").alias("path_weight"),
    )
    with ExitStack() as stack:
        return materialize(_run_pointer_doubling(paths, stack))


def _run_pointer_doubling(paths: DataFrame, stack: ExitStack) -> DataFrame:
    has_next = F.col("next").isNotNull()
    resolved = paths.filter(~has_next)
    pending = paths.filter(has_next)
    prev_pending_count = None
    while True:
        ancestors = resolved.unionByName(pending).select(
            F.col("node").alias("next"),
            F.struct("next", "root", "depth", "path_weight").alias("above"),
        )
        if prev_pending_count and prev_pending_count <= _MAX_BROADCAST_KEYS:
            # Most paths are short, so later iterations can filter the scan down to the few ancestors still needed.
            ancestors = ancestors.join(
                F.broadcast(pending.select("next")), "next", "left_semi"
            )
        extended = lookup_join(pending, ancestors, ["next"]).select(
            "node",
            F.col("above.next").alias("next"),
            F.coalesce("above.root", "root").alias("root"),
            (F.col("depth") + F.coalesce(F.col("above.depth") + 1, F.lit(0))).alias(
                "depth"
            ),
            F.try_add("path_weight", F.coalesce("above.path_weight", F.lit(0))).alias(
                "path_weight"
            ),
        )
        extended = stack.enter_context(materialized(extended))
        resolved = resolved.unionByName(extended.filter(~has_next))
        pending = extended.filter(has_next)
        pending_count = pending.count()
        # Each iteration resolves the pending node closest to a root, so no progress means only cycles remain.
        if pending_count in (0, prev_pending_count):
            return resolved.drop("next")
        prev_pending_count = pending_count


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Label each node with the ``smallest`` node in its component, given undirected (``node``, ``other``) edges.

    Isolated nodes and the smallest node of each component are omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Each step is a min aggregation and a join, so no task has to collect a node's neighbours.
    Before each iteration, every task compresses the paths within its own partition.
    """
    with ExitStack() as stack:
        edges = stack.enter_context(
            materialized(_orient_edges(node_pairs, "node", "other"))
        )
        # Larger partitions allow more local path compression. No step adds edges, so partitions never grow.
        num_partitions = edges.count() // _MAX_IN_MEMORY_EDGES + 1
        while True:
            with stack.pop_all():
                edges = stack.enter_context(
                    materialized(_shorten_within_tasks(edges.coalesce(num_partitions)))
                )
            if _is_star_forest(edges):
                return materialize(edges.toDF("node", "smallest"))
            edges = _small_star(stack.enter_context(materialized(_large_star(edges))))


def _orient_edges(node_pairs: DataFrame, node: str, other: str) -> DataFrame:
    """Orient edges from ``high`` to ``low``, dropping self-loops and duplicates."""
    edges = node_pairs.filter(F.col(node) != F.col(other))
    return edges.select(
        F.greatest(node, other).alias("high"), F.least(node, other).alias("low")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges).toDF("low", "lowest"), ["low"]
    )
    return _orient_edges(
        joined.withColumn("lowest", F.coalesce("lowest", "low")), "high", "lowest"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = _find_min_neighbours(edges)
    sibling_edges = lookup_join(edges, min_neighbours, ["high"]).select(
        F.col("low").alias("high"), "lowest"
    )
    return _orient_edges(sibling_edges.unionByName(min_neighbours), "high", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def _shorten_within_tasks(edges: DataFrame) -> DataFrame:
    """Compress paths locally, replacing each bounded chunk of edges with stars that preserve connectivity."""

    def build_stars(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        nodes = pc.unique(
            pa.chunked_array(table["high"].chunks + table["low"].chunks)
        ).sort()
        high, low = (
            pc.index_in(table[column], nodes).to_numpy() for column in ("high", "low")
        )
        labels = np.arange(len(nodes))
        while (labels[high] != labels[low]).any():
            np.minimum.at(
                labels,
                np.maximum(labels[high], labels[low]),
                np.minimum(labels[high], labels[low]),
            )
            while (labels[labels] != labels).any():
                labels = labels[labels]
        non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
        return pa.record_batch(
            {"high": nodes.take(non_roots), "low": nodes.take(labels[non_roots])}
        )

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= _MAX_IN_MEMORY_EDGES:
                yield build_stars(chunk)
                chunk = []
        if chunk:
            yield build_stars(chunk)

    return edges.mapInArrow(compress_paths, edges.schema)

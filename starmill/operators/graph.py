"""Connected components and pointer chain resolution in O(log n) iterations, where n is the longest path length.

Each iteration is materialized to shared storage, so losing an executor recomputes at most part of one iteration.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from starmill.operators.joins import lookup_join
from starmill.sources.scratch import materialize

# Maximum number of edges that a task buffers in memory.
_LINKS_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its component. Roots have no row of their own.

    Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), with path compression inside each task to eliminate most iterations.
    """
    edges = edges.select(
        greatest(left_col, right_col).alias("node"),
        least(left_col, right_col).alias("root"),
    )
    while True:
        edges = materialize(_flatten_locally(edges.distinct()))
        if _has_converged(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's minimum neighbour, if it has a smaller one."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, root_neighbours, "root").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other roots to its minimum root."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return lookup_join(edges, _min_neighbours(edges), "node").select(
        new_node.alias("node"), col("least").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "member")
    degrees = endpoints.groupBy("member").agg(
        count_if(col("role") == "node").alias("roots"), count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()


def _flatten_locally(edges: DataFrame) -> DataFrame:
    """Connect each node directly to the minimum node reachable within its chunk of edges.

    The helpers are nested so they are serialized with the task and executors need not import this package.
    """
    chunk_size = _LINKS_PER_CHUNK

    def flatten_chunk(chunk: pa.Table) -> pa.RecordBatch:
        nodes = pc.unique(
            pa.chunked_array(chunk["node"].chunks + chunk["root"].chunks)
        ).sort()
        endpoints = np.stack(
            [
                pc.index_in(column, value_set=nodes).to_numpy()
                for column in chunk.columns
            ]
        )
        node_indices = np.arange(len(nodes))
        root = node_indices.copy()
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch({"node": nodes, "root": nodes.take(root)}).filter(
            root != node_indices
        )

    def flatten_partition(batches):
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            num_rows += batch.num_rows
            if num_rows >= chunk_size:
                yield flatten_chunk(pa.Table.from_batches(chunk))
                chunk, num_rows = [], 0
        if num_rows:
            yield flatten_chunk(pa.Table.from_batches(chunk))

    node_type = edges.schema["node"].dataType.simpleString()
    return edges.mapInArrow(flatten_partition, f"node {node_type}, root {node_type}")


def resolve_pointer_chains(pointers: DataFrame, source: str, target: str) -> DataFrame:
    """Follow each source's single pointer to a terminal node, which has no pointer or points to itself.

    Returns `source`, the terminal node as `final` and the path length as `hops`; both are null if the
    path enters a cycle. Pointer jumping doubles the distance covered in each iteration. At least one path
    resolves per iteration until only cycles remain, which distinguishes cycles from long chains.
    """
    is_self_loop = col(source) == col(target)
    paths = materialize(
        pointers.select(
            source,
            col(target).alias("final"),
            (~is_self_loop).cast("bigint").alias("hops"),
            is_self_loop.alias("ended"),
        )
    )
    prev_unresolved_count = None
    unresolved_count = paths.filter("NOT ended").count()
    while unresolved_count not in (0, prev_unresolved_count):
        successors = paths.select(
            col(source).alias("final"), struct("final", "hops", "ended").alias("next")
        )
        extended_paths = lookup_join(
            paths.filter("NOT ended"), successors, "final"
        ).select(
            source,
            coalesce("next.final", "final").alias("final"),
            (col("hops") + coalesce("next.hops", lit(0))).alias("hops"),
            coalesce("next.ended", lit(True)).alias("ended"),
        )
        paths = materialize(paths.filter("ended").unionByName(extended_paths))
        prev_unresolved_count = unresolved_count
        unresolved_count = paths.filter("NOT ended").count()
    return paths.select(
        source,
        *(when(col("ended"), col(name)).alias(name) for name in ("final", "hops")),
    )

"""Connected components, computed either in memory within a task or distributed across tasks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import rebatch_by_size
from patronage.llm.staging import Stage
from patronage.llm.tasks import map_batches

EDGES_PER_TASK = 500_000


class UnionFind:
    """Union-find over the nodes of one batch. Reduces any number of edges to a forest with fewer edges than nodes."""

    def __init__(self, nodes: np.ndarray):
        self._names, self._numbers = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._names))

    def link(self, src_rows: np.ndarray, dst_rows: np.ndarray) -> None:
        src = self._numbers[src_rows]
        dst = self._numbers[dst_rows]
        while (roots_differ := self._roots[src] != self._roots[dst]).any():
            src = self._roots[src[roots_differ]]
            dst = self._roots[dst[roots_differ]]
            np.minimum.at(self._roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def roots(self) -> np.ndarray:
        """Return the root of each input row, which is the smallest node id in its component."""
        return self._names[self._roots[self._numbers]]

    def stars(self) -> np.ndarray:
        """Return star edges as a 2 x N array: the distinct nodes, and the smallest node id in each one's component."""
        return np.stack([self._names, self._names[self._roots]])


def connected_components(
    edges: DataFrame, stage: Stage, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a materialized two-column edge list with its component's smallest node id as ``root``.

    In each iteration, every task first contracts its local edges into stars. While stars from different tasks still
    share nodes, they are relinked to their smallest nodes. The number of iterations is polylogarithmic in the size
    of a component. See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    while True:
        stars = stage(_contract_local_edges(edges, edges_per_task))
        roots = stage(
            stars.groupBy("node").agg(
                F.min("root").alias("root"), F.max("root").alias("other_root")
            )
        )
        if not roots.filter(F.col("root") != F.col("other_root")).count():
            return roots.drop("other_root")
        edges = stage(_run_star_steps(stars, roots.drop("other_root"), stage))


def _contract_local_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_partition(batches: Iterator[pa.RecordBatch]):
        for batch in rebatch_by_size(batches, edges_per_task):
            union_find = UnionFind(np.concatenate(batch.columns))
            union_find.link(*np.arange(2 * batch.num_rows).reshape(2, -1))
            yield union_find.stars()

    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    return map_batches(
        edges.coalesce(num_partitions), contract_partition, "node bigint, root bigint"
    )


def _run_star_steps(stars: DataFrame, roots: DataFrame, stage: Stage) -> DataFrame:
    """Run a large-star and a small-star step. Aggregates and joins avoid collecting a high-degree node's neighbours."""
    large_star_edges = stage(
        stars.join(roots.toDF("root", "grandparent"), "root").select(
            "node", "grandparent"
        )
    )
    min_neighbours = stage(
        large_star_edges.groupBy("node").agg(F.min("grandparent").alias("smallest"))
    )
    return min_neighbours.union(
        large_star_edges.join(min_neighbours, "node").select("grandparent", "smallest")
    ).distinct()

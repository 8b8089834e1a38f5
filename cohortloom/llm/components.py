"""Connected components of a distributed graph."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from cohortloom.llm.batches import Columns, map_partitions
from cohortloom.llm.workspace import Workspace

EDGES_PER_BLOCK = 250_000


def connected_components(
    pairs_df: DataFrame, workspace: Workspace, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``key`` and its ``component``, the smallest key reachable through the key pairs in ``pairs_df``.

    The smallest key of a component has no output row. Each iteration first contracts blocks of at most
    ``edges_per_block`` edges into star graphs. If there are multiple blocks, a global step then merges their stars.
    The number of iterations is logarithmic in the length of the longest path.
    """
    edges_df = workspace.store(pairs_df.toDF("key", "component"))
    while True:
        num_blocks = max(math.ceil(edges_df.count() / edges_per_block), 1)
        edges_df = workspace.store(
            map_partitions(
                edges_df.repartition(num_blocks),
                _find_local_components,
                "key long, component long",
            )
        )
        if num_blocks == 1:
            return edges_df
        contracted_df = workspace.store(_contract_edges(edges_df, workspace))
        edges_df = contracted_df.drop("moved")
        if contracted_df.filter("moved").isEmpty():
            return edges_df


def _contract_edges(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Point each key and its other targets at its smallest target, then apply one round of pointer jumping.

    Targets are only ever aggregated and the joins use materialised tables, which lets Spark split skewed keys.
    """
    min_targets_df = workspace.store(
        edges_df.groupBy("key").agg(F.min("component").alias("smallest"))
    )
    is_min_target = col("component") == col("smallest")
    redirected_df = edges_df.join(min_targets_df, "key").select(
        when(is_min_target, col("key")).otherwise(col("component")).alias("key"),
        col("smallest").alias("target"),
        (~is_min_target).alias("moved"),
    )
    next_hop_df = redirected_df.join(
        min_targets_df.toDF("target", "next"), "target", "left"
    )
    grouped_edges = next_hop_df.groupBy(
        "key", coalesce("next", "target").alias("component")
    )
    return grouped_edges.agg(
        F.max(col("moved") | col("next").isNotNull()).alias("moved")
    )


def _find_local_components(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    union_find = DisjointSets()
    for batch in batches:
        for edge in zip(
            batch["key"].to_pylist(), batch["component"].to_pylist(), strict=True
        ):
            union_find.unite(*edge)
    keys = list(union_find.parents)
    yield {"key": keys, "component": [union_find.find(key) for key in keys]}


class DisjointSets:
    """Union-find for the size-limited subgraph in one task. The root of each set is its smallest item."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, item: int) -> int:
        while (parent := self.parents.get(item, item)) != item:
            self.parents[item] = self.parents.get(parent, parent)
            item = parent
        return item

    def unite(self, left: int, right: int) -> None:
        smaller_root, larger_root = sorted((self.find(left), self.find(right)))
        if smaller_root != larger_root:
            self.parents[larger_root] = smaller_root

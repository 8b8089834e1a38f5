"""Cluster near-duplicate documents using LSH banding of SetSketch registers, verified against the full shingle sets.

The cost of a group of duplicates is linear in its size rather than quadratic:

1. Documents with identical shingle sets are deduplicated, keeping the first.
2. Each member of an LSH bucket is compared only with the bucket's first document. This merges most clusters.
3. If a bucket's other members still span several clusters, they are compared pairwise in tiles of bounded size,
   skipping pairs within the bucket's largest cluster. Each tile emits only the edges that merge clusters.

A document with no words forms a singleton cluster. Identical rows are duplicates, and one of them is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from cohortloom.llm.arrays import run_starts
from cohortloom.llm.batches import Columns, map_groups, map_slices
from cohortloom.llm.components import DisjointSets, connected_components
from cohortloom.llm.corpus import (
    field,
    join_by_key,
    to_keyed_rows,
    null_to_empty,
    repartition_if_small,
    with_ids,
)
from cohortloom.llm.setsketch import REGISTER_TYPE
from cohortloom.llm.shingles import (
    ShingleSets,
    SimilarityConfig,
    Sketches,
    sketch_texts,
)
from cohortloom.llm.workspace import Workspace, keep

EDGE_SCHEMA = "key long, other long"
# Documents per block for full-text comparison. Sketches are much smaller, so their blocks hold BLOCK_PARTS sub-blocks.
BLOCK_ROWS = 128
BLOCK_PARTS = 8
PAIRS_PER_STEP = 16_384


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each document's id, ``n_shingles``, ``component_id`` (the first id in its cluster) and ``kept`` flag."""
    corpus = to_keyed_rows(documents, id_column)
    clusters = _assign_clusters(corpus, text_column, similarity, block_rows)
    clusters_with_ids = with_ids(
        clusters, {"id": "key", "component_id": "component"}, corpus, id_column
    )
    is_representative = col("key") == col("component")
    return clusters_with_ids.select(
        col("id").alias(id_column),
        "n_shingles",
        "component_id",
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the first document in each near-duplicate cluster, preserving all columns."""
    corpus = to_keyed_rows(documents, id_column)
    duplicates = _assign_clusters(corpus, text_column, similarity, BLOCK_ROWS).filter(
        col("key") != col("component")
    )
    return join_by_key(corpus, duplicates, "left_anti").select("row.*")


def _assign_clusters(
    corpus: DataFrame, text_column: str, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return ``key``, ``n_shingles`` and the cluster label ``component`` for each document."""
    texts = corpus.select("key", null_to_empty(field(text_column)).alias("text"))
    with Workspace(corpus.sparkSession) as workspace:
        schema = "key long, n_shingles long, digest binary, registers binary"
        sketches = workspace.store(
            map_slices(
                repartition_if_small(texts),
                partial(_sketch_batch, similarity=similarity),
                schema,
            )
        )
        by_shingle_set = sketches.filter(col("n_shingles") > 0).groupBy(
            "digest", "n_shingles", "registers"
        )
        distinct_sketches = workspace.store(
            by_shingle_set.agg(F.min("key").alias("key"))
        )

        members = _bucket_members(distinct_sketches, similarity, workspace)
        candidate_keys = members.select(
            explode(array("key", "leader")).alias("key")
        ).distinct()
        candidates = workspace.store(
            join_by_key(
                texts, join_by_key(distinct_sketches.drop("digest"), candidate_keys)
            )
        )
        clusters = connected_components(
            _links_to_leaders(members, candidates, similarity), workspace
        )
        tiles = _build_candidate_tiles(
            members, clusters, BLOCK_PARTS * block_rows, workspace
        )
        tile_edges = workspace.store(
            _find_tile_edges(tiles, candidates, similarity, block_rows)
        )
        if not tile_edges.isEmpty():
            clusters = connected_components(tile_edges.union(clusters), workspace)

        representatives = distinct_sketches.join(clusters, "key", "left").select(
            "digest", coalesce("component", "key").alias("first")
        )
        labelled = sketches.join(representatives, "digest", "left")
        return keep(
            labelled.select(
                "key", "n_shingles", coalesce("first", "key").alias("component")
            )
        )


def _bucket_members(
    sketches: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return ``bucket``, ``band``, ``key`` and ``leader`` (the bucket's smallest key) for each non-leader member."""
    band_bytes = similarity.band_registers * REGISTER_TYPE.itemsize
    band_starts = range(1, similarity.bands * band_bytes, band_bytes)
    band_hashes = [
        xxhash64(lit(start), substring("registers", start, band_bytes))
        for start in band_starts
    ]
    banded = sketches.select(
        "key", posexplode(array(*band_hashes)).alias("band", "bucket")
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.min("key").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = workspace.store(bucket_stats.filter(col("size") > 1).drop("size"))
    return workspace.store(
        banded.join(shared_buckets.hint("merge"), "bucket").filter(
            col("key") != col("leader")
        )
    )


def _links_to_leaders(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified near-duplicate edges between bucket members and their leaders.

    A document has at most one leader per band, and usually the same leader in every band.
    """
    pairs = members.select("key", col("leader").alias("other_key")).distinct()
    leaders = candidates.toDF(*(f"other_{name}" for name in candidates.columns))
    candidate_pairs = pairs.join(candidates, "key").join(leaders, "other_key")
    return map_slices(
        candidate_pairs, partial(_verify_pairs, similarity=similarity), EDGE_SCHEMA
    )


def _build_candidate_tiles(
    members: DataFrame, clusters: DataFrame, block_rows: int, workspace: Workspace
) -> DataFrame:
    """Replicate the members of multi-cluster buckets to each ``tile`` (a pair of blocks) they belong to.

    Members outside a bucket's largest cluster fill its first (outer) blocks, and the largest cluster fills the rest.
    Every tile has at least one outer block. ``side`` distinguishes a tile's two blocks, and is -1 when a block is
    compared with itself.
    """
    labelled = members.join(clusters, "key", "left").withColumn(
        "component", coalesce("component", "key")
    )
    labelled = workspace.store(labelled.select("bucket", "band", "key", "component"))
    sizes_by_bucket = labelled.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = sizes_by_bucket.agg(
        F.sum("count").alias("size"),
        F.max(struct("count", "component")).alias("largest"),
    )
    main_size = when(col("size") > block_rows, col("largest.count")).otherwise(0)
    buckets = bucket_stats.filter(col("size") > col("largest.count")).select(
        "bucket",
        when(main_size > 0, col("largest.component")).alias("main"),
        ceil((col("size") - main_size) / block_rows).alias("outer_blocks"),
        ceil(main_size / block_rows).alias("main_blocks"),
    )

    def hash_to_block(block_count_column: str) -> Column:
        return pmod(xxhash64("key"), col(block_count_column))

    in_main_cluster = col("component").eqNullSafe(col("main"))
    block_id = when(
        in_main_cluster, col("outer_blocks") + hash_to_block("main_blocks")
    ).otherwise(hash_to_block("outer_blocks"))
    n_paired_blocks = col("outer_blocks") + when(in_main_cluster, 0).otherwise(
        col("main_blocks")
    )
    replicated = labelled.join(workspace.store(buckets), "bucket").select(
        "*",
        block_id.alias("own"),
        explode(sequence(lit(0), n_paired_blocks - 1)).alias("partner"),
    )
    tile = xxhash64("bucket", least("own", "partner"), greatest("own", "partner"))
    side = when(col("own") == col("partner"), -1).otherwise(col("own"))
    return replicated.select(
        tile.alias("tile"), side.alias("side"), "band", "key", "component"
    )


def _find_tile_edges(
    tiles: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    """Find cluster-merging edges, prefiltering on sketches so that text is joined only for likely matches."""
    with_sketches = tiles.join(candidates.drop("text"), "key")
    prefilter = partial(
        _split_candidate_tiles, similarity=similarity, block_rows=block_rows
    )
    filtered_tiles = map_groups(with_sketches, "tile", prefilter, tiles.schema.toDDL())
    return map_groups(
        filtered_tiles.join(candidates, "key"),
        "tile",
        partial(_find_merging_edges, similarity=similarity),
        EDGE_SCHEMA,
    )


def _sketch_batch(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    return {"key": batch["key"], **sketch_texts(batch["text"], similarity)}


def _concat_pair_columns(batch: pa.RecordBatch, name: str) -> pa.Array:
    return pa.concat_arrays([batch[name], batch[f"other_{name}"]])


def _verify_pairs(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    rows = np.arange(batch.num_rows)
    sketches = Sketches(
        _concat_pair_columns(batch, "registers"),
        _concat_pair_columns(batch, "n_shingles"),
        similarity,
    )
    candidates = batch.filter(sketches.plausible(rows, rows + batch.num_rows))
    shingle_sets = ShingleSets(_concat_pair_columns(candidates, "text"), similarity)
    verified = candidates.filter(
        np.array(
            [
                shingle_sets.similar(row, row + candidates.num_rows)
                for row in range(candidates.num_rows)
            ],
            bool,
        )
    )
    return {"key": verified["key"], "other": verified["other_key"]}


def _cross_cluster_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the row indices of each tile's cross-cluster pairs, in chunks of bounded size."""
    tile, side, component = (
        batch[name].to_numpy() for name in ("tile", "side", "component")
    )
    left = np.arange(batch.num_rows)
    buffer = []
    n_buffered = 0
    for offset in count(1):
        left = left[left + offset < batch.num_rows]
        left = left[tile[left] == tile[left + offset]]
        right = left + offset
        needs_comparison = ((side[left] < 0) | (side[left] != side[right])) & (
            component[left] != component[right]
        )
        buffer.append(np.stack([left[needs_comparison], right[needs_comparison]]))
        n_buffered += buffer[-1].shape[1]
        if n_buffered >= PAIRS_PER_STEP or not len(left):
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
        if not len(left):
            return


def _filter_candidate_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield cross-cluster pairs that pass the sketch filter. A pair is considered only in its first shared band."""
    sketches = Sketches(batch["registers"], batch["n_shingles"], similarity)
    band = batch["band"].to_numpy()
    for pairs in _cross_cluster_pairs(batch):
        pairs = pairs[:, sketches.first_shared_band(*pairs) == band[pairs[0]]]
        yield pairs[:, sketches.plausible(*pairs)]


def _split_candidate_tiles(
    batch: pa.RecordBatch, similarity: SimilarityConfig, block_rows: int
) -> Columns:
    """Split each tile into sub-tiles (pairs of sub-blocks), each holding only members with a candidate match in it."""
    tile, side, key = (batch[name].to_numpy() for name in ("tile", "side", "key"))
    pairs = np.hstack(list(_filter_candidate_pairs(batch, similarity)))
    candidates = np.flatnonzero(np.bincount(pairs.ravel(), minlength=batch.num_rows))
    candidates = candidates[
        np.lexsort((key[candidates], side[candidates], tile[candidates]))
    ]
    positions = np.arange(len(candidates))
    rank = positions - np.maximum.accumulate(
        positions * run_starts(tile[candidates], side[candidates])
    )
    part = np.zeros(batch.num_rows, np.int64)
    part[candidates] = rank // block_rows % BLOCK_PARTS

    subtile_side = np.where(side < 0, part, side)
    in_subtile = np.zeros((batch.num_rows, BLOCK_PARTS, BLOCK_PARTS), bool)
    lower, upper = np.where(
        subtile_side[pairs[0]] <= subtile_side[pairs[1]], pairs, pairs[::-1]
    )
    in_subtile[pairs, part[lower], part[upper]] = True
    rows, lower_part, upper_part = np.nonzero(in_subtile)
    return {
        **{name: batch[name].take(rows) for name in ("band", "key", "component")},
        "tile": tile[rows] ^ (lower_part * BLOCK_PARTS + upper_part),
        "side": np.where(
            (side[rows] < 0) & (lower_part == upper_part), -1, subtile_side[rows]
        ),
    }


def _find_merging_edges(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingle_sets = ShingleSets(batch["text"], similarity)
    component = batch["component"].to_pylist()
    union_find = DisjointSets()
    edges = {"key": [], "other": []}
    for pairs in _filter_candidate_pairs(batch, similarity):
        for left, right in pairs.T.tolist():
            if union_find.find(component[left]) != union_find.find(
                component[right]
            ) and shingle_sets.similar(left, right):
                union_find.unite(component[left], component[right])
                edges["key"].append(component[left])
                edges["other"].append(component[right])
    return edges

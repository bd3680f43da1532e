"""Cluster near-duplicate documents: find candidates with SuperMinHash LSH and verify them on full shingle sets.

Every pair in an LSH bucket is covered without capping bucket sizes or enumerating all pairs:

1. Documents with identical shingle sets are collapsed into a single node.
2. Each node is compared with the representative (`hub`, the minimum node id) of each of its buckets, and verified edges
   are merged into connected components. This is linear and resolves every bucket that ends up in a single component.
3. The remaining buckets are merged into candidate groups (`arena`) by their largest component. A node is pruned unless
   other components in its group share enough of its shingles for a match, which removes documents that only share a
   common passage.
4. The remaining candidates are compared exactly in tiles of bounded size, skipping tiles within the largest component.

Only the last step can be quadratic, and only in the number of documents that are similar but below the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from firnline.llm.arrays import flatten_list_array, parent_indices
from firnline.llm.frames import stash_columns, shuffle_file_cleanup, restore_columns
from firnline.llm.superminhash import SimilarityConfig
from firnline.llm.union_find import EDGE_SCHEMA, UnionFind, find_component_roots
from firnline.operators.skew import lookup_join, rows_per_task, repartition_small_input
from firnline.sources.folders import materialize, release_materialized

# Fixed overhead added to each node's shingle count when sizing blocks, which also bounds the nodes per block.
_WEIGHT_PER_NODE = 256
_SHINGLES_PER_PRODUCT = 4096


def group_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `documents` (`doc_id`, `text`).

    `component_id` is the minimum id in the row's connected component, and `kept` is true if it equals the row's id.
    Null texts and texts without words never match. Long texts are not truncated. Matching uses only the text, and
    duplicate rows each get a result. `component_id` is null only if every id in the component is null. Other columns
    are ignored, and empty input produces an empty result.
    """
    component_id = col("keeper.doc_id")
    result_columns = component_id.alias("component_id"), component_id.eqNullSafe(
        col("doc_id")
    ).alias("kept")
    return _with_canonical_rows(documents, resemblance).select(
        "doc_id", "n_shingles", *result_columns
    )


def drop_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` component, choosing the minimum id and preserving all columns."""
    canonical_keys = materialize(
        _with_canonical_rows(documents, resemblance)
        .where("row = keeper.row")
        .select("row")
    )
    distinct_rows = stash_columns(documents, row=_row_key()).dropDuplicates(["row"])
    return restore_columns(
        distinct_rows.join(canonical_keys, "row", "left_semi"), documents
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids without co-locating copies of the same text."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def _with_canonical_rows(
    documents: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return each row's `doc_id`, `row`, `n_shingles` and `keeper`, a struct of its component's canonical row."""
    texts = documents.select("doc_id", _row_key().alias("row"), "text")
    current_row = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row")
    with shuffle_file_cleanup(documents.sparkSession):
        sketched = repartition_small_input(texts).withColumn(
            "sketch", resemblance.sketch("text")
        )
        sketches = materialize(sketched.select("doc_id", "row", "sketch.*"))
        distinct_sets = sketches.where("n_shingles > 0").groupBy("set_key")
        nodes = distinct_sets.agg(
            F.min(current_row).alias("keeper"), first("bands").alias("bands")
        )
        nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
        grouped = materialize(
            _with_roots(
                nodes.drop("bands"),
                _find_duplicate_components(nodes, texts, resemblance),
            )
        )

    canonical = grouped.groupBy("root").agg(F.min("keeper").alias("keeper"))
    set_lookup = lookup_join(
        grouped.drop("keeper"), canonical, ["root"], row_key=["node"]
    ).select("set_key", "keeper")
    joined = lookup_join(
        sketches.drop("bands"), set_lookup, ["set_key"], "left", row_key=["row"]
    )
    return joined.withColumn("keeper", coalesce("keeper", current_row))


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return the component `root` of every `node` connected to a node with a lower id."""
    banded = nodes.select("node", explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("n_nodes")
    )
    members = materialize(
        lookup_join(
            banded, buckets.where("n_nodes > 1"), ["bucket"], row_key=["node", "bucket"]
        )
    )

    member_keys = materialize(
        nodes.join(members.select("node").distinct(), "node").select(
            "node", "keeper.row"
        )
    )
    # Duplicates are dropped map-side, and the join reuses the partitioning, so the texts are shuffled only once.
    member_texts = texts.dropDuplicates(["row"]).join(member_keys, "row")
    shingle_sets = materialize(
        member_texts.select("node", resemblance.shingles("text").alias("shingles"))
    )

    roots = find_component_roots(
        materialize(_match_bucket_representatives(members, shingle_sets, resemblance))
    )
    candidates = materialize(
        _build_candidate_groups(_with_roots(members.where("n_nodes > 2"), roots))
    )
    if not candidates.isEmpty():
        pruned = materialize(
            _prune_candidates(
                materialize(candidates.join(shingle_sets, "node")), resemblance
            )
        )
        new_edges = materialize(_match_candidates_blockwise(pruned, resemblance))
        if not new_edges.isEmpty():
            roots = find_component_roots(new_edges.union(roots.select("node", "root")))
    release_materialized(members, shingle_sets)
    return roots


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _match_bucket_representatives(
    members: DataFrame, shingle_sets: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    pairs = materialize(
        members.where("node != hub")
        .select("node", col("hub").alias("other"))
        .distinct()
    )
    representative_sets = shingle_sets.toDF("other", "other_shingles")
    paired_sets = lookup_join(
        pairs, representative_sets, ["other"], row_key=["node"]
    ).join(shingle_sets, "node")
    n_shared = size(array_intersect("shingles", "other_shingles")).cast("long")
    n_union = size("shingles") - n_shared + size("other_shingles")
    return paired_sets.where(resemblance.is_reached(n_shared, n_union)).select(
        "node", "other"
    )


def _build_candidate_groups(members: DataFrame) -> DataFrame:
    """Return `arena`, `node` and `root` for multi-component buckets, where `arena` is the largest component's root."""
    component_sizes = members.groupBy("bucket", "root").agg(
        count("*").alias("n_members")
    )
    largest_component = max_by("root", struct("n_members", -col("root")))
    buckets = component_sizes.groupBy("bucket").agg(
        largest_component.alias("arena"), count("*").alias("n_groups")
    )
    candidates = lookup_join(
        members, buckets.where("n_groups > 1"), ["bucket"], row_key=["node", "bucket"]
    )
    return candidates.select("arena", "node", "root").distinct()


def _prune_candidates(
    candidates: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Keep candidates that could match another component. `shared` lists their shingles found in other components."""
    candidate_keys = ["arena", "node", "root"]
    join_keys = ["arena", "shingle"]
    with_sizes = candidates.withColumn("n_shingles", size("shingles").cast("long"))
    exploded = with_sizes.select(
        *candidate_keys, "n_shingles", explode("shingles").alias("shingle")
    )
    overlap = (
        exploded.groupBy(join_keys)
        .agg((F.min("root") != F.max("root")).alias("is_shared"))
        .where("is_shared")
    )
    shared = lookup_join(
        exploded,
        overlap.select(join_keys),
        join_keys,
        "left_semi",
        row_key=["node", "shingle"],
    )
    shared_sets = shared.groupBy(*candidate_keys, "n_shingles").agg(
        collect_list("shingle").alias("shared")
    )
    return shared_sets.where(
        resemblance.is_reached(size("shared").cast("long"), col("n_shingles"))
    )


def _match_candidates_blockwise(
    candidates: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Compare candidates block by block and return edges between the roots of matching nodes.

    The largest component's blocks are numbered last and are compared only with blocks of the other components.
    """
    is_outer = col("root") != col("arena")
    block_fraction = least(
        (size("shared") + _WEIGHT_PER_NODE) / rows_per_task(candidates.sparkSession),
        lit(1),
    )
    block_counts = candidates.groupBy("arena").agg(
        ceil(F.sum(when(is_outer, block_fraction).otherwise(0))).alias("n_outer"),
        ceil(F.sum(when(is_outer, 0).otherwise(block_fraction))).alias("n_inner"),
    )
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    node_hash = xxhash64("node")
    block = when(is_outer, pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, n_inner)
    )
    paired_blocks = sequence(
        lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    tiled = (
        lookup_join(
            candidates, block_counts.where("n_outer > 0"), ["arena"], row_key=["node"]
        )
        .select("*", block.alias("block"), explode(paired_blocks).alias("met"))
        .withColumns({"left": least("block", "met"), "right": greatest("block", "met")})
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        block, sizes, roots = (
            tile[name].to_numpy() for name in ("block", "n_shingles", "root")
        )
        left, right = (block == tile[side][0].as_py() for side in ("left", "right"))
        n_shared = _intersection_sizes(*flatten_list_array(tile["shared"]), left, right)
        is_match = resemblance.is_reached(
            n_shared, sizes[left, None] + sizes[right] - n_shared
        )
        rows, columns = np.nonzero(is_match & (roots[left, None] != roots[right]))
        union_find = UnionFind()
        union_find.unite(roots[left][rows], roots[right][columns])
        return pa.table(union_find.links_to_roots())

    return tiled.groupBy("arena", "left", "right").applyInArrow(
        find_tile_edges, EDGE_SCHEMA
    )


def _intersection_sizes(
    shingles: np.ndarray, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of the `left` and `right` shingle sets. Self-pairs may be undercounted."""
    set_indices, codes = (
        parent_indices(lengths),
        np.unique(shingles, return_inverse=True)[1],
    )
    on_left, on_right = (
        np.bincount(codes, side[set_indices]) > 0 for side in (left, right)
    )
    is_shared = on_left & on_right & (np.bincount(codes) > 1)
    set_indices, columns = (
        set_indices[is_shared[codes]],
        (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]],
    )
    n_shared = np.zeros((left.sum(), right.sum()), np.int64)
    for start in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, is_shared.sum() - start)
        in_batch = (columns >= start) & (columns < start + width)
        indicators = np.zeros((len(lengths), width), np.float32)
        indicators[set_indices[in_batch], columns[in_batch] - start] = 1
        n_shared += (indicators[left] @ indicators[right].T).astype(np.int64)
    return n_shared

"""Build a k-nearest-neighbour graph by inner product, using NN-descent.

Follows Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures" (2011).
Starting from random edges, each iteration compares every node's neighbours with each other (the local join), and each
node keeps its best candidates so far. As in the paper, a node's neighbourhood is its k neighbours plus up to k reverse
neighbours, resampled in each iteration, and pairs that have already been compared are skipped.

An iteration joins the neighbourhoods with their members' vectors and regroups the candidates. Nodes are partitioned
into shards of bounded size, and a vector is sent once to each shard that needs it, so even a hub connected to every
node does not overload a task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    floor,
    forall,
    get,
    inline,
    lit,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from firnline.llm.arrays import (
    factorize,
    flatten_list_array,
    lexicographic_argsort,
    list_array_to_matrix,
    parent_indices,
    matrix_to_list_array,
    run_start_mask,
    to_list_array,
)
from firnline.llm.frames import shuffle_file_cleanup, uniform
from firnline.operators.ordering import number_rows
from firnline.sources.folders import materialize, release_materialized

# Number of top-scoring candidates proposed to each member of a neighbourhood.
_CANDIDATES_PER_MEMBER = 4
_NEIGHBOURHOODS_PER_PRODUCT = 64


@dataclass(frozen=True)
class NeighbourGraph:
    """`nodes` has one row per vector: `node` (0-based, in id order), `vec_id`, `vector`, `neighbours` and `links`.

    `neighbours` holds the nearest nodes found, nearest first. `links` holds the edges a search traverses: the
    neighbours, the nearest reverse neighbours, and the next node, which makes the graph strongly connected.
    """

    nodes: DataFrame
    n_nodes: int
    n_shards: int
    width: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        n_neighbours: int = 32,
        max_iterations: int | None = None,
        convergence_threshold: float = 0.1,
        shard_nodes: int = 4096,
    ) -> NeighbourGraph:
        """Index every valid row of `vectors` (`vec_id`, `embedding`); see `filter_valid_vectors`.

        Stops when the fraction of new edges is at most `convergence_threshold`, or after `max_iterations` (by default
        log2 of the number of vectors). Shorter vectors are zero-padded and other columns are ignored. An empty
        DataFrame produces an empty graph.
        """
        spark = vectors.sparkSession
        with shuffle_file_cleanup(spark):
            valid = materialize(filter_valid_vectors(vectors))
            max_abs = array_max(transform("vector", lambda value: F.abs(value)))
            n_nodes, width, scale = valid.agg(
                count("*"), F.max(size("vector")), F.max(max_abs)
            ).first()
            numbered = number_rows(
                valid, "node", ["vec_id"], row_key=["vec_id"], after=-1
            )
            nodes = materialize(
                numbered.withColumn("vector", pad_or_truncate("vector", width or 0))
            )
            n_shards = max(
                math.ceil(n_nodes / shard_nodes), spark.sparkContext.defaultParallelism
            )
            if n_nodes < 2:
                empty = array().cast("array<long>")
                return cls(
                    nodes.withColumns({"neighbours": empty, "links": empty}),
                    n_nodes,
                    n_shards,
                    width or 0,
                )

            descent = _NNDescent(
                nodes, n_nodes, n_shards, min(n_neighbours, n_nodes - 1), scale
            )
            knn_lists = materialize(descent.random_lists())
            for iteration in range(max_iterations or n_nodes.bit_length()):
                observation, prev_lists = Observation(), knn_lists
                n_new = F.sum(size(array_remove("is_new", False))).alias("n_new")
                knn_lists = materialize(
                    descent.improve(prev_lists, iteration).observe(observation, n_new)
                )
                release_materialized(prev_lists)
                if (
                    observation.get["n_new"]
                    <= convergence_threshold * n_nodes * descent.n_neighbours
                ):
                    break
            linked_nodes = materialize(nodes.join(descent.links(knn_lists), "node"))
            release_materialized(valid, nodes, knn_lists)
        return cls(linked_nodes, n_nodes, n_shards, width)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and a finite, non-zero vector containing no nulls.

    Valid rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = vectors.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )


def pad_or_truncate(vector: Column | str, width: int) -> Column:
    """Zero-pad or truncate the vector to `width`. Neither changes its inner product with vectors of that width."""
    return F.slice(
        concat(vector, array_repeat(get(vector, 0) - get(vector, 0), width)), 1, width
    )


@dataclass(frozen=True)
class _NNDescent:
    """Iteratively refines k-NN lists (`node`, `neighbours`, `scores`, `is_new`). Node n is in shard n % n_shards."""

    nodes: DataFrame
    n_nodes: int
    n_shards: int
    n_neighbours: int
    scale: float

    def random_lists(self) -> DataFrame:
        """Sample distinct neighbours, one per stratum of the other nodes, scored -inf so any candidate beats them."""

        def sample_neighbour(stratum: Column) -> Column:
            start, end = (
                floor((stratum + offset) * (self.n_nodes - 1) / self.n_neighbours)
                for offset in (0, 1)
            )
            return (
                col("node")
                + 1
                + start
                + floor(uniform("node", stratum) * (end - start))
            ) % self.n_nodes

        return self.nodes.select(
            "node",
            transform(
                sequence(lit(0).cast("long"), lit(self.n_neighbours - 1)),
                sample_neighbour,
            ).alias("neighbours"),
            array_repeat(lit(float("-inf")).cast("float"), self.n_neighbours).alias(
                "scores"
            ),
            array_repeat(lit(True), self.n_neighbours).alias("is_new"),
        )

    def improve(self, knn_lists: DataFrame, iteration: int) -> DataFrame:
        n_shards = self.n_shards
        n_neighbours = self.n_neighbours
        scale = self.scale

        def generate_candidates(members: pa.Table) -> pa.Table:
            nodes, neighbours, scores = _local_join(members.sort_by("node"), scale)
            top_k = _top_k_per_node(nodes, neighbours, scores, n_neighbours)
            top_k = top_k[lexicographic_argsort(nodes[top_k] % n_shards)]
            shards, sizes = np.unique(nodes[top_k] % n_shards, return_counts=True)
            columns = {"nodes": nodes, "others": neighbours, "scores": scores}
            packed = {
                name: to_list_array(values[top_k], sizes)
                for name, values in columns.items()
            }
            return pa.table({"shard": shards, **packed})

        def merge_candidates(current: pa.Table, shard_candidates: pa.Table) -> pa.Table:
            return _merge_neighbour_lists(current, shard_candidates, n_neighbours)

        min_scores = knn_lists.select("node", array_min("scores").alias("floor"))
        node_vectors = self.nodes.select("node", "vector").join(min_scores, "node")
        members = self._memberships(knn_lists, iteration).join(node_vectors, "node")
        candidates = members.groupBy("shard").applyInArrow(
            generate_candidates,
            "shard long, nodes array<long>, others array<long>, scores array<float>",
        )
        by_shard = knn_lists.withColumn("shard", col("node") % n_shards).groupBy(
            "shard"
        )
        return by_shard.cogroup(candidates.groupBy("shard")).applyInArrow(
            merge_candidates,
            "node long, neighbours array<long>, scores array<float>, is_new array<boolean>",
        )

    def links(self, knn_lists: DataFrame) -> DataFrame:
        reverse_edges = self._reversed(_explode_edges(knn_lists), desc("score"))
        reverse_edges = reverse_edges.groupBy("node").agg(
            collect_list("neighbour").alias("pointing")
        )
        successor = array((col("node") + 1) % self.n_nodes)
        links = array_distinct(
            concat("neighbours", coalesce("pointing", array()), successor)
        )
        return knn_lists.join(reverse_edges, "node", "left").select(
            "node", "neighbours", links.alias("links")
        )

    def _memberships(self, knn_lists: DataFrame, iteration: int) -> DataFrame:
        """Return the neighbourhood memberships (`seats`) of each `node` in each `shard`.

        A membership is encoded as twice the centre node's row in the shard, plus 1 if the edge is new.
        """
        edges = _explode_edges(knn_lists)
        centres = knn_lists.select(
            "node", col("node").alias("neighbour"), lit(iteration == 0).alias("is_new")
        )
        reverse_edges = self._reversed(
            edges, xxhash64("node", "neighbour", lit(iteration))
        )
        neighbourhoods = (
            edges.unionByName(reverse_edges).drop("score").unionByName(centres)
        )
        code = floor(col("node") / self.n_shards).cast("int") * 2 + col("is_new").cast(
            "int"
        )
        members = neighbourhoods.select(
            "neighbour", col("node") % self.n_shards, code
        ).toDF("node", "shard", "seat")
        return members.groupBy("node", "shard").agg(collect_list("seat").alias("seats"))

    def _reversed(self, edges: DataFrame, order_by: Column) -> DataFrame:
        """Reverse the edges and keep at most `n_neighbours` per node. Spark also limits them before the shuffle."""
        reverse_edges = edges.withColumns(
            {"node": col("neighbour"), "neighbour": col("node")}
        )
        rank = row_number().over(
            Window.partitionBy("node").orderBy(order_by, "neighbour")
        )
        return (
            reverse_edges.withColumn("rank", rank)
            .where(col("rank") <= self.n_neighbours)
            .drop("rank")
        )


def _explode_edges(knn_lists: DataFrame) -> DataFrame:
    exploded = knn_lists.select(
        "node", inline(arrays_zip("neighbours", "scores", "is_new"))
    )
    return exploded.toDF("node", "neighbour", "score", "is_new")


def _local_join(members: pa.Table, scale: float) -> tuple[np.ndarray, ...]:
    """Return nodes, candidates and scores for each member's best matches in each of its neighbourhoods.

    Candidates that score below the member's current worst neighbour are dropped.
    """
    nodes = members["node"].to_numpy()
    min_scores = members["floor"].to_numpy()
    vectors = (list_array_to_matrix(members["vector"]) / scale).astype(np.float32)
    memberships, n_memberships = flatten_list_array(members["seats"])
    member_idx = parent_indices(n_memberships)
    first_idx, codes = factorize(memberships // 2, member_idx)
    centre = memberships[first_idx] // 2
    slot = _ranks_in_runs(centre)
    neighbourhoods = np.full((centre[-1] + 1, slot.max() + 1), -1)
    is_new = np.zeros(neighbourhoods.shape, bool)
    neighbourhoods[centre, slot], is_new[centre, slot] = (
        member_idx[first_idx],
        np.bincount(codes, memberships % 2) > 0,
    )

    candidates = []
    for start in range(0, len(neighbourhoods), _NEIGHBOURHOODS_PER_PRODUCT):
        batch = neighbourhoods[start : start + _NEIGHBOURHOODS_PER_PRODUCT]
        is_old = ~is_new[start : start + _NEIGHBOURHOODS_PER_PRODUCT]
        scores = vectors[batch] @ vectors[batch].transpose(0, 2, 1)
        skip_mask = (is_old[:, :, None] & is_old[:, None, :]) | np.eye(
            neighbourhoods.shape[1], dtype=bool
        )
        np.putmask(scores, skip_mask | (batch < 0)[:, None, :], -np.inf)
        centre, slot = np.nonzero(batch >= 0)
        scores = scores[centre, slot]
        member = batch[centre, slot]
        for _ in range(_CANDIDATES_PER_MEMBER):
            best_idx = np.arange(len(scores)), scores.argmax(axis=1)
            best_scores = scores[best_idx]
            scores[best_idx] = -np.inf
            is_eligible = (best_scores >= min_scores[member]) & (best_scores > -np.inf)
            scores = scores[is_eligible]
            member = member[is_eligible]
            centre = centre[is_eligible]
            candidates.append(
                (
                    nodes[member],
                    nodes[batch[centre, best_idx[1][is_eligible]]],
                    best_scores[is_eligible],
                )
            )
    return tuple(map(np.concatenate, zip(*candidates)))


def _merge_neighbour_lists(
    current: pa.Table, candidates: pa.Table, n_neighbours: int
) -> pa.Table:
    """Keep the top k of the current and candidate neighbours. A scored edge replaces its unscored random duplicate."""
    old = [np.repeat(current["node"].to_numpy(), n_neighbours)]
    old += [flatten_list_array(current[name])[0] for name in ("neighbours", "scores")]
    new = [
        flatten_list_array(candidates[name])[0]
        for name in ("nodes", "others", "scores")
    ]
    is_scored = old[2] > -np.inf
    nodes, neighbours, scores = (
        np.concatenate([old_col[is_scored], new_col, old_col[~is_scored]])
        for old_col, new_col in zip(old, new)
    )
    top_k = _top_k_per_node(nodes, neighbours, scores, n_neighbours).reshape(
        -1, n_neighbours
    )
    columns = {
        "neighbours": neighbours[top_k],
        "scores": scores[top_k],
        "is_new": top_k >= is_scored.sum(),
    }
    return pa.table(
        {"node": nodes[top_k[:, 0]]}
        | {name: matrix_to_list_array(values) for name, values in columns.items()}
    )


def _top_k_per_node(
    nodes: np.ndarray, neighbours: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices of each node's top `k` distinct neighbours, sorted by node and descending score.

    Duplicate pairs keep their first occurrence.
    """
    first_idx, _ = factorize(nodes, neighbours)
    # Viewed as integers, non-negative floats sort by value and negative floats by magnitude.
    bits = scores[first_idx].view(np.uint32)
    ranked = first_idx[
        lexicographic_argsort(
            nodes[first_idx], np.where(bits >> 31, bits, bits ^ np.uint32(2**31 - 1))
        )
    ]
    return ranked[_ranks_in_runs(nodes[ranked]) < k]


def _ranks_in_runs(keys: np.ndarray) -> np.ndarray:
    positions = np.arange(len(keys))
    return positions - np.maximum.accumulate(positions * run_start_mask(keys))

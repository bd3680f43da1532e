"""Greedy search of a neighbour graph for the vectors with the largest inner product, for all queries at once.

Each query keeps a beam of the best nodes that it has seen. In a hop, the links of the newcomers to its beam are joined
from the graph and scored at the shards that hold their vectors. The search ends when no beam has a newcomer. A query
never holds more than its beam and the beam's links, and a shard that many queries ask is copied to several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from firnline.llm.arrays import (
    flatten_list_array,
    list_array_to_matrix,
    lengths_to_offsets,
    run_start_mask,
    sorted_distinct,
    to_list_array,
)
from firnline.llm.frames import shuffle_file_cleanup
from firnline.llm.nn_descent import (
    NeighbourGraph,
    pad_or_truncate,
    filter_valid_vectors,
)
from firnline.operators.ordering import array_literal
from firnline.operators.skew import rows_per_task
from firnline.sources.folders import materialize, release_materialized

_N_ENTRY_POINTS = 32
# A question to a shard weighs as much as one row for every so many of its vector's elements and its nodes.
_NUMBERS_PER_ROW = 32
# The busiest shards get lanes by their own load, and all others as many as the last of these.
_N_HOT_SHARDS = 200


@dataclass(frozen=True)
class SearchResult:
    """`neighbours` (`query_id`, `rank`, `vec_id`, `score`), with the recall that was measured for their beam width."""

    neighbours: DataFrame
    recall: float
    beam_width: int


def search(
    graph: NeighbourGraph, queries: DataFrame, k: int = 20, beam_width: int = 256
) -> DataFrame:
    """The `k` nearest vectors found for each of `queries` (`vec_id`, `embedding`), or all if there are fewer.

    Rows are `query_id`, `rank` (from 1), `vec_id` and `score`, the inner product in double precision. Ties go to the
    smaller id, and the vector with the query's own id is left out. Queries are read as by `usable_vectors`, so unusable
    ones have no rows. Other columns are ignored. Without queries or nodes the result is empty.
    """
    if not 0 < k < beam_width:
        raise ValueError(
            "The beam must be wider than the positive number of neighbours wanted."
        )
    with shuffle_file_cleanup(queries.sparkSession):
        walkers = materialize(
            _with_score_requests(_init_search_state(graph, queries), graph)
        )
        while (n_lanes := _tasks_per_shard(walkers, graph)) is not None:
            earlier = walkers
            moved = materialize(
                _update_beams(
                    earlier,
                    _score_candidates(earlier, graph, n_lanes, beam_width),
                    beam_width,
                )
            )
            walkers = materialize(
                _with_score_requests(_expand_candidates(moved, graph), graph)
            )
            release_materialized(earlier, moved)
    best = arrays_zip(*(F.slice(name, 1, k + 1) for name in ("beam", "scores")))
    found = walkers.select("query_id", inline(best)).toDF("query_id", "node", "score")
    return _top_k(found.join(graph.nodes.select("node", "vec_id"), "node"), k)


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    *,
    beam_width: int = 256,
    least_recall: float = 0.93,
    n_probes: int = 200,
) -> SearchResult:
    """`search`, with the beam doubled until `least_recall` is reached. A beam as wide as the graph finds everything.

    Recall is measured against brute force over all vectors, for `n_probes` queries that are drawn by their id's hash.
    """
    probes = filter_valid_vectors(queries).orderBy(xxhash64("vec_id")).limit(n_probes)
    exact = materialize(
        exact_neighbours(
            graph, probes.withColumnRenamed("vector", "embedding"), k, n_probes
        )
    )
    while True:
        found = materialize(search(graph, queries, k, beam_width))
        measured = recall(found, exact)
        if measured >= least_recall or beam_width >= graph.n_nodes:
            return SearchResult(found, measured, beam_width)
        beam_width *= 2


def exact_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int = 20, most_queries: int = 1000
) -> DataFrame:
    """What `search` should find, by brute force, for a few queries that travel to every task."""
    collected = _query_vectors(graph, queries).limit(most_queries + 1).toArrow()
    if len(collected) > most_queries:
        raise ValueError(f"Brute force takes at most {most_queries} queries.")
    query_ids = collected["query_id"].to_numpy()
    matrix = (
        list_array_to_matrix(collected["vector"])
        .reshape(len(query_ids), graph.width)
        .astype(np.float64)
    )

    def best_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = list_array_to_matrix(batch["vector"]).astype(np.float64)
            for query_id, query in zip(query_ids, matrix):
                scores = _inner_products(vectors, query)
                best = _top_k_indices(scores, ids, k + 1)
                columns = np.full(len(best), query_id), ids[best], scores[best]
                yield pa.record_batch(list(columns), ["query_id", "vec_id", "score"])

    candidates = graph.nodes.select("vec_id", "vector")
    return _top_k(
        candidates.mapInArrow(
            best_in_batches, "query_id long, vec_id long, score double"
        ),
        k,
    )


def recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the exact neighbours that were found, where one that ties with the last of them is as good."""
    wanted = exact.groupBy("query_id").agg(F.min("score").alias("last_score"))
    n_wanted = exact.count()
    return (
        found.join(wanted, "query_id").where("score >= last_score").count() / n_wanted
        if n_wanted
        else 1.0
    )


def _query_vectors(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    return (
        filter_valid_vectors(queries)
        .select("vec_id", pad_or_truncate("vector", graph.width))
        .toDF("query_id", "vector")
    )


def _init_search_state(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Walkers with empty beams, whose first `candidates` are a few random nodes and the query's own, if it has one."""
    own_nodes = graph.nodes.select(col("vec_id").alias("query_id"), "node")
    n_drawn = min(_N_ENTRY_POINTS, graph.n_nodes)
    drawn = (
        pmod(xxhash64("query_id", lit(number)), lit(graph.n_nodes))
        for number in range(n_drawn)
    )
    return (
        _query_vectors(graph, queries)
        .join(own_nodes, "query_id", "left")
        .select(
            "query_id",
            "vector",
            array().cast("array<long>").alias("beam"),
            array().cast("array<double>").alias("scores"),
            array_compact(array("node", *drawn)).alias("candidates"),
        )
    )


def _with_score_requests(walkers: DataFrame, graph: NeighbourGraph) -> DataFrame:
    """Turn the `candidates` that are not in the beam into `questions`: for each shard, the rows to be scored there."""
    n_shards = graph.n_shards
    shard_rows = graph.n_nodes // graph.n_shards + 1

    @arrow_udf("array<struct<shard: long, rows: array<int>>>")
    def questions(candidates: pa.Array, beams: pa.Array) -> pa.Array:
        shards, sizes, rows = [], [], []
        for nodes, beam in zip(_split_list_array(candidates), _split_list_array(beams)):
            nodes = nodes[~np.isin(nodes, beam)]
            shard, row = np.divmod(
                sorted_distinct(nodes % n_shards * shard_rows + nodes // n_shards),
                shard_rows,
            )
            starts = np.flatnonzero(run_start_mask(shard))
            shards.append(shard[starts])
            sizes.append(np.diff(starts, append=len(shard)))
            rows.append(row.astype(np.int32))
        fields = [
            pa.array(np.concatenate(shards)),
            to_list_array(np.concatenate(rows), np.concatenate(sizes)),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["shard", "rows"]),
            [len(own) for own in shards],
        )

    return walkers.withColumn("questions", questions("candidates", "beam")).drop(
        "candidates"
    )


def _tasks_per_shard(walkers: DataFrame, graph: NeighbourGraph) -> Column | None:
    """How many tasks share the questions to a `shard`, or None if nobody has a question."""
    weight = F.sum((size("rows") + graph.width) / _NUMBERS_PER_ROW).alias("weight")
    loads = walkers.select(inline("questions")).groupBy("shard").agg(weight)
    busiest = loads.orderBy(desc("weight")).take(_N_HOT_SHARDS)
    if not busiest:
        return None
    limit = rows_per_task(walkers.sparkSession)
    lanes = [
        {"shard": shard, "n_lanes": math.ceil(load / limit)} for shard, load in busiest
    ]
    by_shard = map_from_entries(
        array_literal(lanes, "array<struct<shard: long, n_lanes: int>>")
    )
    return coalesce(by_shard[col("shard")], lit(lanes[-1]["n_lanes"]))


def _score_candidates(
    walkers: DataFrame, graph: NeighbourGraph, n_lanes: Column, beam_width: int
) -> DataFrame:
    """Per question, the `nodes` and `scores` that are good enough for the query's beam."""
    n_shards = graph.n_shards

    def answer(asked: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        vectors = list_array_to_matrix(shard["vector"]).astype(np.float64)
        kept_nodes, kept_scores = [], []
        for rows, query, floor in zip(
            _split_list_array(asked["rows"]),
            _split_list_array(asked["vector"]),
            asked["floor"].to_numpy(),
        ):
            scores = _inner_products(vectors.take(rows, axis=0), query)
            rows = rows[scores >= floor]
            scores = scores[scores >= floor]
            best = (
                _top_k_indices(scores, rows, beam_width)
                if len(rows) > beam_width
                else slice(None)
            )
            kept_nodes.append(nodes[rows[best]])
            kept_scores.append(scores[best])
        lists = pa.array(kept_nodes, pa.list_(pa.int64())), pa.array(
            kept_scores, pa.list_(pa.float64())
        )
        return pa.table([asked["query_id"], *lists], ["query_id", "nodes", "scores"])

    floor = coalesce(get("scores", beam_width - 1), lit(float("-inf"))).alias("floor")
    asked = walkers.select("query_id", "vector", floor, inline("questions"))
    asked = asked.withColumn("lane", pmod(F.hash("query_id"), n_lanes))
    shards = graph.nodes.select(
        "node", "vector", (col("node") % n_shards).alias("shard")
    )
    copies = shards.withColumn("lane", explode(sequence(lit(0), n_lanes - 1)))
    together = asked.groupBy("shard", "lane").cogroup(copies.groupBy("shard", "lane"))
    answers = together.applyInArrow(
        answer, "query_id long, nodes array<long>, scores array<double>"
    )
    return answers.where("size(nodes) > 0")


def _update_beams(walkers: DataFrame, answers: DataFrame, beam_width: int) -> DataFrame:
    """Merge the answers into the beams, and name the `newcomers`."""

    @arrow_udf("struct<beam: array<long>, scores: array<double>>")
    def best_of(all_nodes: pa.Array, all_scores: pa.Array) -> pa.Array:
        (nodes, sizes), (scores, _) = flatten_list_array(all_nodes), flatten_list_array(
            all_scores
        )
        bounds = lengths_to_offsets(sizes)
        queries = map(slice, bounds, bounds[1:])
        best = np.concatenate(
            [
                own.start + _top_k_indices(scores[own], nodes[own], beam_width)
                for own in queries
            ]
        )
        sizes = np.minimum(sizes, beam_width)
        fields = [to_list_array(nodes[best], sizes), to_list_array(scores[best], sizes)]
        return pa.StructArray.from_arrays(fields, ["beam", "scores"])

    gathered = answers.groupBy("query_id").agg(
        collect_list(struct("nodes", "scores")).alias("answers")
    )
    nodes, scores = (
        concat(own, coalesce(flatten(answered), array()))
        for own, answered in (("beam", "answers.nodes"), ("scores", "answers.scores"))
    )
    merged = walkers.join(gathered, "query_id", "left").withColumn(
        "best", best_of(nodes, scores)
    )
    return merged.select(
        "query_id",
        "vector",
        "best.*",
        array_except("best.beam", "beam").alias("newcomers"),
    )


def _expand_candidates(walkers: DataFrame, graph: NeighbourGraph) -> DataFrame:
    """Replace the `newcomers` by the `candidates` that they link to."""
    visits = walkers.select("query_id", explode("newcomers").alias("node"))
    linked = visits.join(graph.nodes.select("node", "links"), "node").select(
        "query_id", "links"
    )
    reached = linked.groupBy("query_id").agg(
        flatten(collect_list("links")).alias("candidates")
    )
    return walkers.drop("newcomers").join(reached, "query_id", "left")


def _top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scored.where("vec_id != query_id").select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Unlike a BLAS product, this rounds every row alike, so equal vectors tie exactly."""
    return np.einsum("ij,j->i", vectors, query.astype(np.float64))


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, limit: int) -> np.ndarray:
    """The positions of the `limit` highest scores, highest first, with ties to the smaller id."""
    lowest = np.partition(scores, -limit)[-limit] if len(scores) > limit else -np.inf
    contenders = np.flatnonzero(scores >= lowest)
    return contenders[np.lexsort((ids[contenders], -scores[contenders]))[:limit]]


def _split_list_array(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    flat, lengths = flatten_list_array(lists)
    return np.split(flat, np.cumsum(lengths))[:-1]

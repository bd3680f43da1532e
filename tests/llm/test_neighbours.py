"""Tests that compare the nearest-neighbour graph and graph search with brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from firnline.llm.graph_search import search, search_to_recall
from firnline.llm.nn_descent import NeighbourGraph
from tests.support.compare import assert_rows_equal


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).withColumn("node", lit("x"))


def find_exact_neighbours(embeddings, query_id, k):
    scores = (embeddings * embeddings[query_id]).sum(axis=1)
    return [
        vec_id
        for vec_id in np.lexsort((np.arange(len(embeddings)), -scores)).tolist()
        if vec_id != query_id
    ][:k]


def test_graph_and_search_reach_high_recall_with_hub_node(spark, as_on_a_cluster):
    embeddings = np.random.default_rng(1).normal(size=(1200, 12))
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    embeddings[7] *= 50
    embeddings_df = create_embeddings_df(spark, list(enumerate(embeddings.tolist())))
    graph = NeighbourGraph.build(embeddings_df, n_neighbours=16, shard_nodes=200)
    adjacency = dict(graph.nodes.select("node", "neighbours").collect())
    assert sorted(adjacency) == list(range(1200))
    assert (
        np.mean(
            [
                len(
                    set(neighbour_ids)
                    & set(find_exact_neighbours(embeddings, node, 16))
                )
                / 16
                for node, neighbour_ids in adjacency.items()
            ]
        )
        > 0.9
    )

    result = search_to_recall(
        graph, embeddings_df.where("vec_id % 20 = 0"), k=10, beam_width=24
    )
    neighbours = result.neighbours.toPandas().sort_values(["query_id", "rank"])
    hits = [
        len(set(group.vec_id) & set(find_exact_neighbours(embeddings, query_id, 10)))
        for query_id, group in neighbours.groupby("query_id")
    ]
    assert len(neighbours) == 600
    assert result.recall == pytest.approx(sum(hits) / 600) and result.recall >= 0.93
    np.testing.assert_allclose(
        neighbours.score,
        (embeddings[neighbours.query_id] * embeddings[neighbours.vec_id]).sum(axis=1),
        rtol=1e-12,
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (-5, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (3, [0.5, 9.0]),
        (4, [1.0]),
        (9, [-2.0, 1e100]),
        (9, [-2.0, 1e100]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 20)]
    )
    queries_df = embeddings_df.where("vec_id IN (3, 22, 24)").union(
        create_embeddings_df(spark, [(100, [-1.0, 0.0, 7.0])])
    )
    expected = [(3, 1, -5, 1), (3, 2, 4, 1), (3, 3, 9, -2)]
    expected += [(100, 1, 9, 2), (100, 2, -5, -1), (100, 3, 3, -1), (100, 4, 4, -1)]
    assert_rows_equal(search(NeighbourGraph.build(embeddings_df), queries_df), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    result = search_to_recall(
        NeighbourGraph.build(create_embeddings_df(spark, rows)),
        create_embeddings_df(spark, [(0, [1.0])]),
    )
    assert result.neighbours.isEmpty() and result.recall == 1

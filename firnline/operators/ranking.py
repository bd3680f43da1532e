"""Top-N comparisons against a focus entity, and full rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_last,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from firnline.functions.numbers import scale_to_unit
from firnline.operators.ordering import OrderedSeries
from firnline.operators.skew import lookup_join


def top_n_with_focus(
    scores: DataFrame, key: str, score: str, focus_key: str, focus_label: str, n: int
) -> DataFrame:
    """Return the top `n` rows by score, followed by the labelled `focus_key` row even if it is already in the top `n`.

    `scores` must have one row per `key`. Null scores rank last and ties are broken by key. `shade` holds the returned
    scores min-max scaled to [0, 1], for colouring a chart.
    """
    top_df = (
        scores.orderBy(desc_nulls_last(score), key)
        .limit(n)
        .withColumn("is_focus", lit(False))
    )
    combined_df = top_df.unionByName(
        scores.where(col(key) == focus_key).withColumn("is_focus", lit(True))
    )
    sort_key = struct(
        "is_focus",
        isnull(score).alias("unscored"),
        (-col(score)).alias("negated"),
        key,
        score,
    )
    collected_df = combined_df.agg(
        sort_array(collect_list(sort_key)).alias("standings"),
        F.min(score).alias("lowest"),
        F.max(score).alias("highest"),
    )
    ranked_df = collected_df.select(
        "lowest", "highest", posexplode("standings").alias("index", "row")
    ).select("*", "row.*")
    return ranked_df.select(
        "is_focus",
        key,
        when(col("is_focus"), focus_label).otherwise(col(key)).alias("label"),
        when(~col("is_focus"), col("index") + 1).alias("place"),
        score,
        scale_to_unit(col(score), col("lowest"), col("highest")).alias("shade"),
    )


def with_ranks(scores: DataFrame, key: str, **score_exprs: Column) -> DataFrame:
    """Add a descending rank column for each named score. Ties share a rank as in SQL RANK; nulls are unranked.

    Rows are counted per score and the running total is computed in ranges, so no task processes the whole table.
    """
    ranked_df = scores
    for name, score in score_exprs.items():
        score_counts = (
            scores.where(score.isNotNull()).groupBy((-score).alias("_negated")).count()
        )
        ordered = OrderedSeries.of(score_counts, [], ["_negated"], row_key=["_negated"])
        ranks = ordered.running_totals({"reached": col("count")}).select(
            "_negated", (col("reached") - col("count") + 1).alias(name)
        )
        ranked_df = lookup_join(
            ranked_df.withColumn("_negated", -score),
            ranks,
            ["_negated"],
            "left",
            row_key=[key],
        )
    return ranked_df.drop("_negated")

"""Mix the sources of a corpus to target weights, using only DataFrame operations.

Each source's target is filled with full epochs first. The remainder is a weighted sample without replacement, following
Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006): each document gets an exponential random
key divided by its quality weight, and documents are selected in key order until they fill the remaining budget.

To avoid sorting a whole source in one task, keys are bucketed into equal-width bands on a log scale. The logarithm of
an exponential key has a density of at most 1/e for any weight, so a band of width 1/sqrt(n) is expected to hold fewer
than sqrt(n) of a source's n documents. Prefix sums are computed within each band and across band totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from firnline.llm.frames import (
    stash_columns,
    null_to_empty,
    restore_columns,
    uniform,
    word_count,
)
from firnline.operators.ordering import OrderedSeries, nulls_last, number_rows
from firnline.operators.skew import lookup_join
from firnline.sources.folders import materialize

SourceWeights = Mapping[str | None, float] | Sequence[float]

# Quality weights are clamped to this range to keep every sampling key finite.
_LEAST_QUALITY, _MOST_QUALITY = 1e-12, 1e12


def letter_share(text: Column | str) -> Column:
    """Return the fraction of characters that are letters or whitespace, as a simple quality weight."""
    non_null_text = null_to_empty(text)
    return 1 - regexp_count(non_null_text, lit(r"[^\p{L}\p{M}\s]")) / (
        length(non_null_text) + 1
    )


@dataclass(frozen=True)
class Mix:
    """Allocate a budget of `budget_share` times the total corpus size across sources according to `weights`.

    `weights` is either a mapping by source, where missing sources get weight 0, or a sequence cycled over the sources
    in code-point order. Each target is capped at `most_epochs` times its source's size. The excess is redistributed by
    weight, and any budget that no source can absorb is left unused. Documents are never split, so a source misses its
    target by at most half a document. The result depends on the rows and the seed, not on partitioning or row order.

    The input needs `doc_id` and `source`, plus `text` unless `size` overrides the default word count. `quality`
    defaults to equal weights. Null is treated as its own source and sorts last. A null text or a null or negative size
    counts as 0. A null, NaN or non-positive quality is clamped to the minimum. Rows with duplicate or null ids share a
    random value but are still selected individually. Empty input produces an empty result.
    """

    weights: SourceWeights
    budget_share: float = 1.0
    most_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.most_epochs < 1:
            raise ValueError(
                "The budget must not be negative, and at least one epoch must be allowed."
            )
        if not self.weights or not all(
            0 <= weight < float("inf") for weight in _weight_values(self.weights)
        ):
            raise ValueError("Source weights must be given, finite and not negative.")

    def plan(
        self,
        documents: DataFrame,
        size: Column | None = None,
        quality: Column | None = None,
    ) -> DataFrame:
        """Return all rows, adding or replacing `size`, `source_size`, `target`, `copies` and `taken` (copies * size)."""
        planned = self._with_copies(documents, size, quality).withColumn(
            "taken", col("copies") * col("size")
        )
        return restore_columns(
            planned, documents, "size", "source_size", "target", "copies", "taken"
        )

    def apply(
        self,
        documents: DataFrame,
        size: Column | None = None,
        quality: Column | None = None,
    ) -> DataFrame:
        """Return the mixed corpus with the input schema, repeating each row once per sampled copy."""
        sampled = self._with_copies(documents, size, quality).where("copies > 0")
        return restore_columns(
            sampled.withColumn("epoch", explode(sequence(lit(1), "copies"))), documents
        )

    def _with_copies(
        self, documents: DataFrame, size: Column | None, quality: Column | None
    ) -> DataFrame:
        quality = (
            lit(1.0) if quality is None else nanvl(quality.cast("double"), lit(0.0))
        )
        weight = least(greatest(quality, lit(_LEAST_QUALITY)), lit(_MOST_QUALITY))
        keyed = stash_columns(
            documents,
            source=col("source"),
            size=greatest(
                (word_count("text") if size is None else size).cast("long"), lit(0)
            ),
            key=-log(uniform(lit(self.seed), "doc_id")) / weight,
            content=xxhash64("text") if size is None else lit(0),
            row=monotonically_increasing_id(),
        )
        df = materialize(keyed, compression="zstd")
        sources = _with_targets(
            _weighted_sources(df, self.weights), self.budget_share, self.most_epochs
        )
        cumulative = _with_cumulative_size(
            lookup_join(df, sources, ["source"], row_key=["row"], nulls_match=True)
        )

        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        remainder = col("target") - epochs * col("source_size")
        in_partial_epoch = col("size_before") + col("size") / 2 < remainder
        return cumulative.withColumn("copies", epochs + in_partial_epoch.cast("long"))


def _weight_values(weights: SourceWeights) -> list[float]:
    return [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]


def _weighted_sources(df: DataFrame, weights: SourceWeights) -> DataFrame:
    values = _weight_values(weights)
    sizes = materialize(
        df.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_rows")
        )
    )
    sources = number_rows(sizes, "source_no", nulls_last("source"), row_key=["source"])
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), value)
            for name, value in zip(weights, values)
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        weight = get(lit(values), ((col("source_no") - 1) % len(values)).cast("int"))
    return materialize(sources.withColumn("weight", weight))


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add `target` by water-filling: raise the budget per unit of weight until no more sources hit their cap."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    budget_per_weight, n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * budget_per_weight
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * budget_share
                - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("open_budget"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return sources.withColumn("target", least(cap, weight * budget_per_weight))
        budget_per_weight = max(
            budget_per_weight, totals.open_budget / totals.open_weight
        )
        n_capped = totals.n_full


def _with_cumulative_size(df: DataFrame) -> DataFrame:
    """Add `size_before`, the total size of the preceding documents in the same source, ordered by sampling key."""
    band_keys = ["source_no", "band"]
    banded = df.withColumn("band", floor(log("key") * sqrt("n_rows")))
    band_sizes = banded.groupBy(band_keys).agg(F.sum("size").alias("band_size"))
    running_total = F.sum("band_size").over(
        Window.partitionBy("source_no").orderBy("band")
    )
    offsets = materialize(
        band_sizes.select(
            *band_keys, (running_total - col("band_size")).alias("before_band")
        )
    )
    with_offsets = lookup_join(banded, offsets, band_keys, row_key=["row"])
    series = OrderedSeries.of(
        with_offsets, band_keys, ["key", "size", "content", "row"], row_key=["row"]
    )
    with_totals = series.running_totals({"in_band": col("size")})
    return with_totals.withColumn(
        "size_before", col("before_band") + col("in_band") - col("size")
    )

"""Exact, skew-aware window operations for series that may be too large for one task.

A window partitioned by series sorts each series in a single task. This module splits hot-key series into
contiguous ranges at fixed boundaries, evaluates windows per range, and passes minimal state between ranges:
a subtotal for running totals, or a few overlap rows for trailing windows. Other series are not split, and
without hot keys the plan is a plain window. The boundaries are literals in the query plan, so a retried task
assigns every row to the same range.

A DataFrame without keys is a single series. It is only left unsplit when its measured size is smaller than
one range, in which case Spark warns about an unpartitioned window.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    from_json,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    when,
)

from firnline.operators.skew import HotKeys, find_hot_keys, sample_deterministically
from firnline.sources.folders import materialize

_RANGE_ID = "_piece"
_UNSPLIT_RANGE_ID = -1
_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class OrderedSeries:
    """Rows grouped by `keys` and totally ordered by `order` (ascending, nulls first)."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    reach: int = 0
    hot: HotKeys | None = None
    n_pieces: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        *,
        row_key: Sequence[str],
        reach: int = 0,
    ) -> OrderedSeries:
        """Split the hot-key series in `df` into ranges. `reach` is the number of preceding rows `look_back` needs."""
        hot_keys = find_hot_keys(df, keys, row_key)
        if hot_keys is None:
            return cls(df, keys, order, reach)
        sort_key = struct(
            struct(lit(0), *keys).alias("series"),
            *(_alias_order_column(column, i) for i, column in enumerate(order)),
        )
        boundaries = _sample_range_boundaries(
            df, sort_key, hot_keys, row_key, max(reach, _SAMPLES_PER_RANGE)
        )
        if not boundaries:
            return cls(df, keys, order, reach)
        split_df, n_ranges = _with_range_ids(
            df, when(hot_keys.matches, sort_key), boundaries
        )
        return cls(split_df, keys, order, reach, hot_keys, n_ranges)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_RANGE_ID)

    def where(self, condition: Column) -> OrderedSeries:
        """Filter rows. Call `look_back` first, since filtering can leave ranges with fewer than `reach` rows."""
        return replace(self, frame=self.frame.where(condition), reach=0)

    def look_back(
        self, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> OrderedSeries:
        """Add window columns that depend on the current row and at most `reach` preceding rows."""
        if self.hot is None:
            return replace(
                self, frame=self.frame.withColumns(dict(build_columns(self._window)))
            )
        desc_window = self._partition.orderBy(*(desc(column) for column in self.order))
        overlap_df = (
            self._hot_rows.withColumn("_from_end", row_number().over(desc_window))
            .where(col("_from_end") <= self.reach)
            .drop("_from_end")
            .withColumns({_RANGE_ID: col(_RANGE_ID) + 1, "_borrowed": lit(True)})
        )
        extended_df = self.frame.withColumn("_borrowed", lit(False)).unionByName(
            overlap_df
        )
        result_df = extended_df.withColumns(dict(build_columns(self._window))).where(
            ~col("_borrowed")
        )
        return replace(self, frame=result_df.drop("_borrowed"))

    def running_totals(
        self,
        amounts: Mapping[str, Column],
        series_totals: bool = False,
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Add a per-series cumulative sum, including the current row, for each named integer column in `amounts`.

        With `series_totals`, `<name>_total` holds the sum over the whole series. Without keys, the result is globally
        ordered across partitions, so it can be written without another sort. With keys, `n_tasks` sets the number
        of partitions that the series and their ranges are distributed over.
        """
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        prefix_sums, other_sums = self._sums_of_other_pieces(amounts)
        columns = {
            name: F.sum(amount).over(running_window) + prefix_sums[name]
            for name, amount in amounts.items()
        }
        if series_totals:
            columns |= {
                f"{name}_total": F.sum(amounts[name]).over(full_window)
                + other_sums[name]
                for name in amounts
            }
        df = (
            self.frame.repartitionById(self.n_pieces, _RANGE_ID)
            if self.hot and not self.keys
            else self.frame
        )
        if n_tasks and self.keys:
            df = df.repartition(n_tasks, *self._piece_keys)
        return df.withColumns(columns).drop(_RANGE_ID)

    @property
    def _piece_keys(self) -> list[str]:
        return [*self.keys, *([_RANGE_ID] if self.hot else [])]

    @property
    def _partition(self) -> WindowSpec:
        return Window.partitionBy(*self._piece_keys)

    @property
    def _window(self) -> WindowSpec:
        return self._partition.orderBy(*self.order)

    @property
    def _hot_rows(self) -> DataFrame:
        return self.frame.where(self.hot.matches)

    def _sums_of_other_pieces(
        self, amounts: Mapping[str, Column]
    ) -> tuple[dict[str, Column], dict[str, Column]]:
        """Return each amount's sum over the preceding ranges, and over all other ranges, of a row's series."""
        if self.hot is None:
            zeros = dict.fromkeys(amounts, lit(0))
            return zeros, zeros
        sum_exprs = (F.sum(amount).alias(name) for name, amount in amounts.items())
        per_range = (
            self._hot_rows.groupBy(_RANGE_ID, *self.keys).agg(*sum_exprs).collect()
        )
        subtotals = sorted(
            (row for row in per_range if row[_RANGE_ID] != _UNSPLIT_RANGE_ID),
            key=lambda row: row[_RANGE_ID],
        )
        prefix_cols, other_cols = {}, {}
        for name in amounts:
            prefix_sums = [0] * self.n_pieces
            other_sums = [0] * self.n_pieces
            series_sums = Counter()
            ranges = [
                (row[_RANGE_ID], tuple(row[key] for key in self.keys), row[name])
                for row in subtotals
            ]
            for range_id, series_key, subtotal in ranges:
                prefix_sums[range_id] = series_sums[series_key]
                series_sums[series_key] += subtotal
            for range_id, series_key, subtotal in ranges:
                other_sums[range_id] = series_sums[series_key] - subtotal
            prefix_cols[name], other_cols[name] = _look_up_by_range(
                prefix_sums
            ), _look_up_by_range(other_sums)
        return prefix_cols, other_cols


def number_rows(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    *,
    row_key: Sequence[str],
    keys: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Assign consecutive row numbers in `order`, starting at `after` + 1, per key or globally if there are no keys."""
    numbered_df = OrderedSeries.of(df, keys, order, row_key=row_key).running_totals(
        {output_col: lit(1)}
    )
    return (
        numbered_df.withColumn(output_col, col(output_col) + after)
        if after
        else numbered_df
    )


def number_rows_unordered(
    df: DataFrame, output_col: str, after: int = 0, only: Column | None = None
) -> DataFrame:
    """Assign consecutive row numbers in arbitrary order, starting at `after` + 1, without sorting or shuffling rows.

    Rows are materialized with their position within each partition, so the numbers are stable. Rows that do not
    satisfy `only` are kept with a null row number.
    """
    # The ID only increments when the expression is evaluated, so skipped rows leave no gaps.
    row_id = (
        monotonically_increasing_id()
        if only is None
        else when(only, monotonically_increasing_id())
    )
    indexed_df = materialize(
        df.withColumns({_RANGE_ID: spark_partition_id(), output_col: row_id})
    )
    stats = sorted(
        indexed_df.groupBy(_RANGE_ID)
        .agg(coalesce(F.min(output_col), lit(0)), count(output_col))
        .collect()
    )
    offsets = [0] * (stats[-1][_RANGE_ID] + 1 if stats else 0)
    for partition_id, min_id, n_rows in stats:
        offsets[partition_id] = after + 1 - min_id
        after += n_rows
    return indexed_df.withColumn(
        output_col, col(output_col) + _look_up_by_range(offsets)
    ).drop(_RANGE_ID)


def nulls_last(*columns: str) -> list[Column]:
    """Return sort expressions that order `columns` ascending with nulls last."""
    return [expr for column in columns for expr in (isnull(column), col(column))]


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return from_json(lit(json.dumps(values)), data_type)


def _sample_range_boundaries(
    df: DataFrame,
    sort_key: Column,
    hot_keys: HotKeys,
    row_key: Sequence[str],
    step: int,
) -> list[dict]:
    """Return sorted range boundaries for splitting the hot-key series.

    Every `step`-th distinct sampled row becomes a boundary, so a range between two boundaries has at least `step` rows.
    About `step` rows are sampled per range, regardless of the size of the DataFrame.
    """
    sample_df = sample_deterministically(
        df.where(hot_keys.matches), row_key, step / hot_keys.piece_rows
    )
    sorted_keys = sort_array(collect_set(sort_key))
    boundaries = F.filter(
        sorted_keys, lambda _, index: (index > 0) & (pmod(index, lit(step)) == 0)
    )
    return json.loads(sample_df.agg(to_json(boundaries)).first()[0])


def _with_range_ids(
    df: DataFrame, sort_key: Column, boundaries: list[dict]
) -> tuple[DataFrame, int]:
    """Assign consecutive zero-based range IDs across all split series. Return the DataFrame and the range count."""
    # Cast once to the boundaries' nullable type; otherwise Spark would repeat the cast for every comparison.
    sort_key_type = df.select(sort_key).schema[0].dataType.simpleString()
    bounds = array_literal(boundaries, f"array<{sort_key_type}>")
    split_df = df.withColumns(
        {"_position": sort_key.cast(sort_key_type), "_passed": lit(0)}
    )
    key, rank = col("_position"), col("_passed")

    # Binary search for the row's rank: the number of boundaries less than or equal to its sort key.
    for power in reversed(range(len(boundaries).bit_length())):
        probe = rank + 2**power
        split_df = split_df.withColumn(
            "_passed", when(try_element_at(bounds, probe) <= key, probe).otherwise(rank)
        )

    # A series with n boundaries has n + 1 ranges, so each preceding split series offsets the range ID by one.
    by_series = groupby(boundaries, key=lambda boundary: boundary["series"])
    offsets = [offset for offset, (_, group) in enumerate(by_series) for _ in group]
    offset_array = array_literal(offsets, "array<int>")
    candidate_ids = [
        when(
            get(bounds, index)["series"] == key["series"],
            rank + get(offset_array, index),
        )
        for index in (rank - 1, rank)
    ]
    range_id = coalesce(*candidate_ids, lit(_UNSPLIT_RANGE_ID))
    return (
        split_df.withColumn(_RANGE_ID, range_id).drop("_position", "_passed"),
        len(boundaries) + offsets[-1] + 1,
    )


def _look_up_by_range(values: list[int]) -> Column:
    return coalesce(get(array_literal(values, "array<bigint>"), _RANGE_ID), lit(0))


def _alias_order_column(column: Column | str, index: int) -> Column:
    return (col(column) if isinstance(column, str) else column).alias(f"order_{index}")

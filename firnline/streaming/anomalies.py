"""Streaming jobs that maintain the country temperature anomaly tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
    year,
)

from firnline.functions.numbers import finite_or_null
from firnline.sources.tables import Table
from firnline.sources.trend_reports import bad_reports, monthly_anomalies
from firnline.streaming.runner import KeyedTable, StreamJob, build_upsert_job


def ingest_reports(
    reports: DataFrame, countries: DataFrame, output_dir: str
) -> StreamJob:
    """Upsert one anomaly per country and month from the last report to land, and quarantine invalid reports."""
    spark = reports.sparkSession
    anomalies = KeyedTable(
        spark,
        f"{output_dir}/anomalies",
        "country string, date date, monthly_anomaly double, report_id bigint, landed_at timestamp_ntz, line_no int",
        keys=["country", "date"],
        precedence=["landed_at", "report_id", "line_no"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        anomalies.upsert(anomalies.winners(monthly_anomalies(batch_df, countries)))
        rejected = bad_reports(batch_df, countries)
        Table(spark, f"{output_dir}/rejected_sources", rejected.schema).append_delivery(
            rejected, str(batch_id)
        )

    return StreamJob(
        reports,
        output_dir,
        write_batch,
        lambda: anomalies.read().drop("landed_at", "line_no"),
        [anomalies],
    )


def yearly_anomalies(monthly_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain counts and the mean and peak anomaly per country and year, with one state row per group."""
    anomaly = finite_or_null("monthly_anomaly")
    yearly_df = (
        monthly_df.dropna(subset=["country", "obs_date"])
        .groupBy("country", year("obs_date").alias("year"))
        .agg(
            count(anomaly).alias("n_values"),
            count_if(anomaly.isNull()).alias("n_missing"),
            avg(anomaly).alias("mean_anomaly"),
            F.max(anomaly).alias("peak_anomaly"),
        )
    )
    # The counts increase monotonically, so the row with the highest counts is the latest.
    return build_upsert_job(
        yearly_df,
        output_dir,
        "yearly_anomalies",
        ["country", "year"],
        ["n_values", "n_missing"],
    )


def rolling_anomalies(
    monthly_df: DataFrame, output_dir: str, window_sizes: Sequence[int]
) -> StreamJob:
    """Maintain each country's latest anomaly and rolling means, handling late and revised rows.

    Each result row stores the observations in its largest window. Dates are never deleted, so one that has left
    the window cannot affect later results, and the state stays bounded however much history arrives.
    """
    mean_columns = ", ".join(f"mean_{size} double" for size in window_sizes)
    table = KeyedTable(
        monthly_df.sparkSession,
        f"{output_dir}/rolling_anomalies",
        f"country string, last_date date, last_anomaly double, {mean_columns}, batch_id bigint, "
        "recent array<struct<obs_date: date, row_id: bigint, monthly_anomaly: double>>",
        keys=["country"],
        precedence=["batch_id"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_countries = batch_df.select("country").distinct()
        state = table.read_around(batch_df).join(
            affected_countries, "country", "left_semi"
        )
        history = state.select("country", inline("recent"))
        summary = _summarise_latest(batch_df.unionByName(history), window_sizes)
        table.upsert(summary.withColumn("batch_id", lit(batch_id)))

    valid_df = monthly_df.withColumn(
        "monthly_anomaly", finite_or_null("monthly_anomaly")
    ).dropna()
    return StreamJob(
        valid_df,
        output_dir,
        write_batch,
        lambda: table.read().drop("batch_id", "recent"),
        [table],
    )


def _summarise_latest(monthly_df: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    deduplicated = monthly_df.groupBy("country", "obs_date").agg(
        F.max("row_id").alias("row_id"),
        max_by("monthly_anomaly", "row_id").alias("monthly_anomaly"),
    )
    recency_rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("obs_date"))
    )
    newest_first = sort_array(
        collect_list(struct("obs_date", "row_id", "monthly_anomaly")), asc=False
    )
    latest = deduplicated.withColumn("age", recency_rank).where(
        col("age") <= max(window_sizes)
    )

    def rolling_mean(size: int) -> Column:
        total = aggregate(
            F.slice("recent.monthly_anomaly", 1, size), lit(0.0), lambda acc, x: acc + x
        )
        return when(F.size("recent") >= size, total / size).alias(f"mean_{size}")

    return (
        latest.groupBy("country")
        .agg(newest_first.alias("recent"))
        .select("*", *map(rolling_mean, window_sizes))
        .selectExpr(
            "*",
            "recent[0].obs_date AS last_date",
            "recent[0].monthly_anomaly AS last_anomaly",
        )
    )

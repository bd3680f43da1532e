"""Blend a country's stations into one yearly anomaly, modelling each value as a station baseline plus a year anomaly.

Eliminating the baselines from the least-squares problem leaves one normal equation per year, to which each station
contributes additively. The terms can therefore be pre-aggregated in shards of bounded size, and the size of a
country's system depends only on its number of years, regardless of how many stations it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from firnline.operators.skew import lookup_join, rows_per_task
from firnline.schemas import LOCATION_KEY
from firnline.sources.folders import materialize

_TERMS_SCHEMA = "country string, year int, other_year int, coefficient double, deviation double, n_stations bigint"
_BLENDED_SCHEMA = "country string, year int, n_stations bigint, anomaly double"


def blend_stations(station_years_df: DataFrame, measure: str) -> DataFrame:
    """Return `n_stations` and the least-squares `anomaly` for each country and year.

    Years linked through shared stations form a connected component, and each component's anomalies average 0.
    """
    values_df = materialize(
        station_years_df.select(
            *LOCATION_KEY, "year", col(measure).alias("value")
        ).dropna()
    )
    n_shards = ceil(count("*") / rows_per_task(values_df.sparkSession)).alias(
        "n_shards"
    )
    skewed_keys_df = values_df.groupBy("country").agg(n_shards).where("n_shards > 1")
    if skewed_keys_df.isEmpty():
        return _blend_in_one_step(values_df)

    row_key = [*LOCATION_KEY, "year"]
    non_skewed_df = lookup_join(
        values_df, skewed_keys_df, ["country"], "left_anti", row_key=row_key
    )
    terms_df = (
        lookup_join(values_df, skewed_keys_df, ["country"], row_key=row_key)
        .withColumn("shard", pmod(xxhash64("region"), "n_shards"))
        .groupBy("country", "shard")
        .applyInArrow(_year_equations, _TERMS_SCHEMA)
        .groupBy("country", "year", "other_year")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("coefficient", "deviation", "n_stations")
            )
        )
    )
    return _blend_in_one_step(non_skewed_df).unionByName(
        terms_df.groupBy("country").applyInArrow(_solve_anomalies, _BLENDED_SCHEMA)
    )


def _blend_in_one_step(values_df: DataFrame) -> DataFrame:
    def blend_country(country_table: pa.Table) -> pa.Table:
        return _solve_anomalies(_year_equations(country_table))

    return values_df.groupBy("country").applyInArrow(blend_country, _BLENDED_SCHEMA)


def _year_equations(stations: pa.Table) -> pa.Table:
    """Compute the normal-equation terms for a group of stations. The input must include all rows of each station.

    Right-hand sides and station counts are stored in the diagonal entries.
    """
    station_idx = (
        stations["region"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    years, year_idx = np.unique(stations["year"].to_numpy(), return_inverse=True)
    values = stations["value"].to_numpy()
    n_years = np.bincount(station_idx)
    n_stations = np.bincount(year_idx)
    deviations = np.bincount(
        year_idx, values - (np.bincount(station_idx, values) / n_years)[station_idx]
    )

    observed = np.zeros((len(n_years), len(years)))
    observed[station_idx, year_idx] = 1
    overlap = observed.T @ (observed / n_years[:, None])
    row_idx, col_idx = np.nonzero(overlap)
    is_diagonal = row_idx == col_idx
    return pa.table(
        {
            "country": pa.repeat(stations["country"][0], len(row_idx)),
            "year": years[row_idx],
            "other_year": years[col_idx],
            "coefficient": is_diagonal * n_stations[row_idx]
            - overlap[row_idx, col_idx],
            "deviation": is_diagonal * deviations[row_idx],
            "n_stations": is_diagonal * n_stations[row_idx],
        }
    )


def _solve_anomalies(terms: pa.Table) -> pa.Table:
    years, row_idx = np.unique(terms["year"].to_numpy(), return_inverse=True)
    col_idx = np.searchsorted(years, terms["other_year"].to_numpy())
    component_ids = np.arange(len(years))
    while (component_ids[row_idx] != component_ids[col_idx]).any():
        np.minimum.at(component_ids, row_idx, component_ids[col_idx])
        component_ids = component_ids[component_ids]

    # Adding each component's anomaly sum to its equations constrains that sum to 0 and makes the system non-singular.
    matrix = (component_ids[:, None] == component_ids).astype(float)
    matrix[row_idx, col_idx] += terms["coefficient"].to_numpy()
    return pa.table(
        {
            "country": pa.repeat(terms["country"][0], len(years)),
            "year": years,
            "n_stations": np.bincount(row_idx, terms["n_stations"].to_numpy()).astype(
                np.int64
            ),
            "anomaly": np.linalg.solve(
                matrix, np.bincount(row_idx, terms["deviation"].to_numpy())
            ),
        }
    )

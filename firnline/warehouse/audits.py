"""Data quality audits for locations: country codes, coordinates, insertion order and entity resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    when,
)

from firnline.functions.geography import to_unit_vector, distance_km
from firnline.functions.numbers import finite_or_null
from firnline.functions.readings import at_level
from firnline.measures import COUNTRY, STATION
from firnline.operators.components import connected_components
from firnline.operators.quantiles import exact_quantiles
from firnline.operators.skew import lookup_join
from firnline.schemas import LOCATION_KEY
from firnline.sources.folders import materialize
from firnline.sources.lookups import country_codes

_LOCATION_ID = ["location_id"]
_COORDINATES = ["latitude", "longitude"]
# With fewer stations than this, a discrepancy can be detected but the outlier cannot be identified.
_MIN_STATIONS_FOR_MAJORITY = 3


def get_latest_locations(locations: DataFrame) -> DataFrame:
    """Return each country's maximum location id and whether it belongs to the country-level row."""
    max_id = F.max("location_id")
    max_country_level_id = F.max(when(at_level(COUNTRY), col("location_id")))
    return (
        locations.where(isnotnull("country"))
        .groupBy("country")
        .agg(
            max_id.alias("max_location_id"),
            max_country_level_id.alias("country_location_id"),
            max_id.eqNullSafe(max_country_level_id).alias("is_country_row"),
            count("*").alias("n_locations"),
        )
    )


def find_country_code_problems(locations: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the locations whose alpha-3 code fails validation, with the first failed check as `problem`."""
    expected_codes = country_codes(countries).selectExpr(
        "country", "alpha_3 AS expected_code", "true AS listed"
    )
    code_usage = countries.groupBy(col("alpha3").alias("expected_code")).agg(
        (F.min("db_name") != F.max("db_name")).alias("shared")
    )
    problem = (
        when(isnull("listed"), "unknown_country")
        .when(isnull("expected_code"), "no_lookup_code")
        .when(isnull("alpha_3"), "missing_code")
        .when(col("alpha_3") != col("expected_code"), "wrong_code")
        .when(col("shared"), "shared_code")
    )
    with_code = lookup_join(
        locations, expected_codes, ["country"], "left", row_key=_LOCATION_ID
    )
    return (
        lookup_join(
            with_code, code_usage, ["expected_code"], "left", row_key=_LOCATION_ID
        )
        .select(
            "location_id",
            *LOCATION_KEY,
            "alpha_3",
            "expected_code",
            problem.alias("problem"),
        )
        .where(isnotnull("problem"))
    )


def find_coordinate_problems(locations: DataFrame, max_km: float) -> DataFrame:
    """Return the station rows with invalid or unverified coordinates, with the reason as `problem`.

    Invalid coordinates are 'missing', 'swapped', 'out_of_range' or 'far_off'. A row is 'far_off' if it is more than
    `max_km` from the median position of the country's stations, computed from each station's latest valid row. It is
    'swapped' if swapping its latitude and longitude brings it within that distance. With too few stations for a
    majority, rows that are too far apart are 'disputed', and a country's only station, or a station without a
    country, is 'unverifiable'.
    """
    stations = _select_stations(locations)
    in_range = expr("abs(latitude) <= 90 AND abs(longitude) <= 180")
    position = to_unit_vector(*_COORDINATES)
    swapped_position = to_unit_vector(*reversed(_COORDINATES))
    latest = (
        stations.where(in_range)
        .groupBy(*LOCATION_KEY)
        .agg(max_by(array(*position), "location_id").alias("at"))
    )
    components = latest.select(*LOCATION_KEY, posexplode("at").alias("axis", "value"))
    medians = exact_quantiles(
        components, ["country", "axis"], {"value": 0.5}, row_key=[*LOCATION_KEY, "axis"]
    )
    centres = medians.groupBy("country").agg(
        F.max("n_values").alias("n_stations"),
        *(
            F.max(when(col("axis") == axis, col("value"))).alias(name)
            for axis, name in enumerate("xyz")
        ),
    )

    centre = [col(name) for name in "xyz"]
    n_stations = coalesce("n_stations", lit(1))
    is_outlier = col("distance_km") > max_km
    has_majority = n_stations >= _MIN_STATIONS_FOR_MAJORITY
    problem = (
        when(isnull("latitude") | isnull("longitude"), "missing")
        .when(
            is_outlier
            & (distance_km(swapped_position, centre) <= max_km)
            & (has_majority | ~in_range),
            "swapped",
        )
        .when(~in_range, "out_of_range")
        # With two stations the centre is their midpoint, so their separation is twice the distance to it.
        .when(~has_majority & (col("distance_km") * n_stations > max_km), "disputed")
        .when(is_outlier, "far_off")
        .when(n_stations == 1, "unverifiable")
    )
    return (
        lookup_join(stations, centres, ["country"], "left", row_key=_LOCATION_ID)
        .withColumn("distance_km", distance_km(position, centre))
        .select(
            *_LOCATION_ID,
            *LOCATION_KEY,
            *_COORDINATES,
            "distance_km",
            problem.alias("problem"),
        )
        .where(isnotnull("problem"))
    )


def resolve_station_identities(locations: DataFrame) -> DataFrame:
    """Group station rows into connected components, linking rows with equal names or equal coordinates.

    Returns each row's `station_id` (the minimum id in its component) and the component size. Rows with the same name
    are first contracted into one node, which is then linked only to the minimum node at the same coordinates, so
    there is at most one edge per row however many rows match.
    """
    stations = _select_stations(locations)
    nodes = materialize(
        _with_group_min(stations, LOCATION_KEY, "location_id", "node").select(
            *_LOCATION_ID, "node", *_COORDINATES
        )
    )
    roots = connected_components(_with_group_min(nodes, _COORDINATES, "node", "other"))
    with_root = lookup_join(nodes, roots, ["node"], "left", row_key=_LOCATION_ID)
    members = materialize(
        with_root.select("location_id", coalesce("root", "node").alias("station_id"))
    )
    sizes = members.groupBy("station_id").agg(count("*").alias("n_locations"))
    return lookup_join(members, sizes, ["station_id"], row_key=_LOCATION_ID).select(
        *members.columns, "n_locations"
    )


def _select_stations(locations: DataFrame) -> DataFrame:
    return locations.where(at_level(STATION)).withColumns(
        {name: finite_or_null(name) for name in _COORDINATES}
    )


def _with_group_min(
    df: DataFrame, keys: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Add the minimum of `column` per `keys` group as `alias`. Rows with a null key keep their own value."""
    group_min = df.groupBy(*keys).agg(F.min(column).alias(alias))
    return lookup_join(df, group_min, keys, "left", row_key=_LOCATION_ID).withColumn(
        alias, coalesce(alias, column)
    )

"""Project each station's yearly new snow into future decades.

Two linear regressions are fitted per station: temperature on year, with recent years weighted most, and the square
root of snowfall on temperature. The square root stabilises the variance between high- and low-snow winters and keeps
projections non-negative. Slopes and residual variances are shrunk towards estimates pooled over all stations, more
strongly where a station's own data is less informative (empirical Bayes), so a single year of snow is enough for a
projection, with a wide interval. The prediction interval covers the uncertainty of both regressions as well as
year-to-year variability. The projection extrapolates recent warming linearly; it is not an emissions scenario.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from firnline.functions.numbers import TOLERANCE
from firnline.functions.statistics import normal_cdf, has_variance
from firnline.schemas import LOCATION_KEY
from firnline.sources.folders import materialize

# Warming has accelerated, so the trend fit uses exponentially decaying weights with this half-life.
WARMING_HALF_LIFE_YEARS = 10
INTERVAL_COVERAGE = 0.8
# Resorts are commonly considered snow-reliable if they have enough snow in seven winters out of ten.
RELIABLE_PROBABILITY = 0.7
MARGINAL_PROBABILITY = 0.3
# With fewer years of paired snow and temperature values, a projection is labelled as relying mainly on other stations.
SHORT_RECORD_YEARS = 10

# Values more than this many IQRs beyond the quartiles are treated as data errors, such as a misplaced decimal point.
_OUTLIER_IQR_MULTIPLIER = 4
# Prior weight of the pooled residual variance in each station's estimate, in years of that station's data.
_POOLED_NOISE_YEARS = 3
_REGRESSION_NAMES = ("warming", "response")


def project_snow(
    station_years_df: DataFrame, decades: Sequence[int], skiable_snow_cm: float
) -> DataFrame:
    """Project mid-decade yearly snowfall, returning one row per decade for every station with snow data.

    `projected_snow` is the median, and `snow_low` to `snow_high` is the 80% prediction interval.
    `skiable_chance` is the probability of at least `skiable_snow_cm`, and `outlook` is its category. `n_years` counts
    the snow values and `n_slips` the snow and temperature values excluded as outliers. `basis` is 'own_record',
    'short_record' or 'no_thermometer'; in the last case the pooled warming trend is used and
    `projected_temperature` is null.
    """
    fits = materialize(_fit_stations(_mask_outliers(station_years_df)))
    projected_df = (
        _apply_shrinkage(fits)
        .transform(_recentre_response)
        .withColumn("decade", explode(lit(list(decades))))
        .withColumn(
            "temperature",
            _predict_with_variance(col("warming"), col("decade") + 4.5, lit(0.0)),
        )
        .withColumn(
            "root",
            _predict_with_variance(
                col("response"), col("temperature.mean"), col("temperature.variance")
            ),
        )
    )

    mean = col("root.mean")
    stddev = greatest(sqrt("root.variance"), lit(TOLERANCE))
    margin = stddev * NormalDist().inv_cdf((1 + INTERVAL_COVERAGE) / 2)
    probability = normal_cdf((mean - skiable_snow_cm**0.5) / stddev)
    outlook = when(probability >= RELIABLE_PROBABILITY, "reliable").when(
        probability >= MARGINAL_PROBABILITY, "marginal"
    )
    return projected_df.select(
        *LOCATION_KEY,
        "decade",
        "n_years",
        "n_slips",
        "basis",
        (col("warming.slope") * 10).alias("warming_per_decade"),
        when(col("basis") != "no_thermometer", col("temperature.mean")).alias(
            "projected_temperature"
        ),
        _snow_from_sqrt(mean).alias("projected_snow"),
        _snow_from_sqrt(mean - margin).alias("snow_low"),
        _snow_from_sqrt(mean + margin).alias("snow_high"),
        probability.alias("skiable_chance"),
        outlook.otherwise("unlikely").alias("outlook"),
    )


def _snow_from_sqrt(sqrt_snow: Column) -> Column:
    return F.pow(greatest(sqrt_snow, lit(0.0)), 2)


def _mask_outliers(station_years_df: DataFrame) -> DataFrame:
    """Flag and null out outliers. Each station has one row per year, so the quartile window partitions stay small."""

    def is_outlier(measure: str) -> Column:
        quartiles = percentile(measure, [0.25, 0.75]).over(
            Window.partitionBy(*LOCATION_KEY)
        )
        margin = (quartiles[1] - quartiles[0]) * _OUTLIER_IQR_MULTIPLIER
        return ~col(measure).between(quartiles[0] - margin, quartiles[1] + margin) & (
            margin > 0
        )

    flagged_df = station_years_df.withColumns(
        {
            "snow_slip": is_outlier("new_snow"),
            "temperature_slip": is_outlier("temperature"),
        }
    )
    has_valid_snow = isnotnull("new_snow") & ~col("snow_slip")
    return flagged_df.withColumns(
        {
            "root": when(has_valid_snow, sqrt(greatest("new_snow", lit(0.0)))),
            "temperature": when(~col("temperature_slip"), col("temperature")),
        }
    )


def _fit_stations(station_years_df: DataFrame) -> DataFrame:
    year = col("year")
    temperature = col("temperature")
    sqrt_snow = col("root")
    age = (
        F.max(when(temperature.isNotNull(), year)).over(
            Window.partitionBy(*LOCATION_KEY)
        )
        - year
    )
    basis = (
        when(count(temperature) == 0, "no_thermometer")
        .when(count(temperature + sqrt_snow) < SHORT_RECORD_YEARS, "short_record")
        .otherwise("own_record")
    )
    weighted_df = station_years_df.withColumn(
        "recency", F.pow(0.5, age / WARMING_HALF_LIFE_YEARS)
    )
    fits = weighted_df.groupBy(*LOCATION_KEY).agg(
        count("new_snow").alias("n_years"),
        (count_if("snow_slip") + count_if("temperature_slip")).alias("n_slips"),
        basis.alias("basis"),
        _fit_weighted_line(year, temperature, col("recency")).alias("warming"),
        _fit_weighted_line(temperature, sqrt_snow, lit(1.0)).alias("response"),
        avg(sqrt_snow).alias("mean_root"),
        count(sqrt_snow).alias("n_roots"),
        count(temperature + sqrt_snow).alias("n_paired"),
        avg(when(sqrt_snow.isNotNull() & temperature.isNull(), year)).alias(
            "unpaired_year"
        ),
    )
    return fits.where("n_roots > 0")


def _fit_weighted_line(x: Column, y: Column, weight: Column) -> Column:
    """Return an aggregate expression that fits `y` on `x` by weighted least squares.

    The struct holds the weighted means `x` and `y` and the `slope`, which is null if `x` is constant.
    `residue` (residual sum of squares) divided by `freedom` (degrees of freedom) estimates the residual variance.
    Multiplying that by `y_share` or `slope_share` gives the variance of the mean `y` or of the slope, respectively.
    """
    weight = when((x + y).isNotNull(), weight)
    sum_w = F.sum(weight)
    sum_w2 = F.sum(weight * weight)
    mean_x = F.sum(weight * x) / sum_w
    mean_y = F.sum(weight * y) / sum_w
    sxx = when(
        has_variance(when(y.isNotNull(), x)), F.sum(weight * x * x) - sum_w * mean_x**2
    )
    sxy = F.sum(weight * x * y) - sum_w * mean_x * mean_y
    slope = when(sxx > 0, sxy / sxx)
    sxx_w2 = (
        F.sum((weight * x) ** 2)
        - 2 * mean_x * F.sum(weight * weight * x)
        + sum_w2 * mean_x**2
    )
    leverage = when(sxx > 0, F.abs(sxx_w2) / sxx)
    rss = F.sum(weight * y * y) - sum_w * mean_y**2 - coalesce(slope * sxy, lit(0.0))
    return struct(
        mean_x.alias("x"),
        mean_y.alias("y"),
        slope.alias("slope"),
        greatest(rss, lit(0.0)).alias("residue"),
        greatest(sum_w - sum_w2 / sum_w - coalesce(leverage, lit(0.0)), lit(0.0)).alias(
            "freedom"
        ),
        (sum_w2 / sum_w**2).alias("y_share"),
        try_divide(leverage, sxx).alias("slope_share"),
    )


def _apply_shrinkage(fits: DataFrame) -> DataFrame:
    """Set each regression's posterior residual variance (`noise`), `slope` and slope variance (`doubt`).

    The between-station variance of the slopes is estimated following DerSimonian and Laird (1986).
    """

    def aggregate_across_stations(df: DataFrame, *agg_exprs: str) -> list:
        struct_exprs = (
            f"struct({', '.join(agg_exprs)})".replace("line.", f"{fit_name}.")
            for fit_name in _REGRESSION_NAMES
        )
        return [
            [value or 0.0 for value in values]
            for values in df.selectExpr(*struct_exprs).first()
        ]

    for name, (pooled_residual_var,) in zip(
        _REGRESSION_NAMES,
        aggregate_across_stations(
            fits, "try_divide(sum(line.residue), sum(line.freedom))"
        ),
    ):
        fit = col(name)
        residual_var = (fit["residue"] + _POOLED_NOISE_YEARS * pooled_residual_var) / (
            fit["freedom"] + _POOLED_NOISE_YEARS
        )
        precision = 1 / (residual_var * fit["slope_share"] + TOLERANCE**2)
        fits = fits.withColumn(
            name, fit.withField("noise", residual_var).withField("precision", precision)
        )

    weighted_terms = (
        f"line.precision * {factor}"
        for factor in ("1", "line.precision", "line.slope", "pow(line.slope, 2)")
    )
    moments = aggregate_across_stations(
        fits, "count(line.slope)", *(f"sum({term})" for term in weighted_terms)
    )
    for name, (n_slopes, sum_w, sum_w2, sum_w_slope, sum_w_slope2) in zip(
        _REGRESSION_NAMES, moments
    ):
        pooled_slope, pooled_slope_var = (
            (sum_w_slope / sum_w, 1 / sum_w) if n_slopes else (0.0, 0.0)
        )
        scale = sum_w - sum_w2 / sum_w if n_slopes > 1 else 0.0
        between_var = (
            max(
                (sum_w_slope2 - sum_w_slope * pooled_slope - (n_slopes - 1)) / scale,
                0.0,
            )
            if scale > 0
            else 0.0
        )
        fit = col(name)
        station_weight = coalesce(
            1 - 1 / (1 + between_var * fit["precision"]), lit(0.0)
        )
        shrunk_fit = fit.withField(
            "slope",
            coalesce(station_weight * (fit["slope"] - pooled_slope), lit(0.0))
            + pooled_slope,
        )
        fits = fits.withColumn(
            name,
            shrunk_fit.withField(
                "doubt",
                (1 - station_weight) * between_var
                + (1 - station_weight) ** 2 * pooled_slope_var,
            ),
        )
    return fits


def _recentre_response(fits: DataFrame) -> DataFrame:
    """Centre the snow regression on all years with snow data, imputing missing temperatures from the warming trend.

    For stations without temperature data, temperatures are relative to the mean over their years with snow data.
    """
    warming = col("warming")
    response = col("response")
    n_snow_years = col("n_roots")
    for field, fallback in {
        "x": col("unpaired_year"),
        "y": lit(0.0),
        "y_share": 1 / n_snow_years,
    }.items():
        warming = warming.withField(field, coalesce(col("warming")[field], fallback))
    imputed_temp = col("warming.y") + col("warming.slope") * (
        col("unpaired_year") - col("warming.x")
    )
    temp_sums = (
        col("n_paired") * response["x"],
        (n_snow_years - col("n_paired")) * imputed_temp,
    )
    mean_temp = (
        sum(coalesce(partial_sum, lit(0.0)) for partial_sum in temp_sums) / n_snow_years
    )
    centred_fit = (
        response.withField("x", mean_temp)
        .withField("y", col("mean_root"))
        .withField("y_share", 1 / n_snow_years)
    )
    return fits.withColumn("warming", warming).withColumn("response", centred_fit)


def _predict_with_variance(fit: Column, x: Column, x_var: Column) -> Column:
    """Return the predictive `mean` and `variance` of a new observation at `x`, propagating the uncertainty in `x`."""
    centred_x = x - fit["x"]
    base_var = fit["noise"] * (1 + fit["y_share"])
    variance = (
        base_var + fit["doubt"] * (centred_x**2 + x_var) + fit["slope"] ** 2 * x_var
    )
    return struct(
        (fit["y"] + fit["slope"] * centred_x).alias("mean"), variance.alias("variance")
    )

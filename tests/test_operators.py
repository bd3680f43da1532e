"""Test operators on small inputs with hand-computed expected results."""

import math
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col

from firnline.functions.numbers import parse_decimal, round_half_even
from firnline.functions.text import strip_footnote
from firnline.operators import distributions, quantiles, resample, sequences
from firnline.operators.components import connected_components
from firnline.operators.correlation import correlate
from firnline.operators.ranking import top_n_with_focus
from firnline.operators.series import BY_SENSOR, sensor_series
from firnline.operators.skew import ROWS_PER_TASK_SETTING
from firnline.operators.trimming import trim_outliers
from firnline.session import session_settings
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame, make_monthly_readings


def make_sensor_series(spark, values):
    return sensor_series(frame(spark, "sensor_readings", make_monthly_readings(values)))


@pytest.fixture
def short(spark):
    return make_sensor_series(spark, [1, 2, 4, 10, 3])


@pytest.mark.parametrize(
    "wrong",
    [
        [],
        [(1, 0.5), (1, 0.5)],
        [(2, 0.5)],
        [(1, 0.500001)],
        [(1, None)],
        [(1, math.nan)],
    ],
)
def test_assert_rows_equal_raises_on_mismatch(spark, wrong):
    with pytest.raises(AssertionError):
        assert_rows_equal(frame(spark, "id int, value double", [(1, 0.5)]), wrong)


def test_round_half_even_rounds_the_scaled_double(spark):
    cases = [
        (0.0625, 0.062),
        (0.5015, 0.501),
        (-0.1875, -0.188),
        (1e308, 1e308),
        (None, None),
    ]
    df = frame(spark, "value double, wanted double", cases)
    assert df.select("value", round_half_even(col("value"), 3)).collect() == cases


def test_parse_decimal_accepts_only_finite_decimal_numbers(spark):
    invalid_inputs = ["NaN", "1d", "0x1p3", "1e999", "1,25", "", "1\x85"]
    cases = [("-1.5", -1.5), ("2e1", 20.0), *((text, None) for text in invalid_inputs)]
    df = frame(spark, "text string, wanted double", cases)
    assert df.select("text", parse_decimal(col("text"))).collect() == cases


def test_only_one_trailing_footnote_is_stripped(spark):
    cases = [
        ("St. Anna 12) ", "St. Anna"),
        ("Peak 1) 3)", "Peak 1)"),
        ("Route 12, km 2", "Route 12, km 2"),
    ]
    df = frame(spark, "name string, wanted string", cases)
    assert df.select("name", strip_footnote(col("name"))).collect() == cases


def test_sampling_intervals(short):
    assert_rows_equal(
        sequences.sampling_intervals(short, BY_SENSOR), [(1, 5, 30.25, 31)]
    )


def test_first_readings_supports_offset(short):
    assert_rows_equal(
        sequences.first_readings(short, BY_SENSOR, 2, skip=1).select("row_no", "value"),
        [(2, 2), (3, 4)],
    )


def test_rolling_means_keep_precision_after_large_value_leaves_window(
    spark, as_on_a_cluster
):
    values = [1e15, *(Random(n).random() for n in range(400))]
    window_sizes = [1, 3, 17, 50, 72]
    means_df = sequences.rolling_means(
        make_sensor_series(spark, values), BY_SENSOR, window_sizes
    )
    expected = [
        (
            100_000 + end - 1,
            *(
                math.fsum(values[end - n : end]) / n if end >= n else None
                for n in window_sizes
            ),
        )
        for end in range(1, len(values) + 1)
    ]
    assert_rows_equal(
        means_df.select("sensor_reading_id", *(f"mean_{n}" for n in window_sizes)),
        expected,
    )


def test_change_from_first_is_null_when_first_reading_is_missing(spark, short):
    assert_rows_equal(
        sequences.change_from_first(short, BY_SENSOR).select("change"),
        [(0,), (1,), (3,), (9,), (2,)],
    )
    assert_rows_equal(
        sequences.change_from_first(
            make_sensor_series(spark, [math.nan, 2]), BY_SENSOR
        ).select("change"),
        [(None,)] * 2,
    )


def test_missing_run_is_not_split_at_chunk_boundaries(spark, as_on_a_cluster):
    runs_df = sequences.missing_runs(
        make_sensor_series(spark, [None] * 300 + [1] * 300 + [None]), BY_SENSOR
    )
    expected = [(1, date(2000, 1, 1), 300), (2, date(2050, 1, 1), 1)]
    assert_rows_equal(runs_df.select("run_no", "first_date", "n_missing"), expected)


def test_autocorrelation_does_not_subtract_the_mean(short):
    expected = [(1, lag, [130, 80, 36][abs(lag)] / 130) for lag in range(-2, 3)]
    assert_rows_equal(sequences.autocorrelation(short, BY_SENSOR, 2), expected)


def test_box_stats(short):
    assert_rows_equal(quantiles.box_stats(short, BY_SENSOR), [(1, 5, 2, 3, 4, 1, 4, 1)])


def test_histogram(short):
    assert_rows_equal(
        distributions.histogram(short, BY_SENSOR),
        [(1, 0, 1, 5.5, 4, 4 / 22.5), (1, 1, 5.5, 10, 1, 1 / 22.5)],
    )


def test_density_curve_integrates_to_one(short):
    points = sorted(
        distributions.density_curve(short, BY_SENSOR).select("x", "density").collect()
    )
    assert points[0].x == pytest.approx(1 - 3 * 2.562483)
    assert sum(point.density for point in points) * (
        points[1].x - points[0].x
    ) == pytest.approx(1, abs=0.002)


def test_yearly_totals_fill_missing_years_with_zero(spark):
    series_df = make_sensor_series(spark, [1] * 25).where("year(reading_date) != 2001")
    assert_rows_equal(
        resample.yearly_totals(series_df), [(2000, 12, 12), (2001, 0, 0), (2002, 1, 1)]
    )


def test_correlation_is_null_for_constant_and_single_point_series(spark):
    rows = [
        ("flat", 1, 0.1, 1),
        ("flat", 2, 0.1, 2),
        ("one", 1, 1, 1),
        ("one", 2, None, 2),
    ]
    rows += [("falling", 1, 1, 4), ("falling", 2, 2, 2)]
    correlations_df = correlate(
        frame(spark, "key string, year int, x double, y double", rows),
        ["key"],
        "x",
        "y",
    )
    expected = [("flat", None, None), ("one", None, None), ("falling", -1, -2)]
    assert_rows_equal(correlations_df.select("key", "pearson_r", "slope"), expected)


def test_focus_row_appears_twice_when_in_top_n(spark):
    scores_df = frame(
        spark,
        "name string, score double",
        [("b", 5), ("a", 5), ("c", 1), ("d", None), ("e", None)],
    )
    assert_rows_equal(
        top_n_with_focus(scores_df, "name", "score", "b", "B", 4).select(
            "label", "place", "shade"
        ),
        [("a", 1, 1), ("b", 2, 1), ("c", 3, 0), ("d", 4, None), ("B", None, 1)],
    )


@pytest.mark.parametrize("rows_per_task", ["3", "1000"])
def test_trim_outliers_iterates_until_no_outliers_remain(spark, rows_per_task):
    with session_settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        trimmed_df = trim_outliers(
            make_sensor_series(spark, [1, 2, 2, 3, 3, 4, 9, 100]), BY_SENSOR
        )
        assert_rows_equal(trimmed_df, [(1, 8, 2, 6, 1, 4, 2.5)])


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = Random(1).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(2000, 2500)),
        (7000, 7000),
    ]
    expected = [
        *((node, 0) for node in range(1, 1000)),
        *((node, 2000) for node in [*range(2001, 2500), 9000]),
    ]
    assert_rows_equal(
        connected_components(frame(spark, "node bigint, other bigint", edges)), expected
    )

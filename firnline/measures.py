"""Names, types and storage settings for the six measures in the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

STATION = "station"
COUNTRY = "country"


@dataclass(frozen=True)
class Measure:
    """Metadata for one type of time series.

    `feed_column` is the value column in feeds and staged files; for stations it is also the workbook sheet name.
    `decimals` is the number of decimal places stored, or None if values are stored without rounding.
    """

    level: str
    sensor_type: str
    feed_column: str
    staged_dataset: str
    reading_column: str = "float_reading"
    decimals: int | None = None

    @property
    def published_dataset(self) -> str:
        return f"{self.level}_{self.sensor_type}"


# The six measures, each with the sheet or column name used in its source feed.
NEW_SNOW = Measure(
    STATION, "new_snow", "Neuschnee", "station_snow", reading_column="int_reading"
)
SUNSHINE = Measure(STATION, "sunshine", "Sonnenscheindauer", "station_sunshine")
PRECIPITATION = Measure(
    STATION, "precipitation", "Jahresniederschlag", "station_precipitation"
)
# Station temperatures are absolute and country temperatures are anomalies. They share a sensor type, so use `level`
# to distinguish them.
TEMPERATURE = Measure(STATION, "temperature", "Jahrestemperatur", "station_temp")
ANOMALY = Measure(COUNTRY, "temperature", "monthly_anomaly", "temp", decimals=3)
CO2 = Measure(COUNTRY, "co2", "co2", "co2", decimals=5)

STATION_MEASURES = (NEW_SNOW, SUNSHINE, PRECIPITATION, TEMPERATURE)
COUNTRY_MEASURES = (ANOMALY, CO2)
MEASURES = STATION_MEASURES + COUNTRY_MEASURES

STATION_SHEETS = tuple(measure.feed_column for measure in STATION_MEASURES)
STATION_TYPES = tuple(measure.sensor_type for measure in STATION_MEASURES)
COUNTRY_TYPES = tuple(measure.sensor_type for measure in COUNTRY_MEASURES)

# Default country to highlight in comparisons.
FOCUS_COUNTRY = "Quorvia"
FOCUS_LABEL = "QV"
